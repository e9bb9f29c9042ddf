"""Content and boilerplate lines, told apart by a linear-chain conditional
random field.

Each line with a word is described by a few numbers.  The field weighs them
together with how likely one kind of line follows the other; the best
labelling of the whole sequence decides how much of a document is content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("bias", "log_words", "word_length", "upper", "symbols", "marks", "digits", "distinct", "repeats_line", "sentence_end", "first")
SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_MARKS = b"!?=_~^/\\{}[]"
_DIGITS = b"0123456789"


def line_features(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of the lines that have a word, and their numbers."""
    rows, numbers, seen = [], [], set()
    for number, line in enumerate(lines):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        share = [1 - len(line.translate(None, chars)) / size for chars in (_UPPER, SYMBOLS, _MARKS, _DIGITS)]
        rows.append((1, np.log1p(n), size / n / 10, *share, len(set(words)) / n, line in seen, words[-1][-1:] in b".:;?!", not rows))
        numbers.append(number)
        seen.add(line)
    return np.array(rows, float).reshape(-1, len(FEATURES)), np.array(numbers, int)


@dataclass
class LineModel:
    """``weights``: how far each feature speaks for content; ``follows[a, b]``:
    how readily kind b follows kind a.  Kinds are 0 boilerplate, 1 content."""

    weights: np.ndarray
    follows: np.ndarray

    def label(self, features: np.ndarray) -> np.ndarray:
        """The likeliest kinds of a document's lines in a row (Viterbi)."""
        (bb, bc), (cb, cc) = self.follows.tolist()
        boiler, content, came_from = 0.0, 0.0, []
        for i, score in enumerate((features @ self.weights).tolist()):
            if i:
                to_b, to_c = boiler + bb < content + cb, boiler + bc <= content + cc
                came_from.append((to_b, to_c))
                boiler, content = (content + cb if to_b else boiler + bb), (content + cc if to_c else boiler + bc)
            content += score
        kinds = [int(content >= boiler)]
        for steps in reversed(came_from):
            kinds.append(int(steps[kinds[-1]]))
        return np.array(kinds[::-1][: len(features)], int)


def fit_lines(sequences: list[np.ndarray], kinds: list[int], steps: int = 300, rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """The field that makes the given labels likeliest; ``kinds`` has one for
    all lines of a sequence.  Without sequences every line is content."""
    if not sequences:
        return LineModel(np.eye(len(FEATURES))[0], np.zeros((2, 2)))
    longest = max(map(len, sequences))
    x = np.zeros((len(sequences), longest, len(FEATURES)))
    there = np.zeros((len(sequences), longest), bool)
    for i, s in enumerate(sequences):
        x[i, : len(s)], there[i, : len(s)] = s, True
    scale = np.maximum(np.abs(x).max((0, 1)), 1e-9)
    x /= scale
    y = np.array(kinds)
    pairs, lines = there[:, 1:].sum(), there.sum()
    told = (x * (there & (y[:, None] == 1))[..., None]).sum((0, 1)) / lines
    follows_told = np.diag([there[y == k, 1:].sum() for k in (0, 1)]) / max(pairs, 1)
    at = np.zeros(len(FEATURES) + 4)
    mean, spread = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, steps + 1):
        follows = at[-4:].reshape(2, 2)
        unary = np.stack([np.zeros(there.shape), x @ at[:-4]], -1)
        ahead = np.zeros_like(unary)  # log weight of all labellings up to a line
        ahead[:, 0] = unary[:, 0]
        for t in range(1, longest):
            new = np.logaddexp(ahead[:, t - 1, 0, None] + follows[0], ahead[:, t - 1, 1, None] + follows[1]) + unary[:, t]
            ahead[:, t] = np.where(there[:, t, None], new, ahead[:, t - 1])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        behind = np.zeros_like(unary)  # and from the line after it on
        both = np.zeros((2, 2))
        for t in range(longest - 2, -1, -1):
            rest = unary[:, t + 1] + behind[:, t + 1]
            joint = np.exp(ahead[:, t, :, None] + follows + rest[:, None, :] - total[:, None, None])
            both += joint[there[:, t + 1]].sum(0)
            behind[:, t] = np.where(there[:, t + 1, None], np.logaddexp(follows[:, 0] + rest[:, :1], follows[:, 1] + rest[:, 1:]), 0)
        content = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * there
        slope = np.concatenate((told - np.einsum("nt,ntf->f", content, x) / lines, (follows_told - both / max(pairs, 1)).ravel())) - penalty * at
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        at += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return LineModel(at[:-4] / scale, at[-4:].reshape(2, 2))


def learn_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", quality: str = "quality", sample: int = 3000, lines: int = 100) -> LineModel:
    """Learns from at most ``sample`` labelled documents of up to ``lines``
    lines, chosen by a hash of their key.  All lines of a document of quality
    1 count as content, those of quality 0 as boilerplate."""
    named = labels.select(F.col(key).alias("_key"), F.col(quality).cast("int").alias("_kind")).where("_kind in (0, 1) and _key is not null")
    chosen = named.dropDuplicates(["_key"]).orderBy(F.xxhash64("_key"), "_key").limit(sample)
    texts = docs.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_key", "_kind", F.col(text).alias("_text"))

    @F.pandas_udf("array<double>")
    def features(values: pd.Series) -> pd.Series:
        return pd.Series([line_features((v or "").encode("utf-8", "surrogatepass").split(b"\n"))[0].ravel() for v in values])

    short = texts.where(F.length("_text") - F.length(F.replace("_text", F.lit("\n"))) < lines)
    rows = sorted(short.select("_key", "_kind", features("_text").alias("_features")).collect())
    known = [(np.array(f).reshape(-1, len(FEATURES)), kind) for _, kind, f in rows if f]
    return fit_lines([f for f, _ in known], [kind for _, kind in known])


def repeated_words(words: list[bytes], length: int = 3) -> int:
    """Words in runs of ``length`` that the text has at least twice."""
    if len(words) <= length:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    runs = ids
    for i in range(1, length):
        runs = np.unique(runs[:-1] * len(numbers) + ids[i:], return_inverse=True)[1]
    again = np.flatnonzero(np.bincount(runs)[runs] > 1)
    covered = np.zeros(len(words), bool)
    for i in range(length):
        covered[again + i] = True
    return int(covered.sum())


def judge(text: str | None, model: LineModel) -> tuple:
    """The document's counts, the share of its words in content lines, and
    the numbers of its boilerplate lines."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words, lines = raw.split(), raw.split(b"\n")
    features, numbers = line_features(lines)
    boilerplate = numbers[model.label(features) == 0] if len(numbers) else numbers
    own = [lines[i] for i in numbers]
    chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    share = 1 - sum(len(lines[i].split()) for i in boilerplate) / len(words) if words else 0.0
    return len(words), chars, symbols, len(own) - len(set(own)), repeated_words(words), share, boilerplate.tolist()


def judge_documents(docs: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text", min_words: int = 50, min_content: float = 0.5) -> DataFrame:
    """Counts, labels and decision for each row of ``docs``.

    ``base_failed``: under ``min_words`` words, or over half of them in
    repeated three-word runs.  ``kept``: not so, and at least ``min_content``
    of the words lie in content lines.  ``boilerplate``: numbers, from 0, of
    the lines labelled so.  Words are separated by ASCII white space; a null
    text has none.
    """
    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, content_share double, boilerplate array<int>"

    @F.pandas_udf(columns)
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t, model) for t in texts], columns=[c.split()[0] for c in columns.split(", ")])

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    counts = docs.select(F.col(key).alias("_key"), judged(F.col(text)).alias("_judged")).select("_key", "_judged.*")
    return counts.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= min_content)).withColumnRenamed("_key", key)
