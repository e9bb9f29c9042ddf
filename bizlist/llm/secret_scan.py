"""Credentials in texts, with false findings removed by a random forest.

Every long run of letters and digits is a candidate.  The forest judges it by
its length, how often the kind of character changes, how much of it dictionary
words cover, the path of its text and the words next to it.  It is trained on
labelled findings.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .secret_examples import WORDS, labelled_lines

CANDIDATE = r"(?=[A-Za-z0-9+/_.-]{12})[A-Za-z0-9+/_-]+(?:\.[A-Za-z0-9+/_-]+)*"
"""Letters, digits and signs that credentials are written with; dots between."""

LEAST_SIZE, LEAST_WITHOUT_DIGIT = 12, 20

CREDENTIAL_NAMES = r"token|secret|passw|pwd|credential|bearer|auth|api|key"
PLACEHOLDER_NAMES = r"example|sample|dummy|fake|test|placeholder"
TEST_PATHS = r"(?i)(^|[/_.-])(tests?|examples?|samples?|fixtures?|mocks?|docs?)([/_.-]|$)"

FEATURES = ("length", "changes", "spoken", "digits", "dots", "covered", "quoted", "assigned", "named", "placeholder", "test_path")

_KEPT = ("doc", "place", "secret")


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = "source") -> DataFrame:
    """``doc, place, secret`` and the features of each candidate; ``place`` is
    the number, from 0, of its word in the text.  A null text has none.

    What names a candidate is the text before it: from the candidate before it
    in the same word on, or else from two words before its own."""
    where = F.coalesce(F.col(path).cast("string"), F.lit("")) if path else F.lit("")
    split = docs.select(F.col(key).alias("doc"), where.alias("path"), F.split(text, r"\s+").alias("words"))
    words = split.select("doc", "path", "words", F.posexplode("words").alias("place", "word"))
    long = words.where((F.length("word") >= LEAST_SIZE) & F.col("word").rlike(CANDIDATE))
    first = F.greatest(F.col("place") - 2, F.lit(0))
    before = F.lower(F.array_join(F.slice("words", first + 1, F.col("place") - first), " "))
    after = F.lower(F.coalesce(F.try_element_at("words", F.col("place") + 2), F.lit("")))
    # A word without spaces, as in minified code, may hold many candidates.
    runs = F.regexp_extract_all("word", F.lit(f"({CANDIDATE})"), 1)
    leads = F.concat(F.array(F.concat(before, F.lit(" "))), runs)
    about = {
        "quoted": F.col("word").rlike("[\"'`]"),
        "placeholder": F.concat_ws(" ", before, after).rlike(PLACEHOLDER_NAMES),
        "test_path": F.col("path").rlike(TEST_PATHS),
    }
    parts = F.inline(F.arrays_zip(runs.alias("secret"), leads.alias("lead"), F.split("word", CANDIDATE).alias("gap")))
    found = long.select("doc", "place", *(v.alias(n) for n, v in about.items()), parts)
    secret, size, context = F.col("secret"), F.length("secret"), F.lower(F.concat("lead", "gap"))
    kinds = F.translate(secret, string.ascii_letters + string.digits, "a" * 26 + "A" * 26 + "0" * 10)
    sounds = "".join("a" if c in "aeiouy" else "b" for c in string.ascii_lowercase)
    features = {
        "length": size,
        "changes": (F.length(F.regexp_replace(kinds, r"(.)\1+", "$1")) - 1) / (size - 1),
        # Vowels and consonants take turns more often in words than by chance.
        "spoken": (F.length(F.regexp_replace(F.translate(F.lower(secret), string.ascii_lowercase, sounds), r"(.)\1+", "$1")) - 1) / (size - 1),
        "dots": size - F.length(F.replace(secret, F.lit("."), F.lit(""))),
        "digits": 1 - F.length(F.regexp_replace(secret, "[0-9]", "")) / size,
        "covered": 1 - F.length(F.regexp_replace(F.lower(secret), "|".join(sorted(WORDS, key=len, reverse=True)), "")) / size,
        "quoted": F.col("quoted"),
        "assigned": context.rlike(r"[=:]\W*$"),
        "named": context.rlike(CREDENTIAL_NAMES),
        "placeholder": F.col("placeholder"),
        "test_path": F.col("test_path"),
    }
    long_enough = size >= F.when(secret.rlike("[0-9]"), LEAST_SIZE).otherwise(LEAST_WITHOUT_DIGIT)
    return found.where(long_enough).select(*_KEPT, *(v.cast("double").alias(n) for n, v in features.items()))


def labelled_findings(spark: SparkSession, lines: list[tuple[str, bool]] | None = None) -> DataFrame:
    """Candidates of the labelled lines with ``is_secret``."""
    rows = [(i, text, secret) for i, (text, secret) in enumerate(lines or labelled_lines())]
    table = spark.createDataFrame(rows, "line long, text string, is_secret boolean")
    return candidates(table, "line", path=None).join(table.select(F.col("line").alias("doc"), "is_secret"), "doc")


@dataclass
class FindingFilter:
    """A trained forest, or one answer for all if it only saw one kind."""

    forest: RandomForestClassificationModel | None
    always: float = 1.0

    def judge(self, found: DataFrame) -> DataFrame:
        """Adds ``probability``, that a candidate is a credential."""
        if self.forest is None:
            return found.select(*_KEPT, F.lit(self.always).alias("probability"))
        scored = self.forest.transform(_assembled(found))
        return scored.select(*_KEPT, vector_to_array("probability")[1].alias("probability"))


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(found)


def train_filter(labelled: DataFrame, label: str = "is_secret", sample: int = 20_000, trees: int = 30, depth: int = 5) -> FindingFilter:
    """Trains on candidates with a boolean ``label``, at most ``sample`` of
    each kind, chosen by a hash.  Without any, every candidate is kept."""
    kinds = [labelled.where(F.col(label) == kind).orderBy(F.xxhash64("secret", "doc", "place")).limit(sample) for kind in (False, True)]
    rows = materialize(kinds[0].union(kinds[1]).withColumn("label", F.col(label).cast("double")), "labelled-findings")
    seen = sorted(r["label"] for r in rows.select("label").distinct().collect())
    if len(seen) < 2:
        return FindingFilter(None, *seen)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird")
    return FindingFilter(forest.fit(_assembled(rows)))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", path: str | None = "source", labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """``key, place, secret, probability, is_secret`` for every candidate.

    A string is judged by the place that makes it likeliest to be a credential.
    ``labelled`` has candidates of earlier scans with a checked ``is_secret``;
    without it the forest learns from ``labelled_findings``.  Every row is a text
    of its own; rows that share a ``key`` have their findings under it together.
    """
    found = materialize(candidates(docs, key, text, path), "secret-candidates")
    known = labelled_findings(docs.sparkSession) if labelled is None else labelled
    judged = materialize(train_filter(known).judge(found), "judged-secrets")
    surest = materialize(judged.groupBy("secret").agg(F.max("probability").alias("probability")), "surest-secrets")
    everywhere = judged.select(*_KEPT).join(surest, "secret").select(*_KEPT, "probability")
    return everywhere.withColumn("is_secret", F.col("probability") >= threshold).withColumnRenamed("doc", key)


def redact(docs: DataFrame, found: DataFrame, key: str = "doc_id", text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with each secret of ``found`` replaced by ``mark`` throughout
    its document, longer ones first."""
    own = F.reverse(F.array_sort(F.collect_set(F.struct(F.length("secret").alias("size"), "secret"))))
    secrets = found.where("is_secret").groupBy(F.col(key).alias("_key")).agg(own.alias("_secrets"))
    clean = F.aggregate("_secrets", F.col(text), lambda out, s: F.replace(out, s["secret"], F.lit(mark)))
    joined = docs.join(secrets, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(text, F.when(F.col("_secrets").isNull(), F.col(text)).otherwise(clean)).select(*docs.columns)
