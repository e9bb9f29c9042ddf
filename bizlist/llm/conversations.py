"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may begin with a system turn, goes on with pairs of a
user's and an assistant's turns, and has no blank, repeated or cut-off turn.
What matters of a turn is one sign for its role and its fault, so each
conversation is a short word of signs.

The words of all conversations form an automaton that shares their endings:
sorted by their last signs first, equal endings stand next to each other, and
each ending is worked out once.  For every state of the grammar it holds the
least cost of repairing the ending, and the edit to begin with.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_rank
from ..sources.tables import materialize

ROLES = {"u": "user", "a": "assistant"}
"""Roles that a turn can be given."""

SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "wxyz", "WXYZ"
"""Signs of turns by their fault, each for the roles system, user, assistant
and any other."""

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
"""Costs of the edits, and of a truncated turn that isn't deleted."""

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
GRAMMAR = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}

BLANK_CHARS = " \t\n\x0b\x0c\r"
_BLOCK = 1 << 16


class Edit(NamedTuple):
    cost: int
    letter: str  # K, R, D or I; empty at the end
    role: str
    state: int


@cache
def first_edits(sign: str, after: tuple[int, ...]) -> tuple[Edit, ...]:
    """For each state the edit that the cheapest repair of an ending begins
    with, the first by letter of equally cheap ones.

    ``sign`` is the first turn of the ending, empty for the end itself, and
    ``after`` the cost of what follows that turn, for each state.  Equally cheap
    repairs of the same state never begin with the same letter, so comparing
    first letters compares the whole audits.
    """
    best = []
    for state in range(4):
        options = []
        if not sign:
            options = [Edit(0, "", "", state) if state in (START, AFTER_ASSISTANT) else Edit(1 << 40, "", "", state)]
        else:
            options.append(Edit(DELETE + after[state], "D", "", state))
        if sign and sign in SOUND + TRUNCATED:
            own, extra = sign.lower(), CUT_OFF if sign in TRUNCATED else 0
            if (state, own) in GRAMMAR:
                to = GRAMMAR[state, own]
                options.append(Edit(KEEP + extra + after[to], "K", "", to))
            for role in ROLES:
                if (state, role) in GRAMMAR:
                    to = GRAMMAR[state, role]
                    options.append(Edit(REROLE + extra + after[to], "R", role, to))
        best.append(min(options))
    # A turn may be put in front, and another in front of that.
    for _ in range(4):
        for (state, role), to in GRAMMAR.items():
            if role in ROLES:
                best[state] = min(best[state], Edit(INSERT + best[to].cost, "I", role, to))
    return tuple(best)


class Endings:
    """The ending of the last word, sign by sign, with its edits and costs."""

    def __init__(self) -> None:
        self.signs = ""
        self.base, self.edits = [0], [first_edits("", ())]

    def read(self, backwards: str) -> None:
        """Takes the next word, last sign first; keeps the ending it shares."""
        shared = len(commonprefix((self.signs, backwards)))
        del self.base[shared + 1 :], self.edits[shared + 1 :]
        for sign in backwards[shared:]:
            costs = [edit.cost for edit in self.edits[-1]]
            least = min(costs)
            self.base.append(self.base[-1] + least)
            self.edits.append(first_edits(sign, tuple(c - least for c in costs)))
        self.signs = backwards

    def repair(self) -> tuple[int, str, list[int | None], list[str | None]]:
        """The word's least cost and its edits' letters; then, for each turn
        that the repaired conversation has, its number from 1, null for a new
        one, and its new role, null for the old one."""
        state, turn, letters, turns, roles = START, 0, [], [], []
        for edits in reversed(self.edits):
            turn += 1
            while True:
                edit = edits[state]
                state = edit.state
                letters.append(edit.letter)
                if edit.letter and edit.letter != "D":
                    turns.append(None if edit.letter == "I" else turn)
                    roles.append(ROLES.get(edit.role))
                if edit.letter != "I":
                    break
        return self.base[-1] + self.edits[-1][START].cost, "".join(letters), turns, roles


def repairs_of(words: DataFrame) -> DataFrame:
    """``word, cost, audit, turns, roles`` for the distinct ``word`` values."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = Endings()
        for batch in batches:
            found = []
            for backwards in batch.column(0).to_pylist():
                endings.read(backwards)
                found.append((backwards[::-1], *endings.repair()))
            kinds = pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.string())
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["word", "cost", "audit", "turns", "roles"])

    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    backwards = words.select(F.reverse("word").alias("backwards")).distinct()
    # Equal endings meet in one task, but for those at its borders.
    sorted_words = backwards.repartitionByRange(parts, "backwards").sortWithinPartitions("backwards")
    return sorted_words.mapInArrow(repair, "word string, cost long, audit string, turns array<long>, roles array<string>")


def _signed(ranked: DataFrame) -> DataFrame:
    """``conversation, place, sign`` for each turn."""
    told_apart = ranked.withColumn("content", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    # Joined by place, so a text repeated very often gathers in no task.
    first = told_apart.groupBy("conversation", "content").agg(F.min("place").alias("place")).select("conversation", "place", F.lit(True).alias("first"))
    kind = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4))
    kind = F.when(F.col("role") == "", 4).otherwise(kind)
    last = F.substring(F.rtrim("text", F.lit(BLANK_CHARS)), -1, 1)
    signs = F.when(last == "", BLANK).when(F.col("first").isNull(), DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    return told_apart.join(first, ["conversation", "place"], "left").select("conversation", "place", F.substring(signs, kind, F.lit(1)).alias("sign"))


def _joined(value: str, by: str) -> Column:
    ordered = F.array_sort(F.collect_list(F.struct(by, value)))
    return F.array_join(F.transform(ordered, lambda x: x[value]), "").alias(value)


def _how_often(word: Column, signs: str) -> Column:
    return (F.length(word) - F.length(F.translate(word, signs, ""))).cast("long")


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Finds the faults of each conversation and mends them.

    The first result has a row for each ``key``: ``gaps``, the turn numbers
    missing between the first and the last; the turns that are ``blank``, else
    ``duplicate`` of an earlier one, else ``truncated`` before an end of
    sentence; ``illegal`` neighbours; the ``cost`` of the repair and its
    ``audit``, a letter for each edit: Keep, Rerole, Delete, Insert.

    The second has the repaired turns: ``key, place, role, text``.

    Turns are taken by number, missing ones first, and those with one number by
    role and text.  A null role or text is a space.  Rows without a key
    are one conversation.  One task holds the signs and edits of a conversation,
    a few bytes a turn, but never its texts.
    """
    # An array with a null in it equals another, where a null alone doesn't.
    rows = turns.select(
        F.array(key).alias("conversation"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text")
    )
    order = ["turn", "role", F.substring("text", 1, 50), F.xxhash64("text")]
    ranked = materialize(with_rank(rows, order, "place", group=["conversation"]), "ranked-turns")
    blocks = _signed(ranked).groupBy("conversation", F.floor(F.col("place") / _BLOCK).alias("block")).agg(_joined("sign", "place"))
    words = blocks.groupBy("conversation").agg(_joined("sign", "block")).withColumnRenamed("sign", "word")
    words = materialize(words, "conversation-signs")
    repairs = materialize(repairs_of(words.select("word")), "repairs")
    repaired = words.join(repairs, "word")

    span = F.max("turn") - F.min("turn") + 1 - F.count("turn")
    gaps = ranked.select("conversation", "turn").distinct().groupBy("conversation").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    roles = F.translate("word", SOUND + TRUNCATED + BLANK + DUPLICATE, "suao" * 4)
    # Each legal pair of neighbours is marked between its two roles.
    legal = F.regexp_count(roles, F.lit("(s(?=u))|(u(?=a))|(a(?=u))"))
    summary = repaired.join(gaps, "conversation").select(
        F.col("conversation")[0].alias(key),
        "gaps",
        _how_often(F.col("word"), BLANK).alias("blank"),
        _how_often(F.col("word"), DUPLICATE).alias("duplicate"),
        _how_often(F.col("word"), TRUNCATED).alias("truncated"),
        (F.length("word") - 1 - legal).cast("long").alias("illegal"),
        "cost",
        "audit",
    )
    left = repaired.select("conversation", F.posexplode(F.arrays_zip(F.col("turns").alias("place"), F.col("roles").alias("role"))).alias("at", "edit"))
    own = ranked.select("conversation", "place", F.col("role").alias("own_role"), "text")
    mended = left.select("conversation", "at", F.col("edit.place").alias("place"), F.col("edit.role").alias("role")).join(own, ["conversation", "place"], "left")
    return summary, mended.select(
        F.col("conversation")[0].alias(key), F.col("at").cast("long").alias("place"), F.coalesce("role", "own_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
