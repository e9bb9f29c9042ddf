"""Repairs of conversations against trying all combinations of edits.

All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from bizlist.llm.conversations import Endings, repair_conversations
from bizlist.llm.jobs import repaired_conversations

SCHEMA = "conv_id long, turn long, role string, text string"
SOUND = re.compile(r"(s?(ua)+)?")
NAMES = {"u": "user", "a": "assistant"}


def all_repairs(turns):
    """The cheapest repair of up to three turns ``(role initial, fault)``."""
    gaps = ["", *"ua", *map("".join, product("ua", repeat=2))]
    choices = [[(2, "D", "")] if fault in ("blank", "duplicate") else [(2, "D", ""), *((c + 5 * (fault == "truncated"), e, r) for c, e, r in ((0, "K", role), (1, "R", "u"), (1, "R", "a")))] for role, fault in turns]
    best = None
    for edits in product(*choices):
        for new in product(gaps, repeat=len(turns) + 1):
            roles = new[0] + "".join(e[2] + n for e, n in zip(edits, new[1:]))
            if SOUND.fullmatch(roles):
                cost = sum(e[0] for e in edits) + 5 * sum(map(len, new))
                audit = "I" * len(new[0]) + "".join(e[1] + "I" * len(n) for e, n in zip(edits, new[1:]))
                best = min(best or (cost, audit), (cost, audit))
    return best


def test_every_short_conversation_gets_its_cheapest_repair():
    signs = {"s": ("s", ""), "u": ("u", ""), "a": ("a", ""), "o": ("o", ""), "S": ("s", "truncated"), "U": ("u", "truncated"), "A": ("a", "truncated"), "w": ("s", "blank"), "Y": ("a", "duplicate")}
    words = ["".join(w) for n in range(4) for w in product(signs, repeat=n)]
    chosen = [w for w in words if len(w) < 3] + random.Random(2).sample([w for w in words if len(w) == 3], 25)
    endings = Endings()
    for word in sorted(chosen, key=lambda w: w[::-1]):
        endings.read(word[::-1])
        assert endings.repair()[:2] == all_repairs([signs[s] for s in word]), word


def test_repair_of_a_table(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Good day!  \n"),
        (2, 5, "user", "Who?"), (2, 6, "user", " \t"), (2, 9, "assistant", "It was"), (2, 10, "assistant", "Me."),
        (3, None, None, "A."), (3, 1, "assistant", None), (3, 1, "assistant", "B."),
        (None, 0, "user", "Hi."), (None, 0, "user", "Hi."), (None, 1, "assistant", "Yes."),
        (4, None, "assistant", ""),
    ]
    found, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    by_id = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert by_id == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 0, 1, 2, 4, "KDDK"),
        3: (0, 1, 0, 0, 2, 3, "RDK"),
        None: (0, 0, 1, 0, 1, 2, "KDK"),
        4: (0, 1, 0, 0, 0, 2, "D"),
    }
    mended = {}
    for r in sorted(turns.collect(), key=lambda r: r["place"]):
        mended.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert mended[3] == [("user", "A."), ("assistant", "B.")] and 4 not in mended
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    joined = {k: "\n".join(f"{role}:{text}" for role, text in mended.get(k, [])) for k in by_id}
    assert digests == {k: hashlib.sha256(v.encode()).hexdigest() for k, v in joined.items()}


def test_long_and_missing_conversations(spark):
    # Most turns belong to one conversation, which loses its last turn.
    rows = [(7, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(20_001)]
    found, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).withColumnRenamed("conv_id", "place"), key="place".upper())
    assert found.select("cost", "audit").collect() == [(2, "K" * 20_000 + "D")]
    assert turns.count() == 20_000
    assert [d.collect() for d in repair_conversations(spark.createDataFrame([], SCHEMA))] == [[], []]
