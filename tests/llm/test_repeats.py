"""Repeated passages against a dictionary of every window."""

from bizlist.llm.repeats import drop_repeats

from .rows import documents, prose


def by_every_window(texts, n=50):
    """{id: (words, removed, kept text)} for texts in order of their ids."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[a : a + n]) for a in range(len(words) - n + 1)]
        gone = {a + j for a, w in enumerate(windows) if seen.get(w, i) < i for j in range(n)}
        for w in windows:
            seen.setdefault(w, i)
        out[i] = len(words), len(gone), b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
    return out


def test_against_every_window(spark):
    shared, longer = prose(1, 50), prose(2, 140)
    own = [prose(100 + i, 20 + 7 * i) for i in range(30)]
    texts = [
        longer,
        f"{own[3]} {shared} {own[4]}",
        f"{own[5]}\n{shared}\t{own[6]}  ",
        " ".join(shared.split()[:49]) + " " + own[9],
        None,
        "",
        f"{own[7]} {longer} {own[8]} {longer}",
        longer,
        " ".join(longer.split()[30:120]) + " " + own[20],
        own[21] + " " + " ".join(longer.split()[60:]),
        "same " * 70,
        "same " * 55 + own[10],
        longer.upper(),
        prose(3, 40_000),
        own[1] + " " + " ".join(prose(3, 40_000).split()[17_011:17_101]) + " " + own[2],
        *(f"{own[i]} {' '.join(longer.split()[i : i + 51 + i])} {own[-i]}" for i in range(1, 25)),
    ]
    docs = documents(spark, texts).selectExpr("*", "'x' as place", "'y' as doc", "'z' as kept").repartition(3)
    rows = {r["doc_id"]: tuple(r)[1:] for r in drop_repeats(docs).collect()}
    assert rows == by_every_window(texts)
    assert sum(r[1] > 0 for r in rows.values()) > 25


def test_empty_table_and_rows_without_key(spark):
    docs = documents(spark, [prose(1, 60)] * 2)
    assert drop_repeats(docs.where("false")).count() == 0
    unnamed = docs.selectExpr("if(doc_id = 1, null, doc_id) as doc_id", "text")
    assert [r["n_removed"] for r in drop_repeats(unnamed).collect()] == [0, 0]
