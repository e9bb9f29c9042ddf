"""Vector codes against comparing every part with every entry."""

import numpy as np
from bizlist.llm.vector_codes import Codebooks, encode_vectors, learn_codebooks


def all_compared(books, cut):
    apart = ((cut[:, :, None] - books[None]) ** 2).sum(-1)
    return apart.argmin(2), apart.min(2)


def plain_codebooks(cut, entries, rounds):
    books = cut[:entries].transpose(1, 0, 2).copy()
    for _ in range(rounds):
        nearest = all_compared(books, cut)[0]
        for part in range(books.shape[0]):
            for entry in range(books.shape[1]):
                own = cut[nearest[:, part] == entry, part]
                if len(own):
                    books[part, entry] = own.sum(0) // len(own)
    return books


def test_search_finds_the_nearest_entry_and_the_lower_of_two():
    pick = np.random.default_rng(3)
    # Few values, so that many entries repeat or are equally near.
    for spread in (2, 5, 200):
        entries = pick.integers(-spread, spread, (4, 30, 3))
        cut = pick.integers(-spread, spread, (500, 4, 3))
        found, apart = Codebooks(entries).nearest(cut)
        expected, least = all_compared(entries, cut)
        assert (found == expected).all() and (apart == least).all()


def test_codes_of_a_table(spark):
    pick = np.random.default_rng(5)
    vectors = pick.normal(0, 0.3, (150, 8)).astype(np.float32)
    vectors[20:60] = vectors[7]  # a third of all rows are one vector
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, "x"), (901, [None] + [0.1] * 7, 1, "x"), (902, [float("nan")] * 8, 1, "x"), (903, [float("inf")] * 8, 1, "x"), (904, [], 1, "x"), (905, [0.1] * 4, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int, code string")
    books = learn_codebooks(table, parts=4, entries=10, rounds=2)
    cut = np.floor(vectors.astype(np.float64) * 256).astype(np.int64).reshape(150, 4, 2)
    assert (books.entries == plain_codebooks(cut, 10, 2)).all()
    expected, least = all_compared(books.entries, cut)
    found = {r["vec_id"]: r for r in encode_vectors(table.repartition(5), books).collect()}
    assert sorted(found) == list(range(150))
    assert all(list(found[i]["code"]) == expected[i].tolist() and found[i]["error"] == least[i].sum() for i in found)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(None, [0.5, -0.5]), (4, [1e300, -1e300])], "vec_id long, embedding array<double>")
    books = learn_codebooks(table, parts=2)
    assert books.entries.shape == (2, 2, 1)
    assert {r["vec_id"]: r["error"] for r in encode_vectors(table, books).collect()} == {None: 0, 4: 0}
    none = table.where("vec_id = 0")
    assert encode_vectors(none, learn_codebooks(none)).collect() == []
