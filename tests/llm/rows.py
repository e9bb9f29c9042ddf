"""Small document tables made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, langs=None):
    """One row per text, with ids from 0; texts may be null."""
    rows = [(i, t, (langs or {}).get(i, "en"), f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


def prose(seed, n_words, vocabulary=2000):
    """Made-up words, the earlier ones more frequent."""
    pick = random.Random(seed)
    return " ".join(f"w{int(vocabulary * pick.random() ** 2)}" for _ in range(n_words))
