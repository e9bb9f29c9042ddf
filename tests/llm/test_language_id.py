"""Language profiles against held-out texts and odd rows."""

from bizlist.llm import jobs
from bizlist.llm.language_id import UNDETERMINED, identify_language, labelled_sample, learn_profiles

from .rows import documents

SAMPLES = {
    "en": "the weather was fine and they walked with their friends through the old town ",
    "fr": "le temps était beau et ils marchaient avec leurs amis dans la vieille ville ",
    "de": "das wetter war schön und sie gingen mit ihren freunden durch die alte stadt ",
}


def test_held_out_accuracy(spark, small_dir):
    told = jobs.document_languages(spark, small_dir)
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang", "text")
    rows = told.where("held_out").join(docs, "doc_id").where("length(text) > 50").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.98 * len(rows)
    assert told.count() == docs.count()


def test_odd_rows(spark):
    texts = [*SAMPLES.values(), None, "", "12 + 34 = 46 !", SAMPLES["fr"] * 20_000, SAMPLES["de"].upper()]
    docs = documents(spark, texts, dict(enumerate(SAMPLES))).selectExpr("*", "'x' as score", "1 as gram")
    learnt = learn_profiles(labelled_sample(docs.where("doc_id < 4")))
    assert set(learnt) == set(SAMPLES)
    rows = identify_language(docs, learnt).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["en", "fr", "de", UNDETERMINED, UNDETERMINED, UNDETERMINED, "fr", "de"]
    assert all(0 <= r["score"] <= 1 for r in rows) and rows[0]["score"] == 1 and rows[3]["score"] == 0
    assert rows[0]["gram"] == 1


def test_nothing_to_learn_or_tell(spark):
    docs = documents(spark, ["some text"])
    assert learn_profiles(docs.where("false")) == {}
    assert identify_language(docs, {}).first()["lang_pred"] == UNDETERMINED
    assert identify_language(docs.where("false"), {"en": [5]}).count() == 0
