"""Findings in texts with made-up credentials, and in odd rows."""

import random

from bizlist.llm import jobs
from bizlist.llm.secret_examples import labelled_lines
from bizlist.llm.secret_scan import candidates, labelled_findings, redact, scan_secrets, train_filter

from .rows import documents, prose

PICK = random.Random(11)


def made_up(length=40, letters="0123456789abcdef"):
    """A random string made up for the test; no real credential."""
    return "".join(PICK.choices(letters, k=length))


def test_findings_and_redaction(spark):
    secrets = [made_up() for _ in range(12)]
    texts = [f'{prose(i, 30)} token = "{s}" {prose(i, 9)}' for i, s in enumerate(secrets)]
    texts += [f"{prose(i, 20)} card 98079157627{i:05d} {prose(i, 5)}" for i in range(10)]
    texts += [f"see example_value_number_{i} there" for i in range(5)]
    texts += [None, "", f"api_key={secrets[0]}", f'"{secrets[1]}"', secrets[2] + " " + secrets[2], "x" * 50_000 + " short"]
    docs = documents(spark, texts).selectExpr("*", "'x' as features", "'y' as secret", "0 as label", "1 as probability")
    found = scan_secrets(docs)
    rows = found.collect()
    kept = {r["secret"] for r in rows if r["is_secret"]}
    assert kept == set(secrets) and len(rows) == 12 + 10 + 5 + 4 + 1
    clean = {r["doc_id"]: r for r in redact(docs, found).collect()}
    assert len(clean) == len(texts) and clean[27]["text"] is None and clean[0]["features"] == "x"
    for i, text in enumerate(texts):
        expected = text
        for s in secrets:
            expected = expected and expected.replace(s, "[SECRET]")
        assert clean[i]["text"] == expected


def test_every_candidate_of_a_word(spark):
    """The credentials are random strings made up for the test."""
    named, first, second, *others = (made_up() for _ in range(12))
    texts = [f"export AWS_SECRET_ACCESS_KEY={named} {prose(1, 9)}", f'{prose(2, 9)} {{"token":"{first}","user":"ann","api_key":"{second}"}}']
    texts += [f'{prose(i, 30)} token = "{s}"' for i, s in enumerate(others)] + [f"{prose(i, 20)} card 98079157627{i:05d}" for i in range(10)]
    docs = documents(spark, texts)
    found = scan_secrets(docs)
    assert {r["secret"] for r in found.where("is_secret").collect()} == {named, first, second, *others}
    clean = {r["doc_id"]: r["text"] for r in redact(docs, found).collect()}
    assert clean[0] == texts[0].replace(named, "[SECRET]")
    assert clean[1] == texts[1].replace(first, "[SECRET]").replace(second, "[SECRET]")


def test_labelled_findings_decide(spark):
    texts = [f"id {made_up(20)} word" for _ in range(40)] + [f"note: {made_up(30)} word" for _ in range(40)]
    docs = documents(spark, texts)
    labelled = candidates(docs).selectExpr("*", "length > 25 as is_secret")
    rows = scan_secrets(docs, labelled=labelled).collect()
    assert all(r["is_secret"] == (len(r["secret"]) > 25) for r in rows) and len(rows) > 70
    assert scan_secrets(docs.where("false")).count() == 0


def test_every_planted_token(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    planted = docs.where(r"""text rlike '(?i)token\\W+=\\W+"[0-9a-f]{40}"'""").count()
    found = jobs.secret_findings(spark, small_dir).where("is_secret")
    assert found.select("doc_id").distinct().count() == planted > 0


def test_precision_and_recall_on_held_out_findings(spark):
    """Trained on some lines, judged on others with other made-up strings."""
    model = train_filter(labelled_findings(spark, labelled_lines(30, seed=1)))
    held_out = labelled_findings(spark, labelled_lines(20, seed=2))
    judged = model.judge(held_out).join(held_out.select("doc", "place", "secret", "is_secret"), ["doc", "place", "secret"]).collect()
    found = [r for r in judged if r["probability"] >= 0.5]
    right = sum(r["is_secret"] for r in found)
    assert right / len(found) > 0.95 and right / sum(r["is_secret"] for r in judged) > 0.95


def test_bearer_tokens_and_secrets_without_digits(spark):
    """The credentials are random strings made up for the test."""
    import string

    dotted = ".".join(made_up(n, string.ascii_letters + string.digits) for n in (20, 44, 43))
    letters = made_up(28, string.ascii_letters)
    texts = [f"{prose(1, 9)} Authorization: Bearer {dotted}", f'"client_secret": "{letters}"', f"{prose(2, 9)} unquestionableresponsibilities {prose(3, 9)}"]
    assert {r["secret"] for r in scan_secrets(documents(spark, texts)).where("is_secret").collect()} == {dotted, letters}
