"""Archives read back as written, and damaged ones told apart."""

import glob
import gzip
import os

from bizlist.llm.warc import chunked, payload_digest, read_archives, read_records, unchunked, write_archives


def pages(spark, htmls):
    return spark.createDataFrame([(i, f"http://example.org/ a/{i}", h) for i, h in enumerate(htmls)], "page_id long, url string, html string")


def test_round_trip(spark, scratch_dir):
    htmls = ["<p>one</p>", None, "", "a\r\n\r\nWARC/1.1\r\n\r\nb\r\n\r\n", "\r\n\r\n", "é" * 100_000, "x" * 32_768, "<p>one</p>", "\n", "é" * 100_000, "<p>one</p>", "y\x00z"]
    folder = os.path.join(scratch_dir, "archives")
    write_archives(pages(spark, htmls).repartition(3).selectExpr("*", "'x' as payload", "'y' as page", "1 as response"), folder)
    got = {r["record_id"]: r for r in read_archives(spark, folder).collect()}
    assert len(got) == len(htmls)
    last = {h or "": i for i, h in enumerate(htmls)}
    for i, html in enumerate(htmls):
        row, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        assert row["payload_digest"] == payload_digest(payload)
        if last[html or ""] == i:
            assert (row["record_type"], row["refers_to"], bytes(row["payload"])) == ("response", None, payload)
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", f"<urn:page:{last[html or '']}>", None)
    kinds = [r["record_type"] for r in read_records(spark, folder).collect()]
    assert kinds.count("continuation") == 7


def test_segments_that_end_in_a_line_end(spark, scratch_dir):
    htmls = ["<p>some line</p>\r\n" * n for n in (40, 90, 200)] + ["\r\n" * 700, "<p>last</p>", "<p>last</p>"]
    for size in (501, 502):  # one of them cuts the last but one page after line ends
        folder = os.path.join(scratch_dir, f"archives-{size}")
        write_archives(pages(spark, htmls).coalesce(1), folder, segment_bytes=size)
        assert any(bytes(r["block"]).endswith(b"\r\n") for r in read_records(spark, folder).where("segment = 2").collect())
        got = {r["record_id"]: r["payload"] for r in read_archives(spark, folder).collect()}
        assert [got[f"<urn:page:{i}>"] for i in range(6)] == [*(h.encode() for h in htmls[:4]), None, b"<p>last</p>"]


def test_damaged_archives(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    write_archives(pages(spark, ["a" * 3000, "b" * 3000, "c" * 500]).coalesce(1), folder, segment_bytes=1000)
    (path,) = glob.glob(f"{folder}/*.gz")
    records = gzip.open(path).read().split(b"WARC/1.1\r\n")[1:]
    lost = [r for r in records if b"<urn:page:0:2>" not in r]
    damaged = os.path.join(scratch_dir, "damaged")
    os.mkdir(damaged)
    with gzip.open(f"{damaged}/one.gz", "wb") as out:
        out.write(b"".join(b"WARC/1.1\r\n" + r for r in lost)[:-300])
    got = {r["record_id"]: r["payload"] for r in read_archives(spark, damaged).collect()}
    assert got["<urn:page:0>"] is None and got["<urn:page:2>"] is None
    assert bytes(got["<urn:page:1>"]) == b"b" * 3000


def test_no_pages_and_framing(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "archives")
    write_archives(pages(spark, ["a"]).where("false"), folder)
    assert read_archives(spark, folder).count() == 0
    for body in (b"", b"a", b"\r\n" * 9000, bytes(range(256)) * 99):
        assert unchunked(chunked(body)) == body
        assert unchunked(chunked(body)[:-4]) is None
    assert unchunked(b"5;x=1\r\nhello\r\n0\r\n\r\n") == b"hello" and unchunked(b"zz\r\n") is None
