"""Web pages written to WARC archives, and archives read back.

A page is stored as an HTTP response in chunked transfer framing.  Responses
over ``segment_bytes`` are cut into a first record and continuation records,
so that no reader holds a large page at once.  Reading groups the
continuations by the record they continue, orders them by segment number,
verifies the total length and removes the framing.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import materialize

_END = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = "record_id string, record_type string, target_uri string, origin_id string, segment int, total_length long, refers_to string, payload_digest string, block binary"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = 8192) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i : i + size] for i in range(0, len(payload), size)]
    return b"".join([b"%x\r\n%b\r\n" % (len(p), p) for p in parts] + [b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes | None:
    """The payload of a framed body; None if the framing is broken."""
    parts, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:line].split(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size + 2
        if body[at - 2 : at] != b"\r\n":
            return None
    return None


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n%b\r\n%b" % (head.encode(), block)


def page_records(page: object, url: str | None, payload: bytes, response: object, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each.
    ``response``: the page that this one repeats, if any."""
    name = f"<urn:page:{page}>" if page is not None else f"<{uuid4().urn}>"
    uri = "".join((url or "").split()) or None
    shared = {"WARC-Date": date, "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}"}
    if response is not None:
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": name, "WARC-Refers-To": f"<urn:page:{response}>", "WARC-Profile": _REVISIT_PROFILE}
        yield _record(fields | shared | {"Content-Length": 0}, b"")
        return
    block = _HTTP_HEAD + chunked(payload)
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        fields = {"WARC-Type": "response", "WARC-Record-ID": name, "Content-Type": "application/http; msgtype=response"}
        if number > 1:
            last = len(block) if number == len(parts) else None
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{name[:-1]}:{number}>", "WARC-Segment-Origin-ID": name, "WARC-Segment-Total-Length": last}
        segment = number if len(parts) > 1 else None
        yield _record(fields | shared | {"WARC-Segment-Number": segment, "Content-Length": len(part)}, part)


def repeated_pages(pages: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """``page, response``: pages whose payload, of at least ``min_bytes``, a
    page with a larger key has too, and the largest such key."""
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    digests = materialize(pages.where(F.length(body) >= min_bytes).select(F.col(key).alias("page"), F.sha1(body).alias("digest")), "page-digests")
    largest = digests.groupBy("digest").agg(F.max("page").alias("response"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return digests.join(materialize(largest, "repeated-payloads"), "digest").where("page < response").select("page", "response")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html", segment_bytes: int = 32_768, min_revisit_bytes: int = 0) -> None:
    """Writes gzipped WARC files, one for each task, to the new ``folder``.

    Of pages with the same payload the one with the largest key is a response
    and the others refer to it.  A null payload counts as empty.  Keys
    are unique; a page without one gets a record of its own under a new name,
    and neither refers to others nor is referred to.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = [r for row in zip(*(c.to_pylist() for c in batch.columns)) for r in page_records(*row, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    repeated = materialize(repeated_pages(pages, key, payload, min_revisit_bytes), "repeated-pages")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b"")).alias("payload")
    rows = pages.select(F.col(key).alias("page"), F.col(url).alias("url"), body).join(repeated, "page", "left")
    records = rows.select("page", "url", "payload", "response").mapInArrow(build, "record binary")
    # The blank lines that end a record are the line separator.
    records.select(F.col("record").cast("string")).write.text(folder, compression="gzip", lineSep=_END.decode())


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the pieces between blank lines, in the order of the file.

    The pieces are joined again and cut at the declared lengths, as a block
    may end in a line end that looks like part of the blank lines after it.
    """
    names = [c.split()[0] for c in _RECORD.split(", ")]
    types = [pa.string()] * 4 + [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    fields: dict[str, str] | None = None
    held, source = bytearray(), None

    def row(fields: dict[str, str], block: bytes) -> tuple:
        number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        texts = (fields.get(f"warc-{n}") for n in ("record-id", "type", "target-uri", "segment-origin-id"))
        return *texts, number and int(number), total and int(total), fields.get("warc-refers-to"), digest, block

    def whole() -> Iterator[tuple]:
        """Takes the records off ``held`` that are there to their end."""
        nonlocal fields
        while True:
            if fields is None:
                del held[: len(held) - len(held.lstrip(b"\r\n"))]
                end = held.find(_END)
                if end < 0:
                    return
                fields = _fields(bytes(held[:end]))
                del held[: end + len(_END)]
            size = int(fields.get("content-length", 0))
            if len(held) < size:
                return
            yield row(fields, bytes(held[:size]))
            del held[:size]
            fields = None

    def rest() -> Iterator[tuple]:
        """What a cut-off file left open ends with it."""
        nonlocal fields
        if fields is not None or held:
            yield row(fields, bytes(held)) if fields is not None else row(_fields(bytes(held)), b"")
        fields = None
        held.clear()

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(names), types)], names=names)

    for batch in batches:
        rows = []
        for path, piece in zip(batch.column("path").to_pylist(), batch.column("piece").to_pylist()):
            if path != source:
                rows += rest()
                source = path
            else:
                held += _END
            held += piece
            rows += whole()
        yield table(rows)
    yield table(list(rest()))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The single records of gzipped WARC files, as they are stored."""
    pieces = spark.read.text(folder, lineSep=_END.decode())
    return pieces.select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("piece")).mapInArrow(_parse, _RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``record_id, record_type, target_uri, refers_to, payload_digest,
    payload`` of the responses and revisits in ``folder``.

    ``payload`` is null for revisits, and for responses of which a segment is
    missing, the length or digest is wrong, or the framing is broken.
    """

    @F.pandas_udf("binary")
    def assemble(parts: pd.Series, totals: pd.Series, digests: pd.Series) -> pd.Series:
        payloads = []
        for segments, total, digest in zip(parts, totals, digests):
            segments = sorted((s["segment"], s["block"]) for s in segments)
            response = b"".join([block for _, block in segments])
            whole = [n for n, _ in segments] == list(range(1, len(segments) + 1)) and len(response) == total
            head, _, body = response.partition(_END)
            payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            payloads.append(payload if whole and payload is not None and digest in (None, payload_digest(payload)) else None)
        return pd.Series(payloads, dtype=object)

    about = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest"]
    records = read_records(spark, folder)
    single = records.where("segment is null and record_type = 'response'").select(
        *about, F.array(F.struct(F.lit(1).alias("segment"), "block")).alias("parts"), F.length("block").cast("long").alias("total")
    )
    segments = records.where("segment is not null").withColumn("origin", F.coalesce("origin_id", "record_id"))
    first = F.col("segment") == 1
    joined = segments.groupBy("origin").agg(
        *(F.max(F.when(first, F.col(c))).alias(c) for c in about), F.collect_list(F.struct("segment", "block")).alias("parts"), F.max("total_length").alias("total")
    )
    responses = single.union(joined.select(*about, "parts", "total")).select(*about, assemble("parts", "total", "payload_digest").alias("payload"))
    revisits = records.where("record_type = 'revisit'").select(*about, F.lit(None).cast("binary").alias("payload"))
    return responses.union(revisits)
