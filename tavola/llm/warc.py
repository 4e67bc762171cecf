"""Write web pages to WARC archives and read them back, long records in segments.

Archives are written and read by Spark, so they can lie in any store that it reaches.  A
record longer than a segment goes on in continuation records, which may end up in any
archive.  Reading brings them together by the record they continue.
"""

from __future__ import annotations

import gzip
import io
import re
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from uuid import uuid4

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.session import checkpoint_dir, cut_lineage

#: Bytes of a record's block beyond which it is continued in another record.
SEGMENT_BYTES = 64 << 10
#: Bytes of records, uncompressed, after which a new archive begins.
ARCHIVE_BYTES = 16 << 20
#: Bytes of a chunk of the HTTP body.
CHUNK_BYTES = 16 << 10

_END = b"\r\n\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = ("record_id string, type string, uri string, refers_to string, payload_digest string, "
           "origin_id string, segment int, total_length long, block binary")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def _chunked(payload: bytes) -> bytes:
    chunks = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""])


def dechunked(body: bytes) -> bytes:
    """The content of a body in chunked transfer framing; extensions and trailers are skipped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < end + 2 + size:
            raise ValueError("the last chunk is cut off")
        parts.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(block: bytes, **fields: object) -> bytes:
    lines = [f"{k.replace('_', '-')}: {v}" for k, v in fields.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode("utf-8", "replace") + _END + block


def _records(row, date: str) -> Iterator[bytes]:
    payload = row.payload or b""
    uri = re.sub(r"\s", lambda m: f"%{ord(m[0]) % 256:02X}", row.uri or "about:blank")
    fields = {"WARC_Date": date, "WARC_Target_URI": uri, "WARC_Payload_Digest": f"sha1:{digest(payload)}",
              "Content_Type": "application/http;msgtype=response"}
    if row.refers_to is not None:
        yield _record(_HTTP, WARC_Type="revisit", WARC_Record_ID=f"<{row.record_id}>", WARC_Profile=_PROFILE,
                      WARC_Refers_To=f"<{row.refers_to}>", **fields)
        return
    block = _HTTP + _chunked(payload)
    segments = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    yield _record(segments[0], WARC_Type="response", WARC_Record_ID=f"<{row.record_id}>",
                  WARC_Segment_Number=1 if len(segments) > 1 else None, **fields)
    for n, segment in enumerate(segments[1:], 2):
        yield _record(segment, WARC_Type="continuation", WARC_Record_ID=f"<{row.record_id}:{n}>", WARC_Date=date,
                      WARC_Segment_Origin_ID=f"<{row.record_id}>", WARC_Segment_Number=n,
                      WARC_Segment_Total_Length=len(block) if n == len(segments) else None)


def write_archives(pages: DataFrame, path: str, date: str | None = None) -> None:
    """Write ``pages`` (``record_id``, ``uri``, ``payload`` binary, ``refers_to``) to archives in ``path``.

    ``record_id`` must be a different URI in each row.  A row with ``refers_to`` becomes a
    revisit of that record and stores no payload.  A null payload is empty.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            for row in batch.itertuples():
                for record in _records(row, date):
                    held.append(record)
                    size += len(record)
                    if size >= ARCHIVE_BYTES:
                        yield pd.DataFrame({"archive": [_END.join(held)]})
                        held, size = [], 0
        if held:
            yield pd.DataFrame({"archive": [_END.join(held)]})

    # Spark writes a string's bytes as they are, and the line separator that ends a record.
    (pages.select("record_id", "uri", "payload", "refers_to").mapInPandas(archives, "archive binary")
     .select(F.col("archive").cast("string")).write.option("lineSep", _END.decode()).option("maxRecordsPerFile", 1)
     .option("compression", "gzip").text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, plain or compressed as a whole or by record."""
    raw = io.BytesIO(content)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        named = lambda name: fields[name].strip("<>") if name in fields else None
        number = lambda name: int(fields[name]) if name in fields else None
        yield {"record_id": named("warc-record-id"), "type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
               "refers_to": named("warc-refers-to"), "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
               "origin_id": named("warc-segment-origin-id"), "segment": number("warc-segment-number"),
               "total_length": number("warc-segment-total-length"), "block": stream.read(int(fields["content-length"]))}


def _parsed(spark: SparkSession, path: str, segmented: bool) -> DataFrame:
    names = [f.split()[0] for f in _RECORD.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = [r for r in parse_archive(content) if (r["segment"] is not None) == segmented]
                if rows:
                    yield pd.DataFrame(rows, columns=names).astype({"segment": "Int32", "total_length": "Int64"})

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(parse, _RECORD)


def payload_of(segments: list[bytes], total_length: int) -> bytes | None:
    """The payload in a record's segments; null if any of it is missing (a length of -1 isn't checked)."""
    block = b"".join(segments)
    if total_length not in (-1, len(block)):
        return None
    head, found, body = block.partition(_END)
    if not found or not head.startswith(b"HTTP/"):
        return block
    if not body or not re.search(rb"(?im)^transfer-encoding:.*chunked", head):
        return body
    try:
        return dechunked(body)
    except ValueError:
        return None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records in the archives of ``path`` with their payload, segments joined.

    Returns ``record_id``, ``type``, ``uri``, ``refers_to``, ``payload_digest`` and
    ``payload``: the HTTP body without transfer framing, or the block of other records.  It
    is null where segments are missing, that is where the joined length isn't the stated one.
    Only segmented records are shuffled; one task holds all segments of a record, no more.
    """
    fields = ["type", "uri", "refers_to", "payload_digest"]
    whole = _parsed(spark, path, False).select("record_id", *fields, F.array("block").alias("blocks"),
                                                       F.lit(-1).cast("long").alias("total_length"))
    segments = _parsed(spark, path, True).withColumn("record_id", F.coalesce("origin_id", "record_id"))
    joined = segments.groupBy("record_id").agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(f))).alias(f) for f in fields],
        F.array_sort(F.collect_list(F.struct("segment", "block")))["block"].alias("blocks"),
        F.coalesce(F.max("total_length"), F.lit(-2)).alias("total_length"))

    @F.pandas_udf("binary")
    def payload(blocks: pd.Series, total: pd.Series) -> pd.Series:
        return pd.Series([payload_of(b, t) for b, t in zip(blocks, total)], dtype=object)

    return whole.unionByName(joined).select("record_id", *fields, payload("blocks", "total_length").alias("payload"))


def _first_with_payload(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id``, ``record_id``, ``payload``) with ``refers_to`` where a smaller page id has the same payload."""
    key = pages.withColumn("sha", F.sha1("payload"))
    first = F.min(F.struct(F.col("page_id").isNull().alias("anonymous"), "page_id", "record_id"))["record_id"]
    repeated = (key.groupBy("sha").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1").select("sha", "first"))
    return (key.join(repeated, "sha", "left")
            .withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first"))).drop("sha", "first"))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and tell what each page's record holds.

    Pages with equal payloads are stored once, by the smallest page id; the others revisit
    it.  Rows that repeat a page id get records of their own.  A null id ranks last.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select(
        "page_id", F.col("url").alias("uri"), F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
        F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"),
                 F.monotonically_increasing_id()).alias("record_id"))
    path = f"{checkpoint_dir(spark)}/archives-{uuid4()}"
    write_archives(_first_with_payload(pages), path)
    records = cut_lineage(read_archives(spark, path).select(
        "record_id", "type", "refers_to", "payload_digest", F.octet_length("payload").cast("long").alias("n")))
    origins = records.where("type = 'response'").select(F.col("record_id").alias("origin"), F.col("n").alias("full"))
    page = lambda record: F.split(record, ":")[2].try_cast("long")
    return records.join(origins, records.refers_to == origins.origin, "left").select(
        page(F.col("record_id")).alias("page_id"), F.when(F.col("type") == "revisit", F.col("full")).otherwise(F.col("n")).alias("payload_bytes"),
        "payload_digest", F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"))
