"""Write crawled pages as WARC archives, read archives, and assemble captures.

A crawler leaves several records per visit: the request, the response and
metadata. They name one another by ``WARC-Concurrent-To``, and
lie anywhere in the archives. :func:`assemble_captures` joins them into one nested row
per visit. A page whose payload was already stored is a ``revisit`` record,
which refers to the stored response and holds no payload of its own.

Archives are written by Spark's text writer, whose line separator is what ends
a WARC record; so they reach any storage that Spark can write to, and a lost
task leaves no half-written file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: Keeps archives, which are read one by one, to about 100 MB.
PAGES_PER_ARCHIVE = 10_000

RECORDS = (
    "record_id STRING, record_type STRING, concurrent_to STRING, refers_to STRING, target_uri STRING, date STRING, "
    "declared_digest STRING, payload_digest STRING, payload_bytes BIGINT, payload BINARY"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of ``data`` in upper-case base32, as WARC digests are written."""
    chunks = [
        F.lpad(F.conv(F.substring(F.sha1(data), 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)
    ]  # 20 bits each
    return F.translate(F.concat(*chunks), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str, page_id: Column) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(kind), page_id.cast("string")).cast("binary"))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record without what ends it. Headers without a value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    given = [("WARC-Type", kind), ("WARC-Record-ID", record_id), *headers, ("Content-Length", F.octet_length(block))]
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string")) for name, value in given]
    return F.concat(F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(_END), block)


def write_archives(pages: DataFrame, folder: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write request, response and metadata records for each row of ``pages``
    (page_id, url, html) to gzipped archives in ``folder``, which must be new.

    Of pages with equal html of at least ``min_revisit_bytes`` bytes, the one
    with the largest id is a response, the others revisit it. Null html counts as
    empty; a null url leaves its header out. ``date`` is the time of the crawl.
    """
    url = F.regexp_replace("url", r"[\r\n]", "")
    pages = pages.select(F.col("page_id").cast("bigint"), url.alias("url"), F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    repeated = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(repeated, "digest", "left")

    page_id, digest = F.col("page_id"), F.concat(F.lit("sha1:"), "digest")
    revisit = F.coalesce(F.col("stored") > F.coalesce("page_id", F.col("stored") - 1), F.lit(False))
    own = _record_id("response", page_id)
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    response = _record(
        F.when(revisit, "revisit").otherwise("response"),
        own,
        [
            *common,
            ("WARC-Payload-Digest", digest),
            ("WARC-Refers-To", F.when(revisit, _record_id("response", F.col("stored")))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http;msgtype=response")),
        ],
        F.concat(F.lit(_HTTP), F.when(revisit, "").otherwise(F.col("html"))),
    )
    path = F.coalesce(F.regexp_extract("url", r"^\w+://[^/]*(/.*)$", 1), F.lit("/"))
    host = F.coalesce(F.regexp_extract("url", r"^\w+://([^/]*)", 1), F.lit(""))
    linked = [*common, ("WARC-Concurrent-To", own)]
    request = _record(
        "request",
        _record_id("request", page_id),
        [*linked, ("Content-Type", F.lit("application/http;msgtype=request"))],
        F.concat(F.lit("GET "), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit(_END)),
    )
    stored = F.when(revisit, F.concat(F.lit("stored-page-id: "), F.col("stored").cast("string")))
    fields = F.concat_ws(
        "\r\n",
        F.concat(F.lit("page-id: "), page_id.cast("string")),
        F.concat(F.lit("payload-bytes: "), F.octet_length("html").cast("string")),
        stored,
    )
    metadata = _record(
        "metadata", _record_id("metadata", page_id), [*linked, ("Content-Type", F.lit("application/warc-fields"))], fields
    )
    records = pages.select(F.explode(F.array(request, response, metadata)).alias("value"))
    writer = records.write.option("lineSep", _END).option("compression", "gzip")
    writer.option("maxRecordsPerFile", 3 * PAGES_PER_ARCHIVE).text(folder)


def _parse(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record."""
    while line := archive.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := archive.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, archive.read(int(headers.get("content-length", 0)))


def _row(headers: dict[str, str], block: bytes, with_payload: bool) -> tuple:
    payload = block
    if headers.get("content-type", "").startswith("application/http"):
        payload = block.partition(b"\r\n\r\n")[2]
    kind = headers.get("warc-type")
    return (
        headers.get("warc-record-id"),
        kind,
        headers.get("warc-concurrent-to"),
        headers.get("warc-refers-to"),
        headers.get("warc-target-uri"),
        headers.get("warc-date"),
        headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
        base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        len(payload),
        payload if with_payload or kind not in ("response", "resource") else None,
    )


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per WARC record below ``folder``, gzipped or not.

    An archive is read as a whole by one task, so archives should be well below
    the memory of a worker. Payload digests and sizes are taken from the
    payloads themselves. Without ``with_payload`` those of responses are then let go.
    """
    schema = spark.createDataFrame([], RECORDS).schema
    names, kinds = schema.names, [pa.string()] * 8 + [pa.int64(), pa.binary()]

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                data = content.as_buffer()
                raw = io.BytesIO(data)
                archive = gzip.GzipFile(fileobj=raw) if data[:2].to_pybytes() == b"\x1f\x8b" else raw
                rows, held = [], 0
                for headers, block in _parse(archive):
                    rows.append(_row(headers, block, with_payload))
                    held += len(block) if with_payload else 0
                    if held > 1 << 24 or len(rows) == 5000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    files = spark.read.format("binaryFile").load(folder).select("content")
    return files.mapInArrow(records, schema)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture, with nested ``response``, ``request`` and ``metadata``.

    A request or metadata record belongs to the response, resource or revisit
    that its concurrent-to header names. Of several that name the same one, that with
    the smallest id is nested. The others, and records that name none that is
    there, get rows of their own with a null response, so none is lost.
    """
    whole = F.struct(*records.columns)
    main = records.where("record_type IN ('response', 'revisit', 'resource')").select("record_id", whole.alias("response"))
    attached = records.where("record_type IN ('request', 'metadata')").select("record_id", "record_type", "concurrent_to", whole.alias("part"))
    chosen = attached.where("concurrent_to IS NOT NULL").groupBy("concurrent_to")
    chosen = chosen.agg(
        *(F.min(F.when(F.col("record_type") == kind, F.col("part"))).alias(kind) for kind in ("request", "metadata"))
    )
    captures = main.join(chosen, F.col("record_id") == F.col("concurrent_to"), "left").select("response", "request", "metadata")
    nested = captures.select(F.explode(F.array("request.record_id", "metadata.record_id")).alias("nested_id")).distinct()
    others = attached.join(nested, F.col("record_id") == F.col("nested_id"), "left_anti")
    empty = F.lit(None).cast(captures.schema["response"].dataType)
    return captures.unionByName(
        others.select(
            empty.alias("response"),
            F.when(F.col("record_type") == "request", F.col("part")).alias("request"),
            F.when(F.col("record_type") == "metadata", F.col("part")).alias("metadata"),
        )
    )


def metadata_field(name: str) -> Column:
    """A field of the metadata record of assembled captures."""
    found = F.regexp_extract(F.col("metadata.payload").cast("string"), rf"(?m)^{name}: (.*?)\r?$", 1)
    return F.nullif(found, F.lit(""))
