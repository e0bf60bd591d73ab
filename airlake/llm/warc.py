"""Web archives (WARC 1.1): write captures of pages and assemble the captures of an archive.

A capture is several records: the response, or a revisit record in place of a payload that another
response holds already, requests, and metadata. They name each other as concurrent, in either direction.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm.common import stored

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in base 32, as archives write digests."""
    digest = F.sha1(F.encode(text, "UTF-8"))
    # Five hexadecimal digits are four of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _uuid(*parts: Column | str) -> Column:
    h = F.md5(F.concat_ws("/", *(p.cast("string") if isinstance(p, Column) else F.lit(p) for p in parts)))
    groups = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *groups), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in the value are percent-encoded."""
    clean = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def _record(kind: Column, fields: list[tuple[str, Column]], head: Column, payload: Column) -> Column:
    """A record without its last newline, which the text writer adds."""
    length = F.octet_length(head) + F.octet_length(payload)
    lines = [_field(name, value) for name, value in [("WARC-Type", kind), *fields, ("Content-Length", length)]]
    return F.concat(F.lit("WARC/1.1\r\n"), *lines, F.lit("\r\n"), head, payload, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, pages_per_file: int = 2000) -> None:
    """Write a capture of every row of ``pages`` (``page_id, url, html``) into gzip-compressed archives.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the greatest ``page_id``
    is written as a response, and the others as revisits that refer to it; smaller payloads are always
    written. A null ``html`` is an empty payload, and a null ``url`` leaves the address out. A page without
    ``page_id`` is a response, and rows that repeat are written each. ``folder`` must be new; a file holds at
    most ``pages_per_file`` pages.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"))
    same = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    rows = rows.join(same.where("n > 1").select("digest", "first"), "digest", "left")
    rows = rows.withColumns({"revisit": F.coalesce(F.col("page_id") < F.col("first"), F.lit(False)) & (F.octet_length("html") >= least_bytes), "id": _uuid(F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.col("digest")), "date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")})
    nothing = F.lit(None).cast("string")
    address, date = ("WARC-Target-URI", F.col("url")), ("WARC-Date", F.col("date"))
    main = _record(
        F.when(F.col("revisit"), "revisit").otherwise("response"),
        [
            ("WARC-Record-ID", F.col("id")),
            address,
            date,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            ("WARC-Profile", F.when(F.col("revisit"), _PROFILE)),
            ("WARC-Refers-To", F.when(F.col("revisit"), _uuid(F.col("first"), F.col("digest")))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n"), _field("Content-Length", F.octet_length("html")), F.lit("\r\n")),
        F.when(F.col("revisit"), "").otherwise(F.col("html")),
    )
    together = ("WARC-Concurrent-To", F.col("id"))
    path = F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://[^/?#]*([^#\s]*)", 1), F.lit(""))
    host = F.coalesce(F.regexp_extract("url", r"^[^:/?#]+://([^/?#\s]*)", 1), nothing)
    request = _record(
        F.lit("request"),
        [("WARC-Record-ID", _uuid(F.col("id"), "request")), together, address, date, ("Content-Type", F.lit("application/http; msgtype=request"))],
        F.concat(F.lit("GET "), F.when(path == "", "/").otherwise(path), F.lit(" HTTP/1.1\r\n"), _field("Host", host), F.lit("\r\n")),
        F.lit(""),
    )
    metadata = _record(
        F.lit("metadata"),
        [("WARC-Record-ID", _uuid(F.col("id"), "metadata")), together, address, date, ("Content-Type", F.lit("application/warc-fields"))],
        _field("page-id", F.col("page_id")),
        F.lit(""),
    )
    records = rows.select(F.explode(F.array(main, request, metadata)))
    records.write.option("maxRecordsPerFile", 3 * pages_per_file).option("compression", "gzip").text(folder)


def _fields(stream) -> dict[str, str]:
    """Header lines up to an empty one; names in lower case. Concurrent records, which may be several, are parted by spaces."""
    out = {}
    while line := stream.readline().strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        name, value = name.strip().lower(), value.strip()
        out[name] = f"{out[name]} {value}" if name == "warc-concurrent-to" and name in out else value
    return out


class _Unzipped(io.RawIOBase):
    """The bytes of a gzip file, of which all before a damaged place can be read."""

    def __init__(self, stream: io.BytesIO):
        self._file = gzip.GzipFile(fileobj=stream)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._file.read1(len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    stream = io.BytesIO(data)
    if data[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(_Unzipped(stream), 1 << 20)
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                fields = _fields(stream)
                length = fields.get("content-length", "")
                yield fields, stream.read(int(length) if length.isdecimal() else 0)
    except (EOFError, zlib.error, gzip.BadGzipFile):
        return  # the archive was cut off or is damaged from here on


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    kind = fields.get("warc-type", "").lower()
    row = {
        "record_type": kind,
        "record_id": fields.get("warc-record-id"),
        "concurrent_to": fields.get("warc-concurrent-to", "").split(),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
    }
    if kind in ("response", "revisit"):
        stream = io.BytesIO(block)
        row["http_status"] = stream.readline().decode("utf-8", "replace").strip()
        http = _fields(stream)
        payload = block[stream.tell() :]
        if kind == "response":
            row["payload_bytes"] = len(payload)
            row["payload_digest"] = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            row["payload"] = payload if with_payload else None
        else:
            row["payload_bytes"] = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
            row["payload_digest"] = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        row["block"] = block.decode("utf-8", "replace")
    return row


_COLUMNS = {
    "record_type": "string", "record_id": "string", "concurrent_to": "array<string>", "refers_to": "string", "url": "string", "date": "string",
    "http_status": "string", "payload_bytes": "long", "payload_digest": "string", "payload": "binary", "block": "string",
}
_ARROW = pa.schema([(n, {"string": pa.string(), "array<string>": pa.list_(pa.string()), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in _COLUMNS.items()])


def read_captures(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the archives in ``folder``, plain or gzip-compressed, into one row per capture.

    Returns ``record_id, record_type, refers_to, url, date, http_status, payload_bytes, payload_digest,
    payload`` of each response or revisit, and arrays with the blocks of its ``request`` and ``metadata`` records, null
    where the archive has none. Records belong together if one names the other as concurrent, or both name the same one. A revisit's size and digest are those its headers state. ``with_payload=False`` leaves
    the payload null, which spares moving it.

    A record whose length isn't a number has an empty block. Of a compressed archive that is cut off or damaged, the records
    before that place are read.
    """

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                rows, size = [], 0
                for fields, block in _records(data.as_buffer()):
                    rows.append(_row(fields, block, with_payload))
                    size += len(block)
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, _ARROW)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _ARROW)

    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInArrow(parse, ", ".join(f"{n} {t}" for n, t in _COLUMNS.items()))
    captures = records.where("record_type in ('response', 'revisit')")
    event = F.explode(F.array_compact(F.array_append("concurrent_to", F.col("record_id")))).alias("event")
    others = records.where("record_type in ('request', 'metadata')").select(event, F.struct("record_type", "record_id", "block").alias("other"))
    others = others.groupBy("event").agg(F.collect_set("other").alias("others"))
    beside = captures.select("record_id", event).distinct().join(others, "event").groupBy("record_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("others")))).alias("others"))

    def blocks(kind: str) -> Column:
        found = F.transform(F.filter("others", lambda x: x["record_type"] == kind), lambda x: x["block"])
        return F.when(F.size(found) > 0, found).alias(kind)

    beside = beside.select("record_id", blocks("request"), blocks("metadata"))
    return captures.drop("concurrent_to", "block").join(beside, "record_id", "left")


def archived_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages``, read the archives back and tell what became of each page.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to``; the last is the ``page_id`` of the response
    that a revisit refers to.
    """
    write_archives(pages, folder, least_bytes)
    page = F.regexp_extract(F.array_join("metadata", "\n"), r"page-id: (-?\d+)", 1)
    captures = read_captures(pages.sparkSession, folder, with_payload=False).withColumn("page_id", F.when(page != "", page).cast("long"))
    captures = stored(captures.select("record_id", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
    responses = captures.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(F.max("page_id").alias("response"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    # Responses refer to nothing and need no partner.
    revisits = captures.where("refers_to is not null").join(responses, "refers_to", "left").select(*columns, F.col("response").alias("refers_to"))
    return captures.where("refers_to is null").select(*columns, F.lit(None).cast("long").alias("refers_to")).unionByName(revisits)
