"""Read and write web pages as WARC 1.1 archives, with one gzip member per record for random access by offset."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackloom.llm.frames import shuffle_hash_join
from trackloom.session import scratch
from trackloom.sources.versions import publish

UNKNOWN_URL = "about:blank"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": "int64",
        "url": "string",
        "date": "string",
        "record_type": "string",
        "refers_to": "int64",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "file": "string",
        "offset": "int64",
        "length": "int64",
        "payload": "binary",
    }
)
_ROW_BATCH_SIZE = 256
_INFLATE_BYTES = 1 << 14


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 5000,
) -> str:
    """Publish one record per page `(page_id, url, html)` as the next version of `path`, and return its directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response,
    and the others as revisits that refer to it. Spark's text writer commits the files, so task retries leave no
    duplicates on any file system. The files are named `part-*.txt`, but they are ordinary `.warc.gz` files.

    Null HTML is written as an empty payload, and a null URL as `UNKNOWN_URL`. The date is the `fetched_at` timestamp,
    or `UNKNOWN_DATE` if that is null or absent. Duplicate rows each get a record, and a page with a null id is always
    a response. Other columns are ignored. Empty input produces no records.
    """
    spark = pages.sparkSession
    seconds_expr = (
        "unix_seconds(try_cast(fetched_at AS timestamp))"
        if "fetched_at" in pages.columns
        else "NULL"
    )
    timestamp_expr = f"timestampadd(SECOND, {seconds_expr}, TIMESTAMP_NTZ '1970-01-01')"
    captures = pages.selectExpr(
        "bigint(page_id) AS page_id",
        f"binary(coalesce(url, '{UNKNOWN_URL}')) AS url",
        f"""coalesce(date_format({timestamp_expr}, "yyyy-MM-dd'T'HH:mm:ss'Z'"), '{UNKNOWN_DATE}') AS date""",
        "binary(coalesce(html, '')) AS payload",
    ).selectExpr(
        "struct(page_id, url, date) AS capture",
        "payload",
        "unhex(sha1(payload)) AS digest",
    )

    large_by_digest = captures.where(f"length(payload) >= {min_revisit_bytes}").groupBy(
        "digest"
    )
    originals = large_by_digest.agg(
        F.max("capture").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    with scratch(spark) as materialize:
        original_expr = (
            "if(capture.page_id < original.page_id, original, NULL) AS original"
        )
        records = shuffle_hash_join(
            captures, materialize(originals), "digest", "left"
        ).selectExpr(*captures.columns, original_expr)
        members = records.mapInArrow(_gzip_member_batches, "member binary").select(
            F.col("member").cast("string")
        )
        writer = members.write.format("text").options(
            lineSep="\0", maxRecordsPerFile=records_per_file
        )
        return publish(spark, writer.option("compression", "none"), path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the archives in `path` into one row per response or revisit, with its `file`, `offset` and `length`.

    `payload_bytes` and the hexadecimal `payload_digest` describe the full payload. A revisit has a null `payload`
    and the page id of its response in `refers_to`. A response with a digest mismatch or a truncated file
    fails the job. Each task holds one file in memory at a time.
    """
    schema = (
        _RECORD_SCHEMA
        if payloads
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("payload"))
    )

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                captures = (
                    capture | {"file": file, "offset": offset, "length": length}
                    for offset, length, record in inflate_members(
                        memoryview(content.as_buffer())
                    )
                    if (capture := parse_record(record))
                )
                for chunk in batched(captures, _ROW_BATCH_SIZE):
                    yield pa.RecordBatch.from_pylist(list(chunk), schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(parse_archives, from_arrow_schema(schema))


def format_record(
    capture: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    """Serialize a response record, or a revisit of `original` that keeps the HTTP header and omits the payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_header.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _uri(capture),
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Date": original["date"],
            "WARC-Refers-To-Target-URI": _uri(original),
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict | None:
    """Parse a WARC record into a dict, or return None if it is neither a response nor a revisit."""
    fields, body = _split_header(record)
    if fields["warc-type"] not in ("response", "revisit"):
        return None
    http_headers, payload = _split_header(body[: int(fields["content-length"])])
    algorithm, _, encoded_digest = fields.get("warc-payload-digest", "").partition(":")
    digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
    if fields["warc-type"] == "revisit":
        size = _parse_optional_int(http_headers.get("content-length"))
        payload = None
    else:
        expected_digest = digest
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of record {fields['warc-record-id']} does not match its digest"
            )
    return {
        "page_id": _parse_optional_int(fields.get("warc-page-id")),
        "url": fields["warc-target-uri"],
        "date": fields["warc-date"],
        "record_type": fields["warc-type"],
        "refers_to": _parse_optional_int(fields.get("warc-refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def inflate_members(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each non-empty gzip member."""
    offset = 0
    while offset < len(archive):
        decompressor = zlib.decompressobj(wbits=31)
        parts = []
        end = offset
        while not decompressor.eof:
            if not len(chunk := archive[end : end + _INFLATE_BYTES]):
                raise ValueError(
                    f"the archive is cut off in the record at offset {offset}"
                )
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        if any(parts):
            yield offset, end - offset, b"".join(parts)
        offset = end


def _gzip_member_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            rows = batch.slice(start, _ROW_BATCH_SIZE).to_pylist()
            yield pa.record_batch(
                {
                    "member": [
                        _gzip_without_trailing_zero(format_record(**row))
                        for row in rows
                    ]
                }
            )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Gzip a record and strip the trailing zero byte, which the text writer restores as its line separator.

    A gzip member ends with the most significant byte of its uncompressed size. That byte is non-zero for records of
    16 MB or more, so an empty member is appended to supply the trailing zero.
    """
    member = gzip.compress(record, compresslevel=4, mtime=0)
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _uri(capture: dict) -> str:
    return quote(capture["url"], safe=string.punctuation)


def _record_id(capture: dict, digest: bytes) -> str:
    name = f"{_uri(capture)} {capture['date']} {capture['page_id']} {digest.hex()}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_optional_int(text: str | None) -> int | None:
    return None if text is None else int(text)
