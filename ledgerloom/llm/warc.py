"""Write and read WARC 1.1 archives, deduplicating repeated payloads with revisit records.

Each record is a separate gzip member, so a capture can be fetched by file, offset and length.
Files are written through Spark's committer, so failed or retried tasks leave no extra output.
"""

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.steps import saved, write_with_shuffle_cleanup
from ledgerloom.sources.folders import Folder

EXTENSION = ".warc.gz"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:invalid"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
_ROWS_PER_STEP = 512
_INFLATE_STEP = 8192
_CAPTURES_SCHEMA = (
    "page_id BIGINT, url STRING, date STRING, record_type STRING, payload_bytes BIGINT,"
    " payload_digest STRING, refers_to BIGINT, file STRING, offset BIGINT, length BIGINT"
)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    records_per_file: int = 10_000,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among identical payloads of at least ``min_revisit_bytes``, rows with the largest id (including
    ties) are written as responses and the rest as revisits. A null id sorts lowest, null ``html``
    is treated as empty, a null ``url`` becomes ``UNKNOWN_URL``, and a missing timestamp becomes
    ``UNKNOWN_DATE``. Invalid URL characters are percent-encoded. Other columns are ignored.
    """
    date = F.lit(UNKNOWN_DATE)
    if fetched_at is not None:
        fetched_at_utc = F.convert_timezone(None, F.lit("UTC"), fetched_at)
        date = F.coalesce(
            F.date_format(fetched_at_utc, "yyyy-MM-dd'T'HH:mm:ss'Z'"), date
        )
    url = F.coalesce("url", F.lit(UNKNOWN_URL))
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        F.struct("page_id", url.alias("url"), date.alias("date")).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    originals = saved(
        records.where(F.length("payload") >= min_revisit_bytes)
        .select("digest", "page")
        .groupBy("digest")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = ~F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    members = (
        records.join(originals, "digest", "left")
        .withColumn("original", F.when(is_revisit, F.col("original")))
        .select("page", "payload", "digest", "original")
        .mapInArrow(_encode_gzip_members, "member BINARY")
    )
    # The text writer passes bytes through; lineSep restores the NUL _encode_gzip_members stripped.
    writer = members.select(F.col("member").cast("string")).write.format("text")
    writer = writer.options(
        lineSep="\0", compression="none", maxRecordsPerFile=records_per_file
    )
    write_with_shuffle_cleanup(pages.sparkSession, writer, path)
    for part in Folder(pages.sparkSession, path).find("part-*.txt"):
        Folder(pages.sparkSession, part).move_to(part.removesuffix(".txt") + EXTENSION)


def read_archives(
    spark: SparkSession, path: str, with_payload: bool = False
) -> DataFrame:
    """Return one row per response or revisit record in a directory's archives, if it has any.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full payload, even for a
    revisit. A revisit has a null ``payload``, and its ``refers_to`` holds the response's page id.
    A truncated file or a payload digest mismatch fails the job.
    """
    schema = StructType.fromDDL(
        _CAPTURES_SCHEMA + (", payload BINARY" if with_payload else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_name, content in zip(*batch.columns):
                captures = _parse_captures(
                    file_name.as_py(), memoryview(content.as_buffer())
                )
                while chunk := list(islice(captures, _ROWS_PER_STEP)):
                    yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{EXTENSION}")
        .load(path)
    )
    return files.select("_metadata.file_name", "content").mapInArrow(
        parse_batches, schema
    )


def _encode_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each row as a gzip member and strip the trailing NUL byte.

    Very large records end in a nonzero byte, so an empty member is appended to them first.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_STEP):
            members = []
            for row in batch.slice(start, _ROWS_PER_STEP).to_pylist():
                member = gzip.compress(
                    _serialize_record(**row), compresslevel=1, mtime=0
                )
                if member[-1]:
                    member += gzip.compress(b"", mtime=0)
                members.append(member[:-1])
            yield pa.record_batch({"member": members})


def _record_id(page: dict, digest: bytes) -> str:
    name = f"{page['page_id']} {page['date']} {digest.hex()} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _serialize_record(
    page: dict, payload: bytes, digest: bytes, original: dict | None
) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": page["date"],
        "WARC-Target-URI": quote(page["url"], _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        warc_headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    return _serialize_headers("WARC/1.1", warc_headers) + block + b"\r\n\r\n"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body."""
    head, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _inflate_members(
    file_name: str, content: memoryview
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed bytes of each gzip member."""
    end = 0
    while end < len(content):
        start = end
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        parts = []
        while not decompressor.eof:
            if not (chunk := content[end : end + _INFLATE_STEP]):
                raise ValueError(
                    f"{file_name} ends inside the record at offset {start}"
                )
            parts.append(decompressor.decompress(chunk))
            end += len(chunk) - len(decompressor.unused_data)
        yield start, end - start, b"".join(parts)


def _parse_captures(file_name: str, content: memoryview) -> Iterator[dict]:
    for offset, length, record in _inflate_members(file_name, content):
        warc_headers, body = _parse_headers(record)
        if warc_headers.get("warc-type") not in ("response", "revisit"):
            continue
        http_headers, payload = _parse_headers(
            body[: int(warc_headers["content-length"])]
        )
        digest = base64.b32decode(
            warc_headers["warc-payload-digest"].removeprefix("sha1:")
        )
        is_response = warc_headers["warc-type"] == "response"
        if is_response and hashlib.sha1(payload).digest() != digest:
            raise ValueError(
                f"The payload at offset {offset} of {file_name} contradicts its digest"
            )
        yield {
            "page_id": _get_int_header(warc_headers, "page-id"),
            "url": warc_headers["warc-target-uri"],
            "date": warc_headers["warc-date"],
            "record_type": warc_headers["warc-type"],
            "payload_bytes": (
                len(payload)
                if is_response
                else _get_int_header(http_headers, "content-length")
            ),
            "payload_digest": digest.hex(),
            "refers_to": _get_int_header(warc_headers, "refers-to-page-id"),
            "file": file_name,
            "offset": offset,
            "length": length,
            "payload": payload if is_response else None,
        }


def _get_int_header(headers: dict[str, str], name: str) -> int | None:
    return int(headers[name]) if name in headers else None
