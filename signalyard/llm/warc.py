"""Build WARC 1.1 records from pages, and read and write `.warc.gz` files.

Each record is a `head, payload` row. `head` holds the raw bytes of the WARC header and, for an HTTP
message, the HTTP header. A serialized record is the head, the payload and two CRLFs.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm import task_files
from signalyard.llm.batches import CHUNK_BYTES, Batches, map_batches
from signalyard.llm.staging import measured
from signalyard.sources.files import HadoopFileSystem

RECORDS_SCHEMA = "head binary, payload binary"
RECORD_END = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = datetime(1970, 1, 1, tzinfo=UTC)

_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_PATTERN = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")
_GZIP_MAGIC = b"\x1f\x8b"


def build_page_records(
    pages: DataFrame,
    captured_at: datetime = UNKNOWN_DATE,
    min_revisit_bytes: int = 1000,
) -> DataFrame:
    """Build one WARC record per `page_id, url, html` row, with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID becomes the
    response record, and the others become revisit records that refer to it and have no payload. Null HTML becomes
    an empty payload and a null URL becomes `about:blank`. Spaces, tabs and line breaks in URLs are percent-encoded.
    Null IDs sort lowest, and duplicate rows produce identical records.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    target_uri = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in " \t\r\n":
        target_uri = F.replace(
            target_uri, F.lit(character), F.lit(f"%{ord(character):02X}")
        )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        target_uri.alias("target"),
        payload.alias("payload"),
    )
    record_key = F.struct(
        "page_id",
        F.xxhash64("target", "digest", F.lit(captured_at.isoformat())).alias("capture"),
    )
    captures = captures.withColumn("digest", F.sha2("payload", 256)).withColumn(
        "identity", record_key
    )

    digest_groups = captures.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = digest_groups.agg(
        F.max("identity").alias("original"), F.count("*").alias("copies")
    ).filter("copies > 1")
    with_originals = captures.join(measured(originals, row_bytes=128), "digest", "left")
    is_revisit = F.coalesce(F.col("original") != F.col("identity"), F.lit(False))
    stored_payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))

    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _format_record_id(F.col("identity")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": F.col("target"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _format_record_id(F.col("original"))),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length(http_header) + F.length(stored_payload),
    }
    head = F.concat(_format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return with_originals.select(head.alias("head"), stored_payload.alias("payload"))


def serialize_record(head: Column, payload: Column) -> Column:
    return F.concat(head, payload, F.lit(RECORD_END))


def get_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    header = F.substring_index(F.make_valid_utf8(head.cast("string")), "\r\n\r\n", 1)
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by `build_page_records`."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("bigint")


def write_warc_files(records: DataFrame, path: str, file_bytes: int = 2**30) -> None:
    """Write records to a new directory in files of about `file_bytes`, with one gzip member per record."""
    output_dir = HadoopFileSystem(records.sparkSession, path).qualified(path)

    def write_partition(batches: Batches) -> Batches:
        pending = (record.as_py() for batch in batches for record in batch["record"])
        for file_index, first_record in zip(count(), pending):
            name = task_files.new_file_name(file_index, ".warc.gz")
            with task_files.create_file(f"{output_dir}/{name}") as file:
                for record in chain([first_record], pending):
                    file.write(gzip.compress(record, compresslevel=6, mtime=0))
                    if file.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [name]})

    serialized = records.select(
        serialize_record(F.col("head"), F.col("payload")).alias("record")
    )
    map_batches(serialized, write_partition, "file string").write.parquet(
        f"{path}/manifest"
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a directory's `.warc` and `.warc.gz` files, limited to those in its manifest if one exists.

    Files are streamed, so they need not fit in memory. A truncated or invalid WARC file fails the job.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
        .select("path")
    )
    if HadoopFileSystem(spark, path).exists(f"{path}/manifest"):
        manifest = spark.read.schema("file string").parquet(f"{path}/manifest")
        files = files.join(
            manifest, F.substring_index("path", "/", -1) == F.col("file"), "left_semi"
        )

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for file_uri in batch["path"].to_pylist():
                yield from _read_file(unquote(file_uri))

    return map_batches(
        files.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))),
        read_partition,
        RECORDS_SCHEMA,
    )


def _format_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header as `first_line`, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _format_record_id(record_key: Column) -> Column:
    return F.format_string(
        "<urn:page:%s:%016x>", record_key["page_id"], record_key["capture"]
    )


def _read_file(file_uri: str) -> Batches:
    with io.BufferedReader(task_files.open_file(file_uri)) as file:
        rows, batch_bytes = [], 0
        for head, payload in _split_records(
            gzip.open(file) if file.peek(2).startswith(_GZIP_MAGIC) else file
        ):
            rows.append({"head": head, "payload": payload})
            batch_bytes += len(head) + len(payload)
            if batch_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(rows)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            header += line
        length_match = _CONTENT_LENGTH_PATTERN.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"a WARC record is malformed or cut short: {header[:200]!r}"
            )
        has_http_header = (
            _HTTP_CONTENT_TYPE_PATTERN.search(header) and RECORD_END in block
        )
        payload_offset = (
            block.index(RECORD_END) + len(RECORD_END) if has_http_header else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]
