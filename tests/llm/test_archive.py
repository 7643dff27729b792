"""Test byte-exact round trips of WARC records through files and the content-addressed archive. All pages are synthetic."""

import gzip
import hashlib
from importlib import resources

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from signalyard.llm import queries, warc
from signalyard.llm.archive import ContentArchive
from signalyard.sources.loads import LoadId
from tests.llm.corpus import PAGES_SCHEMA, table, write_data_dir
from tests.support import (
    assert_same_rows,
    load_table,
    collect_rows,
    collect_sorted_values,
)

BODIES = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "x" * 999,
    "x" * 999,
    "é" * 500,
    "a\r\n\r\nWARC/1.1\r\n" * 50_000,
]
URLS = [
    None,
    "",
    "http://example.org/a b\r\nWARC-Type: revisit",
    "http://example.org/ü",
]
EDGE_CASE_PAGES = [
    {"page_id": i - 3, "url": URLS[i % 4], "html": html}
    for i, html in enumerate(BODIES)
]


def test_job_matches_reference_sql(spark, fleet_dir, tmp_path):
    pages = collect_rows(load_table(fleet_dir, "pages"))
    input_dir = write_data_dir(
        tmp_path,
        pages=[
            *EDGE_CASE_PAGES,
            *(page | {"page_id": page["page_id"] + 10} for page in pages),
        ],
    )
    with duckdb.connect() as connection:
        connection.register("pages", load_table(input_dir, "pages"))
        expected = pa.table(
            connection.sql(resources.read_text("signalyard.llm", "archived_pages.sql"))
        )
    assert "revisit" in collect_sorted_values(expected, "record_type")
    assert_same_rows(queries.archived_pages(spark, input_dir), expected)


def test_records_round_trip_and_payloads_are_deduplicated(spark, tmp_path):
    pages = [*EDGE_CASE_PAGES, EDGE_CASE_PAGES[2], {"page_id": None, "html": BODIES[2]}]
    first_crawl_dir = tmp_path / "first crawl"
    warc.write_warc_files(
        warc.build_page_records(table(spark, pages, PAGES_SCHEMA)),
        str(first_crawl_dir),
        file_bytes=500,
    )
    # Records from a third-party writer, with different header formatting and a binary payload.
    binary_record = b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: \xff\r\ncontent-length: 3\r\n\r\n\x00\xfe\n\r\n\r\n"
    duplicate_payload_record = (
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 999\r\n\r\n"
        + b"x" * 999
        + b"\r\n\r\n"
    )
    (tmp_path / "second").mkdir()
    (tmp_path / "second" / "other.warc").write_bytes(
        binary_record + duplicate_payload_record
    )

    archive = ContentArchive(spark, str(tmp_path / "archive"))
    for crawl, crawl_dir in [
        ("first", first_crawl_dir),
        ("second", tmp_path / "second"),
        ("first", first_crawl_dir),
    ]:
        archive.add(warc.read_warc_files(spark, str(crawl_dir)), LoadId(crawl))
    records = collect_sorted_values(archive.records(), "record")
    written_bytes = (
        b"".join(
            gzip.decompress(file.read_bytes())
            for file in first_crawl_dir.glob("*.warc.gz")
        )
        + binary_record
        + duplicate_payload_record
    )
    assert len(records) == len(pages) + 2 and sum(map(len, records)) == len(
        written_bytes
    )
    assert all(record in written_bytes for record in records)

    contents = [(page["html"] or "").encode() for page in pages] + [
        b"\x00\xfe\n",
        b"x" * 999,
    ]
    assert collect_sorted_values(archive.captures(), "content") == sorted(contents)
    stored_payloads = collect_sorted_values(
        archive.payloads.read(), "address", "content"
    )
    assert stored_payloads == sorted(
        (hashlib.sha256(content).digest(), content) for content in set(contents)
    )

    archive.payloads.replace(
        archive.payloads.read().withColumn("content", F.lit(b"damaged on purpose"))
    )
    with pytest.raises(PySparkException, match="archive is damaged"):
        archive.records().collect()


def test_rejects_truncated_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: 30\r\n\r\ncut on purpose"
    )
    with pytest.raises(PySparkException, match="cut short"):
        warc.read_warc_files(spark, str(tmp_path)).collect()
