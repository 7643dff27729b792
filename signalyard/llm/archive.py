"""A content-addressed archive of WARC records.

Payloads are deduplicated across records and crawls, keyed by their SHA-256 digest. The raw header bytes
of each record are stored separately and joined to the payloads to reconstruct the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.llm.staging import measured
from signalyard.llm.warc import get_header_field, serialize_record
from signalyard.operators.skew import null_safe_join
from signalyard.sources.loads import LoadId
from signalyard.sources.scratch import materialize, short_lived_stages
from signalyard.sources.store import Store

_PAYLOADS_SCHEMA = "address binary, content binary"
_HEADERS_SCHEMA = (
    "head binary, head_crc32 bigint, address binary, record_id string, refers_to string"
)


class ContentArchive:
    """A content-addressed archive stored at `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        options = {"compression": "zstd"}
        self.payloads = Store(
            spark, f"{path}/payloads", _PAYLOADS_SCHEMA, write_options=options
        )
        self.headers = Store(
            spark, f"{path}/headers", _HEADERS_SCHEMA, write_options=options
        )

    def add(self, records_df: DataFrame, load_id: LoadId) -> None:
        """Append `head, payload` rows, treating nulls as empty bytes. Duplicate records are preserved.

        Payloads are committed before headers, so a header never references a missing payload. The write is
        idempotent: an interrupted load can be retried, and an already committed load is skipped.
        """
        if self.headers.has(load_id):
            return
        head, content = (F.coalesce(name, F.lit(b"")) for name in ("head", "payload"))
        hashed_df = records_df.select(
            head.alias("head"),
            content.alias("content"),
            _address(content).alias("address"),
        )
        is_revisit = F.lower(get_header_field(F.col("head"), "WARC-Type")) == "revisit"
        metadata_columns = {
            "head_crc32": F.crc32("head"),
            "record_id": get_header_field(F.col("head"), "WARC-Record-ID"),
            "refers_to": F.when(
                is_revisit, get_header_field(F.col("head"), "WARC-Refers-To")
            ),
        }
        with short_lived_stages(records_df.sparkSession):
            headers_df = materialize(
                hashed_df.drop("content").withColumns(metadata_columns)
            )
            self.payloads.write(
                self._new_payloads(
                    hashed_df.drop("head"), headers_df.select("address")
                ),
                load_id,
            )
            self.headers.write(headers_df, load_id)

    def records(self) -> DataFrame:
        """Return every record as it was added: `head`, `payload` and the serialized `record` bytes.

        Each payload is verified against its digest and each header against its checksum. Corruption fails the job.
        """
        records_df = self._with_content(self.headers.read()).withColumnRenamed(
            "content", "payload"
        )
        return records_df.withColumn(
            "record", serialize_record(F.col("head"), F.col("payload"))
        )

    def captures(self) -> DataFrame:
        """Return each record's `head` and resolved `content`, with the same integrity checks as `records`.

        A revisit record resolves to the payload of the record it references, or null if that record is not archived.
        """
        headers_df = self.headers.read()
        originals_df = headers_df.filter(F.col("refers_to").isNull())
        targets_df = originals_df.groupBy(F.col("record_id").alias("refers_to")).agg(
            F.min("address").alias("address")
        )
        revisits_df = null_safe_join(
            headers_df.filter(F.col("refers_to").isNotNull()).drop("address"),
            targets_df,
            ["refers_to"],
        )
        return self._with_content(originals_df.unionByName(revisits_df))

    def _new_payloads(
        self, payloads_df: DataFrame, addresses_df: DataFrame
    ) -> DataFrame:
        """Return distinct payloads not yet stored. Only those with a repeated address go through deduplication."""
        existing_df = self.payloads.read().select("address")
        duplicate_keys_df = measured(
            addresses_df.union(existing_df)
            .groupBy("address")
            .count()
            .filter("count > 1")
            .select("address")
        )
        deduplicated_df = payloads_df.join(
            duplicate_keys_df, "address", "left_semi"
        ).dropDuplicates(["address"])
        return payloads_df.join(duplicate_keys_df, "address", "left_anti").unionByName(
            deduplicated_df.join(existing_df, "address", "left_anti")
        )

    def _with_content(self, headers_df: DataFrame) -> DataFrame:
        content = F.col("content")
        address = F.col("address")
        payloads_df = self.payloads.read().withColumn(
            "content", _assert_integrity(content, _address(content) == address)
        )
        is_valid = (F.crc32("head") == F.col("head_crc32")) & (
            content.isNotNull() | address.isNull()
        )
        return headers_df.join(payloads_df, "address", "left").select(
            "head", _assert_integrity(content, is_valid).alias("content")
        )


def _address(content: Column) -> Column:
    return F.unhex(F.sha2(content, 256))


def _assert_integrity(value: Column, is_valid: Column) -> Column:
    error_message = F.concat_ws(
        " ", F.lit("the archive is damaged at address"), F.hex("address")
    )
    return F.when(is_valid, value).otherwise(F.raise_error(error_message))
