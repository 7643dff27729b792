"""Console and text file sinks for monitoring output.

Each entry is a row with a `line` column and an optional `detail` column, written after `line` when not null.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.files import HadoopFileSystem
from signalyard.sources.loads import LoadId


class OutputSink(Protocol):
    def show(self, entries_df: DataFrame, load_id: LoadId) -> None:
        """Write all entries without truncation."""


@dataclass(frozen=True)
class ConsoleSink:
    """Prints entries to stdout, fetching one partition at a time to limit driver memory usage."""

    def show(self, entries_df: DataFrame, load_id: LoadId) -> None:
        text_col = F.concat_ws(
            " ", *(name for name in ("line", "detail") if name in entries_df.columns)
        )
        for (text,) in entries_df.select(text_col).toLocalIterator():
            print(f"{text}\n", end="", flush=True)


@dataclass(frozen=True)
class TextFileSink:
    """Writes entries as JSON Lines, which preserves embedded newlines. Writes are idempotent per load ID."""

    folder: str

    def show(self, entries_df: DataFrame, load_id: LoadId) -> None:
        fs = HadoopFileSystem(entries_df.sparkSession, self.folder)
        if not fs.exists(f"{self.folder}/{load_id}"):
            staging_path = f"{self.folder}/_draft-{uuid4().hex}"
            entries_df.write.option("timeZone", "UTC").json(staging_path)
            fs.rename(staging_path, f"{self.folder}/{load_id}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        HadoopFileSystem(spark, self.folder).make_folder(self.folder)
        return (
            spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .json(self.folder)
        )


def open_sink(folder: str | None) -> OutputSink:
    """Return a text file sink if `folder` is set, otherwise a console sink."""
    return TextFileSink(folder) if folder else ConsoleSink()
