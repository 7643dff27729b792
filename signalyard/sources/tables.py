"""Readers for the input tables in a data directory, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from signalyard.sources.loads import LoadId
from signalyard.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS
from signalyard.sources.topics import ParquetFeed, repartition_if_small


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a table. Applies `repartition_if_small` to message tables (expensive per row) or if `spread` is set."""
    path = table_path(data_dir, name)
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return (
        repartition_if_small(df, path)
        if spread or TABLE_SCHEMAS[name] == MESSAGE_SCHEMA
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def get_table_source(data_dir: str, name: str) -> ParquetFeed:
    """Return the table as a streaming source."""
    return ParquetFeed(
        table_path(data_dir, name),
        TABLE_SCHEMAS[name],
        spread=TABLE_SCHEMAS[name] == MESSAGE_SCHEMA,
    )


def get_data_dir_load_id(data_dir: str, sequence: int = 0) -> LoadId:
    """Derive a load ID from the directory path, so that a job ingests each distinct data directory once."""
    return LoadId(
        f"folder-{sha256(str(data_dir).rstrip('/').encode()).hexdigest()[:32]}",
        sequence,
    )
