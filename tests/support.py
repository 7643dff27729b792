"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from signalyard.plans.definitions import get_sql_definition
from signalyard.sources.schemas import MESSAGE_SCHEMA, TABLE_SCHEMAS

T0 = datetime(2024, 1, 1, tzinfo=UTC)
T0_SECONDS = int(T0.timestamp())


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def nanos(seconds: float) -> int:
    return T0_SECONDS * 10**9 + int(seconds * 10**9)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and row dictionaries. Missing fields are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def log_export(*severities) -> str:
    """Build an OTLP log message with one record per severity."""
    records = [{"severityNumber": severity} for severity in severities]
    return json.dumps({"resourceLogs": [{"scopeLogs": [{"logRecords": records}]}]})


def make_message_rows(values, arrival_seconds=None) -> list[dict]:
    arrivals = arrival_seconds or [0] * len(values)
    return [
        {"message_id": message_id, "arrival_ts": at(second), "value": value}
        for message_id, (value, second) in enumerate(zip(values, arrivals, strict=True))
    ]


def make_messages_df(spark, values, arrival_seconds=None) -> DataFrame:
    return make_df(spark, MESSAGE_SCHEMA, make_message_rows(values, arrival_seconds))


def load_table(data_dir, name: str) -> pa.Table:
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def deliver(folder: Path, table: pa.Table) -> None:
    """Write the table as a new Parquet file in a streaming source directory."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir())):04d}.parquet")


def run_sql(data_dir, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir, name: str) -> pa.Table:
    """Run a report's SQL definition in DuckDB to get its expected result."""
    return run_sql(data_dir, get_sql_definition(name))


def collect_rows(result) -> list[dict]:
    """Collect rows as dictionaries, casting timestamp columns to UTC."""
    if isinstance(result, list):
        return result
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = pa.timestamp("us", "UTC")
    columns = [
        column.cast(utc_type) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names).to_pylist(
        maps_as_pydicts="strict"
    )


def collect_sorted_values(result, *columns: str) -> list:
    """Return the sorted values of a single column, or sorted tuples for multiple columns."""
    sorted_rows = sorted(
        (tuple(row[name] for name in columns) for row in collect_rows(result)),
        key=_row_sort_key,
    )
    return sorted_rows if len(columns) > 1 else [value for (value,) in sorted_rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that results are equal as multisets of rows. Floats are compared with a tolerance, and NaN equals NaN."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected)
    if expected:
        assert list(actual[0]) == list(expected[0])
    sorted_results = [
        sorted((tuple(row.values()) for row in rows), key=_row_sort_key)
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Execute the DataFrame and return the total uncompressed size of its shuffles in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(index))
            for index in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    floats = [
        (math.isnan(value), float(f"{value:.7g}"))
        for value in row
        if isinstance(value, float)
    ]
    return (
        [value is not None for value in row],
        non_floats,
        [(is_nan, 0 if is_nan else value) for is_nan, value in floats],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, int | float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
