"""Scratch directories on shared storage, so that intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from signalyard.sources.files import HadoopFileSystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Directories created by `materialize` within the innermost `short_lived_stages` block, if any.
_scoped_temp_dirs: ContextVar[list[str]] = ContextVar("short_lived")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.startswith("local"):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
    )


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark)}/signalyard-{purpose}-{uuid4().hex}"
    fs = HadoopFileSystem(spark, scratch_dir)
    fs.make_folder(scratch_dir)
    fs.remove_at_exit(scratch_dir)
    return scratch_dir


def resolve_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return `output_dir` if set, otherwise a new scratch directory."""
    return output_dir or create_scratch_dir(spark, "job")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch directory and read it back.

    This truncates the lineage, keeps non-deterministic values stable across retries, and gives Spark
    accurate size statistics, so that it only broadcasts the result in a join if it is small enough.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "stage")
    _scoped_temp_dirs.get([]).append(scratch_dir)
    rows.write.parquet(f"{scratch_dir}/rows")
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete what `materialize` wrote within the block, so long-running jobs do not fill the disk."""
    temp_dirs: list[str] = []
    token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(token)
        for temp_dir in temp_dirs:
            HadoopFileSystem(spark, temp_dir).remove(temp_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within the block for reuse across actions. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
