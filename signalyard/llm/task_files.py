"""Direct file I/O from Spark tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names, and the manifest that Spark commits lists only the files from
successful attempts. At worst, lost executors and speculative execution leave orphaned files behind.
"""

from __future__ import annotations

import os
from urllib.parse import urlsplit
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def get_partition_id() -> int:
    return TaskContext.get().partitionId()


def new_file_name(part: int, suffix: str) -> str:
    return f"{get_partition_id():06d}-{part:04d}-{uuid4().hex}{suffix}"


def create_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(os.path.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random access. Files on a local or mounted filesystem are memory-mapped."""
    filesystem, path = _resolve_filesystem(location)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    # Hadoop writes local paths unescaped and with any number of slashes, which a URI parser may reject.
    if urlsplit(location).scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        location if urlsplit(location).scheme else os.path.abspath(location)
    )
