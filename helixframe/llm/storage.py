"""Shared-folder files for corpus jobs: stage tables and raw binary files.

Everything is written below the session's checkpoint folder, which all
executors share, so a lost executor costs only a repeated task.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from helixframe.session import checkpoint_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a stage table in the shared folder and read it back.

    Unlike ``checkpoint()`` this runs the plan once, and keeps the columns prunable.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``) or local path, and the path within it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


@contextmanager
def new_file(folder: str, suffix: str) -> Iterator[tuple[str, pa.NativeFile]]:
    """Open a new file for one task attempt; yields its path and stream.

    Every attempt writes under its own name and reports the name as a result
    row, so files of failed or speculative attempts are never read.
    """
    store, inner = open_store(folder)
    store.create_dir(inner, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with store.open_output_stream(f"{inner}/{name}", compression=None) as out:
        yield f"{folder}/{name}", out


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into short ones, which bounds the Python objects alive at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def binary_values(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column, null as empty."""
    return [value or b"" for value in column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary()).to_pylist()]
