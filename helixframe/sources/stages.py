"""Stored stage tables: build once per input, reuse across jobs and experiments.

A stage (the parsed genome, the seed index) is written as Parquet under the
session's checkpoint folder, named by the stage and a key made from the
identity of its input files and the build parameters. Later jobs over the
same input read the stored table instead of rebuilding it. Every build writes a
folder of its own, so one that was stopped halfway is never read or replaced.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from helixframe.session import stage_path


def input_identity(spark: SparkSession, path: str) -> str:
    """Path, size and modification time of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    parts = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def stored_stage(
    spark: SparkSession,
    name: str,
    inputs: Sequence[str],
    params: str,
    build: Callable[[], DataFrame],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read the stored stage for these inputs and parameters, building it first if absent."""
    ident = "\n".join(input_identity(spark, p) for p in inputs) + "\n" + params
    key = hashlib.sha256(ident.encode()).hexdigest()[:20]
    path = stage_path(spark, os.path.join("stages", f"{name}-{key}"))
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    finished = root.getFileSystem(conf).globStatus(jvm.org.apache.hadoop.fs.Path(root, "*/_SUCCESS"))
    if finished:
        return spark.read.parquet(min(found.getPath().getParent().toString() for found in finished))
    path = os.path.join(path, uuid.uuid4().hex)
    writer = build().write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)
