"""Access to the stored Parquet tables of a data folder.

Every table lives in ``<data_dir>/<name>.parquet``. Readers select only the
columns a job needs, so Parquet column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "genome_fasta",
    "gtf_records",
    "sam_header",
    "reads",
    "alignments",
    "ptt_genes",
    "fpkm_tracking",
    "coverage_matrix",
    "known_variants",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
