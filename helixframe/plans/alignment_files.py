"""Jobs over stored alignment records and their SAM header.

Each function takes ``(spark, data_dir)``, reads the stored tables it needs
and returns the result DataFrame; writers live in :mod:`helixframe.sinks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import sorting
from helixframe.sources.sam import read_sequence_dictionary as _seq_dict
from helixframe.sources.tables import load


def read_sequence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contig names, lengths and header order from the ``@SQ`` lines."""
    return _seq_dict(load(spark, data_dir, "sam_header"))


def dictionary_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alignments in header contig order, then position, unmapped last."""
    return sorting.dictionary_sort(load(spark, data_dir, "alignments"), read_sequence_dictionary(spark, data_dir))


def global_sort_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alignments by contig name as bytes, then bin, then position."""
    return sorting.global_sort_by_name(load(spark, data_dir, "alignments"))


def sort_hits_by_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alignments with each read's records adjacent."""
    return sorting.sort_hits_by_read(load(spark, data_dir, "alignments"))


def bin_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the binned sort with their first positions and row counts."""
    return sorting.bin_manifest(load(spark, data_dir, "alignments"))


def binned_sort_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its shard and order inside the shard."""
    return sorting.binned_sort_alignments(load(spark, data_dir, "alignments"))


def sort_and_export_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of one exported SAM text: header, then records in header order."""
    header = load(spark, data_dir, "sam_header")
    return sorting.sort_and_export_lines(load(spark, data_dir, "alignments"), header, _seq_dict(header))


def merge_alignment_parts_to_sam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, the coordinate-sorted SAM lines of its alignment parts."""
    return sorting.merge_alignment_parts(load(spark, data_dir, "alignments"), read_sequence_dictionary(spark, data_dir))
