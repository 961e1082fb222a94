"""Jobs over the genome FASTA and the user's known variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import genome as genome_ops
from helixframe.sources.fasta import read_fasta_genome as _parse
from helixframe.sources.tables import load


def read_fasta_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genome as contigs cut into 100,000-base tiles."""
    return _parse(load(spark, data_dir, "genome_fasta"))


def sequence_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contig lengths with FASTA and name order."""
    return genome_ops.sequence_dictionary(read_fasta_genome(spark, data_dir))


def build_sam_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """SAM header lines for the genome, contigs ordered by name."""
    return genome_ops.sam_header_lines(read_fasta_genome(spark, data_dir))


def write_fasta_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The genome as 60-column FASTA lines."""
    return genome_ops.fasta_lines(read_fasta_genome(spark, data_dir))


def build_seed_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 20-base genome window with its place and genome-wide count."""
    return genome_ops.build_seed_index(read_fasta_genome(spark, data_dir))


def read_known_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid, distinct user-supplied junctions, insertions and deletions."""
    good, _ = genome_ops.read_known_variants(load(spark, data_dir, "known_variants"), load(spark, data_dir, "genome_fasta"))
    return good
