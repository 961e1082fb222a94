"""Jobs over the expression tables, gene tables and coverage matrix.

Together they rebuild the coverage-against-FPKM comparison: expression loci
are matched to annotated gene ranges by their start, one FPKM per gene and
experiment is chosen, and the result is paired with the coverage matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import expression
from helixframe.sources.sam import read_sequence_dictionary
from helixframe.sources.tables import load

N_SAMPLES = 6


def read_gene_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annotated gene ranges numbered in header replicon order, then line order."""
    return expression.read_gene_ranges(
        load(spark, data_dir, "ptt_genes"), read_sequence_dictionary(load(spark, data_dir, "sam_header"))
    )


def read_fpkm_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every experiment's expression rows with parsed locus parts."""
    return expression.read_fpkm_tracking(load(spark, data_dir, "fpkm_tracking"))


def read_coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per gene and experiment from the matrix text."""
    return expression.read_coverage_matrix(load(spark, data_dir, "coverage_matrix"), N_SAMPLES)


def assign_loci_to_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each expression row with the gene that the first-match scan gives its start."""
    return expression.assign_loci_to_genes(read_fpkm_tracking(spark, data_dir), read_gene_ranges(spark, data_dir))


def gene_fpkm_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One FPKM per gene and experiment; the last matching locus wins, unmatched genes get 0."""
    genes = read_gene_ranges(spark, data_dir)
    assigned = expression.assign_loci_to_genes(read_fpkm_tracking(spark, data_dir), genes)
    return expression.gene_fpkm_matrix(assigned, genes, N_SAMPLES)


def coverage_vs_fpkm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gene's coverage paired with its FPKM in every experiment."""
    return expression.coverage_vs_fpkm(gene_fpkm_matrix(spark, data_dir), read_coverage_matrix(spark, data_dir))


def fpkm_coverage_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment, how well coverage agrees with FPKM (Pearson and Spearman)."""
    return expression.fpkm_coverage_correlation(coverage_vs_fpkm(spark, data_dir), N_SAMPLES)


def gene_fpkm_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per gene with an FPKM column for every experiment."""
    return expression.gene_fpkm_wide(gene_fpkm_matrix(spark, data_dir), N_SAMPLES)


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes whose share of the coverage differs between two experiments, with false-discovery control."""
    return expression.differential_expression(read_coverage_matrix(spark, data_dir))
