"""Jobs that analyse stored alignment records and the annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import annotation, duplicates, library_quality, pileup, records, validation
from helixframe.plans.alignment_search import genome
from helixframe.sources.sam import read_sequence_dictionary
from helixframe.sources.tables import load


def _alns(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "alignments")


def _exons(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotation.read_gtf_exons(load(spark, data_dir, "gtf_records"))


def alignment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per experiment: mapped, unmapped, secondary, spliced, repeated and off-header counts."""
    return records.alignment_summary(_alns(spark, data_dir), read_sequence_dictionary(load(spark, data_dir, "sam_header")))


def report_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct splice junctions per experiment with support, anchors and strand."""
    return records.report_junctions(_alns(spark, data_dir))


def report_indels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct insertions and deletions per experiment with support."""
    return records.report_indels(_alns(spark, data_dir))


def filter_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junctions passing the anchor, intron-length and isoform-fraction limits."""
    return records.filter_junctions(_alns(spark, data_dir))


def write_variant_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Junction, insertion and deletion tracks of every experiment."""
    a = _alns(spark, data_dir)
    return records.variant_tracks(records.report_junctions(a), records.report_indels(a))


def assemble_expressed_loci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expressed loci merged from overlapping aligned fragments, without annotation."""
    return records.assemble_expressed_loci(_alns(spark, data_dir))


def coverage_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Islands of covered bases per experiment, with their peak depth."""
    return records.coverage_islands(_alns(spark, data_dir))


def normalize_sam_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignments with their optional tags in one fixed order."""
    return records.normalize_sam_tags(_alns(spark, data_dir))


def pair_mates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concordant, discordant, mixed, unmapped or ambiguous label per read pair."""
    return records.pair_mates(_alns(spark, data_dir))


def approx_insert_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of the mate inner distance of concordant pairs."""
    return records.insert_size_quantiles(records.pair_mates(_alns(spark, data_dir)))


def alignments_to_fastq(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary alignment records back to reads in their original orientation."""
    return records.alignments_to_fastq(_alns(spark, data_dir))


def unmapped_reads_to_fastq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmapped records as mate-1 and mate-2 read sets sorted by name."""
    return records.unmapped_to_fastq_pairs(_alns(spark, data_dir))


def read_gtf_exons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct annotated exons, 0-based half-open, ranked within transcripts."""
    return _exons(spark, data_dir)


def annotation_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct introns between consecutive annotated exons."""
    return annotation.annotation_junctions(_exons(spark, data_dir))


def annotation_junction_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of found junctions against the annotation, per experiment."""
    return annotation.annotation_junction_recall(_alns(spark, data_dir), _exons(spark, data_dir))


def quantify_gene_fpkm(spark: SparkSession, data_dir: str) -> DataFrame:
    """FPKM of every annotated gene in every experiment."""
    return annotation.quantify_gene_fpkm(_alns(spark, data_dir), _exons(spark, data_dir))


def count_reads_per_gene(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments overlapping each gene's exons per experiment."""
    return annotation.count_reads_per_gene(_alns(spark, data_dir), _exons(spark, data_dir))


def exon_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of transcripts that keep each skippable exon, per experiment."""
    return annotation.exon_inclusion(_alns(spark, data_dir), _exons(spark, data_dir))


def write_coverage_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depth of every experiment along the genome, as runs of equal depth."""
    return records.coverage_track(_alns(spark, data_dir))


def merged_locus_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expressed loci of all experiments together, each quantified in every experiment."""
    return records.merged_locus_expression(_alns(spark, data_dir), _exons(spark, data_dir))


def mark_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fragments that are copies of one molecule, and which copy to keep."""
    return duplicates.mark_duplicates(_alns(spark, data_dir))


def call_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-base variants of every experiment against the genome."""
    return pileup.call_variants(_alns(spark, data_dir), genome(spark, data_dir))


def recalibrate_qualities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base qualities by the error rates that aligned reads really show."""
    return pileup.recalibrated_qualities(_alns(spark, data_dir), genome(spark, data_dir))


def faulty_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignments that contradict the header, the genome or their mates, with their problems."""
    header = read_sequence_dictionary(load(spark, data_dir, "sam_header"))
    return validation.faulty_alignments(_alns(spark, data_dir), header, genome(spark, data_dir))


def validate_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many alignments of every experiment have which problem."""
    return validation.count_problems(faulty_alignments(spark, data_dir))


def rnaseq_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exonic, intronic and intergenic bases and the library type of every experiment."""
    return library_quality.rnaseq_metrics(_alns(spark, data_dir), _exons(spark, data_dir))


def gene_body_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read depth along genes from their 5' to their 3' end, per experiment."""
    return library_quality.gene_body_coverage(_alns(spark, data_dir), _exons(spark, data_dir))
