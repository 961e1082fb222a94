"""Jobs that write their results: stored tables, SAM exports, shards, tracks, FASTQ and FASTA.

Each takes ``(spark, data_dir, out, ...)``; targets that exist fail the job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from helixframe.operators import annotation, duplicates, genome as genome_ops, pileup, reads as reads_ops, records, sorting, splice
from helixframe.plans import alignment_analysis, alignment_search, expression_files, genome_files, spliced_pipeline, spliced_search
from helixframe.sinks import text
from helixframe.sources.fasta import read_fasta_genome
from helixframe.sources.sam import read_sequence_dictionary, sam_line
from helixframe.sources.tables import load


def store_single_end_reads(spark: SparkSession, data_dir: str, out: str, compression: str | None = None) -> DataFrame:
    """Store the numbered reads as a table (failing if it exists); return the rejected records."""
    numbered, rejected = reads_ops.number_reads(load(spark, data_dir, "reads"))
    text.store_table(numbered, out, compression)
    return rejected


def export_sorted_sam(spark: SparkSession, data_dir: str, out: str, bin_size: int = sorting.DEFAULT_BIN_SIZE) -> None:
    """Binned shards plus ``header.sam`` under ``out``, and one sorted SAM text ``out/export.sam``."""
    alns = load(spark, data_dir, "alignments")
    header = load(spark, data_dir, "sam_header")
    with_lines = alns.withColumn("line", sam_line(alns))
    binned = sorting.binned_sort_alignments(with_lines, bin_size, keep=("line",))
    text.write_binned_shards(alns, binned, header, out)
    lines = sorting.sort_and_export_lines(alns, header, read_sequence_dictionary(header))
    text.export_sam(lines, os.path.join(out, "export.sam"), os.path.join(out, "_export_parts"))


def write_merged_sam_per_sample(spark: SparkSession, data_dir: str, out: str, sort: bool = True) -> None:
    """One SAM text per experiment, header lines first, records sorted or concatenated."""
    header = load(spark, data_dir, "sam_header")
    ranked = sorting.merge_alignment_parts(load(spark, data_dir, "alignments"), read_sequence_dictionary(header), sort)
    text.write_sam_per_sample(ranked, header, out)


def write_fastq_per_sample(spark: SparkSession, data_dir: str, out: str, compression: str | None = "gzip") -> None:
    """Primary alignment records back to FASTQ, one file set per experiment."""
    text.write_fastq(records.alignments_to_fastq(load(spark, data_dir, "alignments")), out, ("sample_id",), compression)


def write_unmapped_pairs(spark: SparkSession, data_dir: str, out: str) -> None:
    """Unmapped records as FASTQ per experiment and mate, sorted by name."""
    pairs = records.unmapped_to_fastq_pairs(load(spark, data_dir, "alignments"))
    text.write_fastq(pairs, out, ("sample_id", "mate"))


def write_variant_tracks(spark: SparkSession, data_dir: str, out: str) -> None:
    """Junction, insertion and deletion tracks, one tab-separated file set per experiment and kind."""
    alns = load(spark, data_dir, "alignments")
    text.write_tracks(records.variant_tracks(records.report_junctions(alns), records.report_indels(alns)), out)


def write_accepted_tracks(spark: SparkSession, data_dir: str, out: str) -> None:
    """Junction, insertion and deletion tracks of the reads' own spliced alignment."""
    text.write_tracks(spliced_pipeline.accepted_hits_report(spark, data_dir), out)


def write_unmapped_reads(spark: SparkSession, data_dir: str, out: str, compression: str | None = "gzip") -> None:
    """Reads that no unspliced search places, both mates, as FASTQ per experiment."""
    text.write_fastq(alignment_search.merge_unmapped(spark, data_dir), out, ("sample_id",), compression)


def store_junction_library(spark: SparkSession, data_dir: str, out: str) -> None:
    """The flanking bases of all candidate junctions as a table."""
    text.store_table(spliced_search.junction_flank_library(spark, data_dir), out)


def store_expression_points(spark: SparkSession, data_dir: str, out: str) -> None:
    """The (coverage, FPKM) point of every gene as a table, a folder for each experiment."""
    text.store_table(expression_files.coverage_vs_fpkm(spark, data_dir), out, partition_by=("sample_id",))


def write_gene_count_matrix(spark: SparkSession, data_dir: str, out: str) -> None:
    """The gene-by-experiment fragment matrix as space-separated text."""
    exons = annotation.read_gtf_exons(load(spark, data_dir, "gtf_records"))
    text.write_count_matrix(annotation.count_reads_per_gene(load(spark, data_dir, "alignments"), exons), out)


def write_genome_fasta(spark: SparkSession, data_dir: str, out_file: str, work_folder: str) -> None:
    """The genome as one 60-column FASTA text."""
    lines = genome_ops.fasta_lines(read_fasta_genome(load(spark, data_dir, "genome_fasta")))
    text.write_fasta(lines, out_file, work_folder)


def write_genome_header(spark: SparkSession, data_dir: str, out_file: str, work_folder: str,
                        program: str = "helixframe", command: str = "build_sam_header") -> None:
    """The genome's SAM header with a closing ``@PG`` line."""
    lines = genome_ops.sam_header_lines(read_fasta_genome(load(spark, data_dir, "genome_fasta")))
    text.write_sam_header(lines, out_file, work_folder, program, command)


def store_marked_duplicates(spark: SparkSession, data_dir: str, out: str) -> None:
    """All alignments as a table, with the duplicate flag set on copies of one molecule only."""
    alns = load(spark, data_dir, "alignments")
    text.store_table(duplicates.with_duplicate_flags(alns, duplicates.mark_duplicates(alns)), out)


def store_recalibrated_alignments(spark: SparkSession, data_dir: str, out: str) -> None:
    """All alignments as a table, with the qualities that their bases earn."""
    alns = load(spark, data_dir, "alignments")
    text.store_table(pileup.with_new_qualities(alns, pileup.recalibrated_qualities(alns, alignment_search.genome(spark, data_dir))), out)


def store_faulty_alignments(spark: SparkSession, data_dir: str, out: str) -> None:
    """The alignments that fail a check, each with the list of its problems, as a table."""
    text.store_table(alignment_analysis.faulty_alignments(spark, data_dir), out)


def store_seed_index(spark: SparkSession, data_dir: str, out: str) -> None:
    """Every 20-base window of the genome with its place and count, as a table."""
    text.store_table(genome_files.build_seed_index(spark, data_dir), out)


def store_set_aside_inputs(spark: SparkSession, data_dir: str, out: str) -> None:
    """Known variants and transcripts that can't be used, in ``out/variants`` and ``out/transcripts``."""
    _, variants = genome_ops.read_known_variants(load(spark, data_dir, "known_variants"), load(spark, data_dir, "genome_fasta"))
    exons = annotation.read_gtf_exons(load(spark, data_dir, "gtf_records"))
    _, transcripts = splice.build_transcriptome(exons, alignment_search.genome(spark, data_dir))
    for name, rows in (("variants", variants), ("transcripts", transcripts)):
        text.store_table(rows, os.path.join(out, name))


def write_coverage_tracks(spark: SparkSession, data_dir: str, out: str) -> None:
    """One tab-separated depth track per experiment, ordered by contig and position."""
    text.write_depth_tracks(records.coverage_track(load(spark, data_dir, "alignments")), out)
