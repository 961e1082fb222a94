"""Lengths and overlaps at which genome tiles, lines and records are easily cut or merged wrongly."""

from __future__ import annotations

import random

from helixframe.operators import align, genome, records, splice


def _contig(spark, length: int):
    """A random contig in tiles of 100,000 bases, and its sequence."""
    seq = "".join(random.Random(length).choices("ACGT", k=length))
    rows = [("c1", 0, at, seq[at : at + 100_000]) for at in range(0, length, 100_000)]
    return spark.createDataFrame(rows, "contig string, contig_rank int, tile_start long, seq string"), seq


def test_no_empty_fasta_line_after_a_short_last_tile(spark):
    tiles, seq = _contig(spark, 100_010)
    lines = [r.line for r in genome.fasta_lines(tiles).orderBy("line_idx").collect()]
    assert len(lines) == 1668 and "".join(lines[1:]) == seq


def test_tiles_reach_over_several_tiles(spark):
    tiles, seq = _contig(spark, 310_000)
    found = {r.tile_start: r.ext for r in align._with_next_prefix(tiles, 150_000).collect()}
    assert found == {at: seq[at : at + len(seq[at : at + 100_000]) + 150_000] for at in range(0, 310_000, 100_000)}


def test_overlapping_exons_are_joined_whole(spark):
    tiles, seq = _contig(spark, 2000)
    exons = spark.createDataFrame([("g", "t", "c1", "+", 0, 800), ("g", "t", "c1", "+", 300, 600)],
                                  "gene_id string, transcript_id string, contig string, strand string, exon_start long, exon_end long")
    assert [r.seq for r in splice.build_transcriptome(exons, tiles)[0].collect()] == [seq[:800] + seq[300:600]]


def test_mate_records_that_differ_in_tags_are_ambiguous(spark):
    schema = "sample_id int, qname string, flag int, rname string, pos long, mapq int, cigar string, tags array<string>"
    one, two, mate = (1, "r", 65, "c1", 10, 9, "5M", ["NM:i:0"]), (1, "r", 65, "c1", 10, 3, "5M", []), (1, "r", 145, "c1", 50, 9, "5M", [])
    for rows, kind in (([one, two, mate], "ambiguous"), ([one, one, mate], "concordant")):
        assert [r["class"] for r in records.pair_mates(spark.createDataFrame(rows, schema)).collect()] == [kind]
