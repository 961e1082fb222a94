"""Writers: ordered single-file exports, shards, FASTQ and FASTA round trips."""

from __future__ import annotations

import glob
import gzip
import os

import pytest

from helixframe.operators import genome as genome_ops
from helixframe.operators import records, sorting
from helixframe.sinks import text
from helixframe.sources.fasta import read_fasta_genome
from helixframe.sources.sam import read_sequence_dictionary, sam_line
from tests.test_genome import parse_plain


def test_export_is_rank_ordered_and_not_overwritten(spark, sf0001, scratch):
    alns = spark.read.parquet(f"{sf0001}/alignments.parquet")
    header = spark.read.parquet(f"{sf0001}/sam_header.parquet")
    lines = sorting.sort_and_export_lines(alns, header, read_sequence_dictionary(header))
    target = os.path.join(scratch, "out.sam")
    text.export_sam(lines, target, os.path.join(scratch, "parts"))
    with open(target) as f:
        got = f.read().splitlines()
    want = [r.line for r in lines.orderBy("rank").collect()]
    assert got == want
    assert not got[0].startswith("@HD") and got[0].startswith("@")
    with pytest.raises(FileExistsError):
        text.export_sam(lines, target, os.path.join(scratch, "parts2"))


def test_shards_and_single_header(spark, sf0001, scratch):
    alns = spark.read.parquet(f"{sf0001}/alignments.parquet")
    header = spark.read.parquet(f"{sf0001}/sam_header.parquet")
    keyed = alns.withColumn("line", sam_line(alns))
    binned = sorting.binned_sort_alignments(keyed, keep=("line",))
    out = os.path.join(scratch, "binned")
    text.write_binned_shards(alns, binned, header, out)
    assert os.path.exists(os.path.join(out, "header.sam"))
    shard_dirs = glob.glob(os.path.join(out, "shards", "shard=*"))
    manifest = {r.shard for r in sorting.bin_manifest(alns).collect()}
    assert {os.path.basename(d)[len("shard="):] for d in shard_dirs} == manifest
    for d in shard_dirs:
        if d.endswith("UNMAPPED"):
            continue
        lines = []
        for part in sorted(glob.glob(os.path.join(d, "part-*"))):
            with open(part) as f:
                lines += f.read().splitlines()
        pos = [int(x.split("\t")[3]) for x in lines]
        assert pos == sorted(pos)


def test_fasta_writer_round_trip(spark, sf0001, scratch):
    fasta = spark.read.parquet(f"{sf0001}/genome_fasta.parquet")
    lines = genome_ops.fasta_lines(read_fasta_genome(fasta))
    target = os.path.join(scratch, "genome.fa")
    text.write_fasta(lines, target, os.path.join(scratch, "fa-parts"))
    with open(target) as f:
        rows = [(i, line) for i, line in enumerate(f.read().splitlines())]
    back = spark.createDataFrame(rows, "line_no long, line string")
    assert parse_plain(back.collect()) == parse_plain(fasta.collect())
