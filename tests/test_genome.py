"""Genome parsing and writers compared with a plain Python parse of the FASTA lines."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from helixframe.operators import genome as genome_ops
from helixframe.sources.fasta import read_fasta_genome


def parse_plain(rows):
    contigs, cur = {}, None
    order = []
    for r in sorted(rows, key=lambda r: r.line_no):
        if r.line.startswith(">"):
            cur = r.line[1:].split()[0]
            contigs[cur] = []
            order.append(cur)
        elif r.line.strip():
            contigs[cur].append(r.line.strip().upper())
    return order, {k: "".join(v) for k, v in contigs.items()}


def _genome(spark, path, tile=100_000):
    fasta = spark.read.parquet(f"{path}/genome_fasta.parquet")
    return fasta, read_fasta_genome(fasta, tile=tile)


def test_tiles_rejoin_to_contigs(spark, sf001):
    fasta, g = _genome(spark, sf001, tile=997)
    order, want = parse_plain(fasta.collect())
    got = {}
    ranks = {}
    for r in sorted(g.collect(), key=lambda r: (r.contig, r.tile_start)):
        got[r.contig] = got.get(r.contig, "") + r.seq
        ranks[r.contig] = r.contig_rank
        assert r.tile_start % 997 == 0
    assert got == want
    assert [c for c, _ in sorted(ranks.items(), key=lambda x: x[1])] == order


def test_wrapped_fasta_round_trip(spark, sf0001):
    fasta, g = _genome(spark, sf0001)
    lines = genome_ops.fasta_lines(g).collect()
    idx = sorted(r.line_idx for r in lines)
    assert idx == list(range(len(lines)))
    text = [r for r in sorted(lines, key=lambda r: r.line_idx)]
    assert all(0 < len(r.line) <= 60 for r in text if not r.line.startswith(">"))
    back = spark.createDataFrame([(r.line_idx, r.line) for r in text], "line_no long, line string")
    _, want = parse_plain(fasta.collect())
    _, again = parse_plain(back.collect())
    assert again == want


def test_seed_index_counts(spark, sf0001):
    fasta, g = _genome(spark, sf0001, tile=1000)
    _, seqs = parse_plain(fasta.collect())
    want = Counter()
    places = set()
    for c, s in seqs.items():
        for i in range(len(s) - 19):
            w = s[i:i + 20]
            if set(w) <= set("ACGT"):
                want[w] += 1
                places.add((c, i))
    idx = genome_ops.build_seed_index(g, 20, tile=1000).collect()
    assert {(r.contig, r.pos) for r in idx} == places
    assert all(r.occurrences == want[r.kmer] for r in idx)


def test_header_orders_by_name(spark, sf0001):
    _, g = _genome(spark, sf0001)
    lines = sorted(genome_ops.sam_header_lines(g, read_group={"ID": "g1", "SM": "s1", "PL": "x"}).collect(),
                   key=lambda r: r.line_idx)
    assert lines[0].line == "@HD\tVN:1.0\tSO:coordinate"
    assert lines[1].line == "@RG\tID:g1\tSM:s1\tPL:x"
    names = [r.line.split("\t")[1][3:] for r in lines[2:]]
    assert names == sorted(names, key=lambda s: s.encode())
    no_rg = genome_ops.sam_header_lines(g, read_group={"ID": "g1"}).filter(F.col("kind") == "RG").count()
    assert no_rg == 0
