"""Alignment checks and library metrics against plain versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
from helixframe.plans import alignment_analysis
from helixframe.sources.sam import read_sequence_dictionary
from tests.test_variant_jobs import steps


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return spark.read.parquet(f"{folder}/alignments.parquet").collect()


@pytest.fixture(scope="module")
def exons(spark, folder):
    return alignment_analysis.read_gtf_exons(spark, folder).collect()


def blocks(row):
    at = row.pos - 1
    for n, op in steps(row.cigar):
        if op in "M=X" and n:
            yield at, at + n
        at += n if op in "MDN=X" else 0


def primary(rows):
    return [r for r in rows if r.rname != "*" and not r.flag & 260 and steps(r.cigar)]


def problems(r, lengths, genome, mates):
    found, placed, ops = [], not r.flag & 4 and r.rname != "*", steps(r.cigar)
    if r.rname != "*" and r.rname not in lengths:
        found.append("unknown_contig")
    if "*" not in (r.seq, r.qual) and len(r.seq) != len(r.qual):
        found.append("bad_quality")
    if placed and (not ops or (r.seq != "*" and len(r.seq) != sum(n for n, op in ops if op in "MIS=X"))):
        found.append("bad_cigar")
    if placed and (r.pos < 1 or (ops and r.pos - 1 + sum(n for n, op in ops if op in "MDN=X") > lengths.get(r.rname, 1 << 60))):
        found.append("outside_contig")
    stated = [int(t[5:]) for t in r.tags if t.startswith("NM:i:")]
    if placed and not found and r.rname in genome and r.seq != "*" and stated:
        edits, at, ref = 0, 0, r.pos - 1
        for n, op in ops:
            edits += n if op in "ID" else 0
            edits += sum(a != b for a, b in zip(r.seq[at : at + n].upper(), genome[r.rname][ref : ref + n].upper())) if op in "M=X" else 0
            at += n if op in "MIS=X" else 0
            ref += n if op in "MDN=X" else 0
        found += ["wrong_edits"] * (edits != stated[0])
    if r.flag & 1 and not r.flag & 2304 and not mates[r.sample_id, r.qname] & (128 if r.flag & 64 else 64):
        found.append("lost_mate")
    return found


def damaged(rows):
    """Records with faults made up for the test."""
    faults = [{"pos": 0}, {"pos": 10**9}, {"cigar": "12Q"}, {"tags": ["NM:i:7"]}, {"rname": "chrNowhere"}, {"qual": "I"}]
    changed = [type(r)(**{**r.asDict(), **faults[i % len(faults)]}) for i, r in enumerate(rows)]
    return changed + [type(r)(**{**r.asDict(), "qname": f"alone{i}"}) for i, r in enumerate(rows)]


def test_rnaseq_metrics(spark, folder, rows, exons):
    exonic, genic, spans = defaultdict(lambda: defaultdict(set)), defaultdict(set), {}
    for e in exons:
        for base in range(e.exon_start, e.exon_end):
            exonic[e.contig][base].add(e.strand)
        low, high = spans.get((e.transcript_id, e.contig), (e.exon_start, e.exon_end))
        spans[e.transcript_id, e.contig] = min(low, e.exon_start), max(high, e.exon_end)
    for (_, contig), (low, high) in spans.items():
        genic[contig].update(range(low, high))
    want, votes = defaultdict(lambda: [0, 0, 0]), defaultdict(set)
    for r in primary(rows):
        strands = set()
        counts = want[r.sample_id]
        for start, end in blocks(r):
            for base in range(start, end):
                touched = exonic[r.rname].get(base, ())
                strands.update(touched)
                counts[0 if touched else 1 if base in genic[r.rname] else 2] += 1
        if strands in ({"+"}, {"-"}):
            votes[r.sample_id, r.qname].add(("-" if bool(r.flag & 16) != bool(r.flag & 128) else "+") in strands)
    agreed = Counter((sample, min(vote)) for (sample, _), vote in votes.items() if len(vote) == 1)
    found = alignment_analysis.rnaseq_metrics(spark, folder).collect()
    assert {r.sample_id: [r.exonic_bases, r.intronic_bases, r.intergenic_bases, r.sense, r.antisense] for r in found} == {
        sample: [*counts, agreed[sample, True], agreed[sample, False]] for sample, counts in want.items()
    }
    for r in found:
        share = r.sense / (r.sense + r.antisense) if r.sense + r.antisense else None
        assert r.library_type == (None if share is None else "fr-secondstrand" if share >= 0.8 else "fr-firststrand" if share <= 0.2 else "fr-unstranded")


def test_gene_body_coverage(spark, folder, rows, exons):
    transcripts = defaultdict(list)
    for e in exons:
        transcripts[e.transcript_id].append(e)
    genes = {}
    for name, parts in transcripts.items():
        if len({(e.contig, e.strand) for e in parts}) == 1 and parts[0].gene_id is not None:
            bases = sorted({base for e in parts for base in range(e.exon_start, e.exon_end)}, reverse=parts[0].strand == "-")
            genes[parts[0].gene_id] = min(genes.get(parts[0].gene_id, (0, "", "", [])), (-len(bases), name, parts[0].contig, bases))
    depth = Counter((r.sample_id, r.rname, base) for r in primary(rows) for block in blocks(r) for base in range(*block))
    want, counted = Counter(), Counter()
    for sample in {r.sample_id for r in rows}:
        for size, _, contig, bases in genes.values():
            along = [depth[sample, contig, base] for base in bases]
            if size <= -100 and sum(along):
                counted[sample] += 1
                for i, n in enumerate(along):
                    want[sample, 100 * i // len(bases)] += n / sum(along)
    found = {(r.sample_id, r.percentile): (r.coverage, r.genes) for r in alignment_analysis.gene_body_coverage(spark, folder).collect()}
    assert set(found) == {(sample, percentile) for sample in counted for percentile in range(100)}
    for (sample, percentile), (coverage, n) in found.items():
        assert n == counted[sample] and coverage == pytest.approx(want[sample, percentile] / n, abs=1e-9)
