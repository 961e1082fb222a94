"""Variant calls, quality recalibration, duplicates, depth tracks, merged loci and expression tests against plain versions."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import pytest

from helixframe.operators import annotation
from helixframe.plans import alignment_analysis, expression_files, exports
from tests.test_genome import parse_plain


def steps(cigar):
    return [(int(n), op) for n, op in re.findall(r"(\d+)([MIDNSHP=X])", cigar)] if re.fullmatch(r"(\d+[MIDNSHP=X])+", cigar) else None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def rows(spark, folder):
    return [r for r in spark.read.parquet(f"{folder}/alignments.parquet").collect()]


def distinct(rows):
    return list({(r.sample_id, r.qname, r.flag, r.rname, r.pos, r.mapq, r.cigar, r.rnext, r.pnext, r.tlen, r.seq, r.qual, tuple(r.tags)): r for r in rows}.values())


def observed(rows, genome):
    """``sample_id, contig, pos, ref, base, quality, mate, cycle`` of every aligned base."""
    for r in distinct(rows):
        ops = steps(r.cigar)
        if r.flag & 2308 or r.rname not in genome or not ops or not sum(n for n, op in ops if op in "MIS=X") == len(r.seq) == len(r.qual):
            continue
        at, ref = 0, r.pos - 1
        for n, op in ops:
            for i in range(n if op in "M=X" else 0):
                if 0 <= ref + i < len(genome[r.rname]):
                    pair, q = (genome[r.rname][ref + i].upper(), r.seq[at + i].upper()), ord(r.qual[at + i]) - 33
                    if q >= 1 and pair[0] in "ACGT" and pair[1] in "ACGT":
                        yield r.sample_id, r.rname, ref + i, *pair, q, 2 if r.flag & 128 else 1, len(r.seq) - at - i if r.flag & 16 else at + i + 1
            at += n if op in "MIS=X" else 0
            ref += n if op in "MDN=X" else 0


def test_variants_and_recalibration(spark, folder, rows):
    genome = parse_plain(spark.read.parquet(f"{folder}/genome_fasta.parquet").collect())[1]
    places, groups = defaultdict(list), defaultdict(lambda: [0, 0])
    for sample, contig, pos, ref, base, q, mate, cycle in observed(rows, genome):
        places[sample, contig, pos, ref].append((base, q))
        for key in ((sample, mate, cycle, q), (sample, q), (sample, mate, cycle, "all"), sample):
            groups[key][0] += 1
            groups[key][1] += base != ref
    wanted = {}
    for (sample, contig, pos, ref), seen in places.items():
        for alt in {base for base, _ in seen} - {ref}:
            scores = [
                sum(math.log10(((2 - k) * (1 - 10 ** (-q / 10) if b == ref else 10 ** (-q / 10) / 3) + k * (1 - 10 ** (-q / 10) if b == alt else 10 ** (-q / 10) / 3)) / 2) for b, q in seen if b in (ref, alt))
                for k in range(3)
            ]
            genotype = scores.index(max(scores))
            if genotype:
                bases = Counter(b for b, _ in seen)
                wanted[sample, contig, pos, ref, alt] = (bases[ref], bases[alt], len(seen), genotype, 10 * (scores[genotype] - scores[0]))
    found = {(r.sample_id, r.contig, r.pos, r.ref, r.alt): (r.n_ref, r.n_alt, r.depth, r.genotype, r.quality) for r in alignment_analysis.call_variants(spark, folder).collect()}
    assert found.keys() == wanted.keys() and all(found[key][:4] == wanted[key][:4] and math.isclose(found[key][4], wanted[key][4], rel_tol=1e-9) for key in wanted)

    def earned(key):
        return -10 * math.log10((groups[key][1] + 1) / (groups[key][0] + 2))

    found = alignment_analysis.recalibrate_qualities(spark, folder).collect()
    assert len(found) == sum(isinstance(key, tuple) and len(key) == 4 and key[3] != "all" for key in groups)
    for r in found:
        assert [r.observations, r.errors] == groups[r.sample_id, r.mate, r.cycle, r.quality]
        assert math.isclose(r.new_quality, earned((r.sample_id, r.quality)) + earned((r.sample_id, r.mate, r.cycle, "all")) - earned(r.sample_id), abs_tol=1e-9)


def test_duplicates(spark, folder, rows, scratch):
    fragments = defaultdict(lambda: [set(), 0])
    for r in distinct(rows):
        if r.flag & 2304:
            continue
        ops, fragment = steps(r.cigar), fragments[r.sample_id, r.qname]
        if r.rname != "*" and not r.flag & 4 and ops:
            clips = [sum(int(n) for n in re.findall(r"(\d+)", (re.search(p, r.cigar) or [""])[0])) for p in (r"^(\d+[SH])+", r"(\d+[SH])+$")]
            end = r.pos + sum(n for n, op in ops if op in "MDN=X") - 1 + clips[1] if r.flag & 16 else r.pos - clips[0]
            fragment[0].add((r.rname, bool(r.flag & 16), end))
        fragment[1] += sum(q for q in (ord(c) - 33 for c in r.qual) if q >= 15) if r.qual != "*" else 0
    groups = defaultdict(list)
    for (sample, name), (ends, quality) in fragments.items():
        if ends:
            groups[sample, frozenset(ends)].append((-quality, name))
    wanted = {(s, name): (len(ends), len(g), -q, (q, name) != min(g)) for (s, ends), g in groups.items() for q, name in g}
    marked = alignment_analysis.mark_duplicates(spark, folder)
    assert {(r.sample_id, r.qname): (r.ends, r.copies, r.quality, r.duplicate) for r in marked.collect()} == wanted
    exports.store_marked_duplicates(spark, folder, f"{scratch}/marked")
    stored = spark.read.parquet(f"{scratch}/marked").collect()
    assert len(stored) == len(rows) and all(bool(r.flag & 1024) == wanted.get((r.sample_id, r.qname), (0, 0, 0, False))[3] for r in stored)


def mapped(rows):
    return [(r, steps(r.cigar)) for r in rows if r.rname != "*" and not r.flag & 260 and steps(r.cigar)]


def blocks(r, ops):
    at = r.pos - 1
    for n, op in ops:
        if op in "M=X" and n:
            yield at, at + n
        at += n if op in "MDN=X" else 0


def test_depth_track(spark, folder, rows):
    depth = Counter((r.sample_id, r.rname, at) for r, ops in mapped(rows) for start, end in blocks(r, ops) for at in range(start, end))
    found = Counter()
    runs = sorted(map(tuple, alignment_analysis.write_coverage_track(spark, folder).collect()))
    for sample, contig, start, end, n in runs:
        found.update({(sample, contig, at): n for at in range(start, end)})
    assert found == depth
    assert not any(a[:2] == b[:2] and a[3] == b[2] and a[4] == b[4] for a, b in zip(runs, runs[1:]))


def test_merged_loci(spark, folder, rows):
    spans = defaultdict(list)
    for r, ops in mapped(rows):
        spans[r.rname].append((r.pos - 1, r.pos - 1 + sum(n for n, op in ops if op in "MDN=X"), r, ops))
    exons = annotation.read_gtf_exons(spark.read.parquet(f"{folder}/gtf_records.parquet")).collect()
    totals, wanted = defaultdict(set), {}
    for r, _ in mapped(rows):
        totals[r.sample_id].add(r.qname)
    for contig, found in spans.items():
        loci = []
        for span in sorted(found, key=lambda s: s[:2]):
            if loci and span[0] < loci[-1][1]:
                loci[-1][1] = max(loci[-1][1], span[1])
                loci[-1][2].append(span)
            else:
                loci.append([span[0], span[1], [span]])
        for start, end, members in loci:
            covered = len({at for _, _, r, ops in members for a, b in blocks(r, ops) for at in range(a, b)})
            known = any(e.contig == contig and e.exon_start < end and start < e.exon_end for e in exons)
            for sample, names in totals.items():
                n = len({r.qname for _, _, r, _ in members if r.sample_id == sample})
                wanted[contig, start, end, sample] = (known, covered, n, 1e9 * n / (covered * len(names)))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in alignment_analysis.merged_locus_expression(spark, folder).collect()}
    assert found.keys() == wanted.keys() and all(found[k][:3] == wanted[k][:3] and math.isclose(found[k][3], wanted[k][3]) for k in wanted)


def test_expression_changes(spark, folder):
    coverage = defaultdict(dict)
    for r in expression_files.read_coverage_matrix(spark, folder).collect():
        if r.coverage is not None and r.coverage >= 0:
            coverage[r.sample_id][r.gene_idx] = r.coverage
    wanted = {}
    for a in coverage:
        for b in (b for b in coverage if b > a):
            genes = coverage[a].keys() & coverage[b].keys()
            n, m, tested = sum(coverage[a][g] for g in genes), sum(coverage[b][g] for g in genes), {}
            for g in genes if n and m else ():
                x, y = coverage[a][g], coverage[b][g]
                s = (x + y) / (n + m)
                if 0 < s < 1:
                    z = (y / m - x / n) / math.sqrt(s * (1 - s) * (1 / n + 1 / m))
                    tested[g] = (math.log2(y / m / (x / n)) if x and y else None, z, math.erfc(abs(z) / math.sqrt(2)))
            ranked, least = sorted(tested, key=lambda g: tested[g][2]), 1.0
            q = {}
            for rank, g in reversed(list(enumerate(ranked, 1))):
                least = min(least, len(ranked) * tested[g][2] / rank)
                q[g] = least
            wanted |= {(g, a, b): (*tested[g], q[g]) for g in ranked}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in expression_files.differential_expression(spark, folder).collect()}
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        assert all((x is None and y is None) or math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-290) for x, y in zip(found[key], values)), key
    wide = expression_files.gene_fpkm_wide(spark, folder)
    assert wide.columns == ["gene_idx", *(f"fpkm_{i}" for i in range(1, 7))]
    tall = {(r.gene_idx, r.sample_id): r.fpkm for r in expression_files.gene_fpkm_matrix(spark, folder).collect()}
    assert {(r.gene_idx, i): r[f"fpkm_{i}"] for r in wide.collect() for i in range(1, 7)} == tall


def test_new_qualities_are_stored(spark, folder, rows, scratch):
    exports.store_recalibrated_alignments(spark, folder, f"{scratch}/new")
    new = {(r.sample_id, r.mate, r.cycle, r.quality): min(93, max(0, math.floor(r.new_quality + 0.5))) for r in alignment_analysis.recalibrate_qualities(spark, folder).collect()}

    def changed(r):
        cycles = range(len(r.qual), 0, -1) if r.flag & 16 else range(1, len(r.qual) + 1)
        return r.qual if r.qual == "*" else "".join(chr(33 + new.get((r.sample_id, 2 if r.flag & 128 else 1, cycle, ord(c) - 33), ord(c) - 33)) for cycle, c in zip(cycles, r.qual))

    stored = Counter((r.sample_id, r.qname, r.flag, r.pos, r.qual) for r in spark.read.parquet(f"{scratch}/new").collect())
    assert stored == Counter((r.sample_id, r.qname, r.flag, r.pos, changed(r)) for r in rows)
