"""More analyses checked against plain Python on the sample tables."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from helixframe.plans import alignment_analysis
from tests import brute

ORDER = ["AS", "XS", "XN", "XM", "XO", "XG", "NM", "MD", "YT"]


def _alns(spark, d):
    return [r.asDict() for r in spark.read.parquet(f"{d}/alignments.parquet").collect()]


def test_tag_order(spark, odd):
    want = Counter()
    for r in _alns(spark, odd):
        tags = [t.strip() for t in r["tags"]]
        tags = [(i, t) for i, t in enumerate(tags) if t]

        def key(it):
            name = it[1].split(":", 1)[0]
            return (ORDER.index(name), "", it[0]) if name in ORDER else (len(ORDER), name, it[0])

        want[(r["sample_id"], r["qname"], r["flag"], r["pos"], tuple(t for _, t in sorted(tags, key=key)))] += 1
    got = Counter((r.sample_id, r.qname, r.flag, r.pos, tuple(r.tags)) for r in alignment_analysis.normalize_sam_tags(spark, odd).collect())
    assert got == want


def test_pair_mates_brute(spark, sf001):
    recs = {}
    for r in _alns(spark, sf001):
        if r["flag"] & 256 or r["flag"] & 2048:
            continue
        recs[str(r)] = r
    by = defaultdict(list)
    for r in recs.values():
        by[(r["sample_id"], r["qname"])].append(r)
    want = {}
    for k, rs in by.items():
        m1 = [r for r in rs if r["flag"] & 64]
        m2 = [r for r in rs if r["flag"] & 128]
        def mapped(r):
            return r["rname"] != "*" and not r["flag"] & 4

        if len(m1) > 1 or len(m2) > 1:
            want[k] = ("ambiguous", None)
            continue
        a, b = (m1[0] if m1 else None), (m2[0] if m2 else None)
        n_mapped = sum(1 for x in (a, b) if x is not None and mapped(x))
        n_present = sum(1 for x in (a, b) if x is not None)
        if a and b and mapped(a) and mapped(b):
            if a["rname"] == b["rname"] and bool(a["flag"] & 16) != bool(b["flag"] & 16):
                fwd, rev = (b, a) if a["flag"] & 16 else (a, b)
                if fwd["pos"] <= rev["pos"]:
                    reflen = sum(n for n, op in brute.ops(fwd["cigar"]) if op in "MDN=X")
                    want[k] = ("concordant", rev["pos"] - fwd["pos"] - reflen)
                    continue
            want[k] = ("discordant", None)
        elif n_mapped == 1 or n_present == 1:
            want[k] = ("mixed", None)
        else:
            want[k] = ("unmapped", None)
    got = {(r.sample_id, r.qname): (r["class"], r.inner_distance) for r in alignment_analysis.pair_mates(spark, sf001).collect()}
    assert got == want


def _genes(spark, d):
    exons = alignment_analysis.read_gtf_exons(spark, d).collect()
    genes = defaultdict(list)
    for e in exons:
        genes[e.gene_id].append((e.contig, e.exon_start, e.exon_end))
    return genes


def _blocks(r):
    return [(ref, ref + n) for op, n, ref, _ in brute.walk(r) if op in "M=X"]


def test_fpkm_brute(spark, sf0001):
    rows = _alns(spark, sf0001)
    genes = _genes(spark, sf0001)
    samples = {r["sample_id"] for r in rows}
    total, frags = Counter(), Counter()
    for r in rows:
        if r["rname"] == "*" or r["flag"] & 4 or not (r["cigar"] and brute.CIGAR_RE.match(r["cigar"])):
            continue
        nh = [t for t in r["tags"] if t.startswith("NH:i:")]
        h = float(nh[0][5:]) if nh else 1.0
        w = 1 / (2 * h) if r["flag"] & 1 else 1 / h
        total[r["sample_id"]] += w
        bl = _blocks(r)
        for g, ex in genes.items():
            if any(c == r["rname"] and s < be and bs < e for c, s, e in ex for bs, be in bl):
                frags[(r["sample_id"], g)] += w
    got = {(x.sample_id, x.gene_id): (x.frags, x.fpkm, x.exonic_length) for x in alignment_analysis.quantify_gene_fpkm(spark, sf0001).collect()}
    assert len(got) == len(samples) * len(genes)
    for (s, g), (f, fpkm, length) in got.items():
        assert abs(f - frags[(s, g)]) < 1e-6
        covered = set()
        for c, a, b in genes[g]:
            covered |= {(c, x) for x in range(a, b)}
        assert length == len(covered)
        if total[s] > 0:
            assert abs(fpkm - 1e9 * frags[(s, g)] / (length * total[s])) < 1e-6 * max(1.0, fpkm)


def test_reads_per_gene_brute(spark, sf0001):
    rows = _alns(spark, sf0001)
    genes = _genes(spark, sf0001)
    names = defaultdict(set)
    for r in rows:
        if not brute.usable(r):
            continue
        bl = _blocks(r)
        for g, ex in genes.items():
            if any(c == r["rname"] and s < be and bs < e for c, s, e in ex for bs, be in bl):
                names[(r["sample_id"], g)].add(r["qname"])
    got = {(x.sample_id, x.gene_id): x.fragments for x in alignment_analysis.count_reads_per_gene(spark, sf0001).collect()}
    assert got == {k: len(v) for k, v in names.items()}


def test_filter_junctions_brute(spark, sf001):
    rows = _alns(spark, sf001)
    junctions = brute.junctions(rows)
    cover = Counter()
    for r in rows:
        if not brute.usable(r):
            continue
        for a, b in _blocks(r):
            for k in junctions:
                if k[0] == r["sample_id"] and k[1] == r["rname"] and a <= k[2] - 1 < b:
                    cover[k] += 1
    want = {}
    for k, (depth, left, right, strand) in junctions.items():
        frac = depth / cover[k] if cover[k] else None
        if left >= 8 and right >= 8 and 50 <= k[3] - k[2] <= 500000 and frac is not None and frac >= 0.15:
            want[k] = round(frac, 9)
    got = {(r.sample_id, r.contig, r.start_pos, r.end_pos): round(r.fraction, 9) for r in alignment_analysis.filter_junctions(spark, sf001).collect()}
    assert got == want


def test_unmapped_pairs_ranked_by_name(spark, sf001):
    out = alignment_analysis.unmapped_reads_to_fastq_pairs(spark, sf001).collect()
    groups = defaultdict(list)
    for r in out:
        groups[(r.sample_id, r.mate)].append(r)
    n_unmapped = sum(1 for r in _alns(spark, sf001) if r["rname"] == "*")
    assert sum(len(v) for v in groups.values()) == n_unmapped
    for rs in groups.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1))
        names = [r.name.encode() for r in rs]
        assert names == sorted(names)
        assert all(re.search(r"/[12]$", r.name) for r in rs)
