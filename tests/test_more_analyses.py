"""Further checks: quantiles, per-mate stats, merged SAM ranks, candidates, recall, correlation."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np

from helixframe.operators import sorting
from helixframe.plans import alignment_analysis, alignment_files, expression_files
from tests import brute
from tests.oracle import assert_ranked, run_sql


def test_insert_size_quantiles(spark, sf001):
    pairs = alignment_analysis.pair_mates(spark, sf001).collect()
    vals = defaultdict(list)
    for p in pairs:
        if p["class"] == "concordant":
            vals[p.sample_id].append(p.inner_distance)
    for r in alignment_analysis.approx_insert_size_quantiles(spark, sf001).collect():
        v = sorted(vals[r.sample_id])
        n = len(v)
        assert r.n == n and r.value in v
        frac = sum(1 for x in v if x <= r.value) / n
        exact = v[math.ceil(r.q * n) - 1]
        assert abs(frac - r.q) <= 0.01 or r.value == exact
        assert abs(r.mean - np.mean(v)) < 1e-6 and abs(r.sd - np.std(v)) < 1e-6


def test_merged_sam_ranks(spark, sf001):
    actual = alignment_files.merge_alignment_parts_to_sam(spark, sf001)
    expected = run_sql(sf001, sorting.MERGE_ALIGNMENT_PARTS_SQL)
    assert_ranked(actual, expected, "rank", ["sample_id", "rname", "pos"], ["line"])


def test_junction_recall(spark, sf001):
    rows = [r.asDict() for r in spark.read.parquet(f"{sf001}/alignments.parquet").collect()]
    found = defaultdict(set)
    for (s, c, a, b), (_, left, right, _) in brute.junctions(rows).items():
        if left >= 8 and right >= 8:
            found[s].add((c, a, b))
    annotated = {(r.contig, r.start_pos, r.end_pos) for r in alignment_analysis.annotation_junctions(spark, sf001).collect()}
    for r in alignment_analysis.annotation_junction_recall(spark, sf001).collect():
        f = found[r.sample_id]
        hits = len(f & annotated)
        assert (r.found, r.annotated, r.hits) == (len(f), len(annotated), hits)
        assert r.precision == (hits / len(f) if f else None)


def test_correlation(spark, sf001):
    pts = expression_files.coverage_vs_fpkm(spark, sf001).collect()
    by = defaultdict(list)
    for p in pts:
        if p.coverage is not None:
            by[p.sample_id].append((float(p.coverage), p.fpkm))

    def ranks(xs):
        order = sorted(range(len(xs)), key=lambda i: xs[i])
        out = [0.0] * len(xs)
        i = 0
        while i < len(order):
            j = i
            while j + 1 < len(order) and xs[order[j + 1]] == xs[order[i]]:
                j += 1
            for k in range(i, j + 1):
                out[order[k]] = (i + j) / 2 + 1
            i = j + 1
        return out

    got = {r.sample_id: r for r in expression_files.fpkm_coverage_correlation(spark, sf001).collect()}
    for s, xy in by.items():
        x, y = [a for a, _ in xy], [b for _, b in xy]
        assert got[s].genes == len(xy) and got[s].matched == sum(1 for b in y if b > 0)
        if len(xy) >= 2 and np.std(x) > 0 and np.std(y) > 0:
            assert abs(got[s].pearson - np.corrcoef(x, y)[0, 1]) < 1e-9
            assert abs(got[s].spearman - np.corrcoef(ranks(x), ranks(y))[0, 1]) < 1e-9
