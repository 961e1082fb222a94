"""Gene matching and expression tables compared with a literal first-match scan."""

from __future__ import annotations

import re

from helixframe.operators import expression
from helixframe.plans import expression_files


def _scan(genes, start):
    """The file-order scan: first gene holding the start wins; stop at a gene starting after it."""
    for idx, s, e in genes:
        if s > start:
            return None
        if s <= start < e:
            return idx
    return None


def test_hand_worked_matching(spark):
    # Made-up gene ranges and loci for the test.
    genes = spark.createDataFrame(
        [(0, "c", 0, 100, 200), (1, "c", 1, 150, 300), (2, "c", 2, 400, 500), (3, "c", 3, 350, 380)],
        "gene_idx long, replicon string, line_no long, start_pos long, end_pos long",
    )
    starts = [100, 199, 200, 300, 360, 450, 410]
    loci = spark.createDataFrame(
        [(1, i, "c", s, float(i + 1)) for i, s in enumerate(starts)],
        "sample_id int, line_no long, contig string, start_pos long, fpkm double",
    )
    got = {r.line_no: r.gene_idx for r in expression.assign_loci_to_genes(loci, genes).collect()}
    assert [got[i] for i in range(7)] == [0, 0, 1, None, None, 2, 2]


def test_assignment_matches_scan(spark, sf001):
    genes = expression_files.read_gene_ranges(spark, sf001).collect()
    by_rep = {}
    for g in sorted(genes, key=lambda g: (g.replicon, g.line_no)):
        by_rep.setdefault(g.replicon, []).append((g.gene_idx, g.start_pos, g.end_pos))
    rows = spark.read.parquet(f"{sf001}/fpkm_tracking.parquet").collect()
    want = {}
    for r in rows:
        m = re.match(r"^(.*):([0-9]+)-([0-9]+)$", r.locus)
        gene = _scan(by_rep.get(m.group(1), []), int(m.group(2))) if m else None
        want[(r.sample_id, r.line_no)] = gene
    got = {(r.sample_id, r.line_no): r.gene_idx for r in expression_files.assign_loci_to_genes(spark, sf001).collect()}
    assert got == want


def test_gene_ranges_skip_headers_and_number_densely(spark, sf001):
    rows = expression_files.read_gene_ranges(spark, sf001).collect()
    assert sorted(r.gene_idx for r in rows) == list(range(len(rows)))
    raw = spark.read.parquet(f"{sf001}/ptt_genes.parquet").collect()
    assert len(rows) == sum(1 for r in raw if re.match(r"^[0-9]+\.\.[0-9]+$", r.location.strip()))


def test_matrix_last_line_wins(spark, sf001):
    assigned = expression_files.assign_loci_to_genes(spark, sf001).collect()
    best = {}
    for r in assigned:
        if r.gene_idx is None:
            continue
        k = (r.gene_idx, r.sample_id)
        if k not in best or r.line_no > best[k][0]:
            best[k] = (r.line_no, r.fpkm)
    m = expression_files.gene_fpkm_matrix(spark, sf001).collect()
    n_genes = expression_files.read_gene_ranges(spark, sf001).count()
    assert len(m) == n_genes * 6
    for r in m:
        assert r.fpkm == best.get((r.gene_idx, r.sample_id), (0, 0.0))[1]


def test_coverage_matrix_fields(spark):
    # Made-up matrix lines for the test, one with a non-integer field.
    df = spark.createDataFrame([(0, "1 2 3 4 5 6 7"), (1, " 4  5 x "), (2, "")], "line_no long, counts string")
    got = {(r.gene_idx, r.sample_id): r.coverage for r in expression.read_coverage_matrix(df, 6).collect()}
    assert [got[(0, j)] for j in range(1, 7)] == [1, 2, 3, 4, 5, 6]
    assert [got[(1, j)] for j in range(1, 7)] == [4, 5, None, 0, 0, 0]
    assert [got[(2, j)] for j in range(1, 7)] == [0] * 6
