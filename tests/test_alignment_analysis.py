"""Record analyses compared with brute-force Python and reference SQL."""

from __future__ import annotations

from helixframe.operators import records
from helixframe.plans import alignment_analysis
from tests import brute
from tests.oracle import assert_same_rows, run_sql


def _rows(spark, data_dir):
    return [r.asDict() for r in spark.read.parquet(f"{data_dir}/alignments.parquet").collect()]


def test_alignment_summary_matches_sql(spark, sf001):
    actual = alignment_analysis.alignment_summary(spark, sf001)
    expected = run_sql(sf001, records.ALIGNMENT_SUMMARY_SQL)
    cols = ["sample_id", "records", "unmapped", "flagged_unmapped", "secondary", "spliced", "repeated",
            "off_header", "reads", "top_contig", "top_share"]
    assert_same_rows(actual, expected, cols)


def test_alignment_summary_odd_rows(spark, odd):
    actual = alignment_analysis.alignment_summary(spark, odd)
    expected = run_sql(odd, records.ALIGNMENT_SUMMARY_SQL)
    assert_same_rows(actual, expected, ["sample_id", "records", "repeated", "off_header", "reads", "top_contig"])


def test_report_junctions_brute(spark, sf001):
    want = brute.junctions(_rows(spark, sf001))
    got = {
        (r.sample_id, r.contig, r.start_pos, r.end_pos): (r.depth, r.max_left_anchor, r.max_right_anchor, r.strand)
        for r in alignment_analysis.report_junctions(spark, sf001).collect()
    }
    assert got == want


def test_report_indels_brute(spark, sf001):
    want = brute.indels(_rows(spark, sf001))
    got = {
        (r.sample_id, r.kind, r.contig, r.start_pos, r.end_pos, r.inserted): r.depth
        for r in alignment_analysis.report_indels(spark, sf001).collect()
    }
    assert got == dict(want)


def test_loci_brute(spark, sf001):
    want = brute.loci(_rows(spark, sf001))
    got = {
        (r.sample_id, r.contig, r.start_pos): (r.end_pos, r.records)
        for r in alignment_analysis.assemble_expressed_loci(spark, sf001).collect()
    }
    assert got == want


def test_islands_brute(spark, sf0001):
    want = brute.islands(_rows(spark, sf0001))
    got = {
        (r.sample_id, r.contig, r.start_pos): (r.end_pos, r.max_depth)
        for r in alignment_analysis.coverage_islands(spark, sf0001).collect()
    }
    assert got == want


def test_sweep_independent_of_bin_size(spark, sf001):
    from pyspark.sql import functions as F

    from helixframe.operators.intervals import merge_overlapping

    a = records.primary_aligned(spark.read.parquet(f"{sf001}/alignments.parquet")).select(
        "sample_id", F.col("rname").alias("contig"), (F.col("pos") - 1).alias("start"), (F.col("pos") + 99).alias("end")
    )
    r1 = sorted(tuple(r) for r in merge_overlapping(a, ["sample_id", "contig"], False, bin_size=37).collect())
    r2 = sorted(tuple(r) for r in merge_overlapping(a, ["sample_id", "contig"], False, bin_size=100_000).collect())
    assert r1 == r2


def test_fingerprint_tells_null_placement_apart(spark):
    from helixframe.functions.sequence import row_fingerprint

    # Made-up rows differing only in which column is null.
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    fp = df.select(*row_fingerprint(df)).distinct().count()
    assert fp == 2
