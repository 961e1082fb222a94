"""Orders of alignment records compared with reference SQL and hand-worked cases."""

from __future__ import annotations

from pyspark.sql import functions as F

from helixframe.operators import sorting
from helixframe.plans import alignment_files
from tests.oracle import assert_ranked, assert_same_rows, run_sql


def test_dictionary_sort_matches_sql(spark, sf001):
    actual = alignment_files.dictionary_sort(spark, sf001)
    expected = run_sql(sf001, sorting.DICTIONARY_SORT_SQL)
    assert_ranked(actual, expected, "rank", ["rname", "pos"], ["contig_rank", "qname", "flag"])


def test_dictionary_sort_hand_case(spark):
    # Made-up header and records for the test: header order chr2, chr10, chr1; bin size 100.
    header = spark.createDataFrame(
        [(0, "@HD\tVN:1.0"), (1, "@SQ\tSN:chr2\tLN:5000"), (2, "@SQ\tLN:900\tSN:chr10"), (3, "@SQ\tSN:chr1\tLN:800")],
        "line_no long, line string",
    )
    alns = spark.createDataFrame(
        [("a", 0, "chr1", 150), ("b", 0, "chr10", 5), ("c", 0, "chr2", 100), ("d", 0, "chr2", 99),
         ("e", 4, "*", 0), ("f", 0, "chr2", 1000), ("g", 0, "chr2", 120)],
        "qname string, flag int, rname string, pos long",
    )
    from helixframe.sources.sam import read_sequence_dictionary

    out = sorting.dictionary_sort(alns, read_sequence_dictionary(header)).orderBy("rank").collect()
    assert [r.qname for r in out] == list("dcgfbae")
    by_name = sorting.global_sort_by_name(alns, bin_size=100).orderBy("rank").collect()
    assert [r.qname for r in by_name] == list("eabdcgf")
    manifest = {r.shard: r.records for r in sorting.bin_manifest(alns, bin_size=100).collect()}
    assert manifest == {"chr2-99": 1, "chr2-100": 2, "chr2-1000": 1, "chr10-5": 1, "chr1-150": 1, "~~UNMAPPED": 1}


def test_global_sort_by_name_matches_sql(spark, sf001):
    actual = alignment_files.global_sort_by_name(spark, sf001)
    expected = run_sql(sf001, sorting.GLOBAL_SORT_BY_NAME_SQL)
    assert_ranked(actual, expected, "rank", ["rname", "pos"], ["bin", "qname", "flag"])


def test_sort_hits_by_read_matches_sql(spark, sf001):
    actual = alignment_files.sort_hits_by_read(spark, sf001)
    expected = run_sql(sf001, sorting.SORT_HITS_BY_READ_SQL)
    assert_ranked(actual, expected, "rank", ["sample_id", "qname"], ["flag", "rname", "pos"])


def test_bin_manifest_matches_sql(spark, sf001):
    actual = alignment_files.bin_manifest(spark, sf001)
    expected = run_sql(sf001, sorting.BIN_MANIFEST_SQL)
    assert_same_rows(actual, expected, ["shard", "rname", "bin", "first_pos", "records"])


def test_binned_sort_orders_inside_shards(spark, sf001):
    out = alignment_files.binned_sort_alignments(spark, sf001)
    total = spark.read.parquet(f"{sf001}/alignments.parquet").count()
    assert out.count() == total
    bad = (
        out.filter(F.col("shard") != "~~UNMAPPED")
        .groupBy("shard")
        .agg(F.count("*").alias("n"), F.max("order_in_shard").alias("m"), F.min("pos").alias("p"),
             F.min("order_in_shard").alias("lo"))
        .filter("n != m or lo != 1 or shard != concat(split(shard, '-')[0], '-', p) and shard not like '%-%-%'")
    )
    assert bad.count() == 0
    # Positions ascend with order_in_shard.
    from pyspark.sql import Window

    w = Window.partitionBy("shard").orderBy("order_in_shard")
    dec = out.filter(F.col("shard") != "~~UNMAPPED").withColumn("prev", F.lag("pos").over(w)).filter("prev > pos")
    assert dec.count() == 0


def test_rank_independent_of_partition_count(spark, sf001):
    from helixframe.operators.ranking import global_rank

    df = spark.read.parquet(f"{sf001}/alignments.parquet").select("rname", "pos", "qname")
    a = global_rank(df, [F.col("rname"), F.col("pos")], num_partitions=3)
    b = global_rank(df, [F.col("rname"), F.col("pos")], num_partitions=17)
    ra = sorted((r.rname, r.pos, r.rank) for r in a.collect())
    rb = sorted((r.rname, r.pos, r.rank) for r in b.collect())
    assert [x[:2] for x in ra] == [x[:2] for x in rb]
    assert sorted(x[2] for x in ra) == list(range(1, df.count() + 1))
