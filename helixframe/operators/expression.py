"""Gene expression tables: gene ranges, expression loci, coverage, and their match.

Loci are matched to genes by their start only, scanning each replicon's genes
in file order: the first gene whose range holds the start wins, and the scan
stops at the first gene starting after it. That scan is equivalent to each
gene *owning* the disjoint range ``[lo_i, end_i)`` where ``lo_i`` is the
larger of the greatest start among genes ``0..i`` and the greatest end among
genes ``0..i-1``. Owned ranges never overlap, so matching is a binned
equi-join plus a range test, with no ranking over candidates.
"""

from __future__ import annotations

import math
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.intervals import explode_bins
from helixframe.operators.joins import broadcast_if_small
from helixframe.operators.ranking import global_rank

GENE_RANGE = r"^([0-9]+)\.\.([0-9]+)$"
LOCUS = r"^(.*):([0-9]+)-([0-9]+)$"
MATCH_BIN = 100_000


def read_gene_ranges(ptt_genes: DataFrame, seq_dict: DataFrame) -> DataFrame:
    """Gene rows of the gene tables, numbered in replicon (header) order, then line order.

    Header lines are rows whose location is not ``start..end``; they are
    skipped before numbering. Replicons missing from the header come after
    the listed ones, by name.
    """
    loc = F.trim(F.col("location"))
    genes = ptt_genes.filter(loc.rlike(GENE_RANGE)).select(
        "replicon",
        "line_no",
        F.regexp_extract(loc, GENE_RANGE, 1).cast("bigint").alias("start_pos"),
        F.regexp_extract(loc, GENE_RANGE, 2).cast("bigint").alias("end_pos"),
    )
    order = broadcast_if_small(seq_dict.select(F.col("contig").alias("replicon"), "contig_rank"))
    genes = genes.join(order, "replicon", "left")
    ranked = global_rank(
        genes,
        [F.col("contig_rank").asc_nulls_last(), F.col("replicon").asc(), F.col("line_no").asc()],
        rank_col="_r",
    )
    return ranked.select(
        (F.col("_r") - 1).alias("gene_idx"), "replicon", "line_no", "start_pos", "end_pos"
    )


def read_fpkm_tracking(fpkm_tracking: DataFrame) -> DataFrame:
    """Expression rows with the locus split into contig, start and end."""
    ok = F.col("locus").rlike(LOCUS)
    return fpkm_tracking.select(
        "sample_id",
        "line_no",
        F.when(ok, F.regexp_extract("locus", LOCUS, 1)).alias("contig"),
        F.when(ok, F.regexp_extract("locus", LOCUS, 2).try_cast("bigint")).alias("start_pos"),
        F.when(ok, F.regexp_extract("locus", LOCUS, 3).try_cast("bigint")).alias("end_pos"),
        "fpkm",
    )


def read_coverage_matrix(coverage_matrix: DataFrame, n_samples: int = 6) -> DataFrame:
    """One coverage value per gene and experiment from the space-separated matrix.

    Missing fields give 0, fields that are not integers give null, and fields
    beyond ``n_samples`` are ignored.
    """
    fields = F.split(F.trim(F.col("counts")), " +")
    return coverage_matrix.select(
        F.col("line_no").alias("gene_idx"),
        F.posexplode(F.array_repeat(F.lit(0), n_samples)).alias("_j", "_z"),
        fields.alias("_f"),
    ).select(
        "gene_idx",
        (F.col("_j") + 1).cast("int").alias("sample_id"),
        F.when(
            F.col("_j") < F.size(F.filter(F.col("_f"), lambda x: F.length(x) > 0)),
            F.get(F.col("_f"), F.col("_j")).try_cast("bigint"),
        ).otherwise(F.lit(0).cast("bigint")).alias("coverage"),
    )


def owned_ranges(genes: DataFrame) -> DataFrame:
    """Each gene's disjoint owned range ``[lo, end_pos)`` under the first-match scan."""
    upto = Window.partitionBy("replicon").orderBy("line_no", "gene_idx").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("replicon").orderBy("line_no", "gene_idx").rowsBetween(Window.unboundedPreceding, -1)
    ranges = genes.select(
        "gene_idx",
        "replicon",
        F.greatest(F.max("start_pos").over(upto), F.coalesce(F.max("end_pos").over(before), F.lit(-1))).alias("lo"),
        F.col("end_pos").alias("hi"),
    )
    return ranges.filter(F.col("lo") < F.col("hi"))


def assign_loci_to_genes(loci: DataFrame, genes: DataFrame, bin_size: int = MATCH_BIN) -> DataFrame:
    """Give each locus the gene whose owned range holds its start; null when none."""
    ranges = explode_bins(owned_ranges(genes), "lo", "hi", bin_size)
    ranges = ranges.select(F.col("replicon").alias("contig"), "bin", "lo", "hi", "gene_idx")
    keyed = loci.withColumn("bin", F.floor(F.col("start_pos") / F.lit(bin_size)).cast("bigint"))
    cond = (
        (keyed["contig"] == ranges["contig"])
        & (keyed["bin"] == ranges["bin"])
        & (ranges["lo"] <= keyed["start_pos"])
        & (keyed["start_pos"] < ranges["hi"])
    )
    return keyed.join(ranges, cond, "left").select(
        keyed["sample_id"], keyed["line_no"], ranges["gene_idx"], keyed["fpkm"]
    )


def gene_fpkm_matrix(assigned: DataFrame, genes: DataFrame, n_samples: int = 6) -> DataFrame:
    """FPKM per gene and experiment: the assigned locus with the highest line wins, else 0."""
    per = assigned.filter(F.col("gene_idx").isNotNull()).groupBy("gene_idx", "sample_id").agg(
        F.max_by("fpkm", "line_no").alias("fpkm"), F.count(F.lit(1)).alias("n_loci")
    )
    grid = genes.select("gene_idx", F.explode(F.sequence(F.lit(1), F.lit(n_samples))).alias("sample_id"))
    return grid.join(per, ["gene_idx", "sample_id"], "left").select(
        "gene_idx",
        F.col("sample_id").cast("int"),
        F.coalesce(F.col("fpkm"), F.lit(0.0)).alias("fpkm"),
        F.coalesce(F.col("n_loci"), F.lit(0)).cast("bigint").alias("n_loci"),
    )


def gene_fpkm_wide(matrix: DataFrame, n_samples: int = 6) -> DataFrame:
    """The matrix pivoted: one row per gene, a column ``fpkm_<i>`` for every experiment, 0 where it has no row."""
    samples = range(1, n_samples + 1)
    return matrix.groupBy("gene_idx").agg(*(F.coalesce(F.max(F.when(F.col("sample_id") == i, F.col("fpkm"))), F.lit(0.0)).alias(f"fpkm_{i}") for i in samples))


def differential_expression(coverage: DataFrame) -> DataFrame:
    """Test every gene for a change between every two experiments, by its share of all their coverage.

    ``coverage`` has ``gene_idx, sample_id, coverage``; genes without coverage of zero or more in both are left out,
    as are those that cannot differ. ``z`` is the difference of shares in standard errors, ``p_value`` its two-sided
    normal probability (0 below 1e-300), ``q_value`` the least share of false discoveries among all genes reported with it.

    The ranks behind that run over the genes of one pair of experiments, which the annotation bounds.
    """
    counted = coverage.filter(F.col("coverage") >= 0)
    one, two = (counted.select("gene_idx", F.col("sample_id").alias(f"sample_{side}"), F.col("coverage").cast("double").alias(f"x_{side}")) for side in "ab")
    pair = ["sample_a", "sample_b"]
    both = one.join(two, "gene_idx").filter("sample_a < sample_b")
    both = both.join(both.groupBy(*pair).agg(F.sum("x_a").alias("n_a"), F.sum("x_b").alias("n_b")), pair)
    shares = {side: F.try_divide(F.col(f"x_{side}"), F.col(f"n_{side}")) for side in "ab"}
    share = F.try_divide(F.col("x_a") + F.col("x_b"), F.col("n_a") + F.col("n_b"))
    spread = F.sqrt(share * (1 - share) * (F.try_divide(F.lit(1.0), F.col("n_a")) + F.try_divide(F.lit(1.0), F.col("n_b"))))

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        chance = z.map(lambda value: math.erfc(abs(value) / math.sqrt(2)))
        return chance.where(chance >= 1e-300, 0.0)

    tested = both.withColumn("z", F.try_divide(shares["b"] - shares["a"], spread)).filter(F.col("z").isNotNull() & ~F.isnan("z"))
    tested = tested.withColumn("log2_fold", F.when((F.col("x_a") > 0) & (F.col("x_b") > 0), F.log2(shares["b"] / shares["a"]))).withColumn("p_value", two_sided("z"))
    by_chance = Window.partitionBy(*pair).orderBy("p_value")
    found = F.count(F.lit(1)).over(by_chance.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    tested = tested.withColumn("_q", F.col("p_value") * F.count(F.lit(1)).over(Window.partitionBy(*pair)) / found)
    q_value = F.least(F.lit(1.0), F.min("_q").over(by_chance.rangeBetween(Window.currentRow, Window.unboundedFollowing)))
    return tested.select("gene_idx", *pair, "log2_fold", "z", "p_value", q_value.alias("q_value"))


def coverage_vs_fpkm(matrix: DataFrame, coverage: DataFrame) -> DataFrame:
    """The (coverage, FPKM) point of every gene in every experiment."""
    return matrix.join(coverage, ["gene_idx", "sample_id"], "left").select(
        "sample_id", "gene_idx", "coverage", "fpkm"
    )


def fpkm_coverage_correlation(points: DataFrame, n_samples: int = 6) -> DataFrame:
    """Per experiment: Pearson and Spearman (average ranks) correlation of coverage and FPKM."""
    pts = points.filter(F.col("coverage").isNotNull()).withColumn("coverage", F.col("coverage").cast("double"))

    def avg_rank(col: str):
        by = Window.partitionBy("sample_id").orderBy(col)
        ties = Window.partitionBy("sample_id", col)
        return F.rank().over(by) + (F.count(F.lit(1)).over(ties) - 1) / 2.0

    ranked = pts.withColumn("_rc", avg_rank("coverage")).withColumn("_rf", avg_rank("fpkm"))

    def corr(a: str, b: str):
        ok = (F.count(F.lit(1)) >= 2) & (F.stddev_pop(a) > 0) & (F.stddev_pop(b) > 0)
        return F.when(ok, F.corr(a, b))

    stats = ranked.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("genes"),
        F.count_if(F.col("fpkm") > 0).alias("matched"),
        corr("coverage", "fpkm").alias("pearson"),
        corr("_rc", "_rf").alias("spearman"),
    )
    samples = points.sparkSession.range(1, n_samples + 1).select(F.col("id").cast("int").alias("sample_id"))
    return samples.join(stats, "sample_id", "left").select(
        "sample_id",
        F.coalesce(F.col("genes"), F.lit(0)).cast("bigint").alias("genes"),
        F.coalesce(F.col("matched"), F.lit(0)).cast("bigint").alias("matched"),
        "pearson",
        "spearman",
    )


# Reference SQL (DuckDB) for the parsed expression rows and the coverage matrix.
READ_FPKM_TRACKING_SQL = """
SELECT sample_id, line_no,
       CASE WHEN regexp_matches(locus, '^(.*):([0-9]+)-([0-9]+)$') THEN regexp_extract(locus, '^(.*):([0-9]+)-([0-9]+)$', 1) END AS contig,
       CASE WHEN regexp_matches(locus, '^(.*):([0-9]+)-([0-9]+)$') THEN TRY_CAST(regexp_extract(locus, '^(.*):([0-9]+)-([0-9]+)$', 2) AS BIGINT) END AS start_pos,
       CASE WHEN regexp_matches(locus, '^(.*):([0-9]+)-([0-9]+)$') THEN TRY_CAST(regexp_extract(locus, '^(.*):([0-9]+)-([0-9]+)$', 3) AS BIGINT) END AS end_pos,
       fpkm
FROM fpkm_tracking
"""

READ_COVERAGE_MATRIX_SQL = """
WITH f AS (
  SELECT line_no, list_filter(string_split_regex(trim(counts), ' +'), lambda x: length(x) > 0) AS fields
  FROM coverage_matrix
)
SELECT line_no AS gene_idx, CAST(j AS INTEGER) AS sample_id,
       CASE WHEN j <= len(fields) THEN TRY_CAST(fields[j] AS BIGINT) ELSE 0 END AS coverage
FROM f, range(1, 7) t(j)
"""
