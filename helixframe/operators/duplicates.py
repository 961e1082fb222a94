"""Copies of one molecule among sequenced fragments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.cigar import cigar_ok, cigar_ops, ref_length
from helixframe.functions.sequence import flag_set, row_fingerprint

REVERSE, DUPLICATE = 16, 1024
#: Qualities below this don't count towards a fragment's quality.
LEAST_QUALITY = 15


def mark_duplicates(alignments: DataFrame) -> DataFrame:
    """Fragments that start and end alike, and which of them is the one to keep.

    A fragment is all records of a read name; its ends are where each mapped record's first sequenced
    base lies, clipped bases counted as if aligned, with contig and strand. Of fragments of one experiment with
    equal ends the one of highest quality is no duplicate, on ties that of the smallest name.
    Returns ``sample_id, qname, ends, copies, quality, duplicate`` for every fragment with an end.

    A group is compared by its least element, found with partial aggregates, so its size does not matter.
    """
    rows = alignments.filter(~flag_set(F.col("flag"), 256 | 2048)).select("sample_id", "qname", "flag", "rname", "pos", "cigar", "qual", *row_fingerprint(alignments)).dropDuplicates(["_h1", "_h2"])
    clipped = [F.coalesce(F.expr(f"aggregate(regexp_extract_all(regexp_extract(cigar, '{pattern}', 1), '([0-9]+)', 1), 0L, (total, n) -> total + cast(n AS BIGINT))"), F.lit(0)) for pattern in (r"^((?:[0-9]+[SH])+)", r"((?:[0-9]+[SH])+)$")]
    reverse = flag_set(F.col("flag"), REVERSE)
    first = F.when(reverse, F.col("pos") + ref_length(cigar_ops(F.col("cigar"))) - 1 + clipped[1]).otherwise(F.col("pos") - clipped[0])
    placed = (F.col("rname") != "*") & ~flag_set(F.col("flag"), 4) & cigar_ok(F.col("cigar"))
    good = F.expr(f"aggregate(transform(split(qual, ''), c -> ascii(c) - 33), 0L, (total, q) -> total + IF(q >= {LEAST_QUALITY}, q, 0))")
    fragments = rows.groupBy("sample_id", "qname").agg(
        F.array_sort(F.collect_set(F.when(placed, F.struct(F.col("rname").alias("contig"), reverse.alias("reverse"), first.alias("at"))))).alias("_ends"),
        F.sum(F.when(F.col("qual") == "*", 0).otherwise(good)).alias("quality"),
    ).filter(F.size("_ends") > 0)
    order = F.struct((-F.col("quality")).alias("worse"), "qname")
    groups = fragments.groupBy("sample_id", "_ends").agg(F.count(F.lit(1)).alias("copies"), F.min(order).alias("_kept"))
    return fragments.join(groups, ["sample_id", "_ends"]).select(
        "sample_id", "qname", F.size("_ends").alias("ends"), "copies", "quality", (F.col("qname") != F.col("_kept.qname")).alias("duplicate")
    )


def with_duplicate_flags(alignments: DataFrame, marked: DataFrame) -> DataFrame:
    """All alignments, with flag bit 1024 set on the records of duplicates and unset on the others."""
    copies = marked.filter("duplicate").select("sample_id", "qname", F.lit(DUPLICATE).alias("_bit"))
    flag = F.col("flag").bitwiseAND(F.lit(~DUPLICATE)).bitwiseOR(F.coalesce("_bit", F.lit(0)))
    return alignments.join(copies, ["sample_id", "qname"], "left").withColumn("flag", flag).select(alignments.columns)
