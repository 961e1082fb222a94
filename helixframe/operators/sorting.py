"""Orders of alignment records: by header contig order, by name, by read.

All ranks come from :func:`helixframe.operators.ranking.global_rank`, which
range-partitions the records, so no task ever holds more than its share of
rows even when one contig (or the unmapped bucket) is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.joins import broadcast_if_small
from helixframe.operators.ranking import global_rank
from helixframe.sources.sam import sam_line

UNMAPPED_SHARD = "~~UNMAPPED"
DEFAULT_BIN_SIZE = 100_000


def with_contig_order(alignments: DataFrame, seq_dict: DataFrame) -> DataFrame:
    """Attach ``contig_rank`` and the section of the header order.

    ``_section`` is 0 for contigs of the header, 1 for mapped records on
    contigs missing from it, and 2 for unmapped records (``rname = '*'``).
    """
    lookup = broadcast_if_small(seq_dict.select(F.col("contig").alias("rname"), "contig_rank"))
    joined = alignments.join(lookup, "rname", "left")
    section = (
        F.when(F.col("rname") == "*", F.lit(2))
        .when(F.col("contig_rank").isNull(), F.lit(1))
        .otherwise(F.lit(0))
    )
    return joined.withColumn("_section", section)


def header_order_keys():
    """Sort keys: header contigs by rank, missing contigs by name, unmapped last."""
    return [
        F.col("_section").asc(),
        F.col("contig_rank").asc_nulls_last(),
        F.when(F.col("_section") == 1, F.col("rname")).asc_nulls_first(),
        F.col("pos").asc_nulls_first(),
    ]


def dictionary_sort(alignments: DataFrame, seq_dict: DataFrame) -> DataFrame:
    """Rank every record by header contig order, then position; unmapped last."""
    keyed = with_contig_order(alignments.select("rname", "pos", "qname", "flag"), seq_dict)
    ranked = global_rank(keyed, header_order_keys())
    return ranked.select("rank", "rname", "pos", "contig_rank", "qname", "flag")


def global_sort_by_name(alignments: DataFrame, bin_size: int = DEFAULT_BIN_SIZE) -> DataFrame:
    """Rank every record by contig name as bytes, then bin, then position."""
    keyed = alignments.select(
        "rname", F.floor(F.col("pos") / F.lit(bin_size)).cast("bigint").alias("bin"), "pos", "qname", "flag"
    )
    ranked = global_rank(keyed, [F.col("rname").asc(), F.col("bin").asc(), F.col("pos").asc()])
    return ranked.select("rank", "rname", "bin", "pos", "qname", "flag")


def sort_hits_by_read(alignments: DataFrame) -> DataFrame:
    """Rank records by sample, then read name as bytes: a read's records are adjacent."""
    keyed = alignments.select("sample_id", "qname", "flag", "rname", "pos")
    ranked = global_rank(keyed, [F.col("sample_id").asc(), F.col("qname").asc()])
    return ranked.select("rank", "sample_id", "qname", "flag", "rname", "pos")


def _with_bin(alignments: DataFrame, bin_size: int) -> DataFrame:
    mapped = F.col("rname") != "*"
    return alignments.withColumn(
        "bin", F.when(mapped, F.floor(F.col("pos") / F.lit(bin_size)).cast("bigint"))
    )


def bin_manifest(alignments: DataFrame, bin_size: int = DEFAULT_BIN_SIZE) -> DataFrame:
    """One row per shard of the binned sort, plus the unmapped shard.

    Shards are ``(rname, bin)`` groups named ``<rname>-<smallest pos>``; the
    aggregate is partial per task, so a hot bin costs no more than a cold one.
    """
    binned = _with_bin(alignments.select("rname", "pos"), bin_size)
    mapped = (
        binned.filter(F.col("rname") != "*")
        .groupBy("rname", "bin")
        .agg(F.min("pos").alias("first_pos"), F.count(F.lit(1)).alias("records"))
        .select(
            F.concat(F.col("rname"), F.lit("-"), F.col("first_pos").cast("string")).alias("shard"),
            "rname",
            "bin",
            "first_pos",
            "records",
        )
    )
    unmapped = (
        binned.filter(F.col("rname") == "*")
        .agg(F.count(F.lit(1)).alias("records"))
        .filter(F.col("records") > 0)
        .select(
            F.lit(UNMAPPED_SHARD).alias("shard"),
            F.lit(None).cast("string").alias("rname"),
            F.lit(None).cast("bigint").alias("bin"),
            F.lit(None).cast("bigint").alias("first_pos"),
            "records",
        )
    )
    return mapped.unionByName(unmapped)


def binned_sort_alignments(alignments: DataFrame, bin_size: int = DEFAULT_BIN_SIZE, keep=()) -> DataFrame:
    """Assign every record its shard and its 1-based order inside the shard.

    Records are ranked once over ``(shard section, rname, bin, pos)``; a
    shard's records are contiguous in that order, so subtracting the shard's
    starting offset (a prefix sum over the shard manifest, one row per shard)
    gives ``order_in_shard`` without a per-shard window. ``keep`` names extra
    columns carried through (such as the SAM text for the shard writer).
    """
    binned = _with_bin(alignments.select("rname", "pos", "qname", "flag", *keep), bin_size)
    binned = binned.withColumn("_unmapped", (F.col("rname") == "*").cast("int")).withColumn(
        "_bin_key", F.coalesce(F.col("bin"), F.lit(-1).cast("bigint"))
    )
    ranked = global_rank(
        binned,
        [F.col("_unmapped").asc(), F.col("rname").asc(), F.col("bin").asc_nulls_last(), F.col("pos").asc()],
    )
    shards = (
        ranked.groupBy("_unmapped", "rname", "_bin_key")
        .agg(F.min("rank").alias("_start"), F.min("pos").alias("_first_pos"))
    )
    out = ranked.join(shards, ["_unmapped", "rname", "_bin_key"], "inner")
    shard = F.when(F.col("_unmapped") == 1, F.lit(UNMAPPED_SHARD)).otherwise(
        F.concat(F.col("rname"), F.lit("-"), F.col("_first_pos").cast("string"))
    )
    return out.select(
        shard.alias("shard"),
        "rname",
        "bin",
        "pos",
        (F.col("rank") - F.col("_start") + 1).alias("order_in_shard"),
        "qname",
        "flag",
        *keep,
    )


def sort_and_export_lines(alignments: DataFrame, sam_header: DataFrame, seq_dict: DataFrame) -> DataFrame:
    """Lines of the exported SAM text: header (without ``@HD``) then sorted records.

    ``rank`` numbers all lines from 1; records follow the header contig order
    with missing contigs after known ones and unmapped records last.
    """
    # The header is a handful of lines per contig; its window is bounded.
    header = sam_header.filter(~F.col("line").startswith("@HD"))
    n_header = header.count()
    header_lines = header.select(
        F.row_number().over(Window.orderBy("line_no")).cast("bigint").alias("rank"),
        F.lit("header").alias("section"),
        F.lit(None).cast("string").alias("rname"),
        F.lit(None).cast("bigint").alias("pos"),
        "line",
    )
    records = with_contig_order(alignments.withColumn("line", sam_line(alignments)).select("rname", "pos", "line"), seq_dict)
    ranked = global_rank(records, header_order_keys())
    body = ranked.select(
        (F.col("rank") + F.lit(n_header)).alias("rank"),
        F.lit("record").alias("section"),
        "rname",
        "pos",
        "line",
    )
    return header_lines.unionByName(body)


def merge_alignment_parts(
    alignments: DataFrame, seq_dict: DataFrame, sort: bool = True
) -> DataFrame:
    """Per sample, number records for one merged SAM text.

    With ``sort`` the order is the header contig order (missing contigs by
    name, unmapped last), then position; without it any dense numbering.
    """
    lines = alignments.withColumn("line", sam_line(alignments)).select("sample_id", "rname", "pos", "line")
    if sort:
        keyed = with_contig_order(lines, seq_dict)
        ranked = global_rank(keyed, header_order_keys(), group_cols=["sample_id"])
    else:
        ranked = global_rank(lines, [], group_cols=["sample_id"])
    return ranked.select("sample_id", "rank", "rname", "pos", "line")


# Reference SQL (DuckDB) stating the results of the orders above; tests compare
# the Spark jobs with it, allowing any order among rows of equal sort key.
DICTIONARY_SORT_SQL = """
WITH sq AS (
  SELECT line_no, regexp_extract(line, '(?:^|\t)SN:([^\t]*)', 1) AS contig
  FROM sam_header WHERE split_part(line, chr(9), 1) = '@SQ'
), ranked AS (
  SELECT contig, CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS contig_rank,
         row_number() OVER (PARTITION BY contig ORDER BY line_no) AS k
  FROM sq
), d AS (SELECT contig, contig_rank FROM ranked WHERE k = 1)
SELECT row_number() OVER (ORDER BY CASE WHEN a.rname = '*' THEN 2 WHEN d.contig_rank IS NULL THEN 1 ELSE 0 END,
         d.contig_rank NULLS LAST, CASE WHEN d.contig_rank IS NULL THEN a.rname END, a.pos) AS rank,
       a.rname, a.pos, d.contig_rank, a.qname, a.flag
FROM alignments a LEFT JOIN d ON a.rname = d.contig
"""

GLOBAL_SORT_BY_NAME_SQL = """
SELECT row_number() OVER (ORDER BY rname, pos // 100000, pos) AS rank,
       rname, pos // 100000 AS bin, pos, qname, flag
FROM alignments
"""

SORT_HITS_BY_READ_SQL = """
SELECT row_number() OVER (ORDER BY sample_id, qname) AS rank, sample_id, qname, flag, rname, pos
FROM alignments
"""

BIN_MANIFEST_SQL = """
SELECT rname || '-' || CAST(min(pos) AS VARCHAR) AS shard, rname, pos // 100000 AS bin,
       min(pos) AS first_pos, count(*) AS records
FROM alignments WHERE rname <> '*' GROUP BY rname, pos // 100000
UNION ALL
SELECT '~~UNMAPPED', NULL, NULL, NULL, count(*) FROM alignments WHERE rname = '*' HAVING count(*) > 0
"""

MERGE_ALIGNMENT_PARTS_SQL = """
WITH sq AS (
  SELECT line_no, regexp_extract(line, '(?:^|\\t)SN:([^\\t]*)', 1) AS contig
  FROM sam_header WHERE split_part(line, chr(9), 1) = '@SQ'
), ranked AS (
  SELECT contig, CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS contig_rank,
         row_number() OVER (PARTITION BY contig ORDER BY line_no) AS k
  FROM sq
), d AS (SELECT contig, contig_rank FROM ranked WHERE k = 1)
SELECT a.sample_id,
       row_number() OVER (PARTITION BY a.sample_id ORDER BY CASE WHEN a.rname = '*' THEN 2 WHEN d.contig_rank IS NULL THEN 1 ELSE 0 END,
         d.contig_rank NULLS LAST, CASE WHEN d.contig_rank IS NULL THEN a.rname END, a.pos) AS rank,
       a.rname, a.pos,
       concat_ws(chr(9), a.qname, CAST(a.flag AS VARCHAR), a.rname, CAST(a.pos AS VARCHAR), CAST(a.mapq AS VARCHAR), a.cigar,
                 a.rnext, CAST(a.pnext AS VARCHAR), CAST(a.tlen AS VARCHAR), a.seq, a.qual) ||
       CASE WHEN len(a.tags) > 0 THEN chr(9) || array_to_string(a.tags, chr(9)) ELSE '' END AS line
FROM alignments a LEFT JOIN d ON a.rname = d.contig
"""
