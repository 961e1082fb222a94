"""SAM header and SAM record readers.

The header table holds one row per header line (``line_no``, ``line``). The
sequence dictionary is the ordered list of ``@SQ`` lines; it has one row per
contig of the genome, so it stays small, and its size is still checked
wherever it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The eleven mandatory SAM fields, in file order.
SAM_FIELDS = ("qname", "flag", "rname", "pos", "mapq", "cigar", "rnext", "pnext", "tlen", "seq", "qual")
SAM_INT_FIELDS = {"flag": "int", "pos": "bigint", "mapq": "int", "pnext": "bigint", "tlen": "bigint"}


def header_field(line, tag: str):
    """Value of ``TAG:value`` among a header line's tab-separated fields, or ''."""
    return F.regexp_extract(line, rf"(?:^|\t){tag}:([^\t]*)", 1)


def read_sequence_dictionary(sam_header: DataFrame) -> DataFrame:
    """Contigs of the ``@SQ`` lines: ``contig, length, contig_rank``.

    ``contig_rank`` numbers ``@SQ`` lines from 0 in line order; a contig listed
    twice keeps its first line. An ``@SQ`` line without ``SN`` fails the job.
    Fields may come in any order.
    """
    sq = sam_header.filter(F.split(F.col("line"), "\t").getItem(0) == "@SQ").select(
        "line_no",
        F.when(F.col("line").rlike(r"(^|\t)SN:"), header_field(F.col("line"), "SN"))
        .otherwise(F.raise_error(F.concat(F.lit("@SQ line without SN: "), F.col("line"))))
        .alias("contig"),
        header_field(F.col("line"), "LN").try_cast("bigint").alias("length"),
    )
    # The header has one line per contig; this window is bounded by the genome.
    ranked = sq.withColumn("contig_rank", (F.row_number().over(Window.orderBy("line_no")) - 1).cast("int"))
    first = Window.partitionBy("contig").orderBy("line_no")
    return (
        ranked.withColumn("_k", F.row_number().over(first))
        .filter("_k = 1")
        .select("contig", "length", "contig_rank")
    )


def sam_line(df: DataFrame) -> "F.Column":
    """A record's SAM text: the eleven fields, then its tags, tab-joined."""
    fields = [F.col(c).cast("string") for c in SAM_FIELDS]
    return F.concat_ws("\t", *fields, F.coalesce(F.col("tags"), F.array().cast("array<string>")))


def read_sam_text(spark: SparkSession, paths, sample_pattern: str = r"(\d+)[^/]*$") -> DataFrame:
    """Parse SAM text files into typed alignment rows.

    Header lines (starting with ``@``) are skipped. Integer fields that do not
    parse become null rather than failing the job. Optional fields of any
    count are kept in order as ``tags``. ``sample_id`` is the first group of
    ``sample_pattern`` matched against each file's path.
    """
    text = spark.read.text(paths).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path")
    )
    body = text.filter(~F.col("line").startswith("@")).filter(F.length("line") > 0)
    parts = F.split(F.col("line"), "\t")
    cols = [F.regexp_extract("_path", sample_pattern, 1).try_cast("int").alias("sample_id")]
    for i, name in enumerate(SAM_FIELDS):
        item = F.get(parts, i)
        if name in SAM_INT_FIELDS:
            item = item.try_cast(SAM_INT_FIELDS[name])
        cols.append(item.alias(name))
    cols.append(F.slice(parts, len(SAM_FIELDS) + 1, F.greatest(F.size(parts) - len(SAM_FIELDS), F.lit(0))).alias("tags"))
    return body.select(*cols)


# Reference SQL (DuckDB): the sequence dictionary of the header's @SQ lines.
SEQUENCE_DICTIONARY_SQL = """
WITH sq AS (
  SELECT line_no,
         regexp_extract(line, '(?:^|\\t)SN:([^\\t]*)', 1) AS contig,
         TRY_CAST(NULLIF(regexp_extract(line, '(?:^|\\t)LN:([^\\t]*)', 1), '') AS BIGINT) AS length
  FROM sam_header WHERE split_part(line, chr(9), 1) = '@SQ'
), ranked AS (
  SELECT contig, length, CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS contig_rank,
         row_number() OVER (PARTITION BY contig ORDER BY line_no) AS k
  FROM sq
)
SELECT contig, length, contig_rank FROM ranked WHERE k = 1
"""
