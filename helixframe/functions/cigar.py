"""CIGAR parsing and walking as higher-order array expressions.

A CIGAR string such as ``10M200N90M`` becomes an array of operations, and each
operation is annotated with its 0-based offset on the reference and on the
read. Everything is a Spark SQL expression, so the walk runs in the JVM next to
the scan instead of in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A CIGAR that parses: one or more (length, operation) pairs.
CIGAR_VALID = r"^([0-9]+[MIDNSHP=X])+$"
# SQL lists of operations that advance the reference, advance the read, and
# count as aligned (covered) bases.
REF_OPS = "('M','D','N','=','X')"
READ_OPS = "('M','I','S','=','X')"
ALIGNED_OPS = "('M','=','X')"


def cigar_ok(cigar: Column) -> Column:
    """True when the CIGAR parses; ``*``, empty and malformed strings do not."""
    return F.coalesce(cigar.rlike(CIGAR_VALID), F.lit(False))


def cigar_ops_sql(cigar_sql: str) -> str:
    """SQL for ``array<struct<len: bigint, op: string>>`` of the operations."""
    return (
        f"transform(regexp_extract_all({cigar_sql}, '([0-9]+)([MIDNSHP=X])', 0), "
        "t -> named_struct('len', cast(substring(t, 1, length(t) - 1) as bigint), "
        "'op', substring(t, -1, 1)))"
    )


def cigar_ops(cigar: Column) -> Column:
    """Operations of a CIGAR column; see :func:`cigar_ops_sql`."""
    pieces = F.regexp_extract_all(cigar, F.lit(r"([0-9]+)([MIDNSHP=X])"), F.lit(0))
    return F.transform(
        pieces,
        lambda t: F.struct(
            F.substring(t, F.lit(1), F.length(t) - 1).cast("long").alias("len"),
            F.substring(t, -1, 1).alias("op"),
        ),
    )


def cigar_walk_sql(ops_sql: str) -> str:
    """SQL annotating each operation with its walk position.

    Each element gains ``ref_off`` (reference bases consumed before it),
    ``read_off`` (read bases consumed before it) and ``seg`` (number of ``N``
    operations before it). CIGARs are short, so the per-element prefix sums
    over ``slice`` are cheap.
    """
    return (
        f"transform({ops_sql}, (o, i) -> named_struct("
        "'op', o.op, 'len', o.len, "
        f"'ref_off', aggregate(slice({ops_sql}, 1, i), 0L, (a, p) -> a + IF(p.op IN {REF_OPS}, p.len, 0L)), "
        f"'read_off', aggregate(slice({ops_sql}, 1, i), 0L, (a, p) -> a + IF(p.op IN {READ_OPS}, p.len, 0L)), "
        "'seg', aggregate(slice(" + ops_sql + ", 1, i), 0, (a, p) -> a + IF(p.op = 'N', 1, 0))))"
    )


def with_cigar_walk(df, cigar_col: str = "cigar", out: str = "walk"):
    """Add ``out``: the annotated operation array of ``cigar_col``.

    The operations are computed once into a helper column, then walked.
    """
    return df.withColumn("_ops", cigar_ops(F.col(cigar_col))).withColumn(
        out, F.expr(cigar_walk_sql("_ops"))
    ).drop("_ops")


def ref_length(ops: Column) -> Column:
    """Number of reference bases an operation array spans."""
    return F.aggregate(
        ops,
        F.lit(0).cast("long"),
        lambda a, p: a + F.when(p["op"].isin("M", "D", "N", "=", "X"), p["len"]).otherwise(F.lit(0).cast("long")),
    )


def aligned_blocks_sql(walk_sql: str, start_sql: str) -> str:
    """SQL for the M, = and X runs as ``array<struct<start, end>>`` (0-based, half-open)."""
    return (
        f"transform(filter({walk_sql}, w -> w.op IN {ALIGNED_OPS}), "
        f"w -> named_struct('start', {start_sql} + w.ref_off, 'end', {start_sql} + w.ref_off + w.len))"
    )
