"""Dense global ranks without a single-partition window.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead we range-partition on the sort key (a hash tie-breaker lets the range
partitioner split a hot key across tasks), sort within partitions, number rows
inside each partition with ``monotonically_increasing_id`` (its upper bits are
the partition index, its lower bits the row index), and add the prefix sum of
the per-partition counts. The count table has one row per partition, so the
window over it and its broadcast are bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.session import cut_lineage

_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    rank_col: str = "rank",
    group_cols: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col`` numbering rows from 1 by ``order``.

    With ``group_cols`` the ranks restart at 1 in every group (groups are laid
    out in ascending order). Rows equal on ``order`` get distinct ranks in an
    arbitrary but repeatable order. The result stays range-partitioned and
    sorted, so writing it produces part files in rank order.
    """
    n = _partitions(df, num_partitions)
    cols = df.columns
    tie = F.xxhash64(*[F.col(c) for c in cols])
    full_order = [F.col(g).asc_nulls_first() for g in group_cols] + list(order) + [F.col("_tie")]
    # The range partitioner samples its bounds per exchange, so the numbered
    # rows are materialised once (reliably, in the checkpoint folder) and both
    # the counts and the ranks read that one copy.
    ordered = cut_lineage(
        df.withColumn("_tie", tie)
        .repartitionByRange(n, *full_order)
        .sortWithinPartitions(*full_order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS))
    )
    keys = ["_pid", *group_cols]
    row_idx = F.col("_mid").bitwiseAND(F.lit(_ROW_MASK))
    # Per partition (and group): its row count, and the index of its first row,
    # since a group's rows are contiguous inside a partition.
    counts = ordered.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min(row_idx).alias("_first"))
    before = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy(F.lit(0))
    before = before.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), "_first")
    ranked = ordered.join(F.broadcast(offsets), keys)
    rank = F.col("_off") + row_idx - F.col("_first") + 1
    return ranked.withColumn(rank_col, rank).select(*cols, rank_col)
