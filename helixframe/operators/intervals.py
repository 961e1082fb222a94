"""Interval sweeps over genome coordinates: merged loci, coverage islands, depth.

A sweep orders events along a contig and keeps a running sum. A window over a
whole contig would put every event of a hot contig into one task, so sums run
inside fixed-width coordinate bins and each bin adds the prefix sum of the
bins before it. The bin table has one row per (group, bin) and is bounded by
the genome length divided by the bin width, never by the read volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


SWEEP_BIN = 100_000


def binned_running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    out_col: str,
    coord_col: str,
    bin_size: int = SWEEP_BIN,
) -> DataFrame:
    """Running sum of ``value_col`` along ``order_cols`` within each group.

    ``order_cols`` must start with ``coord_col`` so that bins follow the order.
    """
    group_cols = list(group_cols)
    binned = df.withColumn("_bin", F.floor(F.col(coord_col) / F.lit(bin_size)).cast("bigint"))
    inside = Window.partitionBy(*group_cols, "_bin").orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    binned = binned.withColumn("_in", F.sum(value_col).over(inside))
    totals = binned.groupBy(*group_cols, "_bin").agg(F.sum(value_col).alias("_tot"))
    before = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_bin", F.coalesce(F.sum("_tot").over(before), F.lit(0)).alias("_off"))
    out = binned.join(offsets, [*group_cols, "_bin"])
    return out.withColumn(out_col, F.col("_off") + F.col("_in")).drop("_bin", "_in", "_off")


def sweep_runs(
    events: DataFrame,
    group_cols: Sequence[str],
    touching_joins: bool,
    bin_size: int = SWEEP_BIN,
) -> DataFrame:
    """Maximal runs of positive depth from ``(group, coord, kind, delta, starts)`` events.

    ``kind`` orders events at one coordinate: ends (0) before starts (1) keep
    touching intervals apart; with ``touching_joins`` the events of one
    coordinate are netted first so touching intervals join. Returns one row
    per run: ``start_pos``, ``end_pos``, ``max_depth`` and ``records`` (the
    number of intervals that start inside it).
    """
    group_cols = list(group_cols)
    if touching_joins:
        events = events.groupBy(*group_cols, "coord").agg(
            F.sum("delta").alias("delta"), F.sum("starts").alias("starts")
        ).withColumn("kind", F.lit(0))
    else:
        events = events.groupBy(*group_cols, "coord", "kind").agg(
            F.sum("delta").alias("delta"), F.sum("starts").alias("starts")
        )
    depth = binned_running_sum(events, group_cols, ["coord", "kind"], "delta", "depth", "coord", bin_size)
    opens = ((F.col("depth") - F.col("delta")) == 0) & (F.col("depth") > 0)
    depth = depth.withColumn("_open", opens.cast("long"))
    runs = binned_running_sum(depth, group_cols, ["coord", "kind"], "_open", "_run", "coord", bin_size)
    return runs.groupBy(*group_cols, "_run").agg(
        F.min("coord").alias("start_pos"),
        F.max("coord").alias("end_pos"),
        F.max("depth").alias("max_depth"),
        F.sum("starts").alias("records"),
    ).drop("_run")


def depth_runs(intervals: DataFrame, group_cols: Sequence[str], weight_col: str, bin_size: int = SWEEP_BIN) -> DataFrame:
    """Maximal runs of one positive depth, ``start_pos, end_pos, depth``, of weighted ``(group, start, end)`` intervals."""
    group_cols = list(group_cols)
    changes = interval_events(intervals, group_cols, weight_col).groupBy(*group_cols, "coord").agg(F.sum("delta").alias("delta")).filter("delta <> 0")
    depth = binned_running_sum(changes, group_cols, ["coord"], "delta", "depth", "coord", bin_size).withColumn("_bin", F.floor(F.col("coord") / bin_size))
    # A run ends at the next change, which the last one of a bin finds in the next bin that has any.
    inside = F.lead("coord").over(Window.partitionBy(*group_cols, "_bin").orderBy("coord"))
    later = F.lead("_first").over(Window.partitionBy(*group_cols).orderBy("_bin"))
    firsts = depth.groupBy(*group_cols, "_bin").agg(F.min("coord").alias("_first")).withColumn("_later", later).drop("_first")
    runs = depth.withColumn("_next", inside).join(firsts, [*group_cols, "_bin"])
    return runs.filter("depth > 0").select(*group_cols, F.col("coord").alias("start_pos"), F.coalesce("_next", "_later").alias("end_pos"), "depth")


def interval_events(intervals: DataFrame, group_cols: Sequence[str], weight_col: str | None = None) -> DataFrame:
    """Start (+w) and end (-w) events of ``(group, start, end)`` intervals."""
    w = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    starts = intervals.select(
        *group_cols, F.col("start").alias("coord"), F.lit(1).alias("kind"), w.alias("delta"), w.alias("starts")
    )
    ends = intervals.select(
        *group_cols, F.col("end").alias("coord"), F.lit(0).alias("kind"), (-w).alias("delta"),
        F.lit(0).cast("long").alias("starts"),
    )
    return starts.unionByName(ends)


def merge_overlapping(
    intervals: DataFrame, group_cols: Sequence[str], touching_joins: bool, bin_size: int = SWEEP_BIN
) -> DataFrame:
    """Merge ``(group, start, end)`` intervals into maximal runs.

    Identical intervals are counted once with a weight first, so a pile-up of
    duplicates becomes one weighted event pair.
    """
    group_cols = list(group_cols)
    weighted = intervals.filter(F.col("end") > F.col("start")).groupBy(*group_cols, "start", "end").agg(
        F.count(F.lit(1)).alias("_w")
    )
    return sweep_runs(interval_events(weighted, group_cols, "_w"), group_cols, touching_joins, bin_size)


def explode_bins(df: DataFrame, start_col: str, end_col: str, bin_size: int, out: str = "bin") -> DataFrame:
    """One row per coordinate bin that ``[start, end)`` touches."""
    first = F.floor(F.col(start_col) / F.lit(bin_size)).cast("bigint")
    last = F.floor((F.greatest(F.col(end_col), F.col(start_col) + 1) - 1) / F.lit(bin_size)).cast("bigint")
    return df.withColumn(out, F.explode(F.sequence(first, last)))
