"""Join helpers: size-checked broadcast and small-table lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a lookup side is shipped to every task. The sides we
# broadcast are dictionaries (contigs, samples, partitions, bins) whose size
# follows the genome or the cluster, never the read volume; the count below
# proves it at run time, and larger sides fall back to a shuffle join.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs one cheap job over the lookup side only. Beyond the bound
    the frame is returned unchanged and Spark plans a shuffle join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# Tables derived inside a job (bin offsets, shard manifests, per-sample
# totals) are not counted up front: counting would recompute their whole
# upstream plan. Adaptive execution measures them when their shuffle stage
# completes and broadcasts them only when they are actually small
# (spark.sql.adaptive.autoBroadcastJoinThreshold).
