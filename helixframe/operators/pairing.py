"""Joint placement of read mates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAIR_KEY = ["sample_id", "read_id"]
READ_KEY = [*PAIR_KEY, "mate"]
MAX_INNER = 500_000
USUAL_INNER = 50


def place_pairs(hits: DataFrame, cost_col: str = "mismatches", max_inner: int = MAX_INNER, usual_inner: int = USUAL_INNER) -> DataFrame:
    """The hits of both mates that fit together best, so that a read with several equal places takes the one beside its mate.

    ``hits`` has ``sample_id, read_id, mate, contig, strand, pos, cigar`` and a cost. Two mates fit if the one on the forward
    strand starts no later than the other and at most ``max_inner`` bases lie between them. Of all such pairs those of
    least total cost stay, then those whose inner distance is nearest to ``usual_inner``; ties all stay.
    Reads without such a pair keep each mate's hits of least cost. Adds ``paired``, and ``n_places``, how many
    hits the mate keeps.

    Mates meet within stretches of ``max_inner`` bases, so repeats all over the genome don't multiply.
    """
    span = F.aggregate(F.regexp_extract_all("cigar", F.lit("([0-9]+)[MNDX=]"), F.lit(1)), F.lit(0).cast("long"), lambda total, n: total + n.cast("long"))
    hits = hits.withColumn("_hit", F.struct(*(F.col(name) for name in hits.columns)))
    sides = {
        side: hits.filter(F.col("strand") == strand).select(*PAIR_KEY, "contig", *(F.col(name).alias(f"{side}_{name}") for name in ("mate", "pos", cost_col, "_hit")), *more)
        for side, strand, more in (("f", "+", [span.alias("_span")]), ("r", "-", []))
    }
    reach = F.col("f_pos") + F.col("_span") + max_inner
    forward = sides["f"].withColumn("_bin", F.explode(F.sequence(F.floor(F.col("f_pos") / max_inner), F.floor(reach / max_inner))))
    reverse = sides["r"].withColumn("_bin", F.floor(F.col("r_pos") / max_inner))
    inner = F.col("r_pos") - F.col("f_pos") - F.col("_span")
    pairs = forward.join(reverse, [*PAIR_KEY, "contig", "_bin"]).filter((F.col("f_mate") != F.col("r_mate")) & (F.col("r_pos") >= F.col("f_pos")) & (inner <= max_inner))
    fit = F.struct((F.col(f"f_{cost_col}") + F.col(f"r_{cost_col}")).alias("cost"), F.abs(inner - usual_inner).alias("off"))
    pairs = pairs.select(*PAIR_KEY, fit.alias("_fit"), "f__hit", "r__hit").withColumn("_best", F.min("_fit").over(Window.partitionBy(*PAIR_KEY))).filter(F.col("_fit") == F.col("_best"))
    together = pairs.select(F.explode(F.array("f__hit", "r__hit")).alias("_hit")).select("_hit.*").distinct()
    alone = hits.drop("_hit").join(together.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_anti")
    alone = alone.withColumn("_least", F.min(cost_col).over(Window.partitionBy(*READ_KEY))).filter(F.col(cost_col) == F.col("_least")).drop("_least").distinct()
    kept = together.withColumn("paired", F.lit(True)).unionByName(alone.withColumn("paired", F.lit(False)))
    return kept.withColumn("n_places", F.count(F.lit(1)).over(Window.partitionBy(*READ_KEY)))
