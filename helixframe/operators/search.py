"""Read searches built on the ungapped aligner: genome hits, unmapped reads, segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.align import align_ungapped, best_hits
from helixframe.operators.reads import segment_count

READ_KEY = ["sample_id", "read_id", "mate"]
MIN_ALIGN_LENGTH = 20


def align_reads_unspliced(
    kept: DataFrame, genome: DataFrame, index: DataFrame | None = None, max_mismatches: int = 2
) -> DataFrame:
    """Every end-to-end placement of each kept read (20 bases or more) on either strand.

    ``index`` is an optional stored seed index of the genome.
    """
    reads = kept.filter(F.length("seq") >= MIN_ALIGN_LENGTH)
    hits = align_ungapped(reads, READ_KEY, genome, max_mismatches, windows=index)
    return hits.select(*READ_KEY, "contig", "strand", "pos", "mismatches", (F.col("mismatches") * -6).alias("score"))


def unmapped_reads(kept: DataFrame, hits: DataFrame) -> DataFrame:
    """Kept reads with no unspliced hit (reads under 20 bases count as unmapped)."""
    return kept.join(hits.select(*READ_KEY).distinct(), READ_KEY, "left_anti").select(*READ_KEY, "seq", "qual")


def prefilter_multihits(hits: DataFrame, max_hits: int = 20) -> DataFrame:
    """Hit count per read; reads over ``max_hits`` leave the later searches."""
    return hits.groupBy(*READ_KEY).agg(F.count(F.lit(1)).alias("n_hits")).withColumn(
        "kept", F.col("n_hits") <= max_hits
    )


def best_hits_per_read(hits: DataFrame, max_hits: int = 20, report_secondary: bool = False, suppress: bool = False) -> DataFrame:
    """Best-scoring hits per read up to the cap (see :func:`best_hits`)."""
    return best_hits(hits, READ_KEY, max_hits, report_secondary, suppress)


def read_segments(reads: DataFrame, length: int = 25) -> DataFrame:
    """Segments of reads cut into more than one piece: ``read key, seg_idx, seg_count, seg_offset, seq``."""
    r = reads.withColumn("_n", F.length("seq")).withColumn("seg_count", segment_count(F.col("_n"), length))
    r = r.filter(F.col("seg_count") > 1)
    segs = r.select(*READ_KEY, "seq", "_n", "seg_count", F.explode(F.sequence(F.lit(0), F.col("seg_count") - 1)).alias("seg_idx"))
    off = F.col("seg_idx") * length
    seg_len = F.when(F.col("seg_idx") == F.col("seg_count") - 1, F.col("_n") - off).otherwise(F.lit(length))
    return segs.select(
        *READ_KEY,
        F.col("seg_idx").cast("int").alias("seg_idx"),
        "seg_count",
        off.cast("int").alias("seg_offset"),
        F.substring("seq", off + 1, seg_len).alias("seq"),
    )


def align_segments(
    unmapped: DataFrame, genome: DataFrame, index: DataFrame | None = None, length: int = 25, max_mismatches: int = 2
) -> DataFrame:
    """Every placement of each segment of unmapped reads, segments placed independently."""
    segs = read_segments(unmapped, length)
    keys = [*READ_KEY, "seg_idx"]
    hits = align_ungapped(segs, keys, genome, max_mismatches, windows=index)
    return hits.select(*keys, "contig", "strand", "pos", "mismatches")


def drop_repetitive_segments(seg_hits: DataFrame, max_hits: int = 40) -> DataFrame:
    """Segment hits without those of segments that land in more than ``max_hits`` places.

    Later searches pair the hits of one read, so this bounds how many pairs a read can make.
    """
    clear = seg_hits.groupBy(*READ_KEY, "seg_idx").agg(F.count(F.lit(1)).alias("_hits")).filter(F.col("_hits") <= max_hits)
    return seg_hits.join(clear.drop("_hits"), [*READ_KEY, "seg_idx"], "left_semi")


def merge_unmapped(unmapped: DataFrame, prepared: DataFrame) -> DataFrame:
    """Unmapped reads of both mates in one table, named ``<pair name>/<mate>``."""
    names = prepared.filter(F.col("read_id").isNotNull()).select(*READ_KEY, "pair_name").dropDuplicates(READ_KEY)
    j = unmapped.join(names, READ_KEY, "left")
    return j.select(
        *READ_KEY,
        F.concat(F.col("pair_name"), F.lit("/"), F.col("mate").cast("string")).alias("name"),
        "seq",
        "qual",
    )


def filter_hits(hits: DataFrame, max_mismatches: int = 2, min_score: int | None = None,
                realign_mismatches: int | None = None) -> DataFrame:
    """Keep hits within the mismatch and score limits; flag reads to realign.

    ``min_score`` defaults to ``-(6 * max_mismatches + 2)``. A read is flagged
    ``realign`` when its best hit has more than ``realign_mismatches``
    (default ``max_mismatches - 1``) mismatches, so a more sensitive search
    may find a better placement.
    """
    floor = -(6 * max_mismatches + 2) if min_score is None else min_score
    limit = max_mismatches - 1 if realign_mismatches is None else realign_mismatches
    kept = hits.filter((F.col("mismatches") <= max_mismatches) & (F.col("score") >= floor))
    best = F.min("mismatches").over(Window.partitionBy(*READ_KEY))
    return kept.withColumn("realign", best > limit)
