"""FASTA genome parsing into fixed-length tiles.

A genome file arrives as numbered text lines. No row ever holds a whole
chromosome: each sequence line is placed on its contig by a binned range join
against the header lines, its offset inside the contig is a binned prefix sum
of line lengths, and lines are cut and regrouped into tiles of ``tile`` bases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.intervals import binned_running_sum, explode_bins

DEFAULT_TILE = 100_000
LINE_BIN = 100_000


def fasta_headers(genome_fasta: DataFrame) -> DataFrame:
    """Header lines: ``contig``, ``contig_rank`` and the line range of their sequence."""
    heads = genome_fasta.filter(F.col("line").startswith(">")).select(
        F.col("line_no").alias("h_line"), F.regexp_extract("line", r"^>\s*(\S*)", 1).alias("contig")
    )
    # One row per contig: this window is bounded by the genome's contig count.
    order = Window.orderBy("h_line")
    return heads.select(
        "contig",
        (F.row_number().over(order) - 1).cast("int").alias("contig_rank"),
        "h_line",
        F.coalesce(F.lead("h_line").over(order), F.lit(1 << 62)).alias("h_next"),
    )


def read_fasta_genome(genome_fasta: DataFrame, tile: int = DEFAULT_TILE) -> DataFrame:
    """Contigs as ``contig, contig_rank, tile_start, seq`` rows, upper-case.

    Sequence lines are trimmed and empty ones skipped. Sequence before the
    first header, or a contig of fewer than 3 bases, fails the job.
    """
    heads = fasta_headers(genome_fasta)
    lines = genome_fasta.filter(~F.col("line").startswith(">")).select(
        "line_no", F.upper(F.trim(F.col("line"))).alias("text")
    ).filter(F.length("text") > 0)
    lines = lines.withColumn("bin", F.floor(F.col("line_no") / F.lit(LINE_BIN)).cast("bigint"))
    spans = _header_spans(heads, genome_fasta)
    cond = (
        (lines["bin"] == spans["bin"]) & (spans["h_line"] < lines["line_no"]) & (lines["line_no"] < spans["h_next"])
    )
    placed = lines.join(spans, cond, "left").select(
        F.when(spans["contig"].isNull(), F.raise_error(F.lit("FASTA sequence before the first header")))
        .otherwise(spans["contig"]).alias("contig"),
        lines["line_no"],
        "text",
        F.length("text").cast("long").alias("n"),
    )
    placed = binned_running_sum(placed, ["contig"], ["line_no"], "n", "_cum", "line_no", LINE_BIN)
    placed = placed.withColumn("off", F.col("_cum") - F.col("n"))
    pieces = placed.withColumn(
        "t", F.explode(F.sequence(F.floor(F.col("off") / tile), F.floor((F.col("off") + F.col("n") - 1) / tile)))
    ).select(
        "contig",
        (F.col("t") * tile).cast("bigint").alias("tile_start"),
        F.struct(
            F.col("off").alias("off"),
            F.expr(
                f"substring(text, cast(greatest(t * {tile} - off, 0) + 1 AS INT), "
                f"cast(least(off + n, (t + 1) * {tile}) - greatest(off, t * {tile}) AS INT))"
            ).alias("piece"),
        ).alias("p"),
    )
    tiles = pieces.groupBy("contig", "tile_start").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("p")), lambda x: x["piece"]), "").alias("seq")
    )
    lengths = placed.groupBy("contig").agg(F.sum("n").alias("length"))
    info = heads.join(lengths, "contig", "left").select(
        "contig",
        F.when(F.coalesce(F.col("length"), F.lit(0)) < 3, F.raise_error(F.concat(F.lit("contig shorter than 3 bases: "), F.col("contig"))))
        .otherwise(F.col("contig_rank"))
        .alias("contig_rank"),
    )
    return tiles.join(info, "contig").select("contig", "contig_rank", "tile_start", "seq")


def _header_spans(heads: DataFrame, genome_fasta: DataFrame) -> DataFrame:
    """Header line ranges cut into line-number bins; the last range ends at the last line."""
    last = genome_fasta.agg(F.max("line_no")).first()[0]
    last = -1 if last is None else last
    bounded = heads.select("contig", "h_line", F.least(F.col("h_next"), F.lit(last + 1)).alias("h_next"))
    return explode_bins(bounded, "h_line", "h_next", LINE_BIN).select("bin", "h_line", "h_next", "contig")


def overlapping_tiles(genome: DataFrame, overlap: int, tile: int = DEFAULT_TILE) -> DataFrame:
    """Tiles extended with the first ``overlap`` bases of the next tile, as ``ext``.

    Every window of up to ``overlap + 1`` bases that starts inside a tile is
    then readable from that tile alone.
    """
    nxt = genome.select(
        "contig", (F.col("tile_start") - tile).alias("tile_start"), F.substring("seq", 1, overlap).alias("_head")
    )
    return genome.join(nxt, ["contig", "tile_start"], "left").select(
        "contig", "contig_rank", "tile_start", "seq",
        F.concat(F.col("seq"), F.coalesce(F.col("_head"), F.lit(""))).alias("ext"),
    )


def contig_lengths(genome: DataFrame) -> DataFrame:
    """``contig, contig_rank, length`` from the tiles."""
    return genome.groupBy("contig", "contig_rank").agg(
        F.max(F.col("tile_start") + F.length("seq")).cast("bigint").alias("length")
    )
