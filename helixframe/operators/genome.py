"""Genome jobs: sequence dictionary, SAM header, wrapped FASTA, seed index, known variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.operators.align import FINE_TILE, fine_tiles
from helixframe.operators.joins import broadcast_if_small
from helixframe.sources.fasta import DEFAULT_TILE, contig_lengths, fasta_headers, overlapping_tiles

VARIANT_KINDS = ("junction", "insertion", "deletion")
FASTA_WIDTH = 60
READ_GROUP_FIELDS = ("ID", "SM", "LB", "DS", "PU", "CN", "PI", "DT", "PL")


def sequence_dictionary(genome: DataFrame) -> DataFrame:
    """Contigs with length, FASTA order and name order (bytes)."""
    lengths = contig_lengths(genome)
    # One row per contig: the window is bounded by the genome.
    by_name = Window.orderBy("contig")
    return lengths.select(
        "contig",
        "length",
        F.col("contig_rank").alias("file_rank"),
        (F.row_number().over(by_name) - 1).cast("int").alias("name_rank"),
    )


def sam_header_lines(
    genome: DataFrame,
    keep_order: bool = False,
    read_group: dict[str, str] | None = None,
) -> DataFrame:
    """``@HD``, an optional ``@RG`` and one ``@SQ`` per contig, numbered from 0.

    ``@RG`` is written only when both its ``ID`` and ``SM`` are given; its
    fields follow the fixed order ID, SM, LB, DS, PU, CN, PI, DT, PL.
    """
    spark = genome.sparkSession
    fixed = [("HD", "@HD\tVN:1.0\tSO:coordinate")]
    rg = read_group or {}
    if rg.get("ID") and rg.get("SM"):
        fields = [f"{k}:{rg[k]}" for k in READ_GROUP_FIELDS if rg.get(k)]
        fixed.append(("RG", "\t".join(["@RG", *fields])))
    head = spark.createDataFrame(
        [(i, kind, line) for i, (kind, line) in enumerate(fixed)], "line_idx int, kind string, line string"
    )
    d = sequence_dictionary(genome)
    order = F.col("file_rank") if keep_order else F.col("name_rank")
    sq = d.select(
        (order + F.lit(len(fixed))).cast("int").alias("line_idx"),
        F.lit("SQ").alias("kind"),
        F.concat_ws("\t", F.lit("@SQ"), F.concat(F.lit("SN:"), "contig"), F.concat(F.lit("LN:"), F.col("length").cast("string"))).alias("line"),
    )
    return head.unionByName(sq)


def program_line(program: str, command: str) -> str:
    """The ``@PG`` line appended when a header is written."""
    return "\t".join(["@PG", f"ID:{program}", f"PN:{program}", f"CL:{command}"])


def fasta_lines(genome: DataFrame, width: int = FASTA_WIDTH, tile: int = DEFAULT_TILE) -> DataFrame:
    """The genome as FASTA text lines: a header per contig, then lines of ``width`` bases.

    ``line_idx`` numbers lines across contigs in file order; no empty line is
    written, also when a length is a multiple of ``width``.
    """
    lengths = contig_lengths(genome)
    n_lines = 1 + F.ceil(F.col("length") / F.lit(width))
    # Contig offsets: a prefix sum over one row per contig.
    before = Window.orderBy("contig_rank").rowsBetween(Window.unboundedPreceding, -1)
    offsets = lengths.select("contig", "contig_rank", "length", F.coalesce(F.sum(n_lines).over(before), F.lit(0)).alias("_base"))
    headers = offsets.select(
        F.col("_base").cast("bigint").alias("line_idx"), "contig", F.concat(F.lit(">"), "contig").alias("line")
    )
    tiles = overlapping_tiles(genome, width, tile)
    # The binary copy goes through an explode so it is computed once per tile,
    # not once per line inside the line expression.
    # A last tile shorter than a line may hold no line start.
    tiles = tiles.filter(F.ceil(F.col("tile_start") / width) <= F.floor((F.col("tile_start") + F.length("seq") - 1) / width))
    tiles = tiles.select("contig", "tile_start", "seq", F.explode(F.array(F.col("ext").cast("binary"))).alias("ext"))
    body = tiles.select(
        "contig",
        F.explode(
            F.expr(
                f"transform(sequence(cast(ceil(tile_start / {width}) AS BIGINT), cast(floor((tile_start + length(seq) - 1) / {width}) AS BIGINT)), "
                f"k -> named_struct('k', k, 'line', cast(substring(ext, cast(k * {width} - tile_start + 1 AS INT), {width}) AS STRING)))"
            )
        ).alias("x"),
    ).select("contig", F.col("x.k").alias("k"), F.col("x.line").alias("line"))
    body = body.join(offsets.select("contig", "_base"), "contig").select(
        (F.col("_base") + 1 + F.col("k")).cast("bigint").alias("line_idx"), "contig", "line"
    )
    return headers.unionByName(body)


def build_seed_index(genome: DataFrame, k: int = 20, tile: int = DEFAULT_TILE) -> DataFrame:
    """Every forward-strand ``k``-base window of only A, C, G, T with its genome-wide count."""
    # Windows are read from small chunks produced by an explode, never from
    # the whole tile text inside a per-window expression.
    chunks = fine_tiles(genome, k - 1)
    arr = F.expr(
        f"transform(sequence(0, {FINE_TILE} - 1), i -> named_struct('pos', tile_start + i, "
        f"'kmer', cast(substring(ext, i + 1, {k}) AS STRING)))"
    )
    windows = chunks.select("contig", F.explode(arr).alias("x")).select(
        "contig", F.col("x.pos").alias("pos"), F.col("x.kmer").alias("kmer")
    ).filter((F.length("kmer") == k) & (F.translate("kmer", "ACGT", "") == ""))
    counts = windows.groupBy("kmer").agg(F.count(F.lit(1)).alias("occurrences"))
    return windows.join(counts, "kmer").select("kmer", "contig", "pos", "occurrences")


def read_known_variants(known_variants: DataFrame, genome_fasta: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated, de-duplicated user variants, and the quarantined rows with a reason."""
    contigs = fasta_headers(genome_fasta).select(F.col("contig"), F.lit(True).alias("_known"))
    kind = F.lower(F.trim(F.col("kind")))
    v = known_variants.withColumn("kind", kind).join(broadcast_if_small(contigs), "contig", "left")
    reason = (
        F.when(~F.col("kind").isin(*VARIANT_KINDS) | F.col("kind").isNull(), F.lit("unknown kind"))
        .when(F.col("_known").isNull(), F.lit("contig not in genome"))
        .when(F.col("start_pos") < 0, F.lit("negative start"))
        .when((F.col("kind") == "insertion") & (F.col("start_pos") > F.col("end_pos")), F.lit("end before start"))
        .when((F.col("kind") != "insertion") & (F.col("start_pos") >= F.col("end_pos")), F.lit("end not after start"))
    )
    v = v.withColumn("reason", reason)
    bad = v.filter(F.col("reason").isNotNull()).drop("_known")
    good = v.filter(F.col("reason").isNull()).select("kind", "contig", "start_pos", "end_pos", "extra").distinct()
    good = good.select(
        "kind",
        "contig",
        "start_pos",
        "end_pos",
        F.when(F.col("kind") == "junction", F.col("extra")).alias("strand"),
        F.when(F.col("kind") == "insertion", F.upper(F.col("extra"))).alias("inserted"),
    )
    return good, bad


# Reference SQL (DuckDB) for validated user variants.
READ_KNOWN_VARIANTS_SQL = """
WITH c AS (
  SELECT DISTINCT regexp_extract(line, '^>\\s*(\\S*)', 1) AS contig FROM genome_fasta WHERE line LIKE '>%'
), v AS (
  SELECT lower(trim(kind)) AS kind, contig, start_pos, end_pos, extra FROM known_variants
)
SELECT DISTINCT kind, contig, start_pos, end_pos,
       CASE WHEN kind = 'junction' THEN extra END AS strand,
       CASE WHEN kind = 'insertion' THEN upper(extra) END AS inserted
FROM (SELECT DISTINCT * FROM v) v
WHERE kind IN ('junction', 'insertion', 'deletion') AND contig IN (SELECT contig FROM c) AND start_pos >= 0
  AND ((kind = 'insertion' AND start_pos <= end_pos) OR (kind <> 'insertion' AND start_pos < end_pos))
"""
