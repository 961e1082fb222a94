"""Spliced searches: transcriptome alignment, junction candidates and flank libraries.

Sequences of arbitrary genome intervals (exons, junction flanks) are cut from
5,000-base tiles as binary substrings and regrouped per interval, so no row
carries a chromosome. Transcript hits are lifted back to genome blocks with
array functions over each transcript's exon list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.sequence import reverse_complement
from helixframe.operators.align import FINE_TILE, align_ungapped, fine_tiles
from helixframe.sources.fasta import contig_lengths

READ_KEY = ["sample_id", "read_id", "mate"]


def interval_pieces(intervals: DataFrame, genome: DataFrame, keys: list[str]) -> DataFrame:
    """Bases of ``[start, end)`` intervals as pieces: ``keys, piece_start, piece``.

    Each interval is cut at tile boundaries and each piece read from its tile;
    callers regroup pieces in ``piece_start`` order.
    """
    tiles = fine_tiles(genome, 0)
    span = intervals.select(
        *keys, "contig", "start", "end",
        F.explode(F.sequence(F.floor(F.col("start") / FINE_TILE), F.floor((F.col("end") - 1) / FINE_TILE))).alias("_t"),
    ).withColumn("tile_start", F.col("_t") * F.lit(FINE_TILE))
    j = span.join(tiles, ["contig", "tile_start"])
    lo = F.greatest(F.col("start"), F.col("tile_start"))
    hi = F.least(F.col("end"), F.col("tile_start") + F.lit(FINE_TILE))
    return j.select(
        *keys,
        lo.alias("piece_start"),
        F.expr("cast(substring(ext, cast(greatest(start, tile_start) - tile_start + 1 AS INT), "
               f"cast(least(end, tile_start + {FINE_TILE}) - greatest(start, tile_start) AS INT)) AS STRING)").alias("piece"),
    ).filter(hi > lo)


def build_transcriptome(exons: DataFrame, genome: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transcript sequences from exons joined by ascending start (reverse-complemented on '-').

    Returns ``(transcripts, quarantined)``: a transcript is quarantined when its
    exons disagree on contig or strand or leave the genome.
    """
    lengths = contig_lengths(genome).select("contig", F.col("length").alias("_clen"))
    ex = exons.join(lengths, "contig", "left")
    per = ex.groupBy("transcript_id").agg(
        F.min("gene_id").alias("gene_id"),
        F.count_distinct("contig").alias("_nc"),
        F.count_distinct("strand").alias("_ns"),
        F.min("contig").alias("contig"),
        F.min("strand").alias("strand"),
        F.count(F.lit(1)).cast("int").alias("n_exons"),
        F.count_if(F.col("_clen").isNull() | (F.col("exon_start") < 0) | (F.col("exon_end") > F.col("_clen"))).alias("_out"),
        F.array_sort(F.collect_list(F.struct("exon_start", "exon_end"))).alias("exons"),
    )
    valid = (F.col("_nc") == 1) & (F.col("_ns") == 1) & (F.col("_out") == 0)
    good = per.filter(valid)
    bad = per.filter(~valid).select("transcript_id", "gene_id", "contig", "strand", "n_exons")
    ivs = good.select("transcript_id", "contig", F.explode("exons").alias("e")).select(
        "transcript_id", "contig", F.col("e.exon_start").alias("start"), F.col("e.exon_end").alias("end")
    )
    ivs = ivs.withColumn("exon", F.struct("start", "end"))
    pieces = interval_pieces(ivs, genome, ["transcript_id", "exon"])
    seqs = pieces.groupBy("transcript_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("exon", "piece_start", "piece"))), lambda p: p["piece"]), "").alias("_fwd")
    )
    out = good.join(seqs, "transcript_id").select(
        "transcript_id",
        "gene_id",
        "contig",
        "strand",
        "n_exons",
        F.length("_fwd").cast("bigint").alias("length"),
        F.upper(F.when(F.col("strand") == "-", reverse_complement(F.col("_fwd"))).otherwise(F.col("_fwd"))).alias("seq"),
        "exons",
    )
    return out, bad


def transcript_targets(transcripts: DataFrame) -> DataFrame:
    """Transcripts as alignment targets: one tile per transcript."""
    return transcripts.select(
        F.col("transcript_id").alias("contig"), F.lit(0).cast("bigint").alias("tile_start"), "seq"
    )


def lift_transcript_hits(hits: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Map hits on transcript text to genome blocks with an M/N CIGAR."""
    tx = transcripts.select(
        F.col("transcript_id").alias("contig"),
        F.col("contig").alias("g_contig"),
        F.col("strand").alias("t_strand"),
        F.col("length").alias("t_len"),
        F.expr(
            "transform(exons, (e, i) -> named_struct('s', e.exon_start, 'len', e.exon_end - e.exon_start, "
            "'c', aggregate(slice(exons, 1, i), 0L, (a, x) -> a + x.exon_end - x.exon_start)))"
        ).alias("cum"),
    )
    j = hits.join(tx, "contig")
    a = F.when(F.col("t_strand") == "-", F.col("t_len") - F.col("pos") - F.col("n")).otherwise(F.col("pos"))
    j = j.withColumn("_a", a).withColumn("_b", F.col("_a") + F.col("n"))
    blocks = F.expr(
        "filter(transform(cum, e -> named_struct("
        "'gs', e.s + greatest(_a - e.c, 0L), 'ge', e.s + least(_b - e.c, e.len))), x -> x.ge > x.gs)"
    )
    j = j.withColumn("_blocks", blocks)
    cigar = F.expr(
        "array_join(transform(_blocks, (x, i) -> concat("
        "IF(i > 0 AND x.gs - _blocks[greatest(i - 1, 0)].ge > 0, "
        "concat(cast(x.gs - _blocks[greatest(i - 1, 0)].ge AS STRING), 'N'), ''), "
        "cast(x.ge - x.gs AS STRING), 'M')), '')"
    )
    return j.select(
        *READ_KEY,
        F.col("g_contig").alias("contig"),
        F.when(F.col("t_strand") == F.col("strand"), F.lit("+")).otherwise(F.lit("-")).alias("strand"),
        F.col("_blocks")[0]["gs"].alias("pos"),
        cigar.alias("cigar"),
        "mismatches",
        F.col("contig").alias("transcript_id"),
    )


def align_to_transcriptome(kept: DataFrame, transcripts: DataFrame, max_mismatches: int = 2) -> DataFrame:
    """Reads aligned to transcript text and lifted to spliced genome placements."""
    reads = kept.filter(F.length("seq") >= 20)
    hits = align_ungapped(reads, READ_KEY, transcript_targets(transcripts), max_mismatches)
    lifted = lift_transcript_hits(hits, transcripts)
    return lifted.groupBy(*READ_KEY, "contig", "strand", "pos", "cigar").agg(
        F.min("mismatches").alias("mismatches"), F.count_distinct("transcript_id").alias("n_transcripts")
    )


def transcriptome_first(tx_hits: DataFrame, genome_hits: DataFrame, kept: DataFrame, transcriptome_only: bool = False) -> DataFrame:
    """Transcriptome hits first; genome hits only for reads without any."""
    tx = tx_hits.select(*READ_KEY, "contig", "strand", "pos", "cigar", "mismatches", F.lit("transcriptome").alias("source"))
    if transcriptome_only:
        return tx
    lens = kept.select(*READ_KEY, F.length("seq").alias("_n"))
    rest = genome_hits.join(tx_hits.select(*READ_KEY).distinct(), READ_KEY, "left_anti").join(lens, READ_KEY)
    g = rest.select(
        *READ_KEY, "contig", "strand", "pos", F.concat(F.col("_n").cast("string"), F.lit("M")).alias("cigar"),
        "mismatches", F.lit("genome").alias("source"),
    )
    return tx.unionByName(g)


def union_junction_candidates(
    known: DataFrame, annotated: DataFrame, novel: DataFrame, no_gtf_juncs: bool = False, no_novel_juncs: bool = False
) -> DataFrame:
    """Pool user, annotation and discovered introns with the sources that give each."""
    parts = [
        known.filter(F.col("kind") == "junction").select(
            "contig", (F.col("start_pos") + 1).alias("start_pos"), "end_pos", F.lit("known").alias("source")
        )
    ]
    if not no_gtf_juncs:
        parts.append(annotated.select("contig", "start_pos", "end_pos", F.lit("annotation").alias("source")))
    if not no_novel_juncs:
        parts.append(novel.select("contig", "start_pos", "end_pos", F.lit("novel").alias("source")))
    pooled = parts[0]
    for p in parts[1:]:
        pooled = pooled.unionByName(p)
    return pooled.groupBy("contig", "start_pos", "end_pos").agg(F.array_sort(F.collect_set("source")).alias("sources"))


def junction_flank_library(candidates: DataFrame, genome: DataFrame, flank: int = 25) -> DataFrame:
    """Genome bases on both sides of each candidate intron, joined into one short target.

    Candidates with a column ``inserted`` may be deletions or insertions too; inserted bases
    (null for the others) go between the two sides.
    """
    known = contig_lengths(genome).select("contig")
    extra = [name for name in ("inserted",) if name in candidates.columns]
    c = candidates.join(known, "contig", "left_semi").select("contig", "start_pos", "end_pos", *extra)
    places = c.drop(*extra).distinct() if extra else c
    left = places.select(
        "contig", "start_pos", "end_pos", F.lit(0).alias("side"),
        F.greatest(F.col("start_pos") - flank, F.lit(0)).alias("start"), F.col("start_pos").alias("end"),
    )
    right = places.select(
        "contig", "start_pos", "end_pos", F.lit(1).alias("side"), F.col("end_pos").alias("start"),
        (F.col("end_pos") + flank).alias("end"),
    )
    sides = left.unionByName(right).filter(F.col("end") > F.col("start"))
    keys = ["_c", "start_pos", "end_pos", "side"]
    pieces = interval_pieces(sides.withColumn("_c", F.col("contig")), genome, keys)
    parts = pieces.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece_start", "piece"))), lambda p: p["piece"]), "").alias("s")
    ).withColumnRenamed("_c", "contig")
    lp = parts.filter("side = 0").select("contig", "start_pos", "end_pos", F.col("s").alias("_l"))
    rp = parts.filter("side = 1").select("contig", "start_pos", "end_pos", F.col("s").alias("_r"))
    lib = c.join(lp, ["contig", "start_pos", "end_pos"], "left").join(rp, ["contig", "start_pos", "end_pos"], "left")
    return lib.select(
        "contig",
        "start_pos",
        "end_pos",
        F.length(F.coalesce("_l", F.lit(""))).cast("int").alias("junction_offset"),
        F.concat(F.coalesce("_l", F.lit("")), *(F.coalesce(name, F.lit("")) for name in extra), F.coalesce("_r", F.lit(""))).alias("seq"),
        *extra,
    )


def align_to_junctions(segments: DataFrame, library: DataFrame, min_anchor: int = 8, max_mismatches: int = 2, min_intron: int = 0) -> DataFrame:
    """Segments placed across candidate junctions, lifted to split genome blocks.

    Candidates under ``min_intron`` bases are deletions, those with ``inserted`` bases insertions.
    """
    inserted = F.col("inserted") if "inserted" in library.columns else F.lit(None).cast("string")
    lib = library.select(
        F.concat_ws(":", "contig", F.col("start_pos").cast("string"), F.col("end_pos").cast("string"), inserted).alias("_id"),
        F.col("contig").alias("g_contig"), "start_pos", "end_pos", "junction_offset", F.coalesce(F.length(inserted), F.lit(0)).alias("_added"), "seq",
    )
    targets = lib.select(F.col("_id").alias("contig"), F.lit(0).cast("bigint").alias("tile_start"), "seq")
    keys = [*READ_KEY, "seg_idx"]
    hits = align_ungapped(segments, keys, targets, max_mismatches)
    j = hits.join(lib.drop("seq"), F.col("contig") == F.col("_id"))
    left = F.col("junction_offset") - F.col("pos")
    right = F.col("pos") + F.col("n") - F.col("junction_offset") - F.col("_added")
    j = j.filter((left >= min_anchor) & (right >= min_anchor))
    gap = F.col("end_pos") - F.col("start_pos")
    change = F.when(F.col("_added") > 0, F.concat("_added", F.lit("I"))).otherwise(F.concat(gap.cast("string"), F.when(gap < min_intron, "D").otherwise("N")))
    out = j.select(
        *keys,
        F.col("g_contig").alias("contig"),
        "strand",
        (F.col("start_pos") - left).alias("left_pos"),
        F.concat(left.cast("string"), F.lit("M"), change, right.cast("string"), F.lit("M")).alias("cigar"),
        "mismatches",
    )
    return out.groupBy(*keys, "contig", "strand", "left_pos", "cigar").agg(F.min("mismatches").alias("mismatches"))
