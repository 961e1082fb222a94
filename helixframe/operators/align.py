"""Ungapped alignment as a seed equi-join followed by verification.

With at most ``e`` mismatches, one of ``e + 1`` disjoint pieces of a pattern
matches exactly, so for patterns of 48 bases or more the first 16 bases of
each of 3 pieces are seeds that find every placement. Shorter patterns use
pairs of pieces: of ``e + 2`` pieces of ``P`` bases at least two are exact,
so one of the piece pairs, read as a spaced seed of ``2P`` bases, matches.
Every seed is a *family* ``(P, S)``: ``P`` bases, then ``P`` more bases
``S`` further on (a contiguous 16-mer is ``(8, 8)``). Seeds are packed into
numbers and equi-joined with the target's windows of the same family. Both sides
carry the 32 bases around them, which drop most chance candidates in the join itself,
so that their number doesn't count in any shuffle. Each candidate placement left is verified by counting
mismatches against the target window read from a fine tile that overlaps the
next tile by the longest pattern, so no window crosses a tile boundary.

Targets are any ``(contig, tile_start, seq)`` table: the genome, annotated
transcripts, or a junction flank library. Every placement is returned; caps
belong to :func:`best_hits`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequence import reverse_complement
from helixframe.sources.fasta import DEFAULT_TILE
from helixframe.operators.joins import broadcast_if_small
from helixframe.session import cut_lineage

# Bases that a window carries from before and from after its start, as one 64-bit number.
NEAR_BEFORE, NEAR_AFTER = 12, 20
SEED_BROADCAST_ROWS = 5_000_000

# Pattern-length bands and their seed layout, for at most two mismatches:
# 48+ bases: 3 pieces, each seeded by its first 16 bases (family (8, 8));
# 24-47: 4 pieces of 6, seeded in pairs (families (6, 6), (6, 12), (6, 18));
# 20-23: 4 pieces of 5, seeded in pairs (families (5, 5), (5, 10), (5, 15)).
LONG_PATTERN = 48
PAIR_PIECES = ((24, 6), (20, 5))
MIN_PATTERN = 20
FINE_TILE = 250  # divides the 100,000-base genome tiles
BROADCAST_BYTES = 256 << 20


def kmer_code(kmer: Column) -> Column:
    """Join key of a short text: its 32-bit hash.

    A collision only adds a candidate, which verification then rejects, so
    the search stays exact.
    """
    return F.hash(kmer)


def fine_tiles(targets: DataFrame, overlap: int, size: int = FINE_TILE) -> DataFrame:
    """Re-tile a target into ``size``-base tiles carrying ``overlap`` extra bases.

    ``ext`` holds bases ``[tile_start, tile_start + size + overlap)`` clipped
    to the contig, so any window of up to ``overlap + 1`` bases starting in
    the tile can be read from it.
    """
    ext = _with_next_prefix(targets, overlap)
    arr = F.expr(
        f"transform(sequence(0, cast((length(seq) - 1) / {size} AS INT)), i -> named_struct("
        f"'tile_start', tile_start + i * {size}, 'ext', substring(ext, i * {size} + 1, {size + overlap})))"
    )
    # Tiles are ASCII, so byte offsets are base offsets: binary substrings are
    # direct copies, where string substrings would walk from the start.
    return ext.withColumn("ext", F.col("ext").cast("binary")).select("contig", F.explode(arr).alias("x")).select(
        "contig", F.col("x.tile_start").alias("tile_start"), F.col("x.ext").alias("ext")
    )


def _with_next_prefix(targets: DataFrame, overlap: int) -> DataFrame:
    """Each tile with ``ext`` = its bases followed by the ``overlap`` bases after it, from as many tiles as that takes."""
    nxt = targets.select(
        "contig", F.col("tile_start").alias("_ns"), F.substring("seq", 1, overlap).alias("_head")
    )
    ends = targets.select("contig", "tile_start", "seq", (F.col("tile_start") + F.length("seq")).alias("_ns"))
    ends = ends.withColumn("ext", F.col("seq"))
    for _ in range(max(1, -(-overlap // DEFAULT_TILE))):
        missing = F.lit(overlap) + F.length("seq") - F.length("ext")
        ends = ends.join(nxt, ["contig", "_ns"], "left").select(
            "contig", "tile_start", "seq",
            (F.col("_ns") + F.coalesce(F.length("_head"), F.lit(0))).alias("_ns"),
            F.concat("ext", F.coalesce(F.substring("_head", F.lit(1), missing), F.lit(""))).alias("ext"),
        )
    return ends.select("contig", "tile_start", "seq", "ext")


def packed(text: Column) -> Column:
    """Up to 16 letters A, C, G or T as a number, two bits each."""
    return F.conv(F.translate(text, "ACGT", "0123"), 4, 10).cast("long")


def target_windows(targets: DataFrame, families: list[tuple[int, int]]) -> DataFrame:
    """Every seed window of each family ``(P, S)`` made only of A, C, G, T.

    Returns ``P, S, code, contig, pos, around``: the ``P`` bases at ``pos`` followed by
    the ``P`` bases at ``pos + S``, and the bases from ``NEAR_BEFORE`` before ``pos`` to
    ``NEAR_AFTER`` after it, where letters other than C, G and T count as A.
    """
    letters = np.full(256, 4, np.uint64)
    letters[np.frombuffer(b"ACGT", np.uint8)] = range(4)
    reach = max(NEAR_AFTER, *(p + q for p, q in families))

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, 1000) for whole in batches for at in range(0, whole.num_rows, 1000)):
            starts = batch.column("tile_start").to_numpy()
            # Only a contig's first tile has windows without bases before them.
            texts = [(b"" if start else b"N" * NEAR_BEFORE) + text + b"N" * NEAR_AFTER for start, text in zip(starts, batch.column("ext").to_pylist())]
            sizes = np.array([len(text) for text in texts])
            ends = np.cumsum(sizes)
            bases = letters[np.frombuffer(b"".join(texts) + b"N" * (NEAR_BEFORE + reach + 32), np.uint8)]
            other = np.concatenate(([0], np.cumsum(bases > 3)))
            around = bases & np.uint64(3)
            for n in (1, 2, 4, 8, 16):
                around = (around[:-n] << np.uint64(2 * n)) | around[n:]
            row = np.repeat(np.arange(len(texts)), sizes)
            at = np.arange(len(row))
            offset = at - (ends - sizes)[row]
            before = np.where(starts == 0, 0, NEAR_BEFORE)
            inside = offset < (FINE_TILE + NEAR_BEFORE - before)[row]
            for p, q in families:
                first, second = at + NEAR_BEFORE, at + NEAR_BEFORE + q
                ok = np.flatnonzero(inside & (second + p <= ends[row] - NEAR_AFTER) & (other[first + p] == other[first]) & (other[second + p] == other[second]))
                rest = np.uint64(64 - 2 * p)
                code = ((around[first[ok]] >> rest) << np.uint64(2 * p)) | (around[second[ok]] >> rest)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ok), p, np.int32)), pa.array(np.full(len(ok), q, np.int32)), pa.array(code.astype(np.int64)),
                        batch.column("contig").take(pa.array(row[ok])), pa.array((starts + before)[row[ok]] + offset[ok]), pa.array(around[ok].view(np.int64)),
                    ],
                    names=["P", "S", "code", "contig", "pos", "around"],
                )

    chunks = fine_tiles(targets, NEAR_BEFORE + reach - 1).filter(F.col("ext").isNotNull())
    return chunks.mapInArrow(windows, "P int, S int, code long, contig string, pos long, around long")


def oriented_patterns(patterns: DataFrame, keys: list[str], seq_col: str = "seq") -> DataFrame:
    """Both orientations of each pattern: ``strand`` '+' as given, '-' reverse-complemented."""
    fwd = patterns.select(*keys, F.lit("+").alias("strand"), F.col(seq_col).alias("pat"))
    rev = patterns.select(*keys, F.lit("-").alias("strand"), reverse_complement(F.col(seq_col)).alias("pat"))
    return fwd.unionByName(rev).withColumn("n", F.length("pat"))


def _seed_layouts(max_mismatches: int) -> Column:
    """Per pattern, the array of seeds ``(off, P, S)`` for its length band."""
    n = F.col("n")
    pieces = max_mismatches + 1
    p = F.floor(n / F.lit(pieces)).cast("int")
    long_seeds = F.array(*[F.struct((p * j).alias("off"), F.lit(8).alias("P"), F.lit(8).alias("S")) for j in range(pieces)])
    layout = F.when(n >= LONG_PATTERN, long_seeds)
    for min_len, piece in PAIR_PIECES:
        k = max_mismatches + 2
        pairs = [
            F.struct(F.lit(i * piece).alias("off"), F.lit(piece).alias("P"), F.lit((j - i) * piece).alias("S"))
            for i in range(k) for j in range(i + 1, k)
        ]
        layout = layout.when(n >= min_len, F.array(*pairs))
    return layout


def pattern_seeds(oriented: DataFrame, keys: list[str], max_mismatches: int) -> DataFrame:
    """Seeds of every pattern: ``P, S, off`` (offset in the pattern), ``code``, and ``near``, the pattern's bases around the seed."""
    seeds = oriented.select(*keys, "strand", "pat", "n", F.explode(_seed_layouts(max_mismatches)).alias("l")).select(
        *keys, "strand", "pat", "n", F.col("l.off").alias("off"), F.col("l.P").alias("P"), F.col("l.S").alias("S"),
    ).withColumn("_s", F.expr("concat(substring(pat, off + 1, P), substring(pat, off + S + 1, P))"))
    padded = F.concat(F.lit("A" * NEAR_BEFORE), F.regexp_replace("pat", "[^ACGT]", "A"), F.lit("A" * NEAR_AFTER))
    halves = [packed(F.substring(padded, F.col("off") + at, F.lit(16))) for at in (1, 17)]
    return seeds.filter((F.length("_s") == 2 * F.col("P")) & (F.translate("_s", "ACGT", "") == "")).select(
        *keys, "strand", "pat", "n", "P", "S", "off", packed(F.col("_s")).alias("code"), F.shiftleft(halves[0], 32).bitwiseOR(halves[1]).alias("near")
    )


def seed_candidates(seeds: DataFrame, windows: DataFrame, max_mismatches: int) -> DataFrame:
    """Seeds beside the target windows that equal them, if the bases around both differ in ``max_mismatches`` places at most.

    Only bases inside the pattern count, so no placement is lost.
    """
    differ = F.col("near").bitwiseXOR(F.col("around"))
    ones = F.lit(0x5555555555555555)
    before, after = F.greatest(F.lit(0), NEAR_BEFORE - F.col("off")), F.greatest(F.lit(0), NEAR_AFTER + F.col("off") - F.col("n"))
    inside = F.call_function("shiftrightunsigned", ones, 2 * before).bitwiseAND(F.call_function("shiftleft", ones, 2 * after))
    wrong = differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(inside)
    return seeds.join(windows, ["P", "S", "code"]).filter(F.bit_count(wrong) <= max_mismatches)


def mismatches(a: Column, b: Column) -> Column:
    """Positions where ``a`` and ``b`` differ or either holds N (equal lengths assumed)."""
    return F.aggregate(
        F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: F.when((x == y) & (x != "N"), 0).otherwise(1)),
        F.lit(0),
        lambda acc, v: acc + v,
    )


def align_ungapped(
    patterns: DataFrame,
    keys: list[str],
    targets: DataFrame,
    max_mismatches: int = 2,
    seq_col: str = "seq",
    windows: DataFrame | None = None,
) -> DataFrame:
    """Every placement of each pattern, either strand, within ``max_mismatches``.

    Returns ``keys + contig, strand, pos, n, mismatches``. ``windows`` may be
    a stored :func:`target_windows` table to reuse across runs.
    """
    oriented = oriented_patterns(patterns, keys, seq_col)
    # The seeds feed the seed-length choice, the longest pattern and the join:
    # materialise them once instead of re-deriving the patterns three times.
    seeds = cut_lineage(pattern_seeds(oriented, keys, max_mismatches))
    stats = seeds.agg(F.collect_set(F.struct("P", "S")).alias("fams"), F.max("n").alias("longest")).first()
    if not stats.fams:
        return _empty_hits(patterns, keys)
    fams = sorted((f.P, f.S) for f in stats.fams)
    if windows is None:
        windows = target_windows(targets, fams)
    else:
        wanted = F.lit(False)
        for p, q in fams:
            wanted = wanted | ((F.col("P") == p) & (F.col("S") == q))
        windows = windows.filter(wanted)
    # Index rows whose key no seed has are dropped before the shuffle: the
    # distinct seed keys are broadcast when their count is proven small.
    keys_df = seeds.select("P", "S", "code").distinct()
    if keys_df.limit(SEED_BROADCAST_ROWS + 1).count() <= SEED_BROADCAST_ROWS:
        windows = windows.join(F.broadcast(keys_df), ["P", "S", "code"], "left_semi")
    cands = seed_candidates(seeds, windows, max_mismatches).select(
        *keys, "strand", "pat", "n", "contig", (F.col("pos") - F.col("off")).alias("pos")
    ).filter(F.col("pos") >= 0)
    longest = stats.longest or 1
    tiles = fine_tiles(targets, int(longest))
    tile_bytes = FINE_TILE + int(longest)
    tiles = broadcast_if_small(tiles, max(1, BROADCAST_BYTES // tile_bytes))
    cands = cands.withColumn("tile_start", F.floor(F.col("pos") / F.lit(FINE_TILE)) * F.lit(FINE_TILE))
    fetched = cands.join(tiles, ["contig", "tile_start"]).select(
        *keys, "strand", "pat", "n", "contig", "pos",
        F.expr("cast(substring(ext, cast(pos - tile_start + 1 AS INT), n) AS STRING)").alias("_w"),
    ).filter(F.length("_w") == F.col("n"))
    # Most candidates share a seed by chance. The edit distance, never above the mismatches, is quick to
    # bound and drops them here, so that only placements are shuffled to drop those found by several seeds.
    near = fetched.filter(F.levenshtein("pat", "_w", max_mismatches) >= 0)
    scored = near.withColumn("mismatches", mismatches(F.col("pat"), F.col("_w")))
    return scored.filter(F.col("mismatches") <= max_mismatches).select(
        *keys, "contig", "strand", "pos", "n", F.col("mismatches").cast("int")
    ).dropDuplicates([*keys, "strand", "contig", "pos"])


def _empty_hits(patterns: DataFrame, keys: list[str]) -> DataFrame:
    spark = patterns.sparkSession
    schema = patterns.select(*keys).schema
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    return spark.createDataFrame([], f"{fields}, contig string, strand string, pos bigint, n int, mismatches int")


def best_hits(
    hits: DataFrame,
    keys: list[str],
    max_hits: int = 20,
    report_secondary: bool = False,
    suppress: bool = False,
) -> DataFrame:
    """Each read's best-scoring hits up to ``max_hits``; optionally secondary hits after them.

    With ``suppress``, reads with more than ``max_hits`` best hits are dropped.
    The per-read window is bounded by the read's placements, which the
    multi-hit prefilter keeps small.
    """
    per_read = Window.partitionBy(*keys)
    ordered = per_read.orderBy(F.col("score").desc(), "contig", "strand", "pos")
    h = hits.withColumn("_best", F.max("score").over(per_read))
    h = h.withColumn("_is_best", F.col("score") == F.col("_best"))
    h = h.withColumn("n_best", F.sum(F.col("_is_best").cast("long")).over(per_read))
    h = h.withColumn("_r", F.row_number().over(ordered))
    keep = F.col("_r") <= max_hits
    if not report_secondary:
        keep = keep & F.col("_is_best")
    if suppress:
        keep = keep & (F.col("n_best") <= max_hits)
    return h.filter(keep).select(*keys, "contig", "strand", "pos", "score", "n_best", F.col("_is_best").alias("primary"))
