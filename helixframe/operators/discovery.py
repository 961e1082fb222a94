"""Discovery from segment hits: junctions, indels, fusions, coverage-search junctions,
chained whole-read alignments, pooled hits, and isoform abundance.

Segment hits are joined with the hits of the next segment of the same read
(an equi-join on the read key and segment order), so each read only meets
its own hits; nothing pairs unrelated reads.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequence import reverse_complement
from helixframe.operators.intervals import explode_bins, merge_overlapping
from helixframe.operators.splice import align_to_junctions, interval_pieces, junction_flank_library
from helixframe.session import cut_lineage

READ_KEY = ["sample_id", "read_id", "mate"]
MIN_INTRON = 50
MAX_INTRON = 500_000
MAX_COVERAGE_INTRON = 20_000
FUSION_MIN_DISTANCE = 10_000_000
# Bases that a segment must have on each side of an intron found by coverage.
SPAN_ANCHOR = 8
# Splice motifs as (donor, acceptor) dinucleotides read on the genome's forward
# strand, with the transcript strand they imply.
MOTIFS = (("GT", "AG", "+"), ("GC", "AG", "+"), ("AT", "AC", "+"), ("CT", "AC", "-"), ("CT", "GC", "-"), ("GT", "AT", "-"))


def _ordered(seg_hits: DataFrame, seg_len: int) -> DataFrame:
    """Segment hits with genome order: ``ord`` ascends along the genome for either strand."""
    n = F.coalesce(F.col("seg_len"), F.lit(seg_len)) if "seg_len" in seg_hits.columns else F.lit(seg_len)
    return seg_hits.withColumn("_len", n).withColumn(
        "ord", F.when(F.col("strand") == "+", F.col("seg_idx")).otherwise(-F.col("seg_idx"))
    )


def _genome_bases(points: DataFrame, genome: DataFrame, keys: list[str], width: int | Column = 2) -> DataFrame:
    """``width`` bases at each point ``start`` as column ``bases``."""
    iv = points.select(*keys, "contig", "start").withColumn("end", F.col("start") + width).filter(F.col("start") >= 0)
    pieces = interval_pieces(iv.withColumn("_k", F.concat_ws("|", *[F.col(k).cast("string") for k in keys])), genome, ["_k", *keys])
    return pieces.groupBy("_k", *keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece_start", "piece"))), lambda p: p["piece"]), "").alias("bases")
    ).drop("_k")


def _motif_strand(donor, acceptor):
    out = F.lit(None).cast("string")
    for d, a, s in reversed(MOTIFS):
        out = F.when((donor == d) & (acceptor == a), F.lit(s)).otherwise(out)
    return out


def split_mismatches(read: str, before: str, after: str) -> np.ndarray:
    """Mismatches of a read that leaves ``before`` for ``after``, for every number of bases before the split."""
    size = len(read)
    bases, before, after = (np.frombuffer(x[:size].ljust(size).encode(), np.uint8) for x in (read, before, after))
    return np.concatenate(([0], np.cumsum(bases != before))) + np.concatenate((np.cumsum((bases != after)[::-1])[::-1], [0]))


def best_split(read: str, left: str, right: str, min_anchor: int, max_mismatches: int) -> tuple[int, int] | None:
    """Where a read leaves ``left`` for ``right``: the number of bases before the intron, and its motif.

    ``left`` starts with the genome bases under the read's start. ``right`` has two
    bases more in front, then those under the read as placed by its end. The split with the fewest
    mismatches wins, then the commonest motif, then the leftmost; -1 stands for no motif.
    """
    wrong = split_mismatches(read, left, right[2:])[min_anchor : len(read) - min_anchor + 1]
    if not len(wrong) or wrong.min() > max_mismatches:
        return None
    found = []
    for at in (np.flatnonzero(wrong == wrong.min()) + min_anchor).tolist():
        ends = (left[at : at + 2], right[at : at + 2])
        motif = next((i for i, (donor, acceptor, _) in enumerate(MOTIFS) if ends == (donor, acceptor)), -1)
        found.append((motif % 3 if motif >= 0 else 3, at, motif))
    return min(found)[1:]


def _segment_pairs(seg_hits: DataFrame, seg_len: int) -> DataFrame:
    """Hits of two neighbouring segments of a read, or of two around a segment without any: ``a_*``, then ``b_*`` in the read."""
    hits = _ordered(seg_hits, seg_len)
    seen = hits.groupBy(*READ_KEY).agg(F.collect_set("seg_idx").alias("seen"))
    one, two = (hits.select(*READ_KEY, *(F.col(c).alias(f"{side}_{name}") for c, name in
                (("seg_idx", "idx"), ("contig", "contig"), ("strand", "strand"), ("pos", "pos"), ("_len", "len")))) for side in "ab")
    apart = F.col("b_idx") - F.col("a_idx")
    return one.join(two, READ_KEY).filter(apart.between(1, 2)).join(seen, READ_KEY).filter((apart == 1) | ~F.array_contains("seen", F.col("a_idx") + 1)).drop("seen")


def find_junctions_from_segments(seg_hits: DataFrame, unmapped: DataFrame, genome: DataFrame, seg_len: int = 25,
                                 min_intron: int = MIN_INTRON, max_intron: int = MAX_INTRON, min_anchor: int = 8,
                                 max_mismatches: int = 2, require_motif: bool = True) -> DataFrame:
    """Introns between segments of one read that land an intron too far apart on one contig and strand.

    The segments are neighbours, or have one between them that has no hit because the
    junction lies inside it. Every split of the read's bases between the two is compared
    with the genome on both sides (:func:`best_split`), so the read itself decides where the
    intron starts. Its motif (GT-AG, GC-AG, AT-AC or their reverse complements) gives the strand;
    with ``require_motif`` introns without one are dropped. Returns one row per intron
    and experiment with its supporting reads.
    """
    apart = F.col("b_idx") - F.col("a_idx")
    pairs = _segment_pairs(seg_hits, seg_len).filter((F.col("a_contig") == F.col("b_contig")) & (F.col("a_strand") == F.col("b_strand")))
    forward = F.col("a_strand") == "+"
    size = apart * seg_len + F.col("b_len")
    text = F.substring("seq", F.col("a_idx") * seg_len + 1, size)
    cands = pairs.join(unmapped.select(*READ_KEY, "seq"), READ_KEY).select(
        *READ_KEY, F.col("a_contig").alias("contig"), F.when(forward, text).otherwise(reverse_complement(text)).alias("text"),
        F.when(forward, F.col("a_pos")).otherwise(F.col("b_pos")).alias("first"),
        (F.when(forward, F.col("b_pos") + F.col("b_len")).otherwise(F.col("a_pos") + F.col("a_len")) - size - 2).alias("second"),
    ).withColumn("intron", F.col("second") + 2 - F.col("first")).filter(F.col("intron").between(min_intron, max_intron))
    width = 4 * seg_len + 2  # the last segment of a read may be almost twice as long
    for place in ("first", "second"):
        sites = cands.select("contig", F.col(place), F.col(place).alias("start")).distinct()
        cands = cands.join(_genome_bases(sites, genome, ["contig", place], width).withColumnRenamed("bases", f"{place}_bases"), ["contig", place])

    @F.pandas_udf("at int, motif int")
    def split(read: pd.Series, left: pd.Series, right: pd.Series) -> pd.DataFrame:
        found = [best_split(*row, min_anchor, max_mismatches) or (None, None) for row in zip(read, left, right)]
        return pd.DataFrame(found, columns=["at", "motif"]).astype("Int32")

    cands = cands.withColumn("split", split("text", "first_bases", "second_bases")).filter(F.col("split.at").isNotNull())
    names = F.array(*(F.struct(F.lit(f"{donor}-{acceptor}").alias("motif"), F.lit(strand).alias("strand")) for donor, acceptor, strand in MOTIFS))
    found = cands.withColumn("known", F.when(F.col("split.motif") >= 0, F.get(names, F.col("split.motif"))))
    if require_motif:
        found = found.filter(F.col("known").isNotNull())
    start = F.col("first") + F.col("split.at")
    return found.select(
        *READ_KEY, "contig", start.alias("start_pos"), (start + F.col("intron")).alias("end_pos"), "known.strand", "known.motif"
    ).groupBy("sample_id", "contig", "start_pos", "end_pos", "strand", "motif").agg(F.count_distinct(*READ_KEY).alias("reads"))


def find_fusions(seg_hits: DataFrame, unmapped: DataFrame, genome: DataFrame, seg_len: int = 25, ignore_contigs: tuple[str, ...] = ("chrM",),
                 min_distance: int = FUSION_MIN_DISTANCE, max_hits: int = 2, min_anchor: int = 20, max_mismatches: int = 2) -> DataFrame:
    """Reads whose two parts lie on different contigs, inverted, or very far apart, and where each changes over.

    Candidates are pairs of segments, neighbours or with one without a hit between them. Every split of the read's bases between
    the two places is compared with the genome, so all reads over one breakpoint name the same one.
    ``pos1`` is the genome base before the break, ``pos2`` that after it; the end that comes first on the genome is the first,
    with the read turned round if need be, and of equal splits the one nearest to that end counts.

    Segments with more than ``max_hits`` hits say nothing about a breakpoint and are left
    out, as are hits of under ``min_anchor`` bases or with over ``max_mismatches`` mismatches.
    """
    counts = seg_hits.groupBy(*READ_KEY, "seg_idx").agg(F.count(F.lit(1)).alias("_hits")).filter(F.col("_hits") <= max_hits)
    clear = _ordered(seg_hits, seg_len).filter((F.col("_len") >= min_anchor) & (F.col("mismatches") <= max_mismatches) & ~F.col("contig").isin(*ignore_contigs))
    pairs = _segment_pairs(clear.select(seg_hits.columns).join(counts, [*READ_KEY, "seg_idx"], "left_semi"), seg_len)
    ahead = F.when(F.col("a_strand") == "+", F.col("b_pos") - F.col("a_pos")).otherwise(F.col("a_pos") - F.col("b_pos"))
    kind = (
        F.when(F.col("a_contig") != F.col("b_contig"), F.lit("inter_contig"))
        .when((F.col("a_strand") != F.col("b_strand")) | (ahead < 0), F.lit("inverted"))
        .when(ahead >= min_distance, F.lit("distant"))
    )
    size = (F.col("b_idx") - F.col("a_idx")) * seg_len + F.col("b_len")
    text = F.substring("seq", F.col("a_idx") * seg_len + 1, size)
    cands = pairs.withColumn("kind", kind).filter("kind is not null").join(unmapped.select(*READ_KEY, "seq"), READ_KEY).withColumn("size", size).withColumn("text", text)
    # The other strand of a read shows the same breakpoint with its ends swapped.
    turn = F.struct("b_contig", "b_pos") < F.struct("a_contig", "a_pos")
    ends = {side: F.struct(*(F.col(f"{side}_{name}").alias(name) for name in ("contig", "strand", "pos", "len"))) for side in "ab"}
    flipped = {side: end.withField("strand", F.when(end["strand"] == "+", "-").otherwise("+")) for side, end in ends.items()}
    cands = cands.select(
        *READ_KEY, "kind", "size", F.when(turn, reverse_complement(F.col("text"))).otherwise(F.col("text")).alias("text"),
        F.when(turn, flipped["b"]).otherwise(ends["a"]).alias("a"), F.when(turn, flipped["a"]).otherwise(ends["b"]).alias("b"),
    )
    # Where the whole text would start on the genome, as placed by its first or by its last segment.
    forward = {side: F.col(f"{side}.strand") == "+" for side in "ab"}
    starts = {
        "a": F.when(forward["a"], F.col("a.pos")).otherwise(F.col("a.pos") + F.col("a.len") - F.col("size")),
        "b": F.when(forward["b"], F.col("b.pos") + F.col("b.len") - F.col("size")).otherwise(F.col("b.pos")),
    }
    for side, start in starts.items():
        cands = cands.withColumn("contig", F.col(f"{side}.contig")).withColumn(f"{side}_start", start)
        sites = cands.select("contig", f"{side}_start", "size", F.col(f"{side}_start").alias("start")).distinct()
        bases = _genome_bases(sites, genome, ["contig", f"{side}_start", "size"], F.col("size")).withColumnRenamed("bases", f"{side}_bases")
        cands = cands.join(bases, ["contig", f"{side}_start", "size"])
    turned = [F.when(forward[side], F.col(f"{side}_bases")).otherwise(reverse_complement(F.col(f"{side}_bases"))) for side in "ab"]

    @F.pandas_udf("int")
    def split(read: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        def place(row):
            wrong = split_mismatches(*row)
            return int(wrong.argmin()) if wrong.min() <= max_mismatches else None

        return pd.Series([place(row) for row in zip(read, before, after)], dtype="Int32")

    found = cands.withColumn("at", split("text", *turned)).filter(F.col("at").between(1, F.col("size") - 1))
    places = [F.when(forward[side], F.col(f"{side}_start") + at).otherwise(F.col(f"{side}_start") + F.col("size") - 1 - at) for side, at in (("a", F.col("at") - 1), ("b", F.col("at")))]
    return found.select(
        *READ_KEY, F.col("a.contig").alias("contig1"), places[0].alias("pos1"), F.col("a.strand").alias("strand1"),
        F.col("b.contig").alias("contig2"), places[1].alias("pos2"), F.col("b.strand").alias("strand2"), "kind",
    ).distinct()


def report_fusions(fusions: DataFrame, best: DataFrame, min_reads: int = 1, max_hits: int = 2, window: int = 100_000) -> DataFrame:
    """Spanning reads and spanning pairs per fusion breakpoint.

    Spanning reads: distinct reads whose segments cross the breakpoint.
    Spanning pairs: read pairs whose mates' unique best hits lie on the two
    sides (within ``window`` of each breakpoint end). On one contig only mates over
    ``window`` apart count, as nearer ones may be of one ordinary fragment. Reads with more than
    ``max_hits`` best hits do not count.
    """
    bp = fusions.groupBy("sample_id", "contig1", "pos1", "strand1", "contig2", "pos2", "strand2").agg(
        F.count_distinct("read_id", "mate").alias("spanning_reads")
    ).filter(F.col("spanning_reads") >= min_reads)
    uniq = best.filter(F.col("n_best") <= max_hits).filter("primary")
    m1 = uniq.filter("mate = 1").select("sample_id", "read_id", F.col("contig").alias("c1"), F.col("pos").alias("p1"))
    m2 = uniq.filter("mate = 2").select("sample_id", "read_id", F.col("contig").alias("c2"), F.col("pos").alias("p2"))
    pairs = m1.join(m2, ["sample_id", "read_id"]).filter((F.col("c1") != F.col("c2")) | (F.abs(F.col("p1") - F.col("p2")) > window))

    def sides(contig1: str, pos1: str, contig2: str, pos2: str):
        """Both places, the lower one first."""
        places = [F.struct(F.col(c).alias("contig"), F.col(p).alias("pos")) for c, p in ((contig1, pos1), (contig2, pos2))]
        return F.least(*places), F.greatest(*places)

    low, high = sides("c1", "p1", "c2", "p2")
    pairs = pairs.select("sample_id", "read_id", low["contig"].alias("ca"), low["pos"].alias("pa"), high["contig"].alias("cb"), high["pos"].alias("pb"))
    low, high = sides("contig1", "pos1", "contig2", "pos2")
    keyed = bp.select("*", low["contig"].alias("ca"), high["contig"].alias("cb"), low["pos"].alias("ba"), high["pos"].alias("bb"))
    # Pairs meet the breakpoints of their own and the two neighbouring stretches of one window.
    stretch = F.floor(F.col("ba") / window)
    keyed = keyed.withColumn("at", F.explode(F.sequence(stretch - 1, stretch + 1)))
    pairs = pairs.withColumn("at", F.floor(F.col("pa") / window)).withColumnsRenamed({"sample_id": "s", "ca": "pca", "cb": "pcb", "at": "pat"})
    near = (F.abs(F.col("pa") - F.col("ba")) <= window) & (F.abs(F.col("pb") - F.col("bb")) <= window)
    same = (F.col("sample_id") == F.col("s")) & (F.col("ca") == F.col("pca")) & (F.col("cb") == F.col("pcb")) & (F.col("at") == F.col("pat"))
    j = keyed.join(pairs, same & near, "left")
    return j.groupBy("sample_id", "contig1", "pos1", "strand1", "contig2", "pos2", "strand2", "spanning_reads").agg(
        F.count_distinct("read_id").alias("spanning_pairs")
    )


def _edge_sites(edges: DataFrame, genome: DataFrame, window: int, side: str, motifs: set[str]) -> DataFrame:
    """``contig, edge, sites``: places up to ``window`` bases from an island's edge where an exon may end (``side`` left) or start (right).

    Each has ``site``, the ``motif`` of the intron beside it, and ``exon``, the ``SPAN_ANCHOR`` nearest bases of the exon.
    """
    before = 0 if side == "left" else 2
    first = F.col("edge") - window - before
    begin = F.greatest(first - SPAN_ANCHOR, F.lit(0))
    points = edges.filter(first >= 0).select("contig", "edge", begin.alias("start"))
    bases = _genome_bases(points, genome, ["contig", "edge"], 2 * (window + 1 + SPAN_ANCHOR)).withColumn("begin", begin)
    exon = f"edge + i - begin + 1 - {SPAN_ANCHOR if side == 'left' else 0}"
    sites = F.expr(
        f"transform(sequence(-{window}, {window}), i -> named_struct('site', edge + i, 'motif', substring(bases, cast(edge + i - begin + 1 - {before} AS INT), 2), "
        f"'exon', IF({exon} > 0, substring(bases, cast({exon} AS INT), {SPAN_ANCHOR}), '')))"
    )
    return bases.select("contig", "edge", F.filter(sites, lambda s: s["motif"].isin(*motifs)).alias("sites"))


def _segment_words(segments: DataFrame) -> DataFrame:
    """``sample_id, code``: every word of two anchors that a segment holds, on either strand."""
    size = 2 * SPAN_ANCHOR
    texts = segments.filter(F.length("seq") >= size).select("sample_id", F.explode(F.array("seq", reverse_complement(F.col("seq")))).alias("text"))
    words = F.expr(f"transform(sequence(1, length(text) - {size - 1}), i -> xxhash64(substring(text, i, {size})))")
    return texts.select("sample_id", F.explode(words).alias("code")).distinct()


def coverage_search_junctions(hits: DataFrame, genome: DataFrame, segments: DataFrame, min_intron: int = MIN_INTRON,
                              max_intron: int = MAX_COVERAGE_INTRON, bin_size: int = MAX_COVERAGE_INTRON, window: int = 10) -> DataFrame:
    """Introns joining the end of one coverage island to the start of a nearby one.

    Islands come from unspliced hits. The band join pairs an island end with
    island starts ``min_intron..max_intron`` downstream on the same contig;
    islands are binned by ``max_intron`` so each end meets only starts in its
    own and the next bin. Coverage seldom stops right at an exon's edge, so splice motifs are looked for
    up to ``window`` bases around it, and a pair of them counts if a segment of an unmapped read (``segments``) spans it without a mismatch.
    """
    blocks = hits.select("sample_id", "contig", F.col("pos").alias("start"), (F.col("pos") + F.col("n")).alias("end"))
    islands = merge_overlapping(blocks, ["sample_id", "contig"], touching_joins=True)
    ends = islands.select("sample_id", "contig", F.col("end_pos").alias("left")).withColumn("bin", F.floor(F.col("left") / bin_size).cast("bigint"))
    starts = explode_bins(
        islands.select("sample_id", "contig", F.col("start_pos").alias("right"), (F.col("start_pos") - max_intron - 2 * window).alias("_lo"), F.col("start_pos").alias("_hi")),
        "_lo", "_hi", bin_size,
    )
    apart = F.col("right") - F.col("left")
    pairs = cut_lineage(ends.join(starts, ["sample_id", "contig", "bin"]).filter(apart.between(min_intron - 2 * window, max_intron + 2 * window)).select("sample_id", "contig", "left", "right").distinct())
    for side, motifs in (("left", {m[0] for m in MOTIFS}), ("right", {m[1] for m in MOTIFS})):
        sites = _edge_sites(pairs.select("contig", F.col(side).alias("edge")).distinct(), genome, window, side, motifs)
        pairs = pairs.join(sites.withColumnsRenamed({"edge": side, "sites": f"{side}_sites"}), ["contig", side])
    found = pairs.select("sample_id", "contig", F.explode("left_sites").alias("l"), "right_sites").select("sample_id", "contig", "l", F.explode("right_sites").alias("r"))
    found = found.filter((F.col("r.site") - F.col("l.site")).between(min_intron, max_intron)).select(
        "sample_id", "contig", F.col("l.site").alias("start_pos"), F.col("r.site").alias("end_pos"), _motif_strand(F.col("l.motif"), F.col("r.motif")).alias("strand"),
        F.concat_ws("-", "l.motif", "r.motif").alias("motif"), F.xxhash64(F.concat("l.exon", "r.exon")).alias("code"),
    ).filter(F.col("strand").isNotNull())
    # A segment that spans an intron holds the bases on both sides of it as one word. Few of the many pairs
    # of motifs have such a segment, and only these are worth a place in the library.
    found = cut_lineage(found.join(_segment_words(segments), ["sample_id", "code"], "left_semi").drop("code").distinct())
    spanning = align_to_junctions(segments, junction_flank_library(found.select("contig", "start_pos", "end_pos").distinct(), genome), min_anchor=SPAN_ANCHOR, max_mismatches=0)
    # Spark may read a CIGAR before it drops placements beside the intron, whose first length is negative.
    first, size = (F.regexp_extract("cigar", r"^([0-9]+)M([0-9]+)N", group).try_cast("long") for group in (1, 2))
    start = F.col("left_pos") + first
    seen = spanning.select("sample_id", "contig", start.alias("start_pos"), (start + size).alias("end_pos")).distinct()
    return found.join(seen, ["sample_id", "contig", "start_pos", "end_pos"], "left_semi")


def _merge_cigar(cigar):
    """Merge consecutive operations of the same kind (``25M25M`` -> ``50M``)."""
    ops = F.expr(
        "aggregate(transform(regexp_extract_all(" + cigar + ", '([0-9]+)([MIDNSHP=X])', 0), "
        "t -> named_struct('len', cast(substring(t, 1, length(t) - 1) AS BIGINT), 'op', substring(t, -1, 1))), "
        "cast(array() AS array<struct<len: bigint, op: string>>), "
        "(acc, o) -> IF(size(acc) > 0 AND acc[size(acc) - 1].op = o.op, "
        "concat(slice(acc, 1, size(acc) - 1), array(named_struct('len', acc[size(acc) - 1].len + o.len, 'op', o.op))), "
        "concat(acc, array(o))))"
    )
    return F.array_join(F.transform(ops, lambda o: F.concat(o["len"].cast("string"), o["op"])), "")


def known_gaps(junctions: DataFrame, indels: DataFrame | None, min_intron: int = MIN_INTRON, max_intron: int = MAX_INTRON) -> DataFrame:
    """Ways from the end of one piece to the start of the next: ``_contig, _from, _to, _op``.

    An intron or deletion goes ahead on the genome; an insertion goes back by its length,
    since the piece before it holds the inserted bases.
    """
    size = F.col("end_pos") - F.col("start_pos")
    gaps = junctions.filter(size.between(min_intron, max_intron)).select("contig", "start_pos", "end_pos", F.lit("N"))
    if indels is not None:
        inserted = F.col("kind") == "insertion"
        back = F.when(inserted, F.length("inserted")).otherwise(0)
        gaps = gaps.union(indels.select("contig", F.col("start_pos") + back, "end_pos", F.when(inserted, "I").otherwise("D")))
    return gaps.toDF("_contig", "_from", "_to", "_op").distinct()


def stitch_segment_hits(seg_hits: DataFrame, junction_hits: DataFrame, junctions: DataFrame, unmapped: DataFrame,
                        seg_len: int = 25, min_intron: int = MIN_INTRON, max_intron: int = MAX_INTRON,
                        indels: DataFrame | None = None) -> DataFrame:
    """Chain consecutive segment hits of each read into whole-read spliced alignments.

    Pieces are plain segment hits (``<len>M``) and junction-spanning hits
    (``aM gN bM``, or with a deletion or insertion between). Chaining walks segments in genome order, one equi-join
    per segment: the next piece must start where the chain ends, or a known
    junction, deletion or insertion away (:func:`known_gaps`; ``indels`` as from
    :func:`helixframe.operators.gapped.find_indels`). Every step is materialised, so the
    plan of each has the same size however long the reads are.
    """
    segs = unmapped.select(*READ_KEY, F.length("seq").alias("_n")).withColumn(
        "seg_count", (F.floor(F.col("_n") / seg_len) + F.when(F.col("_n") % seg_len >= min(seg_len - 2, 20), 1).otherwise(0)).cast("int")
    )
    plain = seg_hits.join(segs, READ_KEY).select(
        *READ_KEY, "seg_idx", "seg_count", "contig", "strand", F.col("pos").alias("start"),
        F.when(F.col("seg_idx") == F.col("seg_count") - 1, F.col("_n") - F.col("seg_idx") * seg_len).otherwise(F.lit(seg_len)).alias("_len"),
        "mismatches",
    ).select(*READ_KEY, "seg_idx", "seg_count", "contig", "strand", "start", (F.col("start") + F.col("_len")).alias("end"),
             F.concat(F.col("_len").cast("string"), F.lit("M")).alias("cigar"), "mismatches")
    span = junction_hits.join(segs, READ_KEY).select(
        *READ_KEY, "seg_idx", "seg_count", "contig", "strand", F.col("left_pos").alias("start"),
        (F.col("left_pos") + F.expr("aggregate(transform(regexp_extract_all(cigar, '([0-9]+)[MDN]', 1), x -> cast(x AS BIGINT)), 0L, (a, x) -> a + x)")).alias("end"),
        "cigar", "mismatches",
    )
    pieces = plain.unionByName(span).withColumn(
        "ord", F.when(F.col("strand") == "+", F.col("seg_idx")).otherwise(F.col("seg_count") - 1 - F.col("seg_idx"))
    )
    gaps = cut_lineage(known_gaps(junctions, indels, min_intron, max_intron))
    pieces = cut_lineage(pieces)
    chains = pieces.filter(F.col("ord") == 0).select(*READ_KEY, "seg_count", "contig", "strand", "start", "end", "cigar", "mismatches")
    done = chains.filter("seg_count = 1")
    gap = F.col("n_start") - F.col("end")
    last = F.regexp_extract("cigar", "([0-9]+)M$", 1).cast("long")
    joint = (
        F.when(gap == 0, F.col("cigar"))
        .when(F.col("_op") == "I", F.concat(F.regexp_replace("cigar", "[0-9]+M$", ""), last + gap, F.lit("M"), -gap, F.lit("I")))
        .otherwise(F.concat("cigar", gap.cast("string"), "_op"))
    )
    for k in range(1, pieces.agg(F.max("seg_count")).first()[0] or 0):
        nxt = pieces.filter(F.col("ord") == k).select(
            *READ_KEY, "contig", "strand", F.col("start").alias("n_start"), F.col("end").alias("n_end"),
            F.col("cigar").alias("n_cigar"), F.col("mismatches").alias("n_mm"),
        )
        j = chains.filter(F.col("seg_count") > k).join(nxt, [*READ_KEY, "contig", "strand"])
        j = j.join(gaps, (F.col("contig") == F.col("_contig")) & (F.col("end") == F.col("_from")) & (F.col("n_start") == F.col("_to")), "left")
        chains = cut_lineage(j.filter((gap == 0) | (F.col("_op") != "I") | ((F.col("_op") == "I") & (last + gap > 0))).select(
            *READ_KEY, "seg_count", "contig", "strand", "start", F.col("n_end").alias("end"),
            F.concat(joint, "n_cigar").alias("cigar"), (F.col("mismatches") + F.col("n_mm")).alias("mismatches"),
        ))
        done = done.unionByName(chains.filter(F.col("seg_count") == k + 1))
    return done.select(
        *READ_KEY, "contig", "strand", F.col("start").alias("pos"), _merge_cigar("cigar").alias("cigar"), "mismatches"
    ).dropDuplicates([*READ_KEY, "contig", "strand", "pos", "cigar"])


def union_hits(transcriptome: DataFrame, genome_hits: DataFrame, spliced: DataFrame, kept: DataFrame, gapped: DataFrame | None = None) -> DataFrame:
    """Pool transcriptome, genome, spliced and gapped hits per mate; drop repeats on read, place and CIGAR."""
    lens = kept.select(*READ_KEY, F.length("seq").alias("_n"))
    g = genome_hits.join(lens, READ_KEY).select(
        *READ_KEY, "contig", "strand", "pos", F.concat(F.col("_n").cast("string"), F.lit("M")).alias("cigar"),
        "mismatches", F.lit("genome").alias("source"),
    )
    t = transcriptome.select(*READ_KEY, "contig", "strand", "pos", "cigar", "mismatches", F.lit("transcriptome").alias("source"))
    s = spliced.select(*READ_KEY, "contig", "strand", "pos", "cigar", "mismatches", F.lit("spliced").alias("source"))
    pooled = t.unionByName(g).unionByName(s)
    if gapped is not None:
        pooled = pooled.unionByName(gapped.select(*READ_KEY, "contig", "strand", "pos", "cigar", "mismatches", F.lit("gapped").alias("source")))
    return pooled.groupBy(*READ_KEY, "contig", "strand", "pos", "cigar").agg(
        F.min("mismatches").alias("mismatches"), F.array_sort(F.collect_set("source")).alias("sources")
    )


# ---------------------------------------------------------------- isoform abundance


def compatibility_classes(blocks: DataFrame, exons: DataFrame, bin_size: int = 10_000) -> DataFrame:
    """Per experiment and gene, fragments counted by the set of transcripts they fit.

    A record fits a transcript when each of its aligned blocks lies inside one
    of the transcript's exons and it skips no exon between them. ``blocks`` has ``sample_id, rid, contig, start,
    end, n_blocks``; identical placements should be pre-weighted in ``w``.
    """
    number = F.row_number().over(Window.partitionBy("transcript_id").orderBy("exon_start", "exon_end"))
    ex = explode_bins(exons.select("gene_id", "transcript_id", "contig", F.col("exon_start").alias("e_start"),
                                   F.col("exon_end").alias("e_end"), number.alias("e_no")), "e_start", "e_end", bin_size)
    b = blocks.withColumn("bin", F.floor(F.col("start") / bin_size).cast("bigint"))
    inside = b.join(ex, ["contig", "bin"]).filter((F.col("e_start") <= F.col("start")) & (F.col("end") <= F.col("e_end")))
    per_tx = inside.groupBy("sample_id", "rid", "w", "n_blocks", "gene_id", "transcript_id").agg(
        F.count_distinct("start", "end").alias("_fit"),
        (F.max("e_no") - F.min("e_no") + 1 - F.count_distinct("e_no")).alias("_skipped"),
    ).filter((F.col("_fit") == F.col("n_blocks")) & (F.col("_skipped") == 0))
    cls = per_tx.groupBy("sample_id", "rid", "w", "gene_id").agg(F.array_sort(F.collect_set("transcript_id")).alias("class"))
    return cls.groupBy("sample_id", "gene_id", "class").agg(F.sum("w").alias("count"))


def _em(iterations: int, tol: float):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        lengths = dict(pdf["lens"].iloc[0])
        txs = sorted({t for c in pdf["class"] for t in c})
        idx = {t: i for i, t in enumerate(txs)}
        eff = np.array([max(lengths.get(t, 1.0), 1.0) for t in txs])
        theta = np.full(len(txs), 1.0 / len(txs))
        classes = [np.array([idx[t] for t in c]) for c in pdf["class"]]
        counts = pdf["count"].to_numpy(dtype=float)
        it = 0
        for it in range(1, iterations + 1):
            expected = np.zeros(len(txs))
            for members, n in zip(classes, counts):
                w = theta[members] / eff[members]
                expected[members] += n * w / w.sum()
            new = expected / max(expected.sum(), 1e-300)
            done = np.abs(new - theta).max() < tol
            theta = new
            if done:
                break
        expected_counts = theta * counts.sum()
        return pd.DataFrame({
            "sample_id": pdf["sample_id"].iloc[0], "gene_id": pdf["gene_id"].iloc[0], "transcript_id": txs,
            "frags": expected_counts, "iterations": it,
        })

    return fit


def isoform_abundance_em(classes: DataFrame, transcripts: DataFrame, totals: DataFrame,
                         iterations: int = 200, tol: float = 1e-8) -> DataFrame:
    """Per experiment and gene, share fragments among isoforms by expectation maximisation.

    Each (experiment, gene) group holds only its compatibility classes (at
    most one row per distinct transcript set), so the per-group solver sees
    a table bounded by the gene's isoform structure, not by its read depth.
    """
    gene_lens = transcripts.groupBy("gene_id").agg(
        F.map_from_entries(F.collect_list(F.struct("transcript_id", F.col("length").cast("double")))).alias("lens")
    )
    fitted = classes.join(gene_lens, "gene_id").groupBy("sample_id", "gene_id").applyInPandas(
        _em(iterations, tol), "sample_id int, gene_id string, transcript_id string, frags double, iterations int"
    )
    tx = transcripts.select("transcript_id", F.col("length").alias("t_len"))
    return fitted.join(tx, "transcript_id").join(totals, "sample_id").select(
        "sample_id", "gene_id", "transcript_id", "frags",
        F.try_divide(F.lit(1e9) * F.col("frags"), F.col("t_len") * F.col("total")).alias("fpkm"), "iterations",
    )
