"""Analyses of alignment records: summaries, junctions, indels, loci, pairs, tags.

Records are filtered and their CIGARs walked with JVM-side array functions;
every grouping is a partial (map-side) aggregate on its keys, so a hot contig
or sample is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.cigar import ALIGNED_OPS, cigar_ok, cigar_ops, ref_length, with_cigar_walk
from helixframe.functions.sequence import flag_set, reverse_complement, row_fingerprint
from helixframe.operators.intervals import depth_runs, explode_bins, interval_events, merge_overlapping, sweep_runs
from helixframe.operators.joins import broadcast_if_small
from helixframe.operators.ranking import global_rank
from helixframe.session import cut_lineage

# Optional fields written first, in this order, by the aligner's convention;
# other tags follow by name.
TAG_ORDER = ("AS", "XS", "XN", "XM", "XO", "XG", "NM", "MD", "YT")


def primary_aligned(alignments: DataFrame) -> DataFrame:
    """Records on a contig, neither unmapped (bit 4) nor secondary (256), with a parsable CIGAR."""
    return alignments.filter(
        (F.col("rname") != "*")
        & ~flag_set(F.col("flag"), 4)
        & ~flag_set(F.col("flag"), 256)
        & cigar_ok(F.col("cigar"))
    )


def tag_value(tags, prefix: str):
    """Value after ``prefix`` (e.g. ``'XS:A:'``) of the first tag that starts with it."""
    hit = F.filter(tags, lambda t: t.startswith(prefix))
    return F.when(F.size(hit) > 0, F.substring(F.get(hit, 0), len(prefix) + 1, 1 << 20))


# ---------------------------------------------------------------- summary


def alignment_summary(alignments: DataFrame, seq_dict: DataFrame) -> DataFrame:
    """Per experiment: record, unmapped, secondary, spliced, repeated and off-header counts.

    Per-contig partial counts are computed first (one row per sample and
    contig), so the header lookup and the busiest-contig choice run on a
    table bounded by samples x contigs.
    """
    a = alignments
    per_contig = a.groupBy("sample_id", "rname").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flag_set(F.col("flag"), 4)).alias("flagged_unmapped"),
        F.count_if(flag_set(F.col("flag"), 256)).alias("secondary"),
        F.count_if((F.col("rname") != "*") & F.coalesce(F.col("cigar").rlike("[0-9]+N"), F.lit(False))).alias("spliced"),
    )
    known = broadcast_if_small(seq_dict.select(F.col("contig").alias("rname"), F.lit(True).alias("_known")))
    per_contig = per_contig.join(known, "rname", "left")
    top = Window.partitionBy("sample_id").orderBy(F.col("records").desc(), F.col("rname").asc())
    busiest = (
        per_contig.filter(F.col("rname") != "*")
        .withColumn("_k", F.row_number().over(top))
        .filter("_k = 1")
        .select("sample_id", F.col("rname").alias("top_contig"), F.col("records").alias("_top_n"))
    )
    totals = per_contig.groupBy("sample_id").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("rname") == "*", F.col("records")).otherwise(0)).alias("unmapped"),
        F.sum("flagged_unmapped").alias("flagged_unmapped"),
        F.sum("secondary").alias("secondary"),
        F.sum("spliced").alias("spliced"),
        F.sum(F.when((F.col("rname") != "*") & F.col("_known").isNull(), F.col("records")).otherwise(0)).alias(
            "off_header"
        ),
    )
    # Distinct rows are counted on a 128-bit row fingerprint, so the shuffle
    # carries 16 bytes per record rather than the record.
    distinct_rows = a.select("sample_id", *row_fingerprint(a)).groupBy("sample_id", "_h1", "_h2").agg(
        F.count(F.lit(1)).alias("_n")
    ).groupBy("sample_id").agg(F.count(F.lit(1)).alias("_distinct"))
    reads = a.groupBy("sample_id", "qname").agg(F.count(F.lit(1)).alias("_n")).groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("reads")
    )
    out = totals.join(distinct_rows, "sample_id").join(reads, "sample_id").join(busiest, "sample_id", "left")
    return out.select(
        F.col("sample_id").cast("int"),
        F.col("records").cast("bigint"),
        F.col("unmapped").cast("bigint"),
        F.col("flagged_unmapped").cast("bigint"),
        F.col("secondary").cast("bigint"),
        F.col("spliced").cast("bigint"),
        (F.col("records") - F.col("_distinct")).cast("bigint").alias("repeated"),
        F.col("off_header").cast("bigint"),
        F.col("reads").cast("bigint"),
        "top_contig",
        (F.col("_top_n") / F.col("records")).alias("top_share"),
    )


# ---------------------------------------------------------------- junctions and indels


def junction_records(alignments: DataFrame) -> DataFrame:
    """One row per ``N`` operation of each primary aligned record, with its anchors."""
    walked = with_cigar_walk(primary_aligned(alignments))
    introns = F.expr(
        "transform(filter(walk, w -> w.op = 'N'), n -> named_struct("
        "'start_pos', pos - 1 + n.ref_off, 'end_pos', pos - 1 + n.ref_off + n.len, "
        f"'left', aggregate(filter(walk, w -> w.seg = n.seg AND w.op IN {ALIGNED_OPS}), 0L, (a, w) -> a + w.len), "
        f"'right', aggregate(filter(walk, w -> w.seg = n.seg + 1 AND w.op IN {ALIGNED_OPS}), 0L, (a, w) -> a + w.len)))"
    )
    return walked.select(
        "sample_id",
        F.col("rname").alias("contig"),
        tag_value(F.col("tags"), "XS:A:").alias("xs"),
        F.explode(introns).alias("j"),
    ).select("sample_id", "contig", "xs", "j.*")


def report_junctions(alignments: DataFrame) -> DataFrame:
    """Distinct introns per experiment with depth, longest anchors and agreed strand."""
    return (
        junction_records(alignments)
        .groupBy("sample_id", "contig", "start_pos", "end_pos")
        .agg(
            F.count(F.lit(1)).alias("depth"),
            F.max("left").cast("int").alias("max_left_anchor"),
            F.max("right").cast("int").alias("max_right_anchor"),
            F.min("xs").alias("_lo"),
            F.max("xs").alias("_hi"),
        )
        .select(
            "sample_id",
            "contig",
            "start_pos",
            "end_pos",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("strand"),
            "depth",
            "max_left_anchor",
            "max_right_anchor",
        )
    )


def report_indels(alignments: DataFrame) -> DataFrame:
    """Distinct insertions and deletions per experiment with their depth."""
    walked = with_cigar_walk(primary_aligned(alignments))
    events = F.expr(
        "transform(filter(walk, w -> w.op IN ('I', 'D')), w -> named_struct("
        "'kind', IF(w.op = 'I', 'insertion', 'deletion'), "
        "'start_pos', pos - 1 + w.ref_off, "
        "'end_pos', pos - 1 + w.ref_off + IF(w.op = 'D', w.len, 0L), "
        "'inserted', IF(w.op = 'I', upper(substring(seq, cast(w.read_off + 1 AS INT), cast(w.len AS INT))), NULL)))"
    )
    return (
        walked.select("sample_id", F.col("rname").alias("contig"), F.explode(events).alias("e"))
        .select("sample_id", "contig", "e.*")
        .groupBy("sample_id", "kind", "contig", "start_pos", "end_pos", "inserted")
        .agg(F.count(F.lit(1)).alias("depth"))
    )


def aligned_blocks(alignments: DataFrame, keep=("sample_id",)) -> DataFrame:
    """One row per M, = or X run of each record: ``contig, start, end`` (0-based)."""
    walked = with_cigar_walk(alignments)
    blocks = F.expr(
        f"transform(filter(walk, w -> w.op IN {ALIGNED_OPS}), "
        "w -> named_struct('start', pos - 1 + w.ref_off, 'end', pos - 1 + w.ref_off + w.len))"
    )
    return walked.select(*keep, F.col("rname").alias("contig"), F.explode(blocks).alias("b")).select(
        *keep, "contig", "b.start", "b.end"
    )


def filter_junctions(
    alignments: DataFrame,
    min_anchor: int = 8,
    min_intron: int = 50,
    max_intron: int = 500_000,
    min_fraction: float = 0.15,
    bin_size: int = 10_000,
) -> DataFrame:
    """Keep junctions passing the anchor, intron-length and isoform-fraction limits.

    ``fraction`` is the junction depth over the number of records whose
    aligned bases cover the last exonic base before the intron. That point
    coverage is a binned equi-join of junction donor points with aligned
    blocks; identical blocks are weighted first to shrink the join.
    """
    junctions = report_junctions(alignments)
    candidates = junctions.filter(
        (F.col("max_left_anchor") >= min_anchor)
        & (F.col("max_right_anchor") >= min_anchor)
        & ((F.col("end_pos") - F.col("start_pos")).between(min_intron, max_intron))
    )
    donors = candidates.select(
        "sample_id", "contig", (F.col("start_pos") - 1).alias("donor"),
    ).distinct().withColumn("bin", F.floor(F.col("donor") / F.lit(bin_size)).cast("bigint"))
    blocks = aligned_blocks(primary_aligned(alignments)).groupBy("sample_id", "contig", "start", "end").agg(
        F.count(F.lit(1)).alias("_w")
    )
    blocks = explode_bins(blocks, "start", "end", bin_size)
    cover = (
        donors.join(blocks, ["sample_id", "contig", "bin"])
        .filter((F.col("start") <= F.col("donor")) & (F.col("donor") < F.col("end")))
        .groupBy("sample_id", "contig", "donor")
        .agg(F.sum("_w").alias("donor_depth"))
    )
    out = candidates.withColumn("donor", F.col("start_pos") - 1).join(
        cover, ["sample_id", "contig", "donor"], "left"
    )
    out = out.withColumn("fraction", F.try_divide(F.col("depth").cast("double"), F.col("donor_depth").cast("double")))
    return out.filter(F.col("fraction") >= min_fraction).select(
        "sample_id", "contig", "start_pos", "end_pos", "strand", "depth",
        "max_left_anchor", "max_right_anchor", "fraction",
    )


# ---------------------------------------------------------------- loci and islands


def assemble_expressed_loci(alignments: DataFrame) -> DataFrame:
    """Merge overlapping record spans into expressed loci per experiment and contig.

    Spans sharing a base merge transitively; spans that only touch stay apart.
    """
    recs = primary_aligned(alignments).select(
        "sample_id", F.col("rname").alias("contig"), (F.col("pos") - 1).alias("start"), "cigar"
    )
    spans = recs.withColumn("end", F.col("start") + ref_length(cigar_ops(F.col("cigar"))))
    loci = merge_overlapping(spans, ["sample_id", "contig"], touching_joins=False)
    return loci.select(
        "sample_id", "contig", "start_pos", "end_pos", F.col("records").cast("bigint").alias("records")
    )


def coverage_islands(alignments: DataFrame) -> DataFrame:
    """Maximal runs of covered bases per experiment and contig, with peak depth."""
    blocks = aligned_blocks(primary_aligned(alignments))
    weighted = blocks.filter(F.col("end") > F.col("start")).groupBy("sample_id", "contig", "start", "end").agg(
        F.count(F.lit(1)).alias("_w")
    )
    runs = sweep_runs(interval_events(weighted, ["sample_id", "contig"], "_w"), ["sample_id", "contig"], True)
    return runs.select(
        "sample_id",
        "contig",
        "start_pos",
        "end_pos",
        F.col("max_depth").cast("bigint").alias("max_depth"),
        (F.col("end_pos") - F.col("start_pos")).alias("bases"),
    )


def coverage_track(alignments: DataFrame) -> DataFrame:
    """Read depth along the genome: maximal runs of equal depth per experiment and contig, uncovered ones left out."""
    blocks = aligned_blocks(primary_aligned(alignments)).filter(F.col("end") > F.col("start"))
    weighted = blocks.groupBy("sample_id", "contig", "start", "end").agg(F.count(F.lit(1)).alias("_w"))
    return depth_runs(weighted, ["sample_id", "contig"], "_w")


def merged_locus_expression(alignments: DataFrame, exons: DataFrame, bin_size: int = 10_000) -> DataFrame:
    """One catalogue of expressed loci for all experiments, each quantified in every experiment.

    Spans of records of any experiment that share a base form a locus. ``covered`` counts its bases under
    an aligned block, ``fragments`` an experiment's read names in it, ``fpkm`` relates both to all of the experiment's read names.
    ``annotated`` loci share a base with an exon. Repeated rows change nothing.
    """
    rows = primary_aligned(alignments).select("sample_id", "qname", "rname", "pos", "cigar")
    spans = rows.select("sample_id", "qname", F.col("rname").alias("contig"), (F.col("pos") - 1).alias("start"), (F.col("pos") - 1 + ref_length(cigar_ops(F.col("cigar")))).alias("end")).filter("end > start")
    loci = cut_lineage(merge_overlapping(spans, ["contig"], touching_joins=False).select("contig", "start_pos", "end_pos"))
    binned = explode_bins(loci, "start_pos", "end_pos", bin_size)
    place = ["contig", "start_pos", "end_pos"]

    def in_locus(points: DataFrame) -> DataFrame:
        """Rows with ``contig, start`` and the locus that holds them."""
        keyed = points.withColumn("bin", F.floor(F.col("start") / bin_size))
        return keyed.join(binned, ["contig", "bin"]).filter((F.col("start_pos") <= F.col("start")) & (F.col("start") < F.col("end_pos")))

    islands = merge_overlapping(aligned_blocks(rows, keep=()), ["contig"], touching_joins=False)
    covered = in_locus(islands.select("contig", F.col("start_pos").alias("start"), F.col("end_pos").alias("end"))).groupBy(*place).agg(F.sum(F.col("end") - F.col("start")).alias("covered"))
    counts = in_locus(spans).groupBy(*place, "sample_id").agg(F.count_distinct("qname").alias("fragments"))
    in_exons = explode_bins(exons.select(F.col("contig"), "exon_start", "exon_end").distinct(), "exon_start", "exon_end", bin_size)
    annotated = binned.join(in_exons, ["contig", "bin"]).filter((F.col("exon_start") < F.col("end_pos")) & (F.col("start_pos") < F.col("exon_end"))).select(*place, F.lit(True).alias("annotated")).distinct()
    totals = rows.groupBy("sample_id").agg(F.count_distinct("qname").alias("total"))
    samples = [row.sample_id for row in totals.select("sample_id").collect()]
    every = loci.withColumn("sample_id", F.explode(F.array(*map(F.lit, samples)).cast("array<int>")))
    found = every.join(covered, place).join(counts, [*place, "sample_id"], "left").join(annotated, place, "left").join(totals, "sample_id")
    fragments = F.coalesce("fragments", F.lit(0))
    return found.select(
        *place, "sample_id", F.coalesce("annotated", F.lit(False)).alias("annotated"), "covered", fragments.alias("fragments"),
        F.try_divide(F.lit(1e9) * fragments, F.col("covered") * F.col("total")).alias("fpkm"),
    )


# ---------------------------------------------------------------- tags


def normalize_sam_tags(alignments: DataFrame) -> DataFrame:
    """Trim tags, drop empty ones and order them: known names first, then by name.

    Tags sharing a name keep their stored relative order.
    """
    order = "map(" + ", ".join(f"'{t}', {i}" for i, t in enumerate(TAG_ORDER)) + ")"
    expr = (
        "transform(array_sort(transform(filter(transform(tags, (t, i) -> named_struct("
        "'tag', regexp_replace(t, '^\\\\s+|\\\\s+$', ''), 'idx', i)), s -> length(s.tag) > 0), "
        "s -> named_struct("
        f"'prio', coalesce(element_at({order}, substring_index(s.tag, ':', 1)), {len(TAG_ORDER)}), "
        f"'name', IF(element_at({order}, substring_index(s.tag, ':', 1)) IS NULL, substring_index(s.tag, ':', 1), ''), "
        "'idx', s.idx, 'tag', s.tag))), s -> s.tag)"
    )
    return alignments.select("sample_id", "qname", "flag", "rname", "pos", "cigar", F.expr(expr).alias("tags"))


# ---------------------------------------------------------------- mates


def pair_mates(alignments: DataFrame) -> DataFrame:
    """Classify each read pair from its mates' placements and orientations.

    Only records equal in every column count as one.
    """
    recs = alignments.filter(~flag_set(F.col("flag"), 256) & ~flag_set(F.col("flag"), 2048)).select(
        "sample_id", "qname", "flag", "rname", "pos", "cigar", *row_fingerprint(alignments)
    ).distinct()
    recs = recs.withColumn(
        "_mapped", (F.col("rname") != "*") & ~flag_set(F.col("flag"), 4)
    ).withColumn(
        "_info",
        F.struct(
            F.col("_mapped").alias("mapped"),
            F.col("rname").alias("rname"),
            F.col("pos").alias("pos"),
            flag_set(F.col("flag"), 16).alias("rev"),
            ref_length(cigar_ops(F.col("cigar"))).alias("reflen"),
        ),
    )
    m1 = flag_set(F.col("flag"), 64)
    m2 = flag_set(F.col("flag"), 128)
    g = recs.groupBy("sample_id", "qname").agg(
        F.count_if(m1).alias("n1"),
        F.count_if(m2).alias("n2"),
        F.max(F.when(m1, F.col("_info"))).alias("a"),
        F.max(F.when(m2, F.col("_info"))).alias("b"),
    )
    both = F.col("a.mapped") & F.col("b.mapped")
    same = both & (F.col("a.rname") == F.col("b.rname")) & (F.col("a.rev") != F.col("b.rev"))
    fwd_pos = F.when(F.col("a.rev"), F.col("b.pos")).otherwise(F.col("a.pos"))
    rev_pos = F.when(F.col("a.rev"), F.col("a.pos")).otherwise(F.col("b.pos"))
    fwd_len = F.when(F.col("a.rev"), F.col("b.reflen")).otherwise(F.col("a.reflen"))
    concordant = same & (fwd_pos <= rev_pos)
    n_mapped = F.coalesce(F.col("a.mapped").cast("int"), F.lit(0)) + F.coalesce(F.col("b.mapped").cast("int"), F.lit(0))
    n_present = (F.col("n1") > 0).cast("int") + (F.col("n2") > 0).cast("int")
    klass = (
        F.when((F.col("n1") > 1) | (F.col("n2") > 1), F.lit("ambiguous"))
        .when((n_present == 2) & concordant, F.lit("concordant"))
        .when((n_present == 2) & both, F.lit("discordant"))
        .when((n_mapped == 1) | (n_present == 1), F.lit("mixed"))
        .otherwise(F.lit("unmapped"))
    )
    return g.select(
        "sample_id",
        "qname",
        klass.alias("class"),
        F.when(klass == "concordant", rev_pos - fwd_pos - fwd_len).cast("bigint").alias("inner_distance"),
    )


def insert_size_quantiles(
    pairs: DataFrame, quantiles=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) plus exact n, mean and sd."""
    conc = pairs.filter(F.col("class") == "concordant")
    qs = F.array(*[F.lit(q) for q in quantiles])
    stats = conc.groupBy("sample_id").agg(
        F.percentile_approx("inner_distance", qs, accuracy).alias("_vals"),
        F.count(F.lit(1)).alias("n"),
        F.avg("inner_distance").alias("mean"),
        F.stddev_pop("inner_distance").alias("sd"),
    )
    return stats.select(
        "sample_id",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_vals").alias("value"))).alias("_i", "_z"),
        "n",
        "mean",
        "sd",
    ).select("sample_id", F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"), "n", "mean", "sd")


# ---------------------------------------------------------------- back to reads


def alignments_to_fastq(alignments: DataFrame) -> DataFrame:
    """Primary records with a stored sequence back to reads in their original orientation."""
    recs = alignments.filter(
        ~flag_set(F.col("flag"), 256) & ~flag_set(F.col("flag"), 2048) & (F.col("seq") != "*")
    )
    mate = (
        F.when(flag_set(F.col("flag"), 64), F.lit(1))
        .when(flag_set(F.col("flag"), 128), F.lit(2))
        .otherwise(F.lit(0))
    )
    rev = flag_set(F.col("flag"), 16)
    return recs.select(
        "sample_id",
        mate.alias("mate"),
        F.when(mate == 0, F.col("qname")).otherwise(F.concat(F.col("qname"), F.lit("/"), mate.cast("string"))).alias("name"),
        F.when(rev, reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse(F.col("qual"))).otherwise(F.col("qual")).alias("qual"),
    )


def unmapped_to_fastq_pairs(alignments: DataFrame) -> DataFrame:
    """Unmapped records as mate-1 and mate-2 read sets, each ranked by name."""
    recs = alignments.filter(F.col("rname") == "*")
    mate = F.when(flag_set(F.col("flag"), 128) & ~flag_set(F.col("flag"), 64), F.lit(2)).otherwise(F.lit(1))
    rev = flag_set(F.col("flag"), 16)
    reads = recs.select(
        "sample_id",
        mate.alias("mate"),
        F.concat(F.col("qname"), F.lit("/"), mate.cast("string")).alias("name"),
        F.when(rev, reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
        F.when(rev, F.reverse(F.col("qual"))).otherwise(F.col("qual")).alias("qual"),
    )
    ranked = global_rank(reads, [F.col("name").asc()], group_cols=["sample_id", "mate"])
    return ranked.select("sample_id", "mate", "rank", "name", "seq", "qual")


def variant_tracks(junctions: DataFrame, indels: DataFrame) -> DataFrame:
    """Junction, insertion and deletion rows in one track layout."""
    j = junctions.select(
        "sample_id", F.lit("junction").alias("kind"), "contig", "start_pos", "end_pos", "strand",
        F.lit(None).cast("string").alias("inserted"), "depth",
    )
    i = indels.select(
        "sample_id", "kind", "contig", "start_pos", "end_pos", F.lit(None).cast("string").alias("strand"),
        "inserted", "depth",
    )
    return j.unionByName(i)


# Reference SQL (DuckDB) for the per-experiment summary; tests compare with it.
ALIGNMENT_SUMMARY_SQL = """
WITH sq AS (
  SELECT DISTINCT regexp_extract(line, '(?:^|\\t)SN:([^\\t]*)', 1) AS contig
  FROM sam_header WHERE split_part(line, chr(9), 1) = '@SQ'
), base AS (
  SELECT sample_id, count(*) AS records,
         count(*) FILTER (WHERE rname = '*') AS unmapped,
         count(*) FILTER (WHERE flag & 4 <> 0) AS flagged_unmapped,
         count(*) FILTER (WHERE flag & 256 <> 0) AS secondary,
         count(*) FILTER (WHERE rname <> '*' AND regexp_matches(cigar, '[0-9]+N')) AS spliced,
         count(*) FILTER (WHERE rname <> '*' AND rname NOT IN (SELECT contig FROM sq)) AS off_header,
         count(DISTINCT qname) AS reads
  FROM alignments GROUP BY sample_id
), dist AS (
  SELECT sample_id, count(*) AS d FROM (SELECT DISTINCT * FROM alignments) GROUP BY sample_id
), top AS (
  SELECT sample_id, rname, n, row_number() OVER (PARTITION BY sample_id ORDER BY n DESC, rname) AS k
  FROM (SELECT sample_id, rname, count(*) AS n FROM alignments WHERE rname <> '*' GROUP BY 1, 2)
)
SELECT b.sample_id, b.records, b.unmapped, b.flagged_unmapped, b.secondary, b.spliced,
       b.records - d.d AS repeated, b.off_header, b.reads, t.rname AS top_contig,
       t.n / b.records AS top_share
FROM base b JOIN dist d USING (sample_id) LEFT JOIN top t ON t.sample_id = b.sample_id AND t.k = 1
"""

ALIGNMENTS_TO_FASTQ_SQL = """
SELECT sample_id,
       CASE WHEN flag & 64 <> 0 THEN 1 WHEN flag & 128 <> 0 THEN 2 ELSE 0 END AS mate,
       CASE WHEN flag & 64 <> 0 THEN qname || '/1' WHEN flag & 128 <> 0 THEN qname || '/2' ELSE qname END AS name,
       CASE WHEN flag & 16 <> 0 THEN reverse(translate(seq, 'ACGTacgt', 'TGCAtgca')) ELSE seq END AS seq,
       CASE WHEN flag & 16 <> 0 THEN reverse(qual) ELSE qual END AS qual
FROM alignments WHERE flag & 256 = 0 AND flag & 2048 = 0 AND seq <> '*'
"""
