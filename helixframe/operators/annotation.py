"""Annotation jobs: exons from GTF records, annotated introns, gene counts and FPKM.

Overlaps between aligned blocks and exons are equi-joins on ``(contig, bin)``
followed by the overlap test; a block-exon pair is emitted only in the bin
holding the larger of the two starts, so pairs spanning several bins are not
counted twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequence import flag_set
from helixframe.operators.intervals import explode_bins
from helixframe.operators.records import aligned_blocks, primary_aligned, report_junctions, tag_value

log = logging.getLogger(__name__)

OVERLAP_BIN = 10_000


def gtf_attribute(attributes, key: str):
    """Quoted value of ``key`` in a GTF attribute column, any order and spacing; null if absent."""
    pattern = rf'(?:^|[;\s]){key}\s*"([^"]*)"'
    return F.when(attributes.rlike(pattern), F.regexp_extract(attributes, pattern, 1))


def read_gtf_exons(gtf_records: DataFrame) -> DataFrame:
    """Distinct exons of annotated transcripts in 0-based half-open coordinates."""
    exons = gtf_records.filter(F.col("feature") == "exon").select(
        gtf_attribute(F.col("attributes"), "gene_id").alias("gene_id"),
        gtf_attribute(F.col("attributes"), "transcript_id").alias("transcript_id"),
        F.col("seqname").alias("contig"),
        "strand",
        (F.col("start_pos") - 1).alias("exon_start"),
        F.col("end_pos").alias("exon_end"),
    ).filter(F.col("transcript_id").isNotNull())
    exons = exons.groupBy("transcript_id", "contig", "strand", "exon_start", "exon_end").agg(
        F.min("gene_id").alias("gene_id")
    )
    rank = Window.partitionBy("transcript_id").orderBy("exon_start", "exon_end", "contig", "strand")
    return exons.select(
        "gene_id", "transcript_id", "contig", "strand", "exon_start", "exon_end",
        (F.row_number().over(rank) - 1).cast("int").alias("exon_rank"),
    )


def annotation_junctions(exons: DataFrame, warn: bool = True) -> DataFrame:
    """Distinct introns between consecutive exons of each transcript."""
    nxt = Window.partitionBy("transcript_id").orderBy("exon_rank")
    introns = (
        exons.withColumn("_next", F.lead("exon_start").over(nxt))
        .filter(F.col("_next").isNotNull() & (F.col("_next") > F.col("exon_end")))
        .select("transcript_id", "contig", F.col("exon_end").alias("start_pos"), F.col("_next").alias("end_pos"), "strand")
    )
    out = introns.groupBy("contig", "start_pos", "end_pos", "strand").agg(
        F.count_distinct("transcript_id").alias("n_transcripts")
    )
    if warn and out.isEmpty():
        log.warning("the annotation yields no introns")
    return out


def exon_inclusion(alignments: DataFrame, exons: DataFrame) -> DataFrame:
    """How often each skippable exon is spliced in, per experiment.

    An exon is skippable if some transcript has introns on both sides of it and
    an annotated intron spans all three. ``inclusion`` is the mean depth of the two introns,
    ``skipping`` that of the spanning one, and ``psi`` the share of inclusion; it is
    null where no record shows either. Every experiment has a row for every such exon.
    """
    exon = ["contig", "strand", "skip_start", "exon_start", "exon_end", "skip_end"]
    order = Window.partitionBy("transcript_id").orderBy("exon_rank")
    spanning = annotation_junctions(exons, warn=False).select("contig", "strand", F.col("start_pos").alias("skip_start"), F.col("end_pos").alias("skip_end"))
    skippable = (
        exons.withColumns({"skip_start": F.lag("exon_end").over(order), "skip_end": F.lead("exon_start").over(order)})
        .filter((F.col("skip_start") < F.col("exon_start")) & (F.col("exon_end") < F.col("skip_end")))
        .select(exon).distinct()
        .join(spanning, ["contig", "strand", "skip_start", "skip_end"], "left_semi")
    )
    introns = F.array(*(
        F.struct(F.col(start).alias("start_pos"), F.col(end).alias("end_pos"), F.lit(skips).alias("skips"))
        for start, end, skips in (("skip_start", "exon_start", False), ("exon_end", "skip_end", False), ("skip_start", "skip_end", True))
    ))
    sides = skippable.select(*exon, F.explode(introns).alias("intron")).select(*exon, "intron.*")
    depths = report_junctions(alignments).select("sample_id", "contig", "start_pos", "end_pos", "depth")
    counted = sides.join(depths, ["contig", "start_pos", "end_pos"]).groupBy("sample_id", *exon).agg(
        F.sum(F.when(~F.col("skips"), F.col("depth"))).alias("beside"), F.sum(F.when(F.col("skips"), F.col("depth"))).alias("skipping")
    )
    rows = skippable.crossJoin(alignments.select("sample_id").distinct()).join(counted, ["sample_id", *exon], "left")
    rows = rows.withColumns({"inclusion": F.coalesce("beside", F.lit(0)) / 2, "skipping": F.coalesce("skipping", F.lit(0))})
    psi = F.try_divide(F.col("inclusion"), F.col("inclusion") + F.col("skipping"))
    return rows.select("sample_id", *exon, "inclusion", "skipping", psi.alias("psi"))


def gene_exons(exons: DataFrame) -> DataFrame:
    """Merged exonic intervals of each gene: ``gene_id, contig, start, end``.

    A gene's exon list is bounded by the annotation, so it is merged inside
    one aggregate with array functions (sorted, then folded).
    """
    per_gene = exons.groupBy("gene_id", "contig").agg(
        F.array_sort(F.collect_set(F.struct(F.col("exon_start").alias("s"), F.col("exon_end").alias("e")))).alias("_iv")
    )
    merged = F.expr(
        "aggregate(_iv, cast(array() AS array<struct<s: bigint, e: bigint>>), (acc, x) -> "
        "IF(size(acc) > 0 AND x.s <= acc[size(acc) - 1].e, "
        "concat(slice(acc, 1, size(acc) - 1), array(named_struct('s', acc[size(acc) - 1].s, "
        "'e', greatest(acc[size(acc) - 1].e, x.e)))), concat(acc, array(named_struct('s', x.s, 'e', x.e)))))"
    )
    return per_gene.select("gene_id", "contig", F.explode(merged).alias("m")).select(
        "gene_id", "contig", F.col("m.s").alias("start"), F.col("m.e").alias("end")
    )


def _overlaps(blocks: DataFrame, gexons: DataFrame, bin_size: int) -> DataFrame:
    """Pairs of blocks and gene exon intervals sharing a base, each pair once."""
    b = explode_bins(blocks, "start", "end", bin_size)
    e = explode_bins(
        gexons.select("gene_id", "contig", F.col("start").alias("e_start"), F.col("end").alias("e_end")),
        "e_start", "e_end", bin_size,
    )
    joined = b.join(e, ["contig", "bin"])
    owner = F.floor(F.greatest(F.col("start"), F.col("e_start")) / F.lit(bin_size)).cast("bigint")
    return joined.filter(
        (F.col("start") < F.col("e_end")) & (F.col("e_start") < F.col("end")) & (owner == F.col("bin"))
    )


def quantify_gene_fpkm(alignments: DataFrame, exons: DataFrame, bin_size: int = OVERLAP_BIN) -> DataFrame:
    """FPKM of every annotated gene in every experiment (zeros included).

    A record weighs ``1/h`` (``1/(2h)`` when paired), ``h`` being its NH tag.
    Records of identical placement are pre-summed, so deep pile-ups become
    one weighted row before the overlap join.
    """
    recs = alignments.filter(
        (F.col("rname") != "*") & ~flag_set(F.col("flag"), 4)
        & F.coalesce(F.col("cigar").rlike(r"^([0-9]+[MIDNSHP=X])+$"), F.lit(False))
    )
    nh = F.coalesce(tag_value(F.col("tags"), "NH:i:").try_cast("double"), F.lit(1.0))
    weight = F.when(flag_set(F.col("flag"), 1), 1.0 / (2.0 * nh)).otherwise(1.0 / nh)
    placed = recs.select("sample_id", "rname", "pos", "cigar", weight.alias("w")).groupBy(
        "sample_id", "rname", "pos", "cigar"
    ).agg(F.sum("w").alias("w"))
    totals = placed.groupBy("sample_id").agg(F.sum("w").alias("total"))
    samples = alignments.select("sample_id").distinct()
    placed = placed.withColumn("_pid", F.xxhash64("sample_id", "rname", "pos", "cigar"))
    blocks = aligned_blocks(placed, keep=("sample_id", "_pid", "w"))
    gex = gene_exons(exons)
    hits = _overlaps(blocks, gex, bin_size).select("sample_id", "_pid", "w", "gene_id").distinct()
    frags = hits.groupBy("sample_id", "gene_id").agg(F.sum("w").alias("frags"))
    lengths = gex.groupBy("gene_id").agg(F.sum(F.col("end") - F.col("start")).alias("exonic_length"))
    # Every gene in every experiment: the gene list is bounded by the annotation
    # and the sample list by the experiments, so the grid is the output itself.
    grid = lengths.crossJoin(samples)
    out = grid.join(frags, ["sample_id", "gene_id"], "left").join(totals, "sample_id", "left")
    frags_col = F.coalesce(F.col("frags"), F.lit(0.0))
    return out.select(
        "sample_id",
        "gene_id",
        F.col("exonic_length").cast("bigint"),
        frags_col.alias("frags"),
        F.try_divide(F.lit(1e9) * frags_col, F.col("exonic_length") * F.col("total")).alias("fpkm"),
    )


def count_reads_per_gene(alignments: DataFrame, exons: DataFrame, bin_size: int = OVERLAP_BIN) -> DataFrame:
    """Distinct fragments (read names) per experiment overlapping each gene's exons."""
    recs = primary_aligned(alignments).select("sample_id", "qname", "rname", "pos", "cigar").distinct()
    blocks = aligned_blocks(recs, keep=("sample_id", "qname"))
    hits = _overlaps(blocks, gene_exons(exons), bin_size).select("sample_id", "gene_id", "qname").distinct()
    return hits.groupBy("sample_id", "gene_id").agg(F.count(F.lit(1)).alias("fragments"))


def annotation_junction_recall(alignments: DataFrame, exons: DataFrame, min_anchor: int = 8) -> DataFrame:
    """Per experiment: found junctions that are annotated, and annotated ones found."""
    found = (
        report_junctions(alignments)
        .filter((F.col("max_left_anchor") >= min_anchor) & (F.col("max_right_anchor") >= min_anchor))
        .select("sample_id", "contig", "start_pos", "end_pos")
        .distinct()
    )
    annotated = annotation_junctions(exons, warn=False).select("contig", "start_pos", "end_pos").distinct()
    n_annot = annotated.count()
    samples = alignments.select("sample_id").distinct()
    hits = found.join(annotated.withColumn("_a", F.lit(1)), ["contig", "start_pos", "end_pos"], "left")
    per = hits.groupBy("sample_id").agg(F.count(F.lit(1)).alias("found"), F.count("_a").alias("hits"))
    out = samples.join(per, "sample_id", "left").select(
        "sample_id",
        F.coalesce(F.col("found"), F.lit(0)).cast("bigint").alias("found"),
        F.lit(n_annot).cast("bigint").alias("annotated"),
        F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits"),
    )
    return out.select(
        "*",
        F.try_divide(F.col("hits").cast("double"), F.col("found").cast("double")).alias("precision"),
        F.try_divide(F.col("hits").cast("double"), F.col("annotated").cast("double")).alias("recall"),
    )


# Reference SQL (DuckDB) for annotated exons and introns.
READ_GTF_EXONS_SQL = """
WITH e AS (
  SELECT CASE WHEN regexp_matches(attributes, '(?:^|[;\\s])gene_id\\s*"([^"]*)"')
              THEN regexp_extract(attributes, '(?:^|[;\\s])gene_id\\s*"([^"]*)"', 1) END AS gene_id,
         regexp_extract(attributes, '(?:^|[;\\s])transcript_id\\s*"([^"]*)"', 1) AS transcript_id,
         seqname AS contig, strand, start_pos - 1 AS exon_start, end_pos AS exon_end
  FROM gtf_records
  WHERE feature = 'exon' AND regexp_matches(attributes, '(?:^|[;\\s])transcript_id\\s*"([^"]*)"')
), d AS (
  SELECT transcript_id, contig, strand, exon_start, exon_end, min(gene_id) AS gene_id
  FROM e GROUP BY ALL
)
SELECT gene_id, transcript_id, contig, strand, exon_start, exon_end,
       CAST(row_number() OVER (PARTITION BY transcript_id ORDER BY exon_start, exon_end, contig, strand) - 1 AS INTEGER) AS exon_rank
FROM d
"""

ANNOTATION_JUNCTIONS_SQL = """
WITH e AS (""" + READ_GTF_EXONS_SQL + """), n AS (
  SELECT transcript_id, contig, strand, exon_end AS start_pos,
         lead(exon_start) OVER (PARTITION BY transcript_id ORDER BY exon_rank) AS end_pos
  FROM e
)
SELECT contig, start_pos, end_pos, strand, count(DISTINCT transcript_id) AS n_transcripts
FROM n WHERE end_pos IS NOT NULL AND end_pos > start_pos
GROUP BY contig, start_pos, end_pos, strand
"""

# Reference SQL (DuckDB) over an ``exons`` and a ``junctions`` table; tests compare with it.
EXON_INCLUSION_SQL = """
WITH ranked AS (
  SELECT *, lag(exon_end) OVER w AS skip_start, lead(exon_start) OVER w AS skip_end
  FROM exons WINDOW w AS (PARTITION BY transcript_id ORDER BY exon_rank)
), introns AS (
  SELECT DISTINCT contig, strand, exon_end AS s, skip_end AS e FROM ranked WHERE skip_end > exon_end
), skippable AS (
  SELECT DISTINCT r.contig, r.strand, skip_start, exon_start, exon_end, r.skip_end
  FROM ranked r JOIN introns i ON i.contig = r.contig AND i.strand = r.strand AND i.s = r.skip_start AND i.e = r.skip_end
  WHERE skip_start < exon_start AND exon_end < r.skip_end
), depths AS (
  SELECT p.sample_id, k.*,
    coalesce((SELECT sum(depth) FROM junctions j WHERE j.sample_id = p.sample_id AND j.contig = k.contig AND start_pos = skip_start AND end_pos = exon_start), 0) AS a,
    coalesce((SELECT sum(depth) FROM junctions j WHERE j.sample_id = p.sample_id AND j.contig = k.contig AND start_pos = exon_end AND end_pos = skip_end), 0) AS b,
    coalesce((SELECT sum(depth) FROM junctions j WHERE j.sample_id = p.sample_id AND j.contig = k.contig AND start_pos = skip_start AND end_pos = skip_end), 0) AS skipping
  FROM skippable k CROSS JOIN (SELECT DISTINCT sample_id FROM alignments) p
)
SELECT sample_id, contig, strand, skip_start, exon_start, exon_end, skip_end, (a + b) / 2.0 AS inclusion, skipping,
       CASE WHEN a + b + skipping > 0 THEN ((a + b) / 2.0) / ((a + b) / 2.0 + skipping) END AS psi
FROM depths
"""
