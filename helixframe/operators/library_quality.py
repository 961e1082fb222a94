"""What aligned reads tell of the sequencing library: where bases fall, which strand is read, how depth runs along genes.

Blocks of equal place are counted first, and both sides of an overlap are cut at fixed
bins, so a bin's share of each overlap can be summed without looking at its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequence import flag_set
from helixframe.operators.annotation import gene_exons
from helixframe.operators.intervals import explode_bins, merge_overlapping
from helixframe.operators.records import aligned_blocks, coverage_track, primary_aligned

BIN = 10_000


def _shared_stretches(blocks: DataFrame, intervals: DataFrame, bin_size: int) -> DataFrame:
    """Stretches ``[low, high)`` that ``blocks`` (start, end) share with ``intervals`` (start_pos, end_pos) of their contig, cut at bins."""
    both = explode_bins(blocks, "start", "end", bin_size).join(explode_bins(intervals, "start_pos", "end_pos", bin_size), ["contig", "bin"])
    low, high = F.greatest("start", "start_pos", F.col("bin") * bin_size), F.least("end", "end_pos", (F.col("bin") + 1) * bin_size)
    return both.withColumns({"low": low, "high": high}).filter("low < high")


def rnaseq_metrics(alignments: DataFrame, exons: DataFrame, bin_size: int = BIN) -> DataFrame:
    """Exonic, intronic and intergenic bases of every experiment, and its library type.

    A fragment is ``sense`` if its reads, with mate 2 turned round, run along the exons they touch, ``antisense``
    if against them; it counts only if all its records agree. At least 80% of one kind make a stranded library.
    """
    rows = primary_aligned(alignments)
    blocks = aligned_blocks(rows).filter(F.col("end") > F.col("start")).groupBy("sample_id", "contig", "start", "end").agg(F.count(F.lit(1)).alias("n"))
    spans = exons.groupBy("transcript_id", "contig").agg(F.min("exon_start").alias("start"), F.max("exon_end").alias("end"))
    exon_ranges = exons.select("contig", "strand", F.col("exon_start").alias("start"), F.col("exon_end").alias("end"))

    def bases_in(ranges: DataFrame, name: str) -> DataFrame:
        merged = merge_overlapping(ranges, ["contig"], touching_joins=True).select("contig", "start_pos", "end_pos")
        return _shared_stretches(blocks, merged, bin_size).groupBy("sample_id").agg(F.sum((F.col("high") - F.col("low")) * F.col("n")).alias(name))

    turned = flag_set(F.col("flag"), 16) != flag_set(F.col("flag"), 128)
    record = ["sample_id", "qname", "reads", "pos", "cigar"]
    reads = rows.withColumn("reads", F.when(turned, "-").otherwise("+")).select(*record, "rname").distinct()
    stranded = merge_overlapping(exon_ranges, ["contig", "strand"], touching_joins=True).select("contig", "strand", "start_pos", "end_pos")
    touched = _shared_stretches(aligned_blocks(reads, record).filter(F.col("end") > F.col("start")), stranded, bin_size)
    strands = touched.groupBy(*record, "contig").agg(F.min("strand").alias("strand"), F.max("strand").alias("last"))
    votes = strands.filter("strand = last AND strand IN ('+', '-')").groupBy("sample_id", "qname").agg(F.min(F.expr("reads = strand")).alias("along"), F.max(F.expr("reads = strand")).alias("any"))
    votes = votes.filter("along = any").groupBy("sample_id").agg(F.count_if("along").alias("sense"), F.count_if(~F.col("along")).alias("antisense"))

    found = rows.select("sample_id").distinct().join(blocks.groupBy("sample_id").agg(F.sum((F.col("end") - F.col("start")) * F.col("n")).alias("all_bases")), "sample_id", "left")
    for part in (bases_in(exon_ranges, "exonic"), bases_in(spans, "genic"), votes):
        found = found.join(part, "sample_id", "left")
    found = found.na.fill(0)
    both = F.col("sense") + F.col("antisense")
    library = F.when(both == 0, None).when(5 * F.col("sense") >= 4 * both, "fr-secondstrand").when(5 * F.col("sense") <= both, "fr-firststrand").otherwise("fr-unstranded")
    return found.select(
        "sample_id", F.col("exonic").alias("exonic_bases"), (F.col("genic") - F.col("exonic")).alias("intronic_bases"),
        (F.col("all_bases") - F.col("genic")).alias("intergenic_bases"), "sense", "antisense", library.alias("library_type"),
    )


def longest_transcripts(exons: DataFrame, min_bases: int) -> DataFrame:
    """Merged exons of each gene's longest transcript: ``gene_id, contig, strand, start_pos, end_pos, before, n``.

    ``n`` counts the transcript's bases, ``before`` those left of the exon. Transcripts on several contigs or strands are left out.
    """
    merged = gene_exons(exons.withColumn("gene_id", F.col("transcript_id"))).select(F.col("gene_id").alias("transcript_id"), "contig", F.col("start").alias("start_pos"), F.col("end").alias("end_pos"))
    size = F.col("end_pos") - F.col("start_pos")
    transcript = Window.partitionBy("transcript_id")
    left = transcript.orderBy("start_pos").rowsBetween(Window.unboundedPreceding, -1)
    merged = merged.withColumns({"n": F.sum(size).over(transcript), "before": F.coalesce(F.sum(size).over(left), F.lit(0))})
    places = exons.groupBy("transcript_id").agg(F.min("gene_id").alias("gene_id"), F.min("strand").alias("strand"), F.count_distinct("contig", "strand").alias("places"))
    sizes = places.filter("places = 1 AND gene_id IS NOT NULL").join(merged.select("transcript_id", "n").distinct(), "transcript_id")
    best = sizes.groupBy("gene_id").agg(F.min(F.struct(-F.col("n"), "transcript_id", "strand")).alias("best")).select("gene_id", "best.transcript_id", "best.strand")
    return merged.filter(F.col("n") >= min_bases).join(best, "transcript_id").drop("transcript_id")


def gene_body_coverage(alignments: DataFrame, exons: DataFrame, min_bases: int = 100, bin_size: int = BIN) -> DataFrame:
    """Mean share of a gene's depth in each hundredth of its length, from the 5' to the 3' end, per experiment.

    Every gene with any depth weighs the same. Depth that gathers at the 3' end shows degraded RNA.
    """
    runs = coverage_track(alignments).withColumnsRenamed({"start_pos": "start", "end_pos": "end"})
    shared = _shared_stretches(runs, longest_transcripts(exons, min_bases), bin_size)
    low, high = (F.col("before") + F.col(at) - F.col("start_pos") for at in ("low", "high"))
    back = F.col("strand") == "-"
    shared = shared.select("sample_id", "gene_id", "n", "depth", F.when(back, F.col("n") - high).otherwise(low).alias("low"), F.when(back, F.col("n") - low).otherwise(high).alias("high"))
    parts = shared.withColumn("percentile", F.explode(F.expr("sequence(100 * low div n, 100 * (high - 1) div n)")))
    bases = F.expr("least(high, ((percentile + 1) * n + 99) div 100) - greatest(low, (percentile * n + 99) div 100)")
    depths = parts.groupBy("sample_id", "gene_id", "percentile").agg(F.sum(bases * F.col("depth")).alias("depth"))
    share = F.col("depth") / F.sum("depth").over(Window.partitionBy("sample_id", "gene_id"))
    shares = depths.withColumn("share", share)
    summed = shares.groupBy("sample_id", "percentile").agg(F.sum("share").alias("share"))
    genes = shares.groupBy("sample_id").agg(F.count_distinct("gene_id").alias("genes"))
    grid = genes.withColumn("percentile", F.explode(F.sequence(F.lit(0), F.lit(99))))
    return grid.join(summed, ["sample_id", "percentile"], "left").select("sample_id", "percentile", (F.coalesce("share", F.lit(0.0)) / F.col("genes")).alias("coverage"), "genes")
