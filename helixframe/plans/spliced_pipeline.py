"""Spliced alignment end to end, the discoveries along the way, and expression from reads.

The stages follow the classic order: transcriptome search, genome search,
segment search for the reads still unmapped, whole-read alignment with gaps, junction discovery (segments,
coverage islands, annotation, user lists), segment search across junctions and indels,
chaining, pooling and the per-read cap. Each stage's result is materialised
once so that later stages and reports reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe import __version__
from helixframe.functions.cigar import with_cigar_walk
from helixframe.functions.sequence import reverse_complement
from helixframe.operators import annotation, discovery, external, gapped, genome as genome_ops, pairing, read_ends, records, search, splice
from helixframe.operators.align import best_hits
from helixframe.plans.alignment_search import genome, kept_reads
from helixframe.session import cut_lineage
from helixframe.sources.stages import stored_stage
from helixframe.sources.tables import load, table_path

READ_KEY = ["sample_id", "read_id", "mate"]
INPUTS = ("reads", "genome_fasta", "gtf_records", "known_variants")
# Junction-spanning segment hits used for chaining may anchor a single base on
# one side: they are placed only across candidate junctions already found.
STITCH_MIN_ANCHOR = 1
# A stand-in aligner for the piping hook: reports every read unmapped, in SAM.
AWK_UNMAPPED_SAM = (
    'NR % 4 == 1 { name = substr($0, 2); sub(/[ \\t].*/, "", name) } '
    'NR % 4 == 2 { seq = $0 } '
    'NR % 4 == 0 { print name "\\t4\\t*\\t0\\t0\\t*\\t*\\t0\\t0\\t" seq "\\t" $0 "\\tYT:Z:UU" }'
)
# A stand-in quantifier for the per-experiment hook: records per contig.
AWK_COUNT_PER_CONTIG = '!/^@/ { n[$3]++ } END { for (c in n) print c "\\t" n[c] > "contig_counts.txt" }'


class SplicedStages:
    """The stages of one spliced-alignment run over a data folder.

    Each is stored once per input, so a run that was stopped goes on after its last
    finished stage, also in a new session.
    """

    def __init__(self, spark: SparkSession, data_dir: str, max_edits: int = 2):
        self.spark, self.data_dir, self.max_edits = spark, data_dir, max_edits
        self._cache: dict[str, DataFrame] = {}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            inputs = [table_path(self.data_dir, table) for table in INPUTS]
            self._cache[name] = stored_stage(self.spark, f"spliced-{name}", inputs, f"version={__version__} edits={self.max_edits}", build)
        return self._cache[name]

    @property
    def genome(self) -> DataFrame:
        return genome(self.spark, self.data_dir)

    @property
    def kept(self) -> DataFrame:
        return self._stage("kept", lambda: kept_reads(self.spark, self.data_dir))

    @property
    def exons(self) -> DataFrame:
        return self._stage("exons", lambda: annotation.read_gtf_exons(load(self.spark, self.data_dir, "gtf_records")))

    @property
    def known(self) -> DataFrame:
        return genome_ops.read_known_variants(load(self.spark, self.data_dir, "known_variants"), load(self.spark, self.data_dir, "genome_fasta"))[0]

    @property
    def transcripts(self) -> DataFrame:
        return self._stage("transcripts", lambda: splice.build_transcriptome(self.exons, self.genome)[0])

    @property
    def tx_hits(self) -> DataFrame:
        return self._stage("tx_hits", lambda: splice.align_to_transcriptome(self.kept, self.transcripts))

    @property
    def genome_hits(self) -> DataFrame:
        return self._stage("genome_hits", lambda: search.align_reads_unspliced(self.kept, self.genome))

    @property
    def unmapped(self) -> DataFrame:
        return self._stage("unmapped", lambda: search.unmapped_reads(self.kept, self.genome_hits))

    @property
    def segments(self) -> DataFrame:
        return self._stage("segments", lambda: search.read_segments(self.unmapped))

    @property
    def seg_hits(self) -> DataFrame:
        def build():
            hits = search.drop_repetitive_segments(search.align_segments(self.unmapped, self.genome))
            lens = self.segments.select(*READ_KEY, "seg_idx", F.length("seq").alias("seg_len"))
            return hits.join(lens, [*READ_KEY, "seg_idx"])

        return self._stage("seg_hits", build)

    @property
    def segment_junctions(self) -> DataFrame:
        return self._stage("segment_junctions", lambda: discovery.find_junctions_from_segments(self.seg_hits, self.unmapped, self.genome))

    @property
    def gapped_hits(self) -> DataFrame:
        return self._stage("gapped_hits", lambda: gapped.align_gapped(self.unmapped, self.seg_hits, self.genome, max_edits=self.max_edits))

    @property
    def segment_indels(self) -> DataFrame:
        return self._stage("segment_indels", lambda: gapped.find_indels(self.gapped_hits, self.unmapped, self.genome))

    @property
    def fusions(self) -> DataFrame:
        """Breakpoints that reads without a whole-read placement show."""
        return self._stage("fusions", lambda: discovery.find_fusions(self.seg_hits, search.unmapped_reads(self.unmapped, self.gapped_hits), self.genome))

    @property
    def coverage_junctions(self) -> DataFrame:
        def build():
            lens = self.kept.select(*READ_KEY, F.length("seq").alias("n"))
            return discovery.coverage_search_junctions(self.genome_hits.join(lens, READ_KEY), self.genome, self.segments)

        return self._stage("coverage_junctions", build)

    @property
    def end_junctions(self) -> DataFrame:
        return self._stage("end_junctions", lambda: read_ends.find_junctions_at_ends(self.seg_hits, search.unmapped_reads(self.unmapped, self.gapped_hits), self.genome))

    @property
    def novel_junctions(self) -> DataFrame:
        """Introns found by any of the searches, without their support."""
        columns = ["contig", "start_pos", "end_pos", "strand"]
        return self.segment_junctions.select(columns).unionByName(self.coverage_junctions.select(columns)).unionByName(self.end_junctions.select(columns))

    @property
    def candidates(self) -> DataFrame:
        def build():
            annotated = annotation.annotation_junctions(self.exons, warn=False)
            return splice.union_junction_candidates(self.known, annotated, self.novel_junctions)

        return self._stage("candidates", build)

    @property
    def library(self) -> DataFrame:
        """Flanks of all candidate junctions, and of the indels found in other reads."""
        def build():
            places = ["contig", "start_pos", "end_pos"]
            changes = self.candidates.select(*places, F.lit(None).cast("string").alias("inserted")).unionByName(self.segment_indels.select(*places, "inserted"))
            return splice.junction_flank_library(changes.distinct(), self.genome)

        return self._stage("library", build)

    @property
    def junction_hits(self) -> DataFrame:
        return self._stage(
            "junction_hits",
            lambda: splice.align_to_junctions(self.segments, self.library, min_anchor=STITCH_MIN_ANCHOR, min_intron=discovery.MIN_INTRON),
        )

    @property
    def stitched(self) -> DataFrame:
        return self._stage(
            "stitched",
            lambda: discovery.stitch_segment_hits(self.seg_hits, self.junction_hits, self.candidates, self.unmapped, indels=self.segment_indels),
        )

    @property
    def pooled(self) -> DataFrame:
        return self._stage("pooled", lambda: discovery.union_hits(self.tx_hits, self.genome_hits, self.stitched, self.kept, self.gapped_hits))

    @property
    def accepted(self) -> DataFrame:
        def build():
            # Bases in gaps cost less than mismatches, but every gap costs by itself.
            gaps = F.regexp_extract_all("cigar", F.lit("([0-9]+)[ID]"), F.lit(1))
            penalty = F.aggregate(gaps, F.lit(0), lambda total, n: total + gapped.GAP_OPEN + gapped.GAP_EXTEND * n.cast("int"))
            scored = self.pooled.withColumn("cost", F.col("mismatches") * gapped.MISMATCH + penalty)
            scored = cut_lineage(pairing.place_pairs(scored, "cost").withColumn("score", -F.col("cost")))
            best = best_hits(scored.withColumn("_pos", F.col("pos")), READ_KEY, max_hits=20)
            return best.join(scored, [*READ_KEY, "contig", "strand", "pos", "score"]).dropDuplicates(
                [*READ_KEY, "contig", "strand", "pos", "cigar"]
            ).select(*READ_KEY, "contig", "strand", "pos", "cigar", "mismatches", "sources", "n_best", "primary")

        return self._stage("accepted", build)

    def transcript_strands(self) -> DataFrame:
        """``contig, pos, cigar, transcript_strand`` of the spliced placements whose introns agree on a strand.

        The annotation says on which strand an intron is spliced; elsewhere its motif does.
        """
        place = ["contig", "start_pos", "end_pos"]
        annotated = annotation.annotation_junctions(self.exons, warn=False).select(*place, "strand", F.lit(0).alias("order"))
        found = self.novel_junctions.select(*place, "strand", F.lit(1).alias("order"))
        strands = annotated.unionByName(found).groupBy(*place).agg(F.min_by("strand", F.struct("order", "strand")).alias("strand"))
        placed = with_cigar_walk(self.accepted.filter(F.col("cigar").contains("N")).select("contig", "pos", "cigar").distinct())
        introns = placed.select("contig", "pos", "cigar", F.explode(F.filter("walk", lambda step: step["op"] == "N")).alias("n")).select(
            "contig", "pos", "cigar", (F.col("pos") + F.col("n.ref_off")).alias("start_pos"), (F.col("pos") + F.col("n.ref_off") + F.col("n.len")).alias("end_pos")
        )
        agreed = introns.join(strands, place).groupBy("contig", "pos", "cigar").agg(F.min("strand").alias("transcript_strand"), F.max("strand").alias("_other"))
        return agreed.filter(F.col("transcript_strand") == F.col("_other")).drop("_other")

    def accepted_as_alignments(self) -> DataFrame:
        """Accepted hits as SAM-like records (1-based ``pos``, NH tag) for reports and quantification."""
        a = self.accepted.join(self.kept.select(*READ_KEY, "seq", "qual"), READ_KEY).join(self.transcript_strands(), ["contig", "pos", "cigar"], "left")
        flag = (
            F.when(F.col("strand") == "-", 16).otherwise(0)
            + F.when(F.col("mate") == 1, 64 + 1).when(F.col("mate") == 2, 128 + 1).otherwise(0)
            + F.when(~F.col("primary"), 256).otherwise(0)
        )
        xs = F.when(F.col("cigar").contains("N"), F.concat(F.lit("XS:A:"), F.col("transcript_strand")))
        return a.select(
            "sample_id",
            F.col("read_id").cast("string").alias("qname"),
            flag.cast("int").alias("flag"),
            F.col("contig").alias("rname"),
            (F.col("pos") + 1).alias("pos"),
            F.lit(255).alias("mapq"),
            "cigar",
            F.lit("*").alias("rnext"),
            F.lit(0).cast("bigint").alias("pnext"),
            F.lit(0).cast("bigint").alias("tlen"),
            F.when(F.col("strand") == "-", reverse_complement(F.col("seq"))).otherwise(F.col("seq")).alias("seq"),
            F.when(F.col("strand") == "-", F.reverse(F.col("qual"))).otherwise(F.col("qual")).alias("qual"),
            F.filter(
                F.array(F.concat(F.lit("NM:i:"), F.col("mismatches").cast("string")),
                        F.concat(F.lit("NH:i:"), F.col("n_best").cast("string")), xs),
                lambda t: t.isNotNull(),
            ).alias("tags"),
        )


class TableStages(SplicedStages):
    """The same stages over prepared reads and genome tiles given as tables, without annotation or known variants.

    ``kept`` has ``sample_id, read_id, mate, seq, qual``. Stages are materialised for this run only.
    """

    def __init__(self, kept: DataFrame, genome: DataFrame, max_edits: int = 2):
        super().__init__(kept.sparkSession, "", max_edits)
        self._tables = {"kept": kept, "genome": genome}

    def _stage(self, name: str, build) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = cut_lineage(self._tables[name] if name in self._tables else build())
        return self._cache[name]

    @property
    def genome(self) -> DataFrame:
        return self._stage("genome", None)

    @property
    def exons(self) -> DataFrame:
        return self.spark.createDataFrame([], "gene_id string, transcript_id string, contig string, strand string, exon_start long, exon_end long, exon_rank int")

    @property
    def known(self) -> DataFrame:
        return self.spark.createDataFrame([], "kind string, contig string, start_pos long, end_pos long")


def find_junctions_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introns where segments of one read land an intron apart, ends fixed by splice motifs."""
    return SplicedStages(spark, data_dir).segment_junctions


def find_junctions_at_read_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introns too close to a read's end for a whole segment to lie beyond them."""
    return SplicedStages(spark, data_dir).end_junctions


def find_indels_from_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short insertions and deletions, found by aligning whole reads around the places where their segments land."""
    return SplicedStages(spark, data_dir).segment_indels


def find_fusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads whose parts lie on different contigs, inverted or far apart (chrM skipped), with their breakpoints."""
    return SplicedStages(spark, data_dir).fusions


def report_fusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanning reads and pairs per fusion breakpoint."""
    st = SplicedStages(spark, data_dir)
    best = search.best_hits_per_read(st.genome_hits)
    return discovery.report_fusions(st.fusions, best)


def coverage_search_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Introns joining nearby coverage islands of unspliced hits, by motifs near their edges and reads that span them."""
    return SplicedStages(spark, data_dir).coverage_junctions


def stitch_segment_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-read spliced alignments chained from contiguous and junction-spanning segment hits."""
    return SplicedStages(spark, data_dir).stitched


def union_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcriptome, genome and spliced hits pooled per mate, repeats dropped."""
    return SplicedStages(spark, data_dir).pooled


def spliced_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted hits of every experiment after all searches and the per-read cap."""
    return SplicedStages(spark, data_dir).accepted


def accepted_hits_report(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """Junctions, insertions and deletions that each experiment's accepted hits show, and how many reads show them.

    A read counts by its primary hit, if that has ``max_edits`` mismatched, inserted or deleted bases at most.
    """
    hits = SplicedStages(spark, data_dir).accepted_as_alignments()
    changed = F.aggregate(F.regexp_extract_all("cigar", F.lit("([0-9]+)[ID]"), F.lit(1)), F.lit(0), lambda total, n: total + n.cast("int"))
    hits = hits.filter(records.tag_value(F.col("tags"), "NM:i:").cast("int") + changed <= max_edits)
    return records.variant_tracks(records.filter_junctions(hits), records.report_indels(hits))


def reads_to_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene FPKM per experiment computed from the reads' accepted spliced alignments."""
    st = SplicedStages(spark, data_dir)
    return annotation.quantify_gene_fpkm(st.accepted_as_alignments(), st.exons)


def isoform_abundance_em(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcript abundance per experiment from compatibility classes and EM."""
    st = SplicedStages(spark, data_dir)
    alns = records.primary_aligned(load(spark, data_dir, "alignments"))
    placed = alns.groupBy("sample_id", "rname", "pos", "cigar").agg(F.count(F.lit(1)).cast("double").alias("w"))
    placed = placed.withColumn("rid", F.xxhash64("sample_id", "rname", "pos", "cigar"))
    blocks = records.aligned_blocks(placed, keep=("sample_id", "rid", "w"))
    counts = blocks.groupBy("sample_id", "rid").agg(F.count_distinct("start", "end").alias("n_blocks"))
    blocks = blocks.join(counts, ["sample_id", "rid"])
    classes = discovery.compatibility_classes(blocks, st.exons)
    totals = placed.groupBy("sample_id").agg(F.sum("w").alias("total"))
    return discovery.isoform_abundance_em(classes, st.transcripts, totals)


def pipe_reads_through_aligner(spark: SparkSession, data_dir: str, argv=("awk", AWK_UNMAPPED_SAM)) -> DataFrame:
    """Every partition of reads streamed through an aligner command; its SAM output as rows."""
    return external.pipe_partitions(load(spark, data_dir, "reads").filter(F.length("seq") == F.length("qual")), argv)


def run_quantifier_per_sample(spark: SparkSession, data_dir: str, argv=("awk", AWK_COUNT_PER_CONTIG)) -> DataFrame:
    """A quantification command run on each experiment's position-sorted SAM text; its files as rows."""
    from helixframe.operators.sorting import merge_alignment_parts
    from helixframe.sources.sam import read_sequence_dictionary

    header = load(spark, data_dir, "sam_header")
    lines = merge_alignment_parts(load(spark, data_dir, "alignments"), read_sequence_dictionary(header))
    samples = lines.select("sample_id").distinct()
    head = samples.crossJoin(header.select((F.col("line_no") - F.lit(1 << 40)).alias("rank"), "line"))
    return external.run_per_sample(lines.select("sample_id", "rank", "line").unionByName(head.select("sample_id", "rank", "line")), argv)
