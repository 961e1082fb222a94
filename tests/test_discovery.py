"""Segment junction discovery, chaining and program hooks on small made-up inputs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from helixframe.operators import discovery, external, search, splice
from helixframe.plans import spliced_pipeline

COMP = str.maketrans("ACGT", "TGCA")


def _planted(spark):
    # Made-up genome: random exon 1, a GT...AG intron of 300 bases, random exon 2.
    rng = random.Random(7)

    def rand(n):
        return "".join(rng.choice("ACGT") for _ in range(n))

    exon1, intron, exon2 = rand(400), "GT" + rand(296) + "AG", rand(400)
    contig = rand(200) + exon1 + intron + exon2 + rand(200)
    genome = spark.createDataFrame([("c1", 0, 0, contig)], "contig string, contig_rank int, tile_start long, seq string")
    donor = 200 + 400
    acceptor = donor + 300
    transcript = exon1 + exon2
    reads = []
    for i, off in enumerate(range(330, 380, 7)):
        seq = transcript[off:off + 100]
        reads.append((1, i + 1, 1, seq if i % 2 == 0 else seq.translate(COMP)[::-1], "I" * 100))
    kept = spark.createDataFrame(reads, "sample_id int, read_id long, mate int, seq string, qual string")
    return genome, kept, donor, acceptor


def test_segments_find_planted_junction_and_chain(spark):
    genome, kept, donor, acceptor = _planted(spark)
    hits = search.align_reads_unspliced(kept, genome)
    unmapped = search.unmapped_reads(kept, hits)
    assert unmapped.count() == kept.count()
    segs = search.read_segments(unmapped)
    seg_hits = search.align_segments(unmapped, genome).join(
        segs.select("sample_id", "read_id", "mate", "seg_idx", F.length("seq").alias("seg_len")),
        ["sample_id", "read_id", "mate", "seg_idx"],
    )
    found = discovery.find_junctions_from_segments(seg_hits, unmapped, genome).collect()
    assert [(r.start_pos, r.end_pos, r.strand, r.motif, r.reads) for r in found] == [(donor, acceptor, "+", "GT-AG", kept.count())]
    cands = spark.createDataFrame([("c1", donor, acceptor, ["novel"])], "contig string, start_pos long, end_pos long, sources array<string>")
    library = splice.junction_flank_library(cands, genome)
    jhits = splice.align_to_junctions(segs, library, min_anchor=spliced_pipeline.STITCH_MIN_ANCHOR)
    chained = discovery.stitch_segment_hits(seg_hits, jhits, cands, unmapped).collect()
    by_read = {}
    for r in chained:
        by_read.setdefault(r.read_id, set()).add((r.pos, r.cigar, r.mismatches))
    assert set(by_read) == {r.read_id for r in kept.collect()}
    for read_id, alns in by_read.items():
        best = min(alns, key=lambda a: a[2])
        left = donor - best[0]
        assert best[2] == 0 and best[1] == f"{left}M300N{100 - left}M"


def test_pipe_hook_returns_a_record_per_read(spark, sf0001):
    reads = spark.read.parquet(f"{sf0001}/reads.parquet").filter(F.length("seq") == F.length("qual"))
    out = external.pipe_partitions(reads, ["awk", spliced_pipeline.AWK_UNMAPPED_SAM])
    assert out.count() == reads.count()
    assert out.filter(F.col("flag") != 4).count() == 0


def test_per_sample_hook_counts(spark, sf0001):
    out = spliced_pipeline.run_quantifier_per_sample(spark, sf0001).collect()
    assert len({(r.sample_id, r.line.split("\t")[0]) for r in out}) == len(out)  # one run per experiment
    got = {(r.sample_id, r.line.split("\t")[0]): int(r.line.split("\t")[1]) for r in out}
    alns = spark.read.parquet(f"{sf0001}/alignments.parquet")
    want = {(r.sample_id, r.rname): r["count"] for r in alns.groupBy("sample_id", "rname").count().collect()}
    assert got == want


def _search(spark, contigs, reads):
    """Genome tiles, the reads that have no ungapped place, and their segments' hits."""
    genome = spark.createDataFrame([(c, i, 0, seq) for i, (c, seq) in enumerate(contigs.items())], "contig string, contig_rank int, tile_start long, seq string")
    kept = spark.createDataFrame([(1, i, 1, seq, "I" * len(seq)) for i, seq in enumerate(reads)], "sample_id int, read_id long, mate int, seq string, qual string")
    unmapped = search.unmapped_reads(kept, search.align_reads_unspliced(kept, genome))
    return genome, unmapped, search.align_segments(unmapped, genome)


def _random_bases(seed, n):
    rng = random.Random(seed)
    return "".join(rng.choice("ACGT") for _ in range(n))


def test_reads_over_a_fusion_name_one_breakpoint(spark):
    """Two made-up contigs joined, the second turned round; reads of both strands with a wrong base here and there."""
    one, two = _random_bases(5, 1500), _random_bases(6, 1500)
    joined = one[:700] + two[:900].translate(COMP)[::-1]
    reads = [joined[start : start + 100] for start in range(620, 681)]
    reads = [seq[:5] + "ACGT"["CGTA".index(seq[5])] + seq[6:] if i % 7 == 0 else seq for i, seq in enumerate(reads)]
    reads += [seq.translate(COMP)[::-1] for seq in reads]
    genome, unmapped, seg_hits = _search(spark, {"c1": one, "c2": two}, reads)
    found = discovery.find_fusions(seg_hits, unmapped, genome)
    places = {(r.contig1, r.pos1, r.strand1, r.contig2, r.pos2, r.strand2) for r in found.collect()}
    assert len(places) == 1 and found.select("read_id").distinct().count() > len(reads) / 2
    contig1, pos1, strand1, contig2, pos2, strand2 = places.pop()
    # Bases that both contigs share at the break may count to either side.
    assert (contig1, strand1, contig2, strand2) == ("c1", "+", "c2", "-") and abs(pos1 - 699) <= 3 and pos1 - 699 == 899 - pos2


def test_breakpoint_stays_when_no_pair_is_near(spark):
    fusions = spark.createDataFrame([(1, 1, 1, "c1", 500, "+", "c2", 900, "+")], "sample_id int, read_id long, mate int, contig1 string, pos1 long, strand1 string, contig2 string, pos2 long, strand2 string")
    schema = "sample_id int, read_id long, mate int, contig string, pos long, n_best int, primary boolean"
    far = [(1, 9, 1, "c1", 5_000_000, 1, True), (1, 9, 2, "c2", 900, 1, True)]
    near = [(1, 8, 1, "c2", 950, 1, True), (1, 8, 2, "c1", 99_000, 1, True)]
    for rows, pairs in ((far, 0), (far + near, 1)):
        found = discovery.report_fusions(fusions, spark.createDataFrame(rows, schema)).collect()
        assert [(r.spanning_reads, r.spanning_pairs) for r in found] == [(1, pairs)]


def test_read_that_skips_an_exon_fits_only_the_shorter_isoform(spark):
    exons = [("g", t, "c1", a, a + 100) for t, starts in (("all", (0, 200, 400)), ("short", (0, 400))) for a in starts]
    exons = spark.createDataFrame(exons, "gene_id string, transcript_id string, contig string, exon_start long, exon_end long")
    blocks = spark.createDataFrame([(1, 1, "c1", 60, 100, 2, 1), (1, 1, "c1", 400, 440, 2, 1)], "sample_id int, rid long, contig string, start long, end long, n_blocks int, w int")
    assert [r["class"] for r in discovery.compatibility_classes(blocks, exons).collect()] == [["short"]]


def test_program_sees_header_and_all_lines_of_an_experiment_once(spark):
    lines = spark.range(40_000).select((F.col("id") % 2).cast("int").alias("sample_id"), (F.col("id") - 2).alias("rank"), F.concat(F.lit("r"), "id").alias("line"))
    out = external.run_per_sample(lines, ["awk", 'NR == 1 { print > "a.txt" } END { print NR > "b.txt" }']).collect()
    assert sorted((r.sample_id, r.file_name, r.line) for r in out) == [(0, "a.txt", "r0"), (0, "b.txt", "20000"), (1, "a.txt", "r1"), (1, "b.txt", "20000")]


def test_program_may_stop_reading_early(spark):
    reads = spark.range(50_000).select(F.col("id").cast("string").alias("name"), F.lit("ACGT").alias("seq"), F.lit("IIII").alias("qual")).coalesce(1)
    out = external.pipe_partitions(reads, ["awk", "{ print substr($0, 2) \"\\t4\"; exit }"]).collect()
    assert [(r.qname, r.flag) for r in out] == [("0", 4)]


def test_chains_cross_known_insertions_and_deletions(spark):
    """Ten made-up segments: an insertion of 2 bases after the second, a deletion of 3 after the fifth."""
    starts = [100, 125, 148, 173, 198, 226, 251, 276, 301, 326]
    hits = [(1, 1, 1, i, "c1", "+", at, 0) for i, at in enumerate(starts)]
    hits += [(1, 2, 1, 9 - i, "c1", "-", at, 0) for i, at in enumerate(starts)]
    key = "sample_id int, read_id long, mate int"
    hits = spark.createDataFrame(hits, f"{key}, seg_idx int, contig string, strand string, pos long, mismatches int")
    reads = spark.createDataFrame([(1, 1, 1, "A" * 250), (1, 2, 1, "T" * 250)], f"{key}, seq string")
    spans = spark.createDataFrame([], f"{key}, seg_idx int, contig string, strand string, left_pos long, cigar string, mismatches int")
    none = spark.createDataFrame([], "contig string, start_pos long, end_pos long")
    indels = [("insertion", "c1", 148, 148, "AA"), ("deletion", "c1", 223, 226, None)]
    indels = spark.createDataFrame(indels, "kind string, contig string, start_pos long, end_pos long, inserted string")
    found = discovery.stitch_segment_hits(hits, spans, none, reads, indels=indels).collect()
    assert sorted((r.read_id, r.pos, r.cigar) for r in found) == [(n, 100, "48M2I75M3D125M") for n in (1, 2)]


def test_segments_with_many_hits_make_no_fusion(spark):
    schema = "sample_id int, read_id long, mate int, seg_idx int, contig string, strand string, pos long, mismatches int"
    one, two = _random_bases(1, 200), _random_bases(2, 3000)
    clear = [(1, 1, 1, 0, "c1", "+", 100, 0), (1, 1, 1, 1, "c2", "+", 900, 0)]
    repeats = [(1, 2, 1, 0, "c1", "+", 100, 0), *((1, 2, 1, 1, "c2", "+", 1000 * i, 0) for i in range(3))]
    genome = spark.createDataFrame([("c1", 0, 0, one), ("c2", 1, 0, two)], "contig string, contig_rank int, tile_start long, seq string")
    reads = spark.createDataFrame([(1, i, 1, one[100:125] + two[900:925]) for i in (1, 2)], "sample_id int, read_id long, mate int, seq string")
    found = discovery.find_fusions(spark.createDataFrame(clear + repeats, schema), reads, genome).collect()
    assert [(r.read_id, r.kind) for r in found] == [(1, "inter_contig")] and abs(found[0].pos1 - 124) <= 3 and found[0].pos2 - 900 == found[0].pos1 - 124


def test_coverage_search_looks_around_the_edges_of_islands(spark):
    """Made-up coverage that stops short of the exons' edges or runs past them, and one read over the intron."""
    one, intron, two = _random_bases(21, 500), "GT" + _random_bases(22, 300) + "AG", _random_bases(23, 500)
    genome = spark.createDataFrame([("c1", 0, 0, one + intron + two)], "contig string, contig_rank int, tile_start long, seq string")
    key = "sample_id int, read_id long, mate int"
    segments = spark.createDataFrame([(1, 1, 1, 0, one[-12:] + two[:13])], f"{key}, seg_idx int, seq string")
    for left, right in ((0, 0), (-10, 7), (6, -9), (-11, 0)):
        hits = spark.createDataFrame([(1, "c1", 100, 400 + left), (1, "c1", 804 + right, 200)], "sample_id int, contig string, pos long, n int")
        found = discovery.coverage_search_junctions(hits, genome, segments).collect()
        wanted = [] if left == -11 else [(500, 804, "+", "GT-AG")]
        assert [(r.start_pos, r.end_pos, r.strand, r.motif) for r in found] == wanted


def test_coverage_search_passes_over_short_segments_beside_an_intron(spark):
    """Made-up reads: one over the intron, and one of 20 bases that lies wholly after it."""
    genome, _, donor, acceptor = _planted(spark)
    text = genome.first().seq
    hits = spark.createDataFrame([(1, 1, 1, "c1", donor - 100, 100), (1, 2, 1, "c1", acceptor, 100)], "sample_id int, read_id long, mate int, contig string, pos long, n int")
    spanning, beside = text[donor - 12:donor] + text[acceptor:acceptor + 13], text[acceptor + 4:acceptor + 24]
    segments = spark.createDataFrame([(1, 3, 1, 0, spanning), (1, 4, 1, 0, beside)], "sample_id int, read_id long, mate int, seg_idx int, seq string")
    found = discovery.coverage_search_junctions(hits, genome, segments).collect()
    assert [(r.start_pos, r.end_pos, r.strand) for r in found] == [(donor, acceptor, "+")]


def test_segments_in_very_many_places_are_left_out(spark):
    hits = [(1, 1, 1, seg, "c1", "+", 50 * at) for seg, count in ((0, 4), (1, 5)) for at in range(count)]
    hits = spark.createDataFrame(hits, "sample_id int, read_id long, mate int, seg_idx int, contig string, strand string, pos long")
    assert {(r.seg_idx, r["count"]) for r in search.drop_repetitive_segments(hits, 4).groupBy("seg_idx").count().collect()} == {(0, 4)}
