"""The ungapped aligner compared with an exhaustive numpy scan of every genome window."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from helixframe.operators import align, search

COMP = str.maketrans("ACGTacgt", "TGCAtgca")


def _windows(seq: str, n: int) -> np.ndarray:
    arr = np.frombuffer(seq.encode(), dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(arr, n)


def brute_hits(genome: dict[str, str], reads, max_mm=2):
    out = set()
    n_code = ord("N")
    for key, seq in reads:
        n = len(seq)
        for strand, pat in (("+", seq), ("-", seq.translate(COMP)[::-1])):
            p = np.frombuffer(pat.encode(), dtype=np.uint8)
            for contig, g in genome.items():
                if len(g) < n:
                    continue
                w = _windows(g, n)
                mm = ((w != p) | (w == n_code) | (p == n_code)).sum(axis=1)
                for pos in np.nonzero(mm <= max_mm)[0]:
                    out.add((*key, contig, strand, int(pos), int(mm[pos])))
    return out


def test_planted_short_reads_found(spark):
    # Made-up genome and reads: a 20-base read with two mismatches and an N.
    genome = spark.createDataFrame(
        [("c1", 0, 0, "ACGTTGCAAGGCTTACCGATAGGCATTACGGATCCATGACTTGACCA" * 3)],
        "contig string, contig_rank int, tile_start long, seq string",
    )
    g = "ACGTTGCAAGGCTTACCGATAGGCATTACGGATCCATGACTTGACCA" * 3
    read = list(g[10:30])
    read[3] = "A" if read[3] != "A" else "C"
    read[15] = "N"
    kept = spark.createDataFrame([(1, 1, 1, "".join(read), "I" * 20)], "sample_id int, read_id long, mate int, seq string, qual string")
    hits = {(r.contig, r.strand, r.pos, r.mismatches) for r in search.align_reads_unspliced(kept, genome).collect()}
    want = {(c, s, p, m) for (_, _, _, c, s, p, m) in brute_hits({"c1": g}, [((1, 1, 1), "".join(read))])}
    assert ("c1", "+", 10, 2) in hits
    assert hits == want


def test_best_hits_cap(spark):
    # Made-up hits of one read for the test.
    rows = [(1, 1, 1, "c", "+", p, -6 * (p % 2)) for p in range(50)]
    hits = spark.createDataFrame(rows, "sample_id int, read_id long, mate int, contig string, strand string, pos long, score int")
    out = search.best_hits_per_read(hits, max_hits=20).collect()
    assert len(out) == 20 and all(r.primary and r.n_best == 25 for r in out)
    assert search.best_hits_per_read(hits, max_hits=20, suppress=True).count() == 0
    sec = search.best_hits_per_read(hits.filter("pos < 10"), max_hits=20, report_secondary=True).collect()
    assert len(sec) == 10 and sum(r.primary for r in sec) == 5


def test_filter_hits_limits(spark):
    # Made-up hits of two reads for the test.
    rows = [(1, 1, 1, "c", "+", 5, 0, 0), (1, 1, 1, "c", "+", 9, 3, -18), (1, 2, 1, "c", "-", 7, 2, -12)]
    hits = spark.createDataFrame(rows, "sample_id int, read_id long, mate int, contig string, strand string, pos long, mismatches int, score int")
    out = {(r.read_id, r.pos): r.realign for r in search.filter_hits(hits).collect()}
    assert out == {(1, 5): False, (2, 7): True}


def test_candidates_are_checked_before_repeated_ones_are_dropped(spark):
    """Chance candidates grow with reads times genome, so only placements may reach the last shuffle."""
    genome = spark.createDataFrame([("c1", 0, "ACGTTGCATTCAGGCATCGATTACGGATCCA" * 4)], "contig string, tile_start long, seq string")
    reads = spark.createDataFrame([(1, "ACGTTGCATTCAGGCATCGATTACG")], "id long, seq string")
    hits = align.align_ungapped(reads, ["id"], genome)
    assert sorted(r.pos for r in hits.collect()) == [0, 31, 62, 93]
    plan = hits._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("levenshtein")


def test_chance_candidates_are_dropped_in_the_seed_join(spark):
    """A seed turns up all over a long genome; only places where the bases around it fit too may leave the join."""
    # Made-up bases: the read's first 12 bases stand in 60 places, the whole read in one.
    read = "ACGTTGCATTCAGGCATCGATTACG"
    genome = spark.createDataFrame([("c1", 0, (read[:12] + "TTTTTTTTTTTTTTT") * 60 + read)], "contig string, tile_start long, seq string")
    seeds = align.pattern_seeds(align.oriented_patterns(spark.createDataFrame([(1, read)], "id long, seq string"), ["id"]), ["id"], 2)
    windows = align.target_windows(genome, [(6, 6), (6, 12), (6, 18)])
    assert seeds.join(windows, ["P", "S", "code"]).count() > 60
    found = align.seed_candidates(seeds, windows, 2).select(F.col("pos") - F.col("off")).distinct().collect()
    assert [r[0] for r in found] == [60 * 27]


def test_windows_at_the_ends_of_tiles_and_contigs(spark):
    """Every window of a contig turns up once, with the bases around it, whatever tile it starts in."""
    # Made-up bases with an N, over two tiles.
    text = "".join("ACGT"[(i * i + i // 7) % 4] for i in range(1010))
    text = text[:300] + "N" + text[301:]
    genome = spark.createDataFrame([("c1", 0, text[:500]), ("c1", 500, text[500:])], "contig string, tile_start long, seq string")
    genome = genome.withColumn("tile_start", F.col("tile_start").cast("long"))
    number = lambda bases: int(bases.translate(str.maketrans("ACGTN", "01230")), 4)
    want = []
    for p, q in ((6, 12), (8, 8)):
        for at in range(len(text) - p - q + 1):
            word = text[at : at + p] + text[at + q : at + q + p]
            if "N" not in word:
                near = number(("N" * 12 + text + "N" * 20)[at : at + 32])
                want.append((p, q, number(word), "c1", at, near - (near >> 63 << 64)))
    assert sorted(map(tuple, align.target_windows(genome, [(6, 12), (8, 8)]).collect())) == sorted(want)
