"""Read preparation compared with plain Python versions and hand-worked cases."""

from __future__ import annotations

import re
from collections import Counter

from helixframe.operators import reads as reads_ops

SAMPLE = re.compile(r"^(t?)([0-9]+)\.([12])\.fq$")


def _reason(seq):
    u = seq.upper()
    if not u:
        return "empty"
    if u.count("N") >= 0.1 * len(u):
        return "ambiguous"
    if max(Counter(u).values()) > 0.9 * len(u):
        return "low_complexity"
    return None


def test_segments_hand_cases(spark):
    # Made-up reads of the listed lengths.
    lengths = [19, 20, 44, 45, 69, 70, 76]
    df = spark.createDataFrame(
        [("f", i, f"r{i} x", "A" * n, "I" * n) for i, n in enumerate(lengths)],
        "file_name string, record_no long, name string, seq string, qual string",
    )
    segs = reads_ops.split_read_segments(df).collect()
    by = {}
    for s in sorted(segs, key=lambda s: (s.record_no, s.seg_idx)):
        by.setdefault(s.record_no, []).append(len(s.seq))
    assert [by.get(i, []) for i in range(7)] == [[], [20], [44], [25, 20], [25, 44], [25, 25, 20], [25, 25, 26]]
    names = {s.seg_name for s in segs if s.record_no == 6}
    assert names == {"r6|0:0:3", "r6|25:1:3", "r6|50:2:3"}


def test_colour_space_examples(spark):
    # Made-up sequences and colour strings for the test.
    df = spark.createDataFrame([("ACNT",), ("T0123",), ("A1.2",), ("ACGTTGCA",)], "s string")
    out = df.select(reads_ops.to_colour("s").alias("c"), reads_ops.from_colour("s").alias("d")).collect()
    assert out[0].c == "A144"
    assert out[1].d == "TTGAT"
    assert out[2].d == "ACNN"
    back = df.select(reads_ops.from_colour("s").alias("x")).collect()
    assert back[0].x.startswith("A")
    rt = spark.createDataFrame([("ACGTTGCA",)], "s string").select(reads_ops.to_colour("s").alias("c"))
    assert rt.select(reads_ops.from_colour("c").alias("d")).first().d == "ACGTTGCA"


def test_heavy_hitters_guarantees(spark):
    # Made-up reads: a few planted words repeat often, the rest are random.
    import random

    rng = random.Random(3)
    planted = ["ACGTACGTTGCAACGTACGA", "TTGGCCAATTGGCCAATTGC"]
    rows = []
    for i in range(600):
        body = "".join(rng.choice("ACGT") for _ in range(30))
        rows.append((1, 1, (planted[i % 2] if i % 3 else "") + body))
    kept = spark.createDataFrame(rows, "sample_id int, mate int, seq string").repartition(4)
    out = reads_ops.approx_kmer_heavy_hitters(kept, phi=0.01, eps=0.005).collect()
    exact = Counter()
    for _, _, s in rows:
        for i in range(len(s) - 19):
            exact[s[i:i + 20]] += 1
    W = sum(exact.values())
    got = {r.kmer: r.est_count for r in out}
    assert set(planted) <= set(got)
    assert all(r.words == W for r in out)
    for w, c in exact.items():
        if c >= 0.01 * W:
            assert w in got
        if c < 0.005 * W:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.005 * W


def test_heavy_hitters_make_no_row_per_word(spark):
    """A read has some fifty words, so reads are counted whole, and once."""
    kept = spark.createDataFrame([(1, "ACGTACGTTGCAACGTACGANACGTACGTTGCAACGTACGA"), (1, None)], "sample_id int, seq string")
    out = reads_ops.approx_kmer_heavy_hitters(kept)
    assert [tuple(r) for r in out.collect()] == [(1, "ACGTACGTTGCAACGTACGA", 2, 2)]
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and plan.count("MapInPandas") == 1


def test_low_complexity_other_letters(spark):
    # Made-up sequences: one dominated by a non-ACGTN letter, one balanced.
    df = spark.createDataFrame(
        [("f", 0, "1.1.fq", "XXXXXXXXXXXXXXXXXXXA"), ("f", 1, "1.1.fq", "ACGTACGTACGTACGTACGT")],
        "x string, record_no long, file_name string, seq string",
    ).selectExpr("file_name", "record_no", "'r' AS name", "seq", "repeat('I', 20) AS qual")
    out = {r.record_no: r.reason for r in reads_ops.prep_reads_filter(df).collect()}
    assert out == {0: "low_complexity", 1: None}
