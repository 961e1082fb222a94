"""Joint placement of mates against all pairs by brute force, on hits made up here."""

from __future__ import annotations

import random
from collections import defaultdict

from helixframe.operators.pairing import place_pairs


def brute(hits):
    kept, by_read = set(), defaultdict(set)
    for hit in hits:
        by_read[hit[:2]].add(hit)
    for found in by_read.values():
        fits = defaultdict(set)
        for f in found:
            for r in found:
                span = int(f[6][:-1])
                inner = r[5] - f[5] - span
                if f[2] != r[2] and f[3] == r[3] and (f[4], r[4]) == ("+", "-") and r[5] >= f[5] and inner <= 500_000:
                    fits[f[7] + r[7], abs(inner - 50)] |= {f, r}
        best = fits[min(fits)] if fits else {h for h in found if h[7] == min(x[7] for x in found if x[2] == h[2])}
        kept |= {(*h, bool(fits), sum(x[2] == h[2] for x in best)) for h in best}
    return kept


def test_mates_take_the_places_that_fit(spark):
    rng = random.Random(6)
    hits = [
        (1, rng.randint(1, 60), rng.randint(1, 2), rng.choice(["c1", "c2"]), rng.choice("+-"), rng.choice([100, 150, 300, 400_000, 600_100, 1_200_000]), rng.choice(["50M", "60M"]), rng.randint(0, 2))
        for _ in range(500)
    ]
    table = spark.createDataFrame(hits, "sample_id int, read_id long, mate int, contig string, strand string, pos long, cigar string, mismatches int")
    found = place_pairs(table).collect()
    assert len(found) == len(set(found)) and {tuple(row) for row in found} == brute(hits)
    assert place_pairs(table.limit(0)).count() == 0
