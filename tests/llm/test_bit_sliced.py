"""Top inner products against brute force, on small rows made up here."""

from __future__ import annotations

import math

import numpy as np
import pytest

from helixframe.llm import bit_sliced


def best(vectors: dict[int, list[int]], query_id: int, k: int) -> list[tuple[int, int]]:
    scores = [(-sum(a * b for a, b in zip(vectors[query_id], v)), i) for i, v in vectors.items() if i != query_id]
    return [(i, -score) for score, i in sorted(scores)[:k]]


@pytest.mark.parametrize("slices, spread", [(1, 300), (4, 300), (6, 3), (9, 1), (6, 10**6)])
def test_best_rows_of_a_block(slices, spread):
    """Coarse and fine slices, many ties, and entries far apart give the same rows."""
    rng = np.random.default_rng(slices)
    entries = rng.integers(-spread, spread + 1, (500, 7))
    entries[100:300] = entries[100]
    vectors = {i * 3: row.tolist() for i, row in enumerate(entries)}
    block = bit_sliced.slice_block(np.array(list(vectors)), entries, slices)
    for query_id in (0, 3, 300, 303, 1497):
        ids, scores = bit_sliced.best_rows(block, np.array(vectors[query_id]), query_id, 5)
        assert list(zip(ids.tolist(), scores.tolist())) == best(vectors, query_id, 5)


def test_search_over_blocks(spark, monkeypatch):
    """Several blocks on both sides; odd vectors take no part, and extra columns don't matter."""
    monkeypatch.setattr(bit_sliced, "BLOCK_ROWS", 70)
    monkeypatch.setattr(bit_sliced, "CHUNK_QUERIES", 6)
    rng = np.random.default_rng(8)
    found = (rng.normal(size=(300, 5)) / 2).astype(np.float32).tolist()
    found[20:120] = [found[20]] * 100
    odd = [None, [], [0.5] * 4, [None] + [0.5] * 4, [math.nan] * 5, [math.inf] * 5, [3e38] * 5]
    rows = [(i, v, "s", 1) for i, v in enumerate(found)] + [(1000 + 20 * i, v, "s", 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, score int")
    scaled = {i: [math.floor(256 * x) for x in v] for i, v in enumerate(found)}
    result = {}
    for row in bit_sliced.top_products(table.filter("vec_id % 20 = 0"), table, 5).orderBy("query_id", "rank").collect():
        result.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(result[row.query_id])
    assert result == {i: best(scaled, i, 5) for i in range(0, 300, 20)}


@pytest.mark.parametrize("vectors, expected", [([], 0), ([None], 0), ([[1.0]], 0), ([[1.0], [2.0]], 2), ([[0.0], [0.0], [0.0]], 6)])
def test_fewer_rows_than_asked_for(spark, vectors, expected):
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    assert bit_sliced.top_products(table, table, 5).count() == expected
