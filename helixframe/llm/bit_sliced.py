"""Exact search for the largest inner products with a bit-sliced index.

Vectors are stored in blocks. For every dimension a block has a few bit slices: bitmaps over its
rows that hold one binary digit of the entry each, without its lowest digits. A query adds the slices of
all dimensions, weighted by its own entries, with logical operations on whole
bitmaps. Walking the slices of the sum from the most significant downward finds the
lowest sum among the best rows; rows that the missing digits could lift over it
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.storage import new_file, new_folder, open_store, row_slices, stored
from helixframe.llm.vectors import common_length, scaled_vectors

BLOCK_ROWS = 16384
CHUNK_QUERIES = 128
SLICES = 6


class Block(NamedTuple):
    """Ids and entries of a block's rows; slices of every dimension, which miss ``dropped`` digits."""

    ids: np.ndarray
    entries: np.ndarray
    slices: np.ndarray
    dropped: int


def _bitmap(bits: np.ndarray) -> np.ndarray:
    """Bitmaps over the last axis in 64-bit words."""
    packed = np.packbits(bits, axis=-1, bitorder="little")
    spare = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, spare)).view(np.uint64)


def slice_block(ids: np.ndarray, entries: np.ndarray, slices: int = SLICES) -> Block:
    """A block's index: entries as steps above the dimension's lowest entry, in ``slices`` binary digits."""
    above = entries - entries.min(axis=0)
    dropped = max(0, int(above.max()).bit_length() - slices)
    steps = (above >> dropped).T
    return Block(ids, entries, np.stack([_bitmap((steps >> at) & 1 == 1) for at in range(slices)], axis=1), dropped)


def add_slices(places: list[list[np.ndarray]], words: int) -> list[np.ndarray]:
    """The sum of bitmaps, given by place value, as one bitmap for every binary digit."""
    digits = []
    while len(digits) < len(places):
        column = places[len(digits)]
        if len(column) > 1 and len(digits) + 1 == len(places):
            places.append([])
        while len(column) > 1:
            a, b = column.pop(), column.pop()
            half, carry = a ^ b, a & b
            if column:
                c = column.pop()
                carry |= half & c
                half ^= c
            column.append(half)
            places[len(digits) + 1].append(carry)
        digits.append(column[0] if column else np.zeros(words, np.uint64))
    return digits


def nth_largest(digits: list[np.ndarray], rows: np.ndarray, n: int) -> int:
    """The ``n``-th largest sum among the rows of a bitmap, from the most significant digit downward."""
    value = 0
    for at in reversed(range(len(digits))):
        ones = rows & digits[at]
        count = int(np.bitwise_count(ones).sum())
        if count >= n:
            value, rows = value | 1 << at, ones
        else:
            n, rows = n - count, rows & ~digits[at]
    return value


def at_least(digits: list[np.ndarray], rows: np.ndarray, value: int) -> np.ndarray:
    """Those rows of a bitmap whose sum is ``value`` or more."""
    if value <= 0:
        return rows
    above, equal = np.zeros_like(rows), rows
    for at in reversed(range(max(len(digits), value.bit_length()))):
        digit = digits[at] if at < len(digits) else np.zeros_like(rows)
        if value >> at & 1:
            equal = equal & digit
        else:
            above, equal = above | (equal & digit), equal & ~digit
    return above | equal


def best_rows(block: Block, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows but those with the query's id; the smaller id first on ties.

    A negative weight adds the complement of a slice, which shifts all sums alike.
    """
    places: list[list[np.ndarray]] = []
    for weight, slices in zip(query.tolist(), block.slices):
        size, flip = abs(weight), weight < 0
        for at in range(size.bit_length()):
            if size >> at & 1:
                places += [[] for _ in range(at + len(slices) - len(places))]
                for place, bits in enumerate(slices, at):
                    places[place].append(~bits if flip else bits)
    others = _bitmap(block.ids != query_id)
    count = int(np.bitwise_count(others).sum())
    if not count:
        return block.ids[:0], block.ids[:0]
    digits = add_slices(places, len(others))
    # Dropped digits add up to this many steps of the sum at most.
    unseen = -(-int(np.abs(query).sum()) * ((1 << block.dropped) - 1) // (1 << block.dropped))
    near = at_least(digits, others, nth_largest(digits, others, min(k, count)) - unseen)
    rows = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
    scores = block.entries[rows] @ query
    order = np.lexsort((block.ids[rows], -scores))[:k]
    return block.ids[rows[order]], scores[order]


def _read(path: str) -> tuple[np.ndarray, np.ndarray]:
    store, inner = open_store(path)
    with store.open_input_file(inner) as file:
        return np.load(file), np.load(file)


def _stored_blocks(vectors: DataFrame, length: int, scale: int, rows_each: int, label: str) -> tuple[DataFrame, int]:
    """Write usable vectors in files of about ``rows_each``; their ``number, path``, and how many numbers there are.

    Entries that could make a score exceed a long integer are not usable.
    """
    folder, limit = new_folder(vectors.sparkSession, label), np.sqrt(2.0**62 / length)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, entries = [], []
        for batch in row_slices(batches, 4096):
            rows, found = scaled_vectors(batch.column(1), length, scale, limit)
            ids.append(batch.column(0).take(pa.array(rows)).to_numpy(zero_copy_only=False))
            entries.append(found)
        if sum(map(len, ids)):
            with new_file(folder, ".npy") as (path, out):
                np.save(out, np.concatenate(ids).astype(np.int64))
                np.save(out, np.concatenate(entries))
            yield pa.RecordBatch.from_pydict({"number": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [path]})

    parts = max(1, -(-vectors.count() // rows_each))
    return stored(vectors.repartition(parts).mapInArrow(write, "number int, path string"), label), parts


def top_products(queries: DataFrame, vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """For every query, the ``k`` rows of ``vectors`` with the largest inner products: ``query_id, rank, <id_col>, score``.

    Both tables have ``id_col`` and ``vector_col``. Entries count as ``floor(scale * entry)``, so scores
    are whole numbers. Rows with the query's own id are left out, ties go to the smaller id, and
    there are fewer rows where ``vectors`` has fewer. A query id that repeats is searched once, by any of its vectors; a repeated row of
    ``vectors`` is found as often as it occurs. Vectors that are null, have a null,
    infinite or undefined entry, or another length than most take no part.

    Every block of queries meets every block of rows in a task of its own, so memory is
    bounded by the two blocks, and each returns at most ``k`` rows a query.
    """
    names = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    length = common_length(vectors, vector_col)
    if not length:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score long")
    blocks, n_blocks = _stored_blocks(vectors.select(names).filter("id is not null"), length, scale, BLOCK_ROWS, "vector-blocks")
    chunks, n_chunks = _stored_blocks(queries.select(names).filter("id is not null").dropDuplicates(["id"]), length, scale, CHUNK_QUERIES, "query-blocks")
    pairs = chunks.select(F.col("path").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("number")).join(blocks, "number")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_path, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block, query_ids, found = slice_block(*_read(path)), [], []
                for query_id, query in zip(*_read(query_path)):
                    ids, scores = best_rows(block, query, query_id, k)
                    query_ids.append(np.full(len(ids), query_id))
                    found.append((ids, scores))
                ids, scores = (np.concatenate(column) for column in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(column.astype(np.int64)) for column in (np.concatenate(query_ids), ids, scores)], names=["query_id", "id", "score"])

    found = pairs.select("queries", "path").repartition(min(n_blocks * n_chunks, 100_000)).mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
