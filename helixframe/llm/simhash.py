"""Near-duplicate documents by SimHash fingerprints and Burkhard-Keller trees.

Fingerprints are cut into blocks of bits so that two of them within the radius
agree in at least some blocks. Every choice of agreeing blocks sends a
fingerprint to one shard, so linked fingerprints always meet in a shard. The
distinct fingerprints of a shard form BK-trees: the children of a node are keyed
by their Hamming distance to it, and a search follows only edges whose key is
within the radius of the distance just measured. A shard with many fingerprints
is dealt over several trees of bounded size, and each of them is searched for
all fingerprints of that shard. A task passes on only links that join what it has not
joined yet, so the links grow with the fingerprints and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.components import components
from helixframe.llm.storage import binary_values, row_slices, stored

BITS = 64
SEED = 42
#: Fingerprints in one tree at most.
TREE_NODES = 4096
#: Hashes whose bits are counted at a time.
HASHES = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text: a bit is set if it is set in over half of the shingles' hashes.

    A-Z count as lower case; words are separated by ASCII white space. A text of
    fewer words than a shingle has them all as its one shingle; without words
    the fingerprint is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[: 1 - shingle_words].tolist(), ends[shingle_words - 1 :].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(starts), HASHES):
        cut = slice(at, at + HASHES)
        hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts[cut], ends[cut])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint)`` of every row, the fingerprint as a signed 64-bit integer; a null text is empty."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(rows):
            found = np.array([fingerprint(text, shingle_words) for text in binary_values(part.column(1))], np.uint64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found.view(np.int64))], names=["id", "fingerprint"])

    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = ids.schema["id"].dataType.simpleString()
    return ids.mapInArrow(batches, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


class BKTree:
    """Fingerprints in a tree whose edges carry the distance between child and parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, value: int, item: int) -> None:
        if self.root is None:
            self.root = (value, item, {})
            return
        node = self.root
        while True:
            distance = (node[0] ^ value).bit_count()
            child = node[2].get(distance)
            if child is None:
                node[2][distance] = (value, item, {})
                return
            node = child

    def near(self, value: int, radius: int) -> list[int]:
        """Items within ``radius`` bits of ``value``."""
        found, open_nodes = [], [self.root] if self.root else []
        while open_nodes:
            node, item, children = open_nodes.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                found.append(item)
            if children:
                open_nodes += [child for key, child in children.items() if distance - radius <= key <= distance + radius]
        return found


class _Joined:
    """Sets of items joined so far (union-find)."""

    def __init__(self) -> None:
        self.above: dict[int, int] = {}

    def top(self, item: int) -> int:
        above = self.above
        while (up := above.get(item, item)) != item:
            above[item] = above.get(up, up)
            item = up
        return item

    def join(self, a: int, b: int) -> bool:
        """True if the two were apart."""
        a, b = self.top(a), self.top(b)
        self.above[a] = b
        return a != b


def _tree_links(radius: int):
    """Links found by the BK-tree of each (shard, tree), whose rows come sorted: first the tree's own fingerprints."""

    def links(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries():
            for batch in rows:
                yield from zip(*(column.to_pylist() for column in batch.columns))

        out: list[tuple[int, int]] = []
        for _, group in groupby(entries(), key=lambda row: row[:3]):
            tree, joined = BKTree(), _Joined()
            for _, _, _, is_query, value, node in group:
                value &= (1 << BITS) - 1  # columns are signed
                out += [(node, other) for other in tree.near(value, radius) if joined.join(node, other)]
                if not is_query:
                    tree.add(value, node)
                if len(out) >= 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])
                    out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*out)], names=["a", "b"])

    return links


def shard_masks(radius: int, expected: int, per_shard: int = 64) -> list[int]:
    """Bit masks such that any two fingerprints within ``radius`` bits agree under one of them.

    ``radius`` + k blocks leave k blocks untouched; k grows with the number of
    fingerprints, so that shards stay small at every size.
    """
    for agreeing in range(1, 5):
        blocks = radius + agreeing
        if expected / 2 ** (BITS * agreeing // blocks) <= per_shard:
            break
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, agreeing)]


def near_links(prints: DataFrame, radius: int = 3, tree_nodes: int = TREE_NODES) -> DataFrame:
    """Links ``(a, b)`` that connect all ``(node, fingerprint)`` rows within ``radius`` bits; fingerprints are distinct."""
    masks = [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in shard_masks(radius, prints.count())]
    shards = prints.select(
        "node", "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks))).alias("mask", "shard")
    )
    sizes = shards.groupBy("mask", "shard").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    trees = F.ceil(F.col("n") / tree_nodes).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    dealt = (
        shards.join(sizes, ["mask", "shard"])
        .withColumn("trees", trees)
        .withColumn("own", own)
        .withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))
        .select("mask", "shard", "tree", (F.col("tree") != F.col("own")).alias("is_query"), "fingerprint", "node")
    )
    keys = ["mask", "shard", "tree"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys, "is_query").mapInArrow(_tree_links(radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """``(id, fingerprint, component_id)`` of every row.

    Documents whose fingerprints differ in ``radius`` bits at most are linked;
    ``component_id`` is the least id reachable over links. Ids are integers.
    Empty texts share fingerprint 0. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "distinct-fingerprints")
    joined = components(near_links(distinct, radius)).withColumnRenamed("component", "_component")
    names = distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("_component", "node").alias("component_id"))
    return prints.join(names, "fingerprint").select(id_col, "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """The documents, of each group of near-duplicates only the one with the least id; all columns stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, radius)
    return docs.join(groups.filter(F.col(id_col) != F.col("component_id")).select(id_col), id_col, "left_anti").select(docs.columns)
