"""The trie of all conversations' openings: how many share their first turns, and what a shared cache of them saves.

A turn is named by a whole number of fixed width, written big-endian, so a
conversation is a string of bytes. All strings are sorted in ranges, which also
splits the conversations behind one very common opening. Tasks put ranges into adaptive
radix trees and report the nodes that lie on the edge of a turn. Only nodes
that a range shares with its neighbours are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import md5, sha256
from itertools import takewhile

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices, stored
from helixframe.session import cut_lineage

#: Bytes of a turn's name: four of its text's length, the others of its digest.
WIDTH = 16
#: How many conversations, and bytes of their names, one tree holds.
TREE_KEYS = 20_000
TREE_BYTES = 16 << 20
#: Ids of equal conversations in one row.
RUN_IDS = 2_000
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
NO_ENDS = sha256().hexdigest()
#: Of equal conversations: how many, the least id, and the digest of all ids.
Ends = tuple[int, int, str]


class Node:
    """A node of an adaptive radix tree: the bytes that lead to it, the conversations that end here, and its children.

    Up to 16 children lie beside their sorted first bytes, up to 48 behind an
    index of all bytes, and more in a slot for every byte.
    """

    __slots__ = ("prefix", "ends", "layout", "index", "children")

    def __init__(self, prefix: bytes, ends: Ends | None = None):
        self.prefix, self.ends, self.layout, self.index, self.children = prefix, ends, 16, bytearray(), []

    def child(self, byte: int) -> Node | None:
        if self.layout == 256:
            return self.children[byte]
        at = self.index.find(byte) if self.layout == 16 else self.index[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: Node) -> None:
        """Add or replace the child behind ``byte``, with a larger layout if this one is full."""
        if self.layout == 256:
            self.children[byte] = node
            return
        at = self.index.find(byte) if self.layout == 16 else self.index[byte] - 1
        if at >= 0:
            self.children[at] = node
        elif len(self.children) == self.layout:
            self._grow()
            self.put(byte, node)
        elif self.layout == 16:
            at = sum(1 for _ in takewhile(lambda known: known < byte, self.index))
            self.index.insert(at, byte)
            self.children.insert(at, node)
        else:
            self.children.append(node)
            self.index[byte] = len(self.children)

    def _grow(self) -> None:
        if self.layout == 16:
            index = bytearray(256)
            for at, byte in enumerate(self.index, 1):
                index[byte] = at
            self.layout, self.index = 48, index
        else:
            self.layout, self.children = 256, [self.children[at - 1] if at else None for at in self.index]

    def all_children(self) -> Iterable[Node]:
        return (node for node in self.children if node)


def common_bytes(a: bytes, b: bytes) -> int:
    """Length of the longest common start."""
    size = min(len(a), len(b))
    if a[:size] == b[:size]:
        return size
    low = 0
    while size - low > 1:
        middle = (low + size) // 2
        low, size = (middle, size) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def insert(root: Node, key: bytes, ends: Ends) -> None:
    """Add a key that the tree does not hold yet. The root's prefix is empty."""
    node, at = root, 0
    while at < len(key):
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key[at:], ends))
            return
        shared = common_bytes(below.prefix, key[at : at + len(below.prefix)])
        if shared < len(below.prefix):
            fork = Node(below.prefix[:shared])
            below.prefix = below.prefix[shared:]
            fork.put(below.prefix[0], below)
            node.put(key[at], fork)
            below = fork
        node, at = below, at + shared
    node.ends = ends


def prefix_names(key: bytes, depth: int) -> list[str]:
    """Digests of the key's first turns, from none of them to ``depth``."""
    digest, names = md5(), []
    for at in range(depth + 1):
        digest.update(key[at * WIDTH - WIDTH : at * WIDTH] if at else b"")
        names.append(digest.hexdigest())
    return names


def turn_nodes(keys: list[tuple[bytes, Ends]], before: int, after: int) -> pa.RecordBatch:
    """The trie's nodes for one sorted range of distinct keys.

    The first key shares its first ``before`` turns with the range before, the last key its
    first ``after`` turns with the range after; -1 where there is none. Nodes so shared, and the root,
    get a ``name`` by which the ranges' parts are put together; their children have it as ``parent_name``.
    What counts a node once, counts it in the range where it begins.
    """
    root = Node(b"")
    for key, ends in keys:
        insert(root, key, ends)
    edges = [(keys[0][0], before, prefix_names(keys[0][0], max(before, 0))), (keys[-1][0], after, prefix_names(keys[-1][0], max(after, 0)))]
    # Parents come before their children here, so that sums run backwards over the rows.
    parent, depth, size, on_edge = [-1], [0], [0], [(True, True)]
    n, least, digests = [0], [None], [NO_ENDS]
    stack = [(root, b"", 0)]
    while stack:
        node, begun, row = stack.pop()
        path = begun + node.prefix
        for at in range(WIDTH, len(path) + 1, WIDTH):
            turn, level = path[at - WIDTH : at], depth[row] + 1
            on_edge.append(tuple(on and key[level * WIDTH - WIDTH : level * WIDTH] == turn for on, (key, _, _) in zip(on_edge[row], edges)))
            parent.append(row)
            depth.append(level)
            size.append(int.from_bytes(turn[:4], "big"))
            n.append(0)
            least.append(None)
            digests.append(NO_ENDS)
            row = len(parent) - 1
        if node.ends:
            n[row], least[row], digests[row] = node.ends
        stack += [(child, path[len(path) // WIDTH * WIDTH :], row) for child in node.all_children()]
    children, leaves, saved, inner = [0] * len(parent), [0] * len(parent), [0] * len(parent), [False] * len(parent)
    for row in reversed(range(len(parent))):
        begins = not (on_edge[row][0] and depth[row] <= before)
        goes_on = on_edge[row][1] and depth[row] <= after
        leaves[row] += not inner[row] and not goes_on
        saved[row] += (n[row] - begins) * size[row]
        if row:
            above = parent[row]
            inner[above] = True
            n[above] += n[row]
            least[above] = least[row] if least[above] is None else min(least[above], least[row])
            children[above] += begins
            leaves[above] += leaves[row]
            saved[above] += saved[row]
    names = [next((known[level] for on, (_, _, known) in zip(ons, edges) if on and level < len(known)), None) for ons, level in zip(on_edge, depth)]
    above = [(None, None) if row < 0 else (names[row], None if names[row] else least[row]) for row in parent]
    columns = [least, depth, [known for _, known in above], n, children, leaves, saved]
    return pa.RecordBatch.from_arrays(
        [*(pa.array(column, pa.int64()) for column in columns), *(pa.array(column, pa.string()) for column in (digests, names, [name for name, _ in above]))],
        names=["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256", "name", "parent_name"],
    )


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Equal neighbouring keys as one row of up to ``RUN_IDS`` ids: ``key, least, n, ids``."""
    key, ids = None, []

    def run() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"key": [key], "least": ids[:1], "n": [len(ids)], "ids": [",".join(map(str, ids))]})

    for batch in row_slices(batches):
        found = []
        for next_key, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and (next_key != key or len(ids) == RUN_IDS):
                found.append(run())
                ids = []
            key = next_key
            ids.append(conv_id)
        yield from pa.Table.from_batches(found).combine_chunks().to_batches() if found else ()
    if ids:
        yield run()


def _distinct_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, Ends]]:
    """Every key once, from sorted runs, with the digest of all its ids."""
    key = None
    for batch in row_slices(batches):
        for next_key, first, count, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if next_key == key:
                digest.update(b",")
            else:
                if key is not None:
                    yield key, (n, least, digest.hexdigest())
                key, n, least, digest = next_key, 0, first, sha256()
            n += count
            digest.update(ids.encode())
    if key is not None:
        yield key, (n, least, digest.hexdigest())


def _ranges(keys: Iterable[tuple[bytes, Ends]], before: int, after: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a partition's keys, with a tree for every ``TREE_KEYS`` keys or ``TREE_BYTES`` bytes of them."""
    held, size = [], 0
    for key, ends in keys:
        if len(held) == TREE_KEYS or size > TREE_BYTES:
            shared = common_bytes(held[-1][0], key) // WIDTH
            yield turn_nodes(held, before, shared)
            held, size, before = [], 0, shared
        held.append((key, ends))
        size += len(key)
    if held:
        yield turn_nodes(held, before, after)


def _shared_turns(ranged: DataFrame) -> dict[int, tuple[int, int]]:
    """How many turns the first and last key of every partition share with the neighbours; one row a partition comes to the driver."""

    @F.pandas_udf("int")
    def shared(last, following):
        return last.combine(following, lambda a, b: -1 if b is None else common_bytes(a, b) // WIDTH)

    edges = ranged.groupBy(F.spark_partition_id().alias("part")).agg(F.min("key").alias("first"), F.max("key").alias("last"))
    following = F.lead("first").over(Window.partitionBy(F.lit(0)).orderBy("part"))
    found, before = {}, -1
    for part, after in edges.withColumn("following", following).select("part", shared("last", "following")).orderBy("part").collect():
        found[part] = before, after
        before = after
    return found


def conversation_keys(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """``conv_id, key`` of every conversation: the names of its turns in order, see :func:`prefix_trie`."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256), 1, 2 * WIDTH - 8)
    name = F.concat(F.lpad(F.hex(F.octet_length(text)), 8, "0"), digest)
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), F.coalesce("turn", F.lit(0)).alias("turn"), name.alias("name"))
    rows = turns.select("conv_id", turn.alias("at"))
    if also is not None:
        rows = rows.unionByName(also.select("conv_id"), allowMissingColumns=True)
    names = F.transform(F.array_sort(F.collect_list("at")), lambda at: at["name"])
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(names, "")).alias("key"))


def prefix_trie(turns: DataFrame, also: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, from the empty one that all conversations begin with.

    ``turns`` has ``conv_id, turn, role, text``. Turns are ordered by ``turn``, nulls first, and by
    content where that is equal; repeated rows are turns of their own. A null role or text is empty. Conversations of
    ``also`` (``conv_id``) take part even without turns, those without an id do not. No conversation gives no row.

    Columns: ``conv_id``, the least id that begins so, and ``depth``, the number of turns, which together identify the node;
    ``parent_conv_id``, that of the node one turn up; ``n_convs`` conversations that begin so; ``n_children``
    different next turns; ``n_leaves`` nodes without children from here on, itself included;
    ``saved_bytes`` of text that conversations from here on repeat; and ``ends_sha256`` of the ascending,
    comma-joined ids of the conversations that end here.

    Turns are told apart by their text's length and 96 bits of their SHA-256. A task
    holds the names of one conversation at least, 16 bytes a turn.
    """
    keys = conversation_keys(turns, also)
    runs = keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    runs = runs.select("key", F.col("conv_id").cast("long")).mapInArrow(_runs, "key binary, least long, n long, ids string")
    ranged = cut_lineage(runs.repartitionByRange("key").sortWithinPartitions("key", "least"))
    shared = _shared_turns(ranged)

    def nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _ranges(_distinct_keys(batches), *shared.get(TaskContext.get().partitionId(), (-1, -1)))

    parts = stored(ranged.mapInArrow(nodes, f"{NODE}, name string, parent_name string"), "trie-nodes")
    sums = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    # Only one range holds the conversations that end at a node.
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS)).alias("ends_sha256")
    joined = stored(
        parts.filter("name is not null").groupBy("name", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_name").alias("parent_name"), *sums, ends), "trie-joints"
    )
    within = parts.filter("name is null")
    below = within.filter("parent_name is not null").drop("parent_conv_id", "name").unionByName(joined.drop("name"))
    parents = joined.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("parent_conv_id"))
    columns = within.drop("name", "parent_name").columns
    return within.filter("parent_name is null").select(columns).unionByName(below.join(parents, "parent_name", "left").select(columns))
