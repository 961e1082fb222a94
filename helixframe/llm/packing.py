"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

Each task tokenises its documents and packs them as they come. Stretches of a
full sequence are cut off long documents; what remains of the documents at hand
is a multiset of lengths. For every next sequence the longest of them is set, and
dynamic programming over subset sums, held as the bits of one integer, finds the
multiset of further lengths that leaves the least slack; how many of each length
it took is traced back from the stored steps. Slack that no multiset can fill is
filled by cutting one more document. The last tokens of a task go to sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices
from helixframe.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
#: Tokens that a task holds at a time while it packs them.
WINDOW_TOKENS = 2_000_000
#: Bits of a sequence id below the number of the task that packed it.
TASK_BITS = 40


class Piece(NamedTuple):
    """Ids ``start`` to ``start + length`` of a document in the window."""

    document: int
    start: int
    length: int


def least_slack(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best: ``counts`` has what there is of each length."""
    steps, sums, full = [], 1, 1 << capacity
    for length in sorted((x for x in counts if x <= capacity), reverse=True):
        steps.append((length, sums))
        left, times = min(counts[length], capacity // length), 1
        while left:
            times = min(times, left)
            sums |= sums << length * times
            left, times = left - times, 2 * times
        sums &= 2 * full - 1
        if sums & full:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        taken = 0
        while not before >> total & 1:
            total, taken = total - length, taken + 1
        if taken:
            chosen[length] = taken
    return chosen


class Packer:
    """Pieces at hand by length; ``fill`` gives the pieces of one sequence after the other."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[Piece]] = defaultdict(list)
        self.total = 0

    def add(self, piece: Piece) -> None:
        self.by_length[piece.length].append(piece)
        self.total += piece.length

    def _take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.pop()
        if not pieces:
            del self.by_length[length]
        self.total -= length
        return piece

    def fill(self, capacity: int) -> list[Piece]:
        """Pieces of exactly ``capacity`` tokens; there must be as many."""
        fitting = [length for length in self.by_length if length <= capacity]
        chosen, slack = [], capacity
        if fitting:
            chosen.append(self._take(max(fitting)))
            slack -= chosen[0].length
            for length, times in least_slack({x: len(pieces) for x, pieces in self.by_length.items()}, slack).items():
                chosen += [self._take(length) for _ in range(times)]
                slack -= length * times
        if slack:  # every piece left is longer than the slack
            piece = self._take(min(self.by_length))
            chosen.append(piece._replace(length=slack))
            self.add(Piece(piece.document, piece.start + slack, piece.length - slack))
        return chosen


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    capacity: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """Every token of every document in exactly one piece of one sequence.

    Columns: the document's id, ``start`` (its ids before the piece), ``ids``
    (little-endian unsigned 32-bit bytes), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` within the sequence. Sequences have
    ``capacity`` tokens, or a smaller power of two at the end of a task's rows.
    A null text is empty and has the end id alone; rows that repeat an id are
    packed one by one; ids are integers or strings and may be null. Sequence ids
    carry the number of the task, so store the result before reading it twice.
    ``capacity`` is a power of two.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    names = ["id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_tokenizer(tokenizer), end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << TASK_BITS
        packer, ids, tokens, out = Packer(), [], [], []

        def put(pieces: list[Piece]) -> None:
            nonlocal sequence
            offset = 0
            for document, start, length in pieces:
                raw = tokens[document]
                out.append((ids[document], start, raw[4 * start : 4 * (start + length)], len(raw) // 4, sequence, offset))
                offset += length
            sequence += 1

        def batch() -> pa.RecordBatch:
            columns = [pa.array(column, kind) for column, kind in zip(zip(*out), (id_type, pa.int64(), pa.binary(), *[pa.int64()] * 3))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        id_type = pa.int64()
        for part in row_slices(rows, 1024):
            id_type = part.schema.field(0).type
            for name, raw in zip(part.column(0).to_pylist(), encoder.encode([text or "" for text in part.column(1).to_pylist()])):
                ids.append(name)
                tokens.append(raw + end)
                length, start = len(raw) // 4 + 1, 0
                while length - start >= capacity:
                    put([Piece(len(ids) - 1, start, capacity)])
                    start += capacity
                if start < length:
                    packer.add(Piece(len(ids) - 1, start, length - start))
            if packer.total >= window_tokens:
                while packer.total >= capacity:
                    put(packer.fill(capacity))
                kept = [piece for pieces in packer.by_length.values() for piece in pieces]
                old_ids, old_tokens, packer = ids, tokens, Packer()
                yield batch()
                ids, tokens = [old_ids[p.document] for p in kept], [old_tokens[p.document] for p in kept]
                for number, piece in enumerate(kept):
                    packer.add(piece._replace(document=number))
            elif len(out) > 1000:
                yield batch()
        while packer.total:
            put(packer.fill(min(capacity, 1 << packer.total.bit_length() - 1)))
        if out:
            yield batch()

    schema = f"id {kind}, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    return texts.mapInArrow(pack, schema).withColumnRenamed("id", id_col)
