"""Benchmark decontamination by spaced-seed hashing.

A seed samples a few words of a window at fixed places and ignores the rest, so
a replaced word breaks only the seeds that sample it. The masks below sample
four of five words each, and leave out any one but the first or last, so one of them hits every window of
five words in which at most one was replaced. Every text of five words or more in which at most each fifth word was
replaced has such a window. Seeds of the benchmark go to the tasks in blocks of a fixed
number of words, and every document is looked up in every block. Around each hit the benchmark text and the
document are compared word by word along the hit's alignment.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.llm.storage import row_slices

#: Sampled places of a window.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: Words that an overlap needs, unless the benchmark text is shorter; and the share of them that is equal.
LEAST_WORDS = 13
LEAST_EQUAL = 0.8
#: Benchmark words whose seeds are sent to the tasks at a time.
BLOCK_WORDS = 2_000_000
WORD = re.compile(r"\w+")
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def best_overlap(equal: np.ndarray, least_equal: float = LEAST_EQUAL) -> tuple[int, int, int]:
    """Start, end and equal words of the longest stretch found whose equal share is at least ``least_equal``.

    An equal word gains what keeps the share in balance with the loss of a different one.
    """
    gain = np.where(equal, 1 - least_equal, -least_equal)
    level = np.concatenate(([0.0], np.cumsum(gain)))
    lowest = np.minimum.accumulate(level)
    best = (0, 0)
    for end in range(len(equal), 0, -1):
        if end - best[1] + best[0] <= 0:
            break
        start = int(np.searchsorted(-lowest, -(level[end] + 1e-9)))
        if start < end and end - start > best[1] - best[0]:
            best = (start, end)
    return (*best, int(equal[best[0] : best[1]].sum()))


class SeedIndex:
    """Spaced seeds of benchmark texts, looked up by hash."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.vocabulary: dict[str, int] = {}
        self.items = [(item, np.array([self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words_of(text)], np.int64)) for item, text in items]
        self.seeds = []
        for mask in MASKS:
            found = [(self.hashes(ids, mask)[1], number) for number, (_, ids) in enumerate(self.items)]
            keys = np.concatenate([h for h, _ in found] or [np.empty(0, np.uint64)])
            owner = np.concatenate([np.full(len(h), number) for h, number in found] or [np.empty(0, np.int64)])
            place = np.concatenate([np.arange(len(h)) for h, _ in found] or [np.empty(0, np.int64)])
            order = np.argsort(keys, kind="stable")
            self.seeds.append((mask, keys[order], owner[order].astype(np.int64), place[order]))

    @staticmethod
    def hashes(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Places whose sampled words are all known, and their hashes."""
        windows = len(ids) - mask[-1]
        if windows <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        known = ids[:windows] >= 0
        for step in mask[1:]:
            known &= ids[step : step + windows] >= 0
        places = np.flatnonzero(known)
        total = np.zeros(len(places), np.uint64)
        for step, factor in zip(mask, _MIX):
            total = (total ^ (ids[places + step].astype(np.uint64) + np.uint64(1))) * factor
            total ^= total >> np.uint64(29)
        return places, total

    def overlaps(self, text: str | None, least_words: int = LEAST_WORDS, least_equal: float = LEAST_EQUAL) -> Iterator[tuple]:
        """``(item, first word in the document, words, equal words)``: the longest overlap with each item."""
        look_up = self.vocabulary.get
        ids = np.fromiter((look_up(word, -1) for word in words_of(text)), np.int64)
        alignments: set[tuple[int, int]] = set()
        for mask, keys, owner, place in self.seeds:
            places, hashes = self.hashes(ids, mask)
            low, high = np.searchsorted(keys, hashes), np.searchsorted(keys, hashes, "right")
            for hit in np.flatnonzero(low < high):
                for seed in range(low[hit], high[hit]):
                    alignments.add((int(owner[seed]), int(places[hit] - place[seed])))
        best: dict[int, tuple[int, int, int]] = {}
        for number, shift in sorted(alignments):
            item = self.items[number][1]
            low, high = max(0, -shift), min(len(item), len(ids) - shift)
            start, end, equal = best_overlap(item[low:high] == ids[low + shift : high + shift], least_equal)
            if end - start >= min(least_words, len(item)) and end - start > best.get(number, (0, 0, 0))[1]:
                best[number] = (low + shift + start, end - start, equal)
        for number, found in best.items():
            yield self.items[number][0], *found


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """``(id, item, start_word, n_words, n_equal)``: the longest overlap of every document with every benchmark item it holds.

    Case and punctuation do not count. An overlap has at least 13 words, or the
    whole item if that is shorter, and four in five of them are equal. Items under
    four words and null or empty texts match nothing; ids are integers. Rows
    that repeat a document give rows of their own; repeated items are reported once each.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = F.size(F.split(F.coalesce("text", F.lit("")), r"\W+"))
    blocks = max(1, -(-(items.agg(F.sum(size)).first()[0] or 0) // block_words))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    names = ["id", "item", "start_word", "n_words", "n_equal"]
    schema = f"id {texts.schema['id'].dataType.simpleString()}, item long, start_word long, n_words long, n_equal long"

    def search(block: int) -> DataFrame:
        part = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        index = items.sparkSession.sparkContext.broadcast(SeedIndex([tuple(row) for row in part.collect()]))

        def overlaps(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in row_slices(rows):
                found = defaultdict(list)
                for doc, text in zip(batch.column(0), batch.column(1).to_pylist()):
                    for overlap in index.value.overlaps(text):
                        for name, value in zip(names, (doc.as_py(), *overlap)):
                            found[name].append(value)
                if found:
                    kinds = [batch.schema.field(0).type, *[pa.int64()] * 4]
                    yield pa.RecordBatch.from_arrays([pa.array(found[n], kind) for n, kind in zip(names, kinds)], names=names)

        return texts.mapInArrow(overlaps, schema)

    result = search(0)
    for block in range(1, blocks):
        result = result.unionByName(search(block))
    return result.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; all columns stay."""
    return docs.join(benchmark_overlaps(docs, benchmark, id_col, text_col).select(id_col).distinct(), id_col, "left_anti").select(docs.columns)
