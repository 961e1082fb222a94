"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what the next one works
on. All but the last keep the columns of ``documents`` and drop rows: documents
of low quality, all but one of equal texts, all but one of near-duplicates, and
documents that hold a benchmark text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from helixframe.llm.block_naming import drop_exact_copies
from helixframe.llm.decontamination import drop_contaminated
from helixframe.llm.packing import pack_documents
from helixframe.llm.quality import drop_low_quality
from helixframe.llm.queries import tokenizer_file
from helixframe.llm.simhash import drop_near_copies
from helixframe.llm.storage import stored
from helixframe.sources.tables import load


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_low_quality(docs, load(spark, data_dir, "labels"))


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_near_copies(docs)


def keep_without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_contaminated(docs, load(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", keep_distinct_texts),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", keep_without_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``, each stored in the shared folder before the next one reads it."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
