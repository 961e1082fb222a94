"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of fixed size. The distinct blocks of the whole
corpus are sorted into integer names; then the names of adjacent blocks are
named as pairs, again and again, until every text has one name. Two texts have
the same name exactly when they are equal.

A name has two integers: the 64-bit hash under which a block (or pair) is
sorted, and its place among the different blocks with that hash. Every level
compares all distinct contents, so names never collide, yet only contents
whose hash is shared by others need a look-up; for all the rest the place is 0
and a text's blocks are named where they are, without a shuffle. Copies meet in
map-side aggregation, so a text repeated in a third of all rows costs no more
than a rare one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from helixframe.llm.storage import stored
from helixframe.llm.text import ascii_lower

BLOCK_BYTES = 4096
#: Keys over which the copies of one text are dealt.
DEALS = 256
Hasher = Callable[..., Column]


def _places(contents: DataFrame, keys: list[str]) -> DataFrame | None:
    """Places of the contents that share ``_hash`` with a different content; None if there are none."""
    shared = contents.distinct().groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
    shared = stored(shared, "shared-hashes")
    if shared.isEmpty():
        return None
    place = F.row_number().over(Window.partitionBy("_hash").orderBy(*keys)) - 1
    return contents.join(shared, "_hash", "left_semi").distinct().withColumn("_place", place)


def _named(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Replace the content columns ``keys`` of each part by its integer name."""
    places = _places(parts.select("_hash", *keys), keys)
    if places is None:
        return parts.withColumn("_place", F.lit(0)).drop(*keys)
    places = places.withColumnsRenamed({name: f"{name}_of" for name in ("_hash", "_place", *keys)})
    same = [F.col(name).eqNullSafe(F.col(f"{name}_of")) for name in ("_hash", *keys)]
    named = parts.join(places, same, "left")
    return named.select(*(c for c in parts.columns if c not in keys), F.coalesce("_place_of", F.lit(0)).alias("_place"))


def text_names(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = BLOCK_BYTES, hasher: Hasher = F.xxhash64
) -> DataFrame:
    """One collision-free name per text: ``(id, n_blocks, name_hash, name_place)``.

    Texts count as equal when they are identical after lower-casing A-Z; null is
    an empty text, which has one empty block. Rows that repeat an id with the
    same text give one row. ``hasher`` only spreads the sort; any function of the
    contents gives right names.
    """
    raw = F.col("_text").cast("binary")
    last = F.floor((F.greatest(F.octet_length("_text"), F.lit(1)) - 1) / block_bytes).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(raw, i * block_bytes + 1, F.lit(block_bytes)))
    parts = (
        docs.select(F.col(id_col).alias("_id"), ascii_lower(F.col(text_col)).alias("_text"))
        .select("_id", (last + 1).alias("_blocks"), F.posexplode(blocks).alias("_at", "_block"))
        .withColumn("_hash", hasher(F.col("_block")))
    )
    names = stored(_named(parts, ["_block"]), "block-names")
    width = names.agg(F.max("_blocks")).first()[0] or 1
    done = [names.filter("_blocks = 1")]
    names = names.filter("_blocks > 1")
    while width > 1:
        name = F.struct("_hash", "_place")
        left, right = (F.max(F.when(F.col("_at") % 2 == side, name)).alias(side_name) for side, side_name in ((0, "_left"), (1, "_right")))
        pairs = (
            names.groupBy("_id", "_blocks", F.floor(F.col("_at") / 2).cast("int").alias("_half"))
            .agg(left, right)
            .withColumnRenamed("_half", "_at")
            .withColumn("_hash", hasher(F.col("_left"), F.col("_right")))
        )
        names = stored(_named(pairs, ["_left", "_right"]), "pair-names")
        width = (width + 1) // 2
    done.append(names)
    columns = ["_id", "_blocks", "_hash", "_place"]
    whole = done[0].select(columns).unionByName(done[1].select(columns))
    return whole.toDF(id_col, "n_blocks", "name_hash", "name_place")


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``(id, keep_id, group_size)`` for every document: of equal texts the one with the largest id stays.

    Copies of one text are dealt over ``DEALS`` keys, each with a row of its own for the
    group's result, so a text repeated in a third of all rows is the work of many tasks.
    """
    name = ["n_blocks", "name_hash", "name_place"]
    dealt = [*name, "_deal"]
    named = text_names(docs, id_col, text_col, **options).withColumn("_deal", F.pmod(F.xxhash64(id_col), F.lit(DEALS)))
    deals = named.groupBy(*dealt).agg(F.max(id_col).alias("_keep"), F.count(F.lit(1)).alias("_size"))
    groups = deals.groupBy(*name).agg(F.max("_keep").alias("keep_id"), F.sum("_size").alias("group_size"), F.collect_list("_deal").alias("_deals"))
    results = groups.select(*name, F.explode("_deals").alias("_deal"), "keep_id", "group_size")
    return named.join(results, dealt).select(id_col, "keep_id", "group_size")


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those whose text another document with a larger id has; all columns stay."""
    copies = duplicate_groups(docs, id_col, text_col).filter(F.col(id_col) != F.col("keep_id"))
    return docs.join(copies.select(id_col), id_col, "left_anti").select(docs.columns)
