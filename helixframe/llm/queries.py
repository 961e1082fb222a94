"""Corpus jobs over a data folder: each takes ``(spark, data_dir)`` and returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.llm import bit_sliced, block_naming, decontamination, html_text, packing, quality, secrets_scan, simhash, token_records, url_filter, warc, whitening
from helixframe.llm.text import ascii_lower
from helixframe.sources.tables import load

#: Hosts and path starts that are decided without the classifier.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts, with the SHA-256 of the normalised text."""
    docs = load(spark, data_dir, "documents")
    groups = block_naming.duplicate_groups(docs)
    digests = docs.select("doc_id", F.sha2(ascii_lower(F.col("text")).cast("binary"), 256).alias("text_sha256"))
    return digests.join(groups, "doc_id").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def binary_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as binary records and describe each record as read back."""
    files = token_records.write_token_records(load(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    records = token_records.read_token_records(spark, files)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return records.select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    length = (F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select("doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe each record as read back."""
    records = warc.read_archives(spark, warc.write_archives(load(spark, data_dir, "pages")))
    ids = F.col("record_id").cast("long").alias("page_id")
    return records.select(ids, "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of every document, and whether it stays."""
    docs = load(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.fit_quality(docs, load(spark, data_dir, "labels")))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark text, with the overlap."""
    return decontamination.benchmark_overlaps(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = load(spark, data_dir, "pages")
    texts = html_text.extract_main_text(pages, html_text.fit_weights(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl or keep every page, by its url alone."""
    return url_filter.judge_urls(load(spark, data_dir, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secrets_scan.find_secrets(load(spark, data_dir, "documents"))
    by_pattern = F.filter("spans", lambda span: span["kind"] != "format")
    listed = [F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",") for spans in (by_pattern, F.col("spans"))]
    kinds = F.transform("spans", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(listed[0].cast("binary"), 256).alias("base_sha256"), listed[1].alias("spans"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on up to 32 uncorrelated components of equal variance, one row each."""
    vectors = load(spark, data_dir, "embeddings")
    fitted = whitening.fit_whitening(vectors, scale=64, offset=1_000_000)
    shares = F.array(*(F.lit(float(variance / fitted.total_variance)) for variance in fitted.variances)).cast("array<double>")
    rows = whitening.whiten(vectors, fitted).select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(whitening.identity_error(vectors, fitted)).alias("identity_error"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the largest inner product for every fiftieth one."""
    vectors = load(spark, data_dir, "embeddings")
    return bit_sliced.top_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)
