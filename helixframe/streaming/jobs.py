"""Structured Streaming jobs: read ingestion and a live alignment summary.

Both survive restarts: every query has its own checkpoint folder, sinks are
exactly-once (file sinks, or snapshots written per batch id so a replayed
batch rewrites the same folder), and state (seen rows, seen read names,
per-contig counts) lives in the state store under the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from helixframe.functions.sequence import flag_set, row_fingerprint
from helixframe.operators.reads import number_reads

READS_SCHEMA = "file_name string, record_no bigint, name string, seq string, description string, qual string"
ALIGNMENTS_SCHEMA = (
    "sample_id int, qname string, flag int, rname string, pos bigint, mapq int, cigar string, rnext string, "
    "pnext bigint, tlen bigint, seq string, qual string, tags array<string>"
)


def _writer(stream: DataFrame, checkpoint: str, available_now: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")


# ---------------------------------------------------------------- read ingestion


def start_read_ingestion(
    spark: SparkSession,
    source_dir: str,
    store_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Append arriving read records to the stored read table; quarantine malformed ones.

    ``store_dir`` receives ``records/``, ``rejected/`` and the checkpoints.
    The file sinks commit each batch once, so a restart neither loses nor
    repeats a record.
    """
    reader = spark.readStream.schema(READS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)
    ok = F.length("seq") == F.length("qual")
    queries = []
    for name, cond in (("records", ok), ("rejected", ~ok)):
        q = _writer(src.filter(cond), os.path.join(store_dir, "_checkpoints", name), available_now)
        queries.append(q.format("parquet").option("path", os.path.join(store_dir, name)).start())
    return queries


def stored_reads(spark: SparkSession, store_dir: str) -> DataFrame:
    """The ingested reads numbered 1.. per file in record order."""
    records = spark.read.schema(READS_SCHEMA).parquet(os.path.join(store_dir, "records"))
    numbered, _ = number_reads(records)
    return numbered


# ---------------------------------------------------------------- alignment summary


def _snapshot_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id:012d}"))

    return write


def start_alignment_summary(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Keep the per-experiment summary's state current as alignment files arrive.

    Three stateful queries: per (sample, contig) additive counts; distinct
    rows (``dropDuplicates`` on a 128-bit row fingerprint) counted per sample; distinct
    read names counted per sample. Each writes a complete snapshot per batch.
    """
    reader = spark.readStream.schema(ALIGNMENTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    src = reader.parquet(source_dir)
    per_contig = src.groupBy("sample_id", "rname").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flag_set(F.col("flag"), 4)).alias("flagged_unmapped"),
        F.count_if(flag_set(F.col("flag"), 256)).alias("secondary"),
        F.count_if((F.col("rname") != "*") & F.coalesce(F.col("cigar").rlike("[0-9]+N"), F.lit(False))).alias("spliced"),
    )
    # State keeps a 128-bit fingerprint per distinct row, not the row itself.
    distinct_rows = (
        src.select("sample_id", *row_fingerprint(src)).dropDuplicates(["sample_id", "_h1", "_h2"])
        .groupBy("sample_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    )
    reads = src.dropDuplicates(["sample_id", "qname"]).groupBy("sample_id").agg(F.count(F.lit(1)).alias("reads"))
    queries = []
    for name, df in (("per_contig", per_contig), ("distinct_rows", distinct_rows), ("reads", reads)):
        q = _writer(df, os.path.join(state_dir, "_checkpoints", name), available_now).outputMode("complete")
        queries.append(q.foreachBatch(_snapshot_sink(os.path.join(state_dir, name))).start())
    return queries


def _latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete snapshot under ``path``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    done = [
        st.getPath().toString()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    return spark.read.parquet(max(done))


def summary_from_state(spark: SparkSession, state_dir: str, seq_dict: DataFrame) -> DataFrame:
    """The alignment summary computed from the streaming state snapshots."""
    per = _latest(spark, os.path.join(state_dir, "per_contig"))
    distinct_rows = _latest(spark, os.path.join(state_dir, "distinct_rows"))
    reads = _latest(spark, os.path.join(state_dir, "reads"))
    known = seq_dict.select(F.col("contig").alias("rname"), F.lit(True).alias("_known"))
    per = per.join(known, "rname", "left")
    top = Window.partitionBy("sample_id").orderBy(F.col("records").desc(), F.col("rname").asc())
    busiest = per.filter(F.col("rname") != "*").withColumn("_k", F.row_number().over(top)).filter("_k = 1").select(
        "sample_id", F.col("rname").alias("top_contig"), F.col("records").alias("_top_n")
    )
    totals = per.groupBy("sample_id").agg(
        F.sum("records").alias("records"),
        F.sum(F.when(F.col("rname") == "*", F.col("records")).otherwise(0)).alias("unmapped"),
        F.sum("flagged_unmapped").alias("flagged_unmapped"),
        F.sum("secondary").alias("secondary"),
        F.sum("spliced").alias("spliced"),
        F.sum(F.when((F.col("rname") != "*") & F.col("_known").isNull(), F.col("records")).otherwise(0)).alias("off_header"),
    )
    out = totals.join(distinct_rows, "sample_id").join(reads, "sample_id").join(busiest, "sample_id", "left")
    return out.select(
        F.col("sample_id").cast("int"),
        F.col("records").cast("bigint"),
        F.col("unmapped").cast("bigint"),
        F.col("flagged_unmapped").cast("bigint"),
        F.col("secondary").cast("bigint"),
        F.col("spliced").cast("bigint"),
        (F.col("records") - F.col("distinct_rows")).cast("bigint").alias("repeated"),
        F.col("off_header").cast("bigint"),
        F.col("reads").cast("bigint"),
        "top_contig",
        (F.col("_top_n") / F.col("records")).alias("top_share"),
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising on failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(str(q.exception()))
