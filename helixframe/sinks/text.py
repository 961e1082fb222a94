"""Text writers: SAM shards and exports, FASTQ, FASTA, tracks and matrices.

Writers never overwrite: an existing target fails the job. Ordered outputs
are written from range-partitioned, sorted frames, so part files are already
in order; :func:`merge_parts` concatenates them into one file by streaming
bytes inside the JVM (Hadoop file system API), one part at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from helixframe.operators.genome import program_line
from helixframe.sources.sam import sam_line


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, conf, p, p.getFileSystem(conf)


def ensure_absent(spark: SparkSession, path: str) -> None:
    """Fail when ``path`` exists: outputs are never overwritten."""
    _, _, p, fs = _fs(spark, path)
    if fs.exists(p):
        raise FileExistsError(f"output already exists: {path}")


def merge_parts(spark: SparkSession, folder: str, target: str) -> None:
    """Concatenate the ``part-*`` files of ``folder`` in name order into ``target``.

    Where storage can join files itself, as HDFS does, no data is copied and the parts are used up.
    """
    jvm, conf, src, fs = _fs(spark, folder)
    parts = sorted(
        (st.getPath() for st in fs.listStatus(src) if st.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    _, _, dst, dfs = _fs(spark, target)
    if len(parts) > 1 and dfs.getUri() == fs.getUri() and dfs.hasPathCapability(dst, "fs.capability.paths.concat"):
        rest = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts) - 1)
        for at, part in enumerate(parts[1:]):
            rest[at] = part
        dfs.rename(parts[0], dst)
        dfs.concat(dst, rest)
        return
    out = dfs.create(dst, False)
    try:
        for part in parts:
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()


def write_lines_in_order(df: DataFrame, order_col: str, folder: str, target: str | None = None) -> None:
    """Write ``line`` in ``order_col`` order as text parts, optionally merged into one file."""
    spark = df.sparkSession
    ensure_absent(spark, folder)
    if target:
        ensure_absent(spark, target)
    df.select(order_col, "line").orderBy(order_col).select("line").write.mode("errorifexists").text(folder)
    if target:
        merge_parts(spark, folder, target)


def write_binned_shards(records: DataFrame, binned: DataFrame, sam_header: DataFrame, out: str) -> None:
    """One folder of position-ordered SAM text per shard, plus ``header.sam`` once.

    ``binned`` is the output of the binned sort joined to the records' SAM
    lines (``shard, order_in_shard, line``). A shard's part files concatenate
    in name order into the shard's records in ascending position.
    """
    spark = records.sparkSession
    ensure_absent(spark, out)
    (
        binned.repartitionByRange("shard", "order_in_shard")
        .sortWithinPartitions("shard", "order_in_shard")
        .select("shard", "line")
        .write.partitionBy("shard")
        .text(os.path.join(out, "shards"))
    )
    write_lines_in_order(sam_header.select("line_no", "line"), "line_no", os.path.join(out, "_header"), os.path.join(out, "header.sam"))


def export_sam(lines: DataFrame, out_file: str, work_folder: str) -> None:
    """The export's lines (``rank, line``) as one SAM text file in rank order."""
    write_lines_in_order(lines, "rank", work_folder, out_file)


def write_fastq(reads: DataFrame, out: str, partition_by=("sample_id",), compression: str | None = None) -> None:
    """FASTQ text (``name, seq, qual``) per partition value, optionally compressed."""
    ensure_absent(reads.sparkSession, out)
    value = F.concat_ws("\n", F.concat(F.lit("@"), "name"), "seq", F.lit("+"), "qual").alias("value")
    if "rank" in reads.columns:
        # Range partitioning keeps a large group's records spread over tasks;
        # its part files concatenate in rank order.
        text = (
            reads.select(*partition_by, "rank", value)
            .repartitionByRange(*partition_by, "rank")
            .sortWithinPartitions(*partition_by, "rank")
            .drop("rank")
        )
    else:
        text = reads.select(*partition_by, value)
    writer = text.write.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(out)


def write_sam_per_sample(ranked: DataFrame, sam_header: DataFrame, out: str) -> None:
    """Per sample, the header lines first, then its records in ``rank`` order."""
    ensure_absent(ranked.sparkSession, out)
    samples = ranked.select("sample_id").distinct()
    head = samples.crossJoin(sam_header.select((F.col("line_no") - F.lit(1 << 40)).alias("rank"), "line"))
    both = ranked.select("sample_id", "rank", "line").unionByName(head.select("sample_id", "rank", "line"))
    (
        both.repartitionByRange("sample_id", "rank").sortWithinPartitions("sample_id", "rank")
        .select("sample_id", "line").write.partitionBy("sample_id").text(out)
    )


def write_tracks(tracks: DataFrame, out: str) -> None:
    """Tab-separated junction, insertion and deletion tracks, one folder per sample and kind."""
    ensure_absent(tracks.sparkSession, out)
    tracks.write.partitionBy("sample_id", "kind").option("sep", "\t").option("header", "true").csv(out)


def write_depth_tracks(runs: DataFrame, out: str) -> None:
    """Tab-separated ``contig, start, end, depth`` lines, a folder per sample whose parts concatenate in order."""
    ensure_absent(runs.sparkSession, out)
    order = ["sample_id", "contig", "start_pos"]
    lines = runs.repartitionByRange(*order).sortWithinPartitions(*order).select("sample_id", "contig", "start_pos", "end_pos", "depth")
    lines.write.partitionBy("sample_id").option("sep", "\t").csv(out)


def write_count_matrix(counts: DataFrame, out: str, value_col: str = "fragments") -> None:
    """Gene-by-experiment matrix text: a line per gene, a space-separated column per experiment."""
    ensure_absent(counts.sparkSession, out)
    samples = sorted(r.sample_id for r in counts.select("sample_id").distinct().collect())
    wide = counts.groupBy("gene_id").pivot("sample_id", samples).agg(F.first(value_col))
    line = F.concat_ws(" ", *[F.coalesce(F.col(str(s)).cast("string"), F.lit("0")) for s in samples])
    write_lines_in_order(wide.select(F.col("gene_id"), line.alias("line")), "gene_id", out)


def write_fasta(lines: DataFrame, out_file: str, work_folder: str) -> None:
    """FASTA lines (``line_idx, line``) as one text file."""
    write_lines_in_order(lines.select("line_idx", "line"), "line_idx", work_folder, out_file)


def write_sam_header(header_lines: DataFrame, out_file: str, work_folder: str, program: str, command: str) -> None:
    """Header lines followed by one ``@PG`` line naming the program and command."""
    spark = header_lines.sparkSession
    n = header_lines.count()
    pg = spark.createDataFrame([(n, program_line(program, command))], "line_idx int, line string")
    write_lines_in_order(header_lines.select("line_idx", "line").unionByName(pg), "line_idx", work_folder, out_file)


def store_table(df: DataFrame, path: str, compression: str | None = None, partition_by=()) -> None:
    """Store a table as Parquet; an existing target fails the job."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


__all__ = [
    "export_sam", "merge_parts", "sam_line", "store_table", "write_binned_shards", "write_count_matrix", "write_depth_tracks",
    "write_fasta", "write_fastq", "write_sam_header", "write_sam_per_sample", "write_tracks",
]
