"""Read preparation: experiment files, filtering, statistics, segments, encodings.

Per-read work is expressed with JVM-side string and array functions; the only
Python is the heavy-hitter sketch's per-partition summary, which Spark runs
on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from helixframe.functions.sequence import pair_name
from helixframe.operators.ranking import global_rank

# '<i>.<m>.fq' or 't<i>.<m>.fq': mate m (1 or 2) of experiment i.
SAMPLE_FILE = r"^(t?)([0-9]+)\.([12])\.fq$"
SEGMENT_LENGTH = 25
MIN_READ_FOR_SEARCH = 16


def read_sample_files(reads: DataFrame) -> DataFrame:
    """Each experiment's mate files found by name, with their record counts."""
    files = reads.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    ok = F.col("file_name").rlike(SAMPLE_FILE)
    return files.filter(ok).select(
        "file_name",
        F.regexp_extract("file_name", SAMPLE_FILE, 2).cast("int").alias("sample_id"),
        F.regexp_extract("file_name", SAMPLE_FILE, 3).cast("int").alias("mate"),
        (F.regexp_extract("file_name", SAMPLE_FILE, 1) == "t").alias("prefixed"),
        "records",
    )


def _letter_count(seq_upper, letter: str):
    return F.length(seq_upper) - F.length(F.replace(seq_upper, F.lit(letter), F.lit("")))


def _exceeds_letter_share(seq_upper, share: float):
    """True when one character makes up more than ``share`` of the string.

    The counts of A, C, G, T and N decide it unless the other characters
    together could pass the share; only then is every character counted.
    """
    n = F.length(seq_upper)
    counts = [_letter_count(seq_upper, c) for c in "ACGTN"]
    others = n - sum(counts[1:], counts[0])
    limit = F.lit(share) * n
    return F.when(others > limit, _max_letter_share(seq_upper) > limit).otherwise(F.greatest(*counts) > limit)


def _max_letter_share(seq_upper):
    """Largest count of any single character in the string."""
    return F.aggregate(
        F.array_distinct(F.split(seq_upper, "")),
        F.lit(0),
        lambda acc, c: F.greatest(acc, F.length(seq_upper) - F.length(F.replace(seq_upper, c, F.lit("")))),
    )


def prep_reads_filter(reads: DataFrame, max_n_share: float = 0.1, max_letter_share: float = 0.9) -> DataFrame:
    """Mark empty, ambiguous (N >= 10%) and low-complexity (one letter > 90%) reads.

    Both mates get one ``read_id``: 1 + the smallest record number of a
    mate-1 record of the same experiment with that pair name. Reads with
    unequal sequence and quality lengths, and files that are not experiment
    mates, are left out.
    """
    r = reads.filter(F.length("seq") == F.length("qual")).filter(F.col("file_name").rlike(SAMPLE_FILE))
    r = r.select(
        "file_name",
        "record_no",
        F.regexp_extract("file_name", SAMPLE_FILE, 2).cast("int").alias("sample_id"),
        F.regexp_extract("file_name", SAMPLE_FILE, 3).cast("int").alias("mate"),
        pair_name(F.col("name")).alias("pair_name"),
        F.upper(F.col("seq")).alias("_u"),
    )
    n = F.length("_u")
    n_count = n - F.length(F.replace(F.col("_u"), F.lit("N"), F.lit("")))
    reason = (
        F.when(n == 0, F.lit("empty"))
        .when(n_count >= F.lit(max_n_share) * n, F.lit("ambiguous"))
        .when(_exceeds_letter_share(F.col("_u"), max_letter_share), F.lit("low_complexity"))
    )
    ids = r.filter(F.col("mate") == 1).groupBy("sample_id", "pair_name").agg(
        (F.min("record_no") + 1).alias("read_id")
    )
    return r.join(ids, ["sample_id", "pair_name"], "left").select(
        "file_name",
        "record_no",
        "sample_id",
        "mate",
        "pair_name",
        "read_id",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def kept_reads(reads: DataFrame, prepared: DataFrame) -> DataFrame:
    """Kept reads with an id, joined back to their upper-case sequence and quality.

    The read key is ``(sample_id, read_id, mate)``; repeated rows count once.
    """
    keep = prepared.filter(F.col("kept") & F.col("read_id").isNotNull()).select(
        "file_name", "record_no", "sample_id", "read_id", "mate"
    )
    seqs = reads.select("file_name", "record_no", F.upper(F.col("seq")).alias("seq"), "qual")
    joined = keep.join(seqs, ["file_name", "record_no"])
    return joined.groupBy("sample_id", "read_id", "mate").agg(
        F.min("seq").alias("seq"), F.min_by("qual", "seq").alias("qual")
    )


def segment_count(n, length: int = SEGMENT_LENGTH):
    """Segments of a read of length ``n``: ``n DIV L``, plus one for a long remainder."""
    return (F.floor(n / F.lit(length)) + F.when((n % F.lit(length)) >= min(length - 2, 20), 1).otherwise(0)).cast("int")


def read_stats_per_mate(prepared: DataFrame, reads: DataFrame, fail: bool = True) -> DataFrame:
    """Length range and input and kept counts per experiment and mate, with search modes.

    With ``fail``, a mate that keeps no read or whose longest kept read is
    under 16 bases fails the job.
    """
    lens = prepared.join(reads.select("file_name", "record_no", F.length("seq").alias("_len")), ["file_name", "record_no"])
    g = lens.groupBy("sample_id", "mate").agg(
        F.min(F.when(F.col("kept"), F.col("_len"))).cast("int").alias("min_len"),
        F.max(F.when(F.col("kept"), F.col("_len"))).cast("int").alias("max_len"),
        F.count(F.lit(1)).alias("in_count"),
        F.count_if(F.col("kept")).alias("out_count"),
    )
    seg = segment_count(F.col("max_len"))
    out = g.select(
        "sample_id",
        "mate",
        "min_len",
        "max_len",
        "in_count",
        "out_count",
        seg.alias("seg_count"),
        (seg > 1).alias("segment_search"),
        (seg < 3).alias("coverage_search"),
    )
    if fail:
        bad = (F.col("out_count") == 0) | (F.col("max_len") < MIN_READ_FOR_SEARCH)
        out = out.withColumn(
            "mate",
            F.when(bad, F.raise_error(F.lit("a mate keeps no read, or its longest kept read is under 16 bases")))
            .otherwise(F.col("mate")),
        )
    return out


def read_qc_report(reads: DataFrame, prepared: DataFrame) -> DataFrame:
    """Per file: preparation outcomes, mean quality, GC fraction and duplication."""
    base = reads.select(
        "file_name", "record_no", "seq", "qual", (F.length("seq") != F.length("qual")).alias("_bad")
    )
    decided = base.join(
        prepared.select("file_name", "record_no", "kept", "reason").dropDuplicates(["file_name", "record_no"]),
        ["file_name", "record_no"],
        "left",
    )
    u = F.upper(F.col("seq"))
    qual_sum = F.aggregate(F.transform(F.split(F.col("qual"), ""), lambda c: F.ascii(c) - 33), F.lit(0).cast("long"), lambda a, x: a + x)
    gc = F.length(u) - F.length(F.regexp_replace(u, "[GC]", ""))
    acgt = F.length(u) - F.length(F.regexp_replace(u, "[ACGT]", ""))
    kept = F.coalesce(F.col("kept"), F.lit(False))
    per_file = decided.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("_bad")).alias("bad_records"),
        F.count_if(kept).alias("kept"),
        F.count_if(F.col("reason") == "low_complexity").alias("low_complexity"),
        F.count_if(F.col("reason") == "ambiguous").alias("ambiguous"),
        F.count_if(F.col("reason") == "empty").alias("empty"),
        F.sum(F.when(kept, qual_sum)).alias("_qsum"),
        F.sum(F.when(kept, F.length("qual"))).alias("_qn"),
        F.sum(F.when(kept, gc)).alias("_gc"),
        F.sum(F.when(kept, acgt)).alias("_acgt"),
    )
    distinct = decided.filter(kept).select("file_name", u.alias("_u")).groupBy("file_name", "_u").count().groupBy(
        "file_name"
    ).agg(F.count(F.lit(1)).alias("_distinct"))
    out = per_file.join(distinct, "file_name", "left")
    return out.select(
        "file_name",
        "records",
        "bad_records",
        "kept",
        "low_complexity",
        "ambiguous",
        "empty",
        F.try_divide(F.col("_qsum").cast("double"), F.col("_qn").cast("double")).alias("mean_quality"),
        F.try_divide(F.col("_gc").cast("double"), F.col("_acgt").cast("double")).alias("gc_fraction"),
        F.when(F.col("kept") > 0, 1 - F.coalesce(F.col("_distinct"), F.lit(0)) / F.col("kept")).alias("duplicate_fraction"),
    )


def split_read_segments(reads: DataFrame, length: int = SEGMENT_LENGTH) -> DataFrame:
    """Cut reads into ``length``-base segments, the last one taking a short remainder."""
    r = reads.filter(F.length("seq") == F.length("qual")).withColumn("_n", F.length("seq")).withColumn(
        "seg_count", segment_count(F.col("_n"), length)
    )
    segs = r.filter(F.col("seg_count") > 0).select(
        "file_name", "record_no", "name", "seq", "qual", "_n", "seg_count",
        F.explode(F.sequence(F.lit(0), F.col("seg_count") - 1)).alias("seg_idx"),
    )
    off = F.col("seg_idx") * length
    seg_len = F.when(F.col("seg_idx") == F.col("seg_count") - 1, F.col("_n") - off).otherwise(F.lit(length))
    return segs.select(
        "file_name",
        "record_no",
        F.concat(
            F.regexp_extract("name", r"^(\S*)", 1), F.lit("|"), off.cast("string"), F.lit(":"),
            F.col("seg_idx").cast("string"), F.lit(":"), F.col("seg_count").cast("string"),
        ).alias("seg_name"),
        F.col("seg_idx").cast("int").alias("seg_idx"),
        "seg_count",
        off.cast("int").alias("seg_offset"),
        F.substring(F.col("seq"), off + 1, seg_len).alias("seq"),
        F.substring(F.col("qual"), off + 1, seg_len).alias("qual"),
    )


def _on_string(col_sql: str, body_sql: str):
    """Evaluate ``body_sql``, written over the string variable ``s``, on ``col_sql``."""
    return F.expr(f"element_at(transform(array({col_sql}), s -> {body_sql}), 1)")


def _base_code(x: str) -> str:
    return f"(instr('ACGT', {x}) - 1)"


def to_colour(col_sql: str):
    """Two-base colour encoding: first base kept, then per pair the XOR digit, '4' for non-ACGT."""
    a, b = _base_code("substring(s, i - 1, 1)"), _base_code("substring(s, i, 1)")
    body = (
        "concat(substring(s, 1, 1), array_join(transform(sequence(2, greatest(length(s), 2)), i -> "
        f"IF(i > length(s), '', IF({a} < 0 OR {b} < 0, '4', cast({a} ^ {b} AS STRING)))), ''))"
    )
    return _on_string(col_sql, body)


def from_colour(col_sql: str):
    """Decode colours to bases; a '4', '.', 'N' or non-base start makes the rest 'N'."""
    digit = "(instr('0123', substring(s, i, 1)) - 1)"
    first = "substring(s, 1, 1)"
    body = (
        "aggregate(sequence(2, greatest(length(s), 2)), "
        f"named_struct('p', {_base_code(first)}, 'out', IF({_base_code(first)} >= 0, {first}, IF(length(s) > 0, 'N', ''))), "
        "(acc, i) -> IF(i > length(s), acc, "
        f"IF(acc.p < 0 OR {digit} < 0, named_struct('p', -1, 'out', concat(acc.out, 'N')), "
        f"named_struct('p', acc.p ^ {digit}, 'out', concat(acc.out, substring('ACGT', (acc.p ^ {digit}) + 1, 1))))), "
        "acc -> acc.out)"
    )
    return _on_string(col_sql, body)


def convert_colorspace(reads: DataFrame) -> DataFrame:
    """Each read's upper-case sequence with its colour encoding and the decoding of that."""
    r = reads.select("file_name", "record_no", F.upper(F.col("seq")).alias("seq"))
    r = r.withColumn("colour", to_colour("seq"))
    return r.withColumn("decoded", from_colour("colour"))


def decode_qualities(df: DataFrame, encoding_col: str = "encoding", text_col: str = "text") -> DataFrame:
    """Phred+33 text from Phred+64, Solexa+64 or space-separated integer qualities."""
    phred64 = F.expr(f"array_join(transform(split({text_col}, ''), c -> char(ascii(c) - 31)), '')")
    integer = F.expr(
        f"array_join(transform(filter(split(trim({text_col}), ' +'), x -> length(x) > 0), x -> char(cast(x AS INT) + 33)), '')"
    )
    solexa = F.expr(
        f"array_join(transform(split({text_col}, ''), c -> "
        "char(cast(round(10 * log10(power(10, (ascii(c) - 64) / 10.0) + 1)) AS INT) + 33)), '')"
    )
    enc = F.col(encoding_col)
    return df.withColumn(
        "qual33",
        F.when(enc == "phred64", phred64).when(enc == "integer", integer).when(enc == "solexa", solexa),
    )


def attach_qualities(sequences: DataFrame, qualities: DataFrame, qual_suffix: str = ".qual") -> tuple[DataFrame, DataFrame]:
    """Join reads to qualities from the paired file by ordinal; quarantine disagreeing pairs.

    Returns ``(paired, quarantined)``; a pair is quarantined when the names
    differ or the sequence and quality lengths differ.
    """
    q = qualities.select(
        F.regexp_replace(F.col("file_name"), F.lit(qual_suffix.replace(".", "\\.") + "$"), F.lit("")).alias("file_name"),
        "ordinal",
        F.col("name").alias("_qname"),
        "qual",
    )
    j = sequences.join(q, ["file_name", "ordinal"], "left")
    ok = (F.col("name") == F.col("_qname")) & (F.length("seq") == F.length("qual"))
    ok = F.coalesce(ok, F.lit(False))
    cols = ["file_name", "ordinal", "name", "seq", "qual"]
    return j.filter(ok).select(*cols), j.filter(~ok).select(*cols, F.col("_qname").alias("qual_name"))


def number_reads(reads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number each file's records 1, 2, ... in record order; reject unequal lengths.

    Returns ``(numbered, rejected)``. Numbering is a range-partitioned rank per
    file, so a large file is spread over many tasks.
    """
    ok = F.length("seq") == F.length("qual")
    good = reads.filter(ok).select("file_name", "record_no", "name", "seq", "description", "qual")
    numbered = global_rank(good, [F.col("record_no").asc()], rank_col="read_id", group_cols=["file_name"])
    out = numbered.select("file_name", "read_id", "record_no", "name", "seq", "description", "qual")
    return out, reads.filter(~ok)


def approx_distinct_sequences(kept: DataFrame, rsd: float = 0.006) -> DataFrame:
    """Exact read counts and HyperLogLog++ distinct-sequence estimates per experiment and mate.

    ``rsd`` 0.006 puts a 2% relative error more than three standard errors away.
    """
    return kept.groupBy("sample_id", "mate").agg(
        F.count(F.lit(1)).alias("reads"),
        F.approx_count_distinct(F.upper(F.col("seq")), rsd).alias("est_distinct"),
    )


def kmer_words(kept: DataFrame, k: int = 20) -> DataFrame:
    """Every window of ``k`` characters made only of A, C, G, T (no reverse complement)."""
    u = F.upper(F.col("seq"))
    return kept.select("sample_id", u.alias("_u")).select(
        "sample_id",
        "_u",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("_u") - k + 1, F.lit(1)))).alias("_i"),
    ).select("sample_id", F.substring("_u", F.col("_i"), k).alias("kmer")).filter(
        F.col("kmer").rlike(f"^[ACGT]{{{k}}}$")
    )


def _word_counts(texts: pd.Series, k: int) -> pd.Series:
    """How often each window of ``k`` letters made only of A, C, G, T occurs in the texts (no reverse complement)."""
    letters = np.frombuffer("-".join(texts).encode("ascii", "replace"), np.uint8)
    if len(letters) < k:
        return pd.Series(dtype="int64")
    others = np.concatenate(([0], np.cumsum(~np.isin(letters, np.frombuffer(b"ACGT", np.uint8)))))
    windows = np.lib.stride_tricks.sliding_window_view(letters, k)[others[k:] == others[:-k]]
    words, counts = np.unique(windows.view(f"S{k}").ravel(), return_counts=True)
    return pd.Series(counts, words.astype(object))


def _misra_gries(k: int, counters: int):
    """Per-partition frequent-words summary of reads: Misra-Gries over batch frequency tables.

    The row without a word has the number of all words.
    """

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary: dict[int, pd.Series] = {}
        total: dict[int, int] = {}
        for batch in batches:
            for sample, texts in batch.groupby("sample_id")["seq"]:
                counts = _word_counts(texts, k)
                total[sample] = total.get(sample, 0) + int(counts.sum())
                if len(counts) > 4 * counters:
                    counts = _prune(counts, counters)
                cur = summary.get(sample)
                merged = counts if cur is None else cur.add(counts, fill_value=0)
                if len(merged) > 4 * counters:
                    merged = _prune(merged, counters)
                summary[sample] = merged
        for sample, cur in summary.items():
            cur = _prune(cur, counters)
            yield pd.DataFrame(
                {"sample_id": sample, "kmer": [None, *(word.decode() for word in cur.index)],
                 "est": [total[sample], *cur.astype("int64")]}
            )

    return summarise


def _prune(counts: pd.Series, counters: int) -> pd.Series:
    """Keep the ``counters`` largest, lowered by the next largest count (a Misra-Gries step)."""
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False)
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def approx_kmer_heavy_hitters(kept: DataFrame, k: int = 20, phi: float = 0.001, eps: float = 0.0005) -> DataFrame:
    """Frequent ``k``-base words per experiment from mergeable Misra-Gries summaries.

    Each task keeps at most ``1/eps`` counters per experiment; summaries are
    merged by summing and pruning again, which keeps every estimate within
    ``eps * W`` below the true count. Words whose estimate reaches
    ``(phi - eps) * W`` are reported, so every word of count ``>= phi * W`` is
    returned and none below ``(phi - eps) * W`` is.
    """
    counters = int(1 / eps) + 1
    texts = kept.select("sample_id", F.upper("seq").alias("seq")).filter(F.col("seq").isNotNull())
    parts = texts.mapInPandas(_misra_gries(k, counters), "sample_id int, kmer string, est long")
    merged = parts.groupBy("sample_id", "kmer").agg(F.sum("est").alias("est"))
    sample = Window.partitionBy("sample_id")
    merged = merged.withColumn("words", F.max(F.when(F.col("kmer").isNull(), F.col("est"))).over(sample)).filter(F.col("kmer").isNotNull())
    ranked = merged.withColumn("_r", F.row_number().over(sample.orderBy(F.col("est").desc())))
    ranked = ranked.withColumn("_cut", F.max(F.when(F.col("_r") == counters + 1, F.col("est"))).over(sample))
    est = F.col("est") - F.coalesce(F.col("_cut"), F.lit(0))
    return ranked.filter(F.col("_r") <= counters).select("sample_id", "kmer", est.cast("bigint").alias("est_count"), "words").filter(
        F.col("est_count") >= F.lit(phi - eps) * F.col("words")
    )


def profile_read_files(reads: DataFrame, fail_on_mixed: bool = True) -> DataFrame:
    """Per file: format, length range, short reads and malformed records, over every record.

    A file mixing records with and without qualities fails the job.
    """
    has_q = F.length("qual") > 0
    g = reads.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(has_q).alias("_with_q"),
        F.min(F.length("seq")).cast("int").alias("min_len"),
        F.max(F.length("seq")).cast("int").alias("max_len"),
        F.count_if(F.length("seq") < 20).alias("short_reads"),
        F.count_if(has_q & (F.length("seq") != F.length("qual"))).alias("bad_records"),
    )
    fmt = (
        F.when(F.col("_with_q") == F.col("records"), F.lit("fastq"))
        .when(F.col("_with_q") == 0, F.lit("fasta"))
        .otherwise(F.lit("mixed"))
    )
    if fail_on_mixed:
        fmt = F.when(fmt == "mixed", F.raise_error(F.concat(F.lit("mixed FASTA and FASTQ records in "), F.col("file_name")))).otherwise(fmt)
    return g.select("file_name", fmt.alias("format"), "records", "min_len", "max_len", "short_reads", "bad_records")


# Reference SQL (DuckDB) for the experiment-file listing and the file profile.
READ_SAMPLE_FILES_SQL = """
SELECT file_name,
       CAST(regexp_extract(file_name, '^(t?)([0-9]+)\\.([12])\\.fq$', 2) AS INTEGER) AS sample_id,
       CAST(regexp_extract(file_name, '^(t?)([0-9]+)\\.([12])\\.fq$', 3) AS INTEGER) AS mate,
       regexp_extract(file_name, '^(t?)([0-9]+)\\.([12])\\.fq$', 1) = 't' AS prefixed,
       count(*) AS records
FROM reads WHERE regexp_matches(file_name, '^(t?)([0-9]+)\\.([12])\\.fq$')
GROUP BY file_name
"""

PROFILE_READ_FILES_SQL = """
SELECT file_name,
       CASE WHEN count(*) FILTER (WHERE length(qual) > 0) = count(*) THEN 'fastq'
            WHEN count(*) FILTER (WHERE length(qual) > 0) = 0 THEN 'fasta' ELSE 'mixed' END AS format,
       count(*) AS records, CAST(min(length(seq)) AS INTEGER) AS min_len, CAST(max(length(seq)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE length(seq) < 20) AS short_reads,
       count(*) FILTER (WHERE length(qual) > 0 AND length(seq) <> length(qual)) AS bad_records
FROM reads GROUP BY file_name
"""
