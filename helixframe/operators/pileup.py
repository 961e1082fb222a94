"""What aligned reads show at each genome base: variant calls and the true error rates of base qualities.

Aligned blocks are cut at the edges of short genome tiles and joined with them, so
the reads over one place meet in one task, which compares and counts whole
batches of bases at once. Only counts leave the task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helixframe.functions.cigar import ALIGNED_OPS, READ_OPS, cigar_ok, with_cigar_walk
from helixframe.functions.sequence import flag_set, row_fingerprint
from helixframe.operators.align import FINE_TILE, fine_tiles

BASES = np.frombuffer(b"ACGT", np.uint8)
UNMAPPED, REVERSE, SECOND_MATE, SECONDARY, SUPPLEMENTARY = 4, 16, 128, 256, 2048


def base_observations(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """Stretches of aligned bases beside the genome's: ``sample_id, contig, start, reference, bases, quals, flag, read_at, read_length``.

    Repeated rows count once; unmapped, secondary and supplementary records, and those
    whose CIGAR doesn't fit their bases and qualities, don't count. ``read_at`` is where in ``seq`` the stretch begins.
    """
    usable = cigar_ok(F.col("cigar")) & (F.col("rname") != "*") & ~flag_set(F.col("flag"), UNMAPPED | SECONDARY | SUPPLEMENTARY)
    rows = alignments.select("sample_id", "flag", "rname", "pos", "cigar", "seq", "qual", *row_fingerprint(alignments)).filter(usable).dropDuplicates(["_h1", "_h2"])
    fits = F.expr(f"aggregate(filter(walk, w -> w.op IN {READ_OPS}), 0L, (total, w) -> total + w.len)")
    rows = with_cigar_walk(rows).filter((fits == F.length("seq")) & (fits == F.length("qual")))
    found = beside_genome(rows.withColumn("read_length", F.length("seq")), genome, ("sample_id", "flag", "read_length"), {"seq": "bases", "qual": "quals"})
    found = found.filter(F.length("reference") == F.length("bases"))
    return found.select("sample_id", "contig", "start", "reference", "bases", "quals", "flag", "read_at", "read_length")


def beside_genome(rows: DataFrame, genome: DataFrame, keep: tuple[str, ...], texts: dict[str, str]) -> DataFrame:
    """Aligned stretches of records with a CIGAR ``walk``, cut at the edges of genome tiles, beside the ``reference`` bases there.

    ``texts`` names the columns to cut alike and what to call the pieces. ``start`` is the stretch's place on the contig, ``read_at`` that in the read.
    """
    blocks = rows.select(
        *keep, *texts, F.col("rname").alias("contig"), F.explode(F.expr(f"filter(walk, w -> w.op IN {ALIGNED_OPS} AND w.len > 0)")).alias("w"), "pos"
    ).withColumn("first", F.col("pos") - 1 + F.col("w.ref_off"))
    last = F.col("first") + F.col("w.len") - 1
    cut = blocks.withColumn("tile", F.explode(F.sequence(F.floor(F.col("first") / FINE_TILE), F.floor(last / FINE_TILE)))).withColumn("tile_start", F.col("tile") * F.lit(FINE_TILE))
    start, end = F.greatest("first", "tile_start"), F.least(last + 1, F.col("tile_start") + FINE_TILE)
    read_at = (F.col("w.read_off") + F.col("start") - F.col("first")).cast("int")
    cut = cut.withColumn("start", start).withColumn("size", (end - start).cast("int")).withColumn("read_at", read_at).select(
        *keep, "contig", "tile_start", "start", "size", "read_at", *(F.substring(name, F.col("read_at") + 1, F.col("size")).alias(out) for name, out in texts.items())
    )
    reference = F.expr("cast(substring(ext, cast(start - tile_start + 1 AS INT), size) AS STRING)")
    return cut.join(fine_tiles(genome, 0), ["contig", "tile_start"]).withColumn("reference", reference).drop("tile_start", "size")


def _compared(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Per observed base A, C, G or T on such a genome base, with a quality: its row, offset, genome base, own base and quality."""
    sizes = np.array([len(text) for text in batch.column("reference").to_pylist()])
    reference, bases, quals = (np.frombuffer("".join(batch.column(name).to_pylist()).encode("latin-1", "replace"), np.uint8) for name in ("reference", "bases", "quals"))
    reference, bases = (np.searchsorted(BASES, text & 0xDF) * np.isin(text & 0xDF, BASES) - ~np.isin(text & 0xDF, BASES) for text in (reference, bases))
    row = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    known = (reference >= 0) & (bases >= 0) & (quals > 33)
    return row[known], offset[known], reference[known], bases[known], quals[known].astype(int) - 33


def _group_numbers(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """A number for every row's combination of values, and one row that shows each."""
    codes = np.stack([column.dictionary_encode().indices.to_numpy() for column in columns])
    _, shown, numbers = np.unique(codes, axis=1, return_index=True, return_inverse=True)
    return numbers.ravel(), shown


def count_bases(observations: DataFrame) -> DataFrame:
    """Observed bases by place: ``sample_id, contig, pos, ref, base, n``, and the sum of log likelihoods if no, half or all copies have the base.

    Those are ``log_none, log_half, log_all``, by the chance of an error that the qualities state.
    """
    error = 10 ** (-np.arange(256) / 10)
    with np.errstate(divide="ignore"):
        logs = [np.log10(chance) for chance in (error / 3, (1 - error + error / 3) / 2, 1 - error)]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, offset, reference, bases, quals = _compared(batch)
            group, shown = _group_numbers([batch.column("sample_id"), batch.column("contig")])
            at = batch.column("start").to_numpy()[row] + offset
            span = int(at.max(initial=0)) + 1
            keys, inverse, n = np.unique(((group[row] * span + at) * 4 + reference) * 4 + bases, return_inverse=True, return_counts=True)
            rows = pa.array(shown[keys // 16 // span])
            letters = np.array(list("ACGT"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("sample_id").take(rows), batch.column("contig").take(rows), pa.array(keys // 16 % span), pa.array(letters[keys // 4 % 4].tolist(), pa.string()),
                    pa.array(letters[keys % 4].tolist(), pa.string()), pa.array(n), *(pa.array(np.bincount(inverse, log[quals], len(keys))) for log in logs),
                ],
                names=["sample_id", "contig", "pos", "ref", "base", "n", "log_none", "log_half", "log_all"],
            )

    place = "sample_id int, contig string, pos long, ref string, base string"
    counted = observations.select("sample_id", "contig", "start", "reference", "bases", "quals").mapInArrow(count, f"{place}, n long, log_none double, log_half double, log_all double")
    return counted.groupBy("sample_id", "contig", "pos", "ref", "base").agg(*(F.sum(name).alias(name) for name in ("n", "log_none", "log_half", "log_all")))


def call_variants(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """Single-base variants of every experiment, with the likeliest of no, one or two copies as ``genotype``.

    Likelihoods take the bases that equal the genome's or the variant's, each wrong with the chance its
    quality states. ``quality`` is how much likelier the genotype is than no copy, in tenths of a power of ten;
    ``depth`` counts all observed bases. Places without a likelier genotype give no row.
    """
    counts = count_bases(base_observations(alignments, genome))
    seen = F.struct("base", "n", "log_none", "log_half", "log_all")
    same = F.col("base") == F.col("ref")
    places = counts.groupBy("sample_id", "contig", "pos", "ref").agg(F.sum("n").alias("depth"), F.max(F.when(same, seen)).alias("r"), F.collect_list(F.when(~same, seen)).alias("others"))
    found = places.select("*", F.explode("others").alias("a"))

    def likelihood(of_reference: str, of_variant: str) -> Column:
        return F.coalesce(F.col(f"r.{of_reference}"), F.lit(0.0)) + F.col(f"a.{of_variant}")

    none, one, two = likelihood("log_all", "log_none"), likelihood("log_half", "log_half"), likelihood("log_none", "log_all")
    genotype = F.when((none >= one) & (none >= two), 0).when(one >= two, 1).otherwise(2)
    return found.select(
        "sample_id", "contig", "pos", "ref", F.col("a.base").alias("alt"), F.coalesce("r.n", F.lit(0)).cast("long").alias("n_ref"), F.col("a.n").alias("n_alt"), "depth",
        genotype.alias("genotype"), (10 * (F.greatest(one, two) - none)).alias("quality"),
    ).filter("genotype > 0")


def recalibrated_qualities(alignments: DataFrame, genome: DataFrame) -> DataFrame:
    """The quality that bases earn by their real errors, by experiment, mate, sequencing cycle and stated quality.

    An error is a base other than the genome's. ``new_quality`` adds to the experiment's quality how
    much better the stated quality and the cycle are than that, each from all its bases.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, offset, reference, bases, quals = _compared(batch)
            group, shown = _group_numbers([batch.column("sample_id")])
            flag, read_at, length = (batch.column(name).to_numpy()[row] for name in ("flag", "read_at", "read_length"))
            place = read_at + offset
            cycle = np.where(flag & REVERSE, length - place, place + 1).astype(np.int64)
            second = (flag & SECOND_MATE > 0).astype(np.int64)
            span = int(cycle.max(initial=0)) + 1
            keys, inverse, n = np.unique(((group[row] * 2 + second) * span + cycle) * 256 + quals, return_inverse=True, return_counts=True)
            errors = np.bincount(inverse, reference != bases, len(keys)).astype(np.int64)
            columns = [keys // 256 // span % 2 + 1, keys // 256 % span, keys % 256]
            yield pa.RecordBatch.from_arrays(
                [batch.column("sample_id").take(pa.array(shown[keys // 512 // span])), *(pa.array(column.astype(np.int32)) for column in columns), pa.array(n), pa.array(errors)],
                names=["sample_id", "mate", "cycle", "quality", "observations", "errors"],
            )

    groups = base_observations(alignments, genome).mapInArrow(count, "sample_id int, mate int, cycle int, quality int, observations long, errors long")
    groups = groups.groupBy("sample_id", "mate", "cycle", "quality").agg(F.sum("observations").alias("observations"), F.sum("errors").alias("errors"))

    def earned(keys: list[str], name: str) -> DataFrame:
        return groups.groupBy(*keys).agg((-10 * F.log10((F.sum("errors") + 1) / (F.sum("observations") + 2))).alias(name))

    by_quality, by_cycle, by_sample = ["sample_id", "quality"], ["sample_id", "mate", "cycle"], ["sample_id"]
    joined = groups.join(earned(by_quality, "_q"), by_quality).join(earned(by_cycle, "_c"), by_cycle).join(earned(by_sample, "_s"), by_sample)
    return joined.select("sample_id", "mate", "cycle", "quality", "observations", "errors", (F.col("_q") + F.col("_c") - F.col("_s")).alias("new_quality"))


def with_new_qualities(alignments: DataFrame, recalibrated: DataFrame) -> DataFrame:
    """All alignments with their qualities replaced by the rounded new ones; characters without one stay."""
    tables = recalibrated.withColumn("to", F.greatest(F.lit(0), F.least(F.lit(93), F.round("new_quality").cast("int"))))
    tables = tables.groupBy("sample_id", "mate").agg(F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "cycle", "quality"), F.char(F.col("to") + 33)))).alias("_new"))
    mate = F.when(flag_set(F.col("flag"), SECOND_MATE), 2).otherwise(1)
    new = F.expr(
        "array_join(transform(sequence(0, length(qual) - 1), i -> coalesce(try_element_at(_new, concat("
        f"IF(flag & {REVERSE} <> 0, length(qual) - i, i + 1), ':', ascii(substring(qual, i + 1, 1)) - 33)), substring(qual, i + 1, 1))), '')"
    )
    joined = alignments.withColumn("mate", mate).join(tables, ["sample_id", "mate"], "left")
    return joined.withColumn("qual", F.when((F.length("qual") > 0) & (F.col("qual") != "*"), new).otherwise(F.col("qual"))).select(alignments.columns)
