"""Checks of stored alignments against the header, the genome and their mates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from helixframe.functions.cigar import READ_OPS, cigar_ok, cigar_ops, ref_length, with_cigar_walk
from helixframe.functions.sequence import flag_set, row_fingerprint
from helixframe.operators.joins import broadcast_if_small
from helixframe.operators.pileup import SECONDARY, SUPPLEMENTARY, UNMAPPED, beside_genome
from helixframe.operators.records import tag_value

PAIRED, FIRST_MATE, SECOND_MATE = 1, 64, 128


def _differing_bases(rows: DataFrame, genome: DataFrame) -> DataFrame:
    """``_h1, _h2, _differing``: aligned bases unlike the genome's, for the records that have any."""
    once = with_cigar_walk(rows.dropDuplicates(["_h1", "_h2"]))
    pieces = beside_genome(once, genome, ("_h1", "_h2"), {"seq": "bases"})
    pieces = pieces.select("_h1", "_h2", F.upper("bases").alias("bases"), F.upper("reference").alias("reference")).filter("bases <> reference")
    differing = F.expr("size(filter(zip_with(split(bases, ''), split(reference, ''), (b, r) -> b <> r), d -> d))")
    return pieces.groupBy("_h1", "_h2").agg(F.sum(differing).alias("_differing"))


def faulty_alignments(alignments: DataFrame, seq_dict: DataFrame, genome: DataFrame) -> DataFrame:
    """The faulty records, all columns kept, with the list of their ``problems``:

    * ``unknown_contig``: the header doesn't list the contig;
    * ``bad_quality``: bases and qualities differ in number;
    * ``lost_mate``: a primary record of a pair whose other mate has none;
    * ``bad_cigar``: the CIGAR doesn't parse or doesn't fit the bases;
    * ``outside_contig``: the record begins or ends outside its contig;
    * ``wrong_edits``: the ``NM`` tag isn't the number of inserted, deleted and differing bases. Only
      records without another problem of their own are compared with the genome.

    Only the first three apply to unmapped records.
    """
    flag = F.col("flag")
    in_pair = flag_set(flag, PAIRED) & ~flag_set(flag, SECONDARY | SUPPLEMENTARY)
    mates = alignments.filter(in_pair).groupBy("sample_id", "qname").agg(F.bit_or("flag").alias("_mates"))
    alone = mates.filter(F.col("_mates").bitwiseAND(FIRST_MATE | SECOND_MATE) != FIRST_MATE | SECOND_MATE)
    other = F.when(flag_set(flag, FIRST_MATE), SECOND_MATE).otherwise(FIRST_MATE)

    header = broadcast_if_small(seq_dict.select(F.col("contig").alias("rname"), F.lit(True).alias("_listed"), F.col("length").alias("_length")))
    known = broadcast_if_small(genome.select(F.col("contig").alias("rname"), F.lit(True).alias("_known")).distinct())
    rows = alignments.select("*", *row_fingerprint(alignments), cigar_ops(F.col("cigar")).alias("_ops"))
    rows = rows.join(alone, ["sample_id", "qname"], "left").join(header, "rname", "left").join(known, "rname", "left")

    has_bases, parses = F.col("seq") != "*", cigar_ok(F.col("cigar"))
    placed = ~flag_set(flag, UNMAPPED) & (F.col("rname") != "*")
    read_length = F.expr(f"aggregate(filter(_ops, o -> o.op IN {READ_OPS}), 0L, (total, o) -> total + o.len)")
    beyond = parses & (F.col("pos") - 1 + ref_length(F.col("_ops")) > F.col("_length"))
    own = {
        "unknown_contig": (F.col("rname") != "*") & F.col("_listed").isNull(),
        "bad_quality": has_bases & (F.col("qual") != "*") & (F.length("seq") != F.length("qual")),
        "bad_cigar": placed & (~parses | (has_bases & (F.length("seq") != read_length))),
        "outside_contig": placed & ((F.col("pos") < 1) | F.coalesce(beyond, F.lit(False))),
    }
    lost = in_pair & F.col("_mates").isNotNull() & (F.col("_mates").bitwiseAND(other) == 0)
    rows = rows.withColumn("_own", F.array_compact(F.array(*(F.when(fault, name) for name, fault in own.items()))))
    rows = rows.withColumns({"_lost": lost, "_stated": tag_value(F.col("tags"), "NM:i:").try_cast("long")})
    rows = rows.withColumn("_compared", placed & has_bases & F.col("_known").isNotNull() & F.col("_stated").isNotNull() & (F.size("_own") == 0))

    compared = rows.filter("_compared").select("_h1", "_h2", "rname", "pos", "cigar", "seq")
    rows = rows.join(_differing_bases(compared, genome), ["_h1", "_h2"], "left")
    gaps = F.expr("aggregate(filter(_ops, o -> o.op IN ('I', 'D')), 0L, (total, o) -> total + o.len)")
    wrong = F.col("_compared") & (gaps + F.coalesce("_differing", F.lit(0)) != F.col("_stated"))
    more = F.array_compact(F.array(F.when(F.col("_lost"), "lost_mate"), F.when(wrong, "wrong_edits")))
    return rows.withColumn("problems", F.concat("_own", more)).filter(F.size("problems") > 0).select(*alignments.columns, "problems")


def count_problems(faulty: DataFrame) -> DataFrame:
    """Faulty records by experiment and problem; a record counts for each of its problems."""
    return faulty.select("sample_id", F.explode("problems").alias("problem")).groupBy("sample_id", "problem").agg(F.count(F.lit(1)).alias("records"))
