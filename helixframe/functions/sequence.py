"""Nucleotide sequence expressions: reverse complement, base checks, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Watson-Crick complement of upper- and lower-case bases; other characters
# are left unchanged by translate().
COMPLEMENT_FROM = "ACGTacgt"
COMPLEMENT_TO = "TGCAtgca"


def reverse_complement(seq: Column) -> Column:
    """Reverse complement, case kept, non-ACGT characters unchanged."""
    return F.reverse(F.translate(seq, COMPLEMENT_FROM, COMPLEMENT_TO))


def flag_set(flag: Column, bit: int) -> Column:
    """True when SAM FLAG bit ``bit`` (a power of two) is set."""
    return (flag.bitwiseAND(F.lit(bit))) != 0


def first_token(text: Column) -> Column:
    """Text up to the first white space."""
    return F.regexp_extract(text, r"^(\S*)", 1)


def pair_name(name: Column) -> Column:
    """Read name up to its first white space, without a trailing /1 or /2."""
    return F.regexp_replace(first_token(name), r"/[12]$", "")


def base_count(seq: Column, letter: str) -> Column:
    """How many times ``letter`` occurs in ``seq`` (case-sensitive)."""
    return F.length(seq) - F.length(F.regexp_replace(seq, letter, ""))


def row_fingerprint(df, cols=None):
    """Two independent 64-bit hashes of a row's columns (128 bits in all).

    Counting distinct fingerprints counts distinct rows while shuffling 16
    bytes per row instead of the row itself; two different rows collide with
    probability about n^2 / 2^129 (under 1e-14 for a trillion rows).
    """
    cols = list(cols or df.columns)
    # Hashes skip NULL inputs, so which columns are NULL is hashed explicitly.
    nulls = F.array(*[F.col(c).isNull() for c in cols])
    first = F.xxhash64(nulls, *[F.col(c) for c in cols])
    second = F.xxhash64(F.lit("row-fingerprint"), nulls, *[F.col(c) for c in reversed(cols)])
    return first.alias("_h1"), second.alias("_h2")
