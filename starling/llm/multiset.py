"""Document fingerprints that add up: one wide vector per paragraph, summed lane by lane modulo powers of two.

The order of paragraphs does not matter, and a paragraph is added to or taken
from a fingerprint without reading the rest of the document. The first lanes
hash whole paragraphs and tell texts apart. The others sum a random sign for
each word sequence of a paragraph, so the distance between two fingerprints
estimates how many word sequences two texts do not share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT_HASHES = 2  # two lanes each
SIGN_HASHES = 2  # 64 lanes each
EXACT_LANES, SIGN_LANES = 2 * EXACT_HASHES, 64 * SIGN_HASHES
EXACT_BITS, SIGN_BITS = 32, 16
LONG_WORD = 32  # longer words are cut, so a text without blanks has parts too
HALF = (1 << 32) - 1
ENDS = (1 << 32) + 1


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def fingerprint_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row (``key``, ``fingerprint`` array of long) for each distinct ``key``.

    Paragraphs end at line feeds and words at spaces; empty ones count. A null
    text is empty. Rows with the same key are paragraphs of one document. The
    last word sequences of a paragraph are shorter than ``shingle``, so short
    texts have some too.
    """
    lines = docs.select(docs[key].alias("key"), F.explode(F.split(F.coalesce(docs[text], F.lit("")), "\n")).alias("line"))
    cut = F.regexp_replace("line", f"([^ ]{{{LONG_WORD}}})(?=[^ ])", "$1 ")
    words = F.split(F.when(F.col("line").rlike(f"[^ ]{{{LONG_WORD + 1}}}"), cut).otherwise(F.col("line")), " ")
    lines = lines.select("key", "line", words.alias("words"))
    names = [f"w{i}" for i in range(shingle)]
    later = (F.slice("words", i + 1, F.size("words")) for i in range(1, shingle))
    # The paragraph itself goes with its first word sequence.
    parts = lines.select("key", F.inline(F.arrays_zip("words", *later, F.array("line"))).alias(*names, "whole"))
    parts = parts.select("key", *(F.xxhash64(F.lit(-1 - i), *names).alias(f"s{i}") for i in range(SIGN_HASHES)), *(
        F.when(F.col("whole").isNotNull(), F.xxhash64(F.lit(i), "whole")).alias(f"h{i}") for i in range(EXACT_HASHES)))

    # Two lanes fit a sum: one in its lower and one in its upper half.
    exact = [F.sum(p) for i in range(EXACT_HASHES) for p in (F.col(f"h{i}").bitwiseAND(_long(HALF)), F.shiftrightunsigned(f"h{i}", 32))]
    ones = [F.sum(F.shiftrightunsigned(f"s{i}", j).bitwiseAND(_long(ENDS))) for i in range(SIGN_HASHES) for j in range(32)]
    sums = parts.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.array(*exact).alias("exact"), F.array(*ones).alias("ones"))
    signed = lambda count: (2 * count - F.col("n")).bitwiseAND(_long((1 << SIGN_BITS) - 1))
    lanes = F.concat(F.transform("exact", lambda x: x.bitwiseAND(_long(HALF))),
                     F.transform("ones", lambda x: signed(x.bitwiseAND(_long(HALF)))),
                     F.transform("ones", lambda x: signed(F.shiftrightunsigned(x, 32))))
    return sums.select(F.col("key").alias(key), lanes.alias("fingerprint"))


def _lanewise(a: Column, b: Column, combine: Callable[[Column, Column], Column]) -> Column:
    lanes = F.zip_with(a, b, combine)
    return F.transform(lanes, lambda x, i: x.bitwiseAND(F.when(i < EXACT_LANES, _long(HALF)).otherwise(_long((1 << SIGN_BITS) - 1))))


def insert_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a document after paragraphs with the fingerprint ``paragraphs`` came in."""
    return _lanewise(fingerprint, paragraphs, lambda x, y: x + y)


def delete_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint of a document after paragraphs with the fingerprint ``paragraphs`` were taken out."""
    return _lanewise(fingerprint, paragraphs, lambda x, y: x - y)


def _square(lanes: Column) -> Column:
    """Sum of the squared sign lanes, read as signed numbers."""
    turn, half = 1 << SIGN_BITS, 1 << (SIGN_BITS - 1)
    number = lambda x: ((x + half).bitwiseAND(_long(turn - 1)) - half).cast("double")
    return F.aggregate(F.slice(lanes, EXACT_LANES + 1, SIGN_LANES), F.lit(0.0), lambda total, x: total + number(x) * number(x))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of word sequences that two fingerprinted texts have in common, from 0 to 1; 1 for equal fingerprints.

    A sequence that occurs n times weighs n squared. The standard error is about
    0.09 for unrelated texts and falls as texts grow alike.
    """
    apart = _square(F.zip_with(a, b, lambda x, y: x - y))
    both = _square(a) + _square(b)
    share = F.when(both > 0, 1 - apart / both).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def written(fingerprint: Column) -> Column:
    """A fingerprint in hexadecimal digits, eight or four per lane."""
    digits = lambda x, i: F.lpad(F.lower(F.hex(x)), F.when(i < EXACT_LANES, EXACT_BITS // 4).otherwise(SIGN_BITS // 4), F.lit("0"))
    return F.array_join(F.transform(fingerprint, digits), "")
