"""Phrase mining: words that stand together far more often than their own counts suggest.

Neighbouring words are counted as pairs. The most frequent words have ranks, and
pairs of ranks fall into tiles of a matrix: crowded tiles are counted cell by
cell, all others as a sorted list. Frequent pairs are then ranked like words,
and neighbouring pairs, which share a word, are counted the same way as phrases
of three words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from starling.llm.words import Filter, mix, text_slices, words_of
from starling.session import scratch_root

RANKED = 8192  # words or pairs with a rank of their own
TILE = 1024  # ranks along each side of a tile
CROWDED = TILE * TILE // 16
HELD_PAIRS = 1 << 20  # pairs that a task holds before it counts them
LOOKED_UP = 1 << 17
SENT_ROWS = 1 << 16
MILLION = 1_000_000
UNKNOWN = "und"

BREAKS = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
LETTERS = ~BREAKS & ~np.isin(np.arange(256), list(b" \t"))
_LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)
_STEP = np.uint64(0xA0761D6478BD642F)


def pair_ids(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(mix(first * _STEP) + second)


def _word_ids(batch: pa.RecordBatch) -> tuple:
    """Words of ``text``, their ids, which differ between languages, and whether each is followed by the next in one piece."""
    words = words_of(batch.column("text"), LETTERS)
    coded = batch.column("lang").dictionary_encode()
    names = np.array([xxhash.xxh64_intdigest(x) for x in coded.dictionary.to_pylist()], np.uint64)
    ids = pair_ids(names[coded.indices.to_numpy()][words.row], words.hash)
    piece = np.cumsum(BREAKS[words.data])[words.start]
    return words, ids, (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])


def _strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    size = end - start
    offsets = np.append(0, np.cumsum(size))
    letters = _LOWER[data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]]
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())


def count_pairs(first: np.ndarray, second: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs and how often each occurs; ``ranked`` holds the ids that have a rank, the most frequent first."""
    order = np.argsort(ranked)
    ids = ranked[order]
    across = -(-max(len(ranked), 1) // TILE)
    known, tiles, cells = np.zeros(len(first), bool), [], []
    # Ranks are looked up for some pairs at a time and kept as a tile and a cell, which take six bytes a pair.
    for at in range(0, len(first) if len(ranked) else 0, LOOKED_UP):
        part = slice(at, at + LOOKED_UP)
        x, y = (np.minimum(np.searchsorted(ids, side[part]), len(ids) - 1) for side in (first, second))
        known[part] = both = (ids[x] == first[part]) & (ids[y] == second[part])
        x, y = order[x[both]], order[y[both]]
        tiles.append(((x // TILE) * across + y // TILE).astype(np.uint16))
        cells.append(((x % TILE) * TILE + y % TILE).astype(np.uint32))
    found = []
    rest = np.flatnonzero(~known)
    if len(rest):
        _, where, count = np.unique(pair_ids(first[rest], second[rest]), return_index=True, return_counts=True)
        found.append((first[rest[where]], second[rest[where]], count))
    if tiles:
        tile = np.concatenate(tiles)
        cells = np.concatenate(cells)[np.argsort(tile, kind="stable")]
        bounds = np.append(0, np.cumsum(np.bincount(tile, minlength=across * across)))
        for t in np.flatnonzero(np.diff(bounds)):
            part = cells[bounds[t] : bounds[t + 1]]
            if len(part) >= CROWDED:
                dense = np.bincount(part, minlength=TILE * TILE)
                cell = np.flatnonzero(dense)
                count = dense[cell]
            else:
                cell, count = np.unique(part, return_counts=True)
            found.append((ranked[t // across * TILE + cell // TILE], ranked[t % across * TILE + cell % TILE], count))
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (first, second, np.zeros(0, np.int64))


class _Level:
    """Frequent words or phrases that longer phrases are made of: a filter over all, and ranks for the most frequent."""

    def __init__(self, counted: DataFrame):
        self.frequent = Filter(counted, "id")
        self.ranked = counted.orderBy(F.col("a").desc(), "id").limit(RANKED).select("id").toArrow()["id"].to_numpy().view(np.uint64)


def _neighbours(docs: DataFrame, levels: list[_Level], least: int) -> DataFrame:
    """Neighbours of the last level (``first``, ``second``) with at least ``least`` occurrences, and their count ``a``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            first, second = (np.concatenate(x) for x in zip(*held))
            held.clear()
            first, second, n = count_pairs(first, second, levels[-1].ranked)
            for at in range(0, len(n), SENT_ROWS):
                yield pa.RecordBatch.from_arrays([
                    pa.array(x[at : at + SENT_ROWS].view(np.int64)) for x in (first, second, n)], names=["first", "second", "n"])

        for batch in text_slices(batches, "text"):
            _, ids, joined = _word_ids(batch)
            good = levels[0].frequent.passes(ids)
            joined = joined & good[1:] & good[:-1]
            for level in levels[1:]:
                ids = pair_ids(ids[:-1], ids[1:])
                good = joined & level.frequent.passes(ids)
                joined = good[1:] & good[:-1]
            held.append((ids[:-1][joined], ids[1:][joined]))
            if sum(len(x) for x, _ in held) >= HELD_PAIRS:
                yield from flush()
        if held:
            yield from flush()

    pairs = docs.mapInArrow(count, "first long, second long, n long").groupBy("first", "second").agg(F.sum("n").alias("a"))
    return pairs.where(F.col("a") >= least)


@F.arrow_udf(LongType())
def _pair_id(first: pa.Array, second: pa.Array) -> pa.Array:
    return pa.array(pair_ids(*(x.to_numpy(zero_copy_only=False).view(np.uint64) for x in (first, second))).view(np.int64))


def _cut(number: int, left: str, right: str) -> Column:
    """A phrase cut in two: how many times likelier it is than chance, in millionths of the rarest possible, and its parts."""
    whole = F.col("a").cast("decimal(15,0)")
    parts = F.col(left).cast("decimal(19,0)") * F.col(right).cast("decimal(19,0)")
    score = F.call_function("div", whole * whole * F.lit(MILLION).cast("decimal(7,0)"), parts)
    return F.struct(score.alias("score"), F.lit(number).alias("cut"), F.col(left).alias("l"), F.col(right).alias("r"))


def mine_phrases(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000, lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``top`` phrases of two or three words of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Words are separated by blanks and never joined across punctuation or line
    ends; A-Z count as a-z. A phrase needs ``least`` occurrences ``a``. Cut in two
    parts with ``l`` and ``r`` occurrences, its score is a million times a*a/(l*r),
    rounded down, and the lowest-scoring cut counts. A phrase goes if a longer one
    around it has ``covered`` percent of its occurrences or more. ``n`` is the
    number of words in the language. Ties are ordered by ``a`` and the phrase.

    All counts are exact up to 10**15 and cover every text; a null text is empty,
    and documents without a language are one language of their own, ``und``.
    Words are told apart by 64-bit hashes.
    """
    scratch_root(docs.sparkSession)
    docs = docs.select(F.coalesce(docs[lang], F.lit(UNKNOWN)).alias("lang"), docs[text].alias("text")).where("text is not null")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, ids, _ = _word_ids(batch)
            found, where, count = np.unique(ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(found.view(np.int64)), batch.column("lang").take(pa.array(words.row[where])),
                _strings(words.data, words.start[where], words.end[where]), pa.array(count)], names=["id", "lang", "word", "n"])

    counts = (docs.mapInArrow(tally, "id long, lang string, word string, n long").groupBy("id")
              .agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("a")).checkpoint())
    words = counts.where(F.col("a") >= least)
    levels = [_Level(words)]
    pairs = _neighbours(docs, levels, least).withColumn("id", _pair_id("first", "second")).checkpoint()
    levels.append(_Level(pairs))
    triples = _neighbours(docs, levels, least)

    named = lambda key, *names: words.select(F.col("id").alias(key), *(F.col(c).alias(n) for c, n in zip(("a", "word", "lang"), names)))
    pairs = (pairs.join(named("first", "f1", "w1", "lang"), "first").join(named("second", "f2", "w2"), "second")
             .select("id", "lang", "a", "f1", "f2", F.concat_ws(" ", "w1", "w2").alias("phrase"), "w2").checkpoint())
    head = pairs.select(F.col("id").alias("first"), "lang", "f1", F.col("a").alias("f12"), F.col("phrase").alias("head"))
    tail = pairs.select(F.col("id").alias("second"), F.col("a").alias("f23"), F.col("f2").alias("f3"), F.col("w2").alias("w3"))
    triples = triples.join(head, "first").join(tail, "second").checkpoint()

    around = triples.select(F.explode(F.array("first", "second")).alias("id"), "a").groupBy("id").agg(F.max("a").alias("longer"))
    alone = pairs.join(around, "id", "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    phrases = alone.select("lang", "phrase", "a", _cut(1, "f1", "f2").alias("best")).union(
        triples.select("lang", F.concat_ws(" ", "head", "w3"), "a", F.least(_cut(1, "f1", "f23"), _cut(2, "f12", "f3"))))
    order = Window.partitionBy("lang").orderBy(F.col("best.score").desc(), F.col("a").desc(), "phrase")
    ranked = phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.groupBy("lang").agg(F.sum("a").alias("n"))
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")
