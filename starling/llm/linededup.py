"""Line deduplication: documents that share a passage are aligned, and common blocks go from the later one.

A passage is a number of consecutive words, however they are wrapped. Lines
that are too short for a passage count as a whole.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import Filter, Words, span_hashes, text_slices, words_only
from starling.session import new_output_dir, scratch_root

MARK_PART = 3
BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True


class Passages(NamedTuple):
    """``first`` word and ``stretch`` of each passage; ``mark`` and the words from ``start`` to ``end`` of each stretch."""

    first: np.ndarray
    stretch: np.ndarray
    mark: np.ndarray
    start: np.ndarray
    end: np.ndarray


def passages_of(words: Words, size: int) -> Passages:
    """All passages of ``size`` words, in stretches of neighbours with the same mark.

    The mark of a passage is the least hash of its shorter word sequences, so
    equal passages have equal marks wherever they stand and however they are wrapped.
    """
    first = np.flatnonzero(words.row[: max(0, len(words.row) - size + 1)] == words.row[size - 1 :])
    if not len(first):
        return Passages(first, first, np.zeros(0, np.uint64), first, first)
    short = max(1, size // MARK_PART)
    at = np.arange(len(words.hash) - short + 1)
    least, reach, wanted = span_hashes(words.hash, at, at + short), 1, size - short + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    mark = least[first]
    row = words.row[first]
    new = np.append(True, (mark[1:] != mark[:-1]) | (row[1:] != row[:-1]))
    start = np.flatnonzero(new)
    return Passages(first, np.cumsum(new) - 1, mark[start], first[start], first[np.append(start[1:], len(first)) - 1] + size)


class Lines(NamedTuple):
    """``row``, first word, word after the last, and ``hash`` of lines."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def short_lines(words: Words, least: int, below: int) -> Lines:
    """Lines of at least ``least`` and fewer than ``below`` words."""
    breaks = np.flatnonzero(words.data == ord("\n"))
    start = np.unique(np.searchsorted(words.start, np.concatenate([words.offsets[:-1], breaks])))
    start = start[start < len(words.start)]
    end = np.append(start[1:], len(words.start))[: len(start)]
    fit = (end - start >= least) & (end - start < below)
    start, end = start[fit], end[fit]
    return Lines(words.row[start], start, end, span_hashes(words.hash, start, end))


def _surroundings(words: Words, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Byte ranges within their text of the lines that the words from ``start`` to ``end`` touch, as (from << 32) + to."""
    breaks = np.concatenate([[-1], np.flatnonzero(words.data == ord("\n")), [len(words.data)]])
    low, high = words.offsets[words.row[start]], words.offsets[words.row[start] + 1]
    first = breaks[np.searchsorted(breaks, words.start[start]) - 1] + 1
    last = breaks[np.searchsorted(breaks, words.end[end - 1])]
    return (np.maximum(first, low) - low << 32) + np.minimum(last, high) - low


def _runs(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest part of ``pairs`` that ascends on both sides; the first side ascends already."""
    tails: list[int] = []
    picks: list[int] = []
    back = [-1] * len(pairs)
    for i, (_, b) in enumerate(pairs):
        at = bisect_left(tails, b)
        back[i] = picks[at - 1] if at else -1
        tails[at : at + 1], picks[at : at + 1] = [b], [i]
    chain, i = [], picks[-1] if picks else -1
    while i >= 0:
        chain.append(pairs[i])
        i = back[i]
    return chain[::-1]


def passage_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all ``size`` consecutive words; a part of a longer text has the same ones as alone."""
    at = np.arange(max(0, len(words) - size + 1))
    return span_hashes(words, at, at + size)


def common_blocks(later: np.ndarray, first: np.ndarray, least: int, ours: np.ndarray | None = None, theirs: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Word spans of ``later`` that stand in ``first`` too, ``least`` words or longer.

    ``ours`` and ``theirs`` are the passage hashes of both, if they are known already.

    A patience diff: passages of ``least`` words that both texts hold anchor the
    alignment, the longest ascending chain of anchors is kept, and each grows
    word by word until the texts differ. Common passages off the chain are
    blocks too, so what moved, repeats or overlaps is found as well.
    """
    if min(len(later), len(first)) < least:
        return []
    ours = passage_hashes(later, least) if ours is None else ours
    theirs = passage_hashes(first, least) if theirs is None else theirs
    where = np.argsort(theirs, kind="stable")
    found = np.minimum(np.searchsorted(theirs, ours, sorter=where), len(theirs) - 1)
    place = where[found]
    left = theirs[place] == ours
    blocks: list[tuple[int, int]] = []
    at = np.flatnonzero(left)
    if not len(at):
        return blocks
    at = at[np.append(True, (np.diff(at) != 1) | (np.diff(place[at]) != 1))[: len(at)]]
    upto = -1
    for a, b in _runs(list(zip(at.tolist(), place[at].tolist()))):
        if a + least <= upto:
            continue
        back = min(a, b)
        differ = np.flatnonzero(later[a - back : a][::-1] != first[b - back : b][::-1])
        start = a - (int(differ[0]) if len(differ) else back)
        ahead = min(len(later) - a, len(first) - b)
        differ = np.flatnonzero(later[a : a + ahead] != first[b : b + ahead])
        upto = a + (int(differ[0]) if len(differ) else ahead)
        if upto - start >= least:
            blocks.append((start, upto))
            left[start : upto - least + 1] = False
    edges = np.flatnonzero(np.diff(np.concatenate([[False], left, [False]]).astype(np.int8))).reshape(-1, 2)
    return blocks + [(start, end + least - 1) for start, end in edges.tolist()]


def _without(starts: np.ndarray, ends: np.ndarray, gone: np.ndarray, text: bytes) -> str:
    """``text`` without the words marked in ``gone``, their punctuation and the blanks after them."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
    kept, at = [], 0
    for start, end in edges.reshape(-1, 2):
        begin = int(starts[start])
        finish = int(ends[end - 1])
        upto = int(starts[end]) if end < len(gone) else len(text)
        while begin > at and not BLANKS[text[begin - 1]]:
            begin -= 1
        while finish < upto and not BLANKS[text[finish]]:
            finish += 1
        while finish < upto and BLANKS[text[finish]]:
            finish += 1
        kept.append(text[at:begin])
        at = finish
    return b"".join([*kept, text[at:]]).decode()


def drop_repeated_blocks(docs: DataFrame, min_words: int = 30, key: str = "doc_id", text: str = "text",
                         removed: str = "removed_words", line_words: int | None = None) -> DataFrame:
    """``docs`` with repeated blocks cut from ``text``, and the number of words cut in ``removed``.

    Every passage of ``min_words`` words is tied to the document with the
    smallest key that holds it, so a passage in very many documents gives each
    of them one partner, and no repeat is without one. Documents are aligned
    with the parts of their partners that hold such passages, and common blocks
    of ``min_words`` words or more are deleted from the document with the larger
    key. Shorter repeats stay, as set phrases belong to clean text. With
    ``line_words``, whole lines of that many words or more go too if they are a
    line of a document with a smaller key.

    Passages are told apart only where that matters. Neighbours with the same
    mark form a stretch, and a mark that always has the same stretch around it
    ties the stretch as a whole.

    A text that was cut entirely is empty. Null texts and rows with a null key
    stay as they are; rows with equal keys are one document to others and are
    not compared with each other. Keys should be unique: if texts with one key
    differ, some repeats of them may stay. A column named ``removed`` is replaced.
    """
    scratch_root(docs.sparkSession)
    docs = docs.drop(removed)
    side = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).alias("body"))
    kind = side.schema["doc"].dataType.simpleString()
    lines = lambda words: short_lines(words, line_words or min_words, min_words)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            words = words_only(batch.column("body"))
            found, short = passages_of(words, min_words), lines(words)
            mark = np.append(found.mark, short.hash)
            whole = np.append(span_hashes(words.hash, found.start, found.end), short.hash)
            row = np.append(words.row[found.start], short.row)
            yield pa.RecordBatch.from_arrays([
                pa.array(mark.view(np.int64)), pa.array(whole.view(np.int64)), batch.column("doc").take(pa.array(row))], names=["mark", "whole", "doc"])

    marks = (side.mapInArrow(stretches, f"mark long, whole long, doc {kind}").groupBy("mark")
             .agg((F.min("doc") < F.max("doc")).alias("shared"), (F.min("whole") < F.max("whole")).alias("mixed"))
             .where("shared").select("mark", "mixed").checkpoint())
    shared, mixed = Filter(marks, "mark"), Filter(marks.where("mixed"), "mark")

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "body"):
            words = words_only(batch.column("body"))
            found, short = passages_of(words, min_words), lines(words)
            apart = mixed.passes(found.mark)
            whole, known = shared.passes(found.mark) & ~apart, shared.passes(short.hash)
            single = found.first[apart[found.stretch]]
            start = np.concatenate([found.start[whole], single, short.start[known]])
            end = np.concatenate([found.end[whole], single + min_words, short.end[known]])
            yield pa.RecordBatch.from_arrays([
                pa.array(span_hashes(words.hash, start, end).view(np.int64)), batch.column("doc").take(pa.array(words.row[start])),
                pa.array(_surroundings(words, start, end))], names=["passage", "doc", "place"])

    # Kept by column, where a document's key and lines take hardly any room beside its passages.
    path = new_output_dir(docs.sparkSession, "passages")
    found = side.mapInArrow(places, f"passage long, doc {kind}, place long")
    found.write.parquet(path)
    held = docs.sparkSession.read.schema(found.schema).parquet(path)
    # Written before the join, so that a passage in very many documents can be split over tasks.
    repeated = (held.groupBy("passage").agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.min_by("place", "doc").alias("place"))
                .where("first < last").drop("last").checkpoint())
    again = _among(Filter(repeated, "passage"))
    pairs = (held.select("passage", "doc").where(again("passage")).join(repeated, "passage").where("doc > first").groupBy("doc", "first")
             .agg(F.min(F.shiftright("place", 32)).alias("low"), F.max(F.col("place").bitwiseAND(F.lit((1 << 32) - 1))).alias("high")).checkpoint())
    firsts, laters = (_among(Filter(pairs.select(F.xxhash64(c).alias(c)), c)) for c in ("first", "doc"))

    part = F.substring(F.col("body").cast("binary"), F.col("low").cast("int") + 1, (F.col("high") - F.col("low")).cast("int"))
    partners = (side.where(firsts(F.xxhash64("doc"))).select(F.col("doc").alias("first"), "body").join(pairs, "first")
                .select("doc", part.cast("string").alias("body")))
    others = [c for c in docs.columns if c != text]
    row = F.struct(*(F.col(f"`{c}`") for c in others))
    partnered = F.col(key).isNotNull() & laters(F.xxhash64(key))
    together = (docs.where(partnered).select(F.col(key).alias("doc"), F.lit(0).alias("role"), F.col(text).alias("body"), row.alias("row"))
                .unionByName(partners.select("doc", F.lit(1).alias("role"), "body"), allowMissingColumns=True)
                .repartition("doc").sortWithinPartitions("doc", "role"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current: list[_Open] = []
        for batch in text_slices(batches, "body"):
            words = words_only(batch.column("body"))
            short, hashes = lines(words), passage_hashes(words.hash, min_words)
            line_at = np.searchsorted(short.row, np.arange(batch.num_rows + 1))
            word_at, done = words.first(), []
            for i, (doc, role) in enumerate(zip(batch.column("doc").to_pylist(), batch.column("role").to_pylist())):
                if current and current[0].doc != doc:
                    done += current
                    current = []
                body = words.hash[word_at[i] : word_at[i + 1]]
                whole = hashes[word_at[i] : max(word_at[i], word_at[i + 1] - min_words + 1)]
                own = slice(line_at[i], line_at[i + 1])
                own = Lines(short.row[own], short.start[own] - word_at[i], short.end[own] - word_at[i], short.hash[own])
                if role == 0:
                    place = slice(word_at[i], word_at[i + 1])
                    current.append(_Open(doc, batch.slice(i, 1), body, whole, own, words.start[place] - words.offsets[i], words.end[place] - words.offsets[i]))
                else:
                    for one in current:
                        one.compare(body, whole, own, min_words)
            if done:
                yield _closed(done)
        if current:
            yield _closed(current)

    kinds = docs.select(row.alias("row")).schema["row"].dataType.simpleString()
    cleaned = together.mapInArrow(cut, f"row {kinds}, body string, gone long")
    columns = [F.col("body").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    rest = docs.where(~partnered).withColumn(removed, F.lit(0).cast("long"))
    return cleaned.select(*columns, F.col("gone").alias(removed)).union(rest)


def _among(known: Filter) -> Callable[[Column], Column]:
    """A condition that a hash passes a filter; only hashes go to Python."""

    @F.arrow_udf("boolean")
    def among(hashes: pa.Array) -> pa.Array:
        return pa.array(known.passes(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return among


class _Open:
    """A document whose partners are still to come."""

    def __init__(self, doc: object, row: pa.RecordBatch, body: np.ndarray, passages: np.ndarray, lines: Lines, starts: np.ndarray, ends: np.ndarray):
        self.doc, self.row, self.body, self.passages, self.lines = doc, row, body, passages, lines
        self.starts, self.ends = starts, ends
        self.gone: np.ndarray | None = None

    def compare(self, partner: np.ndarray, passages: np.ndarray, lines: Lines, least: int) -> None:
        if self.gone is None:
            self.gone = np.zeros(len(self.body), bool)
        for start, end in common_blocks(self.body, partner, least, self.passages, passages):
            self.gone[start:end] = True
        if not len(self.lines.hash) or not len(lines.hash):
            return
        same = np.isin(self.lines.hash, lines.hash)
        for start, end in zip(self.lines.start[same], self.lines.end[same]):
            self.gone[start:end] = True

    def text(self) -> str | None:
        body = self.row.column("body")[0].as_py()
        if self.gone is None or not self.gone.any():
            return body
        return _without(self.starts, self.ends, self.gone, body.encode())


def _closed(done: list[_Open]) -> pa.RecordBatch:
    rows = pa.Table.from_batches([one.row.select(["row"]) for one in done]).combine_chunks()["row"]
    return pa.RecordBatch.from_arrays([
        rows.chunk(0), pa.array([one.text() for one in done], pa.string()),
        pa.array([0 if one.gone is None else int(one.gone.sum()) for one in done], pa.int64())], names=["row", "body", "gone"])
