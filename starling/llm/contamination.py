"""Benchmark decontamination: rare word n-grams seed candidates, and local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.words import filled_slots, gram_hashes, in_slots, text_slices, words_of
from starling.session import scratch_root

MATCH, MISMATCH, GAP = 2, -1, -1


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """Smith-Waterman over word hashes: best local score, and the span of ``text`` from its start to its end."""
    places = np.arange(len(text) + 1)
    score, origin = np.zeros(len(text) + 1, np.int64), places.copy()
    best = 0, 0, 0
    for word in item:
        diagonal = score[:-1] + np.where(text == word, MATCH, MISMATCH)
        above = score + GAP
        step, came = above.copy(), origin.copy()
        better = diagonal >= above[1:]
        step[1:][better], came[1:][better] = diagonal[better], origin[:-1][better]
        fresh = step <= 0
        step[fresh], came[fresh] = 0, places[fresh]
        # A gap in the item carries the best value on the left, less its distance.
        lifted = step - GAP * places
        source = np.maximum.accumulate(np.where(lifted == np.maximum.accumulate(lifted), places, 0))
        score = lifted[source] + GAP * places
        origin = came[source]
        top = int(score.argmax())
        if score[top] > best[0]:
            best = int(score[top]), int(origin[top]), top
    return best


def find_contamination(docs: DataFrame, benchmark: DataFrame, gram: int = 3, threshold: float = 0.5, key: str = "doc_id",
                       text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row (``key``, ``item``, ``score``, ``start``, ``end``) for each document that holds a benchmark item or an edited copy.

    The seeds of an item are the rarer half of its n-grams among those that any
    document holds, by the number of documents. A document that shares a seed
    with an item is aligned with it. So is one that shares two n-grams however
    common they are: a copy that leaked into very many documents makes its own
    n-grams common. The alignment runs around the diagonals of all shared
    n-grams, unless too few of the item's words stand there. The score is its
    share of a perfect copy's; ``start`` and ``end`` are word positions.

    Items with fewer words than ``gram`` are too short to tell a copy from
    chance and are left out, as are null ids and texts on both sides. Rows that
    share an id count as one, with the best score of any.
    """
    scratch_root(docs.sparkSession)
    side = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    tests = (benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
             .where("item is not null and text is not null").distinct())
    test_kind, doc_kind = (x.schema[0].dataType.simpleString() for x in (tests, side))

    def test_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"))
            first = words.first()
            grams, at = gram_hashes(words.hash, words.row, gram)
            row = words.row[at]
            bounds = pa.array(first.astype(np.int32))
            whole = pa.ListArray.from_arrays(bounds, pa.array(words.hash.view(np.int64)))
            place = (at - first[row]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(grams.view(np.int64)), batch.column("item").take(pa.array(row)), pa.array(place),
                whole.take(pa.array(row, mask=place > 0))], names=["gram", "item", "place", "words"])

    grams = tests.mapInArrow(test_grams, f"gram long, item {test_kind}, place long, words array<long>").checkpoint()
    slots = filled_slots(grams, "gram")

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"))
            found, at = gram_hashes(words.hash, words.row, gram)
            hit = in_slots(slots, found)
            found, row = found[hit], words.row[at[hit]]
            order = np.lexsort((found, row))
            once = order[np.append(True, (row[order][1:] != row[order][:-1]) | (found[order][1:] != found[order][:-1]))[: len(order)]]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(row[once])), pa.array(found[once].view(np.int64))], names=["doc", "gram"])

    hits = side.mapInArrow(shared, f"doc {doc_kind}, gram long").checkpoint()
    rarest = Window.partitionBy("item").orderBy("held")
    seeds = (grams.select("gram", "item").distinct().join(hits.groupBy("gram").agg(F.count("*").alias("held")), "gram")
             .select("gram", "item", (F.percent_rank().over(rarest) <= 0.5).alias("rare")))
    pairs = (hits.join(seeds, "gram").groupBy("doc", "item").agg(F.bool_or("rare").alias("rare"), F.count("*").alias("shared"))
             .where("rare or shared > 1").select("doc", "item"))
    words = grams.groupBy("item").agg(F.max("words").alias("words"))
    wanted = pairs.join(words, "item").groupBy("doc").agg(F.collect_list(F.struct("item", "words")).alias("tests"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = words_of(batch.column("text"))
            first = words.first()
            found = []
            tests = batch.column("tests")
            for row in range(batch.num_rows):
                body = words.hash[first[row] : first[row + 1]]
                seeds = _sorted_grams(body, gram)
                for test in tests[row].as_py():
                    copy = np.array(test["words"], np.int64).view(np.uint64)
                    best = max(_around(body, copy, _shifts(*seeds, copy, gram), threshold), default=(0, 0, 0))
                    if best[0] >= threshold * MATCH * len(copy):
                        found.append((row, test["item"], best[0] / (MATCH * len(copy)), best[1], best[2]))
            rows, items, scores, starts, ends = zip(*found) if found else ([],) * 5
            yield pa.RecordBatch.from_arrays([
                batch.column("doc").take(pa.array(rows, pa.int64())), pa.array(items, grams_type), pa.array(scores, pa.float64()),
                pa.array(starts, pa.int64()), pa.array(ends, pa.int64())], names=["doc", "item", "score", "start", "end"])

    grams_type = tests.select("item").limit(0).toArrow().schema.field(0).type
    scored = side.join(wanted, "doc").mapInArrow(score, f"doc {doc_kind}, item {test_kind}, score double, start long, end long")
    best = scored.groupBy("doc", "item").agg(F.max(F.struct("score", "start", "end")).alias("best"))
    return best.select(F.col("doc").alias(key), F.col("item").alias(item), "best.*")


def _sorted_grams(body: np.ndarray, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of one text in order of their hashes, and the place of each."""
    grams, at = gram_hashes(body, np.zeros(len(body), np.int64), gram)
    order = np.argsort(grams)
    return grams[order], at[order]


def _shifts(grams: np.ndarray, at: np.ndarray, copy: np.ndarray, gram: int) -> list[int]:
    """Diagonals of all places where the text holds an n-gram of ``copy``, ascending."""
    wanted, place = gram_hashes(copy, np.zeros(len(copy), np.int64), gram)
    low, high = np.searchsorted(grams, wanted), np.searchsorted(grams, wanted, side="right")
    return np.unique(np.concatenate([at[a:b] - p for a, b, p in zip(low, high, place) if a < b] or [at[:0]])).tolist()


def _around(body: np.ndarray, copy: np.ndarray, shifts: list[int], threshold: float) -> Iterator[tuple[int, int, int]]:
    """Alignments in the stretches of ``body`` around the diagonals; stretches without enough common words are passed over."""
    slack = len(copy) // 2 + 2
    at = 0
    while at < len(shifts):
        upto = at
        while upto + 1 < len(shifts) and shifts[upto + 1] - shifts[upto] <= slack:
            upto += 1
        low = max(0, shifts[at] - slack)
        part = body[low : shifts[upto] + len(copy) + slack]
        if np.isin(copy, part).sum() >= threshold * len(copy):
            score, start, end = align(part, copy)
            yield score, low + start, low + end
        at = upto + 1
