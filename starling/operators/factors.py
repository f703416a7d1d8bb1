"""Scoring and ranking with latent factors, shared by the ALS and SVD recommenders.

A factor table has one row per entity: its key, an integer ``order`` that
breaks score ties (lower first) and ``features``, an array of doubles.

Top-k ranking is blocked: queries and candidates are cut into blocks of at
most a fixed number of rows, a query block and a candidate block meet in one
pandas task, and matrix products score the pair. Blocks whose vectors are too
short to matter are skipped, and so are groups of near vectors inside a block
that cannot reach a query's best scores. Each task emits only the best rows per query, and
a window keeps the final k per query. No side is broadcast, so the candidate
table may be as large as the query table; memory per task is bounded by the
sizes of one block of each side.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.indexing import number_rows
from starling.session import scratch_root


def dot(a: Column | str, b: Column | str) -> Column:
    """Dot product of two equal-length double arrays, as a JVM expression."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score_pairs(pairs: DataFrame, users: DataFrame, items: DataFrame,
                user_key: str = "user_id", item_key: str = "business_id") -> DataFrame:
    """Add ``prediction`` = user factors . item factors; pairs lacking either are dropped.

    ``users`` and ``items`` are factor tables keyed by ``user_key`` and
    ``item_key``. A hot business is a skewed join key; adaptive execution
    splits it, and factor tables under the broadcast threshold are broadcast.
    """
    uf = users.select(F.col(user_key), F.col("features").alias("_uf"))
    itf = items.select(F.col(item_key), F.col("features").alias("_if"))
    joined = pairs.join(uf, user_key).join(itf, item_key)
    return joined.withColumn("prediction", dot("_uf", "_if")).drop("_uf", "_if")


def rmse(scored: DataFrame, label: str = "stars", prediction: str = "prediction") -> DataFrame:
    """One row ``(n, rmse)``; rmse is null when there is no row."""
    err = F.pow(F.col(label) - F.col(prediction), 2)
    return scored.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err)).alias("rmse"))


# Candidates that are scored or skipped together, and queries that are scored against them at a time.
TILE_ROWS = 256
SCORED_ROWS = 512


def _block_count(n: int, size: int) -> int:
    return max(1, math.ceil(n / size))


def _neighbours(vectors: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """``rows`` in groups of at most ``size`` whose vectors lie close together, equal vectors in the order given."""
    done, open_ = [], [rows]
    while open_:
        group = open_.pop()
        if len(group) <= size:
            done.append(group)
            continue
        part = vectors[group]
        values = part[:, np.argmax(part.max(axis=0) - part.min(axis=0))]
        group = group[np.argsort(values, kind="stable")]
        open_ += [group[len(group) // 2 :], group[: len(group) // 2]]
    return done


def _bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each query and each box from ``low`` to ``high``, a score that no vector in the box exceeds."""
    reach = np.linalg.norm(np.maximum(np.abs(low), np.abs(high)), axis=1)
    rounding = 1e-9 * np.linalg.norm(queries, axis=1)[:, None] * reach
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T + rounding


def _best_rows(queries: np.ndarray, candidates: np.ndarray, want: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, candidate row and score of each query's ``want`` best candidates that score ``last`` or more.

    Of equal scores the lower candidate row is better. Candidates lie in tiles
    of near vectors, and a tile is scored only for queries whose last place
    it may still take.
    """
    found = []
    sizes = np.ceil(np.log2(np.maximum(want, 1))).astype(int)
    for size in np.unique(sizes):
        asked = np.flatnonzero(sizes == size)
        width = int(want[asked].max())
        tile_rows = max(TILE_ROWS, 2 * width)
        tiles = [np.sort(t) for t in _neighbours(candidates, np.arange(len(candidates)), tile_rows)]
        vectors = [candidates[t] for t in tiles]
        low, high = np.array([v.min(axis=0) for v in vectors]), np.array([v.max(axis=0) for v in vectors])
        for rows in _neighbours(queries, asked, max(1, min(SCORED_ROWS, (1 << 22) // tile_rows))):
            q, bounds = queries[rows], _bounds(queries[rows], low, high)
            scores, places = np.full((len(rows), width), -np.inf), np.full((len(rows), width), len(candidates))
            # A candidate must beat this score, or equal it and stand before this row.
            bar, before = last[rows].copy(), np.full(len(rows), len(candidates))
            for t in np.argsort(-bounds.mean(axis=0), kind="stable"):
                near = np.flatnonzero(bounds[:, t] >= bar)
                if not len(near):
                    continue
                fresh = q[near] @ vectors[t].T
                top = fresh.max(axis=1)
                reaches = (top > bar[near]) | ((top == bar[near]) & (tiles[t][0] < before[near]))
                near, fresh = near[reaches], fresh[reaches]
                limit = bar[near, None]
                row, column = np.nonzero((fresh > limit) | ((fresh == limit) & (tiles[t] < before[near, None])))
                if not len(row):
                    continue
                hit, start, row = np.unique(row, return_index=True, return_inverse=True)
                at, near = np.arange(len(row)) - start[row], near[hit]
                new_scores = np.full((len(hit), at.max() + 1), -np.inf)
                new_places = np.full(new_scores.shape, len(candidates))
                new_scores[row, at], new_places[row, at] = fresh[hit[row], column], tiles[t][column]
                all_scores, all_places = np.hstack([scores[near], new_scores]), np.hstack([places[near], new_places])
                order = np.lexsort((all_places, -all_scores), axis=1)[:, :width]
                scores[near] = np.take_along_axis(all_scores, order, axis=1)
                places[near] = np.take_along_axis(all_places, order, axis=1)
                end = want[rows[near]] - 1
                lowest, place = scores[near, end], places[near, end]
                full = lowest >= bar[near]
                bar[near[full]], before[near[full]] = lowest[full], place[full]
            row, at = np.nonzero((places < len(candidates)) & (np.arange(width) < want[rows, None]) & (scores >= last[rows, None]))
            found.append((rows[row], places[row, at], scores[row, at]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _top_in_blocks(queries: DataFrame, candidates: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The best k + ``extra`` candidates of each query within every block, a block being equal in ``keys``.

    If queries have a column ``last``, candidates that score less are left out.
    """

    def best_in_block(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"qid": [], "cid": [], "corder": [], "score": []})
        right = right.sort_values("corder", kind="stable")
        qm = np.vstack(left["qf"].to_numpy()).astype(np.float64)
        cm = np.vstack(right["cf"].to_numpy()).astype(np.float64)
        want = np.minimum(k + left["extra"].to_numpy().astype(np.int64), len(right))
        last = left["last"].fillna(-np.inf).to_numpy(np.float64) if "last" in left else np.full(len(left), -np.inf)
        rows, cols, best = _best_rows(qm, cm, want, last)
        return pd.DataFrame({
            "qid": left["qid"].to_numpy()[rows],
            "cid": right["cid"].to_numpy()[cols],
            "corder": right["corder"].to_numpy()[cols],
            "score": best,
        })

    return (queries.groupBy(*keys).cogroup(candidates.groupBy(*keys))
            .applyInPandas(best_in_block, "qid string, cid string, corder long, score double"))


def _length(features: str) -> Column:
    return F.sqrt(dot(features, features))


def longest_first(candidates: DataFrame, rows: int) -> tuple[DataFrame, list[float]]:
    """Candidates in blocks ``cb`` of ``rows`` by descending vector length, and each block's greatest length."""
    measured = candidates.withColumn("length", _length("cf"))
    placed = number_rows(measured, [F.col("length").desc(), F.col("cid").asc()], "place")
    placed = placed.withColumn("cb", F.floor(F.col("place") / rows).cast("long")).drop("place").checkpoint()
    lengths = placed.groupBy("cb").agg(F.max("length").alias("length")).orderBy("cb").collect()
    return placed.drop("length"), [r.length for r in lengths]


def blocks_in_reach(queries: DataFrame, first: DataFrame, lengths: list[float], k: int) -> DataFrame:
    """``queries`` with ``reach``: how many blocks after the first may hold a better candidate, and its ``last`` wanted score.

    No score exceeds the product of both vectors' lengths. Blocks are sorted by
    length, so all blocks from the first one whose bound is below a query's
    last wanted score can be skipped.
    """
    last = first.groupBy("qid").agg(F.count(F.lit(1)).alias("found"), F.min("score").alias("last"))
    bounds = F.array(*(F.lit(x * (1 + 1e-9)) for x in lengths[1:]))
    better = F.size(F.filter(bounds, lambda x: x * F.col("ql") >= F.col("last")))
    short = F.col("found").isNull() | (F.col("found") < k + F.col("extra"))
    return (queries.join(last, "qid", "left").withColumn("ql", _length("qf"))
            .withColumn("reach", F.when(short, len(lengths) - 1).otherwise(better))
            .withColumn("last", F.when(~short, F.col("last"))).drop("found", "ql"))


def top_k(queries: DataFrame, candidates: DataFrame, k: int, query_key: str, cand_key: str,
          exclude: DataFrame | None = None, query_rows: int = 1 << 16, candidate_rows: int = 1 << 16) -> DataFrame:
    """The ``k`` best candidates per query by dot product, ties by candidate ``order``.

    ``queries`` and ``candidates`` are factor tables keyed by ``query_key`` and
    ``cand_key``. ``exclude`` holds ``(query_key, cand_key)`` pairs that are
    not eligible. Each query first takes its top k + (its excluded count),
    which must contain the k best eligible candidates; the excluded pairs are
    then removed by an anti-join. Returns ``(query_key, rank, cand_key, score)``.

    All queries meet the block of the longest candidate vectors. Later blocks
    are compared only with queries whose last place a candidate there could
    still take; these are grouped by how many blocks they need, so a few
    demanding queries don't pull all candidates into every group.
    """
    scratch_root(queries.sparkSession)
    q = queries.select(F.col(query_key).alias("qid"), F.col("features").alias("qf"))
    if exclude is not None:
        extra = (exclude.select(F.col(query_key).alias("qid"), F.col(cand_key).alias("cid")).distinct()
                 .groupBy("qid").agg(F.count(F.lit(1)).alias("extra")))
        q = q.join(extra, "qid", "left").withColumn("extra", F.coalesce("extra", F.lit(0)))
    else:
        q = q.withColumn("extra", F.lit(0).cast("long"))
    c = candidates.select(F.col(cand_key).alias("cid"), F.col("order").cast("long").alias("corder"),
                          F.col("features").alias("cf"))
    n_q, n_c = q.count(), c.count()
    if n_q == 0 or n_c == 0:
        return q.sparkSession.createDataFrame(
            [], f"{query_key} string, rank int, {cand_key} string, score double")
    # Enough query blocks to keep every core busy, but no block smaller than 64 rows.
    cores = q.sparkSession.sparkContext.defaultParallelism
    qb = max(_block_count(n_q, query_rows), min(cores, _block_count(n_q, 64)))
    q = q.withColumn("qb", F.pmod(F.xxhash64("qid"), F.lit(qb)))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(qb - 1).cast("long")))
    if n_c <= candidate_rows:
        partial = _top_in_blocks(q, c.withColumn("qb", everywhere), ["qb"], k)
    else:
        blocks, lengths = longest_first(c, candidate_rows)
        first = _top_in_blocks(q, blocks.where("cb = 0").withColumn("qb", everywhere), ["qb"], k).checkpoint()
        rest = blocks_in_reach(q, first, lengths, k).where("reach > 0").withColumn("tier", F.ceil(F.log2("reach")))
        rest = rest.withColumn("cb", F.explode(F.sequence(F.lit(1).cast("long"), F.col("reach").cast("long")))).checkpoint()
        met = rest.select(*(F.col(c).alias(c) for c in ("tier", "qb", "cb"))).distinct()
        wanted = blocks.join(met, "cb")
        partial = first.union(_top_in_blocks(rest, wanted, ["tier", "qb", "cb"], k))
    if exclude is not None:
        banned = exclude.select(F.col(query_key).alias("qid"), F.col(cand_key).alias("cid"))
        partial = partial.join(banned, ["qid", "cid"], "left_anti")
    best = Window.partitionBy("qid").orderBy(F.col("score").desc(), F.col("corder").asc())
    ranked = partial.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select(F.col("qid").alias(query_key), F.col("rank").cast("int").alias("rank"),
                         F.col("cid").alias(cand_key), "score")


def recommendation_lines(recs: DataFrame, key: str = "user_id", item: str = "business_id") -> DataFrame:
    """One text line per entity: ``key<TAB>item:score,...`` in rank order, 6 decimals."""
    entry = F.concat(F.col(item), F.lit(":"), F.format_string("%.6f", F.col("score")))
    per_key = recs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", entry.alias("e")))).alias("l"))
    items = F.array_join(F.transform("l", lambda s: s["e"]), ",")
    return per_key.select(F.concat(F.col(key), F.lit("\t"), items).alias("line"))


def parse_recommendation_lines(lines: DataFrame, key: str = "user_id", item: str = "business_id") -> DataFrame:
    """Rows ``(key, rank, item, score)`` from lines written by :func:`recommendation_lines`."""
    split = lines.select(F.split("line", "\t", 2).alias("p"))
    entries = split.select(F.col("p")[0].alias(key),
                           F.posexplode(F.split(F.col("p")[1], ",")).alias("pos", "e"))
    return entries.select(
        key, (F.col("pos") + 1).cast("int").alias("rank"),
        F.regexp_extract("e", "^(.*):([^:]*)$", 1).alias(item),
        F.regexp_extract("e", "^(.*):([^:]*)$", 2).cast("double").alias("score"),
    )


def recommendations_json(recs: DataFrame, key: str = "user_id", item: str = "business_id") -> DataFrame:
    """One JSON object per entity: the key and its list of ``{item, score}`` in rank order."""
    per_key = recs.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("rank", item, "score"))).alias("l"))
    recs_col = F.transform("l", lambda s: F.struct(s[item].alias(item), s["score"].alias("score")))
    return per_key.select(F.to_json(F.struct(F.col(key), recs_col.alias("recommendations"))).alias("value"))


def parse_recommendations_json(json_lines: DataFrame, key: str = "user_id",
                               item: str = "business_id") -> DataFrame:
    schema = f"{key} string, recommendations array<struct<{item}: string, score: double>>"
    parsed = json_lines.select(F.from_json("value", schema).alias("j"))
    flat = parsed.select(F.col(f"j.{key}").alias(key), F.posexplode("j.recommendations").alias("pos", "r"))
    return flat.select(key, (F.col("pos") + 1).cast("int").alias("rank"),
                       F.col(f"r.{item}").alias(item), F.col("r.score").alias("score"))
