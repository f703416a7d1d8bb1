"""Factor scoring and blocked top-k ranking against brute force, plus ALS recovery."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starling.operators import als, factors
from starling.plans import recommend


def _tables(spark, n_q, n_c, seed):
    rng = np.random.default_rng(seed)
    # Coarse values make many exact ties between scores.
    q = rng.integers(-2, 3, (n_q, 3)).astype(float)
    c = rng.integers(-2, 3, (n_c, 3)).astype(float)
    qdf = spark.createDataFrame([(f"q{i}", i, q[i].tolist()) for i in range(n_q)],
                                "qk string, order long, features array<double>")
    cdf = spark.createDataFrame([(f"c{j}", n_c - j, c[j].tolist()) for j in range(n_c)],
                                "ck string, order long, features array<double>")
    return q, c, qdf, cdf


def _brute(q, c, k, n_c, banned=frozenset()):
    out = {}
    for i in range(len(q)):
        cand = [(-(q[i] @ c[j]), n_c - j, j) for j in range(len(c)) if (i, j) not in banned]
        out[f"q{i}"] = [(f"c{j}", -s) for s, _, j in sorted(cand)[:k]]
    return out


def _as_lists(df):
    got = {}
    for r in df.orderBy("qk", "rank").collect():
        got.setdefault(r.qk, []).append((r.ck, r.score))
    return got


@pytest.mark.parametrize("block_rows", [1000, 7])
def test_top_k_matches_brute_force(spark, block_rows):
    q, c, qdf, cdf = _tables(spark, 23, 31, seed=1)
    got = _as_lists(factors.top_k(qdf, cdf, 5, "qk", "ck", query_rows=block_rows, candidate_rows=block_rows))
    assert got == _brute(q, c, 5, 31)


def test_top_k_excludes_seen(spark):
    q, c, qdf, cdf = _tables(spark, 9, 12, seed=2)
    banned = {(i, j) for i in range(9) for j in range(12) if (i + j) % 3 == 0}
    seen = spark.createDataFrame([(f"q{i}", f"c{j}") for i, j in banned], "qk string, ck string")
    got = _as_lists(factors.top_k(qdf, cdf, 4, "qk", "ck", exclude=seen, query_rows=5, candidate_rows=5))
    assert got == _brute(q, c, 4, 12, banned)


def test_top_k_fewer_candidates_than_k(spark):
    q, c, qdf, cdf = _tables(spark, 3, 2, seed=3)
    got = _as_lists(factors.top_k(qdf, cdf, 5, "qk", "ck"))
    assert all(len(v) == 2 for v in got.values())


def test_score_pairs_and_rmse(spark):
    users = spark.createDataFrame([("a", 0, [1.0, 2.0]), ("b", 1, [0.5, 0.0])], "user_id string, order long, features array<double>")
    items = spark.createDataFrame([("x", 0, [1.0, 1.0])], "business_id string, order long, features array<double>")
    pairs = spark.createDataFrame([("a", "x", 4.0), ("b", "x", 1.0), ("c", "x", 2.0)],
                                  "user_id string, business_id string, stars double")
    scored = factors.score_pairs(pairs, users, items)
    assert sorted((r.user_id, r.prediction) for r in scored.collect()) == [("a", 3.0), ("b", 0.5)]
    n, err = factors.rmse(scored).first()
    assert n == 2 and abs(err - np.sqrt((1 + 0.25) / 2)) < 1e-12
    n, err = factors.rmse(scored.where(F.lit(False))).first()
    assert n == 0 and err is None


def test_text_and_json_round_trip(spark, tmp_path):
    recs = spark.createDataFrame([("u1", 1, "b9", 2.5), ("u1", 2, "b3", -0.125), ("u2", 1, "b1", 1.0 / 3)],
                                 "user_id string, rank int, business_id string, score double")
    text = str(tmp_path / "text")
    recommend.write_recommendations_text(recs, text)
    lines = sorted(r.value for r in spark.read.text(text).collect())
    assert lines == ["u1\tb9:2.500000,b3:-0.125000", "u2\tb1:0.333333"]
    back = sorted(tuple(r) for r in recommend.read_recommendations_text(spark, text).collect())
    assert back == [("u1", 1, "b9", 2.5), ("u1", 2, "b3", -0.125), ("u2", 1, "b1", 0.333333)]
    js = str(tmp_path / "json")
    recommend.write_recommendations_json(recs, js)
    assert sorted(tuple(r) for r in recommend.read_recommendations_json(spark, js).collect()) == \
        sorted(tuple(r) for r in recs.collect())


def test_planted_preferences_are_recovered(spark):
    # Made-up preferences: user u likes item i when u and i have the same parity;
    # two liked items per user are held out and must come back as its top two.
    train, held = [], {}
    for u in range(40):
        for i in range(20):
            if u % 2 != i % 2:
                continue
            if (u // 2 + i // 2) % 5 == 0:
                held.setdefault(u, set()).add(i)
            else:
                train.append((u, i, 5.0))
    ratings = spark.createDataFrame(train, "user_index long, business_index long, stars double")
    model = als.fit(ratings, rank=2, max_iter=8, reg=0.01, implicit=True, alpha=1.0)
    users = spark.createDataFrame([(f"u{u}", u) for u in range(40)], "user_id string, user_index long")
    items = spark.createDataFrame([(f"i{i}", i) for i in range(20)], "business_id string, business_index long")
    uf, bf = recommend.learned_factors(model, users, items)
    seen = ratings.select(F.concat(F.lit("u"), "user_index").alias("user_id"),
                          F.concat(F.lit("i"), "business_index").alias("business_id"))
    top = factors.top_k(uf, bf, 2, "user_id", "business_id", exclude=seen)
    got = {}
    for r in top.collect():
        got.setdefault(int(r.user_id[1:]), set()).add(int(r.business_id[1:]))
    assert got == held


def test_similar_items_are_cosine_neighbours(spark):
    # Made-up factors for the test: items 0-2 point one way, 3-5 the other.
    rows = [(f"b{i}", i, v) for i, v in enumerate(
        [[1.0, 0.0], [2.0, 0.1], [3.0, -0.1], [0.0, 1.0], [0.1, 2.0], [-0.1, 3.0], [0.0, 0.0]])]
    items = spark.createDataFrame(rows, "business_id string, order long, features array<double>")
    got = {}
    for r in recommend.similar_items(items, 2).collect():
        got.setdefault(r.business_id, set()).add(r.similar_id)
        assert -1.0 - 1e-12 <= r.cosine <= 1.0 + 1e-12
    assert got["b0"] == {"b1", "b2"} and got["b3"] == {"b4", "b5"}
    assert "b6" not in got and all(k not in v for k, v in got.items())


def test_blocks_of_short_vectors_are_skipped_without_losing_rows(spark):
    draw = np.random.default_rng(7)
    users = [(f"u{i}", i, draw.normal(size=4).tolist()) for i in range(60)] + [("zero", 60, [0.0] * 4)]
    items = [(f"b{i}", i, (draw.normal(size=4) * 0.98**i).tolist()) for i in range(400)]
    users, items = (spark.createDataFrame(rows, f"{key} string, order long, features array<double>")
                    for rows, key in ((users, "user_id"), (items, "business_id")))
    seen = users.limit(20).crossJoin(items.where("order < 9")).select("user_id", "business_id")
    for banned in (None, seen):
        cut, whole = (sorted(map(tuple, factors.top_k(users, items, 5, "user_id", "business_id", exclude=banned, candidate_rows=n).collect())) for n in (20, 400))
        assert [r[:3] for r in cut] == [r[:3] for r in whole] and len(cut) == 61 * 5
    blocks, lengths = factors.longest_first(items.selectExpr("business_id cid", "order corder", "features cf"), 20)
    assert len(lengths) == 20 and lengths == sorted(lengths, reverse=True)
    asked = users.where("order < 60").selectExpr("user_id qid", "features qf", "0L extra", "0L qb")
    first = factors._top_in_blocks(asked, blocks.where("cb = 0").selectExpr("*", "0L qb"), ["qb"], 5)
    reach = [r.reach for r in factors.blocks_in_reach(asked, first, lengths, 5).collect()]
    assert len(reach) == 60 and sum(reach) < 60 * 19 / 3


def test_most_groups_of_near_vectors_are_skipped(spark):
    draw = np.random.default_rng(11)
    # Made-up unit vectors in twenty bundles.
    vectors = np.repeat(draw.normal(size=(20, 6)), 1000, axis=0) + draw.normal(size=(20000, 6)) / 50
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    asked, scored = vectors[::10], []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(self.shape[0] * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    row, place, score = factors._best_rows(asked.view(Counted), vectors, np.full(len(asked), 5), np.full(len(asked), -np.inf))
    assert sum(scored) < len(asked) * len(vectors) / 4
    exact = np.argsort(-(asked @ vectors.T), axis=1, kind="stable")[:, :5]
    assert [set(place[row == i]) for i in range(0, 2000, 100)] == [set(exact[i]) for i in range(0, 2000, 100)]
    assert len(row) == 5 * len(asked) and np.allclose(score, (asked[row] * vectors[place]).sum(axis=1))
