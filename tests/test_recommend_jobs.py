"""Training, tuning and the end-to-end recommendation job: invariants that must hold."""

import numpy as np
from pyspark.sql import functions as F

from starling.operators import als, ratings
from starling.plans import recommend
from starling.plans.common import tables


def test_fit_als_saves_factors_for_every_rated_entity(spark, sf001):
    factors = recommend.fit_als(spark, sf001).persist()
    (reviews,) = tables(spark, sf001, "reviews")
    rows = ratings.rating_rows(reviews)
    users = {r.user_id for r in rows.select("user_id").distinct().collect()}
    items = {r.business_id for r in rows.select("business_id").distinct().collect()}
    got_u = {r.id for r in factors.where(F.col("kind") == "user").collect()}
    got_b = {r.id for r in factors.where(F.col("kind") == "business").collect()}
    assert got_u == users and got_b == items
    assert {len(r.features) for r in factors.collect()} == {10}


def test_cross_validation_chooses_one_setting(spark):
    # Made-up ratings for the test: two taste groups over 30 users and 12 items.
    rows = [(f"r{u}-{i}", u, i, float(1 + (u + i) % 5)) for u in range(30) for i in range(12) if (u + i) % 3]
    df = spark.createDataFrame(rows, "review_id string, user_index long, business_index long, stars double")
    result = als.cross_validate(df, max_iters=(2, 4), folds=3, rank=3, reg=0.01, implicit=True, alpha=1.0)
    got = result.collect()
    assert sorted(r.max_iter for r in got) == [2, 4]
    assert sum(r.chosen for r in got) == 1
    best = min(got, key=lambda r: r.mean_rmse)
    assert best.chosen


def test_cross_validation_trains_on_folds_only(spark, monkeypatch):
    # Made-up ratings for the test.
    rows = [(f"r{u}-{i}", u, i, float(1 + (u + i) % 5)) for u in range(20) for i in range(10)]
    df = spark.createDataFrame(rows, "review_id string, user_index long, business_index long, stars double")
    trained, fit = [], als.ALS._fit
    monkeypatch.setattr(als.ALS, "_fit", lambda self, data: trained.append((self.getMaxIter(), data.count())) or fit(self, data))
    als.cross_validate(df, max_iters=(1, 2), folds=2, rank=2)
    assert sorted(n for n, _ in trained) == [1, 1, 2, 2]
    assert sum(count for _, count in trained) == 2 * len(rows)


def test_recommendation_job_laws(spark, sf001):
    out = recommend.als_recommendation_job(spark, sf001, fraction=0.5).persist()
    rows = out.collect()
    assert rows, "the three most active training reviewers always get recommendations"
    (reviews,) = tables(spark, sf001, "reviews")
    known_users = {r.user_id for r in reviews.select("user_id").distinct().collect()}
    known_items = {r.business_id for r in reviews.select("business_id").distinct().collect()}
    lists = {}
    for r in rows:
        lists.setdefault((r.kind, r.id), []).append((r.rank, r.score, r.rec_id))
        if r.kind == "user":
            assert r.id in known_users and r.rec_id in known_items
        else:
            assert r.id in known_items and r.rec_id in known_users
    for ranked in lists.values():
        ranked.sort()
        assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
        scores = [s for _, s, _ in ranked]
        assert scores == sorted(scores, reverse=True)
        assert len(ranked) == 7


def test_requests_on_saved_factors(spark, sf001, tmp_path):
    model = str(tmp_path / "model")
    recommend.fit_als(spark, sf001, output=model, max_iter=2)
    (reviews,) = tables(spark, sf001, "reviews")
    rated = reviews.where("user_id is not null and business_id is not null and stars is not null")
    first, second = [r.user_id for r in rated.select("user_id").distinct().orderBy("user_id").limit(2).collect()]
    asked = [first, "no such id", first, second]
    best = recommend.recommend_from_model(spark, sf001, model, asked, k=3).collect()
    assert sorted((r.user_id, r["rank"]) for r in best) == [(u, n) for u in (first, second) for n in (1, 2, 3)]
    seen = {(r.user_id, r.business_id) for r in rated.where(F.col("user_id").isin(first, second)).collect()}
    new = recommend.recommend_from_model(spark, sf001, model, asked, k=3, unseen=True).collect()
    assert len(new) == 6 and not seen & {(r.user_id, r.business_id) for r in new}
    audience = recommend.audience_from_model(spark, sf001, model, asked, k=2).collect()
    assert {r.business_id for r in audience} == {b for _, b in seen} and len(audience) == 2 * len({b for _, b in seen})
    assert recommend.recommend_from_model(spark, sf001, model, ["no such id"]).count() == 0


def test_every_business_gets_an_audience_from_saved_factors(spark, sf001, tmp_path):
    model = str(tmp_path / "model")
    rows = recommend.trained_business_audiences(spark, sf001, k=4, output=model, max_iter=3).collect()
    users, businesses = ({r[0]: np.array(r.features) for r in spark.read.parquet(f"{model}/{kind}").collect()} for kind in ("users", "businesses"))
    assert len(rows) == 4 * len(businesses) == 4 * len({r.business_id for r in rows})
    matrix = np.stack(list(users.values()))
    for row in rows:
        scores = np.sort(matrix @ businesses[row.business_id])[::-1]
        assert abs(row.score - scores[row["rank"] - 1]) < 1e-9 and abs(row.score - users[row.user_id] @ businesses[row.business_id]) < 1e-9
