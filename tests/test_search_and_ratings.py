"""Search and rating preparation on small hand-made tables."""

import numpy as np
from pyspark.sql import functions as F

from starling.operators import indexing, ratings, search, svd
from starling.sources.schemas import BUSINESSES, REVIEWS

# Made-up businesses for the test: spacing, case and null categories.
SHOPS = [("b1", "Pizza, Bars", "Alton", "AA"), ("b2", "Pizza", "Alton", "BB"), ("b3", "Pizza,Bars", "Alton", "AA"),
         ("b4", "pizza", "Alton", "AA"), ("b5", None, "Alton", "AA"), ("b6", "Bars, Pizza", "Brill", "AA"),
         ("b1", "Pizza, Bars", "Alton", "AA")]


def _businesses(spark):
    rows = [(b, b.upper(), None, city, st, None, None, None, None, None, None, None, cats)
            for b, cats, city, st in SHOPS]
    return spark.createDataFrame(rows, BUSINESSES)


def test_search(spark):
    df = _businesses(spark)

    def ids(d):
        return sorted(r.business_id for r in d.collect())

    assert ids(search.one_per_business(search.filter_category(df, "Pizza"))) == ["b1", "b2", "b6"]
    assert ids(search.search_businesses(df, "Pizza", "Alton")) == ["b1", "b2"]
    found = search.search_businesses(df, "Pizza", "Alton", "AA").collect()
    assert [(r.business_id, r.categories) for r in found] == [("b1", ["Pizza", "Bars"])]


# Made-up reviews for the test: u1 reviewed b2 twice and one review is repeated verbatim.
CELLS = {("u1", "b1"): [5], ("u1", "b2"): [2, 4], ("u1", "b4"): [1], ("u2", "b1"): [4], ("u2", "b4"): [1],
         ("u3", "b1"): [1], ("u3", "b2"): [1], ("u3", "b4"): [5], ("u4", "b1"): [1], ("u4", "b4"): [4],
         ("u5", "b2"): [1], ("u5", "b3"): [5], ("u5", "b4"): [4]}


def _reviews(spark):
    rows, n = [], 0
    for (u, b), stars in CELLS.items():
        for s in stars:
            n += 1
            rows.append((f"r{n}", u, b, float(s), 0, 0, 0, "text", "2020-01-01 00:00:00"))
    rows.append(rows[0])
    rows.append(("r99", None, "b1", 3.0, 0, 0, 0, "no user", None))
    return spark.createDataFrame(rows, REVIEWS)


def test_rating_rows_and_means(spark):
    rows = ratings.rating_rows(_reviews(spark))
    assert rows.count() == 14
    cells = {(r.user_id, r.business_id): (r.rating, r.n) for r in ratings.mean_ratings(rows).collect()}
    assert len(cells) == 13 and cells[("u1", "b2")] == (3.0, 2)


def test_frequency_index(spark):
    rows = ratings.rating_rows(_reviews(spark))
    idx = {r.business_id: r.business_index
           for r in indexing.frequency_index(rows, "business_id", "business_index").collect()}
    assert idx == {"b4": 0, "b1": 1, "b2": 2, "b3": 3}


def test_numbering_is_dense_under_any_partitioning(spark):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"))
    for parts in (1, 3, 8):
        numbered = indexing.number_rows(df.repartition(parts), [F.col("k").asc()], "i", partitions=parts)
        got = sorted((r.k, r.i) for r in numbered.collect())
        assert [i for _, i in got] == list(range(5000))


def test_exact_svd_on_fixture(spark):
    rows = ratings.rating_rows(_reviews(spark))
    cells = ratings.mean_ratings(rows)
    users = indexing.dense_index(cells, "user_id", "user_index")
    items = indexing.dense_index(cells, "business_id", "business_index")
    indexed = cells.join(users, "user_id").join(items, "business_id")
    sigmas, uf, bf = svd.exact_svd(indexed, 5, 4, k=4)
    assert np.allclose(sigmas, [9.031720, 6.229256, 3.773970, 1.838902], atol=1e-6)
    _, uf2, bf2 = svd.exact_svd(indexed, 5, 4, k=2)
    pred = {r.business_id: r.prediction for r in svd.reconstruct(indexed, uf2, bf2).where("user_id = 'u1'").collect()}
    assert np.allclose([pred["b1"], pred["b2"], pred["b4"]], [5.134065, 1.906121, 1.561126], atol=1e-6)
    scored = svd.reconstruct(indexed, uf2, bf2)
    err = scored.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]
    assert abs(err - 0.843282) < 1e-6


def test_randomized_svd_close_to_exact(spark):
    rng = np.random.default_rng(7)
    dense = (rng.random((120, 60)) < 0.15) * rng.integers(1, 6, (120, 60))
    cells = spark.createDataFrame(
        [(int(i), int(j), float(dense[i, j])) for i, j in zip(*np.nonzero(dense))],
        "user_index long, business_index long, rating double")
    exact = np.linalg.svd(dense, compute_uv=False)[:10]
    got = np.array(svd.randomized_singular_values(cells, 120, 60, k=10, seed=3))
    assert np.all(np.abs(got - exact) / exact < 0.02)
    assert np.all(got <= exact * (1 + 1e-9))
    again = svd.randomized_singular_values(cells, 120, 60, k=10, seed=3)
    assert list(got) == list(again)
