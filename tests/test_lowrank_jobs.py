"""The SVD evaluation job and its report."""

import numpy as np

import oracle
from starling.operators import svd
from starling.plans import lowrank


def test_evaluation_with_holdout_matches_numpy(spark, sf001):
    row = lowrank.evaluate(spark, sf001, fraction=0.5, k=25, holdout=True).first()
    con = oracle.duck(sf001)
    cells = con.execute("""
        WITH rr AS (SELECT DISTINCT * FROM reviews
                    WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
                      AND CAST('0x' || substr(md5('s42|' || review_id), 1, 8) AS BIGINT) < 0.5 * 4294967296)
        SELECT user_id, business_id, avg(stars),
               CAST('0x' || substr(md5('v42|' || user_id || '|' || business_id), 1, 8) AS BIGINT)
                 < 0.1 * 4294967296
        FROM rr GROUP BY 1, 2""").fetchall()
    users = sorted({c[0] for c in cells})
    items = sorted({c[1] for c in cells})
    ui = {u: i for i, u in enumerate(users)}
    bi = {b: i for i, b in enumerate(items)}
    fit = np.zeros((len(users), len(items)))
    for u, b, r, test in cells:
        if not test:
            fit[ui[u], bi[b]] = r
    u_, s_, vt = np.linalg.svd(fit, full_matrices=False)
    k = min(25, len(users), len(items))
    approx = (u_[:, :k] * s_[:k]) @ vt[:k]
    errs = [(r - approx[ui[u], bi[b]]) ** 2 for u, b, r, test in cells if test]
    assert row.n_users == len(users) and row.n_businesses == len(items)
    assert row.n_test == len(errs) and row.holdout is True
    assert abs(row.rmse - np.sqrt(np.mean(errs))) < 1e-6


def test_report_lines(spark, sf001):
    lines = [r.line for r in lowrank.svd_report_lines(spark, sf001, fraction=0.5).orderBy("line_no").collect()]
    assert len(lines) == 4
    assert lines[0].startswith("Number of users: ") and lines[1].startswith("Number of businesses: ")
    assert lines[2] == "RMSE result: "
    float(lines[3])


def test_low_rank_matrix_has_true_zero_sigmas(spark):
    cells = spark.createDataFrame([(u, b, float((u % 3 + 1) * (b % 2 + 1))) for u in range(12) for b in range(8)],
                                  "user_index long, business_index long, rating double")
    sigmas, _, _ = svd.exact_svd(cells, 12, 8, k=5)
    want = np.linalg.norm([(u % 3 + 1) * (b % 2 + 1) for u in range(12) for b in range(8)])
    assert abs(sigmas[0] - want) < 1e-9 and sigmas[1:] == [0.0] * 4


def test_reconstruction_and_errors_match_numpy(spark, sf001):
    rows = lowrank.svd_reconstruct_cells(spark, sf001).toPandas()
    at = np.unique(rows.user_id, return_inverse=True)[1], np.unique(rows.business_id, return_inverse=True)[1]
    matrix = np.zeros((at[0].max() + 1, at[1].max() + 1))
    matrix[at] = rows.rating
    u, s, vt = np.linalg.svd(matrix, full_matrices=False)
    want = ((u[:, :25] * s[:25]) @ vt[:25])[at]
    assert np.abs(rows.prediction - want).max() < 1e-8
    known = dict(zip(zip(rows.user_id, rows.business_id), (rows.rating - want) ** 2))
    errors = lowrank.svd_squared_errors(spark, sf001).collect()
    assert errors and all(abs(r.squared_error - known[r.user_id, r.business_id]) < 1e-7 for r in errors)


def test_a_hot_business_is_split_over_buckets(spark):
    cells = spark.createDataFrame([(u, 0 if u % 2 else u, 1.0 + u % 5) for u in range(400)], "user_index long, business_index long, rating double")
    matrix = svd.RatingMatrix(cells)
    sizes = [r["count"] for r in matrix.cells["business_index"].where("business_index = 0").groupBy("part").count().collect()]
    assert len(sizes) >= 4 and max(sizes) < 80
    found, _, _ = svd.exact_svd(cells, 400, 400, k=5)
    dense = np.zeros((400, 400))
    for u, b, r in cells.collect():
        dense[u, b] = r
    assert np.allclose(found, np.linalg.svd(dense, compute_uv=False)[:5], rtol=1e-10)


def test_matrix_without_cells(spark):
    cells = spark.createDataFrame([], "user_index long, business_index long, rating double")
    sigmas, users, items = svd.exact_svd(cells, 3, 4, k=5)
    assert sigmas == [0.0] * 3 and users.isEmpty() and items.isEmpty()


def test_a_product_returns_one_partial_sum_per_business_and_group(spark):
    cells = spark.range(12000).selectExpr("id div 10 as user_index", "id % 10 as business_index", "1.0 + id % 7 as rating")
    matrix = svd.RatingMatrix(cells.selectExpr("user_index", "business_index", "cast(rating as double) rating"))
    vectors = spark.range(10).selectExpr("id as business_index", "array(1.0D, cast(id as double)) as features")
    partial = matrix._in_groups(vectors, svd.ITEM)
    assert partial.count() == 10 * svd.GROUPS
    dense = np.zeros((1200, 10))
    for u, b, r in cells.collect():
        dense[u, b] = r
    want = dense.T @ dense @ np.stack([np.ones(10), np.arange(10.0)], axis=1)
    got = {r.business_index: r.features for r in matrix.times_both(vectors, 2).collect()}
    assert np.allclose([got[b] for b in range(10)], want, rtol=1e-12)


def test_randomized_values_of_a_low_rank_matrix_end_in_zeros(spark):
    rows = [(u, b, float((u % 3 + 1) * (b % 2 + 1))) for u in range(60) for b in range(40)]
    cells = spark.createDataFrame(rows, "user_index long, business_index long, rating double")
    found = svd.randomized_singular_values(cells, 60, 40, k=5)
    want = np.linalg.norm([r for _, _, r in rows])
    assert abs(found[0] - want) < 1e-9 * want and found[1:] == [0.0] * 4
