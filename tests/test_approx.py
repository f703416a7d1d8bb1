"""Sketch-based counts stay within their error bounds of the exact counts."""

import oracle
from starling.plans import prep

EXACT_PER_BUSINESS = """
WITH rr AS (SELECT DISTINCT * FROM reviews
            WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
SELECT business_id, count(*), count(DISTINCT user_id) FROM rr GROUP BY business_id
"""

EXACT_TOTALS = """
WITH rr AS (SELECT DISTINCT * FROM reviews
            WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
SELECT count(DISTINCT user_id), count(DISTINCT business_id), count(*) FROM rr
"""


def test_business_reviewers_within_bounds(spark, sf001):
    want = {b: (n, d) for b, n, d in oracle.duck(sf001).execute(EXACT_PER_BUSINESS).fetchall()}
    got = {r.business_id: (r.n_rows, r.n_reviewers) for r in prep.approx_business_reviewers(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for b, (n, d) in want.items():
        assert got[b][0] == n
        if d < 100:
            assert got[b][1] == d
        else:
            assert abs(got[b][1] - d) <= 0.05 * d


def test_rating_counts_within_bounds(spark, sf001):
    users, items, rows = oracle.duck(sf001).execute(EXACT_TOTALS).fetchall()[0]
    got = prep.approx_rating_counts(spark, sf001).first()
    assert got.n_ratings == rows
    assert abs(got.n_users - users) <= 0.05 * users
    assert abs(got.n_businesses - items) <= 0.05 * items
