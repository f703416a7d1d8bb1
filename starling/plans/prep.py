"""Rating preparation jobs: indexes, counts, cells, samples, splits and tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.text import ENGLISH_STOP_WORDS, remove_stop_words, tokenize
from starling.operators import indexing, ratings
from starling.plans.common import save_table, tables

# Rating rows in DuckDB: usable reviews with verbatim repeats removed.
_RATING_ROWS_CTE = """
rr AS (SELECT DISTINCT * FROM reviews
       WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)"""


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    (reviews,) = tables(spark, tables_dir, "reviews")
    return reviews


def _usable(reviews: DataFrame) -> DataFrame:
    return reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull()
                         & F.col("stars").isNotNull())


def user_dense_index(reviews: DataFrame) -> DataFrame:
    return indexing.dense_index(_usable(reviews), "user_id", "user_index")


def business_dense_index(reviews: DataFrame) -> DataFrame:
    return indexing.dense_index(_usable(reviews), "business_id", "business_index")


def dense_user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewers numbered 0..n-1 in id order."""
    return user_dense_index(_reviews(spark, tables_dir)).select("user_id", "user_index")


# Reviewers numbered in code-point order.
DENSE_USER_INDEX_SQL = """
SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_index
FROM (SELECT DISTINCT user_id FROM reviews
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
"""


def dense_business_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewed businesses numbered 0..n-1 in id order."""
    return business_dense_index(_reviews(spark, tables_dir)).select("business_id", "business_index")


# Reviewed businesses numbered in code-point order.
DENSE_BUSINESS_INDEX_SQL = """
SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS business_index
FROM (SELECT DISTINCT business_id FROM reviews
      WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
"""


def user_frequency(rows: DataFrame) -> DataFrame:
    return indexing.frequency_index(rows, "user_id", "user_index")


def business_frequency(rows: DataFrame) -> DataFrame:
    return indexing.frequency_index(rows, "business_id", "business_index")


def user_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers numbered by descending rating-row count, ties by id."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir))
    return user_frequency(rows).select("user_id", "user_index", "n")


# Reviewers by descending rating rows, then id.
USER_FREQUENCY_INDEX_SQL = f"""
WITH {_RATING_ROWS_CTE}
SELECT user_id, row_number() OVER (ORDER BY n DESC, user_id) - 1 AS user_index, n
FROM (SELECT user_id, count(*) AS n FROM rr GROUP BY user_id)
"""


def business_frequency_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Businesses numbered by descending rating-row count, ties by id."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir))
    return business_frequency(rows).select("business_id", "business_index", "n")


# Businesses by descending rating rows, then id.
BUSINESS_FREQUENCY_INDEX_SQL = f"""
WITH {_RATING_ROWS_CTE}
SELECT business_id, row_number() OVER (ORDER BY n DESC, business_id) - 1 AS business_index, n
FROM (SELECT business_id, count(*) AS n FROM rr GROUP BY business_id)
"""


def lookup_user_index(spark: SparkSession, tables_dir: str, user_id: str | None = None) -> DataFrame:
    """The frequency index of one user; without an id, of the first reviewer in id order."""
    reviews = _reviews(spark, tables_dir)
    if user_id is None:
        wanted = ratings.first_ids(reviews, "user_id", 1).select(F.col("id").alias("user_id"))
    else:
        wanted = spark.createDataFrame([(user_id,)], "user_id string")
    index = user_frequency(ratings.rating_rows(reviews))
    return index.join(wanted, "user_id", "left_semi").select("user_id", "user_index")


# Frequency index of the first reviewer id.
LOOKUP_USER_INDEX_SQL = f"""
WITH {_RATING_ROWS_CTE},
idx AS (SELECT user_id, row_number() OVER (ORDER BY n DESC, user_id) - 1 AS user_index
        FROM (SELECT user_id, count(*) AS n FROM rr GROUP BY user_id))
SELECT user_id, user_index FROM idx
WHERE user_id = (SELECT min(user_id) FROM reviews WHERE user_id IS NOT NULL)
"""


def encode_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows with both string ids replaced by their dense indexes."""
    reviews = _reviews(spark, tables_dir)
    rows = ratings.rating_rows(reviews)
    users = user_dense_index(reviews)
    items = business_dense_index(reviews)
    return (rows.join(users, "user_id").join(items, "business_id")
            .select("review_id", "user_index", "business_index", "stars"))


# Rating rows under dense indexes.
ENCODE_RATINGS_SQL = f"""
WITH {_RATING_ROWS_CTE},
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_index
      FROM (SELECT DISTINCT user_id FROM rr)),
b AS (SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS business_index
      FROM (SELECT DISTINCT business_id FROM rr))
SELECT rr.review_id, u.user_index, b.business_index, rr.stars
FROM rr JOIN u USING (user_id) JOIN b USING (business_id)
"""


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct users, businesses, cells and the rating-row count."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir))
    return ratings.rating_counts(rows).select("n_users", "n_businesses", "n_ratings", "n_cells")


# Exact counts over rating rows.
RATING_COUNTS_SQL = f"""
WITH {_RATING_ROWS_CTE}
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT business_id) AS n_businesses,
       count(*) AS n_ratings, count(DISTINCT (user_id, business_id)) AS n_cells
FROM rr
"""


def approx_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based distinct users and businesses with the exact row count."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir), ["user_id", "business_id"])
    return ratings.approx_rating_counts(rows)


def approx_business_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: exact rating rows and a sketch of its distinct reviewers."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir), ["user_id", "business_id"])
    return ratings.approx_reviewers_per_business(rows)


def mean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stars per (user, business) cell, repeat reviews merged."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir))
    return ratings.mean_ratings(rows).select("user_id", "business_id", "rating", "n")


# Mean stars per cell.
MEAN_RATINGS_SQL = f"""
WITH {_RATING_ROWS_CTE}
SELECT user_id, business_id, avg(stars) AS rating, count(*) AS n FROM rr GROUP BY 1, 2
"""


def ratings_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's cells gathered into one list sorted by business_id."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir))
    return ratings.ratings_by_user(ratings.mean_ratings(rows)).select("user_id", "n_cells", "ratings")


# Per-user sorted cell lists.
RATINGS_BY_USER_SQL = f"""
WITH {_RATING_ROWS_CTE},
c AS (SELECT user_id, business_id, avg(stars) AS rating FROM rr GROUP BY 1, 2)
SELECT user_id, count(*) AS n_cells,
       list({{'business_id': business_id, 'rating': rating}} ORDER BY business_id) AS ratings
FROM c GROUP BY user_id
"""


def rating_matrix_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored cells of the users x businesses mean-rating matrix under dense indexes."""
    reviews = _reviews(spark, tables_dir)
    cells = ratings.mean_ratings(ratings.rating_rows(reviews))
    return (cells.join(user_dense_index(reviews), "user_id")
            .join(business_dense_index(reviews), "business_id")
            .select("user_index", "business_index", "rating"))


# Mean-rating cells under dense indexes.
RATING_MATRIX_CELLS_SQL = f"""
WITH {_RATING_ROWS_CTE},
u AS (SELECT user_id, row_number() OVER (ORDER BY user_id) - 1 AS user_index
      FROM (SELECT DISTINCT user_id FROM rr)),
b AS (SELECT business_id, row_number() OVER (ORDER BY business_id) - 1 AS business_index
      FROM (SELECT DISTINCT business_id FROM rr)),
c AS (SELECT user_id, business_id, avg(stars) AS rating FROM rr GROUP BY 1, 2)
SELECT u.user_index, b.business_index, c.rating
FROM c JOIN u USING (user_id) JOIN b USING (business_id)
"""


def sorted_rating_table(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The matrix cells written in order of user and business, within and across files, with their ``position``.

    Readers of a range of users open only the files that hold it.
    """
    cells = indexing.number_rows(rating_matrix_cells(spark, tables_dir), [F.col("user_index"), F.col("business_index")], "position")
    # Numbering leaves the rows in ranges of the order, one after the other; the files keep them.
    ordered = cells.select("position", "user_index", "business_index", "rating").sortWithinPartitions("position")
    return save_table(ordered, spark, "ratings-sorted", output)


# Mean-rating cells numbered in order of user and business.
SORTED_RATING_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY user_index, business_index) - 1 AS position, user_index, business_index, rating
FROM ({RATING_MATRIX_CELLS_SQL})
"""


def _rated_1_to_5(reviews: DataFrame) -> DataFrame:
    return ratings.rating_rows(reviews.where(F.col("stars").between(1, 5)),
                               ["user_id", "business_id", "stars", "date"])


def business_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: review rows, distinct reviewers, mean stars, listed name and city."""
    reviews, businesses = tables(spark, tables_dir, "reviews", "businesses")
    return ratings.business_summary(_rated_1_to_5(reviews), businesses)


# Per-business review statistics with the listing's name and city.
BUSINESS_RATING_SUMMARY_SQL = f"""
WITH {_RATING_ROWS_CTE},
s AS (SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_reviewers,
             avg(stars) AS mean_stars
      FROM rr WHERE stars BETWEEN 1 AND 5 GROUP BY business_id),
l AS (SELECT DISTINCT business_id, name, city FROM businesses)
SELECT s.business_id, l.name, l.city, s.n_reviews, s.n_reviewers, s.mean_stars
FROM s LEFT JOIN l USING (business_id)
"""


def member_review_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: review rows, businesses, mean stars, first and last date."""
    return ratings.member_activity(_rated_1_to_5(_reviews(spark, tables_dir)))


# Per-reviewer activity over 1..5-star rating rows.
MEMBER_REVIEW_ACTIVITY_SQL = f"""
WITH {_RATING_ROWS_CTE}
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars, min(date) AS first_date, max(date) AS last_date
FROM rr WHERE stars BETWEEN 1 AND 5 GROUP BY user_id
"""


def keyed_review_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.1,
                        salt: str = "s42") -> DataFrame:
    """Reviews whose keyed hash of review_id falls below ``fraction``."""
    return ratings.keyed_sample(_reviews(spark, tables_dir), fraction, salt)


# Keyed 10% sample of reviews.
KEYED_REVIEW_SAMPLE_SQL = """
SELECT * FROM reviews
WHERE CAST('0x' || substr(md5('s42|' || review_id), 1, 8) AS BIGINT) < 0.1 * 4294967296
"""


def train_test_split(spark: SparkSession, tables_dir: str, test_fraction: float = 0.2,
                     salt: str = "t42") -> DataFrame:
    """Every review labelled 'train' or 'test' by a keyed hash of review_id."""
    labelled = ratings.label_split(_reviews(spark, tables_dir), test_fraction, salt)
    return labelled.select("review_id", "user_id", "business_id", "stars", "split")


# 80/20 keyed labels.
TRAIN_TEST_SPLIT_SQL = """
SELECT review_id, user_id, business_id, stars,
       CASE WHEN CAST('0x' || substr(md5('t42|' || review_id), 1, 8) AS BIGINT) < 0.2 * 4294967296
            THEN 'test' ELSE 'train' END AS split
FROM reviews
"""


def requested_users(reviews: DataFrame, n: int = 3) -> DataFrame:
    """The default request: the first ``n`` reviewer ids in id order."""
    return ratings.first_ids(reviews, "user_id", n).select(F.col("id").alias("user_id"))


def reviews_by_users(spark: SparkSession, tables_dir: str, user_ids: list[str] | None = None) -> DataFrame:
    """All reviews by the listed users (by default the first three reviewer ids)."""
    reviews = _reviews(spark, tables_dir)
    if user_ids is None:
        wanted = requested_users(reviews)
    else:
        wanted = spark.createDataFrame([(u,) for u in user_ids], "user_id string")
    return ratings.rows_by_users(reviews, wanted)


# Reviews of the first three reviewer ids.
REVIEWS_BY_USERS_SQL = """
SELECT * FROM reviews
WHERE user_id IN (SELECT DISTINCT user_id FROM reviews WHERE user_id IS NOT NULL
                  ORDER BY user_id LIMIT 3)
"""


def pick_ids(spark: SparkSession, tables_dir: str, n: int = 3, column: str = "user_id") -> DataFrame:
    """The first ``n`` distinct ids of ``column`` in id order, numbered from 1."""
    return ratings.first_ids(_reviews(spark, tables_dir), column, n)


# First three reviewer ids.
PICK_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS position, id
FROM (SELECT DISTINCT user_id AS id FROM reviews WHERE user_id IS NOT NULL ORDER BY id LIMIT 3)
"""


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of every review."""
    return _reviews(spark, tables_dir).select("review_id", tokenize("text").alias("words"))


# Tokens in DuckDB: lower-case, drop trailing separators, split on each separator.
_TOKENS_SQL_EXPR = r"""CASE WHEN text IS NULL THEN NULL
       WHEN text <> '' AND regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN []
       ELSE regexp_split_to_array(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', ''),
                                  '[ \t\n\x0B\f\r]') END"""

REVIEW_TOKENS_SQL = f"""
SELECT review_id, {_TOKENS_SQL_EXPR} AS words FROM reviews
"""

_STOP_LIST_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)


def review_filtered_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review tokens without English stop words."""
    words = _reviews(spark, tables_dir).select("review_id", tokenize("text").alias("words"))
    return words.withColumn("filtered", remove_stop_words("words"))


# Tokens with stop words removed, ignoring case.
REVIEW_FILTERED_TOKENS_SQL = f"""
SELECT review_id, words, list_filter(words, lambda w: lower(w) NOT IN ({_STOP_LIST_SQL})) AS filtered
FROM (SELECT review_id, {_TOKENS_SQL_EXPR} AS words FROM reviews)
"""


def prepare_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows with user and business frequency indexes, tokens and filtered tokens."""
    rows = ratings.rating_rows(_reviews(spark, tables_dir),
                               ["review_id", "user_id", "business_id", "stars", "text"])
    rows = rows.persist()
    users = user_frequency(rows).select("user_id", "user_index")
    items = business_frequency(rows).select("business_id", "business_index")
    words = tokenize("text")
    return (rows.join(users, "user_id").join(items, "business_id")
            .withColumn("words", words)
            .withColumn("filtered", remove_stop_words("words"))
            .select("review_id", "user_id", "business_id", "stars", "user_index",
                    "business_index", "words", "filtered"))


# Rating rows with frequency indexes fitted on them, tokens and filtered tokens.
PREPARE_REVIEWS_SQL = f"""
WITH {_RATING_ROWS_CTE},
ui AS (SELECT user_id, row_number() OVER (ORDER BY n DESC, user_id) - 1 AS user_index
       FROM (SELECT user_id, count(*) AS n FROM rr GROUP BY user_id)),
bi AS (SELECT business_id, row_number() OVER (ORDER BY n DESC, business_id) - 1 AS business_index
       FROM (SELECT business_id, count(*) AS n FROM rr GROUP BY business_id)),
t AS (SELECT rr.*, {_TOKENS_SQL_EXPR} AS words FROM rr)
SELECT review_id, user_id, business_id, stars, user_index, business_index, words,
       list_filter(words, lambda w: lower(w) NOT IN ({_STOP_LIST_SQL})) AS filtered
FROM t JOIN ui USING (user_id) JOIN bi USING (business_id)
"""
