"""Rating rows and the aggregates, samples and splits built on them.

A rating row is a review with a user, a business and stars; verbatim repeated
review rows count once. De-duplication compares every review column; when the
text is not needed downstream it is represented by its SHA-256 digest, so the
shuffle carries 32 bytes per row instead of the whole review text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.keys import below_fraction
from starling.sources.schemas import REVIEW_COLUMNS

_TEXT_DIGEST = "_text_sha256"
_IDENTITY = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "date"]


def distinct_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reviews with verbatim repeats removed, projected to ``columns`` (all by default)."""
    columns = columns or REVIEW_COLUMNS
    if "text" in columns:
        # The text itself is kept, so it is also the grouping key: a hash
        # aggregate with map-side de-duplication.
        return reviews.select(*REVIEW_COLUMNS).distinct().select(*columns)
    keyed = reviews.select(*_IDENTITY, F.sha2(F.col("text"), 256).alias(_TEXT_DIGEST))
    return keyed.distinct().select(*columns)


def rating_rows(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Reviews with non-null user_id, business_id and stars, verbatim repeats once."""
    columns = columns or ["review_id", "user_id", "business_id", "stars"]
    usable = reviews.where(
        F.col("user_id").isNotNull() & F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    return distinct_reviews(usable, columns)


def mean_ratings(rows: DataFrame) -> DataFrame:
    """One cell per (user_id, business_id): mean stars and the number of rows averaged."""
    return rows.groupBy("user_id", "business_id").agg(
        F.avg("stars").alias("rating"), F.count(F.lit(1)).alias("n"))


def rating_counts(rows: DataFrame) -> DataFrame:
    """Exact distinct users, businesses and cells, and the row count, in one pass."""
    return rows.agg(
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("business_id").alias("n_businesses"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id", "business_id").alias("n_cells"),
    )


def approx_rating_counts(rows: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ distinct counts (no distinct shuffle) with the exact row count."""
    return rows.agg(
        F.approx_count_distinct("user_id", rsd).alias("n_users"),
        F.approx_count_distinct("business_id", rsd).alias("n_businesses"),
        F.count(F.lit(1)).alias("n_ratings"),
    )


def approx_reviewers_per_business(rows: DataFrame, rsd: float = 0.01, exact_below: int = 200) -> DataFrame:
    """Per business: exact row count and reviewer count, sketched for large businesses.

    A HyperLogLog++ sketch per business is a fixed-size partial aggregate, so
    the busiest business costs no more shuffle than any other. Businesses whose
    sketch is below ``exact_below`` are recounted exactly from their own
    (business, user) pairs, so small counts carry no sketch error.
    """
    sketched = rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("user_id", rsd).alias("_approx"),
    ).persist()
    small = sketched.where(F.col("_approx") < exact_below).select("business_id")
    exact = (rows.join(small, "business_id", "left_semi").select("business_id", "user_id").distinct()
             .groupBy("business_id").agg(F.count("user_id").alias("_exact")))
    return (sketched.join(exact, "business_id", "left")
            .select("business_id", "n_rows",
                    F.coalesce(F.col("_exact"), F.col("_approx")).cast("long").alias("n_reviewers")))


def ratings_by_user(cells: DataFrame) -> DataFrame:
    """Each user's (business_id, rating) cells as one list sorted by business_id."""
    return cells.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.sort_array(F.collect_list(F.struct("business_id", "rating"))).alias("ratings"),
    )


def keyed_sample(df: DataFrame, fraction: float, salt: str = "s42", key: str = "review_id") -> DataFrame:
    """Keep rows whose keyed hash falls below ``fraction``; all copies of a key share the fate."""
    return df.where(below_fraction(salt, fraction, key))


def label_split(df: DataFrame, test_fraction: float = 0.2, salt: str = "t42",
                key: str = "review_id", col: str = "split") -> DataFrame:
    """Label each row 'test' or 'train' by its keyed hash."""
    return df.withColumn(col, F.when(below_fraction(salt, test_fraction, key), F.lit("test"))
                         .otherwise(F.lit("train")))


def rows_by_users(reviews: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Reviews whose user_id is in ``user_ids`` (a one-column frame); repeats there do not multiply rows."""
    wanted = user_ids.select(F.col(user_ids.columns[0]).alias("user_id")).distinct()
    return reviews.join(wanted, "user_id", "left_semi").select(*reviews.columns)


def first_ids(df: DataFrame, col: str, n: int = 3) -> DataFrame:
    """The first ``n`` distinct non-null values of ``col`` in code-point order, numbered from 1."""
    from pyspark.sql import Window

    picked = df.select(F.col(col).alias("id")).where(F.col("id").isNotNull()).distinct()
    top = picked.orderBy("id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("id")).cast("int").alias("position"), "id")


def business_summary(rows: DataFrame, businesses: DataFrame) -> DataFrame:
    """Per business: review rows, distinct reviewers, mean stars, and its listed name and city."""
    stats = rows.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("user_id").alias("n_reviewers"),
        F.avg("stars").alias("mean_stars"),
    )
    listed = businesses.select("business_id", "name", "city").dropDuplicates(["business_id"])
    return stats.join(listed, "business_id", "left").select(
        "business_id", "name", "city", "n_reviews", "n_reviewers", "mean_stars")


def member_activity(rows: DataFrame) -> DataFrame:
    """Per reviewer: rows, distinct businesses, mean stars, first and last date text."""
    return rows.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.countDistinct("business_id").alias("n_businesses"),
        F.avg("stars").alias("mean_stars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
