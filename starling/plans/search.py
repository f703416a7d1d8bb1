"""Search jobs over the businesses table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from starling.operators import search
from starling.operators.ratings import distinct_reviews
from starling.plans.common import save_table, tables

DEFAULT_CATEGORY = "Italian"
DEFAULT_CITY = "Alderholt"

SEARCH_COLUMNS = ["business_id", "name", "address", "city", "state", "postal_code",
                  "stars", "review_count", "is_open", "categories"]


def business_search(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY,
                    city: str = DEFAULT_CITY, state: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Businesses listing ``category`` in ``city`` (and ``state``), saved as a table."""
    (businesses,) = tables(spark, tables_dir, "businesses")
    found = search.search_businesses(businesses, category, city, state).select(*SEARCH_COLUMNS)
    return save_table(found, spark, "business-search", output)


# Matching businesses as stored, with categories as the split list.
BUSINESS_SEARCH_SQL = """
SELECT DISTINCT business_id, name, address, city, state, postal_code, stars, review_count,
       is_open, string_split(categories, ', ') AS categories
FROM businesses
WHERE city = 'Alderholt' AND list_contains(string_split(categories, ', '), 'Italian')
"""


def category_filter(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Businesses whose category list holds ``category`` exactly."""
    (businesses,) = tables(spark, tables_dir, "businesses")
    found = search.with_category_list(search.one_per_business(search.filter_category(businesses, category)))
    return found.select("business_id", "name", "city", "state", "categories")


# Businesses holding the category item, one row each.
CATEGORY_FILTER_SQL = """
SELECT DISTINCT business_id, name, city, state, string_split(categories, ', ') AS categories
FROM businesses
WHERE list_contains(string_split(categories, ', '), 'Italian')
"""


def business_preview(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY,
                     city: str = DEFAULT_CITY, state: str | None = None, n: int = 20) -> DataFrame:
    """The first ``n`` search results by business_id, numbered from 1, for display."""
    (businesses,) = tables(spark, tables_dir, "businesses")
    found = search.search_businesses(businesses, category, city, state)
    first = found.orderBy("business_id").limit(n)
    ordered = Window.orderBy("business_id")
    return first.select(F.row_number().over(ordered).cast("int").alias("position"),
                        "business_id", "name", "address", "categories")


# The first 20 matches in id order.
BUSINESS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY business_id) AS INTEGER) AS position,
       business_id, name, address, categories
FROM (SELECT DISTINCT business_id, name, address, string_split(categories, ', ') AS categories
      FROM businesses
      WHERE city = 'Alderholt' AND list_contains(string_split(categories, ', '), 'Italian')
      ORDER BY business_id LIMIT 20)
"""


def category_business_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct businesses listing each category item."""
    (businesses,) = tables(spark, tables_dir, "businesses")
    return search.category_counts(businesses)


# Distinct businesses per non-empty category item.
CATEGORY_BUSINESS_COUNTS_SQL = """
SELECT category, count(DISTINCT business_id) AS n_businesses
FROM (SELECT business_id, unnest(string_split(categories, ', ')) AS category
      FROM businesses WHERE categories IS NOT NULL)
WHERE category <> ''
GROUP BY category
"""


def top_rated_in_category(spark: SparkSession, tables_dir: str, category: str = DEFAULT_CATEGORY,
                          city: str = DEFAULT_CITY, state: str | None = None, k: int = 10) -> DataFrame:
    """Search results ranked by mean review stars (1..5 only), then review count, then id."""
    businesses, reviews = tables(spark, tables_dir, "businesses", "reviews")
    candidates = search.search_businesses(businesses, category, city, state).select("business_id", "name")
    valid = reviews.where(F.col("business_id").isNotNull() & F.col("stars").between(1, 5))
    # The candidate list is a search result: a semi-join keeps only its reviews
    # before the de-duplication and aggregation shuffles.
    theirs = valid.join(candidates.select("business_id"), "business_id", "left_semi")
    rated = (distinct_reviews(theirs, ["business_id", "stars"])
             .groupBy("business_id")
             .agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("mean_stars")))
    ranked = rated.join(candidates, "business_id")
    order = [F.desc("mean_stars"), F.desc("n_reviews"), F.asc("business_id")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "business_id", "name", "n_reviews", "mean_stars")


# Candidates of the search ranked by their mean valid review stars.
TOP_RATED_IN_CATEGORY_SQL = """
WITH c AS (SELECT DISTINCT business_id, name FROM businesses
           WHERE city = 'Alderholt' AND list_contains(string_split(categories, ', '), 'Italian')),
r AS (SELECT DISTINCT * FROM reviews WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5),
a AS (SELECT c.business_id, c.name, count(*) AS n_reviews, avg(r.stars) AS mean_stars
      FROM c JOIN r ON r.business_id = c.business_id GROUP BY c.business_id, c.name)
SELECT CAST(rank AS INTEGER) AS rank, business_id, name, n_reviews, mean_stars FROM (
  SELECT row_number() OVER (ORDER BY mean_stars DESC, n_reviews DESC, business_id) AS rank, *
  FROM a) WHERE rank <= 10
"""
