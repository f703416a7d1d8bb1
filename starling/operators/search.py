"""Business search: category, city and state filters over the businesses table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.lists import list_has, split_list


def filter_category(businesses: DataFrame, category: str) -> DataFrame:
    """Rows whose comma-space list holds ``category`` exactly; null lists never match."""
    return businesses.where(list_has("categories", category))


def filter_city(businesses: DataFrame, city: str) -> DataFrame:
    return businesses.where(F.col("city") == F.lit(city))


def filter_state(businesses: DataFrame, state: str | None) -> DataFrame:
    """Exact state match; ``None`` keeps every row."""
    if state is None:
        return businesses
    return businesses.where(F.col("state") == F.lit(state))


def one_per_business(businesses: DataFrame) -> DataFrame:
    """Collapse verbatim copies; rows sharing a business_id are copies of each other."""
    return businesses.dropDuplicates(["business_id"])


def with_category_list(businesses: DataFrame) -> DataFrame:
    return businesses.withColumn("categories", split_list("categories"))


def search_businesses(businesses: DataFrame, category: str, city: str,
                      state: str | None = None) -> DataFrame:
    """Businesses in ``city`` (and ``state`` when given) that list ``category``.

    The equality filters run first so they reach the Parquet scan; the
    de-duplication shuffle then only sees matching rows.
    """
    matches = filter_category(filter_state(filter_city(businesses, city), state), category)
    return with_category_list(one_per_business(matches))


def category_counts(businesses: DataFrame) -> DataFrame:
    """Distinct businesses per category item; null lists and empty items are skipped."""
    items = (
        businesses.where(F.col("categories").isNotNull())
        .select("business_id", F.explode(split_list("categories")).alias("category"))
        .where(F.col("category") != F.lit(""))
    )
    return items.groupBy("category").agg(F.countDistinct("business_id").alias("n_businesses"))
