"""Cleaning raw tables: typed columns, parsed lists and times, and quarantined rows.

Each cleaner returns ``(clean, quarantine)``; quarantine rows carry a
``reason`` naming the first check they failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.lists import split_list
from starling.functions.time import parse_utc
from starling.operators.ratings import distinct_reviews

_WS_ONLY = "^[ \\t\\n\\x0B\\f\\r]*\\z"


def _split(df: DataFrame, reason: Column) -> tuple[DataFrame, DataFrame]:
    tagged = df.withColumn("reason", reason)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    return clean, tagged.where(F.col("reason").isNotNull())


def clean_businesses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per business_id with categories as a list; rows without an id quarantined."""
    reason = F.when(F.col("business_id").isNull() | F.col("business_id").rlike(_WS_ONLY),
                    F.lit("business_id"))
    clean, bad = _split(raw, reason)
    clean = clean.dropDuplicates(["business_id"]).withColumn("categories", split_list("categories"))
    return clean, bad.distinct()


def checked_reviews(raw: DataFrame) -> DataFrame:
    """Distinct reviews with ``review_ts`` and the ``reason`` that a row is invalid, null for valid rows."""
    rows = distinct_reviews(raw)
    ts = parse_utc("date")
    reason = (
        F.when(F.col("review_id").isNull(), F.lit("review_id"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("business_id").isNull(), F.lit("business_id"))
        .when(F.col("stars").isNull() | ~F.col("stars").isin(1.0, 2.0, 3.0, 4.0, 5.0), F.lit("stars"))
        .when(ts.isNull(), F.lit("date"))
    )
    return rows.withColumn("review_ts", ts).withColumn("reason", reason)


def clean_reviews(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct valid reviews with ``review_ts``; the rest quarantined with a reason."""
    rows = checked_reviews(raw)
    return rows.where(F.col("reason").isNull()).drop("date", "reason"), rows.where(F.col("reason").isNotNull()).drop("review_ts")


def _best_profile_order() -> list[Column]:
    return [F.col("fans").desc_nulls_last(), F.col("name").asc_nulls_last(),
            F.col("review_count").desc_nulls_last(), F.col("friends").asc_nulls_last(),
            F.col("member_since").asc_nulls_last(), F.col("elite").asc_nulls_last()]


def best_profiles(members: DataFrame) -> DataFrame:
    """One row per non-null user_id: highest fans (null lowest), then lowest name (null last).

    The filter on the row number lets Spark keep only each key's best row
    before the shuffle (a window group limit), so a user exported many times
    sends one row per map task.
    """
    best = Window.partitionBy("user_id").orderBy(*_best_profile_order())
    return (members.where(F.col("user_id").isNotNull())
            .withColumn("_rn", F.row_number().over(best)).where(F.col("_rn") == 1).drop("_rn"))


def friend_list(col: str = "friends") -> Column:
    c = F.col(col)
    empty = c.isNull() | (c == F.lit("")) | (c == F.lit("None"))
    return F.when(empty, F.array().cast("array<string>")).otherwise(split_list(c))


def elite_years(col: str = "elite") -> Column:
    c = F.col(col)
    years = F.transform(F.split(c, ",", -1), lambda y: y.try_cast("int"))
    return F.when(c.isNull() | (c == F.lit("")), F.array().cast("array<int>")).otherwise(years)


def clean_members(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One profile per user_id with friend and elite lists; rows without a user quarantined."""
    clean, bad = _split(raw, F.when(F.col("user_id").isNull(), F.lit("user_id")))
    profiles = best_profiles(clean).withColumn("friends", friend_list()).withColumn("elite", elite_years())
    return profiles.select(*raw.columns), bad


def clean_tips(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct tips with ``tip_ts``; tips without a user quarantined."""
    rows = raw.distinct()
    clean, bad = _split(rows, F.when(F.col("user_id").isNull(), F.lit("user_id")))
    clean = clean.select("user_id", "business_id", "text", parse_utc("date").alias("tip_ts"),
                         "compliment_count")
    return clean, bad


def explode_checkins(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per listed check-in time; items that do not parse are quarantined."""
    items = raw.select("business_id", F.explode(split_list("date")).alias("raw_text"))
    parsed = items.withColumn("checkin_ts", parse_utc("raw_text"))
    clean = parsed.where(F.col("checkin_ts").isNotNull()).select("business_id", "checkin_ts")
    bad = parsed.where(F.col("checkin_ts").isNull()).select(
        "business_id", "raw_text", F.lit("checkin_ts").alias("reason"))
    return clean, bad


def clean_photos(raw: DataFrame) -> DataFrame:
    """Photo metadata with blank captions as null."""
    caption = F.when(F.col("caption").rlike(_WS_ONLY), F.lit(None)).otherwise(F.col("caption"))
    return raw.select("photo_id", "business_id", caption.alias("caption"), "label")
