"""Business activity beyond reviews: check-in rhythms and tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.time import utc_hour_of_day, utc_iso_weekday
from starling.operators import ingest
from starling.operators.search import one_per_business
from starling.plans.common import tables


def checkin_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per business, ISO weekday (1 = Monday) and hour of day, in UTC.

    The busiest business lists thousands of times in one value; the explode
    spreads them over rows and the count is partially aggregated, so that
    business costs no more than its share of rows.
    """
    (raw,) = tables(spark, tables_dir, "checkins")
    times, _ = ingest.explode_checkins(raw)
    return (times.groupBy("business_id", utc_iso_weekday("checkin_ts").alias("weekday"),
                          utc_hour_of_day("checkin_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_checkins")))


# Check-in counts per business, ISO weekday and hour.
CHECKIN_HOURLY_PROFILE_SQL = """
WITH t AS (SELECT business_id, strptime(item, '%Y-%m-%d %H:%M:%S') AS ts
           FROM (SELECT business_id, unnest(string_split(date, ', ')) AS item FROM checkins)
           WHERE try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT business_id, CAST(isodow(ts) AS INTEGER) AS weekday, CAST(hour(ts) AS INTEGER) AS hour,
       count(*) AS n_checkins
FROM t GROUP BY 1, 2, 3
"""


def business_open_hours_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check-ins per city and hour of day with each hour's share, to compare busy hours across cities."""
    raw, businesses = tables(spark, tables_dir, "checkins", "businesses")
    times, _ = ingest.explode_checkins(raw)
    # One row per business and hour is left before the join, however busy a business is.
    hourly = times.groupBy("business_id", utc_hour_of_day("checkin_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    cities = one_per_business(businesses.select("business_id", "city")).where("city is not null")
    counted = hourly.join(cities, "business_id").groupBy("city").agg(
        F.sum("n").alias("total"), *(F.coalesce(F.sum(F.when(F.col("hour") == h, F.col("n"))), F.lit(0)).alias(f"h{h}") for h in range(24)))
    spread = counted.select("city", "total", F.posexplode(F.array(*(f"h{h}" for h in range(24)))).alias("hour", "n_checkins"))
    return spread.select("city", "hour", "n_checkins", (F.col("n_checkins") / F.col("total")).alias("share"))


# Check-ins per city and hour, with 24 rows for every city that has any.
BUSINESS_OPEN_HOURS_PROFILE_SQL = """
WITH t AS (SELECT business_id, CAST(hour(try_strptime(item, '%Y-%m-%d %H:%M:%S')) AS INTEGER) AS hour
           FROM (SELECT business_id, unnest(string_split(date, ', ')) AS item FROM checkins)
           WHERE try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
b AS (SELECT business_id, any_value(city) AS city FROM businesses GROUP BY 1),
c AS (SELECT city, hour FROM t JOIN b USING (business_id) WHERE city IS NOT NULL),
h AS (SELECT CAST(range AS INTEGER) AS hour FROM range(24)),
n AS (SELECT city, hour, count(*) AS n FROM c GROUP BY 1, 2)
SELECT a.city, h.hour, coalesce(n.n, 0) AS n_checkins, coalesce(n.n, 0) / a.total AS share
FROM (SELECT city, count(*) AS total FROM c GROUP BY 1) a CROSS JOIN h LEFT JOIN n ON n.city = a.city AND n.hour = h.hour
"""


def tip_business_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business: distinct tips by known users, distinct tippers, compliments, last tip time."""
    (raw,) = tables(spark, tables_dir, "tips")
    clean, _ = ingest.clean_tips(raw)
    return clean.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_tips"),
        F.countDistinct("user_id").alias("n_tippers"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("n_compliments"),
        F.max("tip_ts").alias("last_tip_ts"),
    )


# Tip statistics per business over distinct tips with a user.
TIP_BUSINESS_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT * FROM tips WHERE user_id IS NOT NULL)
SELECT business_id, count(*) AS n_tips, count(DISTINCT user_id) AS n_tippers,
       CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS n_compliments,
       max(CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS last_tip_ts
FROM t GROUP BY business_id
"""


def photo_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Photos per business and label (null labels counted under null), with captioned photos."""
    (raw,) = tables(spark, tables_dir, "photos")
    photos = ingest.clean_photos(raw)
    return photos.groupBy("business_id", "label").agg(
        F.count(F.lit(1)).alias("n_photos"),
        F.count("caption").alias("n_captioned"))


# Photos and captioned photos per business and label.
PHOTO_LABEL_COUNTS_SQL = """
SELECT business_id, label, count(*) AS n_photos,
       count(CASE WHEN regexp_full_match(caption, '[ \\t\\n\\x0B\\f\\r]*') THEN NULL ELSE caption END)
         AS n_captioned
FROM photos GROUP BY business_id, label
"""
