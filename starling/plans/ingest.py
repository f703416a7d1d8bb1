"""Ingestion jobs: raw tables to clean tables plus quarantine, and the feed merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import feed as feed_ops
from starling.operators import ingest
from starling.plans.common import save_table, save_version, tables
from starling.session import new_output_dir


def _save_pair(spark: SparkSession, label: str, clean: DataFrame, bad: DataFrame,
               output: str | None) -> DataFrame:
    root = output or new_output_dir(spark, label)
    save_table(bad, spark, label, f"{root}/quarantine")
    return save_table(clean, spark, label, f"{root}/clean")


def ingest_businesses(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Clean businesses table (one row per id, categories as a list) and its quarantine."""
    (raw,) = tables(spark, tables_dir, "businesses")
    clean, bad = ingest.clean_businesses(raw)
    return _save_pair(spark, "businesses", clean, bad, output)


# One row per business with an id; categories split.
INGEST_BUSINESSES_SQL = """
SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
       review_count, is_open, attributes, string_split(categories, ', ') AS categories
FROM businesses
WHERE business_id IS NOT NULL AND NOT regexp_full_match(business_id, '[ \\t\\n\\x0B\\f\\r]*')
"""


def ingest_reviews(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Validated reviews with ``review_ts``; invalid rows quarantined with a reason.

    Both go to one table in one pass, partitioned by ``valid``.
    """
    (raw,) = tables(spark, tables_dir, "reviews")
    checked = ingest.checked_reviews(raw).withColumn("valid", F.col("reason").isNull())
    root = output or new_output_dir(spark, "reviews")
    checked.write.partitionBy("valid").parquet(root)
    return spark.read.schema(checked.schema).parquet(root).where("valid").drop("date", "reason", "valid")


# Distinct valid reviews with a parsed UTC timestamp.
INGEST_REVIEWS_SQL = """
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text,
       CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS review_ts
FROM (SELECT DISTINCT * FROM reviews)
WHERE review_id IS NOT NULL AND user_id IS NOT NULL AND business_id IS NOT NULL
  AND stars IN (1, 2, 3, 4, 5) AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def ingest_members(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One profile per user with friend and elite lists; rows without a user quarantined."""
    (raw,) = tables(spark, tables_dir, "members")
    clean, bad = ingest.clean_members(raw)
    return _save_pair(spark, "members", clean, bad, output)


# Best profile per user with parsed lists.
INGEST_MEMBERS_SQL = """
SELECT user_id, name, review_count, member_since,
       CASE WHEN friends IS NULL OR friends IN ('', 'None') THEN []
            ELSE string_split(friends, ', ') END AS friends,
       useful, funny, cool, fans,
       CASE WHEN elite IS NULL OR elite = '' THEN []
            ELSE list_transform(string_split(elite, ','), lambda y: TRY_CAST(y AS INTEGER)) END AS elite,
       average_stars, compliment_cool, compliment_note
FROM (SELECT *, row_number() OVER (
        PARTITION BY user_id
        ORDER BY fans DESC NULLS LAST, name ASC NULLS LAST, review_count DESC NULLS LAST,
                 friends ASC NULLS LAST, member_since ASC NULLS LAST, elite ASC NULLS LAST) AS rn
      FROM members WHERE user_id IS NOT NULL)
WHERE rn = 1
"""


def ingest_tips(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Distinct tips with ``tip_ts``; tips without a user quarantined."""
    (raw,) = tables(spark, tables_dir, "tips")
    clean, bad = ingest.clean_tips(raw)
    return _save_pair(spark, "tips", clean, bad, output)


# Distinct tips by known users with a parsed timestamp.
INGEST_TIPS_SQL = """
SELECT user_id, business_id, text,
       CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS tip_ts, compliment_count
FROM (SELECT DISTINCT * FROM tips) WHERE user_id IS NOT NULL
"""


def ingest_checkins(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """One row per check-in time; unparsable items quarantined."""
    (raw,) = tables(spark, tables_dir, "checkins")
    clean, bad = ingest.explode_checkins(raw)
    return _save_pair(spark, "checkins", clean, bad, output)


# Every listed check-in time that parses.
INGEST_CHECKINS_SQL = """
SELECT business_id, CAST(strptime(item, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS checkin_ts
FROM (SELECT business_id, unnest(string_split(date, ', ')) AS item FROM checkins)
WHERE try_strptime(item, '%Y-%m-%d %H:%M:%S') IS NOT NULL
"""


def ingest_photos(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Photo metadata with blank captions as null."""
    (raw,) = tables(spark, tables_dir, "photos")
    return save_table(ingest.clean_photos(raw), spark, "photos", output)


# Photos with blank captions nulled.
INGEST_PHOTOS_SQL = """
SELECT photo_id, business_id,
       CASE WHEN regexp_full_match(caption, '[ \\t\\n\\x0B\\f\\r]*') THEN NULL ELSE caption END AS caption,
       label
FROM photos
"""


def parse_review_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review columns of every non-blank feed line; malformed lines kept as text."""
    (feed,) = tables(spark, tables_dir, "review_feed")
    return feed_ops.parse_lines(feed)


# Parsed feed lines, DuckDB JSON functions.
_FEED_PARSED_CTE = """
p AS (SELECT seq, ingest_ts, line,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
      FROM review_feed
      WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')),
f AS (SELECT seq, ingest_ts,
             CASE WHEN ok THEN line ->> '$.review_id' END AS review_id,
             CASE WHEN ok THEN line ->> '$.user_id' END AS user_id,
             CASE WHEN ok THEN line ->> '$.business_id' END AS business_id,
             CASE WHEN ok THEN TRY_CAST(line ->> '$.stars' AS DOUBLE) END AS stars,
             CASE WHEN ok THEN TRY_CAST(line ->> '$.useful' AS BIGINT) END AS useful,
             CASE WHEN ok THEN TRY_CAST(line ->> '$.funny' AS BIGINT) END AS funny,
             CASE WHEN ok THEN TRY_CAST(line ->> '$.cool' AS BIGINT) END AS cool,
             CASE WHEN ok THEN line ->> '$.text' END AS text,
             CASE WHEN ok THEN line ->> '$.date' END AS date,
             CASE WHEN NOT ok THEN line END AS corrupt_record
      FROM p)"""

PARSE_REVIEW_FEED_SQL = f"""
WITH {_FEED_PARSED_CTE}
SELECT * FROM f
"""


def feed_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field name of the feed's JSON objects with the type that holds all its values."""
    (feed,) = tables(spark, tables_dir, "review_feed")
    return feed_ops.infer_fields(feed)


# Field names of valid objects with a type per field, plus the corrupt-record column.
FEED_SCHEMA_INFERENCE_SQL = """
WITH l AS (SELECT line,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj
           FROM review_feed WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')),
kv AS (SELECT k, json_type(line, '$."' || k || '"') AS t
       FROM (SELECT line, unnest(json_keys(line)) AS k FROM l WHERE obj)),
ty AS (SELECT k AS column_name,
              CASE WHEN bool_and(t IN ('UBIGINT', 'BIGINT', 'NULL')) AND bool_or(t IN ('UBIGINT', 'BIGINT'))
                   THEN 'bigint'
                   WHEN bool_and(t IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'NULL')) AND bool_or(t = 'DOUBLE')
                   THEN 'double'
                   WHEN bool_and(t IN ('BOOLEAN', 'NULL')) AND bool_or(t = 'BOOLEAN') THEN 'boolean'
                   ELSE 'string' END AS data_type
       FROM kv GROUP BY k
       UNION ALL
       SELECT '_corrupt_record', 'string' WHERE EXISTS (SELECT 1 FROM l WHERE NOT obj))
SELECT CAST(row_number() OVER (ORDER BY column_name) AS INTEGER) AS position, column_name, data_type FROM ty
"""


def review_upsert_merge(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stored reviews with the latest valid feed version of each review_id merged in.

    A further run into the same ``output`` writes a new version of the table there.
    """
    reviews, feed = tables(spark, tables_dir, "reviews", "review_feed")
    return save_version(feed_ops.merge_feed(reviews, feed), spark, output or new_output_dir(spark, "reviews-merged"))


# Latest valid feed versions replace stored reviews with the same id.
_MERGE_CTE = f"""{_FEED_PARSED_CTE},
v AS (SELECT * FROM f WHERE corrupt_record IS NULL AND review_id IS NOT NULL
        AND user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) AS rn
                     FROM v) WHERE rn = 1),
m AS (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
             'base' AS source, CAST(NULL AS BIGINT) AS seq
      FROM (SELECT DISTINCT * FROM reviews WHERE review_id IS NOT NULL) b
      WHERE review_id NOT IN (SELECT review_id FROM u)
      UNION ALL
      SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date,
             'feed' AS source, seq FROM u)"""

REVIEW_UPSERT_MERGE_SQL = f"""
WITH {_MERGE_CTE}
SELECT * FROM m
"""


def business_rating_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per business review count and mean stars after the feed merge."""
    reviews, feed = tables(spark, tables_dir, "reviews", "review_feed")
    return feed_ops.rating_refresh(feed_ops.merge_feed(reviews, feed, ["review_id", "business_id", "stars"]))


# Per-business statistics over the merged reviews.
BUSINESS_RATING_REFRESH_SQL = f"""
WITH {_MERGE_CTE}
SELECT business_id, count(*) AS n_reviews, avg(stars) AS mean_stars,
       CAST(sum(CASE WHEN source = 'feed' THEN 1 ELSE 0 END) AS BIGINT) AS n_from_feed
FROM m WHERE business_id IS NOT NULL AND stars BETWEEN 1 AND 5
GROUP BY business_id
"""
