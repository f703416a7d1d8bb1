"""Structured Streaming jobs over the review feed.

Each trigger reduces its own lines with DataFrame aggregations and writes them
to ``changes/batch=<id>`` in overwrite mode, so a batch replayed after a restart
rewrites the same files. The streaming checkpoint records progress.

When the feed is drained, the changes since the last run are merged into a new
copy of the table, and a row in ``compacted`` makes that copy the current one.
Readers merge the current copy with any changes after it, so a run that stopped
half-way is complete as far as it got. The merges give the same table for any
order and split of the lines.

Counts by day and by hour are tables of their own beside it. Each run writes
them anew, and a row in ``stored`` makes them the current ones.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.time import parse_utc, utc_hour
from starling.operators import feed as feed_ops
from starling.session import new_output_dir
from starling.sources.schemas import REVIEW_FEED

LATE_AFTER_SECONDS = 7 * 24 * 3600


def feed_stream(spark: SparkSession, source_dir: str, file_glob: str = "review_feed.parque[t]",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw feed under ``source_dir`` as a stream, with the declared schema.

    ``file_glob`` names files, or folders of part files. It has to be a pattern:
    Spark takes a plain path for a folder, and the feed may be a single file.
    """
    reader = spark.readStream.schema(REVIEW_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")


_COMPACTED = "upto long, folder string"
_LATEST = ("review_id string, user_id string, business_id string, stars double, useful bigint, "
           "funny bigint, cool bigint, text string, date string, seq bigint, ingest_ts timestamp")
_COUNTED = "review_id string, seq long, business_id string, stars double, unix_day int, late boolean, delay_us long"
_LINES = "line_hash binary, hour_s long, first_seq long, n_lines long, n_corrupt long, n_blank long"

Merge = Callable[[DataFrame], DataFrame]


def _current(spark: SparkSession, root: str, schema: str) -> tuple[DataFrame | None, DataFrame, int]:
    """The current copy of the table, the changes after it, and the last batch that the copy holds."""
    copy = spark.read.schema(_COMPACTED).parquet(f"{root}/compacted").orderBy(F.desc("upto")).first()
    upto = copy.upto if copy else -1
    changes = spark.read.schema(f"{schema}, batch long").parquet(f"{root}/changes").where(F.col("batch") > upto)
    return spark.read.schema(schema).parquet(f"{root}/{copy.folder}") if copy else None, changes, upto


def _merged(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    table, changes, _ = _current(spark, root, schema)
    rows = changes.drop("batch")
    return merge(rows if table is None else table.unionByName(rows))


def _compact(spark: SparkSession, root: str, schema: str, merge: Merge) -> DataFrame:
    """Merge new changes into a new copy of the table, make it the current one and return it."""
    table, changes, _ = _current(spark, root, schema)
    newest = changes.agg(F.max("batch")).first()[0]
    if newest is None:
        return _merged(spark, root, schema, merge) if table is None else table
    folder = f"table-{uuid.uuid4().hex}"
    _merged(spark, root, schema, merge).write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(newest, folder)], _COMPACTED).coalesce(1).write.mode("append").parquet(f"{root}/compacted")
    return spark.read.schema(schema).parquet(f"{root}/{folder}")


def _drain(rows: DataFrame, root: str, schema: str, merge: Merge) -> DataFrame:
    """Merge all new rows of a stream into the table under ``root`` and return the table.

    Both folders start with an empty file: a feed without lines has a table, and
    a missing table is an error.
    """
    spark = rows.sparkSession
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{root}/changes/batch=-1")
    spark.createDataFrame([], _COMPACTED).write.mode("ignore").parquet(f"{root}/compacted")

    def write(batch: DataFrame, batch_id: int) -> None:
        merge(batch).write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id:012d}")

    query = (rows.writeStream.foreachBatch(write).option("checkpointLocation", f"{root}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _compact(spark, root, schema, merge)


_STORED = "name string, version long, folder string"


def _store(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Write the next version of a derived table under ``root``, make it the current one and return it."""
    spark = rows.sparkSession
    spark.createDataFrame([], _STORED).write.mode("ignore").parquet(f"{root}/stored")
    last = spark.read.schema(_STORED).parquet(f"{root}/stored").where(F.col("name") == name).agg(F.max("version")).first()[0]
    folder = f"{name}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(name, (last or 0) + 1, folder)], _STORED).coalesce(1).write.mode("append").parquet(f"{root}/stored")
    return spark.read.schema(rows.schema).parquet(f"{root}/{folder}")


def stored_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current ``daily``, ``late`` or ``hourly`` table under ``root``, as the last complete run wrote it."""
    newest = spark.read.schema(_STORED).parquet(f"{root}/stored").where(F.col("name") == name).orderBy(F.desc("version")).first()
    if newest is None:
        raise ValueError(f"no {name} table under {root}")
    return spark.read.parquet(f"{root}/{newest.folder}")


def _quarantine(parsed: DataFrame, root: str):
    """Malformed and invalid lines, appended by Spark's exactly-once file sink."""
    return (feed_ops.invalid_records(parsed).writeStream.format("parquet")
            .option("path", f"{root}/quarantine")
            .option("checkpointLocation", f"{root}/_checkpoint_quarantine")
            .trigger(availableNow=True).start())


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    """The newest valid version of every review written under ``root``."""
    return _merged(spark, root, _LATEST, feed_ops.latest_versions)


def ingest_latest(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Keep the highest valid seq per review_id; quarantine malformed and invalid lines.

    Returns the latest table after the stream is drained.
    """
    parsed = feed_ops.parse_lines(stream, keep_line=True)
    quarantine = _quarantine(parsed, root)
    columns = [c.split(" ")[0] for c in _LATEST.split(", ")]
    table = _drain(feed_ops.valid_records(parsed).select(*columns), root, _LATEST, feed_ops.latest_versions)
    quarantine.awaitTermination()
    return table


def _split_late(versions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Counts per business and day of the reviews in time, and the late reviews."""
    daily = (versions.where(~F.col("late")).groupBy("business_id", "unix_day")
             .agg(F.count("*").alias("n_reviews"), F.avg("stars").alias("mean_stars"))
             .select("business_id", F.date_from_unix_date("unix_day").alias("day"), "n_reviews", "mean_stars"))
    late = versions.where("late").select(
        "review_id", "seq", "business_id", (F.col("delay_us") / 3.6e9).alias("delay_hours"))
    return daily, late


def daily_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """``(daily, late)`` as far as the feed was read."""
    return _split_late(_merged(spark, root, _COUNTED, feed_ops.latest_versions))


def daily_business_counts(spark: SparkSession, stream: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Per (business_id, event day): reviews and mean stars of the current winners, late rows aside.

    A row is late when it arrives more than seven days after its event time
    or its date does not parse. Every run writes both tables.
    Returns ``(daily, late)`` after the stream is drained.
    """
    valid = feed_ops.valid_records(feed_ops.parse_lines(stream))
    event = F.unix_micros(parse_utc("date"))
    arrived = F.unix_micros(F.col("ingest_ts"))
    counted = valid.select(
        "review_id", "seq", "business_id", "stars",
        F.floor(event / (86400 * 10 ** 6)).cast("int").alias("unix_day"),
        (event.isNull() | (arrived > event + F.lit(LATE_AFTER_SECONDS * 10 ** 6))).alias("late"),
        (arrived - event).alias("delay_us"))
    daily, late = _split_late(_drain(counted, root, _COUNTED, feed_ops.latest_versions))
    return _store(daily, root, "daily"), _store(late, root, "late")


def _by_text_and_hour(lines: DataFrame) -> DataFrame:
    return lines.groupBy("line_hash", "hour_s").agg(
        F.min("first_seq").alias("first_seq"), *(F.sum(c).alias(c) for c in ("n_lines", "n_corrupt", "n_blank")))


def _by_hour(lines: DataFrame) -> DataFrame:
    """Every copy of a text but the one with its lowest seq is redelivered."""
    totals = lines.groupBy("hour_s").agg(*(F.sum(c).alias(c) for c in ("n_lines", "n_corrupt", "n_blank")))
    new = (lines.groupBy("line_hash").agg(F.min_by("hour_s", "first_seq").alias("hour_s"))
           .groupBy("hour_s").agg(F.count("*").alias("n_new")))
    return totals.join(new, "hour_s", "left").select(
        F.timestamp_seconds("hour_s").alias("hour"), "n_lines", "n_corrupt", "n_blank",
        (F.col("n_lines") - F.coalesce("n_new", F.lit(0))).alias("n_redelivered"))


def hourly_table(spark: SparkSession, root: str) -> DataFrame:
    """The hourly counts as far as the feed was read."""
    return _by_hour(_merged(spark, root, _LINES, _by_text_and_hour))


def hourly_arrivals(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Per ingest hour: all lines, malformed lines, blank lines and redelivered lines.

    A line is redelivered when the same text arrived at a lower seq. One row per
    hour and distinct text, by its SHA-256 digest, is kept to tell; every run
    writes the hourly table from them.
    """
    line = F.col("line")
    blank = feed_ops.is_blank(line)
    corrupt = ~blank & ~feed_ops.is_object(line)
    tagged = stream.select(
        F.unhex(F.sha2(line, 256)).alias("line_hash"), F.unix_seconds(utc_hour("ingest_ts")).alias("hour_s"),
        F.col("seq").alias("first_seq"), F.lit(1).cast("long").alias("n_lines"), corrupt.cast("long").alias("n_corrupt"),
        blank.cast("long").alias("n_blank"))
    return _store(_by_hour(_drain(tagged, root, _LINES, _by_text_and_hour)), root, "hourly")


def review_feed_stream_ingest(spark: SparkSession, tables_dir: str, output: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The latest valid version of every review in the feed, ingested as a stream."""
    root = output or new_output_dir(spark, "feed-ingest")
    stream = feed_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    return ingest_latest(spark, stream, root)


def feed_daily_business_counts(spark: SparkSession, tables_dir: str, output: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming reviews and mean stars per business and event day, late rows set aside."""
    root = output or new_output_dir(spark, "feed-daily")
    stream = feed_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    daily, _ = daily_business_counts(spark, stream, root)
    return daily


def feed_late_reviews(spark: SparkSession, tables_dir: str, output: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Current review versions set aside as late by the daily counts, with their delay in hours.

    The delay is null when the review's date does not parse.
    """
    root = output or new_output_dir(spark, "feed-daily")
    stream = feed_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    _, late = daily_business_counts(spark, stream, root)
    return late


def feed_hourly_arrivals(spark: SparkSession, tables_dir: str, output: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming line counts per ingest hour, with malformed, blank and redelivered lines."""
    root = output or new_output_dir(spark, "feed-hourly")
    stream = feed_stream(spark, tables_dir, max_files_per_trigger=max_files_per_trigger)
    return hourly_arrivals(spark, stream, root)


# The latest valid version per review_id, from the whole feed at once.
_LATEST_FEED_CTE = """
p AS (SELECT seq, ingest_ts, line,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok
      FROM review_feed WHERE NOT regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*')),
f AS (SELECT seq, ingest_ts, line ->> '$.review_id' AS review_id, line ->> '$.user_id' AS user_id,
             line ->> '$.business_id' AS business_id, TRY_CAST(line ->> '$.stars' AS DOUBLE) AS stars,
             TRY_CAST(line ->> '$.useful' AS BIGINT) AS useful, TRY_CAST(line ->> '$.funny' AS BIGINT) AS funny,
             TRY_CAST(line ->> '$.cool' AS BIGINT) AS cool, line ->> '$.text' AS text, line ->> '$.date' AS date
      FROM p WHERE ok),
u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY seq DESC) AS rn
                     FROM f WHERE review_id IS NOT NULL AND user_id IS NOT NULL
                       AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5) WHERE rn = 1)"""

REVIEW_FEED_STREAM_INGEST_SQL = f"""
WITH {_LATEST_FEED_CTE}
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, seq, ingest_ts FROM u
"""

FEED_DAILY_BUSINESS_COUNTS_SQL = f"""
WITH {_LATEST_FEED_CTE},
d AS (SELECT business_id, stars, ingest_ts AT TIME ZONE 'UTC' AS arrived,
             CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event FROM u)
SELECT business_id, CAST(event AS DATE) AS day, count(*) AS n_reviews, avg(stars) AS mean_stars
FROM d WHERE event IS NOT NULL AND arrived <= event + INTERVAL 7 DAY
GROUP BY 1, 2
"""

FEED_HOURLY_ARRIVALS_SQL = """
WITH l AS (SELECT seq, date_trunc('hour', ingest_ts AT TIME ZONE 'UTC') AS hour,
                  regexp_full_match(line, '[ \\t\\n\\x0B\\f\\r]*') AS blank,
                  CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS obj,
                  min(seq) OVER (PARTITION BY line) AS first_seq
           FROM review_feed)
SELECT hour, count(*) AS n_lines,
       CAST(sum(CASE WHEN NOT blank AND NOT obj THEN 1 ELSE 0 END) AS BIGINT) AS n_corrupt,
       CAST(sum(CASE WHEN blank THEN 1 ELSE 0 END) AS BIGINT) AS n_blank,
       CAST(sum(CASE WHEN seq > first_seq THEN 1 ELSE 0 END) AS BIGINT) AS n_redelivered
FROM l GROUP BY hour
"""

FEED_LATE_REVIEWS_SQL = f"""
WITH {_LATEST_FEED_CTE},
d AS (SELECT review_id, seq, business_id, ingest_ts AT TIME ZONE 'UTC' AS arrived,
             CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event FROM u)
SELECT review_id, seq, business_id, (epoch(arrived) - epoch(event)) / 3600.0 AS delay_hours
FROM d WHERE event IS NULL OR arrived > event + INTERVAL 7 DAY
"""
