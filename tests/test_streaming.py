"""The feed streams: batching and restarts must not change the final tables."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

import oracle
from starling.sources.schemas import REVIEW_FEED
from starling.streaming import feed


@pytest.fixture(scope="module")
def split_feed(spark, sf001, tmp_path_factory):
    """The feed cut into four files by seq range, in seq order."""
    src = tmp_path_factory.mktemp("feed")
    rows = spark.read.schema(REVIEW_FEED).parquet(os.path.join(sf001, "review_feed.parquet"))
    bounds = [q for q in rows.approxQuantile("seq", [0.25, 0.5, 0.75], 0.0)]
    edges = [-1] + bounds + [10 ** 12]
    paths = []
    for n, (lo, hi) in enumerate(zip(edges, edges[1:])):
        part = str(src / f"part{n}")
        rows.where((F.col("seq") > lo) & (F.col("seq") <= hi)).coalesce(1).write.parquet(part)
        paths.append(glob.glob(os.path.join(part, "*.parquet"))[0])
    return paths


def _stage(paths, folder):
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        target = os.path.join(folder, os.path.basename(os.path.dirname(p)) + ".parquet")
        if not os.path.exists(target):
            shutil.copyfile(p, target)


@pytest.mark.parametrize("job,sql", [
    (feed.ingest_latest, feed.REVIEW_FEED_STREAM_INGEST_SQL),
    (lambda s, st, root: feed.daily_business_counts(s, st, root)[0], feed.FEED_DAILY_BUSINESS_COUNTS_SQL),
    (feed.hourly_arrivals, feed.FEED_HOURLY_ARRIVALS_SQL),
], ids=["ingest", "daily", "hourly"])
def test_batches_and_restart_give_same_table(spark, sf001, split_feed, tmp_path, job, sql):
    con = oracle.duck(sf001)
    # Four micro-batches in one run.
    staged = str(tmp_path / "all")
    _stage(split_feed, staged)
    stream = feed.feed_stream(spark, staged, file_glob="part*.parquet", max_files_per_trigger=1)
    oracle.assert_same(job(spark, stream, str(tmp_path / "out1")), con, sql)
    # Two files, stop, then the rest with the same output and checkpoint.
    grow = str(tmp_path / "grow")
    _stage(split_feed[:2], grow)
    out = str(tmp_path / "out2")
    job(spark, feed.feed_stream(spark, grow, file_glob="part*.parquet", max_files_per_trigger=1), out)
    _stage(split_feed[2:], grow)
    final = job(spark, feed.feed_stream(spark, grow, file_glob="part*.parquet", max_files_per_trigger=1), out)
    oracle.assert_same(final, con, sql)


def test_late_rows_plus_daily_cover_ingest(spark, sf001, tmp_path):
    stream = feed.feed_stream(spark, sf001)
    daily, late = feed.daily_business_counts(spark, stream, str(tmp_path / "d"))
    ingested = feed.ingest_latest(spark, feed.feed_stream(spark, sf001), str(tmp_path / "i"))
    assert daily.agg(F.sum("n_reviews")).first()[0] + late.count() == ingested.count()


@pytest.mark.parametrize("job,sql", [
    (feed.ingest_latest, feed.REVIEW_FEED_STREAM_INGEST_SQL),
    (lambda s, st, root: feed.daily_business_counts(s, st, root)[0], feed.FEED_DAILY_BUSINESS_COUNTS_SQL),
    (feed.hourly_arrivals, feed.FEED_HOURLY_ARRIVALS_SQL),
], ids=["ingest", "daily", "hourly"])
def test_out_of_order_batches_give_same_table(spark, sf001, split_feed, tmp_path, job, sql):
    # The newest seq range arrives first and the oldest last.
    staged = str(tmp_path / "reversed")
    os.makedirs(staged)
    for n, p in enumerate(reversed(split_feed)):
        shutil.copyfile(p, os.path.join(staged, f"part{n}.parquet"))
        os.utime(os.path.join(staged, f"part{n}.parquet"), (1_000_000 + n, 1_000_000 + n))
    stream = feed.feed_stream(spark, staged, file_glob="part*.parquet", max_files_per_trigger=1)
    oracle.assert_same(job(spark, stream, str(tmp_path / "out")), oracle.duck(sf001), sql)


@pytest.mark.parametrize("job,sql", [
    (feed.review_feed_stream_ingest, feed.REVIEW_FEED_STREAM_INGEST_SQL),
    (feed.feed_daily_business_counts, feed.FEED_DAILY_BUSINESS_COUNTS_SQL),
    (feed.feed_hourly_arrivals, feed.FEED_HOURLY_ARRIVALS_SQL),
    (feed.feed_late_reviews, feed.FEED_LATE_REVIEWS_SQL),
], ids=["ingest", "daily", "hourly", "late"])
def test_feed_may_be_a_folder_that_grows(spark, sf001, split_feed, tmp_path, job, sql):
    folder, out = tmp_path / "tables" / "review_feed.parquet", str(tmp_path / "out")
    _stage(split_feed[:2], str(folder))
    job(spark, str(folder.parent), output=out)
    _stage(split_feed[2:], str(folder))
    oracle.assert_same(job(spark, str(folder.parent), output=out), oracle.duck(sf001), sql)


def test_counts_are_stored_as_tables(spark, sf001, split_feed, tmp_path):
    folder, out = tmp_path / "tables" / "review_feed.parquet", str(tmp_path / "out")
    for upto in (2, 4):
        _stage(split_feed[:upto], str(folder))
        feed.feed_hourly_arrivals(spark, str(folder.parent), output=f"{out}/hours")
        feed.feed_daily_business_counts(spark, str(folder.parent), output=f"{out}/days")
    con = oracle.duck(sf001)
    oracle.assert_same(feed.stored_table(spark, f"{out}/hours", "hourly"), con, feed.FEED_HOURLY_ARRIVALS_SQL)
    oracle.assert_same(feed.stored_table(spark, f"{out}/days", "daily"), con, feed.FEED_DAILY_BUSINESS_COUNTS_SQL)
    oracle.assert_same(feed.stored_table(spark, f"{out}/days", "late"), con, feed.FEED_LATE_REVIEWS_SQL)
    with pytest.raises(ValueError, match="no hourly table"):
        feed.stored_table(spark, f"{out}/days", "hourly")


def test_missing_output_is_an_error_and_an_empty_feed_is_not(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feed.latest_table(spark, str(tmp_path / "nothing")).count()
    spark.createDataFrame([], REVIEW_FEED).write.parquet(str(tmp_path / "review_feed.parquet"))
    assert feed.review_feed_stream_ingest(spark, str(tmp_path)).count() == 0
