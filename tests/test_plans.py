"""Physical-plan properties the jobs rely on at scale."""

import re

import pyarrow.parquet as pq

from starling.operators import feed, graph, search
from starling.plans import ingest, prep
from starling.plans.common import current_version, tables


def _plan(df) -> str:
    spark = df.sparkSession
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def test_search_filters_reach_the_scan(spark, sf001):
    (businesses,) = tables(spark, sf001, "businesses")
    plan = _plan(search.search_businesses(businesses, "Italian", "Alderholt", "QX"))
    pushed = plan[plan.index("PushedFilters: ["):].split("]")[0]
    assert "EqualTo(city,Alderholt)" in pushed and "EqualTo(state,QX)" in pushed


def test_profile_choice_limits_each_user_before_the_shuffle(spark, sf001):
    (members,) = tables(spark, sf001, "members")
    plan = _plan(graph.chosen_profiles(members))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_category_counts_read_two_columns(spark, sf001):
    (businesses,) = tables(spark, sf001, "businesses")
    plan = _plan(search.category_counts(businesses))
    assert "ReadSchema: struct<business_id:string,categories:string>" in plan


def test_rating_refresh_shuffles_no_text(spark, sf001):
    reviews, lines = tables(spark, sf001, "reviews", "review_feed")
    plan = _plan(feed.rating_refresh(feed.merge_feed(reviews, lines, ["review_id", "business_id", "stars"])))
    shuffled = [line for line in plan.splitlines() if "Window [" in line or "HashAggregate(keys" in line or "Sort [" in line]
    assert shuffled and not any(re.search(r"\btext#", line) for line in shuffled)


def test_review_ingestion_writes_every_distinct_row_once(spark, sf001, tmp_path):
    clean = ingest.ingest_reviews(spark, sf001, output=str(tmp_path / "out"))
    stored = spark.read.parquet(str(tmp_path / "out"))
    (raw,) = tables(spark, sf001, "reviews")
    assert stored.count() == raw.distinct().count() and clean.count() == stored.where("valid = 'true'").count()
    assert stored.where("(valid = 'true') = (reason is not null)").count() == 0


def test_sorted_table_is_in_order_across_files(spark, sf001, tmp_path):
    prep.sorted_rating_table(spark, sf001, output=str(tmp_path / "sorted"))
    files = sorted((tmp_path / "sorted").glob("*.parquet"))
    rows = [r for f in files for r in pq.read_table(f, columns=["user_index", "business_index", "position"]).to_pylist()]
    order = [(r["user_index"], r["business_index"]) for r in rows]
    assert len(files) > 1 and order == sorted(order) and [r["position"] for r in rows] == list(range(len(rows)))


def test_merging_twice_into_one_folder_changes_nothing(spark, sf001, tmp_path):
    first, again = (ingest.review_upsert_merge(spark, sf001, output=str(tmp_path / "merged")) for _ in range(2))
    current = current_version(spark, str(tmp_path / "merged"))
    assert current.inputFiles() == again.inputFiles() != first.inputFiles()
    assert first.exceptAll(current).isEmpty() and current.exceptAll(first).isEmpty()
