"""Run one job from the command line.

    python -m starling JOB TABLES_DIR [--set name=value ...] [--output DIR] [--master local[8]]

Under spark-submit the session comes from the submit options; ``--master``
starts a local session instead. The result is written as Parquet to
``--output`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from starling.plans import activity, export, ingest, lowrank, prep, recommend, search, social
from starling.session import local_session
from starling.streaming import feed

JOBS = {
    "business_search": search.business_search,
    "category_filter": search.category_filter,
    "business_preview": search.business_preview,
    "category_business_counts": search.category_business_counts,
    "top_rated_in_category": search.top_rated_in_category,
    "user_frequency_index": prep.user_frequency_index,
    "business_frequency_index": prep.business_frequency_index,
    "rating_counts": prep.rating_counts,
    "mean_ratings": prep.mean_ratings,
    "business_rating_summary": prep.business_rating_summary,
    "member_review_activity": prep.member_review_activity,
    "prepare_reviews": prep.prepare_reviews,
    "ingest_businesses": ingest.ingest_businesses,
    "ingest_reviews": ingest.ingest_reviews,
    "ingest_members": ingest.ingest_members,
    "ingest_tips": ingest.ingest_tips,
    "ingest_checkins": ingest.ingest_checkins,
    "ingest_photos": ingest.ingest_photos,
    "review_upsert_merge": ingest.review_upsert_merge,
    "friend_edges": social.friend_edges,
    "pagerank": social.pagerank,
    "triangle_counts": social.triangle_counts,
    "strongly_connected_components": social.strongly_connected_components,
    "social_graph_report": social.social_graph_report,
    "fit_als": recommend.fit_als,
    "tune_als": recommend.tune_als,
    "als_recommendation_job": recommend.als_recommendation_job,
    "svd_singular_values": lowrank.svd_singular_values,
    "randomized_svd_singular_values": lowrank.randomized_svd_singular_values,
    "svd_rating_evaluation": lowrank.svd_rating_evaluation,
    "review_sample_export": export.review_sample_export,
    "review_feed_stream_ingest": feed.review_feed_stream_ingest,
    "feed_daily_business_counts": feed.feed_daily_business_counts,
    "feed_hourly_arrivals": feed.feed_hourly_arrivals,
    "checkin_hourly_profile": activity.checkin_hourly_profile,
    "tip_business_summary": activity.tip_business_summary,
}


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m starling", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="job parameter; VALUE is read as JSON when it parses, else as text")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="start a local session, e.g. local[8]")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    params = {k: _value(v) for k, v in params.items()}
    if args.master:
        cores = args.master[args.master.find("[") + 1:-1] if "[" in args.master else "8"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        spark = SparkSession.builder.getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir, **params)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(20, truncate=60)


if __name__ == "__main__":
    main()
