"""Library jobs compared with SQL run by DuckDB over the same Parquet tables."""

import pytest

import oracle
from starling.plans import activity, export, ingest, prep, recommend, search, social
from starling.streaming import feed

CASES = [
    (search.business_search, search.BUSINESS_SEARCH_SQL),
    (search.category_filter, search.CATEGORY_FILTER_SQL),
    (search.business_preview, search.BUSINESS_PREVIEW_SQL),
    (search.category_business_counts, search.CATEGORY_BUSINESS_COUNTS_SQL),
    (search.top_rated_in_category, search.TOP_RATED_IN_CATEGORY_SQL),
    (prep.dense_user_index, prep.DENSE_USER_INDEX_SQL),
    (prep.dense_business_index, prep.DENSE_BUSINESS_INDEX_SQL),
    (prep.user_frequency_index, prep.USER_FREQUENCY_INDEX_SQL),
    (prep.business_frequency_index, prep.BUSINESS_FREQUENCY_INDEX_SQL),
    (prep.lookup_user_index, prep.LOOKUP_USER_INDEX_SQL),
    (prep.encode_ratings, prep.ENCODE_RATINGS_SQL),
    (prep.rating_counts, prep.RATING_COUNTS_SQL),
    (prep.mean_ratings, prep.MEAN_RATINGS_SQL),
    (prep.ratings_by_user, prep.RATINGS_BY_USER_SQL),
    (prep.rating_matrix_cells, prep.RATING_MATRIX_CELLS_SQL),
    (prep.sorted_rating_table, prep.SORTED_RATING_TABLE_SQL),
    (prep.business_rating_summary, prep.BUSINESS_RATING_SUMMARY_SQL),
    (prep.member_review_activity, prep.MEMBER_REVIEW_ACTIVITY_SQL),
    (prep.keyed_review_sample, prep.KEYED_REVIEW_SAMPLE_SQL),
    (prep.train_test_split, prep.TRAIN_TEST_SPLIT_SQL),
    (prep.reviews_by_users, prep.REVIEWS_BY_USERS_SQL),
    (prep.pick_ids, prep.PICK_IDS_SQL),
    (prep.review_tokens, prep.REVIEW_TOKENS_SQL),
    (prep.review_filtered_tokens, prep.REVIEW_FILTERED_TOKENS_SQL),
    (prep.prepare_reviews, prep.PREPARE_REVIEWS_SQL),
    (ingest.ingest_businesses, ingest.INGEST_BUSINESSES_SQL),
    (ingest.ingest_reviews, ingest.INGEST_REVIEWS_SQL),
    (ingest.ingest_members, ingest.INGEST_MEMBERS_SQL),
    (ingest.ingest_tips, ingest.INGEST_TIPS_SQL),
    (ingest.ingest_checkins, ingest.INGEST_CHECKINS_SQL),
    (ingest.ingest_photos, ingest.INGEST_PHOTOS_SQL),
    (ingest.parse_review_feed, ingest.PARSE_REVIEW_FEED_SQL),
    (ingest.feed_schema_inference, ingest.FEED_SCHEMA_INFERENCE_SQL),
    (ingest.review_upsert_merge, ingest.REVIEW_UPSERT_MERGE_SQL),
    (ingest.business_rating_refresh, ingest.BUSINESS_RATING_REFRESH_SQL),
    (social.friend_edges, social.FRIEND_EDGES_SQL),
    (social.top_fans, social.TOP_FANS_SQL),
    (social.most_friends, social.MOST_FRIENDS_SQL),
    (social.out_degrees, social.OUT_DEGREES_SQL),
    (social.pagerank, social.PAGERANK_SQL),
    (social.triangle_counts, social.TRIANGLE_COUNTS_SQL),
    (social.undirected_friend_pairs, social.UNDIRECTED_FRIEND_PAIRS_SQL),
    (social.strongly_connected_components, social.STRONGLY_CONNECTED_COMPONENTS_SQL),
    (social.component_sizes, social.COMPONENT_SIZES_SQL),
    (export.review_sample_export, export.REVIEW_SAMPLE_EXPORT_SQL),
    (feed.review_feed_stream_ingest, feed.REVIEW_FEED_STREAM_INGEST_SQL),
    (feed.feed_daily_business_counts, feed.FEED_DAILY_BUSINESS_COUNTS_SQL),
    (feed.feed_hourly_arrivals, feed.FEED_HOURLY_ARRIVALS_SQL),
    (activity.checkin_hourly_profile, activity.CHECKIN_HOURLY_PROFILE_SQL),
    (activity.business_open_hours_profile, activity.BUSINESS_OPEN_HOURS_PROFILE_SQL),
    (recommend.city_popular_fallback, recommend.CITY_POPULAR_FALLBACK_SQL),
    (activity.tip_business_summary, activity.TIP_BUSINESS_SUMMARY_SQL),
    (activity.photo_label_counts, activity.PHOTO_LABEL_COUNTS_SQL),
    (feed.feed_late_reviews, feed.FEED_LATE_REVIEWS_SQL),
]

# Jobs most exposed to nulls, repeats and repeated keys, also run on the odd tables.
ODD = {"business_search", "category_business_counts", "user_frequency_index", "mean_ratings",
       "business_rating_summary", "ingest_businesses", "ingest_reviews", "ingest_members",
       "ingest_tips", "ingest_photos", "parse_review_feed", "review_upsert_merge", "friend_edges",
       "pagerank", "triangle_counts", "review_feed_stream_ingest", "feed_hourly_arrivals",
       "checkin_hourly_profile", "tip_business_summary", "photo_label_counts", "feed_late_reviews",
       "review_filtered_tokens", "prepare_reviews", "feed_schema_inference",
       "feed_daily_business_counts", "sorted_rating_table", "business_open_hours_profile", "city_popular_fallback"}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_sf001(spark, sf001, job, sql):
    oracle.assert_same(job(spark, sf001), oracle.duck(sf001), sql)


ODD_CASES = [c for c in CASES if c[0].__name__ in ODD]


@pytest.mark.parametrize("job,sql", ODD_CASES, ids=[c[0].__name__ for c in ODD_CASES])
def test_matches_sql_odd(spark, odd, job, sql):
    oracle.assert_same(job(spark, odd), oracle.duck(odd), sql)
