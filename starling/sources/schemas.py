"""Declared schemas of the raw review-site tables.

Every read passes one of these, so no job pays for schema inference and a
changed upstream type fails loudly instead of silently widening.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ATTRIBUTES = _struct(("wifi", S), ("price_range", S), ("outdoor_seating", S), ("accepts_cards", S))

BUSINESSES = _struct(
    ("business_id", S), ("name", S), ("address", S), ("city", S), ("state", S),
    ("postal_code", S), ("latitude", D), ("longitude", D), ("stars", D),
    ("review_count", L), ("is_open", L), ("attributes", ATTRIBUTES), ("categories", S),
)

REVIEWS = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S),
)

MEMBERS = _struct(
    ("user_id", S), ("name", S), ("review_count", L), ("member_since", S), ("friends", S),
    ("useful", L), ("funny", L), ("cool", L), ("fans", L), ("elite", S),
    ("average_stars", D), ("compliment_cool", L), ("compliment_note", L),
)

TIPS = _struct(("user_id", S), ("business_id", S), ("text", S), ("date", S), ("compliment_count", L))

CHECKINS = _struct(("business_id", S), ("date", S))

PHOTOS = _struct(("photo_id", S), ("business_id", S), ("caption", S), ("label", S))

REVIEW_FEED = _struct(("seq", L), ("ingest_ts", T.TimestampType()), ("line", S))

# The fields a feed line's JSON object carries, typed as in the reviews table.
FEED_RECORD = _struct(
    ("review_id", S), ("user_id", S), ("business_id", S), ("stars", D),
    ("useful", L), ("funny", L), ("cool", L), ("text", S), ("date", S),
)

TABLES: dict[str, T.StructType] = {
    "businesses": BUSINESSES,
    "reviews": REVIEWS,
    "members": MEMBERS,
    "tips": TIPS,
    "checkins": CHECKINS,
    "photos": PHOTOS,
    "review_feed": REVIEW_FEED,
}

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
