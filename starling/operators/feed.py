"""The review feed: parsing JSON lines, validating them and merging them into reviews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.operators.ratings import distinct_reviews
from starling.sources.schemas import FEED_RECORD

_CORRUPT = "corrupt_record"
FEED_FIELDS = [f.name for f in FEED_RECORD.fields]
_RECORDS = "array<struct<" + ",".join(f"{name}:string" for name in FEED_FIELDS) + ">>"
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
           "columnNameOfCorruptRecord": _CORRUPT}


def is_blank(line: Column) -> Column:
    """Empty, or made only of ASCII white space."""
    return line.rlike("^[ \\t\\n\\x0B\\f\\r]*\\z")


def _records(line: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), line, F.lit("]")), _RECORDS, _STRICT)


def is_object(line: Column) -> Column:
    """Whether the text is exactly one valid JSON object.

    The parser ignores what follows a complete value. So the text has to be
    valid as an item of a list and as a field of an object: what ends one of
    them early is an error in the other.
    """
    stripped = F.regexp_replace(line, "^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+\\z", "")
    field = F.from_json(F.concat(F.lit('{"x":'), line, F.lit("}")), f"x string, {_CORRUPT} string", _STRICT)
    records = _records(line)
    return F.coalesce(stripped.startswith("{") & stripped.endswith("}") & field[_CORRUPT].isNull()
                      & (F.size(records) == 1) & records[0].isNotNull(), F.lit(False))


def _typed(text: Column, kind: T.DataType) -> Column:
    """A JSON value as ``kind``; null if it is none. Whole numbers may be written with a fraction of zero."""
    if isinstance(kind, T.LongType):
        number = text.try_cast("double")
        return F.coalesce(text.try_cast("bigint"), F.when(number == F.floor(number), number.try_cast("bigint")))
    return text.try_cast(kind)


def parse_lines(feed: DataFrame, line_col: str = "line", keep_line: bool = False) -> DataFrame:
    """Typed review fields of every non-blank line; malformed lines keep their text.

    Columns: the feed's other columns, the review fields and ``corrupt_record``
    (null for a valid object); with ``keep_line`` also the line. Missing or null
    fields, and values that do not fit their type, are null; extra fields are
    ignored.
    """
    line = F.col(line_col)
    parsed = feed.where(~is_blank(line)).withColumn("_ok", is_object(line)).withColumn(
        "_j", F.when(F.col("_ok"), F.get(_records(line), F.lit(0))))
    keep = [c for c in feed.columns if keep_line or c != line_col]
    fields = [_typed(F.col(f"_j.{f.name}"), f.dataType).alias(f.name) for f in FEED_RECORD.fields]
    return parsed.select(*keep, *fields, F.when(~F.col("_ok"), line).alias(_CORRUPT))


# Types that JSON values are reported with, by the names they have as variants.
_TYPE_NAMES = {"BIGINT": "bigint", "BOOLEAN": "boolean", "STRING": "string", "VOID": "string", "VARIANT": "string",
               "DOUBLE": "double", r"DECIMAL\(\d+, ?\d+\)": "double", "OBJECT<": "struct<", "ARRAY<": "array<"}


def infer_fields(feed: DataFrame, line_col: str = "line") -> DataFrame:
    """``position``, ``column_name`` and ``data_type`` of every field in the feed's JSON objects, by name.

    Names that differ in case are different fields. A field whose values share
    no type, or are all null, is a string. Lines that are not one object count
    as a string field ``_corrupt_record``; blank lines count as nothing. Where an
    object repeats a name, all its values count; where an object inside a value
    does, the line adds no fields.
    """
    line = F.col(line_col)
    corrupt = F.create_map(F.lit("_corrupt_record"), F.parse_json(F.lit('""')))
    fields = F.when(is_object(line), F.from_json(line, "map<string,variant>", _STRICT)).otherwise(corrupt)
    kind = F.schema_of_variant_agg("value")
    for variant, name in _TYPE_NAMES.items():
        kind = F.regexp_replace(kind, f"(^|<|: ){variant}", f"$1{name}")
    found = (feed.where(~is_blank(line)).select(F.explode(fields).alias("column_name", "value"))
             .groupBy("column_name").agg(kind.alias("data_type")))
    compact = F.regexp_replace("data_type", "(?<=[:,]) ", "")
    position = F.row_number().over(Window.orderBy("column_name"))
    return found.select(position.alias("position"), "column_name", compact.alias("data_type"))


def validity_reason(parsed: DataFrame) -> Column:
    """Null for a valid feed record, else the first failing check."""
    return (
        F.when(F.col(_CORRUPT).isNotNull(), F.lit("malformed"))
        .when(F.col("review_id").isNull(), F.lit("review_id"))
        .when(F.col("user_id").isNull(), F.lit("user_id"))
        .when(F.col("business_id").isNull(), F.lit("business_id"))
        .when(F.col("stars").isNull() | ~F.col("stars").between(1, 5), F.lit("stars"))
    )


def valid_records(parsed: DataFrame) -> DataFrame:
    return parsed.where(validity_reason(parsed).isNull()).drop(_CORRUPT)


def invalid_records(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    """seq, the line as it arrived and the reason; ``parsed`` has to keep its lines."""
    reason = validity_reason(parsed)
    return parsed.where(reason.isNotNull()).select("seq", F.col(line_col), reason.alias("reason"))


def latest_versions(valid: DataFrame) -> DataFrame:
    """For each review_id, the valid record with the highest seq."""
    newest = Window.partitionBy("review_id").orderBy(F.col("seq").desc())
    return valid.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") == 1).drop("_rn")


def upsert_reviews(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every review_id found in ``updates``; keep all other base rows.

    ``base`` has review columns plus ``source`` and ``seq`` (rows merged
    earlier keep their origin), and ``updates`` one row per review_id. Merging
    the same updates again gives the same table.
    """
    kept = base.join(updates.select("review_id"), "review_id", "left_anti").select(*base.columns)
    fresh = updates.withColumn("source", F.lit("feed")).withColumn("seq", F.col("seq").cast("long"))
    return kept.unionByName(fresh.select(*base.columns))


def base_reviews(reviews: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored reviews with a review_id, verbatim repeats once, tagged as the base."""
    rows = distinct_reviews(reviews.where(F.col("review_id").isNotNull()), columns)
    return rows.withColumn("source", F.lit("base")).withColumn("seq", F.lit(None).cast("long"))


def merge_feed(reviews: DataFrame, feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Stored reviews with the latest valid feed version of each review_id merged in.

    ``columns`` names the review columns to return, ``review_id`` among them; by
    default all. Without ``text`` no review text is shuffled.
    """
    updates = latest_versions(valid_records(parse_lines(feed)))
    return upsert_reviews(base_reviews(reviews, columns), updates)


def rating_refresh(merged: DataFrame) -> DataFrame:
    """Per business: counted rows, mean stars and rows that came from the feed."""
    rated = merged.where(F.col("business_id").isNotNull() & F.col("stars").between(1, 5))
    return rated.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.avg("stars").alias("mean_stars"),
        F.sum(F.when(F.col("source") == "feed", 1).otherwise(0)).cast("long").alias("n_from_feed"),
    )
