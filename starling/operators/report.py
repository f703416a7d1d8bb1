"""Reports rendered as numbered text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Section headings and line wording of the social report, in section order.
SOCIAL_SECTIONS = [
    ("fans", "Top 10 users with most fans"),
    ("friends", "Top 10 users with most friends"),
    ("pagerank", "Top 10 users that can gain the most fans from their friends (PageRank)"),
    ("triangles", "Top 10 users with the largest triangle count"),
]


def _decimal(value: Column) -> Column:
    """Six decimals at most and one at least, never with an exponent."""
    return F.regexp_replace(F.round(value, 6).cast("decimal(38,6)").cast("string"), r"(\.\d+?)0+$", "$1")


def _detail(metric: str):
    name = F.coalesce(F.col("name"), F.lit("null"))
    whole = F.col("value").cast("long").cast("string")
    if metric == "fans":
        return F.concat(F.lit("\tUser "), name, F.lit(" has "), whole, F.lit(" fans."))
    if metric == "friends":
        return F.concat(F.lit("\tUser "), name, F.lit(" has "), whole, F.lit(" friends."))
    if metric == "pagerank":
        rounded = _decimal(F.col("value"))
        return F.concat(F.lit("\tUser "), name, F.lit(" has rank "), rounded, F.lit(";"))
    return F.concat(F.lit("\tUser "), name, F.lit(" has triangle count "), whole, F.lit(";"))


def social_report_lines(rows: DataFrame) -> DataFrame:
    """``(line_no, line)`` of the four leaderboards, one empty line between sections."""
    spark = rows.sparkSession
    parts = []
    for section, (metric, heading) in enumerate(SOCIAL_SECTIONS):
        parts.append(rows.where(F.col("metric") == metric)
                     .select(F.lit(section).alias("s"), F.col("rank").alias("r"), _detail(metric).alias("line")))
        fixed = [(section, 0, heading)]
        if section < len(SOCIAL_SECTIONS) - 1:
            fixed.append((section, 1_000_000, ""))
        parts.append(spark.createDataFrame(fixed, "s int, r int, line string"))
    body = parts[0]
    for p in parts[1:]:
        body = body.unionByName(p)
    # A report holds a few dozen lines, so one ordered window is bounded.
    return body.select(F.row_number().over(Window.orderBy("s", "r")).cast("int").alias("line_no"), "line")


def svd_report_lines(evaluation: DataFrame) -> DataFrame:
    """The four lines of the SVD evaluation report."""
    rmse = F.coalesce(_decimal(F.col("rmse")), F.lit("null"))
    lines = evaluation.select(F.explode(F.array(
        F.struct(F.lit(1).alias("line_no"),
                 F.concat(F.lit("Number of users: "), F.col("n_users").cast("string")).alias("line")),
        F.struct(F.lit(2).alias("line_no"),
                 F.concat(F.lit("Number of businesses: "), F.col("n_businesses").cast("string")).alias("line")),
        F.struct(F.lit(3).alias("line_no"), F.lit("RMSE result: ").alias("line")),
        F.struct(F.lit(4).alias("line_no"), rmse.alias("line")),
    )).alias("l"))
    return lines.select(F.col("l.line_no").cast("int").alias("line_no"), F.col("l.line").alias("line"))
