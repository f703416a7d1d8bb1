"""Export jobs: a keyed review sample as one CSV file, and reading such files back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import ratings
from starling.plans.common import tables
from starling.session import new_output_dir
from starling.sources import schemas
from starling.sources.files import read_csv, write_csv


def export_review_sample(reviews: DataFrame, path: str, fraction: float = 0.001, salt: str = "s42",
                         header: bool = True) -> None:
    """Write the keyed sample as one CSV file; fails if ``path`` exists."""
    write_csv(ratings.keyed_sample(reviews, fraction, salt), path, header=header)


def read_review_csv(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Typed review rows from CSV files written by :func:`export_review_sample`."""
    return read_csv(spark, path, schemas.REVIEWS, header=header)


def review_sample_export(spark: SparkSession, tables_dir: str, fraction: float = 0.001,
                         output: str | None = None) -> DataFrame:
    """A keyed 0.1% review sample written as one CSV file with a header, read back."""
    (reviews,) = tables(spark, tables_dir, "reviews")
    target = output or new_output_dir(spark, "review-sample")
    export_review_sample(reviews, target, fraction)
    return read_review_csv(spark, target)


# The keyed 0.1% sample, every column unchanged.
REVIEW_SAMPLE_EXPORT_SQL = """
SELECT * FROM reviews
WHERE CAST('0x' || substr(md5('s42|' || review_id), 1, 8) AS BIGINT) < 0.001 * 4294967296
"""
