"""Helpers shared by the jobs: table inputs and written outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.session import new_output_dir
from starling.sources.tables import read_table


def tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


_VERSIONS = "written timestamp, folder string"


def save_version(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Write ``df`` as the new current version of the table under ``path`` and read it back.

    Readers switch when the version is complete, so a job may run again into
    the same folder, and a run that stops half-way changes nothing.
    """
    folder = f"table-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    row = spark.createDataFrame([(folder,)], "folder string").select(F.current_timestamp().alias("written"), "folder")
    row.coalesce(1).write.mode("append").parquet(f"{path}/versions")
    return spark.read.parquet(f"{path}/{folder}")


def current_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest version that :func:`save_version` completed under ``path``."""
    newest = spark.read.schema(_VERSIONS).parquet(f"{path}/versions").orderBy(F.desc("written")).first()
    return spark.read.parquet(f"{path}/{newest.folder}")


def save_table(df: DataFrame, spark: SparkSession, label: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to a fresh folder unless ``path`` is given) and read it back.

    Reading back cuts the lineage, so later stages and retries start from the
    written files instead of recomputing the whole plan.
    """
    target = path or new_output_dir(spark, label)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
