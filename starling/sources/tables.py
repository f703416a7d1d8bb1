"""Readers for the raw tables and for line-delimited JSON."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starling.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema: ``<name>.parquet`` or, without that, JSON lines in ``<name>.json``.

    Only the declared columns are read, and Catalyst pushes later filters and
    projections into the scan.
    """
    reader = spark.read.schema(schemas.TABLES[name])
    try:
        return reader.parquet(table_path(tables_dir, name))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    return reader.json(f"{tables_dir.rstrip('/')}/{name}.json")


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    corrupt_column: str = "_corrupt_record") -> DataFrame:
    """Read one JSON object per line; malformed lines keep their text in ``corrupt_column``."""
    reader = spark.read.option("mode", "PERMISSIVE").option("multiLine", "false")
    reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    if schema is not None:
        if corrupt_column not in schema.fieldNames():
            schema = T.StructType(schema.fields + [T.StructField(corrupt_column, T.StringType())])
        reader = reader.schema(schema)
    return reader.json(path)
