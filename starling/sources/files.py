"""Single-file sinks and their readers: CSV exports and text reports.

Single-file outputs go through one task by definition; they are meant for
bounded results (reports, samples, recommendation lists). For large outputs
pass ``single_file=False`` and Spark writes one file per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV options that make write-then-read an exact round trip: quoted fields may
# hold commas, quotes, tabs, CR and LF; white space is kept; nulls are empty
# unquoted fields and empty strings are written as "".
_CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "ignoreLeadingWhiteSpace": "false",
              "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": '""'}
# On read, a quoted empty field is first mapped to a marker and then back to "",
# because the reader would otherwise turn it into null like an unquoted empty field.
_EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"
_CSV_READ = {"escape": '"', "quote": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": _EMPTY_MARK,
             "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, header: bool = True, single_file: bool = True) -> None:
    """Write CSV with a header; fails when ``path`` already exists."""
    out = df.repartition(1) if single_file else df
    opts = dict(_CSV_WRITE, header=str(header).lower())
    out.write.mode("errorifexists").options(**opts).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV written by :func:`write_csv`; records may span lines inside quotes."""
    opts = dict(_CSV_READ, header=str(header).lower())
    raw = spark.read.schema(schema).options(**opts).csv(path)
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write ``(line_no, line)`` rows as one text file in line order."""
    (lines.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("errorifexists").text(path))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path`` as ``(line_no, line)``, in file order."""
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    order = Window.orderBy("_file", "_pos")
    return raw.select(F.row_number().over(order).cast("int").alias("line_no"), "line")
