"""Distributed numbering of keys: dense, frequency-ordered and lookup ids.

A window with no partition would number every row in a single task. Instead
the rows are range-partitioned on the sort order, sorted inside each
partition and materialised once; each row's number is then its position in
its partition plus the sizes of all earlier partitions. Only one count per
partition ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.session import scratch_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def number_rows(df: DataFrame, order: list[Column], index_col: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = 0..n-1 following ``order``, which must be a total order."""
    spark = df.sparkSession
    scratch_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded table, safe to broadcast.
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(index_col, (F.col("_offset") + position).cast("long"))
        .drop("_part", "_mono", "_offset")
    )


def dense_index(keys: DataFrame, key: str, index_col: str) -> DataFrame:
    """Number the distinct non-null values of ``key`` 0..n-1 in code-point order."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return number_rows(distinct, [F.col(key).asc()], index_col)


def frequency_index(rows: DataFrame, key: str, index_col: str, count_col: str = "n") -> DataFrame:
    """Number keys by descending row count, ties by key; the most frequent gets 0.

    The count is a partially aggregated group-by, so a key holding a large
    share of the rows costs one partial count per map task, not a hot task.
    """
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    return number_rows(counts, [F.col(count_col).desc(), F.col(key).asc()], index_col)


def lookup_ids(df: DataFrame, cols: list[str], id_col: str = "lookup_id") -> DataFrame:
    """A distinct id per distinct row of ``cols``, stable across runs over the same input."""
    distinct = df.select(*cols).distinct()
    return number_rows(distinct, [F.col(c).asc_nulls_first() for c in cols], id_col)
