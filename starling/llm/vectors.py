"""Embedding near-duplicates by an epsilon grid order join."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.graph import components
from starling.llm.tiles import near_links
from starling.session import scratch_root

SPREAD_DIMS = 2
ORDER_DIMS = 8
CELL_BASE = 1 << 12
LEAF = 512


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit rows in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _principal(vectors: DataFrame, size: int) -> np.ndarray:
    """Leading principal directions of all unit vectors; tasks send sums of products, ``size`` squared numbers at most."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if batch.num_rows:
                rows = np.column_stack([_matrix(batch.column("value")), np.ones(batch.num_rows)])
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["at", "x"])

    sums = vectors.select("value").mapInArrow(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("x"))
    total = np.zeros((size + 1) ** 2)
    for row in sums.collect():
        total[row.at] = row.x
    total = total.reshape(size + 1, -1)
    count = max(total[-1, -1], 1.0)
    mean = total[-1, :-1] / count
    _, directions = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))
    return directions[:, ::-1][:, : min(ORDER_DIMS, size)]


def _in_order(a: np.ndarray, b: np.ndarray, reach: float) -> Iterator[tuple[slice, slice]]:
    """Intervals of two grid-ordered sequences of projections that may hold rows within ``reach`` of each other."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        x, y = a[a0:a1], b[b0:b1]
        gap = np.maximum(0, np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)))
        if gap @ gap > reach * reach:
            continue
        if a1 - a0 <= LEAF and b1 - b0 <= LEAF:
            yield slice(a0, a1), slice(b0, b1)
        elif a1 - a0 >= b1 - b0:
            middle = (a0 + a1) // 2
            stack += [(a0, middle, b0, b1), (middle, a1, b0, b1)]
        else:
            middle = (b0 + b1) // 2
            stack += [(a0, a1, b0, middle), (a0, a1, middle, b1)]


def _links(classes: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links between classes of vectors that all have ``size`` components."""
    directions = _principal(classes, size)
    reach = sqrt(max(0.0, 2 - 2 * threshold)) + 1e-7

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = np.floor(_matrix(batch.column("value")) @ directions[:, :SPREAD_DIMS] / max(reach, 1e-3)).astype(np.int64)
                cell = sum(at[:, d] * CELL_BASE**d for d in range(at.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(cell), *(batch.column(c) for c in ("id", "weight", "value"))], names=["cell", "id", "weight", "value"])

    def compare(members: pa.RecordBatch, queries: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sides = []
        for side in (members, queries):
            rows = _matrix(side.column("value"))
            seen = rows @ directions
            order = np.lexsort(np.floor(seen / max(reach, 1e-3)).T[::-1])
            sides.append((order, rows[order], rows[order].astype(np.float32), seen[order]))
        (a_order, a, a_short, a_seen), (b_order, b, b_short, b_seen) = sides
        for x, y in _in_order(a_seen, b_seen, reach):
            rough = a_short[x] @ b_short[y].T >= threshold - 1e-4
            i, j = np.flatnonzero(rough.any(axis=1)), np.flatnonzero(rough.any(axis=0))
            if len(i):
                near, far = np.nonzero(a[x][i] @ b[y][j].T >= threshold)
                yield a_order[x][i[near]], b_order[y][j[far]]

    near = [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)] if directions.shape[1] > 1 else [(x, 0) for x in (0, 1)]
    offsets = sorted(c for c in (x + y * CELL_BASE for x, y in near) if c > 0)
    kind = classes.schema["value"].dataType.simpleString()
    placed = classes.mapInArrow(place, f"cell long, id long, weight long, value {kind}")
    return near_links(placed, offsets, compare)


def embedding_links(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per input row: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine of their vectors, in double precision, is
    ``threshold`` or more. ``n_links`` counts the other rows linked directly;
    the component is the smallest key reachable, and ``kept`` marks it. Null and
    zero vectors and vectors with null or non-finite components link with
    nothing. Vectors of different lengths are never linked, and each length is
    joined by itself. Rows with equal vectors form one class, which is compared
    once. Only the two named columns are read.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be over 0 and at most 1")
    scratch_root(vectors.sparkSession)
    picked = vectors.select(F.col(key).alias("__key"), F.col(vector).alias("value"))
    finite = F.forall("value", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = picked.where(finite & F.exists("value", lambda x: x != 0))
    classes = (usable.groupBy("value").agg(F.min("__key").alias("least"), F.count("*").alias("weight"))
               .withColumn("id", F.xxhash64("value")).checkpoint())
    lengths = classes.groupBy(F.size("value").alias("size")).count().where("count > 1").orderBy("size").collect()
    found = [_links(classes.where(F.size("value") == x["size"]), x["size"], threshold).checkpoint() for x in lengths]
    links = reduce(DataFrame.union, found) if found else classes.sparkSession.createDataFrame([], "id long, link long, n long")
    nodes = components(links.select(F.col("id").alias("a"), F.col("link").alias("b"))).withColumnRenamed("node", "id")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    known = (classes.join(counts, "id", "left").join(nodes, "id", "left")
             .withColumn("component", F.coalesce("component", "id")).withColumn("n", F.coalesce("n", F.lit(0)) + F.col("weight") - 1))
    roots = known.groupBy("component").agg(F.min("least").alias("component_id"))
    known = known.join(roots, "component").select("value", F.col("n").alias("n_links"), "component_id")
    return (picked.join(known, "value", "left")
            .select(F.col("__key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "__key").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(False))))
