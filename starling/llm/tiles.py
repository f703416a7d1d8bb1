"""Near pairs without all pairs: rows lie in cells of an integer grid and meet only rows of cells in reach.

Each row is a member of its own cell and a query to the later cells in reach,
so two cells meet once. Crowded cells are cut into blocks of bounded size, and
queries go to every block, so no task has to hold a whole cell. What comes back
is a count and one link per row and block, not a row per pair: a group of
thousands of near copies stays linear in its size for each block it meets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]
Compare = Callable[[pa.RecordBatch, pa.RecordBatch], Pairs]


def union(parent: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the trees of ``i`` and ``j`` pairwise; every entry of the result points at its root."""
    while True:
        a, b = parent[i], parent[j]
        apart = a != b
        if not apart.any():
            return parent
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, jumped := parent[parent]):
            parent = jumped


def _links(members: pa.RecordBatch, queries: pa.RecordBatch, same: bool, compare: Compare) -> pa.RecordBatch:
    ids = np.concatenate([x.column("id").to_numpy() for x in (members, queries)])
    weights = np.concatenate([x.column("weight").to_numpy() for x in (members, queries)])
    count, parent, shift = np.zeros(len(ids), np.int64), np.arange(len(ids)), members.num_rows
    for i, j in compare(members, queries):
        j = j + shift
        if same:
            keep = ids[i] < ids[j]
            i, j = i[keep], j[keep]
        count += np.bincount(i, weights[j], len(ids)).astype(np.int64) + np.bincount(j, weights[i], len(ids)).astype(np.int64)
        parent = union(parent, i, j)
    found = np.flatnonzero(count)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[found]), pa.array(ids[parent[found]]), pa.array(count[found])], names=["id", "link", "n"])


def near_links(rows: DataFrame, offsets: list[int], compare: Compare, block: int = 4096) -> DataFrame:
    """Rows (``id``, ``link``, ``n``): links that connect what ``compare`` connects, and how much weight it found.

    ``rows`` has ``id`` (long, distinct), ``cell`` (long), ``weight`` (long) and
    ``value``. ``offsets`` are the positive differences between the codes of
    cells in reach of each other. ``compare(members, queries)`` yields the
    positions of close pairs. The sum of ``n`` over an id is the weight of all
    other ids close to it; an id without any has no row.
    """
    crowded = rows.groupBy("cell").count().select("cell", F.ceil(F.col("count") / block).alias("blocks"))
    spread = F.pmod(F.xxhash64("id"), F.col("blocks")).alias("block")
    members = rows.join(crowded, "cell").select("cell", spread, F.lit(0).alias("role"), "id", "weight", "value")
    targets = F.explode(F.array(*(F.col("cell") + F.lit(int(x)).cast("long") for x in [0, *offsets])))
    queries = (rows.select("id", "weight", "value", F.col("cell").alias("home"), targets.alias("cell")).join(crowded, "cell")
               .select("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
                       F.when(F.col("cell") == F.col("home"), 1).otherwise(2).alias("role"), "id", "weight", "value"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            cells, blocks, roles = (batch.column(c).to_numpy() for c in ("cell", "block", "role"))
            cuts = np.flatnonzero((cells[1:] != cells[:-1]) | (blocks[1:] != blocks[:-1]) | (roles[1:] != roles[:-1])) + 1
            for at, upto in zip([0, *cuts], [*cuts, batch.num_rows]):
                if at == upto:
                    continue
                part, place = batch.slice(at, upto - at), (cells[at], blocks[at])
                if place != current:
                    current, held = place, []
                if roles[at] == 0:
                    held.append(part)
                    continue
                for members in held:
                    found = _links(members, part, roles[at] == 1, compare)
                    if found.num_rows:
                        yield found

    return (members.union(queries).repartition("cell", "block").sortWithinPartitions("cell", "block", "role")
            .mapInArrow(match, "id long, link long, n long"))
