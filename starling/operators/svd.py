"""Low-rank approximation of the users x businesses mean-rating matrix.

Cells are ``(user_index, business_index, rating)``; unrated cells are zero
and nothing is centred. All vectors are tables with one row per user or
business, and only matrices of some hundred rows reach the driver. Two solvers:

- :func:`exact_svd` is block Lanczos iteration with full reorthogonalisation
  (Golub and Underwood, 1977). It goes on until the wanted triplets are exact.
- :func:`randomized_singular_values` is randomised subspace iteration
  (Halko, Martinsson and Tropp, 2011): a fixed number of passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.factors import dot
from starling.session import bucketed_table, scratch_root

USER, ITEM = "user_index", "business_index"


# Users are put into at least this many groups, and into more when a group would exceed this many cells. Fewer
# groups move fewer vectors; a group's cells and its vectors fit in one task.
GROUPS = 4
GROUP_CELLS = 5_000_000


class RatingMatrix:
    """The cells in groups of whole users, for products that send each group a business's vector once.

    A group multiplies by the matrix and its transpose in one task, so user
    vectors are never shuffled, and of each business it returns one partial
    sum. The cells of a hot business are spread over the groups with its users;
    a user has at most one cell per business.
    """

    def __init__(self, cells: DataFrame):
        self.buckets = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        cells = cells.select(USER, ITEM, "rating").where("rating <> 0")
        groups = max(GROUPS, math.ceil(cells.count() / GROUP_CELLS))
        grouped = cells.withColumn("part", F.pmod(F.xxhash64(USER), F.lit(groups)).cast("int"))
        self.cells = {ITEM: bucketed_table(grouped, "part", self.buckets, "svd_cells")}
        parts = self.cells[ITEM].groupBy(ITEM).agg(F.collect_set("part").alias("parts"))
        self.businesses = self.stored(parts)

    def stored(self, rows: DataFrame) -> DataFrame:
        """``rows`` written bucketed by business, so that joins between such tables shuffle nothing."""
        return bucketed_table(rows, ITEM, self.buckets, "svd_businesses")

    def _in_groups(self, vectors: DataFrame, out: str) -> DataFrame:
        def multiply(cells: pa.Table, vectors: pa.Table) -> pa.Table:
            items, rating = vectors[ITEM].to_numpy(), cells["rating"].to_numpy()
            order = np.argsort(items)
            item = order[np.searchsorted(items, cells[ITEM].to_numpy(), sorter=order)]
            users, user = np.unique(cells[USER].to_numpy(), return_inverse=True)
            columns = []
            for x in np.ascontiguousarray(_rows(vectors["features"].combine_chunks()).T):
                column = np.bincount(user, rating * x[item], len(users))
                columns.append(column if out == USER else np.bincount(item, rating * column[user], len(items)))
            return pa.Table.from_batches([_vector_batch(out, pa.array(users if out == USER else items), np.stack(columns, axis=1))])

        sent = vectors.join(self.businesses, ITEM).select(F.explode("parts").alias("part"), ITEM, "features")
        return (self.cells[ITEM].groupBy("part").cogroup(sent.groupBy("part"))
                .applyInArrow(multiply, f"{out} long, features array<double>"))

    def times(self, vectors: DataFrame) -> DataFrame:
        """The matrix times business vectors: one row per user."""
        return self._in_groups(vectors, USER)

    def times_both(self, vectors: DataFrame, width: int) -> DataFrame:
        """The transposed matrix times the matrix times ``width`` business vectors: one row per business."""
        sums = F.array(*(F.sum(F.col("features")[i]) for i in range(width)))
        return self._in_groups(vectors, ITEM).groupBy(ITEM).agg(sums.alias("features"))


# Share of the largest sigma below which double precision cannot tell one from zero.
SIGMA_FLOOR = 1e-13
# Lanczos stops when no wanted eigenpair is off by more than this share of the largest eigenvalue.
RESIDUAL = 1e-10
# Vectors in a block beyond those wanted. Wider blocks take fewer steps but multiply more vectors in all.
EXTRA = 2
MAX_STEPS = 60


class NotConvergedError(RuntimeError):
    """The iteration reached its last step before its result was exact."""


def exact_svd(cells: DataFrame, n_rows: int, n_cols: int, k: int = 25):
    """Top singular triplets: ``(sigmas, user_factors, item_factors)``.

    ``k`` is reduced to min(k, n_rows, n_cols) and the returned sigmas are
    padded with zeros to that length. ``user_factors`` is ``(user_index,
    features = u * sigma)`` and ``item_factors`` ``(business_index, features =
    v)``, so a cell's approximation is their dot product.

    Each step multiplies the newest block of vectors by the matrix and its
    transpose, makes the result orthogonal to all earlier blocks and adds it to
    them. The wanted vectors are combinations of these blocks.
    """
    spark = cells.sparkSession
    scratch_root(spark)
    k_eff = max(0, min(k, n_rows, n_cols))
    matrix = RatingMatrix(cells) if k_eff else None
    if k_eff == 0 or matrix.businesses.isEmpty():
        none = (spark.createDataFrame([], f"{key} long, features array<double>") for key in (USER, ITEM))
        return [0.0] * k_eff, *none
    width = min(k_eff + EXTRA, matrix.businesses.count())
    start = matrix.stored(matrix.businesses.select(ITEM, _gaussian(1, ITEM, width).alias("features")))
    fresh, _ = _extension([], start, 0, width)
    basis = [matrix.stored(fresh)]
    sizes, columns = [width], []
    for _ in range(MAX_STEPS):
        done, width = sum(sizes), sizes[-1]
        product = matrix.stored(matrix.times_both(basis[-1], width))
        fresh, column = _extension(basis, product, done, width)
        columns.append(column)
        small = np.zeros((done, done))
        for at, (size, c) in enumerate(zip(sizes, columns)):
            first = sum(sizes[:at])
            rows = min(len(c), done)
            small[:rows, first : first + size] = c[:rows]
        values, vectors = np.linalg.eigh((small + small.T) / 2)
        top = np.argsort(values)[::-1][:k_eff]
        off = np.linalg.norm(column[done:] @ vectors[done - width :, top], axis=0)
        if len(column) == done or off.max() <= RESIDUAL * values[-1]:
            break
        sizes.append(len(column) - done)
        basis.append(matrix.stored(fresh))
    else:
        raise NotConvergedError(f"singular vectors are not exact after {MAX_STEPS} steps")
    items = matrix.stored(_times_matrices(_side_by_side(basis), ITEM, [vectors[:, top]]))
    users = matrix.times(items).checkpoint()
    # The norms of the user factors keep digits near zero that the eigenvalues lose.
    squares = users.agg(*(F.sum(F.col("features")[i] ** 2).alias(f"s{i}") for i in range(len(top)))).first()
    sigmas = sorted((math.sqrt(x or 0.0) for x in squares), reverse=True)
    return [x if x > SIGMA_FLOOR * sigmas[0] else 0.0 for x in sigmas] + [0.0] * (k_eff - len(top)), users, items


def _side_by_side(blocks: list[DataFrame]) -> DataFrame:
    """The columns of several blocks of business vectors as one block."""
    named = [b.select(ITEM, F.col("features").alias(f"_{i}")) for i, b in enumerate(blocks)]
    joined = reduce(lambda left, right: left.join(right, ITEM), named)
    return joined.select(ITEM, F.concat(*(f"_{i}" for i in range(len(blocks)))).alias("features"))


def _extension(basis: list[DataFrame], block: DataFrame, done: int, width: int) -> tuple[DataFrame, np.ndarray]:
    """The columns that ``block`` adds to an orthonormal ``basis`` of ``done`` columns, made orthonormal.

    Also returns the old block's coefficients in the new basis. Directions that
    the basis holds already are left out, so the new one may have few columns
    more, or none. The second pass removes what rounding left over in the first.
    """
    block = _side_by_side([*basis, block])
    coefficients, changes = np.eye(done + width)[:, done:], []
    for turn in range(2):
        cross = _cross(_times_matrices(block, ITEM, changes), done + width, width)
        inner, own = cross[:done], cross[done:]
        values, vectors = np.linalg.eigh(own - inner.T @ inner)
        # The first pass cannot see below the rounding of the block's own size; the second works on unit vectors.
        kept = values > (max(1e-14 * np.trace(own), 1e-300) if turn == 0 else 0.25)
        root = np.sqrt(values[kept])
        change = np.vstack([-inner @ vectors[:, kept] / root, vectors[:, kept] / root])
        back = (vectors[:, kept] * root).T
        coefficients = np.vstack([coefficients[:done] + inner @ coefficients[done:], back @ coefficients[done:]])
        changes.append(np.hstack([np.eye(done + width)[:, :done], change]))
        width = int(kept.sum())
        if not width:
            break
    return _times_matrices(block, ITEM, [*changes[:-1], changes[-1][:, done:]]), coefficients


def reconstruct(pairs: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``prediction``: the approximation at each (user_index, business_index).

    Rows or columns without factors (all-zero in the fitted matrix) predict 0.
    """
    uf = users.select("user_index", F.col("features").alias("_uf"))
    itf = items.select("business_index", F.col("features").alias("_if"))
    joined = pairs.join(uf, "user_index", "left").join(itf, "business_index", "left")
    pred = F.when(F.col("_uf").isNull() | F.col("_if").isNull(), F.lit(0.0)).otherwise(dot("_uf", "_if"))
    return joined.withColumn("prediction", pred).drop("_uf", "_if")


# --- randomised subspace iteration --------------------------------------------------------


def _gaussian(seed: int, key: str, width: int) -> F.Column:
    """A reproducible standard-normal vector per key (Box-Muller on hashed uniforms)."""
    two53 = float(2 ** 53)

    def uniform(j, salt):
        h = F.xxhash64(F.lit(seed), F.col(key), j, F.lit(salt))
        return (F.pmod(h, F.lit(2 ** 53)).cast("double") + 0.5) / two53

    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda j: F.sqrt(-2.0 * F.log(uniform(j, 1))) * F.cos(2.0 * math.pi * uniform(j, 2)),
    )


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _vector_batch(key: str, keys: pa.Array, vectors: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1]
    return pa.RecordBatch.from_arrays([keys, pa.ListArray.from_arrays(offsets, vectors.reshape(-1))], names=[key, "features"])


def _cross(block: DataFrame, width: int, last: int) -> np.ndarray:
    """X^T Y of a tall array-column table X and its ``last`` columns Y; partial products are summed by Spark."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, last))
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("features"))
                total += x.T @ x[:, width - last :]
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1))], names=["cell", "value"])

    parts = block.select("features").mapInArrow(partial, "cell long, value double")
    found = parts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(width * last)
    total[found["cell"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(width, last)


def _times_matrices(block: DataFrame, key: str, matrices: list[np.ndarray]) -> DataFrame:
    """Rows of ``block`` multiplied by small matrices from the driver, one after the other."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column("features"))
                for m in matrices:
                    x = x @ m
                yield _vector_batch(key, batch.column(key), x)

    return block.select(key, "features").mapInArrow(apply, f"{key} long, features array<double>")


def _orthonormal(block: DataFrame, width: int) -> tuple[DataFrame, int]:
    """An orthonormal basis of a block's columns and its width, which is smaller if rounding hides a direction."""
    values, vectors = np.linalg.eigh(_cross(block, width, width))
    kept = values > max(values[-1] * 1e-14, 1e-300)
    return _times_matrices(block, ITEM, [vectors[:, kept] / np.sqrt(values[kept])]), int(kept.sum())


def randomized_singular_values(cells: DataFrame, n_rows: int, n_cols: int, k: int = 25,
                               oversample: int = 20, power_iters: int = 5, seed: int = 42) -> list[float]:
    """Approximate top-k singular values by randomised subspace iteration.

    Estimates never exceed the true values (they are Rayleigh-Ritz values of
    an orthonormal subspace) and approach them as ``power_iters`` grows. The
    subspace is the matrix times the last block of business vectors; its values
    follow from products of business vectors, so it is never built.
    """
    scratch_root(cells.sparkSession)
    k_eff = max(0, min(k, n_rows, n_cols))
    if k_eff == 0:
        return []
    width = min(k_eff + oversample, n_rows, n_cols)
    matrix = RatingMatrix(cells)
    if matrix.businesses.isEmpty():
        return [0.0] * k_eff
    block = matrix.stored(matrix.businesses.select(ITEM, _gaussian(seed, ITEM, width).alias("features")))
    for _ in range(power_iters):
        block, width = _orthonormal(matrix.stored(matrix.times_both(block, width)), width)
        block = matrix.stored(block)
    block, width = _orthonormal(block, width)
    block = matrix.stored(block)
    product = matrix.stored(matrix.times_both(block, width))
    cross = _cross(_side_by_side([block, product]), 2 * width, width)
    inner, outer = (cross[:width] + cross[:width].T) / 2, cross[width:]
    values, vectors = np.linalg.eigh(inner)
    kept = values > values[-1] * 1e-14
    root = vectors[:, kept] / np.sqrt(values[kept])
    eig = np.linalg.eigvalsh(root.T @ outer @ root)
    sig = np.sqrt(np.clip(eig[::-1], 0.0, None))[:k_eff]
    values = [float(x) for x in sig] + [0.0] * (k_eff - len(sig))
    return [float(f"{x:.12g}") for x in values]
