"""Low-rank (SVD) jobs over the users x businesses mean-rating matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions.keys import below_fraction
from starling.operators import factors, indexing, ratings, svd
from starling.operators.report import svd_report_lines as render_svd_lines
from starling.plans.common import tables
from starling.session import new_output_dir
from starling.sources.files import read_text_lines, write_text_lines


def indexed_cells(rows: DataFrame) -> tuple[DataFrame, int, int]:
    """Mean-rating cells with dense user and business indexes, and the matrix shape."""
    cells = ratings.mean_ratings(rows).persist()
    users = indexing.dense_index(cells, "user_id", "user_index")
    items = indexing.dense_index(cells, "business_id", "business_index")
    indexed = (cells.join(users, "user_id").join(items, "business_id")
               .select("user_id", "business_id", "user_index", "business_index", "rating")
               .checkpoint())
    return indexed, users.count(), items.count()


def test_cells(cells: DataFrame, fraction: float = 0.1, salt: str = "v42") -> DataFrame:
    """Cells whose keyed hash of user_id|business_id falls below ``fraction``."""
    return cells.withColumn("is_test", below_fraction(salt, fraction, "user_id", "business_id"))


def _all_cells(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, int, int]:
    (reviews,) = tables(spark, tables_dir, "reviews")
    return indexed_cells(ratings.rating_rows(reviews))


def svd_singular_values(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """The ``k`` largest singular values of the mean-rating matrix."""
    cells, n_rows, n_cols = _all_cells(spark, tables_dir)
    sigmas, _, _ = svd.exact_svd(cells, n_rows, n_cols, k)
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(sigmas)], "position int, sigma double")


def randomized_svd_singular_values(spark: SparkSession, tables_dir: str, k: int = 25,
                                   seed: int = 42) -> DataFrame:
    """Approximate top-``k`` singular values by randomised subspace iteration."""
    cells, n_rows, n_cols = _all_cells(spark, tables_dir)
    sigmas = svd.randomized_singular_values(cells, n_rows, n_cols, k, seed=seed)
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(sigmas)], "position int, sigma double")


def svd_reconstruct_cells(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Rank-``k`` reconstruction of every rated cell."""
    cells, n_rows, n_cols = _all_cells(spark, tables_dir)
    _, users, items = svd.exact_svd(cells, n_rows, n_cols, k)
    return svd.reconstruct(cells, users, items).select("user_id", "business_id", "rating", "prediction")


def svd_squared_errors(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """Rating, in-sample rank-``k`` prediction and squared error of every test cell."""
    cells, n_rows, n_cols = _all_cells(spark, tables_dir)
    _, users, items = svd.exact_svd(cells, n_rows, n_cols, k)
    test = test_cells(cells).where("is_test")
    return (svd.reconstruct(test, users, items)
            .select("user_id", "business_id", "rating", "prediction",
                    F.pow(F.col("rating") - F.col("prediction"), 2).alias("squared_error")))


def svd_holdout_rmse(spark: SparkSession, tables_dir: str, k: int = 25) -> DataFrame:
    """RMSE on held-out cells of a rank-``k`` approximation fitted on the others."""
    cells, n_rows, n_cols = _all_cells(spark, tables_dir)
    split = test_cells(cells).persist()
    fit = split.where(~F.col("is_test"))
    _, users, items = svd.exact_svd(fit, n_rows, n_cols, k)
    scored = svd.reconstruct(split.where("is_test"), users, items)
    result = factors.rmse(scored, "rating", "prediction")
    return result.select(F.lit(fit.count()).cast("long").alias("n_fit"), F.col("n").alias("n_test"), "rmse")


def evaluate(spark: SparkSession, tables_dir: str, fraction: float = 1.0, k: int = 25,
             holdout: bool = False) -> DataFrame:
    """The SVD evaluation row: users, businesses, test cells, RMSE and the holdout flag.

    Reviews are sampled by a keyed hash of review_id (salt 's42'); test cells
    are those with a 'v42' hash of user_id|business_id below 0.1. Without
    holdout the approximation is fitted on every cell, test cells included.
    """
    (reviews,) = tables(spark, tables_dir, "reviews")
    sample = ratings.keyed_sample(ratings.rating_rows(reviews), fraction, "s42")
    cells, n_rows, n_cols = indexed_cells(sample)
    split = test_cells(cells).persist()
    fit = split.where(~F.col("is_test")) if holdout else split
    _, users, items = svd.exact_svd(fit, n_rows, n_cols, k)
    scored = svd.reconstruct(split.where("is_test"), users, items)
    result = factors.rmse(scored, "rating", "prediction")
    return result.select(F.lit(n_rows).cast("long").alias("n_users"),
                         F.lit(n_cols).cast("long").alias("n_businesses"),
                         F.col("n").alias("n_test"), "rmse", F.lit(holdout).alias("holdout"))


def svd_rating_evaluation(spark: SparkSession, tables_dir: str, fraction: float = 1.0, k: int = 25,
                          holdout: bool = False, output: str | None = None) -> DataFrame:
    """The SVD evaluation row, with its report written as one text file."""
    row = evaluate(spark, tables_dir, fraction, k, holdout).persist()
    write_text_lines(render_svd_lines(row), output or new_output_dir(spark, "svd-report"))
    return row


def svd_report_lines(spark: SparkSession, tables_dir: str, fraction: float = 1.0, k: int = 25,
                     holdout: bool = False, output: str | None = None) -> DataFrame:
    """The SVD report as numbered lines, written as one text file and read back."""
    target = output or new_output_dir(spark, "svd-report")
    write_text_lines(render_svd_lines(evaluate(spark, tables_dir, fraction, k, holdout)), target)
    return read_text_lines(spark, target)
