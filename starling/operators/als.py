"""Implicit-feedback matrix factorisation with MLlib's ALS.

Ratings are read as implicit feedback (Hu, Koren and Volinsky, 2008): a review
is a preference of 1 with confidence 1 + alpha x stars, and every unreviewed
pair a preference of 0 with confidence 1. Predictions therefore estimate a
preference near 0..1, not stars. MLlib trains on blocked factor exchanges,
so neither side is collected, and checkpoints its iterations to the session's
checkpoint folder.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions.keys import keyed_hash
from starling.session import scratch_root

DEFAULTS = {"rank": 10, "max_iter": 8, "reg": 0.01, "implicit": True, "alpha": 1.0}


def estimator(rank: int = 10, max_iter: int = 8, reg: float = 0.01, implicit: bool = True,
              alpha: float = 1.0, seed: int = 42, user_col: str = "user_index",
              item_col: str = "business_index", rating_col: str = "stars") -> ALS:
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, alpha=alpha,
               seed=seed, userCol=user_col, itemCol=item_col, ratingCol=rating_col,
               coldStartStrategy="drop", nonnegative=False)


def fit(ratings: DataFrame, **params) -> ALSModel:
    """Train on ``(user_index, business_index, stars)`` rows; repeat reviews are not merged."""
    scratch_root(ratings.sparkSession)
    cols = ratings.select(F.col("user_index").cast("int").alias("user_index"),
                          F.col("business_index").cast("int").alias("business_index"),
                          F.col("stars").cast("float").alias("stars"))
    return estimator(**params).fit(cols)


def factor_table(model_factors: DataFrame, index: DataFrame, index_col: str, key: str) -> DataFrame:
    """MLlib factors ``(id, features)`` joined back to string keys: ``(key, order, features)``."""
    return (model_factors.join(index.select(F.col(index_col).cast("int").alias("id"), key), "id")
            .select(key, F.col("id").cast("long").alias("order"),
                    F.transform("features", lambda x: x.cast("double")).alias("features")))


def recommend_all(model: ALSModel, k: int, users: DataFrame, items: DataFrame) -> DataFrame:
    """MLlib's blocked top-k for every trained user, decoded to ids: (user_id, rank, business_id, score)."""
    recs = model.recommendForAllUsers(k)
    flat = recs.select("user_index", F.posexplode("recommendations").alias("pos", "r"))
    return (flat.join(users.select(F.col("user_index").cast("int").alias("user_index"), "user_id"), "user_index")
            .join(items.select(F.col("business_index").cast("int").alias("bi"), "business_id"),
                  F.col("r.business_index") == F.col("bi"))
            .select("user_id", (F.col("pos") + 1).cast("int").alias("rank"), "business_id",
                    F.col("r.rating").cast("double").alias("score")))


def recommend_all_items(model: ALSModel, k: int, users: DataFrame, items: DataFrame) -> DataFrame:
    """MLlib's blocked top-k users for every trained business: (business_id, rank, user_id, score)."""
    recs = model.recommendForAllItems(k)
    flat = recs.select("business_index", F.posexplode("recommendations").alias("pos", "r"))
    return (flat.join(items.select(F.col("business_index").cast("int").alias("business_index"), "business_id"),
                      "business_index")
            .join(users.select(F.col("user_index").cast("int").alias("ui"), "user_id"),
                  F.col("r.user_index") == F.col("ui"))
            .select("business_id", (F.col("pos") + 1).cast("int").alias("rank"), "user_id",
                    F.col("r.rating").cast("double").alias("score")))


# Cross-validation trains on this many blocks of users and of businesses, and on more when a block would exceed this
# many ratings. Every iteration sends each factor to all blocks that rate it, so fewer blocks move fewer factors; the
# models that are trained at the same time keep all cores busy.
BLOCKS = 2
BLOCK_RATINGS = 10_000_000
PARALLEL_FITS = 6


def cross_validate(ratings: DataFrame, max_iters: tuple[int, ...] = (10, 20), folds: int = 3,
                   seed: int = 42, **params) -> DataFrame:
    """Grid search over iteration counts by k-fold RMSE with cold-start pairs dropped.

    Folds come from a keyed hash of review_id, so they do not depend on
    partitioning. Returns one row per setting with its mean RMSE and whether
    it was chosen. No model is trained on all ratings, as none is returned.
    """
    spark = ratings.sparkSession
    scratch_root(spark)
    data = ratings.select(
        F.col("user_index").cast("int").alias("user_index"),
        F.col("business_index").cast("int").alias("business_index"),
        F.col("stars").cast("float").alias("stars"),
        F.pmod(keyed_hash("f42", "review_id"), F.lit(folds)).cast("int").alias("fold"),
    ).persist()
    blocks = max(BLOCKS, math.ceil(data.count() / BLOCK_RATINGS))
    als = estimator(seed=seed, **params).setNumBlocks(blocks)
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="stars", predictionCol="prediction")

    def score(setting: tuple[int, int]) -> float:
        max_iter, fold = setting
        model = als.copy({als.maxIter: max_iter}).fit(data.where(F.col("fold") != fold))
        return evaluator.evaluate(model.transform(data.where(F.col("fold") == fold)))

    settings = [(max_iter, fold) for max_iter in max_iters for fold in range(folds)]
    with ThreadPool(PARALLEL_FITS) as pool:
        scores = pool.map(inheritable_thread_target(spark)(score), settings)
    data.unpersist()
    means = [sum(scores[i : i + folds]) / folds for i in range(0, len(scores), folds)]
    best = min(range(len(means)), key=lambda i: means[i])
    rows = [(int(n), float(means[i]), i == best) for i, n in enumerate(max_iters)]
    return spark.createDataFrame(rows, "max_iter int, mean_rmse double, chosen boolean")
