"""Recommendation jobs: train, tune, evaluate and rank with latent factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.operators import als, factors, ratings
from starling.operators.search import one_per_business
from starling.plans.common import save_table, tables
from starling.plans.prep import business_frequency, user_frequency
from starling.session import new_output_dir


def indexed_ratings(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rating rows with frequency indexes, and the two index tables."""
    rows = rows.persist()
    users = user_frequency(rows).select("user_id", "user_index").persist()
    items = business_frequency(rows).select("business_id", "business_index").persist()
    indexed = rows.join(users, "user_id").join(items, "business_id")
    return indexed, users, items


def learned_factors(model, users: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Factor tables ``(key, order, features)`` of a trained model, ordered by frequency index."""
    uf = als.factor_table(model.userFactors, users, "user_index", "user_id")
    bf = als.factor_table(model.itemFactors, items, "business_index", "business_id")
    return uf, bf


def fit_als(spark: SparkSession, tables_dir: str, output: str | None = None, **params) -> DataFrame:
    """Train implicit ALS on all rating rows and save both factor tables.

    Returns the saved factors as ``(kind, id, features)`` with kind 'user' or
    'business'.
    """
    (reviews,) = tables(spark, tables_dir, "reviews")
    indexed, users, items = indexed_ratings(ratings.rating_rows(reviews))
    model = als.fit(indexed, **{**als.DEFAULTS, **params})
    uf, bf = learned_factors(model, users, items)
    root = output or new_output_dir(spark, "als-factors")
    saved_u = save_table(uf, spark, "users", f"{root}/users")
    saved_b = save_table(bf, spark, "businesses", f"{root}/businesses")
    return (saved_u.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "features")
            .unionByName(saved_b.select(F.lit("business").alias("kind"),
                                        F.col("business_id").alias("id"), "features")))


def requested_ids(spark: SparkSession, user_ids: list[str]) -> DataFrame:
    """The ids of a request, each once."""
    return spark.createDataFrame([(u,) for u in dict.fromkeys(user_ids)], "user_id string")


def businesses_for(users: DataFrame, businesses: DataFrame, asked: DataFrame, k: int,
                   seen: DataFrame | None = None) -> DataFrame:
    """The ``k`` best businesses for each asked user with factors, without the pairs in ``seen``."""
    if seen is not None:
        seen = (seen.join(asked, "user_id", "left_semi").where(F.col("business_id").isNotNull())
                .select("user_id", "business_id"))
    wanted = users.join(asked, "user_id", "left_semi")
    return factors.top_k(wanted, businesses, k, "user_id", "business_id", exclude=seen)


def audience_for(users: DataFrame, businesses: DataFrame, rows: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` best users for each business with factors that an asked user rated."""
    targets = rows.join(asked, "user_id", "left_semi").select("business_id").distinct()
    return factors.top_k(businesses.join(targets, "business_id", "left_semi"), users, k, "business_id", "user_id")


def recommend_from_model(spark: SparkSession, tables_dir: str, model: str, user_ids: list[str], k: int = 7,
                         unseen: bool = False) -> DataFrame:
    """Businesses for the given users from factors that ``fit_als`` saved in ``model``.

    With ``unseen``, businesses that a user reviewed are left out for them.
    Repeated ids count once, and ids without factors give no rows.
    """
    users, businesses = (spark.read.parquet(f"{model}/{kind}") for kind in ("users", "businesses"))
    seen = tables(spark, tables_dir, "reviews")[0] if unseen else None
    return businesses_for(users, businesses, requested_ids(spark, user_ids), k, seen)


def audience_from_model(spark: SparkSession, tables_dir: str, model: str, user_ids: list[str], k: int = 7) -> DataFrame:
    """Users for every business that the given users rated, from factors that ``fit_als`` saved in ``model``."""
    users, businesses = (spark.read.parquet(f"{model}/{kind}") for kind in ("users", "businesses"))
    rows = ratings.rating_rows(tables(spark, tables_dir, "reviews")[0])
    return audience_for(users, businesses, rows, requested_ids(spark, user_ids), k)


def trained_business_audiences(spark: SparkSession, tables_dir: str, k: int = 10, output: str | None = None, **params) -> DataFrame:
    """Train, save the factors, and rank the ``k`` best users for every business from what was saved."""
    model = output or new_output_dir(spark, "als-factors")
    fit_als(spark, tables_dir, output=model, **params)
    users, businesses = (spark.read.parquet(f"{model}/{kind}") for kind in ("users", "businesses"))
    return factors.top_k(businesses, users, k, "business_id", "user_id")


def city_popular_fallback(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most reviewed businesses of each city, to recommend to users without factors."""
    reviews, businesses = tables(spark, tables_dir, "reviews", "businesses")
    counts = ratings.rating_rows(reviews).groupBy("business_id").agg(F.count(F.lit(1)).alias("n_reviews"))
    listed = one_per_business(businesses.select("business_id", "name", "city")).where("city is not null")
    order = Window.partitionBy("city").orderBy(F.col("n_reviews").desc(), "business_id")
    ranked = listed.join(counts, "business_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int").alias("rank"), "business_id", "name", "n_reviews")


# Businesses by number of distinct rating rows within their city.
CITY_POPULAR_FALLBACK_SQL = """
WITH n AS (SELECT business_id, count(*) AS n_reviews
           FROM (SELECT DISTINCT * FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL)
           GROUP BY 1),
b AS (SELECT business_id, any_value(name) AS name, any_value(city) AS city FROM businesses GROUP BY 1)
SELECT * FROM (SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank,
                      business_id, name, n_reviews
               FROM b JOIN n USING (business_id) WHERE city IS NOT NULL)
WHERE rank <= 10
"""


def tune_als(spark: SparkSession, tables_dir: str, max_iters: tuple[int, ...] = (10, 20),
             folds: int = 3) -> DataFrame:
    """Three-fold cross-validated choice between iteration counts, by RMSE."""
    (reviews,) = tables(spark, tables_dir, "reviews")
    indexed, _, _ = indexed_ratings(ratings.rating_rows(reviews))
    params = {k: v for k, v in als.DEFAULTS.items() if k != "max_iter"}
    return als.cross_validate(indexed, max_iters=max_iters, folds=folds, **params)


def write_recommendations_text(recs: DataFrame, path: str, key: str = "user_id",
                               item: str = "business_id", single_file: bool = True) -> None:
    """Lines ``key<TAB>item:score,...`` sorted by key; one file, or one per partition."""
    lines = factors.recommendation_lines(recs, key, item)
    if single_file:
        lines = lines.repartition(1)
    lines.sortWithinPartitions("line").write.mode("errorifexists").text(path)


def read_recommendations_text(spark: SparkSession, path: str, key: str = "user_id",
                              item: str = "business_id") -> DataFrame:
    lines = spark.read.text(path).select(F.col("value").alias("line"))
    return factors.parse_recommendation_lines(lines, key, item)


def write_recommendations_json(recs: DataFrame, path: str, key: str = "user_id",
                               item: str = "business_id") -> None:
    factors.recommendations_json(recs, key, item).write.mode("errorifexists").text(path)


def read_recommendations_json(spark: SparkSession, path: str, key: str = "user_id",
                              item: str = "business_id") -> DataFrame:
    return factors.parse_recommendations_json(spark.read.text(path), key, item)


def als_recommendation_job(spark: SparkSession, tables_dir: str, user_ids: list[str] | None = None,
                           fraction: float = 0.01, k: int = 7, k_all: int = 10,
                           output: str | None = None, **params) -> DataFrame:
    """Sample, index, split, train, evaluate and recommend.

    Reviews are sampled by a keyed hash of review_id (salt 's42'); users and
    businesses are frequency-indexed on the sample; rows with a 't42' hash
    below 0.2 are held out. The job writes the test RMSE, MLlib's top
    ``k_all`` businesses for every trained user, and the returned rows: the top
    ``k`` businesses of each requested user (kind 'user') and the top ``k``
    training users of each business those users reviewed (kind 'business').
    Without ``user_ids`` the three most active training reviewers are used.
    """
    (reviews,) = tables(spark, tables_dir, "reviews")
    root = output or new_output_dir(spark, "als-job")
    sample = ratings.keyed_sample(ratings.rating_rows(reviews), fraction, "s42")
    indexed, users, items = indexed_ratings(sample)
    labelled = ratings.label_split(indexed, 0.2, "t42").persist()
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    model = als.fit(train, **{**als.DEFAULTS, **params})
    uf, bf = learned_factors(model, users, items)
    uf, bf = uf.persist(), bf.persist()

    scored = factors.score_pairs(test, uf, bf)
    save_table(factors.rmse(scored), spark, "rmse", f"{root}/test_rmse")
    everyone = als.recommend_all(model, k_all, users, items)
    write_recommendations_text(everyone, f"{root}/all_users", single_file=False)

    if user_ids is None:
        active = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
        wanted = active.orderBy(F.desc("n"), "user_id").limit(3).select("user_id")
    else:
        wanted = spark.createDataFrame([(u,) for u in user_ids], "user_id string").distinct()
    for_users = factors.top_k(uf.join(wanted, "user_id", "left_semi"), bf, k, "user_id", "business_id")
    targets = labelled.join(wanted, "user_id", "left_semi").select("business_id").distinct()
    for_items = factors.top_k(bf.join(targets, "business_id", "left_semi"), uf, k, "business_id", "user_id")
    write_recommendations_text(for_users, f"{root}/users")
    write_recommendations_text(for_items, f"{root}/businesses", key="business_id", item="user_id")
    return (for_users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "rank",
                             F.col("business_id").alias("rec_id"), "score")
            .unionByName(for_items.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"),
                                          "rank", F.col("user_id").alias("rec_id"), "score")))


def similar_items(item_factors: DataFrame, k: int = 10) -> DataFrame:
    """Each business's ``k`` most similar businesses by cosine of their factors, itself excluded."""
    norm = F.sqrt(F.aggregate(F.transform("features", lambda x: x * x), F.lit(0.0), lambda a, x: a + x))
    unit = item_factors.select(
        "business_id", "order",
        F.when(norm > 0, F.transform("features", lambda x: x / norm)).alias("features")).where(
        F.col("features").isNotNull())
    candidates = unit.withColumnRenamed("business_id", "similar_id")
    itself = unit.select("business_id", F.col("business_id").alias("similar_id"))
    ranked = factors.top_k(unit, candidates, k, "business_id", "similar_id", exclude=itself)
    return ranked.withColumnRenamed("score", "cosine")


def similar_businesses(spark: SparkSession, tables_dir: str, k: int = 10, **params) -> DataFrame:
    """Item-to-item neighbours: for every reviewed business, the ``k`` businesses whose trained
    implicit-ALS factors point the same way (cosine similarity), ties by review count."""
    (reviews,) = tables(spark, tables_dir, "reviews")
    indexed, users, items = indexed_ratings(ratings.rating_rows(reviews))
    model = als.fit(indexed, **{**als.DEFAULTS, **params})
    _, bf = learned_factors(model, users, items)
    return similar_items(bf, k)
