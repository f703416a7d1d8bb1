"""A training corpus from raw documents: reject, de-duplicate, decontaminate and tokenise, stage by stage.

Each stage takes the session, the documents that the stage before kept, and the
folder of the tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.contamination import find_contamination
from starling.llm.linededup import drop_repeated_blocks
from starling.llm.queries import PIECE_MODEL, TOXIC_FROM, vocabulary
from starling.llm.simhash import simhash_groups
from starling.llm.subwords import encode_texts
from starling.llm.toxicity import fit_toxicity, score_toxicity
from starling.session import new_output_dir


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic window. The labels teach the network; they decide nothing themselves."""
    network = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, network, score="__score").where(F.col("__score") < TOXIC_FROM).drop("__score")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents with nothing left go."""
    cut = drop_repeated_blocks(docs, removed="__removed")
    kept = cut.where((F.col("__removed") == 0) | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("__removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", changed).drop("__removed")


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group; rows without an id stay.

    Different texts that share an id are documents of their own: each stays
    unless its group has another that comes first.
    """
    row = F.struct("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    named = docs.where("doc_id is not null").withColumn("__row", row)
    groups = simhash_groups(named, shingle=3, distance=2, key="__row")
    others = groups.where("__row <> component_id").select("__row").distinct()
    named = named.join(others, "__row", "left_anti").dropDuplicates(["__row"])
    return named.select(docs.columns).union(docs.where("doc_id is null"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item or an edited copy of one.

    Each text is judged by itself, whether its id is null or shared with others.
    """
    named = docs.withColumn("__digest", F.md5("text"))
    leaks = find_contamination(named, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), key="__digest").select("__digest").distinct()
    return named.join(leaks, "__digest", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, the source span of each, and the text they decode to."""
    return encode_texts(docs, vocabulary(PIECE_MODEL))


STAGES = [
    ("toxicity", reject_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written to shared storage and read again by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
