"""Summed document fingerprints against exact counts of shared word sequences, on texts made up for the tests."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starling.llm.multiset import delete_paragraphs, fingerprint_texts, insert_paragraphs, likeness, written


def prose(seed, count):
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefgh"), draw.integers(3, 9))) for _ in range(count))


def prints(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as line", "2 as `key`")
    return {r.doc_id: r.print for r in fingerprint_texts(docs).select("doc_id", written(F.col("fingerprint")).alias("print")).collect()}


def test_order_of_paragraphs_does_not_matter_but_all_else_does(spark):
    texts = ["one two\nthree\nfour", "four\none two\nthree", "one two\nthree", "one two\nthree\nfour\nfour", "one two\nthree\n\nfour", "two one\nthree\nfour"]
    found = prints(spark, texts)
    assert found[0] == found[1] and len(set(found.values())) == 5


def test_odd_texts(spark):
    found = prints(spark, [None, "", " ", "a", "x" * 300_000, "word " * 200_000, "\n" * 100_000])
    assert found[0] == found[1] and len(set(found.values())) == 6
    assert prints(spark, []) == {}


def test_paragraphs_come_in_and_go_without_the_rest(spark):
    a, b = prose(1, 80), "\n".join([prose(2, 50), "word " * 70_000])
    docs = spark.createDataFrame([(1, a), (2, b), (3, f"{b}\n{a}")], "doc_id long, text string")
    one, two, both = (fingerprint_texts(docs).where(f"doc_id = {i}").select(F.col("fingerprint").alias(n)) for i, n in enumerate("abc", 1))
    row = one.crossJoin(two).crossJoin(both).select(
        (insert_paragraphs(F.col("a"), F.col("b")) == F.col("c")).alias("added"), (delete_paragraphs(F.col("c"), F.col("b")) == F.col("a")).alias("taken")).first()
    assert row.added and row.taken


def test_likeness_is_near_the_exact_share(spark):
    def shared(x, y):
        grams = [Counter(tuple(w[i : i + 3]) for i in range(len(w))) for w in (x.split(), y.split())]
        return 2 * sum((grams[0] & grams[1]).values()) / sum(sum(g.values()) for g in grams)

    base = [prose(i, 60 + 7 * i) for i in range(30)]
    pairs = [(t, t[: len(t) * part // 4] + base[i - 1][: len(t) - len(t) * part // 4]) for i, t in enumerate(base) for part in range(5)]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "doc_id long, a string, b string")
    a, b = (fingerprint_texts(rows, text=c).withColumnRenamed("fingerprint", c) for c in "ab")
    found = {r.doc_id: r.x for r in a.join(b, "doc_id").select("doc_id", likeness(F.col("a"), F.col("b")).alias("x")).collect()}
    errors = np.array([found[i] - shared(*p) for i, p in enumerate(pairs)])
    assert np.abs(errors).max() < 0.35 and np.sqrt((errors**2).mean()) < 0.09
    assert all(found[i] == 1 for i, (x, y) in enumerate(pairs) if x == y)
