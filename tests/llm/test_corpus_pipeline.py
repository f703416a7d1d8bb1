"""Stages of the corpus pipeline on small texts made up for the tests."""

from corpus_pipeline import keep_one_near_duplicate, remove_benchmark_leaks, remove_repeated_lines, tokenise


def test_different_texts_with_one_id_are_not_near_duplicates(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(60)) for name in "abc")
    rows = [(1, one), (2, one), (2, two), (2, two), (3, three), (3, two), (None, one)]
    kept = keep_one_near_duplicate(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(((r.doc_id or 0), r.text) for r in kept.collect()) == sorted([(0, one), (1, one), (2, two), (3, three)])


def test_leaked_texts_go_whatever_their_id(spark, tmp_path):
    item, clean, other = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"{clean} {item}"), (None, clean), (1, item), (1, other), (2, None), (3, "")]
    kept = remove_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert kept.columns == ["doc_id", "text"]
    assert sorted(((r.doc_id or 0), r.text or "") for r in kept.collect()) == [(0, clean), (1, other), (2, ""), (3, "")]


def test_repeated_passages_go_and_counts_follow(spark):
    passage, own = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, passage, 7), (2, f"{own}\n{passage}", 8), (3, passage, 9), (4, "", 0)]
    kept = remove_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string, n_chars long"), "").orderBy("doc_id").collect()
    assert [(r.doc_id, r.text.strip(), r.n_chars) for r in kept] == [(1, passage, 7), (2, own, len(kept[1].text)), (4, "", 0)]


def test_tokens_of_every_document(spark):
    rows = tokenise(spark, spark.createDataFrame([(1, "Some text."), (2, None)], "doc_id long, text string"), "").orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [1, 2] and rows[0].n_tokens > rows[1].n_tokens == 2
