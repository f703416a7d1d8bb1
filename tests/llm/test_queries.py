"""Jobs over whole tables against plain references; the texts, addresses and labels are made up for the tests."""

import hashlib
import os
import zlib

import numpy as np
import pytest
import sentencepiece
import xxhash

from starling.llm import queries

TEXTS = [
    None, "", "One two", "MIT License here, write to ann@mail.example.org or 10.0.0.255, card 4111 1111 1111 1111, +44 20 7946 0958.",
    "MIT License here, write to ann@mail.example.org or 10.0.0.256.", "general public license and mit license, MIT LICENSE",
    *(" ".join(f"{w}{i % 7}" for i in range(40)) for w in ("é", "b", "b")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", "web") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(len(TEXTS))], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(0, "a", "<p>A &amp; é</p>"), (1, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(3, [1.0, 0.0]), (1, [2.0, 0.1]), (2, [0.0, 1.0]), (4, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<double>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def _by_id(rows):
    found = {r.doc_id: r for r in rows.collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    return found


def test_digests_equal_the_tokenizer(spark, tables):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    for i, row in _by_id(queries.sentencepiece_digests(spark, tables)).items():
        ids = model.encode(TEXTS[i] or "", add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids) and row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(model.decode(ids).encode()).hexdigest()


def test_personal_data_is_counted_and_digested_by_place(spark, tables):
    found = _by_id(queries.personal_data_spans(spark, tables))
    text = TEXTS[3]
    places = [(k, text.index(v), text.index(v) + len(v)) for k, v in [
        ("email", "ann@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+44 20 7946 0958")]]
    written = ",".join(f"{k}:{a}:{b}" for k, a, b in places)
    assert tuple(found[3])[1:5] == (1, 1, 1, 1) and found[3].base_sha256 == hashlib.sha256(written.encode()).hexdigest()
    assert set(written.split(",")) <= set(found[3].spans.split(","))
    assert tuple(found[4])[1:5] == (1, 0, 0, 0) and tuple(found[0])[1:] == (0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), "")


def test_license_labels_and_places(spark, tables):
    found = _by_id(queries.license_labels(spark, tables))
    assert tuple(found[5])[1:7] == (8, 3, 0, 6, "gpl,mit", "gpl,mit") and found[5].score == 1
    assert tuple(found[0])[1:] == (0, 0, None, None, "", "", 0.0)


def test_fingerprints_equal_a_plain_count_of_bits(spark, tables):
    prints = {}
    for i, text in enumerate(TEXTS):
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        hashes = [xxhash.xxh64(" ".join(words[j : j + 3]), seed=42).intdigest() for j in range(max(1, len(words) - 2))] if words else []
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    found = _by_id(queries.simhash_near_duplicates(spark, tables))
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert [found[i].component_id for i in (0, 1, 7, 8)] == [0, 0, 7, 7]


def test_toxicity_marks_held_out_keys(spark, tables):
    for i, row in _by_id(queries.toxicity_scores(spark, tables)).items():
        assert row.held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= row.score <= 1 and row.predicted == int(row.score >= 0.7)


def test_pages_and_vectors_keep_their_keys(spark, tables):
    pages = queries.page_texts(spark, tables).orderBy("page_id").collect()
    assert [tuple(r) for r in pages] == [(0, "a", "A & é", 5), (1, None, "", 0)]
    vectors = queries.embedding_near_duplicates(spark, tables).orderBy("vec_id").collect()
    assert [tuple(r) for r in vectors] == [(1, 1, 1, True), (2, 0, 2, True), (3, 1, 1, False), (4, 0, 4, True)]
