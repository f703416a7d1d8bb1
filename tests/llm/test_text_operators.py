"""Operators on document text against plain references, on small and odd texts made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from starling.llm.contamination import align, find_contamination
from starling.llm.licenses import NOTICES, PHRASE, PHRASES, scan_licenses
from starling.llm.linededup import common_blocks, drop_repeated_blocks, passage_hashes
from starling.llm.packing import best_fit, pack_tokens
from starling.llm.personal import find_personal_data
from starling.llm.queries import PIECE_MODEL, RANKS, vocabulary
from starling.llm.simhash import simhash_groups
from starling.llm.subwords import Encoder, encode_texts
from starling.llm.toxicity import INPUTS, BUCKETS, WIDTH, Network, excerpts, fit_toxicity, score_toxicity, windows, word_inputs
from starling.llm.words import words_of, words_only

ODD = [None, "", "   ", "a", "é🎉 É\r\n\tb  b", "▁x \x00 �", "word " * 3000, "1" * 3000]


def prose(seed, count):
    """Made-up words, different for each seed."""
    draw = np.random.default_rng(seed)
    return " ".join("".join(draw.choice(list("abcdefghij"), draw.integers(2, 9))) for _ in range(count))


def test_words_have_the_same_hash_wherever_they_stand():
    words = words_of(pa.array(["One two", None, "two", "x ONE", "é-É9"]))
    found = {}
    for start, end, value in zip(words.start, words.end, words.hash):
        found.setdefault(bytes(words.data[start:end]).lower(), set()).add(int(value))
    assert set(found) == {b"one", b"two", b"x", "é".encode(), "É9".encode()}
    assert all(len(x) == 1 for x in found.values()) and len(set.union(*found.values())) == 5


def test_encoder_equals_the_library_with_any_normaliser():
    model = vocabulary(PIECE_MODEL)
    models = [model]
    for rule in ("nmt_nfkc", "nfkc_cf"):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = sentencepiece.SentencePieceNormalizer(rule_name=rule, add_dummy_prefix=True, remove_extra_whitespaces=True)
        spec = spec.serialized_normalizer_spec
        proto.normalizer_spec.ParseFromString(spec() if callable(spec) else spec)
        models.append(proto.SerializeToString())
    for one in models:
        ours, library = Encoder(one), sentencepiece.SentencePieceProcessor(model_proto=one)
        for text in [*(t or "" for t in ODD), "ﬁne ①② ｶﾞ  Ａ​B　c ", "<s> </s>"]:
            ids, starts, ends = ours.encode(text.encode())
            assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
            assert (starts <= ends).all() and (starts[1:] >= starts[:-1]).all()


def test_encoded_rows_round_trip_with_their_spans(docs):
    rows = encode_texts(docs(*ODD), vocabulary(PIECE_MODEL)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        text = ODD[row.doc_id - 1] or ""
        starts, ends = (np.frombuffer(x, "<u4") for x in (row.starts, row.ends))
        assert row.decoded == text.replace("▁", " ") and row.n_tokens == len(starts)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends)) == text.encode()


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs):
    base = prose(1, 400)
    texts = [*ODD, base, base, base.replace(" ", "  "), base + " zz", prose(2, 30), prose(3, 2), prose(3, 2).upper()]
    rows = {r.doc_id: r for r in simhash_groups(docs(*texts), distance=3).collect()}
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert [rows[i + 1].fingerprint % 2**64 for i in range(len(texts))] == prints
    assert [rows[i + 1].component_id - 1 for i in range(len(texts))] == group


def _local_score(text, item):
    table = np.zeros((len(item) + 1, len(text) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(text, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max()


def test_alignment_equals_the_plain_recurrence():
    draw = np.random.default_rng(5)
    for _ in range(100):
        text, item = draw.integers(0, 5, draw.integers(1, 25)), draw.integers(0, 5, draw.integers(1, 12))
        score, start, end = align(text, item)
        assert score == _local_score(text, item) == _local_score(text[start:end], item)


def test_contamination_finds_copies_and_edits_only(docs, spark):
    item = prose(10, 40)
    words = item.split()
    edited = " ".join("changed" if i % 9 == 4 else w for i, w in enumerate(words) if i % 13 != 7)
    texts = [*ODD, f"{prose(11, 300)} {item.upper()}! {prose(12, 50)}", f"{prose(13, 20)} {edited}", prose(14, 500), " ".join(words[:8])]
    tests = spark.createDataFrame([(7, item), (8, "too short"), (9, None), (7, item)], "item_id long, text string")
    rows = {(r.doc_id, r.item_id): r for r in find_contamination(docs(*texts), tests).collect()}
    assert set(rows) == {(len(ODD) + 1, 7), (len(ODD) + 2, 7)}
    assert rows[len(ODD) + 1, 7].score == 1 and rows[len(ODD) + 1, 7].start == 300 and rows[len(ODD) + 1, 7].end == 340


def test_an_edited_copy_in_many_documents_is_found_in_all(docs, spark):
    item = prose(60, 40)
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(item.split()))
    texts = [f"{prose(200 + i, 20)} {edited} {prose(300 + i, 20)}" for i in range(15)] + [prose(61, 80)]
    found = find_contamination(docs(*texts), spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(r.doc_id for r in found) == list(range(1, 16))


def test_contamination_equals_alignment_of_all_pairs(docs, spark):
    draw = random.Random(8)
    common = prose(70, 12).split()
    items = [" ".join(draw.choice(common) if draw.random() < 0.4 else w for w in prose(400 + i, 15 + 3 * i).split()) for i in range(8)]
    texts = [" ".join(draw.choices(common, k=120)) for _ in range(30)]
    for i in range(60):
        copy = [draw.choice(common) if draw.random() < draw.choice([0, 0.1, 0.2, 0.3]) else w for w in items[i % 8].split()]
        texts.append(f"{' '.join(draw.choices(common, k=30))} {' '.join(copy)} {prose(500 + i, 20)}")
    hashes = lambda text: words_of(pa.array([text])).hash
    expected = {(d, i) for d, t in enumerate(texts, 1) for i, x in enumerate(items) if align(hashes(t), hashes(x))[0] >= len(x.split())}
    found = find_contamination(docs(*texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    found = {(r.doc_id, r.item_id) for r in found}
    assert found <= expected and len(expected) > 40 and len(found) >= 0.95 * len(expected)


def test_a_copy_is_found_after_fragments_of_the_item(docs, spark):
    words = prose(80, 40).split()
    edited = " ".join("changed" if i % 5 == 4 else w for i, w in enumerate(words))
    fragments = f" {prose(81, 90)} ".join(" ".join(words[i : i + 10]) for i in range(0, 40, 10))
    tests = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = find_contamination(docs(f"{fragments} {prose(82, 90)} {edited}", fragments), tests).collect()
    assert [(r.doc_id, r.start) for r in found] == [(1, 400)]


def test_repeated_blocks_go_from_later_documents_only(docs):
    passage, short = prose(20, 60), prose(21, 12)
    texts = [*ODD, f"{prose(22, 80)} {passage}. {prose(23, 80)}", f"{prose(24, 5)}\n{passage}, {prose(25, 40)}", passage,
             f"{short}\n{prose(26, 30)}", f"{prose(27, 30)}\n{short}", f"{passage} {prose(28, 9)} {passage}"]
    at = len(ODD)
    rows = {r.doc_id: r for r in drop_repeated_blocks(docs(*texts)).collect()}
    assert rows[at + 1].text == texts[at] and rows[at + 1].removed_words == 0
    assert rows[at + 2].text == f"{prose(24, 5)}\n{prose(25, 40)}" and rows[at + 2].removed_words == 60
    assert rows[at + 3].text == "" and rows[at + 6].text.split() == prose(28, 9).split()
    assert all(rows[i + 1].text == texts[i] for i in [*range(at), at + 3, at + 4])


def test_repeats_go_though_an_earlier_document_holds_an_edited_copy(docs):
    for seed in range(40, 60, 2):
        words = prose(seed, 52).split()
        passage, edited = " ".join(words), " ".join([*words[:26], "changed", *words[27:]])
        texts = [f"{prose(seed + 100, 20)} {edited}", f"{passage} {prose(seed + 101, 20)}", f"{prose(seed + 102, 20)} {passage}"]
        assert [r.removed_words for r in drop_repeated_blocks(docs(*texts)).orderBy("doc_id").collect()] == [0, 0, 52]


def test_repeats_go_from_texts_with_short_lines(docs):
    words = prose(70, 90).split()
    listed = "\n".join(" ".join(words[i : i + 2]) for i in range(0, 90, 2))
    texts = [f"{prose(71, 20)}\n{listed}", f"{listed}\n{prose(72, 20)}", f"{prose(73, 20)} {' '.join(words)}"]
    assert [r.removed_words for r in drop_repeated_blocks(docs(*texts)).orderBy("doc_id").collect()] == [0, 90, 90]


@pytest.mark.parametrize("line_words", [None, 5])
def test_deleted_words_equal_a_comparison_of_all_documents(docs, line_words):
    draw = np.random.default_rng(8)
    pool = [prose(200 + i, int(draw.integers(3, 50))) for i in range(14)]
    texts = []
    for i in range(60):
        parts = [pool[j] for j in draw.integers(0, len(pool), 4)] + [prose(300 + i, 25)]
        texts.append("".join(p + draw.choice([" ", "\n", ", "]) for p in draw.permutation(parts)))
    texts += ["", None, "\n\n"]
    words = [[line.replace(",", "").split() for line in (t or "").split("\n")] for t in texts]
    wanted = []
    for i, lines in enumerate(words):
        own = sum(lines, [])
        runs = {tuple(w[j : j + 30]) for earlier in words[:i] for w in [sum(earlier, [])] for j in range(len(w) - 29)}
        gone = {j + k for j in range(len(own) - 29) if tuple(own[j : j + 30]) in runs for k in range(30)}
        known, at = {tuple(line) for earlier in words[:i] for line in earlier}, 0
        for line in lines:
            if line_words and line_words <= len(line) < 30 and tuple(line) in known:
                gone |= set(range(at, at + len(line)))
            at += len(line)
        wanted.append((len(gone), [w for j, w in enumerate(own) if j not in gone]))
    found = drop_repeated_blocks(docs(*texts).repartition(5), line_words=line_words).orderBy("doc_id").collect()
    assert [(r.removed_words, (r.text or "").replace(",", "").split()) for r in found] == wanted


def test_common_blocks_are_all_repeated_passages():
    draw = np.random.default_rng(6)
    for _ in range(200):
        later, first = (draw.integers(0, 3, draw.integers(0, 60)).astype(np.uint64) for _ in range(2))
        known = {tuple(first[i : i + 4]) for i in range(len(first) - 3)}
        wanted = {i + j for i in range(len(later) - 3) if tuple(later[i : i + 4]) in known for j in range(4)}
        assert {i for start, end in common_blocks(later, first, 4) for i in range(start, end)} == wanted


def test_license_places_and_notices(docs):
    texts = [*ODD, "MIT License, mit-license and the General Public License", "mit\nlicense apache", "licensed under CC-BY-NC 4.0 today"]
    rows = {r.doc_id: r for r in scan_licenses(docs(*texts)).collect()}
    found = [(s.label, s.start, s.end) for s in rows[len(ODD) + 1].spans if s.kind == PHRASE]
    assert found == [("mit", 0, 2), ("mit", 2, 4), ("gpl", 6, 9)]
    assert [s.label for s in rows[len(ODD) + 2].spans] == ["mit"] and [s.label for s in rows[len(ODD) + 3].spans] == ["cc-by-nc"]
    assert all(rows[i + 1].spans == [] and rows[i + 1].score == 0 for i in range(len(ODD)))


def test_license_notices_need_their_words_in_order(docs):
    words = " ".join(NOTICES["bsd"].split()).split()
    pairs = [words[i : i + 2] for i in range(0, len(words), 2)]
    backwards = " ".join(w for pair in reversed(pairs) for w in pair)
    edited = " ".join("changed" if i % 11 == 5 else w for i, w in enumerate(words) if i % 17 != 9)
    texts = [backwards, edited, " ".join(words), f"{' '.join(words)} {prose(90, 400)} {' '.join(words)}"]
    rows = {r.doc_id: r for r in scan_licenses(docs(*texts)).collect()}
    assert rows[1].spans == [] and [s.label for s in rows[2].spans] == ["bsd"]
    count = len(words_of(pa.array([texts[2]])).hash)
    assert [(s.start, s.end, s.share) for s in rows[3].spans] == [(0, count, 1)]
    assert [(s.start, s.end, s.share) for s in rows[4].spans] == [(0, count, 1), (count + 400, 2 * count + 400, 1)]


def test_license_phrases_equal_a_plain_scan(docs):
    draw = random.Random(4)
    texts = [" ".join(draw.choice("MIT license general Public apache the".split()) for _ in range(200)) for _ in range(20)]
    for row in scan_licenses(docs(*texts)).collect():
        words = texts[row.doc_id - 1].lower().split()
        expected = [(i, i + len(p.split()), label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        assert sorted((s.start, s.end, s.label) for s in row.spans if s.kind == PHRASE) == sorted(expected)


def _base_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else False,
                    "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_certain_personal_data_equals_plain_patterns(docs):
    # All addresses, numbers and credentials here are made up for the test.
    texts = [*ODD, "a@b.c_d@e.fg x@y a..b@c.d..e@f.g", "1.2.3.4.5.6.7.8 300.1.1.1 001.02.3.255", "4111 1111 1111 1111 4111-1111-1111-1112",
             "é🎉 +49 (30) 12345-678. +1-+1 555 123 4567 8", "a" * 5000 + "@", "1 " * 5000, "password=0123456789abcdef01 ok"]
    rows = {r.doc_id: r.spans for r in find_personal_data(docs(*texts)).collect()}
    for i, text in enumerate(texts, 1):
        assert [(s.kind, s.start, s.end) for s in rows[i] if s.base] == _base_spans(text)
    assert [(s.kind, s.start, s.end) for s in rows[len(texts)]] == [("secret", 0, 27)]


def test_packing_is_lossless_and_best_fit(docs):
    assert best_fit(np.array([3, 5, 7, 2, 3]), 10) == [[2, 0], [1, 4, 3]]
    rows = pack_tokens(docs(*ODD), vocabulary(RANKS), length=64).collect()
    parts = {}
    for row in rows:
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == 64 and row.cu_seqlens[-1] == row.n_tokens
        for key, offset, start, end in zip(row["keys"], row.offsets, row.cu_seqlens, row.cu_seqlens[1:]):
            parts.setdefault(key, {})[offset] = ids[start:end]
            assert positions[start:end].tolist() == list(range(end - start))
    from starling.llm.packing import _tokenizer
    for i, text in enumerate(ODD, 1):
        ids = np.concatenate([parts[i][o] for o in sorted(parts[i])]).tolist()
        assert _tokenizer(vocabulary(RANKS)).decode(ids[:-1]) == (text or "") and ids[-1] == 50256


def test_packing_of_very_long_runs_of_blanks(docs):
    text = f"a{' ' * 1_000_000}b"
    rows = pack_tokens(docs(text), vocabulary(RANKS), length=1 << 16).collect()
    from starling.llm.packing import _tokenizer
    ids = np.concatenate([np.frombuffer(r.ids, "<u4")[: r.n_tokens] for r in sorted(rows, key=lambda r: r.offsets[0])])
    assert _tokenizer(vocabulary(RANKS)).decode(ids[:-1].tolist()) == text


def test_network_gradients_equal_differences():
    draw = np.random.default_rng(0)
    network = Network.fresh(draw.normal(0, 0.5, (INPUTS * BUCKETS, WIDTH)))
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    buckets, first = word_inputs(pa.array([prose(1, 60), prose(2, 7)]))
    _, start, count = windows(first)
    label = (np.arange(len(start)) % 2).astype(float)
    found = network.gradients(buckets, start, count, label)
    loss = lambda: np.mean(np.log1p(np.exp(-network.forward(buckets, start, count)[0] * (2 * label - 1))))
    for name in ("x", "h", "b", "attend", "out"):
        weight = network.weights[name].reshape(-1)
        held = weight[3]
        weight[3] = held + 1e-3
        above = loss()
        weight[3] = held - 1e-3
        below = loss()
        weight[3] = held
        assert found[name].reshape(-1)[3] == pytest.approx((above - below) / 2e-3, rel=1e-2, abs=1e-6)


def test_training_reads_excerpts_from_all_over_long_texts(docs):
    long = " ".join(f"{i:07}" for i in range(20_000))
    table = docs(long, "short text", "", None, "x" * 4096)
    whole, short, empty, null, limit = (r[0] for r in table.orderBy("doc_id").select(excerpts(table.text, 4096)).collect())
    assert (short, empty, null, limit) == ("short text", "", None, "x" * 4096)
    assert whole.startswith(long[:1024]) and whole.endswith(long[-1024:]) and len(whole) == 4 * 1024 + 3
    assert all(part in long for part in (whole[1025:2049], whole[2050:3074]))


def test_toxicity_ranks_unseen_texts(docs, spark):
    endings, known = "abcdefghij", prose(0, 500).split()
    common = lambda seed, count: " ".join(np.random.default_rng(seed).choice(known, count))
    write = lambda i, toxic: common(i, 60 + i % 90) + (f" grumpf{endings[i % 7 + i // 2000]} " + common(1000 + i, 5) if toxic else "")
    labels = spark.createDataFrame([(i + 1, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    network = fit_toxicity(docs(*(write(i, i % 3 == 0) for i in range(300))), labels)
    held = docs(*ODD, *(write(2000 + i, i % 2 == 0) for i in range(60))).withColumnRenamed("lang", "score")
    scores = [r.score for r in score_toxicity(held, network).orderBy("doc_id").collect()]
    assert scores[0] == scores[1] == 0
    toxic, clean = scores[len(ODD) :: 2], scores[len(ODD) + 1 :: 2]
    assert np.mean([t > c for t in toxic for c in clean]) > 0.9
    assert {r.score for r in score_toxicity(held, fit_toxicity(held, labels.limit(0))).collect()} == {0.0}


def test_empty_tables_give_empty_results(docs, spark):
    none = docs("x").limit(0)
    tests = spark.createDataFrame([], "item_id long, text string")
    for result in (encode_texts(none, vocabulary(PIECE_MODEL)), simhash_groups(none), find_contamination(none, tests), drop_repeated_blocks(none),
                   scan_licenses(none), find_personal_data(none), pack_tokens(none, vocabulary(RANKS)), score_toxicity(none, None)):
        assert result.count() == 0
    assert find_contamination(docs(prose(1, 50)), tests).count() == 0


def test_repeated_rows_null_keys_and_odd_columns(spark):
    text = prose(30, 80)
    rows = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (None, text, "b"), (2, text, None)], "doc_id long, text string, doc string")
    cut = drop_repeated_blocks(rows)
    assert cut.columns == ["doc_id", "text", "doc", "removed_words"]
    assert sorted((r.doc_id or 0, r.removed_words) for r in cut.collect()) == [(0, 0), (1, 0), (1, 0), (2, 80)]
    assert [r.component_id for r in simhash_groups(rows).collect()] == [1] * 4
    assert scan_licenses(rows).count() == find_personal_data(rows).count() == encode_texts(rows, vocabulary(PIECE_MODEL)).count() == 4


def test_quick_word_hashes_tell_the_same_words_apart():
    # Made-up texts for the test: words around every multiple of eight bytes, in both cases and at shifted places.
    sizes = [1, 7, 8, 9, 15, 16, 17, 63, 64, 65, 200]
    texts = [None, "", "Z", *(f"{'-' * i}{'aB' * n}x {('Ab' * n)}X {'ab' * n}y\n{'é' * n}" for i in range(9) for n in sizes), "a", "b"]
    full, quick = words_of(pa.array(texts)), words_only(pa.array(texts))
    for name in ("row", "start", "end"):
        assert np.array_equal(getattr(full, name), getattr(quick, name))
    (_, first), (_, same) = (np.unique(w.hash, return_index=True) for w in (full, quick))
    assert sorted(first) == sorted(same)
    every = pa.array([bytes([c]).decode("latin-1") for c in range(256)])
    assert np.array_equal(words_of(every).row, words_only(every).row)


def test_passages_of_a_text_hash_alike_alone_and_among_others():
    words = np.random.default_rng(5).integers(0, 1 << 63, 400).astype(np.uint64)
    assert (passage_hashes(words, 30)[100:271] == passage_hashes(words[100:300], 30)).all()
    assert len(passage_hashes(words[:29], 30)) == 0
    later, first = words[50:200], words[100:300]
    hashes = passage_hashes(words, 30)
    assert common_blocks(later, first, 30, hashes[50:171], hashes[100:271]) == common_blocks(later, first, 30) == [(50, 150)]
