"""Phrase mining against plain counting, on texts made up for the tests."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from starling.llm import collocations
from starling.llm.collocations import count_pairs, mine_phrases

DOCS = "doc_id long, lang string, text string"


def plain(rows, least=10, covered=50, top=2000):
    counts, sizes = {}, Counter()
    for _, lang, text in rows:
        lang = "und" if lang is None else lang
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        wanted = {p for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p in wanted:
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], f[p])
        for p in wanted:
            a = f[p]
            if 100 * longest[p] >= covered * a:
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return sorted(out)


def texts(seed, count):
    draw = np.random.default_rng(seed)
    words = ["The", "of", "é", "ÉA", "naïve", "New", "York", "times", "x-1", "(a", "b)", "on", "and", "than", "is"]
    share = 1 / np.arange(1, len(words) + 1)
    for i in range(count):
        text = [words[j] + draw.choice(["", "", "", ",", ".", "\n", "\t", "\r\n"]) for j in draw.choice(len(words), 60, p=share / share.sum())]
        yield i, draw.choice(["en", "fr", None, ""], p=[0.6, 0.2, 0.1, 0.1]), " ".join(text)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counts(spark, monkeypatch, top):
    monkeypatch.setattr(collocations, "RANKED", 8)  # some words without a rank
    rows = [*texts(1, 300), (900, "en", None), (901, "en", ""), (902, "en", " \t, . \n"), (903, "en", "x" * 200_000), (904, None, "tell it " * 30_000)]
    docs = spark.createDataFrame(rows, DOCS).selectExpr("*", "1 as a", "2 as id", "3 as word").repartition(7)
    found = [tuple(r) for r in mine_phrases(docs, top=top).collect()]
    assert sorted(found) == plain(rows, top=top) and len(found) > 20


def test_nothing_to_mine(spark):
    for rows in ([], [(1, "en", None), (2, None, "one two")]):
        assert mine_phrases(spark.createDataFrame(rows, DOCS)).collect() == []


def test_pairs_are_counted_alike_in_crowded_and_sparse_tiles():
    draw = np.random.default_rng(3)
    ids = draw.integers(0, 1 << 63, 3000).astype(np.uint64)
    crowded = draw.integers(0, 300, (2, 200_000))
    sparse = draw.integers(0, 3000, (2, 5000))
    first, second = ids[np.concatenate([crowded, sparse], axis=1)]
    wanted = Counter(zip(first.tolist(), second.tolist()))
    for ranked in (ids[:2500], ids, ids[:0]):
        x, y, n = count_pairs(first, second, ranked)
        assert dict(zip(zip(x.tolist(), y.tolist()), n.tolist())) == wanted and len(n) == len(wanted)


def test_counting_pairs_needs_little_memory_beside_them():
    draw = np.random.default_rng(4)
    ids = draw.integers(0, 1 << 63, 9000).astype(np.uint64)
    first, second = ids[np.minimum(draw.zipf(1.3, (2, 1_000_000)), 9000) - 1]
    tracemalloc.start()
    *_, n = count_pairs(first, second, ids[:8192])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n.sum() == 1_000_000 and peak < 50_000_000
