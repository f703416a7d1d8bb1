"""License scans by diagonal voting: word k-grams of texts meet those of templates, and matches line up on diagonals."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.words import gram_hashes, text_slices, words_of
from starling.session import scratch_root

# Phrases that name a license, with the label each gives.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Opening or notice texts of common licenses, with their labels.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so""",
    "apache": """you may not use this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option)
        any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
        list of conditions and the following disclaimer.""",
    "cc-by-nc": "licensed under CC BY-NC 4.0",
}
GRAM = 2
PHRASE, NOTICE = 0, 1


def _templates(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """Rows (hash, template, kind, label, words, place) of every k-gram of every template."""
    rows = []
    texts = [(PHRASE, label, text) for text, label in phrases.items()] + [(NOTICE, label, text) for label, text in notices.items()]
    for number, (kind, label, text) in enumerate(texts):
        words = words_of(pa.array([text]))
        if len(words.hash) < GRAM:
            raise ValueError(f"a template needs {GRAM} words: {text!r}")
        grams, places = gram_hashes(words.hash, words.row, GRAM)
        rows += [(int(g), number, kind, label, len(words.hash), int(p)) for g, p in zip(grams.view(np.int64), places)]
    return rows


def in_order(at: np.ndarray, place: np.ndarray, length: int, slack: int, cover: float) -> list[tuple[int, int, float]]:
    """Spans (start, end, share) of one text that hold a share ``cover`` or more of a notice's words in the notice's order.

    ``at`` and ``place`` say where k-grams stand in the text and in the notice.
    A span is a chain of them that ascends in both, and whose neighbours lie at
    most ``slack`` diagonals apart. Of spans that overlap, the fullest stays.
    """
    order = np.lexsort((place, at))
    at, place = at[order], place[order]
    covered, start = np.full(len(at), GRAM), at.copy()
    for i, low in enumerate(np.searchsorted(at, at - length - slack)):
        ahead, down = at[i] - at[low:i], place[i] - place[low:i]
        gain = np.where((ahead > 0) & (down > 0) & (abs(ahead - down) <= slack), np.minimum(np.minimum(ahead, down), GRAM) + covered[low:i], 0)
        if len(gain) and gain.max() > GRAM:
            covered[i], start[i] = gain.max(), start[low + len(gain) - 1 - gain[::-1].argmax()]
    full = np.flatnonzero(covered >= cover * length)
    taken = np.zeros(int(at[-1] - at[0]) + GRAM if len(at) else 0, bool)
    spans = []
    for i in full[np.lexsort((start[full], -covered[full]))]:
        words = taken[start[i] - at[0] : at[i] - at[0] + GRAM]
        if not words.any():
            words[:] = True
            spans.append((int(start[i]), int(at[i]) + GRAM, float(covered[i] / length)))
    return sorted(spans)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", phrases: dict[str, str] | None = None,
                  notices: dict[str, str] | None = None, slack: int = 3, cover: float = 0.6) -> DataFrame:
    """One row per input row: ``key``, ``n_words``, ``spans`` and ``score``.

    All rolling ``GRAM``-word hashes of the whole text are joined to template
    positions. Matches vote for the diagonal text position minus template
    position; diagonals of one notice at most ``slack`` words apart merge, so
    inserted and dropped words do not break a notice. A phrase counts where all
    its words stand in a row; a notice where words that match it in order cover
    a share ``cover`` of it or more. ``spans`` are structs (``kind`` 0 for phrases and 1
    for notices, ``label``, ``start``, ``end`` in words, ``share``) in order, and
    ``score`` is the largest share of any template found.

    Templates are fixed short texts, so they are broadcast. Texts without words
    and null texts have no spans. Keys may be null or repeat: rows are told
    apart by their place in the input.
    """
    spark = docs.sparkSession
    scratch_root(spark)
    rows = _templates(PHRASES if phrases is None else phrases, NOTICES if notices is None else notices)
    known = np.unique(np.array([r[0] for r in rows], np.int64)).view(np.uint64)
    templates = spark.createDataFrame(rows, "gram long, template int, kind int, label string, length int, place int")
    kind = docs.schema[key].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            words = words_of(batch.column("__text"))
            first = words.first()
            grams, at = gram_hashes(words.hash, words.row, GRAM)
            hit = np.isin(grams, known)
            grams, at = grams[hit], at[hit]
            bounds = np.searchsorted(words.row[at], np.arange(batch.num_rows + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays(
                [pa.array(grams.view(np.int64)), pa.array((at - first[words.row[at]]).astype(np.int64))], names=["gram", "at"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("__key"), pa.array(np.diff(first).astype(np.int64)), pa.ListArray.from_arrays(pa.array(bounds), found)],
                names=["__key", "n_words", "hits"])

    scanned = (docs.select(docs[key].alias("__key"), docs[text].alias("__text"))
               .mapInArrow(scan, f"__key {kind}, n_words long, hits array<struct<gram:long,at:long>>")
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    votes = (scanned.where(F.size("hits") > 0).select("row", F.explode("hits").alias("hit")).select("row", "hit.*")
             .join(F.broadcast(templates), "gram")
             .select("row", "template", "kind", "label", "length", "at", "place", (F.col("at") - F.col("place")).alias("diagonal")))
    template = ["row", "template", "kind", "label", "length"]
    diagonals = votes.groupBy(*template, "diagonal").agg(F.collect_list("at").alias("at"))
    exact = diagonals.where((F.col("kind") == PHRASE) & (F.size("at") == F.col("length") - GRAM + 1)).select(
        "row", "kind", F.array_min("at").alias("start"), (F.array_max("at") + GRAM).alias("end"), "label", F.lit(1.0).alias("share"))

    near = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > slack, F.lit(True))
    bands = (diagonals.where(F.col("kind") == NOTICE).withColumn("band", F.sum(apart.cast("int")).over(near))
             .groupBy(*template, "band").agg(
                 F.flatten(F.collect_list("at")).alias("at"),
                 F.flatten(F.collect_list(F.transform("at", lambda a: a - F.col("diagonal")))).alias("place")))
    matched = F.size(F.array_distinct(F.flatten(F.transform("place", lambda p: F.sequence(p, p + GRAM - 1)))))

    @F.pandas_udf("array<struct<start:long,end:long,share:double>>")
    def verified(at: pd.Series, place: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "share"), span)) for span in in_order(*band, slack, cover)] for band in zip(at, place, length)])

    notices_found = (bands.where(matched >= cover * F.col("length"))
                     .select("row", "kind", "label", F.explode(verified("at", "place", "length")).alias("span"))
                     .select("row", "kind", "span.start", "span.end", "label", "span.share"))
    spans = exact.union(notices_found).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("kind", "start", "end", "label", "share"))).alias("spans"))
    return (scanned.select("row", "__key", "n_words").join(spans, "row", "left")
            .select(F.col("__key").alias(key), "n_words",
                    F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))
            .withColumn("score", F.coalesce(F.array_max(F.col("spans.share")), F.lit(0.0))))
