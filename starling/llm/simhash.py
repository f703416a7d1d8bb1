"""SimHash near-duplicates: 64-bit fingerprints of word shingles, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.graph import components
from starling.llm.tiles import near_links
from starling.llm.words import text_slices
from starling.session import scratch_root

SEED = 42
QUARTERS = 4
CELL_BASE = 32  # over the 17 counts of a 16-bit quarter plus any reach
PAIR_CELLS = 1 << 21


def fingerprint(text: str, shingle: int) -> int:
    """Bit i is set if it is set in over half of the XXH64 values of the word shingles, repeats included."""
    words = text.encode().lower().split()
    if not words:
        return 0
    grams = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64, len(grams))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``fingerprint`` long) per input row.

    Words are separated by ASCII white space, and A-Z count as a-z. A text with
    fewer words than a shingle is one shingle; an empty or null text has
    fingerprint 0. Only the two named columns are read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "__text"):
            found = [fingerprint(t or "", shingle) for t in batch.column("__text").to_pylist()]
            values = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("__key"), values], names=["__key", "fingerprint"])

    picked = docs.select(docs[key].alias("__key"), docs[text].alias("__text"))
    return picked.mapInArrow(compute, f"__key {kind}, fingerprint long").withColumnRenamed("__key", key)


def _reach(distance: int) -> list[int]:
    """Code differences of cells whose quarter counts differ by ``distance`` in total at most, one of each two signs."""
    span = range(-distance, distance + 1)
    near = (d for d in product(span, repeat=QUARTERS) if sum(map(abs, d)) <= distance)
    codes = {sum(x * CELL_BASE**i for i, x in enumerate(d)) for d in near}
    return sorted(c for c in codes if c > 0)


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at ``distance`` or fewer differing bits.

    Tiles hold fingerprints with equal population counts in each quarter. Counts
    that differ by more than ``distance`` in total rule a pair of tiles out; all
    other pairs are compared by exclusive-or and bit count.
    """
    if not 0 <= distance < (CELL_BASE - 17):
        raise ValueError(f"distance must be from 0 to {CELL_BASE - 18}")
    counts = (F.bit_count(F.shiftrightunsigned("id", 16 * q).bitwiseAND(F.lit(0xFFFF).cast("long"))) for q in range(QUARTERS))
    cell = sum((c.cast("long") * (CELL_BASE**q) for q, c in enumerate(counts)), F.lit(0).cast("long"))
    rows = prints.select(F.col("fingerprint").alias("id")).distinct().select(
        "id", cell.alias("cell"), F.lit(1).cast("long").alias("weight"), F.col("id").alias("value"))

    def compare(members: pa.RecordBatch, queries: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        a, b = (x.column("value").to_numpy().view(np.uint64) for x in (members, queries))
        step = max(1, PAIR_CELLS // len(a))
        for at in range(0, len(b), step):
            i, j = np.nonzero(np.bitwise_count(a[:, None] ^ b[None, at : at + step]) <= distance)
            yield i, j + at

    return near_links(rows, _reach(distance), compare).select(F.col("id").alias("a"), F.col("link").alias("b"))


def simhash_groups(docs: DataFrame, shingle: int = 3, distance: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (``key``, ``fingerprint`` long, ``component_id``) per input row.

    Fingerprints at ``distance`` or fewer differing bits are linked, and the
    component is the smallest key reachable by links. Rows with equal
    fingerprints are linked whatever their keys. Null keys are never the
    smallest unless all keys of a component are null.
    """
    scratch_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    nodes = components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min(key).alias("__least"))
    grouped = first.join(nodes, "fingerprint", "left").select(
        "fingerprint", "__least", F.coalesce("component", "fingerprint").alias("component"))
    roots = grouped.groupBy("component").agg(F.min("__least").alias("component_id"))
    return prints.join(grouped.join(roots, "component").select("fingerprint", "component_id"), "fingerprint").select(
        key, "fingerprint", "component_id")
