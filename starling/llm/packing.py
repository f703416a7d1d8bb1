"""Fixed-length training sequences of token ids, packed best-fit decreasing."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from starling.llm.words import text_slices

# The split pattern that belongs to the byte-level BPE rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANKS = re.compile(r"\s{10000}(?=\s\s)")
BUFFER_TOKENS = 2 << 20


class CapacityTree:
    """Open rows by free capacity; finds the least capacity that is enough in logarithmic time."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, capacity: int, row: int) -> None:
        self.rows[capacity].append(row)
        self._count(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the (capacity, row) with the least capacity of ``need`` or more."""
        node = need + self.leaves
        if not self.filled[node]:
            while node > 1 and (node & 1 or not self.filled[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.filled[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._count(capacity, -1)
        return capacity, self.rows[capacity].pop()

    def _count(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of item positions: the largest item first, each into the fullest row that still holds it."""
    tree, rows = CapacityTree(length), []
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        capacity, row = tree.take(size) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        tree.add(capacity - size, row)
    return rows


@lru_cache(2)
def _tokenizer(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={})


def _without_long_blanks(text: str) -> list[str]:
    """``text`` in pieces, cut inside runs of blanks that the tokenizer's split pattern is too long for."""
    cuts = [0, *(m.end() for m in LONG_BLANKS.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


def pack_tokens(docs: DataFrame, ranks: bytes, length: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows of a packed id matrix that together hold every token of every text once.

    ``ranks`` is the content of a rank file; the first id after it ends each
    document and pads each row. Documents over ``length`` tokens are cut into
    parts, which lose nothing. Each result row has ``ids`` and ``positions``
    (``length`` little-endian unsigned 32-bit integers; positions count from 0
    in each segment), ``n_tokens`` without padding, ``cu_seqlens`` (0 and the end
    of each segment), and for each segment its ``keys`` value and the ``offsets``
    of its first token in the document.

    Tasks pack the documents of their own input in buffers of bounded size, so
    nothing is shuffled. Runs of over 10,000 blanks are encoded in parts. A null text is empty and has only its end mark; keys
    may be null or repeat.
    """
    kind = docs.schema[key].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(ranks)
        end = tokenizer.n_vocab
        parts: list[tuple[np.ndarray, object, int]] = []
        held = 0
        for batch in text_slices(batches, "__text"):
            for owner, body in zip(batch.column("__key").to_pylist(), batch.column("__text").to_pylist()):
                pieces = [np.array(tokenizer.encode_ordinary(piece), "<u4") for piece in _without_long_blanks(body or "")]
                ids = np.append(np.concatenate(pieces), np.uint32(end))
                for at in range(0, len(ids), length):
                    parts.append((ids[at : at + length], owner, at))
                    held += len(parts[-1][0])
                    if held >= BUFFER_TOKENS:
                        yield from rows_of(parts, end)
                        parts, held = [], 0
        if parts:
            yield from rows_of(parts, end)

    def rows_of(parts: list[tuple[np.ndarray, object, int]], end: int) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(ids) for ids, _, _ in parts])
        rows = best_fit(sizes, length)
        for at in range(0, len(rows), 256):
            some = rows[at : at + 256]
            ids, positions = np.full((len(some), length), end, "<u4"), np.zeros((len(some), length), "<u4")
            for line, row in enumerate(some):
                filled = 0
                for item in row:
                    upto = filled + sizes[item]
                    ids[line, filled:upto] = parts[item][0]
                    positions[line, filled:upto] = np.arange(sizes[item])
                    filled = upto
            bounds = [np.append(0, np.cumsum(sizes[row])) for row in some]
            yield pa.RecordBatch.from_arrays([
                pa.array([x.tobytes() for x in ids], pa.binary()),
                pa.array([x.tobytes() for x in positions], pa.binary()),
                pa.array([int(b[-1]) for b in bounds], pa.int64()),
                pa.array(bounds, pa.list_(pa.int32())),
                pa.array([[parts[item][1] for item in row] for row in some], pa.list_(key_type)),
                pa.array([[parts[item][2] for item in row] for row in some], pa.list_(pa.int64())),
            ], names=["ids", "positions", "n_tokens", "cu_seqlens", "keys", "offsets"])

    picked = docs.select(docs[key].alias("__key"), docs[text].alias("__text"))
    key_type = picked.select("__key").limit(0).toArrow().schema.field(0).type
    return picked.mapInArrow(
        pack, f"ids binary, positions binary, n_tokens long, cu_seqlens array<int>, keys array<{kind}>, offsets array<long>")


def write_matrix(packed: DataFrame, path: str) -> None:
    """Write packed rows as Parquet files, whose ``ids`` and ``positions`` readers stack into matrices without parsing."""
    packed.write.mode("errorifexists").parquet(path)
