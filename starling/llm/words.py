"""Words of Arrow text columns as arrays: byte spans and 64-bit hashes without a loop per word.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count as
a-z. Equal words have equal hashes in every process and at every position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_codes = np.arange(256)
_is_upper = (_codes >= ord("A")) & (_codes <= ord("Z"))
IS_WORD = (
    ((_codes >= ord("0")) & (_codes <= ord("9")))
    | ((_codes >= ord("a")) & (_codes <= ord("z")))
    | _is_upper
    | (_codes >= 0x80)
)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


_BYTE_VALUE = mix(np.where(_is_upper, _codes + 32, _codes).astype(np.uint64) + np.uint64(1))


_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """``row`` is ascending; ``start`` and ``end`` are byte offsets into ``data``."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    sums: np.ndarray

    def first(self) -> np.ndarray:
        """Index of each row's first word, and the word count at the end."""
        return np.searchsorted(self.row, np.arange(len(self.offsets)))

    def text_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of any byte spans, comparable with each other and with ``hash``."""
        return mix((self.sums[end] - self.sums[start]) * _power_table(len(self.sums))[1][start])


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < size + 1:
        ones = np.ones(size + 1, np.uint64)
        ones[1:] = _BASE
        inverse = ones.copy()
        inverse[1:] = _BASE_INVERSE
        _powers = np.multiply.accumulate(ones), np.multiply.accumulate(inverse)
    return _powers


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row offsets of a text array; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, letters: np.ndarray = IS_WORD) -> Words:
    """All words of a text array; ``letters`` tells for each byte whether it belongs to a word."""
    # For bytes this equals letters[data], without an index array eight times as large.
    words = _unhashed_words(texts, lambda data: np.frombuffer(data.tobytes().translate(letters.tobytes()), bool))
    data = words.data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_table(len(data))[0][: len(data)], out=sums[1:])
    words = words._replace(sums=sums)
    return words._replace(hash=words.text_hash(words.start, words.end))


def _unhashed_words(texts: pa.Array, letters: Callable[[np.ndarray], np.ndarray]) -> Words:
    data, offsets = text_buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters(data)
    edge = inside[1:] != inside[:-1]
    # A word also ends where its row ends, though the next row may go on with a letter.
    inner = offsets[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(data))])
    joined = inner[inside[inner] & inside[inner + 1]]
    start = np.flatnonzero(edge & inside[1:])
    end = np.flatnonzero(edge & inside[:-1])
    if len(joined):
        start, end = np.sort(np.append(start, joined)), np.sort(np.append(end, joined))
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(data, offsets, row, start, end, np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def _lower(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z as a-z; comparisons of whole arrays are quicker than a table."""
    return data + (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(32)


def _in_words(data: np.ndarray) -> np.ndarray:
    """``IS_WORD[data]``."""
    return ((data | np.uint8(32)) - np.uint8(ord("a")) < 26) | (data - np.uint8(ord("0")) < 10) | (data >= 0x80)


# Words up to this many bytes are hashed eight bytes at a time.
CHUNKED_BYTES = 64


def words_only(texts: pa.Array) -> Words:
    """The words of :func:`words_of` with hashes that are quicker to take, but comparable only with each other.

    ``sums`` is empty, so other byte spans have no hashes.
    """
    words = _unhashed_words(texts, _in_words)
    length = words.end - words.start
    lower = np.zeros((len(words.data) // 8 + 2) * 8, np.uint8)
    lower[: len(words.data)] = _lower(words.data)
    eights = lower.view("<u8")

    def chunk(start: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The first eight bytes from ``start``, or ``size`` if that is less, as one number."""
        at, shift = start >> 3, (start & 7).astype(np.uint64) << np.uint64(3)
        # The upper part is shifted twice, as a shift by all 64 bits is undefined.
        value = (eights[at] >> shift) | (eights[at + 1] << np.uint64(1) << (np.uint64(63) - shift))
        return value & _LOW_BYTES[np.minimum(size, 8)]

    hashes = mix(chunk(words.start, length) + length.astype(np.uint64) * _BASE)
    more = np.flatnonzero(length > 8)
    for at in range(8, CHUNKED_BYTES, 8):
        more = more[length[more] > at]
        hashes[more] = mix(hashes[more] * _BASE + chunk(words.start[more] + at, length[more] - at))
    for i in more[length[more] > CHUNKED_BYTES].tolist():
        digest = blake2b(lower[words.start[i] : words.end[i]], digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return words._replace(hash=hashes)


def gram_hashes(hashes: np.ndarray, row: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``length`` consecutive words of one row, with the index of their first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    gram = hashes[:count].copy()
    for step in range(1, length):
        gram = mix(gram * _BASE + hashes[step : step + count])
    at = np.flatnonzero(row[:count] == row[length - 1 :])
    return gram[at], at


def span_hashes(hashes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the word sequences from ``start`` to ``end``; equal sequences have equal hashes at every position."""
    powers, inverse = _power_table(len(hashes))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffers(batch.column(column))
        at = 0
        while at < batch.num_rows:
            upto = int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1
            upto = min(max(upto, at + 1), batch.num_rows)
            yield batch.slice(at, upto - at)
            at = upto
        pa.default_memory_pool().release_unused()


SLOTS = 1 << 21


def filled_slots(rows: DataFrame, column: str) -> np.ndarray:
    """Which of ``SLOTS`` slots the 64-bit values of ``column`` fall in.

    Looking a value up here first spares most rows a join. The table has the
    same size for any input; with very many values all slots fill up, and the
    join that follows does all the work.
    """
    found = rows.select(F.col(column).bitwiseAND(F.lit(SLOTS - 1).cast("long")).alias("slot")).distinct().toArrow()
    slots = np.zeros(SLOTS, bool)
    slots[found["slot"].to_numpy()] = True
    return slots


def in_slots(slots: np.ndarray, values: np.ndarray) -> np.ndarray:
    return slots[(values & np.uint64(SLOTS - 1)).astype(np.int64)]


MAX_FILTER_BITS = 1 << 27


class Filter:
    """A set of 64-bit values as one bit per hash slot: no value of the set is missed, and few others pass.

    It has at least eight bits per value up to ``MAX_FILTER_BITS`` (16 MB). Beyond
    that more strangers pass, so what follows must tell them apart itself.
    """

    def __init__(self, rows: DataFrame, column: str):
        size = min(MAX_FILTER_BITS, 1 << max(10, int(8 * rows.count()).bit_length()))
        self.mask = np.uint64(size - 1)
        slot = F.col(column).bitwiseAND(F.lit(size - 1).cast("long"))
        words = (rows.select(slot.alias("slot")).select(F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
        self.bits = np.zeros(size >> 6, np.uint64)
        self.bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)

    def passes(self, values: np.ndarray) -> np.ndarray:
        slot = values & self.mask
        return (self.bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
