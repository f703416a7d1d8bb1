"""SentencePiece ids with the original byte span of every piece.

Normalisation runs here, not in the library: the longest rule of the model's
compiled character map wins at each position, and every normalised byte keeps
the source offset it came from. The library then splits the normalised text,
and the piece lengths lead back through the alignment to source spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from starling.llm.words import text_slices

SPACE = "▁".encode()
BYTE_PIECE, CONTROL_PIECE, UNKNOWN_PIECE, USER_PIECE = 6, 3, 2, 4


class CharacterMap:
    """Rules of a compiled character map: a double-array trie followed by zero-ended replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little") if blob else 0
        self.units = np.frombuffer(blob[4 : 4 + size], "<u4").tolist()
        self.replacements = blob[4 + size :]
        self.match = lru_cache(1 << 16)(self._match)
        heads = bytes(b for b in range(256) if self.units and self._step(self._child(0), b) is not None)
        self.head = re.compile(b"[" + re.escape(heads) + b"]") if heads else None

    def _child(self, node: int) -> int:
        unit = self.units[node]
        return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        node = base ^ byte
        return node if node < len(self.units) and self.units[node] & 0x800000FF == byte else None

    def _match(self, window: bytes) -> tuple[int, bytes]:
        """Length and replacement of the longest rule at the start of ``window``; length 0 without one."""
        best, base = (0, b""), self._child(0)
        for length, byte in enumerate(window, 1):
            node = self._step(base, byte)
            if node is None:
                break
            base = self._child(node)
            if self.units[node] & 0x100:
                at = self.units[base] & 0x7FFFFFFF
                best = length, self.replacements[at : self.replacements.index(b"\0", at)]
        return best


class Encoder:
    """Encodes and decodes whole texts with one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.spec = model_pb2.NormalizerSpec()
        self.spec.CopyFrom(proto.normalizer_spec)
        self.suffix_space = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.spec.precompiled_charsmap)
        self.rule_window = 32
        user = sorted((p.piece.encode() for p in proto.pieces if p.type == USER_PIECE), key=len, reverse=True)
        self.user = re.compile(b"|".join(map(re.escape, user))) if user else None
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = proto.normalizer_spec
        plain.name, plain.precompiled_charsmap = "identity", b""
        plain.add_dummy_prefix = plain.remove_extra_whitespaces = plain.escape_whitespaces = False
        self.splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.piece_bytes = np.array(
            [1 if p.type == BYTE_PIECE else 0 if p.type == CONTROL_PIECE else len(p.piece.encode()) for p in proto.pieces])
        self.unknown = self.library.unk_id()

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Normalised text, and for each of its bytes and its end the source offset."""
        if not text:
            return b"", np.zeros(1, np.int64)
        if self.map.head is None and self.user is None and not self.spec.remove_extra_whitespaces:
            out, source = text, np.arange(len(text) + 1)
        else:
            out, source = self._apply_rules(text)
        if not out:
            return b"", np.full(1, len(text))
        mark = SPACE if self.spec.escape_whitespaces else b" "
        if self.spec.escape_whitespaces:
            width = np.ones(len(source), np.int64)
            width[:-1][np.frombuffer(out, np.uint8) == 32] = len(SPACE)
            out, source = out.replace(b" ", SPACE), np.repeat(source, width)
        if self.spec.add_dummy_prefix:
            if self.suffix_space:
                out, source = out + mark, np.append(source, np.full(len(mark), source[-1]))
            else:
                out, source = mark + out, np.append(np.full(len(mark), source[0]), source)
        return out, source

    def _apply_rules(self, text: bytes) -> tuple[bytes, np.ndarray]:
        parts: list[bytes] = []
        sources: list[np.ndarray] = []
        squeeze, after_space, at = self.spec.remove_extra_whitespaces, self.spec.remove_extra_whitespaces, 0

        def put(part: bytes, source: np.ndarray) -> None:
            nonlocal after_space
            if squeeze and (b"  " in part or after_space and part[:1] == b" "):
                codes = np.frombuffer(part, np.uint8) == 32
                keep = ~(codes & np.append(after_space, codes[:-1]))
                part, source = np.frombuffer(part, np.uint8)[keep].tobytes(), source[keep]
            if part:
                parts.append(part)
                sources.append(source)
                after_space = squeeze and part[-1:] == b" "

        while at < len(text):
            user = self.user and self.user.search(text, at)
            rule = self.map.head and self.map.head.search(text, at)
            upto = min([len(text), *(m.start() for m in (user, rule) if m)])
            if upto > at:
                put(text[at:upto], np.arange(at, upto))
                at = upto
                continue
            if user and user.start() == at:
                length, new = len(user[0]), user[0]
            else:
                length, new = self.map.match(text[at : at + self.rule_window])
                if not length:
                    length = 1
                    while at + length < len(text) and text[at + length] & 0xC0 == 0x80:
                        length += 1
                    new = text[at : at + length]
            put(new, np.full(len(new), at))
            at += length
        out, source = b"".join(parts), np.concatenate([*sources, [len(text)]]).astype(np.int64)
        if squeeze and out.endswith(b" "):
            out, source = out[:-1], source[:-1]
        return out, source

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids with begin and end marks, and the source byte span of each; marks have empty spans."""
        plain, source = self.normalise(text)
        inner = self.splitter.encode_as_numpy(plain.decode()) if plain else np.zeros(0, np.int32)
        ends = np.cumsum(self.piece_bytes[inner])
        if (inner == self.unknown).any():
            pieces = self.splitter.encode(plain.decode(), out_type="immutable_proto").pieces
            ends = np.cumsum([len(p.surface.encode()) for p in pieces])
        ids = np.concatenate([[self.begin], inner, [self.end]]).astype("<u4")
        bound = source[np.concatenate([[0], ends]).astype(np.int64)] if len(inner) else np.zeros(1, np.int64)
        return ids, np.concatenate([[0], bound]).astype("<u4"), np.concatenate([[0], bound[1:], [len(text)]]).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.astype(np.int32))


@lru_cache(2)
def _encoder(model: bytes) -> Encoder:
    return Encoder(model)


def encode_texts(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_tokens``, ``ids``, ``starts``, ``ends`` and ``decoded``.

    ``ids``, ``starts`` and ``ends`` are little-endian unsigned 32-bit integers
    in a binary value: every id of the whole text with begin and end marks, and
    the byte span in the source that each came from. A null text counts as
    empty and has the two marks only. Keys may be null or repeat. Other columns
    are not read.
    """
    kind = docs.schema[key].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        for batch in text_slices(batches, "__text"):
            rows = [encoder.encode((x or "").encode()) for x in batch.column("__text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("__key"),
                pa.array([len(ids) for ids, _, _ in rows], pa.int64()),
                *(pa.array([row[i].tobytes() for row in rows], pa.binary()) for i in range(3)),
                pa.array([encoder.decode(ids) for ids, _, _ in rows], pa.string()),
            ], names=["__key", "n_tokens", "ids", "starts", "ends", "decoded"])

    picked = docs.select(docs[key].alias("__key"), docs[text].alias("__text"))
    schema = f"__key {kind}, n_tokens long, ids binary, starts binary, ends binary, decoded string"
    return picked.mapInArrow(encode, schema).withColumnRenamed("__key", key)
