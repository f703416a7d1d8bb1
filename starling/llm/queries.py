"""Each corpus operator applied to its whole table, with its production parameters."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.llm.collocations import mine_phrases
from starling.llm.contamination import find_contamination
from starling.llm.dialogue import audit_conversations, repair_conversations
from starling.llm.licenses import PHRASE, scan_licenses
from starling.llm.linededup import drop_repeated_blocks
from starling.llm.multiset import fingerprint_texts, likeness, written
from starling.llm.packing import pack_tokens
from starling.llm.pages import extract_pages
from starling.llm.personal import BASE_KINDS, find_personal_data
from starling.llm.simhash import simhash_groups
from starling.llm.subwords import encode_texts
from starling.llm.toxicity import fit_toxicity, score_toxicity
from starling.llm.vectors import embedding_links

TOXIC_FROM = 0.7
LINE_WORDS = 8
PIECE_MODEL = "piece_bpe_32k.model"
RANKS = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page, without menus, adverts, notices and comments."""
    return extract_pages(_table(spark, sf_dir, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the alignment's score and place."""
    return find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))


def sentencepiece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to compare tokenised copies."""
    return encode_texts(_table(spark, sf_dir, "documents"), vocabulary(PIECE_MODEL)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain spans, and all spans."""
    base = F.filter("spans", lambda s: s["base"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")
    return find_personal_data(_table(spark, sf_dir, "documents")).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in BASE_KINDS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License phrases and notices of every document, to keep or drop text by its terms of use."""
    base = F.filter("spans", lambda s: s["kind"] == PHRASE)
    joined = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(base, lambda s: s["start"])
    return scan_licenses(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(base).alias("base_labels"), joined(F.col("spans")).alias("labels"), "score")


def repeated_blocks_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages and lines that an earlier document holds, and how many words went."""
    return drop_repeated_blocks(_table(spark, sf_dir, "documents").select("doc_id", "text"), line_words=LINE_WORDS)


def packed_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as training sequences of 2,048 token ids."""
    return pack_tokens(_table(spark, sf_dir, "documents"), vocabulary(RANKS), length=2048)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, from a network trained without the held-out third of the keys."""
    docs, labels = _table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    network = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs.select("doc_id", "text"), network).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.95 or more; one vector of each group is kept."""
    return embedding_links(_table(spark, sf_dir, "embeddings"), threshold=0.95)


def simhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash_groups(_table(spark, sf_dir, "documents"), shingle=3, distance=2).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired turns for each ``conv_id`` of ``conversations``, with turns or without."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_id, open_hash = None, None
        for batch in batches:
            ids, hashes = [], []
            for conv, position, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if open_hash:
                        ids.append(open_id)
                        hashes.append(open_hash.hexdigest())
                    open_id, open_hash = conv, hashlib.sha256()
                else:
                    open_hash.update(b"\n")
                open_hash.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, batch.schema.field("conv_id").type), pa.array(hashes, pa.string())], names=["conv_id", "digest"])
            last = batch.schema.field("conv_id").type
        if open_hash:
            yield pa.RecordBatch.from_arrays([pa.array([open_id], last), pa.array([open_hash.hexdigest()])], names=["conv_id", "digest"])

    audits = audit_conversations(turns).checkpoint()
    digests = repair_conversations(turns, audits).mapInArrow(digest, f"conv_id {kind}, digest string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    every = conversations.select(F.col("conv_id").alias("id")).distinct()
    reported = every.join(audits, F.col("id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id")
    return (reported.join(digests, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts),
                    F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")))


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document's ``text`` and ``edited`` text, and how alike they and the document ``next_id`` look."""
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars")
    digest = F.unhex(F.sha2(F.coalesce("edited", F.lit("")).cast("binary"), 256)).alias("digest")
    # What else is reported goes with the edited version's key, so texts are read once.
    nothing = lambda kind, name: F.lit(None).cast(kind).alias(name)
    key = F.col("doc_id"), F.col("next_id").alias("next_id")
    next_kind = docs.schema["next_id"].dataType.simpleString()
    own = F.struct(F.struct(key[0], nothing(next_kind, "next_id"), nothing("long", "n_chars"), nothing("binary", "digest")).alias("key"), F.col("text").alias("text"))
    edited = F.struct(F.struct(*key, length, digest).alias("key"), F.col("edited").alias("text"))
    prints = fingerprint_texts(docs.select(F.inline(F.array(own, edited))), key="key").select("key.*", "fingerprint").checkpoint()
    own = prints.where("digest is null").select("doc_id", F.col("fingerprint").alias("own"))
    after = own.select(F.col("doc_id").alias("next_id"), F.col("own").alias("after"))
    return prints.where("digest is not null").join(own, "doc_id").join(after, "next_id").select(
        "doc_id", "n_chars", F.lower(F.hex("digest")).alias("edited_sha256"), written(F.col("own")).alias("fingerprint"),
        written(F.col("fingerprint")).alias("edited_fingerprint"), likeness(F.col("own"), F.col("fingerprint")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, to merge them or to spot boilerplate."""
    return mine_phrases(_table(spark, sf_dir, "documents"))
