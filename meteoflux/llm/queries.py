"""Ready-made queries `(spark, folder)` over a folder of `<table>.parquet` files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.byte_bpe import token_digests
from meteoflux.llm.contamination import find_contamination
from meteoflux.llm.near_texts import near_texts
from meteoflux.llm.near_vectors import near_vectors
from meteoflux.llm.personal_data import (KINDS, count_kind, learn_detector, span_list,
                                         with_spans)
from meteoflux.llm.quality_rules import judge_quality
from meteoflux.llm.shards import rendezvous_shard, with_shard_and_slot
from meteoflux.llm.staging import staged
from meteoflux.llm.toxicity import learn_grammar, score_documents
from meteoflux.llm.vector_codes import encode_vectors
from meteoflux.operators.joins import join_small
from meteoflux.sources.tables import table_path

SHARDS = 8
TOXIC_FROM = 0.3
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 8 equal shards by its id.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (`key`: the id and the number of
    shards decide), shard, slot and grown_shard (the shard with one more shard in use).
    """
    documents = spark.read.parquet(table_path(folder, "documents"))
    text = F.coalesce("text", F.lit(""))
    sized = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                             F.crc32(text).alias("text_crc32"))
    return with_shard_and_slot(sized, "doc_id", [1.0] * SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mark documents that hold passages of ten consecutive words of a benchmark item.

    Returns doc_id, n_words, n_hit (words inside such passages), n_items, items_sha256 (digest of
    the comma-joined sorted item ids) and contaminated.
    """
    documents = spark.read.parquet(table_path(folder, "documents"))
    benchmark = spark.read.parquet(table_path(folder, "benchmark"))
    return find_contamination(documents, benchmark, keep=["doc_id"]).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))


def tokenised_documents(spark: SparkSession, folder: str,
                        tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte-level vocabulary and decode it again.

    `tokenizers` is the folder of the vocabulary file, by default the one that the environment
    variable TOKENIZER_DIR names. Returns doc_id, n_tokens, ids_sha256 and decoded_sha256.
    """
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    documents = spark.read.parquet(table_path(folder, "documents"))
    return token_digests(documents, ranks, keep=["doc_id"])


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from learning: a quarter, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a grammar learned from three quarters of the labels.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.3).
    """
    documents = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    grammar = learn_grammar(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_documents(documents, grammar, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of one label with a cosine of 0.93 or more; see `near_vectors`."""
    return near_vectors(spark.read.parquet(table_path(folder, "embeddings")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are near copies by their runs of five words; see `near_texts`."""
    return near_texts(spark.read.parquet(table_path(folder, "documents")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data in every document.

    Returns doc_id, the number of spans that the exact rules find of each kind, base_sha256 (digest
    of their list) and spans (the list of all spans, kind:start:end).
    """
    documents = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    found = with_spans(documents, learn_detector(documents))
    counts = [count_kind("base", kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list("base").cast("binary"), 256)
                        .alias("base_sha256"), span_list("spans").alias("spans"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress every embedding to 16 codes; see `encode_vectors`.

    Returns vec_id, code, error, label_error (the errors of the same label together) and
    codebooks_sha256.
    """
    codes = staged(encode_vectors(spark.read.parquet(table_path(folder, "embeddings"))),
                   "vector-codes")
    label = F.struct("label")  # equal for null labels too
    totals = codes.groupBy(label.alias("same")).agg(F.sum("error").alias("label_error"))
    return join_small(codes.withColumn("same", label), totals, "same").select(
        "vec_id", "code", "error", "label_error", "codebooks_sha256")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the quality of every document; see `judge_quality`."""
    return judge_quality(spark.read.parquet(table_path(folder, "documents"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "distance")
