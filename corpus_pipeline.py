"""Prepare a table of documents for training, stage by stage.

Toxic documents go, one document of each group of near copies stays, documents that hold benchmark
passages go, personal data in the rest is replaced by its kind, and the texts become tokens.
Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflux.llm.byte_bpe import encode_texts
from meteoflux.llm.contamination import find_contamination
from meteoflux.llm.near_texts import near_texts
from meteoflux.llm.personal_data import learn_detector, redact, with_spans
from meteoflux.llm.queries import TOXIC_FROM, VOCABULARY_FILE
from meteoflux.llm.staging import staged
from meteoflux.llm.toxicity import learn_grammar, score_documents
from meteoflux.sources.tables import table_path


OTHERS = "other columns"


def set_apart(docs: DataFrame) -> DataFrame:
    """doc_id, text and all other columns in one, so that no name clashes with an operator's."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others).alias(OTHERS))


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that `set_apart` was given."""
    return docs.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"`{OTHERS}`")[c].alias(c)
                         for c in columns])


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold; null and empty texts stay."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    scored = score_documents(set_apart(docs), learn_grammar(docs, labels))
    return put_back(scored.where(F.col("score") < TOXIC_FROM), docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies. Documents without an id
    stay."""
    copies = near_texts(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    found = find_contamination(set_apart(docs), benchmark)
    return put_back(found.where(F.col("n_hit") == 0), docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with e-mail addresses, IP addresses, card and phone numbers replaced, and
    n_chars counted anew where the text changed. A null text stays null."""
    found = with_spans(set_apart(docs), learn_detector(docs))
    changed = F.size("spans") > 0
    clean = found.withColumn("text", redact(F.col("text"), F.col("spans"))) \
        .withColumn("changed", changed)
    n_chars = F.when(F.col("changed"), F.length("text").cast("long")) \
        .otherwise(F.col(f"`{OTHERS}`")["n_chars"])
    return put_back(clean.withColumn(OTHERS, F.col(f"`{OTHERS}`").withField("n_chars", n_chars)),
                    docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, token_ids and token_starts of every document, by the vocabulary in the
    folder that the environment variable TOKENIZER_DIR names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return encode_texts(docs, ranks, keep=["doc_id", "lang", "source"])


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_copies),
    ("benchmark_decontamination", without_benchmark),
    ("personal_data", without_personal_data),
    ("byte_bpe", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the result of each is stored before the next."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
