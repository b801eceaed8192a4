"""One job per training-data operator over the ``documents`` table.

Each takes ``(spark, source_dir)`` and returns one row per document (or per
piece of a document, where said), reading whole texts of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    language,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    repeated_passages,
    shuffling,
    signature_trees,
    toxicity,
)
from shoplake.llm.common import read_documents


def _fold(folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and prediction per document; a quarter is held out of training."""
    documents = read_documents(spark, source_dir)
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    model = toxicity.fit(documents, labels.where(~held_out))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures, the base test and the weakly supervised quality verdict per document."""
    found = quality_rules.assess(read_documents(spark, source_dir))
    return found.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language per document; a third is held out of learning."""
    documents = read_documents(spark, source_dir)
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    filters = language.fit(documents, ~held_out)
    return language.identify(documents.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, source_dir)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group per document; its smallest id is kept."""
    return near_duplicates.find_groups(read_documents(spark, source_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def similar_document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of documents linked by 80 % or more of their word shingles, per document."""
    return signature_trees.similar_groups(read_documents(spark, source_dir), percent=80)


def pseudonymised_documents(spark: SparkSession, source_dir: str, key: str = "rotate-this-key") -> DataFrame:
    """Every document with personal data replaced by keyed pseudonyms of the same format."""
    return pseudonyms.replace_personal_data(read_documents(spark, source_dir), key)


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents sampled so that sources, languages and text forms meet smoothed target shares."""
    return mixing.mix(read_documents(spark, source_dir)).select(
        "doc_id",
        "source",
        "lang",
        F.col("_topic").alias("topic"),
        F.col("_tokens").alias("tokens"),
        F.col("_probability").alias("probability"),
    )


def shuffled_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document after a global shuffle into 16 shards of equal row counts."""
    shards = shuffling.shuffle_into_shards(read_documents(spark, source_dir))
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document keeps once passages of 400 bytes that occur elsewhere are removed."""
    return repeated_passages.remove_repeats(read_documents(spark, source_dir))
