"""From raw documents to packed training sequences, in five stages.

Toxic documents go, one document of each near-duplicate group stays, personal
data is replaced by pseudonyms, sources are sampled to target shares, and what
is left is packed into sequences of 1024 tokens.  Each stage is written as
Parquet and read again by the next one, so a lost executor or a failed stage
never repeats finished ones.

``run(spark, source_dir)`` returns the place of every piece of every kept
document.  Null or empty texts pass all filters and pack as a single end
token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import mixing, near_duplicates, packing, pseudonyms, toxicity
from shoplake.llm.common import read_documents, stage

TOXIC_SCORE = 0.3
# Documents are near duplicates from this overlap of their word shingles on.
SIMILAR_PERCENT = 80
PSEUDONYM_KEY = "rotate-this-key"


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents below the toxicity score limit."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    scored = toxicity.score(docs, toxicity.fit(docs, labels), "_toxicity")
    return scored.where(F.col("_toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return near_duplicates.keep_one(docs, percent=SIMILAR_PERCENT)


def replace_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and ``n_chars`` counted anew."""
    replaced = pseudonyms.replace_personal_data(docs, PSEUDONYM_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents sampled to smoothed shares of sources, languages and text forms."""
    return mixing.mix(docs, fraction=0.9).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids and place of every piece in the packed sequences."""
    return packing.pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``source_dir``."""
    docs = read_documents(spark, source_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
