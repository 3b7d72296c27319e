"""Prepares a corpus of documents for training a language model.

The stages drop low-quality documents, keep one document of each near-duplicate group, redact
personal data, mix the sources to target weights and encode the texts.  Each stage reads what
the one before it has written, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, privacy, quality, simhash, subword
from strata.llm.common import read_table, stored


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, quality.fit_quality(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints link."""
    return simhash.keep_one_per_group(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the names of its kinds."""
    redacted = privacy.redact(docs, privacy.fit_candidates(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources meet their target weights, in random order."""
    return mixing.mix_sources(docs, mixing.source_rates(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text into pieces; the text itself is what they decode to."""
    return subword.encode_pieces(docs, subword.default_vocabulary(), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", accept_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
