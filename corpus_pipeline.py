"""Turns raw documents into token ids for training a language model.

The stages drop documents of poor quality, then those that break the quality rules, leave
one document of each near-duplicate group, mix the sources to their weights and encode
the texts.  Documents without an id get one from their text.  Every stage's result is a
Parquet table that the next one reads, so a lost executor never costs more than the
stage that runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.llm import byte_bpe, mixing, near_dedup, quality_classifier, quality_rules
from panelcraft.llm.tables import read, stored


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` where those without an id have one made from their text, so equal texts share it."""
    own = F.xxhash64(F.lit("document"), "text").cast(docs.schema["doc_id"].dataType)
    return docs.withColumn("doc_id", F.coalesce("doc_id", own))


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose document is kept."""
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = _named(docs)
    return _keep(docs, quality_classifier.classify(docs, read(spark, sf_dir, "labels"), F.col("source"), F.col("lang")))


def within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; all documents labelled as good are the trusted texts."""
    trusted = quality_rules.trusted_texts(read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels"))
    docs = _named(docs)
    return _keep(docs, quality_rules.apply_rules(docs, trusted))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dedup.drop_near_duplicates(_named(docs))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document; ``restored`` says whether they decode to the text's own bytes."""
    return byte_bpe.encode_rows(docs.select("doc_id", "source", "text"), byte_bpe.rank_file())


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near-duplicates", without_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
