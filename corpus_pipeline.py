"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those
it keeps, or at last the sequences.  Between stages the documents are written to
the shared folder, so a failure never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spacetile.llm import grade_model, jobs, packing, path_join, risk_rules
from spacetile.sources.shared import stage_table


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the ordinal quality model takes for poor."""
    return grade_model.keep_usable(docs, jobs.graded(jobs.read(spark, folder, "labels")))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break a rule whose threshold is proven to spare good ones."""
    return risk_rules.keep_good(docs, jobs.read(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return path_join.without_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json").decode())


STAGES = [
    ("quality_classifier", quality_classifier),
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), name)
    return docs
