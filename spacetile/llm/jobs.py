"""Jobs over a folder of tables: each applies one operator to its whole table.

Every function takes the session and the folder that holds ``<table>.parquet``.
Tokenizer files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spacetile.llm import (
    archive, bit_mixing, grade_model, lexical_search, main_text, merge_replay, neighbours, packing, path_join, risk_rules,
    toxicity,
)
from spacetile.llm.texts import in_fold
from spacetile.sources.shared import new_shared_path
from spacetile.sources.tables import table_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def tokenizer_file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def graded(labels: DataFrame) -> DataFrame:
    """Ratings from labels: 0 poor, 1 well written but toxic, 2 well written."""
    return labels.select("doc_id", F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def grade_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document and the chance that it is well written."""
    docs = read(spark, folder, "documents")
    model = grade_model.fit_on_documents(docs, graded(read(spark, folder, "labels")))
    return grade_model.with_grades(docs, model)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    encoded = merge_replay.encode_documents(
        read(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    decimal = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(decimal.cast("binary"), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json").decode())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and the verdict of the quality rules."""
    judged = risk_rules.apply_rules(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_upper", "n_lines", "lang")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    held_out = in_fold("doc_id", 5, 0)
    machine = toxicity.fit_on_documents(docs, read(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives to the shared folder, and list the records read back."""
    archives = new_shared_path(spark, "archives")
    archive.write_archives(read(spark, folder, "pages"), archives)
    return archive.read_archives(spark, archives).drop("payload", "url")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return neighbours.nearest_neighbours(read(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def join_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return path_join.near_duplicates(read(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learnt from six sevenths of them."""
    return bit_mixing.score_texts(read(spark, folder, "documents"), in_fold("doc_id", 7, 2))


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, word by word."""
    return lexical_search.rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
