"""Queries over a folder of stored tables, one for each operation on training text.

Each takes a session and the folder, and covers its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestpanel.llm import collocations, credentials, decontamination, language_model, licenses, near_copies, packing, page_text, quality, repeats, token_counts, token_files
from harvestpanel.llm.storage import settled, stored


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _vocabulary(file_name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


def distribution_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    report = quality.quality_report(_table(spark, tables_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return report.select(*first, "class_distance", "word_distance")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Placement of every document's tokens in training sequences of 1024 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return packing.place(settled(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def training_sequences(docs: DataFrame) -> DataFrame:
    """Pieces of the documents with their token ids, and their place in sequences of 1024 tokens."""
    return packing.place(stored(packing.token_pieces(docs, _vocabulary("byte_bpe_50k.json"))))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, and whether it exceeds a context of 4096 tokens."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), _vocabulary("piece_bpe_32k.model"))


def linked_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: clear ones, and weak parts that complete each other."""
    return credentials.secret_spans(_table(spark, tables_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and a checksum of what is left without passages seen earlier."""
    cleaned = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents, whole or edited, with alignment scores."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near copies and number of links for every document."""
    return near_copies.near_copies(_table(spark, tables_dir, "documents"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.main_text(_table(spark, tables_dir, "pages"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in documents."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a language model trained on six sevenths of them."""
    return language_model.document_scores(_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the files they were written to."""
    files = token_files.write_tokens(_table(spark, tables_dir, "documents"), _vocabulary("byte_bpe_50k.json"))
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most firmly bound phrases of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
