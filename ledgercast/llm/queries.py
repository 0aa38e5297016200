"""Folder-level corpus queries ``query(spark, tables_dir)`` over the document and page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm import (decontamination, licenses, minhash, pii, quality, repeated_windows, sentencepieces,
                            simhash, token_counts, weighted_fingerprints)
from ledgercast.llm.files import tokenizer_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 512."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"),
                                     tokenizer or tokenizer_path("byte_bpe_50k.json"), limit=512)


def sentencepiece_round_trips(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return sentencepieces.round_trips(_table(spark, tables_dir, "documents"),
                                      model or tokenizer_path("piece_bpe_32k.model"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.quality_scores(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind and spans."""
    return pii.personal_data(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, less passages that documents with smaller ids have too."""
    return repeated_windows.without_repeats(_table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint beside those of an edited copy and the next document."""
    return weighted_fingerprints.edited_fingerprints(_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark text."""
    return decontamination.leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")).drop("row")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in documents, line by line."""
    return licenses.license_notices(_table(spark, tables_dir, "documents"), licenses.default_templates(spark))


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates by the overlap of four-word shingles."""
    return minhash.near_duplicates(_table(spark, tables_dir, "documents"))
