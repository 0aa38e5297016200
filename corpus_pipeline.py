"""Turn raw documents into encoded training texts.

The stages drop low-quality documents, keep one document of each near-duplicate
group, drop documents that hold benchmark passages, mask personal data and encode
what is left.  Each takes ``(spark, docs, tables_dir)`` and returns a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm import decontamination, pii, quality, sentencepieces, simhash
from ledgercast.llm.files import tokenizer_path
from ledgercast.plans.common import write_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.accepted(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each near-duplicate group."""
    return simhash.one_per_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return decontamination.decontaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.sanitised(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids and the places of its pieces, beside its columns."""
    return sentencepieces.encode_documents(docs, tokenizer_path("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("personal data", mask_personal_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each one's result is written and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(spark, stage(spark, docs, tables_dir), name.replace(" ", "-").lower())
    return docs
