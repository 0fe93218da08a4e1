"""Turn a document table into packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns what the next one reads.
Between stages the documents are written as Parquet, so a stage that fails is
repeated from its own input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from songlytics.llm import decontamination, near_duplicates, packing, quality, secrets
from songlytics.llm.tables import corpus_table
from songlytics.llm.tokens import tokenizer_file
from songlytics.session import materialize, new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, the one with the smallest id."""
    return near_duplicates.keep_one_of_each(spark, docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stems from benchmark items, without longer passages of them."""
    return decontamination.remove_contamination(docs, corpus_table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return secrets.mask_secrets(spark, docs, new_work_dir(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences."""
    return packing.pack_documents(spark, docs, tokenizer_file())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("secret scan", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
