"""From raw documents to packed training sequences, in five stages.

Poor documents go first, then copies, near copies and documents with benchmark
passages; what is left is packed.  Each stage takes the documents that the one
before kept and all but the last return them with their columns unchanged.
``run`` stores each stage's result in the shared folder, so that a lost executor
costs at most the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from souk.llm import benchmark_overlap, exact_copies, near_copies, packing, quality
from souk.llm.corpus import TOKENIZER
from souk.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_copies(docs)


def keep_first_versions(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_copies.drop_near_copies(docs)


def keep_clear_of_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that benchmark items don't cover to a twentieth or more."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_first_copies),
    ("near copies", keep_first_versions),
    ("benchmark overlap", keep_clear_of_benchmarks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs, folder = spark.read.parquet(f"{source_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, source_dir)
