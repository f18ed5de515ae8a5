"""Entry functions over a stored corpus, each of (spark, source_dir).

``source_dir`` holds ``documents.parquet`` (doc_id, text), and for some
functions ``benchmark.parquet`` (item_id, text), ``labels.parquet`` (doc_id,
quality, toxic) or ``embeddings.parquet`` (vec_id, embedding).  Tokenizer files come from the folder in ``tokenizer_dir``,
which defaults to the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import (
    benchmark_overlap, exact_copies, licenses, near_copies, packing, quality, repeats, token_files, tokens, top_search, toxicity, whitening,
)
from souk.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"
ASKED_IN = 50  # every so many vectors, one is searched with


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, what earlier documents repeat of it, and a digest of the rest."""
    found = repeats.remove_repeats(_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document in training sequences of 2048 tokens."""
    return packing.pack(_table(spark, source_dir, "documents"), _tokenizer(tokenizer_dir))


def stored_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Every document's ids, written to token files in ``out_dir`` and read back from them."""
    out_dir = out_dir or new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, source_dir, "documents"), _tokenizer(tokenizer_dir), out_dir)
    return token_files.read_token_files(spark, out_dir).drop("ids")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    return exact_copies.mark_copies(_table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the probability that it is of good quality."""
    return quality.quality_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the probability that it is toxic."""
    return toxicity.toxicity_scores(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its group of nearly equal documents."""
    return near_copies.near_groups(_table(spark, source_dir, "documents"))


def license_mentions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the licences that it names or quotes."""
    return licenses.find_licenses(_table(spark, source_dir, "documents"))


def token_totals(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return tokens.token_counts(_table(spark, source_dir, "documents"), _tokenizer(tokenizer_dir))


def benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with how much of it stands in benchmark items."""
    found = benchmark_overlap.overlaps(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        benchmark_overlap.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def top_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every 50th vector."""
    return top_search.top_matches(_table(spark, source_dir, "embeddings"), F.col("vec_id") % ASKED_IN == 0)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every vector's coordinates along the 16 leading principal components, in standard deviations."""
    return whitening.whiten(_table(spark, source_dir, "embeddings"))
