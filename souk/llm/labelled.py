"""Labelled example texts for training the classifiers.

A fifth of the ids never serves for training, so that a score on those
documents shows how well a model does on texts that it hasn't seen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.ragged import text_bytes
from souk.session import checkpoint_root

EXAMPLE_BYTES = 24 << 20


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def examples(docs: DataFrame, labels: DataFrame, label: str, limit: int, id_col: str = "doc_id", text_col: str = "text",
             max_bytes: int = EXAMPLE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes, offsets and 0/1 labels of at most ``limit`` documents, chosen by a hash of their id.

    Rows without an id or label are left out; of repeated rows one is taken.
    Texts are whole and have at most ``max_bytes`` together: one that would go
    beyond that is passed over.
    """
    checkpoint_root(docs.sparkSession)
    known = (labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy(F.col("doc_id").alias("example_id")).agg(F.min(label).alias("label"))
             .orderBy(F.xxhash64("example_id"), "example_id").limit(limit))
    texts = docs.select(docs[id_col].alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    found = texts.join(F.broadcast(known), texts["doc_id"] == known["example_id"]).groupBy("example_id", "label").agg(F.min("text").alias("text")).checkpoint()
    left, too_much = max_bytes, []
    for row in found.select("example_id", F.octet_length("text").alias("size")).orderBy(F.xxhash64("example_id"), "example_id").toLocalIterator():
        if row.size <= left:
            left -= row.size
        else:
            too_much.append(row.example_id)
    fitting = found.where(~F.col("example_id").isin(too_much)) if too_much else found
    table = fitting.select("example_id", "label", "text").toArrow().sort_by("example_id")
    return *text_bytes(table["text"]), table["label"].to_numpy().astype(np.int64)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adam:
    """Gradient steps with a scale of its own for each parameter."""

    def __init__(self, values: list[np.ndarray], rate: float):
        self.values, self._rate, self._turn = values, rate, 0
        self._mean, self._square = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]

    def step(self, gradients: list[np.ndarray]) -> None:
        self._turn += 1
        for value, gradient, mean, square in zip(self.values, gradients, self._mean, self._square, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            value -= self._rate * (mean / (1 - 0.9 ** self._turn)) / (np.sqrt(square / (1 - 0.99 ** self._turn)) + 1e-8)
