"""Finding licence statements in documents by diagonal voting.

Every run of k words of a document is hashed and joined to the places of the
same run in the templates.  Matches of one template at one distance between
document and template place lie on a diagonal.  A whole quotation puts all its
matches on one diagonal; a quotation with words left out or put in spreads them
over neighbouring diagonals, which are merged before a span is accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.ragged import PLAIN_WORD, SpanHasher, mix, slices, text_bytes, word_spans

GRAM_WORDS = 3
# Phrases count where their words stand in full and in order.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening sentences of common licence notices; most of the words must be there.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("cc-by", "this work is licensed under a creative commons attribution"),
)
DRIFT_WORDS = 4  # words left out or put in within one quotation
NOTICE_SHARE = 0.6  # of a notice's word runs that a span must hold
_ROW_GRAMS = 8192
_PLACE = mix(np.arange(1, GRAM_WORDS + 1).astype(np.uint64))


def word_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the run of words from each word, and where each text's words begin.

    Runs that would leave their text count as zero.
    """
    start, stop, owner = word_spans(data, offsets, PLAIN_WORD)
    words = SpanHasher(data).spans(start, stop)
    grams = np.zeros(len(words), np.uint64)
    last = len(words) - GRAM_WORDS + 1
    if last > 0:
        whole = owner[:last] == owner[GRAM_WORDS - 1:]
        grams[:last] = np.where(whole, mix(sum(words[k: last + k] * _PLACE[k] for k in range(GRAM_WORDS))), np.uint64(0))
    return grams, np.searchsorted(owner, np.arange(len(offsets)))


def template_table(spark: SparkSession) -> DataFrame:
    """The word runs of all templates: gram, template, at, label, phrase and grams.  Its size is fixed by the lists above."""
    rows = []
    for number, (label, text) in enumerate(PHRASES + NOTICES):
        raw = np.frombuffer(text.encode(), np.uint8)
        grams, _ = word_grams(raw, np.array([0, len(raw)]))
        own = grams[: len(grams) - GRAM_WORDS + 1].view(np.int64).tolist()
        rows += [(g, number, at, label, number < len(PHRASES), len(own)) for at, g in enumerate(own)]
    return spark.createDataFrame(rows, "gram long, template int, at int, label string, phrase boolean, grams int")


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licence statements of each document.

    Returns doc_id, n_words, n_base (places of whole phrases), first_word and
    last_word (the first and last of those places), base_labels, labels (those
    of notices too) and score (the best share of a template that was found);
    one row for each input row.  Null and empty texts have no words and no labels.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            for first, last in slices(offsets):
                grams, starts = word_grams(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
                # A text's words take one row, or several of bounded size.
                counts = np.diff(starts)
                parts = np.maximum(-(-counts // _ROW_GRAMS), 1)
                rows = np.repeat(np.arange(len(counts)), parts)
                before = (np.arange(len(rows)) - np.repeat(np.cumsum(parts) - parts, parts)) * _ROW_GRAMS
                ends = np.append((starts[rows] + before), len(grams)).astype(np.int32)
                own = [batch.column(k).slice(first, last - first).take(pa.array(rows)) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [*own, pa.array(counts[rows]), pa.array(before), pa.ListArray.from_arrays(pa.array(ends), pa.array(grams.view(np.int64)))],
                    ["doc_id", "text_key", "n_words", "before", "grams"])

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.xxhash64(docs[id_col], docs[text_col]).alias("text_key"),
                        F.coalesce(docs[text_col], F.lit("")).alias("text"))
    rows = texts.mapInArrow(run, "doc_id long, text_key long, n_words long, before long, grams array<long>")

    places = rows.select("doc_id", "text_key", "before", F.posexplode("grams").alias("place", "gram"))
    matches = places.join(F.broadcast(template_table(docs.sparkSession)), "gram")
    own = ["doc_id", "text_key", "template", "label", "phrase", "grams"]
    diagonals = matches.groupBy(*own, (F.col("before") + F.col("place") - F.col("at")).alias("diagonal")).agg(F.countDistinct("at").alias("votes"))

    # Neighbouring diagonals of a notice belong to one quotation; a phrase is all on one.
    order = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("phrase") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT_WORDS, F.lit(True))
    spans = (diagonals.withColumn("span", F.sum(apart.cast("int")).over(order)).groupBy(*own, "span")
             .agg(F.min("diagonal").alias("start"), F.least(F.sum("votes") / F.col("grams"), F.lit(1.0)).alias("share")))
    accepted = spans.where(F.when(F.col("phrase"), F.col("share") == 1).otherwise(F.col("share") >= NOTICE_SHARE))
    found = accepted.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score"))
    same = (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return rows.where("before = 0").select("doc_id", "text_key", "n_words").join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"),
        F.col("last_word").cast("long"), F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
