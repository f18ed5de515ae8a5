"""Finding benchmark passages in training documents.

A benchmark item is cut into windows of consecutive words.  A window can only
occur in a document that holds the window's rarest word, so each window is
looked up by that word alone: the corpus decides which words are rare, and of
all the documents' words only those few join the windows.  A window that would
begin before the document or end after it is out at once; the others are
compared word by word.

Everything is DataFrame functions, without Python in the tasks.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.lookup import few
from souk.session import checkpoint_root

WINDOW_WORDS = 13


def plain_words(text: Column) -> Column:
    """Words of letters and digits, A-Z in lower case; all characters beyond ASCII count as letters."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, window_words: int, id_col: str, text_col: str) -> DataFrame:
    """The windows of each item: item_id, window (its words, joined by spaces) and words."""
    words = items.select(items[id_col].cast("string").alias("item_id"), plain_words(items[text_col]).alias("item")).where(F.size("item") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("item") - window_words + 1, F.lit(1)))
    return (words.select("item_id", "item", F.explode(starts).alias("at"))
            .select("item_id", F.slice("item", F.col("at"), window_words).alias("words"))
            .withColumn("window", F.array_join("words", " ")).distinct())


def overlaps(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, id_col: str = "doc_id",
             text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns doc_id, text_key, n_words, n_hit (words inside an occurring
    window), and item_ids (of the items with occurring windows, sorted as
    strings); one row for each input row.  Items without words are never found;
    an item shorter than a window is one window.  Null ids and texts are
    allowed: a null text has no words.
    """
    checkpoint_root(docs.sparkSession)
    windows = item_windows(items, window_words, item_id_col, item_text_col).checkpoint()
    texts = docs.select(docs[id_col].alias("doc_id"), F.xxhash64(docs[id_col], docs[text_col]).alias("text_key"),
                        plain_words(docs[text_col]).alias("words"))
    occurrences = texts.select("doc_id", "text_key", F.size("words").alias("n_words"), F.posexplode("words").alias("at", "word"))

    distinct_windows = windows.select("window", "words").distinct()
    vocabulary = distinct_windows.select(F.explode("words").alias("word")).distinct()
    frequency = occurrences.select("word").join(few(vocabulary), "word").groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
    placed = distinct_windows.select("window", F.size("words").alias("length"), F.posexplode("words").alias("offset", "word"))
    # A window with a word that no document holds can't occur: the inner join and the count drop it.
    rarest = (placed.join(frequency, "word").groupBy("window", "length")
              .agg(F.count(F.lit(1)).alias("known"), F.min(F.struct("uses", "word", "offset")).alias("rarest"))
              .where("known = length").select("window", "length", "rarest.word", "rarest.offset").checkpoint())

    found = occurrences.join(few(rarest.select("word").distinct()), "word", "left_semi").join(rarest, "word")
    start = F.col("at") - F.col("offset")
    inside = found.where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
    candidates = inside.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.collect_set(F.struct(start.alias("start"), "length", "window")).alias("candidates"))
    joined = texts.join(candidates, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    hits = F.filter(F.coalesce("candidates", F.array()),
                    lambda c: F.array_join(F.slice("words", c["start"] + 1, c["length"]), " ") == c["window"])
    checked = joined.select("doc_id", "text_key", F.size("words").alias("n_words"), F.array_sort(hits).alias("hits"))
    # Hits are in order of their start: each adds the words beyond the end of those before.
    covered = F.aggregate("hits", F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), lambda done, c: F.struct(
        F.greatest(done["end"], c["start"] + c["length"]).alias("end"),
        (done["words"] + F.greatest(c["start"] + c["length"] - F.greatest(done["end"], c["start"]), F.lit(0))).alias("words")))
    result = checked.select("doc_id", "text_key", F.col("n_words").cast("long"), covered["words"].cast("long").alias("n_hit"),
                            F.array_distinct(F.transform("hits", lambda c: c["window"])).alias("windows")).checkpoint()

    hit_items = (result.where(F.size("windows") > 0).select("doc_id", "text_key", F.explode("windows").alias("window"))
                 .join(windows.select("window", "item_id"), "window")
                 .groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key"))
                 .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids")))
    return (result.join(hit_items, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
            .select("doc_id", "text_key", "n_words", "n_hit", F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """Whether benchmark windows cover at least a twentieth of the words."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that benchmark items cover to a twentieth or more.  All columns stay as they are.

    Null and empty texts stay; rows that repeat an id are judged one by one.  An empty
    table stays empty, and an empty table of items removes nothing.
    """
    found = overlaps(docs, items, id_col=id_col, text_col=text_col).where(is_contaminated(F.col("n_hit"), F.col("n_words")))
    bad = found.select(F.col("doc_id").alias("bad_id"), F.col("text_key").alias("bad_key"))
    return docs.join(bad, (F.xxhash64(docs[id_col], docs[text_col]) == bad["bad_key"]) & docs[id_col].eqNullSafe(bad["bad_id"]), "left_anti")
