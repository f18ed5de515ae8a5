"""Finding and dropping documents whose texts are the same but for white space.

The search narrows down in steps.  Texts of a length that no other text has
can't be copies; nor can those whose first characters differ.  Only what is
left after both steps is read again in full and hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root

PREFIX_CHARS = 128


def normalized(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalized text in UTF-8, as lowercase hex."""
    return F.sha2(normalized(text).cast("binary"), 256)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each text that several rows share.

    Returns text_sha256, group_size (rows), keep_id (the smallest id; null only
    if every id is null) and keep_rows (rows that repeat that id with this text).
    """
    checkpoint_root(docs.sparkSession)
    clean = normalized(docs[text_col])
    outline = docs.select(docs[id_col].alias("doc_id"), F.length(clean).alias("chars"),
                          F.xxhash64(F.substring(clean, 1, PREFIX_CHARS)).alias("prefix")).checkpoint()
    several = F.count(F.lit(1)) > 1
    lengths = outline.groupBy("chars").agg(several.alias("several")).where("several").select("chars")
    same_length = outline.join(lengths, "chars", "left_semi")
    starts = same_length.groupBy("chars", "prefix").agg(several.alias("several")).where("several").select("chars", "prefix")
    candidates = same_length.join(starts, ["chars", "prefix"], "left_semi").select(F.col("doc_id").alias("candidate"))
    texts = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    survivors = texts.join(candidates, F.col("doc_id").eqNullSafe(F.col("candidate")), "left_semi")
    # Counts for each id first: a text that fills a third of the table is summed up before it meets in one task.
    by_id = survivors.groupBy(text_digest(F.col("text")).alias("text_sha256"), "doc_id").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "rows"))
    return (by_id.groupBy("text_sha256").agg(F.sum("rows").alias("group_size"), first.alias("first")).where("group_size > 1")
            .select("text_sha256", "group_size", F.col("first.doc_id").alias("keep_id"), F.col("first.rows").alias("keep_rows")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which document stands for each document's text.

    Returns doc_id, keep_id, group_size, kept and text_sha256, one row for each
    input row.  Null and empty texts are equal to each other.  Rows that repeat
    both id and text all count in group_size and are all marked kept.
    """
    rows = docs.select(docs[id_col].alias("doc_id"), text_digest(docs[text_col]).alias("text_sha256"))
    joined = rows.join(copy_groups(docs, id_col, text_col), "text_sha256", "left")
    shared = F.col("group_size").isNotNull()
    keep = F.when(shared, F.col("keep_id")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text: that with the smallest id.  All columns stay as they are.

    Null and empty texts count as one text.  Of rows that repeat both id and text one
    stays, and rows without an id give way to any other.  An empty table stays empty.
    """
    groups = copy_groups(docs, id_col, text_col).checkpoint()
    # The row travels as one value, so its own columns may have any names.
    rows = docs.select(F.struct("*").alias("row"), docs[id_col].alias("id"), text_digest(docs[text_col]).alias("text_sha256"))
    kept = rows.join(groups, "text_sha256", "left").where(F.col("keep_rows").isNull() | F.col("id").eqNullSafe(F.col("keep_id")))
    once = F.coalesce(F.col("keep_rows"), F.lit(1)) == 1
    if not groups.where("keep_rows > 1").isEmpty():
        kept = kept.where(once).unionByName(kept.where(~once).dropDuplicates(["text_sha256"]))
    return kept.select("row.*")
