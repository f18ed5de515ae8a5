"""What customers write about: the words of their review comments."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root
from souk.sources.raw import RawTables

WORD = r"\p{L}[\p{L}\p{M}]*"


@F.pandas_udf("string")
def composed(text: pd.Series) -> pd.Series:
    """The texts with letters and accents as single characters (NFC), which Spark has no function for."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def _words(text: str) -> Column:
    plain = F.when(F.col(text).rlike(r"[^\x00-\x7F]"), composed(F.col(text))).otherwise(F.col(text))
    return F.regexp_extract_all(F.lower(F.coalesce(plain, F.lit(""))), F.lit(WORD), 0)


def complaint_words(raw: RawTables) -> DataFrame:
    """How much more often each word occurs in reviews with one or two stars than in the others, in standard errors."""
    checkpoint_root(raw.order_reviews.sparkSession)
    words = F.array_distinct(F.concat(_words("review_comment_title"), _words("review_comment_message")))
    reviews = raw.order_reviews.where(F.col("review_score").isNotNull()).select((F.col("review_score") <= 2).alias("low"), words.alias("words"))
    # The empty word stands for the review itself, so one pass counts words and reviews.
    each = reviews.where(F.size("words") > 0).select("low", F.explode(F.array_append("words", F.lit(""))).alias("word"))
    counts = each.groupBy("word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews")).checkpoint()
    total = counts.where("word = ''").first()
    low_all, other_all = (float(total.low_reviews), float(total.other_reviews)) if total else (0.0, 0.0)
    low, other = F.col("low_reviews").cast("double"), F.col("other_reviews").cast("double")
    n = low_all + other_all
    divisor = F.lit(low_all * other_all) * (low + other) * (n - low - other)
    contrast = F.when(divisor > 0, (low * other_all - other * low_all) * F.sqrt(F.try_divide(F.lit(n), divisor)))
    return counts.where("word <> ''").select("word", "low_reviews", "other_reviews", contrast.alias("contrast"))
