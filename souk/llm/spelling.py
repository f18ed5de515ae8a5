"""Grouping spelling variants: words that differ by one letter from a far commoner one.

Two words are near if one inserted, deleted or replaced letter turns one into the
other.  Such words share their first or their last half, so the vocabulary is
dealt out by halves and only words that share one are looked at together.

There the words form a bit-sliced index: for each position and letter a set of
bits, one bit for each word, marks the words with that letter at that place.  A
word is looked up letter by letter.  Three sets are kept on the way, for all words
at once: those equal so far, those with one letter replaced so far, and those with
one letter more so far, whose following letters stand one place further on.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.session import checkpoint_root

LETTERS = "[a-zÀ-ÿ]+"  # after A-Z became a-z
MIN_LETTERS = 6
MIN_USES = 5
COMMONER = 5  # times as common as its variant a form has to be
GROUP_WORDS = 16384
_LOOKUPS = 256  # at once
_PLACE_SHIFT = 21  # a code point takes fewer bits


def letter_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A row (doc_id, word) for each run of letters of each text, A-Z in lower case.  Null texts have none."""
    lower = F.translate(docs[text_col], string.ascii_uppercase, string.ascii_lowercase)
    return docs.select(docs[id_col].alias("doc_id"), F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def _near(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, short: int, members: np.ndarray,
          by_start: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a word of ``short`` letters and a near member of as many letters or one more.

    Returns word, member and whether the member is longer.  With ``by_start`` only
    pairs that share the first half are returned, else only the others.
    """
    n_bytes = -(-len(members) // 64) * 8
    sizes = lengths[members]
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    slots, slot = np.unique((place << _PLACE_SHIFT) | codes[np.repeat(starts[members], sizes) + place], return_inverse=True)
    holds = np.zeros((len(slots) + 1, n_bytes * 8), bool)  # the last row stays empty
    holds[slot, np.repeat(np.arange(len(members)), sizes)] = True
    index = np.packbits(holds, axis=1, bitorder="little").view(np.uint64)
    longer = np.zeros(n_bytes * 8, bool)
    longer[: len(members)] = sizes > short
    real = np.arange(n_bytes * 8) < len(members)
    same_length, longer = (np.packbits(x, bitorder="little").view(np.uint64) for x in (real & ~longer, longer))

    def marked(at: int, letters: np.ndarray) -> np.ndarray:
        wanted = (at << _PLACE_SHIFT) | letters
        found = np.minimum(np.searchsorted(slots, wanted), len(slots) - 1)
        return index[np.where(slots[found] == wanted, found, len(slots))]

    asking, parts = np.flatnonzero(lengths == short), []
    for first in range(0, len(asking), _LOOKUPS):
        own = asking[first: first + _LOOKUPS]
        equal = added = np.full((len(own), n_bytes // 8), ~np.uint64(0))
        replaced = np.zeros_like(equal)
        for at in range(short):
            if at == short // 2:
                same_start = equal
            letters = codes[starts[own] + at]
            here = marked(at, letters)
            replaced = (replaced & here) | (equal & ~here)
            equal = equal & here
            added = (added & marked(at + 1, letters)) | equal
        chosen = same_start if by_start else ~same_start
        for found, is_longer in ((replaced & same_length & chosen, False), (added & longer & chosen, True)):
            word, member = np.nonzero(np.unpackbits(found.view(np.uint8), axis=1, bitorder="little"))
            parts.append((own[word], members[member], np.full(len(word), is_longer)))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True)) if parts else (np.zeros(0, np.int64),) * 3


def _near_counts(group: pa.Table) -> pa.Table:
    """For each word with near ones in this group: how many, and the commonest."""
    words, uses = np.array(group["word"].to_pylist(), object), group["n"].to_numpy()
    short, by_start, is_member = (group[c].to_numpy() for c in ("short", "by_start", "is_member"))
    lengths = np.array([len(w) for w in words])
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    starts = np.cumsum(lengths) - lengths
    to, near = [], []
    for size in np.unique(short):
        for side in (True, False):
            rows = np.flatnonzero((short == size) & (by_start == side))
            members = np.flatnonzero(is_member[rows])
            if len(members):
                word, member, longer = _near(codes, starts[rows], lengths[rows], size, members, side)
                # Words of one length find each other; a longer one is only ever found, so its pairs count for both.
                to += [rows[word], rows[member[longer.astype(bool)]]]
                near += [rows[member], rows[word[longer.astype(bool)]]]
    to, near = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (to, near))
    rank = np.empty(len(words), np.int64)
    rank[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((rank[near], -uses[near], to))
    to, near = to[order], near[order]
    first = np.flatnonzero(np.append(True, to[1:] != to[:-1])) if len(to) else to
    counts = np.diff(np.append(first, len(to)))
    return pa.table([pa.array(words[to[first]], pa.string()), counts, uses[near[first]], pa.array(words[near[first]], pa.string())],
                    ["word", "n_near", "near_n", "near"])


def _halves(word: Column, min_letters: int) -> Column:
    """The groups that a word belongs to: by its first and last half, as the shorter and as the longer of a pair."""
    length = F.length(word)
    return F.array_compact(F.array(*[
        F.when(length - longer >= min_letters, F.struct(
            (length - longer).alias("short"), F.lit(by_start).alias("by_start"),
            F.xxhash64(length - longer, F.lit(by_start), F.left(word, F.floor((length - longer) / 2).cast("int")) if by_start
                       else F.right(word, F.floor((length - longer) / 2).cast("int"))).alias("half")))
        for longer in (0, 1) for by_start in (True, False)]))


def _roots(links: DataFrame) -> DataFrame:
    """word and root: where the links from word to form end.  Each round doubles the way that was gone."""
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = links.select(F.col("word").alias("at"), F.col("root").alias("further"))
        after = links.join(onward, links["root"] == onward["at"], "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        links = after.select("word", "root")
        if after.where("moved").isEmpty():
            return links


def variant_groups(words: DataFrame, word_col: str = "word", min_letters: int = MIN_LETTERS, min_uses: int = MIN_USES,
                   commoner: int = COMMONER, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every word of the vocabulary with the form that it is likely a variant of.

    ``words`` has a row for each use of a word; words with fewer than ``min_letters``
    letters or ``min_uses`` uses, and nulls, are left out.  Returns

    * word, n (its uses) and n_near (words that differ from it by one letter),
    * form: the near word with most uses (ties: the first in code-point order), if it
      has at least ``commoner`` times as many uses; else null; and form_n, its uses,
    * root: where the forms lead, from form to form; the word itself if it has none.
    """
    checkpoint_root(words.sparkSession)
    vocabulary = (words.select(words[word_col].alias("word")).where(F.length("word") >= min_letters)
                  .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_uses).checkpoint())
    halves = vocabulary.select("word", "n", F.inline(_halves(F.col("word"), min_letters)))
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    groups = vocabulary.count() * 4 // group_words + 1
    # The words of a very common half are members of one part each and are looked up in all parts.
    parts = F.ceil(F.col("holders") / group_words).cast("int")
    dealt = (halves.join(shared, "half").withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1)))
             .withColumn("is_member", F.pmod(F.xxhash64("word"), parts) == F.col("part"))
             .withColumn("group", F.when(parts > 1, F.xxhash64("half", "part")).otherwise(F.pmod("half", F.lit(groups)))))
    found = dealt.select("group", "word", "n", "short", "by_start", "is_member").groupBy("group").applyInArrow(
        _near_counts, "word string, n_near long, near_n long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    near_n = -F.col("best.rank")
    is_form = near_n >= commoner * F.col("n")
    formed = vocabulary.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, near_n).alias("form_n")).checkpoint()
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
