"""Finding groups of nearly equal documents with HyperMinHash sketches.

A document is its set of distinct word shingles.  The hashes of a set are dealt
to a few buckets, and each bucket keeps the smallest of its hashes under a
number of permutations.  A register stores only the count of leading zeros and
the next bits (the mantissa) of such a minimum, in 16 bits.  Registers of one
bucket are joined into bands; documents that share a band are candidates.

Candidates are never paired with each other all to all.  Documents with equal
sets count as one.  In each of two rounds every group that shares a band picks a
few members of different components by chance as pivots.  A document meets few of
them, however many bands it has: their sketches tell by the share of equal
registers, corrected for chance collisions, which is nearest, and only with that
one its full set is compared.

Pivots join most of a group cheaply but don't meet every candidate.  So the
documents that still share a band with another component then go through an
exact search, which misses no pair of them that is near enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.llm.components import components
from souk.llm.lookup import few, stored
from souk.llm.ragged import SLICE_BYTES, SPACED_WORD, SpanHasher, counts_to_offsets, mix, slices, text_bytes, word_spans

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BUCKETS = 4
PERMUTATIONS = 32
BAND_REGISTERS = 4
PIVOTS = 8  # of each group in each round
ORDERS = 4
MET = 8  # pivots whose sketches a document is compared with in each round: those with most bands in common
MANTISSA_BITS = 10
# A pair is compared in full unless its estimate is below this.  The estimate's
# standard error is about 0.04 for long texts; short texts are always compared.
SURELY_APART = 0.5
SHORT_SET = 64
FOOTPRINT_BITS = 2048

_FOOTPRINT = [f"w{k}" for k in range(FOOTPRINT_BITS // 64)]
_REGISTERS = BUCKETS * PERMUTATIONS
_BANDS = _REGISTERS // BAND_REGISTERS
_HASH_BITS = 52  # of a shingle's hash; a text's number within its slice takes the other 12
_HASH_MASK = np.uint64((1 << _HASH_BITS) - 1)
_CHANCE = 2.0 ** -MANTISSA_BITS / 3  # that unrelated registers agree in zeros and mantissa
_SEEDS = mix(np.arange(1, 2 * PERMUTATIONS + 1).astype(np.uint64)) | np.uint64(1)
_PLACE = mix(np.arange(101, 101 + SHINGLE_WORDS).astype(np.uint64)) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, and how many each has.

    A text with fewer words than a shingle has its whole sequence as one.
    """
    start, stop, owner = word_spans(data, offsets, SPACED_WORD)
    words = np.append(SpanHasher(data).spans(start, stop), np.zeros(SHINGLE_WORDS, np.uint64))
    n = len(owner)
    first = np.searchsorted(owner, np.arange(len(offsets)))
    left = first[owner + 1] - np.arange(n)  # words from here to the text's end
    counts = np.diff(first)[owner]
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += np.where(left > k, words[k: n + k], np.uint64(k)) * _PLACE[k]
    kept = (left >= SHINGLE_WORDS) | ((counts < SHINGLE_WORDS) & (left == counts))
    keys = np.sort((owner[kept].astype(np.uint64) << np.uint64(_HASH_BITS)) | (mix(total[kept]) >> np.uint64(64 - _HASH_BITS)))
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys & _HASH_MASK, np.bincount((keys >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=len(offsets) - 1)


def registers(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketch of each set, (texts, buckets, permutations), and which buckets hold anything."""
    owner = np.repeat(np.arange(len(counts)), counts)
    cell = owner * BUCKETS + (hashes >> np.uint64(_HASH_BITS - 2)).astype(np.int64)  # in order: the hashes are sorted
    starts = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
    sketch = np.zeros((len(counts) * BUCKETS, PERMUTATIONS), np.uint16)
    used = np.zeros(len(counts) * BUCKETS, bool)
    if len(starts):
        used[cell[starts]] = True
        for k in range(PERMUTATIONS):
            x = (hashes ^ _SEEDS[2 * k]) * _SEEDS[2 * k + 1]
            x ^= x >> np.uint64(32)
            x *= _SEEDS[2 * k]
            lowest = np.minimum.reduceat(x, starts) | np.uint64(1)
            zeros = 64 - np.frexp(lowest.astype(np.float64))[1].clip(1, 64)
            after = (lowest << zeros.astype(np.uint64)) << np.uint64(1)
            sketch[cell[starts], k] = (zeros << MANTISSA_BITS) | (after >> np.uint64(64 - MANTISSA_BITS)).astype(np.int64)
    return sketch.reshape(len(counts), BUCKETS, PERMUTATIONS), used.reshape(len(counts), BUCKETS)


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The Jaccard similarity of pairs of sketches, without what chance collisions add."""
    filled = (a != 0) | (b != 0)
    equal = ((a == b) & filled).sum(1) / np.maximum(filled.sum(1), 1)
    return np.maximum(equal - _CHANCE, 0) / (1 - _CHANCE)


def _fixed_binary(raw: bytes, size: int) -> pa.Array:
    return pa.array(np.frombuffer(raw, np.dtype((np.void, size))), pa.binary(size)).cast(pa.binary())


def sketches(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, n_shingles, set_key (128 bits that stand for the set), sketch and bands of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                n = last - first
                hashes, counts = shingle_sets(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
                bounds = counts_to_offsets(counts)
                sums = []
                for seed in _SEEDS[:2]:
                    running = np.append(np.zeros(1, np.uint64), np.cumsum(mix(hashes + seed)))
                    sums.append(running[bounds[1:]] - running[bounds[:-1]])
                keys = np.stack(sums, 1).tobytes()
                sketch, used = registers(hashes, counts)
                values = sketch.reshape(n, _BANDS, BAND_REGISTERS).view(np.uint64)[:, :, 0]
                values = mix(values + np.arange(1, _BANDS + 1).astype(np.uint64) * _PLACE[0])
                known = np.repeat(used, _BANDS // BUCKETS, axis=1)
                bands = pa.ListArray.from_arrays(pa.array(counts_to_offsets(known.sum(1)).astype(np.int32)), pa.array(values[known].view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(counts), _fixed_binary(keys, 16), _fixed_binary(sketch.tobytes(), 2 * _REGISTERS), bands],
                    ["doc_id", "n_shingles", "set_key", "sketch", "bands"])

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_key binary, sketch binary, bands array<long>")


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each document the pivot with the most similar sketch, unless their sketches rule it out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (text_bytes(batch.column(k))[0].view(np.uint16).reshape(-1, _REGISTERS) for k in (3, 4))
            similar = estimate(a, b)
            near = pa.array((similar >= SURELY_APART) | (batch.column(2).to_numpy() < SHORT_SET))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(similar)], ["doc", "pivot", "similar"]).filter(near)

    return pairs.mapInArrow(run, "doc long, pivot long, similar double").groupBy("doc").agg(F.max_by("pivot", F.struct("similar", "pivot")).alias("pivot"))


def _hash_sets(texts: DataFrame) -> DataFrame:
    """doc_id, n_shingles, the sorted shingle hashes and a footprint of each of ``texts`` (doc_id, text).

    The footprint has one bit for each remainder that a hash leaves.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                hashes, counts = shingle_sets(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first])
                bounds = pa.array((8 * counts_to_offsets(counts)).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), last - first, [None, bounds.buffers()[1], pa.py_buffer(hashes.tobytes())])
                marks = np.zeros((last - first, FOOTPRINT_BITS), bool)
                marks[np.repeat(np.arange(last - first), counts), (hashes % np.uint64(FOOTPRINT_BITS)).astype(np.int64)] = True
                words = np.packbits(marks, axis=1).view(np.int64)
                footprint = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(w)) for w in words.T], _FOOTPRINT)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(counts), packed, footprint],
                                                 ["doc_id", "n_shingles", "hashes", "footprint"])

    return texts.mapInArrow(run, "doc_id long, n_shingles long, hashes binary, footprint struct<" + ",".join(f"{w}:long" for w in _FOOTPRINT) + ">")


def _at_least_apart(a: str, b: str) -> Column:
    """How many hashes at least stand in only one of two sets: the bits that only one footprint has."""
    return reduce(add, [F.bit_count(F.col(f"{a}.{w}").bitwiseXOR(F.col(f"{b}.{w}"))) for w in _FOOTPRINT])


def _linked(pairs: DataFrame) -> DataFrame:
    """Pairs whose full sets are near enough."""

    def shared(left: np.ndarray, right: np.ndarray, left_ends: np.ndarray, right_ends: np.ndarray) -> np.ndarray:
        """How many hashes the two sets of each pair share: those that stand twice among the pair's own."""
        n = len(left_ends) - 1
        owner = np.concatenate([np.repeat(np.arange(n), np.diff(ends)) for ends in (left_ends, right_ends)]).astype(np.uint64)
        keys = np.sort((owner << np.uint64(_HASH_BITS)) | np.concatenate([left, right]))
        return np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(_HASH_BITS)).astype(np.int64), minlength=n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            (left, a), (right, b) = ((data.view(np.uint64), ends // 8) for data, ends in (text_bytes(batch.column(k)) for k in (2, 3)))
            parts = [shared(left[a[i]: a[k]], right[b[i]: b[k]], a[i: k + 1], b[i: k + 1]) for i, k in slices(a + b, SLICE_BYTES >> 3)]
            both = np.concatenate([np.zeros(0, np.int64), *parts])
            near = 100 * both >= MIN_PERCENT * (np.diff(a) + np.diff(b) - both)
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.mapInArrow(run, "a long, b long")


def _with_both(pairs: DataFrame, table: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of ``table`` (by doc_id) for both documents of each pair."""
    for side in ("a", "b"):
        own = table.select(F.col("doc_id").alias(f"{side}_id"), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        pairs = pairs.join(own, pairs[side] == own[f"{side}_id"]).drop(f"{side}_id")
    return pairs


def _shingle_rows(sets: DataFrame) -> DataFrame:
    """A row for each shingle of each of ``sets`` (doc_id, component, n_shingles, set_hash, hashes)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, ends = text_bytes(batch.column(4))
            hashes, ends = data.view(np.int64), ends // 8
            for first, last in slices(ends, SLICE_BYTES >> 3):
                owner = pa.array(np.repeat(np.arange(first, last), np.diff(ends[first: last + 1])))
                yield pa.RecordBatch.from_arrays([*[batch.column(k).take(owner) for k in range(4)], pa.array(hashes[ends[first]: ends[last]])],
                                                 ["doc_id", "component", "n_shingles", "set_hash", "shingle"])

    return sets.select("doc_id", "component", "n_shingles", "set_hash", "hashes").mapInArrow(
        run, "doc_id long, component long, n_shingles long, set_hash long, shingle long")


def _near_across(sets: DataFrame) -> DataFrame:
    """Every pair of ``sets`` (doc_id, component, n_shingles, hashes, footprint) in different components that may be near enough.

    Put the shingles in one order for all texts.  Two sets that are near enough
    then share a shingle among the first of each, up to the place after which
    too few are left to reach MIN_PERCENT.  Shingles of one component only come
    first, since they match nothing here, and the others follow by rarity: most
    texts are ruled out by the former alone.  Of the pairs that meet, footprints rule
    out those with too many shingles in one set only.
    """
    sets = sets.withColumn("set_hash", F.xxhash64("hashes"))
    rows = _shingle_rows(sets)
    mixed = stored(rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders"), F.min("component").alias("low"), F.max("component").alias("high"))
                   .where("low < high").select("shingle", "holders"))
    needed = F.ceil(F.col("n_shingles") * MIN_PERCENT / 100).cast("int")
    held = (rows.join(few(mixed), "shingle").groupBy("doc_id", "component", "n_shingles", "set_hash")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("held")).where(F.size("held") >= needed))
    held = held.join(sets.select("doc_id", "set_hash", "footprint"), ["doc_id", "set_hash"])
    first = stored(held.select("doc_id", "component", "n_shingles", "footprint", F.size("held").alias("n_held"),
                               F.posexplode(F.slice("held", F.lit(1), F.size("held") - needed + 1)).alias("place", "item"))
                   .select("doc_id", "component", "n_shingles", "footprint", F.col("item.shingle").alias("shingle"),
                           (F.col("n_held") - F.col("place")).alias("left")))

    # Members of a shingle's largest component meet only those outside it, never each other.
    largest = first.groupBy("shingle").agg(F.mode("component").alias("largest"), F.min("component").alias("low"), F.max("component").alias("high"))
    met = first.join(largest.where("low < high").select("shingle", "largest"), "shingle")
    a, b = met.where("component <> largest").alias("a"), met.alias("b")
    sizes = F.col("a.n_shingles") + F.col("b.n_shingles")
    both = F.least("a.left", "b.left")  # the most that the two can share if this is their first common shingle
    apart = _at_least_apart("a.footprint", "b.footprint")
    return a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component"))
                  & ((F.col("b.component") == F.col("b.largest")) | (F.col("a.component") < F.col("b.component")))
                  & (100 * both >= MIN_PERCENT * (sizes - both))
                  & (100 * (sizes - apart) >= MIN_PERCENT * (sizes + apart))).select(
        F.least("a.doc_id", "b.doc_id").alias("a"), F.greatest("a.doc_id", "b.doc_id").alias("b")).distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of nearly equal documents that each document belongs to.

    Returns doc_id, n_shingles, component_id (the smallest id that links reach)
    and kept (doc_id is component_id); one row for each input row.  Texts
    without words and rows without an id are linked with nothing.  Rows that
    repeat an id count as one document and are kept or not together.
    """
    rows = stored(sketches(docs, id_col, text_col))
    usable = rows.where("doc_id is not null and n_shingles > 0")
    sets = stored(usable.groupBy("set_key").agg(F.min("doc_id").alias("first_id")))
    firsts = usable.join(sets, (F.col("doc_id") == F.col("first_id")) & (usable["set_key"] == sets["set_key"]), "left_semi")

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("members")).where("members > 1").select("band")
    members = stored(banded.join(shared, "band", "left_semi").distinct())
    involved = stored(members.select("doc_id").distinct())
    sketched = stored(firsts.join(involved, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"))
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    full = stored(_hash_sets(texts.join(few(involved), "doc_id", "left_semi")).where("n_shingles > 0"))

    def linked(pairs: DataFrame) -> DataFrame:
        return stored(_linked(_with_both(pairs, full, "hashes").select("a", "b", "hashes_a", "hashes_b")))

    def in_components(labels: DataFrame | None) -> DataFrame:
        if labels is None:
            return members.withColumn("component", F.col("doc_id"))
        return members.join(labels, members["doc_id"] == labels["node"], "left").select(
            "doc_id", "band", F.coalesce("component", "doc_id").alias("component"))

    links = labels = None
    for turn in range(2):
        labelled = in_components(labels)
        # A few orders for all bands: a large group then offers several pivots, and each of them in many bands.
        chance: Column = F.struct(F.xxhash64("doc_id", F.lit(turn), F.pmod("band", F.lit(ORDERS))), "doc_id", "component")
        share = F.pmod(F.xxhash64("component", F.lit(turn)), F.lit(PIVOTS))
        pivots = labelled.groupBy("band", share.alias("share")).agg(F.min(chance).alias("pivot"))
        met = (labelled.join(pivots, "band").where(F.col("component") != F.col("pivot.component"))
               .groupBy("doc_id", F.struct("pivot.doc_id").alias("pivot")).agg((-F.count(F.lit(1))).alias("rank"))  # more bands in common come first
               .groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("rank", "pivot"))).alias("pivots"))
               .select("doc_id", F.explode(F.slice("pivots", 1, MET)["pivot"]).alias("pivot")))
        pairs = met.select(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"))
        compared = _with_both(pairs, sketched, "n_shingles", "sketch").select(
            "a", "b", F.least("n_shingles_a", "n_shingles_b").alias("smaller"), "sketch_a", "sketch_b")
        found = linked(_nearest(compared).select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b")).distinct())
        links = found if links is None else links.union(found)
        labels = components(links)

    labelled = in_components(labels)
    mixed = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    apart = labelled.join(mixed, "band", "left_semi").select("doc_id", "component").distinct()
    found = linked(stored(_near_across(full.join(apart, "doc_id"))))
    if not found.isEmpty():
        labels = components(links.union(found))

    classes = sets.join(labels, sets["first_id"] == labels["node"], "left").select(
        F.col("set_key"), F.coalesce("component", "first_id").alias("set_component"))
    # An id that several rows share may stand for several sets.
    grouped = rows.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("set_component")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group: that with the smallest id.  All columns stay as they are.

    Rows without an id or without words stay, and so do all rows that repeat a kept id.
    An empty table stays empty.
    """
    gone = near_groups(docs, id_col, text_col).where(~F.col("kept") & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias("gone"))
    return docs.join(gone, docs[id_col].cast("long") == gone["gone"], "left_anti")
