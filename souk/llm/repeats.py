"""Removing passages that an earlier document already has.

A byte goes if it lies in a string of a given length that also starts in a
document with a smaller id.  The search runs in three passes over texts dealt
into shards of about equal size by their id.

1. Every such string has an anchor: of the short runs of bytes in it, the one
   with the smallest hash.  Equal strings have equal anchors.  Each shard lists
   its anchors, and the lists are compared to find those that several shards hold.
2. The strings around a shared anchor overlap, so they travel as one segment of
   text, to a shard for that anchor.  There a suffix array sorts the segments'
   suffixes, and neighbours with long enough common prefixes show which strings
   are equal and which document has each first.  A shard too large for one suffix
   array is sorted in parts, which are merged by binary search.
3. Back at the texts, the bytes that the found strings cover are removed.

A shard sends a segment once, however many of its documents hold it: only its
first document can owe the segment's strings to another shard's documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.ragged import SpanHasher, counts_to_offsets, ragged_take, text_bytes
from souk.llm.suffix_array import MAX_BYTES, common_prefixes, suffix_array

STRING_BYTES = 50
SHARD_BYTES = 2 << 20
_ANCHOR_BYTES = 24
_REACH = STRING_BYTES - _ANCHOR_BYTES + 1  # anchors that a string could have, and strings that an anchor can serve
_LAST_ID = np.iinfo(np.int64).max


class _Shard:
    """The texts of one shard in order of their id, and the segments around their anchors."""

    def __init__(self, table: pa.Table):
        data, offsets = text_bytes(table["text"])
        ids = table["doc_id"].fill_null(_LAST_ID).to_numpy()
        hasher = SpanHasher(data, fold=False)
        order = np.lexsort((hasher.spans(offsets[:-1], offsets[1:]), ids))
        lengths = np.diff(offsets)[order]
        self.rows, self.ids = order, ids[order]
        self.data = data[ragged_take(offsets[:-1][order], lengths)]
        self.offsets = counts_to_offsets(lengths)
        self._find_segments()

    def _find_segments(self) -> None:
        n = len(self.data) - STRING_BYTES + 1
        hasher = SpanHasher(self.data, fold=False)
        runs = hasher.windows(_ANCHOR_BYTES)
        if n <= 0:
            self.starts = self.counts = self.owners = np.zeros(0, np.int64)
            self.anchors = self.segments = np.zeros(0, np.uint64)
            return
        # The smallest hash in reach, with its place in the lower half.
        least = (runs & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(runs)).astype(np.uint64)
        width = 1
        while 2 * width <= _REACH:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: n], least[_REACH - width: _REACH - width + n])
        place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        room = np.repeat(self.offsets[1:], np.diff(self.offsets))[:n] - np.arange(n)
        place[room < STRING_BYTES] = -1  # a string doesn't cross into the next text
        edges = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        counts = np.diff(np.append(edges, n))
        inside = place[edges] >= 0
        self.starts, self.counts = edges[inside], counts[inside]
        self.anchors = runs[place[self.starts]]
        self.segments = hasher.spans(self.starts, self.starts + self.counts + STRING_BYTES - 1)
        self.owners = self.ids[np.searchsorted(self.offsets, self.starts, "right") - 1]

    def leaders(self) -> np.ndarray:
        """For each segment the first that equals it, in order of id and place."""
        order = np.argsort(self.segments, kind="stable")
        new = np.append(True, self.segments[order][1:] != self.segments[order][:-1])[: len(order)]
        leader = np.zeros(len(order), np.int64)
        leader[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        return leader


def _dealt(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each bucket, in order of the keys."""
    bucket = (keys % np.uint64(buckets)).astype(np.int64)
    order = np.lexsort((keys, bucket))
    edges = np.flatnonzero(np.append(True, bucket[order][1:] != bucket[order][:-1])) if len(order) else order
    for part in np.split(order, edges[1:]) if len(order) else ():
        yield int(bucket[part[0]]), part


def _binaries(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
    return pa.table([pa.array(c, pa.binary() if n in ("anchors", "places", "counts", "owners", "texts", "hits") else pa.int64())
                     for n, c in zip(names, columns, strict=True)], names)


def _joined(column: pa.ChunkedArray, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a binary column, and the row of each."""
    data, offsets = text_bytes(column)
    size = np.dtype(dtype).itemsize
    return np.frombuffer(data.tobytes(), dtype), np.repeat(np.arange(len(offsets) - 1), np.diff(offsets) // size)


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each shard, its anchors of this bucket that another shard has too."""
    anchors, rows = _joined(table["anchors"], "<u8")
    order = np.argsort(anchors, kind="stable")
    same = anchors[order][1:] == anchors[order][:-1]
    several = np.zeros(len(order), bool)
    several[order] = np.append(same, False) | np.append(False, same)
    shards = table["shard"].to_numpy()
    ends = np.searchsorted(rows, np.arange(len(shards) + 1))
    return _binaries([(int(s), anchors[a:b][several[a:b]].tobytes()) for s, a, b in zip(shards, ends[:-1], ends[1:], strict=True)
                      if several[a:b].any()], ["shard", "anchors"])


def _equal_strings(texts: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The strings of the segments: place in ``texts``, the number of its equals' group, and each group's first owner.

    Groups are numbered in sorted order of their strings.
    """
    order, rank = suffix_array(texts)
    group = np.cumsum(common_prefixes(texts, order, rank) < STRING_BYTES) - 1
    begins = counts_to_offsets(counts + STRING_BYTES - 1)[:-1]
    places = ragged_take(begins, counts)
    mine = group[rank[places]]
    _, mine = np.unique(mine, return_inverse=True)
    first = np.full(mine.max(initial=-1) + 1, _LAST_ID)
    np.minimum.at(first, mine, np.repeat(owners, counts))
    return places, mine, first


def _first_owners(texts: np.ndarray, counts: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """The smallest owner of each string of the segments, string by string."""
    lengths = counts + STRING_BYTES - 1
    offsets = counts_to_offsets(lengths)
    parts, first = [], 0
    while first < len(counts):
        last = int(np.searchsorted(offsets, offsets[first] + MAX_BYTES, "right")) - 1
        own = texts[offsets[first]: offsets[last]]
        places, group, smallest = _equal_strings(own, counts[first:last], owners[first:last])
        parts.append([own, places, group, smallest])
        first = last
    if len(parts) > 1:
        strings = []
        for own, places, group, _ in parts:
            one = places[np.unique(group, return_index=True)[1]]
            cut = np.lib.stride_tricks.sliding_window_view(own, STRING_BYTES)[one]
            # The byte behind keeps numpy from dropping zero bytes at the end.
            strings.append(np.column_stack([cut, np.ones(len(cut), np.uint8)]).view(f"S{STRING_BYTES + 1}")[:, 0])
        found = [p[3].copy() for p in parts]
        for i, mine in enumerate(strings):
            for j, other in enumerate(strings):
                if i != j:
                    at = np.minimum(np.searchsorted(other, mine), len(other) - 1)
                    found[i] = np.where(other[at] == mine, np.minimum(found[i], parts[j][3][at]), found[i])
        for part, smallest in zip(parts, found, strict=True):
            part[3] = smallest
    return np.concatenate([np.zeros(0, np.int64), *(p[3][p[2]] for p in parts)])


def _strings_seen_before(table: pa.Table) -> pa.Table:
    """For each shard, which strings of its segments a smaller id in any shard has."""
    counts, rows = _joined(table["counts"], "u1")
    counts, owners = counts.astype(np.int64), _joined(table["owners"], "<i8")[0]
    places = _joined(table["places"], "<u4")[0]
    offsets = counts_to_offsets(counts + STRING_BYTES - 1)
    sizes = np.diff(offsets[np.searchsorted(rows, np.arange(table.num_rows + 1))])
    texts = np.frombuffer(b"".join(pa.decompress(packed.as_py(), int(size), "zstd", asbytes=True)
                                   for packed, size in zip(table["texts"], sizes, strict=True)), np.uint8)
    hashes = SpanHasher(texts, fold=False).spans(offsets[:-1], offsets[1:])
    # Equal segments of several shards are sorted as one, with the smallest owner.
    order = np.lexsort((owners, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    leaders = order[new]
    leader = np.zeros(len(order), np.int64)
    leader[order] = np.cumsum(new) - 1
    sizes = offsets[leaders + 1] - offsets[leaders]
    smallest = _first_owners(texts[ragged_take(offsets[leaders], sizes)], counts[leaders], owners[leaders])
    begins = counts_to_offsets(counts[leaders])[:-1]
    seen = smallest[ragged_take(begins[leader], counts)] < np.repeat(owners, counts)
    bits = seen.astype(np.int64) << (ragged_take(np.zeros(len(counts), np.int64), counts))
    masks = np.add.reduceat(bits, counts_to_offsets(counts)[:-1])
    shards = table["shard"].to_numpy()
    ends = np.searchsorted(rows, np.arange(len(shards) + 1))
    result = []
    for shard, a, b in zip(shards, ends[:-1], ends[1:], strict=True):
        hit = np.flatnonzero(masks[a:b]) + a
        if len(hit):
            result.append((int(shard), np.column_stack([places[hit], masks[hit]]).astype("<u4").tobytes()))
    return _binaries(result, ["shard", "hits"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text without the bytes that repeat a string of STRING_BYTES bytes of a document with a smaller id.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the
    remaining bytes, which may cut a character), one row for each input row.
    Strings are judged on the texts as given and never cross documents.  Null
    texts count as empty.  Rows that share an id don't repeat each other; a null
    id counts as larger than all others.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length(docs[text_col])), F.lit(0))).first()[0]
    shards = 1 + size // SHARD_BYTES
    texts = docs.select(F.pmod(F.xxhash64(docs[id_col]), F.lit(shards)).alias("shard"), docs[id_col].cast("long").alias("doc_id"),
                        F.coalesce(docs[text_col], F.lit("")).cast("binary").alias("text"))
    by_shard = texts.groupBy("shard")

    def list_anchors(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        anchors = np.unique(_Shard(table).anchors)
        return _binaries([(bucket, shard, anchors[part].tobytes()) for bucket, part in _dealt(anchors, shards)], ["bucket", "shard", "anchors"])

    anchors = by_shard.applyInArrow(list_anchors, "bucket long, shard long, anchors binary")
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, "shard long, anchors binary")

    def send_segments(own: pa.Table, others: pa.Table) -> pa.Table:
        shard = _Shard(own)
        first = np.flatnonzero(shard.leaders() == np.arange(len(shard.starts)))
        anchors, several = np.unique(shard.anchors[first], return_counts=True)
        known = np.unique(np.concatenate([_joined(others["anchors"], "<u8")[0], anchors[several > 1]]))
        at = np.minimum(np.searchsorted(known, shard.anchors[first]), max(len(known) - 1, 0))
        sent = first[known[at] == shard.anchors[first]] if len(known) else first[:0]
        rows = []
        for bucket, part in _dealt(shard.anchors[sent], shards):
            mine = sent[part]
            starts, counts = shard.starts[mine], shard.counts[mine]
            rows.append((bucket, own["shard"][0].as_py(), starts.astype("<u4").tobytes(), counts.astype("u1").tobytes(),
                         shard.owners[mine].astype("<i8").tobytes(), pa.compress(shard.data[ragged_take(starts, counts + STRING_BYTES - 1)].tobytes(), "zstd", asbytes=True)))
        return _binaries(rows, ["bucket", "shard", "places", "counts", "owners", "texts"])

    segments = by_shard.cogroup(shared.groupBy("shard")).applyInArrow(
        send_segments, "bucket long, shard long, places binary, counts binary, owners binary, texts binary")
    seen = segments.groupBy("bucket").applyInArrow(_strings_seen_before, "shard long, hits binary")

    def cut(own: pa.Table, found: pa.Table) -> pa.Table:
        shard = _Shard(own)
        n = len(shard.data)
        starts = np.zeros(n + 1, bool)
        leader = shard.leaders()
        repeated = shard.owners > shard.owners[leader]
        starts[ragged_take(shard.starts[repeated], shard.counts[repeated])] = True
        hits = _joined(found["hits"], "<u4")[0].reshape(-1, 2).astype(np.int64)
        seen = np.zeros(len(shard.starts), np.int64)
        seen[np.searchsorted(shard.starts, hits[:, 0])] = hits[:, 1]
        seen = seen[leader]  # a document may hold the same segment again
        for bit in range(_REACH):
            starts[shard.starts[(seen >> bit) & 1 == 1] + bit] = True
        running = np.cumsum(starts[:n])
        removed = running > np.concatenate([np.zeros(min(STRING_BYTES, n), np.int64), running[:-STRING_BYTES]])
        begins = removed & ~np.append(False, removed[:-1])[:n]
        edges = shard.offsets[:-1][np.diff(shard.offsets) > 0]
        begins[edges] = removed[edges]
        total, spans = np.append(0, np.cumsum(removed)), np.append(0, np.cumsum(begins))
        left = shard.data[~removed].tobytes()
        kept = shard.offsets - total[shard.offsets]
        return pa.table([own["doc_id"].take(pa.array(shard.rows)), pa.array(np.diff(shard.offsets)), pa.array(np.diff(total[shard.offsets])),
                         pa.array(np.diff(spans[shard.offsets])), pa.array([left[a:b] for a, b in zip(kept[:-1], kept[1:], strict=True)], pa.binary())],
                        ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return by_shard.cogroup(seen.groupBy("shard")).applyInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
