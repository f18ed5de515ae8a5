"""Compressed files of token ids, in document order.

The ids of many whole documents form one segment, a row of a Parquet table.  A
segment is cut into blocks of equal length.  Each block is a range coder's
output and starts from a fresh model, so that it can be read alone, and has a
checksum of its ids.

The model mixes three views of the next id: what followed the last two ids, what
followed the last id, and how often each id occurs in the segment.  How well the
first two do in the segment says how much of the code range they get, apart for
each state of their recent success; the rest is shared out by the counts.  Both
are stored with the segment.

All blocks of a segment advance together, one id at a time, as numpy arrays.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from souk.llm.ragged import counts_to_offsets, slices, text_bytes
from souk.llm.tokens import TokenIds, read_tokenizer, worker_table

BLOCK_IDS = 2048
SEGMENT_IDS = 1 << 22
_SLOTS = 2048  # of a block's tables of what followed a context
_SHARE_BITS = 8  # the code range is dealt to the views in 256ths
_STATES = 64  # of the views: were they right the last three times, how often was this context right, do they agree
_U = np.uint64
_WORD, _LOW31 = _U(32), _U((1 << 31) - 1)


class _Model:
    """The ids of a segment, and each one's share of the code range.

    An outcome is a state of the views, plus ``_STATES`` if what followed two ids is
    right, or twice that if only what followed one is.
    """

    def __init__(self, ids: np.ndarray, counts: np.ndarray, views: np.ndarray):
        self.ids, self._counts, self._views = ids, counts, views
        self.bits = max(18, len(ids).bit_length() + 1)
        # Every id has one unit, and the others are dealt out by the counts.
        room = (1 << self.bits) - len(ids)
        starts = np.arange(len(ids) + 1) + counts_to_offsets(counts) * room // counts.sum()
        self.shares = np.diff(starts)
        # The number after the last id stands for any id that a view gives: it has all of the view's part.
        self._starts = np.append(starts[:-1] << 32 | self.shares, 1 << self.bits)  # with the sizes in the lower half
        two, one = views.astype(np.int64)
        self.two_end, self.one_end = two, two + one
        parts = np.concatenate([self.one_end, np.zeros(_STATES, np.int64), two]) << self.bits
        self._parts = parts << 9 | np.concatenate([(1 << _SHARE_BITS) - self.one_end, two, one])

    @classmethod
    def fit(cls, ids: np.ndarray, counts: np.ndarray, outcomes: np.ndarray) -> _Model:
        other, *right = outcomes.reshape(3, _STATES)
        rates = np.array(right) * ((1 << _SHARE_BITS) - 3) // np.maximum(other + sum(right), 1)
        return cls(ids, counts, (rates + 1).astype(np.uint8))

    def pack(self) -> bytes:
        numbers = np.concatenate([np.diff(self.ids, prepend=0), self._counts]).astype("<u4")
        return zlib.compress(self._views.tobytes() + numbers.tobytes())

    @classmethod
    def unpack(cls, packed: bytes) -> _Model:
        data = zlib.decompress(packed)
        steps, counts = np.frombuffer(data, "<u4", offset=2 * _STATES).astype(np.int64).reshape(2, -1)
        return cls(np.cumsum(steps), counts, np.frombuffer(data, np.uint8, 2 * _STATES).reshape(2, -1))

    def part(self, outcome: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where an id's part of the code range starts, and its size."""
        part, own = self._parts.take(outcome, mode="clip"), self._starts.take(number, mode="clip")
        factor = part & 511
        return ((part >> 9) + (own >> 32) * factor).view(_U), ((own & 0xFFFFFFFF) * factor).view(_U)


def _slot_after_two(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    return ((last * 0x9E3B + before * 0x85EB) >> 6) & (_SLOTS - 1)


def _held(slots: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Places in the order of their slots, their ids, the id that the slot held there (else 0), and whether it held one."""
    blocks, steps = ids.shape
    keys = np.sort((slots * steps + np.arange(steps)).astype(np.int32), axis=1)
    order = keys % steps + np.arange(0, blocks * steps, steps)[:, None]
    ids, slots = ids.take(order), keys // steps
    known, held = np.zeros(ids.shape, bool), np.zeros_like(ids)
    np.equal(slots[:, 1:], slots[:, :-1], out=known[:, 1:])
    np.multiply(ids[:, :-1], known[:, 1:], out=held[:, 1:])
    return order, ids, held, known


def _outcomes(ids: np.ndarray) -> np.ndarray:
    """The outcome of each id of some blocks, which are a row each."""
    last, before = np.zeros(ids.shape, np.int64), np.zeros(ids.shape, np.int64)
    last[:, 1:], before[:, 2:] = ids[:, :-1], ids[:, :-2]
    by_one, entry = np.empty_like(ids), np.empty_like(ids)
    order, _, held, _ = _held(last & (_SLOTS - 1), ids)
    by_one.reshape(-1)[order] = held
    order, now, held, known = _held(_slot_after_two(last, before), ids)
    right = (held == now) & known
    trust = known.astype(np.int32)
    trust[:, 1:] += right[:, :-1] & known[:, 1:]
    trust[:, 2:] += right[:, :-2] & right[:, 1:-1] & known[:, 2:]
    entry.reshape(-1)[order] = held * 4 + trust
    by_two = entry >> 2
    two, one = ids == by_two, ids == by_one
    followed = (two | one).view(np.uint8)
    found = (entry & 3).astype(np.uint8) * np.uint8(2) + (by_two == by_one)
    for ago in (1, 2, 3):
        found[:, ago:] += followed[:, :-ago] << np.uint8(ago + 2)
    return found + (followed * np.uint8(2) - two) * np.uint8(_STATES)


def encode_blocks(ids: np.ndarray) -> tuple[bytes, np.ndarray, bytes]:
    """The coded blocks one after another, the 32-bit words of each, and the packed model of the segment.

    A segment holds at most 4 million different ids.
    """
    counts = np.bincount(ids)  # as long as the vocabulary
    known = np.flatnonzero(counts)
    numbers = np.zeros(len(counts), np.int32)
    numbers[known] = np.arange(len(known))
    blocks, steps = -(-len(ids) // BLOCK_IDS), min(len(ids), BLOCK_IDS)
    table = np.zeros(blocks * BLOCK_IDS, np.int32)
    table[: len(ids)] = numbers[ids]
    table = table.reshape(blocks, BLOCK_IDS)
    # All ids are known here, so what the views say of each is found before the coding.
    outcomes, seen = np.empty((BLOCK_IDS, blocks), np.uint8), np.zeros(3 * _STATES, np.int64)
    for at in range(0, blocks, 16):
        found = _outcomes(table[at: at + 16])
        seen += np.bincount(found.reshape(-1), minlength=len(seen))
        table[at: at + 16][found >= _STATES] = len(known)
        outcomes[:, at: at + 16] = found.T
    table = np.ascontiguousarray(table.T)
    model = _Model.fit(known, counts[known], seen)
    shift, rows = _U(_SHARE_BITS + model.bits), np.arange(blocks)
    low, size = np.zeros(blocks, _U), np.full(blocks, 1 << 63, _U)
    owners, words = [], []
    for outcome, number in zip(outcomes[:steps], table, strict=False):
        start, share = model.part(outcome, number)
        size >>= shift
        low += start * size
        size *= share
        at = np.flatnonzero(size <= _LOW31)
        owners.append(at)
        words.append(low[at] >> _U(31))
        low[at] = (low[at] & _LOW31) << _WORD
        size[at] <<= _WORD
    owner = np.concatenate([*owners, rows, rows]).astype(np.min_scalar_type(blocks))
    order = np.argsort(owner, kind="stable")
    word = np.concatenate([*words, low >> _U(31), (low & _LOW31) << _U(1)])[order]
    # A sum that ran over its 32 bits adds one to the word before.
    while len(over := np.flatnonzero(word >> _WORD)):
        word[over] &= _U((1 << 32) - 1)
        word[over - 1] += _U(1)
    return word.astype("<u4").tobytes(), np.bincount(owner, minlength=blocks), model.pack()


def decode_blocks(payload: bytes, sizes: np.ndarray, packed_model: bytes, n_ids: int) -> np.ndarray:
    """The ids of ``encode_blocks``."""
    model, blocks, steps = _Model.unpack(packed_model), len(sizes), min(n_ids, BLOCK_IDS)
    words = np.frombuffer(payload, "<u4").astype(_U)
    next_word = counts_to_offsets(sizes)[:-1] + 2
    shift, rows = _U(_SHARE_BITS + model.bits), np.arange(blocks)
    small = np.min_scalar_type(len(model.ids))
    by_place = np.repeat(np.arange(len(model.ids), dtype=small), model.shares)
    # What followed a context, slot by slot: all blocks use the frequent slots, which so lie close together.
    after_two, after_one = np.zeros(blocks * _SLOTS, np.int32), np.zeros(blocks * _SLOTS, small)
    last, before, lately = np.zeros(blocks, np.int64), np.zeros(blocks, np.int64), np.zeros(blocks, np.int32)
    # The code's distance from the lower bound, with one bit more than the bounds have.
    code, size = (words[next_word - 2] << _WORD) | words[next_word - 1], np.full(blocks, 1 << 63, _U)
    table = np.zeros((BLOCK_IDS, blocks), np.int32)
    for now in table[:steps]:
        slot_two, slot_one = _slot_after_two(last, before) * blocks + rows, (last & (_SLOTS - 1)) * blocks + rows
        entry, by_one = after_two.take(slot_two, mode="clip"), after_one.take(slot_one, mode="clip").astype(np.int32)
        by_two, trust = entry >> 2, entry & 3
        state = lately * 8 + trust * 2 + (by_two == by_one)
        size >>= shift
        place = ((code >> _U(1)) // size).view(np.int64)
        part, two_end, one_end = place >> model.bits, model.two_end.take(state, mode="clip"), model.one_end.take(state, mode="clip")
        by_count = ((place - (one_end << model.bits)) / ((1 << _SHARE_BITS) - one_end)).astype(np.int64)
        now[:] = np.where(part < two_end, by_two, np.where(part < one_end, by_one, by_place.take(by_count, mode="clip")))
        two, one = now == by_two, now == by_one
        followed = two | one
        start, share = model.part(state + (followed * np.int32(2) - two) * _STATES, np.where(followed, len(model.ids), now))
        after_two[slot_two] = now * 4 + np.minimum(trust * two + 1, 3)
        after_one[slot_one] = now
        before, last, lately = last, now.astype(np.int64), (lately * 2 + followed) & 7
        code -= (start * size) << _U(1)
        size *= share
        at = np.flatnonzero(size <= _LOW31)
        code[at] = (code[at] << _WORD) | words.take(next_word[at], mode="clip")
        size[at] <<= _WORD
        next_word[at] += 1
    return model.ids[table.T.reshape(-1)[:n_ids]].astype(np.uint32)


def _checksums(ids: np.ndarray) -> np.ndarray:
    return np.array([zlib.crc32(ids[at: at + BLOCK_IDS].astype("<u4")) for at in range(0, len(ids), BLOCK_IDS)], "<u4")


_FILE_SCHEMA = ("part int, ids_before long, n_ids long, doc_ids array<long>, doc_tokens array<long>, "
                "block_words binary, block_crc32 binary, id_counts binary, payload binary")


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all texts to ``path``, parts and segments in ascending order of document id.

    A null or empty text is its end id alone.  Null ids come first; repeated
    rows are written as often as they occur.
    """
    settings = read_tokenizer(tokenizer_path)
    names = [field.split()[0] for field in _FILE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part = worker_table(TokenIds, settings), TaskContext.get().partitionId()
        held, keys, counts, before = [], [], [], 0

        def segment() -> pa.RecordBatch:
            ids = np.concatenate(held)
            payload, sizes, id_counts = encode_blocks(ids)
            row = [part, before, len(ids), pa.concat_arrays(keys).to_pylist(), np.concatenate(counts).tolist(),
                   sizes.astype("<u4").tobytes(), _checksums(ids).tobytes(), id_counts, payload]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 4]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                ids, ends = table.encode(data[offsets[first]: offsets[last]], offsets[first: last + 1] - offsets[first], end_id)
                held.append(ids)
                keys.append(batch.column(0).slice(first, last - first))
                counts.append(np.diff(ends))
                if sum(map(len, held)) >= SEGMENT_IDS:
                    yield segment()
                    before += sum(map(len, held))
                    held, keys, counts = [], [], []
        if held:
            yield segment()

    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _FILE_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of ``write_token_files``: doc_id, start, n_tokens, ids_crc32 and the ids.

    ``start`` counts the ids of all documents before.  A block whose ids don't
    match their checksum raises an error.
    """
    stored = spark.read.schema(_FILE_SCHEMA).parquet(path)
    # One row for each part, so its size follows the number of partitions only.
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    segments = stored.join(F.broadcast(starts), "part").select(
        (F.col("part_start") + F.col("ids_before")).alias("start"), "n_ids", "doc_ids", "doc_tokens", "block_words", "block_crc32", "id_counts", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, n_ids, keys, tokens, words, sums, id_counts, payload in zip(*(c for c in batch.columns), strict=True):
                ids = decode_blocks(payload.as_py(), np.frombuffer(words.as_py(), "<u4").astype(np.int64), id_counts.as_py(), n_ids.as_py())
                if _checksums(ids).tobytes() != sums.as_py():
                    raise ValueError("a block of token ids is damaged: its checksum differs")
                counts = tokens.values.to_numpy()
                ends = counts_to_offsets(counts)
                own = [ids[a:b].astype("<u4") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
                for at in range(0, len(own), 1000):
                    some = slice(at, at + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [keys.values.slice(at, 1000), pa.array(start.as_py() + ends[:-1][some]), pa.array(counts[some]),
                         pa.array([zlib.crc32(x) for x in own[some]], pa.int64()), pa.array([x.tobytes() for x in own[some]], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    return segments.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
