"""Text columns as flat numpy arrays, for work on many texts at once.

A column of texts arrives from Spark as Arrow record batches.  Its UTF-8 bytes
already lie end to end in one buffer, so the helpers here look at that buffer
without making a Python string of each text: words are runs of bytes of one
class, and a word's hash comes from a running sum over the buffer.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Texts are worked on in slices of about this many bytes, so that the
# temporary arrays (8 bytes for each byte of text) stay small and in cache.
SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 12

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def byte_class(chars: bytes) -> np.ndarray:
    """A table of 256 flags, true for the bytes in ``chars``."""
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


# Words between white space: anything but the space and the bytes 9 to 13.
SPACED_WORD = ~byte_class(b" \t\n\x0b\x0c\r")
# Words of letters and digits: ASCII letters, ASCII digits, all beyond ASCII.
PLAIN_WORD = byte_class(bytes(range(48, 58)) + bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)))

_FOLD = np.arange(256)
_FOLD[65:91] += 32  # A-Z count as a-z


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= _MIX[0]
    x ^= x >> np.uint64(27)
    x *= _MIX[1]
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUE = mix(_FOLD.astype(np.uint64) + np.uint64(1))
_EXACT_BYTE_VALUE = mix(np.arange(1, 257).astype(np.uint64))
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse.  Only tables as long as a slice are kept."""
    if len(_powers[0]) >= n:
        return _powers[0], _powers[1]
    size = max(n, SLICE_BYTES + (SLICE_BYTES >> 2))
    tables = []
    for base in (_BASE, _BASE_INVERSE):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps, out=steps))
    if size > n:
        _powers[:] = tables
    return tables[0], tables[1]


class SpanHasher:
    """Hashes of any spans of one byte array, each in constant time.

    Equal bytes give equal hashes wherever they stand.  ``fold`` makes A-Z
    count as a-z.
    """

    def __init__(self, data: np.ndarray, fold: bool = True):
        up, self._down = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((_BYTE_VALUE if fold else _EXACT_BYTE_VALUE)[data] * up[: len(data)], out=self._sums[1:])

    def spans(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of the ``size`` bytes from every place that has so many."""
        n = len(self._sums) - size
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:n]) * self._down[:n])


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and text index of each word; text i is data[offsets[i]:offsets[i + 1]]."""
    if not len(data):
        return (np.zeros(0, np.int64),) * 3
    flags = inside[data]
    first, last = flags.copy(), flags.copy()
    first[1:] &= ~flags[:-1]
    last[:-1] &= ~flags[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = flags[cuts]
    last[cuts - 1] = flags[cuts - 1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(offsets, start, "right") - 1


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def ragged_take(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs [start, start + length), one after another."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    if not len(column) or ends is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    flat = np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of at most SLICE_TEXTS whole texts with at most ``limit`` bytes, or of one longer text."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, first + SLICE_TEXTS, n)
        yield first, last
        first = last


def slice_by_slice(work: Callable[[np.ndarray, np.ndarray], object], data: np.ndarray, offsets: np.ndarray) -> list:
    """What ``work`` of (bytes, offsets) gives for each slice of the texts."""
    return [work(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a]) for a, b in slices(offsets)]


def joined_bounds(parts: list[np.ndarray]) -> np.ndarray:
    """The bounds of all groups, from the bounds of each slice's groups."""
    return counts_to_offsets(np.concatenate([np.zeros(0, np.int64), *map(np.diff, parts)]))


TextWork = Callable[[np.ndarray, np.ndarray], dict[str, object]]


def per_text(docs: DataFrame, key: Column, text: Column, schema: str, make_work: Callable[[], TextWork]) -> DataFrame:
    """One row for each text: its key and what ``work`` finds.

    ``make_work`` runs once in each task and returns the function of (bytes,
    offsets) that gives the columns after the key, as arrays with one value for
    each text.  ``schema`` names all columns; the first is the key.
    """
    names = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make_work()
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for first, last in slices(offsets):
                part = data[offsets[first]: offsets[last]]
                found = work(part, offsets[first: last + 1] - offsets[first])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), *(pa.array(found[n]) for n in names[1:])], names)

    return docs.select(key.alias(names[0]), F.coalesce(text.cast("string"), F.lit("")).alias("text")).mapInArrow(run, schema)
