"""Suffix arrays of byte strings in numpy, with the common prefixes of neighbours."""

from __future__ import annotations

import numpy as np

MAX_BYTES = (1 << 21) - 2  # two ranks and a place then fit into one 64-bit number
_BITS = np.uint64(21)
_MASK = np.uint64((1 << 21) - 1)
_FIRST_BYTES = 4
_LANES = 2048


def suffix_array(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of all suffixes in sorted order, and each place's rank there.

    Larsson and Sadakane's refinement: suffixes are sorted by their first bytes,
    then groups that are still equal are sorted by the rank of the suffix that
    begins where the compared part ends.  The compared length doubles each time,
    and groups of one take no further part.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"at most {MAX_BYTES} bytes fit into one suffix array")
    padded = np.zeros(n + _FIRST_BYTES, np.uint64)
    padded[:n] = data
    padded[:n] += np.uint64(1)  # 0 stands for the end, which comes before any byte
    keys = np.zeros(n, np.uint64)
    for k in range(_FIRST_BYTES):
        keys = (keys << np.uint64(9)) | padded[k: n + k]
    keys = np.sort((keys << _BITS) | np.arange(n).astype(np.uint64))
    order, values = (keys & _MASK).astype(np.int64), keys >> _BITS
    new_group = np.append(True, values[1:] != values[:-1])[:n]
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new_group, np.arange(n), 0))
    slots, done = np.arange(n), _FIRST_BYTES
    while True:
        edge = np.append(new_group, True)
        open_ = ~(edge[:-1] & edge[1:])
        slots, places = slots[open_], order[slots[open_]]
        if not len(slots):
            return order, rank
        after = places + done
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        keys = np.sort((rank[places].astype(np.uint64) << np.uint64(43)) | (following.astype(np.uint64) << _BITS) | places.astype(np.uint64))
        places, values = (keys & _MASK).astype(np.int64), keys >> _BITS
        order[slots] = places
        new_group = np.append(True, values[1:] != values[:-1])
        rank[places] = np.maximum.accumulate(np.where(new_group, slots, 0))
        done *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """How many bytes each suffix shares with the one before it in sorted order.

    Kasai's method: going one place on in the text loses at most one shared byte,
    so the comparison resumes where the last one ended.  The text is cut into
    lanes that advance together; eight bytes are compared at a time.
    """
    n = len(data)
    words = np.zeros(n + 16, np.uint8)
    words[:n] = data
    words = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(words, 8)).view("<u8")[:, 0]
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    found = np.zeros(n, np.int64)
    width = -(-n // _LANES)
    lanes = np.arange(0, n, max(width, 1))
    shared = np.zeros(len(lanes), np.int64)
    for step in range(width):
        here = lanes + step
        if here[-1] >= n:
            lanes, shared, here = lanes[:-1], shared[:-1], here[:-1]
            if not len(here):
                break
        other = before[here]
        shared = np.where(other < 0, 0, np.maximum(shared - 1, 0))
        active = np.flatnonzero(other >= 0)
        while len(active):
            a, b = here[active] + shared[active], other[active] + shared[active]
            inside = np.maximum(a, b) < n
            active, a, b = active[inside], a[inside], b[inside]
            differ = words[a] ^ words[b]
            lowest = differ & (~differ + np.uint64(1))
            equal = np.where(differ == 0, 8, (np.frexp(lowest.astype(np.float64))[1] - 1) >> 3)
            shared[active] += np.minimum(equal, n - np.maximum(a, b))
            active = active[equal == 8]
        found[rank[here]] = shared
    return found
