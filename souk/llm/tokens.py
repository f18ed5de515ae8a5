"""Token ids and token counts of texts.

A byte-pair tokenizer that drops white space treats each run of other
characters ("chunk") by itself, so a text's tokens are its chunks' tokens in
order.  Corpora repeat their chunks a great deal: each task keeps a bounded
table of the chunks it has met and works out only new ones.  The table outlives
its task, so it is made of flat arrays that take little memory.

Null texts count as empty and have no tokens.  Texts of any length are handled
whole, without truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache
from itertools import compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from souk.llm.ragged import SpanHasher, TextWork, counts_to_offsets, per_text, ragged_take, text_bytes

# Chunks that a Python worker remembers at once; it starts afresh beyond that.
KNOWN_CHUNKS = 1 << 19
_NEVER = np.int64(1) << 40

# A pre-token never goes on from an ASCII letter to one of these marks or back,
# so a chunk may also end there: "word", "word," and "word." then share one
# entry.  Apostrophes (in "'s") and the marks of special strings are left out.
_SIDE = np.zeros(256, np.int8)
_SIDE[list(range(65, 91)) + list(range(97, 123))] = 1
_SIDE[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = -1
_LATIN_WORD = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+").fullmatch
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


class ChunkNumbers:
    """Numbers different chunks in the order in which they are added.

    A chunk is found by its hash and then compared byte by byte.  Of chunks with
    the same hash only one is found; the others get a new number each time.
    """

    def __init__(self) -> None:
        self._hashes, self._rows = np.zeros(0, np.uint64), np.zeros(0, np.uint32)  # by hash
        self._bytes, self._ends = array("B"), array("q", [0])  # by number

    def __len__(self) -> int:
        return len(self._ends) - 1

    def find_or_add(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each of some different chunks, and which of them are new."""
        hashes = SpanHasher(data, fold=False).spans(offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        places = np.searchsorted(self._hashes, hashes[order])
        rows = np.full(len(hashes), -1, np.int64)
        hit = np.flatnonzero(np.append(self._hashes, np.uint64(0))[places] == hashes[order])
        hit = hit[places[hit] < len(self._hashes)]
        rows[order[hit]] = self._rows[places[hit]]
        met = np.flatnonzero(rows >= 0)
        rows[met[~self._same(rows[met], data, offsets[met], offsets[met + 1])]] = -1
        new = np.flatnonzero(rows < 0)
        if len(new):
            added = (rows < 0)[order]
            rows[new] = np.arange(len(self), len(self) + len(new))
            lengths = offsets[new + 1] - offsets[new]
            self._ends.frombytes((self._ends[-1] + np.cumsum(lengths)).tobytes())
            self._bytes.frombytes(data[ragged_take(offsets[new], lengths)].tobytes())
            self._hashes = np.insert(self._hashes, places[added], hashes[order[added]])
            self._rows = np.insert(self._rows, places[added], rows[order[added]])
        return rows, new

    def _same(self, rows: np.ndarray, data: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Whether each known chunk has the bytes of its span."""
        ends = np.frombuffer(self._ends, np.int64)
        same = ends[rows + 1] - ends[rows] == stop - start
        lengths = np.where(same, stop - start, 0)
        differs = np.frombuffer(self._bytes, np.uint8)[ragged_take(ends[rows], lengths)] != data[ragged_take(start, lengths)]
        same[np.repeat(np.arange(len(rows)), lengths)[differs]] = False
        return same


class ChunkTable:
    """Numbers the chunks of texts; ``learn`` sees each new one once."""

    def __init__(self, tokenizer_json: str):
        self._numbers = ChunkNumbers()
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]

    def learn(self, chunks: list[bytes]) -> None:
        raise NotImplementedError

    def forget(self) -> None:
        raise NotImplementedError

    def numbers(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each chunk, and where each text's chunks begin."""
        if len(self._numbers) > KNOWN_CHUNKS:
            self._numbers = ChunkNumbers()
            self.forget()
        side = _SIDE[data]
        cuts = np.flatnonzero(side[1:] * side[:-1] < 0) + 1
        offsets = offsets + np.searchsorted(cuts, offsets)
        plain = np.insert(data, cuts, 32).tobytes()
        whole = plain.translate(_LOWER)  # the tokenizer lower-cases, but finds special strings first
        if any(mark.lower().encode() in whole for mark in self._special):
            whole = plain
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(whole)])
        found = pc.ascii_split_whitespace(texts)
        different = found.flatten().dictionary_encode()
        rows, new = self._numbers.find_or_add(*text_bytes(different.dictionary))
        if len(new):
            unknown = different.dictionary.take(pa.array(new)).cast(pa.large_binary())
            self.learn(unknown.to_numpy(zero_copy_only=False).tolist())
        return rows[different.indices.to_numpy()], found.offsets.to_numpy().astype(np.int64)


class TokenIds(ChunkTable):
    """Token ids of many texts at once, as the tokenizer gives them for each chunk."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        suffix = model.get("end_of_word_suffix")
        # Lower-case ASCII words need no more than the merges.
        self._word_tokenizer = Tokenizer.from_str(json.dumps(json.loads(tokenizer_json) | {"normalizer": None, "padding": None, "truncation": None}))
        self._word_tokenizer.pre_tokenizer = WhitespaceSplit()
        self._ends_word = np.zeros(max(model["vocab"].values()) + 1 + len(self._special), bool)
        if suffix:
            self._ends_word[[i for piece, i in model["vocab"].items() if piece.endswith(suffix)]] = True
        self.forget()

    def forget(self) -> None:
        self._ids, self._lengths, self._starts = array("I"), array("q"), array("q")

    def learn(self, chunks: list[bytes]) -> None:
        """Words go through the tokenizer in one text, cut again at the ids that end a word."""
        texts = [c.decode("utf-8", "replace") for c in chunks]
        starts, lengths = np.zeros(len(chunks), np.int64), np.zeros(len(chunks), np.int64)
        # Letters only: one pre-token each.
        plain = np.array([c.isalpha() for c in chunks]) & self._ends_word.any()
        accented = np.array([_LATIN_WORD(t) is not None for t in texts]) & self._ends_word.any() & ~plain
        for tokenizer, words in ((self._word_tokenizer, plain), (self._tokenizer, accented)):
            if words.any():
                joined = " ".join(compress(texts, words.tolist())).lower()
                ids = np.array(tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
                ends = np.flatnonzero(self._ends_word[ids]) + 1
                lengths[words] = np.diff(ends, prepend=0)
                starts[words] = len(self._ids) + ends - lengths[words]
                self._ids.frombytes(ids.tobytes())
        others = np.flatnonzero(~(plain | accented)).tolist()
        for i, found in zip(others, self._tokenizer.encode_batch_fast([texts[i] for i in others], add_special_tokens=False), strict=True):
            starts[i], lengths[i] = len(self._ids), len(found.ids)
            self._ids.extend(found.ids)
        self._starts.frombytes(starts.tobytes())
        self._lengths.frombytes(lengths.tobytes())

    def encode(self, data: np.ndarray, offsets: np.ndarray, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's ids begin; ``end_id`` closes each text."""
        rows, chunk_offsets = self.numbers(data, offsets)
        if not len(rows):
            ids, ends = np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        else:
            lengths = np.frombuffer(self._lengths, np.int64)[rows]
            ids = np.frombuffer(self._ids or array("I", [0]), np.uint32)[ragged_take(np.frombuffer(self._starts, np.int64)[rows], lengths)]
            ends = counts_to_offsets(lengths)[chunk_offsets]
        if end_id is not None:
            ids = np.insert(ids, ends[1:], np.uint32(end_id))
            ends = ends + np.arange(len(ends))
        return ids, ends


class MergeCounts(ChunkTable):
    """Token counts by applying the tokenizer's merges to many pre-tokens at once.

    The symbols of all pre-tokens of a batch lie end to end in one array.  In
    each round every pre-token merges all places of its lowest-ranked pair; a
    pre-token without a mergeable pair is done.  What is left are its tokens.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        model = json.loads(tokenizer_json)["model"]
        self._vocab = model["vocab"]
        self._suffix = model.get("end_of_word_suffix") or ""
        self._width = len(self._vocab) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([self._vocab[a] * self._width + self._vocab[b] for a, b in merges], np.int64)
        made = np.array([self._vocab[a + b] for a, b in merges], np.int64)
        self._pairs, first = np.unique(pairs, return_index=True)
        self._ranks, self._made = first.astype(np.int64), made[first]
        self._by_rank = made
        self._letters, self._last_letters = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for byte in range(97, 123):
            self._letters[byte] = self._vocab[chr(byte)]
            self._last_letters[byte] = self._vocab[chr(byte) + self._suffix]
        self.forget()

    def forget(self) -> None:
        self._counts = array("q")

    def _pre_tokens(self, chunk: str) -> tuple[int, list[str]]:
        """Special strings in a chunk, and the pre-tokens around them."""
        parts, special = [chunk], 0
        for mark in self._special:
            if mark in chunk:
                pieces = [p.split(mark) for p in parts]
                special += sum(len(p) - 1 for p in pieces)
                parts = [x for p in pieces for x in p]
        normalize = self._tokenizer.normalizer.normalize_str
        return special, [t for p in parts if p for t, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalize(p))]

    def learn(self, chunks: list[bytes]) -> None:
        counts = np.zeros(len(chunks), np.int64)
        words = np.array([c.isalpha() for c in chunks])  # ASCII letters only: one pre-token, a symbol for each byte
        joined = np.frombuffer(b"".join([c for c in chunks if c.isalpha()]).translate(_LOWER), np.uint8)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))[words]
        symbols = self._letters[joined]
        if len(lengths):
            ends = np.cumsum(lengths) - 1
            symbols[ends] = self._last_letters[joined[ends]]
            counts[words] = self.merged_lengths(symbols, lengths)
        owners, symbols, lengths = [], [], []
        for i in np.flatnonzero(~words).tolist():
            counts[i], found = self._pre_tokens(chunks[i].decode("utf-8", "replace"))
            for token in found:
                owners.append(i)
                lengths.append(len(token))
                symbols += [self._vocab[c] for c in token[:-1]]
                symbols.append(self._vocab[token[-1] + self._suffix])
        if owners:
            np.add.at(counts, owners, self.merged_lengths(np.array(symbols, np.int64), np.array(lengths, np.int64)))
        self._counts.extend(counts.tolist())

    def merged_lengths(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """How many symbols each sequence has after all its merges."""
        done = np.zeros(len(lengths), np.int64)
        active = np.arange(len(lengths))
        while len(active):
            offsets = counts_to_offsets(lengths)
            keys = symbols[:-1] * self._width + symbols[1:]
            at = np.minimum(np.searchsorted(self._pairs, keys), len(self._pairs) - 1)
            ranks = np.append(np.where(self._pairs[at] == keys, self._ranks[at], _NEVER), _NEVER)
            ranks[offsets[1:] - 1] = _NEVER  # the last symbol has no right neighbour
            lowest = np.minimum.reduceat(ranks, offsets[:-1])
            open_ = lowest < _NEVER
            done[active[~open_]] = lengths[~open_]
            kept = np.repeat(open_, lengths)
            symbols, ranks = symbols[kept], ranks[kept]
            active, lengths, lowest = active[open_], lengths[open_], lowest[open_]
            if not len(active):
                break
            hit = ranks == np.repeat(lowest, lengths)
            # In a run such as "a a a" the pairs overlap: take every other one.
            place = np.arange(len(hit))
            run_start = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), place, 0))
            hit &= (place - run_start) % 2 == 0
            symbols[hit] = self._by_rank[ranks[hit]]
            gone = np.append(False, hit[:-1])
            lengths = lengths - np.add.reduceat(gone.astype(np.int64), counts_to_offsets(lengths)[:-1])
            symbols = symbols[~gone]
        return done

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        rows, chunk_offsets = self.numbers(data, offsets)
        found = np.frombuffer(self._counts, np.int64)[rows] if len(rows) else np.zeros(0, np.int64)
        return np.diff(counts_to_offsets(found)[chunk_offsets])


def read_tokenizer(path: str) -> str:
    """The tokenizer file's text, which is sent to the tasks with their code."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=2)
def worker_table(kind: type[ChunkTable], tokenizer_json: str) -> ChunkTable:
    """The table of this Python worker, which later tasks of the worker go on using."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each task its core
    return kind(tokenizer_json)


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 2048,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Bytes and tokens of each text, and whether it has more than ``limit`` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit; one row for each input row,
    repeated rows and null ids included.
    """
    settings = read_tokenizer(tokenizer_path)

    def make_work() -> TextWork:
        table = worker_table(MergeCounts, settings)
        return lambda data, offsets: {"n_bytes": np.diff(offsets), "n_tokens": table.count(data, offsets)}

    found = per_text(docs, docs[id_col], docs[text_col], "doc_id long, n_bytes long, n_tokens long", make_work)
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
