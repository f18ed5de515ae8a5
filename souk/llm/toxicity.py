"""Scoring toxicity with a small convolutional network over words.

A word's embedding is the sum of the vectors that the hashes of the word and of
its first letters point to, so that inflected forms of one stem lie close.
Filters over one, two and three words slide along the text, the strongest
response of each filter is kept, and a logistic unit weighs them.  The vectors
start from how much more often a hash occurs in toxic texts, then everything is
trained together in numpy.

The response that separates toxic from other texts differs between languages.
The text's own accented letters tell which language's threshold to apply; the
scores are shifted so that each threshold lies at one half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.labelled import Adam, examples, held_out, logistic
from souk.llm.ragged import PLAIN_WORD, SpanHasher, TextWork, counts_to_offsets, joined_bounds, per_text, slice_by_slice, word_spans

EXAMPLES = 6000
PREDICT_FROM = 0.5
PREFIX_BYTES = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS = 4
_SLOTS = 1 << 16  # besides slot 0, the empty place
_SIZE = 6
_EPOCHS = 3
_BATCH = 256
_PAD = WIDTHS[-1] - 1

# Accented letters that are common in one language: German, Spanish, French.
_ACCENTS = np.zeros(256, np.int64)
for _language, _letters in enumerate(("äöüß", "ñíóáú", "èêçàùâ"), 1):
    _ACCENTS[[x.encode()[1] for x in _letters]] = _language
LANGUAGES = 4


def language_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """0 for texts with few accented letters, else the language whose letters prevail."""
    marked = np.flatnonzero(data[:-1] == 0xC3) + 1  # the first byte of these letters in UTF-8
    owner = np.searchsorted(offsets, marked, "right") - 1
    counts = np.bincount(owner * LANGUAGES + _ACCENTS[data[marked]], minlength=(len(offsets) - 1) * LANGUAGES).reshape(-1, LANGUAGES)
    counts[:, 0] = np.diff(offsets) // 400
    return counts.argmax(1)


def word_slots(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table slots of each word and of its beginnings, and where each text's words begin.

    Each text ends with empty places (slot 0), so that no filter reaches into the next.
    """
    start, stop, owner = word_spans(data, offsets, PLAIN_WORD)
    hasher = SpanHasher(data)
    parts = [hasher.spans(start, stop)] + [hasher.spans(start, np.minimum(stop, start + n)) + np.uint64(n) for n in PREFIX_BYTES]
    found = np.stack([1 + (p & np.uint64(_SLOTS - 1)).astype(np.int32) for p in parts], 1)
    bounds = counts_to_offsets(np.bincount(owner, minlength=len(offsets) - 1) + _PAD)
    slots = np.zeros((bounds[-1], len(parts)), np.int32)
    slots[np.arange(len(owner)) + owner * _PAD] = found
    return slots, bounds


@dataclass
class WordNetwork:
    """Embeddings, filters of each width, the output unit and the threshold of each language."""

    table: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    thresholds: np.ndarray

    def responses(self, slots: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The responses of all filters at all places, and the embeddings."""
        words = np.zeros((len(slots) + _PAD, _SIZE), np.float32)
        for column in slots.T:
            words[: len(slots)] += np.take(self.table, column, 0)
        answers = np.zeros((len(slots), len(self.filters) * FILTERS), np.float32)
        for k in range(_PAD + 1):  # a filter's k-th word lies k places on
            wide = [n for n, f in enumerate(self.filters) if len(f) > k]
            answers[:, wide[0] * FILTERS:] += words[k: k + len(slots)] @ np.concatenate([self.filters[n][k] for n in wide], 1)
        return answers, words

    def odds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        slots, bounds = word_slots(data, offsets)
        strongest = np.maximum(np.maximum.reduceat(self.responses(slots, bounds)[0], bounds[:-1]), 0)
        return strongest @ self.output[:-1] + self.output[-1]

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return logistic((self.odds(data, offsets) - self.thresholds[language_of(data, offsets)]).astype(np.float64))


def _first_table(slots: np.ndarray, bounds: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Small random vectors whose first number tells how much more often a slot occurs in toxic texts."""
    size, share = _SLOTS + 1, labels.mean()
    uses, bad = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for label, start, stop in zip(labels, bounds, bounds[1:], strict=False):
        seen = np.unique(slots[start: stop])
        uses[seen] += 1
        bad[seen] += label
    table = random.normal(0, 0.02, (size, _SIZE)).astype(np.float32)
    table[:, 0] = np.log((bad + 10 * share) / (uses * share + 10 * share))
    table[0] = 0
    return table


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> WordNetwork:
    """Fit the network with stochastic gradient steps over batches of texts."""
    random = np.random.default_rng(7)
    if not len(labels):  # nothing to learn from: every text scores alike
        data, offsets, labels = np.zeros(0, np.uint8), np.zeros(2, np.int64), np.zeros(1, np.int64)
    parts, bounds = zip(*slice_by_slice(word_slots, data, offsets), strict=True)
    slots, bounds = np.concatenate(parts), joined_bounds(bounds)
    del parts
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    filters = [random.normal(0, 0.1, (w, _SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for f in filters:
        f[:, 0] = np.abs(f[:, 0]) + np.float32(0.7 / len(f))
    output = np.full(len(WIDTHS) * FILTERS + 1, 0.1, np.float32)
    output[-1] = np.log(share / (1 - share))
    table = np.zeros((_SLOTS + 1, _SIZE), np.float32)
    network = WordNetwork(table, filters, output, np.zeros(LANGUAGES, np.float32))
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        return network
    network.table = table = _first_table(slots, bounds, labels, random)
    steps = Adam([*filters, output], 0.02)
    for _ in range(_EPOCHS):
        order = random.permutation(len(labels))
        for at in range(0, len(order), _BATCH):
            own = np.sort(order[at: at + _BATCH])
            counts = np.diff(bounds)[own]
            edges = counts_to_offsets(counts)
            part = slots[np.arange(edges[-1]) + np.repeat(bounds[:-1][own] - edges[:-1], counts)]
            answer, words = network.responses(part, edges)
            strongest = np.maximum.reduceat(answer, edges[:-1])
            pooled = np.maximum(strongest, 0)
            miss = (logistic(pooled @ output[:-1] + output[-1]) - labels[own]).astype(np.float32) / len(own)
            back = miss[:, None] * output[:-1] * (strongest > 0)
            # Each filter learns only at the place of its strongest response.
            column = np.arange(answer.shape[1])
            places = np.stack([edges[i] + answer[edges[i]: edges[i + 1]].argmax(0) for i in range(len(own))])
            gradients = [np.zeros_like(f) for f in filters]
            for n, f in enumerate(filters):
                mine = column[n * FILTERS: (n + 1) * FILTERS]
                for k in range(len(f)):
                    here = np.minimum(places[:, mine] + k, len(words) - 1)
                    gradients[n][k] = np.einsum("dfs,df->sf", words[here], back[:, mine])
                    inside = here < len(part)
                    moved = back[:, mine][..., None] * f[k].T[None]
                    for column_of_slots in part.T:
                        np.add.at(table, column_of_slots[here[inside]], -0.5 * moved[inside])
            table[0] = 0
            steps.step([*gradients, np.append(pooled.T @ miss, miss.sum())])
    odds = np.concatenate(slice_by_slice(network.odds, data, offsets))
    language = np.concatenate(slice_by_slice(language_of, data, offsets))
    for k in range(LANGUAGES):
        mine = language == k
        network.thresholds[k] = _best_threshold(odds[mine], labels[mine]) if labels[mine].sum() >= 5 else _best_threshold(odds, labels)
    return network


def _best_threshold(odds: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the gap at which the balance of precision and recall (F1) is best."""
    order = np.argsort(-odds, kind="stable")
    hits = np.cumsum(labels[order])
    best = int(np.argmax(2 * hits / (np.arange(1, len(odds) + 1) + labels.sum())))
    return float((odds[order][best] + odds[order][min(best + 1, len(odds) - 1)]) / 2)


def toxicity_scores(docs: DataFrame, labels: DataFrame, max_examples: int = EXAMPLES,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is toxic.

    Trains on at most ``max_examples`` labelled documents and scores every whole
    text.  Returns doc_id, held_out, score and predicted, one row for each input
    row; null texts count as empty and get a score like any other.
    """
    network = train(*examples(docs, labels, "toxic", max_examples, id_col, text_col))

    def make_work() -> TextWork:
        return lambda data, offsets: {"score": network.scores(data, offsets)}

    scored = per_text(docs, docs[id_col], docs[text_col], "doc_id long, score double", make_work)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))
