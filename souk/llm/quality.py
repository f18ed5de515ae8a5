"""Scoring document quality with a conditional random field over lines.

Each line is good or bad.  Its features describe its own characters and words
and those of the lines before and after it, and the field learns how likely
neighbouring lines are to be of one kind.  The forward-backward algorithm gives
each line's probability of being good; their mean, weighted by length, is the
document's quality, which a logistic curve turns into the probability of the
label.  Documents advance together, one line at a time, as numpy arrays.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.labelled import Adam, examples, held_out, logistic
from souk.llm.ragged import PLAIN_WORD, SpanHasher, TextWork, joined_bounds, per_text, slice_by_slice, text_bytes, word_spans

EXAMPLES = 3000
PREDICT_FROM = 0.3
_STEPS = 60

# Kinds of bytes: upper case, lower case, digits, beyond ASCII, white space, sentence marks, other marks.
_KIND = np.full(256, 6, np.int64)
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 0, 1, 2, 3
_KIND[list(b" \t\r\n\x0b\x0c")] = 4
_KIND[list(b".,;:'\"?-()")] = 5


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The features and length of each line, and where each text's lines begin; an empty text is one empty line."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.concatenate([offsets[:-1], breaks[~np.isin(breaks, offsets)]])
    begins = np.repeat([True, False], [len(offsets) - 1, len(starts) - len(offsets) + 1])
    order = np.argsort(starts, kind="stable")
    starts, first = starts[order], np.flatnonzero(begins[order])
    lengths = np.diff(np.append(starts, len(data)))
    n = len(starts)
    line = np.repeat(np.arange(n), lengths)
    kinds = np.bincount(line * 7 + _KIND[data], minlength=n * 7).reshape(n, 7)
    start, stop, text = word_spans(data, offsets, PLAIN_WORD)
    owner = line[start] if len(start) else np.zeros(0, np.int64)
    hashes = SpanHasher(data).spans(start, stop)
    words = np.bincount(owner, minlength=n)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    repeats = np.bincount(owner[again], minlength=n)
    whole = SpanHasher(data).spans(starts, starts + lengths)
    same = np.append(False, whole[1:] == whole[:-1])
    same[first] = False
    size, uses = np.maximum(lengths, 1), np.maximum(words, 1)
    own = np.column_stack([kinds / size[:, None], np.log1p(lengths), repeats / uses, kinds[:, 6] / uses,
                           (kinds[:, :4].sum(1)) / uses / 10, np.log1p(words), same]).astype(np.float64)
    bounds = np.append(first, n)
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    before[bounds[:-1]], after[bounds[1:] - 1] = 0, 0
    return np.column_stack([own, before, after, np.ones(n)]), np.maximum(lengths, 1), bounds


def marginals(scores: np.ndarray, bounds: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected number of each pair of neighbouring kinds.

    ``scores`` is how much more a line's features speak for good than for bad.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    starts, counts = bounds[:-1][order], counts[order]
    alive = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), "left")  # texts with more than t lines
    forward, backward = np.zeros((len(scores), 2)), np.zeros((len(scores), 2))
    own = np.column_stack([np.zeros(len(scores)), scores])
    forward[starts] = own[starts]
    for t in range(1, len(alive)):
        at = starts[: alive[t]] + t
        last = forward[at - 1]
        step = np.logaddexp(last[:, :1] + links[0], last[:, 1:] + links[1]) + own[at]
        forward[at] = step - step.max(1, keepdims=True)
    for t in range(len(alive) - 1, 0, -1):
        at = starts[: alive[t]] + t
        after = backward[at] + own[at]
        step = np.logaddexp(after[:, :1] + links[:, 0], after[:, 1:] + links[:, 1])
        backward[at - 1] = step - step.max(1, keepdims=True)
    total = forward + backward
    good = logistic(total[:, 1] - total[:, 0])
    inner = np.ones(len(scores), bool)
    inner[bounds[:-1]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] + links + (own[at] + backward[at])[:, None, :]
    pairs = np.exp(pairs - pairs.max((1, 2), keepdims=True))
    return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineField:
    """A trained field and the curve from line quality to the document's score."""

    middle: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    links: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def quality(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The log odds of the length-weighted share of good lines."""
        features, lengths, bounds = line_features(data, offsets)
        good, _ = marginals((features - self.middle) / self.spread @ self.weights, bounds, self.links)
        share = np.add.reduceat(good * lengths, bounds[:-1]) / np.add.reduceat(lengths, bounds[:-1])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.quality(data, offsets) + self.shift)


def train(data: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> LineField:
    """Fit the field: every line of a text counts as what the text is labelled."""
    if len(set(labels.tolist())) < 2:  # nothing to tell apart
        n = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
        share = (labels.sum() + 1) / (len(labels) + 2)
        return LineField(np.zeros(n), np.ones(n), np.zeros(n), np.zeros((2, 2)), 0.0, float(np.log(share / (1 - share))))
    features, _, bounds = zip(*slice_by_slice(line_features, data, offsets), strict=True)
    features, bounds = np.concatenate(features), joined_bounds(bounds)
    middle, spread = features.mean(0), features.std(0) + 1e-6
    middle[-1], spread[-1] = 0, 1
    x, y = (features - middle) / spread, np.repeat(labels, np.diff(bounds))
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels, labels), np.diff(bounds) - 1)
    weights, links = np.zeros(x.shape[1]), np.zeros((2, 2))
    steps = Adam([weights, links], 0.1)
    for _ in range(_STEPS):
        good, pairs = marginals(x @ weights, bounds, links)
        steps.step([x.T @ (good - y) / len(x) + 1e-3 * weights, (pairs - seen) / len(x) + 1e-2 * links])
    field = LineField(middle, spread, weights, links)
    odds = np.concatenate(slice_by_slice(field.quality, data, offsets))
    curve = np.array([1.0, 0.0])
    steps = Adam([curve], 0.05)
    for _ in range(300):
        miss = logistic(curve[0] * odds + curve[1]) - labels
        steps.step([np.array([(miss * odds).mean() + 1e-3 * curve[0], miss.mean()])])
    field.slope, field.shift = float(curve[0]), float(curve[1])
    return field


def quality_scores(docs: DataFrame, labels: DataFrame, max_examples: int = EXAMPLES,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each document is of good quality.

    Trains on at most ``max_examples`` labelled documents and scores every whole
    text.  Returns doc_id, held_out, score and predicted, one row for each input
    row; null texts count as empty and get a score like any other.
    """
    field = train(*examples(docs, labels, "quality", max_examples, id_col, text_col))

    def make_work() -> TextWork:
        return lambda data, offsets: {"score": field.scores(data, offsets)}

    scored = per_text(docs, docs[id_col], docs[text_col], "doc_id long, score double", make_work)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= PREDICT_FROM).cast("int").alias("predicted"))


def drop_poor(docs: DataFrame, labels: DataFrame, max_examples: int = EXAMPLES,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without those whose score is below PREDICT_FROM.  All columns stay as they are.

    Each row is judged by its own text, so repeated rows stay or go together; a null
    text counts as empty.  An empty table stays empty.
    """
    field = train(*examples(docs, labels, "quality", max_examples, id_col, text_col))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.zeros(0), *slice_by_slice(field.scores, *text_bytes(texts))]))

    return docs.where(score(docs[text_col]) >= PREDICT_FROM)
