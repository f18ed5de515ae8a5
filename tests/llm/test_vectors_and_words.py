"""Vector search, whitening and spelling variants against plain versions, on small rows made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import spelling, top_search, whitening

VECTORS = "vec_id long, embedding array<float>, id string, vector int, score string"  # the last three clash with names used inside


def _usable(vector) -> bool:
    return vector is not None and all(x is not None and np.isfinite(x) for x in vector)


@pytest.fixture(scope="module")
def rows() -> dict:
    """Close groups, copies, a short, an empty and a huge vector, and some that hold no numbers."""
    r = np.random.default_rng(4)
    found = [v.astype(np.float32).tolist() for v in r.normal(0, 0.2, (160, 12))]
    found += [found[3]] * 6 + [(np.float32(0.99) * np.array(found[5], np.float32)).tolist() for _ in range(7)]
    found += [None, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] + [0.5] * 11, [0.25, -0.5], []]
    return dict(enumerate(found))


def _table(spark, rows):
    return spark.createDataFrame([(k, v, "w", 1, None) for k, v in rows.items()], VECTORS).repartition(3)


def _whole(rows: dict, steps: int) -> dict:
    size = max(len(v) for v in rows.values() if _usable(v))
    return {k: np.array([int(np.floor(float(x) * steps)) for x in v] + [0] * (size - len(v)), object) for k, v in rows.items() if _usable(v)}


@pytest.mark.parametrize("largest", [0.0, 3e38])
def test_top_matches(spark, rows, monkeypatch, largest):
    monkeypatch.setattr(top_search, "CELL", 50)
    if largest:
        rows = rows | {500: [0.0] * 11 + [1e17], 501: [largest] + [0.0] * 11}
    whole = {k: np.clip(v, -top_search.LARGEST, top_search.LARGEST) for k, v in _whole(rows, 256).items()}
    want = set()
    for query in (k for k in whole if k % 5 == 0):
        scores = {k: min(int((whole[query] * v).sum()), (1 << 63) - 1) for k, v in whole.items() if k != query}
        best = sorted(scores, key=lambda k: (-scores[k], k))[:4]
        want |= {(query, place, k, scores[k]) for place, k in enumerate(best, 1)}
    got = top_search.top_matches(_table(spark, rows), F.col("vec_id") % 5 == 0, best=4).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_top_matches_with_few_or_no_rows(spark, rows):
    few = _table(spark, {k: rows[k] for k in (0, 1, 2)})
    assert top_search.top_matches(few, F.col("vec_id") == 0).count() == 2
    assert top_search.top_matches(few, F.col("vec_id") == 9).collect() == []
    assert top_search.top_matches(few.limit(0), F.col("vec_id") == 0).collect() == []
    twice = few.union(few).union(spark.createDataFrame([(None, rows[3], None, None, None)], VECTORS))
    assert top_search.top_matches(twice, F.col("vec_id") == 0).count() == 2


def test_eigenpairs_of_a_larger_matrix():
    r = np.random.default_rng(2)
    axes = np.linalg.qr(r.normal(size=(300, 300)))[0]
    values = np.sort(np.append(r.uniform(0, 1, 296), [1.5, 1.5, 3, 9]))[::-1]
    matrix = (axes * values) @ axes.T
    found, vectors = whitening.leading_eigenpairs(lambda x: matrix @ x, 300, 10)
    assert np.abs(found - values[:10]).max() < 1e-13
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12
    assert np.abs(vectors.T @ vectors - np.eye(10)).max() < 1e-13


def test_whitening(spark, rows):
    whole = {k: v.astype(np.int64) for k, v in _whole(rows, 64).items()}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, total = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    got = whitening.whiten(_table(spark, rows), components=6).toPandas().sort_values(["vec_id", "component"])
    assert got.vec_id.tolist() == [k for k in sorted(whole) for _ in range(6)] and set(got.n) == {n}
    assert got.deviation.tolist() == [int(((n * whole[k] - total) ** 2).sum()) for k in sorted(whole) for _ in range(6)]
    mine = got.whitened.to_numpy().reshape(-1, 6)
    other = (np.array([whole[k] for k in sorted(whole)]) - total / n) @ axes[:, :6] / np.sqrt(values[:6])
    assert np.abs(np.abs(mine) - np.abs(other)).max() < 1e-9
    assert np.abs(got.explained[:6].to_numpy() - 0).min() > 0 and np.allclose(sorted(set(got.explained))[::-1], values[:6] / values.sum(), rtol=1e-12)
    assert got.identity_error.max() < 1e-12


def test_whitening_without_variance(spark, rows):
    same = _table(spark, {k: rows[3] for k in range(5)})
    assert whitening.whiten(same).collect() == [] and whitening.whiten(same.limit(0)).collect() == []
    line = _table(spark, {k: [float(k), 1.0, -2.0 * k] for k in range(5)})
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def _plain_variants(uses: Counter, letters: str) -> set:
    kept, links = {w: n for w, n in uses.items() if n >= 5 and len(w) >= 6}, {}
    for w, n in kept.items():
        near = {w[:i] + x + w[i + k:] for i in range(len(w) + 1) for x in ["", *letters] for k in (0, 1)} - {w}
        near = sorted(near & kept.keys(), key=lambda x: (-kept[x], x))
        links[w] = (near[0] if near and kept[near[0]] >= 5 * n else None, n, len(near))

    def root(w: str) -> str:
        return root(links[w][0]) if links[w][0] else w
    return {(w, form, root(w), n, count, kept[form] if form else None) for w, (form, n, count) in links.items()}


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 40])
def test_variant_groups(spark, group_words):
    r = random.Random(6)
    words = ["".join(r.choices("abé", k=r.randint(5, 9))) for _ in range(500)] + ["long" * 600, "long" * 600 + "s", "abcdef", "abcde", "ÿbcdef"]
    uses = Counter({w: r.choice([4, 5, 6, 30, 31, 200, 1100]) for w in words})
    table = spark.createDataFrame([(w,) for w, n in uses.items() for _ in range(n)] + [(None,), ("",)], "word string")
    got = spelling.variant_groups(table, group_words=group_words).collect()
    want = _plain_variants(uses, "abcdefglnosé ÿ".replace(" ", ""))
    assert len(got) == len(want) and {tuple(x) for x in got} == want and sum(x[1] is not None for x in want) > 50


def test_letter_runs_and_no_words(spark):
    docs = spark.createDataFrame([(1, "Don't STOP, Élan vital; straße 12x", "a"), (2, None, "b"), (None, "", "c")], "doc_id long, text string, word string")
    runs = spelling.letter_runs(docs)
    assert sorted(x.word for x in runs.collect()) == sorted(["don", "t", "stop", "Élan", "vital", "straße", "x"])
    assert spelling.variant_groups(runs.limit(0)).collect() == []
