"""Whitening embeddings along their leading principal components.

The components are eigenvectors of the vectors' covariance.  That matrix is never
formed: a Jacobi-Davidson search only asks for its products with a few vectors at
a time, and Spark works them out as sums over the centred rows.  Each step

* takes the best approximations that the search space holds (Rayleigh-Ritz),
* locks those whose residuals have sunk to rounding error,
* and widens the space by rough solutions of the others' correction equations,
  found with a few MINRES steps.

All open components share each pass over the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.vectors import in_steps, is_usable, matrix
from souk.session import checkpoint_root

STEPS = 64
COMPONENTS = 16
LARGEST = 1 << 30  # of a component in steps, so that it fits 32 bits
INNER_STEPS = 5
_EPS = np.finfo(np.float64).eps
_ROUNDING = 16 * _EPS  # residuals below this share of the largest eigenvalue are rounding error

Product = Callable[[np.ndarray], np.ndarray]


def _orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal columns ``known``."""
    for _ in range(2):
        new = new - known @ (known.T @ new)
        length = np.linalg.norm(new, axis=0)
        new = new[:, length > 0] / length[length > 0]
    left, weights, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, weights > 1e-10 * max(weights.max(initial=0), 1)]
    left = left - known @ (known.T @ left)
    return np.linalg.qr(left)[0][:, : max(0, len(known) - known.shape[1])]


def _corrections(product: Product, values: np.ndarray, residuals: np.ndarray, known: np.ndarray, steps: int) -> np.ndarray:
    """Rough solutions t of (A - value) t = -residual across ``known``, by MINRES on all columns at once."""
    def across(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    def over(x: np.ndarray, by: np.ndarray) -> np.ndarray:
        return np.divide(x, by, out=np.zeros_like(x), where=by > 0)

    now = across(-residuals)
    beta = np.linalg.norm(now, axis=0)
    now, left = over(now, beta), beta.copy()
    before = way = way_before = solution = np.zeros_like(now)
    cos = cos_before = np.ones(len(beta))
    sin = sin_before = np.zeros(len(beta))
    for _ in range(steps):
        following = across(product(now) - now * values)
        alpha = (now * following).sum(0)
        following = following - alpha * now - beta * before
        next_beta = np.linalg.norm(following, axis=0)
        diagonal = cos * alpha - cos_before * sin * beta
        length = np.hypot(diagonal, next_beta)
        step = over(now - sin_before * beta * way_before - (sin * alpha + cos_before * cos * beta) * way, length)
        cos_before, sin_before = cos, sin
        cos, sin = over(diagonal, length), over(next_beta, length)
        solution = solution + cos * left * step
        left = -sin * left
        way_before, way = way, step
        before, now, beta = now, over(following, next_beta), next_beta
    return solution


def leading_eigenpairs(product: Product, size: int, wanted: int, inner_steps: int = INNER_STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix with the columns it is given.
    """
    wanted = min(wanted, size)
    locked, locked_values = np.zeros((size, 0)), np.zeros(0)
    space = np.linalg.qr(np.random.default_rng(1).normal(size=(size, wanted)))[0]
    image, before = product(space), np.inf
    while True:
        small = space.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        n_open = min(wanted - locked.shape[1], space.shape[1])
        residuals = image[:, :n_open] - space[:, :n_open] * values[:n_open]
        residuals -= locked @ (locked.T @ residuals)
        errors = np.linalg.norm(residuals, axis=0)
        scale = max(np.abs(locked_values).max(initial=0), np.abs(values).max())
        whole = space.shape[1] + locked.shape[1] >= size  # nothing is left outside the space
        # Close to rounding error, a residual that no longer falls can't be improved.
        stuck = errors.max() <= 1e3 * _ROUNDING * scale and errors.max() > before / 2
        done = n_open if whole or stuck else int(np.argmax(np.append(errors > _ROUNDING * scale, True)))
        before = errors.max()
        if done:
            locked, locked_values = np.hstack([locked, space[:, :done]]), np.append(locked_values, values[:done])
            space, image, before = space[:, done:], image[:, done:], np.inf
        if locked.shape[1] >= wanted:
            order = np.argsort(-locked_values, kind="stable")
            return locked_values[order], locked[:, order]
        if space.shape[1] > 4 * wanted:  # start again from the best of the space
            space, image = space[:, : 2 * wanted], image[:, : 2 * wanted]
        near = np.hstack([locked, space[:, : n_open - done]])
        steps = _corrections(product, values[done: n_open], residuals[:, done:], near, inner_steps)
        added = _orthonormal(steps, np.hstack([locked, space]))
        if not added.shape[1]:
            added = _orthonormal(np.random.default_rng(locked.shape[1]).normal(size=(size, 1)), np.hstack([locked, space]))
        space, image = np.hstack([space, added]), np.hstack([image, product(added)])


def _summed(rows: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``part`` over blocks of the vectors; each task sends back one array of that shape."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = rows.select("vector").mapInArrow(run, "sums binary").toArrow()["sums"]
    kind = part(np.zeros((1, size), np.int32))
    return sum((np.frombuffer(p.as_py(), kind.dtype).reshape(kind.shape) for p in parts), np.zeros_like(kind))


def whiten(vectors: DataFrame, components: int = COMPONENTS, steps: int = STEPS,
           id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every vector's whitened coordinates along the leading principal components.

    Components are first cut to whole steps, floor(steps * x).  The fit counts each
    distinct vector once, so copies don't weigh more.  Returns a row for each vector
    and component (numbered from 1 by falling variance):

    * vec_id, component and n (vectors in the fit),
    * deviation: the exact sum over dimensions of (n * x - sum of x) squared; null
      beyond the range of a long,
    * whitened: the centred vector along the component, in standard deviations,
    * explained: the component's share of all variance,
    * identity_error: how far the covariance of the whitened fit is from the
      identity at most, one value for all rows.

    Vectors that are null or hold null or non-finite components are left out.
    Missing components of shorter vectors count as zero.  Repeated rows and rows
    without an id stay.  Components without variance are left out, so vectors that
    are all equal, or fewer than two, give no rows.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.where(is_usable(vectors[vector_col]))
    rows = usable.select(usable[id_col].cast("long").alias("vec_id"), in_steps(usable[vector_col], steps, LARGEST).cast("array<int>").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    filled = F.concat("vector", F.array_repeat(F.lit(0), F.lit(size) - F.size("vector")))
    fit = rows.select(filled.alias("vector")).distinct().checkpoint()

    def sums(x: np.ndarray) -> np.ndarray:
        return np.append(x.sum(0, dtype=np.int64), len(x))

    *total, n = (int(s) for s in _summed(fit, size, sums))
    mean = np.array([t / n for t in total])
    scatter = _summed(fit, size, lambda x: np.square(x - mean).sum(0)) / n
    if not scatter.any():
        return vectors.sparkSession.createDataFrame([], schema)

    def covariance_times(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ columns)
        return _summed(fit, size, part) / n

    values, axes = leading_eigenpairs(covariance_times, size, components)
    varied = values > size * _EPS * values[0]
    values, axes = values[varied], axes[:, varied]
    scaled = axes / np.sqrt(values)
    identity_error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())
    explained, sum_of = values / scatter.sum(), np.array(total)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, k = matrix(batch.column(1), size), len(values)
            apart = n * x.astype(object) - sum_of if n * LARGEST >= 1 << 62 else n * x.astype(np.int64) - sum_of
            fits = np.square(apart.astype(np.float64)).sum(1) < 2.0 ** 63 * (1 - 1e-9)
            deviation = np.where(fits, (apart * np.where(fits, 1, 0)[:, None] * apart).sum(1), 0).astype(np.int64)
            count = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(count), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, n)), pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(((x - mean) @ scaled).ravel()),
                pa.array(np.tile(explained, count)), pa.array(np.full(count * k, identity_error))], [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(project, schema)
