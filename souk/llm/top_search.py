"""Exact search for the vectors with the highest inner products.

The candidates' components are read as sorted lists, one for each dimension:
from the top where the query's component is positive, from the bottom where it
is negative.  After each stretch every candidate has a lower and an upper bound
of its score.  A component that was read counts as it is.  One that wasn't lies
between the list's last read value and its end.  Reading stops once few
candidates can still be among a query's best, and only their scores are worked
out in full.  No list is ever entered out of order.

Candidates and queries are dealt to cells of fixed size, and every pair of cells
is one group of rows for Spark, so a task's memory doesn't grow with the tables.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.vectors import in_steps, is_usable, matrix
from souk.session import checkpoint_root

STEPS = 256
BEST = 5
CELL = 4096  # vectors in a cell, about
LARGEST = 1 << 53  # of a component: beyond it, doubles have no whole steps
_QUERIES = 256  # worked on at once
_DEPTHS = (1 / 16, 1 / 2, 1)  # shares of the lists read after each stretch
_EXACT = 1 << 53  # whole numbers below this are exact as doubles


def _inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row.  Products beyond the range of 64 bits count as its ends."""
    size = a.shape[1] * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if size < 1 << 63:
        return (a * b).sum(1)
    exact = (a.astype(object) * b).sum(1)
    return np.clip(exact, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best_of(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, candidate_ids: np.ndarray,
            best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query index, candidate index and score of each query's ``best`` candidates, ties to smaller ids."""
    lists = np.sort(candidates, 0).astype(np.float64)
    values, low, high = candidates.astype(np.float64), lists[0], lists[-1]
    up, down = np.maximum(queries, 0).astype(np.float64), np.minimum(queries, 0).astype(np.float64)
    reach = queries.shape[1] * np.abs(up - down).max(initial=0) * max(abs(low).max(initial=0), abs(high).max(initial=0))
    slack = 0.0 if reach < _EXACT else reach * 2.0 ** -50  # rounding of sums that doubles can't hold exactly
    own = candidate_ids[None] == query_ids[:, None]
    at_least = np.full(len(queries), -np.inf)  # the score that a query's best candidates are known to reach
    waiting, found = np.arange(len(queries)), []
    for depth in _DEPTHS:
        last = max(int(np.ceil(depth * len(values))), 1) - 1
        top, bottom = lists[-1 - last], lists[last]
        # Where a list hasn't reached a component yet, its last value is the bound on one side and its end on the other.
        upper = up[waiting] @ np.maximum(values, top).T + down[waiting] @ np.minimum(values, bottom).T + slack
        lower = up[waiting] @ np.where(values >= top, values, low).T + down[waiting] @ np.where(values <= bottom, values, high).T - slack
        upper[own[waiting]] = lower[own[waiting]] = -np.inf
        if len(values) > best:
            at_least[waiting] = np.maximum(at_least[waiting], np.partition(lower, -best, 1)[:, -best])
        open_pairs = (upper >= at_least[waiting][:, None]) & (upper > -np.inf)
        settled = (open_pairs.sum(1) <= max(4 * best, len(values) // 64)) | (depth == 1)
        query, candidate = np.nonzero(open_pairs[settled])
        found.append((waiting[settled][query], candidate))
        waiting = waiting[~settled]
        if not len(waiting):
            break
    query, candidate = (np.concatenate(part) for part in zip(*found, strict=True))
    score = np.concatenate([_inner_products(queries[query[i: i + CELL]], candidates[candidate[i: i + CELL]])
                            for i in range(0, len(query), CELL)] or [np.zeros(0, np.int64)])
    # ~score falls as the score rises, without the overflow that a minus sign has.
    order = np.lexsort((candidate_ids[candidate], ~score, query))
    query, candidate, score = query[order], candidate[order], score[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < best], candidate[place < best], score[place < best]


def top_matches(vectors: DataFrame, is_query: Column, best: int = BEST, steps: int = STEPS,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``best`` highest inner products of each query with all other vectors.

    Components are first cut to whole steps, floor(steps * x), so that scores are
    exact.  Queries are the rows where ``is_query`` holds.  Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller id, and a query has fewer
    rows if there are fewer candidates.

    Rows without an id, and vectors that are null or hold null or non-finite
    components, take no part.  Of rows that repeat an id the smallest vector
    counts.  Missing components of shorter vectors count as zero.
    """
    checkpoint_root(vectors.sparkSession)
    usable = vectors.where(vectors[id_col].isNotNull() & is_usable(vectors[vector_col]))
    rows = (usable.select(usable[id_col].cast("long").alias("id"), in_steps(usable[vector_col], steps, LARGEST).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint())
    count, asking, size = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.max(F.size("vector"))).first()
    cells, query_cells, size = -(-count // CELL) or 1, -(-asking // CELL) or 1, size or 0

    def dealt(chosen: DataFrame, own: str, n: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own cell, once for each cell of the other side."""
        return chosen.select("id", "vector", F.pmod(F.xxhash64("id"), F.lit(n)).alias(own),
                             F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other))

    def search(asked: pa.Table, offered: pa.Table) -> pa.Table:
        parts = []
        if asked.num_rows and offered.num_rows:
            ids, values = offered["id"].to_numpy(), matrix(offered["vector"], size)
            query_ids, queries = asked["id"].to_numpy(), matrix(asked["vector"], size)
            for at in range(0, len(queries), _QUERIES):
                some = query_ids[at: at + _QUERIES]
                query, candidate, score = best_of(queries[at: at + _QUERIES], some, values, ids, best)
                parts.append((some[query], ids[candidate], score))
        columns = [np.concatenate(p) for p in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, ["query_id", "vec_id", "score"])

    asked = dealt(rows.where("asks"), "query_cell", query_cells, "cell", cells).groupBy("query_cell", "cell")
    offered = dealt(rows, "cell", cells, "query_cell", query_cells).groupBy("query_cell", "cell")
    found = asked.cogroup(offered).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
