"""Nearest vectors by inner product, through stable low-dimensional projections.

Vectors are projected on PROJECTED random Gaussian directions.  Distances shrink
or grow there by a factor whose square follows a chi-square law, whatever the
data.  A kd-tree over the projections yields neighbours leaf by leaf, nearest
first; each is verified on the original vectors.  The search of a query stops
when a vector nearer than its k-th best so far would, with probability
``certainty``, already have appeared.  Queries take more and more leaves at a
time, and results are those of taking one after the other.

The largest inner product becomes the smallest distance by adding one
component that brings all candidates to one length.  Candidates are indexed in
blocks of bounded size, and every set of queries meets every block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderstar.session import stage

PROJECTED = 8
LEAF = 128
BLOCK_ROWS = 20_000
CERTAINTY = 0.97
SEED = 5
#: Greatest error of a matrix product, in parts of the vectors' lengths, and pairs multiplied at once.
ROUNDING = 1e-12
PAIRS = 1 << 16
#: Queries searched together, and leaves that each of them visits at most before its best are sorted again.
QUERIES_AT_ONCE = 1024
LEAVES_AT_ONCE = 32
LOWEST = np.finfo("float64").min


def chi_square(x: np.ndarray) -> np.ndarray:
    """Distribution function of the chi-square law with PROJECTED (an even number) degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, PROJECTED // 2):
        term = term * half / i
        total += term
    return 1 - np.exp(-half) * total


def kd_leaves(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves of a kd-tree: halves along the widest side until at most LEAF rows are left."""
    leaves, rest = [], [np.arange(len(points))]
    while rest:
        rows = rest.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        held = points[rows]
        axis = np.argmax(held.max(axis=0) - held.min(axis=0))
        order = np.argpartition(held[:, axis], len(rows) // 2)
        rest += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return leaves


def _best(found: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each query: largest score, then smallest id."""
    order = np.lexsort((ids, -scores, found))
    ordered = found[order]
    rank = np.arange(len(order)) - np.searchsorted(ordered, ordered)
    return order[rank < k]


def products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, each summed in the same order whatever else is computed with it."""
    cuts = range(0, len(rows), PAIRS)
    parts = [(a[rows[i : i + PAIRS]] * b[others[i : i + PAIRS]]).sum(axis=1) for i in cuts]
    return np.concatenate(parts) if parts else np.zeros(0)


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, certainty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of up to ``k`` nearest candidates of each query, without the query's own row."""
    # Copies of a vector tie, so the smallest ids of each are all that can be among the k nearest.
    _, copy_of = np.unique(vectors, axis=0, return_inverse=True)
    _, once = np.unique(np.column_stack([copy_of.reshape(-1), ids]), axis=0, return_index=True)
    ids, vectors, copy_of = ids[once], vectors[once], copy_of.reshape(-1)[once]
    kept = np.sort(_best(copy_of, ids, np.zeros(len(ids)), k + 1))
    ids, vectors = ids[kept], vectors[kept]

    norms = (vectors**2).sum(axis=1)
    widest = norms.max()
    directions = np.random.default_rng(SEED).standard_normal((vectors.shape[1] + 1, PROJECTED))
    points = vectors @ directions[:-1] + np.sqrt(np.maximum(0, widest - norms))[:, None] * directions[-1]
    targets = queries @ directions[:-1]
    query_norms = (queries**2).sum(axis=1)
    rounding = ROUNDING * np.sqrt(widest * query_norms)

    leaves = kd_leaves(points)
    boxes = [(points[rows].min(axis=0), points[rows].max(axis=0)) for rows in leaves]
    # Each leaf becomes a slice of the vectors.
    ids, vectors = ids[np.concatenate(leaves)], vectors[np.concatenate(leaves)]
    ends = np.cumsum([len(rows) for rows in leaves])
    slices = [slice(end - len(rows), end) for rows, end in zip(leaves, ends)]

    def search_queries(part: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own, asked, aims, lengths, slack = query_ids[part], queries[part], targets[part], query_norms[part], rounding[part]
        nearest = np.empty((len(asked), len(leaves)))
        for j, (low, high) in enumerate(boxes):
            nearest[:, j] = (np.maximum(0, np.maximum(low - aims, aims - high)) ** 2).sum(axis=1)
        order = np.argsort(nearest, axis=1, kind="stable")
        nearest.sort(axis=1)
        # The k best of each query so far, best first; free places score minus infinity.
        near, scores = np.zeros((len(asked), k), "int64"), np.full((len(asked), k), -np.inf)

        def goes_on(reached: np.ndarray, asking: np.ndarray, worst: np.ndarray) -> np.ndarray:
            """Whether searches whose k-th best scores are ``worst`` still visit a leaf at the distance ``reached``."""
            distance = np.maximum(widest + lengths[asking] - 2 * worst, 1e-12)
            return ~(chi_square(reached / distance) >= certainty)

        def visit(asking: np.ndarray, step: int, count: int) -> np.ndarray:
            """Search the next ``count`` leaves of each query from number ``step`` on; return the queries still searching.

            A k-th best score only rises, so leaves ruled out by now stay so.  Where a better
            one rules out the last of the leaves taken, fewer are taken at a time.
            """
            ahead = goes_on(nearest[asking, step : step + count].T, asking, scores[asking, -1]).T
            asking, ahead = asking[ahead[:, 0]], ahead[ahead[:, 0]]
            if not len(asking):
                return asking
            who, which = np.nonzero(ahead)
            at = order[asking[who], step + which]
            by_leaf = np.argsort(at, kind="stable")
            reached, starts = np.unique(at[by_leaf], return_index=True)
            new = [(np.repeat(asking, k), near[asking].ravel(), scores[asking].ravel())]
            for j, pairs in zip(reached, np.split(by_leaf, starts[1:])):
                q, rows = asking[who[pairs]], slices[j]
                # The last bits of a matrix product depend on its shape, so it only says which pairs to look at.
                rough = asked[q] @ vectors[rows].T
                rough[ids[rows] == own[q, None]] = -np.inf
                least = scores[q, -1]
                if rough.shape[1] > k:
                    least = np.maximum(least, np.partition(rough, -k, axis=1)[:, -k])
                i, c = np.nonzero(rough >= np.maximum(least - slack[q], LOWEST)[:, None])
                new.append((q[i], ids[rows][c], products(asked, vectors, q[i], c + rows.start)))
            found, found_ids, found_scores = map(np.concatenate, zip(*new))
            best = _best(found, found_ids, found_scores, k).reshape(-1, k)

            taken = ahead.sum(axis=1)
            right = (taken == 1) | goes_on(nearest[asking, step + taken - 1], asking, found_scores[best[:, -1]])
            near[asking[right]], scores[asking[right]] = found_ids[best[right]], found_scores[best[right]]
            searching = asking[right & (taken == count)]
            if right.all():
                return searching
            again = visit(asking[~right], step, count // 2)
            return np.union1d(searching, visit(again, step + count // 2, count - count // 2))

        active, step = np.arange(len(asked)), 0
        while len(active) and step < len(leaves):
            count = min(max(step, 1), LEAVES_AT_ONCE, len(leaves) - step)
            active = visit(active, step, count)
            step += count
        q, place = np.nonzero(scores > -np.inf)
        return q + part.start, near[q, place], scores[q, place]

    parts = [search_queries(slice(i, i + QUERIES_AT_ONCE)) for i in range(0, len(queries), QUERIES_AT_ONCE)]
    found, near, scores = map(np.concatenate, zip(*parts))
    return found, near, scores


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, certainty: float = CERTAINTY, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have (vec_id, embedding); a query's own vec_id is no candidate.
    Returns query_id, rank (from 1, ties to the smaller vec_id), vec_id and
    score.  Vectors that are null or zero, or hold a null or a component that
    is not finite, take no part; vectors meet only others of their length.  Repeated rows count once.
    """

    def usable(rows: DataFrame) -> DataFrame:
        bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
        rows = rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        rows = rows.filter("vec_id is not null and embedding is not null").filter(~F.exists("embedding", bad))
        return rows.filter(F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))

    candidates, asked = stage(usable(vectors), "vectors"), stage(usable(queries), "vector-queries")
    blocks = max(1, -(-candidates.count() // block_rows))
    chunks = max(1, -(-asked.count() // block_rows))
    number = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = candidates.select("*", number(blocks).alias("block")).withColumn("chunk", every(chunks))
    asked = asked.select("*", number(chunks).alias("chunk")).withColumn("block", every(blocks))

    def search(held: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        if held.empty or wanted.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"})
        asking = wanted["vec_id"].to_numpy()
        found, near, scores = search_block(
            held["vec_id"].to_numpy(), np.stack(held["embedding"]), asking, np.stack(wanted["embedding"]), k, certainty
        )
        return pd.DataFrame({"query_id": asking[found], "vec_id": near, "score": scores})

    by = ("size", "block", "chunk")
    found = candidates.groupBy(*by).cogroup(asked.groupBy(*by)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
