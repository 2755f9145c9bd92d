"""Embedding whitening: the strongest directions of all vectors, each scaled to unit variance.

Every task reduces its centred rows to a small triangle by QR, block by block, and
triangles are reduced again until one is left.  That triangle has the singular
values of all rows.  It is made bidiagonal by reflections; differential quotient
differences with shifts (dqds) then find its singular values to full relative
accuracy, and twisted factorisations give the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.session import stage

#: Rows that a task turns into a triangle at once, and triangles that meet in one task.
BLOCK_ROWS = 8192
TRIANGLES = 32

_EPS = np.finfo("float64").eps
_CLOSE = 1e-3


def bidiagonal(square: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation of a square matrix, by reflections."""
    a, size = square.copy(), len(square)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i + 2 < size:
            v = reflector(a[i, i + 1 :])
            a[:, i + 1 :] -= 2 * np.outer(a[:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform, or None if the shift exceeds the least value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        new_q[i] = d + e[i]
        if d < 0 or new_q[i] <= 0:
            return None
        ratio = q[i + 1] / new_q[i]
        new_e[i] = e[i] * ratio
        d = d * ratio - shift
    new_q[-1] = d
    return None if d < 0 else (new_q, new_e)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, largest first, by dqds."""
    q, e = diagonal**2, upper**2
    # Zeros on the diagonal would stop a transform; rounding hides the value put there.
    q = np.maximum(q, _EPS**2 * max(q.max(), e.max(initial=0)))
    found, blocks = [], [(q, e, 0.0)]
    while blocks:
        q, e, total = blocks.pop()
        cuts = np.flatnonzero(e <= _EPS**2 * (q[:-1] + q[1:] + total))
        if len(q) == 1:
            found.append(total + q[0])
        elif len(cuts):
            edges = [0, *(cuts + 1).tolist(), len(q)]
            blocks += [(q[a:b], e[a : b - 1], total) for a, b in zip(edges, edges[1:])]
        else:
            # The lesser value of the last two rows is close to the least one, and mostly below it.
            a, b, c = q[-2], e[-1], q[-1]
            middle = (a + b + c) / 2
            shift = a * c / (middle + np.sqrt(max(middle * middle - a * c, 0.0)))
            step = None
            while step is None:
                step = _shifted(q, e, shift)
                used, shift = shift, shift / 4 if shift > _EPS * q[-1] else 0.0
            blocks.append((*step, total + used))
    return np.sort(np.array(found))[::-1]


def direction(diagonal: np.ndarray, upper: np.ndarray, square: float, others: list[np.ndarray]) -> np.ndarray:
    """The right singular vector for the squared singular value ``square``, at right angles to ``others``.

    A factorisation from the top and one from the bottom meet where they disagree
    least.  ``others`` are the vectors of values close by; should the vector found
    be one of them, the next best meeting point is taken.
    """
    size, aa, bb, ab = len(diagonal), diagonal**2, upper**2, diagonal[:-1] * upper
    tiny = _EPS**2 * square or np.finfo("float64").tiny
    down, up = np.empty(size), np.empty(size)
    left, right = np.empty(size - 1), np.empty(size - 1)
    down[0], up[-1] = -square, aa[-1] - square
    for i in range(size - 1):
        pivot = down[i] + aa[i]
        if pivot == 0:
            pivot, down[i] = tiny, down[i] + tiny
        left[i], down[i + 1] = ab[i] / pivot, bb[i] * (down[i] / pivot) - square
    for i in range(size - 2, -1, -1):
        pivot = bb[i] + up[i + 1]
        if pivot == 0:
            pivot, up[i + 1] = tiny, up[i + 1] + tiny
        right[i], up[i] = ab[i] / pivot, up[i + 1] * (aa[i] / pivot) - square
    for meet in np.argsort(np.abs(down + up + square)):
        z = np.zeros(size)
        z[meet] = 1.0
        for i in range(meet - 1, -1, -1):
            z[i] = -left[i] * z[i + 1]
        for i in range(meet, size - 1):
            z[i + 1] = -right[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= (z @ other) * other
        length = np.linalg.norm(z)
        if length > 0.1:
            break
    return z / length


def principal_directions(triangle: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of ``triangle``, largest first, and the first directions as columns."""
    size = triangle.shape[1]
    scale = np.abs(triangle).max() or 1.0
    diagonal, upper, right = bidiagonal(np.vstack([triangle, np.zeros((size - len(triangle), size))]) / scale)
    squares = squared_singular_values(diagonal, upper)
    found: list[np.ndarray] = []
    for k in range(min(components, size)):
        near = [found[j] for j in range(k) if squares[j] - squares[k] <= _CLOSE * squares[0]]
        found.append(direction(diagonal, upper, squares[k], near))
    return squares * scale**2, right @ np.array(found).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    """The triangle that QR makes of all rows."""
    held = None
    for block in blocks:
        held = np.linalg.qr(block if held is None else np.vstack([held, block]), mode="r")
    return held


def _blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_ROWS):
            yield _matrix(batch[column].slice(start, BLOCK_ROWS))


class Fit:
    """What the distinct vectors say: their number, sums, directions and variances."""

    def __init__(self, distinct: DataFrame, components: int):
        """``distinct`` holds each vector once, as ``x`` array<long>, all of one length."""
        spark = distinct.sparkSession
        self.n, self.sums = self._sums(distinct)
        n, sums = self.n, self.sums

        def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _written(_triangle((n * x - sums) / n for x in _blocks(batches, "x")))

        def reduce_triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from _written(_triangle(_blocks(batches, "row")))

        rows = stage(distinct.mapInArrow(reduce_rows, "row array<double>"), "triangles")
        while (count := rows.count()) > len(sums):
            tasks = -(-count // (TRIANGLES * len(sums)))
            rows = stage(rows.coalesce(tasks).mapInArrow(reduce_triangles, "row array<double>"), "triangles")
        triangle = np.array([r.row for r in rows.collect()]).reshape(-1, len(sums))
        squares, vectors = principal_directions(triangle, components)
        self.variances = squares[: vectors.shape[1]] / n
        self.trace = float(squares.sum() / n)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.scaled = np.where(self.variances > _EPS * self.trace, vectors / np.sqrt(self.variances), np.nan)
        self.identity_error = self._identity_error(distinct)

    @staticmethod
    def _sums(distinct: DataFrame) -> tuple[int, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            n, total = 0, 0
            for x in _blocks(batches, "x"):
                n, total = n + len(x), total + x.sum(axis=0)
            if n:
                values = [n, *total.tolist()]
                yield pa.RecordBatch.from_pydict({"place": np.arange(len(values)), "value": values})

        sums = distinct.mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
        values = [row.value for row in sums.orderBy("place").collect()]  # one per dimension
        return values[0], np.array(values[1:], "int64")

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened rows of ``x``; NaN for directions without variance."""
        return (self.n * x - self.sums) / self.n @ self.scaled

    def _identity_error(self, distinct: DataFrame) -> float | None:
        """How far the whitened vectors' covariance is from the identity at most, over directions with variance."""
        kept = np.flatnonzero(~np.isnan(self.scaled[0]))
        if not len(kept):
            return None
        width = len(kept) + 1

        def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width, width))
            for x in _blocks(batches, "x"):
                whitened = np.column_stack([self.project(x)[:, kept], np.ones(len(x))])
                total += whitened.T @ whitened
            yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": total.ravel()})

        sums = distinct.mapInArrow(products, "place long, value double").groupBy("place").agg(F.sum("value").alias("value"))
        total = np.array([row.value for row in sums.orderBy("place").collect()]).reshape(width, width) / self.n
        covariance = total[:-1, :-1] - np.outer(total[:-1, -1], total[:-1, -1])
        return float(np.abs(covariance - np.eye(width - 1)).max())


def _written(triangle: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    if triangle is not None:
        yield pa.RecordBatch.from_pydict({"row": pa.array(triangle.tolist(), pa.list_(pa.float64()))})


def _deviations(fit: Fit, x: np.ndarray) -> list[int | None]:
    """Exact squared distances from the mean, times n squared; None where a long cannot hold it."""
    centred = fit.n * x - fit.sums
    if np.square(centred.astype("float64")).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(centred).sum(axis=1).tolist()
    exact = [sum(v * v for v in row) for row in centred.tolist()]
    return [v if v < 2**63 else None for v in exact]


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Every vector's place along the strongest directions of all distinct vectors.

    ``vectors`` has ``vec_id`` and ``embedding``; each entry c counts as
    floor(steps * c).  Rows whose vector is null or holds null or non-finite
    entries take no part, nor do vectors of another length than most have.  Equal
    vectors count once in the fit, and every row gets its result.

    Columns: vec_id, component (from 1, most variance first), n (distinct vectors),
    deviation (sum over dimensions of (n * x - sum of all x) squared, null where a
    long cannot hold it), whitened (null along a direction without variance),
    explained (share of all variance, null if there is none) and identity_error.
    An empty table gives an empty result.
    """
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * steps))
    rows = vectors.filter(finite & (F.size("embedding") > 0)).select("vec_id", whole.alias("x"))
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.filter(F.size("x") == common["size"])
    fit = Fit(stage(rows.select("x").distinct(), "distinct-vectors"), components)
    explained = fit.variances / fit.trace if fit.trace else np.full(len(fit.variances), np.nan)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                x, width = _matrix(part["x"]), len(explained)
                repeated = pa.array(np.repeat(np.arange(len(x)), width))
                columns = [
                    part["vec_id"].take(repeated),
                    pa.array(np.tile(np.arange(1, width + 1, dtype="int32"), len(x))),
                    pa.array(np.full(len(x) * width, fit.n)),
                    pa.array(_deviations(fit, x), pa.int64()).take(repeated),
                    pa.array(fit.project(x).ravel(), from_pandas=True),
                    pa.array(np.tile(explained, len(x)), from_pandas=True),
                    pa.array([fit.identity_error] * (len(x) * width), pa.float64()),
                ]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return rows.mapInArrow(project, schema)
