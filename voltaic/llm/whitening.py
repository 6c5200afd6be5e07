"""Whiten vectors: uncorrelated components of variance one, by falling share of the variance.

Components are read as whole multiples of ``1 / scale``, so the covariance of all
vectors is an exact fraction, whatever the number of tasks and their order.
Tasks sum the products of centred components over their rows; only a square
matrix of the vectors' length reaches the driver.

Its eigenvectors are first found in single precision and then corrected by
matrix products in extended precision, which doubles the number of right digits
each time (Ogita and Aishima's iteration).  Eigenvalues too close to be told
apart at the precision reached so far are parted by a small problem of their
own, within the space that their eigenvectors span.

Vectors that are null or hold a null, infinite or undefined component take no
part, nor do those of another length than most (of equally common lengths, the
largest counts).  Components beyond ``2**30 / scale`` are held at that limit.
Directions without variance have no component, so equal vectors or a single one
give no rows, as does an empty table.  Repeated rows count each on their own,
and rows without an id are kept.  Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltaic.llm.vector_search import searchable

SCALE = 64
COMPONENTS = 32
ROUNDS = 12
_LIMIT = float(2**30)
_WHITENED = "id long, component int, n long, deviation long, whitened double, explained double"


def steps(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``floor(scale * c)``."""
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(entries * scale), -_LIMIT, _LIMIT).astype(np.int64).reshape(-1, size)


def products(rows: np.ndarray) -> Iterator[np.ndarray]:
    """The exact sums ``rows.T @ rows``, in as many parts as 64 bits ask for."""
    most = max(1, int(np.abs(rows).max(initial=0))) ** 2
    if most * len(rows) < 2**53:
        yield (rows.astype(float).T @ rows.astype(float)).astype(np.int64)
        return
    at_once = max(1, 2**62 // most)
    for at in range(0, len(rows), at_once):
        part = rows[at : at + at_once]
        yield part.T @ part


def _norm(matrix: np.ndarray) -> float:
    return float(np.linalg.norm(matrix.astype(float), 2))


def eigenvectors(matrix: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and unit eigenvectors as columns."""
    a = np.asarray(matrix, np.longdouble)
    unit = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    size = _norm(a)
    for _ in range(rounds):
        lack = unit - x.T @ x
        turned = x.T @ a @ x
        values = turned.diagonal() / (1 - lack.diagonal())
        unsure = 2 * (_norm(turned - np.diag(values)) + size * _norm(lack))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > unsure
        change = np.where(apart, (turned + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > unsure) + 1):
            if len(cluster) > 1:
                x[:, cluster] = _part(a, x[:, cluster])
        x = _orthonormal(_orthonormal(x))
        if np.abs(change).max() < np.finfo(np.longdouble).eps * len(a):
            break
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values)
    return values[order], x[:, order]


def _orthonormal(x: np.ndarray) -> np.ndarray:
    """Columns that are nearly orthogonal unit vectors, with twice as many right digits."""
    return x @ (1.5 * np.eye(x.shape[1], dtype=np.longdouble) - x.T @ x / 2)


def _part(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The space of some close eigenvectors, turned so that each is one of its own.

    Their common eigenvalue is taken off first, which leaves all digits to the differences.
    """
    x = _orthonormal(x)
    common = (x * (a @ x)).sum(0).mean()
    inner = x.T @ (a @ x - common * x)
    size = np.abs(inner).max()
    return x @ np.linalg.eigh((inner / size).astype(float))[1][:, ::-1] if size else x


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: whole-number centre, the exact rest of the mean, and the components."""

    size: int
    scale: int
    n: int
    centre: np.ndarray
    rest: list[int]  # n times the mean, less n times the centre
    directions: np.ndarray
    explained: np.ndarray

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        """Whitened values of vectors in whole steps."""
        return (rows - self.centre - np.array([r / self.n for r in self.rest])) @ self.directions

    def deviations(self, rows: np.ndarray) -> np.ndarray:
        """The exact sum over components of ``(n * x - sum of x) ** 2``, held within 64 bits."""
        centred, rest = rows - self.centre, np.array(self.rest)
        about = ((self.n * centred.astype(float) - rest) ** 2).sum(1)
        small = about < 2.0**62
        out = np.full(len(rows), 2**63 - 1)
        out[small] = ((self.n * centred[small] - rest) ** 2).sum(1)
        for k in np.flatnonzero(~small & (about < 2.0**64)):
            out[k] = min(2**63 - 1, sum((self.n * int(c) - r) ** 2 for c, r in zip(centred[k], self.rest)))
        return out


def _usable(vectors: DataFrame, vector_col: str) -> DataFrame:
    return vectors.where(searchable(vector_col))


def _summed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))


def fit(vectors: DataFrame, *, vector_col: str = "embedding", scale: int = SCALE, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all vectors, or None if no direction has any variance."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).to_numpy(zero_copy_only=False)
            for size in np.unique(lengths):
                rows = steps(batch.column(0).filter(pa.array(lengths == size)), size, scale)
                totals = np.append(len(rows), rows.sum(0))
                columns = [np.full(size + 1, size, np.int32), np.arange(-1, size, dtype=np.int32), totals]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["size", "place", "total"])

    usable = _usable(vectors, vector_col).select(vector_col)
    by_place = _summed(usable.mapInArrow(sums, "size int, place int, total long"), "size", "place")
    # The place -1 holds the number of rows.
    by_size = by_place.groupBy("size").agg(F.sort_array(F.collect_list(F.struct("place", "total"))).alias("totals"))
    row = by_size.orderBy(F.desc(F.col("totals")[0]["total"]), F.desc("size")).first()
    if row is None:
        return None
    size, (n, *totals) = row["size"], [int(t["total"]) for t in row["totals"]]
    centre = np.array([round(t / n) for t in totals])
    rest = [t - n * int(c) for t, c in zip(totals, centre)]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in products(steps(batch.column(0), size, scale) - centre):
                a, b = np.triu_indices(size)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a.astype(np.int32), b.astype(np.int32), part[a, b])], names=["a", "b", "total"])

    same = usable.where(F.size(vector_col) == size)
    matrix = np.zeros((size, size), np.longdouble)
    for a, b, total in _summed(same.mapInArrow(spread, "a int, b int, total long"), "a", "b").collect():
        exact = n * int(total) - rest[a] * rest[b]
        matrix[a, b] = matrix[b, a] = np.longdouble(float(exact)) + np.longdouble(float(exact - int(float(exact))))
    trace = matrix.trace()
    if not trace:
        return None
    values, directions = eigenvectors(matrix / trace)
    kept = slice(0, min(components, int((values > size * np.finfo(float).eps).sum())))
    # The matrix is n * n times the covariance.
    deviation = np.sqrt(values[kept] * trace) / n
    return Whitening(size, scale, n, centre, rest, (directions[:, kept] / deviation).astype(float), values[kept].astype(float))


def whiten(vectors: DataFrame, model: Whitening, *, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component.

    ``explained`` is the component's share of the variance, ``deviation`` the
    vector's exact squared distance from the mean times ``n * n``.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = steps(batch.column(1), model.size, model.scale)
            values = model(rows)
            count = values.shape[1]
            each = np.repeat(np.arange(len(rows)), count)
            columns = [
                batch.column(0).take(pa.array(each)),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(rows)),
                np.full(len(each), model.n),
                model.deviations(rows)[each],
                values.ravel(),
                np.tile(model.explained, len(rows)),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=[c.split()[0] for c in _WHITENED.split(", ")])

    same = _usable(vectors, vector_col).where(F.size(vector_col) == model.size)
    return same.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(apply, _WHITENED)


def identity_error(vectors: DataFrame, model: Whitening, *, vector_col: str = "embedding") -> float:
    """How far the covariance of all whitened vectors is from the identity, at its largest entry."""
    count = model.directions.shape[1]

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((count + 1, count + 1))
        for batch in batches:
            values = model(steps(batch.column(0), model.size, model.scale))
            values = np.hstack([values, np.ones((len(values), 1))])
            total += values.T @ values
        a, b = np.triu_indices(count + 1)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (a.astype(np.int32), b.astype(np.int32), total[a, b])], names=["a", "b", "total"])

    same = _usable(vectors, vector_col).where(F.size(vector_col) == model.size).select(vector_col)
    sums = np.zeros((count + 1, count + 1))
    for a, b, total in same.mapInArrow(moments, "a int, b int, total double").groupBy("a", "b").agg(F.sum("total")).collect():
        sums[a, b] = sums[b, a] = total / model.n
    covariance = sums[:count, :count] - np.outer(sums[count, :count], sums[count, :count])
    return float(np.abs(covariance - np.eye(count)).max())
