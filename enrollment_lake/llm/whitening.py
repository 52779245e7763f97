"""Whitening of embeddings along the eigenvectors of their covariance.

Sums and products of all vectors come from Spark; only the covariance, whose size
depends on the number of dimensions alone, reaches the driver. There it is taken apart
by spectral divide and conquer: the polar decomposition of the covariance less a shift
tells the directions above the shift from those below, and either part is divided again
until single components remain. Their projection then goes to every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are scaled, rounded down and kept within this bound, so that their sums are exact.
MOST = 1 << 31
#: Squared distances of this size and more don't fit a 64-bit integer.
LONG_END = float(1 << 63)


class Whitening(NamedTuple):
    """A fitted whitening; ``vectors`` holds a unit eigenvector per column, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    total: float
    scale: float

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened coordinates of scaled vectors; a direction without variance gives NaN."""
        spread = np.where(self.values > len(self.sums) * np.finfo(float).eps * self.total, self.values, np.nan)
        return (x - self.sums / max(self.n, 1)) @ self.vectors / np.sqrt(spread)


def scaled_vectors(column: pa.Array, scale: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length found: the rows of usable vectors and their scaled entries, rounded down.

    A vector that is NULL or empty, or that holds a NULL or non-finite entry, isn't usable.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy()
    values = column.flatten().cast(pa.float64())
    entries = np.floor(np.where(values.is_valid(), values.fill_null(0.0), np.nan) * scale)
    begins = np.cumsum(sizes) - sizes
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        x = entries[begins[rows][:, None] + np.arange(size)]
        good = np.isfinite(x).all(axis=1)
        if good.any():
            yield rows[good], np.clip(x[good], -MOST, MOST)


def column_sums(rows: DataFrame, scale: float) -> tuple[int, np.ndarray]:
    """Number and exact sums of the usable vectors of the most frequent length, the longest of equals."""

    def run(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in scaled_vectors(batch.column(0), scale):
                size = x.shape[1]
                found[size] = found.get(size, 0) + np.append(x.astype(np.int64).sum(axis=0), len(x))
        for size, sums in found.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(size + 1, size)), pa.array(np.arange(size + 1)), pa.array(sums)], names=["size", "k", "total"])

    parts = rows.select("embedding").mapInArrow(run, "size long, k long, total long").groupBy("size", "k").agg(F.sum("total").alias("total"))
    most = parts.where("k = size").orderBy(F.desc("total"), F.desc("size")).first()
    if most is None:
        return 0, np.empty(0, np.int64)
    sums = np.zeros(most["size"], np.int64)
    for k, total in parts.where((F.col("size") == most["size"]) & (F.col("k") < F.col("size"))).select("k", "total").collect():
        sums[k] = total
    return most["total"], sums


def covariance(rows: DataFrame, scale: float, size: int, n: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean products of the coordinates that ``centred`` gives the usable vectors of length ``size``."""

    def run(batches):
        total = 0.0
        for batch in batches:
            for _, x in scaled_vectors(batch.column(0), scale):
                if x.shape[1] == size:
                    x = centred(x)
                    total = total + x.T @ x
        if np.ndim(total):
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    sums = rows.select("embedding").mapInArrow(run, "i long, j long, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    i, j, total = (np.array(x) for x in zip(*sums))
    out = np.zeros((i.max() + 1, i.max() + 1))
    out[i, j] = out[j, i] = total / n
    return out


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by dynamically weighted Halley steps on QR decompositions."""
    k = len(a)
    x, low = a / np.linalg.norm(a), np.finfo(float).eps / k
    for _ in range(30):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        weight = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        q, _ = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(k)]))
        new = b / c * x + (weight - b / c) / np.sqrt(c) * q[:k] @ q[k:].T
        new, moved = (new + new.T) / 2, np.linalg.norm(new - x)
        x, low = new, min(1.0, low * (weight + b * low**2) / (1 + c * low**2))
        if moved < 1e-10 and 1 - low < 1e-10:
            break
    return x


def eigenvectors(a: np.ndarray, least: float | None = None) -> np.ndarray:
    """Orthonormal eigenvectors of a symmetric matrix, one per column, by spectral divide and conquer."""
    k = len(a)
    least = k * np.finfo(float).eps * np.linalg.norm(a) if least is None else least
    mean = np.trace(a) / k
    if k == 1 or np.linalg.norm(a - mean * np.eye(k)) <= least:
        return np.eye(k)
    # The mean always divides the eigenvalues; the median of the diagonal does so more evenly.
    best = None
    for shift in (np.median(np.diag(a)), mean, *(np.sort(np.diag(a))[1:] + np.sort(np.diag(a))[:-1]) / 2):
        above = (polar_factor(a - shift * np.eye(k)) + np.eye(k)) / 2
        rank = round(np.trace(above))
        if not 0 < rank < k:
            continue
        basis = np.linalg.qr(above @ np.random.default_rng(k).standard_normal((k, rank)))[0]
        basis = np.linalg.qr(above @ basis, mode="complete")[0]
        error = np.linalg.norm(basis[:, :rank].T @ a @ basis[:, rank:])
        if best is None or error < best[0]:
            best = error, basis, rank
        # An eigenvalue too near to the shift belongs to neither side; then another shift is tried.
        if error <= 10 * least:
            break
    _, basis, rank = best
    parts = [basis[:, :rank], basis[:, rank:]]
    return np.concatenate([q @ eigenvectors((m := q.T @ a @ q) / 2 + m.T / 2, least) for q in parts], axis=1)


def fit_whitening(rows: DataFrame, components: int = 32, scale: float = 64.0) -> Whitening:
    """Learns the whitening of ``rows`` (``embedding``), scaled and rounded down, from all usable vectors of the most frequent length."""
    n, sums = column_sums(rows, scale)
    if n == 0:
        return Whitening(0, sums, np.empty((0, 0)), np.empty(0), 0.0, scale)
    mean = sums / n
    spread = covariance(rows, scale, len(sums), n, lambda x: x - mean)
    vectors = eigenvectors(spread)
    values = np.einsum("ik,ij,jk->k", vectors, spread, vectors)
    order = np.argsort(-values, kind="stable")[:components]
    return Whitening(n, sums, vectors[:, order], values[order], float(np.trace(spread)), scale)


def identity_error(rows: DataFrame, model: Whitening) -> float | None:
    """The largest difference between the covariance of the whitened vectors and the identity; None without any variance."""
    used = np.flatnonzero(np.isfinite(model.project(np.zeros((1, len(model.sums))))[0])) if model.n else []
    if not len(used):
        return None
    found = covariance(rows, model.scale, len(model.sums), model.n, lambda x: model.project(x)[:, used])
    return float(np.abs(found - np.eye(len(used))).max())


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` for every usable vector of the fitted length; other vectors are left out.

    The deviation is the squared distance from the mean of the ``n`` fitted vectors, times
    n squared: an exact integer, or NULL where it exceeds a long. ``whitened`` has a value
    per component, NULL along a direction without variance.
    """

    def run(batches):
        for batch in batches:
            for at, x in scaled_vectors(batch.column(1), model.scale):
                if x.shape[1] != len(model.sums):
                    continue
                far = ((model.n * x - model.sums) ** 2).sum(axis=1) >= LONG_END * 0.999
                apart = np.where(far[:, None], 0, model.n * x.astype(np.int64) - model.sums)
                flat = model.project(x)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * flat.shape[1], pa.int32()), pa.array(flat.ravel(), from_pandas=True))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), pa.array((apart**2).sum(axis=1), mask=far), lists], names=["vec_id", "deviation", "whitened"])

    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, "vec_id long, deviation long, whitened array<double>")
