"""Exact top-k inner-product search by distributed histogram selection.

Every candidate is scored against every query. Histograms of the scores, summed
over all tasks, locate the bin that holds each query's kth best score; that bin
is then divided again until it is one score wide. A last pass returns only the
candidates at or above that score. Queries are taken in groups of bounded size,
which are broadcast; candidates are never moved.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollment_lake.llm.words import stored

#: Queries scored in one pass, candidates scored at once, and bins of a histogram.
GROUP_QUERIES = 4096
CHUNK_ROWS = 1024
BINS = 256
NO_ID = (1 << 63) - 1
LONGEST = (1 << 63) - 1


class Queries(NamedTuple):
    """A group of equally long queries and the score interval that holds each one's kth best score."""

    rows: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    width: np.ndarray
    wanted: np.ndarray


def _integers(scale: float):
    """Rows of finite vectors as scaled integers, with a row number and the squared length."""

    def run(batches):
        at = TaskContext.get().partitionId() << 36
        for batch in batches:
            ids, asked, vectors = batch.column(0).fill_null(NO_ID), batch.column(1), batch.column(2)
            out = []
            for vector in vectors.to_pylist():
                x = None if vector is None or None in vector else np.floor(np.array(vector, np.float64) * scale)
                out.append(None if x is None or not np.isfinite(x).all() else x)
            good = [k for k, x in enumerate(out) if x is not None]
            if good:
                take = pa.array(good)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(at, at + len(good))), ids.take(take), asked.take(take), pa.array([len(out[k]) for k in good], pa.int32()), pa.array([float(out[k] @ out[k]) for k in good]), pa.array([out[k].tobytes() for k in good], pa.binary())],
                    names=["row", "id", "asked", "size", "norm", "vector"],
                )
                at += len(good)

    return run


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors.to_pylist()), np.float64).reshape(len(vectors), size)


def _scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits become the largest or smallest long."""
    most = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(candidates).max(initial=0)
    if most < 1 << 53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(queries).astype(object) @ whole(candidates).astype(object).T, -LONGEST, LONGEST).astype(np.int64)


def _chunks(batches, queries: Queries):
    """Scores of some candidates, their ids, and which pairs are a query's own row."""
    for batch in batches:
        for at in range(0, batch.num_rows, CHUNK_ROWS):
            part = batch.slice(at, CHUNK_ROWS)
            rows, ids = part.column(0).to_numpy(), part.column(1).to_numpy()
            scores = _scores(queries.vectors, _matrix(part.column(2), queries.vectors.shape[1]))
            near = np.minimum(np.searchsorted(queries.rows, rows), len(queries.rows) - 1)
            own = np.flatnonzero(queries.rows[near] == rows)
            other = np.ones(scores.shape, bool)
            other[near[own], own] = False
            yield scores, ids, other


def _histogram(shared):
    """Counts of scores per query and bin, from the best bin down to where this task alone has enough."""

    def run(batches):
        q: Queries = shared.value
        n = len(q.rows)
        counts = np.zeros(n * BINS, np.int64)
        for scores, _, other in _chunks(batches, q):
            bins = np.floor_divide(scores - q.low[:, None], q.width[:, None])
            inside = other & (scores >= q.low[:, None]) & (scores < q.high[:, None])
            counts += np.bincount((bins + np.arange(n)[:, None] * BINS)[inside], minlength=n * BINS)
        counts = counts.reshape(n, BINS)
        better = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1] - counts
        query, bin_no = np.nonzero((counts > 0) & (better < q.wanted[:, None]))
        if len(query):
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(bin_no), pa.array(counts[query, bin_no])], names=["query", "bin", "n"])

    return run


def _best(shared, k: int):
    """This task's best candidates at or above each query's kth score, ties by id."""

    def run(batches):
        q: Queries = shared.value
        held = [np.empty(0, np.int64)] * 3
        for scores, ids, other in _chunks(batches, q):
            query, at = np.nonzero(other & (scores >= q.low[:, None]))
            held = [np.concatenate(x) for x in zip(held, (query, scores[query, at], ids[at]))]
            order = np.lexsort((held[2], -held[1], held[0]))
            held = [x[order] for x in held]
            first = np.searchsorted(held[0], held[0])
            held = [x[np.arange(len(first)) - first < k] for x in held]
        if len(held[0]):
            yield pa.RecordBatch.from_arrays([pa.array(q.rows[held[0]]), pa.array(held[2]), pa.array(held[1])], names=["query_row", "vec_id", "score"])

    return run


def _narrow(candidates: DataFrame, q: Queries) -> Queries:
    """``q`` with ``low`` at the kth best score, or as it was where there are fewer candidates."""
    context = candidates.sparkSession.sparkContext
    while q.wanted.any():
        found = candidates.mapInArrow(_histogram(context.broadcast(q)), "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n")).toPandas()
        counts = np.zeros((len(q.rows), BINS), np.int64)
        counts[found["query"], found["bin"]] = found["n"]
        reached = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
        enough = (reached >= q.wanted[:, None]) & (q.wanted > 0)[:, None]
        at, any_bin = enough.sum(axis=1) - 1, enough.any(axis=1)
        rows = np.arange(len(at))
        low = np.where(any_bin, q.low + at * q.width, q.low)
        ahead = reached[rows, at] - counts[rows, at]
        wanted = np.where(any_bin & (q.width > 1), q.wanted - ahead, 0)
        q = q._replace(low=low, high=low + q.width, wanted=wanted, width=np.maximum(1, -(-q.width // BINS)))
    return q


def top_inner_products(vectors: DataFrame, asked: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` rows of highest integer inner product for every row where ``asked`` is true.

    ``vectors`` has ``vec_id`` and ``embedding``. Components become
    ``floor(scale * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, a NULL id last. A query is compared with
    every row but its own, repeated rows included, and gets all of them if they are
    fewer than ``k``. Vectors that are NULL or hold a NULL or non-finite component
    take no part, and vectors of different length are not compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.coalesce(asked, F.lit(False)), F.col("embedding").cast("array<double>"))
    table = stored(rows.mapInArrow(_integers(scale), "row long, id long, asked boolean, size int, norm double, vector binary"), "integer_vectors")
    found = []
    for size, n, norm in table.groupBy("size").agg(F.sum(F.col("asked").cast("long")), F.max("norm")).collect():
        same = table.where(F.col("size") == size)
        candidates = same.select("row", "id", "vector")
        groups = -(-n // (GROUP_QUERIES // 2))
        for g in range(groups):
            part = same.where("asked").where(F.pmod(F.xxhash64("row"), F.lit(groups)) == g).select("row", "norm", "vector").orderBy("row").toArrow()
            if part.num_rows:
                reach = np.minimum(np.ceil(np.sqrt(part["norm"].to_numpy() * norm)) + 1, 2.0**62 - 1).astype(np.int64)
                q = Queries(part["row"].to_numpy(), _matrix(part["vector"], size), -reach, reach + 1, 2 * reach // BINS + 1, np.full(len(reach), k))
                q = _narrow(candidates, q)
                found.append(candidates.mapInArrow(_best(spark.sparkContext.broadcast(q), k), "query_row long, vec_id long, score long"))
    schema = "query_id long, rank int, vec_id long, score long"
    if not found:
        return spark.createDataFrame([], schema)
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    ids = table.where("asked").select(F.col("row").alias("query_row"), F.col("id").alias("query_id"))
    return ranked.join(ids, "query_row").select("query_id", "rank", F.when(F.col("vec_id") != NO_ID, F.col("vec_id")).alias("vec_id"), "score")
