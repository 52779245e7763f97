"""Importance resampling of documents towards a target text distribution.

Words, or runs of words, fall into hash buckets. How much more common a bucket is in
the target than in the corpus gives its gain, and a document weighs the mean gain of
its runs. Noise drawn from a document's id turns weights into a draw without
replacement: the documents with the highest sums of weight and noise are drawn.

A quantile sketch brackets the score that the last drawn document has. Exact counts
above and inside the bracket confirm it or widen it, and only the bracket is sorted to
find where the draw ends.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollment_lake.llm.words import ALPHANUMERIC, slices, split_words, stored, text_buffer

#: Ranks of the quantile sketch are right to one part in this many.
SKETCH_ACCURACY = 10_000


def _run_checksums(data: np.ndarray, offsets: np.ndarray, run_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32 of every run of 1 to ``run_words`` lower-case words, the text each belongs to, and the texts' numbers of words.

    Each distinct word, and each distinct continuation of a run, is computed once.
    """
    words = split_words(data, offsets, ALPHANUMERIC)
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    known = pa.array(words.hashes).dictionary_encode()
    which, first = known.indices.to_numpy().astype(np.int64), np.empty(len(known.dictionary), np.int64)
    first[which[::-1]] = np.arange(len(which))[::-1]
    raw = data.tobytes()
    spelled = [raw[a:b].lower() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
    sums = np.array([zlib.crc32(word) for word in spelled], np.int64)[which] if len(which) else np.empty(0, np.int64)
    found, texts = [sums], [text]
    for length in range(2, run_words + 1):
        inside = text[length - 1 :] == text[: len(text) - length + 1]
        keys, back = np.unique(((sums[: len(inside)] << 31) | which[length - 1 :])[inside], return_inverse=True)
        longer = [zlib.crc32(b" " + spelled[key & 0x7FFFFFFF], key >> 31) for key in keys.tolist()]
        sums = np.zeros(len(inside), np.int64)
        sums[inside] = np.array(longer, np.int64)[back] if len(keys) else 0
        found.append(sums[inside])
        texts.append(text[: len(inside)][inside])
    return np.concatenate(found), np.concatenate(texts), counts


def bucket_counts(docs: DataFrame, run_words: int, buckets: int) -> np.ndarray:
    """How many runs of words of all texts fall into each bucket."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                sums, _, _ = _run_checksums(*text_buffer(part.column(0)), run_words)
                total += np.bincount(sums % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus, rounded down."""
    n, everything, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = lambda s, t: math.log((t + 1) * (everything + n) / ((s + 1) * (wanted + n)))
    return np.array([math.floor(1000 * ratio(s, t)) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, run_words: int) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the mean gain of a text's runs rounded down; 0 without words."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sums, text, words = _run_checksums(*text_buffer(part.column(1)), run_words)
                runs, total = np.bincount(text, minlength=len(words)), np.zeros(len(words), np.int64)
                np.add.at(total, text, gains[sums % len(gains)])
                arrays = [part.column(0), pa.array(words), pa.array(runs), pa.array(total // np.maximum(runs, 1))]
                yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_features", "weight"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def draw_noise(doc_id: str, seed: int) -> Column:
    """Thousandths of a standard Gumbel variable that depends on seed and id alone, rounded down."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit("")))
    digits = F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((digits + F.lit(0.5)) / F.lit(4294967296.0)))).cast("long")


def _bracket(scored: DataFrame, wanted: int, total: int) -> tuple[int, int, int]:
    """Two scores with the ``wanted``-th best of ``total`` between them, and how many rows lie above both."""
    place, margin = 1 - wanted / total, 2 / SKETCH_ACCURACY
    while True:
        ranks = [max(0.0, place - margin), min(1.0, place + margin)]
        low, high = scored.agg(F.percentile_approx("score", ranks, SKETCH_ACCURACY)).first()[0]
        counts = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if counts[0] < wanted <= counts[0] + counts[1]:
            return low, high, counts[0]
        margin *= 8


def _numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with their ``position`` from 1 on, the highest score and then the smallest id first, counted over all tasks."""
    order = [F.col("score").desc(), F.col("doc_id").asc_nulls_last(), F.col("row")]
    places = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), name)
    # The upper bits of a place are the task's number; one row per task gives the rows before it.
    task, inside = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = places.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = sizes.select("task", (F.sum("n").over(Window.orderBy("task")) - F.col("n")).alias("before"))
    return places.withColumn("task", task).join(F.broadcast(before), "task").withColumn("position", F.col("before") + inside + 1)


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 10, run_words: int = 1, buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Draws ``percent`` of the ``docs`` (``doc_id``, ``text``) with at least ``least_words`` words, favouring those like ``target`` (``text``).

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row;
    the rank is NULL for rows that aren't drawn. A NULL text has no words. Equal scores
    go to the smaller id, a NULL id last; rows that share an id are drawn one by one.
    """
    gains = bucket_gains(bucket_counts(docs, run_words, buckets), bucket_counts(target, run_words, buckets))
    weights = document_weights(docs, gains, run_words)
    scored = weights.withColumn("score", F.col("weight") + draw_noise("doc_id", seed)).withColumn("row", F.monotonically_increasing_id())
    scored = stored(scored, "resampling_scores")
    columns = ["doc_id", "n_features", "weight", "score"]
    able = F.col("n_words") >= least_words
    total = scored.where(able).count()
    wanted = percent * total // 100
    if wanted == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    low, high, above = _bracket(scored.where(able), wanted, total)
    best = _numbered(scored.where(able & (F.col("score") > high)), "resampling_best")
    border = _numbered(scored.where(able & F.col("score").between(low, high)), "resampling_border")
    rank = F.when(F.col("position") <= wanted - above, F.col("position") + above)
    rest = scored.where(~able | (F.col("score") < low))
    return best.select(*columns, F.col("position").alias("rank")).union(border.select(*columns, rank)).union(rest.select(*columns, F.lit(None).cast("long")))
