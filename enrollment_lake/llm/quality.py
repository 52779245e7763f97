"""Text quality by nearest-neighbour voting among labelled documents.

A text is described by how often it uses each kind of character triple and by how
much it repeats words and phrases. A truncated singular value decomposition of a
labelled sample turns these counts into short latent-semantic vectors. The
sample's vectors are broadcast; every document is compared with all of them by
exact cosine products, block by block, and its nearest neighbours vote with their
similarity as weight.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import SPACED, map_batches, shingle_hashes, split_words, text_buffer
from enrollment_lake.operators.joins import broadcast_if

#: Labelled documents of each class in the sample, its latent dimensions, and the voters of a document.
SAMPLE_PER_CLASS = 2000
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK_ROWS = 512
CLASSES = 16
REPEAT_BINS = 16


def _character_classes() -> np.ndarray:
    """Sixteen classes of bytes: letters by case, digits, blanks, line ends and groups of punctuation."""
    table = np.full(256, 15, np.int64)
    for number, members in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!?", ";:", "'\"", "()[]{}<>", "|", "#$%&*@^~", "-_/\\+="]):
        table[[ord(c) for c in members]] = number
    table[128:] = 14
    return table


_CLASSES = _character_classes()


def _repetition(hashes: np.ndarray) -> np.ndarray:
    """Shares of a text's words or phrases by how large a part of the text each one makes up."""
    _, counts = np.unique(hashes, return_counts=True)
    place = np.minimum(np.log2(len(hashes) / counts).astype(int), REPEAT_BINS // 2 - 1) + REPEAT_BINS // 2 * (counts > 1)
    return np.bincount(place, counts, REPEAT_BINS) / len(hashes)


def text_features(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One row of square-rooted shares per text; a text without words has zeros for them."""
    data, offsets = text_buffer(column)
    words = split_words(data, offsets, SPACED)
    out = np.zeros((len(offsets) - 1, CLASSES**3 + 2 * REPEAT_BINS), np.float32)
    for k, (low, high) in enumerate(zip(offsets[:-1], offsets[1:])):
        if high - low > 2:
            c = _CLASSES[data[low:high]]
            out[k, : CLASSES**3] = np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3) / (high - low - 2)
        own = words.hashes[words.first[k] : words.first[k + 1]]
        if len(own):
            out[k, CLASSES**3 : -REPEAT_BINS] = _repetition(own)
            out[k, -REPEAT_BINS:] = _repetition(shingle_hashes(own, 3))
    return np.sqrt(out)


class Voters(NamedTuple):
    """Projection into the latent space, and the sample's unit vectors with their labels."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, features: np.ndarray) -> np.ndarray:
        vectors = (features - self.mean) @ self.projection
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Similarity-weighted share of label 1 among each row's nearest neighbours."""
        near = self.place(features) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weights = np.maximum(np.take_along_axis(near, top, axis=1), 1e-6).astype(np.float64)
        return (weights * self.labels[top]).sum(axis=1) / weights.sum(axis=1)


def fit_voters(features: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent-semantic vectors of a labelled sample, by a randomized singular value decomposition."""
    mean, spread = features.mean(axis=0), features.std(axis=0)
    scale = np.where(spread > 0, 1 / np.sqrt(spread + 1e-3), 0).astype(np.float32)
    centred = (features - mean) * scale
    basis = np.random.default_rng(0).standard_normal((centred.shape[0], DIMENSIONS + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(centred @ (centred.T @ basis))
    _, _, directions = np.linalg.svd(basis.T @ centred, full_matrices=False)
    voters = Voters(mean, scale[:, None] * directions[:DIMENSIONS].T, np.empty(0), labels.astype(np.float64))
    return voters._replace(vectors=voters.place(features))


def sample_labels(labels: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` ids of each label, those of the smallest hashes; an id with several labels counts as its lowest."""
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    parts = [known.where(test).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for test in ("quality >= 1", "quality < 1")]
    return parts[0].union(parts[1]).select("doc_id", (F.col("quality") >= 1).cast("int").alias("label"))


def quality_scores(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, higher where label 1 is likelier.

    ``labels`` has ``doc_id`` and ``quality``; pass only those to learn from. Only
    ``text`` enters a score. NULL and empty texts are scored as texts without any
    character. Without any labelled document every score is 0.5. A column ``score``
    is replaced.
    """
    spark = docs.sparkSession
    chosen = sample_labels(labels, per_class)
    # At most 2 * per_class rows.
    texts = docs.select("doc_id", "text").join(broadcast_if(chosen, True), "doc_id").select("doc_id", "label", "text")

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = text_features(batch.column(2)).astype(np.float16)
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([r.tobytes() for r in rows], pa.binary())], names=["doc_id", "label", "features"])

    sample = map_batches(texts, "doc_id long, label int, features binary", describe).dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    model = None
    if sample.num_rows:
        features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(sample.num_rows, -1).astype(np.float32)
        model = fit_voters(features, sample["label"].to_numpy())
    shared = spark.sparkContext.broadcast(model)
    rest = docs.select(*(F.col(f"`{c}`") for c in docs.columns if c != "score"))

    def score(batches):
        voters = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                values = np.full(part.num_rows, 0.5) if voters is None else voters.score(text_features(part["text"]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.clip(values, 0, 1), pa.float64())], names=[*part.schema.names, "score"])

    return rest.mapInArrow(score, rest.withColumn("score", F.lit(0.5)).schema)
