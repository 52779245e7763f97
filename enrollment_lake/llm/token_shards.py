"""Tokenized documents in binary shards with Elias-Fano coded boundaries.

A shard is two files. ``.ids`` is the concatenated token ids of its documents,
two or four bytes each. ``.idx`` holds where every document begins and the
documents' ids, both as Elias-Fano sequences: about two bits and the low bits of
a value each, and any entry is found through a select structure without a table
of 64-bit offsets. Shards follow the order of document ids.
"""

from __future__ import annotations

import io
import struct
import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollment_lake.llm.chunk_bpe import chunk_encoder
from enrollment_lake.llm.warc import open_input, open_output
from enrollment_lake.llm.words import slices, stored, text_key
from enrollment_lake.sources.lake import fresh_dir

BLOCK_BITS = 512
#: Documents read from a shard at a time.
READ_DOCS = 1024


class EliasFano:
    """A sequence of non-decreasing non-negative integers in near-minimal space, with random access."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes):
        self.n, self.low_bits = n, low_bits
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        ones = np.unpackbits(self.high).reshape(-1, BLOCK_BITS).sum(axis=1, dtype=np.int64)
        self.before = np.concatenate([[0], np.cumsum(ones)])

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_bits = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = np.packbits((values[:, None] >> np.arange(low_bits)) & 1) if n else np.empty(0, np.uint8)
        places = (values >> low_bits) + np.arange(n)
        high = np.zeros(-(-(int(places[-1]) + 1 if n else 1) // BLOCK_BITS) * BLOCK_BITS, np.uint8)
        high[places] = 1
        return cls(n, low_bits, low.tobytes(), np.packbits(high).tobytes())

    def select(self, at: np.ndarray) -> np.ndarray:
        """The values at positions ``at``."""
        at = np.asarray(at, np.int64)
        block = np.searchsorted(self.before, at, side="right") - 1
        bits = np.unpackbits(self.high.reshape(-1, BLOCK_BITS // 8)[block], axis=1)
        inside = (np.cumsum(bits, axis=1, dtype=np.int64) > (at - self.before[block])[:, None]).argmax(axis=1)
        places = at[:, None] * self.low_bits + np.arange(self.low_bits)
        low = (((self.low[places >> 3] >> (7 - (places & 7)).astype(np.uint8)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(axis=1)
        return ((block * BLOCK_BITS + inside - at) << self.low_bits) | low

    def write(self, out: io.BufferedIOBase) -> None:
        out.write(struct.pack("<4q", self.n, self.low_bits, len(self.low), len(self.high)) + self.low.tobytes() + self.high.tobytes())

    @classmethod
    def read(cls, source: io.BufferedIOBase) -> EliasFano:
        n, low_bits, low, high = struct.unpack("<4q", source.read(32))
        return cls(n, low_bits, source.read(low), source.read(high))


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 0) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into shards in ascending order of id; returns the list of shards.

    Every text is encoded as the tokenizer does with the whole of it, special tokens
    included, and closed by ``end_id``; a NULL text is empty. A
    NULL id comes first. Rows that share an id follow each other in the order of
    their texts' digests. The list has ``shard``, ``path`` (without the ending),
    ``n_docs`` and ``n_tokens``.
    """
    folder = fresh_dir(docs.sparkSession, "token_shards")

    def run(batches):
        encoder = chunk_encoder(tokenizer_file)
        width = "<u2" if max(len(encoder.lengths), end_id + 1) <= 1 << 16 else "<u4"
        path, out, ids, sizes = f"{folder}/{uuid.uuid4().hex}", None, [], []
        for batch in batches:
            out = out or open_output(f"{path}.ids")
            for part in slices(batch):
                tokens, counts = encoder.encode(part.column(1))
                out.write(np.insert(tokens, np.cumsum(counts), end_id).astype(width).tobytes())
                ids.append(part.column(0))
                sizes.append(counts + 1)
        if out is None:
            return
        out.close()
        names, bounds = pa.chunked_array(ids, pa.int64()), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
        known = names.drop_null().to_numpy()
        least = int(known[0]) if len(known) else 0
        with open_output(f"{path}.idx") as index:
            index.write(struct.pack("<3q", int(width[2]), names.null_count, least))
            EliasFano.of(bounds).write(index)
            EliasFano.of(known - least).write(index)
        yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "path": path, "n_docs": len(names), "n_tokens": int(bounds[-1])}])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("digest")).repartitionByRange("doc_id", "digest").sortWithinPartitions("doc_id", "digest")
    return stored(ordered.select("doc_id", "text").mapInArrow(run, "shard long, path string, n_docs long, n_tokens long"), "token_shard_list")


def read_token_shards(shards: DataFrame) -> DataFrame:
    """Every document of the shards: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""

    def run(batches):
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_input(f"{path}.idx") as index:
                    width, n_null, least = struct.unpack("<3q", index.read(24))
                    bounds, names = EliasFano.read(index), EliasFano.read(index)
                with open_input(f"{path}.ids") as source:
                    for at in range(0, bounds.n - 1, READ_DOCS):
                        edges = bounds.select(np.arange(at, min(at + READ_DOCS, bounds.n - 1) + 1))
                        ids = np.frombuffer(source.read(int(edges[-1] - edges[0]) * width), f"<u{width}").astype("<u4")
                        place = np.arange(at, at + len(edges) - 1) - n_null
                        doc_ids = np.where(place < 0, 0, names.select(np.maximum(place, 0)) + least) if names.n else np.zeros(len(place), np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(doc_ids, mask=place < 0),
                                pa.array(edges[:-1] + start),
                                pa.array(np.diff(edges)),
                                pa.array([ids[a:b].tobytes() for a, b in zip(edges[:-1] - edges[0], edges[1:] - edges[0])], pa.binary()),
                            ],
                            names=["doc_id", "start", "n_tokens", "ids"],
                        )

    # One row per shard, so a single ordered window over the list stays small.
    before = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return shards.select("path", before.alias("start")).repartition(max(1, shards.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")
