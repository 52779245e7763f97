"""Byte-level BPE encoding that reuses the tokens of shared passages, and decoding.

A rolling hash over the last bytes decides where a text is cut, so passages that
documents share are cut into the same chunks wherever they stand. Every distinct
chunk is encoded once. A cut may part a word or a run of spaces; around every cut
the text is therefore encoded again, up to the nearest places on both sides where
the tokens of the chunks and of the whole text are sure to begin alike. Documents
are first brought together by a chunk border they share, so copies meet in one task.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import RADIX, SLICE_BYTES, distinct_sorted, mix, runs_of, slices, text_buffer

#: Bytes that the rolling hash covers, and bits of it that are zero at a cut: chunks have 1,024 bytes on average.
WINDOW = 16
CUT_BITS = 10
#: Cuts nearer to the one before are left out, which keeps runs of one character whole.
LEAST_CHUNK = 64
#: Characters of chunks whose tokens a task remembers.
MEMORY = 1 << 24

# How byte-level tokenizers split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

# Last bytes of characters that are surely no white space: visible ASCII, and those
# that end none of the white space characters outside ASCII.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[[*range(0x8B, 0x8E), *range(0x8F, 0x9F), *range(0xA1, 0xA8), *range(0xAA, 0xAF), *range(0xB0, 0xC0)]] = True


def content_cuts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places inside the texts where the rolling hash cuts them, and the hash at each."""
    rolling, reach, power = _BYTES[data], 1, RADIX
    while reach < WINDOW:
        rolling[reach:] += rolling[:-reach] * np.uint64(power)
        reach, power = 2 * reach, power * power % (1 << 64)
    cuts = np.flatnonzero(rolling[:-1] >> np.uint64(64 - CUT_BITS) == 0) + 1
    text = np.searchsorted(offsets, cuts, side="right") - 1
    # Whole characters only, and only windows that lie in one text.
    cuts = cuts[(data[cuts] & 0xC0 != 0x80) & (cuts - offsets[text] >= WINDOW)]
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    return cuts, rolling[cuts - 1]


def sure_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a token begins whatever stands around: the bounds of texts, and white space after a visible character."""
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & _SOLID[data[:-1]]
    begins[offsets] = True
    return np.flatnonzero(begins)


def _parts(data: np.ndarray, edges: np.ndarray) -> pa.LargeStringArray:
    return pa.LargeStringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data))


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes each token stands for in a byte-level vocabulary.

    Visible Latin-1 characters stand for their own byte, and the characters from
    U+0100 on for the other bytes in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    byte = {chr(b): b for b in own} | {chr(0x100 + k): b for k, b in enumerate(others)}
    return [bytes(byte[c] for c in tokenizer.id_to_token(k) or "") for k in range(tokenizer.get_vocab_size())]


def byte_pair_encoder(tokenizer):
    """A faster encoder with the ids of ``tokenizer``, a byte-level one whose ids follow the order of its merges.

    It merges any neighbours that form a token, where the tokenizer has a list of
    pairs. That is the same if the tokenizer gives every token's own text as that one token.
    """
    import tiktoken

    special = {token.content: k for k, token in tokenizer.get_added_tokens_decoder().items()}
    ranks = {word: k for k, word in enumerate(token_bytes(tokenizer)) if word and k not in special.values()}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Encodes batches of texts as ``tokenizer`` does, remembering the tokens of chunks between batches."""

    def __init__(self, tokenizer):
        self.encoder = byte_pair_encoder(tokenizer)
        self.lengths = np.array([len(word) for word in token_bytes(tokenizer)], np.int64)
        self.known: dict[str, np.ndarray] = {}
        self.size = self.encoded = 0

    def _tokens(self, texts: list[str]) -> list[np.ndarray]:
        new = [text for text in texts if text not in self.known]
        if self.size > MEMORY:
            self.known, self.size, new = {}, 0, texts
        for text in new:
            self.known[text] = np.array(self.encoder.encode(text, allowed_special="all"), np.int32)
            self.size += len(text)
        self.encoded += len(new)
        return [self.known[text] for text in texts]

    def encode(self, column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, one after another, and the number of ids of each; a null is empty."""
        data, offsets = text_buffer(column)
        if not len(data):
            return np.empty(0, np.int32), np.zeros(len(offsets) - 1, np.int64)
        return self._joined(data, offsets, content_cuts(data, offsets)[0])

    def _joined(self, data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = distinct_sorted(np.concatenate([offsets, cuts]))
        sure = sure_bounds(data, offsets)
        # The text to encode again around each cut; cuts with no sure bound between them have it in common.
        joins = np.stack([sure[np.searchsorted(sure, cuts, side="right") - 1], sure[np.searchsorted(sure, cuts)]], axis=1)
        joins = joins[(joins[:, 0] < joins[:, 1]) & (np.diff(joins[:, 0], prepend=-1) > 0)]
        chunks = _parts(data, bounds).dictionary_encode()
        repairs = _parts(data, np.append(joins.ravel(), len(data))).take(pa.array(np.arange(0, joins.size, 2))).dictionary_encode()
        tokens = self._tokens(chunks.dictionary.to_pylist() + repairs.dictionary.to_pylist())
        flat = np.concatenate([*tokens, np.empty(0, np.int32)])
        ends = np.concatenate([[0], np.cumsum(self.lengths[flat])])
        sources = ends[np.concatenate([[0], np.cumsum([len(t) for t in tokens])])]
        # The result in pieces: each lies in one chunk, or is the text around a cut.
        edges = distinct_sorted(np.concatenate([offsets, joins.ravel(), cuts[sure[np.searchsorted(sure, cuts)] == cuts]]))
        begin, end = edges[:-1], edges[1:]
        chunk = np.searchsorted(bounds, begin, side="right") - 1
        source, start = chunks.indices.to_numpy()[chunk], bounds[chunk]
        at = np.searchsorted(begin, joins[:, 0])
        source[at], start[at] = repairs.indices.to_numpy() + len(chunks.dictionary), joins[:, 0]
        low, high = sources[source] + begin - start, sources[source] + end - start
        first, last = np.searchsorted(ends, low), np.searchsorted(ends, high)
        apart = (ends[np.minimum(first, len(flat))] != low) | (ends[np.minimum(last, len(flat))] != high)
        if apart.any():
            # Chunks and text disagree at such a bound: the texts concerned are encoded whole.
            whole = np.searchsorted(offsets, begin[apart], side="right")
            left = cuts[~np.isin(np.searchsorted(offsets, cuts, side="right"), whole)]
            if len(left) == len(cuts):
                raise ValueError("the tokenizer's tokens don't cover the bytes of a text")
            return self._joined(data, offsets, left)
        counts = last - first
        reached = np.concatenate([[0], np.cumsum(counts)])
        return runs_of(flat, first, counts), np.diff(reached[np.searchsorted(edges, offsets)])


@functools.cache
def byte_level_tokenizer(path: str):
    """The worker's tokenizer for the file ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


@functools.cache
def chunk_encoder(path: str) -> ChunkEncoder:
    """The worker's encoder for the tokenizer file ``path``, kept with its memory between tasks."""
    return ChunkEncoder(byte_level_tokenizer(path))


@functools.cache
def decoding_table(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens one after another, where each token's begin, and how many it has."""
    words = token_bytes(byte_level_tokenizer(path))
    sizes = np.array([len(word) for word in words], np.int64)
    return np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes


def _with_meeting_place(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Adds the smallest hash at a cut of each text, which its copies have too; null where there is no cut."""
    data, offsets = text_buffer(batch.column(1))
    place = np.full(batch.num_rows, np.iinfo(np.uint64).max)
    if len(data):
        cuts, hashes = content_cuts(data, offsets)
        np.minimum.at(place, np.searchsorted(offsets, cuts, side="right") - 1, mix(hashes))
    none = place == np.iinfo(np.uint64).max
    return pa.RecordBatch.from_arrays([*batch.columns, pa.array(place.view(np.int64), mask=none)], names=["doc_id", "text", "place"])


def _each_slice(convert: Callable[[pa.RecordBatch], pa.RecordBatch]):
    def run(batches):
        for batch in batches:
            for part in slices(batch, 8 * SLICE_BYTES):
                yield convert(part)

    return run


def encode_texts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id`` and ``ids``: the token ids as little-endian 32-bit integers.

    The ids are those that the tokenizer gives the whole text. A NULL or empty text
    has none. Every row is encoded, also those that share an id; other columns are left out.
    """

    def run(batches):
        encoder = chunk_encoder(tokenizer_file)

        def convert(part: pa.RecordBatch) -> pa.RecordBatch:
            ids, counts = encoder.encode(part.column(1))
            ends = np.concatenate([[0], np.cumsum(counts)]) * 4
            binary = pa.Array.from_buffers(pa.large_binary(), len(counts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
            return pa.RecordBatch.from_arrays([part.column(0), binary.cast(pa.binary())], names=["doc_id", "ids"])

        yield from _each_slice(convert)(batches)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    placed = rows.mapInArrow(_each_slice(_with_meeting_place), "doc_id long, text string, place long")
    placed = placed.withColumn("place", F.coalesce("place", F.xxhash64("text")))
    # Rebalancing splits a place that very many copies share over several tasks.
    together = placed.hint("rebalance", "place").sortWithinPartitions("place")
    return together.select("doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def decode_texts(rows: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds ``text`` to rows with ``doc_id`` and ``ids``; bytes that aren't UTF-8 become U+FFFD, and NULL ids give an empty text."""

    def run(batches):
        flat, begins, sizes = decoding_table(tokenizer_file)

        def convert(part: pa.RecordBatch) -> pa.RecordBatch:
            binary = part.column(1).fill_null(b"").cast(pa.large_binary())
            ends = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
            raw = binary.buffers()[2]
            ids = np.frombuffer(raw, "<u4")[ends[0] // 4 : ends[-1] // 4] if raw is not None and raw.size else np.empty(0, np.uint32)
            reached = np.concatenate([[0], np.cumsum(sizes[ids])])[(ends - ends[0]) // 4]
            out = pa.Array.from_buffers(pa.large_binary(), len(binary), [None, pa.py_buffer(reached.astype(np.int64)), pa.py_buffer(runs_of(flat, begins[ids], sizes[ids]))])
            try:
                text = out.cast(pa.large_string())
            except pa.ArrowInvalid:
                text = pa.array([x.decode("utf-8", "replace") for x in out.to_pylist()], pa.large_string())
            return pa.RecordBatch.from_arrays([*part.columns, text.cast(pa.string())], names=["doc_id", "ids", "text"])

        yield from _each_slice(convert)(batches)

    return rows.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, text string")
