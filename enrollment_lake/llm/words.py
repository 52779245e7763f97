"""Vectorized words, shingles and stored intermediate tables shared by the text operators.

Texts are handled as the UTF-8 buffer of an Arrow column: no Python string is
made per word. A word alphabet is a table of 256 flags, which is exact for any
rule that treats all non-ASCII characters alike, since every byte of such a
character is 0x80 or above.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollment_lake.sources.lake import fresh_dir

#: Bytes hashed at a time; bounds the working memory for texts of any length.
SLICE_BYTES = 1 << 19


def alphabet(separators: Iterable[int]) -> np.ndarray:
    """Flags of the bytes that belong to words: all but ``separators``."""
    flags = np.ones(256, dtype=bool)
    flags[list(separators)] = False
    return flags


#: Words are what stands between ASCII white space.
SPACED = alphabet([0x20, *range(0x09, 0x0E)])
#: Words hold ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = alphabet([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, one to one."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _byte_values() -> np.ndarray:
    """A 64-bit value per byte, equal for the two cases of an ASCII letter."""
    codes = np.arange(256, dtype=np.uint64)
    codes[0x41:0x5B] += np.uint64(0x20)
    return mix(codes + np.uint64(0x9E3779B97F4A7C15))


RADIX = 0x5851F42D4C957F2D
_VALUES = _byte_values()
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd radix and of its inverse modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", RADIX), ("down", pow(RADIX, -1, 1 << 64))):
            x = np.full(size, base, dtype=np.uint64)
            x[0] = 1
            _POWERS[name] = np.multiply.accumulate(x)
    return _POWERS["up"], _POWERS["down"]


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its rows' offsets; a null counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if len(column) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


def _cuts(data: np.ndarray, flags: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of about SLICE_BYTES that end between words."""
    at = 0
    while at < len(data):
        end = min(at + SLICE_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~flags[data[end : end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + 4096, len(data))
        yield at, end
        at = end


class Words(NamedTuple):
    """Words of several texts: text ``i`` holds the words ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(data: np.ndarray, offsets: np.ndarray, flags: np.ndarray) -> Words:
    """A 64-bit hash of every word, ASCII case ignored, and its place in ``data``."""
    hashes, starts, ends = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for low, high in _cuts(data, flags):
        part = data[low:high]
        inside = flags[part]
        begins, closes = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        breaks = offsets[np.searchsorted(offsets, low) : np.searchsorted(offsets, high)] - low
        begins[breaks] = inside[breaks]
        breaks = breaks[breaks > 0] - 1
        closes[breaks] = inside[breaks]
        begin, close = np.flatnonzero(begins), np.flatnonzero(closes) + 1
        up, down = _powers(len(part))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * up[: len(part)], dtype=np.uint64)])
        hashes.append(mix((sums[close] - sums[begin]) * down[begin]))
        starts.append(begin + low)
        ends.append(close + low)
    at = np.concatenate(starts)
    return Words(np.concatenate(hashes), np.searchsorted(at, offsets).astype(np.int64), at, np.concatenate(ends))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; a shorter text is one run, and no words are none."""
    size = min(size, len(words))
    if size == 0:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        total = total * np.uint64(RADIX) + words[k : len(words) - size + 1 + k]
    return mix(total)


def distinct_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def runs_of(flat: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``flat[begins:begins + counts]``, one after another."""
    reached = np.cumsum(counts)
    return flat[np.repeat(begins - (reached - counts), counts) + np.arange(reached[-1] if len(reached) else 0)]


def slices(batch: pa.RecordBatch, most_bytes: int = 8 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most ``most_bytes``, or of one row."""
    if batch.num_rows < 2 or batch.nbytes <= most_bytes:
        yield batch
    else:
        half = batch.num_rows // 2
        yield from slices(batch.slice(0, half), most_bytes)
        yield from slices(batch.slice(half), most_bytes)


def map_batches(df: DataFrame, schema: str, convert: Callable[[pa.RecordBatch], pa.Table | pa.RecordBatch | None]) -> DataFrame:
    """``df`` with every Arrow batch converted, a slice at a time; ``None`` yields no rows."""

    def run(batches):
        for batch in batches:
            for out in map(convert, slices(batch)):
                if out is not None and out.num_rows:
                    yield from out.to_batches() if isinstance(out, pa.Table) else [out]

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the cluster's shared folder and read back.

    This cuts the lineage, survives lost executors and gives Spark the table's
    true size for its choice of joins.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key() -> F.Column:
    """Digest of the column ``text``, which tells apart rows that share an id."""
    return F.xxhash64(F.coalesce("text", F.lit("")))
