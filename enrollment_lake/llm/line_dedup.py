"""Lines that several documents share, kept only in the document with the smallest id.

Line digests are range-partitioned and sorted by digest, document and position,
so that one pass over each partition meets the first occurrence of every line
first. Only lines to drop leave that pass. A very common line spans several
partitions; each partition also reports the digest it ends with, which settles
the first occurrence for those that follow. The result is a compressed bitmap of
kept lines per document; texts are not shuffled for the decision.
"""

from __future__ import annotations

import hashlib
import zlib
from array import array
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.llm.words import map_batches, slices, stored, text_key

BLANKS = " \t\n\v\f\r"
LAST_ID = (1 << 63) - 1
LINE = ["h1", "h2", "doc", "digest", "line"]


def _line_digests(min_chars: int):
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        digests, rows, lines, totals = bytearray(), array("q"), array("q"), array("q")
        for row, text in enumerate(batch.column(2)):
            parts = (text.as_py() or "").split("\n")
            for k, part in enumerate(parts):
                part = part.strip(BLANKS)
                if len(part) >= min_chars:
                    digests += hashlib.blake2b(part.encode().lower(), digest_size=16).digest()
                    rows.append(row)
                    lines.append(k)
                    totals.append(len(parts))
        pair = np.frombuffer(digests, np.int64).reshape(-1, 2)
        owner = pa.array(np.array(rows, np.int64))
        doc, key = batch.column(0).take(owner), batch.column(1).take(owner)
        return pa.RecordBatch.from_arrays([pa.array(pair[:, 0]), pa.array(pair[:, 1]), doc, key, *(pa.array(np.array(x, np.int64)) for x in (lines, totals))], names=[*LINE, "n_lines"])

    def run(batches):
        for batch in batches:
            yield from map(convert, slices(batch))

    return run


def _stream_repeats(batches):
    """Of sorted lines, those after their first document, and those whose first document may lie in an earlier partition.

    A last row without a line names the digest that the partition ends with and its first document here.
    """
    opening = held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        h1, h2, doc = (batch.column(k).to_numpy() for k in range(3))
        opening = opening or (h1[0], h2[0])
        begins = np.concatenate([[True], (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])])
        run = np.maximum.accumulate(np.where(begins, np.arange(len(doc)), 0))
        first = doc[run]
        if held and held[:2] == (h1[0], h2[0]):
            first[run == 0] = held[2]
        held = (h1[-1], h2[-1], first[-1])
        rows = np.flatnonzero((doc != first) | ((h1 == opening[0]) & (h2 == opening[1])))
        if len(rows):
            out = pa.Table.from_batches([batch]).take(pa.array(rows)).append_column("first", pa.array(first[rows]))
            yield from out.to_batches()
    if held:
        empty = pa.array([None], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([held[0]]), pa.array([held[1]]), empty, empty, empty, empty, pa.array([held[2]])], names=[*LINE, "n_lines", "first"])


def _bitmap(batch: pa.RecordBatch) -> pa.RecordBatch:
    maps = []
    for total, dropped in zip(batch["n_lines"].to_pylist(), batch["dropped"].to_pylist()):
        keep = np.ones(total, bool)
        keep[dropped] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.RecordBatch.from_arrays([batch["doc"], batch["digest"], pa.array(maps, pa.binary())], names=["doc", "digest", "kept_lines"])


def kept_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document with lines to drop: ``doc`` (its id), ``digest`` of its text and the bitmap ``kept_lines``.

    ``docs`` has ``doc_id`` and ``text``. Lines are compared without ASCII white
    space at both ends and without ASCII case; those under ``min_chars`` characters
    always stay. Rows with one id count as one document. A NULL id comes after all
    others. The bitmap is zlib-compressed, first line in the highest bit.
    """
    rows = docs.select(F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), text_key().alias("digest"), "text")
    lines = rows.mapInArrow(_line_digests(min_chars), "h1 long, h2 long, doc long, digest long, line long, n_lines long")
    ordered = lines.repartitionByRange(*LINE).sortWithinPartitions(*LINE)
    found = stored(ordered.mapInArrow(_stream_repeats, "h1 long, h2 long, doc long, digest long, line long, n_lines long, first long"), "repeated_lines")
    # One row per partition at most, so this side is small whatever the input.
    ends = found.where("line is null").groupBy("h1", "h2").agg(F.min("first").alias("earliest"))
    dropped = (
        found.where("line is not null")
        .join(F.broadcast(ends), ["h1", "h2"], "left")
        .where(F.col("doc") != F.least("first", "earliest"))
        .groupBy("doc", "digest")
        .agg(F.max("n_lines").alias("n_lines"), F.collect_set("line").alias("dropped"))
    )
    return map_batches(dropped, "doc long, digest long, kept_lines binary", _bitmap)


def _flags(bitmap: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=n).astype(bool)


def _apply_bitmaps(batches):
    """Replace the last column, the bitmap, by the text's number of lines and how many of them it drops."""
    for batch in batches:
        for part in slices(batch):
            at = part.schema.get_field_index("text")
            texts, before, dropped = [], [], []
            for text, bitmap in zip(part.column(at), part.column(part.num_columns - 1)):
                value = text.as_py()
                n, lost = (value or "").count("\n") + 1, 0
                if bitmap.is_valid:
                    keep = _flags(bitmap.as_py(), n)
                    lost = n - int(keep.sum())
                    value = "\n".join(compress(value.split("\n"), keep))
                texts.append(value)
                before.append(n)
                dropped.append(lost)
            columns = part.columns[:-1]
            columns[at] = pa.array(texts, part.schema.field(at).type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], names=[*part.schema.names[:-1], "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, and ``n_lines`` and ``n_dropped`` added.

    Every row stays, also one whose lines all go: its text is then empty. Added
    columns replace any of the same name.
    """
    bitmaps = stored(kept_line_bitmaps(docs, min_chars), "line_bitmaps")
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    rest = docs.select(*(F.col(f"`{c}`") for c in names))
    left = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.coalesce("doc_id", F.lit(LAST_ID)).cast("long").alias("doc"), text_key().alias("digest"))
    joined = left.join(bitmaps, ["doc", "digest"], "left").select(*(F.col(f"row.`{c}`") for c in names), "kept_lines")
    return joined.mapInArrow(_apply_bitmaps, T.StructType([*rest.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]))
