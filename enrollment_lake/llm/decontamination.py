"""Benchmark passages in training texts, found with one FM-index per shard of documents.

A shard's words are numbered by the benchmark's vocabulary. A word outside it
ends every possible match, so the index holds the remaining runs of words, kept
apart by separators. Test phrases are searched backwards through the ranks of a
wavelet matrix over the runs' Burrows-Wheeler transform; occurrences are located
by walking to the next sampled suffix position and merged into removal spans.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.llm.words import ALPHANUMERIC, slices, split_words, text_buffer

#: Characters of benchmark text searched in one pass; a larger benchmark takes several.
PASS_CHARS = 32_000_000
#: Bytes of document text in one shard's index.
SHARD_BYTES = 1 << 23
#: Every so many text positions one is kept with its suffix.
SAMPLE_EVERY = 8

OVERLAP_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("hit_items", T.ArrayType(T.StringType())),
    T.StructField("hit_spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
]


class PhraseIndex:
    """FM-index over an array of word numbers, in which 0 separates runs."""

    def __init__(self, text: np.ndarray):
        text = np.concatenate([[0], text, [0]]).astype(np.int64)
        order = _suffix_order(text)
        before = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=1 << self.levels))])
        self.ones = []
        for level in range(self.levels - 1, -1, -1):
            bits = (before >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]))
            before = np.concatenate([before[bits == 0], before[bits == 1]])
        self.before = text[order - 1]
        # The first word of a run is sampled too, so that no walk leaves its run.
        kept = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.sampled = np.where(kept, order, -1)

    def step(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """First row of the suffixes that put ``words`` before those from ``rows`` on."""
        low, at = np.zeros_like(rows), rows
        for ones, level in zip(self.ones, range(self.levels - 1, -1, -1)):
            right = ((words >> level) & 1).astype(bool)
            zeros = len(ones) - 1 - ones[-1]
            low = np.where(right, zeros + ones[low], low - ones[low])
            at = np.where(right, zeros + ones[at], at - ones[at])
        return self.counts[words] + at - low

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase numbers and text positions of all occurrences of equally long phrases."""
        alive = np.flatnonzero((phrases < len(self.counts) - 1).all(axis=1))
        low, high = np.zeros(len(alive), np.int64), np.full(len(alive), len(self.before), np.int64)
        for k in range(phrases.shape[1] - 1, -1, -1):
            words = phrases[alive, k]
            low, high = self.step(words, low), self.step(words, high)
            found = low < high
            alive, low, high = alive[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(sizes.sum()) if len(sizes) else low
        walked = np.zeros(len(rows), np.int64)
        while len(open_rows := np.flatnonzero(self.sampled[rows] < 0)):
            rows[open_rows] = self.step(self.before[rows[open_rows]], rows[open_rows])
            walked[open_rows] += 1
        return np.repeat(alive, sizes), self.sampled[rows] + walked - 1


def _suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes in order, by prefix doubling; separators count as all different."""
    n, apart = len(text), text == 0
    rank = np.where(apart, np.cumsum(apart) - 1, text + apart.sum())
    width = 1
    while True:
        key = rank * (n + int(rank.max()) + 2)
        key[:-width] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if rank[order[-1]] == n - 1:
            return order
        width *= 2


class Phrases(NamedTuple):
    """Distinct windows of the benchmark's items: word hashes, and per length the windows and their items."""

    vocabulary: np.ndarray
    by_length: dict[int, tuple[np.ndarray, list[list[str]]]]


def phrases_of(items: list[tuple], window: int) -> Phrases:
    """Windows of ``window`` words of every ``(item id, text)``; a shorter item is one window."""
    data, offsets = text_buffer(pa.array([text for _, text in items], pa.string()))
    words = split_words(data, offsets, ALPHANUMERIC)
    vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
    found: dict[int, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))
    for (item, _), low, high in zip(items, words.first[:-1], words.first[1:]):
        size = min(window, high - low)
        for k in range(low, high - size + 1 if size else low):
            found[size][tuple(numbers[k : k + size] + 1)].update([] if item is None else [str(item)])
    return Phrases(vocabulary, {n: (np.array(list(x), np.int64), [sorted(v) for v in x.values()]) for n, x in found.items()})


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def search_shard(column: pa.ChunkedArray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[list[str]], list[list[dict]]]:
    """Per text of a shard: words, words inside benchmark windows, the items and the byte spans."""
    data, offsets = text_buffer(column)
    words = split_words(data, offsets, ALPHANUMERIC)
    n_texts, n = len(offsets) - 1, len(words.hashes)
    items: list[set[str]] = [set() for _ in range(n_texts)]
    cover = np.zeros(n + 1, np.int64)
    shortest = min(phrases.by_length, default=0)
    if n and shortest:
        near = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
        known = phrases.vocabulary[near] == words.hashes
        # A separator position before each text keeps runs of neighbouring texts apart.
        owner = np.searchsorted(words.first, np.arange(n), side="right") - 1
        spread = np.arange(n) + owner + 1
        numbers = np.zeros(n + n_texts + 1, np.int64)
        numbers[spread[known]] = near[known] + 1
        starts, ends = _runs(numbers > 0)
        long = ends - starts >= shortest
        starts, sizes = starts[long], ends[long] - starts[long]
        if len(starts):
            first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
            inside = np.arange(sizes.sum() + len(sizes)) - np.repeat(first, sizes + 1)
            source = np.repeat(starts, sizes + 1) + inside
            text = np.where(inside < np.repeat(sizes, sizes + 1), numbers[np.minimum(source, len(numbers) - 1)], 0)
            back = np.full(len(numbers), -1, np.int64)
            back[spread] = np.arange(n)
            index = PhraseIndex(text)
            for size, (windows, names) in phrases.by_length.items():
                which, at = index.find(windows)
                at = back[source[at]]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + size, -1)
                for text_no, phrase in set(zip(owner[at].tolist(), which.tolist())):
                    items[text_no].update(names[phrase])
    hit = np.cumsum(cover)[:-1] > 0
    sums = np.concatenate([[0], np.cumsum(hit)])
    counts = sums[words.first[1:]] - sums[words.first[:-1]]
    spans: list[list[dict]] = []
    for k in range(n_texts):
        low, high = words.first[k], words.first[k + 1]
        begin, end = _runs(hit[low:high]) if counts[k] else ((), ())
        spans.append([{"start": int(words.starts[low + a] - offsets[k]), "end": int(words.ends[low + b - 1] - offsets[k])} for a, b in zip(begin, end)])
    return np.diff(words.first), counts, [sorted(x) for x in items], spans


def _merged(spans: list[list[dict]]) -> list[dict]:
    out: list[dict] = []
    for x in sorted((x for part in spans for x in part), key=lambda x: (x["start"], x["end"])):
        if out and x["start"] <= out[-1]["end"]:
            out[-1] = {"start": out[-1]["start"], "end": max(out[-1]["end"], x["end"])}
        else:
            out.append(x)
    return out


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = 13, text: str = "text", pass_chars: int = PASS_CHARS, cut: bool = False) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits
    and non-ASCII characters, ASCII case ignored. A passage is any ``window``
    consecutive words of an item, or a whole shorter item. Added columns, which
    replace any of the same name: ``n_words``, ``n_hit`` (words inside passages),
    ``hit_items`` (item ids as strings, sorted) and ``hit_spans`` (merged spans to
    remove, as UTF-8 byte offsets). Texts and items that are NULL or empty have no
    words; an item without an id is searched, but not named in ``hit_items``. Without items nothing is hit.

    The items are broadcast in portions of at most ``pass_chars`` characters (or
    one item); each portion takes one search of every shard. With ``cut``, the texts
    come back without their ``hit_spans``.
    """
    spark = docs.sparkSession
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = total // pass_chars + 1
    names = [f.name for f in OVERLAP_FIELDS]
    rest = [f for f in docs.schema.fields if f.name not in names]
    found = docs.select(*(F.col(f"`{f.name}`") for f in rest))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        shared = spark.sparkContext.broadcast(phrases_of([tuple(x) for x in part.collect()], window))
        found = found.mapInArrow(_searcher(shared, text, first=k == 0, cut=cut and k == passes - 1), T.StructType(rest + OVERLAP_FIELDS))
    return found


def _searcher(shared, text: str, first: bool, cut: bool):
    def convert(batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches)
        n_words, n_hit, items, spans = search_shard(table[text], shared.value)
        if not first:
            items = [sorted({*a, *b}) for a, b in zip(items, table["hit_items"].to_pylist())]
            spans = [_merged([a, b]) for a, b in zip(spans, table["hit_spans"].to_pylist())]
            n_hit = _words_in(table[text], spans)
            table = table.drop_columns([f.name for f in OVERLAP_FIELDS])
        if cut:
            column = pa.array(map(_without, table[text].to_pylist(), spans), table.schema.field(text).type)
            table = table.set_column(table.schema.get_field_index(text), table.schema.field(text), column)
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for field, values, kind in zip(OVERLAP_FIELDS, (n_words, n_hit, items, spans), (pa.int64(), pa.int64(), pa.list_(pa.string()), span)):
            table = table.append_column(field.name, pa.array(values, kind))
        return table.to_batches()

    def run(batches):
        held, size = [], 0
        for batch in (part for whole in batches for part in slices(whole, SHARD_BYTES)):
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= SHARD_BYTES:
                yield from convert(held)
                held, size = [], 0
        if held:
            yield from convert(held)

    return run


def _words_in(column: pa.ChunkedArray, spans: list[list[dict]]) -> list[int]:
    data, offsets = text_buffer(column)
    starts = split_words(data, offsets, ALPHANUMERIC).starts
    return [sum(int(np.searchsorted(starts, at + x["end"]) - np.searchsorted(starts, at + x["start"])) for x in part) for at, part in zip(offsets, spans)]


def _without(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without ``spans``; NULL stays NULL."""
    if text is None or not spans:
        return text
    raw = text.encode()
    edges = [0, *(x[k] for x in spans for k in ("start", "end")), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def is_contaminated() -> Column:
    """Whether at least a twentieth of a document's words lies in benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
