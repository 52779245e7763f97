"""Texts scored by an n-gram language model that keeps every n-gram of its training texts.

Documents are worked on in blocks. Each block sends its distinct n-grams, in ranges
of their keys, to where all counts of a range are summed, and gets back the totals
that differ from its own. A block so holds the part of the model that its texts can
reach, and no task holds more than that or one range.

That part becomes an automaton. Its states are the n-grams seen in training that can
stand before a word. A word leaves a state by the arc of the n-gram that it completes;
if training holds no such n-gram, the state's failure arc leads to its next shorter
suffix, at the cost of that state's back-off weight. One pass over the words carries
the state along and gathers the log-probabilities.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import SPACED, mix, split_words, stored, text_buffer

#: After a context seen ``c`` times, the chances after the next shorter one weigh as much
#: as ``SPREAD * c ** GROWTH`` occurrences: a context goes on meeting new words, but ever
#: more rarely.
SPREAD, GROWTH = 2.0, 0.75
BLOCK_BYTES = 1 << 22
#: Words that a pass reads one after another; it reads many such runs side by side.
RUN = 1024
#: Stands for the end of a text among the word hashes.
END = np.uint64(0x656E64)
#: Bits of an n-gram's hash in its key, below its number of words. Among 10 billion
#: n-grams one shares its key with another with odds of about one in 2 million.
KEY_BITS = 54
_RADIX = np.uint64(0x9E3779B97F4A7C15)

BLOCK = "block long, n_learned long, doc_ids array<long>, held_out array<boolean>, offsets array<long>, texts binary"


class Grams(NamedTuple):
    """Tokens of a block: text ends, places within texts, and each token's n-grams per length as positions in ``keys``."""

    ends: np.ndarray
    before: np.ndarray
    keys: np.ndarray
    at: list[np.ndarray]


def _blocks(batches):
    """Documents in blocks of about BLOCK_BYTES of text."""

    def block(held: list[pa.RecordBatch], number: int) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        data, offsets = text_buffer(table.column(2))
        words = split_words(data, offsets, SPACED)
        learned = int((np.diff(words.first) + 1)[~table.column(1).to_numpy()].sum())
        one = lambda x, kind: pa.array([x], pa.list_(kind))
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), pa.array([learned]), one(table.column(0).to_pylist(), pa.int64()), one(table.column(1).to_pylist(), pa.bool_()), one(offsets, pa.int64()), pa.array([pa.compress(data.tobytes(), "zstd", asbytes=True)], pa.binary())],
            names=["block", "n_learned", "doc_ids", "held_out", "offsets", "texts"],
        )

    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            held.append(batch.slice(at, 512))
            size += held[-1].get_total_buffer_size() * held[-1].num_rows // batch.num_rows
            if size >= BLOCK_BYTES:
                yield block(held, number)
                number, held, size = number + 1, [], 0
    if held:
        yield block(held, number)


def _grams(offsets: pa.ListScalar, texts: pa.BinaryScalar, order: int) -> Grams:
    offsets = offsets.values.to_numpy()
    data = np.frombuffer(pa.decompress(texts.as_buffer(), int(offsets[-1]), "zstd"), np.uint8)
    words = split_words(data, offsets, SPACED)
    hashes = np.insert(words.hashes, words.first[1:], END)
    sizes = np.diff(words.first) + 1
    ends = np.cumsum(sizes)
    before = np.arange(len(hashes)) - np.repeat(ends - sizes, sizes)
    found, grams = [], hashes
    for n in range(1, order + 1):
        if n > 1:
            grams = mix(np.concatenate([grams[:1], grams[:-1]]) * _RADIX + hashes)
        found.append(((grams >> np.uint64(64 - KEY_BITS)) | np.uint64(n << KEY_BITS))[before >= n - 1])
    keys, at = np.unique(np.concatenate(found), return_inverse=True)
    return Grams(ends, before, keys, np.split(at, np.cumsum([len(x) for x in found])[:-1]))


def _own_counts(grams: Grams, held_out: pa.ListScalar) -> np.ndarray:
    """How often each n-gram stands in the block's training texts."""
    learned = np.repeat(~held_out.values.to_numpy(zero_copy_only=False), np.diff(grams.ends, prepend=0))
    return sum(np.bincount(at[learned[grams.before >= n]], minlength=len(grams.keys)) for n, at in enumerate(grams.at))


def _pack(values: np.ndarray) -> bytes:
    """How many numbers, and their bytes ordered by weight and compressed, so that leading zeros take no room."""
    planes = np.ascontiguousarray(values.astype("<u8").view("u1").reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: pa.BinaryScalar) -> np.ndarray:
    raw = packed.as_buffer()
    planes = pa.decompress(raw.slice(8), 8 * int.from_bytes(raw.slice(0, 8).to_pybytes(), "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(8, -1).T).view("<u8").ravel()


def _send_counts(order: int, range_bits: int):
    """Each block's n-grams and their counts, one row per range of keys."""

    def run(batches):
        for batch in batches:
            for block, held_out, offsets, texts in zip(*batch.columns):
                grams = _grams(offsets, texts, order)
                own = _own_counts(grams, held_out)
                ranges = (grams.keys >> np.uint64(KEY_BITS - range_bits)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(ranges)) + 1, [len(ranges)]])
                for a, b in zip(cuts[:-1], cuts[1:]):
                    row = ([int(ranges[a])], [block.as_py()], [int(a)], [_pack(np.diff(grams.keys[a:b], prepend=np.uint64(0)))], [_pack(own[a:b])])
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], names=["range", "block", "first", "keys", "n"])

    return run


def _sum_counts(table: pa.Table) -> pa.Table:
    """For every block of one range, the places and totals of n-grams that other blocks' training texts hold too."""
    keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table["keys"]]
    own = np.concatenate([_unpack(x) for x in table["n"]]).astype(np.int64)
    cuts = np.cumsum([0] + [len(x) for x in keys])
    names, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, own).astype(np.int64)
    n_words = int((totals[names >> np.uint64(KEY_BITS) == 1] > 0).sum())
    totals = totals[at]
    places, counts = [], []
    for first, a, b in zip(table["first"].to_pylist(), cuts[:-1], cuts[1:]):
        more = np.flatnonzero(totals[a:b] != own[a:b])
        places.append(_pack(np.diff(more + first, prepend=0)) if len(more) else None)
        counts.append(_pack(totals[a:b][more]) if len(more) else None)
    fresh = [n_words] + [0] * (len(places) - 1)
    return pa.table({"block": table["block"], "n_words": pa.array(fresh, pa.int64()), "at": pa.array(places, pa.binary()), "n": pa.array(counts, pa.binary())})


class Automaton(NamedTuple):
    """Log10 weights of a block's n-grams: as arcs to their last word, and as states left by the failure arc."""

    arc: np.ndarray
    failure: np.ndarray


def backoff_share(seen: np.ndarray) -> np.ndarray:
    """The share of chances that contexts seen so often leave to the next shorter context."""
    spread = SPREAD * np.maximum(seen, 1) ** GROWTH
    return spread / (spread + seen)


def _places(grams: Grams) -> np.ndarray:
    """For every length and token, the position in ``keys`` of the n-gram that ends there, or -1."""
    places = np.full((len(grams.at), len(grams.before)), -1, np.int32)
    for n, at in enumerate(grams.at):
        places[n, grams.before >= n] = at
    return places


def build_automaton(places: np.ndarray, counts: np.ndarray, total: int, distinct: int) -> Automaton:
    """Weights such that the chances after every state sum to 1.

    A single word's chance has one added to all counts. A longer n-gram's adds to its
    own share of its context what the context leaves to the n-gram without its first word.
    """
    chance = (counts + 1) / (total + distinct + 1)
    share = backoff_share(counts)
    for n in range(1, len(places)):
        ends = np.flatnonzero(places[n] >= 0)
        gram, context, suffix = places[n, ends], places[n - 1, ends - 1], places[n - 1, ends]
        chance[gram] = (1 - share[context]) * counts[gram] / np.maximum(counts[context], 1) + share[context] * chance[suffix]
    return Automaton(np.log10(chance), np.log10(share))


def traverse(model: Automaton, places: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The log10 chance of every token, read from left to right.

    The state is the n-gram that ends before the token, so its length tells it. Runs
    start a state's length early, from the empty state, which leads to the same state.
    """
    longest, n_tokens = len(places) - 1, len(before)
    starts = np.arange(0, n_tokens, RUN)
    found, length = np.zeros((RUN, len(starts))), np.zeros(len(starts), np.int64)
    for step in range(-longest, min(RUN, n_tokens)):
        token = np.clip(starts + step, 0, n_tokens - 1)
        length = np.minimum(length, before[token])
        weight = np.zeros(len(starts))
        for _ in range(longest):
            lost = np.flatnonzero((counts[places[length, token]] == 0) & (length > 0))
            if not len(lost):
                break
            weight[lost] += model.failure[places[length[lost] - 1, token[lost] - 1]]
            length[lost] -= 1
        arc = places[length, token]
        if step >= 0:
            found[step] = weight + model.arc[arc]
        length = np.where(counts[arc] > 0, np.minimum(length + 1, longest), 0)
    return found.T.ravel()[:n_tokens]


def _score(order: int, total: int, distinct: int):
    """Scores of the documents of each block, given the totals that differ from its own counts."""

    def run(batches):
        for batch in batches:
            for doc_ids, held_out, offsets, texts, others in zip(*batch.columns):
                grams = _grams(offsets, texts, order)
                counts = _own_counts(grams, held_out)
                for at, n in zip(others.values.field("at"), others.values.field("n")) if others.is_valid else ():
                    counts[np.cumsum(_unpack(at)).astype(np.int64)] = _unpack(n)
                places = _places(grams)
                model = build_automaton(places, counts, total, distinct)
                starts = np.concatenate([[0], grams.ends[:-1]])
                per_text = lambda x: np.add.reduceat(x, starts)
                known = per_text((counts[grams.at[0]] > 0).astype(np.int64))
                columns = [grams.ends - starts, known, np.full(len(starts), total), per_text(model.arc[places[0]]), per_text(traverse(model, places, grams.before, counts))]
                yield pa.RecordBatch.from_arrays([doc_ids.values, held_out.values, *map(pa.array, columns)], names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return run


def score_texts(docs: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """The log10 probability of every text of ``docs`` (``doc_id``, ``text``), by a model learned where ``held_out`` is false.

    Tokens are the words between ASCII white space, without ASCII case, and one end
    per text; a NULL text is only the end. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (words alone, add-one smoothed) and ``score``.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    blocks = stored(rows.mapInArrow(_blocks, BLOCK), "text_blocks")
    n_blocks, total = blocks.agg(F.count("*"), F.coalesce(F.sum("n_learned"), F.lit(0))).first()
    # More blocks make more ranges, so that a range stays small enough for one task.
    range_bits = 6 + (n_blocks >> 9).bit_length()
    sent = blocks.select("block", "held_out", "offsets", "texts").mapInArrow(_send_counts(order, range_bits), "range long, block long, first long, keys binary, n binary")
    totals = stored(sent.groupBy("range").applyInArrow(_sum_counts, "block long, n_words long, at binary, n binary"), "ngram_totals")
    distinct = totals.agg(F.coalesce(F.sum("n_words"), F.lit(0))).first()[0]

    others = totals.where("at is not null").groupBy("block").agg(F.collect_list(F.struct("at", "n")).alias("others"))
    ready = blocks.join(others, "block", "left").select("doc_ids", "held_out", "offsets", "texts", "others")
    return ready.mapInArrow(_score(order, total, distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
