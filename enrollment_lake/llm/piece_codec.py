"""SentencePiece encoding and decoding with a streaming Viterbi search.

Texts are cut where no piece joins two characters. Parts longer than the search's
window are searched one by one; the many short ones, which fit into it, side by side.

The search keeps, for every position of a window as long as the longest piece, the
best path that ends there. As soon as all paths of the window run through one
boundary, the ids before it are final and the window moves on, so texts of any
length need little memory.

In a unigram model a path scores the sum of its pieces' scores. In a model built
by merges a path is allowed or not: its pieces are what the merges make of the text
exactly when each two neighbours are what the merges make of those two alone.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.words import RADIX, mix, runs_of, slices

SPACE = "▁"
#: Neighbouring pieces remembered by a worker.
MEMORY = 150_000
#: Bytes of texts whose parts are searched together; the search needs about 50 times as much memory.
SEARCH_BYTES = 1 << 20
NO_PIECE = (False, False)
#: Characters below this are looked up in a table of pairs.
COMMON = 0x250


class PieceCodec:
    """Encoder and decoder for one model file; ``merges`` tells a model built by merges from a unigram model."""

    def __init__(self, model_file: str, merges: bool = True):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.load(
            [(model.id_to_piece(k), model.get_score(k), "byte" if model.is_byte(k) else "none" if model.is_control(k) or model.is_unknown(k) or model.is_unused(k) else "text") for k in range(model.get_piece_size())],
            model.unk_id(), model.normalize, merges,
        )

    @classmethod
    def of(cls, pieces: list[tuple[str, float, str]], unknown: int, normalize: Callable[[str], str], merges: bool) -> PieceCodec:
        """A codec from ``(piece, score, kind)`` in order of id, where kind is ``text``, ``byte`` or ``none``."""
        codec = cls.__new__(cls)
        codec.load(pieces, unknown, normalize, merges)
        return codec

    def load(self, pieces, unknown, normalize, merges) -> None:
        self.normalize, self.merges, self.unknown = normalize, merges, unknown
        self.ids = {p: k for k, (p, _, kind) in enumerate(pieces) if kind == "text"}
        self.scores = {p: s for p, s, kind in pieces if kind == "text"}
        self.least = min(self.scores.values(), default=0.0) - 10
        self.longest = max(map(len, self.ids), default=1)
        # For every beginning of a piece: whether it is itself a piece, and whether others go on from it.
        longer = {p[:k] for p in self.ids for k in range(1, len(p))}
        self.begun = {p: (p in self.ids, p in longer) for p in longer | self.ids.keys()}
        self.bytes = {int(p[3:-1], 16): k for k, (p, _, kind) in enumerate(pieces) if kind == "byte"}
        self.raw = [bytes([int(p[3:-1], 16)]) if kind == "byte" else p.replace(SPACE, " ").encode() if kind == "text" else b"" for p, _, kind in pieces]
        self.raw[unknown] = " ⁇ ".encode()
        # All paths meet between two characters that stand side by side in no piece.
        self.joined = {p[k : k + 2] for p in self.ids for k in range(len(p) - 1)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.grown: dict[str, tuple[list, list] | None] = {}

    def edges(self, piece: str) -> tuple[list, list] | None:
        """How a piece's first and last parts grow as it is merged: each part with the rank of the merge that ends it.

        The best-scored neighbours, the first of equals, are merged again and again;
        ``None`` if that doesn't lead to the piece.
        """
        known = self.grown.get(piece, 0)
        if known != 0:
            return known
        parts, first, last = list(piece), [], []
        while len(parts) > 1:
            rank, k = min(((-self.scores[p], k) for k in range(len(parts) - 1) if (p := parts[k] + parts[k + 1]) in self.scores), default=(None, 0))
            if rank is None:
                break
            if k == 0:
                first.append((parts[0], rank))
            if k == len(parts) - 2:
                last.append((parts[-1], rank))
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        never = float("inf")
        self.grown[piece] = ([*first, (piece, never)], [*last, (piece, never)]) if len(parts) == 1 else None
        return self.grown[piece]

    def fits(self, left: str, right: str) -> bool:
        """Whether merging the two pieces' characters gives these two pieces; ``left`` is empty at the start of a text.

        It does unless some part at the end of ``left`` merges with one at the start
        of ``right`` before either has grown further; of equal merges the left one is first.
        """
        a, b = self.edges(left) if left else None, self.edges(right)
        known = b is not None and (a is not None or not left)
        if known and left:
            a, b, i, j = a[1], b[0], 0, 0
            while True:
                (x, next_x), (y, next_y) = a[i], b[j]
                score = self.scores.get(x + y)
                if score is not None and -score < next_x and -score <= next_y:
                    known = False
                    break
                if i == len(a) - 1 and j == len(b) - 1:
                    break
                if next_x <= next_y:
                    i += 1
                else:
                    j += 1
        if len(self.pairs) >= MEMORY:
            self.pairs.clear()
        self.pairs[left, right] = known
        return known

    def segment(self, text: str) -> list[str]:
        """The best path through ``text``, committed piece by piece."""
        done: list[str] = []
        scores, begun, length, pairs, merges = self.scores, self.begun, len(text), self.pairs, self.merges
        # Per position: score and last piece of the best path that ends there.
        best: dict[int, tuple[float, str]] = {0: (0.0, "")}
        base = 0
        for start in range(length):
            if start in best:
                score, last = best[start]
                for end in range(start + 1, length + 1):
                    piece = text[start:end]
                    whole, longer = begun.get(piece, NO_PIECE)
                    if whole or end == start + 1:
                        if not merges:
                            reached = score + scores.get(piece, self.least)
                            if end not in best or reached > best[end][0]:
                                best[end] = (reached, piece)
                        elif end not in best:
                            known = pairs.get((last, piece))
                            if self.fits(last, piece) if known is None else known:
                                best[end] = (0.0, piece)
                    if not longer:
                        break
            if start + 1 == length or start + 1 - base >= 4 * self.longest:
                path = self._common(best, base, start + 1)
                done += path
                base += sum(map(len, path))
                best = {k: v for k, v in best.items() if k >= base}
        return done

    @staticmethod
    def _common(best: dict[int, tuple[float, str]], base: int, passed: int) -> list[str]:
        """Pieces from ``base`` on that all paths going beyond the ``passed`` characters have in common."""
        alive = {k for k in best if k >= passed}
        # Paths that meet stay together, so the last one is moved back until one is left.
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(last - len(best[last][1]))
        at, path = alive.pop(), []
        while at > base:
            path.append(best[at][1])
            at -= len(path[-1])
        return path[::-1]

    def _numbers(self, pieces: list[str]) -> array:
        out = array("i")
        for piece in pieces:
            if piece in self.ids:
                out.append(self.ids[piece])
            elif self.bytes:
                out.extend(self.bytes[b] for b in piece.encode())
            elif not out or out[-1] != self.unknown:
                out.append(self.unknown)
        return out

    def encode(self, text: str) -> array:
        """Ids of ``text``."""
        return self._numbers(self.segment(self.normalize(text)))

    def decode(self, ids) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")


class PartSearch:
    """The search of :class:`PieceCodec` over many short parts at once, for a model built by merges with pieces for all bytes.

    All parts advance by one character at a time. Pieces are numbered as in the model;
    an unreached place has the number -1.
    """

    def __init__(self, codec: PieceCodec):
        self.codec, self.most = codec, 4 * codec.longest
        names = list(codec.ids)
        self.numbers = np.array([codec.ids[p] for p in names], np.int32)
        self.sizes = np.array([len(p) for p in names], np.int64)
        order = {p: k for k, p in enumerate(names)}
        # Hashes of all beginnings of pieces, with the piece each is (or -1) and whether others go on from it.
        self.values = mix(np.arange(0x110000, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        begun = [(self._hash(p), order.get(p, -1), longer) for p, (_, longer) in codec.begun.items()]
        self.hashes, self.which, self.longer = (np.array(x, kind) for x, kind in zip(zip(*sorted(begun)), (np.uint64, np.int64, bool)))
        # How the first and last parts of each piece grow: the parts' numbers and the ranks that end them.
        grown = [codec.edges(p) for p in names]
        self.made = np.array([g is not None for g in grown])
        depth = max(len(side) for g in grown if g for side in g)
        self.parts, self.ranks = np.zeros((2, len(names), depth), np.int64), np.full((2, len(names), depth), np.inf)
        for k, g in enumerate(grown):
            for side in (0, 1) if g else ():
                for at, (part, rank) in enumerate(g[side]):
                    self.parts[side, k, at], self.ranks[side, k, at] = order.get(part, -1), rank
        codec.grown.clear()
        merges = sorted((order[p[:k]] * len(names) + order[p[k:]], -codec.scores[p]) for p in names for k in range(1, len(p)) if p[:k] in order and p[k:] in order)
        self.merges, self.merge_ranks = np.array([m[0] for m in merges], np.int64), np.array([m[1] for m in merges], float)
        pairs = np.array([[ord(a), ord(b)] for a, b in codec.joined], np.int64)
        self.joined = np.sort(pairs[:, 0] << 21 | pairs[:, 1])
        self.common = np.zeros((COMMON, COMMON), bool)
        near = pairs[(pairs < COMMON).all(axis=1)]
        self.common[near[:, 0], near[:, 1]] = True

    def _hash(self, text: str) -> int:
        total = 0
        for c in text:
            total = (total * RADIX + int(self.values[ord(c)])) % (1 << 64)
        return total

    def cuts(self, codes: np.ndarray) -> np.ndarray:
        """Whether no piece joins each character with the one before it."""
        a, b = codes[:-1].astype(np.int64), codes[1:].astype(np.int64)
        small = (a < COMMON) & (b < COMMON)
        joined = self.common[np.where(small, a, 0), np.where(small, b, 0)]
        rest = np.flatnonzero(~small)
        keys = a[rest] << 21 | b[rest]
        joined[rest] = self.joined[np.minimum(np.searchsorted(self.joined, keys), len(self.joined) - 1)] == keys
        return np.concatenate([np.ones(min(len(codes), 1), bool), ~joined])

    def fits(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """:meth:`PieceCodec.fits` for many pairs of pieces."""
        good = self.made[left] & self.made[right]
        open_, i, j = np.flatnonzero(good), np.zeros(len(left), np.int64), np.zeros(len(left), np.int64)
        while len(open_):
            a, b, at, to = left[open_], right[open_], i[open_], j[open_]
            next_a, next_b = self.ranks[1, a, at], self.ranks[0, b, to]
            keys = self.parts[1, a, at] * len(self.numbers) + self.parts[0, b, to]
            found = np.minimum(np.searchsorted(self.merges, keys), len(self.merges) - 1)
            rank = np.where(self.merges[found] == keys, self.merge_ranks[found], np.inf)
            merged = (rank < next_a) & (rank <= next_b)
            good[open_[merged]] = False
            going = ~merged & ~(np.isinf(next_a) & np.isinf(next_b))
            first = next_a <= next_b
            i[open_[going & first]] += 1
            j[open_[going & ~first]] += 1
            open_ = open_[going]
        return good

    def _edges(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and number of every piece that lies in a part; ``left`` counts each character's successors in its part."""
        at, total, starts, pieces = np.arange(len(codes)), np.zeros(len(codes), np.uint64), [], []
        for size in range(self.codec.longest):
            total = total * np.uint64(RADIX) + self.values[codes[at + size]]
            found = np.minimum(np.searchsorted(self.hashes, total), len(self.hashes) - 1)
            known = self.hashes[found] == total
            whole = known & (self.which[found] >= 0)
            starts.append(at[whole])
            pieces.append(self.which[found[whole]])
            going = known & self.longer[found] & (left[at] > size)
            at, total = at[going], total[going]
        return np.concatenate(starts), np.concatenate(pieces)

    def search(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, one after another, and the number of ids of each."""
        sizes = np.array([len(p) for p in parts], np.int64)
        short = np.flatnonzero(sizes <= self.most)
        n, length = len(short), sizes[short]
        codes = np.frombuffer("".join(parts[k] for k in short).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.cumsum(length)
        begins = ends - length
        owner = np.repeat(np.arange(n), length)
        inside = np.arange(len(codes)) - begins[owner]
        start, piece = self._edges(codes, length[owner] - 1 - inside)
        # Pieces in the order of their end within the part; of those with one end the longest comes last and counts.
        end = inside[start] + self.sizes[piece]
        order = np.lexsort((self.sizes[piece], end))
        start, piece, end = start[order], piece[order], end[order]
        bounds = np.searchsorted(end, np.arange(1, length.max(initial=0) + 2))
        # The last piece of the path to each place; a part of k characters has k + 1 places.
        last = np.full(len(codes) + n, -1, np.int64)
        place = start + owner[start]
        for low, high in zip(bounds[:-1], bounds[1:]):
            at, new = place[low:high], piece[low:high]
            opening, before = inside[start[low:high]] == 0, last[at]
            good = np.where(opening, self.made[new], False)
            others = np.flatnonzero(~opening & (before >= 0))
            good[others] = self.fits(before[others], new[others])
            last[at[good] + self.sizes[new[good]]] = new[good]
        # Paths are followed back from the ends of all parts.
        here, floor = ends + np.arange(n), begins + np.arange(n)
        rows, paths, live = [], [], np.flatnonzero((length > 0) & (last[here] >= 0))
        while len(live):
            rows.append(live)
            paths.append(last[here[live]])
            here[live] -= self.sizes[paths[-1]]
            live = live[here[live] > floor[live]]
        counts = np.zeros(len(parts), np.int64)
        rows, paths = np.concatenate([*rows, np.empty(0, np.int64)])[::-1], np.concatenate([*paths, np.empty(0, np.int64)])[::-1]
        order = np.argsort(rows, kind="stable")
        counts[short] = np.bincount(rows, minlength=n)
        flat = self.numbers[paths[order]]
        # Long parts, and those with characters that are no pieces.
        rest = np.flatnonzero((counts == 0) & (sizes > 0))
        own = [np.array(self.codec._numbers(self.codec.segment(parts[k])), np.int32) for k in rest]
        where = np.repeat((np.cumsum(counts) - counts)[rest], [len(x) for x in own])
        counts[rest] = [len(x) for x in own]
        return np.insert(flat, where, np.concatenate([*own, np.empty(0, np.int32)])), counts

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after another, and the number of ids of each. Every distinct part is searched once."""
        texts = [self.codec.normalize(text) if text else "" for text in texts]
        whole = "".join(texts)
        if not whole:
            return np.empty(0, np.int32), np.zeros(len(texts), np.int64)
        codes = np.frombuffer(whole.encode("utf-32-le"), np.uint32)
        ends = np.cumsum([len(text) for text in texts])
        cut = self.cuts(codes)
        cut[ends[ends < len(codes)]] = True
        reached = np.concatenate([[0], np.cumsum(1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF).astype(np.int64))])
        bounds = np.append(np.flatnonzero(cut), len(codes))
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(reached[bounds]), pa.py_buffer(whole.encode())).dictionary_encode()
        flat, sizes = self.search(parts.dictionary.to_pylist())
        which = parts.indices.to_numpy()
        counts = sizes[which]
        before = np.concatenate([[0], np.cumsum(counts)])
        return runs_of(flat, (np.cumsum(sizes) - sizes)[which], counts), np.diff(before[np.searchsorted(bounds, ends)], prepend=0)


@functools.cache
def codec(model_file: str, merges: bool = True) -> PieceCodec:
    """The worker's codec for a model file, kept with its memory between tasks."""
    return PieceCodec(model_file, merges)


@functools.cache
def part_search(model_file: str) -> PartSearch:
    """The worker's search over many parts for a model file, kept between tasks."""
    return PartSearch(codec(model_file))


def encode_pieces(docs: DataFrame, model_file: str, merges: bool = True) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``pieces`` (ids) and ``restored``: whether decoding gives back the text.

    A NULL or empty text has no pieces and is restored.
    """

    def run(batches):
        own = codec(model_file, merges)
        together = part_search(model_file) if merges and own.bytes else None
        for batch in batches:
            for part in slices(batch, SEARCH_BYTES):
                texts = part.column(1).to_pylist()
                if together:
                    ids, counts = together.encode(texts)
                else:
                    each = [np.array(own.encode(text) if text else [], np.int32) for text in texts]
                    ids, counts = np.concatenate(each), np.array([len(x) for x in each])
                ends = np.concatenate([[0], np.cumsum(counts)])
                restored = [own.decode(ids[a:b].tolist()) == (text or "") for text, a, b in zip(texts, ends[:-1], ends[1:])]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), lists, pa.array(restored)], names=["doc_id", "pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, pieces array<int>, restored boolean")


def decode_pieces(rows: DataFrame, model_file: str, merges: bool = True) -> DataFrame:
    """``doc_id`` and ``text`` of rows with ``doc_id`` and ``pieces``; NULL pieces give a NULL text."""

    def run(batches):
        own = codec(model_file, merges)
        for batch in batches:
            texts = [None if ids is None else own.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), "pieces").mapInArrow(run, "doc_id long, text string")
