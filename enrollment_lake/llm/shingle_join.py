"""Near-copies by exact Jaccard similarity of word shingles, joined in regions of a metric space.

Unrelated texts are all at a distance near 1 from any pivot document, so pivot
documents alone cannot part a corpus. The first regions are therefore drawn by
content, each named by several shingles, so that a phrase that many texts hold does not
bring them together. A document of very few shingles enters a region for every part of its
set that a linked one may share. Up to some hundred shingles, the hash values are cut into
more ranges than two linked sets can differ in, so that the sets are equal in at least one
range and share its region for certain. Any larger document enters one region for each of
about 50 ranges, named by the smallest shingle hashes in that range. From a similarity of
0.8 on, the odds that two such linked sets share no region are below one in 10**12.

Within a region, 1 - similarity is a metric. Pivots divide the region into Voronoi
cells, documents near a border are copied into the neighbouring cells as the
triangle inequality demands, and cells are joined recursively: across tasks while
a region is too large for one, then inside the task. Every link that is reported
or ruled out rests on the full shingle sets.
"""

from __future__ import annotations

import functools
import itertools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.llm.components import connected_components
from enrollment_lake.llm.words import SPACED, distinct_sorted, map_batches, mix, shingle_hashes, split_words, stored, text_buffer, text_key
from enrollment_lake.operators.joins import broadcast_if, stored_table_fits

#: Shingles that one task joins at a time; larger regions are divided across tasks.
REGION_SHINGLES = 4_000_000
PIVOTS = 8
#: A set with more parts to share than this isn't short.
SHORT_PARTS = 32
#: A set whose hash values are cut into more ranges than this is long.
MEDIUM_RANGES = 64
#: Shingles that a range needs to name a region, unless no other range is sure to be shared.
NAMING = 3
#: Documents that are compared directly instead of being divided further.
LEAF = 48
#: A cell that keeps more of its region than this isn't worth dividing again.
PROGRESS = 0.8


def region_plan(similarity: Fraction) -> tuple[int, int]:
    """Hash ranges, and smallest hashes taken from each, for a missed pair to be less likely than exp(-35)."""
    taken = max(1, int(math.log(0.5) / math.log(similarity))) if similarity < 1 else 8
    return math.ceil(35 / -math.log(1 - min(0.999, float(similarity)) ** taken)), taken


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text of fewer words is one shingle."""
    words = split_words(*text_buffer(column), SPACED)
    return [distinct_sorted(shingle_hashes(words.hashes[a:b], size)) for a, b in zip(words.first[:-1], words.first[1:])]


def _node(values: np.ndarray) -> int:
    """A number that stands for a whole set."""
    pair = np.array([values.sum(dtype=np.uint64) + np.uint64(len(values)), np.bitwise_xor.reduce(mix(values))], np.uint64)
    return int(mix(mix(pair[:1]) + pair[1:]).view(np.int64)[0])


@functools.cache
def shared_parts(size: int, similarity: Fraction) -> np.ndarray:
    """One row per part of ``size`` shingles that a linked set may share, as a mask; none if the set isn't short."""
    sizes = range(math.ceil(similarity * size), size + 1)
    if sum(math.comb(size, n) for n in sizes) > SHORT_PARTS:
        return np.zeros((0, size), bool)
    return np.array([np.isin(np.arange(size), part) for n in sizes for part in itertools.combinations(range(size), n)])


@functools.cache
def short_limit(similarity: Fraction) -> int:
    """The size from which on sets aren't short."""
    return next((n for n in range(1, 64) if not len(shared_parts(n, similarity))), 64)


@functools.cache
def size_classes(similarity: Fraction) -> list[tuple[int, int, np.ndarray]]:
    """Classes of the larger of two linked sets of medium size: its greatest size, the ranges that are equal at least, and where ranges begin.

    Below a similarity of 0.8 ranges would hold too few shingles, and there are no classes.
    """
    classes, top = [], short_limit(similarity) - 1
    while similarity >= Fraction(4, 5) and top < 512:
        top = max(top + 1, top * 5 // 4)
        differing = math.floor(2 * top * (1 - similarity) / (1 + similarity))
        equal = 2 + differing // 8 if differing else 1
        ranges = differing + equal
        if ranges > MEDIUM_RANGES:
            break
        classes.append((top, equal, np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)))
    return classes


def medium_limit(similarity: Fraction) -> int:
    """The size below which linked sets share a region for certain."""
    classes = size_classes(similarity)
    return classes[-1][0] + 1 if classes else short_limit(similarity)


def _regions(values: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Names of the regions that a set enters, for every kind of set that it may link with."""
    names, size = [], len(values)
    if size < short_limit(similarity):
        parts = shared_parts(size, similarity)
        total = np.where(parts, values, np.uint64(0)).sum(axis=1, dtype=np.uint64)
        names.append(mix(mix(total) + np.bitwise_xor.reduce(np.where(parts, mix(values), np.uint64(0)), axis=1)).view(np.int64))
    largest, below = math.floor(size / similarity), short_limit(similarity) - 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    for top, equal, edges in size_classes(similarity):
        if size <= top and below < largest:
            names.append(_equal_ranges(values, sums, top, equal, edges))
        below = top
    if size >= similarity * medium_limit(similarity):
        names.append(_range_regions(values, *region_plan(similarity), NAMING if size_classes(similarity) else 1))
    return np.concatenate(names)


def _equal_ranges(values: np.ndarray, sums: np.ndarray, top: int, equal: int, edges: np.ndarray) -> np.ndarray:
    """Names for all shingles of a range, such that two sets with ``equal`` equal ranges have a name in common.

    Ranges of few shingles are left out, unless they may be all that is equal.
    """
    begin = np.searchsorted(values, edges)
    end = np.append(begin[1:], len(values))
    count = end - begin
    name = mix(mix(sums[end] - sums[begin]) + np.arange(len(edges), dtype=np.uint64) + np.uint64(top << 16)).view(np.int64)
    few = count < NAMING
    found = name[(count > 0) & ~few] if few.sum() < equal else name[count > 0]
    return np.append(found, top) if (count == 0).sum() >= equal else found


def _range_regions(values: np.ndarray, ranges: int, taken: int, naming: int) -> np.ndarray:
    """Per hash range with enough shingles, a name for the smallest hashes that a set has there."""
    edges = np.array([(k << 64) // ranges for k in range(ranges)], np.uint64)
    begin = np.searchsorted(values, edges)
    end = np.append(begin[1:], len(values))
    at = begin[:, None] + np.arange(taken)
    picked = np.where(at < end[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(0))
    name = np.arange(ranges, dtype=np.uint64)
    for k in range(taken):
        name = mix(name + picked[:, k])
    return name[end - begin >= naming].view(np.int64)


def _describe(size: int, similarity: Fraction):
    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column(2), size)
        nodes = pa.array([_node(s) if len(s) else None for s in sets], pa.int64())
        regions = pa.array([_regions(s, similarity) if len(s) else [] for s in sets], pa.list_(pa.int64()))
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), nodes, pa.array([len(s) for s in sets], pa.int64()), regions], names=["doc_id", "digest", "node", "n_shingles", "regions"])

    return convert


class Region:
    """Exact links inside one region; documents already connected are not compared again."""

    def __init__(self, nodes: np.ndarray, sets: list[np.ndarray], similarity: Fraction):
        self.nodes, self.sets, self.similarity = nodes, sets, similarity
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.group = np.arange(len(sets))
        self.links: list[tuple[int, int]] = []

    def shared(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Shingles that ``pivot`` has in common with each of ``others``."""
        own, flat = self.sets[pivot], np.concatenate([self.sets[k] for k in others])
        hits = own[np.minimum(np.searchsorted(own, flat), len(own) - 1)] == flat
        return np.add.reduceat(hits, np.concatenate([[0], np.cumsum(self.sizes[others])[:-1]]), dtype=np.int64)

    def compare(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Distances from ``pivot``; records the links among them."""
        common = self.shared(pivot, others)
        union = self.sizes[pivot] + self.sizes[others] - common
        for k in others[common * self.similarity.denominator >= union * self.similarity.numerator]:
            if self.group[k] != self.group[pivot]:
                self.links.append((int(self.nodes[pivot]), int(self.nodes[k])))
                self.group[self.group == self.group[k]] = self.group[pivot]
        return 1 - common / union

    def join(self, members: np.ndarray) -> None:
        radius = 1 - float(self.similarity) + 1e-9
        while len(members) > LEAF:
            pivots = members[:: -(-len(members) // PIVOTS)]
            distance = np.stack([self.compare(p, members) for p in pivots])
            near = distance <= distance.min(axis=0) + 2 * radius
            if near.sum(axis=1).max() > PROGRESS * len(members):
                break
            for cell in near:
                self.join(members[cell])
            return
        # Distances to one pivot bound those between others.
        to_first = self.compare(members[0], members)
        low, high = self.sizes * float(self.similarity) - 1e-6, self.sizes / float(self.similarity) + 1e-6
        for k, node in enumerate(members[1:], 1):
            rest = members[k + 1 :]
            open_pairs = (self.group[rest] != self.group[node]) & (np.abs(to_first[k + 1 :] - to_first[k]) <= radius)
            rest = rest[open_pairs & (self.sizes[rest] >= low[node]) & (self.sizes[rest] <= high[node])]
            if len(rest):
                self.compare(node, rest)


def _join_regions(similarity: Fraction):
    """Links of every region in rows sorted by region."""

    def links(nodes: list, sets: list) -> pa.RecordBatch | None:
        if len(nodes) < 2:
            return None
        region = Region(np.array(nodes, np.int64), [np.frombuffer(s, np.uint64) for s in sets], similarity)
        region.join(np.arange(len(nodes)))
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in region.links], pa.int64()) for k in (0, 1)], names=["a", "b"]) if region.links else None

    def run(batches):
        current, nodes, sets = None, [], []
        for batch in batches:
            for region, node, values in zip(*(c.to_pylist() for c in batch.columns)):
                if region != current:
                    if out := links(nodes, sets):
                        yield out
                    current, nodes, sets = region, [], []
                nodes.append(node)
                sets.append(values)
        if out := links(nodes, sets):
            yield out

    return run


def _distances(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Shared shingles of the sets in the last two columns."""
    common = [len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True)) for a, b in zip(batch["shingles"].to_pylist(), batch["pivot_shingles"].to_pylist())]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in ("region", "node", "n", "cell", "pivot", "pivot_n")), pa.array(common, pa.int64())], names=["region", "node", "n", "cell", "pivot", "pivot_n", "common"])


def _divide(members: DataFrame, sets: DataFrame, similarity: Fraction, limit: int) -> tuple[DataFrame, list[DataFrame]]:
    """Divide regions of more than ``limit`` shingles into Voronoi cells until all fit a task; also the links to pivots found on the way.

    Where nearly all of a region links with one pivot, as in a large group of copies,
    that group is connected already. Only the others must still meet everyone: the
    group is cut into blocks, and each block with the others becomes a region. A region
    that its pivots don't part otherwise is cut into blocks too, and every pair of
    blocks becomes a region.
    """
    ready, links = [], []
    radius = 1 - float(similarity) + 1e-9
    while True:
        weights = stored(members.groupBy("region").agg(F.sum("n").alias("weight"), F.max("parent_weight").alias("parent_weight")).where(F.col("weight") > limit), "large_regions")
        if weights.isEmpty():
            ready.append(members)
            break
        ready.append(members.join(weights, "region", "left_anti"))
        large = members.drop("parent_weight").join(weights, "region")
        stuck = F.col("parent_weight").isNotNull() & (F.col("weight") > PROGRESS * F.col("parent_weight"))
        blocks = F.ceil(2 * F.col("weight") / limit).cast("int")
        own = F.pmod(F.xxhash64("node"), blocks).cast("int")
        paired = large.where(stuck).withColumn("blocks", blocks).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        ready.append(paired.select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "node", "n", F.lit(None).cast("long").alias("parent_weight")))
        parted = large.where(~stuck)
        draws = [F.min(F.struct(F.xxhash64(F.lit(k), "node"), "node"))["node"] for k in range(PIVOTS)]
        pivots = parted.groupBy("region").agg(F.array_distinct(F.array(*draws)).alias("pivots")).select("region", F.posexplode("pivots").alias("cell", "pivot"))
        pivots = stored(pivots.join(sets.toDF("pivot", "pivot_n", "pivot_shingles"), "pivot"), "pivots")
        rows = parted.join(sets.select("node", "shingles"), "node").join(pivots, "region")
        near = map_batches(rows.select("region", "node", "n", "cell", "pivot", "pivot_n", "shingles", "pivot_shingles"), "region long, node long, n long, cell int, pivot long, pivot_n long, common long", _distances)
        near = stored(near.withColumn("apart", 1 - F.col("common") / (F.col("n") + F.col("pivot_n") - F.col("common"))), "pivot_distances")
        linked = F.col("common") * similarity.denominator >= (F.col("n") + F.col("pivot_n") - F.col("common")) * similarity.numerator
        links.append(near.where(linked).select(F.col("pivot").alias("a"), F.col("node").alias("b")))
        near = near.withColumn("open", F.when(linked, 0).otherwise(F.col("n")))
        hubs = near.groupBy("region", "pivot").agg(F.sum("open").alias("left")).groupBy("region").agg(F.min(F.struct("left", "pivot")).alias("hub"))
        hubs = stored(hubs.where(F.col("hub.left") <= limit // 2).select("region", "hub.*").withColumnRenamed("pivot", "hub"), "hubs")
        around = near.join(hubs.where("left > 0"), "region").where("pivot = hub").join(weights.select("region", "weight"), "region")
        everywhere = (F.col("open") > 0) | (F.col("node") == F.col("hub"))
        block = F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(F.array(own))
        around = around.select("region", "node", "n", F.explode(block).alias("block"))
        ready.append(around.select(F.xxhash64("region", "block").alias("region"), "node", "n", F.lit(None).cast("long").alias("parent_weight")))
        near = near.join(hubs.select("region"), "region", "left_anti")
        least = near.groupBy("region", "node").agg(F.min("apart").alias("least"))
        cells = near.join(least, ["region", "node"]).where(F.col("apart") <= F.col("least") + 2 * radius).join(weights.select("region", "weight"), "region")
        members = stored(cells.select(F.xxhash64("region", "cell").alias("region"), "node", "n", F.col("weight").alias("parent_weight")), "cells")
    out = ready[0]
    for more in ready[1:]:
        out = out.union(more)
    return out, links


def near_copy_groups(docs: DataFrame, shingle_words: int = 5, similarity: Fraction = Fraction(4, 5), region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """The group of near-copies of every row of ``docs`` (``doc_id``, ``text``).

    Words stand between ASCII white space; ASCII case is ignored. Two texts link
    when their sets of ``shingle_words``-word shingles have at least ``similarity``
    of their union in common; a text of fewer words is one shingle. Returns
    ``doc_id``, ``digest`` (of the text, to tell apart rows that share an id),
    ``n_shingles``, ``component_id``, the smallest id reachable over links, and
    ``is_first``: whether the row stands for its group, as the smallest by id and digest
    does. A text that is NULL or has no words links with nothing. A NULL id is never
    the smallest where another is known.
    """
    similarity = Fraction(similarity)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("digest"), "text")
    table = stored(map_batches(rows, "doc_id long, digest long, node long, n_shingles long, regions array<long>", _describe(shingle_words, similarity)), "shingle_regions")

    entries = table.where("node is not null").select("node", F.explode("regions").alias("region"))
    # A region is named after its smallest member, and that one after its own smallest neighbour,
    # so that the many regions of one group of copies fall together.
    shared = stored(entries.groupBy("region").agg(F.min("node").alias("pivot"), F.max("node").alias("last")).where("pivot < last").select("region", "pivot"), "shared_regions")
    pairs = stored(entries.join(shared, "region").select("node", "pivot").distinct(), "region_members")
    first = stored(pairs.groupBy("node").agg(F.min("pivot").alias("first")), "first_pivots")
    for _ in range(2):
        pairs = pairs.join(first.withColumnRenamed("node", "pivot"), "pivot").select("node", F.col("first").alias("pivot"))
    pairs = stored(pairs.distinct(), "region_members")

    chosen = table.join(pairs.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min(F.struct("doc_id", "digest")).alias("row"))
    chosen = stored(chosen.select("node", "row.*").withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))), "region_texts")
    texts = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1))).join(broadcast_if(chosen, stored_table_fits(chosen)), ["doc_id", "digest"]).dropDuplicates(["node"])

    def full_sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = shingle_sets(batch.column(1), shingle_words)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], names=["node", "n", "shingles"])

    sets = stored(map_batches(texts.select("node", "text"), "node long, n long, shingles binary", full_sets), "shingle_sets")
    members = pairs.join(sets.select("node", "n"), "node").select(F.col("pivot").alias("region"), "node", "n", F.lit(None).cast("long").alias("parent_weight"))
    members, links = _divide(members, sets, similarity, region_shingles)
    placed = members.select("region", "node").distinct().join(sets.select("node", "shingles"), "node").select("region", "node", "shingles")
    found = placed.repartition("region").sortWithinPartitions("region", "node").mapInArrow(_join_regions(similarity), "a long, b long")
    for more in links:
        found = found.union(more)

    groups = stored(connected_components(found), "components")
    rows = table.select("doc_id", "digest", "n_shingles", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")).alias("first")
    smallest = stored(rows.where("component is not null").groupBy("component").agg(first, F.count("*").alias("n")).where("n > 1").drop("n"), "component_ids")
    is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.digest") == F.col("digest"))
    return rows.join(smallest, "component", "left").select(
        "doc_id", "digest", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), (F.col("first").isNull() | is_first).alias("is_first")
    )
