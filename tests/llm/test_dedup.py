"""Near-copies, repeated lines and components against plain Python versions."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from enrollment_lake.llm import shingle_join
from enrollment_lake.llm.components import connected_components
from enrollment_lake.llm.line_dedup import BLANKS, drop_repeated_lines
from enrollment_lake.llm.shingle_join import _regions, medium_limit, near_copy_groups, short_limit
from tests.llm.corpus import DOCS, SPACED, lower, texts


def groups_of(pairs, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        parent[root(a)] = root(b)
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize(("words", "similarity", "limit"), [(3, Fraction(9, 10), 4_000_000), (5, Fraction(4, 5), 300), (2, Fraction(1, 2), 100)])
def test_near_copies_equal_all_pairs(spark, words, similarity, limit):
    docs = texts()
    sets = []
    for _, text, _ in docs:
        found = SPACED.findall(lower(text))
        sets.append({tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    pairs = [(a, b) for a in range(len(docs)) for b in range(a) if sets[a] and sets[b] and Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= similarity]
    root = groups_of(pairs, range(len(docs)))
    least = {}
    for k, (doc, _, _) in enumerate(docs):
        if doc is not None:
            least[root[k]] = min(doc, least.get(root[k], doc))
    expected = Counter((doc, len(sets[k]), least.get(root[k])) for k, (doc, _, _) in enumerate(docs))
    found = near_copy_groups(spark.createDataFrame(docs, DOCS), words, similarity, limit)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == expected


@pytest.mark.parametrize("similarity", [Fraction(4, 5), Fraction(9, 10), Fraction(1)])
def test_linked_short_sets_always_share_a_region(similarity):
    draw = np.random.default_rng(3)
    new = lambda n: draw.integers(0, 1 << 63, n, np.uint64)
    for size in range(1, short_limit(similarity)):
        for _ in range(300):
            common = new(draw.integers(math.ceil(similarity * size), size + 1))
            extra = new(size - len(common))
            here = draw.integers(0, len(extra) + 1)
            a, b = (np.sort(np.concatenate([common, part])) for part in (extra[:here], extra[here:]))
            assert len(np.intersect1d(_regions(a, similarity), _regions(b, similarity)))


@pytest.mark.parametrize("similarity", [Fraction(4, 5), Fraction(9, 10)])
def test_linked_sets_of_medium_size_always_share_a_region(similarity):
    draw = np.random.default_rng(6)
    new = lambda n: draw.integers(0, 1 << 64, n, np.uint64)
    for size in range(short_limit(similarity), medium_limit(similarity)):
        for _ in range(10):
            common = new(math.ceil(similarity * size))
            extra = new(size - len(common))
            here = draw.integers(0, len(extra) + 1)
            a, b = (np.sort(np.concatenate([common, part])) for part in (extra[:here], extra[here:]))
            assert len(np.intersect1d(_regions(a, similarity), _regions(b, similarity)))


def test_common_phrases_do_not_bring_unrelated_texts_together():
    draw = np.random.default_rng(4)
    new = lambda n: draw.integers(0, 1 << 64, n, np.uint64)
    common, entered = new(4), Counter()
    for size in draw.integers(25, 500, 2000):
        entered.update(_regions(np.sort(np.concatenate([common, new(size)])), Fraction(9, 10)).tolist())
    assert max(entered.values()) < 20


def test_a_large_group_of_copies_grows_in_proportion(spark, monkeypatch):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(100)]
    docs = []
    for k in range(400):
        changed = list(words)
        changed[draw.randrange(100)] = f"x{k}"
        docs.append((k, " ".join(changed)))
    # Linked with some members of the group, but not with its typical ones.
    docs += [(400 + k, " ".join(words[: 79 + k] + [f"y{k}-{n}" for n in range(3)])) for k in range(3)]
    placed, divide = [], shingle_join._divide
    def counted(*given):
        members, links = divide(*given)
        placed.append(members.count())
        return members, links
    monkeypatch.setattr(shingle_join, "_divide", counted)
    found = near_copy_groups(spark.createDataFrame(docs, "doc_id long, text string"), region_shingles=2_000).collect()
    sets = [{tuple(t.split(" ")[i : i + 5]) for i in range(len(t.split(" ")) - 4)} for _, t in docs]
    pairs = [(a, b) for a in range(len(docs)) for b in range(a) if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])]
    root, least = groups_of(pairs, range(len(docs))), {}
    for k in range(len(docs)):
        least.setdefault(root[k], k)
    assert {r.doc_id: r.component_id for r in found} == {k: least[root[k]] for k in range(len(docs))}
    assert placed[0] < 3 * len(docs)


def test_near_copies_of_nothing(spark):
    assert near_copy_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_repeated_lines_stay_in_the_first_document(spark):
    docs = texts()
    last = 1 << 63
    first = {}
    for doc, text, _ in docs:
        for line in (text or "").split("\n"):
            key = lower(line.strip(BLANKS))
            first[key] = min(first.get(key, last), last if doc is None else doc)
    expected = Counter()
    for doc, text, _ in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(x.strip(BLANKS)) < 10 or first[lower(x.strip(BLANKS))] == (last if doc is None else doc)]
        expected[doc, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = drop_repeated_lines(spark.createDataFrame(docs, DOCS).repartition(5))
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert Counter((r.doc_id, r.text or "", r.n_lines, r.n_dropped) for r in found.collect()) == expected
    assert drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    pairs = [(k, k + 1) for k in range(200)] + [(1000, k) for k in range(1001, 1100)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert len({found[k] for k in range(201)}) == 1
    assert len({found[k] for k in range(1000, 1100)}) == 1
    assert found[0] != found[1000]
