"""Quality scores, the language model, vector search, benchmark passages and licence notices."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from enrollment_lake.llm import backoff_lm, licenses
from enrollment_lake.llm.decontamination import benchmark_overlap
from enrollment_lake.llm.quality import quality_scores
from enrollment_lake.llm.vector_topk import top_inner_products
from tests.llm.corpus import DOCS, SPACED, lower, texts


def test_language_model_counts_and_sums(spark):
    docs = texts()
    found = backoff_lm.score_texts(spark.createDataFrame(docs, DOCS), F.col("doc_id") % 7 == 2).collect()
    tokens = [SPACED.findall(lower(text)) + ["\n"] for _, text, _ in docs]
    held = [doc is not None and doc % 7 == 2 for doc, _, _ in docs]
    counts = Counter(t for words, out in zip(tokens, held) if not out for t in words)
    total = sum(counts.values())
    base = lambda t: math.log10((counts[t] + 1) / (total + len(counts) + 1))
    expected = Counter((doc, out, len(w), sum(counts[t] > 0 for t in w), total, round(sum(map(base, w)), 6)) for (doc, _, _), out, w in zip(docs, held, tokens))
    assert Counter((*r[:5], round(r.base_score, 6)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert backoff_lm.score_texts(spark.createDataFrame([], DOCS), F.lit(False)).count() == 0


def _plain_model(tokens: list[list[str]], order: int = 3):
    """Chance of a word after a context, from all n-grams of ``tokens``, and the words seen."""
    counts = Counter(tuple(t[k - n : k]) for t in tokens for n in range(1, order + 1) for k in range(n, len(t) + 1))
    words = {g[0] for g in counts if len(g) == 1}
    total = sum(map(len, tokens))

    def chance(context: tuple, word: str) -> float:
        if not context:
            return (counts[word,] + 1) / (total + len(words) + 1)
        if not counts[context]:
            return chance(context[1:], word)
        spread = backoff_lm.SPREAD * counts[context] ** backoff_lm.GROWTH
        return (counts[*context, word] + spread * chance(context[1:], word)) / (counts[context] + spread)

    return chance, words, counts


def test_every_context_is_a_distribution_and_scores_follow_it(spark):
    docs = texts()
    tokens = [SPACED.findall(lower(text)) + ["\n"] for _, text, _ in docs]
    held = [doc is not None and doc % 7 == 2 for doc, _, _ in docs]
    chance, words, counts = _plain_model([t for t, out in zip(tokens, held) if not out])
    contexts = [()] + [g for g in counts if len(g) < 3 and g[-1] != "\n"][:40] + [("never seen",)]
    for context in contexts:
        assert sum(chance(context, w) for w in [*words, "never seen"]) == pytest.approx(1)
    expected = Counter((doc, len(t), round(sum(math.log10(chance(tuple(t[max(0, k - 2) : k]), t[k])) for k in range(len(t))), 5)) for (doc, _, _), t in zip(docs, tokens))
    table = spark.createDataFrame(docs, DOCS).repartition(5)
    assert Counter((r.doc_id, r.n_tokens, round(r.score, 5)) for r in backoff_lm.score_texts(table, F.col("doc_id") % 7 == 2).collect()) == expected


def test_a_rare_phrase_counts_in_a_large_corpus(spark):
    # The made-up phrase is three in a million tokens of the training texts.
    filler = " ".join(["a b c d e f g h"] * 12_500)
    docs = [(k, filler) for k in range(10)] + [(k, "quick zebra naps") for k in (10, 11, 12)] + [(20, "quick zebra naps"), (21, "naps zebra quick")]
    found = {r.doc_id: r for r in backoff_lm.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") >= 20).collect()}
    assert found[20].base_score == pytest.approx(found[21].base_score)
    assert found[20].score > found[21].score + 5


def test_search_equals_sorting_all_scores(spark):
    draw = random.Random(3)
    rows = [(k, [draw.choice([-0.5, 0.1, 0.3, 0.9]) for _ in range(4)]) for k in range(120)]
    rows += [(k, [0.9] * 4) for k in range(200, 260)] + [(20, [0.1] * 4), (None, [0.9] * 4), (300, None), (320, [0.1, None, 0.1, 0.1]), (340, [float("nan")] * 4), (360, [float("inf")] * 4)]
    vectors = [(i, np.floor(np.array(v) * 64).astype(int)) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    expected = Counter()
    for q, (i, v) in enumerate(vectors):
        if i is not None and i % 20 == 0:
            best = sorted((-int(v @ w), 1 << 63 if j is None else j) for n, (j, w) in enumerate(vectors) if n != q)[:20]
            expected.update((i, k + 1, None if j == 1 << 63 else j, -s) for k, (s, j) in enumerate(best))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert Counter(map(tuple, top_inner_products(table.repartition(4), F.col("vec_id") % 20 == 0).collect())) == expected
    few = top_inner_products(table.where("vec_id in (20, 21)"), F.col("vec_id") == 21).collect()
    assert [r.rank for r in few] == [1, 2]
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("pass_chars", [32_000_000, 60])
def test_benchmark_passages_equal_a_plain_search(spark, pass_chars):
    docs = texts()
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, docs[3][1]), (2, docs[8][1][:60].upper()), (3, "one"), (4, None), (5, "..."), (6, docs[3][1]), (None, "lost")]
    windows = {}
    for item, text in items[:-1]:
        w = words.findall(lower(text))
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(item))
    expected = Counter()
    for doc, text, _ in docs:
        w, hit, names = words.findall(lower(text)), set(), set()
        for phrase, own in windows.items():
            for k in range(len(w) - len(phrase) + 1):
                if tuple(w[k : k + len(phrase)]) == phrase:
                    hit.update(range(k, k + len(phrase)))
                    names |= own
        expected[doc, len(w), len(hit), tuple(sorted(names))] += 1
    found = benchmark_overlap(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"), pass_chars=pass_chars, cut=True)
    rows = found.collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.hit_items)) for r in rows) == expected
    assert all(len(words.findall(lower(r.text))) == r.n_words - r.n_hit for r in rows)
    assert sum(r.text is None for r in rows) == sum(text is None for _, text, _ in docs)


def test_passages_of_items_without_an_id_are_hits(spark):
    items = spark.createDataFrame([(None, "one two three"), (7, "four five")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "Zero one two three."), (2, "four five one two three"), (3, "three two one")], "doc_id long, text string")
    found = {r.doc_id: (r.n_hit, r.hit_items, len(r.hit_spans)) for r in benchmark_overlap(docs, items).collect()}
    assert found == {1: (3, [], 1), 2: (5, ["7"], 1), 3: (0, [], 0)}


def test_quality_tells_made_up_junk_from_prose(spark):
    draw = random.Random(5)
    prose = lambda: " ".join("".join(draw.choice("aeinorst") for _ in range(draw.randint(2, 8))) for _ in range(60)).capitalize() + "."
    junk = lambda: " ".join(["BUY!!", "$$$", "NOW!!"] * draw.randint(5, 20))
    docs = [(k, junk() if k % 3 == 0 else prose(), "x") for k in range(300)] + [(None, None, None), (301, "", None), (0, prose(), "x")]
    labels = [(k, int(k % 3 > 0)) for k in range(150)] + [(None, 1), (7, None), (9999, 1)]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string")
    found = quality_scores(table, spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert all(0 <= r.score <= 1 for r in found) and len(found) == len(docs)
    assert all((r.score >= 0.7) == (r.doc_id % 3 > 0) for r in found if r.doc_id is not None and 150 <= r.doc_id < 300)
    none = quality_scores(table, spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in none.collect()} == {0.5}


def test_licence_notices_and_their_places(spark):
    docs = [(1, "é Some text.\nReleased under the MIT License.\nMore"), (2, "released under the mit license"), (3, None), (4, ""), (5, "A license to sing")]
    docs.append((6, "\n\n" + licenses.NOTICES[2][1].replace("; ", ";\n") + "\n\nend"))
    found = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [n.license for n in found[1].notices] == ["MIT"]
    place = found[1].notices[0]
    assert found[1].text.encode()[place.start : place.end] == b"Released under the MIT License"
    assert [n.dice for n in found[2].notices] == [1.0]
    assert "Apache-2.0" in {n.license for n in found[6].notices}
    assert not (found[3].notices or found[4].notices or found[5].notices)


def test_full_licence_texts_and_standard_headers(spark):
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    free = "This is free and unencumbered software released into the public domain."
    docs = [(k, f"A tool.\n\n{text}\n\nMore about it.") for k, text in enumerate([bsd, gpl, isc, free])]
    found = {r.doc_id: {n.license for n in r.notices} for r in licenses.license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {0: {"BSD-2-Clause OR BSD-3-Clause"}, 1: {"GPL-2.0"}, 2: {"ISC"}, 3: {"Unlicense"}}


def test_notices_that_share_their_line(spark):
    lines = ["Copyright 2020 Example Authors. Licensed under the MIT License.", "This library is released under the MIT License and comes without warranty.", "Home. Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: none. Contact", "Licensed under the", "MIT License."]
    found = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").coalesce(1)).collect()}
    assert [[n.license for n in found[k].notices] for k in range(5)] == [["MIT"], ["MIT"], ["BSD-2-Clause OR BSD-3-Clause"], [], []]
    place = found[0].notices[0]
    assert lines[0][place.start : place.end] == "Licensed under the MIT License"
