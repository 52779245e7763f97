"""Importance resampling and whitening against plain Python and numpy versions."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from enrollment_lake.llm.resampling import resample_towards
from enrollment_lake.llm.whitening import eigenvectors, fit_whitening, identity_error, polar_factor, whiten
from tests.llm.corpus import DOCS, lower, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, most):
    words = WORD.findall(lower(text))
    return len(words), [" ".join(words[k : k + n]) for n in range(1, most + 1) for k in range(len(words) - n + 1)]


def expected_draw(docs, target, most, buckets, percent, least):
    place = lambda run: zlib.crc32(run.encode()) % buckets
    corpus, wanted = Counter(place(r) for d in docs for r in runs(d[1], most)[1]), Counter(place(r) for t in target for r in runs(t, most)[1])
    everything, all_wanted = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (everything + buckets) / ((corpus[b] + 1) * (all_wanted + buckets))))
    rows = []
    for doc in docs:
        n_words, found = runs(doc[1], most)
        weight = sum(gain(place(r)) for r in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc[0] is None else doc[0]}".encode()).hexdigest()[:8], 16)
        rows.append((doc[0], len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words >= least))
    able = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], r[0] is None, r[0]))
    n = percent * len(able) // 100
    # Rows that share an id and a score may be drawn in any order.
    return Counter([(*r[:4], k + 1) for k, r in enumerate(able[:n])] + [(*r[:4], None) for r in able[n:] + [r for r in rows if not r[4]]])


@pytest.mark.parametrize("most,percent", [(1, 10), (3, 37), (2, 100), (1, 0)])
def test_draw_equals_plain_python(spark, most, percent):
    docs = texts()
    target = [docs[3][1], docs[8][1], None, ""]
    found = resample_towards(spark.createDataFrame(docs, DOCS), spark.createDataFrame([(t,) for t in target], "text string"), percent, most, 97, 20)
    assert Counter(map(tuple, found.collect())) == expected_draw(docs, target, most, 97, percent, 20)


def test_draw_from_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert resample_towards(empty, empty).count() == 0


def test_many_equal_scores_are_cut_exactly(spark):
    rows = spark.range(5000).selectExpr("if(id % 3 = 0, 7, id) as doc_id", "repeat('word ', 30) as text")
    found = resample_towards(rows, rows.limit(1), percent=25)
    ranks = sorted(r[0] for r in found.where("rank is not null").select("rank").collect())
    assert ranks == list(range(1, 1251)) and found.count() == 5000


def symmetric(values, seed=0):
    q = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    return (q * np.array(values, float)) @ q.T


@pytest.mark.parametrize("values", [[1.0], [3, 2, 1], [5, 5, 5, 5], [9, 9, 1, 1, 1, 0, 0], [0] * 4, list(np.logspace(0, -9, 40)), [1e6] + [1] * 30, list(range(64)), [2, 1, 1 + 1e-9, 0]])
def test_eigenvectors_of_known_spectra(values):
    a = symmetric(values)
    a = (a + a.T) / 2
    v = eigenvectors(a)
    norm = max(np.linalg.norm(a), 1e-300)
    assert np.abs(v.T @ v - np.eye(len(values))).max() < 1e-13
    assert np.linalg.norm(v.T @ a @ v - np.diag(np.diag(v.T @ a @ v))) < 1e-12 * norm
    assert np.allclose(np.sort(np.diag(v.T @ a @ v)), np.sort(values), atol=1e-12 * norm)


def test_polar_factor_is_the_sign_of_the_eigenvalues():
    sign = polar_factor(symmetric([4, 1e-8, -1e-8, -3]))
    assert np.allclose(np.linalg.eigvalsh(sign), [-1, -1, 1, 1], atol=1e-12)


def test_whitening_equals_numpy(spark):
    draw = np.random.default_rng(7)
    x = (draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))).round(3)
    x[:, 5] = 0.25
    rows = [(k, v.tolist(), "x") for k, v in enumerate(x)]
    # Made-up odd rows: missing vectors and entries, another length, a repeated id.
    odd = [(900, None, "x"), (901, [], "x"), (902, [None] * 6, "x"), (903, [float("nan")] * 6, "x"), (904, [float("inf")] * 6, "x"), (905, [1.0, 2.0], "x"), (None, x[0].tolist(), "x"), (5, x[1].tolist(), "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    model = fit_whitening(table, components=5)
    whole = np.floor(np.concatenate([x, x[:2]]) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(whole))
    found = whiten(table, model).collect()
    assert model.n == 402 and len(found) == 402
    assert np.allclose(model.values, values[::-1][:5], rtol=1e-9)
    by_id = {r.vec_id: r for r in found}
    for k in (0, 17, 399):
        expected = centred[k] @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        assert np.allclose(np.abs(by_id[k].whitened), np.abs(expected), rtol=1e-6, atol=1e-8)
        assert by_id[k].deviation == int(((len(whole) * whole[k].astype(object) - whole.sum(axis=0)) ** 2).sum())
    assert identity_error(table, model) < 1e-9
    every = fit_whitening(table, components=32)
    assert [v is None for v in whiten(table, every).first().whitened] == [False] * 5 + [True]


def test_whitening_without_vectors_or_variance(spark):
    schema = "vec_id long, embedding array<float>"
    for rows, n in (([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0]), (2, [1.0, 2.0])], 2)):
        table = spark.createDataFrame(rows, schema)
        model = fit_whitening(table)
        assert model.n == n and whiten(table, model).count() == n and identity_error(table, model) is None
