"""The corpus jobs over whole tables against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrollment_lake.llm import jobs
from tests.llm.corpus import lower
from tests.llm.test_resampling_and_whitening import expected_draw

FOLDERS = pytest.mark.parametrize("folder", ["lake_small", "lake_odd"])


def rows_of(spark, base, name, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{base}/{name}.parquet").select(*columns).collect()]


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@FOLDERS
def test_tokens_of_all_documents(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = rows_of(spark, base, "documents", "doc_id", "text")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {text: tokenizer.encode(text or "", add_special_tokens=False).ids for _, text in docs}
    raw = lambda values: np.array(values, "<u4").tobytes()
    expected = Counter((k, len(ids[t]), sha(raw(ids[t])), sha(tokenizer.decode(ids[t], skip_special_tokens=False))) for k, t in docs)
    assert Counter(map(tuple, jobs.encoded_chunks(spark, base).collect())) == expected
    store, start = [], 0
    for doc, text in sorted(docs, key=lambda r: r[0]):
        store.append((doc, start, len(ids[text]) + 1, zlib.crc32(raw([*ids[text], 0]))))
        start += len(ids[text]) + 1
    assert sorted(map(tuple, jobs.token_store(spark, base).collect())) == store


@FOLDERS
def test_draw_of_documents_like_the_benchmark(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs, target = rows_of(spark, base, "documents", "doc_id", "text"), [r[0] for r in rows_of(spark, base, "benchmark", "text")]
    assert Counter(map(tuple, jobs.benchmark_like_draw(spark, base).collect())) == expected_draw(docs, target, 1, 10_000, 10, 20)


@FOLDERS
def test_whitened_components_of_all_vectors(spark, request, folder):
    base = request.getfixturevalue(folder)
    vectors = {k: v for k, v in rows_of(spark, base, "embeddings", "vec_id", "embedding") if v is not None and None not in v and np.isfinite(v).all()}
    x = np.floor(64 * np.array(list(vectors.values()), np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    found = defaultdict(dict)
    for r in jobs.whitened_vectors(spark, base).collect():
        found[r.vec_id][r.component] = r
    assert found.keys() == vectors.keys() and all(sorted(c) == list(range(1, 33)) for c in found.values())
    for k, vec in enumerate(vectors):
        mine = [found[vec][c] for c in range(1, 33)]
        assert np.allclose(np.abs([r.whitened for r in mine]), np.abs(centred[k] @ directions[:, :32] / np.sqrt(values[:32])), rtol=1e-5, atol=1e-6)
        assert {(r.n, r.deviation) for r in mine} == {(n, int(((n * x[k] - sums) ** 2).sum()))}
        assert np.allclose([r.explained for r in mine], values[:32] / values.sum(), rtol=1e-6)
        assert all(r.identity_error < 1e-6 for r in mine)


@FOLDERS
def test_archived_pages(spark, request, folder):
    base = request.getfixturevalue(folder)
    pages = [(k, (html or "").encode()) for k, html in rows_of(spark, base, "pages", "page_id", "html")]
    keeper = {}
    for page, payload in pages:
        keeper[payload] = max(page, keeper.get(payload, page))
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    expected = [(k, len(p), digest(p), "response", None) if keeper[p] == k else (k, len(p), digest(p), "revisit", keeper[p]) for k, p in pages]
    assert Counter(tuple(r)[:5] for r in jobs.archived_pages(spark, base).collect()) == Counter(expected)


@FOLDERS
def test_documents_without_repeated_lines(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = {k: (text or "").split("\n") for k, text in rows_of(spark, base, "documents", "doc_id", "text")}
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for doc, lines in docs.items():
        for line in lines:
            holders[key(line)].add(doc)
    expected = []
    for doc, lines in docs.items():
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == doc]
        expected.append((doc, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert sorted(map(tuple, jobs.repeated_line_removal(spark, base).collect())) == sorted(expected)


@FOLDERS
def test_benchmark_passages_in_documents(spark, request, folder):
    base = request.getfixturevalue(folder)
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = defaultdict(set)
    for item, text in rows_of(spark, base, "benchmark", "item_id", "text"):
        words = split(lower(text))
        for k in range(max(1, len(words) - 12) if words else 0):
            windows[tuple(words[k : k + 13])].add(item)
    sizes, expected = {len(w) for w in windows}, []
    for doc, text in rows_of(spark, base, "documents", "doc_id", "text"):
        words = split(lower(text))
        hit, items = set(), set()
        for size in sizes:
            for k in range(len(words) - size + 1):
                names = windows.get(tuple(words[k : k + size]))
                if names is not None:
                    hit.update(range(k, k + size))
                    items |= names
        names = sorted(str(i) for i in items if i is not None)
        expected.append((doc, len(words), len(hit), len(names), sha(",".join(names)), len(hit) > 0 and 20 * len(hit) >= len(words)))
    assert sorted(tuple(r)[:6] for r in jobs.benchmark_contamination(spark, base).collect()) == sorted(expected)
