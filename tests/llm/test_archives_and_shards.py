"""Round trips of WARC archives and token shards."""

from __future__ import annotations

import base64
import hashlib
import io
import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from enrollment_lake.llm import warc
from enrollment_lake.llm.token_shards import EliasFano, read_token_shards, write_token_shards
from tests.llm.corpus import DOCS, texts


def test_pages_come_back_with_revisits(spark):
    # Pages made up for the test.
    pages = [(1, "http://a/", "same"), (2, "http://b/ü\n", "same"), (3, None, None), (4, "http://c/", ""), (None, "http://d/", "x" * 300_000), (5, "http://e/", "é"), (5, "http://e/", "é")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(table, archive_bytes=200)).collect()
    sha1 = lambda html: base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
    keeper = {1: 2, 3: 4}
    expected = Counter((p, u, len((h or "").encode()), sha1(h), "revisit" if p in keeper else "response", keeper.get(p)) for p, u, h in pages)
    assert Counter((r.page_id, r.url, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected
    assert all(r.verified for r in found if r.record_type == "response")
    small = warc.read_archives(warc.write_archives(table, revisit_from=1_000_000)).collect()
    assert {r.record_type for r in small} == {"response"}
    assert warc.read_archives(warc.write_archives(table.limit(0))).count() == 0


def test_damaged_archives_are_noticed():
    page = {"revisit": False, "url": "http://a/", "page_id": 1, "keeper": None}
    good = warc._record(page, "<a>", b"payload", warc.base32_sha1(b"payload"))
    wrong = warc._record(page, "<a>", b"payload", warc.base32_sha1(b"other"))
    assert [r["verified"] for r in warc.read_records(io.BytesIO(good + wrong + good))] == [True, False, True]
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(good + good[:-20])))


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 5, 1 << 40], list(range(0, 9000, 3)), [0] * 2000 + [7]])
def test_elias_fano_returns_every_value(values):
    kept = io.BytesIO()
    EliasFano.of(np.array(values, np.int64)).write(kept)
    kept.seek(0)
    assert EliasFano.read(kept).select(np.arange(len(values))).tolist() == values


def test_shards_hold_every_document_in_order(spark):
    # The last texts, made up for the test, hold the mark that ends a document.
    docs = texts() + [(106, "a   <|endoftext|>  b", "x"), (107, "<|endoftext|>", "x")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    found = read_token_shards(write_token_shards(spark.createDataFrame(docs, DOCS), path, end_id=7)).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(path)
    expected = Counter((doc, tuple([*tokenizer.encode(text or "", add_special_tokens=False).ids, 7])) for doc, text, _ in docs)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    ids = [-1 if r.doc_id is None else r.doc_id for r in found]
    assert ids == sorted(ids)
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    assert write_token_shards(spark.createDataFrame([], DOCS), path).count() == 0
