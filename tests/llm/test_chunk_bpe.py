"""Chunk-wise encoding against the tokenizers library, and decoding against the texts."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from enrollment_lake.llm.chunk_bpe import ChunkEncoder, content_cuts, decode_texts, encode_texts
from enrollment_lake.llm.words import text_buffer
from tests.llm.corpus import DOCS, texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(PATH)


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_every_token_is_what_its_own_text_gives(tokenizer):
    special = tokenizer.get_added_tokens_decoder()
    for k in range(tokenizer.get_vocab_size()):
        if k not in special:
            assert [t.id for t in tokenizer.model.tokenize(tokenizer.id_to_token(k))] == [k]


def test_ids_equal_the_library(tokenizer):
    # Texts made up for the test: odd spacing, scripts without spaces, long runs and marks that are one token.
    odd = ["", None, " ", "foo  <|endoftext|>  bar" * 300, "x" * 5000, "日本語 テキスト" * 700, "ab" * 4000, "a \n\n  b\t\t c " * 500, "été　 z " * 900, "🙂 🙂" * 800, "'s 're don't " * 800]
    draw, parts = random.Random(3), [*" \n\t  aabcé日'sre.,!12 <|>", "<|endoftext|>", " ", "　", "\u0085", " ", " the", " and"]
    odd += ["".join(draw.choice(parts) for _ in range(draw.randint(100, 9000))) for _ in range(60)]
    encoder = ChunkEncoder(tokenizer)
    for _ in range(2):
        ids, counts = encoder.encode(pa.array(odd, pa.string()))
        assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [ids_of(tokenizer, text) for text in odd]


def test_shared_passages_are_encoded_once(tokenizer):
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 8))) for _ in range(900)]
    passage = " ".join(draw.choice(words) for _ in range(6000))
    encoder = ChunkEncoder(tokenizer)
    encoder.encode(pa.array([passage]))
    once = encoder.encoded
    encoder.encode(pa.array([f"{words[k]} {passage} {words[k + 1]}" for k in range(50)]))
    # Only the ends of each text are new: two chunks and the text around two cuts.
    assert once > 20 and encoder.encoded - once <= 50 * 4
    cuts, _ = content_cuts(*text_buffer(pa.array(["a" * 100_000])))
    assert len(cuts) <= 1


def test_tables_round_trip(spark, tokenizer):
    docs = texts() + [(200, "a  <|endoftext|> b", "x")]
    found = encode_texts(spark.createDataFrame(docs, DOCS), PATH)
    back = decode_texts(found, PATH).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in back) == Counter((k, tuple(ids_of(tokenizer, t))) for k, t, _ in docs)
    assert Counter((r.doc_id, r.text) for r in back) == Counter((k, t or "") for k, t, _ in docs)
    assert encode_texts(spark.createDataFrame([], DOCS), PATH).count() == 0


def test_bytes_that_are_no_text_decode_as_the_library_does(spark, tokenizer):
    rows = [(1, [0, 161, 50256]), (2, [244, 100]), (3, []), (4, None), (5, [12520, 247, 5])]
    table = spark.createDataFrame([(k, None if ids is None else np.array(ids, "<u4").tobytes()) for k, ids in rows], "doc_id long, ids binary")
    found = {r.doc_id: r.text for r in decode_texts(table, PATH).collect()}
    assert found == {k: tokenizer.decode(ids or [], skip_special_tokens=False) for k, ids in rows}
