"""Piece encoding against the sentencepiece library and an exhaustive search."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
import sentencepiece

from enrollment_lake.llm.piece_codec import PieceCodec, codec, decode_pieces, encode_pieces, part_search

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Texts made up for the test, with odd spacing, unknown characters and long runs.
TEXTS = ["", " ", "a", "  two  spaces ", "Hello, world!\nNew\tline", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "été 日本語 🙂🙂 ​", "x" * 5000, " ".join(["tion"] * 3000), "▁mark ▁▁"]


def test_ids_equal_the_library():
    own, model = codec(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in TEXTS:
        assert list(own.encode(text)) == model.encode(text)
        assert own.decode(own.encode(text)) == model.decode(model.encode(text))


def test_many_parts_searched_at_once_equal_the_library():
    import random

    model = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    draw = random.Random(4)
    # Texts made up for the test: random words over several scripts, with long runs and characters that are no pieces.
    letters = [*"abcdefghilmnorstuvw", *"éèñßüç", *".,-#!'0123 \n\t", "日", "本", "語", "🙂", "\u0a13", "▁", " the ", "tion"]
    texts = TEXTS + [None, ""] + ["".join(draw.choice(letters) for _ in range(draw.randint(1, 3000))) for _ in range(80)]
    ids, counts = part_search(MODEL).encode(texts)
    assert [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])] == [model.encode(text or "") for text in texts]


def test_unigram_path_is_the_best_of_all():
    pieces = [("<unk>", 0.0, "none")] + [(p, s, "text") for p, s in [("a", -3.0), ("b", -3.5), ("ab", -4.0), ("ba", -3.8), ("aba", -6.5), ("bab", -5.0)]]
    own = PieceCodec.of(pieces, 0, lambda text: text, merges=False)
    scores = {p: s for p, s, _ in pieces[1:]}

    def paths(text):
        if not text:
            yield []
        for p in scores:
            if text.startswith(p):
                yield from ([p, *rest] for rest in paths(text[len(p) :]))

    for text in map("".join, itertools.product("ab", repeat=9)):
        total = sum(scores[p] for p in own.segment(text))
        assert total == pytest.approx(max(sum(scores[p] for p in path) for path in paths(text)))
    long = "abbab" * 2000
    assert "".join(own.segment(long)) == long


def test_tables_round_trip(spark):
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(TEXTS[:-1])] + [(None, None), (1, "a")], "doc_id long, text string")
    found = encode_pieces(docs, MODEL)
    assert found.where("not restored").count() == 0
    back = sorted((r.doc_id or -1, r.text) for r in decode_pieces(found, MODEL).collect())
    assert back == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert encode_pieces(docs.limit(0), MODEL).count() == 0
