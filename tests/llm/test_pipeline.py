"""Each stage of the corpus pipeline on made-up documents with missing and repeated ids and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

# Columns that the operators behind the stages also give their own results.
SCHEMA = "doc_id long, text string, n_chars int, score string, digest string, n_words string, n_lines string, document string"


def words(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(draw.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([("b1", words(50, 20)), (None, words(51, 20)), ("b3", None)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def table(spark, *rows):
    return spark.createDataFrame([(k, text, None if text is None else len(text), "s", f"row {n}", "w", "l", "d") for n, (k, text) in enumerate(rows)], SCHEMA)


def checked(found, docs):
    """Ids and texts of a stage's result, whose other columns must be as they were."""
    assert found.schema.simpleString() == docs.schema.simpleString()
    rows = found.collect()
    assert all((r.score, r.n_words, r.n_lines, r.document) == ("s", "w", "l", "d") and r.digest.startswith("row") for r in rows)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_quality_stage_keeps_texts_like_the_good_ones(spark, folder):
    good, bad = "The river flows past the old mill and into the valley. ", "$$$ !!! >>> ### "
    rows = [(1, good * 9), (2, bad * 30), (None, good * 9), (7, good * 8), (7, bad * 20), (7, good * 8)]
    docs = table(spark, *rows)
    assert checked(pipeline.keep_good_texts(spark, docs, folder), docs) == sorted([r for r in rows if good in r[1]], key=repr)


def test_line_stage(spark, folder):
    shared, own = words(1), [words(k) for k in range(2, 7)]
    docs = table(spark, (3, f"{shared}\n{own[0]}"), (9, f"{own[1]}\n{shared}"), (9, own[2]), (None, f"{shared}\n{own[3]}"), (12, shared), (13, None), (14, ""))
    expected = [(3, f"{shared}\n{own[0]}"), (9, own[1]), (9, own[2]), (None, own[3]), (13, None), (14, "")]
    assert checked(pipeline.drop_repeated_lines(spark, docs, folder), docs) == sorted(expected, key=repr)


def test_one_near_copy_of_each_group_stays(spark, folder):
    near = lambda seed, k: words(seed, 200) + f" {'xyz'[k % 3]}{k}"
    rows = [(None, near(1, 0)), (5, near(1, 1)), (5, near(1, 2)), (6, near(1, 3)), (None, near(2, 0)), (None, near(2, 1)), (5, near(3, 0)), (8, near(3, 1)), (9, near(4, 0)), (9, near(4, 0))]
    empty = [(None, None), (None, None), (10, ""), (10, ""), (11, " \t")]
    docs = table(spark, *rows, *empty)
    kept = checked(pipeline.keep_one_of_near_copies(spark, docs, folder), docs)
    assert [r for r in kept if r in empty] == sorted(empty, key=repr)
    left = [(k, text[:200]) for k, text in kept if (k, text) not in empty]
    assert left == sorted([(5, words(1, 200)[:200]), (None, words(2, 200)[:200]), (5, words(3, 200)[:200]), (9, words(4, 200)[:200])], key=repr)


def test_benchmark_passages_are_cut_and_copies_go(spark, folder):
    passage, other = words(50, 20), words(51, 20)
    long = words(60, 900)
    docs = table(spark, (1, f"{long} {passage} end"), (2, f"{words(61, 30)} {passage}"), (None, f"{long} {other}"), (None, other), (3, None), (3, long))
    expected = [(1, f"{long}  end"), (None, f"{long} "), (3, None), (3, long)]
    assert checked(pipeline.drop_benchmark_texts(spark, docs, folder), docs) == sorted(expected, key=repr)


def test_encoding_stage_and_empty_tables(spark, folder):
    docs = table(spark, (1, "a text"), (None, None), (1, ""))
    assert sorted((r.doc_id or 0, len(r.pieces) > 0, r.restored) for r in pipeline.encode_texts(spark, docs, folder).collect()) == [(0, False, True), (1, False, True), (1, True, True)]
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0
