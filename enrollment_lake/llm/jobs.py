"""Corpus jobs over the tables of one folder; each takes ``(spark, base_dir)`` and returns a DataFrame.

``documents``, ``pages``, ``benchmark``, ``labels`` and ``embeddings`` are Parquet
tables under ``base_dir``. Tokenizer files are found in the folder named by the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollment_lake.llm import (
    backoff_lm,
    chunk_bpe,
    decontamination,
    licenses,
    line_dedup,
    piece_codec,
    quality,
    resampling,
    shingle_join,
    token_shards,
    vector_topk,
    warc,
    whitening,
)
from enrollment_lake.sources.lake import scan_parquet, table_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(column: str, folds: int) -> Column:
    """Whether an id falls in the fold that nothing is learned from; a NULL id doesn't."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == 2, F.lit(False))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Web pages written to WARC archives, repeated payloads as revisits, and read back."""
    archives = warc.write_archives(_table(spark, base_dir, "pages"), revisit_from=0)
    return warc.read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "verified")


def encoded_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of all documents, and whether they decode to the text."""
    return piece_codec.encode_pieces(_table(spark, base_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licence notices of all documents with their places and similarity."""
    return licenses.license_notices(_table(spark, base_dir, "documents").select("doc_id", "text")).select("doc_id", "notices")


def token_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents tokenized into binary shards, read back with their offsets and checksums."""
    shards = token_shards.write_token_shards(_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_shards.read_token_shards(shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


QUALITY_LEAST = 0.7


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality scores of all documents, learned from three quarters of the labels."""
    labels = _table(spark, base_dir, "labels").where(~held_out("doc_id", 4))
    found = quality.quality_scores(_table(spark, base_dir, "documents").select("doc_id", "text"), labels)
    return found.select("doc_id", held_out("doc_id", 4).alias("held_out"), "score", (F.col("score") >= QUALITY_LEAST).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of documents that share at least nine tenths of their three-word shingles."""
    found = shingle_join.near_copy_groups(_table(spark, base_dir, "documents"), shingle_words=3, similarity=Fraction(9, 10))
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the lines that a document with a smaller id holds too."""
    kept = line_dedup.drop_repeated_lines(_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents under a model learned from six sevenths of them."""
    return backoff_lm.score_texts(_table(spark, base_dir, "documents"), held_out("doc_id", 7))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best inner-product matches of every twentieth vector among all others."""
    return vector_topk.top_inner_products(_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20, scale=64.0)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document lies in benchmark passages, and of which items."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, _table(spark, base_dir, "benchmark"), window=13)
    items = F.sha2(F.array_join("hit_items", ",").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"), items.alias("items_sha256"), decontamination.is_contaminated().alias("contaminated"), "hit_spans")


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 32 whitened components of every vector, with what each component explains."""
    rows = _table(spark, base_dir, "embeddings")
    model = whitening.fit_whitening(rows, components=32, scale=64.0)
    explained = F.array(*(F.lit(value / model.total if model.total else None).cast("double") for value in model.values.tolist()))
    found = whitening.whiten(rows, model).select("vec_id", "deviation", F.posexplode("whitened").alias("k", "whitened"))
    return found.select(
        "vec_id",
        (F.col("k") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "k").alias("explained"),
        F.lit(whitening.identity_error(rows, model)).cast("double").alias("identity_error"),
    )


def encoded_chunks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the token ids of all documents and of the texts they decode to."""
    file = tokenizer_file("byte_bpe_50k.json")
    found = chunk_bpe.decode_texts(chunk_bpe.encode_texts(_table(spark, base_dir, "documents"), file), file)
    digest = lambda column: F.sha2(F.col(column).cast("binary"), 256)
    return found.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), digest("ids").alias("ids_sha256"), digest("text").alias("decoded_sha256"))


def benchmark_like_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn with preference for those that use words as the benchmark does."""
    return resampling.resample_towards(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"), percent=10, run_words=1, buckets=10_000, least_words=20, seed=2024)
