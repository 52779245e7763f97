"""A text corpus made ready for training: filtered, deduplicated, decontaminated and encoded.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and returns
a DataFrame that is stored before the next step reads it. All but the last return
documents with the columns they were given. A column other than ``doc_id`` and ``text``
is carried along unchanged, whatever its name; only ``n_chars`` follows a text that
becomes shorter. Rows without an id and rows that share one are documents like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollment_lake.llm import decontamination, jobs, line_dedup, piece_codec, quality, shingle_join
from enrollment_lake.llm.words import stored, text_key
from enrollment_lake.sources.lake import scan_parquet, table_path


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no operator's own columns replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others, F.lit(True).alias("")).alias("document"))


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The documents of ``rows`` with the columns of ``docs``, and with a new ``text`` if one is given."""
    new = {"doc_id": F.col("doc_id"), "text": F.col("text") if text is None else text}
    if text is not None and "n_chars" in docs.columns:
        new["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.select(*(new.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; NULL and empty texts are scored as texts without characters."""
    scored = quality.quality_scores(_packed(docs), scan_parquet(spark, table_path(sf_dir, "labels")))
    return _unpacked(scored.where(F.col("score") >= jobs.QUALITY_LEAST), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document holds.

    One that loses all its lines goes. Rows that share an id count as one document, and
    those without an id come after all others.
    """
    kept = line_dedup.drop_repeated_lines(_packed(docs)).where("n_dropped < n_lines")
    return _unpacked(kept, docs, F.col("text"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-copies: that with the smallest id, then digest; one without an id only if none has one.

    Of repeated rows one stays. Texts without words are nobody's copies and all stay.
    """
    copies = stored(shingle_join.near_copy_groups(docs).where("not is_first").select(F.col("doc_id").alias("copy_id"), F.col("digest").alias("copy_digest")).distinct(), "near_copies")
    left = _packed(docs).withColumn("digest", text_key()).join(copies, (F.col("digest") == F.col("copy_digest")) & F.col("doc_id").eqNullSafe(F.col("copy_id")), "left_anti")
    own = F.when(~F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False)), F.monotonically_increasing_id())
    return _unpacked(left.withColumn("own", own).dropDuplicates(["doc_id", "digest", "own"]), docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages, without these passages; a NULL text stays."""
    found = decontamination.benchmark_overlap(_packed(docs), scan_parquet(spark, table_path(sf_dir, "benchmark")), cut=True)
    return _unpacked(found.where(~decontamination.is_contaminated()), docs, F.col("text"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's piece ids, and whether they decode to its text; a NULL text has none."""
    return piece_codec.encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_texts),
    ("line_dedup", drop_repeated_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = scan_parquet(spark, table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
