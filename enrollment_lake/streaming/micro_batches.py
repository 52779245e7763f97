"""Structured Streaming jobs over arriving staged rows and raw extract lines.

Sources are file streams: each new Parquet file in a folder (optionally
filtered by a name glob) is new input. Progress lives in a checkpoint folder,
so a stopped job restarts where it left off.

The jobs keep no state in the stream: every micro-batch writes its
own partial result to ``<output>/batch_id=<n>`` and overwrites that folder
when the batch is replayed after a failure, so a restart never double
counts. The final answer is a small batch aggregation over the partials.
This keeps results exact however late a row arrives, without an ever-growing
state store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.operators.versions import earliest_by_key
from enrollment_lake.plans import curation, reports
from enrollment_lake.plans.schema import EXTRACT_COLUMNS, NINTH_GRADE_STAGE, SCHOOL_NAME_COLUMN, STAGED_COLUMNS
from enrollment_lake.sources import delimited
from enrollment_lake.sources.lake import path_exists

BATCH_COLUMN = "batch_id"

# The fixed schema of a streamed extract staging: the extract columns and the school name.
STREAM_STAGE_COLUMNS = [*EXTRACT_COLUMNS, SCHOOL_NAME_COLUMN]


def read_file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """New Parquet files in ``folder`` (matching ``name_glob``) as a stream."""
    reader = spark.readStream.schema(schema)
    if name_glob is not None:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def run_batches(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    per_batch: Callable[[DataFrame], DataFrame],
) -> None:
    """Process everything available, writing each batch's result to its own folder.

    Replaying a batch after a failure overwrites the same folder, so every
    batch's rows are stored exactly once.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        per_batch(batch).write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, output: str, schema: T.StructType) -> DataFrame:
    """All batch outputs with their ``batch_id``; empty when no batch has run."""
    full = T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType(), True)])
    if not path_exists(spark, output):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(output)


# --- jobs ---------------------------------------------------------------------------


HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def hourly_partials(batch: DataFrame) -> DataFrame:
    """Rows per UTC-aligned one-hour window of ``received_at`` and file, for one batch."""
    counts = batch.groupBy(F.window("received_at", "1 hour").alias("w"), "source_file").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "source_file", "rows")


def stream_received_hourly_counts(spark: SparkSession, rows: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Arriving rows per one-hour window of ``received_at`` (UTC-aligned) and file; late rows count."""
    run_batches(rows, output, checkpoint, hourly_partials)
    partials = read_batches(spark, output, HOURLY_SCHEMA)
    return partials.groupBy("window_start", "window_end", "source_file").agg(
        F.sum("rows").cast("bigint").alias("rows")
    )


STATE_COUNT_SCHEMA = T.StructType([T.StructField("state", T.StringType()), T.StructField("enrollments", T.LongType())])


def stream_state_counts(
    spark: SparkSession, rows: DataFrame, geo: DataFrame, stages: DataFrame, output: str, checkpoint: str
) -> DataFrame:
    """Curate arriving rows against the static sheets and keep enrollments per state current."""

    def partial(batch: DataFrame) -> DataFrame:
        curated = curation.curate_enrollments(batch, geo, stages)
        return curated.groupBy(F.col("state_abrv").alias("state")).agg(F.count(F.lit(1)).alias("enrollments"))

    run_batches(rows, output, checkpoint, partial)
    partials = read_batches(spark, output, STATE_COUNT_SCHEMA)
    return partials.groupBy("state").agg(F.sum("enrollments").cast("bigint").alias("enrollments"))


CITY_COUNT_SCHEMA = T.StructType([T.StructField("city", T.StringType()), T.StructField("students_count", T.LongType())])


def stream_top_cities(
    spark: SparkSession,
    rows: DataFrame,
    geo: DataFrame,
    stages: DataFrame,
    output: str,
    checkpoint: str,
    stage: str = NINTH_GRADE_STAGE,
    k: int = 10,
) -> DataFrame:
    """Keep per-city counts of one stage current; the report is their top ``k``."""

    def partial(batch: DataFrame) -> DataFrame:
        curated = curation.curate_enrollments(batch, geo, stages)
        return (
            curated.filter(F.col("enrollment_stage_name") == stage)
            .groupBy(F.col("city_name").alias("city"))
            .agg(F.count(F.lit(1)).alias("students_count"))
        )

    run_batches(rows, output, checkpoint, partial)
    totals = read_batches(spark, output, CITY_COUNT_SCHEMA).groupBy("city").agg(
        F.sum("students_count").cast("bigint").alias("students_count")
    )
    return reports.top_k(totals, "students_count", ["city"], k)


def stream_dedup_enrollments(spark: SparkSession, rows: DataFrame, schema: T.StructType, output: str, checkpoint: str) -> DataFrame:
    """One row per enrollment id: the earliest received (ties: smallest file name).

    Every batch stores its own earliest row per id; the earliest of these is the result.
    """

    def earliest(batch: DataFrame) -> DataFrame:
        return earliest_by_key(batch.select(*STAGED_COLUMNS), "ID_MATRICULA", ["received_at", "source_file"])

    run_batches(rows, output, checkpoint, earliest)
    return earliest(read_batches(spark, output, T.StructType([schema[c] for c in STAGED_COLUMNS])))


STAGED_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STREAM_STAGE_COLUMNS]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
)


FILE_STAGE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in STREAM_STAGE_COLUMNS] + [T.StructField("source_file", T.StringType())]
)


def read_text_file_stream(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Lines of new text files landing in ``folder``: ``(file_path, line)``; a file arrives whole."""
    reader = spark.readStream
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if delimited.is_utf8(encoding):
        lines = reader.format("text").load(folder)
    else:
        lines = delimited.whole_line_csv_options(reader, encoding).csv(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def stage_file_stream(
    spark: SparkSession,
    lines: DataFrame,
    output: str,
    checkpoint: str,
    columns: list[str] = STREAM_STAGE_COLUMNS,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Stage raw extract files as they land, appending their rows to the staged table.

    Each micro-batch holds whole files. Their headers are read from the
    files' first lines (the batch's file list is bounded by the files per
    trigger) and fields are mapped by header name into a fixed schema.
    """

    def stage(batch: DataFrame) -> DataFrame:
        paths = [r[0] for r in batch.select("file_path").distinct().collect()]
        if not paths:
            return spark.createDataFrame([], FILE_STAGE_SCHEMA)
        return delimited.parse_delimited_files(spark, batch, paths, columns, encoding)

    run_batches(lines, output, checkpoint, stage)
    return read_batches(spark, output, FILE_STAGE_SCHEMA).drop(BATCH_COLUMN)


def stage_extract_stream(
    spark: SparkSession, lines: DataFrame, output: str, checkpoint: str, headers: DataFrame | None = None
) -> DataFrame:
    """Stage extract files as their lines arrive, appending to the staged table.

    ``headers`` is a static table of the files' first lines, for streams that may
    bring a file's lines in another batch than its header. Without it each batch
    must hold whole files. The staged schema is fixed; other header names are dropped.
    """

    def stage(batch: DataFrame) -> DataFrame:
        return delimited.stage_extract_lines(batch, columns=STREAM_STAGE_COLUMNS, header_lines=headers)

    run_batches(lines, output, checkpoint, stage)
    return read_batches(spark, output, STAGED_EXTRACT_SCHEMA).drop(BATCH_COLUMN)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the final result of the windowed count.

STREAM_RECEIVED_HOURLY_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS window_start,
       time_bucket(INTERVAL 1 HOUR, received_at) + INTERVAL 1 HOUR AS window_end,
       source_file, count(*) AS "rows"
FROM enrollment_rows
GROUP BY 1, 2, 3
"""
