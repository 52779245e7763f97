"""Curation of newly arrived extract files only, added to what earlier runs curated.

The curated table is a set of Parquet folders, one per completed run. A run first
writes the curated rows of its files, and then records those files together with
the folder. Readers follow the records, so rows and record take effect at once. A
run that stops before its record leaves rows that nobody reads, and its files
count as new for the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.operators.joins import bounded_broadcast
from enrollment_lake.plans.curation import CURATED_ROWS_SQL, CURATED_SCHEMA, curate_enrollments
from enrollment_lake.plans.dimensions import DIMENSIONS_CTE
from enrollment_lake.plans.schema import CORRECTION_SUFFIX
from enrollment_lake.sources.lake import complete_versions, sink_parquet_create, write_version

# The curated columns, the file a row came from and the run that added it.
CURATED_FILES_SCHEMA = T.StructType(
    [*CURATED_SCHEMA.fields, T.StructField("source_file", T.StringType()), T.StructField("curation_run", T.IntegerType())]
)
RECORD_SCHEMA = "source_file string, curation_run int, rows_folder string"

# Up to this many new files are named in the scan's filter, which then skips other files' row groups.
NAMED_FILES = 1000


def curated_files(spark: SparkSession, table: str) -> DataFrame:
    """The record of completed runs: each curated file with its run and the folder of that run's rows."""
    records = complete_versions(spark, f"{table}/runs")
    return spark.read.schema(RECORD_SCHEMA).parquet(*records) if records else spark.createDataFrame([], RECORD_SCHEMA)


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """The rows that came from one of ``files`` (``source_file``, each once; NULL is a file of its own)."""
    names = [r[0] for r in files.select("source_file").limit(NAMED_FILES + 1).collect()]
    if len(names) <= NAMED_FILES:
        known = F.col("source_file").isin([name for name in names if name is not None])
        return rows.where(known | F.col("source_file").isNull() if None in names else known)
    side = bounded_broadcast(files.select(F.col("source_file").alias("_file")))
    return rows.join(side, rows["source_file"].eqNullSafe(side["_file"]), "left_semi")


def curate_new_files(rows: DataFrame, geo: DataFrame, stages: DataFrame, table: str) -> int | None:
    """Curate all staged ``rows`` of files that no completed run has curated, and add them to ``table``.

    Returns the run's number, or None if no file is new; then nothing is written.
    One run at a time may write to a table.
    """
    spark = rows.sparkSession
    done = curated_files(spark, table)
    seen, old = rows.select("source_file").distinct(), done.select(F.col("source_file").alias("_file"))
    new = seen.join(old, seen["source_file"].eqNullSafe(old["_file"]), "left_anti").checkpoint()
    if new.isEmpty():
        return None
    run = (done.agg(F.max("curation_run")).first()[0] or 0) + 1
    folder = f"{table}/rows/run-{run}-{uuid.uuid4().hex[:16]}"
    added = curate_enrollments(rows_of_files(rows, new), geo, stages, extra=["source_file"])
    sink_parquet_create(added.withColumn("curation_run", F.lit(run)), folder)
    write_version(new.coalesce(1).select("source_file", F.lit(run).alias("curation_run"), F.lit(folder).alias("rows_folder")), f"{table}/runs")
    return run


def read_curated_files(spark: SparkSession, table: str) -> DataFrame:
    """The curated rows of all completed runs, with ``source_file`` and ``curation_run``."""
    folders = [r[0] for r in curated_files(spark, table).select("rows_folder").distinct().collect()]
    return spark.read.schema(CURATED_FILES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CURATED_FILES_SCHEMA)


# Reference SQL (DuckDB dialect): main files curated by the first run, corrections by the second.
INCREMENTAL_CURATION_SQL = f"""
WITH {DIMENSIONS_CTE}
{CURATED_ROWS_SQL.replace("FROM enrollment_rows e", f''', e.source_file,
       CASE WHEN ends_with(e.source_file, '{CORRECTION_SUFFIX}') THEN 2 ELSE 1 END AS curation_run
FROM enrollment_rows e''')}
"""
