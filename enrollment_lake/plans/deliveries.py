"""Deliveries and versions of enrollment rows.

Extract files are delivered more than once: files are loaded twice, and late
correction files (names ending in ``_RETIFICACAO.CSV``) repeat enrollment
ids with changed values. These jobs pick the current version of each
enrollment, merge corrections into a staged table, show what a correction
changed and keep the history of versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.operators.joins import BROADCAST_ROW_LIMIT, bounded_broadcast
from enrollment_lake.operators.sampling import FILE_PLACE, stratified_sample
from enrollment_lake.operators.versions import (
    column_changes,
    earliest_by_key,
    latest_by_key,
    merge_by_key,
    validity_intervals,
)
from enrollment_lake.plans.curation import curated_sql_over
from enrollment_lake.plans.schema import CORRECTION_SUFFIX, EXTRACT_COLUMNS, STAGED_COLUMNS

# Versions of one enrollment are ordered by arrival time, then by file name.
VERSION_ORDER = ["received_at", "source_file"]

# Rows received after this instant count as late deliveries by default.
DEFAULT_LATE_CUTOFF = dt.datetime(2021, 6, 1, tzinfo=dt.timezone.utc)


def is_correction(column: str = "source_file") -> Column:
    """Whether a row came from a late correction file."""
    return F.col(column).endswith(CORRECTION_SUFFIX)


def latest_enrollment_version(rows: DataFrame) -> DataFrame:
    """The most recently received row of every enrollment id (ties: greatest file name)."""
    return latest_by_key(rows.select(*STAGED_COLUMNS), "ID_MATRICULA", VERSION_ORDER)


def latest_enrollments(rows: DataFrame) -> DataFrame:
    """The latest version of every enrollment, without the header row that files may hold among their data."""
    return latest_enrollment_version(rows).filter(~F.col("ID_MATRICULA").eqNullSafe("ID_MATRICULA"))


def earliest_enrollment_version(rows: DataFrame) -> DataFrame:
    """The first received row of every enrollment id (ties: smallest file name)."""
    return earliest_by_key(rows.select(*STAGED_COLUMNS), "ID_MATRICULA", VERSION_ORDER)


def main_rows(rows: DataFrame) -> DataFrame:
    """Rows of the regular deliveries."""
    return rows.filter(~is_correction())


def correction_rows(rows: DataFrame) -> DataFrame:
    """Rows of the late correction deliveries."""
    return rows.filter(is_correction())


def merge_enrollment_corrections(target: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert the latest correction of each enrollment id into a one-row-per-id target."""
    return merge_by_key(target.select(*STAGED_COLUMNS), corrections.select(*STAGED_COLUMNS), "ID_MATRICULA", VERSION_ORDER)


def current_enrollments(rows: DataFrame) -> DataFrame:
    """One row per enrollment id: its latest correction if it has one, else its latest main row.

    One aggregation over all rows, ordered by (is correction, arrival, file),
    gives the same rows as staging the latest main rows and merging the
    corrections into them.
    """
    flagged = rows.select(*STAGED_COLUMNS, is_correction().alias("_correction"))
    return latest_by_key(flagged, "ID_MATRICULA", ["_correction", *VERSION_ORDER]).select(*STAGED_COLUMNS)


def delivery_diff(rows: DataFrame, max_corrected_ids: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per enrollment id with main and correction rows, the columns the correction changed.

    Only ids that have a correction can differ, so the rows are first reduced
    to those ids. The ids are computed once and kept; if they are proven few,
    they are broadcast to the scan.
    """
    corrected = correction_rows(rows).select("ID_MATRICULA").distinct().checkpoint()
    rows = rows.join(bounded_broadcast(corrected, max_corrected_ids), "ID_MATRICULA", "left_semi")
    return column_changes(rows, "ID_MATRICULA", is_correction(), VERSION_ORDER, EXTRACT_COLUMNS).withColumnRenamed(
        "ID_MATRICULA", "enrollment_id"
    )


def enrollment_version_history(rows: DataFrame) -> DataFrame:
    """Validity interval of every distinct version of each enrollment."""
    versions = rows.select(*STAGED_COLUMNS).distinct()
    history = validity_intervals(versions, "ID_MATRICULA", VERSION_ORDER)
    return history.select(
        F.col("ID_MATRICULA").alias("enrollment_id"),
        F.col("NU_IDADE").alias("student_age"),
        F.col("TP_ETAPA_ENSINO").alias("stage_code"),
        F.col("TP_COR_RACA").alias("ethnicity_code"),
        "source_file",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        "is_current",
    )


def late_delivery_rows(rows: DataFrame, cutoff: dt.datetime = DEFAULT_LATE_CUTOFF) -> DataFrame:
    """Per file, the rows received strictly after ``cutoff`` (an aware datetime)."""
    late = rows.filter(F.col("received_at") > F.lit(cutoff))
    return late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("received_at").alias("first_late"),
        F.max("received_at").alias("last_late"),
    )


def sample_enrollments_by_state(rows: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Stratified Bernoulli sample: within each state code every row is kept with ``fraction``."""
    return stratified_sample(rows, "CO_UF", fraction, seed, place=FILE_PLACE).select(*STAGED_COLUMNS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the staged tables.

_STAGED = ", ".join(STAGED_COLUMNS)

# The staged rows unchanged, as a create-only copy must read back.
STAGED_ROWS_SQL = f"SELECT {_STAGED} FROM enrollment_rows"

# Full tie-break after arrival time and file name: the other columns in table order.
_REST = [c for c in STAGED_COLUMNS if c not in ("ID_MATRICULA", "received_at", "source_file")]
_LATEST_FIRST = ", ".join(["received_at DESC", "source_file DESC"] + [f"{c} DESC NULLS LAST" for c in _REST])
_EARLIEST_FIRST = ", ".join(["received_at ASC", "source_file ASC"] + [f"{c} ASC NULLS FIRST" for c in _REST])

LATEST_ENROLLMENT_VERSION_SQL = f"""
SELECT {_STAGED} FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_MATRICULA ORDER BY {_LATEST_FIRST}) AS rn
    FROM enrollment_rows
) t WHERE rn = 1
"""

LATEST_ENROLLMENTS_SQL = f"SELECT * FROM ({LATEST_ENROLLMENT_VERSION_SQL}) v WHERE ID_MATRICULA IS DISTINCT FROM 'ID_MATRICULA'"

EARLIEST_ENROLLMENT_VERSION_SQL = f"""
SELECT {_STAGED} FROM (
    SELECT *, row_number() OVER (PARTITION BY ID_MATRICULA ORDER BY {_EARLIEST_FIRST}) AS rn
    FROM enrollment_rows
) t WHERE rn = 1
"""

MERGE_ENROLLMENT_CORRECTIONS_SQL = f"""
SELECT {_STAGED} FROM (
    SELECT *, row_number() OVER (
        PARTITION BY ID_MATRICULA
        ORDER BY ends_with(source_file, '_RETIFICACAO.CSV') DESC, {_LATEST_FIRST}) AS rn
    FROM enrollment_rows
) t WHERE rn = 1
"""

# Curated rows of each enrollment's current version.
CURATE_CURRENT_ENROLLMENTS_SQL = curated_sql_over(MERGE_ENROLLMENT_CORRECTIONS_SQL)

_DIFF_REST = [c for c in EXTRACT_COLUMNS if c != "ID_MATRICULA"]
_DIFF_LATEST_FIRST = ", ".join(["received_at DESC", "source_file DESC"] + [f"{c} DESC NULLS LAST" for c in _DIFF_REST])

DELIVERY_DIFF_SQL = f"""
WITH ranked AS (
    SELECT *, ends_with(source_file, '_RETIFICACAO.CSV') AS is_fix,
           row_number() OVER (PARTITION BY ID_MATRICULA, ends_with(source_file, '_RETIFICACAO.CSV')
                              ORDER BY {_DIFF_LATEST_FIRST}) AS rn
    FROM enrollment_rows
), old AS (SELECT * FROM ranked WHERE rn = 1 AND NOT is_fix),
   new AS (SELECT * FROM ranked WHERE rn = 1 AND is_fix)
""" + "\nUNION ALL\n".join(
    f"""SELECT o.ID_MATRICULA AS enrollment_id, '{c}' AS column_name, o.{c} AS old_value, n.{c} AS new_value
FROM old o JOIN new n ON o.ID_MATRICULA = n.ID_MATRICULA WHERE o.{c} IS DISTINCT FROM n.{c}"""
    for c in EXTRACT_COLUMNS
)

ENROLLMENT_VERSION_HISTORY_SQL = f"""
SELECT ID_MATRICULA AS enrollment_id, NU_IDADE AS student_age, TP_ETAPA_ENSINO AS stage_code,
       TP_COR_RACA AS ethnicity_code, source_file, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to,
       lead(1) OVER w IS NULL AS is_current
FROM (SELECT DISTINCT {_STAGED} FROM enrollment_rows) v
WINDOW w AS (PARTITION BY ID_MATRICULA ORDER BY {_EARLIEST_FIRST})
"""

LATE_DELIVERY_ROWS_SQL = """
SELECT source_file, count(*) AS late_rows, min(received_at) AS first_late, max(received_at) AS last_late
FROM enrollment_rows
WHERE received_at > TIMESTAMPTZ '2021-06-01 00:00:00+00'
GROUP BY source_file
"""
