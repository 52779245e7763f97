"""The whole lake run: stage raw extracts, curate, publish, report.

Steps run in order and a failing step raises, so later steps never start:

1. stage the raw extract line table into an all-string Parquet table;
2. curate the union of the already staged rows and the newly staged rows
   (matched by name over the 24 extract columns) with both lookup sheets,
   replacing the curated table;
3. publish the curated table to the warehouse (when one is given);
4. write the ninth-grade top-cities report and the ethnicity-by-state report,
   both read from the stored curated table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from enrollment_lake.plans import curation, reports
from enrollment_lake.plans.dimensions import DIMENSIONS_CTE
from enrollment_lake.plans.schema import EXTRACT_COLUMNS
from enrollment_lake.sources import delimited, workbook
from enrollment_lake.sources.jdbc import Warehouse, sink_jdbc
from enrollment_lake.sources.lake import read_table, replace_table


STAGE_FORMATS = ("csv", "xlsx")


def stage_table(
    spark: SparkSession,
    source: str | list[str],
    target: str,
    fmt: str = "csv",
    sheet: str | None = None,
    skip_rows: int = 0,
    encoding: str = "UTF-8",
    common_header: bool = False,
) -> DataFrame:
    """Stage one raw input as an all-string Parquet table at ``target`` and read it back.

    ``csv`` reads pipe-separated files in ``encoding``, mapping each file's
    fields by its own header; with ``common_header`` all files have the first
    one's columns, and the headers of the others are not looked at. ``xlsx``
    reads the named sheet of the workbooks at ``source``. Any other format is
    refused rather than guessed.
    """
    if fmt == "csv" and common_header:
        plain = delimited.scan_delimited(spark, source, encoding=encoding)
        staged = delimited.stringify_columns(delimited.normalize_column_names(plain))
    elif fmt == "csv":
        staged = delimited.stage_delimited_files(spark, source, encoding=encoding)
    elif fmt == "xlsx":
        if sheet is None:
            raise ValueError("staging a workbook needs a sheet name")
        staged = workbook.scan_workbook(spark, source, sheet, skip_rows)
    else:
        raise ValueError(f"unknown staging format {fmt!r}; expected one of {STAGE_FORMATS}")
    replace_table(staged, target)
    return read_table(spark, target)


@dataclass(frozen=True)
class LakeRunPaths:
    staged_extract: str
    curated: str
    top_cities: str
    ethnicity_by_state: str

    @classmethod
    def under(cls, root: str) -> LakeRunPaths:
        root = root.rstrip("/")
        return cls(
            staged_extract=f"{root}/stage/extract",
            curated=f"{root}/curated/enrollments",
            top_cities=f"{root}/reports/top_cities_ninth_grade",
            ethnicity_by_state=f"{root}/reports/ethnicity_by_state",
        )


def run_census_lake(
    spark: SparkSession,
    staged_rows: DataFrame,
    extract_lines: DataFrame,
    geo: DataFrame,
    stages: DataFrame,
    paths: LakeRunPaths,
    warehouse: Warehouse | None = None,
    warehouse_table: str = "censo",
) -> DataFrame:
    """Run every step and return the curated rows as stored."""
    staged = delimited.stage_extract_lines(extract_lines)
    replace_table(staged, paths.staged_extract)

    facts = curation.union_shards([staged_rows, read_table(spark, paths.staged_extract)], EXTRACT_COLUMNS)
    curation.write_curated(curation.curate_enrollments(facts, geo, stages), paths.curated)
    curated = curation.read_curated(spark, paths.curated)

    if warehouse is not None:
        sink_jdbc(curated, warehouse, warehouse_table)

    replace_table(reports.top_cities_by_stage(curated).coalesce(1), paths.top_cities)
    replace_table(reports.ethnicity_by_state(curated).coalesce(1), paths.ethnicity_by_state)
    return curated


_EXTRACT = ", ".join(EXTRACT_COLUMNS)

# Reference SQL for the curated rows of a whole run, over the staged rows and raw lines.
CENSUS_LAKE_RUN_SQL = (
    "WITH "
    + delimited.LINES_CTE_BODY
    + ", staged AS ("
    + delimited.stage_extract_select(EXTRACT_COLUMNS)
    + f"), facts AS (SELECT {_EXTRACT} FROM enrollment_rows UNION ALL SELECT {_EXTRACT} FROM staged), "
    + DIMENSIONS_CTE
    + ", curated AS ("
    + curation.CURATED_ROWS_SQL.replace("FROM enrollment_rows e", "FROM facts e")
    + ") SELECT * FROM curated"
)
