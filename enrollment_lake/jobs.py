"""Job entry points: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a lake folder holding the staged tables ``enrollment_rows``,
``extract_lines``, ``geo_sheet`` and ``stage_sheet`` as Parquet. Jobs that
write tables put them under ``spark.checkpoint.dir`` (see
:mod:`enrollment_lake.sources.lake`) and return the table read back.

Reports plan curation together with the report, so Catalyst prunes the fact
scan to the columns each report needs and broadcasts the small dimensions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollment_lake.operators.joins import broadcast_if, stored_table_fits
from enrollment_lake.plans import curation, deliveries, dependencies, dimensions, incremental, lake_run, privacy, quality, registers, repair, reports, school_names
from enrollment_lake.sources import delimited, jdbc
from enrollment_lake.streaming import micro_batches
from enrollment_lake.plans.schema import ENROLLMENT_ROWS, EXTRACT_COLUMNS, EXTRACT_LINES, GEO_SHEET, SCHOOL_NAME_COLUMN, STAGE_SHEET, STAGED_COLUMNS
from enrollment_lake.sources.lake import (
    drop_working_table,
    fresh_dir,
    is_folder,
    job_dir,
    read_table,
    replace_table,
    scan_committed,
    scan_parquet,
    scan_table_set,
    sink_parquet_create,
    table_path,
)


def staged_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged enrollment rows of the lake at ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, ENROLLMENT_ROWS))


def extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract line table of the lake at ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, EXTRACT_LINES))


def geo_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged geography sheet of the lake at ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, GEO_SHEET))


def stage_sheet(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged school-stage sheet of the lake at ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, STAGE_SHEET))


def curated_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated rows, planned (not stored) over the staged tables."""
    tables = scan_table_set(spark, base_dir, [ENROLLMENT_ROWS, GEO_SHEET, STAGE_SHEET])
    return curation.curate_enrollments(tables[ENROLLMENT_ROWS], tables[GEO_SHEET], tables[STAGE_SHEET])


# --- dimensions --------------------------------------------------------------


def region_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct region code and name pairs from the geography sheet, junk rows removed."""
    return dimensions.region_dimension(geo_sheet(spark, base_dir))


def state_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct state code, name and abbreviation from the geography sheet, junk rows removed."""
    return dimensions.state_dimension(geo_sheet(spark, base_dir))


def city_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct city code and name pairs from the geography sheet, junk rows removed."""
    return dimensions.city_dimension(geo_sheet(spark, base_dir))


def stage_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct school-stage code and name pairs where neither is blank."""
    return dimensions.stage_dimension(stage_sheet(spark, base_dir))


def same_name_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City names held by two or more city codes, which name-keyed reports merge."""
    return dimensions.same_name_cities(geo_sheet(spark, base_dir))


# --- curation ----------------------------------------------------------------


def curate_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the curated table (replacing the previous copy) and read it back."""
    path = job_dir(spark, "curated", base_dir)
    curation.write_curated(curated_rows(spark, base_dir), path)
    return curation.read_curated(spark, path)


def rerun_curation_overwrite(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate twice into one table, as a rerun does; exactly one copy remains."""
    path = job_dir(spark, "curated_rerun", base_dir)
    for _ in range(2):
        curation.write_curated(curated_rows(spark, base_dir), path)
    return curation.read_curated(spark, path)


def incremental_curation_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the extract files that arrived since the last completed run; return the whole curated table.

    Meant to run every hour: a run with nothing new changes nothing, and the files of a
    run that stopped part-way are curated by the next one.
    """
    table = job_dir(spark, "incremental_curation", base_dir)
    incremental.curate_new_files(staged_rows(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir), table)
    return incremental.read_curated_files(spark, table)


def repair_enrollment_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write a staged table with repaired region, state, city and stage codes, and read it back."""
    path = job_dir(spark, "repaired_enrollments", base_dir)
    repaired = repair.repair_enrollment_codes(staged_rows(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir))
    replace_table(repaired, path)
    return read_table(spark, path)


def curate_current_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated rows of each enrollment's current version (repeats collapsed, corrections applied)."""
    current = deliveries.current_enrollments(staged_rows(spark, base_dir))
    return curation.curate_enrollments(current, geo_sheet(spark, base_dir), stage_sheet(spark, base_dir))


def typed_curated_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table with an integer age and boolean flags."""
    return curation.typed_curated_enrollments(curated_rows(spark, base_dir))


def curate_partitioned_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """The curated table written partitioned by state abbreviation and read back."""
    path = job_dir(spark, "curated_by_state", base_dir)
    curation.write_partitioned_by_state(curated_rows(spark, base_dir), path)
    return curation.read_partitioned_by_state(spark, path)


def curated_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 20 curated rows in a total, repeatable order."""
    return curation.curated_preview(curated_rows(spark, base_dir))


# --- reports over the curated rows -----------------------------------------------


def top_cities_ninth_grade(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten city names with most ninth-grade enrollments."""
    return reports.top_cities_by_stage(curated_rows(spark, base_dir))


def top_cities_by_city_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten city codes with most ninth-grade enrollments."""
    return reports.top_cities_by_city_id(curated_rows(spark, base_dir))


def ethnicity_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per state and declared ethnicity, sorted."""
    return reports.ethnicity_by_state(curated_rows(spark, base_dir))


def report_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """The states present in the ethnicity-by-state report, in order."""
    return reports.report_states(ethnicity_by_state(spark, base_dir))


def ethnicity_series_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each state's ordered (ethnicity, count) series for one chart per state."""
    return reports.ethnicity_series_by_state(ethnicity_by_state(spark, base_dir))


def ethnicity_share_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each declared ethnicity's share of its state's declared enrollments."""
    return reports.ethnicity_share_by_state(ethnicity_by_state(spark, base_dir))


def ethnicity_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per region name and declared ethnicity."""
    return reports.ethnicity_by_region(curated_rows(spark, base_dir))


def enrollments_by_state_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per state and school stage name."""
    return reports.enrollments_by_state_stage(curated_rows(spark, base_dir))


def gender_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per school stage name and decoded gender."""
    return reports.gender_by_stage(curated_rows(spark, base_dir))


def top_cities_per_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per school stage, the ten city names with most enrollments."""
    return reports.top_cities_per_stage(curated_rows(spark, base_dir))


def top_cities_per_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the three city names with most enrollments."""
    return reports.top_cities_per_state(curated_rows(spark, base_dir))


def city_enrollment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments and distinct students per city code, name and state."""
    return reports.city_enrollment_counts(curated_rows(spark, base_dir))


def students_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct students per state."""
    return reports.students_by_state(curated_rows(spark, base_dir))


def approx_distinct_students_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct students per state."""
    return reports.approx_distinct_students_by_state(curated_rows(spark, base_dir))


def special_needs_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and flag, flagged enrollments and their share."""
    return reports.special_needs_by_state(curated_rows(spark, base_dir))


def age_distribution_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of parsed age per school stage."""
    return reports.age_distribution_by_stage(curated_rows(spark, base_dir))


def age_statistics_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and lower median of valid ages per state, from a histogram."""
    return reports.age_statistics_by_state(curated_rows(spark, base_dir))


def approx_age_quantiles_by_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate age quartiles and 90th percentile per stage."""
    return reports.approx_age_quantiles_by_stage(curated_rows(spark, base_dir))


def enrollment_geo_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment totals rolled up city, state, region, country."""
    return reports.enrollment_geo_rollup(curated_rows(spark, base_dir))


def gender_ethnicity_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment counts over every subset of state, gender and ethnicity."""
    return reports.gender_ethnicity_cube(curated_rows(spark, base_dir))


def age_grade_distortion_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state, the share of enrollments two or more years above their stage's median age."""
    stages = stage_sheet(spark, base_dir)
    return reports.age_grade_distortion_by_state(curated_rows(spark, base_dir), stored_table_fits(stages))


def school_type_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per state, school administration code and urban/rural location code."""
    geo = geo_sheet(spark, base_dir)
    states = broadcast_if(dimensions.state_dimension(geo), stored_table_fits(geo))
    return reports.school_type_by_state(staged_rows(spark, base_dir), states)


def ethnic_segregation_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per state and declared ethnicity, how unevenly its pupils are spread over the schools."""
    return reports.ethnic_segregation_by_state(staged_rows(spark, base_dir))


def stage_pivot_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per state, one count column per stage name plus no_stage for unmatched stages."""
    names = stage_dimension(spark, base_dir).select("enrollment_stage_name")
    return reports.stage_pivot_by_state(curated_rows(spark, base_dir), names)


# --- registers and releases ----------------------------------------------------


def student_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per student, merged from all their current enrollments."""
    return registers.student_register(staged_rows(spark, base_dir))


def school_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """One record per school with its name, city, administration and location."""
    return registers.school_register(staged_rows(spark, base_dir), staged_extract_rows(spark, base_dir), geo_sheet(spark, base_dir))


def anonymized_enrollment_release(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments without ids, every combination of traits shared by at least five students."""
    return privacy.anonymized_enrollment_release(staged_rows(spark, base_dir))


def disclosure_safe_city_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollments per city and ethnicity, without counts that would single out a few students."""
    return privacy.disclosure_safe_city_counts(staged_rows(spark, base_dir))


# --- data quality over the staged rows and sheets ----------------------------


def column_dependencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which columns of the staged tables determine others, and how many rows break each dependency."""
    return dependencies.column_dependencies(
        {
            ENROLLMENT_ROWS: staged_rows(spark, base_dir).select(*EXTRACT_COLUMNS),
            GEO_SHEET: geo_sheet(spark, base_dir),
            STAGE_SHEET: stage_sheet(spark, base_dir),
        }
    )


def sheet_junk_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Junk rows of both lookup sheets by the first reason that applies."""
    return quality.sheet_junk_rows(geo_sheet(spark, base_dir), stage_sheet(spark, base_dir))


def unmatched_lookup_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes no lookup matches, per lookup, with their row counts."""
    return quality.unmatched_lookup_codes(
        staged_rows(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir)
    )


def dimension_key_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension codes with several rows, their names and the facts they multiply."""
    return quality.dimension_key_conflicts(
        staged_rows(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir)
    )


def curation_row_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged against curated row counts, computed from lookup multiplicities."""
    return quality.curation_row_balance(
        staged_rows(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir)
    )


def cities_without_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """City lookup rows whose code no staged row carries, a coverage check of the geography sheet."""
    return quality.cities_without_enrollments(staged_rows(spark, base_dir), geo_sheet(spark, base_dir))


def city_state_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose city belongs to another state in the geography sheet."""
    return quality.city_state_mismatch(staged_rows(spark, base_dir), geo_sheet(spark, base_dir))


def decode_code_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw gender and ethnicity code with its label and row count."""
    return quality.decode_code_lists(staged_rows(spark, base_dir))


def misfiled_region_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, rows whose region differs from the file name's region."""
    return quality.misfiled_region_rows(staged_rows(spark, base_dir))


def extract_file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged file, rows, distinct enrollment ids and arrival span."""
    return quality.extract_file_row_counts(staged_rows(spark, base_dir))


def column_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per staged column, NULL, empty, blank-padded and header-valued cells."""
    return quality.column_null_profile(staged_rows(spark, base_dir).select(*STAGED_COLUMNS))


def code_value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every raw value in each coded column."""
    return quality.code_value_profile(staged_rows(spark, base_dir))


def embedded_header_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, embedded header rows left by concatenated files."""
    return quality.embedded_header_rows(staged_rows(spark, base_dir))


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole rows occurring more than once, with their copy count."""
    return quality.exact_duplicate_rows(staged_rows(spark, base_dir).select(*STAGED_COLUMNS))


def duplicate_enrollment_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enrollment ids carried by differing rows, with versions and time span."""
    return quality.duplicate_enrollment_ids(staged_rows(spark, base_dir).select(*STAGED_COLUMNS))


def students_multiple_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students with two or more enrollments and their stage codes."""
    return quality.students_multiple_enrollments(staged_rows(spark, base_dir))


def students_in_several_states(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students whose rows carry two or more state codes."""
    return quality.students_in_several_states(staged_rows(spark, base_dir))


def special_needs_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of each combination of impairment flags."""
    return quality.special_needs_combinations(staged_rows(spark, base_dir))


def school_enrollment_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per school, enrollments, distinct students and the city codes named."""
    return quality.school_enrollment_counts(staged_rows(spark, base_dir))


def approx_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """City codes holding at least one percent of staged rows (exact counts)."""
    return quality.heavy_hitter_cities(staged_rows(spark, base_dir))


def quarantine_bad_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the staged rows into a valid table and a quarantine in one pass; return the quarantine."""
    root = job_dir(spark, "quarantine", base_dir)
    rows = staged_rows(spark, base_dir).select(*STAGED_COLUMNS)
    flagged = quality.flag_bad_rows(rows, geo_sheet(spark, base_dir), stage_sheet(spark, base_dir))
    quality.write_quarantine_split(flagged, root)
    return quality.read_quarantine(spark, root, rows.schema)


def quarantine_valid_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid table of the quarantine split (written by :func:`quarantine_bad_rows`)."""
    quarantine_bad_rows(spark, base_dir)
    schema = staged_rows(spark, base_dir).select(*STAGED_COLUMNS).schema
    return quality.read_valid_rows(spark, job_dir(spark, "quarantine", base_dir), schema)


# --- deliveries and versions --------------------------------------------------


def latest_enrollment_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recently received row of every enrollment id."""
    return deliveries.latest_enrollment_version(staged_rows(spark, base_dir))


def merge_enrollment_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge late corrections into the table of enrollments, one row per enrollment id.

    The latest main rows are staged in a folder of their own, so readers of the table
    only ever find it with all corrections merged.
    """
    rows = staged_rows(spark, base_dir)
    table, working = job_dir(spark, "merged_enrollments", base_dir), fresh_dir(spark, "merge_target")
    replace_table(deliveries.latest_enrollment_version(deliveries.main_rows(rows)), working)
    target = read_table(spark, working)
    replace_table(deliveries.merge_enrollment_corrections(target, deliveries.correction_rows(rows)), table)
    drop_working_table(spark, working)
    return read_table(spark, table)


def delivery_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Column values a correction changed, old beside new."""
    return deliveries.delivery_diff(staged_rows(spark, base_dir))


def enrollment_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity intervals of every version of each enrollment."""
    return deliveries.enrollment_version_history(staged_rows(spark, base_dir))


def late_delivery_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, rows received after a cutoff."""
    return deliveries.late_delivery_rows(staged_rows(spark, base_dir))


def sample_enrollments_by_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stratified Bernoulli sample within each state code."""
    return deliveries.sample_enrollments_by_state(staged_rows(spark, base_dir))


def write_stage_create_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the staged rows to a new table twice: the second attempt is refused."""
    path = f"{fresh_dir(spark, 'stage_create_only')}/enrollment_rows"
    rows = staged_rows(spark, base_dir).select(*STAGED_COLUMNS)
    sink_parquet_create(rows, path)
    try:
        sink_parquet_create(rows, path)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"a second create-only write to {path} was not refused")
    return scan_committed(spark, path)


# --- raw extract lines -----------------------------------------------------------------


def staged_extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw extract lines parsed into staged rows (planned, not stored)."""
    return delimited.stage_extract_lines(extract_lines(spark, base_dir))


def stage_extract_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the raw extract files as an all-string Parquet table and read it back."""
    path = job_dir(spark, "staged_extract", base_dir)
    replace_table(staged_extract_rows(spark, base_dir), path)
    return read_table(spark, path)


def restore_damaged_school_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the raw extract files with damaged school names restored, and read the table back."""
    path, working = job_dir(spark, "restored_names_extract", base_dir), fresh_dir(spark, "restored_names")
    rows = staged_extract_rows(spark, base_dir)
    replace_table(school_names.restored_names(rows.select(F.col(SCHOOL_NAME_COLUMN).alias("name"))), working)
    restored = read_table(spark, working)
    replace_table(school_names.restore_school_names(rows, broadcast_if(restored, stored_table_fits(restored))), path)
    drop_working_table(spark, working)
    return read_table(spark, path)


def header_name_cleanup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw header field with its cleaned name and empty or colliding flags."""
    return delimited.header_name_cleanup(extract_lines(spark, base_dir))


def validate_extract_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, expected columns missing and extra columns present."""
    return delimited.validate_extract_headers(extract_lines(spark, base_dir))


def malformed_extract_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data lines whose field count differs from their header."""
    return delimited.malformed_extract_lines(extract_lines(spark, base_dir))


def encoding_damage_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file, lines holding the Unicode replacement character."""
    return delimited.encoding_damage_lines(extract_lines(spark, base_dir))


# --- the whole run -------------------------------------------------------------------


def census_lake_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage the raw extracts, curate everything, publish, write both reports; return the curated rows.

    The curated table is published to the warehouse named by the session
    options ``enrollment_lake.warehouse.*``; without them the publish step
    is skipped.
    """
    paths = lake_run.LakeRunPaths.under(job_dir(spark, "lake_run", base_dir))
    return lake_run.run_census_lake(
        spark,
        staged_rows(spark, base_dir),
        extract_lines(spark, base_dir),
        geo_sheet(spark, base_dir),
        stage_sheet(spark, base_dir),
        paths,
        warehouse=jdbc.warehouse_from_session(spark),
    )


def publish_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copy the curated table into the warehouse table ``censo`` (replacing it) and read it back.

    Needs the session options ``enrollment_lake.warehouse.*`` and a database
    reachable from every executor.
    """
    warehouse = jdbc.require_warehouse(spark)
    path = job_dir(spark, "curated", base_dir)
    curation.write_curated(curated_rows(spark, base_dir), path)
    return jdbc.publish_table(spark, path, warehouse, "censo").select(*curation.CURATED_COLUMNS)


def warehouse_upsert_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace in the warehouse only the enrollments whose curated rows changed; read the table back.

    Needs the session options ``enrollment_lake.warehouse.*`` and a warehouse
    table ``censo`` loaded by :func:`publish_warehouse`.
    """
    warehouse = jdbc.require_warehouse(spark)
    jdbc.upsert_jdbc(spark, curated_rows(spark, base_dir), warehouse, "censo", "enrollment_id")
    return jdbc.scan_jdbc_table(spark, warehouse, "censo").select(*curation.CURATED_COLUMNS)


def warehouse_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ethnicity-by-state report run as SQL inside the warehouse, read back.

    Reads the warehouse table as :func:`publish_warehouse` leaves it.
    """
    return jdbc.warehouse_report(spark, jdbc.require_warehouse(spark))


# --- streams ---------------------------------------------------------------------------


def _stream_folders(spark: SparkSession, job: str, base_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, base_dir)
    return f"{root}/output", f"{root}/checkpoint"


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """All files of a lake table as a stream; the table may only be appended to.

    A table folder is streamed itself. Spark refuses a single file as a stream's
    path, so such a table is picked by name from its folder.
    """
    path = table_path(base_dir, name)
    schema = scan_parquet(spark, path).schema
    if is_folder(spark, path):
        return micro_batches.read_file_stream(spark, path, schema)
    return micro_batches.read_file_stream(spark, base_dir, schema, name_glob=f"{name}.parquet")


def _row_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged rows as a file stream."""
    return table_stream(spark, base_dir, ENROLLMENT_ROWS)


def stream_received_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed hourly arrival counts per file, exact for late rows."""
    output, checkpoint = _stream_folders(spark, "stream_hourly_counts", base_dir)
    return micro_batches.stream_received_hourly_counts(spark, _row_stream(spark, base_dir), output, checkpoint)


def stream_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed curation keeping enrollments per state current."""
    output, checkpoint = _stream_folders(spark, "stream_state_counts", base_dir)
    return micro_batches.stream_state_counts(
        spark, _row_stream(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir), output, checkpoint
    )


def stream_top_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed ninth-grade top-ten city report."""
    output, checkpoint = _stream_folders(spark, "stream_top_cities", base_dir)
    return micro_batches.stream_top_cities(
        spark, _row_stream(spark, base_dir), geo_sheet(spark, base_dir), stage_sheet(spark, base_dir), output, checkpoint
    )


def stream_dedup_enrollments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed deduplication keeping each enrollment id's earliest row."""
    output, checkpoint = _stream_folders(spark, "stream_dedup", base_dir)
    schema = staged_rows(spark, base_dir).schema
    return micro_batches.stream_dedup_enrollments(spark, _row_stream(spark, base_dir), schema, output, checkpoint)


def stage_extract_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed staging of arriving extract files, restartable without loss or repeats."""
    output, checkpoint = _stream_folders(spark, "stage_extract_stream", base_dir)
    headers = extract_lines(spark, base_dir).where("line_no = 1")
    return micro_batches.stage_extract_stream(spark, table_stream(spark, base_dir, EXTRACT_LINES), output, checkpoint, headers)
