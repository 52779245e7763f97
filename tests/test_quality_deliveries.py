"""Data-quality and delivery-version jobs against their reference SQL."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from enrollment_lake import jobs
from enrollment_lake.plans import deliveries, quality
from enrollment_lake.plans.schema import STAGED_COLUMNS
from tests.support import assert_matches_sql, duckdb_rows, spark_rows

CASES = [
    (jobs.sheet_junk_rows, quality.SHEET_JUNK_ROWS_SQL),
    (jobs.unmatched_lookup_codes, quality.UNMATCHED_LOOKUP_CODES_SQL),
    (jobs.dimension_key_conflicts, quality.DIMENSION_KEY_CONFLICTS_SQL),
    (jobs.curation_row_balance, quality.CURATION_ROW_BALANCE_SQL),
    (jobs.city_state_mismatch, quality.CITY_STATE_MISMATCH_SQL),
    (jobs.decode_code_lists, quality.DECODE_CODE_LISTS_SQL),
    (jobs.misfiled_region_rows, quality.MISFILED_REGION_ROWS_SQL),
    (jobs.extract_file_row_counts, quality.EXTRACT_FILE_ROW_COUNTS_SQL),
    (jobs.column_null_profile, quality.COLUMN_NULL_PROFILE_SQL),
    (jobs.code_value_profile, quality.CODE_VALUE_PROFILE_SQL),
    (jobs.embedded_header_rows, quality.EMBEDDED_HEADER_ROWS_SQL),
    (jobs.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (jobs.duplicate_enrollment_ids, quality.DUPLICATE_ENROLLMENT_IDS_SQL),
    (jobs.students_multiple_enrollments, quality.STUDENTS_MULTIPLE_ENROLLMENTS_SQL),
    (jobs.students_in_several_states, quality.STUDENTS_IN_SEVERAL_STATES_SQL),
    (jobs.special_needs_combinations, quality.SPECIAL_NEEDS_COMBINATIONS_SQL),
    (jobs.school_enrollment_counts, quality.SCHOOL_ENROLLMENT_COUNTS_SQL),
    (jobs.approx_top_cities, quality.APPROX_TOP_CITIES_SQL),
    (jobs.quarantine_bad_rows, quality.QUARANTINE_BAD_ROWS_SQL),
    (jobs.quarantine_valid_rows, quality.QUARANTINE_VALID_ROWS_SQL),
    (jobs.latest_enrollment_version, deliveries.LATEST_ENROLLMENT_VERSION_SQL),
    (jobs.merge_enrollment_corrections, deliveries.MERGE_ENROLLMENT_CORRECTIONS_SQL),
    (jobs.delivery_diff, deliveries.DELIVERY_DIFF_SQL),
    (jobs.enrollment_version_history, deliveries.ENROLLMENT_VERSION_HISTORY_SQL),
    (jobs.late_delivery_rows, deliveries.LATE_DELIVERY_ROWS_SQL),
    (jobs.write_stage_create_only, deliveries.STAGED_ROWS_SQL),
    (jobs.cities_without_enrollments, quality.CITIES_WITHOUT_ENROLLMENTS_SQL),
    (jobs.curate_current_enrollments, deliveries.CURATE_CURRENT_ENROLLMENTS_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, lake, job, sql):
    assert_matches_sql(job(spark, lake), lake, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, lake_odd, job, sql):
    assert_matches_sql(job(spark, lake_odd), lake_odd, sql)


def test_quarantine_splits_every_row_once(spark, lake_odd):
    rows = jobs.staged_rows(spark, lake_odd)
    flagged = quality.flag_bad_rows(rows, jobs.geo_sheet(spark, lake_odd), jobs.stage_sheet(spark, lake_odd))
    valid = quality.valid_rows(flagged).count()
    failed = flagged.filter(F.size("_reasons") > 0).count()
    assert valid + failed == rows.count()


def test_curation_balance_counts_the_curated_rows(spark, lake_odd):
    balance = jobs.curation_row_balance(spark, lake_odd).first()
    assert balance.curated_rows == jobs.curated_rows(spark, lake_odd).count()
    assert balance.extra_rows >= 0


def test_merging_corrections_twice_changes_nothing(spark, lake_odd):
    rows = jobs.staged_rows(spark, lake_odd)
    target = deliveries.latest_enrollment_version(deliveries.main_rows(rows))
    once = deliveries.merge_enrollment_corrections(target, deliveries.correction_rows(rows))
    twice = deliveries.merge_enrollment_corrections(once, deliveries.correction_rows(rows))
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)


def test_stratified_sample_is_binomial_per_state(spark, lake):
    rows = jobs.staged_rows(spark, lake)
    sample = jobs.sample_enrollments_by_state(spark, lake)
    assert sample.columns == STAGED_COLUMNS
    sizes = {r[0]: r[1] for r in rows.groupBy("CO_UF").count().collect()}
    drawn = {r[0]: r[1] for r in sample.groupBy("CO_UF").count().collect()}
    for state, n in sizes.items():
        mean, sd = 0.01 * n, math.sqrt(n * 0.01 * 0.99)
        assert abs(drawn.get(state, 0) - mean) <= 4 * sd + 1e-9, state
    # Every sampled row is an unchanged input row, and the same seed repeats the sample.
    assert sample.exceptAll(rows.select(*STAGED_COLUMNS)).count() == 0
    again = jobs.sample_enrollments_by_state(spark, lake)
    assert sorted(spark_rows(sample), key=repr) == sorted(spark_rows(again), key=repr)


def test_earliest_version_matches_reference_sql(spark, lake_odd):
    df = deliveries.earliest_enrollment_version(jobs.staged_rows(spark, lake_odd))
    assert_matches_sql(df, lake_odd, deliveries.EARLIEST_ENROLLMENT_VERSION_SQL)


def test_approximate_reports_within_tolerance(spark, lake):
    exact = {r[0]: r[1] for r in duckdb_rows(lake, __import__("enrollment_lake.plans.reports", fromlist=["x"]).STUDENTS_BY_STATE_SQL)}
    approx = {r[0]: r[1] for r in spark_rows(jobs.approx_distinct_students_by_state(spark, lake))}
    assert approx.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.05 * n, state


def test_version_history_with_one_hot_enrollment(spark, scratch_dir):
    # Made-up versions: one enrollment id carries a third of all rows, spread
    # over many arrival times, beside ordinary ids with one or two versions.
    import datetime as dt

    from enrollment_lake.operators.versions import validity_intervals

    base = dt.datetime(2021, 2, 1)
    rows = [("HOT", base + dt.timedelta(minutes=i), f"F{i % 3}", str(i % 7)) for i in range(300)]
    rows += [(f"ID{i}", base + dt.timedelta(minutes=i), "F0", "1") for i in range(300)]
    rows += [(f"ID{i}", base + dt.timedelta(minutes=i, seconds=30), "F1", "2") for i in range(0, 300, 2)]
    rows += [("HOT", base + dt.timedelta(minutes=5), "F2", "x"), ("TIE", base, "F0", None), ("TIE", base, "F0", "a")]
    df = spark.createDataFrame(rows, "id string, t timestamp, f string, v string")
    got = sorted(spark_rows(validity_intervals(df, "id", ["t", "f"], partitions=7)), key=repr)
    by_id: dict[str, list] = {}
    for r in rows:
        by_id.setdefault(r[0], []).append(r)
    expected = []
    for versions in by_id.values():
        versions.sort(key=lambda r: (r[1], r[2], r[3] is not None, r[3] or ""))
        for i, r in enumerate(versions):
            nxt = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((*r, nxt, nxt is None))
    assert got == sorted(expected, key=repr)
