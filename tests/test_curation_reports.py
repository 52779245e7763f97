"""Curation, dimensions and curated-table reports against their reference SQL."""

from __future__ import annotations

import pytest

from enrollment_lake import jobs
from enrollment_lake.plans import curation, dimensions, reports
from enrollment_lake.plans.schema import CURATED_COLUMNS
from tests.support import assert_matches_sql

UNORDERED = [
    (jobs.region_dimension, dimensions.REGION_DIMENSION_SQL),
    (jobs.state_dimension, dimensions.STATE_DIMENSION_SQL),
    (jobs.city_dimension, dimensions.CITY_DIMENSION_SQL),
    (jobs.stage_dimension, dimensions.STAGE_DIMENSION_SQL),
    (jobs.same_name_cities, dimensions.SAME_NAME_CITIES_SQL),
    (jobs.curate_enrollments, curation.CURATE_ENROLLMENTS_SQL),
    (jobs.rerun_curation_overwrite, curation.CURATE_ENROLLMENTS_SQL),
    (jobs.curate_partitioned_by_state, curation.CURATE_ENROLLMENTS_SQL),
    (jobs.typed_curated_enrollments, curation.TYPED_CURATED_ENROLLMENTS_SQL),
    (jobs.ethnicity_series_by_state, reports.ETHNICITY_SERIES_BY_STATE_SQL),
    (jobs.ethnicity_share_by_state, reports.ETHNICITY_SHARE_BY_STATE_SQL),
    (jobs.ethnicity_by_region, reports.ETHNICITY_BY_REGION_SQL),
    (jobs.enrollments_by_state_stage, reports.ENROLLMENTS_BY_STATE_STAGE_SQL),
    (jobs.gender_by_stage, reports.GENDER_BY_STAGE_SQL),
    (jobs.top_cities_per_stage, reports.TOP_CITIES_PER_STAGE_SQL),
    (jobs.top_cities_per_state, reports.TOP_CITIES_PER_STATE_SQL),
    (jobs.city_enrollment_counts, reports.CITY_ENROLLMENT_COUNTS_SQL),
    (jobs.students_by_state, reports.STUDENTS_BY_STATE_SQL),
    (jobs.special_needs_by_state, reports.SPECIAL_NEEDS_BY_STATE_SQL),
    (jobs.age_distribution_by_stage, reports.AGE_DISTRIBUTION_BY_STAGE_SQL),
    (jobs.age_statistics_by_state, reports.AGE_STATISTICS_BY_STATE_SQL),
    (jobs.enrollment_geo_rollup, reports.ENROLLMENT_GEO_ROLLUP_SQL),
    (jobs.gender_ethnicity_cube, reports.GENDER_ETHNICITY_CUBE_SQL),
    (jobs.age_grade_distortion_by_state, reports.AGE_GRADE_DISTORTION_BY_STATE_SQL),
    (jobs.school_type_by_state, reports.SCHOOL_TYPE_BY_STATE_SQL),
]

ORDERED = [
    (jobs.top_cities_ninth_grade, reports.TOP_CITIES_NINTH_GRADE_SQL),
    (jobs.top_cities_by_city_id, reports.TOP_CITIES_BY_CITY_ID_SQL),
    (jobs.ethnicity_by_state, reports.ETHNICITY_BY_STATE_SQL),
    (jobs.report_states, reports.REPORT_STATES_SQL),
    (jobs.curated_preview, curation.CURATED_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,sql", UNORDERED, ids=[j.__name__ for j, _ in UNORDERED])
def test_matches_reference_sql(spark, lake, job, sql):
    assert_matches_sql(job(spark, lake), lake, sql)


@pytest.mark.parametrize("job,sql", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_matches_reference_sql_in_order(spark, lake, job, sql):
    assert_matches_sql(job(spark, lake), lake, sql, ordered=True)


@pytest.mark.parametrize("job,sql", UNORDERED + ORDERED, ids=[j.__name__ for j, _ in UNORDERED + ORDERED])
def test_odd_rows(spark, lake_odd, job, sql):
    assert_matches_sql(job(spark, lake_odd), lake_odd, sql, ordered=(job, sql) in ORDERED)


def test_curated_columns_in_order(spark, lake_small):
    assert jobs.curate_enrollments(spark, lake_small).columns == CURATED_COLUMNS
