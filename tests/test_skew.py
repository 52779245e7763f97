"""Jobs over a skewed lake: one city with a large share of rows and one row copied a great many times."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from enrollment_lake import jobs
from enrollment_lake.plans import curation, deliveries, quality, reports
from enrollment_lake.sources import delimited
from enrollment_lake.streaming import micro_batches
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def hot_lake(spark, lake_small):
    # Built from the small lake: the busiest city's rows are tripled and one
    # row is repeated until its copies make up a third of the table.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.read.parquet(f"{lake_small}/enrollment_rows.parquet")
    busiest = rows.groupBy("CO_MUNICIPIO").count().orderBy(F.desc("count"), "CO_MUNICIPIO").first()[0]
    hot_city = rows.filter(F.col("CO_MUNICIPIO") == busiest)
    grown = rows.unionByName(hot_city).unionByName(hot_city)
    copies = grown.count() // 2
    one = rows.orderBy("ID_MATRICULA", "received_at").limit(1)
    repeated = one.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("_copy")).drop("_copy")
    grown.unionByName(repeated).repartition(4).write.parquet(f"{folder}/enrollment_rows.parquet")
    for name in ("geo_sheet", "stage_sheet", "extract_lines"):
        spark.read.parquet(f"{lake_small}/{name}.parquet").coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = [
    (jobs.curate_enrollments, curation.CURATE_ENROLLMENTS_SQL),
    (jobs.top_cities_ninth_grade, reports.TOP_CITIES_NINTH_GRADE_SQL),
    (jobs.students_by_state, reports.STUDENTS_BY_STATE_SQL),
    (jobs.city_enrollment_counts, reports.CITY_ENROLLMENT_COUNTS_SQL),
    (jobs.age_statistics_by_state, reports.AGE_STATISTICS_BY_STATE_SQL),
    (jobs.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (jobs.duplicate_enrollment_ids, quality.DUPLICATE_ENROLLMENT_IDS_SQL),
    (jobs.school_enrollment_counts, quality.SCHOOL_ENROLLMENT_COUNTS_SQL),
    (jobs.latest_enrollment_version, deliveries.LATEST_ENROLLMENT_VERSION_SQL),
    (jobs.enrollment_version_history, deliveries.ENROLLMENT_VERSION_HISTORY_SQL),
    (jobs.curate_partitioned_by_state, curation.CURATE_ENROLLMENTS_SQL),
    (jobs.stream_received_hourly_counts, micro_batches.STREAM_RECEIVED_HOURLY_COUNTS_SQL),
    (jobs.stream_state_counts, reports.ENROLLMENTS_BY_STATE_SQL),
    (jobs.stream_top_cities, reports.TOP_CITIES_NINTH_GRADE_SQL),
    (jobs.stream_dedup_enrollments, deliveries.EARLIEST_ENROLLMENT_VERSION_SQL),
    (jobs.stage_extract_stream, delimited.STAGE_EXTRACT_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_skewed_lake(spark, hot_lake, job, sql):
    assert_matches_sql(job(spark, hot_lake), hot_lake, sql, ordered=job in (jobs.top_cities_ninth_grade, jobs.stream_top_cities))
