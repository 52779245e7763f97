"""Incremental curation: only new files are curated, and a stopped run loses and doubles no row."""

from __future__ import annotations

from collections import Counter

import pytest

from enrollment_lake import jobs
from enrollment_lake.plans import deliveries, incremental
from enrollment_lake.plans.curation import CURATED_COLUMNS
from tests.support import assert_matches_sql, spark_rows


@pytest.fixture()
def inputs(spark, lake_odd):
    return jobs.staged_rows(spark, lake_odd), jobs.geo_sheet(spark, lake_odd), jobs.stage_sheet(spark, lake_odd)


def test_each_file_is_curated_by_the_run_after_its_arrival(spark, inputs, lake_odd, scratch_dir):
    rows, geo, stages = inputs
    arrived = [deliveries.main_rows(rows), rows, rows]
    assert [incremental.curate_new_files(r, geo, stages, scratch_dir) for r in arrived] == [1, 2, None]
    table = incremental.read_curated_files(spark, scratch_dir)
    assert_matches_sql(table, lake_odd, incremental.INCREMENTAL_CURATION_SQL)
    assert Counter(spark_rows(table.select(*CURATED_COLUMNS))) == Counter(spark_rows(jobs.curated_rows(spark, lake_odd)))


def test_the_next_run_completes_a_stopped_one(spark, inputs, scratch_dir, monkeypatch):
    rows, geo, stages = inputs
    incremental.curate_new_files(deliveries.main_rows(rows), geo, stages, scratch_dir)
    before = Counter(spark_rows(incremental.read_curated_files(spark, scratch_dir)))
    # Stopped while rows are written, and once more between the rows and their record.
    broken = rows.selectExpr("*").withColumn("ID_ALUNO", deliveries.F.expr("if(source_file like '%RETIFICACAO%', raise_error('stopped on purpose'), ID_ALUNO)"))
    with pytest.raises(Exception, match="stopped on purpose"):
        incremental.curate_new_files(broken, geo, stages, scratch_dir)
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_version", lambda *_: (_ for _ in ()).throw(OSError("stopped on purpose")))
        with pytest.raises(OSError):
            incremental.curate_new_files(rows, geo, stages, scratch_dir)
    assert Counter(spark_rows(incremental.read_curated_files(spark, scratch_dir))) == before
    assert incremental.curate_new_files(rows, geo, stages, scratch_dir) == 2
    found = incremental.read_curated_files(spark, scratch_dir)
    assert Counter(spark_rows(found.select(*CURATED_COLUMNS))) == Counter(spark_rows(incremental.curate_enrollments(rows, geo, stages)))


def test_the_scan_is_told_which_files_are_new(spark, inputs, monkeypatch):
    from tests.test_plans import plan_text

    rows, _, _ = inputs
    files = rows.select("source_file").distinct()
    some = files.limit(2)
    expected = rows.join(some, "source_file", "left_semi").count()
    assert "PushedFilters: [In(source_file" in plan_text(incremental.rows_of_files(rows, some.checkpoint())).replace("Or(In", "In")
    monkeypatch.setattr(incremental, "NAMED_FILES", 1)
    assert incremental.rows_of_files(rows, some.checkpoint()).count() == expected


def test_no_rows_and_no_files(spark, inputs, scratch_dir):
    rows, geo, stages = inputs
    assert incremental.curate_new_files(rows.limit(0), geo, stages, scratch_dir) is None
    assert incremental.read_curated_files(spark, scratch_dir).count() == 0
