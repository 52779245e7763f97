"""Physical plans: broadcast lookups without a fact shuffle, pruned scans, JVM-only hot paths."""

from __future__ import annotations

import contextlib
import io
import re

from enrollment_lake import jobs
from enrollment_lake.plans import curation, reports
from enrollment_lake.plans.schema import EXTRACT_COLUMNS

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def scan_schema(plan: str, table: str) -> str:
    """The ReadSchema of the scan over ``table``."""
    blocks = plan.split("\n\n")
    for block in blocks:
        if f"{table}.parquet" in block and "ReadSchema" in block:
            return re.search(r"ReadSchema: (.*)", block).group(1)
    raise AssertionError(f"no scan of {table}")


def test_curation_broadcasts_lookups_and_never_shuffles_facts(spark, lake_small):
    plan = plan_text(jobs.curated_rows(spark, lake_small))
    assert plan.count("BroadcastHashJoin") >= 4
    assert "SortMergeJoin" not in plan
    assert not re.search(r"hashpartitioning\((ID_|CO_M|CO_U|CO_R|TP_)", plan)
    assert not any(node in plan for node in PYTHON_NODES)
    schema = scan_schema(plan, "enrollment_rows")
    for unused in ("NU_ANO_CENSO", "CO_ENTIDADE", "TP_DEPENDENCIA", "TP_LOCALIZACAO", "source_file", "received_at"):
        assert unused not in schema


def test_report_scan_reads_only_needed_columns(spark, lake_small):
    plan = plan_text(jobs.top_cities_ninth_grade(spark, lake_small))
    schema = scan_schema(plan, "enrollment_rows")
    for needed in ("TP_ETAPA_ENSINO", "CO_MUNICIPIO"):
        assert needed in schema
    for unused in ("ID_ALUNO", "NU_IDADE", "IN_AUTISMO", "received_at", "source_file"):
        assert unused not in schema
    assert "TakeOrderedAndProject" in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, lake_small):
    plan = plan_text(jobs.top_cities_per_stage(spark, lake_small))
    assert "WindowGroupLimit" in plan


def test_counts_combine_before_the_shuffle(spark, lake_small):
    plan = plan_text(jobs.students_by_state(spark, lake_small))
    assert "partial_count" in plan
    plan = plan_text(jobs.latest_enrollment_version(spark, lake_small))
    assert "partial_max" in plan


def test_extract_parsing_stays_in_the_jvm(spark, lake_small):
    plan = plan_text(jobs.staged_extract_rows(spark, lake_small))
    assert "BroadcastHashJoin" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_the_values_of_a_line_are_worked_out_once_for_all_columns(spark, lake_small):
    plan = plan_text(jobs.staged_extract_rows(spark, lake_small))
    assert plan.count("regexp_extract_all(") == 1
    assert plan.count("StartsWith(") < len(EXTRACT_COLUMNS)


def test_reports_on_the_stored_curated_table_need_no_joins(spark, lake_small):
    curated = jobs.curate_enrollments(spark, lake_small)
    assert curated.columns == curation.CURATED_COLUMNS
    plan = plan_text(reports.ethnicity_by_state(curated))
    assert "Join" not in plan
    assert "partial_count" in plan
