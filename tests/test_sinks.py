"""Lake sinks: replacing, refusing, committed reads and partition pruning."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from enrollment_lake import jobs
from enrollment_lake.plans import curation
from enrollment_lake.sources.lake import current_copy, is_committed, read_table, replace_table, scan_committed, scan_latest_version, sink_parquet_create, sink_parquet_overwrite, write_version
from tests.support import spark_rows
from tests.test_plans import plan_text


def test_overwrite_keeps_only_the_second_write(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    sink_parquet_overwrite(spark.createDataFrame([(1,), (2,)], "x int"), path)
    sink_parquet_overwrite(spark.createDataFrame([(3,)], "x int"), path)
    assert spark_rows(scan_committed(spark, path)) == [(3,)]


def test_create_only_refuses_and_keeps_the_first_copy(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    sink_parquet_create(spark.createDataFrame([(1,)], "x int"), path)
    with pytest.raises(AnalysisException):
        sink_parquet_create(spark.createDataFrame([(2,)], "x int"), path)
    assert spark_rows(scan_committed(spark, path)) == [(1,)]


def test_a_stopped_write_is_never_read_and_a_rerun_replaces_it(spark, lake_small, scratch_dir):
    path = f"{scratch_dir}/curated"
    curated = jobs.curated_rows(spark, lake_small)
    # Leftovers of a run stopped part-way: task output under _temporary and no commit marker.
    curated.limit(5).write.parquet(f"{scratch_dir}/partial")
    os.makedirs(f"{path}/_temporary/0", exist_ok=True)
    for name in os.listdir(f"{scratch_dir}/partial"):
        if name.endswith(".parquet"):
            os.rename(f"{scratch_dir}/partial/{name}", f"{path}/_temporary/0/{name}")
    assert not is_committed(spark, path)
    with pytest.raises(RuntimeError):
        curation.read_curated(spark, path)
    curation.write_curated(curated, path)
    curation.write_curated(curated, path)
    assert sorted(spark_rows(curation.read_curated(spark, path)), key=repr) == sorted(spark_rows(curated), key=repr)


def test_state_partitions_prune_the_scan(spark, lake_small, scratch_dir):
    path = f"{scratch_dir}/by_state"
    curated = jobs.curated_rows(spark, lake_small)
    curation.write_partitioned_by_state(curated, path)
    states = {r[0] for r in curated.select("state_abrv").distinct().collect()}
    assert None in states
    state = sorted(s for s in states if s is not None)[0]
    one = curation.read_partitioned_by_state(spark, path, state)
    assert "PartitionFilters: [isnotnull(state_abrv" in plan_text(one)
    assert one.count() == curated.filter(curated.state_abrv == state).count()
    nulls = curation.read_partitioned_by_state(spark, path).filter("state_abrv IS NULL").count()
    assert nulls == curated.filter("state_abrv IS NULL").count()


def test_empty_and_missing_states_are_told_apart(spark, scratch_dir):
    schema = ", ".join(f"{c} string" for c in curation.CURATED_COLUMNS)
    rows = [tuple(state if c == "state_abrv" else str(k) for c in curation.CURATED_COLUMNS) for k, state in enumerate(["", None, "SP", "SP", ""])]
    path = f"{scratch_dir}/odd_states"
    curation.write_partitioned_by_state(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, curation.read_partitioned_by_state(spark, path).collect()), key=repr) == sorted(rows, key=repr)
    for state, n in (("", 2), ("SP", 2), ("RJ", 0)):
        assert curation.read_partitioned_by_state(spark, path, state).count() == n


def test_a_large_state_is_written_by_several_tasks(spark, scratch_dir):
    state = F.when(F.col("id") % 100 == 0, "AC").otherwise("SP")
    columns = [state if c == "state_abrv" else F.xxhash64("id", F.lit(c)).cast("string") for c in curation.CURATED_COLUMNS]
    rows = spark.range(0, 40_000, 1, 8).select(*(c.alias(name) for c, name in zip(columns, curation.CURATED_COLUMNS)))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(name, "1m")
    try:
        curation.write_partitioned_by_state(rows, f"{scratch_dir}/large_state")
    finally:
        spark.conf.unset(name)
    copy = current_copy(spark, f"{scratch_dir}/large_state")
    files = {state: len([f for f in os.listdir(f"{copy}/state_abrv={state}") if f.endswith(".parquet")]) for state in ("AC", "SP")}
    assert files["SP"] > 2 and files["AC"] == 1


def test_a_failed_write_leaves_the_last_version_current(spark, scratch_dir):
    table = f"{scratch_dir}/versions"
    with pytest.raises(RuntimeError):
        scan_latest_version(spark, table)
    write_version(spark.range(3), table)
    with pytest.raises(Exception, match="stopped on purpose"):
        write_version(spark.range(5).selectExpr("if(id = 4, raise_error('stopped on purpose'), id) as id"), table)
    assert scan_latest_version(spark, table).count() == 3
    write_version(scan_latest_version(spark, table).union(spark.range(1)), table)
    assert scan_latest_version(spark, table).count() == 4


def failing(spark, n: int):
    """Rows of several tasks, the last of which stops."""
    return spark.range(0, n, 1, 4).selectExpr(f"if(id = {n - 1}, raise_error('stopped on purpose'), id) as id")


def test_a_table_stays_readable_while_it_is_replaced(spark, scratch_dir):
    table = f"{scratch_dir}/replaced"
    with pytest.raises(RuntimeError, match="no completed write"):
        read_table(spark, table)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(failing(spark, 100), table)
    with pytest.raises(RuntimeError, match="no completed write"):
        read_table(spark, table)
    replace_table(spark.range(3), table)
    with pytest.raises(Exception, match="stopped on purpose"):
        replace_table(failing(spark, 100), table)
    assert read_table(spark, table).count() == 3
    # The new rows may come from the table itself, and the replaced copy goes.
    replace_table(read_table(spark, table).union(spark.range(1)), table)
    assert read_table(spark, table).count() == 4
    assert len([name for name in os.listdir(table) if name.startswith("copy-")]) == 1


def test_copies_of_earlier_runs_are_only_overwritten(spark, scratch_dir, monkeypatch):
    from enrollment_lake.sources import lake

    table = f"{scratch_dir}/earlier"
    for n in range(1, 6):
        monkeypatch.setattr(lake, "_OWN_COPIES", set())
        replace_table(spark.range(n), table)
        assert read_table(spark, table).count() == n
        assert len([name for name in os.listdir(table) if name.startswith("copy-")]) == min(n, 2)


def test_merged_corrections_are_all_that_readers_see(spark, lake_small, monkeypatch):
    from enrollment_lake.plans import deliveries
    from enrollment_lake.sources.lake import job_dir

    table = job_dir(spark, "merged_enrollments", lake_small)
    merged = sorted(spark_rows(jobs.merge_enrollment_corrections(spark, lake_small)), key=repr)
    monkeypatch.setattr(deliveries, "merge_enrollment_corrections", lambda target, _: target.selectExpr("raise_error('stopped on purpose') as ID_ALUNO"))
    with pytest.raises(Exception, match="stopped on purpose"):
        jobs.merge_enrollment_corrections(spark, lake_small)
    assert sorted(spark_rows(read_table(spark, table)), key=repr) == merged


def test_warehouse_settings_come_from_the_session(spark):
    from enrollment_lake.sources import jdbc

    assert jdbc.warehouse_from_session(spark) is None
    with pytest.raises(RuntimeError):
        jdbc.require_warehouse(spark)
    # Made-up connection settings: nothing connects to them.
    spark.conf.set("enrollment_lake.warehouse.url", "jdbc:postgresql://warehouse.invalid/censo")
    spark.conf.set("enrollment_lake.warehouse.user", "etl")
    try:
        warehouse = jdbc.warehouse_from_session(spark)
        assert warehouse.url.endswith("/censo") and warehouse.user == "etl"
        assert warehouse.properties()["driver"] == "org.postgresql.Driver"
        assert "password" not in repr(warehouse)
    finally:
        spark.conf.unset("enrollment_lake.warehouse.url")
        spark.conf.unset("enrollment_lake.warehouse.user")


def test_changed_keys_for_an_upsert(spark):
    from enrollment_lake.sources.jdbc import changed_rows

    # Made-up curated rows: key 1 unchanged, 2 changed, 3 gone, 4 new, 5 one copy more.
    current = spark.createDataFrame(
        [("1", "a"), ("2", "b"), ("3", "c"), ("5", "e")], "enrollment_id string, city string"
    )
    new = spark.createDataFrame(
        [("1", "a"), ("2", "B"), ("4", "d"), ("5", "e"), ("5", "e")], "enrollment_id string, city string"
    )
    keys, rows = changed_rows(new, current, "enrollment_id")
    assert sorted(r[0] for r in keys.collect()) == ["2", "3", "4", "5"]
    assert sorted(spark_rows(rows)) == [("2", "B"), ("4", "d"), ("5", "e"), ("5", "e")]


def test_command_line_runs_a_job_by_name(spark, lake_small, scratch_dir):
    from enrollment_lake.__main__ import available_jobs, run_job

    names = available_jobs()
    assert "top_cities_ninth_grade" in names and "curated_rows" not in names
    run_job(spark, "top_cities_ninth_grade", lake_small, f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 10
    with pytest.raises(SystemExit):
        run_job(spark, "no_such_job", lake_small, f"{scratch_dir}/x")
