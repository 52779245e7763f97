"""Results that must not depend on how a table's files are split, or on where a stream's files end."""

from __future__ import annotations

import datetime as dt

from enrollment_lake import jobs

NOON = dt.datetime(2021, 6, 1, 12)
LINES = "file_name string, line_no long, line string, received_at timestamp"


def test_sample_is_the_same_for_any_split_size(spark, lake):
    found = []
    for size in ("128m", "200k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        found.append(sorted(map(repr, jobs.sample_enrollments_by_state(spark, lake).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert found[0] == found[1]


def test_lines_are_staged_when_their_header_is_in_another_file(spark, scratch_dir):
    # Extract lines made up for the test: a quote in mid-field, a quoted separator and a later line with a byte-order mark.
    first = [("a.csv", 1, "ID_ALUNO|NO_ENTIDADE|CO_UF", NOON)]
    later = [("a.csv", 2, '5" cano|6" tubo|x', NOON), ("a.csv", 3, '1|"a|b"|35', NOON), ("a.csv", 4, "\ufeffID_ALUNO|NO_ENTIDADE|CO_UF", NOON)]
    for part in (first, later):
        spark.createDataFrame(part, LINES).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/extract_lines.parquet")
    expected = {(2, '5" cano', '6" tubo', "x"), (3, "1", "a|b", "35"), (4, "\ufeffID_ALUNO", "NO_ENTIDADE", "CO_UF")}
    for job in (jobs.stage_extract_stream, jobs.stage_extract_csv):
        rows = job(spark, scratch_dir).collect()
        assert {(r.line_no, r.ID_ALUNO, r.NO_ENTIDADE, r.CO_UF) for r in rows} == expected
    assert jobs.malformed_extract_lines(spark, scratch_dir).count() == 0


def test_version_history_needs_no_shuffle_reuse(spark, lake_small):
    expected = sorted(map(repr, jobs.enrollment_version_history(spark, lake_small).collect()))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    found = sorted(map(repr, jobs.enrollment_version_history(spark, lake_small).collect()))
    spark.conf.unset("spark.sql.exchange.reuse")
    assert found == expected
