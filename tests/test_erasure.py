"""Erasure of students: what leaves, what stays, and a run that stops part-way."""

from __future__ import annotations

import os

import pytest

from enrollment_lake.plans import erasure
from enrollment_lake.sources import delimited, lake
from tests.test_plans import plan_text

# Made-up lines: a quoted field, a repeated header, a blank line, a row without an id and a repeated row.
LINES = ["ID_ALUNO|NOME", "7|\"a|b\"", "07|x", "ID_ALUNO|NOME", "", "|x", "7|x\r", "8"]


@pytest.fixture()
def tables(spark, scratch_dir):
    raw = [("a.csv", k, line) for k, line in enumerate(LINES, 1)] + [("a.csv", 2, LINES[1]), ("b.csv", 1, "NOME|ID_ALUNO"), ("b.csv", 2, "7|9"), ("c.csv", 2, "7|7")]
    staged = [("7", "a.csv", "x"), ("07", "a.csv", "x"), (None, "a.csv", "x"), ("7", "a.csv", "x"), ("9", "b.csv", "x"), ("7", None, "x")]
    lake.replace_table(spark.createDataFrame(raw, "file_name string, line_no long, line string"), f"{scratch_dir}/raw")
    lake.replace_table(spark.createDataFrame(staged, "ID_ALUNO string, source_file string, student_id string"), f"{scratch_dir}/staged")
    lake.replace_table(spark.createDataFrame([("7",), ("8",), (None,)], "student_id string"), f"{scratch_dir}/curated")
    return [erasure.raw_lines(f"{scratch_dir}/raw"), erasure.staged_table(f"{scratch_dir}/staged", "source_file"), erasure.curated_table(f"{scratch_dir}/curated")]


ACCOUNT = {
    ("raw", "a.csv", 1, 3, 6), ("raw", "b.csv", 0, 0, 2), ("raw", "c.csv", 0, 0, 1),
    ("staged", "a.csv", 1, 2, 2), ("staged", "b.csv", 0, 0, 1), ("staged", None, 1, 1, 0),
    ("curated", None, 1, 1, 2),
}


def erase(spark, tables, run):
    listed = spark.createDataFrame([("7",), ("7",), ("70",), (None,)], "student_id string")
    return {tuple(r) for r in erasure.erase_students(spark, tables, listed, run).collect()}


def test_only_listed_students_leave(spark, tables, scratch_dir):
    assert erase(spark, tables, f"{scratch_dir}/first") == ACCOUNT
    lines = [r.line for r in lake.read_table(spark, tables[0].folder).where("file_name = 'a.csv'").orderBy("line_no").collect()]
    assert lines == [LINES[k] for k in (0, 2, 3, 4, 5, 7)]
    assert {(r.layer, r.file, r.students, r.removed_rows) for r in erasure.erase_students(spark, tables, spark.createDataFrame([("7",)], "student_id string"), f"{scratch_dir}/second").collect()} == {
        (layer, file, 0, 0) for layer, file, _, _, kept in ACCOUNT if kept
    }


def test_headers_are_searched_once_per_table(spark, tables, scratch_dir, monkeypatch):
    found, search = [], delimited.file_headers
    monkeypatch.setattr(delimited, "file_headers", lambda *args: found.append(args) or search(*args))
    assert erase(spark, tables, f"{scratch_dir}/run") == ACCOUNT
    assert len(found) == 1
    lines = lake.read_table(spark, tables[0].folder)
    assert plan_text(delimited.with_line_value(lines, "ID_ALUNO", "student")).count("Scan parquet") == plan_text(lines).count("Scan parquet")


def test_a_stopped_erasure_is_completed(spark, tables, scratch_dir, monkeypatch):
    replace, calls = erasure.replace_table, []

    def stops(df, folder):
        calls.append(folder)
        if len(calls) == 2:
            raise OSError("stopped on purpose")
        replace(df, folder)

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "replace_table", stops)
        with pytest.raises(OSError):
            erase(spark, tables, f"{scratch_dir}/run")
    assert erase(spark, tables, f"{scratch_dir}/run") == ACCOUNT
    assert lake.read_table(spark, tables[1].folder).where("ID_ALUNO = '7'").isEmpty()


def test_copies_of_an_earlier_process_are_overwritten(spark, tables, scratch_dir, monkeypatch):
    monkeypatch.setattr(lake, "_OWN_COPIES", set())
    erase(spark, tables, f"{scratch_dir}/run")
    for table in tables:
        column = "line" if table.layer == "raw" else "student_id" if table.layer == "curated" else "ID_ALUNO"
        for copy in [name for name in os.listdir(table.folder) if name.startswith("copy-")]:
            values = [r[0] for r in spark.read.parquet(f"{table.folder}/{copy}").select(column).collect()]
            assert "7" not in values and "7|x\r" not in values
