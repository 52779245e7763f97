"""Streaming jobs: final results equal the batch definitions, and restarts neither lose nor repeat input."""

from __future__ import annotations

import pytest

from enrollment_lake import jobs
from enrollment_lake.plans import deliveries, reports
from enrollment_lake.sources import delimited
from enrollment_lake.streaming import micro_batches
from tests.support import assert_matches_sql, spark_rows

CASES = [
    (jobs.stream_received_hourly_counts, micro_batches.STREAM_RECEIVED_HOURLY_COUNTS_SQL, False),
    (jobs.stream_state_counts, reports.ENROLLMENTS_BY_STATE_SQL, False),
    (jobs.stream_top_cities, reports.TOP_CITIES_NINTH_GRADE_SQL, True),
    (jobs.stream_dedup_enrollments, deliveries.EARLIEST_ENROLLMENT_VERSION_SQL, False),
    (jobs.stage_extract_stream, delimited.STAGE_EXTRACT_CSV_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_reference_sql(spark, lake, job, sql, ordered):
    assert_matches_sql(job(spark, lake), lake, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_odd_rows(spark, lake_odd, job, sql, ordered):
    assert_matches_sql(job(spark, lake_odd), lake_odd, sql, ordered=ordered)


def _split_by(spark, df, column, folder):
    """Write one Parquet file per value of ``column``, as separate deliveries would arrive."""
    values = sorted(r[0] for r in df.select(column).distinct().collect())
    for i, value in enumerate(values):
        df.filter(df[column] == value).coalesce(1).write.parquet(f"{folder}/part{i:03d}")
    return [f"{folder}/part{i:03d}" for i in range(len(values))]


def test_restarts_neither_lose_nor_repeat(spark, lake, scratch_dir):
    rows = jobs.staged_rows(spark, lake)
    deliveries_dir = f"{scratch_dir}/deliveries"
    parts = _split_by(spark, rows, "source_file", deliveries_dir)
    arriving = f"{scratch_dir}/arriving"
    output, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    from pathlib import Path
    import shutil

    Path(arriving).mkdir()
    half = len(parts) // 2
    for i, part in enumerate(parts):
        for f in Path(part).glob("*.parquet"):
            shutil.copy(f, f"{arriving}/{i:03d}.parquet")
        if i == half - 1 or i == len(parts) - 1:
            stream = micro_batches.read_file_stream(spark, arriving, rows.schema, max_files_per_trigger=2)
            result = micro_batches.stream_received_hourly_counts(spark, stream, output, checkpoint)
    expected = spark_rows(micro_batches.hourly_partials(rows))
    assert sorted(spark_rows(result), key=repr) == sorted(expected, key=repr)
    # A run with nothing new changes nothing.
    stream = micro_batches.read_file_stream(spark, arriving, rows.schema)
    again = micro_batches.stream_received_hourly_counts(spark, stream, output, checkpoint)
    assert sorted(spark_rows(again), key=repr) == sorted(expected, key=repr)


def test_streamed_staging_resumes(spark, lake, scratch_dir):
    lines = jobs.extract_lines(spark, lake)
    parts = _split_by(spark, lines, "file_name", f"{scratch_dir}/files")
    from pathlib import Path
    import shutil

    arriving = f"{scratch_dir}/arriving"
    Path(arriving).mkdir()
    output, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for i, part in enumerate(parts):
        for f in Path(part).glob("*.parquet"):
            shutil.copy(f, f"{arriving}/{i:03d}.parquet")
        if i % 3 == 2 or i == len(parts) - 1:
            stream = micro_batches.read_file_stream(spark, arriving, lines.schema, max_files_per_trigger=1)
            staged = micro_batches.stage_extract_stream(spark, stream, output, checkpoint)
    batch = delimited.stage_extract_lines(lines, columns=micro_batches.STREAM_STAGE_COLUMNS)
    assert sorted(spark_rows(staged), key=repr) == sorted(spark_rows(batch), key=repr)


def test_landing_files_are_staged_once_across_restarts(spark, scratch_dir):
    import os

    # Made-up extract files: differing column order, a byte-order mark,
    # carriage returns, a repeated header and a quoted separator.
    contents = {
        "a.csv": "\ufeffID_ALUNO|ID_MATRICULA|NU_IDADE\r\nA1|M1|10\r\nID_ALUNO|ID_MATRICULA|NU_IDADE\r\nA2|M2|\r\n\r\n",
        "b.csv": 'NU_IDADE|ID_MATRICULA|ID_ALUNO|NO_ENTIDADE\n7|M3|A3|"Escola | anexo"\n',
        "c.csv": "ID_MATRICULA|ID_ALUNO\nM4|A4\nM5|A5\n",
    }
    landing, staging = f"{scratch_dir}/landing", f"{scratch_dir}/incoming"
    os.makedirs(landing)
    os.makedirs(staging)
    output, checkpoint = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for wave in (["a.csv", "b.csv"], ["c.csv"]):
        for name in wave:
            with open(f"{staging}/{name}", "w", encoding="utf-8", newline="") as f:
                f.write(contents[name])
            os.replace(f"{staging}/{name}", f"{landing}/{name}")
        lines = micro_batches.read_text_file_stream(spark, landing, max_files_per_trigger=1)
        staged = micro_batches.stage_file_stream(spark, lines, output, checkpoint)
    got = sorted((r.ID_ALUNO, r.ID_MATRICULA, r.NU_IDADE, r.NO_ENTIDADE, r.source_file) for r in staged.collect())
    assert got == [
        ("A1", "M1", "10", None, "a.csv"),
        ("A2", "M2", None, None, "a.csv"),
        ("A3", "M3", "7", "Escola | anexo", "b.csv"),
        ("A4", "M4", None, None, "c.csv"),
        ("A5", "M5", None, None, "c.csv"),
    ]


def test_dedup_keeps_the_earliest_row_even_when_it_arrives_later(spark, scratch_dir):
    import datetime as dt

    from enrollment_lake.plans.schema import STAGED_COLUMNS

    schema = ", ".join(f"{c} string" for c in STAGED_COLUMNS[:-1]) + ", received_at timestamp"

    def row(enrollment, age, when, file):
        values = {c: None for c in STAGED_COLUMNS}
        values.update(ID_ALUNO="s", ID_MATRICULA=enrollment, NU_IDADE=age, source_file=file, received_at=when)
        return tuple(values[c] for c in STAGED_COLUMNS)

    # Made-up deliveries: the second holds an earlier-received row for M1 than the first.
    first = [row("M1", "10", dt.datetime(2021, 2, 2), "F1"), row("M2", "11", dt.datetime(2021, 2, 2), "F1")]
    second = [row("M1", "9", dt.datetime(2021, 2, 1), "F0"), row("M3", "12", dt.datetime(2021, 2, 3), "F2")]
    folder, output, checkpoint = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    df_schema = spark.createDataFrame(first, schema).schema
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
        stream = micro_batches.read_file_stream(spark, folder, df_schema)
        result = micro_batches.stream_dedup_enrollments(spark, stream, df_schema, output, checkpoint)
    got = sorted((r.ID_MATRICULA, r.NU_IDADE, r.source_file) for r in result.collect())
    assert got == [("M1", "9", "F0"), ("M2", "11", "F1"), ("M3", "12", "F2")]
