"""Staging of raw extract lines and files, and the header and line diagnostics."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from enrollment_lake import jobs
from enrollment_lake.sources import delimited
from tests.support import assert_matches_sql, spark_rows

CASES = [
    (jobs.stage_extract_csv, delimited.STAGE_EXTRACT_CSV_SQL),
    (jobs.header_name_cleanup, delimited.HEADER_NAME_CLEANUP_SQL),
    (jobs.validate_extract_headers, delimited.VALIDATE_EXTRACT_HEADERS_SQL),
    (jobs.malformed_extract_lines, delimited.MALFORMED_EXTRACT_LINES_SQL),
    (jobs.encoding_damage_lines, delimited.ENCODING_DAMAGE_LINES_SQL),
]
IDS = [j.__name__ for j, _ in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_reference_sql(spark, lake, job, sql):
    assert_matches_sql(job(spark, lake), lake, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, lake_odd, job, sql):
    assert_matches_sql(job(spark, lake_odd), lake_odd, sql)


def test_staged_columns(spark, lake):
    df = jobs.stage_extract_csv(spark, lake)
    assert df.columns[:24] == jobs.STAGED_COLUMNS[:24]
    assert df.columns[24:] == ["NO_ENTIDADE", "file_name", "line_no"]
    assert all(t == "string" for _, t in df.dtypes[:25])


def _tokens(spark, text):
    df = spark.createDataFrame([(text,)], "line string")
    return df.select(delimited.split_fields("line")).first()[0]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("01||\"\"| y |\"a|b\"", ["01", None, None, " y ", "a|b"]),
        ('"say ""hi"""|x', ['say "hi"', "x"]),
        ("a\"b|c", ['a"b', "c"]),
        ("|", [None, None]),
        ("x" * 20000 + "|y", ["x" * 20000, "y"]),
    ],
)
def test_field_splitting(spark, text, expected):
    assert _tokens(spark, text) == expected


def test_stage_files_with_differing_headers(spark, scratch_dir):
    # Two small extract files made up for the test: columns in different order,
    # a byte-order mark, carriage returns, a repeated header, a blank line and a
    # quoted separator.
    first = "\ufeffID_ALUNO|ID_MATRICULA| NU_IDADE \r\nA1|M1|10\r\nID_ALUNO|ID_MATRICULA| NU_IDADE \r\n\r\nA2|M2\r\n"
    second = 'NU_IDADE|ID_MATRICULA|ID_ALUNO|NO_ENTIDADE\n7|M3|A3|"Escola | anexo"|extra\n'
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(first)
    with open(f"{scratch_dir}/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write(second)
    df = delimited.stage_delimited_files(spark, scratch_dir)
    assert df.columns == ["ID_ALUNO", "ID_MATRICULA", "NU_IDADE", "NO_ENTIDADE", "source_file"]
    got = sorted(spark_rows(df), key=repr)
    assert got == sorted(
        [("A1", "M1", "10", None, "a.csv"), ("A2", "M2", None, None, "a.csv"), ("A3", "M3", "7", "Escola | anexo", "b.csv")],
        key=repr,
    )


def test_scan_delimited_and_latin1(spark, scratch_dir):
    # A made-up Latin-1 file: accents survive only with the right encoding.
    with open(f"{scratch_dir}/l.csv", "wb") as f:
        f.write("city|code\nSão|01\n".encode("latin-1"))
    utf8 = delimited.scan_delimited(spark, f"{scratch_dir}/l.csv").first()
    latin = delimited.scan_delimited(spark, f"{scratch_dir}/l.csv", encoding="ISO-8859-1").first()
    assert utf8.city == "S�o" and latin.city == "São" and latin.code == "01"


def test_stage_latin1_files(spark, scratch_dir):
    # A made-up Latin-1 extract file with an accented school name and a quoted separator.
    with open(f"{scratch_dir}/l.csv", "wb") as f:
        f.write('ID_ALUNO|NO_ENTIDADE\r\nA1|"São João | anexo"\r\nA2| Escola \r\n'.encode("latin-1"))
    staged = delimited.stage_delimited_files(spark, scratch_dir, encoding="ISO-8859-1")
    assert sorted(spark_rows(staged)) == [("A1", "São João | anexo", "l.csv"), ("A2", " Escola ", "l.csv")]


def test_stage_files_with_a_common_header(spark, scratch_dir):
    from enrollment_lake.plans.lake_run import stage_table

    # Made-up files: the second one's header isn't looked at.
    for name, text in (("a.csv", "Código da UF|Nome\n01|São\n02|\n"), ("b.csv", "x|y\n03|Rio\n")):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    staged = stage_table(spark, [f"{scratch_dir}/a.csv", f"{scratch_dir}/b.csv"], f"{scratch_dir}/table", common_header=True)
    assert staged.columns == ["Cdigo_da_UF", "Nome"]
    assert sorted(spark_rows(staged), key=repr) == sorted([("01", "São"), ("02", None), ("03", "Rio")], key=repr)


def test_name_cleanup_rules():
    from enrollment_lake.functions.names import check_clean_names, clean_name

    assert clean_name(" Código da Região ") == "Cdigo_da_Regio"
    assert clean_name("a  b") == "a__b"
    assert clean_name("Nº (x)") == "N_x"
    assert clean_name(clean_name("Nome Etapa")) == "Nome_Etapa"
    with pytest.raises(ValueError):
        check_clean_names([clean_name("ação"), clean_name("ao")])
    with pytest.raises(ValueError):
        check_clean_names([clean_name("ç")])


def test_stringify_keeps_whole_numbers(spark):
    df = spark.createDataFrame([(41.0, 1.5, 7), (float("nan"), None, None)], "a double, b double, c int")
    assert spark_rows(delimited.stringify_columns(df)) == [("41", "1.5", "7"), (None, None, None)]
    assert spark_rows(delimited.stringify_columns(df, missing="NaN")) == [("41", "1.5", "7"), ("NaN", "NaN", "NaN")]


def test_header_problem_flags(spark):
    # Made-up header lines with an empty name and a case-insensitive collision.
    lines = spark.createDataFrame([("f", 1, "ação|ao|ç|AO ")], "file_name string, line_no long, line string")
    got = {r.position: r.problem for r in delimited.header_name_cleanup(lines).collect()}
    assert got == {1: "collision", 2: "collision", 3: "empty", 4: "collision"}


def test_census_lake_run(spark, lake):
    from enrollment_lake.plans import lake_run, reports
    from enrollment_lake.sources.lake import job_dir, read_table

    curated = jobs.census_lake_run(spark, lake)
    assert_matches_sql(curated, lake, lake_run.CENSUS_LAKE_RUN_SQL)
    paths = lake_run.LakeRunPaths.under(job_dir(spark, "lake_run", lake))
    top = spark_rows(read_table(spark, paths.top_cities).orderBy(F.desc("students_count"), F.asc_nulls_last("city")))
    assert top == spark_rows(reports.top_cities_by_stage(curated))


def test_census_lake_run_odd_rows(spark, lake_odd):
    from enrollment_lake.plans import lake_run

    assert_matches_sql(jobs.census_lake_run(spark, lake_odd), lake_odd, lake_run.CENSUS_LAKE_RUN_SQL)


def test_raw_files_to_both_reports(spark, lake_small, scratch_dir):
    from enrollment_lake.plans import curation, lake_run, reports
    from enrollment_lake.plans.schema import EXTRACT_COLUMNS
    from tests.support import duckdb_rows

    rows = jobs.staged_rows(spark, lake_small).select(*EXTRACT_COLUMNS)
    (
        rows.repartition(3)
        .write.option("header", True)
        .option("sep", "|")
        .option("quote", '"')
        .option("escape", '"')
        .csv(f"{scratch_dir}/raw")
    )
    staged = lake_run.stage_table(spark, f"{scratch_dir}/raw", f"{scratch_dir}/stage/extract")
    curated = curation.curate_enrollments(staged, jobs.geo_sheet(spark, lake_small), jobs.stage_sheet(spark, lake_small))
    assert spark_rows(reports.top_cities_by_stage(curated)) == duckdb_rows(lake_small, reports.TOP_CITIES_NINTH_GRADE_SQL)
    assert spark_rows(reports.ethnicity_by_state(curated)) == duckdb_rows(lake_small, reports.ETHNICITY_BY_STATE_SQL)
