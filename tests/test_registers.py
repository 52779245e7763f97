"""Registers, releases, code repair and segregation against reference SQL and rows written out by hand."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from enrollment_lake import jobs
from enrollment_lake.operators import summaries
from enrollment_lake.operators.summaries import repeat_rows
from enrollment_lake.plans import dependencies, privacy, registers, repair, reports
from enrollment_lake.plans.schema import STAGED_COLUMNS
from tests.support import assert_matches_sql, spark_rows

CASES = [
    (jobs.student_register, registers.STUDENT_REGISTER_SQL),
    (jobs.school_register, registers.SCHOOL_REGISTER_SQL),
    (jobs.anonymized_enrollment_release, privacy.ANONYMIZED_ENROLLMENT_RELEASE_SQL),
    (jobs.repair_enrollment_codes, repair.REPAIR_ENROLLMENT_CODES_SQL),
    (jobs.ethnic_segregation_by_state, reports.ETHNIC_SEGREGATION_BY_STATE_SQL),
    (jobs.column_dependencies, dependencies.COLUMN_DEPENDENCIES_SQL),
]


@pytest.mark.parametrize("lake_name", ["lake_small", "lake_odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, request, lake_name, job, sql):
    base = request.getfixturevalue(lake_name)
    assert_matches_sql(job(spark, base), base, sql)


def staged(spark, *rows: dict):
    """Staged rows made up for a test: the given columns, the others NULL."""
    base = {"source_file": "F", "received_at": dt.datetime(2021, 3, 1)}
    schema = ", ".join(f"{c} {'timestamp' if c == 'received_at' else 'string'}" for c in STAGED_COLUMNS)
    return spark.createDataFrame([tuple((base | row).get(c) for c in STAGED_COLUMNS) for row in rows], schema)


def test_student_fields_come_from_the_latest_usable_row(spark):
    day = lambda n: dt.datetime(2021, 3, n)
    rows = staged(
        spark,
        {"ID_ALUNO": "A", "ID_MATRICULA": "1", "received_at": day(1), "TP_SEXO": "2", "NU_IDADE": "9", "CO_ENTIDADE": "S2"},
        {"ID_ALUNO": "A", "ID_MATRICULA": "2", "received_at": day(2), "TP_SEXO": "0", "NU_IDADE": "11", "TP_COR_RACA": "3", "CO_ENTIDADE": "S1"},
        # Tied on arrival: the smaller usable value counts, and ages compare as numbers.
        {"ID_ALUNO": "A", "ID_MATRICULA": "3", "received_at": day(2), "NU_IDADE": "9", "TP_COR_RACA": "2", "IN_NECESSIDADE_ESPECIAL": "0"},
        {"ID_ALUNO": "A", "ID_MATRICULA": "4", "received_at": day(3), "NU_IDADE": "121", "TP_COR_RACA": "0"},
        {"ID_ALUNO": "B", "ID_MATRICULA": "5", "NU_IDADE": " 12"},
        {"ID_ALUNO": "ID_ALUNO", "ID_MATRICULA": "ID_MATRICULA"},
    )
    found = {r.student_id: tuple(r)[1:] for r in registers.student_register(rows).collect()}
    assert found == {"A": ("Female", "Preta", 9, False, 4, ["S1", "S2"]), "B": ("Other", "Não declarada", None, None, 1, [])}


def test_damaged_school_names_are_a_last_resort(spark, lake_small):
    extract = lambda *rows: spark.createDataFrame([("S" if len(r) == 1 else r[1], r[0], None, "9", "2") for r in rows], "CO_ENTIDADE string, NO_ENTIDADE string, CO_MUNICIPIO string, TP_DEPENDENCIA string, TP_LOCALIZACAO string")
    # Names made up for the test: the damaged one is the most frequent.
    lines = extract(("Jo�o",), ("Jo�o",), ("João",), ("Ana",), ("Jo�o", "T"), (None, "U"))
    found = {tuple(r) for r in registers.school_register(staged(spark), lines, jobs.geo_sheet(spark, lake_small)).collect()}
    assert found == {("S", "Ana", None, None, "2"), ("T", "Jo�o", None, None, "2"), ("U", None, None, None, "2")}


def test_every_released_combination_covers_five_students(spark, lake):
    released = jobs.anonymized_enrollment_release(spark, lake)
    combinations = Counter(tuple(r) for r in released.collect())
    students: dict[tuple, set] = {}
    from enrollment_lake.functions.codes import decode_ethnicity, decode_gender
    from enrollment_lake.plans.deliveries import latest_enrollments

    rows = latest_enrollments(jobs.staged_rows(spark, lake)).select(
        "NU_IDADE", decode_gender("TP_SEXO"), decode_ethnicity("TP_COR_RACA"), "TP_ETAPA_ENSINO", "CO_UF", "CO_MUNICIPIO", "ID_ALUNO"
    )
    for *traits, student in rows.collect():
        students.setdefault(tuple(traits), set()).add(student)
        students.setdefault((*traits[:5], None), set()).add(student)
    assert combinations and all(len(students[c]) >= 5 for c in combinations)


def test_combinations_lose_their_city_before_they_are_withheld(spark):
    # Made-up pupils per age and city; the last number repeats their enrollments.
    groups = [("9", "A", "abcde", 2), ("9", "B", "abc", 1), ("9", None, "cx", 3), ("10", "A", "abc", 1), ("10", "B", "abcd", 1), ("11", None, "abcde", 1), ("12", "A", [None] * 6, 1), ("9", "C", [None], 1)]
    pupils = [(age, city, pupil) for age, city, ids, times in groups for pupil in list(ids) * times]
    rows = staged(spark, *({"ID_MATRICULA": str(n), "NU_IDADE": a, "CO_MUNICIPIO": c, "ID_ALUNO": p} for n, (a, c, p) in enumerate(pupils)))
    released = lambda least: Counter((r.student_age, r.city_id) for r in privacy.anonymized_enrollment_release(rows, least).collect())
    assert released(5) == {("9", "A"): 10, ("11", None): 5}
    assert released(4) == {("9", "A"): 10, ("9", None): 10, ("10", "B"): 4, ("11", None): 5}
    assert privacy.anonymized_enrollment_release(rows.limit(0)).count() == 0


def test_a_frequent_row_is_repeated_by_several_tasks(spark):
    rows = spark.createDataFrame([("hot", 1000), ("one", 1), ("none", 0)], "k string, n long")
    out = repeat_rows(rows, "n", block=10)
    assert Counter(r.k for r in out.collect()) == {"hot": 1000, "one": 1}
    assert out.selectExpr("spark_partition_id() as p").distinct().count() > 4


def test_repairing_twice_changes_no_code(spark, lake):
    once = jobs.repair_enrollment_codes(spark, lake)
    assert once.where("size(repairs) > 0").count() > 0
    again = repair.repair_enrollment_codes(once, jobs.geo_sheet(spark, lake), jobs.stage_sheet(spark, lake))
    assert again.where("size(repairs) > 0").count() == 0


def test_segregation_of_made_up_schools(spark):
    pupil = lambda state, school, code: {"CO_UF": state, "CO_ENTIDADE": school, "TP_COR_RACA": code}
    apart = [pupil("1", "a", "1")] * 3 + [pupil("1", "b", "2")] * 2
    mixed = [pupil(None, s, c) for s in "cd" for c in "34"]
    alone = [pupil("2", "e", "5"), pupil("2", "f", "5"), pupil("2", "f", "0")]
    found = sorted(spark_rows(reports.ethnic_segregation_by_state(staged(spark, *apart, *mixed, *alone))), key=repr)
    assert found == sorted(
        [("1", "Branca", 3, 2, 1.0), ("1", "Preta", 2, 2, 1.0), (None, "Parda", 2, 2, 0.0), (None, "Amarela", 2, 2, 0.0), ("2", "Indígena", 2, 2, None)], key=repr
    )


def test_known_dependencies_are_found(spark):
    # A made-up table: city fixes state but for one row; note is NULL throughout.
    rows = [("c1", "s1", None), ("c1", "s1", None), ("c1", "s2", None), ("c2", "s1", None), (None, "s1", None), ("c3", None, None)]
    found = {(r.determinant, r.dependent): tuple(r)[2:] for r in dependencies.table_dependencies(spark.createDataFrame(rows, "city string, state string, note string")).collect()}
    assert found == {("city", "state"): (5, 3, 1), ("state", "city"): (5, 2, 2), ("city", "note"): (5, 3, 0), ("state", "note"): (5, 2, 0), ("note", "city"): (0, 0, 0), ("note", "state"): (0, 0, 0)}


def test_dependencies_of_ids_are_summed_up_where_their_rows_are(spark):
    # Made-up enrollments: many ids, one of them and NULL too frequent for one task.
    rows = [(f"p{n % 900}", f"e{n}", f"s{n % 7}", None if n % 5 else "y") for n in range(1000)]
    rows += [("often", f"e{n}", f"s{n % 3}", "y") for n in range(300)] + [(None, f"e{n % 9}", "s1", None) for n in range(200)]
    table = spark.createDataFrame(rows, "pupil string, enrollment string, state string, flag string")
    found = dependencies.table_dependencies(table, task_rows=150)
    expected = set()
    for i, determinant in enumerate(table.columns):
        for j, dependent in enumerate(table.columns):
            values: dict[str, Counter] = {}
            for row in rows:
                if row[i] is not None:
                    values.setdefault(row[i], Counter())[row[j]] += 1
            if i != j:
                n = sum(c.total() for c in values.values())
                expected.add((determinant, dependent, n, len(values), n - sum(max(c.values()) for c in values.values())))
    assert {tuple(r) for r in found.collect()} == expected


@pytest.mark.parametrize("job,sql", [CASES[0], CASES[2]], ids=["student_register", "anonymized_enrollment_release"])
def test_registers_and_releases_of_larger_tables_are_dealt_over_more_tasks(spark, lake_small, monkeypatch, job, sql):
    dealt = []
    tasks = lambda df, rows, task_rows=0: dealt.append(rows) or 30
    monkeypatch.setattr(summaries, "bounded_tasks", tasks)
    monkeypatch.setattr(summaries.aggregate_by, "__kwdefaults__", {"task_rows": 300, "counted": None})
    assert_matches_sql(job(spark, lake_small), lake_small, sql)
    assert len(dealt) >= 2
