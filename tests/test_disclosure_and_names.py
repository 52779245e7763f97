"""City counts without small numbers, and restored school names."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from enrollment_lake import jobs
from enrollment_lake.functions.codes import ETHNICITY_LABELS, ETHNICITY_UNDECLARED
from enrollment_lake.plans import privacy, school_names
from tests.support import assert_matches_sql
from tests.test_registers import staged

LABELS = [*ETHNICITY_LABELS.values(), ETHNICITY_UNDECLARED]


def plainly_hidden(rows) -> dict:
    """Counts per (state, city, label) with the hidden ones None, worked out cell by cell."""
    counts = Counter((r.CO_UF, r.CO_MUNICIPIO, ETHNICITY_LABELS.get(r.TP_COR_RACA, ETHNICITY_UNDECLARED)) for r in rows)
    cells = {(s, c, label): counts[s, c, label] for s, c, _ in counts for label in LABELS}
    hidden = {cell for cell, n in cells.items() if 0 < n < 5}
    text = lambda x: (x is not None, x or "")
    before = None
    while before != len(hidden):
        before = len(hidden)
        for group, tie in ((lambda c: c[:2], lambda c: c[2]), (lambda c: (c[0], c[2]), lambda c: text(c[1]))):
            groups = defaultdict(list)
            for cell in cells:
                groups[group(cell)].append(cell)
            for members in groups.values():
                visible = [c for c in members if c not in hidden]
                if len(members) - len(visible) == 1 and visible:
                    hidden.add(min(visible, key=lambda c: (cells[c] == 0, cells[c], tie(c))))
    return {cell: None if cell in hidden else n for cell, n in cells.items()}


@pytest.mark.parametrize("lake_name", ["lake_small", "lake_odd"])
def test_hidden_counts_equal_a_plain_version(spark, request, lake_name):
    base = request.getfixturevalue(lake_name)
    rows = [r for r in jobs.latest_enrollment_version(spark, base).collect() if r.ID_MATRICULA != "ID_MATRICULA"]
    assert {tuple(r)[:3]: r.enrollments for r in jobs.disclosure_safe_city_counts(spark, base).collect()} == plainly_hidden(rows)


def test_hiding_spreads_until_no_total_gives_a_count_away(spark):
    sizes = {("A", "1"): (9, 3, 7, 0, 0, 6), ("A", "2"): (8, 9, 9, 6, 0, 0), ("A", None): (5, 5, 9, 5, 5, 5), (None, "1"): (2, 0, 0, 0, 0, 0), ("B", "1"): (6, 6, 7, 8, 9, 9)}
    drawn = [(s, c, str(k + 1)) for (s, c), counts in sizes.items() for k, n in enumerate(counts) for _ in range(n)]
    rows = staged(spark, *({"ID_MATRICULA": str(n), "CO_UF": s, "CO_MUNICIPIO": c, "TP_COR_RACA": e} for n, (s, c, e) in enumerate(drawn)))
    found = {tuple(r)[:3]: r.enrollments for r in privacy.disclosure_safe_city_counts(rows).collect()}
    assert found == plainly_hidden(rows.collect())
    assert all(found["B", "1", label] is not None for label in LABELS) and found["A", None, "Preta"] is None
    assert privacy.disclosure_safe_city_counts(rows.limit(0)).count() == 0


@pytest.mark.parametrize("lake_name", ["lake_small", "lake_odd"])
def test_restored_names_match_reference_sql(spark, request, lake_name):
    base = request.getfixturevalue(lake_name)
    assert_matches_sql(jobs.restore_damaged_school_names(spark, base), base, school_names.RESTORE_DAMAGED_SCHOOL_NAMES_SQL)


def test_only_names_with_one_fitting_spelling_are_restored(spark):
    # Names made up for the test, some damaged on purpose.
    names = ["Jo\uFFFDo", "João", "Z\uFFFD", "Zé", "Zê", "S\uFFFDo José", "São José", "São Jose", "\uFFFDna", "Ana", "I\uFFFD", "I\U0001F600", "\uFFFD\uFFFD", "éa", None, "", "Jo\uFFFDo "]
    restored = school_names.restored_names(spark.createDataFrame([(n,) for n in names], "name string"))
    assert {tuple(r) for r in restored.collect()} == {("Jo\uFFFDo", "João"), ("S\uFFFDo José", "São José"), ("I\uFFFD", "I\U0001F600")}
    rows = spark.createDataFrame([(n, k) for k, n in enumerate(names)], "NO_ENTIDADE string, line_no int")
    once = school_names.restore_school_names(rows, restored)
    assert once.count() == len(names) and once.where("name_restored").count() == 3
    assert school_names.restored_names(once.selectExpr("NO_ENTIDADE AS name")).count() == 0
