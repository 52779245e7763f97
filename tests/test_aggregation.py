"""Aggregations with nearly as many groups as rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from enrollment_lake.operators.summaries import aggregate_by, total_and_members
from tests.test_plans import plan_text


def test_large_tables_are_dealt_over_as_many_tasks_as_they_need(spark):
    rows = [(f"k{n % 900}", n) for n in range(2000)] + [(None, n) for n in range(5)]
    df = spark.createDataFrame(rows, "key string, n long")
    found = aggregate_by(df, ["key"], F.max("n").alias("n"), task_rows=50)
    assert {r.key: r.n for r in found.collect()} == dict(sorted(rows, key=lambda r: r[1] if r[0] else r[1] - 5000))
    assert found.rdd.getNumPartitions() >= 2005 // 50


def test_frequent_keys_are_combined_before_their_shuffle(spark):
    rows = [(f"k{n}", 1) for n in range(500)] + [("often", 1)] * 700 + [(None, 1)] * 300
    found = aggregate_by(spark.createDataFrame(rows, "key string, n long"), ["key"], F.count("*").alias("n"), task_rows=100)
    assert Counter({r.key: r.n for r in found.collect()}) == Counter(key for key, _ in rows)
    assert found.count() == 502


def test_rows_may_be_counted_before_they_are_worked_out(spark):
    made_from = spark.createDataFrame([(f"k{n % 900}", n) for n in range(2000)], "key string, n long")
    found = aggregate_by(made_from.where("n < 950"), ["key"], F.count("*").alias("n"), task_rows=50, counted=made_from)
    assert {r.key: r.n for r in found.collect()} == {f"k{n}": 2 if n < 50 else 1 for n in range(900)}
    assert found.rdd.getNumPartitions() >= 2000 // 50


@pytest.mark.parametrize("task_rows", [10_000, 100], ids=["one task per combination", "frequent combinations divided"])
def test_totals_and_members_of_combinations(spark, task_rows):
    # Few and many members, one that is repeated very often, none at all, and a NULL in the combination.
    rows = [("few", n % 3) for n in range(30)] + [("many", n) for n in range(600)] + [("repeated", 7)] * 400 + [("none", None)] * 4 + [(None, 1), (None, None)]
    df = spark.createDataFrame([(k, "x", None if m is None else f"m{m}", 2) for k, m in rows], "key string, other string, member string, n long").repartition(8)
    found = {r.key: r for r in total_and_members(df, ["key", "other"], "n", "member", 5, task_rows=task_rows).collect()}
    assert {k: r.n for k, r in found.items()} == {k: 2 * n for k, n in Counter(k for k, _ in rows).items()}
    members = {k: {f"m{m}" for key, m in rows if key == k and m is not None} for k in found}
    assert all(set(r.member) <= members[k] and len(r.member) == len(set(r.member)) == min(5, len(members[k])) for k, r in found.items())


def test_rows_of_a_combination_are_shuffled_once(spark):
    df = spark.createDataFrame([("k", "m", 1)], "key string, member string, n long")
    assert plan_text(total_and_members(df, ["key"], "n", "member", 5)).count("Arguments: hashpartitioning(") == 1
