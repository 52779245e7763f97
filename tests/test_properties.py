"""Jobs without a fixed answer, checked against brute force, and properties of the building blocks."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrollment_lake import jobs
from enrollment_lake.functions.names import clean_name
from enrollment_lake.plans import curation, reports
from enrollment_lake.plans.schema import EXTRACT_COLUMNS
from tests.support import duckdb_rows, spark_rows


def test_stage_pivot_matches_counts_by_state_and_stage(spark, lake_odd):
    pivot = jobs.stage_pivot_by_state(spark, lake_odd)
    long = {(r[0], r[1]): r[2] for r in duckdb_rows(lake_odd, reports.ENROLLMENTS_BY_STATE_STAGE_SQL)}
    stages = [c for c in pivot.columns if c != "state"]
    seen = {}
    for row in pivot.collect():
        for stage in stages:
            key = (row["state"], None if stage == reports.UNMATCHED_STAGE_COLUMN else stage)
            if row[stage]:
                seen[key] = row[stage]
    assert seen == long


def test_approximate_quantiles_within_rank_tolerance(spark, lake):
    got = {r["stage"]: r for r in jobs.approx_age_quantiles_by_stage(spark, lake).collect()}
    ages = spark_rows(
        reports.age_distribution_by_stage(jobs.curated_rows(spark, lake)).filter(
            F.col("stage").isNotNull() & F.col("age").isNotNull()
        )
    )
    hist: dict[str, dict[int, int]] = {}
    for stage, age, n in ages:
        hist.setdefault(stage, {})[age] = n
    assert set(got) == set(hist)
    for stage, counts in hist.items():
        n = sum(counts.values())
        assert got[stage]["aged_rows"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = got[stage][col]
            below = sum(c for a, c in counts.items() if a < v)
            upto = below + counts.get(v, 0)
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n, (stage, col)


@given(st.text(max_size=20))
def test_name_cleanup_is_idempotent(raw):
    once = clean_name(raw)
    assert clean_name(once) == once


@settings(max_examples=5, deadline=None)
@given(st.integers(min_value=2, max_value=6))
def test_shard_split_does_not_change_curation(spark, lake_small, shards):
    rows = jobs.staged_rows(spark, lake_small)
    geo, stages = jobs.geo_sheet(spark, lake_small), jobs.stage_sheet(spark, lake_small)
    split = [rows.filter(F.pmod(F.xxhash64("ID_MATRICULA", "source_file"), F.lit(shards)) == i) for i in range(shards)]
    whole = spark_rows(curation.curate_enrollments(rows, geo, stages))
    parts = spark_rows(curation.curate_enrollments(curation.union_shards(split, EXTRACT_COLUMNS), geo, stages))
    assert sorted(whole, key=repr) == sorted(parts, key=repr)


def test_report_total_equals_declared_rows(spark, lake):
    report = jobs.ethnicity_by_state(spark, lake)
    declared = jobs.curated_rows(spark, lake).filter(F.col("student_ethnicity") != "Não declarada").count()
    assert report.agg(F.sum("student_count")).first()[0] == declared


def test_unique_dimension_keys_keep_the_row_count(spark):
    # Made-up facts and lookups whose keys are unique: curation keeps one row per fact.
    rows = spark.createDataFrame(
        [tuple(f"{c}{i}" if c not in ("CO_REGIAO", "CO_UF", "CO_MUNICIPIO", "TP_ETAPA_ENSINO") else str(i % 3) for c in EXTRACT_COLUMNS) for i in range(30)],
        ", ".join(f"{c} string" for c in EXTRACT_COLUMNS),
    )
    geo = spark.createDataFrame(
        [(str(i), f"R{i}", str(i), f"S{i}", f"U{i}", str(i), f"C{i}") for i in range(2)],
        "Cdigo_da_Regio string, Nome_da_Regio string, Cdigo_da_UF string, Nome_da_UF string, "
        "Sigla_da_UF string, Cdigo_do_Municpio string, Nome_do_Municpio string",
    )
    stages = spark.createDataFrame([("0", "Etapa 0"), ("1", "Etapa 1")], "Cdigo string, Nome_Etapa string")
    curated = curation.curate_enrollments(rows, geo, stages)
    assert curated.count() == 30
    assert curated.filter(F.col("city_id").isNull()).count() == 10
    assert math.isclose(curated.filter(F.col("enrollment_stage_name") == "Etapa 1").count(), 10)


_FIELD_TEXT = st.text(alphabet=st.sampled_from(list('ab |"çÃ�1 ')), min_size=1, max_size=12)


def _quote(value: str) -> str:
    if "|" in value or '"' in value:
        return '"' + value.replace('"', '""') + '"'
    return value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.one_of(st.none(), _FIELD_TEXT), min_size=1, max_size=8))
def test_split_fields_round_trips_quoted_values(spark, fields):
    from enrollment_lake.sources.delimited import split_fields

    line = "|".join("" if v is None else _quote(v) for v in fields)
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(split_fields("line")).first()[0] == fields


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(max_size=15), min_size=1, max_size=6))
def test_column_cleanup_matches_the_python_rule(spark, names):
    from enrollment_lake.functions.names import clean_name_column

    df = spark.createDataFrame([(n,) for n in names], "raw string")
    got = [r[0] for r in df.select(clean_name_column("raw")).collect()]
    assert got == [clean_name(n) for n in names]


_GROUP = st.sampled_from(["a", "b", None])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(_GROUP, st.one_of(st.none(), st.integers(0, 30))), min_size=1, max_size=40))
def test_discrete_quantile_matches_sorting(spark, pairs):
    from enrollment_lake.operators.summaries import discrete_quantile_by_group

    df = spark.createDataFrame(pairs, "g string, v int")
    got = {r[0]: r[1] for r in discrete_quantile_by_group(df, ["g"], "v", 0.5, "median").collect()}
    expected = {}
    for g in {p[0] for p in pairs}:
        values = sorted(v for k, v in pairs if k == g and v is not None)
        if values:
            expected[g] = values[math.ceil(len(values) / 2) - 1]
    assert got == expected


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(_GROUP, st.sampled_from(["x", "y", "z", "w", None]), st.integers(0, 5)), min_size=1, max_size=30))
def test_top_k_per_group_matches_sorting(spark, rows):
    from enrollment_lake.operators.summaries import top_k_per_group

    counts = {}
    for g, name, n in rows:
        counts[(g, name)] = counts.get((g, name), 0) + n
    df = spark.createDataFrame([(g, name, n) for (g, name), n in counts.items()], "g string, name string, n long")
    got = sorted(spark_rows(top_k_per_group(df, ["g"], "n", ["name"], 2)), key=repr)
    expected = []
    for g in {k[0] for k in counts}:
        members = sorted(((name, n) for (k, name), n in counts.items() if k == g), key=lambda t: (-t[1], t[0] is None, t[0] or ""))
        expected += [(g, name, n, i + 1) for i, (name, n) in enumerate(members[:2])]
    assert got == sorted(expected, key=repr)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["k1", "k2"]), st.integers(0, 9), st.sampled_from(["f1", "f2"]), st.sampled_from(["p", "q"])), min_size=1, max_size=25))
def test_latest_by_key_matches_max(spark, rows):
    from enrollment_lake.operators.versions import latest_by_key

    df = spark.createDataFrame(rows, "key string, t int, f string, v string")
    got = sorted(spark_rows(latest_by_key(df, "key", ["t", "f"])))
    expected = sorted(max((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3])) for k in {r[0] for r in rows})
    assert got == expected


_VERSION = st.tuples(
    st.sampled_from(["k1", "k2", "k3"]), st.booleans(), st.integers(0, 5), st.sampled_from(["a", "b", None])
)


def _version_order(row):
    """Arrival first, then the value with NULL smallest, as the packed-struct maximum orders them."""
    return (row[2], row[3] is not None, row[3] or "")


@settings(max_examples=15, deadline=None)
@given(st.lists(_VERSION, min_size=1, max_size=25))
def test_column_changes_match_brute_force(spark, rows):
    from enrollment_lake.operators.versions import column_changes

    df = spark.createDataFrame(rows, "key string, fix boolean, t int, v string")
    got = sorted(spark_rows(column_changes(df, "key", F.col("fix"), ["t"], ["v"])), key=repr)
    expected = []
    for k in {r[0] for r in rows}:
        main = [r for r in rows if r[0] == k and not r[1]]
        fixes = [r for r in rows if r[0] == k and r[1]]
        if main and fixes:
            old = max(main, key=_version_order)[3]
            new = max(fixes, key=_version_order)[3]
            if old != new:
                expected.append((k, "v", old, new))
    assert got == sorted(expected, key=repr)


@settings(max_examples=10, deadline=None)
@given(st.lists(_VERSION, min_size=1, max_size=25))
def test_merge_by_key_is_idempotent(spark, rows):
    from enrollment_lake.operators.versions import latest_by_key, merge_by_key

    df = spark.createDataFrame(rows, "key string, fix boolean, t int, v string")
    target = latest_by_key(df.filter(~F.col("fix")), "key", ["t"])
    updates = df.filter(F.col("fix"))
    once = merge_by_key(target, updates, "key", ["t"])
    twice = merge_by_key(once, updates, "key", ["t"])
    assert sorted(spark_rows(once), key=repr) == sorted(spark_rows(twice), key=repr)
    assert once.count() == df.select("key").distinct().count()


def test_stratified_sample_takes_each_stratum_fraction(spark):
    from enrollment_lake.operators.sampling import stratified_sample

    # Made-up strata: 'a' kept whole, 'b' dropped, NULL kept whole, 'c' falls back to the default 0.
    rows = [("a", i) for i in range(50)] + [("b", i) for i in range(50)] + [(None, i) for i in range(20)] + [("c", 1)]
    df = spark.createDataFrame(rows, "s string, i int")
    sample = stratified_sample(df, "s", {"a": 1.0, "b": 0.0, None: 1.0}, seed=3)
    counts = {r[0]: r[1] for r in sample.groupBy("s").count().collect()}
    assert counts == {"a": 50, None: 20}
    again = stratified_sample(df, "s", 0.5, seed=3)
    repeat = stratified_sample(df, "s", 0.5, seed=3)
    assert sorted(spark_rows(again), key=repr) == sorted(spark_rows(repeat), key=repr)
