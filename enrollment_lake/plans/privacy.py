"""Releases of pupil-level data in which nobody can be singled out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.functions.codes import ETHNICITY_LABELS, ETHNICITY_UNDECLARED, decode_ethnicity, decode_gender
from enrollment_lake.operators.summaries import repeat_rows, total_and_members
from enrollment_lake.plans.deliveries import LATEST_ENROLLMENTS_SQL, latest_enrollments

TRAITS = ["student_age", "student_gender", "student_ethnicity", "stage_id", "state_id", "city_id"]
LEAST_STUDENTS = 5


def _combinations(people: DataFrame, keys: Sequence[str], least: int, counted: DataFrame | None = None) -> DataFrame:
    """Each combination of ``keys`` with its ``rows`` in total, its ``student`` ids (up to ``least``) and whether these are enough."""
    found = total_and_members(people, keys, "rows", "student", least, counted=counted)
    return found.withColumn("enough", F.size("student") >= least)


def _traits(rows: DataFrame) -> DataFrame:
    """The released traits of enrollments, and whose they are."""
    return rows.select(
        F.col("NU_IDADE").alias("student_age"),
        decode_gender("TP_SEXO").alias("student_gender"),
        decode_ethnicity("TP_COR_RACA").alias("student_ethnicity"),
        F.col("TP_ETAPA_ENSINO").alias("stage_id"),
        F.col("CO_UF").alias("state_id"),
        F.col("CO_MUNICIPIO").alias("city_id"),
        F.col("ID_ALUNO").alias("student"),
    )


def anonymized_enrollment_release(rows: DataFrame, least: int = LEAST_STUDENTS) -> DataFrame:
    """The traits of current enrollments; every released combination belongs to at least ``least`` students.

    Combinations with fewer students lose their city. Those that still have fewer,
    together with the rows that never had a city, are withheld. Equal rows are kept.
    """
    current = _traits(latest_enrollments(rows)).withColumn("rows", F.lit(1))
    exact = _combinations(current, TRAITS, least, counted=_traits(rows)).checkpoint()
    final = F.col("enough") & F.col("city_id").isNotNull()
    without_city = [t for t in TRAITS if t != "city_id"]
    # One row per student; the first has the rows of them all.
    students = exact.where(~final).select(*without_city, "rows", F.posexplode_outer("student").alias("place", "student"))
    students = students.withColumn("rows", F.when(F.coalesce("place", F.lit(0)) == 0, F.col("rows")).otherwise(0))
    coarse = _combinations(students, without_city, least).where("enough").withColumn("city_id", F.lit(None).cast("string"))
    released = exact.where(final).select(*TRAITS, "rows").union(coarse.select(*TRAITS, "rows"))
    return repeat_rows(released, "rows").select(*TRAITS)


def _hide_second_in_place(cells: Column) -> Column:
    """The cells of a place, the smallest visible one hidden too if just one is hidden."""
    alone = F.size(F.filter(cells, lambda c: c["hidden"])) == 1
    visible = F.filter(cells, lambda c: ~c["hidden"])
    smallest = F.array_min(F.transform(visible, lambda c: F.struct((c["n"] == 0).alias("none"), c["n"].alias("n"), c["label"].alias("label"))))
    hide = lambda c: c["hidden"] | F.coalesce(alone & (c["label"] == smallest["label"]), F.lit(False))
    return F.transform(cells, lambda c: F.struct(c["label"].alias("label"), c["n"].alias("n"), hide(c).alias("hidden")))


def _hide_second_in_states(places: DataFrame, n_labels: int) -> DataFrame:
    """``places``, where a state with just one hidden cell of a label hides its smallest visible one too."""
    cell = lambda k: F.col("cells")[k]
    smallest = lambda k: F.min(F.when(~cell(k)["hidden"], F.struct((cell(k)["n"] == 0).alias("none"), cell(k)["n"].alias("n"), F.col("city_id").alias("city"))))
    found = places.groupBy(F.col("state_id").alias("_state")).agg(*(F.when(F.count_if(cell(k)["hidden"]) == 1, smallest(k)).alias(f"_next_{k}") for k in range(n_labels)))
    hide = lambda k: cell(k)["hidden"] | (F.col(f"_next_{k}").isNotNull() & F.col(f"_next_{k}.city").eqNullSafe(F.col("city_id")))
    cells = F.array(*(F.struct(cell(k)["label"].alias("label"), cell(k)["n"].alias("n"), hide(k).alias("hidden")) for k in range(n_labels)))
    return places.join(found, F.col("state_id").eqNullSafe(F.col("_state"))).select("state_id", "city_id", cells.alias("cells"))


def disclosure_safe_city_counts(rows: DataFrame, least: int = LEAST_STUDENTS) -> DataFrame:
    """Current enrollments per city and ethnicity, NULL where a small count could be read or derived.

    Counts from 1 to ``least - 1`` are hidden. As totals per city, and per state and
    ethnicity, are public, a single hidden count could be worked out from them: such a
    city or state hides its smallest visible count too, zeros last, until none is left
    with just one. Where nothing visible remains to hide, the total must be withheld.
    """
    labels = sorted([*ETHNICITY_LABELS.values(), ETHNICITY_UNDECLARED])
    current = latest_enrollments(rows).select(F.col("CO_UF").alias("state_id"), F.col("CO_MUNICIPIO").alias("city_id"), decode_ethnicity("TP_COR_RACA").alias("label"))
    counts = current.groupBy("state_id", "city_id").agg(*(F.count_if(F.col("label") == label).alias(f"_n_{k}") for k, label in enumerate(labels)))
    cells = (F.struct(F.lit(label).alias("label"), F.col(f"_n_{k}").alias("n"), F.col(f"_n_{k}").between(1, least - 1).alias("hidden")) for k, label in enumerate(labels))
    places, before = counts.select("state_id", "city_id", F.array(*cells).alias("cells")).checkpoint(), -1
    n_hidden = F.coalesce(F.sum(F.size(F.filter("cells", lambda c: c["hidden"]))), F.lit(0))
    while (now := places.agg(n_hidden).first()[0]) != before:
        before = now
        places = _hide_second_in_states(places.withColumn("cells", _hide_second_in_place(F.col("cells"))), len(labels)).checkpoint()
    published = places.select("state_id", "city_id", F.explode("cells").alias("cell"))
    return published.select("state_id", "city_id", F.col("cell.label").alias("student_ethnicity"), F.when(~F.col("cell.hidden"), F.col("cell.n")).alias("enrollments"))


_KEYS_SQL = ", ".join(TRAITS)

# Reference SQL (DuckDB dialect) over the staged tables.
ANONYMIZED_ENROLLMENT_RELEASE_SQL = f"""
WITH current AS (
    SELECT NU_IDADE AS student_age,
           CASE TP_SEXO WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Other' END AS student_gender,
           CASE TP_COR_RACA WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda' WHEN '4' THEN 'Amarela'
                WHEN '5' THEN 'Indígena' ELSE 'Não declarada' END AS student_ethnicity,
           TP_ETAPA_ENSINO AS stage_id, CO_UF AS state_id, CO_MUNICIPIO AS city_id, ID_ALUNO AS student
    FROM ({LATEST_ENROLLMENTS_SQL}) l
), coarse AS (
    SELECT * REPLACE (CASE WHEN n >= {LEAST_STUDENTS} THEN city_id END AS city_id) FROM (
        SELECT c.*, g.n FROM current c JOIN (SELECT {_KEYS_SQL}, count(DISTINCT student) AS n FROM current GROUP BY ALL) g
        ON {" AND ".join(f"c.{k} IS NOT DISTINCT FROM g.{k}" for k in TRAITS)}) x
)
SELECT {", ".join(f"c.{k}" for k in TRAITS)} FROM coarse c
JOIN (SELECT {_KEYS_SQL} FROM coarse GROUP BY ALL HAVING count(DISTINCT student) >= {LEAST_STUDENTS}) g
ON {" AND ".join(f"c.{k} IS NOT DISTINCT FROM g.{k}" for k in TRAITS)}
"""
