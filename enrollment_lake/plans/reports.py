"""Reports over the curated enrollment table.

Every report takes the curated rows as a DataFrame, so it can run on the
stored curated table or on curation planned in the same query (Catalyst then
prunes the fact scan to the columns the report needs). Counts are of rows,
that is of enrollments, repeats included; a NULL key forms its own group.
Strings order by code point and NULLs sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrollment_lake.functions.codes import ETHNICITY_LABELS, ETHNICITY_UNDECLARED, parse_age
from enrollment_lake.operators.joins import bounded_broadcast, broadcast_if
from enrollment_lake.operators.summaries import (
    count_by,
    discrete_quantile_by_group,
    distinct_values,
    series_by_group,
    sort_by,
    top_k,
    top_k_per_group,
    unpivot_columns,
)
from enrollment_lake.plans.curation import CURATED_CTE
from enrollment_lake.plans.schema import FLAG_COLUMNS, NINTH_GRADE_STAGE


def top_cities_by_stage(curated: DataFrame, stage: str = NINTH_GRADE_STAGE, k: int = 10) -> DataFrame:
    """The ``k`` city names with the most enrollments in one school stage.

    Cities sharing a name merge and a NULL city ranks like any other; ties
    are broken by city name ascending, NULL last.
    """
    counts = count_by(
        curated.filter(F.col("enrollment_stage_name") == stage).withColumnRenamed("city_name", "city"),
        ["city"],
        "students_count",
    )
    return top_k(counts, "students_count", ["city"], k)


def top_cities_by_city_id(curated: DataFrame, stage: str = NINTH_GRADE_STAGE, k: int = 10) -> DataFrame:
    """Like :func:`top_cities_by_stage` but keyed by city code, so namesakes stay apart."""
    counts = count_by(curated.filter(F.col("enrollment_stage_name") == stage), ["city_id"], "students_count")
    return top_k(counts, "students_count", ["city_id"], k)


def ethnicity_by_state(curated: DataFrame) -> DataFrame:
    """Enrollments per state and declared ethnicity, sorted by state (NULL last) then ethnicity."""
    declared = curated.filter(F.col("student_ethnicity") != ETHNICITY_UNDECLARED)
    counts = count_by(declared.withColumnRenamed("state_abrv", "state"), ["state", "student_ethnicity"], "student_count")
    return sort_by(counts, ["state", "student_ethnicity"])


def report_states(report: DataFrame) -> DataFrame:
    """The distinct states of the ethnicity-by-state report, in order, NULL last."""
    return distinct_values(report, "state")


def ethnicity_series_by_state(report: DataFrame) -> DataFrame:
    """Per state, its ``(student_ethnicity, student_count)`` series sorted by ethnicity."""
    return series_by_group(report, "state", "student_ethnicity", "student_count")


def ethnicity_share_by_state(report: DataFrame) -> DataFrame:
    """Each declared ethnicity's share of its state's declared enrollments."""
    per_state = Window.partitionBy("state")
    return report.select(
        "state",
        "student_ethnicity",
        "student_count",
        (F.col("student_count") / F.sum("student_count").over(per_state)).cast("double").alias("share"),
    )


def ethnicity_by_region(curated: DataFrame) -> DataFrame:
    """Enrollments per region name and declared ethnicity."""
    declared = curated.filter(F.col("student_ethnicity") != ETHNICITY_UNDECLARED)
    return count_by(declared.withColumnRenamed("region_name", "region"), ["region", "student_ethnicity"], "student_count")


def enrollments_by_state_stage(curated: DataFrame) -> DataFrame:
    """Enrollments per state abbreviation and school stage name."""
    renamed = curated.select(F.col("state_abrv").alias("state"), F.col("enrollment_stage_name").alias("stage"))
    return count_by(renamed, ["state", "stage"], "enrollments")


def gender_by_stage(curated: DataFrame) -> DataFrame:
    """Enrollments per school stage name and decoded gender."""
    renamed = curated.select(F.col("enrollment_stage_name").alias("stage"), F.col("student_gender").alias("gender"))
    return count_by(renamed, ["stage", "gender"], "enrollments")


def top_cities_per_stage(curated: DataFrame, k: int = 10) -> DataFrame:
    """Per school stage, the ``k`` city names with the most enrollments, ranked from 1."""
    counts = count_by(
        curated.filter(F.col("enrollment_stage_name").isNotNull()).select(
            F.col("enrollment_stage_name").alias("stage"), F.col("city_name").alias("city")
        ),
        ["stage", "city"],
        "students_count",
    )
    return top_k_per_group(counts, ["stage"], "students_count", ["city"], k).select(
        "stage", "city", "students_count", "rank"
    )


def top_cities_per_state(curated: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the ``k`` city names with the most enrollments over all stages."""
    counts = count_by(
        curated.select(F.col("state_abrv").alias("state"), F.col("city_name").alias("city")),
        ["state", "city"],
        "enrollments",
    )
    return top_k_per_group(counts, ["state"], "enrollments", ["city"], k).select("state", "city", "enrollments", "rank")


def city_enrollment_counts(curated: DataFrame) -> DataFrame:
    """Enrollments and distinct students per city code, name and state."""
    return (
        curated.withColumnRenamed("state_abrv", "state")
        .groupBy("city_id", "city_name", "state")
        .agg(F.count(F.lit(1)).alias("enrollments"), F.countDistinct("student_id").alias("students"))
    )


def students_by_state(curated: DataFrame) -> DataFrame:
    """Exact distinct students per state; a student enrolled in two states counts in both."""
    return (
        curated.withColumnRenamed("state_abrv", "state")
        .groupBy("state")
        .agg(F.countDistinct("student_id").alias("students"), F.count(F.lit(1)).alias("enrollments"))
    )


def approx_distinct_students_by_state(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per state, relative error about ``rsd``."""
    return (
        curated.withColumnRenamed("state_abrv", "state")
        .groupBy("state")
        .agg(F.approx_count_distinct("student_id", rsd).cast("double").alias("approx_students"))
    )


def special_needs_by_state(curated: DataFrame) -> DataFrame:
    """Per state and flag: rows whose flag is ``'1'``, all rows, and the share.

    One aggregation computes all eleven flag counts; the result is unpivoted
    afterwards, so the facts are scanned and shuffled once.
    """
    flags = list(FLAG_COLUMNS.values())
    wide = (
        curated.withColumnRenamed("state_abrv", "state")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("enrollments"),
            *[F.count(F.when(F.col(f) == "1", F.lit(1))).alias(f) for f in flags],
        )
    )
    long = unpivot_columns(wide, ["state", "enrollments"], flags, "flag", "flagged")
    return long.select(
        "state",
        "flag",
        "flagged",
        "enrollments",
        (F.col("flagged") / F.col("enrollments")).cast("double").alias("share"),
    )


def age_distribution_by_stage(curated: DataFrame) -> DataFrame:
    """Histogram of parsed age per stage name; invalid ages form the NULL age group."""
    aged = curated.select(F.col("enrollment_stage_name").alias("stage"), parse_age("student_age").alias("age"))
    return count_by(aged, ["stage", "age"], "enrollments")


def age_statistics_by_state(curated: DataFrame) -> DataFrame:
    """Per state: rows with a valid age and their min, max, mean and lower median.

    Everything is computed from a (state, age) histogram, whose size is
    bounded by the number of distinct ages, so the exact median never needs a
    state's rows in one task. A state without a valid age reports 0 and NULLs.
    """
    hist = count_by(
        curated.select(F.col("state_abrv").alias("state"), parse_age("student_age").alias("age")),
        ["state", "age"],
        "n",
    )
    valid_n = F.when(F.col("age").isNotNull(), F.col("n")).otherwise(F.lit(0))
    per_state = Window.partitionBy("state")
    running = per_state.orderBy(F.col("age").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum(valid_n).over(running)).withColumn("_total", F.sum(valid_n).over(per_state))
    at_median = F.col("age").isNotNull() & (F.col("_cum") >= F.ceil(F.col("_total") / F.lit(2)))
    return hist.groupBy("state").agg(
        F.sum(valid_n).cast("bigint").alias("aged_rows"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        (F.sum(F.col("age").cast("bigint") * F.col("n")) / F.sum(F.when(F.col("age").isNotNull(), F.col("n"))))
        .cast("double")
        .alias("mean_age"),
        F.min(F.when(at_median, F.col("age"))).alias("median_age"),
    )


def approx_age_quantiles_by_stage(curated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate age quartiles and 90th percentile per stage (rank error about 1/accuracy)."""
    aged = curated.select(F.col("enrollment_stage_name").alias("stage"), parse_age("student_age").alias("age")).filter(
        F.col("stage").isNotNull() & F.col("age").isNotNull()
    )
    q = F.percentile_approx("age", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        aged.groupBy("stage")
        .agg(F.count(F.lit(1)).alias("aged_rows"), q.alias("_q"))
        .select(
            "stage",
            "aged_rows",
            *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
        )
    )


def enrollment_geo_rollup(curated: DataFrame) -> DataFrame:
    """Enrollment totals rolled up city → state → region → country."""
    gid = F.col("_gid")
    level = F.when(gid == 0, "city").when(gid == 1, "state").when(gid == 3, "region").otherwise("total")
    # Each row would be copied once per level, so rows are counted first.
    cities = curated.groupBy("region_name", "state_abrv", "city_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        cities.rollup("region_name", "state_abrv", "city_id")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("enrollments"),
            F.grouping_id("region_name", "state_abrv", "city_id").alias("_gid"),
        )
        .select(
            level.alias("level"),
            F.col("region_name").alias("region"),
            F.col("state_abrv").alias("state"),
            "city_id",
            "enrollments",
        )
    )


def gender_ethnicity_cube(curated: DataFrame) -> DataFrame:
    """Counts over every subset of (state, gender, ethnicity), with rolled-up markers."""
    # Each row would be copied once per subset, so rows are counted first.
    groups = curated.groupBy("state_abrv", "student_gender", "student_ethnicity").agg(F.count(F.lit(1)).alias("n"))
    return (
        groups.cube("state_abrv", "student_gender", "student_ethnicity")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("enrollments"),
            F.grouping("state_abrv").alias("_gs"),
            F.grouping("student_gender").alias("_gg"),
            F.grouping("student_ethnicity").alias("_ge"),
        )
        .select(
            F.col("state_abrv").alias("state"),
            F.col("student_gender").alias("gender"),
            F.col("student_ethnicity").alias("ethnicity"),
            (F.col("_gs") == 1).alias("all_states"),
            (F.col("_gg") == 1).alias("all_genders"),
            (F.col("_ge") == 1).alias("all_ethnicities"),
            "enrollments",
        )
    )


# Years above a stage's median age from which an enrollment counts as age-grade distorted.
DISTORTION_YEARS = 2


def age_grade_distortion_by_state(curated: DataFrame, stages_small: bool, years: int = DISTORTION_YEARS) -> DataFrame:
    """Per state, the share of aged enrollments at least ``years`` above their stage's median age.

    A stage's typical age is the lower median of its valid ages over all
    states, computed from a (stage, age) histogram. The typical-age table has
    one row per stage name, so it is broadcast when the stage sheet is proven
    small (``stages_small``).
    """
    aged = curated.select(
        F.col("state_abrv").alias("state"),
        F.col("enrollment_stage_name").alias("stage"),
        parse_age("student_age").alias("age"),
    ).filter(F.col("stage").isNotNull() & F.col("age").isNotNull())
    typical = broadcast_if(discrete_quantile_by_group(aged, ["stage"], "age", 0.5, "typical_age"), stages_small)
    flagged = aged.join(typical, "stage").select(
        "state", (F.col("age") >= F.col("typical_age") + F.lit(years)).alias("_late")
    )
    return flagged.groupBy("state").agg(
        F.count(F.lit(1)).alias("aged_rows"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("distorted_rows"),
        (F.count(F.when(F.col("_late"), F.lit(1))) / F.count(F.lit(1))).cast("double").alias("share"),
    )


def school_type_by_state(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Enrollments per state, school administration code and location code.

    Staged rows are first reduced to counts per (state code, administration,
    location); only that small aggregate meets the state lookup, which fans
    out exactly as curation does (a code with two state rows counts twice,
    an unmatched code gives a NULL state).
    """
    counts = count_by(rows, ["CO_UF", "TP_DEPENDENCIA", "TP_LOCALIZACAO"], "_n")
    joined = counts.join(states, counts["CO_UF"] == states["state_id"], "left")
    return joined.groupBy(
        F.col("state_abrv").alias("state"),
        F.col("TP_DEPENDENCIA").alias("administration"),
        F.col("TP_LOCALIZACAO").alias("location"),
    ).agg(F.sum("_n").cast("bigint").alias("enrollments"))


# Pivot column for enrollments whose stage code matched no stage.
UNMATCHED_STAGE_COLUMN = "no_stage"


def stage_pivot_by_state(curated: DataFrame, stage_names: DataFrame) -> DataFrame:
    """One row per state and one enrollment-count column per stage name.

    ``stage_names`` (a one-column DataFrame, usually the stage dimension's
    names) fixes the output columns at plan time. Enrollments without a
    stage name are counted in ``no_stage``; a stage without enrollments in a
    state counts 0.
    """
    names = sorted(r[0] for r in stage_names.distinct().collect() if r[0] is not None)
    stage = F.coalesce(F.col("enrollment_stage_name"), F.lit(UNMATCHED_STAGE_COLUMN))
    values = names + [UNMATCHED_STAGE_COLUMN]
    pivoted = (
        curated.select(F.col("state_abrv").alias("state"), stage.alias("stage"))
        .groupBy("state")
        .pivot("stage", values)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.fillna(0, subset=values)


def ethnic_segregation_by_state(rows: DataFrame) -> DataFrame:
    """Dissimilarity index of each declared ethnicity over the schools of each state, from staged rows.

    The index is half the sum over all schools of the difference between a school's share
    of the state's pupils of this ethnicity and its share of all others: 0 if every school
    has the state's mix, 1 if no school has both, NULL if the state has no others. Rows
    are reduced to one per school before anything else, so a large state is no burden.
    """
    labels = {f"_{code}": label for code, label in ETHNICITY_LABELS.items()}
    counts = [F.count_if(F.col("TP_COR_RACA") == code).alias(f"_{code}") for code in ETHNICITY_LABELS]
    declared = rows.where(F.col("TP_COR_RACA").isin(list(ETHNICITY_LABELS)))
    schools = declared.groupBy(F.col("CO_UF").alias("state_id"), "CO_ENTIDADE").agg(*counts).checkpoint()
    totals = schools.groupBy(F.col("state_id").alias("_state")).agg(*(F.sum(c).alias(f"_all{c}") for c in labels))
    both = schools.join(bounded_broadcast(totals), F.col("state_id").eqNullSafe(F.col("_state")))
    everyone, here = sum(F.col(f"_all{c}") for c in labels), sum(F.col(c) for c in labels)
    gap = lambda c: F.abs(F.try_divide(F.col(c), F.col(f"_all{c}")) - F.try_divide(here - F.col(c), everyone - F.col(f"_all{c}")))
    cells = F.explode(F.array(*(F.struct(F.lit(label).alias("student_ethnicity"), F.col(c).alias("n"), gap(c).alias("gap")) for c, label in labels.items())))
    found = both.select("state_id", "CO_ENTIDADE", cells.alias("cell")).groupBy("state_id", "cell.student_ethnicity")
    return found.agg(F.sum("cell.n").alias("enrollments"), F.count("*").alias("schools"), (F.sum("cell.gap") / 2).alias("dissimilarity")).where("enrollments > 0")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the staged tables.

AGE_SQL = "CASE WHEN regexp_full_match(student_age, '[0-9]{1,3}') THEN CAST(student_age AS INTEGER) END"

ETHNICITY_REPORT_SQL = """
SELECT state_abrv AS state, student_ethnicity, count(*) AS student_count
FROM curated
WHERE student_ethnicity <> 'Não declarada'
GROUP BY state_abrv, student_ethnicity
"""

TOP_CITIES_NINTH_GRADE_SQL = CURATED_CTE + """
SELECT city_name AS city, count(*) AS students_count
FROM curated
WHERE enrollment_stage_name = 'Ensino Fundamental de 9 anos - 9º Ano'
GROUP BY city_name
ORDER BY students_count DESC, city ASC NULLS LAST
LIMIT 10
"""

TOP_CITIES_BY_CITY_ID_SQL = CURATED_CTE + """
SELECT city_id, count(*) AS students_count
FROM curated
WHERE enrollment_stage_name = 'Ensino Fundamental de 9 anos - 9º Ano'
GROUP BY city_id
ORDER BY students_count DESC, city_id ASC NULLS LAST
LIMIT 10
"""

ETHNICITY_BY_STATE_SQL = CURATED_CTE + ETHNICITY_REPORT_SQL + """
ORDER BY state ASC NULLS LAST, student_ethnicity ASC
"""

REPORT_STATES_SQL = CURATED_CTE + f""", report AS ({ETHNICITY_REPORT_SQL})
SELECT DISTINCT state FROM report ORDER BY state ASC NULLS LAST
"""

ETHNICITY_SERIES_BY_STATE_SQL = CURATED_CTE + f""", report AS ({ETHNICITY_REPORT_SQL})
SELECT state,
       list({{'student_ethnicity': student_ethnicity, 'student_count': student_count}}
            ORDER BY student_ethnicity) AS series
FROM report
GROUP BY state
"""

ETHNICITY_SHARE_BY_STATE_SQL = CURATED_CTE + f""", report AS ({ETHNICITY_REPORT_SQL})
SELECT state, student_ethnicity, student_count,
       CAST(student_count AS DOUBLE) / sum(student_count) OVER (PARTITION BY state) AS share
FROM report
"""

ETHNICITY_BY_REGION_SQL = CURATED_CTE + """
SELECT region_name AS region, student_ethnicity, count(*) AS student_count
FROM curated
WHERE student_ethnicity <> 'Não declarada'
GROUP BY region_name, student_ethnicity
"""

ENROLLMENTS_BY_STATE_STAGE_SQL = CURATED_CTE + """
SELECT state_abrv AS state, enrollment_stage_name AS stage, count(*) AS enrollments
FROM curated GROUP BY state_abrv, enrollment_stage_name
"""

GENDER_BY_STAGE_SQL = CURATED_CTE + """
SELECT enrollment_stage_name AS stage, student_gender AS gender, count(*) AS enrollments
FROM curated GROUP BY enrollment_stage_name, student_gender
"""

TOP_CITIES_PER_STAGE_SQL = CURATED_CTE + """
SELECT stage, city, students_count, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT enrollment_stage_name AS stage, city_name AS city, count(*) AS students_count,
           row_number() OVER (PARTITION BY enrollment_stage_name
                              ORDER BY count(*) DESC, city_name ASC NULLS LAST) AS rnk
    FROM curated
    WHERE enrollment_stage_name IS NOT NULL
    GROUP BY enrollment_stage_name, city_name
) t
WHERE rnk <= 10
"""

TOP_CITIES_PER_STATE_SQL = CURATED_CTE + """
SELECT state, city, enrollments, CAST(rnk AS INTEGER) AS rank
FROM (
    SELECT state_abrv AS state, city_name AS city, count(*) AS enrollments,
           row_number() OVER (PARTITION BY state_abrv ORDER BY count(*) DESC, city_name ASC NULLS LAST) AS rnk
    FROM curated
    GROUP BY state_abrv, city_name
) t
WHERE rnk <= 3
"""

CITY_ENROLLMENT_COUNTS_SQL = CURATED_CTE + """
SELECT city_id, city_name, state_abrv AS state, count(*) AS enrollments, count(DISTINCT student_id) AS students
FROM curated GROUP BY city_id, city_name, state_abrv
"""

STUDENTS_BY_STATE_SQL = CURATED_CTE + """
SELECT state_abrv AS state, count(DISTINCT student_id) AS students, count(*) AS enrollments
FROM curated GROUP BY state_abrv
"""

SPECIAL_NEEDS_BY_STATE_SQL = CURATED_CTE + "\nUNION ALL\n".join(
    f"""SELECT state_abrv AS state, '{f}' AS flag, count(*) FILTER (WHERE {f} = '1') AS flagged,
       count(*) AS enrollments,
       CAST(count(*) FILTER (WHERE {f} = '1') AS DOUBLE) / count(*) AS share
FROM curated GROUP BY state_abrv
"""
    for f in FLAG_COLUMNS.values()
)

AGE_DISTRIBUTION_BY_STAGE_SQL = CURATED_CTE + f"""
SELECT enrollment_stage_name AS stage, {AGE_SQL} AS age, count(*) AS enrollments
FROM curated GROUP BY 1, 2
"""

AGE_STATISTICS_BY_STATE_SQL = CURATED_CTE + f""", aged AS (
    SELECT state_abrv AS state, {AGE_SQL} AS age FROM curated
), ranked AS (
    SELECT state, age,
           row_number() OVER (PARTITION BY state ORDER BY age) AS pos,
           count(age) OVER (PARTITION BY state) AS n
    FROM aged WHERE age IS NOT NULL
), medians AS (
    SELECT state, min(age) AS median_age FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT) GROUP BY state
)
SELECT a.state, count(a.age) AS aged_rows, min(a.age) AS min_age, max(a.age) AS max_age,
       avg(a.age) AS mean_age, any_value(m.median_age) AS median_age
FROM aged a LEFT JOIN medians m ON a.state IS NOT DISTINCT FROM m.state
GROUP BY a.state
"""

ENROLLMENT_GEO_ROLLUP_SQL = CURATED_CTE + """
SELECT CASE grouping(region_name, state_abrv, city_id)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' ELSE 'total' END AS level,
       region_name AS region, state_abrv AS state, city_id, count(*) AS enrollments
FROM curated
GROUP BY ROLLUP (region_name, state_abrv, city_id)
"""

GENDER_ETHNICITY_CUBE_SQL = CURATED_CTE + """
SELECT state_abrv AS state, student_gender AS gender, student_ethnicity AS ethnicity,
       grouping(state_abrv) = 1 AS all_states,
       grouping(student_gender) = 1 AS all_genders,
       grouping(student_ethnicity) = 1 AS all_ethnicities,
       count(*) AS enrollments
FROM curated
GROUP BY CUBE (state_abrv, student_gender, student_ethnicity)
"""

ENROLLMENTS_BY_STATE_SQL = CURATED_CTE + """
SELECT state_abrv AS state, count(*) AS enrollments FROM curated GROUP BY state_abrv
"""

AGE_GRADE_DISTORTION_BY_STATE_SQL = CURATED_CTE + f""", aged AS (
    SELECT state_abrv AS state, enrollment_stage_name AS stage, {AGE_SQL} AS age FROM curated
    WHERE enrollment_stage_name IS NOT NULL AND {AGE_SQL} IS NOT NULL
), ranked AS (
    SELECT stage, age, row_number() OVER (PARTITION BY stage ORDER BY age) AS pos,
           count(*) OVER (PARTITION BY stage) AS n
    FROM aged
), typical AS (
    SELECT stage, min(age) AS typical_age FROM ranked WHERE pos = CAST(ceil(n / 2.0) AS BIGINT) GROUP BY stage
)
SELECT a.state, count(*) AS aged_rows, count(*) FILTER (WHERE a.age >= t.typical_age + 2) AS distorted_rows,
       CAST(count(*) FILTER (WHERE a.age >= t.typical_age + 2) AS DOUBLE) / count(*) AS share
FROM aged a JOIN typical t ON a.stage = t.stage
GROUP BY a.state
"""

SCHOOL_TYPE_BY_STATE_SQL = """WITH state_dimension AS (
    SELECT DISTINCT Cdigo_da_UF AS state_id, Nome_da_UF AS state_name, Sigla_da_UF AS state_abrv
    FROM geo_sheet WHERE Cdigo_da_UF NOT LIKE 'CO_%' AND Cdigo_da_UF <> 'NaN'
)
SELECT s.state_abrv AS state, e.TP_DEPENDENCIA AS administration, e.TP_LOCALIZACAO AS location, count(*) AS enrollments
FROM enrollment_rows e LEFT JOIN state_dimension s ON e.CO_UF = s.state_id
GROUP BY 1, 2, 3
"""

# Over the staged rows, not the curated ones.
ETHNIC_SEGREGATION_BY_STATE_SQL = """
WITH declared AS (
    SELECT CO_UF AS state_id, CO_ENTIDADE AS school, CASE TP_COR_RACA WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda'
           WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena' END AS student_ethnicity
    FROM enrollment_rows WHERE TP_COR_RACA IN ('1', '2', '3', '4', '5')
), groups AS (
    SELECT state_id, student_ethnicity, count(*) AS a_all FROM declared GROUP BY ALL
), cells AS (
    SELECT g.state_id, g.student_ethnicity, g.a_all, s.pupils, sum(s.pupils) OVER (PARTITION BY g.state_id, g.student_ethnicity) AS pupils_all, s.a
    FROM groups g JOIN LATERAL (
        SELECT school, count(*) AS pupils, count(*) FILTER (WHERE d.student_ethnicity = g.student_ethnicity) AS a
        FROM declared d WHERE d.state_id IS NOT DISTINCT FROM g.state_id GROUP BY school
    ) s ON true
)
SELECT state_id, student_ethnicity, any_value(a_all) AS enrollments, count(*) AS schools,
       CASE WHEN any_value(pupils_all) > any_value(a_all) THEN sum(abs(a / a_all - (pupils - a) / (pupils_all - a_all))) / 2 END AS dissimilarity
FROM cells GROUP BY state_id, student_ethnicity
"""
