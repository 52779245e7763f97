"""Registers of students and schools, merged from all the rows that mention them.

The census lake holds enrollments only. A register has one record per student or
school; every field is chosen on its own from the rows that have a usable value for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.functions.codes import ETHNICITY_LABELS, GENDER_LABELS, decode_ethnicity, decode_gender, parse_age
from enrollment_lake.operators.joins import broadcast_if, stored_table_fits
from enrollment_lake.operators.summaries import aggregate_by
from enrollment_lake.plans.deliveries import LATEST_ENROLLMENTS_SQL, latest_enrollments
from enrollment_lake.plans.dimensions import CITY_DIMENSION_SQL, city_dimension
from enrollment_lake.plans.schema import SCHOOL_NAME_COLUMN
from enrollment_lake.sources.delimited import REPLACEMENT_CHARACTER, STAGE_EXTRACT_CSV_SQL

OLDEST_AGE = 120


def _newest(number: Column) -> Column:
    """The number of the most recently received row that has one; the smallest of equally recent ones."""
    return -F.max(F.when(number.isNotNull(), F.struct("received_at", (-number).alias("value"))))["value"]


def student_register(rows: DataFrame) -> DataFrame:
    """One record per student id, from the latest version of each of their enrollments.

    Gender, ethnicity and age each come from the most recently received row with a
    usable value. Everything is one aggregation, in tasks of bounded size.
    """
    code = lambda c, codes: F.when(F.col(c).isin(list(codes)), F.col(c).try_cast("int"))
    age = parse_age("NU_IDADE")
    flag = F.col("IN_NECESSIDADE_ESPECIAL")
    students = aggregate_by(
        latest_enrollments(rows),
        ["ID_ALUNO"],
        _newest(code("TP_SEXO", GENDER_LABELS)).alias("gender"),
        _newest(code("TP_COR_RACA", ETHNICITY_LABELS)).alias("ethnicity"),
        _newest(F.when(age <= OLDEST_AGE, age)).alias("student_age"),
        F.max(F.when(flag == "1", True).when(flag == "0", False)).alias("has_special_needs"),
        F.count("*").alias("enrollments"),
        F.sort_array(F.collect_set("CO_ENTIDADE")).alias("school_ids"),
        counted=rows,
    )
    return students.select(
        F.col("ID_ALUNO").alias("student_id"),
        decode_gender(F.col("gender").cast("string")).alias("student_gender"),
        decode_ethnicity(F.col("ethnicity").cast("string")).alias("student_ethnicity"),
        "student_age",
        "has_special_needs",
        "enrollments",
        "school_ids",
    )


def school_register(rows: DataFrame, extract_rows: DataFrame, geo: DataFrame) -> DataFrame:
    """One record per school code, each field its most frequent usable value, the smallest of equals.

    Rows are counted per school and combination of values before any shuffle. A name
    damaged by a wrong decoding is used only if the school has no other.
    """
    fields = [SCHOOL_NAME_COLUMN, "CO_MUNICIPIO", "TP_DEPENDENCIA", "TP_LOCALIZACAO"]
    unnamed = rows.withColumn(SCHOOL_NAME_COLUMN, F.lit(None).cast("string"))
    both = unnamed.select("CO_ENTIDADE", *fields).unionByName(extract_rows.select("CO_ENTIDADE", *fields))
    counts = both.where("CO_ENTIDADE <> 'CO_ENTIDADE'").groupBy("CO_ENTIDADE", *fields).agg(F.count("*").alias("n"))
    cities = broadcast_if(city_dimension(geo).select("city_id").distinct(), stored_table_fits(geo))
    counts = counts.join(cities, F.col("CO_MUNICIPIO") == F.col("city_id"), "left")
    usable = {
        "school_name": F.col(SCHOOL_NAME_COLUMN),
        "city_id": F.col("city_id"),
        "administration_code": F.when(F.col("TP_DEPENDENCIA").isin("1", "2", "3", "4"), F.col("TP_DEPENDENCIA")),
        "location_code": F.when(F.col("TP_LOCALIZACAO").isin("1", "2"), F.col("TP_LOCALIZACAO")),
    }
    cells = counts.select("CO_ENTIDADE", "n", *(c.alias(name) for name, c in usable.items())).unpivot(["CO_ENTIDADE", "n"], list(usable), "field", "value")
    totals = cells.groupBy("CO_ENTIDADE", "field", "value").agg(F.sum("n").alias("n"))
    damaged = (F.col("field") == "school_name") & F.col("value").contains(REPLACEMENT_CHARACTER)
    rank = F.struct(damaged.alias("damaged"), (-F.col("n")).alias("n"), "value")
    best = lambda name: F.min(F.when((F.col("field") == name) & F.col("value").isNotNull(), rank))["value"].alias(name)
    return totals.groupBy(F.col("CO_ENTIDADE").alias("school_id")).agg(*map(best, usable))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the staged tables.

_NEWEST_SQL = "first({value} ORDER BY received_at DESC, {value}) FILTER (WHERE {usable})"
_AGE_SQL = "CASE WHEN regexp_full_match(NU_IDADE, '[0-9]{1,3}') THEN CAST(NU_IDADE AS INTEGER) END"

STUDENT_REGISTER_SQL = f"""
WITH students AS (
    SELECT ID_ALUNO AS student_id,
           {_NEWEST_SQL.format(value="TP_SEXO", usable="TP_SEXO IN ('1', '2')")} AS gender,
           {_NEWEST_SQL.format(value="TP_COR_RACA", usable="TP_COR_RACA IN ('1', '2', '3', '4', '5')")} AS ethnicity,
           {_NEWEST_SQL.format(value="age", usable=f"age <= {OLDEST_AGE}")} AS student_age,
           CASE WHEN bool_or(IN_NECESSIDADE_ESPECIAL = '1') THEN true WHEN bool_or(IN_NECESSIDADE_ESPECIAL = '0') THEN false END AS has_special_needs,
           count(*) AS enrollments,
           list_sort(list(DISTINCT CO_ENTIDADE)) AS school_ids
    FROM (SELECT *, {_AGE_SQL} AS age FROM ({LATEST_ENROLLMENTS_SQL}) l) v GROUP BY ID_ALUNO
)
SELECT student_id, CASE gender WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' ELSE 'Other' END AS student_gender,
       CASE ethnicity WHEN '1' THEN 'Branca' WHEN '2' THEN 'Preta' WHEN '3' THEN 'Parda' WHEN '4' THEN 'Amarela' WHEN '5' THEN 'Indígena'
            ELSE 'Não declarada' END AS student_ethnicity,
       student_age, has_special_needs, enrollments, school_ids
FROM students
"""


def _mode_sql(value: str, usable: str, order: str = "") -> str:
    return f"""(SELECT school_id, {value} FROM (SELECT school_id, {value}, count(*) AS n FROM facts WHERE {usable} GROUP BY school_id, {value}) v
        QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY {order}n DESC, {value}) = 1)"""


SCHOOL_REGISTER_SQL = f"""
WITH facts AS (
    SELECT CO_ENTIDADE AS school_id, CAST(NULL AS VARCHAR) AS name, CO_MUNICIPIO AS city, TP_DEPENDENCIA AS administration, TP_LOCALIZACAO AS place FROM enrollment_rows
    UNION ALL
    SELECT CO_ENTIDADE, NO_ENTIDADE, CO_MUNICIPIO, TP_DEPENDENCIA, TP_LOCALIZACAO FROM ({STAGE_EXTRACT_CSV_SQL}) staged
), cities AS ({CITY_DIMENSION_SQL})
SELECT s.school_id, n.name AS school_name, c.city AS city_id, a.administration AS administration_code, p.place AS location_code
FROM (SELECT DISTINCT school_id FROM facts WHERE school_id <> 'CO_ENTIDADE') s
LEFT JOIN {_mode_sql("name", "name IS NOT NULL", "contains(name, chr(65533)), ")} n ON s.school_id = n.school_id
LEFT JOIN {_mode_sql("city", "city IN (SELECT city_id FROM cities)")} c ON s.school_id = c.school_id
LEFT JOIN {_mode_sql("administration", "administration IN ('1', '2', '3', '4')")} a ON s.school_id = a.school_id
LEFT JOIN {_mode_sql("place", "place IN ('1', '2')")} p ON s.school_id = p.school_id
"""
