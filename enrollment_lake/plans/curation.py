"""Curation: staged enrollment rows plus both lookup sheets into one wide table.

The curated table has one row per enrollment row and combination of matching
dimension rows (25 string columns, ``CURATED_COLUMNS``). Facts are never
filtered or deduplicated; an unmatched code leaves its looked-up id and name
NULL. The four lookups are broadcast after a size check of their sheets, so
curation runs in the scan stage of the facts with no shuffle of the fact
table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.functions.codes import decode_ethnicity, decode_gender, flag_to_boolean, parse_age
from enrollment_lake.operators.joins import BROADCAST_ROW_LIMIT, denormalize
from enrollment_lake.operators.summaries import preview
from enrollment_lake.plans.dimensions import DIMENSIONS_CTE, lookup_dimensions
from enrollment_lake.plans.schema import CURATED_COLUMNS, EXTRACT_COLUMNS, FLAG_COLUMNS, LOOKUP_KEYS
from enrollment_lake.sources.lake import current_copy, read_table, replace_table

CURATED_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CURATED_COLUMNS])


def union_shards(frames: Iterable[DataFrame], columns: list[str] = EXTRACT_COLUMNS) -> DataFrame:
    """Concatenate regional extracts, keeping duplicates.

    Each shard is projected to ``columns`` by name first, so shards may differ
    in column order and carry extra columns; any number of shards works.
    """
    projected = [f.select(*columns) for f in frames]
    if not projected:
        raise ValueError("no shards to union")
    out = projected[0]
    for f in projected[1:]:
        out = out.unionByName(f)
    return out


def curate_enrollments(
    rows: DataFrame,
    geo: DataFrame,
    stages: DataFrame,
    max_broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Build the curated table: decode gender and ethnicity, look up region, state, city and stage.

    ``extra`` names columns of ``rows`` that follow the curated ones unchanged.
    """
    dims = lookup_dimensions(geo, stages, max_broadcast_rows)
    joined = denormalize(
        rows,
        [(dims[name], fact_key, dim_key) for name, (fact_key, dim_key) in LOOKUP_KEYS.items()],
        max_broadcast_rows=None,
    )
    return joined.select(
        F.col("ID_ALUNO").alias("student_id"),
        F.col("ID_MATRICULA").alias("enrollment_id"),
        F.col("NU_IDADE").alias("student_age"),
        decode_gender("TP_SEXO").alias("student_gender"),
        decode_ethnicity("TP_COR_RACA").alias("student_ethnicity"),
        *[F.col(raw).alias(curated) for raw, curated in FLAG_COLUMNS.items()],
        "enrollment_stage_id",
        "enrollment_stage_name",
        "region_id",
        "region_name",
        "state_id",
        "state_name",
        "state_abrv",
        "city_id",
        "city_name",
        *extra,
    )


def typed_curated_enrollments(curated: DataFrame) -> DataFrame:
    """The curated table with age as an int and the eleven flags as booleans."""
    flags = set(FLAG_COLUMNS.values())
    out = []
    for c in CURATED_COLUMNS:
        if c == "student_age":
            out.append(parse_age(c).alias(c))
        elif c in flags:
            out.append(flag_to_boolean(c).alias(c))
        else:
            out.append(F.col(c))
    return curated.select(*out)


def write_curated(curated: DataFrame, path: str) -> None:
    """Replace the curated table at ``path`` as a whole; a failed write leaves the last one readable."""
    replace_table(curated.select(*CURATED_COLUMNS), path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read a completely written curated table, columns in table order."""
    return read_table(spark, path).select(*CURATED_COLUMNS)


# A partition folder can't tell an empty state from NULL, so the files hold the value too.
STATE_VALUE = "state_value"


def write_partitioned_by_state(curated: DataFrame, path: str) -> None:
    """Replace the curated table at ``path``, partitioned by ``state_abrv`` (NULL included).

    Rows are rebalanced by state in one pass: adaptive execution splits a large
    state over several tasks and files, and joins small ones.
    """
    rows = curated.select(*CURATED_COLUMNS, F.col("state_abrv").alias(STATE_VALUE))
    replace_table(rows.hint("rebalance", "state_abrv"), path, partition_by=["state_abrv"])


def read_partitioned_by_state(spark: SparkSession, path: str, state: str | None = None) -> DataFrame:
    """Read the state-partitioned table; a ``state`` filter prunes to that state's files."""
    schema = T.StructType([*CURATED_SCHEMA.fields, T.StructField(STATE_VALUE, T.StringType())])
    df = spark.read.schema(schema).parquet(current_copy(spark, path))
    if state is not None:
        folder = F.col("state_abrv") == state if state else F.col("state_abrv").isNull()
        df = df.filter(folder & (F.col(STATE_VALUE) == state))
    return df.withColumn("state_abrv", F.col(STATE_VALUE)).select(*CURATED_COLUMNS)


def curated_preview(curated: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` curated rows sorted by all columns (code point order, NULL last)."""
    return preview(curated.select(*CURATED_COLUMNS), n, order_by=CURATED_COLUMNS)


# Reference SQL for the curated rows, as common table expressions over the staged tables.
CURATED_ROWS_SQL = """
SELECT e.ID_ALUNO AS student_id,
       e.ID_MATRICULA AS enrollment_id,
       e.NU_IDADE AS student_age,
       CASE WHEN e.TP_SEXO = '1' THEN 'Male' WHEN e.TP_SEXO = '2' THEN 'Female' ELSE 'Other' END
           AS student_gender,
       CASE WHEN e.TP_COR_RACA = '1' THEN 'Branca' WHEN e.TP_COR_RACA = '2' THEN 'Preta'
            WHEN e.TP_COR_RACA = '3' THEN 'Parda' WHEN e.TP_COR_RACA = '4' THEN 'Amarela'
            WHEN e.TP_COR_RACA = '5' THEN 'Indígena' ELSE 'Não declarada' END AS student_ethnicity,
       e.IN_NECESSIDADE_ESPECIAL AS has_special_needs,
       e.IN_BAIXA_VISAO AS is_vision_impaired,
       e.IN_CEGUEIRA AS is_blind,
       e.IN_DEF_AUDITIVA AS is_hearing_impaired,
       e.IN_DEF_FISICA AS is_physically_handicapped,
       e.IN_DEF_INTELECTUAL AS is_intellectual_disabled,
       e.IN_SURDEZ AS is_deaf,
       e.IN_SURDOCEGUEIRA AS is_deaf_blind,
       e.IN_DEF_MULTIPLA AS is_multiple_impaired,
       e.IN_AUTISMO AS is_autist,
       e.IN_SUPERDOTACAO AS is_gifted,
       g.enrollment_stage_id, g.enrollment_stage_name,
       r.region_id, r.region_name,
       s.state_id, s.state_name, s.state_abrv,
       c.city_id, c.city_name
FROM enrollment_rows e
LEFT JOIN region_dimension r ON e.CO_REGIAO = r.region_id
LEFT JOIN state_dimension s ON e.CO_UF = s.state_id
LEFT JOIN city_dimension c ON e.CO_MUNICIPIO = c.city_id
LEFT JOIN stage_dimension g ON e.TP_ETAPA_ENSINO = g.enrollment_stage_id
"""

CURATED_CTE = f"WITH {DIMENSIONS_CTE}, curated AS ({CURATED_ROWS_SQL})\n"


def curated_sql_over(source_sql: str) -> str:
    """Reference SQL for the curated rows of ``source_sql`` (a query with the staged columns)."""
    body = CURATED_ROWS_SQL.replace("FROM enrollment_rows e", "FROM source e")
    return f"WITH source AS ({source_sql}), {DIMENSIONS_CTE}, curated AS ({body})\nSELECT * FROM curated"

CURATE_ENROLLMENTS_SQL = CURATED_CTE + "SELECT * FROM curated"

TYPED_CURATED_ENROLLMENTS_SQL = CURATED_CTE + """
SELECT student_id, enrollment_id,
       CASE WHEN regexp_full_match(student_age, '[0-9]{1,3}') THEN CAST(student_age AS INTEGER) END
           AS student_age,
       student_gender, student_ethnicity,
""" + ",\n".join(
    f"       CASE {c} WHEN '1' THEN true WHEN '0' THEN false END AS {c}" for c in FLAG_COLUMNS.values()
) + """,
       enrollment_stage_id, enrollment_stage_name, region_id, region_name,
       state_id, state_name, state_abrv, city_id, city_name
FROM curated
"""

CURATED_PREVIEW_SQL = CURATED_CTE + "SELECT * FROM curated ORDER BY " + ", ".join(
    f"{c} ASC NULLS LAST" for c in CURATED_COLUMNS
) + " LIMIT 20"
