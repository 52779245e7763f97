"""Data-quality checks over the staged enrollment rows and the lookup sheets.

These reports explain what curation will do with dirty input: junk sheet
rows, codes no lookup matches, codes that fan out, embedded headers, repeats,
misfiled rows, and a split of the staged rows into valid rows and a
quarantine. All of them are single-pass aggregations of the fact rows, with
lookups broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrollment_lake.functions.codes import decode_ethnicity, decode_gender
from enrollment_lake.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if, stored_table_fits
from enrollment_lake.operators.summaries import aggregate_by, count_by
from enrollment_lake.plans.dimensions import (
    CITY_DIMENSION_SQL,
    DIMENSIONS_CTE,
    city_dimension,
    region_dimension,
    stage_dimension,
    state_dimension,
)
from enrollment_lake.plans.schema import (
    CITY_COLUMNS,
    FLAG_COLUMNS,
    HEADER_CODE_PATTERN,
    LOOKUP_KEYS,
    MISSING_MARKER,
    SPECIFIC_FLAG_COLUMNS,
    STAGED_COLUMNS,
)
from enrollment_lake.sources.lake import path_exists

# Coded columns of the extract whose raw values are profiled.
CODED_COLUMNS = [
    "NU_ANO_CENSO",
    "TP_SEXO",
    "TP_COR_RACA",
    *FLAG_COLUMNS,
    "TP_ETAPA_ENSINO",
    "TP_DEPENDENCIA",
    "TP_LOCALIZACAO",
    "CO_REGIAO",
    "CO_UF",
]

# A plausible age: one to three ASCII digits, at most this value.
MAX_VALID_AGE = 120


def _dimension_ids(geo: DataFrame, stages: DataFrame) -> dict[str, tuple[DataFrame, str]]:
    return {
        "region": (region_dimension(geo), "region_id"),
        "state": (state_dimension(geo), "state_id"),
        "city": (city_dimension(geo), "city_id"),
        "stage": (stage_dimension(stages), "enrollment_stage_id"),
    }


def _sheets_small(geo: DataFrame, stages: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether both sheets, and so every table derived from them, are small enough to broadcast."""
    return stored_table_fits(geo, max_rows) and stored_table_fits(stages, max_rows)


def lookup_code_counts(rows: DataFrame) -> DataFrame:
    """Rows per (lookup, code) for the four lookup columns, NULL code included."""
    columns = {fact_col: lookup for lookup, (fact_col, _) in LOOKUP_KEYS.items()}
    long = rows.select(*columns).unpivot([], list(columns), "_column", "code")
    lookup = F.create_map(*[F.lit(x) for pair in columns.items() for x in pair])[F.col("_column")]
    return count_by(long.select(lookup.alias("lookup"), "code"), ["lookup", "code"], "rows")


def dimension_id_table(geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Every dimension id with its lookup name: ``(lookup, id)``, distinct."""
    parts = [dim.select(F.lit(name).alias("lookup"), F.col(key).alias("id")) for name, (dim, key) in _dimension_ids(geo, stages).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def unmatched_lookup_codes(rows: DataFrame, geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Per lookup, the codes no dimension id matches (NULL included) and their row counts.

    The fact rows are reduced to (lookup, code) counts before the anti-join,
    so the join sees one row per distinct code.
    """
    counts = lookup_code_counts(rows)
    ids = broadcast_if(dimension_id_table(geo, stages), _sheets_small(geo, stages))
    matched = (counts["lookup"] == ids["lookup"]) & (counts["code"] == ids["id"])
    return counts.join(ids, matched, "left_anti").select("lookup", "code", "rows")


def dimension_key_conflicts(rows: DataFrame, geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Dimension ids with two or more rows, their names and how many facts carry them."""
    dims = _dimension_ids(geo, stages)
    names = {
        "region": F.col("region_name"),
        "state": F.concat_ws(" / ", F.col("state_name"), F.col("state_abrv")),
        "city": F.col("city_name"),
        "stage": F.col("enrollment_stage_name"),
    }
    parts = []
    for name, (dim, key) in dims.items():
        parts.append(
            dim.groupBy(F.col(key).alias("code"))
            .agg(F.count(F.lit(1)).alias("variants"), F.array_sort(F.collect_list(names[name])).alias("names"))
            .filter(F.col("variants") >= 2)
            .select(F.lit(name).alias("dimension"), "code", "variants", "names")
        )
    conflicts = parts[0]
    for p in parts[1:]:
        conflicts = conflicts.unionByName(p)
    counts = lookup_code_counts(rows).withColumnRenamed("code", "_code")
    joined = conflicts.join(
        counts, (conflicts["dimension"] == counts["lookup"]) & (conflicts["code"] == counts["_code"]), "left"
    )
    return joined.select(
        "dimension", "code", "variants", "names", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("fact_rows")
    )


def curation_row_balance(rows: DataFrame, geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Staged rows, curated rows, the difference, and staged rows with an unmatched lookup.

    Curated rows are counted without building them: each fact row
    contributes the product of its lookups' match counts (1 when unmatched),
    computed against one-row-per-id multiplicity tables.
    """
    out = rows
    fanout = F.lit(1).cast("bigint")
    unmatched = F.lit(False)
    small = _sheets_small(geo, stages)
    for name, (dim, key) in _dimension_ids(geo, stages).items():
        fact_col = LOOKUP_KEYS[name][0]
        mult = broadcast_if(dim.groupBy(F.col(key).alias(f"_{name}_id")).agg(F.count(F.lit(1)).alias(f"_{name}_n")), small)
        out = out.join(mult, out[fact_col] == mult[f"_{name}_id"], "left")
        n = F.col(f"_{name}_n")
        fanout = fanout * F.coalesce(n, F.lit(1))
        unmatched = unmatched | n.isNull()
    return (
        out.agg(
            F.count(F.lit(1)).alias("staged_rows"),
            F.coalesce(F.sum(fanout), F.lit(0)).cast("bigint").alias("curated_rows"),
            F.count(F.when(unmatched, F.lit(1))).alias("unmatched_rows"),
        )
        .select(
            "staged_rows",
            "curated_rows",
            (F.col("curated_rows") - F.col("staged_rows")).alias("extra_rows"),
            "unmatched_rows",
        )
    )


def cities_without_enrollments(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """City dimension rows whose code no staged row carries.

    The fact codes are first reduced to the dimension's codes they match
    (a broadcast semi join), so both sides of the final anti join are
    bounded by the dimension's size.
    """
    small = stored_table_fits(geo)
    cities = city_dimension(geo)
    ids = broadcast_if(cities.select(F.col("city_id").alias("_id")).distinct(), small)
    present = rows.select("CO_MUNICIPIO").join(ids, F.col("CO_MUNICIPIO") == ids["_id"], "left_semi").distinct()
    side = broadcast_if(present, small)
    return cities.join(side, cities["city_id"] == side["CO_MUNICIPIO"], "left_anti")


def city_state_mismatch(rows: DataFrame, geo: DataFrame) -> DataFrame:
    """Rows whose city belongs, in the sheet, to a state other than the row's state code."""
    code, state = list(CITY_COLUMNS)[0], "Cdigo_da_UF"
    sheet_cities = (
        geo.filter(~F.col(code).like(HEADER_CODE_PATTERN) & (F.col(code) != MISSING_MARKER))
        .groupBy(F.col(code).alias("_city"))
        .agg(F.collect_set(state).alias("_states"), F.min(state).alias("sheet_state_id"))
    )
    pairs = count_by(rows.filter(F.col("CO_UF").isNotNull()), ["CO_MUNICIPIO", "CO_UF"], "rows")
    cities = broadcast_if(sheet_cities, stored_table_fits(geo))
    joined = pairs.join(cities, pairs["CO_MUNICIPIO"] == cities["_city"], "inner")
    return joined.filter(~F.array_contains(F.col("_states"), F.col("CO_UF"))).select(
        F.col("CO_MUNICIPIO").alias("city_id"), F.col("CO_UF").alias("row_state_id"), "sheet_state_id", "rows"
    )


def _junk_reasons(sheet: DataFrame, reason: Column, name: str) -> DataFrame:
    tagged = sheet.withColumn("_reason", reason)
    flagged = count_by(tagged.filter(F.col("_reason").isNotNull()), ["_reason"], "rows").select(
        F.lit(name).alias("sheet"), F.col("_reason").alias("reason"), "rows"
    )
    clean = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    repeats = (
        count_by(clean, clean.columns, "_copies")
        .agg(F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("rows"))
        .select(F.lit(name).alias("sheet"), F.lit("repeat").alias("reason"), "rows")
    )
    return flagged.unionByName(repeats).filter(F.col("rows") > 0)


def sheet_junk_rows(geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Junk rows of both lookup sheets by the first reason that applies."""
    geo_code = F.col("Cdigo_do_Municpio")
    geo_reason = (
        F.when(geo_code.isNull(), "null_code")
        .when(geo_code.like(HEADER_CODE_PATTERN), "header")
        .when(geo_code == MISSING_MARKER, "nan_code")
    )
    stage_code, stage_name = F.col("Cdigo"), F.col("Nome_Etapa")
    stage_reason = (
        F.when(stage_code.isNull(), "null_code")
        .when(stage_code == MISSING_MARKER, "nan_code")
        .when(stage_name.isNull() | (stage_name == MISSING_MARKER), "nan_name")
    )
    return _junk_reasons(geo, geo_reason, "geo").unionByName(_junk_reasons(stages, stage_reason, "stage"))


def decode_code_lists(rows: DataFrame) -> DataFrame:
    """Each raw gender and ethnicity code with its curated label and row count."""
    long = rows.select(F.col("TP_SEXO").alias("gender"), F.col("TP_COR_RACA").alias("ethnicity")).unpivot(
        [], ["gender", "ethnicity"], "code_list", "raw_code"
    )
    counts = count_by(long, ["code_list", "raw_code"], "rows")
    label = F.when(F.col("code_list") == "gender", decode_gender("raw_code")).otherwise(decode_ethnicity("raw_code"))
    return counts.select("code_list", "raw_code", label.alias("label"), "rows")


def misfiled_region_rows(rows: DataFrame) -> DataFrame:
    """Per file, rows whose region code differs from the region digit in the file name."""
    file_region = F.regexp_extract(F.col("source_file"), r"_R([0-9])", 1)
    region = F.col("CO_REGIAO")
    return (
        rows.groupBy("source_file", file_region.alias("file_region"))
        .agg(
            F.count(F.when(region.isNotNull() & (region != file_region), F.lit(1))).alias("misfiled_rows"),
            F.count(F.lit(1)).alias("file_rows"),
        )
        .filter(F.col("misfiled_rows") > 0)
    )


def extract_file_row_counts(rows: DataFrame) -> DataFrame:
    """Per staged file: rows, distinct enrollment ids, first and last arrival."""
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ID_MATRICULA").alias("distinct_enrollments"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def column_null_profile(rows: DataFrame) -> DataFrame:
    """Per staged column: NULLs, empty strings, blank-padded values and header-valued cells.

    Rows are unpivoted to (column, value) inside the scan stage and counted
    per column, so each task forwards one partial row per column. Non-string
    columns are compared as text, which is never empty, padded or equal to a
    column name.
    """
    long = rows.select(*[F.col(c).cast("string").alias(c) for c in rows.columns]).unpivot(
        [], rows.columns, "column_name", "_v"
    )
    v = F.col("_v")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(v.isNull(), F.lit(1))).alias("null_rows"),
        F.count(F.when(v == "", F.lit(1))).alias("empty_rows"),
        F.count(F.when(v.startswith(" ") | v.endswith(" "), F.lit(1))).alias("padded_rows"),
        F.count(F.when(v == F.col("column_name"), F.lit(1))).alias("header_rows"),
    )


def code_value_profile(rows: DataFrame) -> DataFrame:
    """Frequency of every raw value of each coded column, NULL included."""
    long = rows.select(*CODED_COLUMNS).unpivot([], CODED_COLUMNS, "column_name", "value")
    return count_by(long, ["column_name", "value"], "rows")


def embedded_header_rows(rows: DataFrame) -> DataFrame:
    """Per file, rows that repeat the header (left by concatenated files)."""
    headers = rows.filter((F.col("ID_ALUNO") == "ID_ALUNO") & (F.col("ID_MATRICULA") == "ID_MATRICULA"))
    return count_by(headers, ["source_file"], "header_rows")


def exact_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Whole rows occurring more than once (NULL equals NULL), with their copy count."""
    return (
        aggregate_by(rows, rows.columns, F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") >= 2)
        .select("ID_MATRICULA", "source_file", "received_at", "copies")
    )


def duplicate_enrollment_ids(rows: DataFrame) -> DataFrame:
    """Enrollment ids carried by two or more distinct whole rows."""
    versions = aggregate_by(rows, rows.columns, F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(F.col("ID_MATRICULA").alias("enrollment_id"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").cast("bigint").alias("rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .filter(F.col("versions") >= 2)
    )


def students_multiple_enrollments(rows: DataFrame) -> DataFrame:
    """Students with two or more distinct enrollment ids, with their sorted stage codes."""
    return (
        rows.groupBy(F.col("ID_ALUNO").alias("student_id"))
        .agg(
            F.countDistinct("ID_MATRICULA").alias("enrollments"),
            F.array_sort(F.collect_set("TP_ETAPA_ENSINO")).alias("stage_codes"),
        )
        .filter(F.col("enrollments") >= 2)
    )


def students_in_several_states(rows: DataFrame) -> DataFrame:
    """Students whose rows carry two or more distinct state codes."""
    return (
        rows.groupBy(F.col("ID_ALUNO").alias("student_id"))
        .agg(
            F.array_sort(F.collect_set("CO_UF")).alias("states"),
            F.countDistinct("ID_MATRICULA").alias("enrollments"),
        )
        .filter(F.size("states") >= 2)
    )


def special_needs_combinations(rows: DataFrame) -> DataFrame:
    """Frequency of each combination of specific impairment flags among special-needs rows."""
    combo = F.concat_ws("+", *[F.when(F.col(c) == "1", F.lit(c)) for c in SPECIFIC_FLAG_COLUMNS])
    marked = rows.filter(F.col("IN_NECESSIDADE_ESPECIAL") == "1").select(
        F.when(combo == "", F.lit("none")).otherwise(combo).alias("combination")
    )
    return count_by(marked, ["combination"], "rows")


def school_enrollment_counts(rows: DataFrame) -> DataFrame:
    """Per school: rows, distinct students and the sorted city codes its rows name."""
    return rows.groupBy(F.col("CO_ENTIDADE").alias("school_id")).agg(
        F.count(F.lit(1)).alias("enrollments"),
        F.countDistinct("ID_ALUNO").alias("students"),
        F.array_sort(F.collect_set("CO_MUNICIPIO")).alias("city_ids"),
    )


def heavy_hitter_cities(rows: DataFrame, share: float = 0.01) -> DataFrame:
    """City codes holding at least ``share`` of all staged rows, with their row counts.

    City-code counts combine map-side into one small row per code and task,
    so the counts are exact at the cost of an approximate sketch; the total
    is read first as one number.
    """
    total = rows.count()
    counts = count_by(rows.filter(F.col("CO_MUNICIPIO").isNotNull()), ["CO_MUNICIPIO"], "_rows")
    return counts.filter(F.col("_rows") >= F.lit(share * total)).select(
        F.col("CO_MUNICIPIO").alias("city_code"), F.col("_rows").cast("double").alias("approx_rows")
    )


def valid_age(column: str = "NU_IDADE") -> Column:
    """Whether the age text is one to three ASCII digits with a value of at most 120."""
    c = F.col(column)
    return c.rlike(r"^[0-9]{1,3}\z") & (c.try_cast("int") <= MAX_VALID_AGE)


def flag_bad_rows(rows: DataFrame, geo: DataFrame, stages: DataFrame) -> DataFrame:
    """Staged rows with ``_reasons``: the basic rules each row breaks (empty when valid)."""
    small = _sheets_small(geo, stages)
    stage_ids = broadcast_if(
        stage_dimension(stages).select(F.col("enrollment_stage_id").alias("_stage_id")).distinct(), small
    )
    city_ids = broadcast_if(city_dimension(geo).select(F.col("city_id").alias("_city_id")).distinct(), small)
    joined = rows.join(stage_ids, rows["TP_ETAPA_ENSINO"] == stage_ids["_stage_id"], "left").join(
        city_ids, rows["CO_MUNICIPIO"] == city_ids["_city_id"], "left"
    )
    rules = [
        ("header", F.col("ID_MATRICULA") == "ID_MATRICULA"),
        ("bad_age", F.col("NU_IDADE").isNotNull() & ~valid_age()),
        ("unknown_stage", F.col("TP_ETAPA_ENSINO").isNotNull() & F.col("_stage_id").isNull()),
        ("unknown_city", F.col("CO_MUNICIPIO").isNotNull() & F.col("_city_id").isNull()),
    ]
    # Rule names of the failed rules; removing the NULL entries keeps the order of the rules.
    reasons = F.array_except(F.array(*[F.when(test, F.lit(name)) for name, test in rules]), F.array(F.lit(None).cast("string")))
    return joined.select(*rows.columns, reasons.alias("_reasons"))


def valid_rows(flagged: DataFrame) -> DataFrame:
    """Flagged rows that break no rule, without the reasons column."""
    return flagged.filter(F.size("_reasons") == 0).drop("_reasons")


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """One row per failed rule: the row's id, file and arrival time, and the rule."""
    return flagged.filter(F.size("_reasons") > 0).select(
        "ID_MATRICULA", "source_file", "received_at", F.explode("_reasons").alias("reason")
    )


OUTCOME_COLUMN = "outcome"


def write_quarantine_split(flagged: DataFrame, root: str) -> None:
    """Write every row once: ``<root>/outcome=valid`` and ``<root>/outcome=quarantine``.

    One pass over the input writes both tables; the quarantine keeps the
    whole rejected rows with their reasons, so they can be fixed and staged
    again. A row lands in exactly one of the two.
    """
    outcome = F.when(F.size("_reasons") == 0, F.lit("valid")).otherwise(F.lit("quarantine"))
    flagged.withColumn(OUTCOME_COLUMN, outcome).write.mode("overwrite").partitionBy(OUTCOME_COLUMN).parquet(root)


def read_split_table(spark: SparkSession, root: str, outcome: str, schema: T.StructType) -> DataFrame:
    """One table of a quarantine split, or an empty table when no row landed there."""
    path = f"{root.rstrip('/')}/{OUTCOME_COLUMN}={outcome}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_valid_rows(spark: SparkSession, root: str, staged_schema: T.StructType) -> DataFrame:
    """The valid table of a split: the staged columns unchanged."""
    return read_split_table(spark, root, "valid", staged_schema)


def read_quarantine(spark: SparkSession, root: str, staged_schema: T.StructType) -> DataFrame:
    """The quarantine of a split, one row per failed rule."""
    schema = T.StructType([*staged_schema.fields, T.StructField("_reasons", T.ArrayType(T.StringType()))])
    return quarantine_rows(read_split_table(spark, root, "quarantine", schema))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the staged tables.


def _union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


UNMATCHED_LOOKUP_CODES_SQL = f"WITH {DIMENSIONS_CTE}\n" + _union_all(
    [
        f"""SELECT '{lookup}' AS lookup, e.{fact_col} AS code, count(*) AS "rows"
FROM enrollment_rows e
WHERE NOT EXISTS (SELECT 1 FROM {lookup}_dimension d WHERE d.{dim_col} = e.{fact_col})
GROUP BY e.{fact_col}"""
        for lookup, (fact_col, dim_col) in LOOKUP_KEYS.items()
    ]
)

_CONFLICT_NAMES = {
    "region": ("region_id", "region_name"),
    "state": ("state_id", "concat_ws(' / ', state_name, state_abrv)"),
    "city": ("city_id", "city_name"),
    "stage": ("enrollment_stage_id", "enrollment_stage_name"),
}

DIMENSION_KEY_CONFLICTS_SQL = f"WITH {DIMENSIONS_CTE}, conflicts AS (\n" + _union_all(
    [
        f"""SELECT '{name}' AS dimension, {key} AS code, count(*) AS variants,
       coalesce(list_sort(list({label}) FILTER (WHERE {label} IS NOT NULL)), []) AS names
FROM {name}_dimension GROUP BY {key} HAVING count(*) >= 2"""
        for name, (key, label) in _CONFLICT_NAMES.items()
    ]
) + "\n), codes AS (\n" + _union_all(
    [
        f"SELECT '{lookup}' AS lookup, {fact_col} AS code, count(*) AS n FROM enrollment_rows GROUP BY {fact_col}"
        for lookup, (fact_col, _) in LOOKUP_KEYS.items()
    ]
) + """
)
SELECT c.dimension, c.code, c.variants, c.names, coalesce(k.n, 0) AS fact_rows
FROM conflicts c LEFT JOIN codes k ON c.dimension = k.lookup AND c.code = k.code
"""

CURATION_ROW_BALANCE_SQL = (
    "WITH " + DIMENSIONS_CTE + """,
facts AS (
    SELECT count(*) AS staged_rows,
           count(*) FILTER (WHERE
               NOT EXISTS (SELECT 1 FROM region_dimension d WHERE d.region_id = e.CO_REGIAO)
            OR NOT EXISTS (SELECT 1 FROM state_dimension d WHERE d.state_id = e.CO_UF)
            OR NOT EXISTS (SELECT 1 FROM city_dimension d WHERE d.city_id = e.CO_MUNICIPIO)
            OR NOT EXISTS (SELECT 1 FROM stage_dimension d WHERE d.enrollment_stage_id = e.TP_ETAPA_ENSINO)
           ) AS unmatched_rows
    FROM enrollment_rows e
),
curated AS (
    SELECT count(*) AS curated_rows
    FROM enrollment_rows e
    LEFT JOIN region_dimension r ON e.CO_REGIAO = r.region_id
    LEFT JOIN state_dimension s ON e.CO_UF = s.state_id
    LEFT JOIN city_dimension c ON e.CO_MUNICIPIO = c.city_id
    LEFT JOIN stage_dimension g ON e.TP_ETAPA_ENSINO = g.enrollment_stage_id
)
SELECT staged_rows, curated_rows, curated_rows - staged_rows AS extra_rows, unmatched_rows
FROM facts, curated
"""
)

CITIES_WITHOUT_ENROLLMENTS_SQL = f"""
SELECT city_id, city_name FROM ({CITY_DIMENSION_SQL}) d
WHERE NOT EXISTS (SELECT 1 FROM enrollment_rows e WHERE e.CO_MUNICIPIO = d.city_id)
"""

CITY_STATE_MISMATCH_SQL = """
WITH sheet AS (
    SELECT Cdigo_do_Municpio AS city, Cdigo_da_UF AS state FROM geo_sheet
    WHERE Cdigo_do_Municpio NOT LIKE 'CO_%' AND Cdigo_do_Municpio <> 'NaN'
)
SELECT e.CO_MUNICIPIO AS city_id, e.CO_UF AS row_state_id,
       (SELECT min(state) FROM sheet s WHERE s.city = e.CO_MUNICIPIO) AS sheet_state_id,
       count(*) AS "rows"
FROM enrollment_rows e
WHERE e.CO_UF IS NOT NULL
  AND EXISTS (SELECT 1 FROM sheet s WHERE s.city = e.CO_MUNICIPIO)
  AND NOT EXISTS (SELECT 1 FROM sheet s WHERE s.city = e.CO_MUNICIPIO AND s.state = e.CO_UF)
GROUP BY e.CO_MUNICIPIO, e.CO_UF
"""

_GEO_COLUMNS = "Cdigo_da_Regio, Nome_da_Regio, Cdigo_da_UF, Nome_da_UF, Sigla_da_UF, Cdigo_do_Municpio, Nome_do_Municpio"

SHEET_JUNK_ROWS_SQL = f"""
WITH geo AS (
    SELECT *, CASE WHEN Cdigo_do_Municpio IS NULL THEN 'null_code'
                   WHEN Cdigo_do_Municpio LIKE 'CO_%' THEN 'header'
                   WHEN Cdigo_do_Municpio = 'NaN' THEN 'nan_code' END AS reason
    FROM geo_sheet
), stage AS (
    SELECT *, CASE WHEN Cdigo IS NULL THEN 'null_code'
                   WHEN Cdigo = 'NaN' THEN 'nan_code'
                   WHEN Nome_Etapa IS NULL OR Nome_Etapa = 'NaN' THEN 'nan_name' END AS reason
    FROM stage_sheet
), counted AS (
    SELECT 'geo' AS sheet, reason, count(*) AS "rows" FROM geo WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'geo', 'repeat', sum(n - 1) FROM (
        SELECT count(*) AS n FROM geo WHERE reason IS NULL GROUP BY {_GEO_COLUMNS})
    UNION ALL
    SELECT 'stage' AS sheet, reason, count(*) FROM stage WHERE reason IS NOT NULL GROUP BY reason
    UNION ALL
    SELECT 'stage', 'repeat', sum(n - 1) FROM (
        SELECT count(*) AS n FROM stage WHERE reason IS NULL GROUP BY Cdigo, Nome_Etapa)
)
SELECT sheet, reason, CAST("rows" AS BIGINT) AS "rows" FROM counted WHERE "rows" > 0
"""

DECODE_CODE_LISTS_SQL = """
SELECT 'gender' AS code_list, TP_SEXO AS raw_code,
       CASE WHEN TP_SEXO = '1' THEN 'Male' WHEN TP_SEXO = '2' THEN 'Female' ELSE 'Other' END AS label,
       count(*) AS "rows"
FROM enrollment_rows GROUP BY TP_SEXO
UNION ALL
SELECT 'ethnicity', TP_COR_RACA,
       CASE WHEN TP_COR_RACA = '1' THEN 'Branca' WHEN TP_COR_RACA = '2' THEN 'Preta'
            WHEN TP_COR_RACA = '3' THEN 'Parda' WHEN TP_COR_RACA = '4' THEN 'Amarela'
            WHEN TP_COR_RACA = '5' THEN 'Indígena' ELSE 'Não declarada' END,
       count(*)
FROM enrollment_rows GROUP BY TP_COR_RACA
"""

MISFILED_REGION_ROWS_SQL = """
SELECT source_file, regexp_extract(source_file, '_R([0-9])', 1) AS file_region,
       count(*) FILTER (WHERE CO_REGIAO IS NOT NULL
                          AND CO_REGIAO <> regexp_extract(source_file, '_R([0-9])', 1)) AS misfiled_rows,
       count(*) AS file_rows
FROM enrollment_rows
GROUP BY source_file
HAVING misfiled_rows > 0
"""

EXTRACT_FILE_ROW_COUNTS_SQL = """
SELECT source_file, count(*) AS "rows", count(DISTINCT ID_MATRICULA) AS distinct_enrollments,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM enrollment_rows GROUP BY source_file
"""

COLUMN_NULL_PROFILE_SQL = _union_all(
    [
        f"""SELECT '{c}' AS column_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS null_rows,
       count(*) FILTER (WHERE {c} = '') AS empty_rows,
       count(*) FILTER (WHERE starts_with({c}, ' ') OR ends_with({c}, ' ')) AS padded_rows,
       count(*) FILTER (WHERE {c} = '{c}') AS header_rows
FROM enrollment_rows"""
        for c in STAGED_COLUMNS
        if c != "received_at"
    ]
    + [
        """SELECT 'received_at', count(*), count(*) FILTER (WHERE received_at IS NULL), 0, 0, 0
FROM enrollment_rows"""
    ]
)

CODE_VALUE_PROFILE_SQL = _union_all(
    [f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS \"rows\" FROM enrollment_rows GROUP BY {c}" for c in CODED_COLUMNS]
)

EMBEDDED_HEADER_ROWS_SQL = """
SELECT source_file, count(*) AS header_rows FROM enrollment_rows
WHERE ID_ALUNO = 'ID_ALUNO' AND ID_MATRICULA = 'ID_MATRICULA'
GROUP BY source_file
"""

_ALL_STAGED = ", ".join(STAGED_COLUMNS)

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT ID_MATRICULA, source_file, received_at, count(*) AS copies
FROM enrollment_rows GROUP BY {_ALL_STAGED} HAVING count(*) >= 2
"""

DUPLICATE_ENROLLMENT_IDS_SQL = f"""
SELECT ID_MATRICULA AS enrollment_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS "rows",
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT {_ALL_STAGED}, count(*) AS n FROM enrollment_rows GROUP BY {_ALL_STAGED}) v
GROUP BY ID_MATRICULA HAVING count(*) >= 2
"""

STUDENTS_MULTIPLE_ENROLLMENTS_SQL = """
SELECT ID_ALUNO AS student_id, count(DISTINCT ID_MATRICULA) AS enrollments,
       coalesce(list_sort(list(DISTINCT TP_ETAPA_ENSINO) FILTER (WHERE TP_ETAPA_ENSINO IS NOT NULL)), [])
           AS stage_codes
FROM enrollment_rows GROUP BY ID_ALUNO HAVING count(DISTINCT ID_MATRICULA) >= 2
"""

STUDENTS_IN_SEVERAL_STATES_SQL = """
SELECT ID_ALUNO AS student_id, list_sort(list(DISTINCT CO_UF) FILTER (WHERE CO_UF IS NOT NULL)) AS states,
       count(DISTINCT ID_MATRICULA) AS enrollments
FROM enrollment_rows GROUP BY ID_ALUNO HAVING count(DISTINCT CO_UF) >= 2
"""

SPECIAL_NEEDS_COMBINATIONS_SQL = """
SELECT CASE WHEN combo = '' THEN 'none' ELSE combo END AS combination, count(*) AS "rows"
FROM (SELECT concat_ws('+', """ + ", ".join(
    f"CASE WHEN {c} = '1' THEN '{c}' END" for c in SPECIFIC_FLAG_COLUMNS
) + """) AS combo
      FROM enrollment_rows WHERE IN_NECESSIDADE_ESPECIAL = '1') t
GROUP BY 1
"""

SCHOOL_ENROLLMENT_COUNTS_SQL = """
SELECT CO_ENTIDADE AS school_id, count(*) AS enrollments, count(DISTINCT ID_ALUNO) AS students,
       coalesce(list_sort(list(DISTINCT CO_MUNICIPIO) FILTER (WHERE CO_MUNICIPIO IS NOT NULL)), []) AS city_ids
FROM enrollment_rows GROUP BY CO_ENTIDADE
"""

APPROX_TOP_CITIES_SQL = """
SELECT CO_MUNICIPIO AS city_code, CAST(count(*) AS DOUBLE) AS approx_rows
FROM enrollment_rows WHERE CO_MUNICIPIO IS NOT NULL
GROUP BY CO_MUNICIPIO
HAVING count(*) >= 0.01 * (SELECT count(*) FROM enrollment_rows)
"""

_BAD_AGE = (
    "NU_IDADE IS NOT NULL AND NOT (regexp_full_match(NU_IDADE, '[0-9]{1,3}') "
    "AND TRY_CAST(NU_IDADE AS INTEGER) <= 120)"
)

QUARANTINE_BAD_ROWS_SQL = f"WITH {DIMENSIONS_CTE}\n" + _union_all(
    [
        "SELECT ID_MATRICULA, source_file, received_at, 'header' AS reason FROM enrollment_rows "
        "WHERE ID_MATRICULA = 'ID_MATRICULA'",
        f"SELECT ID_MATRICULA, source_file, received_at, 'bad_age' FROM enrollment_rows WHERE {_BAD_AGE}",
        "SELECT ID_MATRICULA, source_file, received_at, 'unknown_stage' FROM enrollment_rows e "
        "WHERE TP_ETAPA_ENSINO IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM stage_dimension d WHERE d.enrollment_stage_id = e.TP_ETAPA_ENSINO)",
        "SELECT ID_MATRICULA, source_file, received_at, 'unknown_city' FROM enrollment_rows e "
        "WHERE CO_MUNICIPIO IS NOT NULL AND NOT EXISTS "
        "(SELECT 1 FROM city_dimension d WHERE d.city_id = e.CO_MUNICIPIO)",
    ]
)

# Staged rows that break no rule: the valid table of the quarantine split.
QUARANTINE_VALID_ROWS_SQL = f"""WITH {DIMENSIONS_CTE}
SELECT * FROM enrollment_rows e
WHERE NOT (ID_MATRICULA = 'ID_MATRICULA') IS TRUE
  AND NOT ({_BAD_AGE}) IS TRUE
  AND NOT (TP_ETAPA_ENSINO IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM stage_dimension d WHERE d.enrollment_stage_id = e.TP_ETAPA_ENSINO))
  AND NOT (CO_MUNICIPIO IS NOT NULL AND NOT EXISTS
           (SELECT 1 FROM city_dimension d WHERE d.city_id = e.CO_MUNICIPIO))
"""

