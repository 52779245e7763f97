"""Repair of lookup codes in staged rows, so that curation's exact lookups match them.

Codes are damaged by blanks around them, by leading zeros, or by a state or region
that disagrees with the city. Damaged forms of one code have the same core: what is
left without leading zeros and blanks and without trailing blanks. One join per lookup
on that core finds all codes a value may stand for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.operators.joins import broadcast_if, stored_table_fits
from enrollment_lake.plans.dimensions import DIMENSIONS_CTE, city_dimension, region_dimension, stage_dimension, state_dimension
from enrollment_lake.plans.schema import LOOKUP_KEYS, STAGED_COLUMNS

# The repaired columns in table order, with their lookups.
REPAIRED = {column: (name, key) for column in STAGED_COLUMNS for name, (fact, key) in LOOKUP_KEYS.items() if fact == column}


def _core(code: Column) -> Column:
    return F.regexp_replace(code, "^[ 0]+| +$", "")


def _code(codes: str, form: Column) -> Column:
    """The one of a core's few ``codes`` that equals ``form``, or NULL."""
    return F.get(F.filter(codes, lambda code: code["id"] == form), F.lit(0))


def city_places(geo: DataFrame) -> DataFrame:
    """Each city code with the only state and the only region its sheet rows name; NULL where there are none or several."""
    states = state_dimension(geo).select(F.col("state_id").alias("Cdigo_da_UF")).distinct().withColumn("_state", F.col("Cdigo_da_UF"))
    regions = region_dimension(geo).select(F.col("region_id").alias("Cdigo_da_Regio")).distinct().withColumn("_region", F.col("Cdigo_da_Regio"))
    found = geo.join(states, "Cdigo_da_UF", "left").join(regions, "Cdigo_da_Regio", "left").groupBy(F.col("Cdigo_do_Municpio").alias("city_id"))
    only = lambda c: F.when(F.min(c) == F.max(c), F.min(c))
    return city_dimension(geo).select("city_id").distinct().join(found.agg(only("_state").alias("state"), only("_region").alias("region")), "city_id")


def repair_enrollment_codes(rows: DataFrame, geo: DataFrame, stages: DataFrame) -> DataFrame:
    """``rows`` with repaired region, state, city and stage codes, and the ``repairs``: names of the changed columns.

    Each code becomes the first of itself, itself without surrounding blanks, and that
    without leading zeros which its lookup knows. A known city then decides state and
    region where the geography sheet names just one. Other codes stay as they are, NULL
    included. Repairing the result again changes no code.
    """
    geo_small, stages_small = stored_table_fits(geo), stored_table_fits(stages)
    ids = {
        "region": (region_dimension(geo), geo_small),
        "state": (state_dimension(geo), geo_small),
        "city": (city_places(geo), geo_small),
        "stage": (stage_dimension(stages), stages_small),
    }
    out = rows.select(*STAGED_COLUMNS)
    for column, (name, key) in REPAIRED.items():
        known, small = ids[name]
        place = [F.col(c) for c in ("state", "region") if name == "city"]
        codes = known.select(F.struct(F.col(key).alias("id"), *place).alias("code")).distinct()
        lookup = codes.groupBy(_core(F.col("code.id")).alias(f"_core_{name}")).agg(F.collect_list("code").alias(f"_codes_{name}"))
        out = out.join(broadcast_if(lookup, small), _core(F.col(column)) == F.col(f"_core_{name}"), "left")
        trimmed = F.trim(column)
        forms = (F.col(column), trimmed, F.regexp_replace(trimmed, "^0+", ""))
        out = out.withColumn(f"_found_{name}", F.coalesce(*(_code(f"_codes_{name}", form) for form in forms)))
    repaired = {column: F.coalesce(F.col(f"_found_{name}.id"), F.col(column)) for column, (name, _) in REPAIRED.items()}
    repaired["CO_UF"] = F.coalesce("_found_city.state", repaired["CO_UF"])
    repaired["CO_REGIAO"] = F.coalesce("_found_city.region", repaired["CO_REGIAO"])
    changed = F.array(*(F.when(~F.col(c).eqNullSafe(new), F.lit(c)) for c, new in repaired.items()))
    return out.select(*(repaired.get(c, F.col(c)).alias(c) for c in STAGED_COLUMNS), F.array_compact(changed).alias("repairs"))


def _candidates_sql(column: str, ids: str) -> str:
    forms = [column, f"trim({column}, ' ')", f"regexp_replace(trim({column}, ' '), '^0+', '')"]
    return "CASE " + " ".join(f"WHEN {form} IN (SELECT id FROM {ids}) THEN {form}" for form in forms) + f" ELSE {column} END"


_REST_SQL = ", ".join(c for c in STAGED_COLUMNS if c not in REPAIRED)

# Reference SQL (DuckDB dialect) over the staged tables.
REPAIR_ENROLLMENT_CODES_SQL = f"""
WITH {DIMENSIONS_CTE},
regions AS (SELECT DISTINCT region_id AS id FROM region_dimension),
states AS (SELECT DISTINCT state_id AS id FROM state_dimension),
cities AS (SELECT DISTINCT city_id AS id FROM city_dimension),
stages AS (SELECT DISTINCT enrollment_stage_id AS id FROM stage_dimension),
places AS (
    SELECT Cdigo_do_Municpio AS id,
           CASE WHEN count(DISTINCT s.id) = 1 THEN min(s.id) END AS state,
           CASE WHEN count(DISTINCT r.id) = 1 THEN min(r.id) END AS region
    FROM geo_sheet g LEFT JOIN states s ON g.Cdigo_da_UF = s.id LEFT JOIN regions r ON g.Cdigo_da_Regio = r.id
    WHERE Cdigo_do_Municpio IN (SELECT id FROM cities) GROUP BY 1
),
matched AS (
    SELECT {_REST_SQL}, CO_REGIAO AS r0, CO_UF AS s0, CO_MUNICIPIO AS c0, TP_ETAPA_ENSINO AS g0,
           {_candidates_sql("CO_REGIAO", "regions")} AS r1, {_candidates_sql("CO_UF", "states")} AS s1,
           {_candidates_sql("CO_MUNICIPIO", "cities")} AS CO_MUNICIPIO, {_candidates_sql("TP_ETAPA_ENSINO", "stages")} AS TP_ETAPA_ENSINO
    FROM enrollment_rows
),
repaired AS (
    SELECT m.*, coalesce(p.state, s1) AS CO_UF, coalesce(p.region, r1) AS CO_REGIAO FROM matched m LEFT JOIN places p ON m.CO_MUNICIPIO = p.id
)
SELECT {", ".join(STAGED_COLUMNS)}, list_filter([
    CASE WHEN TP_ETAPA_ENSINO IS DISTINCT FROM g0 THEN 'TP_ETAPA_ENSINO' END, CASE WHEN CO_REGIAO IS DISTINCT FROM r0 THEN 'CO_REGIAO' END,
    CASE WHEN CO_UF IS DISTINCT FROM s0 THEN 'CO_UF' END, CASE WHEN CO_MUNICIPIO IS DISTINCT FROM c0 THEN 'CO_MUNICIPIO' END
], lambda x: x IS NOT NULL) AS repairs
FROM repaired
"""
