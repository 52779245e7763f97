"""Lookup dimensions derived from the staged geography and school-stage sheets.

Each dimension is a projection of its sheet, renamed, deduplicated on whole
rows and cleaned of junk: rows whose code is NULL or the text ``NaN`` go, and
in the geography sheet so do repeated technical header rows (codes matching
``CO_%``, where ``_`` is any one character). Nothing is trimmed or folded, so
a code spelled two ways stays two rows and a code with two names doubles the
facts that carry it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.operators.joins import BROADCAST_ROW_LIMIT, broadcast_if, stored_table_fits
from enrollment_lake.operators.summaries import distinct_rows
from enrollment_lake.plans.schema import (
    CITY_COLUMNS,
    HEADER_CODE_PATTERN,
    MISSING_MARKER,
    REGION_COLUMNS,
    STAGE_COLUMNS,
    STATE_COLUMNS,
)


def drop_header_rows(df: DataFrame, column: str, pattern: str = HEADER_CODE_PATTERN) -> DataFrame:
    """Remove embedded header rows by SQL ``NOT LIKE``; NULL values go too."""
    return df.filter(~F.col(column).like(pattern))


def drop_missing_rows(df: DataFrame, columns: Sequence[str], marker: str = MISSING_MARKER) -> DataFrame:
    """Remove rows where any listed column is NULL or equals ``marker``."""
    for c in columns:
        df = df.filter(F.col(c) != marker)
    return df


def build_dimension(
    sheet: DataFrame,
    mapping: Mapping[str, str],
    key: str,
    header_pattern: str | None = HEADER_CODE_PATTERN,
    required: Sequence[str] | None = None,
) -> DataFrame:
    """Project and rename ``mapping``, drop junk rows, and collapse repeated rows."""
    df = sheet.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
    if header_pattern is not None:
        df = drop_header_rows(df, key, header_pattern)
    df = drop_missing_rows(df, required or [key])
    return distinct_rows(df, list(mapping.values()))


def region_dimension(geo: DataFrame) -> DataFrame:
    """Regions: distinct (region_id, region_name) from the geography sheet."""
    return build_dimension(geo, REGION_COLUMNS, "region_id")


def state_dimension(geo: DataFrame) -> DataFrame:
    """States: distinct (state_id, state_name, state_abrv) from the geography sheet."""
    return build_dimension(geo, STATE_COLUMNS, "state_id")


def city_dimension(geo: DataFrame) -> DataFrame:
    """Cities: distinct (city_id, city_name) from the geography sheet."""
    return build_dimension(geo, CITY_COLUMNS, "city_id")


def stage_dimension(stages: DataFrame) -> DataFrame:
    """School stages: both code and name required, and no header filter."""
    return build_dimension(
        stages, STAGE_COLUMNS, "enrollment_stage_id", header_pattern=None,
        required=["enrollment_stage_id", "enrollment_stage_name"],
    )


def lookup_dimensions(
    geo: DataFrame, stages: DataFrame, max_broadcast_rows: int | None = BROADCAST_ROW_LIMIT
) -> dict[str, DataFrame]:
    """The four dimensions keyed by lookup name, hinted for broadcast when proven small.

    A dimension never has more rows than its sheet, so one bound on the
    sheet's stored rows proves the size of every dimension built from it.
    Beyond the bound the dimensions are left to a shuffled join.
    """
    geo_small = max_broadcast_rows is not None and stored_table_fits(geo, max_broadcast_rows)
    stage_small = max_broadcast_rows is not None and stored_table_fits(stages, max_broadcast_rows)
    return {
        "region": broadcast_if(region_dimension(geo), geo_small),
        "state": broadcast_if(state_dimension(geo), geo_small),
        "city": broadcast_if(city_dimension(geo), geo_small),
        "stage": broadcast_if(stage_dimension(stages), stage_small),
    }


def same_name_cities(geo: DataFrame) -> DataFrame:
    """City names held by two or more city codes, which name-keyed reports merge."""
    return (
        city_dimension(geo)
        .filter(F.col("city_name").isNotNull())
        .groupBy("city_name")
        .agg(F.array_sort(F.collect_set("city_id")).alias("city_ids"))
        .select("city_name", F.size("city_ids").cast("bigint").alias("city_count"), "city_ids")
        .filter(F.col("city_count") >= 2)
    )


REGION_DIMENSION_SQL = """
SELECT DISTINCT Cdigo_da_Regio AS region_id, Nome_da_Regio AS region_name
FROM geo_sheet
WHERE Cdigo_da_Regio NOT LIKE 'CO_%' AND Cdigo_da_Regio <> 'NaN'
"""

STATE_DIMENSION_SQL = """
SELECT DISTINCT Cdigo_da_UF AS state_id, Nome_da_UF AS state_name, Sigla_da_UF AS state_abrv
FROM geo_sheet
WHERE Cdigo_da_UF NOT LIKE 'CO_%' AND Cdigo_da_UF <> 'NaN'
"""

CITY_DIMENSION_SQL = """
SELECT DISTINCT Cdigo_do_Municpio AS city_id, Nome_do_Municpio AS city_name
FROM geo_sheet
WHERE Cdigo_do_Municpio NOT LIKE 'CO_%' AND Cdigo_do_Municpio <> 'NaN'
"""

STAGE_DIMENSION_SQL = """
SELECT DISTINCT Cdigo AS enrollment_stage_id, Nome_Etapa AS enrollment_stage_name
FROM stage_sheet
WHERE Cdigo <> 'NaN' AND Nome_Etapa <> 'NaN'
"""

SAME_NAME_CITIES_SQL = f"""
SELECT city_name, count(DISTINCT city_id) AS city_count, list_sort(list(DISTINCT city_id)) AS city_ids
FROM ({CITY_DIMENSION_SQL}) d
WHERE city_name IS NOT NULL
GROUP BY city_name
HAVING count(DISTINCT city_id) >= 2
"""

# The four dimensions as common table expressions, for SQL over the facts.
DIMENSIONS_CTE = f"""
region_dimension AS ({REGION_DIMENSION_SQL}),
state_dimension AS ({STATE_DIMENSION_SQL}),
city_dimension AS ({CITY_DIMENSION_SQL}),
stage_dimension AS ({STAGE_DIMENSION_SQL})
"""
