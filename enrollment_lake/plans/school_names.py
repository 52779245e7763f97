"""School names damaged by a wrong decoding, restored from undamaged spellings of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrollment_lake.plans.schema import SCHOOL_NAME_COLUMN
from enrollment_lake.sources.delimited import STAGE_EXTRACT_CSV_SQL

#: What a decoder puts in place of bytes it can't read.
DAMAGE = "\uFFFD"


def _outline(name: Column) -> Column:
    """``name`` with every non-ASCII character damaged."""
    return F.regexp_replace(name, r"[^\x00-\x7F]", DAMAGE)


def _damaged_at(name: Column, damage: Column) -> Column:
    """``name`` with damage wherever ``damage`` holds it."""
    pairs = F.zip_with(F.split(name, ""), F.split(damage, ""), lambda own, lost: F.when(lost == DAMAGE, lost).otherwise(own))
    return F.array_join(pairs, "")


def restored_names(names: DataFrame) -> DataFrame:
    """Each damaged name of the column ``name`` that just one undamaged name fits, with that name as ``restored``.

    Undamaged names are damaged in the ways in which names of the same outline are, and
    then compared for equality, so that names are never compared pair by pair.
    """
    distinct = names.where("name IS NOT NULL").select("name").distinct().withColumn("outline", _outline(F.col("name")))
    is_damaged = F.col("name").contains(DAMAGE)
    damaged = distinct.where(is_damaged)
    ways = damaged.select("outline", F.regexp_replace("name", f"[^{DAMAGE}]", " ").alias("damage")).distinct()
    fits = distinct.where(~is_damaged).join(ways, "outline").groupBy(_damaged_at(F.col("name"), F.col("damage")).alias("damaged"))
    only = fits.agg(F.min("name").alias("restored"), F.max("name").alias("_last")).where("restored = _last")
    return damaged.join(only, F.col("name") == F.col("damaged")).select("damaged", "restored")


def restore_school_names(rows: DataFrame, restored: DataFrame) -> DataFrame:
    """``rows`` with the names that ``restored`` knows put right, and whether that was done as ``name_restored``."""
    joined = rows.join(restored, F.col(SCHOOL_NAME_COLUMN) == F.col("damaged"), "left")
    name = F.coalesce("restored", SCHOOL_NAME_COLUMN).alias(SCHOOL_NAME_COLUMN)
    return joined.select(*(name if c == SCHOOL_NAME_COLUMN else c for c in rows.columns), F.col("restored").isNotNull().alias("name_restored"))


# Reference SQL (DuckDB dialect) over the raw extract lines.
RESTORE_DAMAGED_SCHOOL_NAMES_SQL = f"""
WITH staged AS ({STAGE_EXTRACT_CSV_SQL}),
names AS (SELECT DISTINCT {SCHOOL_NAME_COLUMN} AS name FROM staged),
fits AS (
    SELECT d.name AS damaged, min(u.name) AS restored
    FROM names d JOIN names u ON contains(d.name, '{DAMAGE}') AND NOT contains(u.name, '{DAMAGE}')
     AND regexp_full_match(u.name, '\\Q' || replace(d.name, '{DAMAGE}', '\\E[^\\x00-\\x7F]\\Q') || '\\E')
    GROUP BY 1 HAVING count(*) = 1
)
SELECT staged.* REPLACE (coalesce(restored, {SCHOOL_NAME_COLUMN}) AS {SCHOOL_NAME_COLUMN}), restored IS NOT NULL AS name_restored
FROM staged LEFT JOIN fits ON {SCHOOL_NAME_COLUMN} = damaged
"""
