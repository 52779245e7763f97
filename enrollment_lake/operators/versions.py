"""Choosing, merging and comparing versions of keyed rows.

Picking the latest (or earliest) row per key is an aggregation of a packed
struct ordered by the tie-break columns first. Unlike a window per key, the
aggregation combines the rows of a frequent key before their shuffle: a key carried
by a third of all rows reaches the final task as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from enrollment_lake.operators.summaries import aggregate_by

_PACKED = "_version"


def _packed(df: DataFrame, key: str, order_cols: Sequence[str]) -> Column:
    rest = [c for c in df.columns if c != key and c not in order_cols]
    return F.struct(*[F.col(c) for c in [*order_cols, *rest]])


def _unpack(grouped: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    return grouped.select(*[F.col(key) if c == key else F.col(f"{_PACKED}.{c}").alias(c) for c in columns])


def latest_by_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the greatest by ``order_cols`` (then by the other columns).

    Exact repeats collapse; all columns are copied unchanged, in input order.
    """
    out = aggregate_by(df, [key], F.max(_packed(df, key, order_cols)).alias(_PACKED))
    return _unpack(out, df.columns, key)


def earliest_by_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """One row per ``key``: the smallest by ``order_cols`` (then by the other columns)."""
    out = aggregate_by(df, [key], F.min(_packed(df, key, order_cols)).alias(_PACKED))
    return _unpack(out, df.columns, key)


def merge_by_key(target: DataFrame, updates: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``key``.

    For a key with update rows, its latest update replaces the target row or
    is inserted; other target rows stay. ``target`` holds one row per key.
    Merging the same updates again gives the same table.
    """
    priority = "_from_updates"
    both = target.select(*target.columns, F.lit(0).alias(priority)).unionByName(
        updates.select(*target.columns, F.lit(1).alias(priority))
    )
    merged = latest_by_key(both, key, [priority, *order_cols])
    return merged.select(*target.columns)


def column_changes(
    df: DataFrame,
    key: str,
    is_update: Column,
    order_cols: Sequence[str],
    compare: Sequence[str],
) -> DataFrame:
    """Per key having both, compare its latest base row with its latest update row.

    One row per differing column: ``key``, ``column_name``, ``old_value``,
    ``new_value``. NULL differs from a value and equals NULL.
    """
    packed = F.struct(*[F.col(c) for c in [*order_cols, *compare]])
    pairs = (
        df.groupBy(key)
        .agg(F.max(F.when(~is_update, packed)).alias("_old"), F.max(F.when(is_update, packed)).alias("_new"))
        .filter(F.col("_old").isNotNull() & F.col("_new").isNotNull())
    )
    cells = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_old.{c}").cast("string").alias("old_value"),
                    F.col(f"_new.{c}").cast("string").alias("new_value"),
                )
                for c in compare
            ]
        )
    )
    return (
        pairs.select(F.col(key), cells.alias("_cell"))
        .select(key, "_cell.column_name", "_cell.old_value", "_cell.new_value")
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def validity_intervals(versions: DataFrame, key: str, order_cols: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add ``valid_to`` (the next version's time, NULL for the last) and ``is_current``.

    ``versions`` holds distinct versions; each key's versions are ordered by
    ``order_cols`` (the first is the version's time), then by the remaining
    columns so that the order is total.

    A window per key would put all versions of one key in one task. Instead
    the versions are range-partitioned by the total order, so a key with very
    many versions spans several partitions; the next version is found within
    each (partition, key), and the last row of a key in a partition takes its
    successor from the first row of the next non-empty partition. That table
    has one row per partition, so broadcasting it is bounded by the partition
    count.
    """
    spark = versions.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    time_col = order_cols[0]
    rest = [c for c in versions.columns if c != key and c not in order_cols]
    order = [*order_cols, *rest]
    ranged = versions.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in [key, *order]]).withColumn(
        "_pid", F.spark_partition_id()
    )
    # Both branches below must see the same partition numbers, so they read one stored copy.
    ranged = ranged.checkpoint()
    within = Window.partitionBy("_pid", key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    local = ranged.withColumn("_next", F.lead(time_col).over(within)).withColumn(
        "_last_here", F.lead(F.lit(1)).over(within).isNull()
    )
    firsts = ranged.groupBy("_pid").agg(F.min(F.struct(*[F.col(c) for c in [key, *order]])).alias("_first"))
    previous = Window.orderBy("_pid")
    boundaries = F.broadcast(
        firsts.select(
            F.lag("_pid").over(previous).alias("_before"),
            F.col(f"_first.{key}").alias("_first_key"),
            F.col(f"_first.{time_col}").alias("_first_time"),
        ).filter(F.col("_before").isNotNull())
    )
    joined = local.join(
        boundaries,
        F.col("_last_here") & (local["_pid"] == boundaries["_before"]) & (local[key] == boundaries["_first_key"]),
        "left",
    )
    valid_to = F.when(F.col("_last_here"), F.col("_first_time")).otherwise(F.col("_next"))
    is_current = F.col("_last_here") & F.col("_first_key").isNull()
    return joined.select(*versions.columns, valid_to.alias("valid_to"), is_current.alias("is_current"))
