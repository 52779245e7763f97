"""Grouping, ordering and top-k operators.

All aggregations here are algebraic or bounded, so Spark combines them
map-side before the shuffle: a key holding a third of the rows costs one
partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


#: Rows that one task should sort or keep in a table of groups.
TASK_ROWS = 250_000
#: With more partitions than this, a task sorts its rows in memory before it sends them.
UNSORTED_PARTITIONS = 200
#: Key buckets that are counted to find frequent keys.
KEY_BUCKETS = 1 << 20


def bounded_tasks(df: DataFrame, rows: int, task_rows: int = TASK_ROWS) -> int:
    """Over how many tasks the ``rows`` of a larger table are dealt, about ``task_rows`` each and never over four times that."""
    return max(min(rows // task_rows, UNSORTED_PARTITIONS), rows // (4 * task_rows), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def frequent_keys(df: DataFrame, keys: Sequence[str], task_rows: int = TASK_ROWS) -> Column | None:
    """Whether a row's key is too frequent for one task, with a few others that share its bucket; None if no key is."""
    bucket = F.pmod(F.xxhash64(*_cols(keys)), F.lit(KEY_BUCKETS))
    frequent = [r.bucket for r in df.groupBy(bucket.alias("bucket")).count().where(F.col("count") > task_rows).collect()]
    return bucket.isin(frequent) if frequent else None


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column, task_rows: int = TASK_ROWS, counted: DataFrame | None = None) -> DataFrame:
    """``df.groupBy(*keys).agg(*aggregates)`` for nearly as many groups as rows, in tasks of bounded size.

    Combining before the shuffle saves little there, yet every task would hold all rows of
    its file split. Larger tables are dealt by key first, over as many tasks as they need.
    Rows of frequent keys are dealt evenly instead and combined before their shuffle.
    If ``df`` takes long to work out, give the rows it was made from as ``counted``: with
    the same keys, each at least as often.
    """
    counted = df if counted is None else counted
    rows = counted.count()
    if rows <= 4 * task_rows:
        return df.groupBy(*keys).agg(*aggregates)
    tasks = bounded_tasks(df, rows, task_rows)
    frequent = frequent_keys(counted, keys, task_rows)
    if frequent is None:
        return df.repartition(tasks, *_cols(keys)).groupBy(*keys).agg(*aggregates)
    others = df.where(~frequent).repartition(tasks, *_cols(keys)).groupBy(*keys).agg(*aggregates)
    dealt = df.where(frequent).repartition(tasks, F.monotonically_increasing_id())
    return others.union(dealt.groupBy(*keys).agg(*aggregates))


def total_and_members(
    df: DataFrame, keys: Sequence[str], total: str, member: str, most: int, task_rows: int = TASK_ROWS, counted: DataFrame | None = None
) -> DataFrame:
    """Per combination of ``keys``, the sum of ``total`` and an array of up to ``most`` of its distinct ``member`` values.

    All rows of a combination meet in one task, so that one shuffle does. Those of a
    frequent combination only meet the ones from the same partition of ``df``; what was
    found in these parts is merged. ``counted`` is as in :func:`aggregate_by`.
    """
    counted = df if counted is None else counted
    rows = counted.count()
    tasks = bounded_tasks(df, rows, task_rows)
    frequent = frequent_keys(counted, keys, task_rows) if rows > task_rows else None
    together = list(keys)
    if frequent is not None:
        df, together = df.withColumn("_part", F.when(frequent, F.spark_partition_id())), [*keys, "_part"]
    place = F.dense_rank().over(Window.partitionBy(*together).orderBy(F.col(member).asc_nulls_last()))
    first = df.repartition(tasks, *_cols(together)).withColumn(member, F.when(place <= most, F.col(member)))
    found = first.groupBy(*together).agg(F.sum(total).alias(total), F.collect_set(member).alias(member))
    if frequent is None:
        return found
    merged = F.slice(F.array_distinct(F.flatten(F.collect_list(member))), 1, most)
    return found.groupBy(*keys).agg(F.sum(total).alias(total), merged.alias(member))


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate on all projected columns (NULL equals NULL)."""
    return df.select(*columns).distinct()


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Row count per key combination; NULL forms its own group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def sort_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending sort on several keys, NULLs last, strings by code point."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def top_k(df: DataFrame, measure: str, tie_break: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties by ``tie_break`` ascending, NULLs last.

    Planned as ``TakeOrderedAndProject``: each task keeps its own top ``k``,
    so no full sort or shuffle of the input happens.
    """
    order = [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in tie_break]
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    measure: str,
    tie_break: Sequence[str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Per group, the ``k`` rows with the largest ``measure``, numbered from 1.

    The rank filter lets Spark insert a partial group limit before the
    window's shuffle, so each task forwards at most ``k`` rows per group.
    """
    order = [F.col(measure).desc()] + [F.col(t).asc_nulls_last() for t in tie_break]
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; give ``order_by`` for a repeatable result."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column, NULL included, sorted with NULL last."""
    return sort_by(df.select(column).distinct(), [column])


def series_by_group(df: DataFrame, group: str, label: str, value: str, alias: str = "series") -> DataFrame:
    """Each group's ordered ``(label, value)`` series in one array column.

    Meant for report-sized inputs where a group holds a bounded number of
    labels (one chart's worth), not for raw fact rows.
    """
    return df.groupBy(group).agg(
        F.array_sort(F.collect_list(F.struct(F.col(label), F.col(value)))).alias(alias)
    )


def unpivot_columns(
    df: DataFrame,
    ids: Sequence[str],
    columns: Sequence[str],
    name_col: str,
    value_col: str,
) -> DataFrame:
    """One row per input row and listed column: ``ids``, the column's name and its value."""
    return df.unpivot(list(ids), list(columns), name_col, value_col)


def repeat_rows(df: DataFrame, times: str, block: int = 100_000) -> DataFrame:
    """Each row as often as its column ``times`` says, without that column.

    A row with a large number is dealt over all tasks in blocks before it is repeated.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = df.where(F.col(times) > 0).withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), F.col(times) - 1, F.lit(block).cast("long"))))
    size = F.least(F.lit(block).cast("long"), F.col(times) - F.col("_start"))
    return blocks.repartition(tasks).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size))).drop(times, "_start", "_copy")


def discrete_quantile_by_group(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    q: float,
    alias: str,
) -> DataFrame:
    """Exact discrete quantile per group: the value at position ``ceil(q * n)`` in ascending order.

    Works on a histogram (one row per group and distinct value), so the
    window sees at most the number of distinct values per group, however
    many rows a group holds. Groups without a non-NULL value are absent.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*_cols(groups))
    running = by_group.orderBy(F.col(value)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_cum", F.sum("_n").over(running)).withColumn("_total", F.sum("_n").over(by_group))
    position = F.greatest(F.ceil(F.col("_total") * F.lit(q)), F.lit(1))
    return hist.filter(F.col("_cum") >= position).groupBy(*groups).agg(F.min(value).alias(alias))
