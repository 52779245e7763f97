"""Discovery of columns that determine others, with the number of rows that break each dependency."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrollment_lake.operators.summaries import TASK_ROWS, bounded_tasks, frequent_keys
from enrollment_lake.plans.schema import CITY_COLUMNS, ENROLLMENT_ROWS, EXTRACT_COLUMNS, GEO_SHEET, REGION_COLUMNS, STAGE_COLUMNS, STAGE_SHEET, STATE_COLUMNS


#: Rows by which columns are told to be wide or narrow. That decides only how they are counted.
JUDGED_ROWS = 500_000

_PAIR_COUNTS = "a int, b int, x string, y string, n long"
_VALUE_COUNTS = "determinant int, dependent int, x string, n long, kept long, found long"


def _encoded(batch: pa.RecordBatch) -> pa.Table:
    """The batch with short numbers in place of repeated values."""
    return pa.table([c.dictionary_encode() for c in batch.columns], names=batch.schema.names)


def _numbered(encoded: list[pa.Table]) -> dict[int, tuple[np.ndarray, pa.Array]]:
    """For each column, named by its place, the numbers of its rows' values and these values, with NULL as the last one."""
    table, columns = pa.concat_tables(encoded).unify_dictionaries(), {}
    for name, column in zip(table.column_names, table.columns):
        values = column.chunk(0).dictionary
        numbers = np.concatenate([chunk.indices.fill_null(len(values)).to_numpy() for chunk in column.chunks])
        columns[int(name)] = numbers, pa.concat_arrays([values, pa.nulls(1, values.type)])
    return columns


def _count_pairs(one: tuple[np.ndarray, pa.Array], other: tuple[np.ndarray, pa.Array]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of value numbers that occur in two columns, and how often each does."""
    (x, xs), (y, ys) = one, other
    pair = x.astype(np.int64) * len(ys) + y
    if len(xs) * len(ys) <= 4 * len(pair):
        counts = np.bincount(pair)
        pair = np.flatnonzero(counts)
        counts = counts[pair]
    else:
        pair, counts = np.unique(pair, return_counts=True)
    return pair // len(ys), pair % len(ys), counts


def _pair_counts(pairs: Sequence[tuple[int, int]], chunk_rows: int = 4 * TASK_ROWS):
    """Counts every combination of the values of two columns, for some rows at a time."""

    def count(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        columns = _numbered(held)
        for a, b in pairs:
            x, y, n = _count_pairs(columns[a], columns[b])
            same = lambda k: pa.array(np.full(len(n), k, np.int32))
            yield pa.record_batch([same(a), same(b), columns[a][1].take(pa.array(x)), columns[b][1].take(pa.array(y)), pa.array(n)], names=["a", "b", "x", "y", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            held.append(_encoded(batch))
            if sum(b.num_rows for b in held) >= chunk_rows:
                yield from count(held)
                held = []
        if any(b.num_rows for b in held):
            yield from count(held)

    return run


def _value_counts(wide: int, others: Sequence[int], narrow: Sequence[int]):
    """Sums up what the wide column determines, in a task that has all rows of each of its values.

    As dependent of a narrow column, it gives for each value of that column the rows of
    its most frequent partner here; the values' rows of all tasks still have to be combined.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [_encoded(batch) for batch in batches if batch.num_rows]
        if not held:
            return
        columns = _numbered(held)
        totals = lambda k: np.bincount(columns[k][0], minlength=len(columns[k][1]))
        sums, rows = [], int(totals(wide)[:-1].sum())
        for k in others:
            x, y, n = _count_pairs(columns[wide], columns[k])
            kept = np.zeros(len(columns[wide][1]), np.int64)
            np.maximum.at(kept, x, n)
            sums.append((wide, k, None, rows, int(kept[:-1].sum()), len(kept) - 1))
            if k in narrow:
                kept = np.zeros(len(columns[k][1]), np.int64)
                np.maximum.at(kept, y, n)
                sums.extend((k, wide, value, total, most, None) for value, total, most in zip(columns[k][1].to_pylist(), totals(k).tolist(), kept.tolist()) if total)
        types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*sums), types)], names=["determinant", "dependent", "x", "n", "kept", "found"])

    return run


def table_dependencies(table: DataFrame, judged_rows: int = JUDGED_ROWS, task_rows: int = TASK_ROWS) -> DataFrame:
    """``determinant``, ``dependent``, ``rows``, ``determinant_values`` and ``exceptions`` for every ordered pair of columns.

    ``rows`` are those with a determinant. Each determinant value keeps the rows of its
    most frequent dependent value, NULL included; the others are exceptions.

    Two narrow columns have few combinations of values: each task counts those of its
    rows, and equal ones are combined. A wide column, such as an id, has nearly as many as
    rows, so larger tables are dealt by its value and every task sums up the values it has.
    Rows of values too frequent for one task are counted as those of narrow columns are.
    """
    names = table.columns
    if len(names) < 2:
        raise ValueError("a dependency needs two columns")
    text = table.select(*(F.col(f"`{c}`").cast("string").alias(str(k)) for k, c in enumerate(names)))
    rows = text.count()
    some = text.sample(min(1.0, judged_rows / max(rows, 1)), seed=1)
    judged, *distinct = some.agg(F.count("*"), *(F.approx_count_distinct(c) for c in text.columns)).first()
    wide = [k for k, n in enumerate(distinct) if rows > task_rows and n > judged / 2]
    narrow = [k for k in range(len(names)) if k not in wide]

    counted = [text.select(*map(str, narrow)).mapInArrow(_pair_counts(list(combinations(narrow, 2))), _PAIR_COUNTS)] if len(narrow) > 1 else []
    summed = []
    for k in wide:
        others, dealt, frequent = [c for c in range(len(names)) if c != k], text, frequent_keys(text, [str(k)], task_rows)
        if frequent is not None:
            counted.append(text.where(frequent).mapInArrow(_pair_counts([(k, c) for c in others]), _PAIR_COUNTS))
            dealt = text.where(~frequent)
        summed.append(dealt.repartition(bounded_tasks(text, rows, task_rows), str(k)).mapInArrow(_value_counts(k, others, narrow), _VALUE_COUNTS))

    if counted:
        counts = reduce(DataFrame.union, counted).groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n"))
        way = lambda determinant, dependent, value: F.struct(F.col(determinant).alias("determinant"), F.col(dependent).alias("dependent"), F.col(value).alias("x"))
        # What a wide column determines is found where that column is dealt.
        ways = F.when(F.col("b").isin(wide), F.array(way("a", "b", "x"))).otherwise(F.array(way("a", "b", "x"), way("b", "a", "y")))
        summed.append(counts.select(F.explode(ways).alias("p"), "n").select("p.*", "n", F.col("n").alias("kept"), F.lit(None).cast("long").alias("found")))
    whole = F.col("found").isNotNull()
    values = reduce(DataFrame.union, summed).groupBy("determinant", "dependent", "x", whole.alias("whole")).agg(
        F.sum("n").alias("n"), F.max("kept").alias("most"), F.sum("kept").alias("kept"), F.sum("found").alias("found")
    )
    known = F.col("whole") | F.col("x").isNotNull()
    kept = F.when(F.col("whole"), F.col("kept")).otherwise(F.col("most"))
    name = lambda c: F.element_at(F.array(*map(F.lit, names)), F.col(c) + 1).alias(c)
    return values.groupBy("determinant", "dependent").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("rows"),
        F.sum(F.when(F.col("whole"), F.col("found")).otherwise(known.cast("long"))).alias("determinant_values"),
        F.sum(F.when(known, F.col("n") - kept).otherwise(0)).alias("exceptions"),
    ).select(name("determinant"), name("dependent"), "rows", "determinant_values", "exceptions")


def column_dependencies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """The dependencies within each of the named tables, with ``table_name`` first; an empty table has none."""
    found = [table_dependencies(table).select(F.lit(name).alias("table_name"), "*") for name, table in tables.items()]
    return reduce(DataFrame.union, found)


def dependencies_sql(tables: Mapping[str, list[str]]) -> str:
    """Reference SQL (DuckDB dialect) for the given columns of each table."""
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{x}' AS determinant, '{y}' AS dependent, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
        count(*) AS determinant_values, CAST(coalesce(sum(n - kept), 0) AS BIGINT) AS exceptions
        FROM (SELECT x, sum(n) AS n, max(n) AS kept FROM (SELECT {x} AS x, {y} AS y, count(*) AS n FROM {table} WHERE {x} IS NOT NULL GROUP BY ALL) c GROUP BY x) v"""
        for table, columns in tables.items()
        for x in columns
        for y in columns
        if x != y
    )


COLUMN_DEPENDENCIES_SQL = dependencies_sql(
    {ENROLLMENT_ROWS: EXTRACT_COLUMNS, GEO_SHEET: [*REGION_COLUMNS, *STATE_COLUMNS, *CITY_COLUMNS], STAGE_SHEET: list(STAGE_COLUMNS)}
)
