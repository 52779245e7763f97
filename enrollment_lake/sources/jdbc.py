"""The warehouse: publishing lake tables over JDBC and reading query results back.

A load drops, recreates and fills the warehouse table (Spark's ``overwrite``
save mode), one connection per partition. It is not atomic: readers of the
warehouse can see the table missing or partly filled while a load runs.
Reads can be parallel: give a numeric ``partition_column`` with bounds, or
push a whole query down with :func:`scan_jdbc_query`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Warehouse:
    """Connection settings of a JDBC warehouse; ``driver`` names the JDBC driver class."""

    url: str
    user: str
    password: str = field(repr=False)
    driver: str = "org.postgresql.Driver"

    def properties(self) -> dict[str, str]:
        return {"user": self.user, "password": self.password, "driver": self.driver}


# Session options naming the warehouse, e.g. set with --conf on spark-submit.
WAREHOUSE_OPTION_PREFIX = "enrollment_lake.warehouse."


def warehouse_from_session(spark: SparkSession) -> Warehouse | None:
    """The warehouse named by ``enrollment_lake.warehouse.{url,user,password,driver}``, if any."""
    url = spark.conf.get(f"{WAREHOUSE_OPTION_PREFIX}url", None)
    if not url:
        return None
    return Warehouse(
        url=url,
        user=spark.conf.get(f"{WAREHOUSE_OPTION_PREFIX}user", "") or "",
        password=spark.conf.get(f"{WAREHOUSE_OPTION_PREFIX}password", "") or "",
        driver=spark.conf.get(f"{WAREHOUSE_OPTION_PREFIX}driver", None) or "org.postgresql.Driver",
    )


def require_warehouse(spark: SparkSession) -> Warehouse:
    """The warehouse named by the session options; raises when none is set."""
    warehouse = warehouse_from_session(spark)
    if warehouse is None:
        raise RuntimeError(f"no warehouse configured: set {WAREHOUSE_OPTION_PREFIX}url (and user, password, driver)")
    return warehouse


def sink_jdbc(
    df: DataFrame,
    warehouse: Warehouse,
    table: str,
    num_partitions: int | None = None,
    batch_size: int = 10_000,
) -> None:
    """Drop, recreate and fill ``table``; ``num_partitions`` caps concurrent connections."""
    writer = df.write.mode("overwrite").option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(warehouse.url, table, properties=warehouse.properties())


def scan_jdbc_table(
    spark: SparkSession,
    warehouse: Warehouse,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a warehouse table, in parallel ranges of ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", warehouse.url).option("dbtable", table)
    for key, value in warehouse.properties().items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def scan_jdbc_query(spark: SparkSession, warehouse: Warehouse, query: str) -> DataFrame:
    """The result of ``query`` run inside the warehouse, as a DataFrame."""
    reader = spark.read.format("jdbc").option("url", warehouse.url).option("query", query)
    for key, value in warehouse.properties().items():
        reader = reader.option(key, value)
    return reader.load()


def changed_keys(new: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Keys whose multiset of rows differs between ``new`` and ``current`` (added, changed or gone).

    Both differences are whole-row multiset differences, computed by
    aggregation, so no key's rows need to meet in one task.
    """
    added = new.exceptAll(current).select(key)
    removed = current.exceptAll(new).select(key)
    return added.unionByName(removed).distinct()


def changed_rows(new: DataFrame, current: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The keys to replace and the new rows of those keys."""
    keys = changed_keys(new, current, key)
    return keys, new.join(keys, key, "left_semi")


def execute_in_warehouse(spark: SparkSession, warehouse: Warehouse, statement: str) -> None:
    """Run ``statement`` inside the warehouse once, on one connection, as a session-start statement."""
    reader = (
        spark.read.format("jdbc")
        .option("url", warehouse.url)
        .option("query", "SELECT 1 AS done")
        .option("sessionInitStatement", statement)
    )
    for option, value in warehouse.properties().items():
        reader = reader.option(option, value)
    reader.load().collect()


def upsert_jdbc(
    spark: SparkSession,
    new: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: str,
    num_partitions: int | None = None,
) -> None:
    """Replace, inside the warehouse, only the rows of keys whose rows changed.

    The current table is read in parallel, the changed keys and their new
    rows are staged as ``<table>_changed_keys`` and ``<table>_changed_rows``,
    and one transaction deletes the old rows of those keys and inserts the
    new ones, so readers see either the old or the new rows of a key.
    """
    current = scan_jdbc_table(spark, warehouse, table).select(*new.columns)
    keys, rows = changed_rows(new, current, key)
    sink_jdbc(keys, warehouse, f"{table}_changed_keys", num_partitions)
    sink_jdbc(rows, warehouse, f"{table}_changed_rows", num_partitions)
    execute_in_warehouse(
        spark,
        warehouse,
        f"BEGIN; DELETE FROM {table} WHERE {key} IN (SELECT {key} FROM {table}_changed_keys); "
        f"INSERT INTO {table} SELECT * FROM {table}_changed_rows; COMMIT",
    )


def publish_table(spark: SparkSession, source_path: str, warehouse: Warehouse, table: str = "censo") -> DataFrame:
    """Copy a lake table unchanged into the warehouse and return the warehouse copy."""
    sink_jdbc(spark.read.parquet(source_path), warehouse, table)
    return scan_jdbc_table(spark, warehouse, table)


# The ethnicity-by-state report as it runs inside the warehouse over the published table.
WAREHOUSE_ETHNICITY_BY_STATE_SQL = """
SELECT state_abrv AS state, student_ethnicity, count(1) AS student_count
FROM censo
WHERE student_ethnicity <> 'Não declarada'
GROUP BY state_abrv, student_ethnicity
ORDER BY state_abrv ASC NULLS LAST, student_ethnicity ASC
"""


def warehouse_report(spark: SparkSession, warehouse: Warehouse, query: str = WAREHOUSE_ETHNICITY_BY_STATE_SQL) -> DataFrame:
    """Run a report inside the warehouse and read its rows back."""
    return scan_jdbc_query(spark, warehouse, query)
