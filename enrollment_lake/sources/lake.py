"""Lake tables: Parquet scans and sinks, and where jobs keep their outputs.

A lake table is a directory of Parquet files addressed by path. Writers use
Spark's commit protocol, so a table is complete once its ``_SUCCESS`` marker
exists; :func:`scan_committed` refuses a table without one, which keeps the
leftovers of a stopped write from ever being read as data. A table that is replaced
again and again keeps its last complete copy readable until the next one is complete
(:func:`replace_table`).

Jobs that must write (curation, staging, merges, streams) put their tables
below the folder the cluster names in ``spark.checkpoint.dir``: it is the
folder every executor shares and survives executor loss. Nothing is written
to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

LAKE_FOLDER = "enrollment_lake"
VERSION_PREFIX = "version-"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set: name a folder that every executor shares "
        "(HDFS, object store or a common mount) before running jobs that write tables"
    )


def job_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable output folder for ``job``; one per input lake when ``source`` is given."""
    path = f"{shared_dir(spark)}/{LAKE_FOLDER}/{job}"
    if source is not None:
        digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
        path = f"{path}/{digest}"
    return path


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused output folder for one run of ``job``."""
    return f"{job_dir(spark, job)}/run-{uuid.uuid4().hex[:16]}"


def table_path(base: str, name: str) -> str:
    """Path of lake table ``name`` under ``base``; a ``.parquet`` suffix is added."""
    base = base.rstrip("/")
    return f"{base}/{name}" if name.endswith(".parquet") else f"{base}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read one lake table; filters and projections are pushed into the scan."""
    return spark.read.parquet(path)


def scan_table_set(spark: SparkSession, base: str, names: Iterable[str]) -> dict[str, DataFrame]:
    """Open several lake tables under ``base``, keyed by name."""
    return {name: scan_parquet(spark, table_path(base, name)) for name in names}


def sink_parquet_overwrite(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole lake table.

    Spark removes the previous copy before committing the new one, so readers
    never see rows of two writes mixed; a write that stops part-way leaves no
    ``_SUCCESS`` marker and :func:`scan_committed` will not read it.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def sink_parquet_create(df: DataFrame, path: str) -> None:
    """Write a lake table that must not exist yet; a second attempt raises and changes nothing."""
    df.write.mode("errorifexists").parquet(path)


def _version_numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, path = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(name.removeprefix(VERSION_PREFIX)) for name in names if name.startswith(VERSION_PREFIX))


def write_version(df: DataFrame, folder: str) -> str:
    """Write ``df`` as the next version of the table in ``folder`` and return that version's path.

    Earlier versions stay as they are, so ``df`` may read from them, and a write
    that stops part-way leaves the last complete one current.
    """
    number = max(_version_numbers(df.sparkSession, folder), default=0) + 1
    path = f"{folder.rstrip('/')}/{VERSION_PREFIX}{number}"
    sink_parquet_create(df, path)
    return path


def complete_versions(spark: SparkSession, folder: str) -> list[str]:
    """Paths of all completely written versions of the table in ``folder``, the oldest first."""
    paths = [f"{folder.rstrip('/')}/{VERSION_PREFIX}{number}" for number in _version_numbers(spark, folder)]
    return [path for path in paths if is_committed(spark, path)]


def scan_latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last completely written version of the table in ``folder``."""
    for number in reversed(_version_numbers(spark, folder)):
        path = f"{folder.rstrip('/')}/{VERSION_PREFIX}{number}"
        if is_committed(spark, path):
            return spark.read.parquet(path)
    raise RuntimeError(f"table {folder} has no completed version; rerun the job that produces it")


# A replaceable table has two places for its copies. Empty marker files, numbered upwards,
# tell which of them readers use.
COPIES = ("copy-a", "copy-b")
CURRENT_PREFIX = "current-"

# Copies written by this process; no others are ever removed.
_OWN_COPIES: set[str] = set()


def _current(spark: SparkSession, folder: str) -> tuple[int, str | None]:
    """Number of the last switch of the table in ``folder`` and the copy it made current."""
    fs, path = _hadoop_path(spark, folder)
    names = [status.getPath().getName() for status in fs.listStatus(path)] if fs.exists(path) else []
    marks = [name.removeprefix(CURRENT_PREFIX).split("-", 1) for name in names if name.startswith(CURRENT_PREFIX)]
    return max(((int(number), copy) for number, copy in marks), default=(0, None))


def current_copy(spark: SparkSession, folder: str) -> str:
    """Path of the complete copy that readers of the table in ``folder`` use."""
    _, copy = _current(spark, folder)
    if copy is None:
        raise RuntimeError(f"table {folder} has no completed write; rerun the job that produces it")
    return f"{folder.rstrip('/')}/{copy}"


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the last complete copy of the table in ``folder``."""
    return spark.read.parquet(current_copy(spark, folder))


def has_previous_copy(spark: SparkSession, folder: str) -> bool:
    """Whether the copy that the current one replaced still exists, complete or not."""
    current = current_copy(spark, folder)
    return any(path_exists(spark, path) for path in (f"{folder.rstrip('/')}/{copy}" for copy in COPIES) if path != current)


def replace_table(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Replace the table in ``folder`` as a whole, once ``df`` is completely written.

    ``df`` may read the table itself. Until the new copy is complete, and for good if
    its write fails, readers find the old one. The copy that was replaced is removed if
    this process wrote it; one of an earlier process is overwritten by the next
    replacement, so there are never more than two. One writer at a time: a second one
    that finishes meanwhile raises.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    number, old = _current(spark, folder)
    copy = COPIES[1] if old == COPIES[0] else COPIES[0]
    target = f"{folder}/{copy}"
    if not path_exists(spark, target):
        _OWN_COPIES.add(target)
    try:
        sink_parquet_overwrite(df, target, partition_by)
    except Exception:
        _remove_own_copy(spark, target)
        raise
    _OWN_COPIES.add(target)
    fs, mark = _hadoop_path(spark, f"{folder}/{CURRENT_PREFIX}{number + 1:010d}-{copy}")
    if not fs.createNewFile(mark):
        raise RuntimeError(f"table {folder} was replaced by another writer meanwhile")
    if old is not None:
        _remove_own_copy(spark, f"{folder}/{old}")


def drop_working_table(spark: SparkSession, folder: str) -> None:
    """Remove the copies of a table in ``folder`` that this process wrote, such as an intermediate result."""
    for copy in COPIES:
        _remove_own_copy(spark, f"{folder.rstrip('/')}/{copy}")


def _remove_own_copy(spark: SparkSession, path: str) -> None:
    if path in _OWN_COPIES:
        fs, hadoop_path = _hadoop_path(spark, path)
        fs.delete(hadoop_path, True)
        _OWN_COPIES.discard(path)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system.

    Uses the cluster's Hadoop file system configuration; a client without a
    JVM gateway falls back to Arrow's file systems.
    """
    try:
        fs, hadoop_path = _hadoop_path(spark, path)
    except AttributeError:
        from pyarrow import fs as arrow_fs

        filesystem, local = arrow_fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else f"file://{path}")
        return filesystem.get_file_info(local).type != arrow_fs.FileType.NotFound
    return bool(fs.exists(hadoop_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables written by Spark are, rather than a single file."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.getFileStatus(hadoop_path).isDirectory())


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` was completely written."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def scan_committed(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake table only if its last write completed."""
    if not is_committed(spark, path):
        raise RuntimeError(f"table {path} has no completed write; rerun the job that produces it")
    return spark.read.parquet(path)
