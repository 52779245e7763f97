"""Delimited extract members of ZIP archives, staged one task per member.

A compressed member cannot be split, and an archive can be larger than one
task should read into memory. So the job only lists members first (reading
each archive's central directory), then extracts every selected member in
its own task, streaming it to a raw folder that all executors share. Each
extraction writes to a temporary name and renames it into place, so a retried
task never leaves a half-written file behind. The extracted files are then
read by Spark's text source in ordinary splits and parsed by their own
headers, exactly as raw extract lines are.

Members are selected by a name suffix; a member whose path would leave its
target folder (``../x``, absolute paths) is never extracted.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zipfile
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrollment_lake.functions.names import clean_name, clean_name_column
from enrollment_lake.plans.schema import EXTRACT_COLUMNS
from enrollment_lake.sources import delimited

_CHUNK = 1 << 20


def _open_fs(uri: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(uri)


def safe_member_path(name: str) -> str | None:
    """The member's path inside its target folder, or None when it would leave it."""
    if name.endswith("/") or name.startswith("/") or "\\" in name:
        return None
    norm = posixpath.normpath(name)
    if norm == ".." or norm.startswith("../") or norm.startswith("/"):
        return None
    return norm


def _list_members(suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for archive in pdf["path"]:
                filesystem, path = _open_fs(archive)
                with filesystem.open_input_file(path) as fh, zipfile.ZipFile(fh) as zf:
                    for info in zf.infolist():
                        safe = safe_member_path(info.filename)
                        if info.is_dir() or safe is None or not info.filename.endswith(suffix):
                            continue
                        out.append({"archive": archive, "member": info.filename, "size": info.file_size})
            yield pd.DataFrame(out, columns=["archive", "member", "size"])

    return run


def list_archive_members(spark: SparkSession, path: str | list[str], suffix: str = ".CSV") -> DataFrame:
    """``(archive, member, size)`` of every selected member; only central directories are read."""
    archives = spark.read.format("binaryFile").load(path).select("path")
    return archives.mapInPandas(_list_members(suffix), "archive string, member string, size long")


def _target_name(archive: str, member: str) -> tuple[str, str]:
    stem = posixpath.basename(archive).rsplit(".", 1)[0]
    folder = f"{clean_name(stem) or 'archive'}-{hashlib.sha1(archive.encode()).hexdigest()[:8]}"
    file = f"{hashlib.sha1(member.encode()).hexdigest()[:8]}-{posixpath.basename(member)}"
    return folder, file


def _extract(raw_dir: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out_fs, out_root = _open_fs(raw_dir)
        for pdf in batches:
            out = []
            for archive, member in zip(pdf["archive"], pdf["member"]):
                folder, file = _target_name(archive, member)
                final = f"{out_root.rstrip('/')}/{folder}/{file}"
                temporary = f"{final}.tmp-{uuid.uuid4().hex}"
                out_fs.create_dir(f"{out_root.rstrip('/')}/{folder}", recursive=True)
                in_fs, in_path = _open_fs(archive)
                head = b""
                with in_fs.open_input_file(in_path) as fh, zipfile.ZipFile(fh) as zf:
                    with zf.open(member) as src, out_fs.open_output_stream(temporary) as dst:
                        while True:
                            chunk = src.read(_CHUNK)
                            if not chunk:
                                break
                            if b"\n" not in head:
                                head += chunk
                            dst.write(chunk)
                out_fs.move(temporary, final)
                header = head.split(b"\n", 1)[0].decode("utf-8", errors="replace")
                out.append(
                    {
                        "_file": f"{folder}/{file}",
                        "source_file": posixpath.basename(member),
                        "header_line": header,
                        "extracted": final,
                    }
                )
            yield pd.DataFrame(out, columns=["_file", "source_file", "header_line", "extracted"])

    return run


def extract_members(spark: SparkSession, members: DataFrame, raw_dir: str) -> DataFrame:
    """Extract each member to ``raw_dir`` in its own task; one row per extracted file.

    The member list is small (one row per member), so it is numbered, stored and
    range-partitioned into one partition per member.
    """
    numbered = members.withColumn("_i", F.row_number().over(Window.orderBy("archive", "member"))).checkpoint()
    count = numbered.count()
    if count == 0:
        return spark.createDataFrame([], "_file string, source_file string, header_line string, extracted string")
    spread = numbered.repartitionByRange(count, "_i").select("archive", "member")
    return spread.mapInPandas(_extract(raw_dir), "_file string, source_file string, header_line string, extracted string")


def stage_archive_members(
    spark: SparkSession,
    path: str | list[str],
    raw_dir: str,
    columns: Sequence[str] = EXTRACT_COLUMNS,
    suffix: str = ".CSV",
) -> DataFrame:
    """Stage the delimited members of the archives at ``path``: ``columns`` plus ``source_file``.

    ``raw_dir`` must be a folder every executor can write and read.
    """
    # Checkpointing runs the extraction exactly once and keeps its small result
    # (one row per member) safe from executor loss for the parse that follows.
    extracted = extract_members(spark, list_archive_members(spark, path, suffix), raw_dir).checkpoint(eager=True)
    files = [r.extracted for r in extracted.select("extracted").collect()]
    if not files:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in [*columns, "source_file"]))
    headers = extracted.select(
        "_file",
        "source_file",
        delimited.header_text("header_line").alias("_header"),
        F.transform(delimited.split_header(delimited.header_text("header_line")), clean_name_column).alias("_names"),
    )
    lines = delimited.read_file_lines(spark, files).select(
        F.regexp_extract("file_path", r"([^/]+/[^/]+)$", 1).alias("_key"), "line"
    )
    return delimited.parse_lines(
        lines, headers, "_key", "line", columns, keep=["source_file"],
        small_headers=len(files) <= delimited.HEADER_BROADCAST_LIMIT,
    )
