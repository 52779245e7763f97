"""Erasure of students from every layer of the lake, with an account of what was removed.

The same student is found in the raw extract lines, in the rows staged from them and in
the curated table. An erasure works layer by layer: it first stores the layer's account,
then replaces each of its tables by a copy without the listed students. Rows without an
id, header lines and repeated rows stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollment_lake.operators.joins import broadcast_if, stored_table_fits
from enrollment_lake.sources.delimited import with_line_value
from enrollment_lake.sources.lake import complete_versions, has_previous_copy, read_table, replace_table, scan_latest_version, write_version

STUDENT = "_student_id"
LISTED = "_listed_id"


@dataclass(frozen=True)
class LakeTable:
    """A replaceable table: its layer, its folder, how each row's student is found, and the column naming its file."""

    layer: str
    folder: str
    with_student: Callable[[DataFrame], DataFrame]
    file_column: str | None = None


def raw_lines(folder: str) -> LakeTable:
    """A table of raw extract lines; a line's student is the one that staging reads from it."""
    return LakeTable("raw", folder, lambda lines: with_line_value(lines, "ID_ALUNO", STUDENT), "file_name")


def staged_table(folder: str, file_column: str) -> LakeTable:
    """A table of staged enrollment rows."""
    return LakeTable("staged", folder, lambda rows: rows.withColumn(STUDENT, F.col("ID_ALUNO")), file_column)


def curated_table(folder: str) -> LakeTable:
    """The curated table, whose rows no longer name their file."""
    return LakeTable("curated", folder, lambda rows: rows.withColumn(STUDENT, F.col("student_id")))


def _marked(spark: SparkSession, table: LakeTable, students: DataFrame) -> DataFrame:
    """The table's rows with the listed student they belong to (NULL: none)."""
    rows = table.with_student(read_table(spark, table.folder))
    same = (F.col(STUDENT) == F.col(LISTED)) & F.col(STUDENT).isNotNull()
    return rows.join(students, same, "left").drop(STUDENT)


def _stored_once(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as first stored in ``folder``; later calls read that back."""
    if not complete_versions(df.sparkSession, folder):
        write_version(df, folder)
    return scan_latest_version(df.sparkSession, folder)


def _account(tables: Sequence[tuple[LakeTable, DataFrame]]) -> DataFrame:
    """Per layer and file of tables with marked rows: listed students found, their rows, and all other rows."""
    found = [
        rows.select(F.lit(t.layer).alias("layer"), (F.col(t.file_column) if t.file_column else F.lit(None)).cast("string").alias("file"), LISTED)
        for t, rows in tables
    ]
    removed = F.count(LISTED)
    return reduce(DataFrame.union, found).groupBy("layer", "file").agg(
        F.count_distinct(LISTED).alias("students"), removed.alias("removed_rows"), (F.count(F.lit(1)) - removed).alias("kept_rows")
    )


def erase_students(spark: SparkSession, tables: Sequence[LakeTable], students: DataFrame, run: str) -> DataFrame:
    """Remove every row of the listed ``students`` (``student_id``) from ``tables`` and return the account.

    The account has one row per layer and file, untouched files included. ``run`` is
    a folder for this erasure alone, which keeps the list and the accounts. An erasure that
    stopped part-way is completed by calling it again with the same folder: the first
    list counts, and the account covers both calls. A later erasure of the same students
    removes nothing. Ids compare exactly; NULL in the list stands for nobody.

    Neither the tables nor their previous copies hold the removed rows afterwards.
    """
    named = students.select(F.col("student_id").alias(LISTED)).where(F.col(LISTED).isNotNull()).distinct()
    listed = _stored_once(named, f"{run}/students")
    listed = broadcast_if(listed, stored_table_fits(listed))
    accounts = []
    for layer in dict.fromkeys(t.layer for t in tables):
        members = [(t, _marked(spark, t, listed)) for t in tables if t.layer == layer]
        accounts.append(_stored_once(_account(members), f"{run}/accounts/{layer}"))
        for table, rows in members:
            if not rows.where(F.col(LISTED).isNotNull()).isEmpty():
                replace_table(rows.where(F.col(LISTED).isNull()).drop(LISTED), table.folder)
            # A copy that an earlier process left behind may hold the students too.
            if has_previous_copy(spark, table.folder):
                replace_table(read_table(spark, table.folder), table.folder)
    return reduce(DataFrame.union, accounts)
