"""Column-name cleanup for staged tables.

A raw header name is trimmed of blanks, each space becomes ``_`` and every
character other than an ASCII letter, digit or ``_`` is deleted. Accented
letters therefore vanish (``Código da Região`` becomes ``Cdigo_da_Regio``),
which is how the staged lookup sheets are named. Cleaning twice changes
nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_NOT_NAME_CHAR = re.compile(r"[^A-Za-z0-9_]")


def clean_name(raw: str) -> str:
    """Python form, for plan-time schema work on a handful of header names."""
    return _NOT_NAME_CHAR.sub("", raw.strip(" ").replace(" ", "_"))


def clean_name_column(column: str | Column) -> Column:
    """Column form of :func:`clean_name`, for headers held in a DataFrame."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(F.replace(F.trim(c), F.lit(" "), F.lit("_")), "[^A-Za-z0-9_]", "")


def check_clean_names(names: list[str]) -> None:
    """Raise when a cleaned name is empty or two names collide ignoring case."""
    seen: dict[str, str] = {}
    for name in names:
        if name == "":
            raise ValueError("a column name is empty after cleanup")
        key = name.lower()
        if key in seen:
            raise ValueError(f"column names {seen[key]!r} and {name!r} collide after cleanup")
        seen[key] = name
