"""Code lists and typed views of the all-string census columns.

Everything here builds a ``Column``, so it runs inside whole-stage codegen.
Codes are compared as exact strings: ``'01'`` and ``' 1'`` are not ``'1'``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes of the census extract and the label curation gives them.
GENDER_LABELS = {"1": "Male", "2": "Female"}
GENDER_OTHER = "Other"

# Ethnicity (colour/race) codes and their census labels; code 0 means "not declared".
ETHNICITY_LABELS = {
    "1": "Branca",
    "2": "Preta",
    "3": "Parda",
    "4": "Amarela",
    "5": "Indígena",
}
ETHNICITY_UNDECLARED = "Não declarada"

# A valid age is one to three ASCII digits and nothing else.
AGE_PATTERN = r"^[0-9]{1,3}\z"


def _col(column: str | Column) -> Column:
    return F.col(column) if isinstance(column, str) else column


def decode(column: str | Column, mapping: Mapping[str, str], default: str) -> Column:
    """Map exact string codes to labels; anything else, NULL included, gets ``default``."""
    c = _col(column)
    expr = None
    for code, label in mapping.items():
        expr = F.when(c == code, label) if expr is None else expr.when(c == code, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)


def decode_gender(column: str | Column) -> Column:
    """Gender label: '1' Male, '2' Female, anything else (NULL included) Other."""
    return decode(column, GENDER_LABELS, GENDER_OTHER)


def decode_ethnicity(column: str | Column) -> Column:
    """Ethnicity label for codes '1'-'5'; anything else, '0' and NULL included, is Não declarada."""
    return decode(column, ETHNICITY_LABELS, ETHNICITY_UNDECLARED)


def parse_age(column: str | Column) -> Column:
    """Integer age when the text is one to three ASCII digits, else NULL."""
    c = _col(column)
    return F.when(c.rlike(AGE_PATTERN), c.try_cast("int"))


def flag_to_boolean(column: str | Column) -> Column:
    """``'1'`` is true, ``'0'`` is false, anything else is NULL."""
    c = _col(column)
    return F.when(c == "1", F.lit(True)).when(c == "0", F.lit(False))
