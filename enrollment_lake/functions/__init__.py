"""Column expressions shared by the jobs: code lists, value parsing, name cleanup."""

from enrollment_lake.functions.codes import (
    ETHNICITY_LABELS,
    ETHNICITY_UNDECLARED,
    GENDER_LABELS,
    GENDER_OTHER,
    decode,
    decode_ethnicity,
    decode_gender,
    flag_to_boolean,
    parse_age,
)
from enrollment_lake.functions.names import clean_name, clean_name_column

__all__ = [
    "ETHNICITY_LABELS",
    "ETHNICITY_UNDECLARED",
    "GENDER_LABELS",
    "GENDER_OTHER",
    "clean_name",
    "clean_name_column",
    "decode",
    "decode_ethnicity",
    "decode_gender",
    "flag_to_boolean",
    "parse_age",
]
