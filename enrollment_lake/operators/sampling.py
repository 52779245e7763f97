"""Stratified Bernoulli sampling.

Each row is kept independently with its stratum's fraction, so a stratum of
``n`` rows yields a Binomial(n, fraction) count. No stratum is gathered in one
task and nothing is collected to the driver. Where rows are identified by their
place in the stored files, the draw is a hash of seed and place, so the same seed
over the same files gives the same sample however Spark splits them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A row's place in the files of a stored table.
FILE_PLACE = ("_metadata.file_name", "_metadata.row_index")


def stratum_fraction(stratum: str, fractions: float | Mapping[str | None, float], default: float = 0.0) -> Column:
    """The sampling fraction for each row's stratum, as a Column."""
    if isinstance(fractions, (int, float)):
        return F.lit(float(fractions))
    expr = None
    s = F.col(stratum)
    for key, fraction in fractions.items():
        test = s.isNull() if key is None else s == key
        expr = F.when(test, F.lit(float(fraction))) if expr is None else expr.when(test, F.lit(float(fraction)))
    return F.lit(float(default)) if expr is None else expr.otherwise(F.lit(float(default)))


def stratified_sample(
    df: DataFrame,
    stratum: str,
    fractions: float | Mapping[str | None, float],
    seed: int,
    default: float = 0.0,
    place: Sequence[str] = (),
) -> DataFrame:
    """Keep each row with its stratum's fraction; a single float applies to every stratum.

    ``place`` names columns that tell every row apart, such as :data:`FILE_PLACE`
    for a table read from files. Without it the draw depends on the partitions.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), *place), F.lit(1 << 53)) / F.lit(float(1 << 53)) if place else F.rand(seed)
    return df.filter(draw < stratum_fraction(stratum, fractions, default))
