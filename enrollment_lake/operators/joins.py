"""Lookup joins of a large fact table against small dimensions.

A dimension is broadcast only after a bounded check of its row count, so a
lookup table that unexpectedly grows falls back to a shuffled join instead of
exhausting executor memory. The check reads at most ``limit + 1`` rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups up to this many rows are broadcast; the census sheets hold a few thousand.
BROADCAST_ROW_LIMIT = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading no more than ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def _footer_rows(df: DataFrame, max_rows: int) -> int | None:
    """Rows stored in ``df``'s Parquet files per their footers; None when they cannot be read.

    Stops as soon as the running total exceeds ``max_rows``.
    """
    files = df.inputFiles()
    if not files or not all(f.endswith(".parquet") for f in files):
        return None
    try:
        from pyarrow import fs
        from pyarrow import parquet as pq

        total = 0
        for uri in files:
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as fh:
                total += pq.ParquetFile(fh).metadata.num_rows
            if total > max_rows:
                break
        return total
    except Exception:
        return None


def stored_table_fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Whether a table read straight from Parquet has at most ``max_rows`` rows.

    The row counts in the file footers prove the bound without running a job;
    when the footers cannot be read, or exceed the bound, rows are counted.
    ``df`` must be a plain scan (optionally filtered or projected), so that
    the stored rows bound its rows.
    """
    stored = _footer_rows(df, max_rows)
    if stored is not None and stored <= max_rows:
        return True
    return fits_broadcast(df, max_rows)


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """``broadcast(df)`` when ``small`` (a size already proven), else ``df`` unchanged."""
    return F.broadcast(df) if small else df


def bounded_broadcast(df: DataFrame, max_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its size is proven small, else ``df`` unchanged.

    ``max_rows=None`` skips the hint and leaves the choice to Catalyst and AQE.
    """
    if max_rows is not None and fits_broadcast(df, max_rows):
        return F.broadcast(df)
    return df


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    max_broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Left outer equi-join on one string key.

    NULL never matches, an unmatched row is kept once with NULL dimension
    columns, and a key held by several dimension rows multiplies the fact.
    The output carries the dimension's key column, not the fact's.
    """
    side = bounded_broadcast(dim, max_broadcast_rows)
    return fact.join(side, fact[fact_key] == side[dim_key], "left")


def denormalize(
    fact: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str]],
    max_broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Apply several independent lookups ``(dim, fact_key, dim_key)`` in one pass.

    With every dimension broadcast, the chain runs in the fact's scan stage:
    the fact is never shuffled.
    """
    out = fact
    for dim, fact_key, dim_key in lookups:
        out = lookup_join(out, dim, fact_key, dim_key, max_broadcast_rows)
    return out
