"""Join helpers for dimension lookups.

Products and prices are dimensions: a product catalogue and its price list,
which do not grow with the number of contracts. They are broadcast only after
their row count has been checked against a bound; past the bound the join
falls back to a shuffle join (and AQE can still pick a broadcast at run time
from the real stage size, or split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side that is broadcast without question (rows).
DEFAULT_BROADCAST_ROWS = 2_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, row_bound: int | None = None
) -> DataFrame:
    """``F.broadcast(df)`` when its row count is within ``max_rows``; ``df`` unchanged otherwise.

    ``row_bound`` is a known upper bound on the rows of ``df`` (for example the
    row count of the table it is reduced from, read from file metadata); when
    it is within ``max_rows`` the check needs no job at all.
    """
    if row_bound is not None and row_bound <= max_rows:
        return F.broadcast(df)
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df
