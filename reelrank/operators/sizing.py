"""Broadcast only what is known to be small.

A broadcast side is shipped whole to every executor, so its size must be
bounded. ``broadcast_if_small`` checks the row count of a side whose size is
not bounded by construction and falls back to a shuffle join beyond the limit;
``broadcast_bounded`` is for sides whose row count is bounded by a parameter,
such as a top-k result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow side that may be broadcast: tens of MB, with the names it may hold.
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Runs one counting job over ``df``; use it for small inputs such as a
    profile. Larger inputs are returned unmarked and joined with a shuffle,
    where adaptive execution splits skewed partitions.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_bounded(df: DataFrame, row_bound: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its proven row bound is within ``max_rows``."""
    return F.broadcast(df) if row_bound <= max_rows else df
