"""Pairs of rows that share a key, also where a key has very many rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators.sizing import broadcast_if_small

#: Rows of one key and side that a task pairs with as many of the other side.
ROWS_PER_BLOCK = 1000


def paired(left: DataFrame, right: DataFrame, keys: list[str], most: int | None = None) -> DataFrame:
    """Inner join of two sides on ``keys``, which alone may have the same names on both sides.

    A key with more than ``most`` rows on a side has them dealt into blocks, and
    every block of one side meets every block of the other under a join key of
    its own. So the pairs of one key spread over many tasks, each pair made
    once. Both sides are read twice; a NULL key pairs with nothing.
    """
    most = most or ROWS_PER_BLOCK
    sizes = [side.groupBy(*keys).agg(F.ceil(F.count("*") / most).alias(name)).where(F.col(name) > 1)
             for side, name in ((left, "_rows"), (right, "_columns"))]
    crowded = broadcast_if_small(sizes[0].join(sizes[1], keys, "full").checkpoint())
    rows, columns = (F.coalesce(F.col(c), F.lit(1)) for c in ("_rows", "_columns"))

    def dealt(side: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), other_blocks - 1))
        return side.join(crowded, keys, "left").select(
            *side.columns, F.pmod(F.xxhash64(*side.columns), own_blocks).alias(own), every.alias(other))

    return dealt(left, "_row", rows, "_column", columns) \
        .join(dealt(right, "_column", columns, "_row", rows), [*keys, "_row", "_column"]).drop("_row", "_column")
