"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_IN_PARTITION = (1 << 33) - 1


def numbered(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Adds ``name``: 1, 2, ... in the given order, which should leave no ties.

    The rows are sorted in ranges and numbered within each; every range then
    starts where the one before it ends. Only the ranges' sizes are collected.
    """
    place = F.monotonically_increasing_id()
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    part = F.shiftrightunsigned("_place", 33)
    sizes = sorted(map(tuple, ranges.groupBy(part.alias("part")).count().collect()))
    starts = accumulate((n for _, n in sizes), initial=0)
    offsets = rows.sparkSession.createDataFrame(
        [(p, s) for (p, _), s in zip(sizes, starts, strict=False)], "_part bigint, _start bigint")
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit(_IN_PARTITION)) + 1
    return ranges.join(F.broadcast(offsets), part == F.col("_part")) \
        .withColumn(name, number).drop("_place", "_part", "_start")
