"""Results too large to be made at once, made and stored block by block."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from reelrank.session import work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored_blocks(spark: SparkSession, name: str, blocks: Iterable[DataFrame]) -> DataFrame:
    """The union of ``blocks``, each stored before the next is made.

    What a block exchanged between tasks is deleted once it is stored, so the
    local disks hold one block's share at a time, however many there are.
    """
    target, schema, before = work_dir(spark, name), None, spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        for block in blocks:
            schema = block.schema
            block.write.mode("append").parquet(target)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(schema).parquet(target)
