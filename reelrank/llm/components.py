"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task holds after each pass; a few links in many tasks would mostly cost files.
LINKS_PER_TASK = 200_000


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b); the component is the smallest id reachable.

    Each pass links the larger neighbours of every id to its smallest neighbour, then does the same
    for the smaller neighbours, until only stars are left; the passes grow with the logarithm of the
    ids. Links stay distributed and are checkpointed after each pass. Links with a null end or from
    an id to itself count for nothing; an empty table gives an empty result.
    """
    stars = (
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    )
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        wide = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        near = wide.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s"))
        tasks = now[0] // LINKS_PER_TASK + 1
        stars = near.select("s.*").where("a <> b").distinct().coalesce(tasks).checkpoint()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct()
    )


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())
