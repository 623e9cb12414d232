"""User-based nearest-neighbour recommendation.

For a target profile ``P`` (title -> score ``y``) and ratings ``R`` (user,
title -> score ``x``):

1. ``overlap_moments`` - per user, over the titles both rated: the count and
   ``sxy = Σxy``, ``sxx = Σx²``, ``syy = Σy²``. Users sharing nothing are absent.
2. A ``Similarity`` preset turns the moments into ``s(u)``, rounded to 9
   decimals. Ranking and weighting use ``s`` as an exact integer number of
   nano-units, so every sum below is exact and the result does not depend on
   partitioning or summation order.
3. ``nearest_users`` keeps the ``k`` users with the largest ``s`` (NULLs last,
   ties by user name in code-point order).
4. ``score_titles`` weights each neighbour rating by ``s(u)``, sums per title
   the profile has not rated, and divides by the preset's normaliser: the
   total weight of all neighbour ratings (``weights``) or the total
   similarity of the neighbours (``similarity``).

Every function takes optional ``group`` columns so that many profiles are
ranked in one job, each independently of the others.

Scale notes: the profile and the neighbour list are broadcast (the first after
a row-count check, the second bounded by ``k``), so the ratings are never
shuffled by title - a hot title cannot skew a join. Aggregations combine
partially before their shuffle. For one profile the top-k is a distributed
take-ordered; for many profiles it runs in two phases (top-k per user bucket,
then per profile), so no task sorts more than ``k`` times the bucket count.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.blocks import stored_blocks
from reelrank.operators.sizing import BROADCAST_MAX_ROWS, broadcast_bounded, broadcast_if_small

NANO = 1_000_000_000
#: Ratings of profiles' titles that are compared at once, counted for each profile: a few GB between tasks.
SHARED_AT_ONCE = 50_000_000


def log_overlap(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """``ln(Σxy / √(Σx² + Σy²))``; NULL when ``Σxy`` is not positive."""
    return F.when(sxy > 0, F.ln(sxy / F.sqrt(sxx + syy)))


def log_cosine(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """``ln Σxy − ½(ln Σx² + ln Σy²)``, the log of the cosine; 0 when ``Σxy`` is not positive."""
    return F.when(sxy > 0, F.ln(sxy) - F.lit(0.5) * (F.ln(sxx) + F.ln(syy))).otherwise(F.lit(0.0))


def cosine(n: Column, sxy: Column, sxx: Column, syy: Column) -> Column:
    """``Σxy / √(Σx²·Σy²)``; NULL when the product of the norms is 0."""
    norms = sxx.cast("double") * syy.cast("double")
    return F.when(norms > 0, sxy / F.sqrt(norms))


@dataclass(frozen=True)
class Similarity:
    """A similarity formula and the normaliser of the title scores.

    ``normaliser`` is ``"weights"`` (divide by the summed weight of every
    neighbour rating, seen titles included) or ``"similarity"`` (divide by the
    summed similarity of the neighbours). ``min_overlap`` is the number of
    shared titles a user needs to be a candidate.
    """

    name: str
    formula: Callable[[Column, Column, Column, Column], Column]
    normaliser: str
    min_overlap: int = 1


# The batch recommender's formula: a log of the overlap over the summed norms.
BATCH = Similarity("batch", log_overlap, "weights")
# The warehouse recommender's formula: log-cosine, a weighted mean score.
WAREHOUSE = Similarity("warehouse", log_cosine, "similarity")
# Plain cosine similarity, a weighted mean score.
COSINE = Similarity("cosine", cosine, "similarity")


def _profile_side(profile: DataFrame, group: list[str]) -> DataFrame:
    return profile.select(*group, "anime_id", F.col("score").alias("y"))


def mark_profile(profile: DataFrame) -> DataFrame:
    """Mark the profile(s) for broadcast after checking their row count."""
    return broadcast_if_small(profile)


def overlap_moments(ratings: DataFrame, profile: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Co-rating statistics of every user against the profile(s).

    ``ratings``: ``user_name, anime_id, score``; ``profile``: ``[group...,]
    anime_id, score``. Every rating pairs with every profile entry of the same
    title. Returns ``[group...,] user_name, n_shared, sxy, sxx, syy``; the sums
    are exact ``decimal(38,0)`` values, and one that doesn't fit fails the query.
    """
    group = group or []
    x = F.col("x").cast("decimal(19,0)")
    y = F.col("y").cast("decimal(19,0)")
    pairs = ratings.select("user_name", "anime_id", F.col("score").alias("x")) \
        .join(_profile_side(profile, group), "anime_id")
    return pairs.groupBy(*group, "user_name").agg(
        F.count(F.lit(1)).alias("n_shared"),
        F.sum(x * y).alias("sxy"),
        F.sum(x * x).alias("sxx"),
        F.sum(y * y).alias("syy"),
    )


def similarities(moments: DataFrame, preset: Similarity, group: list[str] | None = None) -> DataFrame:
    """``[group...,] user_name, similarity, units`` for users with enough overlap.

    ``similarity`` is rounded to 9 decimals; ``units`` is the same value as an
    exact ``bigint`` count of 1e-9 units, used for ranking and weighting.
    """
    group = group or []
    s = preset.formula(F.col("n_shared"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    rounded = F.round(s, 9)
    units = F.round(rounded * F.lit(float(NANO)), 0).cast("bigint")
    return moments.where(F.col("n_shared") >= preset.min_overlap).select(
        *group, "user_name", rounded.alias("similarity"), units.alias("units"),
    )


def _rank_order() -> list[Column]:
    return [F.col("units").desc_nulls_last(), F.col("user_name").asc()]


def nearest_users(scored: DataFrame, k: int, group: list[str] | None = None, buckets: int = 64) -> DataFrame:
    """The ``k`` most similar users per group: ``[group...,] user_name, similarity, units``.

    Order: similarity descending with NULLs last, then user name ascending.
    """
    group = group or []
    if not group:
        return scored.orderBy(*_rank_order()).limit(k)
    bucket = F.pmod(F.xxhash64("user_name"), F.lit(buckets))
    first = Window.partitionBy(*group, bucket).orderBy(*_rank_order())
    local = scored.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*_rank_order())
    return local.withColumn("_r", F.row_number().over(final)) \
        .where(F.col("_r") <= k).drop("_r")


def score_titles(
    ratings: DataFrame,
    neighbours: DataFrame,
    profile: DataFrame,
    preset: Similarity,
    k: int,
    group: list[str] | None = None,
    n_groups: int = 1,
) -> DataFrame:
    """Score every title a neighbour rated and the profile did not.

    Returns ``[group...,] anime_id, rating``; the rating is NULL when its
    weighted sum or the normaliser is NULL, or the normaliser is 0.
    """
    group = group or []
    near = broadcast_bounded(neighbours.select(*group, "user_name", "units"), k * n_groups)
    weighted = ratings.select("user_name", "anime_id", "score").join(near, "user_name").select(
        *group, "anime_id",
        (F.col("units").cast("decimal(20,0)") * F.col("score").cast("decimal(20,0)")).alias("w"),
    )
    if preset.normaliser == "weights":
        total = weighted.groupBy(*group).agg(F.sum("w").alias("total"))
    elif preset.normaliser == "similarity":
        total = neighbours.groupBy(*group).agg(F.sum(F.col("units").cast("decimal(38,0)")).alias("total"))
    else:
        raise ValueError(f"unknown normaliser {preset.normaliser!r}")
    seen = profile.select(*group, "anime_id")
    per_title = weighted.groupBy(*group, "anime_id").agg(F.sum("w").alias("num")) \
        .join(seen, [*group, "anime_id"], "left_anti")
    if group:
        # One row per profile: bounded by the number of profiles.
        scored = per_title.join(broadcast_bounded(total, n_groups), group)
        den = F.col("total").cast("double")
    else:
        # One global total, evaluated once as a scalar subquery of this plan.
        scored = per_title
        den = total.scalar().cast("double")
    rating = F.try_divide(F.col("num").cast("double"), den)
    return scored.select(*group, "anime_id", rating.alias("rating"))


def top_titles(scored: DataFrame, n: int | None, group: list[str] | None = None,
               rating: str = "rating") -> DataFrame:
    """Order titles by rating descending (NULLs last), then title; keep ``n`` per group.

    For groups a ``rank`` column numbers the kept rows from 1.
    """
    group = group or []
    order = [F.col(rating).desc_nulls_last(), F.col("anime_id").asc()]
    if not group:
        ranked = scored.orderBy(*order)
        return ranked if n is None else ranked.limit(n)
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = scored.withColumn("rank", F.row_number().over(w))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(*group, "rank", "anime_id", rating)


def recommend(
    ratings: DataFrame,
    profile: DataFrame,
    preset: Similarity,
    k: int = 10_000,
    n: int | None = None,
    group: list[str] | None = None,
    n_groups: int = 1,
) -> DataFrame:
    """Rank unseen titles for the profile(s); the best ``n`` per profile, or all.

    ``ratings``: ``user_name, anime_id, score``; ``profile``: ``[group...,]
    anime_id, score``. An empty profile, or one nobody shares a title with,
    gives no rows.
    """
    group = group or []
    profile = mark_profile(profile.select(*group, "anime_id", "score"))
    scored_users = similarities(overlap_moments(ratings, profile, group), preset, group)
    neighbours = nearest_users(scored_users, k, group)
    titles = score_titles(ratings, neighbours, profile, preset, k, group, n_groups)
    return top_titles(titles, n, group)


def profile_blocks(ratings: DataFrame, profiles: DataFrame, group: list[str],
                   block_rows: int = BROADCAST_MAX_ROWS // 2, at_once: int = SHARED_AT_ONCE) -> list[tuple[DataFrame, int]]:
    """Whole profiles in blocks, each with its number of profiles.

    A block has about ``block_rows`` rows at most and shares about ``at_once``
    ratings with the users; one profile alone may exceed either.
    """
    titles = lambda rows, name: rows.groupBy("anime_id").agg(F.count("*").alias(name))
    shared = titles(ratings, "n").join(titles(profiles, "m"), "anime_id").agg(F.sum(F.col("n").cast("double") * F.col("m"))).first()[0]
    blocks = max(profiles.count() // block_rows, int((shared or 0) // at_once)) + 1
    block = F.pmod(F.xxhash64(*group), F.lit(blocks))
    sizes = profiles.select(*group, block.alias("block")).groupBy("block").agg(F.count_distinct(*group).alias("n"))
    return [(profiles.where(block == number), n) for number, n in sorted(tuple(r) for r in sizes.collect()) or [(0, 0)]]


def recommend_groups(
    ratings: DataFrame,
    profiles: DataFrame,
    preset: Similarity,
    k: int,
    n: int | None,
    group: list[str],
    block_rows: int = BROADCAST_MAX_ROWS // 2,
) -> DataFrame:
    """``recommend`` for any number of profiles, in blocks of whole profiles.

    Each block is small enough to be broadcast, so the ratings aren't shuffled
    by title however many profiles there are, and each is stored before the
    next is ranked. ``profiles`` is read several times; give a stored or
    checkpointed table.
    """
    blocks = profile_blocks(ratings, profiles, group, block_rows)
    ranked = (recommend(ratings, part, preset, k, n, group, n_groups) for part, n_groups in blocks)
    return next(ranked) if len(blocks) == 1 else stored_blocks(ratings.sparkSession, "ranked", ranked)
