"""Tastes learned from everybody's ratings at once, and suggestions for every user.

A predicted score is the mean score, plus how much the title and the user lie
above it, plus the product of the user's and the title's factors. The factors
come from alternating least squares over what the other terms leave.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.numbering import numbered

RANK, ITERATIONS, REGULARISATION, SEED = 8, 6, 1.0, 7
#: Ratings at the mean that every title and user is taken to have besides its own.
PRIOR = 25
#: Titles that a task holds at once, and users it compares with them at once.
TITLES_AT_ONCE, USERS_AT_ONCE = 50_000, 16
#: Users of one task. Their rows are small and their work is not, so tasks aren't sized by bytes.
USERS_IN_TASK = 4_000


class Tastes(NamedTuple):
    """The mean, and per user or title its ``bias`` and ``factors``."""

    mean: float
    users: DataFrame
    titles: DataFrame


def _bias(left: Column) -> Column:
    return (F.sum(left) / (F.count("*") + PRIOR)).alias("bias")


def learn_tastes(ratings: DataFrame) -> Tastes:
    """The model of ``user_name, anime_id, score`` with one row per user and title.

    Every user and title of the ratings gets a bias and factors.
    """
    mean = float(ratings.agg(F.avg("score")).first()[0] or 0.0)
    titles = ratings.groupBy("anime_id").agg(_bias(F.col("score") - mean)).checkpoint()
    left = F.col("score") - mean - F.col("bias")
    users = ratings.join(titles, "anime_id").groupBy("user_name").agg(_bias(left))
    users = numbered(users, "user", "user_name").withColumn("user", F.col("user").cast("int")).checkpoint()
    rest = ratings.join(titles, "anime_id").join(users.select("user_name", "user", F.col("bias").alias("own")), "user_name")
    rest = rest.select("user", F.col("anime_id").cast("int").alias("title"), (left - F.col("own")).cast("float").alias("rest"))
    if not mean and rest.isEmpty():
        none = F.array().cast("array<float>").alias("factors")
        return Tastes(mean, users.select("user_name", "bias", none), titles.select("anime_id", "bias", none))
    model = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARISATION, seed=SEED, userCol="user", itemCol="title", ratingCol="rest").fit(rest)
    factors = lambda table, name: table.select(F.col("id").alias(name), F.col("features").alias("factors"))
    return Tastes(
        mean,
        users.join(factors(model.userFactors, "user"), "user", "left").select("user_name", "bias", "factors"),
        titles.join(factors(model.itemFactors, "title"), F.col("anime_id") == F.col("title"), "left").select("anime_id", "bias", "factors"))


def predict(pairs: DataFrame, tastes: Tastes) -> DataFrame:
    """Adds ``predicted`` to rows of ``user_name, anime_id``; who or what is unknown counts as average."""
    named = lambda table, prefix: table.withColumnsRenamed({"bias": f"{prefix}_bias", "factors": f"{prefix}_factors"})
    both = pairs.join(named(tastes.users, "user"), "user_name", "left").join(named(tastes.titles, "title"), "anime_id", "left")
    product = F.aggregate(F.zip_with("user_factors", "title_factors", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    terms = [F.coalesce(c, F.lit(0.0)) for c in ("user_bias", "title_bias", product)]
    return both.withColumn("predicted", sum(terms, F.lit(tastes.mean))).select(*pairs.columns, "predicted")


def prediction_errors(ratings: DataFrame, hidden: Column) -> DataFrame:
    """One row: the root mean squared error over hidden ratings of the model, and of the others' mean score.

    The model is learned from the ratings that aren't hidden.
    """
    ratings = ratings.withColumn("_hidden", hidden).checkpoint()
    known = ratings.where("not _hidden").select("user_name", "anime_id", "score")
    tastes = learn_tastes(known)
    error = lambda guess: F.sqrt(F.avg((F.col("score") - guess) ** 2))
    return predict(ratings.where("_hidden"), tastes).agg(
        F.count("*").alias("hidden"), error(F.col("predicted")).alias("model_error"), error(F.lit(tastes.mean)).alias("mean_error"))


def suggest_unseen(ratings: DataFrame, tastes: Tastes, n: int) -> DataFrame:
    """The ``n`` titles with the highest prediction for every user among those they haven't rated.

    Users are dealt evenly over the tasks and meet the titles block by block; no
    task holds more than a block of titles and a few users' predictions.
    """
    seen = ratings.groupBy("user_name").agg(F.collect_set("anime_id").alias("seen"))
    users = tastes.users.join(seen, "user_name").checkpoint()
    users = users.repartition(max(-(-users.count() // USERS_IN_TASK), 1))
    blocks = -(-tastes.titles.count() // TITLES_AT_ONCE)
    found = None
    for block in range(max(blocks, 1)):
        own = tastes.titles.where(F.pmod(F.xxhash64("anime_id"), F.lit(max(blocks, 1))) == block).sort("anime_id").toArrow()
        best = users.mapInArrow(_best(own, tastes.mean, n), "user_name string, anime_id bigint, predicted double")
        found = best if found is None else found.union(best)
    order = Window.partitionBy("user_name").orderBy(F.col("predicted").desc(), "anime_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n) \
        .select("user_name", "rank", "anime_id", "predicted")


def _matrix(factors: pa.Array) -> np.ndarray:
    return np.array([f or [0.0] * RANK for f in factors.to_pylist()], np.float64).reshape(-1, RANK)


def _highest(scores: np.ndarray, n: int) -> np.ndarray:
    """Where the ``n`` highest finite scores are, the highest first and equal ones in order."""
    least = -np.inf
    if len(scores) > n:
        # n parts have their highest score at or above this one, so lower scores can't be among the n highest
        parts = np.maximum.reduceat(scores, np.arange(0, len(scores), max(len(scores) // (16 * n), 1)))
        least = np.partition(parts, -n)[-n]
    at = np.flatnonzero((scores >= least) & (scores > -np.inf))
    return at[np.argsort(-scores[at], kind="stable")][:n]


def _best(titles: pa.Table, mean: float, n: int):
    ids, bias, factors = titles.column("anime_id").to_numpy(), titles.column("bias").to_numpy(), _matrix(titles.column("factors"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # kept for all of a task's users: taking memory anew takes longer than the sums
        space, products = np.empty((2, USERS_AT_ONCE, len(ids)))
        for whole in batches:
            for start in range(0, len(whole) if len(ids) else 0, USERS_AT_ONCE):
                batch = whole.slice(start, USERS_AT_ONCE)
                scores = np.add(mean + batch.column("bias").to_numpy()[:, None], bias, out=space[:len(batch)])
                scores += np.matmul(_matrix(batch.column("factors")), factors.T, out=products[:len(batch)])
                chosen = []
                for own, seen in zip(scores, batch.column("seen"), strict=True):
                    seen = seen.values.to_numpy()
                    at = np.minimum(np.searchsorted(ids, seen), len(ids) - 1)  # the titles are sorted
                    own[at[ids[at] == seen]] = -np.inf
                    chosen.append(_highest(own, n))
                user, title = np.repeat(np.arange(len(batch)), list(map(len, chosen))), np.concatenate(chosen)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("user_name").take(pa.array(user)), pa.array(ids[title], pa.int64()), pa.array(scores[user, title])],
                    ["user_name", "anime_id", "predicted"])

    return run
