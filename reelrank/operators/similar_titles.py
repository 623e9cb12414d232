"""Titles that the same people score alike, and titles that people finish one after the other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.operators.numbering import numbered
from reelrank.operators.pairing import paired
from reelrank.operators.sizing import broadcast_if_small


#: Titles in a block, and pairs that a task expands at once.
BLOCK_TITLES, PAIRS_AT_ONCE = 2048, 1_000_000


def title_similarities(ratings: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``a, b, similarity, n_common`` for pairs of titles with a common user and a similarity above 0.

    ``ratings`` has one ``user_name, anime_id, score`` row per user and title.
    The similarity is the cosine of the titles' scores over all users, rounded
    to 9 decimals. ``wanted`` names the pairs ``a, b`` to compare; without it
    every pair is compared once, as ``a < b``. Each user's pairs are summed
    before the shuffle; the pairs are bounded by the catalog of titles, not by
    the ratings. Sums of ordinary scores are exact in a double.
    """
    a = ratings.select("user_name", F.col("anime_id").alias("a"), F.col("score").cast("double").alias("x"))
    b = a.select("user_name", F.col("a").alias("b"), F.col("x").alias("y"))
    norms = a.groupBy("a").agg(F.sum(F.col("x") * F.col("x")).alias("xx"))
    if wanted is None:
        pairs = paired(a, b, ["user_name"]).where("a < b")
    else:
        one_side = lambda rows, title: rows.join(broadcast_if_small(wanted.select(title).distinct()), title, "left_semi")
        pairs = paired(one_side(a, "a"), one_side(b, "b"), ["user_name"]) \
            .join(broadcast_if_small(wanted.select("a", "b").distinct()), ["a", "b"], "left_semi")
    sums = pairs.groupBy("a", "b").agg(F.sum(F.col("x") * F.col("y")).alias("xy"), F.count("*").alias("n_common"))
    similarity = F.round(F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")), 9)
    return sums.join(norms, "a").join(norms.select(F.col("a").alias("b"), F.col("xx").alias("yy")), "b") \
        .select("a", "b", similarity.alias("similarity"), "n_common").where("similarity > 0")


def most_similar_titles(ratings: DataFrame, n: int, block_titles: int = BLOCK_TITLES) -> DataFrame:
    """``anime_id, rank, similar_id, similarity, n_common``: the ``n`` titles most like each title.

    The titles are dealt into blocks. For every two blocks one task sums the
    scores of all pairs between them in a table of ``block_titles`` squared,
    from the users' lists, and hands on each title's ``n`` best. So only the
    lists are exchanged, once for each other block, and never the pairs. The
    catalog's ids and norms are sent to every task.
    """
    norms = ratings.groupBy("anime_id").agg(F.sum(F.col("score").cast("double") * F.col("score")).alias("xx"))
    titles = numbered(norms, "number", "anime_id").checkpoint()
    blocks = max(-(-titles.count() // block_titles), 1)
    place = F.col("number") - 1
    lists = ratings.join(broadcast_if_small(titles), "anime_id").groupBy("user_name", (place % blocks).cast("int").alias("i")).agg(
        F.collect_list(F.floor(place / blocks).cast("int")).alias("own"), F.collect_list(F.col("score").cast("double")).alias("own_scores"))
    others = lists.select("user_name", F.col("i").alias("j"), F.col("own").alias("other"), F.col("own_scores").alias("other_scores"))
    both = lists.join(others, "user_name").where("i <= j").drop("user_name")
    # one partition for every two blocks: i of those before j, and j itself
    task = (F.col("j") * (F.col("j") + 1) / 2 + F.col("i")).cast("int")
    catalog = titles.sort("number").select("anime_id", "xx").toArrow()
    best = both.repartitionById(blocks * (blocks + 1) // 2, task).mapInArrow(
        _best_pairs(catalog.column("anime_id").to_numpy(), catalog.column("xx").to_numpy(), blocks, n),
        "anime_id bigint, similar_id bigint, xy double, xx double, yy double, n_common bigint")
    similarity = F.round(F.try_divide(F.col("xy"), F.sqrt("xx") * F.sqrt("yy")), 9)
    order = Window.partitionBy("anime_id").orderBy(F.desc("similarity"), "similar_id")
    return best.withColumn("similarity", similarity).where("similarity > 0") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n) \
        .select("anime_id", "rank", "similar_id", "similarity", "n_common")


def _best_pairs(ids: np.ndarray, norms: np.ndarray, blocks: int, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        i = None
        for batch in batches:
            if i is None and len(batch):
                i, j = batch.column("i")[0].as_py(), batch.column("j")[0].as_py()
                shape = len(ids[i::blocks]), len(ids[j::blocks])
                sums, common = np.zeros(shape).reshape(-1), np.zeros(shape, np.int64).reshape(-1)
            own, other = batch.column("own"), batch.column("other")
            left, right = own.flatten().to_numpy(), other.flatten().to_numpy()
            x, y = batch.column("own_scores").flatten().to_numpy(), batch.column("other_scores").flatten().to_numpy()
            widths = np.diff(other.offsets.to_numpy())
            starts = np.concatenate([[0], np.cumsum(widths)])[:-1]
            row = np.repeat(np.arange(len(batch)), np.diff(own.offsets.to_numpy()))
            ends = np.cumsum(widths[row])
            at = 0
            while at < len(row):  # so many of the left titles that they make about a million pairs
                to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
                width = widths[row[at:to]]
                a = np.repeat(np.arange(at, to), width)
                b = np.arange(len(a)) - np.repeat(np.cumsum(width) - width, width) + starts[row[a]]
                pair = left[a].astype(np.int64) * shape[1] + right[b]
                np.add.at(sums, pair, x[a] * y[b])
                np.add.at(common, pair, 1)
                at = to
        if i is not None:
            sums, common = sums.reshape(shape), common.reshape(shape)
            yield from _best_of(sums, common, (ids[i::blocks], norms[i::blocks]), (ids[j::blocks], norms[j::blocks]), n)
            if i != j:
                yield from _best_of(sums.T, common.T, (ids[j::blocks], norms[j::blocks]), (ids[i::blocks], norms[i::blocks]), n)

    return run


def _best_of(sums: np.ndarray, common: np.ndarray, left: tuple, right: tuple, n: int) -> Iterator[pa.RecordBatch]:
    (ids, xx), (other_ids, yy) = left, right
    for a in range(len(ids)):
        b = np.flatnonzero((sums[a] > 0) & (other_ids != ids[a]))
        alike = np.floor(sums[a, b] / (np.sqrt(xx[a]) * np.sqrt(yy[b])) * 1e9 + 0.5)
        b = b[np.argsort(-alike, kind="stable")[:n]]  # the ids ascend, so ties go to the smaller
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(b), ids[a])), pa.array(other_ids[b]), pa.array(sums[a, b]), pa.array(np.full(len(b), xx[a])),
             pa.array(yy[b]), pa.array(common[a, b])], ["anime_id", "similar_id", "xy", "xx", "yy", "n_common"])


def explained(suggestions: DataFrame, profiles: DataFrame, ratings: DataFrame, m: int) -> DataFrame:
    """``file_name, anime_id, reason_no, because_id, similarity, my_score``: why each title was suggested.

    The reasons are the ``m`` titles of the same profile most like the suggested
    one. ``suggestions`` has ``file_name, anime_id``, ``profiles`` one
    ``file_name, anime_id, score`` row per file and title.
    """
    mine = profiles.select("file_name", F.col("anime_id").alias("because_id"), F.col("score").alias("my_score"))
    reasons = suggestions.select("file_name", "anime_id").join(mine, "file_name").checkpoint()
    wanted = reasons.select(F.col("anime_id").alias("a"), F.col("because_id").alias("b")).distinct()
    alike = title_similarities(ratings, wanted).select(
        F.col("a").alias("anime_id"), F.col("b").alias("because_id"), "similarity")
    order = Window.partitionBy("file_name", "anime_id").orderBy(F.desc("similarity"), "because_id")
    return reasons.join(alike, ["anime_id", "because_id"]) \
        .withColumn("reason_no", F.row_number().over(order)).where(F.col("reason_no") <= m) \
        .select("file_name", "anime_id", "reason_no", "because_id", "similarity", "my_score")


def finished_next(finished: DataFrame, n: int) -> DataFrame:
    """``anime_id, rank, next_id, n_users, share``: the ``n`` titles that most users finish next after each title.

    ``finished`` has one ``user_name, anime_id, day`` row per user and title. A
    user's next titles are all those of their first later day with any; titles
    of one day don't follow each other. ``share`` is of the users who finished
    anything after the title.
    """
    days = finished.select("user_name", "day").distinct().withColumn(
        "next_day", F.lead("day").over(Window.partitionBy("user_name").orderBy("day")))
    before = finished.join(days.where("next_day is not null"), ["user_name", "day"]) \
        .select("user_name", F.col("next_day").alias("day"), "anime_id").checkpoint()
    after = finished.select("user_name", "day", F.col("anime_id").alias("next_id"))
    followed = before.groupBy("anime_id").agg(F.count("*").alias("n_followed"))
    order = Window.partitionBy("anime_id").orderBy(F.desc("n_users"), "next_id")
    return paired(before, after, ["user_name", "day"]).groupBy("anime_id", "next_id").agg(F.count("*").alias("n_users")) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).join(followed, "anime_id") \
        .select("anime_id", "rank", "next_id", "n_users", (F.col("n_users") / F.col("n_followed")).alias("share"))
