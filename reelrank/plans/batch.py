"""Batch recommendation jobs over the ratings export and profile lists.

Each job takes a data folder holding the input tables as Parquet
(``watch_list_export``, ``profile_lists``) and returns a lazy DataFrame. The
ratings are the export's usable completed lines, one latest score per user
and title; a profile is one profile file's usable lines, one latest score per
title.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.functions.days import iso_date
from reelrank.operators import recommend as rec
from reelrank.operators.ratings import (
    KEYS, annotate_last_score, clean_ratings, completed, profile_scores, rejected_lines, usable_events,
)
from reelrank.operators.similar_titles import explained, finished_next, most_similar_titles
from reelrank.operators.sizing import broadcast_if_small
from reelrank.operators.taste import learn_tastes, prediction_errors, suggest_unseen
from reelrank.sources.export import read_export_csv
from reelrank.sources.tables import read_table

DEFAULT_K = 10_000
DEFAULT_N = 15


def export_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings from the export table: ``user_name, anime_id, score``."""
    return clean_ratings(read_table(spark, data_dir, "watch_list_export"), "line_no")


def ratings_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Clean ratings from export CSV file(s), read by position with the header skipped."""
    return clean_ratings(read_export_csv(spark, path), "line_order")


def all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile file as ``file_name, anime_id, score``, one row per title."""
    return profile_scores(read_table(spark, data_dir, "profile_lists"), "line_no")


def first_name(df: DataFrame, column: str) -> str | None:
    """The smallest value of ``column``: the default choice of file."""
    return df.agg(F.min(column)).first()[0]


def profile_of(spark: SparkSession, data_dir: str, profile_file: str | None = None) -> DataFrame:
    """One profile file's ``anime_id, score``; the first file by name by default."""
    lines = read_table(spark, data_dir, "profile_lists")
    if profile_file is None:
        profile_file = first_name(lines, "file_name")
    one = lines.where(F.col("file_name") == profile_file)
    return profile_scores(one, "line_no").select("anime_id", "score")


def build_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings from the export table."""
    return export_ratings(spark, data_dir)


def build_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lists to one score per title per file: ``file_name, anime_id, score``."""
    return all_profiles(spark, data_dir)


def recommend_batch(spark: SparkSession, data_dir: str, profile_file: str | None = None,
                    k: int = DEFAULT_K, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` titles to try next for one profile, under the batch formula."""
    return rec.recommend(export_ratings(spark, data_dir), profile_of(spark, data_dir, profile_file),
                         rec.BATCH, k, n)


def recommend_from_frames(export: DataFrame, profile_lines: DataFrame, k: int = DEFAULT_K,
                          n: int = DEFAULT_N, order: str = "line_no") -> DataFrame:
    """Entry point taking the raw export, one profile's raw lines and ``k``.

    ``export`` has the export's text columns and ``order``; ``profile_lines``
    has ``anime_id, my_score`` text and ``order``.
    """
    ratings = clean_ratings(export, order)
    profile = profile_scores(profile_lines.withColumn("file_name", F.lit("")), order) \
        .select("anime_id", "score")
    return rec.recommend(ratings, profile, rec.BATCH, k, n)


def rank_batch(spark: SparkSession, data_dir: str, profile_file: str | None = None,
               k: int = DEFAULT_K) -> DataFrame:
    """Every candidate title for one profile under the batch formula, no limit."""
    return rec.recommend(export_ratings(spark, data_dir), profile_of(spark, data_dir, profile_file),
                         rec.BATCH, k, None)


def recommend_cosine(spark: SparkSession, data_dir: str, profile_file: str | None = None,
                     k: int = DEFAULT_K, min_overlap: int = 1) -> DataFrame:
    """Every candidate title for one profile under plain cosine similarity, no limit."""
    preset = rec.Similarity("cosine", rec.cosine, "similarity", min_overlap)
    return rec.recommend(export_ratings(spark, data_dir), profile_of(spark, data_dir, profile_file),
                         preset, k, None)


def recommend_existing_user(spark: SparkSession, data_dir: str, user_name: str | None = None,
                            k: int = DEFAULT_K, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` titles to try next for a user already in the ratings.

    The user's own ratings are the profile and are removed from the ratings
    the neighbours come from. The ratings are checkpointed to the shared folder
    first, as they are read three times. The default user is the one with the
    most ratings, so the default run exercises the heaviest profile.
    """
    ratings = export_ratings(spark, data_dir).checkpoint()
    if user_name is None:
        top = ratings.groupBy("user_name").count() \
            .orderBy(F.col("count").desc(), F.col("user_name")).first()
        user_name = top["user_name"] if top else ""
    profile = ratings.where(F.col("user_name") == user_name).select("anime_id", "score")
    others = ratings.where(F.col("user_name") != user_name)
    return rec.recommend(others, profile, rec.BATCH, k, n)


def recommend_batch_all_profiles(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                                 n: int = DEFAULT_N) -> DataFrame:
    """The batch top ``n`` for every profile file in one job: ``file_name, rank, anime_id, rating``."""
    profiles = all_profiles(spark, data_dir).checkpoint()
    return rec.recommend_groups(export_ratings(spark, data_dir), profiles, rec.BATCH, k, n, ["file_name"])


def nearest_users_batch(spark: SparkSession, data_dir: str, profile_file: str | None = None,
                        k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` users most similar to one profile under the batch formula."""
    profile = broadcast_if_small(profile_of(spark, data_dir, profile_file))
    moments = rec.overlap_moments(export_ratings(spark, data_dir), profile)
    return rec.nearest_users(rec.similarities(moments, rec.BATCH), k) \
        .select("user_name", "similarity")


def profile_overlap_moments(spark: SparkSession, data_dir: str,
                            profile_file: str | None = None) -> DataFrame:
    """Co-rating statistics of every user against one profile."""
    profile = broadcast_if_small(profile_of(spark, data_dir, profile_file))
    moments = rec.overlap_moments(export_ratings(spark, data_dir), profile)
    return moments.withColumns({c: F.col(c).cast("bigint") for c in ("sxy", "sxx", "syy")})


def last_score_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable completed export line with the final score of its user and title."""
    return annotate_last_score(read_table(spark, data_dir, "watch_list_export"), "line_no")


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export lines the replay refuses, with the first failing reason."""
    return rejected_lines(read_table(spark, data_dir, "watch_list_export"), "line_no")


def ratings_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title the number of people who completed and rated it, and their mean score."""
    return export_ratings(spark, data_dir).groupBy("anime_id").agg(
        F.count("*").alias("n_ratings"), F.avg("score").alias("mean_score"))


def similar_titles(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """For every title the ``n`` titles most like it by the people who completed both."""
    return most_similar_titles(export_ratings(spark, data_dir).checkpoint(), n)


def explain_suggestions(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, n: int = DEFAULT_N,
                        m: int = 3) -> DataFrame:
    """For every profile's ``n`` suggestions, the ``m`` titles of the person's own list that are most like each."""
    ratings = export_ratings(spark, data_dir).checkpoint()
    profiles = all_profiles(spark, data_dir).checkpoint()
    return explained(rec.recommend_groups(ratings, profiles, rec.BATCH, k, n, ["file_name"]), profiles, ratings, m)


def watched_next(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """For every title the ``n`` titles that people most often finish next.

    The latest usable completed line of a user and title says when it was
    finished; if it holds no real date, the pair is left out.
    """
    lines = completed(usable_events(read_table(spark, data_dir, "watch_list_export"), "line_no", ["my_finish_date"]))
    latest = lines.groupBy(*KEYS).agg(F.max_by("my_finish_date", "line_no").alias("day"))
    return finished_next(latest.withColumn("day", iso_date(F.col("day"))).where("day is not null").checkpoint(), n)


def _numbered_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings from the export table with ``line_no``, the line that each score comes from."""
    lines = completed(usable_events(read_table(spark, data_dir, "watch_list_export"), "line_no"))
    return lines.groupBy(*KEYS).agg(F.max_by("score", "line_no").alias("score"), F.max("line_no").alias("line_no"))


def taste_errors(spark: SparkSession, data_dir: str, ratings: DataFrame | None = None) -> DataFrame:
    """The error of learned tastes, and of the mean score, on every tenth export line's rating.

    A rating is hidden if its score comes from a line whose number divides by ten.
    ``ratings`` saves reading the export again, if its ratings with ``line_no`` are at hand.
    """
    return prediction_errors(_numbered_ratings(spark, data_dir) if ratings is None else ratings, F.col("line_no") % 10 == 0)


def suggest_for_every_user(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The ``n`` titles that every user of the ratings would score highest among those they haven't rated.

    Logs the error on hidden ratings beside that of always predicting the mean.
    """
    ratings = _numbered_ratings(spark, data_dir).checkpoint()
    errors = taste_errors(spark, data_dir, ratings).first()
    logging.getLogger(__name__).warning(
        "%d hidden ratings: error %.4f, of the mean %.4f", errors.hidden, errors.model_error or 0.0, errors.mean_error or 0.0)
    ratings = ratings.drop("line_no")
    return suggest_unseen(ratings, learn_tastes(ratings), n)


def evaluate_recommenders(ratings: DataFrame, profile_lines: DataFrame, order: str = "line_order",
                          k: int = DEFAULT_K, n: int = DEFAULT_N) -> DataFrame:
    """How well each ranking formula brings back titles that were hidden from a profile.

    ``profile_lines`` has ``file_name, anime_id, my_score`` text and ``order``.
    Every fifth title of a profile, by id, is hidden and the rest is ranked
    from. Returns a row per file and formula: the hidden titles, those ranked
    (``found``), those among the first ``n`` (``hits``), and the found titles'
    mean place as a share of the ranking's length.
    """
    ratings = ratings.checkpoint()
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("anime_id"))
    profiles = profile_scores(profile_lines, order).withColumn("hidden", number % 5 == 0).checkpoint()
    hidden = profiles.where("hidden").select("file_name", "anime_id", "hidden")
    shown = profiles.where("not hidden").select("file_name", "anime_id", "score")
    found = None
    for preset in (rec.BATCH, rec.WAREHOUSE, rec.COSINE):
        ranked = rec.recommend_groups(ratings, shown, preset, k, None, ["file_name"])
        place = F.when(F.col("hidden"), F.col("rank"))
        one = ranked.join(broadcast_if_small(hidden), ["file_name", "anime_id"], "left").groupBy("file_name").agg(
            F.lit(preset.name).alias("formula"), F.count(place).alias("found"), F.count_if(place <= n).alias("hits"),
            (F.avg(place) / F.count("*")).alias("mean_place"))
        found = one if found is None else found.union(one)
    files = profile_lines.select("file_name").distinct() \
        .join(hidden.groupBy("file_name").agg(F.count("*").alias("hidden")), "file_name", "left") \
        .select("file_name", F.explode(F.array(*(F.lit(p.name) for p in (rec.BATCH, rec.WAREHOUSE, rec.COSINE)))).alias("formula"), "hidden")
    return files.join(found, ["file_name", "formula"], "left").select(
        "file_name", "formula", *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hidden", "found", "hits")), "mean_place")
