"""Warehouse jobs: profile import, merges and suggestion refreshes.

Each job takes a data folder holding the input tables as Parquet
(``profile_exports``, ``stored_ratings``, ``daily_scores``), does its work
through warehouse tables and returns the resulting table as read back. The
merging jobs take the warehouse that holds the ratings, so that each day builds
on the last; without one they start a fresh warehouse from ``stored_ratings``.

The ``warehouse`` similarity preset ranks with the log-cosine of each user's
co-rated scores, and scores a title by the similarity-weighted mean of the
neighbours' scores, where a neighbour who did not rate the title counts 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.text import int_text
from reelrank.operators import recommend as rec
from reelrank.operators.blocks import stored_blocks
from reelrank.operators.merge import merge_ratings
from reelrank.operators.numbering import numbered
from reelrank.operators.ratings import day_completed_scores, latest_day_scores, stored_ratings
from reelrank.operators.sizing import broadcast_if_small
from reelrank.plans.batch import first_name
from reelrank.plans.warehouse import Warehouse, open_warehouse
from reelrank.session import work_dir
from reelrank.sources.profiles import parse_export_entries, read_export_files
from reelrank.sources.tables import read_table

DEFAULT_K = 10_000
COMPLETED_TEXT = "Completed"


def new_warehouse(spark: SparkSession) -> Warehouse:
    """A fresh warehouse below the shared work folder."""
    return open_warehouse(spark, work_dir(spark, "warehouse"))


def kept_entries(entries: DataFrame) -> DataFrame:
    """Export entries that become profile rows.

    The id and score must be integer text (64-bit range) and the status text
    exactly ``Completed``, case and padding counting. Returns ``file_name,
    entry_no, anime_id, score``.
    """
    anime_id = int_text(F.col("id_text"), 64)
    score = int_text(F.col("score_text"), 64)
    return entries.select(
        "file_name", "entry_no", anime_id.alias("anime_id"), score.alias("score"),
        F.col("status_text"),
    ).where(
        F.col("anime_id").isNotNull() & F.col("score").isNotNull()
        & (F.col("status_text") == COMPLETED_TEXT)
    ).drop("status_text")


def import_rows(exports: DataFrame) -> DataFrame:
    """Profile rows of every export: ``file_name, anime_id, score``; repeated titles kept."""
    return kept_entries(parse_export_entries(exports)).select("file_name", "anime_id", "score")


def latest_import_rows(exports: DataFrame) -> DataFrame:
    """One row per title per export file, the entry latest in document order winning."""
    kept = kept_entries(parse_export_entries(exports))
    return kept.groupBy("file_name", "anime_id").agg(F.max_by("score", "entry_no").alias("score"))


def profile_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export entry, unfiltered: ``file_name, entry_no, id_text, score_text, status_text``."""
    return parse_export_entries(read_table(spark, data_dir, "profile_exports"))


def import_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every export into the profile table; returns the table."""
    wh = new_warehouse(spark)
    return wh.replace("profile", import_rows(read_table(spark, data_dir, "profile_exports")))


def import_profile_files(spark: SparkSession, path: str, wh: Warehouse, root: str | None = None) -> DataFrame:
    """Import XML export files into a warehouse's profile table; returns the table."""
    return wh.replace("profile", import_rows(read_export_files(spark, path, root)))


def import_profile_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every export with one score per title per file; returns the profile table."""
    wh = new_warehouse(spark)
    return wh.replace("profile", latest_import_rows(read_table(spark, data_dir, "profile_exports")))


def _export_profile(spark: SparkSession, data_dir: str, export_file: str | None) -> DataFrame:
    exports = read_table(spark, data_dir, "profile_exports")
    if export_file is None:
        export_file = first_name(exports, "file_name")
    one = exports.where(F.col("file_name") == export_file)
    return import_rows(one).select("anime_id", "score")


def warehouse_ranking(ratings: DataFrame, profile: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Full ranking ``anime_id, rate`` under the warehouse preset."""
    return rec.recommend(stored_ratings(ratings), profile, rec.WAREHOUSE, k, None) \
        .withColumnRenamed("rating", "rate")


def recommend_warehouse(spark: SparkSession, data_dir: str, export_file: str | None = None,
                        k: int = DEFAULT_K) -> DataFrame:
    """Rank every unseen title for one export and store it as the suggestions table."""
    wh = new_warehouse(spark)
    ranking = warehouse_ranking(read_table(spark, data_dir, "stored_ratings"),
                                _export_profile(spark, data_dir, export_file), k)
    return wh.replace("suggestions", ranking)


def recommend_warehouse_all_profiles(spark: SparkSession, data_dir: str,
                                     k: int = DEFAULT_K) -> DataFrame:
    """Warehouse ranking for every export in one job: ``file_name, rank, anime_id, rate``."""
    profiles = import_rows(read_table(spark, data_dir, "profile_exports")).checkpoint()
    ranked = rec.recommend_groups(stored_ratings(read_table(spark, data_dir, "stored_ratings")), profiles,
                                  rec.WAREHOUSE, k, None, ["file_name"])
    return ranked.withColumnRenamed("rating", "rate")


def nearest_users_warehouse(spark: SparkSession, data_dir: str, export_file: str | None = None,
                            k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` users nearest one export under the log-cosine formula."""
    profile = broadcast_if_small(_export_profile(spark, data_dir, export_file))
    ratings = stored_ratings(read_table(spark, data_dir, "stored_ratings"))
    moments = rec.overlap_moments(ratings, profile)
    return rec.nearest_users(rec.similarities(moments, rec.WAREHOUSE), k) \
        .select("user_name", "similarity")


def _day(spark: SparkSession, data_dir: str, day) -> str:
    if day is None:
        day = read_table(spark, data_dir, "daily_scores").agg(F.max("dt")).first()[0]
    return str(day)


def batch_completed_scores(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """One completed score per user and title for one loaded day (the latest by default)."""
    daily = read_table(spark, data_dir, "daily_scores")
    return day_completed_scores(daily, _day(spark, data_dir, day))


def _ratings_home(spark: SparkSession, data_dir: str, wh: Warehouse | None) -> tuple[Warehouse, DataFrame]:
    """The warehouse to write to and the ratings to start from."""
    if wh is not None:
        return wh, wh.table("ratings")
    return new_warehouse(spark), read_table(spark, data_dir, "stored_ratings")


def merge_day(wh: Warehouse, batch: DataFrame, mode: str = "upsert", stored: DataFrame | None = None) -> DataFrame:
    """Merge one day's batch into the ratings and store them; returns the new table.

    The ratings are the warehouse's own unless ``stored`` gives others.
    """
    return wh.replace("ratings", merge_ratings(wh.table("ratings") if stored is None else stored, batch, mode))


def merge_ratings_update(spark: SparkSession, data_dir: str, day=None, wh: Warehouse | None = None) -> DataFrame:
    """Merge one day into the ratings table without inserting new keys."""
    wh, stored = _ratings_home(spark, data_dir, wh)
    return merge_day(wh, batch_completed_scores(spark, data_dir, day), "update", stored)


def merge_ratings_upsert(spark: SparkSession, data_dir: str, day=None, wh: Warehouse | None = None) -> DataFrame:
    """Upsert one day into the ratings table."""
    wh, stored = _ratings_home(spark, data_dir, wh)
    return merge_day(wh, batch_completed_scores(spark, data_dir, day), "upsert", stored)


def backfill_ratings(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Upsert every loaded day, in day order, onto the stored ratings.

    Applying the days one after another leaves each key with the score of the
    latest day that has it, so the days are folded into one batch by a
    ``max_by`` over the day and merged once: one shuffle, whatever the
    number of days.
    """
    wh, stored = _ratings_home(spark, data_dir, wh)
    return merge_day(wh, latest_day_scores(read_table(spark, data_dir, "daily_scores")), "upsert", stored)


def refresh_suggestions(wh: Warehouse, batch: DataFrame, profile: DataFrame,
                        k: int = DEFAULT_K, stored: DataFrame | None = None) -> DataFrame:
    """Upsert ``batch`` into the ratings table, then rebuild the suggestions table."""
    merged = merge_day(wh, batch, "upsert", stored)
    return wh.replace("suggestions", warehouse_ranking(merged, profile, k))


def update_suggestions(spark: SparkSession, data_dir: str, day=None, export_file: str | None = None,
                       k: int = DEFAULT_K, wh: Warehouse | None = None) -> DataFrame:
    """Daily update: upsert one day into the ratings, then store the full ranking."""
    wh, stored = _ratings_home(spark, data_dir, wh)
    batch = batch_completed_scores(spark, data_dir, day)
    return refresh_suggestions(wh, batch, _export_profile(spark, data_dir, export_file), k, stored)


def suggestion_changes(spark: SparkSession, data_dir: str, first_day=None, second_day=None,
                       export_path: str | None = None, k: int = DEFAULT_K) -> DataFrame:
    """What a further day of ratings changes in one person's suggestions.

    The person's list is imported from the XML file ``export_path``, or is the
    first of the exports table. One warehouse is updated for the first day and then for the second (by
    default the two latest loaded ones). Returns ``anime_id, rate_before,
    rank_before, rate_after, rank_after`` for every title that either update
    suggests, with NULLs where it doesn't.
    """
    if first_day is None or second_day is None:
        days = read_table(spark, data_dir, "daily_scores").select("dt").distinct().orderBy(F.desc("dt")).limit(2).collect()
        second_day, first_day = days[0]["dt"], days[-1]["dt"]
    wh = new_warehouse(spark)
    wh.replace("ratings", read_table(spark, data_dir, "stored_ratings"))
    profile = _export_profile(spark, data_dir, None) if export_path is None else \
        import_profile_files(spark, export_path, wh).select("anime_id", "score")
    runs = []
    for day, when in ((first_day, "before"), (second_day, "after")):
        stored = refresh_suggestions(wh, batch_completed_scores(spark, data_dir, day), profile, k)
        ranked = numbered(stored, "rank", F.round("rate", 9).desc_nulls_last(), "anime_id")
        runs.append(ranked.select("anime_id", F.col("rate").alias(f"rate_{when}"), F.col("rank").cast("int").alias(f"rank_{when}")).checkpoint())
    return runs[0].join(runs[1], "anime_id", "full")


def neighbour_overlap_report(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                             at_once: int = rec.SHARED_AT_ONCE) -> DataFrame:
    """Per exported profile: candidate users, those whose overlap product is 0, and both among the ``k`` kept.

    A product of 0 gives the highest similarity, so such users are kept first.
    The profiles are compared in blocks, each stored before the next.
    """
    exports = read_table(spark, data_dir, "profile_exports")
    ratings = stored_ratings(read_table(spark, data_dir, "stored_ratings"))
    blocks = rec.profile_blocks(ratings, import_rows(exports).checkpoint(), ["file_name"], at_once=at_once)
    counted = (_overlap_counts(ratings, profiles, k) for profiles, _ in blocks)
    counts = next(counted) if len(blocks) == 1 else stored_blocks(spark, "overlaps", counted)
    return exports.select("file_name").join(counts, "file_name", "left") \
        .select("file_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns[1:]])


def _overlap_counts(ratings: DataFrame, profiles: DataFrame, k: int) -> DataFrame:
    moments = rec.overlap_moments(ratings, broadcast_if_small(profiles), ["file_name"])
    kept = rec.nearest_users(rec.similarities(moments, rec.WAREHOUSE, ["file_name"]), k, ["file_name"])
    zero = moments.where("sxy = 0").select("file_name", "user_name", F.lit(1).alias("zero"))
    all_counts = moments.groupBy("file_name").agg(
        F.count("*").alias("candidates"), F.count_if(F.col("sxy") == 0).alias("zero_product"))
    kept_counts = kept.join(zero, ["file_name", "user_name"], "left").groupBy("file_name").agg(
        F.count("*").alias("kept"), F.count("zero").alias("kept_zero"))
    return all_counts.join(kept_counts, "file_name", "left")
