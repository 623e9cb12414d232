"""Cleaning and de-duplicating rating events.

Export lines, daily load rows and decoded messages all reduce to events of
``user_name, anime_id, score, status`` plus an ordering column. A user name is
kept exactly as stored: case, white space and Unicode all distinguish users.
Status 2 means completed, and only completed events become ratings; the
status filter runs before de-duplication, so a later non-completed event never
retracts a completed score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions.text import int_text
from reelrank.schemas import COMPLETED

KEYS = ["user_name", "anime_id"]


def _missing_user(username: Column) -> Column:
    return username.isNull() | (username == "")


def export_events(raw: DataFrame, order: str = "line_no", extra: list[str] | None = None) -> DataFrame:
    """Type the four used export columns and add a rejection ``reason``; ``extra`` columns are kept as they are.

    ``raw`` has the export's text columns. Returns ``order, user_name,
    anime_id, score, status, reason`` for every line; ``reason`` is NULL for a
    usable line, else the first failing check: ``missing_user``,
    ``bad_anime_id``, ``bad_score`` or ``bad_status``. Integers must be
    integer text within the 32-bit signed range.
    """
    anime_id = int_text(F.col("anime_id"))
    score = int_text(F.col("my_score"))
    status = int_text(F.col("my_status")).cast("int")
    reason = (
        F.when(_missing_user(F.col("username")), F.lit("missing_user"))
        .when(anime_id.isNull(), F.lit("bad_anime_id"))
        .when(score.isNull(), F.lit("bad_score"))
        .when(status.isNull(), F.lit("bad_status"))
    )
    return raw.select(
        F.col(order),
        F.col("username").alias("user_name"),
        anime_id.alias("anime_id"),
        score.alias("score"),
        status.alias("status"),
        reason.alias("reason"),
        *(extra or []),
    )


def usable_events(raw: DataFrame, order: str = "line_no", extra: list[str] | None = None) -> DataFrame:
    """Export lines that pass every check, typed, with ``extra`` columns as they are.

    The checks are written as plain NOT NULL predicates so that every use of
    the result carries the same constraints and Spark can reuse one shuffle.
    """
    events = export_events(raw, order, extra).drop("reason")
    return events.where(
        F.col("user_name").isNotNull() & (F.col("user_name") != "")
        & F.col("anime_id").isNotNull() & F.col("score").isNotNull() & F.col("status").isNotNull()
    )


def rejected_lines(raw: DataFrame, order: str = "line_no") -> DataFrame:
    """Export lines that fail a check: ``order, reason``."""
    return export_events(raw, order).where(F.col("reason").isNotNull()).select(order, "reason")


def completed(events: DataFrame) -> DataFrame:
    """Events with status completed."""
    return events.where(F.col("status") == COMPLETED)


def latest_score(events: DataFrame, order: str, keys: list[str] | None = None) -> DataFrame:
    """One row per key with the score of its latest event by ``order``.

    A grouped ``max_by`` aggregates partially before the shuffle, so a key
    with many events - or a hot title - never lands whole in one task.
    """
    keys = keys or KEYS
    return events.groupBy(*keys).agg(F.max_by("score", order).alias("score"))


def clean_ratings(raw: DataFrame, order: str = "line_no") -> DataFrame:
    """Export lines to ratings: usable, completed, latest score per user and title."""
    return latest_score(completed(usable_events(raw, order)), order)


def annotate_last_score(raw: DataFrame, order: str = "line_no") -> DataFrame:
    """Every usable completed line with ``last_score``, its key's latest score.

    One window over (user, title): one scan and one shuffle. A hot title is
    spread over its users, and a person rates a title a few times at most.
    """
    lines = completed(usable_events(raw, order))
    last = F.max_by("score", order).over(Window.partitionBy(*KEYS))
    return lines.select(order, "user_name", "anime_id", "score", last.alias("last_score"))


def profile_scores(lines: DataFrame, order: str, group: str = "file_name") -> DataFrame:
    """Profile list lines to one score per title per profile.

    A line is usable when ``anime_id`` and ``my_score`` are integer text in the
    32-bit range; the latest usable line by ``order`` wins. There is no status
    filter.
    """
    typed = lines.select(
        group, order,
        int_text(F.col("anime_id")).alias("anime_id"),
        int_text(F.col("my_score")).alias("score"),
    ).where(F.col("anime_id").isNotNull() & F.col("score").isNotNull())
    return latest_score(typed, order, [group, "anime_id"])


def day_completed_scores(daily: DataFrame, day) -> DataFrame:
    """One day's load rows to one completed score per user and title.

    Rows carry no order within a day, so the highest score of the pair wins;
    a day loaded twice therefore gives the same result as once.
    """
    rows = daily.where(
        (F.col("dt") == F.lit(day).cast("date"))
        & (F.col("status") == COMPLETED)
        & F.col("user_name").isNotNull() & F.col("anime_id").isNotNull()
        & F.col("score").isNotNull()
    )
    return rows.groupBy(*KEYS).agg(F.max(F.col("score").cast("bigint")).alias("score"))


def latest_day_scores(daily: DataFrame) -> DataFrame:
    """Per user and title, the completed score of the latest day that has it.

    Within a day the highest score wins. This is what applying every day's
    batch in date order leaves behind, computed in one aggregation.
    """
    rows = daily.where(
        (F.col("status") == COMPLETED)
        & F.col("user_name").isNotNull() & F.col("anime_id").isNotNull()
        & F.col("score").isNotNull()
    ).select(*KEYS, "dt", F.col("score").cast("bigint").alias("score"))
    per_day = rows.groupBy(*KEYS, "dt").agg(F.max("score").alias("score"))
    return per_day.groupBy(*KEYS).agg(F.max_by("score", "dt").alias("score"))


def stored_ratings(table: DataFrame) -> DataFrame:
    """Rows of a ratings table usable by the recommender: no NULL column."""
    return table.where(
        F.col("user_name").isNotNull() & F.col("anime_id").isNotNull() & F.col("score").isNotNull()
    ).select("user_name", "anime_id", F.col("score").cast("bigint").alias("score"))
