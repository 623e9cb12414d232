"""Daily lists of the titles whose audience grows most from one week to the next, kept from a stream.

Each micro-batch appends who completed which title on which day to ``watched``,
then lists anew the days that its records can change: those of its own days and
of the 13 days after each. A record counts on the day it was created, so a late
one corrects the lists of earlier days. Repeated rows of ``watched`` change
nothing, and so neither does a batch that is replayed after a failure.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.plans.warehouse import Warehouse
from reelrank.schemas import COMPLETED
from reelrank.streaming.landing import decoded_messages

WEEK = 7


def weekly_audience(watched: DataFrame) -> DataFrame:
    """``dt, anime_id, n_users``: the users with a row of the title on that day or the six days before it.

    A user counts from each of their days until the week is over or their next
    day takes over, so every user counts once a day and no names are exchanged
    to be told apart.
    """
    following = F.lead("dt").over(Window.partitionBy("user_name", "anime_id").orderBy("dt"))
    last = F.least(F.date_add("dt", WEEK - 1), F.date_sub(following, 1))
    return watched.select("user_name", "anime_id", "dt").distinct().withColumn("last", last) \
        .select("anime_id", F.explode(F.sequence("dt", "last")).alias("dt")) \
        .groupBy("dt", "anime_id").agg(F.count("*").alias("n_users"))


def growing_titles(watched: DataFrame, first: dt.date, last: dt.date, n: int) -> DataFrame:
    """``dt, rank, anime_id, n_users, n_before``: each day's ``n`` titles with the greatest growth above 0."""
    near = watched.where(F.col("dt").between(F.lit(first - dt.timedelta(2 * WEEK - 1)), F.lit(last)))
    days = F.explode(F.array(
        F.struct("dt", "n_users", F.lit(0).cast("bigint").alias("n_before")),
        F.struct(F.date_add("dt", WEEK).alias("dt"), F.lit(0).cast("bigint").alias("n_users"), F.col("n_users").alias("n_before"))))
    growth = F.col("n_users") - F.col("n_before")
    return weekly_audience(near).select("anime_id", days.alias("d")).select("anime_id", "d.*") \
        .where(F.col("dt").between(F.lit(first), F.lit(last))) \
        .groupBy("dt", "anime_id").agg(F.sum("n_users").alias("n_users"), F.sum("n_before").alias("n_before")) \
        .where(growth > 0) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("dt").orderBy(growth.desc(), "anime_id"))) \
        .where(F.col("rank") <= n).select("dt", "rank", "anime_id", "n_users", "n_before")


def _trend_writer(wh: Warehouse, n: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decoded_messages(batch).where(F.col("valid") & (F.col("status") == COMPLETED))
        days = rows.agg(F.min("dt").alias("first"), F.max("dt").alias("last")).first()
        if days["first"] is None:
            return
        wh.append("watched", rows.select("user_name", "anime_id", "dt").distinct())
        known = wh.table("watched").agg(F.max("dt")).first()[0]
        listed = wh.table("trending").agg(F.max("dt")).first()[0]
        # days after the last list are due as soon as there are records beyond them
        first = min(days["first"], listed + dt.timedelta(1)) if listed else days["first"]
        last = min(days["last"] + dt.timedelta(2 * WEEK - 1), known)
        kept = wh.table("trending").where(~F.col("dt").between(F.lit(first), F.lit(last)))
        wh.replace("trending", kept.unionByName(growing_titles(wh.table("watched"), first, last, n)))

    return write


def stream_trends(messages: DataFrame, wh: Warehouse, checkpoint: str, n: int = 15,
                  available_now: bool = True) -> StreamingQuery:
    """Start keeping the warehouse's ``trending`` table from a message stream; resumes from ``checkpoint``."""
    writer = messages.writeStream.foreachBatch(_trend_writer(wh, n)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
