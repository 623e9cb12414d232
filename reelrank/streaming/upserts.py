"""Keep the ratings table, and the suggestions built on it, current from a stream.

Each micro-batch's valid completed events are reduced to one update per
(user, title): the latest ``created_at``, and among equal times the highest
score. A batch appends only these updates to ``live_updates``; ``current_ratings``
merges them with the ``live_ratings`` base on read, and ``fold_updates`` writes
a new base now and then. Every row remembers the creation time of the update
that set it, so a late event never overrides a newer score. Stored rows (never
updated) take any update. Because "latest wins" is order-free, the final table does not depend
on batch boundaries, arrival order or restarts, and a batch replayed after a
failure changes nothing.

After a batch that changed the ratings, ``suggestions_refresher`` can rebuild
the suggestions table from the new ratings. It merges only what the ranking
reads: the ratings of the profile's titles and those of the nearest users.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelrank.functions.codec import decode_frame
from reelrank.operators import recommend as rec
from reelrank.operators.ratings import stored_ratings
from reelrank.operators.sizing import broadcast_bounded
from reelrank.plans.warehouse import Warehouse
from reelrank.schemas import COMPLETED

KEYS = ["user_name", "anime_id"]


def completed_updates(messages: DataFrame) -> DataFrame:
    """One update per key: ``user_name, anime_id, score, updated_at``."""
    rows = decode_frame(messages, "value", ["created_at"]) \
        .where(F.col("valid") & (F.col("status") == COMPLETED))
    return latest_updates(rows.withColumnRenamed("created_at", "updated_at"))


def latest_updates(updates: DataFrame) -> DataFrame:
    """The latest update per key, and of those at the same time the highest score."""
    best = F.max(F.struct("updated_at", "score"))
    return updates.groupBy(*KEYS).agg(best.alias("b")).select(*KEYS, "b.score", "b.updated_at")


def apply_updates(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into a ``live_ratings`` table, latest update winning."""
    t = table.select(
        F.col("user_name").alias("t_user"), F.col("anime_id").alias("t_title"),
        F.col("score").alias("t_score"), F.col("updated_at").alias("t_at"), F.lit(True).alias("t_row"),
    )
    u = updates.select(
        F.col("user_name").alias("u_user"), F.col("anime_id").alias("u_title"),
        F.col("score").alias("u_score"), F.col("updated_at").alias("u_at"),
    )
    joined = t.join(u, (F.col("t_user") == F.col("u_user")) & (F.col("t_title") == F.col("u_title")), "full")
    from_table = F.col("t_row").isNotNull()
    newer = F.col("u_user").isNotNull() & (
        F.col("t_at").isNull()
        | (F.col("u_at") > F.col("t_at"))
        | ((F.col("u_at") == F.col("t_at")) & (F.col("u_score") > F.col("t_score")))
    )
    return joined.select(
        F.when(from_table, F.col("t_user")).otherwise(F.col("u_user")).alias("user_name"),
        F.when(from_table, F.col("t_title")).otherwise(F.col("u_title")).alias("anime_id"),
        F.when(newer | ~from_table, F.col("u_score")).otherwise(F.col("t_score")).alias("score"),
        F.when(newer | ~from_table, F.col("u_at")).otherwise(F.col("t_at")).alias("updated_at"),
    )


def current_ratings(wh: Warehouse, only: DataFrame | None = None) -> DataFrame:
    """The live ratings with every appended update applied.

    ``only`` limits them to its users or titles, given as ``user_name`` or ``anime_id``.
    """
    base, updates = wh.table("live_ratings"), wh.table("live_updates")
    if only is not None:
        base, updates = (rows.join(only, only.columns, "left_semi") for rows in (base, updates))
    return apply_updates(base, latest_updates(updates))


def fold_updates(wh: Warehouse) -> DataFrame:
    """Write the current ratings as the new base and start with no updates; call it while no stream runs.

    Stopped in between, it leaves updates that the base already holds, which change nothing.
    """
    base = wh.replace("live_ratings", current_ratings(wh))
    wh.replace("live_updates", wh.table("live_updates").limit(0))
    return base


def start_live_ratings(wh: Warehouse, base: DataFrame) -> DataFrame:
    """Start ``live_ratings`` from a stored ratings table (no row updated yet)."""
    return wh.replace("live_ratings", base.select(
        "user_name", "anime_id", F.col("score").cast("bigint").alias("score"),
        F.lit(None).cast("timestamp").alias("updated_at")))


def _batch_writer(wh: Warehouse, after: Callable[[], None] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        updates = completed_updates(batch)
        if updates.isEmpty():
            return
        wh.append("live_updates", updates)
        if after is not None:
            after()

    return write


def upsert_stream(messages: DataFrame, wh: Warehouse, checkpoint: str,
                  after: Callable[[], None] | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start upserting a message stream into the live ratings; resumes from ``checkpoint``.

    ``after`` is called after every batch that changed them.
    """
    writer = messages.writeStream.foreachBatch(_batch_writer(wh, after)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def live_ranking(wh: Warehouse, profile: DataFrame, k: int = 10_000) -> DataFrame:
    """``warehouse_ranking`` of the current ratings: ``anime_id, rate``."""
    profile = rec.mark_profile(profile.select("anime_id", "score"))
    shared = stored_ratings(current_ratings(wh, profile.select("anime_id")))
    near = rec.nearest_users(rec.similarities(rec.overlap_moments(shared, profile), rec.WAREHOUSE), k).checkpoint()
    own = stored_ratings(current_ratings(wh, broadcast_bounded(near.select("user_name"), k)))
    return rec.top_titles(rec.score_titles(own, near, profile, rec.WAREHOUSE, k), None).withColumnRenamed("rating", "rate")


def suggestions_refresher(wh: Warehouse, profile: DataFrame, k: int = 10_000) -> Callable[[], None]:
    """A callback that rebuilds the suggestions table from the live ratings."""
    def refresh() -> None:
        wh.replace("suggestions", live_ranking(wh, profile, k))

    return refresh
