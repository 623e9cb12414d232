"""Delete people from every table of a warehouse that names them.

A row goes when it names one of the people. Most tables have a column for the
user; a landed line names the user its body decodes to, or, if the body is
invalid, whatever name is still legible in it; a list export names its owner.

Each table is read once to count, and only what holds such rows is written
again without them: single days of the daily table, single files of the landed
lines and list exports. Readers keep the old version until the new one is
complete. No row is shuffled but for the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.codec import decode_frame
from reelrank.plans.warehouse import TABLES, Warehouse
from reelrank.session import work_dir

REPORT = "user_name string, store string, part string, n_deleted bigint"


def written_names(line: Column, longest: int) -> Column:
    """Every text that could be the user's name in a body that can't be decoded.

    These are the texts in single or double quotes, of ``longest`` characters at
    most, after a quoted ``user_name`` and a colon. A name may itself hold the
    quotes around it, so each closing quote within reach ends one candidate.
    """
    # the look-ahead leaves the text in place, so that a repeated field is found too
    field = rf"""(?s)(["'])user_name\1\s*:\s*(?=(["'].{{0,{longest + 1}}}))"""
    after = F.regexp_extract_all(line, F.lit(field), F.lit(2))
    ends = lambda text: F.filter(F.sequence(F.lit(2), F.greatest(F.length(text), F.lit(2))), lambda i: F.substring(text, i, F.lit(1)) == F.substring(text, 1, 1))
    return F.flatten(F.transform(after, lambda text: F.transform(ends(text), lambda i: F.substring(text, F.lit(2), i - 2))))


def _line_names(lines: DataFrame, longest: int) -> DataFrame:
    return decode_frame(lines, "line", lines.columns).withColumn(
        "names", F.when(F.col("valid"), F.array("user_name")).otherwise(written_names(F.col("line"), longest)))


def _owner_names(exports: DataFrame, longest: int) -> DataFrame:
    options = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}
    owners = F.from_xml(F.col("xml"), "owner array<struct<user_name: array<string>>>", options)["owner"]
    return exports.withColumn("names", F.flatten(F.filter(owners["user_name"], lambda names: names.isNotNull())))


def _user(column: str) -> Callable[[DataFrame, int], DataFrame]:
    return lambda rows, longest: rows.withColumn("names", F.array(column))


#: For each table its name in the report, and what adds the names that each row holds.
STORES: dict[str, tuple[str, Callable[[DataFrame, int], DataFrame]]] = {
    "watch_list_export": ("watch_list_export", _user("username")),
    "landing_lines": ("landing_lines", _line_names),
    "daily": ("daily_scores", _user("user_name")),
    "ratings": ("stored_ratings", _user("user_name")),
    "profile_exports": ("profile_exports", _owner_names),
    "live_ratings": ("live_ratings", _user("user_name")),
    "live_updates": ("live_updates", _user("user_name")),
    "watched": ("watched", _user("user_name")),
}


def forget_users(wh: Warehouse, names: Iterable[str]) -> DataFrame:
    """Delete the rows that name any of these people, compared exactly; returns what was deleted where.

    One row per ``user_name``, ``store`` and ``part`` (the landed file, the day
    or the export file; '' for tables without partitions) with ``n_deleted``,
    the person's rows there. A row that names two of the people counts for both.
    Rows without a name stay. A second run finds nothing.

    Replaced versions stay on disk for running readers until
    ``wh.remove_old_versions()``; those written by other runs are the owner's to
    delete. Run it while no stream writes to the warehouse, and after
    ``merge_streamed_days``: a rewritten day no longer tells which of its rows
    were streamed. ``names`` is a request's list and is sent to every task.
    """
    names = sorted({n for n in names if n is not None})
    if not names:
        return wh.spark.createDataFrame([], REPORT)
    asked = F.array_distinct(F.filter("names", lambda name: name.isin(names)))
    root, longest = work_dir(wh.spark, "forgotten"), max(map(len, names))
    for table, (store, with_names) in STORES.items():
        rows, column = wh.table(table), TABLES[table][1]
        part = F.col(column).cast("string") if column else F.lit("")
        counts = with_names(rows, longest).select(F.explode(asked).alias("name"), part.alias("part")) \
            .groupBy("name", "part").agg(F.count("*").alias("n_deleted"))
        counts.select(F.col("name").alias("user_name"), F.lit(store).alias("store"), "part", "n_deleted") \
            .write.parquet(f"{root}/{store}")
        parts = [r["part"] for r in wh.spark.read.schema(REPORT).parquet(f"{root}/{store}").select("part").distinct().collect()]
        if column and parts:
            kind = rows.schema[column].dataType
            rows = rows.where(F.col(column).isin([F.lit(p).cast(kind) for p in parts]))
        left = with_names(rows, longest).where(F.coalesce(F.size(asked), F.lit(0)) <= 0)
        if column and parts:
            wh.replace_parts(table, left, parts)
        elif parts:
            wh.replace(table, left)
    return wh.spark.read.schema(REPORT).parquet(*[f"{root}/{store}" for store, _ in STORES.values()])
