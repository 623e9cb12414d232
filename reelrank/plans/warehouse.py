"""A warehouse of Parquet tables registered in the Spark catalog.

Tables:

* ``ratings``     - ``user_name string, anime_id bigint, score bigint``
* ``suggestions`` - ``anime_id bigint, rate double``
* ``daily``       - ``user_name string, anime_id bigint, score bigint,
  status int, dt date``, partitioned by ``dt``; scores and statuses are kept
  at full width.
* ``profile``     - ``file_name string, anime_id bigint, score bigint``
* ``live_ratings`` - the ratings plus ``updated_at``, the base of a stream's upserts
* ``live_updates`` - the updates a stream has appended since that base was written
* ``watch_list_export``, ``landing_lines``, ``profile_exports`` - raw inputs kept for
  later: the ratings export, the landed lines and the list exports, the last two
  with one partition for each of their files

Tables are created when absent. A table that is rebuilt from a query reading
the same table is written as a new version folder first and only then
repointed with ``ALTER TABLE ... SET LOCATION``: until the new version is
complete, readers keep seeing the old one, and a failed run leaves it intact.
Replaced versions stay on disk for such readers until ``remove_old_versions``.
Daily partitions are replaced with dynamic partition overwrite, so loading a
day touches no other day.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelrank.schemas import EXPORT_COLUMNS
from reelrank.session import delete_folder, list_dir

TABLES = {
    "ratings": ("user_name string, anime_id bigint, score bigint", None),
    "suggestions": ("anime_id bigint, rate double", None),
    "daily": ("user_name string, anime_id bigint, score bigint, status int, dt date", "dt"),
    "profile": ("file_name string, anime_id bigint, score bigint", None),
    # The ratings kept current by a stream: each row remembers the creation
    # time of the update that set its score (NULL for rows never updated).
    "live_ratings": ("user_name string, anime_id bigint, score bigint, updated_at timestamp", None),
    "live_updates": ("user_name string, anime_id bigint, score bigint, updated_at timestamp", None),
    # Who completed a title on which day, and each day's fastest growing titles.
    "watched": ("user_name string, anime_id bigint, dt date", None),
    "trending": ("dt date, rank int, anime_id bigint, n_users bigint, n_before bigint", None),
    "watch_list_export": ("line_no bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS), None),
    "landing_lines": ("line_no int, line string, path string", "path"),
    "profile_exports": ("xml string, file_name string", "file_name"),
}
#: Tables with one partition for each file of raw input.
PART_PER_FILE = ("landing_lines", "profile_exports")


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _part(column: str, value: str) -> str:
    return f"PARTITION ({column} = {_text(value)})"


class Warehouse:
    """Catalog database ``database`` whose table data lives under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "reelrank"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._current: dict[str | tuple[str, str], str] = {}
        self._replaced: list[str] = []

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_tables(self) -> "Warehouse":
        """Create the database and every table that does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_db'")
        for table, (columns, partition) in TABLES.items():
            part = f" PARTITIONED BY ({partition})" if partition else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING parquet{part} "
                f"LOCATION '{self.root}/{table}/v-initial'"
            )
        return self

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Replace an unpartitioned table's contents with ``rows``.

        ``rows`` may read the table itself: they are written to a new version
        folder, and the table is repointed only after that write succeeded.
        """
        columns = [c.split(" ")[0] for c in TABLES[table][0].split(", ")]
        target = f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"
        rows.select(*columns).write.mode("errorifexists").parquet(target)
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(f"{self.database}.{table}")
        if table in self._current:
            self._replaced.append(self._current[table])
        self._current[table] = target
        return self.table(table)

    def replace_parts(self, table: str, rows: DataFrame, parts: Iterable = ()) -> None:
        """Replace the partitions ``parts`` of a table by ``rows``, and add those that ``rows`` has besides.

        ``rows`` may read the table itself: the partitions are repointed only
        after all rows are written, and those without rows are dropped. Other
        partitions stay as they are.

        Where each partition is a single file of raw input, its rows are first
        brought together, so that the number of stored files doesn't grow with
        the number of tasks as well.
        """
        columns, column = [c.split(" ")[0] for c in TABLES[table][0].split(", ")], TABLES[table][1]
        target = f"{self.root}/{table}/v-{uuid.uuid4().hex[:12]}"
        if table in PART_PER_FILE:
            rows = rows.repartition(column)
        # tasks put their files in place themselves: nobody reads the new folder before all are done
        rows.select(*columns).write.mode("errorifexists").option("mapreduce.fileoutputcommitter.algorithm.version", 2) \
            .partitionBy(column).parquet(target)
        written = {unquote(f.split("=", 1)[1]): f"{target}/{f}" for f in list_dir(self.spark, target) if "=" in f}
        old = {str(p) for p in parts}
        added = [f"{_part(column, p)} LOCATION {_text(written[p])}" for p in sorted(written.keys() - old)]
        if added:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD {' '.join(added)}")
        for part in sorted(old):
            change = f"{_part(column, part)} SET LOCATION {_text(written[part])}" if part in written else f"DROP {_part(column, part)}"
            self.spark.sql(f"ALTER TABLE {self.name(table)} {change}")
            if (table, part) in self._current:
                self._replaced.append(self._current.pop((table, part)))
        self._current |= {(table, part): folder for part, folder in written.items()}
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def remove_old_versions(self) -> int:
        """Delete the table versions that this object wrote and has since replaced; returns their number.

        Call it when no query reads them any more. Versions written by other runs are left alone.
        """
        done = len(self._replaced)
        while self._replaced:
            delete_folder(self.spark, self._replaced.pop())
        return done

    def append(self, table: str, rows: DataFrame) -> None:
        """Add rows to an unpartitioned table."""
        columns = [c.split(" ")[0] for c in TABLES[table][0].split(", ")]
        rows.select(*columns).write.insertInto(self.name(table))
        # a stream's batch is written by a session of its own, which doesn't refresh this one's list of files
        self.spark.catalog.refreshTable(f"{self.database}.{table}")

    def replace_day(self, day, rows: DataFrame, append: bool = False) -> DataFrame:
        """Write ``rows`` as the daily table's partition ``dt = day``.

        The partition is replaced (a static partition overwrite, which leaves
        every other day alone); with ``append`` the rows are added instead.
        Returns the partition as stored.
        """
        view = f"reelrank_load_{uuid.uuid4().hex[:12]}"
        rows.select("user_name", "anime_id", "score", "status").createOrReplaceTempView(view)
        verb = "INTO" if append else "OVERWRITE"
        try:
            self.spark.sql(
                f"INSERT {verb} TABLE {self.name('daily')} PARTITION (dt = DATE '{day}') "
                f"SELECT user_name, anime_id, score, status FROM `{view}`"
            )
        finally:
            self.spark.catalog.dropTempView(view)
        self.spark.catalog.refreshTable(f"{self.database}.daily")
        return self.day(day)

    def day(self, day) -> DataFrame:
        """The daily table's partition ``dt = day``."""
        return self.table("daily").where(f"dt = DATE '{day}'")

    def add_days(self, days: list[str]) -> None:
        """Make files put into the daily table's partition folders of these days visible."""
        # adding a day again would point it back at its first folder
        known = {r["partition"] for r in self.spark.sql(f"SHOW PARTITIONS {self.name('daily')}").collect()}
        new = [day for day in sorted(days) if f"dt={day}" not in known]
        if new:
            parts = " ".join(f"PARTITION (dt = DATE '{day}')" for day in new)
            self.spark.sql(f"ALTER TABLE {self.name('daily')} ADD IF NOT EXISTS {parts}")
        self.spark.catalog.refreshTable(f"{self.database}.daily")

    def take_over_daily(self, rows: DataFrame) -> None:
        """Take over an existing daily table (``rows`` with ``dt``) in one job.

        The rows are appended into the table's folder partitioned by day and
        the partitions are then registered with the catalog.
        """
        location = self.location("daily")
        columns = [c.split(" ")[0] for c in TABLES["daily"][0].split(", ")]
        rows.select(*columns).write.mode("append").partitionBy("dt").parquet(location)
        self.spark.sql(f"ALTER TABLE {self.name('daily')} RECOVER PARTITIONS")
        self.spark.catalog.refreshTable(f"{self.database}.daily")

    def location(self, table: str, part: str | None = None) -> str:
        """The folder a table, or one of its partitions, currently points at."""
        spec = "" if part is None else f" {_part(TABLES[table][1], part)}"
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name(table)}{spec}").collect()
        return next(r["data_type"] for r in rows if r["col_name"] == "Location")


def open_warehouse(spark: SparkSession, root: str, database: str | None = None) -> Warehouse:
    """Open (and create when absent) a warehouse rooted at ``root``."""
    database = database or "reelrank_" + uuid.uuid4().hex[:8]
    return Warehouse(spark, root, database).create_tables()
