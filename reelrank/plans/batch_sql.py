"""The batch ranking written as one Spark SQL statement.

The declarative twin of ``batch.rank_batch``: the same ratings, profile,
neighbours and scores, expressed as CTEs over DataFrames passed to
``spark.sql``. Its inputs are CSV files read by header name, so the column
order of the files does not matter.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators.sizing import BROADCAST_MAX_ROWS
from reelrank.sources.export import read_csv_by_header
from reelrank.sources.profiles import read_profile_csv

RANK_BATCH_SQL = resources.files("reelrank.plans").joinpath("rank_batch.sql").read_text()


def rank_batch_sql(spark: SparkSession, export_path: str, profile_path: str,
                   profile_file: str | None = None, k: int = 10_000,
                   profile_root: str | None = None) -> DataFrame:
    """Rank every candidate title for one profile file with the SQL statement.

    ``export_path`` holds the export CSV file(s); ``profile_path`` the profile
    CSV files, named relative to ``profile_root``. The first profile file by
    name is used by default. The profile is broadcast only when a count shows
    it is small.
    """
    export = read_csv_by_header(spark, export_path, ["username", "anime_id", "my_score", "my_status"])
    profiles = read_profile_csv(spark, profile_path, profile_root)
    if profile_file is None:
        profile_file = profiles.agg(F.min("file_name")).first()[0]
    size = profiles.where(F.col("file_name") == profile_file).count()
    hint = "/*+ BROADCAST(p) */" if size <= BROADCAST_MAX_ROWS else ""
    text = RANK_BATCH_SQL.replace("{k}", str(int(k))).replace("{hint}", hint)
    return spark.sql(text, args={"profile_file": profile_file}, export=export, profile_lines=profiles)
