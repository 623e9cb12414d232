"""Merging a day's batch into the ratings table."""

import datetime as dt

from pyspark.sql import functions as F
from reelrank.operators.ratings import day_completed_scores
from reelrank.plans.warehouse import open_warehouse
from reelrank.plans.warehouse_jobs import merge_ratings_upsert

SCHEMA = "user_name string, anime_id bigint, score bigint"


def _batch(spark):
    # Events of one day in order; the last one is an undecodable body.
    rows = [("ann", 1, 7, 2), ("ann", 1, 8, 2), ("ann", 2, 1, 4), ("bob", 1, 6, 2), (None, None, None, None)]
    daily = spark.createDataFrame(rows, "user_name string, anime_id bigint, score bigint, status int") \
        .withColumn("dt", F.lit("2026-04-01").cast("date"))
    return day_completed_scores(daily, "2026-04-01")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_days_build_on_each_other_in_one_warehouse(spark, tmp_path):
    wh = open_warehouse(spark, str(tmp_path / "warehouse"))
    days = "user_name string, anime_id bigint, score bigint, status int, dt date"
    rows = [("ann", 1, 3, 2, dt.date(2026, 4, 1)), ("bob", 2, 5, 2, dt.date(2026, 4, 1)), ("ann", 1, 9, 2, dt.date(2026, 4, 2))]
    spark.createDataFrame(rows, days).write.parquet(str(tmp_path / "daily_scores.parquet"))
    merge_ratings_upsert(spark, str(tmp_path), "2026-04-01", wh)
    got = merge_ratings_upsert(spark, str(tmp_path), "2026-04-02", wh)
    assert _rows(got) == [("ann", 1, 9), ("bob", 2, 5)]
    assert wh.remove_old_versions() == 1 and _rows(wh.table("ratings")) == _rows(got)
