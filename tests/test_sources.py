"""Readers of the export CSV and profile CSV files."""

import os
import tempfile

import pytest

from pyspark.sql import functions as F

from reelrank.plans.batch import ratings_from_csv
from reelrank.plans.warehouse import open_warehouse
from reelrank.plans.warehouse_jobs import import_profile_files
from reelrank.sources.export import read_csv_by_header, read_export_csv

HEADER = ("username,anime_id,my_watched_episodes,my_start_date,my_finish_date,my_score,my_status,"
          "my_rewatching,my_rewatching_ep,my_last_updated,my_tags\n")
# Export lines made up for the test: a re-rate, a later non-completed line, a
# quoted cell with a comma, doubled quotes and a line break, a short line, a
# name ending in a space, and cells that are not integers.
LINES = [
    'ann,1,3,0000-00-00,0000-00-00,5,2,0,0,0,\n',
    'ann,1,3,0000-00-00,0000-00-00,8,2,0,0,0,"a, ""b""\nc"\n',
    'ann,1,3,0000-00-00,0000-00-00,3,4,0,0,0,\n',
    'dan,1,3,0000-00-00,0000-00-00,0,2,0,0,0,\n',
    'bob,x,3,0000-00-00,0000-00-00,7,2,0,0,0,\n',
    'bob,2,3,0000-00-00,0000-00-00,,2,0,0,0,\n',
    ',2,3,0000-00-00,0000-00-00,7,2,0,0,0,\n',
    'eve,2\n',
    'ann ,2,3,0000-00-00,0000-00-00, 9 ,2,0,0,0,\n',
    'fay,3,3,0000-00-00,0000-00-00,+7,2,0,0,0,\n',
]


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write(text)


def test_export_csv_by_position(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "part-0.csv", HEADER + "".join(LINES[:5]))
    _write(folder, "part-1.csv", HEADER + "".join(LINES[5:]))
    raw = read_export_csv(spark, folder)
    assert raw.count() == len(LINES)
    tags = [r[0] for r in raw.where(F.col("my_tags").isNotNull()).select("my_tags").collect()]
    assert tags == ['a, "b"\nc']
    got = sorted(tuple(r) for r in ratings_from_csv(spark, folder).collect())
    assert got == [("ann", 1, 8), ("ann ", 2, 9), ("dan", 1, 0), ("fay", 3, 7)]


def test_csv_with_another_header_order_fails_instead_of_mixing(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "a.csv", "my_score,anime_id\n8,1\n")
    _write(folder, "b.csv", "anime_id,my_score\n4,5\n")
    with pytest.raises(Exception):
        read_csv_by_header(spark, folder, ["anime_id", "my_score"]).collect()


def test_export_without_line_breaks_is_read_in_parallel(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "part-0.csv", HEADER + "".join(f"u,{i},3,,,5,2,0,0,0,\n" for i in range(3000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        raw = read_export_csv(spark, folder, multi_line=False)
        assert raw.rdd.getNumPartitions() > 1
        assert [int(r.anime_id) for r in raw.orderBy("line_order").select("anime_id").collect()] == list(range(3000))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_xml_files_fill_the_profile_table(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    entry = "<anime><series_animedb_id>{}</series_animedb_id><my_score>{}</my_score><my_status>{}</my_status></anime>"
    # A list made up for the test.
    _write(folder, "me.xml", "<list>" + entry.format(5, 8, "Completed") + "\n" + entry.format(6, 7, "Dropped") + "</list>")
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    assert [tuple(r) for r in import_profile_files(spark, folder, wh, folder).collect()] == [("me.xml", 5, 8)]
