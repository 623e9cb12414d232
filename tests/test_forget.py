"""Deleting people from every table that names them, and leaving everything else as it was."""

import datetime as dt
import tempfile

import pytest

from reelrank.plans.forget import forget_users
from reelrank.plans.warehouse import open_warehouse
from reelrank.schemas import EXPORT_COLUMNS

# Names, landed lines and list exports made up for the test.
LINES = [
    ("a/1", '{"user_name": "ann", "anime_id": 1, "score": 5, "status": 2}'),
    ("a/1", '{"user_name": "Ann", "anime_id": 1, "score": 5, "status": 2}'),
    ("a/1", '{"user_name": "ann", "anime_id": 1, "sco'),
    ("a/1", "{'user_name' : 'ann', 'anime_id': 1}"),
    ("a/1", '{"user_name": "bob", "user_name": "ann", "user_name": "o\'x"y"}'),
    ("b'2", '{"user_name": "an'),
    ("b'2", '{"user_name": "cat", "anime_id": 1, "score": 5, "status": 2, "note": "ann"}'),
    ("b'2", ""),
    ("c%3", '{"user_name": 42, "anime_id": 1, "score": 5, "status": 2}'),
]
EXPORTS = [
    ("x/ann.xml", "<list><owner><user_name>ann</user_name></owner><anime><my_score>1</my_score></anime></list>"),
    ("x/cat.xml", "<list><owner><user_name>cat</user_name></owner><user_name>ann</user_name></list>"),
    ("x/bad.xml", "<list><owner>"),
]
ASKED = ["ann", "o'x\"y", "42", "nobody"]


@pytest.fixture()
def wh(spark):
    wh = open_warehouse(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    export = "line_no bigint, " + ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    wh.replace("watch_list_export", frame([(i, u, *[None] * 10) for i, u in enumerate(["ann", "ann", "ann ", None])], export))
    wh.replace("ratings", frame([("ann", 1, 5), ("bob", 1, 5), (None, 1, 5)], "user_name string, anime_id bigint, score bigint"))
    days = [("ann", 1, 5, 2, dt.date(2026, 4, 20)), ("bob", 1, 5, 2, dt.date(2026, 4, 20)),
            ("ann", 1, 5, 2, dt.date(2026, 4, 21)), (None, None, None, None, dt.date(2026, 4, 22))]
    wh.replace_parts("daily", frame(days, "user_name string, anime_id bigint, score bigint, status int, dt date"))
    wh.replace_parts("landing_lines", frame([(p, i, line) for i, (p, line) in enumerate(LINES)], "path string, line_no int, line string"))
    wh.replace_parts("profile_exports", frame(EXPORTS, "file_name string, xml string"))
    return wh


def _files(wh, table):
    return {r[0] for r in wh.table(table).select("_metadata.file_path").distinct().collect()}


def test_people_are_deleted_everywhere_and_others_stay(wh):
    before = {t: _files(wh, t) for t in ("daily", "landing_lines", "profile_exports")}
    got = {tuple(r) for r in forget_users(wh, ASKED).collect()}
    assert got == {
        ("ann", "watch_list_export", "", 2), ("ann", "stored_ratings", "", 1),
        ("ann", "daily_scores", "2026-04-20", 1), ("ann", "daily_scores", "2026-04-21", 1),
        ("ann", "landing_lines", "a/1", 4), ("o'x\"y", "landing_lines", "a/1", 1), ("42", "landing_lines", "c%3", 1),
        ("ann", "profile_exports", "x/ann.xml", 1),
    }
    assert sorted(r["line_no"] for r in wh.table("landing_lines").collect()) == [1, 5, 6, 7]
    assert {r["username"] for r in wh.table("watch_list_export").collect()} == {"ann ", None}
    assert {r["user_name"] for r in wh.table("ratings").collect()} == {"bob", None}
    assert {(r["user_name"], r["dt"].day) for r in wh.table("daily").collect()} == {("bob", 20), (None, 22)}
    assert {r["file_name"] for r in wh.table("profile_exports").collect()} == {"x/cat.xml", "x/bad.xml"}
    # parts without such rows keep their files
    assert len(_files(wh, "daily") & before["daily"]) == 1
    assert len(_files(wh, "landing_lines") & before["landing_lines"]) >= 1
    assert _files(wh, "profile_exports") < before["profile_exports"]
    assert forget_users(wh, ASKED).count() == 0


def test_a_landed_file_is_stored_once_however_many_tasks_hold_its_lines(spark, wh):
    lines = spark.range(0, 400, 1, 8).selectExpr("'d/' || id % 3 path", "int(id) line_no", "'' line")
    wh.replace_parts("landing_lines", lines)
    assert len({f for f in _files(wh, "landing_lines") if "path=d" in f}) == 3


def test_old_versions_last_until_they_are_removed(wh):
    old = wh.table("daily").where("dt = DATE '2026-04-20'").select("user_name")
    folder = wh.location("daily", "2026-04-20")
    forget_users(wh, ["ann"])
    assert sorted(r[0] for r in wh.spark.read.parquet(folder).select("user_name").collect()) == ["ann", "bob"]
    assert old.schema and wh.remove_old_versions() > 0
    assert not wh.spark.read.schema("user_name string").option("ignoreMissingFiles", True).parquet(wh.root + "/daily/*/*") \
        .where("user_name = 'ann'").count()
    assert wh.table("daily").count() == 2


def test_no_names_delete_nothing(wh):
    assert forget_users(wh, []).count() == forget_users(wh, [None]).count() == 0
