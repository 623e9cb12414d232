"""The warehouse ranking and the daily refresh, compared with plain versions."""

import math
import random
import tempfile

import pytest
from reelrank.plans import warehouse_jobs

SCORES = "user_name string, anime_id bigint, score bigint"


def ranking(ratings, profile, k):
    """{title: rate} from {(user, title): score} and {title: score}."""
    likeness = {}
    for user in {u for u, _ in ratings}:
        both = [(s, profile[t]) for (u, t), s in ratings.items() if u == user and t in profile]
        if both:
            xy, xx, yy = (sum(v) for v in zip(*((x * y, x * x, y * y) for x, y in both), strict=True))
            likeness[user] = round(math.log(xy) - (math.log(xx) + math.log(yy)) / 2, 9) if xy > 0 else 0.0
    near = sorted(likeness, key=lambda u: (-likeness[u], u))[:k]
    total, sums = sum(likeness[u] for u in near), {}
    for (u, t), s in ratings.items():
        if u in near and t not in profile:
            sums[t] = sums.get(t, 0) + likeness[u] * s
    return {t: s / total if total else None for t, s in sums.items()}


def test_profile_is_ranked_by_its_nearest_users(spark, tmp_path):
    rng = random.Random(2)
    ratings = {(f"u{u}", t): rng.randrange(11) for u in range(30) for t in rng.sample(range(1, 40), 12)}
    profile = {t: rng.randrange(1, 11) for t in range(1, 12)}
    entries = "".join(f"<anime><series_animedb_id>{t}</series_animedb_id><my_score>{s}</my_score><my_status>Completed</my_status></anime>" for t, s in profile.items())
    rows = [(*key, s) for key, s in ratings.items()] + [("u1", None, 3), (None, 1, 3), ("u2", 99, None)]
    spark.createDataFrame(rows, SCORES).write.parquet(f"{tmp_path}/stored_ratings.parquet")
    spark.createDataFrame([("a.xml", f"<list>{entries}</list>"), ("b.xml", "<list></list>")], "file_name string, xml string").write.parquet(f"{tmp_path}/profile_exports.parquet")
    for k in (3, 10_000):
        got = {r.anime_id: r.rate for r in warehouse_jobs.recommend_warehouse(spark, str(tmp_path), k=k).collect()}
        assert got == pytest.approx(ranking(ratings, profile, k), abs=1e-6)


def test_overlap_report_is_the_same_in_many_blocks(spark, tmp_path):
    """Made-up exports and ratings; each block holds few of the profiles."""
    entry = "<anime><series_animedb_id>{}</series_animedb_id><my_score>{}</my_score><my_status>Completed</my_status></anime>"
    exports = [(f"f{p}", "<list>" + "".join(entry.format((p * 3 + i) % 11, i) for i in range(p)) + "</list>") for p in range(6)]
    spark.createDataFrame(exports, "file_name string, xml string").write.parquet(str(tmp_path / "profile_exports.parquet"))
    spark.createDataFrame([(f"u{i % 7}", i % 11, i % 10) for i in range(70)], "user_name string, anime_id bigint, score bigint") \
        .write.parquet(str(tmp_path / "stored_ratings.parquet"))
    whole, blocks = (sorted(map(tuple, warehouse_jobs.neighbour_overlap_report(spark, str(tmp_path), 3, size).collect())) for size in (10**9, 20))
    assert blocks == whole and len(whole) == 6 and whole[0][1:] == (0, 0, 0, 0) and whole[5][1] == 7
