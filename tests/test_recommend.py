"""The recommender on a small hand-built data set with known answers.

The profile rates title 1 with 8 and title 2 with 6. The users cover a
perfect match, a close match, a single shared title, a zero overlap product,
no overlap at all and a weak match.
"""

import pytest
from pyspark.sql import functions as F

from reelrank.operators import recommend as rec

RATINGS = [
    ("ann", 1, 8), ("ann", 2, 6), ("ann", 3, 10),
    ("bob", 1, 6), ("bob", 2, 8), ("bob", 3, 5), ("bob", 4, 9),
    ("cat", 1, 1), ("cat", 4, 2), ("cat", 5, 7),
    ("dan", 1, 0), ("dan", 5, 10),
    ("eve", 6, 10),
    ("fay", 1, 2), ("fay", 2, 10), ("fay", 5, 4),
]
PROFILE = [(1, 8), (2, 6)]


@pytest.fixture(scope="module")
def frames(spark):
    ratings = spark.createDataFrame(RATINGS, "user_name string, anime_id bigint, score bigint")
    profile = spark.createDataFrame(PROFILE, "anime_id bigint, score bigint")
    return ratings, profile


def ranking(frames, preset, k):
    ratings, profile = frames
    return {r["anime_id"]: r["rating"] for r in rec.recommend(ratings, profile, preset, k).collect()}


def neighbours(frames, preset, k):
    ratings, profile = frames
    sims = rec.similarities(rec.overlap_moments(ratings, profile), preset)
    return [r["user_name"] for r in rec.nearest_users(sims, k).collect()]


@pytest.mark.parametrize("preset,k,order,expected", [
    (rec.BATCH, 10_000, ["ann", "bob", "fay", "cat", "dan"], {3: 0.228987, 4: 0.135345, 5: 0.052126}),
    (rec.BATCH, 2, ["ann", "bob"], {3: 0.289710, 4: 0.171391}),
    (rec.WAREHOUSE, 10_000, ["ann", "cat", "dan", "bob", "fay"], {3: 0.609521, 4: 1.097139, 5: 3.512383}),
    (rec.WAREHOUSE, 2, ["ann", "cat"], {3: None, 4: None, 5: None}),
    (rec.COSINE, 10_000, ["ann", "cat", "bob", "fay", "dan"], {3: 3.994342, 4: 2.871608, 5: 2.693742}),
    (rec.COSINE, 2, ["ann", "cat"], {3: 5.0, 4: 1.0, 5: 3.5}),
])
def test_hand_fixture(frames, preset, k, order, expected):
    assert neighbours(frames, preset, k) == order
    got = ranking(frames, preset, k)
    assert set(got) == set(expected)
    for title, value in expected.items():
        if value is None:
            assert got[title] is None
        else:
            assert got[title] == pytest.approx(value, abs=1e-6)


def test_title_only_a_non_neighbour_rated_is_never_suggested(frames):
    assert 6 not in ranking(frames, rec.BATCH, 10_000)


def test_profile_titles_are_never_suggested(frames):
    for preset in (rec.BATCH, rec.WAREHOUSE, rec.COSINE):
        assert not {1, 2} & set(ranking(frames, preset, 10_000))


def test_empty_profile_gives_no_rows(spark, frames):
    ratings, _ = frames
    empty = spark.createDataFrame([], "anime_id bigint, score bigint")
    assert rec.recommend(ratings, empty, rec.BATCH, 10).collect() == []


def test_grouped_ranking_equals_one_profile_at_a_time(spark, frames):
    ratings, profile = frames
    other = spark.createDataFrame([(3, 10), (5, 4)], "anime_id bigint, score bigint")
    both = profile.withColumn("p", F.lit("a")).unionByName(other.withColumn("p", F.lit("b")))
    for preset in (rec.BATCH, rec.WAREHOUSE):
        grouped = rec.recommend(ratings, both, preset, 2, 15, group=["p"], n_groups=2).collect()
        for name, single in (("a", profile), ("b", other)):
            want = [(r["anime_id"], r["rating"]) for r in rec.recommend(ratings, single, preset, 2, 15).collect()]
            got = [(r["anime_id"], r["rating"]) for r in sorted(
                (g for g in grouped if g["p"] == name), key=lambda g: g["rank"])]
            assert got == want


def test_grouped_top_k_with_small_buckets_equals_global_order(spark):
    rows = [("g", f"u{i:03d}", float((i * 37) % 11), (i * 37) % 11 * 1000) for i in range(200)]
    scored = spark.createDataFrame(rows, "g string, user_name string, similarity double, units bigint")
    got = [r["user_name"] for r in rec.nearest_users(scored, 25, ["g"], buckets=7)
           .orderBy(F.col("units").desc(), "user_name").collect()]
    want = [u for _, u, _, _ in sorted(rows, key=lambda r: (-r[3], r[1]))][:25]
    assert got == want


def test_results_do_not_depend_on_partitioning(frames):
    ratings, profile = frames
    base = rec.recommend(ratings, profile, rec.BATCH, 3).collect()
    spread = rec.recommend(ratings.repartition(5), profile.repartition(3), rec.BATCH, 3).collect()
    assert base == spread


def test_plan_has_no_python_or_cartesian_product(frames):
    ratings, profile = frames
    plan = rec.recommend(ratings, profile, rec.BATCH, 3, 15)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_large_scores_count_in_full(spark):
    ratings = spark.createDataFrame([("u", 1, 4000000000), ("u", 2, 1), ("u", 3, 5)], "user_name string, anime_id long, score long")
    profile = ratings.select("anime_id", "score")
    row = rec.overlap_moments(ratings, profile).first()
    assert row.n_shared == 3 and int(row.sxy) == 4000000000**2 + 26
    assert abs(rec.similarities(rec.overlap_moments(ratings, profile), rec.WAREHOUSE).first().similarity) < 1e-9


def test_blocks_of_profiles_equal_single_runs(spark):
    ratings = spark.createDataFrame([(f"u{i % 7}", i % 11, i % 10 + 1) for i in range(70)],
                                    "user_name string, anime_id bigint, score bigint")
    rows = [(f"p{p}", (p * 3 + i) % 11, i + 1) for p in range(5) for i in range(4)]
    profiles = spark.createDataFrame(rows, "file_name string, anime_id bigint, score bigint")
    got = rec.recommend_groups(ratings, profiles, rec.WAREHOUSE, 3, None, ["file_name"], block_rows=6)
    for p in range(5):
        one = rec.recommend(ratings, profiles.where(F.col("file_name") == f"p{p}").drop("file_name"), rec.WAREHOUSE, 3)
        mine = got.where(F.col("file_name") == f"p{p}").orderBy("rank").select("anime_id", "rating")
        assert mine.collect() == one.collect()
    assert rec.recommend_groups(ratings, profiles.limit(0), rec.WAREHOUSE, 3, None, ["file_name"]).count() == 0
