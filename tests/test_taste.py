import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from reelrank.operators import taste
from reelrank.operators.numbering import numbered
from reelrank.plans import batch


def test_row_numbers_follow_the_order(spark):
    rows = spark.range(0, 5000, 1, 9).withColumn("x", F.xxhash64("id"))
    got = numbered(rows, "n", F.col("x").desc()).orderBy("n").collect()
    assert [r.n for r in got] == list(range(1, 5001))
    assert [r.x for r in got] == sorted((r.x for r in got), reverse=True)
    assert numbered(rows.limit(0), "n", "x").count() == 0


@pytest.mark.parametrize("titles", [30, 50_000])
def test_suggestions_are_the_highest_predictions_of_unseen_titles(spark, monkeypatch, titles):
    monkeypatch.setattr(taste, "TITLES_AT_ONCE", titles)
    rows = [(f"u{u}", t, (u * t) % 11) for u in range(40) for t in range(100) if (u * 7 + t * 3) % 5 == 0] + [("all", t, 5) for t in range(95)]
    ratings = spark.createDataFrame(rows, "user_name string, anime_id bigint, score int").checkpoint()
    tastes = taste.learn_tastes(ratings)
    tastes = tastes._replace(users=tastes.users.checkpoint(), titles=tastes.titles.checkpoint())
    found = taste.suggest_unseen(ratings, tastes, 7).collect()
    known = {(u, t) for u, t, _ in rows}
    names, ids = {u for u, *_ in rows}, {t for _, t, _ in rows}
    pairs = spark.createDataFrame([(u, t) for u in names for t in ids if (u, t) not in known], "user_name string, anime_id bigint")
    predicted = {(r.user_name, r.anime_id): r.predicted for r in taste.predict(pairs, tastes).collect()}
    for name in names:
        own = sorted((r for r in found if r.user_name == name), key=lambda r: r["rank"])
        best = sorted((-round(p, 9), t) for (u, t), p in predicted.items() if u == name)[:7]
        assert [r["rank"] for r in own] == list(range(1, len(best) + 1))
        assert [-r.predicted for r in own] == pytest.approx([p for p, _ in best])
        assert all((name, r.anime_id) not in known for r in own)
    assert len([r for r in found if r.user_name == "all"]) == len(ids - set(range(95)))


def test_many_users_are_dealt_over_many_tasks(spark, monkeypatch):
    def task_of_each_user(*_):
        def run(batches):
            for batch in batches:
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(TaskContext.get().partitionId())] * n), pa.array(range(n), pa.int64()), pa.array([0.0] * n)],
                    ["user_name", "anime_id", "predicted"])
        return run

    ratings = spark.range(200).selectExpr("concat('u', id) user_name", "id % 20 anime_id", "int(id % 11) score").checkpoint()
    tastes = taste.learn_tastes(ratings)
    monkeypatch.setattr(taste, "USERS_IN_TASK", 10)
    monkeypatch.setattr(taste, "_best", task_of_each_user)
    assert taste.suggest_unseen(ratings, tastes, 3).select("user_name").distinct().count() >= 15


def test_predictions_beat_the_mean_on_hidden_ratings(spark, data_root):
    errors = batch.taste_errors(spark, f"{data_root}/sf0.01").first()
    assert errors.hidden > 1000 and errors.model_error <= 1.05 * errors.mean_error
    # made-up people who like either even or odd titles
    liked = [(f"u{u}", t, 9 if (u + t) % 2 else 2, (u + t // 2) % 10 == 0) for u in range(60) for t in range(60)]
    ratings = spark.createDataFrame(liked, "user_name string, anime_id bigint, score int, hide boolean")
    errors = taste.prediction_errors(ratings, F.col("hide")).first()
    assert errors.model_error < 0.6 * errors.mean_error


def test_nobody_gets_suggestions_from_no_ratings(spark):
    none = spark.createDataFrame([], "user_name string, anime_id bigint, score int")
    assert taste.suggest_unseen(none, taste.learn_tastes(none), 5).count() == 0
