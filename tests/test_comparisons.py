"""The evaluation of the ranking formulas, and what a further day changes in the suggestions."""

import datetime as dt

from reelrank.operators import recommend as rec
from reelrank.plans import batch


def test_hidden_titles_are_looked_up_in_each_ranking(spark):
    rated = [(f"u{u}", t, (u * t) % 9 + 1) for u in range(12) for t in range(1, 16) if (u + t) % 4]
    ratings = spark.createDataFrame(rated, "user_name string, anime_id bigint, score bigint")
    lines = [("a.csv", i, str(t), str(t % 7 + 1)) for i, t in enumerate([9, 1, 3, 5, 7, 2, 11, 12, 14, 99, 4])]
    lines += [("b.csv", 0, "2", "x"), ("b.csv", 1, None, "4"), ("c.csv", 0, "77", "5")]
    profile_lines = spark.createDataFrame(lines, "file_name string, line_order int, anime_id string, my_score string")
    got = {(r.file_name, r.formula): r for r in batch.evaluate_recommenders(ratings, profile_lines, n=2).collect()}
    assert set(got) == {(f, p) for f in ("a.csv", "b.csv", "c.csv") for p in ("batch", "warehouse", "cosine")}
    titles = sorted(int(t) for f, _, t, _ in lines if f == "a.csv")
    hidden = titles[4::5]
    shown = spark.createDataFrame([(t, t_score) for t, t_score in
                                   ((int(t), int(s)) for f, _, t, s in lines if f == "a.csv") if t not in hidden],
                                  "anime_id bigint, score bigint")
    for preset in (rec.BATCH, rec.WAREHOUSE, rec.COSINE):
        ranking = [r.anime_id for r in rec.recommend(ratings, shown, preset, n=None).collect()]
        places = [ranking.index(t) + 1 for t in hidden if t in ranking]
        row = got["a.csv", preset.name]
        assert (row.hidden, row.found, row.hits) == (len(hidden), len(places), sum(p <= 2 for p in places))
        assert abs(row.mean_place - sum(places) / len(places) / len(ranking)) < 1e-12
        for other in ("b.csv", "c.csv"):
            assert tuple(got[other, preset.name])[2:] == (0, 0, 0, None)
