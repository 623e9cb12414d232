import random
from collections import defaultdict
from math import sqrt

from reelrank.operators.similar_titles import most_similar_titles


def test_titles_in_many_blocks_equal_plain_cosines(spark):
    """Made-up scores; every block holds three titles at most, and pairs are never exchanged."""
    rng, rated = random.Random(4), defaultdict(dict)
    for _ in range(160):
        rated[f"u{rng.randrange(20)}"][rng.randrange(11) * 7] = rng.randrange(11)
    ratings = spark.createDataFrame([(u, t, s) for u, own in rated.items() for t, s in own.items()], "user_name string, anime_id bigint, score bigint")
    norm = lambda title: sqrt(sum(own.get(title, 0) ** 2 for own in rated.values()))
    titles, want = sorted({t for own in rated.values() for t in own}), []
    for a in titles:
        alike = []
        for b in titles:
            both = [own[a] * own[b] for own in rated.values() if a in own and b in own]
            if a != b and sum(both) > 0:
                alike.append((-round(sum(both) / (norm(a) * norm(b)), 9), b, len(both)))
        want += [(a, i + 1, b, -s, n) for i, (s, b, n) in enumerate(sorted(alike)[:4])]
    assert sorted(map(tuple, most_similar_titles(ratings, 4, block_titles=3).collect())) == want
    assert most_similar_titles(ratings.limit(0), 4).count() == 0
