import random

import pytest

from reelrank.operators.pairing import paired


@pytest.mark.parametrize("most", [3, 1000])
def test_every_pair_of_a_key_is_made_once(spark, most):
    rng = random.Random(5)
    left = [(rng.choice("aaab"), i) for i in range(40)] + [(None, 99)]
    right = [(rng.choice("aabc"), i) for i in range(30)] + [(None, 98)]
    got = paired(spark.createDataFrame(left, "k string, x int"), spark.createDataFrame(right, "k string, y int"), ["k"], most)
    assert got.columns == ["k", "x", "y"]
    assert sorted(map(tuple, got.collect())) == sorted((k, x, y) for k, x in left for q, y in right if k == q and k is not None)
