import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reelrank.llm import simhash
from reelrank.llm.simhash import near_links, simhash_groups


def fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    runs = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, radius):
    """The smallest id that links of at most `radius` bits connect each id to."""
    root = {}
    for first in sorted(prints):
        edge = [] if first in root else [first]
        while edge:
            root.update(dict.fromkeys(edge, first))
            edge = [b for b in prints if b not in root and any((prints[a] ^ prints[b]).bit_count() <= radius for a in edge)]
    return root


def test_fingerprints_and_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "STRETCH", 40)
    rng = random.Random(3)
    texts = [None, "", " \t", "one", "ONE", "two words", "two  Words", "x" * 3000]
    for _ in range(12):
        base = [f"w{rng.randrange(400)}é" for _ in range(rng.choice([60, 200]))]
        texts += [" ".join(base[:i] + ["new"] + base[i:]) for i in rng.sample(range(50), 5)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("fingerprint", F.lit("x"))
    found = {r.id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash_groups(docs, words=3, radius=3).collect()}
    prints = {i: fingerprint(t, 3) for i, t in enumerate(texts)}
    assert {i: f for i, (f, _) in found.items()} == prints
    assert {i: c for i, (_, c) in found.items()} == groups(prints, 3)
    assert len(set(groups(prints, 3).values())) < len(texts) - 10


@pytest.mark.parametrize("crowd", [4, 1 << 15])
@pytest.mark.parametrize("radius", [0, 2])
def test_no_link_between_near_fingerprints_is_lost(spark, monkeypatch, crowd, radius):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(8)
    values = {rng.getrandbits(64) for _ in range(150)}
    for centre in list(values)[:6]:  # crowded regions, and values that share most bits
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 5))) for _ in range(40)}
    values |= {v & 0xFFFF for v in list(values)[:60]}
    prints = dict(enumerate(sorted(values)))
    rows = [(v - (v >> 63 << 64), i) for i, v in prints.items()]
    links = near_links(spark.createDataFrame(rows, "fingerprint long, id long").repartition(4), radius).collect()
    assert all((prints[a] ^ prints[b]).bit_count() > 0 for a, b in links)
    reached = {i: i for i in prints}

    def top(i):
        while reached[i] != i:
            i = reached[i]
        return i

    for a, b in links:
        x, y = sorted((top(a), top(b)))
        reached[y] = x
    assert {i: top(i) for i in prints} == groups(prints, radius)


def test_thresholds_avoid_a_part_that_tells_nothing():
    even, flat = np.full(1 << 16, 10), np.zeros(1 << 16, np.int64)
    flat[0] = 10 << 16
    assert simhash.thresholds(np.stack([even, flat, even, even]), 2) == [0, -1, 0, 0]
    assert sum(t + 1 for t in simhash.thresholds(np.stack([flat, flat, flat, even]), 2)) == 3


def test_groups_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert simhash_groups(none).count() == 0
    rows = spark.createDataFrame([(5, "a b c"), (5, "a b c"), (None, "a b c"), (7, "A b  c")], none.schema)
    assert sorted((str(r.id), r.component_id) for r in simhash_groups(rows).collect()) == [("5", 5), ("5", 5), ("7", 5), ("None", None)]
