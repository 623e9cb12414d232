import random
import re

import pytest
from pyspark.sql import functions as F

from reelrank.llm import near_duplicates as near
from reelrank.llm.components import components
from reelrank.llm.repeats import remove_repeats


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i : i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def groups(rows, k, percent=80):
    sets, root = {i: shingles(t, k) for i, t in rows}, {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                both = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]) and root[b] < root[a]:
                    root[a], changed = root[b], True
    return {i: (len(sets[i]), root[i], root[i] == i) for i in root}


def varied(seed):
    """Made-up texts: groups of copies with a few words changed, exact copies, and odd ones."""
    rng = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one"), (4, "ONE"), (5, "two words"), (6, "two  Words"), (7, "x" * 5000)]
    for _ in range(6):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice([30, 60, 90]))]
        for _ in range(9):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(9)}"
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("block", [near.BLOCK, 4])
def test_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK", block)
    monkeypatch.setattr(near, "SHARED", min(near.SHARED, block // 2))
    rows = varied(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("id", F.lit("x")).withColumn("cluster", F.lit(None))
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(docs, words=4).collect()}
    assert got == groups(rows, 4)


def test_groups_of_odd_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near.near_duplicates(none).count() == 0
    twice = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f")], none.schema)
    got = sorted((str(r.id), r.kept) for r in near.near_duplicates(twice).collect())
    assert [k for i, k in got if i == "5"] == [True, True] and ("7", False) in got and len(got) == 4


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {tuple(r) for r in components(links).collect()} == {(i, 0) for i in range(60)}


def without_repeats(rows, width):
    data = {i: (t or "").encode() for i, t in rows}
    seen = {}
    for i, d in data.items():
        for s in range(len(d) - width + 1):
            seen.setdefault(d[s : s + width], []).append((i, s))
    gone = {(i, s + j) for places in seen.values() if len(places) > 1 for i, s in places for j in range(width)}
    return {i: bytes(x for s, x in enumerate(d) if (i, s) not in gone) for i, d in data.items()}


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeats_match_brute_force(spark, monkeypatch, hot):
    monkeypatch.setattr("reelrank.llm.repeats.HOT", hot)
    rng = random.Random(5)
    noise = lambda n: "".join(rng.choice("abcdé ") for _ in range(n))
    shared = noise(120)
    rows = [(1, None), (2, ""), (3, "a" * 200), (4, "ab" * 30), (5, shared), (6, noise(50) + shared + noise(9)), (7, shared[10:90] + noise(70))]
    rows += [(i, noise(rng.randrange(90)) + shared[rng.randrange(60) :] + noise(20)) for i in range(8, 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("mask", F.lit(1))
    found = {r.id: r for r in remove_repeats(docs, width=40).collect()}
    want = without_repeats(rows, 40)
    assert {i: bytes(r.kept) for i, r in found.items()} == want
    assert all(r.n_bytes - r.n_removed == len(want[i]) for i, r in found.items())
    assert found[3].n_spans == 1 and found[1].n_spans == 0
    assert remove_repeats(docs.limit(0)).count() == 0
