import random
import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from reelrank.llm import filter_audit
from reelrank.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string"


def fails(rows):
    """For each row the letters of the filters that it fails."""
    out, seen = [], {}
    for i, text, _ in rows:
        seen[text or ""] = min(seen.get(text or "", i), i)
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(re.search("[#$%&*|]", text)), seen[text] < i]
        out.append({x for x, f in zip("ABCDE", found, strict=True) if f})
    return out


def audit(rows, labels):
    failed, want = fails(rows), {}
    for part in {lang or "" for *_, lang in rows}:
        own = [(i, f) for (i, _, lang), f in zip(rows, failed, strict=True) if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, x in enumerate(order, 1):
                gone = [(i, f) for i, f in left if x in f]
                failing = [f for _, f in own if x in f]
                left = [(i, f) for i, f in left if x not in f]
                shares[x] += len(gone)
                lost = [sum(labels.get(i, (0, 0))[k] == 1 for i, _ in gone) for k in (0, 1)]
                want[part, "".join(order), step] = [len(left), len(gone), len(failing) - len(gone), sum(f == {x} for f in failing), *lost]
        for (p, order, step), v in want.items():
            if p == part:
                v.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in want.items()}


@pytest.mark.parametrize("bits", [16, 31])
def test_every_order_matches_plain_filters(spark, monkeypatch, bits):
    monkeypatch.setattr(filter_audit, "MOST_BITS", bits)
    rng = random.Random(1)
    rows = [(0, None, "en"), (1, "", None), (2, "", "en"), (3, " \t\n", ""), (4, "É" * 99 + "AAA", "fr"), (5, "É" * 96 + "AAAA", "fr"), (6, "x " * 200, "fr")]
    texts = [" ".join(f"{rng.choice(['w', 'W', 'é'])}{rng.randrange(rng.choice([60, 900]))}" for _ in range(rng.choice([150, 199, 200, 300]))) + rng.choice(["", " a|b", " 5%"]) for _ in range(40)]
    rows += [(i, rng.choice(texts), rng.choice(["en", "fr", None])) for i in rng.sample(range(10, 10**12), 120)]
    labels = {i: (rng.randrange(2), rng.randrange(2)) for i, *_ in rows[::2]}
    docs = spark.createDataFrame(rows, DOCS).repartition(5).withColumn("part", F.lit(1)).withColumn("hash", F.lit(1))
    found = audit_filters(docs, spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(77, None, None)], "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == audit(rows, labels)
    assert len(found) == 600 * 3


def test_filters_of_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0
    # repeated rows have no smaller id, and neither has a null id
    twice = spark.createDataFrame([(5, "a", "en"), (5, "a", "en"), (None, "a", "en"), (7, "a", "en")], DOCS)
    first = audit_filters(twice, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed) == (3, 1)


def test_only_texts_that_may_repeat_are_exchanged(spark):
    hashes = spark.range(0, 3000, 1, 7).select(F.xxhash64("id").alias("hash"))
    assert not filter_audit.repeated_cells(hashes.limit(0), 20).any()
    once = filter_audit.repeated_cells(hashes, 20)
    twice = filter_audit.repeated_cells(hashes.union(hashes.limit(10)), 20)
    assert 0 <= (twice & ~once != 0).sum() <= 20 and (twice | once == twice).all() and once.any() < 100
