import math
import os
import random
import struct
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelrank.llm import language, language_model, licences, packing, quality, queries, secrets
from reelrank.llm import fingerprints as fp
from reelrank.llm.decontamination import RADIUS, HammingIndex, contaminated
from reelrank.llm.queries import tokenizer_file

DOCS = "doc_id long, text string"


def test_packing_gives_back_every_token(spark):
    texts = [None, "", "Hello  world's\n\n 12 é\0 x ", "a " * 3000, "same", "same", "one <|endoftext|> two<|endoftext|><|endoftext|>\n<|endoftext>"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("length", F.lit("x"))
    rows = packing.pack(docs, tokenizer_file()).collect()
    model = Tokenizer.from_file(tokenizer_file())
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.id == i), key=lambda r: r.start)
        ids = [x for r in own for (x,) in struct.iter_unpack("<I", r.token_ids)]
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == [sum(r.length for r in own[:k]) for k in range(len(own))]
    assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 for r in rows)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_buckets_are_written_by_length(spark, tmp_path):
    packing.write_buckets(packing.pack(spark.createDataFrame([(1, "a b c d e")], DOCS), tokenizer_file()), f"{tmp_path}/packed")
    assert "length=4" in os.listdir(f"{tmp_path}/packed")


def test_benchmark_items_are_found_and_others_not(spark):
    rng = random.Random(2)
    words = lambda n: [f"w{rng.randrange(2000)}" for _ in range(n)]
    items = [(i, words(40)) for i in range(6)] + [(9, words(3))]
    changed = [*items[1][1][:-1], "other"]
    half = items[2][1][:20]
    texts = [words(50) + items[0][1] + words(10), changed + words(300), half + words(60), None, "", items[3][1], words(30) + items[9 - 3][1]]
    docs = spark.createDataFrame([(i, t if t is None else " ".join(t)) for i, t in enumerate(texts)], DOCS).withColumn("item_id", F.lit(0))
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items] + [(None, None)], "item_id long, text string")
    got = {(r.id, r.item_id): r for r in contaminated(docs, benchmark).collect()}
    assert set(got) == {(0, "0"), (1, "1"), (5, "3"), (6, "9")}
    assert (got[6, "9"].similarity, got[6, "9"].first_word, got[6, "9"].n_words) == (1, 30, 3)
    assert got[0, "0"].similarity == 1 and got[0, "0"].first_word == 50
    assert contaminated(docs, benchmark.limit(0)).count() == 0


def test_hamming_index_finds_all_within_the_radius():
    rng = np.random.default_rng(3)
    items = rng.integers(0, 1 << 64, 3000, np.uint64)
    index = HammingIndex(np.concatenate([items, items[:5]]))
    for i in range(200):
        flips = rng.choice(64, i % (RADIUS + 3), replace=False).astype(np.uint64)
        value = items[i] ^ np.bitwise_or.reduce(np.uint64(1) << flips, initial=np.uint64(0))
        assert index.near(value).tolist() == np.flatnonzero(np.bitwise_count(index.fingerprints ^ value) <= RADIUS).tolist()
    assert not len(HammingIndex(items[:0]).near(items[0]))


def test_benchmark_search_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [words(rng.randrange(5, 60)) for _ in range(30)]
    texts = []
    for item in items * 3:  # words cut off at the ends, at times one changed
        own = item[rng.randrange(3) : len(item) - rng.randrange(3)]
        if rng.random() < 0.3:
            own[rng.randrange(len(own))] = rng.choice([*own, "new"])
        texts.append(words(rng.randrange(40)) + own + words(rng.randrange(40)))
    shingles = lambda t: Counter(tuple(t[i : i + 5]) for i in range(max(1, len(t) - 4)))

    def best(text, item):
        size, want = min(len(item), len(text)), shingles(item)
        windows = [shingles(text[i : i + size]) for i in range(len(text) - size + 1)]
        return max((w & want).total() / (w | want).total() for w in windows)

    frame = lambda rows, schema: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], schema)
    got = {(r.id, int(r.item_id)): r.similarity for r in contaminated(frame(texts, DOCS), frame(items, "item_id long, text string")).collect()}
    want = {(d, i): best(text, item) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert got == pytest.approx({pair: x for pair, x in want.items() if x >= 0.8}) and len(got) > 20


def plain_winnowing(text):
    """(hash, position) kept of a text, window by window."""
    data = (text or "").encode()
    grams = [(xxhash.xxh64(data[i : i + fp.GRAM], seed=42).intdigest() >> 33, -i - 1) for i in range(max(1, len(data) - fp.GRAM + 1))] if data else []
    kept = {min(grams[i : i + fp.WINDOW]) for i in range(max(1, len(grams) - fp.WINDOW + 1))} if grams else set()
    return [(h, -p) for h, p in sorted(kept, key=lambda x: -x[1])]


@pytest.mark.parametrize("chunk", [fp.CHUNK, 50])
def test_winnowing_keeps_the_least_hash_of_every_window(spark, monkeypatch, chunk):
    monkeypatch.setattr(fp, "CHUNK", chunk)
    rng = random.Random(1)
    texts = [None, "", "short", "q" * 700, *("".join(rng.choice("abc é") for _ in range(n)) for n in (15, 16, 17, 40, 46, 47, 48, 81, 130, 900))]
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("places", fp.winnowed(F.col("text")))
    unchanged = F.substring("text", F.lit(1), F.floor(F.length("text") * 2 / 3).cast("int"))
    edited = F.concat(unchanged, F.lit("some other end " * 3))
    again = fp.rewinnowed(F.col("places"), edited, F.octet_length(unchanged))
    signed = lambda places: list(zip(*places, strict=True))
    both = lambda places: F.array(fp.hashes(places).cast("array<long>"), fp.positions(places))
    for r in rows.select("text", edited.alias("edited"), both(F.col("places")).alias("kept"), both(again).alias("again")).collect():
        assert signed(r.kept) == plain_winnowing(r.text)
        if r.text is not None:
            assert signed(r.again) == plain_winnowing(r.edited)


def test_next_rows_in_the_order_of_ids(spark, monkeypatch):
    monkeypatch.setattr(fp, "ROWS_PER_BLOCK", 7)
    ids = random.Random(4).sample(range(-(10**12), 10**12), 60)
    rows = spark.createDataFrame([(i, str(i)) for i in ids], DOCS)
    got = {r.doc_id: r.next_text for r in fp.with_next(rows, "doc_id", ["text"]).collect()}
    order = sorted(ids)
    assert got == {i: str(order[(k + 1) % 60]) for k, i in enumerate(order)}
    assert fp.with_next(rows.limit(0), "doc_id", ["text"]).count() == 0


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software."""


def test_usual_licence_notices_are_found(spark):
    texts = {
        "Some text.\nReleased under the MIT License.\nMore text.": "MIT",
        "This project is licensed under the MIT License.": "MIT",
        "/* Copyright (c) 2020 Jo Doe\n * Use of this source code is governed by a BSD-style\n * license that can be found in the LICENSE file. */\nint x;": "BSD",
        "# SPDX-License-Identifier: Apache-2.0\nimport os": "Apache-2.0",
        "Copyright 2021\n\n" + MIT.replace("\n", "\n// ") + "\n\nint main() {}": "MIT",
        "Intro " * 50 + "licensed under the Apache License, Version 2.0 (the License)": "Apache-2.0",
        "This licence has nothing to do with it, and no permission is asked for under the table.": None,
        "The rights of the people are reserved for all who live in the city under the general rule.": None,
        "": None, "released under the mit license": "MIT", "license": None,
    }
    rows = [*enumerate(texts), (99, None)]
    docs = spark.createDataFrame(rows, DOCS).withColumn("id", F.lit(0))
    got = {r.id: r.licence for r in licences.scan_licences(docs).collect()}
    assert got == {i: texts.get(t) for i, t in rows}
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_licence_windows_match_plain_dice_coefficients(spark):
    rng = random.Random(4)
    words = "licence permission may be used by all who ask for it and keep this text".split()
    templates = {"b": [" ".join(words)], "a": [" ".join(words)], "c": ["licence " + " ".join(words[5:12])]}
    texts = []
    for _ in range(40):
        own = [w if rng.random() > 0.1 else "other" for w in words]
        texts.append(" ".join(rng.choices(words, k=rng.randrange(6)) + own[: rng.randrange(6, 16)] + ["end"] * rng.randrange(9)) + " licence")
    pairs = lambda t: [*zip(t.split(), t.split()[1:], strict=False)]

    def best(text, template):
        p, t = pairs(text), pairs(template)
        found = [2 * len(set(p[i : i + len(t)]) & set(t)) / (len(set(p[i : i + len(t)])) + len(set(t))) for i in range(len(p)) if p[i] in t]
        return max([x for x in found if x >= 0.8], default=None)

    got = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), DOCS), templates).collect()
    for r in got:
        want = {name: best(texts[r.id], t[0]) for name, t in templates.items()}
        assert {x.licence: pytest.approx(x.similarity) for x in r.licences} == {n: s for n, s in want.items() if s}
        assert r.licence in ("a", "c", None) or want["a"] is None  # ties go to the first name
    assert sum(r.licence is not None for r in got) > 5


def test_secrets_are_told_from_other_long_words(spark):
    # made-up credentials and look-alikes
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [f'set token = "{key}" here', f"see commit {key} there", "card 4929123412341234 paid", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("source", F.lit("web"))
    found = secrets.scan_secrets(docs, secrets.train(secrets.starter_findings(spark)))
    assert {r.id: r.secret for r in found.collect()} == {0: True, 1: False, 2: False}
    assert [r.text for r in secrets.redact(docs, found).sort("doc_id").collect()] == ['set token = "[secret]" here', *texts[1:]]


def test_assigned_passwords_and_passphrases_are_secrets(spark):
    # made-up credentials and look-alikes
    texts = ['login password="Tr0ub4dor&3" now', "api_key = 'k3Xp9TqZ' end", 'passphrase: "correct horse battery staple" end', "The password: is required", "password = ${PASSWORD}"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("source", F.lit("web"))
    found = secrets.scan_secrets(docs, secrets.train(secrets.starter_findings(spark)))
    assert {(r.id, r.word_no, r.candidate) for r in found.where("secret").collect()} == {(0, 1, "Tr0ub4dor&3"), (1, 2, "k3Xp9TqZ"), (2, 1, "correct horse battery staple")}
    want = ['login password="[secret]" now', "api_key = '[secret]' end", 'passphrase: "[secret]" end', *texts[3:]]
    assert [r.text for r in secrets.redact(docs, found).sort("doc_id").collect()] == want


def test_long_secrets_and_passwords_in_addresses_are_masked_whole(spark):
    # made-up credentials
    phrase = " ".join(f"maple{i}Harbor" for i in range(500))
    texts = [f'passphrase: "{phrase}" end', "see postgres://admin:Sup3rS3cret@host/db now", "http://example.org:8080/a@b"]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("source", F.lit("web")).withColumns({"id": F.lit(1), "secrets": F.lit("x")})
    found = secrets.candidates(docs).select("id", "candidate", F.lit(True).alias("secret"))
    assert {(r.id, r.candidate) for r in found.collect()} >= {(0, phrase), (1, "Sup3rS3cret")}
    masked = secrets.redact(docs, found).sort("doc_id").collect()
    assert [r.text for r in masked] == ['passphrase: "[secret]" end', "see postgres://admin:[secret]@host/db now", texts[2]]
    assert masked[0].asDict().keys() == set(docs.columns)
    model = secrets.train(secrets.starter_findings(spark))
    assert secrets.scan_secrets(docs.limit(0), model).count() == 0


def test_findings_are_judged_by_models_that_have_not_seen_them(spark, data_root, tmp_path):
    found = queries.labelled_findings(spark, f"{data_root}/sf0.01").collect()
    table = {r.finding_id: r for r in spark.read.parquet(f"{data_root}/sf0.01/secret_findings.parquet").collect()}
    assert {r.finding_id: r.verdict for r in found} == {i: r.verdict for i, r in table.items()}
    assert all(0 <= r.p_secret <= 1 and r.flagged == (r.p_secret >= 0.5) for r in found)
    judged = [r for r in found if r.verdict is not None]
    right = sum(r.verdict and r.flagged for r in judged)
    assert right >= 0.85 * sum(r.flagged for r in judged) and right >= 0.85 * sum(r.verdict for r in judged)
    # other verdicts for a candidate change nothing for it
    rows = spark.createDataFrame(list(table.values())[:400], spark.read.parquet(f"{data_root}/sf0.01/secret_findings.parquet").schema)
    one = next(r.candidate for r in list(table.values())[:400] if r.verdict)
    turned = F.when(F.col("candidate") == one, ~F.col("verdict")).otherwise(F.col("verdict"))
    before, after = (secrets.judge_apart(rows.withColumn("label", v.cast("int")), 2).where(F.col("candidate") == one).collect() for v in (F.col("verdict"), turned))
    assert {r.finding_id: r.probability for r in before} == {r.finding_id: r.probability for r in after}


def test_findings_are_described_once_for_all_models(spark, monkeypatch):
    findings, described, steps = secrets.starter_findings(spark, 400), [], secrets._steps
    monkeypatch.setattr(secrets, "_steps", lambda candidate: described.append(candidate) or steps(candidate))
    judged = secrets.judge_apart(findings, 2)
    assert len(described) == 1
    assert judged.columns == [*findings.columns, "probability"] and judged.count() == 400


def test_a_stored_secret_scan_judges_alike(spark, tmp_path):
    findings = secrets.starter_findings(spark, 400)
    model = secrets.train(findings)
    secrets.save_model(spark, model, f"{tmp_path}/scan")
    a, b = (sorted(map(tuple, secrets.judge(findings, m).collect())) for m in (model, secrets.load_model(spark, f"{tmp_path}/scan")))
    assert a == b


def test_languages_fall_back_on_the_surroundings(spark):
    text = {"en": "the house and the garden with those things ", "de": "das haus und der garten mit diesen dingen "}
    rows = [(i, text["en" if i % 2 else "de"] * 5, "en" if i % 2 else "de", "en.org" if i % 2 else "de.org") for i in range(40)]
    rows += [(40, None, None, "de.org"), (41, text["en"] * 3, "de", "de.org"), (42, "", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, host string").withColumn("suffix", F.lit("org"))
    model = language.train_text_model(docs, ["de", "en"])
    got = {r.doc_id: r.language for r in language.identify(docs, model, ["de", "en"], ["doc_id"], "text", "lang", "host", "suffix").collect()}
    assert got[40] == "de" and got[41] == "en" and got[42] == "en" and len(got) == 43
    assert all(got[i] == ("en" if i % 2 else "de") for i in range(40))


def test_page_records(spark):
    page = (1, "https://me@News.Example.co.uk:80/a?b", '<html class=x lang="EN-gb"><script>var a;</script><p>Hi <b>you</b></p>')
    row = language.page_records(spark.createDataFrame([page], "page_id long, url string, html string")).first()
    assert (row.host, row.suffix, row.declared, row.text.split()) == ("news.example.co.uk", "uk", "en", ["Hi", "you"])


def test_quality_of_held_out_texts(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = quality.train(docs, labels.where("doc_id % 3 > 0"), label_col="quality")
    got = quality.score(docs.where("doc_id % 3 = 0"), model).join(labels.withColumnRenamed("doc_id", "id"), "id").collect()
    good, bad = ([r.score for r in got if r.quality == q] for q in (1, 0))
    assert sum(a > b for a in good for b in bad) >= 0.95 * len(good) * len(bad)
    odd = quality.score(spark.createDataFrame([(1, None), (2, "")], DOCS), model).collect()
    assert all(0 <= r.score <= 1 for r in odd)
    assert quality.score(docs.limit(0), model).count() == 0
    unlabelled = quality.train(docs, labels.select("doc_id", F.lit(None).alias("quality")), label_col="quality")
    assert {r.score for r in quality.score(docs, unlabelled).collect()} == {0.5}


@pytest.mark.parametrize("rows", [1, 50])
def test_texts_like_the_target_score_lower(spark, rows):
    docs = [(i, "red green blue " * 20, True) for i in range(rows)] + [(100 + i, "one two three " * 20, False) for i in range(rows)] + [(300, None, None)]
    counts = language_model.train(spark.createDataFrame(docs, DOCS + ", good boolean"), "good")
    new = spark.createDataFrame([(1, "blue red green"), (2, "three one two"), (3, None), (4, "")], DOCS)
    got = {r.id: r for r in language_model.score(new, counts).collect()}
    assert got[1].score < got[2].score and got[3].score == got[4].score == 0 and got[3].target_loss is None


@pytest.mark.parametrize("common", [4, 1 << 16])
def test_losses_are_those_of_exact_counts(spark, monkeypatch, common):
    monkeypatch.setattr(language_model, "COMMON", common)
    rng = random.Random(5)
    texts = [[f"w{int(rng.paretovariate(0.5)) % 50000}" for _ in range(300)] for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t), i % 4 == 0) for i, t in enumerate(texts)], DOCS + ", good boolean")
    new = [*texts[:20], ["w1", "never", "seen", "w1", "w1"], ["w2"]]
    scored = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(new)], DOCS)
    got = {r.id: r for r in language_model.score(scored, language_model.train(docs, "good")).collect()}
    vocabulary = len({w for t in texts for w in t}) + 1
    own = {r.id: r for r in language_model.score_own(docs, "good").collect()}
    assert len(own) == len(texts)
    for column, corpus in (("target_loss", texts[::4]), ("background_loss", texts)):
        words, pairs = Counter(w for t in corpus for w in t), Counter(p for t in corpus for p in zip([None, *t], t, strict=False))
        firsts = Counter(b for t in corpus for b in [None, *t[:-1]])

        def loss(t, out):
            """The mean loss of a text whose own counts are taken out if it is in the corpus."""
            w0, p0, f0 = (Counter(x if out else []) for x in (t, zip([None, *t], t, strict=False), [None, *t[:-1]]))
            share = lambda w: 4 * (words[w] - w0[w] + 1) / (words.total() + vocabulary)
            return sum(-math.log((pairs[b, w] - p0[b, w] + share(w)) / (firsts[b] - f0[b] + 4)) for b, w in zip([None, *t], t, strict=False)) / len(t)

        assert all(got[i][column] == pytest.approx(loss(t, False), abs=1e-6) for i, t in enumerate(new))
        assert all(own[i][column] == pytest.approx(loss(t, column == "background_loss" or i % 4 == 0), abs=1e-6) for i, t in enumerate(texts))


def test_good_documents_score_alike_inside_and_outside_the_target(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    good = docs.withColumn("target", (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0))
    scores = language_model.score_own(good, "target").join(good.withColumnRenamed("doc_id", "id"), "id").where("quality = 1")
    means = {r.target: r.score for r in scores.groupBy("target").agg(F.median("score").alias("score")).collect()}
    assert abs(means[True] - means[False]) < 0.5
