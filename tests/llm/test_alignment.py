import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from reelrank.llm import alignment
from reelrank.llm.alignment import align_tokens
from reelrank.llm.packing import byte_letters
from reelrank.llm.queries import tokenizer_file

PIECES = "piece_bpe_32k.model"


def plain(texts):
    """Every document's figures from one pass over its bytes."""
    first, second = Tokenizer.from_file(tokenizer_file()), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
    first.encode_special_tokens = True
    letters, out, counts = byte_letters(), {}, Counter()
    for i, text in enumerate(texts):
        a = [(x, bytes(letters[c] for c in first.id_to_token(x))) for x in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(x, bytes([int(second.id_to_piece(x)[3:5], 16)]) if second.is_byte(x) else second.id_to_piece(x).replace("▁", " ").encode()) for x in second.encode(text or "")]
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(t for _, t in x) != whole for x in (a, b)):
            out[i] = ([], [], [], Counter())
            continue
        ends = []
        for tokens in (a, b):
            at, own = 0, {}
            for x, t in tokens:
                at += len(t)
                own[at] = x
            ends.append(own)
        groups, own = [], ([], [])
        for at in sorted(set(ends[0]) | set(ends[1])):
            for k in (0, 1):
                if at in ends[k]:
                    own[k].append(ends[k][at])
            if at in ends[0] and at in ends[1]:
                groups.append(own)
                own = ([], [])
        links = Counter((x, y) for g in groups for x in g[0] for y in g[1])
        counts.update(links.keys())
        out[i] = (a, b, groups, links)
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    digest = lambda groups: hashlib.sha256(";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups).encode()).hexdigest() if groups else ""
    return {
        i: (len(a), len(b), len(g), links.total(), sum(n for p, n in links.items() if counts[p] == highest[p[0]]), sum(n * counts[p] for p, n in links.items()), digest(g))
        for i, (a, b, g, links) in out.items()
    }


@pytest.mark.parametrize("common", [3, 1 << 20])
def test_alignment_matches_a_pass_over_the_bytes(spark, monkeypatch, common):
    monkeypatch.setattr(alignment, "COMMON", common)
    monkeypatch.setattr(alignment, "WINDOWS", 50)
    rng = random.Random(6)
    words = ["Hello", "world's", "naïve", "überraschend", "12345", "x=1;", "日本語", "🙂", "tokenisation", "<s>", "<|endoftext|>", "\n\n", "  ", "\t", "a", "antidisestablishmentarianism", "\0"]
    texts = [None, "", " ", "▁x y", " lead", "trail ", "q" * 3000, " " * 300, "é  z"]
    texts += ["".join(rng.choice(words) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(1, 80))) for _ in range(60)] + ["Hello world"] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).withColumn("row", F.lit("x"))
    found = {r.id: tuple(r)[1:] for r in align_tokens(docs, tokenizer_file(), tokenizer_file(PIECES)).collect()}
    assert found == plain(texts)
    assert sum(r[0] > 0 for r in found.values()) > 60


def test_alignment_of_an_empty_table(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file(), tokenizer_file(PIECES)).count() == 0
