"""Scores documents by how much better a target corpus predicts them than the background does.

Both word-bigram models share one vocabulary, every word of the corpus, and the same smoothing. A
document's score is the mean over its words of the loss under the target model less the loss under the
background model: the lower, the more like the target.

The counts are keyed by full 64-bit hashes and stay distributed. They meet the documents' pairs in
buckets of keys; a pair's bucket is that of its word, so the word's own count is there too. Only the few
words that are common enough to crowd a bucket are known to every task, and their pairs are spread.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import BASE, mix, text_slices, word_hashes

#: Bytes of text whose counts are summed before they are exchanged.
SLICE = 1 << 23
#: A word is common if it is at least one of so many; this bounds how many are.
COMMON = 1 << 16
#: Words of the corpus per bucket, and the bits of the least number of buckets.
BUCKET_WORDS, LEAST_BITS = 1 << 19, 10
#: Weight, in words, of the single words' shares in those of the pairs.
SMOOTHING = 4.0
#: Losses are summed in whole multiples of 1 / UNIT, so that their order doesn't matter.
UNIT = float(1 << 30)

#: The bits of a key that choose its bucket; the others tell apart what is in it.
_HIGH, _LOW = np.uint64(0xFFFFFF0000000000), np.uint64(0x000000FFFFFFFFFF)
_ROWS = "bucket long, first long, size long, entries binary, n_texts long, texts binary, id long, n_words long, target long, background long"


class Model(NamedTuple):
    """Counts of both models; arrays have a row for the target and one for the background."""

    pairs: DataFrame | None
    common: np.ndarray  # hashes of the common words, sorted
    words: np.ndarray  # how often each of them occurs
    firsts: np.ndarray  # how often a word follows each of them
    totals: np.ndarray  # all words
    vocabulary: int
    bits: int


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each word and of the word before it, BASE for a text's first, and the words' offsets by text."""
    words, at, _ = word_hashes(data, offsets)
    before = np.append(BASE, words[:-1])[: len(words)]
    before[at[:-1][at[:-1] < len(words)]] = BASE
    return words, before, at


def _find(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def _first_key(word: np.ndarray) -> np.ndarray:
    """The key under which it is counted how often any word follows this one."""
    return (word & _HIGH) | (mix(~word) & _LOW)


def _entries(words: np.ndarray, before: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, key, position) of every pair and of every word before another that isn't common, by key and position.

    Common words are given by their places among the common ones.
    """
    place, known = _find(words, common)
    pair = mix(words ^ (before * BASE))
    rare = np.flatnonzero(~_find(before, common)[1])
    word = np.concatenate([np.where(known, place.astype(np.uint64), words), before[rare]])
    key = np.concatenate([(np.where(known, pair, words) & _HIGH) | (pair & _LOW), _first_key(before[rare])])
    order = np.argsort(key, kind="stable")
    return word[order], key[order], np.concatenate([np.arange(len(words)), rare])[order]


def _packed(columns: list[np.ndarray], starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The rows from each start to its end, compressed byte by byte of the columns."""
    table = np.concatenate([np.ascontiguousarray(c).view(np.uint8).reshape(len(c), c.itemsize) for c in columns], axis=1)
    return [pa.compress(table[x:y].T.tobytes(), "zstd", asbytes=True) for x, y in zip(starts, ends, strict=True)]


def _unpacked(data: bytes, size: int, kinds: str) -> list[np.ndarray]:
    widths = [int(k) for k in kinds]
    table = np.frombuffer(pa.decompress(data, sum(widths) * size, "zstd", asbytes=True), np.uint8).reshape(-1, size)
    return [np.ascontiguousarray(part.T).view(f"u{w}").ravel() for part, w in zip(np.split(table, np.cumsum(widths)[:-1]), widths, strict=True)]


def _batch(*columns: np.ndarray | list | pa.Array | None) -> pa.RecordBatch:
    n = len(columns[0])
    names, kinds = zip(*(x.split() for x in _ROWS.split(", ")), strict=True)
    arrow = [pa.binary() if k == "binary" else pa.int64() for k in kinds]
    return pa.RecordBatch.from_arrays([pa.nulls(n, k) if c is None else c if isinstance(c, pa.Array) else pa.array(c, k) for c, k in zip(columns, arrow, strict=True)], names)


def _occurrences(text: np.ndarray, value: np.ndarray) -> np.ndarray:
    """How often each entry's value occurs in its text."""
    _, at, n = np.unique(mix(value.astype(np.uint64)) ^ mix(text.astype(np.uint64) + BASE), return_inverse=True, return_counts=True)
    return n[at]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a row differs from the one before it."""
    return np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))


def _count_words(rows: DataFrame) -> Model:
    """A model without pairs from rows of (id, target, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(2), SLICE):
                words, before, at = _words(data, offsets)
                own = np.repeat(wanted[first:end], np.diff(at))
                found, at = np.unique(np.concatenate([words, before]), return_inverse=True)
                sums = [np.bincount(part[chosen], minlength=len(found)) for part in (at[: len(words)], at[len(words) :]) for chosen in (own, slice(None))]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), *map(pa.array, sums)], ["word", "wt", "wb", "ft", "fb"])

    counted = rows.mapInArrow(count, "word long, wt long, wb long, ft long, fb long").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("wt", "wb", "ft", "fb"))).persist()
    target, total, vocabulary = (x or 0 for x in counted.agg(F.sum("wt"), F.sum("wb"), F.count_if(F.col("wb") > 0)).first())
    often = counted.where(F.greatest("wb", "fb") * COMMON >= total).toArrow()
    counted.unpersist()
    common = often.column("word").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(common)
    words, firsts = (np.stack([often.column(c).to_numpy()[order] for c in pair]).astype(np.float64) for pair in (("wt", "wb"), ("ft", "fb")))
    bits = min(max(int(total // BUCKET_WORDS).bit_length(), LEAST_BITS), 24)
    return Model(None, common[order], words, firsts, np.array([target, total], np.float64), vocabulary, bits)


def _pairs(rows: DataFrame, model: Model, counted: bool, asked: bool) -> DataFrame:
    """The pairs of rows of (id, target, text) by bucket: to be counted, to be answered for each text, or both."""
    context, bits = rows.sparkSession.sparkContext, model.bits
    common, firsts = (context.broadcast(x) for x in (model.common, model.firsts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            wanted = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_slices(batch.column(2), SLICE):
                words, before, at = _words(data, offsets)
                n, rows = np.diff(at), np.arange(row, row + end - first)
                text = np.repeat(np.arange(end - first, dtype=np.uint32), n)
                if asked:
                    place, known = _find(before, common.value)
                    place, owner = place[known], text[known]
                    own = _occurrences(owner, place) if counted else np.zeros(len(place))
                    share = np.stack([own * wanted[first:end][owner], own])  # what the text itself adds to both models
                    logs = np.rint(np.log(firsts.value[:, place] - share + SMOOTHING) * UNIT)
                    sums = [np.bincount(owner, x, end - first).astype(np.int64) for x in logs]
                    yield _batch(rows % (1 << bits), rows, np.zeros(len(rows), np.int64), None, None, None, batch.column(0).slice(first, end - first), n, *sums)
                if len(words):
                    word, key, position = _entries(words, before, common.value)
                    own, same = wanted[first:end][text[position]], _occurrences(text, words).astype(np.uint32)[position]
                    text = text[position]
                    keys, texts = _starts(key), _starts(key, text)
                    runs = np.append(np.searchsorted(texts, keys), len(texts))
                    sums = [np.add.reduceat(own.astype(np.uint32), keys), np.diff(np.append(keys, len(key)))] if counted else [np.zeros(len(keys))] * 2
                    columns = [word[keys], key[keys], *(c.astype(np.uint32) for c in (*sums, np.diff(runs)))]
                    bucket = (key[keys] >> np.uint64(64 - bits)).astype(np.int64)
                    s = _starts(bucket)
                    e = np.append(s[1:], len(keys))
                    times = np.diff(np.append(texts, len(key))).astype(np.uint32)
                    more = np.where(key[texts] == _first_key(word[texts]), 0, same[texts] - times).astype(np.uint32)  # of the word, in other pairs
                    lists = _packed([2 * text[texts] + own[texts].astype(np.uint32), times, more], runs[s], runs[e]) if asked else None
                    yield _batch(bucket[s], np.full(len(s), row), e - s, _packed(columns, s, e), runs[e] - runs[s], lists, None, None, None, None)
                row += end - first

    return rows.mapInArrow(send, _ROWS)


def _answers(pairs: DataFrame, model: Model, own_out: bool) -> DataFrame:
    """The losses of every text, from the buckets of pairs; without the text's own counts if they are in the models."""
    totals, vocabulary = model.totals, model.vocabulary
    common_words = pairs.sparkSession.sparkContext.broadcast(model.words)
    names = ["row", "id", "n_words", "target", "background"]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for _, own in groupby(rows, itemgetter(0)):
            texts, parts = [], []
            for _, first, size, entries, n, lists, *text in own:
                if size:
                    parts.append((first, _unpacked(entries, size, "88444"), lists and _unpacked(lists, n, "444")))
                else:
                    texts.append((first, *text))
            if texts:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*texts, strict=True)], names)
            counts = _Bucket([p[:4] for _, p, _ in parts], common_words.value) if parts else None
            for first, (word, key, _, _, runs), lists in parts:
                if lists:
                    texts, times, more = lists
                    text, at = np.unique(texts >> 1, return_inverse=True)
                    inside = np.stack([texts & 1, np.ones(len(texts), np.uint32)]) * float(own_out)
                    losses = np.rint(counts.losses(word, key, totals, vocabulary, runs, inside * times, inside * (times + more)) * UNIT)
                    sums = [np.bincount(at, x * times).astype(np.int64) for x in losses]
                    yield pa.RecordBatch.from_arrays([pa.array(first + text.astype(np.int64)), pa.nulls(len(text), pa.int64()), pa.array(np.zeros(len(text), np.int64)), *map(pa.array, sums)], names)

    answers = pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(answer, "row long, id long, n_words long, target long, background long")
    summed = answers.groupBy("row").agg(F.max("id").alias("id"), *(F.sum(c).alias(c) for c in names[2:]))
    mean = lambda c: F.when(F.col("n_words") > 0, F.col(c) / UNIT / F.col("n_words"))
    return summed.select(
        "id", "n_words", mean("target").alias("target_loss"), mean("background").alias("background_loss"),
        F.coalesce(mean("target") - mean("background"), F.lit(0.0)).alias("score"),
    )


class _Bucket:
    """The counts of one bucket, summed over the rows that they came in."""

    def __init__(self, parts: list[tuple[np.ndarray, ...]], common_words: np.ndarray) -> None:
        word, key, *counts = (np.concatenate(c) for c in zip(*parts, strict=True))
        self.keys, first, at = np.unique(key, return_index=True, return_inverse=True)
        self.counts = np.stack([np.bincount(at, c, len(self.keys)) for c in counts])
        word = word[first]
        pairs = (word >= common_words.shape[1]) & (self.keys != _first_key(word))
        self.words, at = np.unique(word[pairs], return_inverse=True)
        self.word_counts = np.stack([np.bincount(at, c[pairs], len(self.words)) for c in self.counts])
        self.common_words = common_words

    def losses(
        self, word: np.ndarray, key: np.ndarray, totals: np.ndarray, vocabulary: int, runs: np.ndarray, own_pairs: np.ndarray, own_words: np.ndarray
    ) -> np.ndarray:
        """What each entry adds to the loss of each of its `runs` texts: -log(pair's weight), or log(weight of all pairs of a first word).

        The texts' own pairs and words are taken out of the counts of both models.
        """
        counts = _looked_up(self.counts, *_find(key, self.keys))
        common = word < self.common_words.shape[1]
        words = _looked_up(self.word_counts, *_find(word, self.words))
        words[:, common] = self.common_words[:, word[common].astype(np.int64)]
        counts, words = (np.repeat(x, runs, axis=1) - own for x, own in ((counts, own_pairs), (words, own_words)))
        first = np.repeat(key == _first_key(word), runs)
        share = np.where(first, 1.0, (words + 1.0) / (totals[:, None] + vocabulary + 1.0))
        return np.where(first, 1.0, -1.0) * np.log(counts + SMOOTHING * share)


def _looked_up(counts: np.ndarray, at: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.where(found, counts[:, at], 0.0) if counts.shape[1] else np.zeros((2, len(at)))


def _rows(docs: DataFrame, id_col: str | None, target_col: str | None, text_col: str) -> DataFrame:
    own, target = (F.lit(None) if c is None else F.col(c) for c in (id_col, target_col))
    return docs.select(own.cast("long").alias("id"), F.coalesce(target.cast("boolean"), F.lit(False)).alias("target"), F.col(text_col).cast("string").alias("text"))


def train(docs: DataFrame, target_col: str, text_col: str = "text") -> Model:
    """Counts of words and pairs in the target's documents and, as the background, in all documents.

    The texts are read here for the words, and by each `score` for the pairs.
    """
    rows = _rows(docs, None, target_col, text_col)
    model = _count_words(rows)
    return model._replace(pairs=_pairs(rows, model, counted=True, asked=False))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, target_loss, background_loss, score) for every row.

    Null and empty texts have no words, no losses and a score of 0. Other columns are ignored.
    """
    return _answers(model.pairs.unionAll(_pairs(_rows(docs, id_col, None, text_col), model, counted=False, asked=True)), model, own_out=False)


def score_own(docs: DataFrame, target_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """score(docs, train(docs, target_col)), but every document is left out of the models that score it.

    Its own words and pairs are taken out of the counts; the corpus's size and vocabulary stay. Each pair
    is sent once, to be both counted and answered.
    """
    rows = _rows(docs, id_col, target_col, text_col)
    model = _count_words(rows)
    return _answers(_pairs(rows, model, counted=True, asked=True), model, own_out=True)
