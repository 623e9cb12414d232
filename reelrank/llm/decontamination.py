"""Finds benchmark items inside documents by SimHash fingerprints of item-sized windows.

Only stretches of a document that share a shingle with the benchmark can hold an item. There, every
window as long as an item gets a 64-bit SimHash of its words. An index over four blocks of the items'
fingerprints is probed at a small distance in each block. Two fingerprints that lie further apart in
every block differ in more than RADIUS bits, so this finds every item within the radius; the weighted
similarity of the shingles then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import shingle_hashes, text_slices, word_hashes

RADIUS = 20
#: Benchmark items held by a task at once; a larger benchmark is searched in several passes.
ITEMS_AT_ONCE = 20_000

#: The distance probed in each block of 16 bits; one more in every block is RADIUS + 1 in all.
BLOCK_RADII = (4, 4, 4, 5)

_CHANGES = [np.flatnonzero(np.bitwise_count(np.arange(1 << 16)) <= radius) for radius in BLOCK_RADII]


def _votes(words: np.ndarray) -> np.ndarray:
    """Running sums of each bit's votes (+1 or -1) over the words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32)
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)])


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all shingles, each counted as often as it occurs."""
    values, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.bincount(place[: len(a)], minlength=len(values)), np.bincount(place[len(a) :], minlength=len(values))
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


class HammingIndex:
    """Finds the fingerprints within RADIUS bits of another."""

    def __init__(self, fingerprints: np.ndarray):
        self.fingerprints = fingerprints
        self.blocks = []
        for keys in fingerprints.view(np.uint16).reshape(-1, len(BLOCK_RADII)).T:
            order = np.argsort(keys, kind="stable")
            self.blocks.append((order, np.searchsorted(keys[order], np.arange((1 << 16) + 1))))

    def near(self, value: np.uint64) -> np.ndarray:
        """The places of all fingerprints within the radius, ascending."""
        found = np.zeros(len(self.fingerprints), bool)
        for key, changes, (order, starts) in zip(np.array([value]).view(np.uint16).tolist(), _CHANGES, self.blocks, strict=True):
            keys = changes ^ key
            first, count = starts[keys], starts[keys + 1] - starts[keys]
            first, count = first[count > 0], count[count > 0]
            found[order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]] = True
        places = np.flatnonzero(found)
        return places[np.bitwise_count(self.fingerprints[places] ^ value) <= RADIUS]


class _Items:
    """A benchmark block: shingles, lengths and indexed fingerprints of its items."""

    def __init__(self, ids: pa.Array, texts: pa.Array, k: int):
        self.k, self.ids, self.shingles = k, ids.to_pylist(), []
        fingerprints, lengths = [], []
        for _, _, data, offsets in text_slices(texts):
            words, at, _ = word_hashes(data, offsets)
            hashes, cuts = shingle_hashes(words, at, k)
            for i in range(len(at) - 1):
                own = words[at[i] : at[i + 1]]
                lengths.append(len(own))
                fingerprints.append(_fingerprints(_votes(own)[-1:])[0] if len(own) else 0)
                self.shingles.append(hashes[cuts[i] : cuts[i + 1]])
        self.index = HammingIndex(np.array(fingerprints, np.uint64))
        self.lengths = np.array(lengths, np.int64)
        #: items of fewer than k words: the hash of the whole sequence, by length
        self.short = defaultdict(lambda: defaultdict(list))
        for i, n in enumerate(lengths):
            if 0 < n < k:
                self.short[n][int(self.shingles[i][0])].append(i)
        #: every shingle of the longer items with the lengths of the items that hold it, by shingle
        own = [(np.full(len(s), n), s) for s, n in zip(self.shingles, lengths, strict=True) if n >= k] or [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
        sizes, held = (np.concatenate(x) for x in zip(*own, strict=True))
        order = np.lexsort((sizes, held))
        sizes, held = sizes[order], held[order]
        fresh = np.append(True, (sizes[1:] != sizes[:-1]) | (held[1:] != held[:-1]))[: len(held)]
        self.held, self.held_by = held[fresh], sizes[fresh]
        self.all = np.unique(held)

    def hits_by_length(self, hashes: np.ndarray, hits: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each item length the places, ascending, whose shingle an item of that length holds."""
        first = np.searchsorted(self.held, hashes[hits])
        count = np.searchsorted(self.held, hashes[hits], "right") - first
        lengths = self.held_by[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        places = np.repeat(hits, count)
        for n in np.unique(lengths).tolist():
            yield n, places[lengths == n]

    def copies(self, words: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, words) for the first exact copy of each short item in each text."""
        for n, items in self.short.items():
            hashes, cuts = shingle_hashes(words, at, n)
            places = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))))
            texts, seen = np.searchsorted(cuts, places, "right") - 1, set()
            for place, text in zip(places.tolist(), texts.tolist(), strict=True):
                for i in items[int(hashes[place])]:
                    if (text, i) not in seen:
                        seen.add((text, i))
                        yield text, i, place - int(cuts[text]), n

    def search(self, words: np.ndarray, hashes: np.ndarray, hits: np.ndarray, least: float) -> dict[int, tuple[float, int, int]]:
        """For each item found in a text its best (similarity, -first word, words)."""
        found: dict[int, tuple[float, int, int]] = {}
        votes, seen = _votes(words), {}
        for n, own in self.hits_by_length(hashes, hits):
            if n > len(words) * 2:
                continue
            size = min(n, len(words))
            need = int(np.ceil(least * (n - self.k + 1)))
            if len(own) < need:
                continue
            # a window of the item's length needs so many shingles of items of that length
            first = np.arange(len(words) - size + 1)
            starts = np.flatnonzero(np.searchsorted(own, first + size - self.k + 1) - np.searchsorted(own, first) >= need)
            if not len(starts):
                continue
            prints = _fingerprints(votes[starts + size] - votes[starts])
            for start, value in zip(starts.tolist(), prints, strict=True):
                if value not in seen:
                    seen[value] = self.index.near(value)
                for i in seen[value][self.lengths[seen[value]] == n].tolist():
                    score = weighted_similarity(hashes[start : start + size - self.k + 1], self.shingles[i])
                    if score >= least:
                        found[i] = max(found.get(i, (0.0, 0, 0)), (score, -start, size))
        return found


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", words: int = 5, least: float = 0.8,
) -> DataFrame:
    """(id, item_id, similarity, first_word, n_words): the best window of each item in each document that holds it.

    A window holds an item if the weighted similarity of their `words`-word shingles is `least` or
    more; items of fewer words are found as exact copies only. Nothing is found in null or empty texts. Repeated rows are searched one by one. Other columns are ignored.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")).where("text is not null")
    passes = max(1, -(-items.count() // ITEMS_AT_ONCE))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = None
    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == part).toArrow().combine_chunks()
        one = rows.mapInArrow(_search(own, words, least), "id long, item_id string, similarity double, first_word long, n_words long")
        found = one if found is None else found.union(one)
    return found


def _search(items: pa.Table, k: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Items(items.column(0), items.column(1), k)
        filter_ = np.zeros(1 << 22, bool)
        filter_[table.all >> np.uint64(42)] = True
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for first, _, data, offsets in text_slices(batch.column(1)):
                words, at, _ = word_hashes(data, offsets)
                hashes, cuts = shingle_hashes(words, at, k)
                rows += [(ids[first + i], table.ids[item], 1.0, start, n) for i, item, start, n in table.copies(words, at)]
                hits = np.flatnonzero(filter_[hashes >> np.uint64(42)])
                hits = hits[np.isin(hashes[hits], table.all)]
                for i in np.unique(np.searchsorted(cuts, hits, "right") - 1).tolist():
                    a, b = cuts[i], cuts[i + 1]
                    own = hits[np.searchsorted(hits, a) : np.searchsorted(hits, b)] - a
                    for item, (score, start, n) in table.search(words[at[i] : at[i + 1]], hashes[a:b], own, least).items():
                        rows.append((ids[first + i], table.ids[item], score, -start, n))
            kinds = [pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], ["id", "item_id", "similarity", "first_word", "n_words"]
            )

    return run
