"""Aligns the tokens of two tokenizers over the same texts and counts which tokens stand for each other.

Both tokenizers mark the space before a word. Where both start such a token at the same byte, a text can
be cut without cutting a token; what lies between two cuts is a window. A window's alignment depends on
its token ids alone, so it is worked out once and looked up from then on.

How many documents link two tokens is counted over the corpus. The few pairs that make up a fair share of
all links are known to every task; the links of the others are joined with their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reelrank.llm.packing import encoding
from reelrank.session import work_dir

#: Windows, and tokens in them, that a task remembers before it starts anew.
WINDOWS, WINDOW_TOKENS = 1 << 17, 1 << 20
#: Links of a group above which its repeated tokens are counted before they are paired.
LARGE_GROUP = 256
#: A pair is common if it is at least one of so many of all documents' pairs; this bounds how many are.
COMMON = 1 << 20
#: Pairs that are counted before they are exchanged.
PAIRS_AT_ONCE = 1 << 21


def _common(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in two ascending arrays of the values that both have."""
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    found = np.flatnonzero(b[at] == a)
    return found, at[found]


class _Aligner:
    """The two tokenizers, the bytes of their tokens, and the windows that were aligned."""

    def __init__(self, byte_bpe: str, pieces: bytes) -> None:
        self.first, self.second = encoding(byte_bpe), SentencePieceProcessor(model_proto=pieces)
        known = set(self.first.token_byte_values())
        self.bytes_a = [b""] * self.first.n_vocab
        for token in known:
            self.bytes_a[self.first.encode_single_token(token)] = token
        model = self.second
        self.bytes_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
        self.lengths = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        names = [[f"{i}{sign}" for i in range(len(tokens)) for sign in signs] for tokens, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;"))]
        self.names, self.names_b = np.array(names[0] + names[1], object), len(names[0])
        self.spaced = [np.array([t[:1] == b" " for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        self.forget()

    def forget(self) -> None:
        self.places: dict[tuple[bytes, bytes], int] = {}
        self.groups, self.links, self.texts, self.pairs, self.times, self.tokens = [], [], [], [], [], 0

    def encoded(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """The ids of both tokenizers, or none if a tokenizer doesn't give the text's bytes back."""
        whole, b = b" " + text.encode(), self.second.encode(text)
        if not text or b"".join(map(self.bytes_b.__getitem__, b)) != whole:
            return None
        a = self.first.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int32)
        return (a, np.array(b, np.int32)) if b"".join(map(self.bytes_a.__getitem__, a.tolist())) == whole else None

    def windows(self, a: np.ndarray, b: np.ndarray) -> list[int]:
        """The windows between verified ends that both token sequences share before a token with a space."""
        if len(self.places) > WINDOWS or self.tokens > WINDOW_TOKENS:
            self.forget()
        starts = []
        for ids, lengths, spaced in zip((a, b), self.lengths, self.spaced, strict=True):
            at = np.flatnonzero(spaced[ids])
            starts.append((at, np.append(0, np.cumsum(lengths[ids]))[at]))
        i, j = _common(starts[0][1], starts[1][1])
        cuts_a, cuts_b = ([4 * x for x in [*at[k].tolist(), len(ids)]] for (at, _), k, ids in zip(starts, (i, j), (a, b), strict=True))
        a_ids, b_ids, places, out = a.tobytes(), b.tobytes(), self.places, []
        new = []
        for k in range(len(cuts_a) - 1):
            key = (a_ids[cuts_a[k] : cuts_a[k + 1]], b_ids[cuts_b[k] : cuts_b[k + 1]])
            place = places.get(key)
            out.append(place)
            if place is None:
                new.append((k, key))
        if new:
            self._align(list(dict.fromkeys(key for _, key in new)))
            for k, key in new:
                out[k] = places[key]
        return out

    def _align(self, keys: list[tuple[bytes, bytes]]) -> None:
        """Cuts new windows into groups at the bytes where both tokenizers end a token."""
        a, b = (np.frombuffer(b"".join(ids), np.int32) for ids in zip(*keys, strict=True))
        cuts_a, cuts_b = (np.append(0, np.cumsum([len(ids) // 4 for ids in own])) for own in zip(*keys, strict=True))
        ends_a, ends_b = (np.cumsum(lengths[ids]) for ids, lengths in zip((a, b), self.lengths, strict=True))
        last_a, last_b = _common(ends_a, ends_b)
        shared = ends_a[last_a]
        group_a, group_b = np.searchsorted(shared, ends_a), np.searchsorted(shared, ends_b)
        first_a, first_b = (np.append(0, last + 1) for last in (last_a, last_b))
        sizes_a, sizes_b = np.diff(first_a), np.diff(first_b)
        # each token is written with the sign that follows it
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + first_b[group_a]] = 2 * a + (np.arange(len(a)) == last_a[group_a])
        written[np.arange(len(b)) + first_a[group_b + 1]] = self.names_b + 2 * b + (np.arange(len(b)) == last_b[group_b])
        names, cuts = self.names[written].tolist(), (cuts_a + cuts_b).tolist()
        links = np.append(0, np.cumsum(sizes_a * sizes_b))
        groups = np.append(0, group_a[cuts_a[1:] - 1] + 1)
        large = np.flatnonzero(sizes_a * sizes_b > LARGE_GROUP)
        times = sizes_b[group_a]
        times[np.isin(group_a, large)] = 0
        ends = np.append(0, np.cumsum(times))
        other = b[np.arange(ends[-1]) - np.repeat(ends[:-1] - first_b[group_a], times)]
        pairs = (np.repeat(a.astype(np.uint64), times) << np.uint64(32) | other.astype(np.uint64)).tobytes()
        bounds = (8 * ends[cuts_a]).tolist()
        extra = {}
        for g in large.tolist():
            (x, n), (y, m) = (np.unique(ids[first[g] : first[g + 1]], return_counts=True) for ids, first in ((a, first_a), (b, first_b)))
            found = extra.setdefault(int(np.searchsorted(groups, g, "right")) - 1, [b"", b""])
            found[0] += (x.astype(np.uint64)[:, None] << np.uint64(32) | y.astype(np.uint64)).tobytes()
            found[1] += np.outer(n, m).astype(np.int64).tobytes()
        once, place = np.ones(int(np.diff(ends[cuts_a]).max()), np.int64).tobytes(), len(self.groups)
        self.places.update(zip(keys, range(place, place + len(keys)), strict=True))
        self.groups += np.diff(groups).tolist()
        self.links += np.diff(links[groups]).tolist()
        for k in range(len(keys)):
            more = extra.get(k, (b"", b""))
            self.texts.append("".join(names[cuts[k] : cuts[k + 1]]))
            self.pairs.append(pairs[bounds[k] : bounds[k + 1]] + more[0])
            self.times.append(once[: bounds[k + 1] - bounds[k]] + more[1])
        self.tokens += len(a) + len(b)

    def linked(self, windows: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The distinct pairs of a text's windows, sorted, and how often each is linked."""
        own, n = np.unique(windows, return_counts=True)
        own = own.tolist()
        parts = [self.pairs[w] for w in own]
        pairs = np.frombuffer(b"".join(parts), np.uint64)
        times = np.frombuffer(b"".join(self.times[w] for w in own), np.int64) * np.repeat(n, [len(p) // 8 for p in parts])
        order = np.argsort(pairs)
        pairs, times = pairs[order], times[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1]))
        return pairs[first], np.add.reduceat(times, first)


@lru_cache(maxsize=1)
def _aligner(byte_bpe: str, pieces: bytes) -> _Aligner:
    return _Aligner(byte_bpe, pieces)


_ALIGNED = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def _columnwise(values: np.ndarray) -> bytes:
    """The bytes of an array, all first bytes first, which compresses better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _rowwise(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of many such arrays, and the size of each."""
    parts = [np.frombuffer(x, np.uint8).reshape(8, -1).T for x in column.to_pylist()]
    return np.ascontiguousarray(np.concatenate([np.zeros((0, 8), np.uint8), *parts])).view(np.uint64).ravel(), np.array([len(p) for p in parts], np.int64)


def _aligned(byte_bpe: str, pieces: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, row = _aligner(byte_bpe, pieces), TaskContext.get().partitionId() << 40
        names = [c.split()[0] for c in _ALIGNED.split(", ")]
        kinds = [*[pa.int64()] * 6, pa.string(), pa.binary(), pa.binary()]
        for whole in batches:
            for at in range(0, len(whole), 500):
                rows = []
                for i, text in zip(*(c.to_pylist() for c in whole.slice(at, 500).columns), strict=True):
                    ids = aligner.encoded(text or "")
                    if ids is None:
                        rows.append((row, i, 0, 0, 0, 0, "", b"", b""))
                    else:
                        windows = aligner.windows(*ids)
                        groups = "".join(map(aligner.texts.__getitem__, windows))[:-1]
                        sums = (sum(map(c.__getitem__, windows)) for c in (aligner.groups, aligner.links))
                        pairs = map(_columnwise, aligner.linked(windows))
                        rows.append((row, i, *map(len, ids), *sums, hashlib.sha256(groups.encode()).hexdigest(), *pairs))
                    row += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return run


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(pair, n): in how many documents each pair is linked, summed over many documents at a time."""

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(n)], ["pair", "n"])

    held, size = [np.zeros(0, np.uint64)], 0
    for batch in batches:
        for at in range(0, len(batch), 500):
            held.append(_rowwise(batch.column(0).slice(at, 500))[0])
            size += len(held[-1])
            if size > PAIRS_AT_ONCE:
                yield summed(held)
                held, size = [np.zeros(0, np.uint64)], 0
    yield summed(held)


def _looked_up(common, rare: bool):
    """The rows with the sums over their links to common pairs, or their links to others as (row, pair, times)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = common.value
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                rows = batch.column(0).to_numpy()
                pairs, sizes = _rowwise(batch.column(1))
                times, owner = _rowwise(batch.column(2))[0].view(np.int64), np.repeat(np.arange(len(rows)), sizes)
                place = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                if rare:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (rows[owner[~found]], pairs[~found].view(np.int64), times[~found])], ["row", "pair", "times"])
                    continue
                place, owner, times = place[found], owner[found], times[found]
                sums = [np.zeros(len(rows), np.int64) for _ in range(2)]
                np.add.at(sums[0], owner, times * best[place])
                np.add.at(sums[1], owner, times * n[place])
                yield pa.RecordBatch.from_arrays([batch.column(0), *batch.columns[3:], *map(pa.array, sums)], ["row", *batch.schema.names[3:], "n_best", "count_sum"])

    return run


def align_tokens(docs: DataFrame, byte_bpe_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) for every row.

    The byte-level tokenizer (a) reads a space and the text, the piece tokenizer (b) the text, to which it
    adds the space itself. Bytes where a token of each ends cut the tokens into groups; every token of a
    group is linked with every one of the other tokenizer. A pair's count is the number of rows that link
    it. n_best counts the links whose pair is the most counted of its first token (ties included),
    count_sum adds up the counts of all links. groups_sha256 is the digest of the groups written as
    "a1,a2|b1;a3|b2,b3".

    Null and empty texts, and those that a tokenizer doesn't give back byte by byte, have zeros and an
    empty digest. Repeated rows count one by one; null ids are kept. Other columns are ignored.
    """
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "token-alignment")
    with open(byte_bpe_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        aligned = _aligned(first.read(), second.read())
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    texts.mapInArrow(aligned, _ALIGNED).write.option("compression", "zstd").parquet(path)
    rows = spark.read.parquet(path)
    counts = rows.select("pairs").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    token = F.shiftrightunsigned("pair", 32)
    highest = counts.groupBy(token.alias("token")).agg(F.max("n").alias("highest"))  # a row per token of a vocabulary
    counts = counts.withColumn("token", token).join(F.broadcast(highest), "token").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = counts.where(F.col("n") * COMMON >= total).sort("pair").toArrow()
    common = spark.sparkContext.broadcast((common.column(0).to_numpy().view(np.uint64), common.column(1).to_numpy(), common.column(2).to_numpy()))
    rare = rows.select("row", "pairs", "times").mapInArrow(_looked_up(common, True), "row long, pair long, times long").join(counts, "pair")
    rare = rare.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum"))
    sums = "row long, id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    often = rows.select("row", "pairs", "times", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").mapInArrow(_looked_up(common, False), sums)
    both = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return often.join(rare, "row", "left").select(
        "id", "n_a", "n_b", "n_groups", "n_links", both("n_best", "rare_best"), both("count_sum", "rare_sum"), "groups_sha256"
    )
