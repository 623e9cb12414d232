"""Near-duplicate groups of documents whose SimHash fingerprints differ in a few bits.

Bits that tend to agree are put into the same part of the fingerprint. Two fingerprints that differ in
`radius` bits or fewer must agree in one part up to that part's threshold, if the thresholds plus one
add up to radius + 1; a dynamic program gives each part the threshold that makes the fewest candidates.
Every way to meet a threshold is a mask of bits that have to be equal. Fingerprints that are equal under
a mask are compared in full; where too many are, they must be equal in further bits as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.hashing import mix

#: Parts of a fingerprint, and the bits of each.
PARTS, WIDTH = 4, 16
#: Fingerprints compared in one group at most; larger groups are split by further bits.
CROWD = 1 << 15
#: Comparisons that cost as much as one more row to exchange.
ROW_COST = 200
#: Bytes of a text that are cut into words at once.
STRETCH = 1 << 20

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BLANK = re.compile(rb"[\x09-\x0d\x20]")


def _hashes(text: bytes, words: int, seed: int) -> Iterator[np.ndarray]:
    """XXH64 of the text's word runs, joined by spaces; of the whole sequence if there are fewer words."""
    at, held, some = 0, [], False
    while at < len(text):
        cut = _BLANK.search(text, at + STRETCH)
        end = cut.start() if cut else len(text)
        held += text[at:end].translate(_LOWER).split()
        at = end
        if len(held) >= words:
            joined, ends = b" ".join(held), np.cumsum(np.fromiter(map(len, held), np.int64, len(held)) + 1) - 1
            starts = np.append(0, ends[:-1] + 1)
            spans = zip(starts[: len(held) - words + 1].tolist(), ends[words - 1 :].tolist(), strict=True)
            yield np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], np.uint64)
            held, some = held[len(held) - words + 1 :], True
    if held and not some:
        yield np.array([xxhash.xxh64_intdigest(b" ".join(held), seed)], np.uint64)


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 bits per value, the lowest first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _reordered(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.packbits(np.take(_bits(values), order, axis=1), axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int, seed: int = 42) -> DataFrame:
    """(id, fingerprint) of every row: the bits that are set in over half of the hashes of its word runs."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.zeros(len(batch), np.uint64)
            for i, text in enumerate(batch.column(1)):
                n, ones = 0, np.zeros(64, np.int64)
                for hashes in _hashes(text.as_py() or b"", words, seed):
                    n += len(hashes)
                    for start in range(0, len(hashes), 1 << 14):
                        ones += _bits(hashes[start : start + (1 << 14)]).sum(axis=0, dtype=np.int64)
                prints[i] = np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(F.col(text_col).cast("string"), "UTF-8").alias("text"))
    return rows.mapInArrow(signed, "id long, fingerprint long")


def _counted(prints: DataFrame, cells: int, count) -> np.ndarray:
    """The sums over all fingerprints of what `count` finds in an array of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells, np.int64)
        for batch in batches:
            if len(batch):
                total += count(batch.column(0).to_numpy().view(np.uint64))
        cell = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total[cell])], ["cell", "n"])

    found = prints.select("fingerprint").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(cells, np.int64)
    out[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return out


def correlated_order(prints: DataFrame) -> np.ndarray:
    """The 64 bits in an order that puts those which agree most often, or differ most often, into one part."""

    def together(values: np.ndarray) -> np.ndarray:
        bits = np.concatenate([_bits(values), np.ones((len(values), 1), np.uint8)], axis=1).astype(np.float64)
        return (bits.T @ bits).astype(np.int64).ravel()

    sums = _counted(prints, 65 * 65, together).reshape(65, 65).astype(float)
    n, ones = max(sums[64, 64], 1.0), sums[64, :64]
    spread = np.sqrt(np.maximum(ones / n * (1 - ones / n), 1e-12))
    tied = np.abs(sums[:64, :64] / n - np.outer(ones / n, ones / n)) / np.outer(spread, spread)
    np.fill_diagonal(tied, 0)
    order, left = [], list(range(64))
    while left:
        part = [max(left, key=lambda b: (tied[b, left].max(), -b))]
        left.remove(part[0])
        while len(part) < WIDTH:
            part.append(max(left, key=lambda b: (tied[b, part].sum(), -b)))
            left.remove(part[-1])
        order += part
    return np.array(order)


def thresholds(histograms: np.ndarray, radius: int) -> list[int]:
    """Each part's threshold, -1 for a part that isn't looked at, so that the expected work is least.

    The histograms count the values of each part over all fingerprints.
    """
    rows = histograms[0].sum()
    work = np.zeros((len(histograms), radius + 2))
    for part, counts in enumerate(histograms):
        for freed in range(radius + 1):
            for free in combinations(range(WIDTH), freed):
                alike = counts.reshape([2] * WIDTH).sum(axis=tuple(WIDTH - 1 - b for b in free)).astype(float)
                work[part, freed + 1] += (alike**2).sum() / 2 + ROW_COST * rows
    best = {0: (0.0, [])}
    for own in work:
        found = {}
        for spent, (cost, chosen) in best.items():
            for units in range(radius + 2 - spent):
                option = (cost + own[units], [*chosen, units - 1])
                found[spent + units] = min(found.get(spent + units, option), option)
        best = found
    return best[radius + 1][1]


def first_masks(chosen: list[int]) -> list[int]:
    """The masks of bits that have to be equal for each part to differ in no more bits than its threshold."""
    return [
        sum(1 << b for b in range(part * WIDTH, (part + 1) * WIDTH) if b - part * WIDTH not in free)
        for part, limit in enumerate(chosen) if limit >= 0 for free in combinations(range(WIDTH), limit)
    ]


def deeper_masks(mask: int, radius: int) -> list[int]:
    """The mask with one of radius + 1 shares of the other bits added; two near fingerprints agree in one of them."""
    free = [b for b in range(64) if not mask >> b & 1]
    return [mask | sum(1 << b for b in free[share :: radius + 1]) for share in range(radius + 1)]


def _keys(values: np.ndarray, mask: int) -> np.ndarray:
    return mix(mix(values & np.uint64(mask)) ^ np.uint64(mask))


def _probes(masks: list[int], crowded, order: np.ndarray, radius: int):
    """Rows (key, print, id): every fingerprint under every mask, under deeper masks where a key is crowded."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(1).to_numpy()
            values = _reordered(batch.column(0).to_numpy(), order)
            waiting = {m: np.ones(len(values), bool) for m in masks}
            while waiting:
                mask = min(waiting, key=int.bit_count)
                at = np.flatnonzero(waiting.pop(mask))
                keys = _keys(values[at], mask)
                split = np.isin(keys, crowded.value)
                for deeper in deeper_masks(mask, radius) if split.any() else ():
                    waiting.setdefault(deeper, np.zeros(len(values), bool))[at[split]] = True
                at, keys = at[~split], keys[~split]
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(values[at].view(np.int64)), pa.array(ids[at])], ["key", "print", "id"])

    return run


def joined(values: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the place of the first one that links of at most `radius` bits connect it to."""
    root = np.arange(len(values))
    step = max(1, (1 << 20) // max(len(values), 1))
    for start in range(0, len(values), step):
        a, b = np.nonzero(np.bitwise_count(values[start : start + step, None] ^ values) <= radius)
        a += start
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(radius: int):
    """Links (a, b) within each key; the rows come sorted by key and id."""

    def compare(keys: np.ndarray, values: np.ndarray, ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(np.append(starts, len(keys)))
        found = []
        for step in range(1, 8):  # small groups, all at once
            small = np.repeat((sizes > step) & (sizes <= 8), sizes)
            later = np.flatnonzero(small[step:] & (keys[step:] == keys[:-step])) + step
            later = later[np.bitwise_count(values[later] ^ values[later - step]) <= radius]
            found.append((ids[later], ids[later - step]))
        for at in np.flatnonzero(sizes > 8):
            own = slice(starts[at], starts[at] + sizes[at])
            root = joined(values[own], radius)
            other = np.flatnonzero(root != np.arange(len(root)))
            found.append((ids[own][other], ids[own][root[other]]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, t) for t in (np.int64, np.uint64, np.int64)]
        for batch in batches:
            if not len(batch):
                continue
            fresh = (batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64), batch.column(2).to_numpy())
            held = [np.concatenate(x) for x in zip(held, fresh, strict=True)]
            cut = int(np.searchsorted(held[0], held[0][-1]))
            if cut:
                yield from compare(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if len(held[0]):
            yield from compare(*held)

    return run


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of (fingerprint, id) as all pairs within the radius do."""
    context = prints.sparkSession.sparkContext
    order = correlated_order(prints)

    def values(found: np.ndarray) -> np.ndarray:
        parts = _reordered(found, order).view(np.uint16).reshape(-1, PARTS).astype(np.int64)
        return np.bincount((parts + np.arange(PARTS) * (1 << WIDTH)).ravel(), minlength=PARTS << WIDTH)

    masks = first_masks(thresholds(_counted(prints, PARTS << WIDTH, values).reshape(PARTS, -1), radius))
    crowded = np.zeros(0, np.uint64)
    while True:
        probes = prints.select("fingerprint", "id").mapInArrow(_probes(masks, context.broadcast(crowded), order, radius), "key long, print long, id long")
        more = probes.groupBy("key").count().where(F.col("count") > CROWD).select("key").toArrow().column("key").to_numpy()
        if not len(more):
            return probes.repartition("key").sortWithinPartitions("key", "id").mapInArrow(_links(radius), "a long, b long")
        crowded = np.concatenate([crowded, more.view(np.uint64)])


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, radius: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id) for every row of docs.

    A fingerprint has the bits that are set in over half of the 64-bit hashes of the text's word runs,
    repeats included. Documents whose fingerprints differ in `radius` bits or fewer are linked; a
    component is what links connect, named by its smallest id. Words are runs of anything but ASCII
    white space, with A-Z lower-cased; a shorter text is one run, and null and empty texts have the
    fingerprint zero, which links like any other. Rows with a null id belong to no component; repeated
    ids count as one document with several fingerprints. Other columns are ignored.
    """
    signed = fingerprints(docs, id_col, text_col, words).checkpoint()
    firsts = signed.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
    groups = components(near_links(firsts.withColumnRenamed("first", "id"), radius))
    named = firsts.join(groups, firsts["first"] == groups["id"], "left").select(
        F.col("fingerprint").alias("f"), F.coalesce("component", "first").alias("component_id")
    )
    component = F.when(F.col("id").isNotNull(), F.col("component_id"))
    return signed.join(named, F.col("fingerprint") == F.col("f"), "left").select("id", "fingerprint", component.alias("component_id"))
