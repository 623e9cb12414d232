"""What each of several document filters removes in every order in which they can be applied.

A document is described by the set of filters that it fails. How many documents of a part of the corpus
fail each set is all that has to be known: every order and step is a sum over these counts.

One filter removes repeated texts. A counting Bloom filter over all texts, merged from one sketch per
task, tells which texts certainly occur once; only the others are exchanged to find the smallest id of
each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import mix, text_slices, word_hashes
from reelrank.session import work_dir

#: What a document has to do to fail each filter.
FILTERS = {
    "A": "has fewer than 200 words",
    "B": "fewer than half of its words are different ones",
    "C": "more than 3 % of its characters are capitals (A-Z)",
    "D": "holds one of #$%&*|",
    "E": "has the text of a document with a smaller id",
}
#: Cells of the Bloom filter per document, and the most bits of a cell's number (a filter of 256 MB).
CELLS_PER_DOCUMENT, MOST_BITS = 16, 31
#: Bits of a cell's number within a block; blocks are merged one by one.
BLOCK_BITS = 16

_SYMBOLS, _CAPITALS = np.zeros(256, bool), np.zeros(256, bool)
_SYMBOLS[list(b"#$%&*|")] = True
_CAPITALS[65:91] = True
_MASKS = 1 << len(FILTERS)


def _cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells of each text."""
    shift = np.uint64(64 - bits)
    return hashes >> shift, mix(hashes) >> shift


def repeated_cells(hashes: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch of all texts' hashes as a bitmap of the cells that count two or more."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's cells that this task counts, those that count two or more twice."""
        own = np.concatenate([np.zeros(0, np.uint64), *(b.column(0).to_numpy().view(np.uint64) for b in batches)])
        cells = np.sort(np.concatenate(_cells(own, bits)))
        third = np.zeros(len(cells), bool)
        third[2:] = cells[2:] == cells[:-2]
        cells = cells[~third]
        block = cells >> np.uint64(BLOCK_BITS)
        starts = np.flatnonzero(block != np.append(~block[:1], block[:-1]))
        parts = [p.tobytes() for p in np.split(cells.astype(np.uint16), starts)[1:]]
        yield pa.RecordBatch.from_arrays([pa.array(block[starts].astype(np.int64)), pa.array(parts, pa.binary())], ["block", "cells"])

    def merge(table: pa.Table) -> pa.Table:
        cells = np.frombuffer(b"".join(table.column("cells").to_pylist()), np.uint16)
        often = np.packbits(np.bincount(cells, minlength=1 << BLOCK_BITS) > 1, bitorder="little")
        return pa.table({"block": table.column("block")[:1], "often": pa.array([often.tobytes()] if often.any() else [None], pa.binary())})

    merged = hashes.mapInArrow(sketch, "block long, cells binary").groupBy("block").applyInArrow(merge, "block long, often binary")
    out = np.zeros((1 << (bits - BLOCK_BITS), 1 << (BLOCK_BITS - 3)), np.uint8)
    for row in merged.where("often is not null").toLocalIterator():
        out[row.block] = np.frombuffer(row.often, np.uint8)
    return out.ravel()


def failed_filters(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The filters A to D that each text fails, as bits from the lowest."""
    n = len(offsets) - 1
    words, at, _ = word_hashes(data, offsets, fold=False)
    count, owner = np.diff(at), np.repeat(np.arange(n), np.diff(at))
    _, first = np.unique(words ^ mix(owner.astype(np.uint64)), return_index=True)
    distinct = np.bincount(owner[first], minlength=n)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(found))[offsets])

    characters = per_text(data & 0xC0 != 0x80)
    fails = [count < 200, 100 * distinct < 50 * count, 100 * per_text(_CAPITALS[data]) > 3 * characters, per_text(_SYMBOLS[data]) > 0]
    return sum(f.astype(np.int64) << i for i, f in enumerate(fails))


def _described(repeated, bits: int):
    """Rows (id, part, fails, hash, again): the filters a text fails by itself, and the text if it may occur twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.frombuffer(repeated.value, np.uint8)
        for batch in batches:
            fails = [failed_filters(data, offsets) for *_, data, offsets in text_slices(batch.column(3))]
            often = np.ones(len(batch), bool)
            for cell in _cells(batch.column(2).to_numpy().view(np.uint64), bits):
                often &= places[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1 > 0
            again = pc.if_else(pa.array(often), batch.column(3), pa.scalar(None, batch.column(3).type))
            columns = [batch.column(0), batch.column(1), pa.array(np.concatenate([np.zeros(0, np.int64), *fails])), batch.column(2), again]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "fails", "hash", "again"])

    return run


def failure_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """(part, fails, n, good, toxic): how many documents of a part fail exactly the filters of a mask."""
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.xxhash64(text).alias("hash"), text.alias("text"))
    bits = min(max((CELLS_PER_DOCUMENT * docs.count()).bit_length(), BLOCK_BITS), MOST_BITS)
    repeated = spark.sparkContext.broadcast(repeated_cells(rows.select("hash"), bits).tobytes())
    path = work_dir(spark, "filter-audit")
    rows.mapInArrow(_described(repeated, bits), "id long, part string, fails long, hash long, again string").write.parquet(path)
    rows = spark.read.parquet(path)
    firsts = rows.where("again is not null and id is not null").groupBy("again").agg(F.min("id").alias("id"))
    firsts = firsts.select("id", F.xxhash64("again").alias("hash"), F.lit(True).alias("first"))
    judged = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(*(F.max((F.col(c) == 1).cast("int")).alias(k) for c, k in (("quality", "good"), ("toxic", "toxic"))))
    rows = rows.select("id", "part", "fails", "hash", F.col("again").isNotNull().alias("again")).join(firsts, ["id", "hash"], "left").join(judged, "id", "left")
    repeat = F.col("again") & F.col("id").isNotNull() & F.col("first").isNull()
    fails = F.col("fails") + F.when(repeat, _MASKS // 2).otherwise(0)
    return rows.groupBy("part", fails.alias("fails")).agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")))


def _steps(table: pa.Table) -> pa.Table:
    """Every order and step for the counts of one part."""
    fails = table.column("fails").to_numpy()
    counts = np.stack([table.column(c).to_numpy() for c in ("n", "good", "toxic")])
    rows, shares = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << list(FILTERS).index(name)
            failing, earlier = fails & own > 0, fails & before > 0
            removed, good, toxic = (int(x) for x in counts[:, failing & ~earlier].sum(axis=1))
            before |= own
            shares[name] += removed
            rows.append(("".join(order), step, int(counts[0, fails & before == 0].sum()), removed, int(counts[0, failing & earlier].sum()), int(counts[0, fails == own].sum()), good, toxic))
    columns = [[table.column("part")[0].as_py()] * len(rows), *zip(*rows, strict=True), [shares[order[step - 1]] for order, step, *_ in rows]]
    names, kinds = zip(*(c.split() for c in _STEPS.split(", ")), strict=True)
    return pa.table([pa.array(c, {"int": "int32", "long": "int64"}.get(k, k)) for c, k in zip(columns, kinds, strict=True)], names=names)


_STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """One row per part of the corpus, order of the FILTERS and step.

    kept counts the documents left after the step, removed those that it takes, redundant those that
    fail its filter but are gone already, unique_fails those that fail no other filter. good_lost and
    toxic_lost are the removed ones with quality = 1 and toxic = 1 in the labels (doc_id, quality,
    toxic). shapley sums what the filter removes over all orders, at any step.

    Null texts are empty, a null part is the empty string. A text is repeated if any document with a
    smaller id has it, whatever its part. Rows with a null id are never repeats. An empty table gives
    no rows. Other columns are ignored.
    """
    return failure_counts(docs, labels, id_col, text_col, part_col).groupBy("part").applyInArrow(_steps, _STEPS)
