"""Near-duplicate groups of documents by an LSH forest over MinHash signatures.

Every document's word shingles give one signature. The forest's trees are sorted orders of the
rotated signature; documents that stand close to each other in an order and share a prefix are
candidates. A crowded region is thereby compared at the longest common prefixes only, a sparse one
down to the least depth. Candidates form clusters, and inside a cluster the full shingle sets of all
documents decide which are linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import components
from reelrank.llm.hashing import mix, shingle_sets

#: Trees of the forest, the least common prefix in values, and the values that order a tree.
TREES, LEAST_DEPTH, FULL_DEPTH = 20, 4, 8
VALUES = TREES * LEAST_DEPTH
#: Places in a sorted order over which rows are compared.
REACH = 8
#: Every other value's low byte; so many of the 40 agree at least for candidates (4 deviations below 0.8).
SKETCH_AGREES = 22
#: Documents of a cluster compared in one task, and those shared by all blocks of a larger cluster.
BLOCK, SHARED = 512, 32

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def signatures(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """(id, n_shingles, digest of the set, MinHash values) of every document."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, values = [], [], []
            for s in shingle_sets(batch.column(1), words):
                sizes.append(len(s))
                digests.append(np.array([mix(s).sum(), mix(~s).sum()], np.uint64).tobytes())
                low = np.full(VALUES, np.iinfo(np.uint64).max)
                for i in range(0, len(s), 2048):
                    low = np.minimum(low, (s[i : i + 2048] * _FACTORS[:, None]).min(axis=1))
                values.append((low >> np.uint64(40)).astype(">u2").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(values, pa.binary())],
                ["id", "n_shingles", "digest", "signature"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(signed, "id long, n_shingles long, digest binary, signature binary")


def _orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document and tree: the rotated signature's first values and the sketch."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(n, VALUES, 2)
        sketch = pa.array([x.tobytes() for x in values[:, ::2, 1]], pa.binary())
        twice = np.concatenate([values, values[:, :FULL_DEPTH]], axis=1)
        for tree in range(TREES):
            at = tree * LEAST_DEPTH
            key = twice[:, at : at + FULL_DEPTH].reshape(n, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, tree, np.int32)), pa.array([x.tobytes() for x in key], pa.binary()), batch.column(0), sketch],
                ["tree", "prefix", "id", "sketch"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between rows of a sorted order that share a prefix and whose sketches agree."""
    kept = None
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        rows = (
            np.asarray(batch.column(0)),
            np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(n, FULL_DEPTH)[:, :LEAST_DEPTH],
            np.asarray(batch.column(2)),
            np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(n, VALUES // 2),
        )
        fresh = 0 if kept is None else len(kept[0])
        if kept is not None:
            rows = tuple(np.concatenate(x) for x in zip(kept, rows, strict=True))
        tree, prefix, ids, sketch = rows
        alike = np.zeros((REACH + 1, len(ids)), bool)
        for step in range(1, min(REACH, len(ids) - 1) + 1):
            later = np.arange(step, len(ids))
            later = later[(tree[later] == tree[later - step]) & (prefix[later] == prefix[later - step]).all(axis=1)]
            later = later[(sketch[later] == sketch[later - step]).sum(axis=1) >= SKETCH_AGREES]
            alike[step, later] = True
            for near in range(1, step):  # rows that a row in between connects need no link of their own
                later = later[~(alike[near, later] & alike[step - near, later - near])]
            later = later[later >= fresh]
            if len(later):
                yield pa.RecordBatch.from_arrays([pa.array(ids[later]), pa.array(ids[later - step])], ["a", "b"])
        kept = tuple(x[-REACH:] for x in rows)


def candidate_links(signed: DataFrame) -> DataFrame:
    """Candidate links (a, b) between rows of (id, signature), from the forest's sorted orders."""
    rows = signed.select("id", "signature").mapInArrow(_orders, "tree int, prefix binary, id long, sketch binary")
    ordered = rows.repartitionByRange("tree", "prefix", "id").sortWithinPartitions("tree", "prefix", "id")
    return ordered.mapInArrow(_neighbours, "a long, b long").distinct()


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the place of the first set it is connected to by links of the least similarity."""
    g = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(g), sizes), count[column] > 1
    number = np.cumsum(count > 1) - 1
    owner, column = owner[shared], number[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    both = np.zeros((g, g), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((g, 4096), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        both += has @ has.T
    links = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
    root = np.full(g, -1)
    for first in range(g):
        edge = np.array([first]) if root[first] < 0 else []
        while len(edge):
            root[edge] = first
            edge = np.flatnonzero(links[edge].any(axis=0) & (root < 0))
    return root


def _confirmed(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each (cluster, block) of rows (id, text): every document to the first it is connected to."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        first = np.unique(ids, return_index=True)[1]
        table = table.take(pa.array(first))
        root = linked_groups(list(shingle_sets(table.column("text").combine_chunks(), words)), percent)
        return pa.table({"a": ids[first], "b": ids[first][root]})

    return rows.groupBy("cluster", "block").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of docs.

    Two documents are linked if their sets of `words`-word shingles have a Jaccard similarity of at
    least `percent` hundredths; a component is what links connect, named by its smallest id, which is
    the one kept. Words are runs of anything but ASCII white space, with A-Z lower-cased. A shorter
    text is one shingle; null and empty texts have none and stay alone. Rows with a null id stay
    alone too; repeated ids count as one document. Other columns, whatever their names, are ignored.
    """
    signed = signatures(docs, id_col, text_col, words).checkpoint()
    same = signed.where("n_shingles > 0 and id is not null").groupBy("n_shingles", "digest").agg(F.min(F.struct("id", "signature")).alias("first"))
    same = same.select("n_shingles", "digest", F.col("first.id").alias("first"), F.col("first.signature").alias("signature"))
    links = candidate_links(same.select(F.col("first").alias("id"), "signature"))
    clusters = components(links).withColumnRenamed("component", "cluster").checkpoint()
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    blocks = F.ceil(F.col("size") / BLOCK)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    members = clusters.join(sizes, "cluster").withColumn("blocks", blocks)
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("id", F.lit(1)), F.col("size")) < SHARED)
    spread = F.when(shared, F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array(own))
    members = members.join(texts, "id").checkpoint()  # few of all texts, and larger clusters read them again
    found = _confirmed(members.select("cluster", "id", "text", F.explode(spread).alias("block")), words, percent)
    found = found.where("a <> b").distinct().checkpoint()
    if sizes.where(F.col("size") > BLOCK).limit(1).count():
        found = found.union(_across_blocks(members.where("blocks > 1"), found, own, words, percent))
        groups = components(found)
    else:
        groups = found.select(F.col("a").alias("id"), F.col("b").alias("component"))
    groups = groups.select(F.col("id").alias("first"), "component")
    named = same.drop("signature").join(groups, "first", "left").select(
        F.col("n_shingles").alias("n"), F.col("digest").alias("d"), F.coalesce("component", "first").alias("c")
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("c", "id"))
    return signed.join(named, (F.col("n_shingles") == F.col("n")) & (F.col("digest") == F.col("d")), "left").select(
        "id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept")
    )


def _across_blocks(texts: DataFrame, found: DataFrame, own: F.Column, words: int, percent: int) -> DataFrame:
    """Links of clusters with several blocks: all that the blocks' largest group doesn't hold, against every block."""
    members = texts.select("cluster", "id", "blocks").distinct()
    named = members.join(components(found), "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = named.groupBy("cluster", "component").agg(F.count("*").alias("n"))
    largest = groups.groupBy("cluster").agg(F.max(F.struct("n", "component")).alias("top"))
    rest = F.col("component") != F.col("top.component")
    named = named.join(largest, "cluster").withColumn("rest", rest)
    parts = named.where("rest").groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    named = named.join(parts, "cluster")  # clusters that are one group already need nothing more
    part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts"))
    steps = lambda n: F.sequence(F.lit(0).cast("long"), n - 1)
    cells = F.transform(steps(F.col("parts")), lambda p: own * F.col("parts") + p)
    cells = F.when(F.col("rest"), F.array_union(cells, F.transform(steps(F.col("blocks")), lambda b: b * F.col("parts") + part))).otherwise(cells)
    rows = named.select("cluster", "id", F.explode(cells).alias("block")).join(texts.select("id", "text"), "id")
    return _confirmed(rows, words, percent).where("a <> b").distinct().checkpoint()
