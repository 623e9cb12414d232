"""Removal of long byte strings that occur more than once in a corpus.

Every start of a `width`-byte string has a key, the least hash of the half-width strings inside it.
Equal strings have equal keys, so only starts whose key occurs twice can repeat, and only their
hashes are exchanged, dealt out by key. A key that very many places share is dealt out further by the
hashes themselves; no task has to hold all places of one passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import mix, text_slices, window_hashes

#: The filter of repeated keys has 2**FILTER_BITS places (16 MB); a fuller one only lets more starts through.
FILTER_BITS = 27
#: Keys on more places than this are split; there are at most a place count's HOT-th part of them.
HOT = 20_000

#: Bytes of a string's hash that are exchanged; with the 64 bits of its key they tell strings apart.
HASH_BYTES = 6

_ONE = np.uint64(1)


def _sliding(x: np.ndarray, width: int, best: np.ufunc, worst: int) -> np.ndarray:
    """The best value of every run of `width` values."""
    n = len(x)
    if n < width:
        return x[:0]
    blocks = np.append(x, np.full(-n % width, worst, x.dtype)).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def _keys(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all half-width strings, and the key of each start; 0 where the string would leave its text."""
    half = width // 2
    grams = window_hashes(data, half) | _ONE
    keys = _sliding(grams, width - half + 1, np.minimum, np.iinfo(np.uint64).max)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(keys)]
    return grams, np.where(np.arange(len(keys)) + width <= ends, keys, np.uint64(0))


def _places(width: int):
    """The scrambled key of every place that is the least of some string around it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                grams, keys = _keys(data, offsets, width)
                reach = width - width // 2 + 1
                edge = np.zeros(reach - 1, np.uint64)
                most = _sliding(np.concatenate([edge, keys, edge]), reach, np.maximum, 0)
                chosen = grams[(grams == most[: len(grams)])] if len(keys) else grams[:0]
                yield pa.RecordBatch.from_arrays([pa.array(mix(chosen).view(np.int64))], ["key"])

    return run


def _starts(width: int, repeated, hot):
    """Rows (part, id, block, mask, hashes): the starts that may repeat, 64 places of a text at most in a row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = np.frombuffer(repeated.value, np.uint8)
        hot_keys, hot_parts = hot.value
        for batch in batches:
            ids = np.asarray(batch.column(0))
            for first, end, data, offsets in text_slices(batch.column(1)):
                _, keys = _keys(data, offsets, width)
                scrambled = mix(keys)
                bit = scrambled >> np.uint64(64 - FILTER_BITS)
                at = np.flatnonzero((keys > 0) & ((places[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0))
                if not len(at):
                    continue
                hashes, key = window_hashes(data, width)[at], scrambled[at]
                text = np.repeat(np.arange(end - first), np.diff(offsets))[at]
                place = at - offsets[text]
                part = key
                if len(hot_keys):
                    k = np.minimum(np.searchsorted(hot_keys, key), len(hot_keys) - 1)
                    part = np.where(hot_keys[k] == key, mix(key + hashes % hot_parts[k]), key)
                    order = np.lexsort((at, part, place >> 6, text))
                    hashes, text, place, part = hashes[order], text[order], place[order], part[order]
                new = np.ones(len(at), bool)
                new[1:] = (text[1:] != text[:-1]) | (place[1:] >> 6 != place[:-1] >> 6) | (part[1:] != part[:-1])
                cut = np.flatnonzero(new)
                mask = np.bitwise_or.reduceat(_ONE << (place & 63).astype(np.uint64), cut)
                short = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, -HASH_BYTES:])
                ends = (np.append(cut, len(at)) * HASH_BYTES).astype(np.int32)
                blobs = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(ends), pa.py_buffer(short)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cut].view(np.int64)), pa.array(ids[first:end][text[cut]], pa.int64()), pa.array(place[cut] >> 6, pa.int64()), pa.array(mask.view(np.int64)), blobs],
                    ["part", "id", "block", "mask", "hashes"],
                )

    return run


def _repeated(table: pa.Table) -> pa.RecordBatch:
    """(id, block, mask) of the starts whose hash occurs twice in the table."""
    table = table.combine_chunks()
    masks = table.column("mask").to_numpy()
    row, bit = np.nonzero(np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    short = np.frombuffer(b"".join(table.column("hashes").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
    hashes = np.zeros((len(short), 8), np.uint8)
    hashes[:, -HASH_BYTES:] = short
    # strings of different keys differ, so the key takes part in what is compared
    hashes = mix(hashes.view(np.uint64).ravel() ^ mix(table.column("part").to_numpy().view(np.uint64))[row])
    order = np.argsort(hashes)
    equal = np.append(False, hashes[order][1:] == hashes[order][:-1])
    twice = np.zeros(len(hashes), bool)
    twice[order] = equal | np.append(equal[1:], False)
    mask = np.zeros(len(masks), np.uint64)
    np.bitwise_or.at(mask, row[twice], _ONE << bit[twice].astype(np.uint64))
    has = mask > 0
    keep = pa.array(np.flatnonzero(has))
    return pa.RecordBatch.from_arrays(
        [table.column("id").take(keep).combine_chunks(), table.column("block").take(keep).combine_chunks(), pa.array(mask[has].view(np.int64))],
        ["id", "block", "mask"],
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the rows of each part; the rows come sorted by part."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        part = batch.column(0).to_numpy()
        cut = int(np.searchsorted(part, part[-1]))
        if cut or (held and held[-1].column(0)[-1].as_py() != part[0]):
            yield _repeated(pa.Table.from_batches([*held, batch.slice(0, cut)]))
            held = []
        held.append(batch.slice(cut))
    if held:
        yield _repeated(pa.Table.from_batches(held))


def repeated_starts(docs: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(id, block, mask): bit i of the mask stands for the start 64 * block + i of a repeated string."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(text_col, "UTF-8").alias("text"))
    keys = texts.select("text").mapInArrow(_places(width), "key long").groupBy("key").agg(F.count("*").alias("n"))
    keys = keys.where("n > 1").checkpoint()
    bit = F.shiftrightunsigned("key", 64 - FILTER_BITS) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    places = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        places[(row.b - 1) * 4096 : row.b * 4096] = np.frombuffer(row.bits, np.uint8)
    hot = keys.where(F.col("n") > HOT).toArrow()
    hot_keys = hot.column("key").to_numpy().view(np.uint64)
    order = np.argsort(hot_keys)
    hot_parts = (hot.column("n").to_numpy() * 64 // HOT + 1).astype(np.uint64)
    send = spark.sparkContext.broadcast
    starts = texts.mapInArrow(
        _starts(width, send(places.tobytes()), send((hot_keys[order], hot_parts[order]))),
        "part long, id long, block long, mask long, hashes binary",
    )
    return starts.repartition("part").sortWithinPartitions("part").mapInArrow(_compare, "id long, block long, mask long")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts compressed, as they are exchanged."""
    for batch in batches:
        texts = batch.column(1).fill_null(b"").to_pylist()
        packed = pa.array([pa.compress(t, "zstd", asbytes=True) for t in texts], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), packed, pa.array([len(t) for t in texts], pa.int64())], ["id", "packed", "size"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 400) -> DataFrame:
    """(id, kept, n_bytes, n_removed, n_spans) for every row of docs.

    A byte goes if any `width`-byte string over it starts at another place too, in the same text or
    another one; `kept` holds the other bytes, which may cut a character. Places are judged on the
    input. Null texts are empty. Ids are unique but for repeated rows, which remove each other; a row
    with a null id is left whole. Other columns are ignored.
    """
    found = repeated_starts(docs, id_col, text_col, width)
    found = found.groupBy("id").agg(F.collect_list("block").alias("blocks"), F.collect_list("mask").alias("masks"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.encode(text_col, "UTF-8").alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n, gone, spans = [], [], [], []
            for packed, size, blocks, masks in zip(*(batch.column(i) for i in (1, 2, 3, 4)), strict=True):
                data = np.frombuffer(pa.decompress(packed.as_py(), size.as_py(), "zstd", asbytes=True), np.uint8)
                off = np.zeros(len(data) + 2, bool)
                if blocks.is_valid and len(blocks):
                    bits = np.unpackbits(np.asarray(masks.values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    row, bit = np.nonzero(bits)
                    starts = np.asarray(blocks.values)[row] * 64 + bit
                    depth = np.bincount(starts, minlength=len(data) + 1) - np.bincount(starts + width, minlength=len(data) + 1)
                    off[1:-1] = np.cumsum(depth)[:-1] > 0
                kept.append(data[~off[1:-1]].tobytes())
                n.append(len(data))
                gone.append(int(off.sum()))
                spans.append(int((off[1:] > off[:-1]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in (n, gone, spans))],
                ["id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    packed = texts.mapInArrow(_packed, "id long, packed binary, size long")
    return packed.join(found, "id", "left").select("id", "packed", "size", "blocks", "masks").mapInArrow(
        cut, "id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )
