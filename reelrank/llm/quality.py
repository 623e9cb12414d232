"""Text quality by a vote of the most similar labelled texts in a latent-semantic space.

A text's terms are the trigrams of its letters' shapes (case, digits, punctuation) and the distances
at which its words recur. The space is the leading part of the labelled texts' term matrix. The
labelled vectors are broadcast; each text is compared with all of them, block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import mix, text_slices, word_hashes

#: Hashed shape trigrams, word distances up to which repeats are told apart, and dimensions of the space.
CELLS, LAGS, RANK = 1024, 24, 48
#: Labelled texts used at most, texts compared at once and neighbours that vote.
LABELLED, ROWS_AT_ONCE, NEIGHBOURS = 6000, 512, 25

_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58], _SHAPE[9:14] = 65, 97, 97, 48, 32


class Model(NamedTuple):
    weights: np.ndarray
    space: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    share: float


def terms(texts: pa.Array) -> np.ndarray:
    """A row of term shares per text, on a square-root scale; texts without words have none."""
    out = [np.zeros((0, CELLS + LAGS), np.float32)]
    for first, end, data, offsets in text_slices(texts, 1 << 20):
        n, x = end - first, _SHAPE[data]
        text = np.repeat(np.arange(n), np.diff(offsets))
        code = mix(x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:]) % np.uint64(CELLS)
        same = text[:-2] == text[2:]
        shapes = np.bincount(text[:-2][same] * CELLS + code[same].astype(np.int64), minlength=n * CELLS).reshape(n, CELLS)
        words, at, _ = word_hashes(data, offsets)
        owner = np.repeat(np.arange(n), np.diff(at))
        again = np.zeros((n, LAGS))
        for lag in range(1, LAGS + 1):
            hit = (words[lag:] == words[:-lag]) & (owner[lag:] == owner[:-lag])
            again[:, lag - 1] = np.bincount(owner[lag:][hit], minlength=n)
        shares = np.concatenate([shapes / np.maximum(shapes.sum(axis=1, keepdims=True), 1), again / np.maximum(np.diff(at), 1)[:, None]], axis=1)
        out.append(np.sqrt(shares).astype(np.float32))
    return np.concatenate(out)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", most: int = LABELLED
) -> Model:
    """The model of the documents with a label (0 or 1) in (id, label); of more than `most`, those with the least id hashes.

    The ids are chosen from the labels alone and sent to where the texts are read, so no text is
    exchanged. Null labels and ids are left out; of an id's labels the highest counts. Null texts are
    empty. Without any label every score is 0.5.
    """
    label = F.col(label_col).cast("int")
    chosen = labels.where(label.isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label"))
    chosen = F.broadcast(chosen.orderBy(F.xxhash64("id"), "id").limit(most))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in terms(batch.column(0))], pa.binary()), batch.column(1)], ["terms", "label"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(chosen, "id").select("text", "label")
    chosen = texts.mapInArrow(described, "terms binary, label int").toArrow()
    labels = chosen.column("label").to_numpy().astype(np.float32)
    table = np.frombuffer(b"".join(chosen.column("terms").to_pylist()), np.float32).reshape(-1, CELLS + LAGS)
    weights = np.log((len(table) + 1) / ((table > 0).sum(axis=0) + 1)).astype(np.float32) + 1
    _, vectors = np.linalg.eigh((table * weights).T @ (table * weights))
    space = vectors[:, ::-1][:, :RANK].astype(np.float32)
    return Model(weights, space, _unit(table * weights @ space), labels, float(labels.mean()) if len(labels) else 0.5)


def votes(texts: pa.Array, model: Model) -> np.ndarray:
    """The labels of the nearest labelled texts, weighted by a high power of their cosine."""
    out = [np.zeros(0)]
    k = min(NEIGHBOURS, len(model.labels))
    table = terms(texts)
    for start in range(0, len(table), ROWS_AT_ONCE):
        part = table[start : start + ROWS_AT_ONCE]
        cosine = _unit(part * model.weights @ model.space) @ model.vectors.T
        if not k:
            out.append(np.full(len(part), model.share))
            continue
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, near, axis=1), 0.0).astype(float) ** 16 + 1e-6
        out.append(np.where(part.any(axis=1), (weight * model.labels[near]).sum(axis=1) / weight.sum(axis=1), model.share))
    return np.clip(np.concatenate(out), 0, 1)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for every row: how likely label 1 is, from 0 to 1.

    Empty and null texts get the share of label 1 among the labelled texts. Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(votes(batch.column(1), sent.value))], ["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string")).mapInArrow(judge, "id long, score double")
