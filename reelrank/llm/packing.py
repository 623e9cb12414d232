"""Token sequences for training, cut so that none crosses documents and hardly any needs padding.

A document's token count is a sum of powers of two; the document is cut into pieces of these lengths
(the largest as often as needed), and every piece is a sequence of its own. Sequences of one length
form a bucket, from which batches are drawn without padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How a byte-level BPE splits text before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if printable, else one after 255."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=1)
def encoding(tokenizer: str) -> tiktoken.Encoding:
    """The encoder for a byte-level BPE file's content.

    Its ids are those of the `tokenizers` library, which adds no tokens here but gives the file's added
    tokens their own ids where a text holds them. Such a vocabulary is in the order of its merges, which
    is all that tiktoken, several times faster, has to know besides.
    """
    letters = byte_letters()
    model = Tokenizer.from_str(tokenizer)
    added = {t.content: i for i, t in model.get_added_tokens_decoder().items()}
    ranks = {bytes(map(letters.__getitem__, t)): i for t, i in model.get_vocab(with_added_tokens=False).items() if t not in added}
    return tiktoken.Encoding("file", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """The powers of two, largest first, that add up to a token count."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", longest: int = 1024, end_id: int = 0
) -> DataFrame:
    """(id, start, length, token_ids, doc_tokens, sequence_id, offset), one row per piece.

    token_ids are little-endian 32-bit ids. Each document ends with `end_id`, so null and empty texts
    give one piece of that token. `longest` is a power of two. Sequence ids are unique within one run,
    also for repeated rows; null ids are kept. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(tokenizer)
        sequence = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                rows = []
                for i, text in zip(batch.column(0).to_pylist(), batch.column(1).fill_null("").to_pylist(), strict=True):
                    ids, start = encoder.encode_to_numpy(text, allowed_special="all").tobytes() + end, 0
                    for length in piece_lengths(len(ids) // 4, longest):
                        rows.append((i, start, length, ids[4 * start : 4 * (start + length)], len(ids) // 4, sequence, 0))
                        start, sequence = start + length, sequence + 1
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
                names = ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(cut, "id long, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long")


def write_buckets(packed: DataFrame, path: str) -> None:
    """Writes packed sequences as Parquet, a folder per length."""
    packed.write.partitionBy("length").parquet(path)
