"""Language identification that weighs a text's letters against what its surroundings claim.

The posterior of a language is the product of the text's likelihood (letter trigrams), the likelihood
of the language declared in the markup, and the host's prior. Priors are counted per host and
smoothed towards those of the address suffix, and these towards the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.hashing import mix, text_slices

#: Hashed trigrams of the text model, and the trigrams of a text that count as independent evidence.
CELLS, EVIDENCE = 1 << 16, 100
#: Weight, in records, of the broader prior in a narrower one.
SMOOTHING = 20.0
#: The name of "no known language": its trigrams are all equally likely.
UNKNOWN = "und"

_LETTERS = np.full(256, 32, np.uint64)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all trigrams that hold a letter, and the text of each."""
    x = _LETTERS[data]
    code = x[:-2] << np.uint64(16) | x[1:-1] << np.uint64(8) | x[2:]
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keep = (code != np.uint64(0x202020)) & (text[:-2] == text[2:])
    return (mix(code[keep]) >> np.uint64(48)).astype(np.int64), text[:-2][keep]


def train_text_model(docs: DataFrame, languages: Sequence[str], text_col: str = "text", language_col: str = "lang") -> np.ndarray:
    """Log-likelihoods of each trigram cell, a row per language and one for unknown languages.

    All rows with a text and one of the languages count. A language without any gets even likelihoods.
    """
    names = list(languages)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names) * CELLS, np.int64)
        for batch in batches:
            own = np.array([names.index(x) if x in names else -1 for x in batch.column(0).to_pylist()])
            for first, _, data, offsets in text_slices(batch.column(1)):
                cell, text = _trigrams(data, offsets)
                language = own[first + text]
                total += np.bincount((language * CELLS + cell)[language >= 0], minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    rows = docs.select(language_col, F.col(text_col).cast("string")).where(F.col(language_col).isin(names))
    sums = rows.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(names) * CELLS)
    counts[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    counts = counts.reshape(-1, CELLS) + 0.5
    even = np.full((1, CELLS), -np.log(CELLS))
    return np.concatenate([np.log(counts / counts.sum(axis=1, keepdims=True)), even]).astype(np.float32)


def identify(
    records: DataFrame, model: np.ndarray, languages: Sequence[str], key_cols: Sequence[str],
    text_col: str, declared_col: str, host_col: str, suffix_col: str, least: float = 0.5,
) -> DataFrame:
    """(the key columns, language, confidence, accepted) for every record.

    `confidence` is the language's posterior; a record is accepted if it is `least` or more and the
    language is known. Null or empty texts are judged by the declared language and the host alone.
    Unheard-of or missing declarations say nothing; null hosts and suffixes are a host and suffix of
    their own. Repeated records count as often as they occur. Other columns are ignored.
    """
    names = [*languages, UNKNOWN]

    def likelihoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((0, len(names)))]
            for first, end, data, offsets in text_slices(batch.column(1)):
                cell, text = _trigrams(data, offsets)
                sums = np.stack([np.bincount(text, weights=row[cell], minlength=end - first) for row in model], axis=1)
                n = np.bincount(text, minlength=end - first)[:, None]
                found.append(sums * np.minimum(1, EVIDENCE / np.maximum(n, 1)))
            values = np.concatenate(found)
            lists = pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(names), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["about", "likelihoods"])

    known = F.when(F.col(declared_col).isin(list(languages)), F.col(declared_col))
    about = F.struct(
        F.struct(*key_cols).alias("keys"), known.alias("declared"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"), F.coalesce(F.col(suffix_col).cast("string"), F.lit("")).alias("suffix"),
    )
    rows = records.select(about.alias("about"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["about"].dataType.simpleString()
    seen = rows.mapInArrow(likelihoods, f"about {kind}, likelihoods array<double>").select("about.*", "likelihoods").checkpoint()
    best = F.array_position("likelihoods", F.array_max("likelihoods")).cast("int")
    told = F.array_max("likelihoods") < 0  # a text without letters tells nothing
    counts = [F.count_if(told & (best == i + 1)).cast("double").alias(f"n{i}") for i in range(len(names))]
    hosts = seen.groupBy("host", "suffix").agg(*counts).checkpoint()
    sums = [F.sum(f"n{i}").alias(f"n{i}") for i in range(len(names))]
    total = _smoothed([float(x or 0) for x in hosts.agg(*sums).first()], [1 / len(names)] * len(names))
    suffixes = hosts.groupBy("suffix").agg(*sums)
    suffixes = suffixes.select("suffix", *(x.alias(f"s{i}") for i, x in enumerate(_smoothed(_columns("n", names), total))))
    hosts = hosts.join(suffixes, "suffix")
    hosts = hosts.select("host", "suffix", *(x.alias(f"p{i}") for i, x in enumerate(_smoothed(_columns("n", names), _columns("s", names)))))

    claims = {r[0]: [float(x) for x in r[1:]] for r in seen.where("declared is not null").groupBy("declared").agg(*counts).collect()}
    column_sums = [sum(v[i] for v in claims.values()) for i in range(len(names))]
    said = lambda i: reduce(
        lambda rest, x: F.when(F.col("declared") == x, float(np.log((claims[x][i] + 1) / (column_sums[i] + len(claims))))).otherwise(rest), claims, F.lit(0.0)
    )
    logs = [F.col("likelihoods")[i] + said(i) + F.log(f"p{i}") for i in range(len(names))]
    judged = seen.join(hosts, ["host", "suffix"]).select("keys", F.array(*logs).alias("logs"))
    top = F.array_max("logs")
    judged = judged.select("keys", F.element_at(F.array(*map(F.lit, names)), F.array_position("logs", top).cast("int")).alias("language"),
                           (1 / reduce(add, [F.exp(F.col("logs")[i] - top) for i in range(len(names))])).alias("confidence"))
    accepted = (F.col("confidence") >= least) & (F.col("language") != UNKNOWN)
    return judged.select("keys.*", "language", "confidence", accepted.alias("accepted"))


def _columns(prefix: str, names: list[str]) -> list[Column]:
    return [F.col(f"{prefix}{i}") for i in range(len(names))]


def _smoothed(counts: list, broader: list) -> list:
    """Shares of the counts, with SMOOTHING more records dealt out as in the broader shares."""
    return [(n + SMOOTHING * p) / (reduce(add, counts) + SMOOTHING) for n, p in zip(counts, broader, strict=True)]


def page_records(pages: DataFrame) -> DataFrame:
    """Web pages (page_id, url, html) as (page_id, text, declared, host, suffix)."""
    host = F.regexp_extract("url", r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return pages.select(
        "page_id",
        F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ").alias("text"),
        F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1)).alias("declared"),
        F.lower(host).alias("host"),
        F.lower(F.substring_index(host, ".", -1)).alias("suffix"),
    )
