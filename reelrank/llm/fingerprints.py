"""Winnowed fingerprints of texts, as column expressions.

Every run of GRAM bytes is hashed; of every WINDOW neighbouring hashes the least is kept with its
position, the rightmost of equal ones. Two texts that share GRAM + WINDOW - 1 bytes in a row therefore
share a kept hash. A text is taken CHUNK windows at a time, so that only its kept places grow with its
length; a text of fewer than WINDOW hashes keeps the least of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes hashed together, neighbouring hashes of which one is kept (a power of two).
GRAM, WINDOW = 16, 32
#: Windows whose hashes are held at once.
CHUNK = 1 << 15
#: Rows of the ordered table that one task pairs with their successors.
ROWS_PER_BLOCK, MOST_BLOCKS = 2000, 4096


def winnowed(text: Column) -> Column:
    """The kept places of a text in order, each as hash * 2**32 + (2**32 - 1 - position).

    A text of fewer than GRAM bytes has one hash, that of the whole text; null and empty texts have none.
    """
    return _bound(_bytes(text), _winnow)


def rewinnowed(known: Column, text: Column, unchanged: Column) -> Column:
    """winnowed(text) for a text whose first `unchanged` bytes are those of a text with the kept places `known`.

    Only what stands in a window with changed bytes is computed anew.
    """
    last = F.greatest(unchanged - GRAM - WINDOW + 2, F.lit(0))

    def joined(at: Column) -> Column:
        skipped = F.greatest(at["last"] - WINDOW + 1, F.lit(0))
        anew = _bound(F.substring(at["data"], skipped + 1, F.length(at["data"])), _winnow)
        moved = F.transform(anew, lambda p: p - skipped)
        return F.concat(F.filter(known, lambda p: _position(p) <= at["last"]), F.filter(moved, lambda p: _position(p) > at["last"]))

    return _bound(F.struct(_bytes(text).alias("data"), last.alias("last")), joined)


def _bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text, F.lit("")), "UTF-8")


def _starts(length: Column) -> Column:
    return F.greatest(length - GRAM + 1, F.lit(1))


def _position(place: Column) -> Column:
    return F.lit((1 << 32) - 1) - place.bitwiseAND(F.lit((1 << 32) - 1))


def _winnow(data: Column) -> Column:
    """The kept places of a binary value, from chunks that overlap by a window."""
    windows = F.greatest(_starts(F.length(data)) - WINDOW + 1, F.lit(1))
    firsts = F.when(F.length(data) > 0, F.sequence(F.lit(1), windows, F.lit(CHUNK))).otherwise(F.array().cast("array<int>"))

    def chunk(first: Column) -> Column:
        own = F.substring(data, first, F.lit(CHUNK + WINDOW + GRAM - 2))
        return _least(_bound(own, lambda part: _places(part, first - 1)))

    return F.array_distinct(F.flatten(F.transform(firsts, chunk)))


def _places(data: Column, before: Column) -> Column:
    """Every place of a chunk that `before` bytes of its text come before."""
    return F.transform(
        F.sequence(F.lit(1), _starts(F.length(data))),
        lambda i: F.shiftleft(F.shiftrightunsigned(F.xxhash64(F.substring(data, i, GRAM)), 33), 32) + (F.lit((1 << 32) - 1) - before - i),
    )


def _least(places: Column) -> Column:
    """The distinct least values of every WINDOW neighbours, from those of windows half as wide."""
    width = 1
    while width < WINDOW:
        places = _bound(places, _pairs(width))
        width *= 2
    return F.array_distinct(places)


def _pairs(step: int) -> Callable[[Column], Column]:
    """The lesser of each value and the one `step` places on; the least of all if there are no more places."""
    cut = lambda p, first: F.slice(p, F.lit(first), F.size(p) - step)
    return lambda p: F.when(F.size(p) > step, F.zip_with(cut(p, 1), cut(p, 1 + step), lambda a, b: F.least(a, b))).otherwise(F.array(F.array_min(p)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hashes(places: Column) -> Column:
    return F.transform(places, lambda p: F.shiftright(p, 32).cast("int"))


def positions(places: Column) -> Column:
    """The 1-based byte positions of kept places."""
    return F.transform(places, _position)


def as_string(kept: Column) -> Column:
    return F.array_join(F.transform(kept, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two fingerprints; two empty ones are alike."""
    every = F.size(F.array_union(a, b))
    return F.when(every > 0, F.size(F.array_intersect(a, b)) / every).otherwise(1.0)


def with_next(rows: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """Adds next_<column> of the row with the next larger id; the last row gets the first one's.

    Null ids come first, equal ids in the order of the columns. Rows are dealt into blocks of
    neighbouring ids; each block also gets a copy of the row that follows it, so no task sorts the
    whole table.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(1 << 63)))
    n = rows.select(id_col).count()
    blocks = min(MOST_BLOCKS, n // ROWS_PER_BLOCK + 1)
    bounds = rows.select(key.cast("double").alias("k")).approxQuantile("k", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    edges = F.array(*map(F.lit, sorted(set(bounds)))) if bounds else F.array().cast("array<double>")
    block = F.size(F.filter(edges, lambda b: b <= key.cast("double")))
    firsts = sorted((r.b, r.k) for r in rows.select(block.alias("b"), key.alias("k")).groupBy("b").agg(F.min("k").alias("k")).collect())
    before = {k: firsts[i - 1][0] for i, (_, k) in enumerate(firsts)}
    guests = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map().cast("map<bigint,int>")
    home = F.struct(block.alias("block"), F.lit(0).alias("turn"))
    copy = F.struct(guests[key].alias("block"), F.lit(1).alias("turn"))
    dealt = rows.select("*", key.alias("_key"), F.explode(F.when(guests[key].isNotNull(), F.array(home, copy)).otherwise(F.array(home))).alias("_at"))
    order = Window.partitionBy("_at.block").orderBy("_at.turn", "_key", *columns)
    return dealt.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where("_at.turn = 0").drop("_key", "_at")
