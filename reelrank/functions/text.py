"""Strict parsing of integer text.

Exports, profiles and message bodies carry numbers as text. A cell counts as
an integer only when it is optional ASCII white space, an optional sign, ASCII
digits and optional white space again, and the value fits the target width.
``'7.0'``, ``'12a'``, ``'0x1F'``, ``''`` and NULL are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sign and digits, with optional ASCII white space around them (Java's \s).
INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*\z"


def int_text(cell: Column, bits: int = 32) -> Column:
    """The integer held by ``cell``, as ``bigint``; NULL unless it is integer text.

    ``bits`` is 32 or 64 and sets the accepted range; values outside it are NULL.
    """
    digits = F.regexp_extract(cell, INTEGER_TEXT, 1)
    if bits == 32:
        return digits.try_cast("int").cast("bigint")
    if bits == 64:
        return digits.try_cast("bigint")
    raise ValueError("bits must be 32 or 64")
