"""Strict integer text, the message codec and day keys."""

import json

import pytest
from pyspark.sql import functions as F
from reelrank.functions.text import int_text


@pytest.mark.parametrize("text,bits,want", [
    ("7", 32, 7), (" 9", 32, 9), (" 9 ", 32, 9), ("+7", 32, 7), ("-1", 32, -1), ("007", 32, 7),
    ("7.0", 32, None), ("12a", 32, None), ("0x1F", 32, None), ("", 32, None), (None, 32, None),
    ("x", 32, None), ("2147483647", 32, 2147483647), ("2147483648", 32, None),
    ("-2147483648", 32, -2147483648), ("99999999999", 32, None), ("99999999999", 64, 99999999999),
    ("ten", 32, None), ("1 2", 32, None),
])
def test_int_text(spark, text, bits, want):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(int_text(F.col("t"), bits)).first()[0] == want


# Bodies below are made up for the test; each changes one thing in a valid event.
BASE = {"user_name": "ann", "anime_id": 1, "score": 8, "status": 2}


def _body(**change):
    event = dict(BASE)
    for key, value in change.items():
        if value is _DROP:
            event.pop(key)
        else:
            event[key] = value
    return json.dumps(event)


_DROP = object()
