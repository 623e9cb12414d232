"""Decoding and XML import checked against plain-Python versions over whole tables."""

import json
import math
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from conftest import normalise
from reelrank.plans import warehouse_jobs

INT_TEXT = re.compile(r"^[ \t\n\x0b\f\r]*([+-]?[0-9]+)[ \t\n\x0b\f\r]*$")
RANGES = {"anime_id": 63, "score": 63, "status": 31}


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _integer(value, bits):
    if isinstance(value, bool):
        n = int(value)
    elif isinstance(value, int):
        n = value
    elif isinstance(value, float):
        if not math.isfinite(value):
            return None
        n = math.trunc(value)
    elif isinstance(value, str):
        m = INT_TEXT.match(value)
        if not m:
            return None
        n = int(m.group(1))
    else:
        return None
    return n if -(2 ** bits) <= n < 2 ** bits else None


def decode(body: bytes):
    try:
        doc = json.loads(body.decode("utf-8"), object_pairs_hook=_no_duplicates,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, UnicodeDecodeError):
        return None
    if not isinstance(doc, dict):
        return None
    user = doc.get("user_name")
    if isinstance(user, bool) or not isinstance(user, (str, int, float)):
        return None
    user = user if isinstance(user, str) else json.dumps(user)
    out = [user]
    for field, bits in RANGES.items():
        n = _integer(doc.get(field), bits)
        if n is None:
            return None
        out.append(n)
    return tuple(out)


def _entries(xml: str):
    root = ET.fromstring(xml.encode("utf-8"))
    for no, entry in enumerate(root.findall("anime"), start=1):
        last = {}
        for child in entry:
            last[child.tag] = child.text if child.text is not None else ""
        yield no, last.get("series_animedb_id"), last.get("my_score"), last.get("my_status")


def _int64(text):
    if text is None:
        return None
    m = INT_TEXT.match(text)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2 ** 63) <= n < 2 ** 63 else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profile_import_matches_python(spark, data_root, scale):
    data_dir = f"{data_root}/{scale}"
    exports = pq.read_table(f"{data_dir}/profile_exports.parquet").to_pylist()
    entries, kept, latest = [], [], {}
    for e in exports:
        for no, id_text, score_text, status in _entries(e["xml"]):
            entries.append((e["file_name"], no, id_text, score_text, status))
            a, s = _int64(id_text), _int64(score_text)
            if a is not None and s is not None and status == "Completed":
                kept.append((e["file_name"], a, s))
                latest[(e["file_name"], a)] = s
    assert normalise(warehouse_jobs.profile_entries(spark, data_dir).collect()) == normalise(entries)
    assert normalise(warehouse_jobs.import_profile(spark, data_dir).collect()) == normalise(kept)
    assert normalise(warehouse_jobs.import_profile_latest(spark, data_dir).collect()) == \
        normalise([(f, a, s) for (f, a), s in latest.items()])
