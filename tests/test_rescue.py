"""Typed loading of JSON lines: whatever has no place in a column is kept beside it."""

from __future__ import annotations

import json
import os
from datetime import datetime
from strata.sources.rescue import as_text, instant, whole_number, with_rescued


def test_nothing_becomes_null_silently(spark):
    # Made-up lines: fitting, unfit and unknown fields, and lines that hold no object.
    expected = {
        '{"n": "12", "t": "2026-01-31T12:00:00.500+09:00", "s": ""}': (12, "03:00:00.500", "", []),
        '{"n": " 12", "t": "2026-02-31T12:00:00.000Z", "b": null, "a": "x"}': (None, None, None, [("a", "x"), ("n", " 12"), ("t", "2026-02-31T12:00:00.000Z")]),
        '{"n": "99999999999999999999", "t": "2026-01-31"}': (None, None, None, [("n", "99999999999999999999"), ("t", "2026-01-31")]),
        '{"n": -7, "s": {"a": [1]}, "N": "1"}': (-7, None, '{"a":[1]}', [("N", "1")]),
        '{"n": "5\\n"}': (None, None, None, [("n", "5\n")]),
        "{}": (None, None, None, []),
        "{broken": (None, None, None, [("_line", "{broken")]),
    }
    lines = spark.createDataFrame([(line,) for line in expected], "value string").coalesce(1)
    found = with_rescued(lines, {"n": whole_number, "t": instant, "s": as_text}).collect()
    for r, (n, t, s, rescued) in zip(found, expected.values(), strict=True):
        assert (r["n"], r["s"], [tuple(x) for x in r["rescued"]]) == (n, s, rescued)
        assert r["t"] == (t and datetime.fromisoformat(f"2026-01-31T{t}"))
