"""Equal-width histograms against a brute-force count over the bin bounds."""

from __future__ import annotations

import math

from strata.operators import histogram, histograms


def brute(values, b):
    vals = [v for v in values if v is not None and not math.isnan(v) and not math.isinf(v)]
    if not vals:
        lo, hi = 0.0, 1.0
    elif min(vals) == max(vals):
        lo, hi = min(vals) - 0.5, max(vals) + 0.5
    else:
        lo, hi = min(vals), max(vals)
    out = []
    for i in range(1, b + 1):
        lower, upper = lo + (i - 1) * (hi - lo) / b, lo + i * (hi - lo) / b
        n = sum(1 for v in vals if v >= lower and (v < upper or i == b))
        out.append((i, lower, upper, n))
    return out


def run(spark, values, b):
    df = spark.createDataFrame([(v,) for v in values], "temp double")
    return sorted(tuple(r) for r in histogram(df, "temp", b).collect())


def test_edges(spark):
    cases = [
        [0.1, 0.2, 0.9, 1.0, 1.0, None, float("nan")],  # max value, null and NaN
        [0.5, 0.5, 0.5],  # constant column
        [],  # empty input
        [0.0, 1.0],  # empty middle bins
        [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0, float("inf")],
    ]
    for values in cases:
        for b in (3, 6, 10):
            assert run(spark, values, b) == brute(values, b), (values, b)


def test_all_bins_in_one_job(spark):
    values = [i / 37 for i in range(100)] + [None]
    df = spark.createDataFrame([(v,) for v in values], "temp double")
    got = sorted(tuple(r) for r in histograms(df, "temp", list(range(3, 11))).collect())
    assert len(got) == 52
    expected = sorted((b, *row) for b in range(3, 11) for row in brute(values, b))
    assert got == expected
