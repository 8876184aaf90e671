"""Lookup joins: latest row per key, and a hot key's rows in batch and streaming joins."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import enrich, latest_per_key
from strata.streaming import run_append


def test_latest_per_key_ignores_exact_repeats(spark):
    df = spark.createDataFrame(
        [("C1", "a", 1), ("C1", "b", 3), ("C1", "b", 3), ("C2", None, 2), ("C2", "x", 1)], "k string, v string, u bigint"
    )
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "u", ["k", "v", "u"]).collect())
    assert got == [("C1", "b", 3), ("C2", None, 2)]


@pytest.fixture()
def small_skew_limits(spark):
    """No broadcast, and limits at which a few kilobytes count as a skewed partition."""
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    before = {k: spark.conf.get(k) for k in limits}
    for k, v in limits.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_hot_key_of_a_stream_is_split_over_tasks(spark, scratch, small_skew_limits, how):
    facts, out = os.path.join(scratch, "facts"), os.path.join(scratch, "out")
    key = F.when(F.col("id") % 3 > 0, "HOT").otherwise(F.concat(F.lit("C"), F.col("id") % 50))
    spark.range(0, 40_000, 1, 8).select("id", key.alias("k")).write.parquet(facts)
    lookup = spark.createDataFrame([("HOT", "reseller"), *((f"C{i}", "one") for i in range(50))], "k string, name string")
    stream = spark.readStream.schema("id bigint, k string").parquet(facts)
    run_append(enrich(stream, lookup, "k", how), out, os.path.join(scratch, "checkpoint"))
    joined = spark.read.parquet(out)
    assert joined.count() == 40_000
    assert joined.where("k = 'HOT'").select(F.input_file_name()).distinct().count() > 1  # one file a task
