"""Quality rules drop violations and count them in the same pass."""

from __future__ import annotations

from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.operators import Rule, expect_or_drop, rule_counts
from strata.operators.quality import rule_totals
from strata.streaming import checked_append, run_rule_totals


def test_counts_and_drops(spark):
    df = spark.createDataFrame([(1, "a"), (None, "b"), (3, None), (4, "d")], "id bigint, v string")
    rules = [Rule("has_id", F.col("id").isNotNull()), Rule("v_not_b", F.col("v") != "b")]
    obs = Observation("q")
    kept, _ = expect_or_drop(df, rules, obs)
    assert sorted(r.id for r in kept.collect()) == [1, 4]  # null comparison counts as a violation
    assert rule_counts(obs.get, rules) == [("has_id", 3, 1), ("v_not_b", 2, 2)]


def test_stream_totals_hold_every_batch(spark, scratch):
    """Also with more micro-batches than Spark keeps progress reports for."""
    landing, table = f"{scratch}/in", f"{scratch}/quality"
    kept = spark.conf.get("spark.sql.streaming.numRecentProgressUpdates")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "1")
    try:
        for first in (0, 8):  # the second run goes on from the checkpoint
            spark.range(first, first + 8, 1, 4).write.mode("append").parquet(landing)
            stream = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 2).parquet(landing)
            run_rule_totals(stream, [Rule("small", F.col("id") < 5)], table, "numbers", f"{scratch}/checkpoint")
    finally:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", kept)
    assert [tuple(r) for r in rule_totals(spark, table).collect()] == [("small", "numbers", 5, 11)]


def test_batch_is_stored_and_counted_once(spark, scratch):
    """Also when it is replayed, holds no row, or loses all its rows."""
    rules = [Rule("small", F.col("id") < 5)]
    store = checked_append(lambda rows, seen: expect_or_drop(rows, rules, seen)[0], rules, f"{scratch}/rows", f"{scratch}/quality", "numbers")
    batches = [spark.range(3, 9), spark.range(0), spark.range(7, 9)]
    for number in (0, 1, 1, 2, 0):
        store(batches[number], number)
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/rows").collect()) == [3, 4]
    assert [tuple(r) for r in rule_totals(spark, f"{scratch}/quality").collect()] == [("small", "numbers", 2, 6)]
