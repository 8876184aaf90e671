"""Named data-quality rules that drop violating rows (expect-or-drop).

Each rule is a boolean column.  A row passes a rule when the predicate is
true; false and null both count as a violation.  ``expect_or_drop`` counts
passes and drops with ``DataFrame.observe`` in the same pass that filters,
so reporting the counts costs no extra scan, in batch and streaming alike.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: Column


def expect_or_drop(
    df: DataFrame, rules: list[Rule], observation: Observation | str | None = None
) -> tuple[DataFrame, Observation | str | None]:
    """Drop rows violating any rule; observe per-rule pass counts.

    Returns the filtered DataFrame and the observation (an ``Observation`` for
    batch use, or the name under which a stream reports its metrics).  Metrics:
    ``input_rows`` and ``passed__<rule>`` for each rule.
    """
    if not rules:
        return df, observation
    if observation is not None:
        df = df.observe(observation, *rule_metrics(rules))
    keep = F.lit(True)
    for r in rules:
        keep = keep & F.coalesce(r.predicate, F.lit(False))
    return df.filter(keep), observation


def rule_metrics(rules: list[Rule]) -> list[Column]:
    """Aggregates: ``input_rows``, and ``passed__<rule>`` for each rule."""
    passed = [F.count_if(F.coalesce(r.predicate, F.lit(False))).alias(f"passed__{r.name}") for r in rules]
    return [F.count(F.lit(1)).alias("input_rows"), *passed]


def count_rules(df: DataFrame, rules: list[Rule]) -> dict:
    """The metrics of ``expect_or_drop``, counted in a job of their own; right for empty tables too."""
    return df.agg(*rule_metrics(rules)).first().asDict()


def rule_counts(metrics: dict, rules: list[Rule]) -> list[tuple[str, int, int]]:
    """(rule, passed, dropped) from the metrics of ``expect_or_drop``."""
    total = int(metrics.get("input_rows", 0))
    out = []
    for r in rules:
        passed = int(metrics.get(f"passed__{r.name}", 0))
        out.append((r.name, passed, total - passed))
    return out


METRICS_SCHEMA = "rule string, dataset string, batch_id bigint, passed bigint, dropped bigint"


def write_rule_counts(spark, path: str, dataset: str, batch_id: int, metrics: dict, rules: list[Rule]) -> None:
    """Store one batch's pass/drop counts; a replayed batch replaces its own rows."""
    rows = [(name, dataset, int(batch_id), p, d) for name, p, d in rule_counts(metrics, rules)]
    (
        spark.createDataFrame(rows, METRICS_SCHEMA)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dataset", "batch_id")
        .parquet(path)
    )


def rule_totals(spark, path: str):
    """Passed and dropped rows per rule and dataset, over all stored batches."""
    df = spark.read.parquet(path)
    return df.groupBy("rule", "dataset").agg(
        F.sum("passed").cast("long").alias("passed"), F.sum("dropped").cast("long").alias("dropped")
    )
