"""Lookup tables and enrichment joins.

Join strategy is left to Spark on purpose.  A lookup under
``spark.sql.autoBroadcastJoinThreshold`` (by Catalyst's size estimate, or by
measured size under adaptive execution) is broadcast and the large side is
never shuffled; a larger one falls back to a sort-merge join, where adaptive
skew-join handling splits hot keys such as a reseller account.  Nothing here
forces a broadcast, because customer tables grow with the business.  Both hold
for streaming micro-batches too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_by``.

    Implemented as ``max(struct(order_by, ...))``: a partial aggregate, so a key
    repeated many times costs one row per map task before the shuffle.  At a
    tie the greatest remaining values win.
    """
    rest = [c for c in columns if c not in keys and c != order_by]
    w = F.max(F.struct(F.col(order_by).alias(order_by), *[F.col(c).alias(c) for c in rest])).alias("_w")
    agg = df.groupBy(*keys).agg(w)
    picked = {c: F.col("_w").getField(c) for c in [order_by, *rest]}
    return agg.select(*[F.col(k) if k in keys else picked[k].alias(k) for k in columns])


def enrich(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join facts to a lookup on ``key`` (exact match; nulls never match).

    Every matching lookup row joins, so a key listed twice yields two rows.
    Works for a batch or a streaming ``facts`` with a static ``lookup``.
    """
    return facts.join(lookup, facts[key] == lookup[key], how).drop(lookup[key])
