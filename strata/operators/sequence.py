"""Successor of each row within its key, ordered by a sequence column.

``Window.partitionBy(key).orderBy(seq)`` sends every row of a key to one task,
so a key holding a third of the data becomes a third of the job in a single
task.  ``with_next_sequence`` instead range-partitions on ``(key, seq)``: the
sampled bounds split a hot key across many partitions of balanced size.  Each
partition finds successors locally; the last row of a partition takes the first
row of the next non-empty partition.  That fix-up table has one row per
partition, a size bound fixed by the partition count, so it is broadcast.

The range bounds are sampled per exchange, and the two branches (rows and
partition heads) are pruned to different columns, so they would not share one
exchange.  The range-partitioned rows, with their partition index, are
therefore written once to the shared work folder, and both branches read that
single materialisation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata import fs


def with_next_sequence(
    df: DataFrame,
    keys: list[str],
    seq: str,
    out: str = "next_seq",
    partitions: int | None = None,
    scratch: list[str] | None = None,
) -> DataFrame:
    """Add ``out``: the next greater ``seq`` of the same key, or null.

    ``(keys, seq)`` must be unique and non-null in ``df``.  The folder written
    to cut the lineage is appended to ``scratch`` when given, so a caller that
    has finished with the result can delete it.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(k) for k in keys] + [F.col(seq)]
    ranged, path = fs.materialize(
        df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()), "sequence"
    )
    if scratch is not None:
        scratch.append(path)
    row = F.struct(*[F.col(k).alias(k) for k in keys], F.col(seq).alias(seq))
    local = Window.partitionBy("_pid").orderBy(*order)
    body = ranged.withColumn("_succ", F.lead(row).over(local))
    heads = ranged.groupBy("_pid").agg(F.min(row).alias("_head"))
    heads = heads.select(
        "_pid", F.lead("_head").over(Window.orderBy("_pid")).alias("_next_head")
    )
    joined = body.join(F.broadcast(heads), "_pid", "left")
    succ = F.coalesce(F.col("_succ"), F.col("_next_head"))
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (succ.getField(k) == F.col(k))
    return joined.withColumn(out, F.when(same_key, succ.getField(seq))).drop(
        "_pid", "_succ", "_next_head"
    )


def with_running_sums(df: DataFrame, order: list[Column | str], sums: dict[str, Column | str], group: tuple[str, ...] = ()) -> DataFrame:
    """Add running sums (``sums``: new column to what it adds up) in a strict ``order``.

    With ``group``, whose columns may not be null, each group has its own sums.
    Many tasks share a large group: each adds up its own rows, and then what the
    earlier tasks hold of the group, a table of one row per task and group.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged, _ = fs.materialize(
        df.repartitionByRange(n, *group, *order).withColumn("_pid", F.spark_partition_id()), "running-sums"
    )
    keys, added = ["_pid", *group], {out: F.col(c) if isinstance(c, str) else c for out, c in sums.items()}
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.groupBy(*keys).agg(*(F.sum(c).alias(f"_{out}") for out, c in added.items()))
    before = held.select(*keys, *(F.coalesce(F.sum(f"_{out}").over(earlier), F.lit(0)).alias(f"_{out}") for out in added))
    own = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {out: (F.sum(c).over(own) + F.col(f"_{out}")).cast("long") for out, c in added.items()}
    return ranged.join(before, keys).withColumns(totals).drop("_pid", *(f"_{out}" for out in added))
