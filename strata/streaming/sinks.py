"""Streaming writers with checkpoints and the two trigger modes.

* ``append``: each micro-batch's new rows are appended to a Parquet table.
  The file sink's commit log plus the checkpoint give exactly-once loading: a
  restart resumes after the last committed batch and a replayed batch is not
  written twice.
* ``complete``: a running aggregate whose whole result replaces the table on
  every update (``foreachBatch`` overwrite; the Parquet sink has no complete
  mode).  Replaying a batch rewrites the same result.

Triggers: ``available_now`` loads what has arrived and stops;
``processing_time`` keeps polling until the caller stops the query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation
from pyspark.sql.streaming import StreamingQuery

from strata import fs
from strata.operators.quality import Rule, rule_metrics, write_rule_counts

AVAILABLE_NOW = "available_now"
PROCESSING_TIME = "processing_time"


def _trigger(writer, mode: str, interval: str):
    if mode == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if mode == PROCESSING_TIME:
        return writer.trigger(processingTime=interval)
    raise ValueError(f"unknown trigger mode {mode!r}")


def finish(query: StreamingQuery, mode: str) -> StreamingQuery:
    """Wait for an available-now query, or drain and stop a polling one."""
    if mode == AVAILABLE_NOW:
        query.awaitTermination()
    else:
        query.processAllAvailable()
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def start_append(
    df: DataFrame,
    table_path: str,
    checkpoint: str,
    mode: str = AVAILABLE_NOW,
    interval: str = "500 milliseconds",
    name: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).options(**fs.COMPRESSED)
    if name:
        writer = writer.queryName(name)
    with fs.settings(df.sparkSession, fs.FREE_SHUFFLES):
        return _trigger(writer, mode, interval).start(table_path)


def run_append(df: DataFrame, table_path: str, checkpoint: str, mode: str = AVAILABLE_NOW, **kw) -> StreamingQuery:
    """Append a stream to a Parquet table until the input is drained."""
    return finish(start_append(df, table_path, checkpoint, mode, **kw), mode)


def start_foreach_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = AVAILABLE_NOW,
    output_mode: str = "append",
    interval: str = "500 milliseconds",
) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    with fs.settings(df.sparkSession, fs.FREE_SHUFFLES):
        return _trigger(writer, mode, interval).start()


def run_foreach_batch(
    df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str, mode: str = AVAILABLE_NOW, **kw
) -> StreamingQuery:
    """Pass each micro-batch of a stream to ``fn`` until the input is drained."""
    return finish(start_foreach_batch(df, fn, checkpoint, mode, **kw), mode)


def run_complete(df: DataFrame, table_path: str, checkpoint: str, mode: str = AVAILABLE_NOW, **kw) -> StreamingQuery:
    """Keep ``table_path`` equal to the whole result of a streaming aggregate."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        fs.store(batch, table_path, "overwrite")

    return run_foreach_batch(df, replace, checkpoint, mode, output_mode="complete", **kw)


def checked_append(
    check: Callable[[DataFrame, Observation], DataFrame], rules: list[Rule], table_path: str, quality_path: str, dataset: str
) -> Callable[[DataFrame, int], None]:
    """A function for ``start_foreach_batch`` that stores what ``check`` keeps of a batch, and counts in the same pass.

    ``check`` takes the rows of a micro-batch and an observation for
    ``expect_or_drop``.  Each batch has a folder ``batch=<number>`` of the table and
    rows of its own in the quality table, so a replayed batch replaces both.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        seen = Observation()
        fs.store(check(batch, seen), f"{table_path}/batch={batch_id}", "overwrite")
        write_rule_counts(batch.sparkSession, quality_path, dataset, batch_id, seen.get, rules)

    return store


def run_rule_totals(
    df: DataFrame, rules: list[Rule], path: str, dataset: str, checkpoint: str, mode: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Keep the pass and drop totals of ``rules`` over the whole stream ``df`` in the quality table at ``path``.

    A running aggregate with a checkpoint of its own, so the totals are complete
    after any number of micro-batches and after a restart.
    """

    def store(totals: DataFrame, batch_id: int) -> None:
        write_rule_counts(df.sparkSession, path, dataset, 0, totals.first().asDict(), rules)

    return run_foreach_batch(df.agg(*rule_metrics(rules)), store, checkpoint, mode, output_mode="complete")
