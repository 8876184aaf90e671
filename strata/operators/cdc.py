"""Apply a change feed: current state (SCD type 1) and history (SCD type 2).

A change feed row carries key columns, a sequence, an operation and a payload.
Only the sequence orders changes; arrival order and landing file do not.

* A row is a delete when the delete predicate is true; anything else (null
  included) is an upsert that replaces the whole payload.
* Rows whose sequence is null are ignored.  Exact repeats count once.
* SCD1 keeps, per key, the change with the greatest sequence and drops keys
  whose winner is a delete.  A late, older change can therefore never revive or
  alter a key.  At a tied sequence a delete wins, then the greatest payload.
* SCD2 keeps one version per upsert, open from its sequence until the key's
  next change of any kind (null when current).  A delete opens nothing.

The SCD1 winner is a ``max`` over a struct, an aggregate that Spark combines
map-side, so a hot key costs one row per map task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.sequence import with_next_sequence

SEQ = "_seq"
DELETED = "_deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """How to read a change feed.

    keys: key columns.  sequence: a column expression giving the order of
    changes.  delete_when: predicate marking deletes.  payload: columns a change
    carries into the target.
    """

    keys: list[str]
    sequence: Column
    delete_when: Column
    payload: list[str] = field(default_factory=list)


def normalize(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Keys, ``_seq``, ``_deleted`` and payload; null sequences dropped."""
    cols = [F.col(k) for k in feed.keys]
    cols += [feed.sequence.alias(SEQ), F.coalesce(feed.delete_when, F.lit(False)).alias(DELETED)]
    cols += [F.col(p) for p in feed.payload]
    return changes.select(*cols).filter(F.col(SEQ).isNotNull())


def _winner(feed: ChangeFeed, *leading: str) -> Column:
    parts = [F.col(c) for c in leading] + [F.col(p) for p in feed.payload]
    return F.max(F.struct(*parts)).alias("_w")


def latest_state(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """One row per key: its greatest-sequence change, deletes kept (flagged).

    Columns: keys, ``_seq``, ``_deleted``, payload.
    """
    norm = normalize(changes, feed)
    agg = norm.groupBy(*feed.keys).agg(_winner(feed, SEQ, DELETED))
    return agg.select(*feed.keys, *[F.col("_w").getField(c).alias(c) for c in [SEQ, DELETED, *feed.payload]])


def merge_state(state: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Re-reduce rows already in ``latest_state`` form (idempotent)."""
    agg = state.groupBy(*feed.keys).agg(_winner(feed, SEQ, DELETED))
    return agg.select(*feed.keys, *[F.col("_w").getField(c).alias(c) for c in [SEQ, DELETED, *feed.payload]])


def scd1(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Current state: one row per live key with its latest payload."""
    state = latest_state(changes, feed)
    return state.filter(~F.col(DELETED)).select(*feed.keys, *feed.payload)


def deleted_keys(changes: DataFrame, feed: ChangeFeed, deleted_at: str = "deleted_at") -> DataFrame:
    """Keys whose latest change is a delete, with that change's sequence."""
    state = latest_state(changes, feed)
    return state.filter(F.col(DELETED)).select(*feed.keys, F.col(SEQ).alias(deleted_at))


def as_of(changes: DataFrame, feed: ChangeFeed, at: Column) -> DataFrame:
    """Current state as it stood at sequence ``at`` (inclusive)."""
    return scd1(changes.filter(feed.sequence <= at), feed)


def versions(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """One change per (key, sequence): a delete wins a tie, then the payload.

    Columns: keys, ``_seq``, ``_deleted``, payload.
    """
    norm = normalize(changes, feed)
    agg = norm.groupBy(*feed.keys, SEQ).agg(_winner(feed, DELETED))
    return agg.select(*feed.keys, SEQ, *[F.col("_w").getField(c).alias(c) for c in [DELETED, *feed.payload]])


def scd2_from_versions(
    vers: DataFrame,
    feed: ChangeFeed,
    start: str = "__START_AT",
    end: str = "__END_AT",
    keep_deletes: bool = False,
    scratch: list[str] | None = None,
) -> DataFrame:
    """History rows from ``versions`` output (skew-safe successor lookup)."""
    linked = with_next_sequence(vers, feed.keys, SEQ, out="_next", scratch=scratch)
    if not keep_deletes:
        linked = linked.filter(~F.col(DELETED))
    cols = [*feed.keys, *feed.payload, F.col(SEQ).alias(start), F.col("_next").alias(end)]
    if keep_deletes:
        cols.append(DELETED)
    return linked.select(*cols)


def scd2(changes: DataFrame, feed: ChangeFeed, start: str = "__START_AT", end: str = "__END_AT") -> DataFrame:
    """History: one row per upsert, valid on ``[start, end)``."""
    return scd2_from_versions(versions(changes, feed), feed, start, end)
