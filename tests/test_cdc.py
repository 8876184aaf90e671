"""Change-data capture: the worked example, brute force on random feeds, a hot key."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import ChangeFeed, cdc, with_next_sequence

USER_SCHEMA = "userId bigint, name string, city string, operation string, sequenceNum bigint"

# The worked example: the last two rows arrive late.
WORKED = [
    (124, "Raul", "Oaxaca", "INSERT", 1),
    (123, "Isabel", "Monterrey", "INSERT", 1),
    (125, "Mercedes", "Tijuana", "INSERT", 2),
    (126, "Lily", "Cancun", "INSERT", 2),
    (123, None, None, "DELETE", 6),
    (125, "Mercedes", "Guadalajara", "UPDATE", 6),
    (125, "Mercedes", "Mexicali", "UPDATE", 5),
    (123, "Isabel", "Chihuahua", "UPDATE", 5),
]


def feed():
    return ChangeFeed(["userId"], F.col("sequenceNum"), F.col("operation") == "DELETE", ["name", "city"])


def test_worked_example_scd1(spark):
    df = spark.createDataFrame(WORKED, USER_SCHEMA)
    got = sorted(tuple(r) for r in cdc.scd1(df, feed()).collect())
    assert got == [(124, "Raul", "Oaxaca"), (125, "Mercedes", "Guadalajara"), (126, "Lily", "Cancun")]


def test_worked_example_scd2(spark):
    df = spark.createDataFrame(WORKED, USER_SCHEMA)
    got = sorted(tuple(r) for r in cdc.scd2(df, feed()).collect())
    assert got == sorted([
        (123, "Isabel", "Monterrey", 1, 5),
        (123, "Isabel", "Chihuahua", 5, 6),
        (124, "Raul", "Oaxaca", 1, None),
        (125, "Mercedes", "Tijuana", 2, 5),
        (125, "Mercedes", "Mexicali", 5, 6),
        (125, "Mercedes", "Guadalajara", 6, None),
        (126, "Lily", "Cancun", 2, None),
    ])


def brute_force(rows):
    """Expected results in plain Python (no ties at one sequence)."""
    by_key = {}
    for k, name, city, op, seq in set(rows):
        if seq is None:
            continue
        by_key.setdefault(k, []).append((seq, op == "DELETE", name, city))
    current, history = set(), set()
    for k, changes in by_key.items():
        changes.sort()
        last = changes[-1]
        if not last[1]:
            current.add((k, last[2], last[3]))
        for i, (seq, deleted, name, city) in enumerate(changes):
            if not deleted:
                nxt = changes[i + 1][0] if i + 1 < len(changes) else None
                history.add((k, name, city, seq, nxt))
    return current, history


def random_feed(seed: int, keys: int = 12, n: int = 300):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        k = rng.randrange(keys)
        seq = None if rng.random() < 0.03 else k * 10_000 + rng.randrange(5_000)
        op = rng.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", None])
        name = None if op == "DELETE" else rng.choice(["a", "b", "c", "ｂ", " d "])
        rows.append((k, name, rng.choice(["x", "y", None]), op, seq))
    rows += rows[:20]  # exact repeats (redelivery)
    # Keep one row per (key, sequence) so the plain-Python check needs no tie rule.
    seen, out = set(), []
    for r in rows:
        if (r[0], r[4]) not in seen or r[4] is None:
            seen.add((r[0], r[4]))
            out.append(r)
        elif r in out:
            out.append(r)
    return out


def test_random_feeds_match_brute_force(spark):
    for seed in range(3):
        rows = random_feed(seed)
        df = spark.createDataFrame(rows, USER_SCHEMA)
        current, history = brute_force(rows)
        assert {tuple(r) for r in cdc.scd1(df, feed()).collect()} == current
        assert Counter(tuple(r) for r in cdc.scd2(df, feed()).collect()) == Counter(history)


def test_tied_sequence_delete_wins(spark):
    rows = [(1, "a", "x", "INSERT", 5), (1, None, None, "DELETE", 5)]
    df = spark.createDataFrame(rows, USER_SCHEMA)
    assert cdc.scd1(df, feed()).count() == 0
    assert cdc.scd2(df, feed()).count() == 0


def test_deleted_keys_and_as_of(spark):
    df = spark.createDataFrame(WORKED, USER_SCHEMA)
    assert [tuple(r) for r in cdc.deleted_keys(df, feed()).collect()] == [(123, 6)]
    at_2 = {tuple(r) for r in cdc.as_of(df, feed(), F.lit(2)).collect()}
    assert at_2 == {(124, "Raul", "Oaxaca"), (123, "Isabel", "Monterrey"), (125, "Mercedes", "Tijuana"), (126, "Lily", "Cancun")}


def test_next_sequence_hot_key_spans_partitions(spark):
    # One key holds most rows; with 6 range partitions it must span several.
    rows = [(0, s) for s in range(0, 3000, 3)] + [(k, s) for k in range(1, 40) for s in (5, 1, 9)]
    df = spark.createDataFrame(rows, "k bigint, s bigint")
    out = with_next_sequence(df, ["k"], "s", "nxt", partitions=6)
    got = {(r.k, r.s): r.nxt for r in out.collect()}
    expected = {}
    for k in {k for k, _ in rows}:
        seqs = sorted(s for kk, s in rows if kk == k)
        for i, s in enumerate(seqs):
            expected[(k, s)] = seqs[i + 1] if i + 1 < len(seqs) else None
    assert got == expected


def test_open_versions_equal_current_state_and_never_overlap(spark):
    from pyspark.sql import Window

    from strata.plans import books, inputs
    from tests.conftest import data_dir

    changes = inputs.book_changes(spark, data_dir("odd"))
    history = books.book_history_of(changes)
    current = books.current_books_of(changes)
    open_rows = history.filter(F.col("__END_AT").isNull()).drop("__START_AT", "__END_AT")
    assert Counter(map(tuple, open_rows.collect())) == Counter(map(tuple, current.collect()))
    w = Window.partitionBy("book_id").orderBy("__START_AT")
    overlaps = history.withColumn("next_start", F.lead("__START_AT").over(w)).filter(
        F.col("__END_AT").isNull() & F.col("next_start").isNotNull()
        | (F.col("next_start") < F.col("__END_AT"))
        | (F.col("__END_AT") <= F.col("__START_AT"))
    )
    assert overlaps.count() == 0
