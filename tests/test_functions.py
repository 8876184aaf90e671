"""Time and JSON column functions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.functions import change_instant, epoch_utc_midnight, file_window_start, profile_columns

UTC = dt.timezone.utc


def test_change_instant_honours_offsets(spark):
    df = spark.createDataFrame(
        [("2026-01-03T05:20:34.745+01:00",), ("2026-01-03T04:20:34.745Z",), ("2026-01-02T23:20:34.745-05:00",),
         ("2026-01-03",), ("not a time",), (None,)],
        "t string",
    )
    got = [r.i for r in df.select(F.unix_micros(change_instant("t")).alias("i")).collect()]
    same = got[0]
    assert got[1] == same and got[2] == same
    assert got[3:] == [None, None, None]


def test_epoch_midnight_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1767312000 + 3600 * 23 + 59,), (None,)], "e bigint")  # 2026-01-02 23:59 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        got = [r.d for r in df.select(F.unix_seconds(epoch_utc_midnight("e")).alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1767312000, None]


def test_file_window_start(spark):
    df = spark.createDataFrame([("orders-raw/20260215T060000-000.parquet",), ("x/bad",)], "f string")
    got = [r.s for r in df.select(F.unix_seconds(file_window_start("f")).alias("s")).collect()]
    assert got == [int(dt.datetime(2026, 2, 15, 6, tzinfo=UTC).timestamp()), None]


def test_profile_fields_null_when_invalid(spark):
    # Made-up profiles for the test, including a truncated document.
    rows = [
        ('{"last_name":"B","first_name":"A","address":{"city":"X","country":" China "}}',),
        ('{"first_name":"A","last_name":"B","address":{"city":"X"',),
        ('{"First_Name":"A","address":null}',),
        ('{"first_name":"ゆき","address":{"country":null}}',),
        (None,),
    ]
    df = spark.createDataFrame(rows, "profile string")
    got = [tuple(r) for r in df.select(*profile_columns("profile", f="first_name", l="last_name", c="address.country")).collect()]
    assert got == [("A", "B", " China "), (None, None, None), (None, None, None), ("ゆき", None, None), (None, None, None)]
