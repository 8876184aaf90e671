"""Running sums by many tasks, and marts that are replaced in place."""

from __future__ import annotations

import random
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from strata.operators import with_running_sums
from strata.plans import orders
from tests.conftest import data_dir


def test_sums_cross_task_borders(spark):
    rng = random.Random(2)
    # One group holds most rows.
    rows = [(rng.choice("aaaaaab"), i, rng.randint(-5, 5)) for i in range(3_000)]
    frame = spark.createDataFrame(rows, "g string, i int, n int").repartition(5)
    found = with_running_sums(frame, [F.desc("i")], {"total": "n", "place": F.lit(1)}, group=("g",))
    key = lambda r: (r[0], -r[1])
    expected = []
    for _, group in groupby(sorted(rows, key=key), lambda r: r[0]):
        group = list(group)
        expected += [(*r, t, p + 1) for p, (r, t) in enumerate(zip(group, accumulate(r[2] for r in group), strict=True))]
    assert sorted(map(tuple, found.select("g", "i", "n", "total", "place").collect()), key=key) == expected
    whole = with_running_sums(frame, ["i"], {"total": "n"}).orderBy("i").collect()
    assert [r["total"] for r in whole] == list(accumulate(r[2] for r in rows))
    assert with_running_sums(frame.where("false"), ["i"], {"total": "n"}).count() == 0


def test_mart_is_replaced_in_place(spark):
    first, second = (orders.china_daily_customer_books(spark, data_dir("sf0.001")) for _ in range(2))
    folder = lambda frame: {f.rsplit("/", 1)[0] for f in frame.inputFiles()}
    assert second.count() > 0 and folder(first) == folder(second)
