"""The demand forecast against what was ordered afterwards."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import functions as F

from strata.plans import inputs
from strata.plans.demand import DEFAULT_AT, PERIOD_DAYS, forecast_demand, ordered_copies
from tests.conftest import data_dir


def test_forecast_beats_the_period_before(spark):
    orders = inputs.book_orders(spark, data_dir("sf0.01"))
    copies = ordered_copies(orders)
    for at in (DEFAULT_AT, DEFAULT_AT - timedelta(days=PERIOD_DAYS)):
        start, length = int(at.timestamp()), PERIOD_DAYS * 86_400
        within = lambda t: F.coalesce(F.sum(F.when(F.col("order_timestamp").between(t, t + length - 1), F.col("copies"))), F.lit(0))
        demand = copies.groupBy("book_id").agg(within(start).alias("actual"), within(start - length).alias("before"))
        error = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual")))
        ours, naive = forecast_demand(orders, at).join(demand, "book_id").agg(error("forecast"), error("before")).first()
        assert ours <= 0.9 * naive
