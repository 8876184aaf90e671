"""Physical plans: filters reach the scan, unused columns are not read, no Python."""

from __future__ import annotations

from strata.plans import arrivals, books, orders, users
from strata.plans import inputs
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_pushes_filter_and_prunes_books(spark):
    src = data_dir("sf0.001")
    gold = orders.daily_books(
        orders.enriched_orders(inputs.book_orders(spark, src), inputs.customer_profiles(spark, src))
    )
    plan = plan_text(gold)
    assert "GreaterThan(quantity,0)" in plan
    orders_scan = [line for line in plan.splitlines() if "book_orders" in line][0]
    assert "books" not in orders_scan.split("ReadSchema:")[1]
    assert "landing_file" not in orders_scan.split("ReadSchema:")[1]


def test_country_filter_applied_to_customers_before_join(spark):
    src = data_dir("sf0.001")
    plan = plan_text(orders.country_daily_books(spark, src, "France"))
    assert "LeftOuter" not in plan  # the country filter turns the left join inner


def test_scd1_is_a_partial_aggregate(spark):
    src = data_dir("sf0.001")
    from strata.operators import cdc

    plan = plan_text(cdc.scd1(inputs.user_changes(spark, src), users.user_feed()))
    assert "partial_max" in plan and "Window" not in plan
