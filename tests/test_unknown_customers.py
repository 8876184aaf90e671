"""Orders of unknown customers are found without moving the other orders."""

from __future__ import annotations

import pytest

from strata import fs
from strata.plans import orders


@pytest.mark.parametrize("query", [orders.orders_without_customer, orders.rejected_orders])
def test_orders_are_not_shuffled_while_few_customers_are_unknown(spark, scratch, monkeypatch, query):
    # Made-up orders: customers 3000 to 3002 and the null one have no profile.
    spark.range(6_006).selectExpr(
        "concat('O', id) order_id", "id order_timestamp", "if(id = 5, null, concat('C', id % 3003)) customer_id", "1L quantity",
        "array(named_struct('book_id', 'B1', 'quantity', 1L, 'subtotal', 5L)) books", "'raw/20260101.parquet' landing_file",
    ).write.parquet(f"{scratch}/book_orders.parquet")
    spark.range(3_000).selectExpr("concat('C', id) customer_id", "uuid() email", "uuid() profile", "id updated").write.parquet(
        f"{scratch}/customer_profiles.parquet"
    )
    monkeypatch.setattr(orders, "write_mart", lambda spark, source_dir, rows, name: rows)
    with fs.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):  # less than the profiles take
        found = query(spark, scratch)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
        ids = [r.customer_id for r in found.collect()]
    assert sorted(ids, key=str) == ["C3000"] * 2 + ["C3001"] * 2 + ["C3002"] * 2 + [None]
