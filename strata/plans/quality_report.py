"""Pass and drop counts of the named quality rules.

The counts are observed while the rule filters its dataset (no second scan).
The report runs each dataset's filtering pass into Spark's no-op sink, so
nothing is stored twice.  The pipelines observe the same rules on their real
writes, per micro-batch (``BookstoreFlows.quality_report``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from strata.operators import cdc, rule_counts
from strata.plans import inputs
from strata.plans.books import book_feed, valid_book_number, valid_changes
from strata.plans.orders import valid_order_number, customer_lookup, validated_orders


def expectation_drop_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows passed and dropped by each quality rule, counted while writing its dataset."""
    orders_obs = Observation("valid_order_number")
    silver, _ = validated_orders(
        inputs.book_orders(spark, source_dir),
        customer_lookup(inputs.customer_profiles(spark, source_dir)),
        orders_obs,
    )
    silver.write.format("noop").mode("overwrite").save()
    books_obs = Observation("valid_book_number")
    current = cdc.scd1(valid_changes(inputs.book_changes(spark, source_dir), books_obs), book_feed())
    current.write.format("noop").mode("overwrite").save()
    rows = [
        (name, "validated_orders_silver", passed, dropped)
        for name, passed, dropped in rule_counts(orders_obs.get, [valid_order_number()])
    ] + [
        (name, "current_books", passed, dropped)
        for name, passed, dropped in rule_counts(books_obs.get, [valid_book_number()])
    ]
    return spark.createDataFrame(rows, "rule string, dataset string, passed bigint, dropped bigint")


# --- reference SQL (DuckDB) ---------------------------------------------------

EXPECTATION_DROP_COUNTS_SQL = """
    SELECT 'valid_order_number' AS rule, 'validated_orders_silver' AS dataset,
           count(*) FILTER (WHERE o.order_id IS NOT NULL) AS passed,
           count(*) FILTER (WHERE o.order_id IS NULL) AS dropped
    FROM book_orders o LEFT JOIN customer_profiles c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT 'valid_book_number', 'current_books',
           count(*) FILTER (WHERE book_id IS NOT NULL), count(*) FILTER (WHERE book_id IS NULL)
    FROM book_changes
"""
