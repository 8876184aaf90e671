"""Inspection jobs over the raw orders: times, lines, repeats, lateness, counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import epoch_to_instant, epoch_utc_midnight, file_window_start
from strata.operators import with_running_sums
from strata.plans import inputs
from strata.plans.reference_sql import epoch_day, epoch_ts


def order_time_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's epoch seconds as a UTC instant and as its UTC day."""
    orders = inputs.book_orders(spark, source_dir)
    return orders.select(
        "order_id",
        "order_timestamp",
        epoch_to_instant("order_timestamp").alias("order_time"),
        epoch_utc_midnight("order_timestamp").alias("order_date"),
    )


def order_book_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per book element of each order (null or empty lists give none)."""
    orders = inputs.book_orders(spark, source_dir)
    return orders.select(
        "order_id", "customer_id", F.col("quantity").alias("order_quantity"), F.explode("books").alias("b")
    ).select(
        "order_id",
        "customer_id",
        "order_quantity",
        F.col("b.book_id").alias("book_id"),
        F.col("b.quantity").alias("book_quantity"),
        F.col("b.subtotal").alias("subtotal"),
    )


def redelivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order numbers delivered more than once: rows, files and distinct variants.

    Variants compare (order_timestamp, customer_id, quantity, books) as one
    struct, so nulls equal nulls.  The repeated numbers are found first, so only
    their rows are compared.
    """
    orders = inputs.book_orders(spark, source_dir).filter(F.col("order_id").isNotNull())
    repeated = orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    variant = F.struct("order_timestamp", "customer_id", "quantity", "books")
    return orders.join(repeated, "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("landing_file").alias("files"),
        F.count_distinct(variant).alias("variants"),
    )


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that landed in a file whose time window starts after the order."""
    orders = inputs.book_orders(spark, source_dir)
    start = F.unix_seconds(file_window_start("landing_file"))
    late = orders.filter(F.col("order_timestamp").isNotNull() & (F.col("order_timestamp") < start))
    return late.select(
        "order_id",
        "landing_file",
        epoch_to_instant("order_timestamp").alias("order_time"),
        (start - F.col("order_timestamp")).cast("long").alias("lateness_seconds"),
    )


def late_order_share_by_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order landing file: its rows, the late ones, and their share.

    A row is late when its order time is earlier than the file's window start
    (as in ``late_order_arrivals``); rows without a time are never late.  One
    aggregation pass, so it watches upstream delivery delays cheaply.
    """
    orders = inputs.book_orders(spark, source_dir)
    start = F.unix_seconds(file_window_start("landing_file"))
    late = F.col("order_timestamp").isNotNull() & (F.col("order_timestamp") < start)
    agg = orders.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows")
    )
    return agg.withColumn("late_share", F.round(F.col("late_rows") / F.col("rows"), 6))


def order_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in the orders table, repeats and nulls included."""
    return inputs.book_orders(spark, source_dir).agg(F.count(F.lit(1)).alias("rows"))


def landing_file_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order landing file with the rows it holds."""
    orders = inputs.book_orders(spark, source_dir)
    return orders.groupBy("landing_file").agg(F.count(F.lit(1)).alias("rows"))


def bronze_growth_per_file(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order landing file: its rows, and bronze and silver totals so far.

    Silver rows (inner join on customer id, ``quantity > 0``) are counted
    without materialising the join: orders are reduced per (file, customer)
    and weighted by the customer's number of profile rows.
    """
    orders = inputs.book_orders(spark, source_dir)
    profiles = inputs.customer_profiles(spark, source_dir)
    per_file = orders.groupBy("landing_file").agg(F.count(F.lit(1)).alias("rows"))
    pairs = (
        orders.filter(F.col("quantity") > 0)
        .groupBy("landing_file", "customer_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    mult = profiles.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m"))
    silver = (
        pairs.join(mult, "customer_id", "inner")
        .groupBy("landing_file")
        .agg(F.sum(F.col("n") * F.col("m")).alias("silver_new"))
    )
    joined = per_file.join(silver, "landing_file", "left").fillna(0, ["silver_new"])
    out = with_running_sums(joined, ["landing_file"], {"bronze_rows": "rows", "silver_rows": "silver_new"})
    return out.select("landing_file", F.col("rows").cast("long"), "bronze_rows", "silver_rows")


# --- reference SQL (DuckDB) ---------------------------------------------------

ORDER_TIME_CONVERSION_SQL = f"""
    SELECT order_id, order_timestamp, {epoch_ts('order_timestamp')} AS order_time,
           {epoch_day('order_timestamp')} AS order_date
    FROM book_orders
"""

ORDER_BOOK_LINES_SQL = """
    SELECT order_id, customer_id, order_quantity, b.book_id, b.quantity AS book_quantity, b.subtotal FROM (
        SELECT order_id, customer_id, quantity AS order_quantity, unnest(books) AS b FROM book_orders)
"""

REDELIVERED_ORDERS_SQL = """
    SELECT order_id, count(*) AS rows, count(DISTINCT landing_file) AS files,
           count(DISTINCT (order_timestamp, customer_id, quantity, books)) AS variants
    FROM book_orders WHERE order_id IS NOT NULL
    GROUP BY order_id HAVING count(*) > 1
"""

LATE_ORDER_ARRIVALS_SQL = f"""
    SELECT order_id, landing_file, order_time, lateness_seconds FROM (
        SELECT order_id, landing_file, {epoch_ts('order_timestamp')} AS order_time,
               CAST(epoch(strptime(substr(regexp_extract(landing_file, '[^/]*$'), 1, 15), '%Y%m%dT%H%M%S'))
                    AS BIGINT) - order_timestamp AS lateness_seconds
        FROM book_orders WHERE order_timestamp IS NOT NULL)
    WHERE lateness_seconds > 0
"""

ORDER_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM book_orders"

LANDING_FILE_INVENTORY_SQL = "SELECT landing_file, count(*) AS rows FROM book_orders GROUP BY landing_file"

BRONZE_GROWTH_PER_FILE_SQL = """
    WITH f AS (SELECT landing_file, count(*) AS rows FROM book_orders GROUP BY landing_file),
    s AS (SELECT o.landing_file, count(*) AS silver FROM book_orders o
          JOIN customer_profiles c ON o.customer_id = c.customer_id
          WHERE o.quantity > 0 GROUP BY o.landing_file)
    SELECT f.landing_file, f.rows,
           CAST(sum(f.rows) OVER (ORDER BY f.landing_file) AS BIGINT) AS bronze_rows,
           CAST(sum(coalesce(s.silver, 0)) OVER (ORDER BY f.landing_file) AS BIGINT) AS silver_rows
    FROM f LEFT JOIN s USING (landing_file)
"""

LATE_ORDER_SHARE_BY_FILE_SQL = """
    SELECT landing_file, count(*) AS rows,
           count(*) FILTER (WHERE order_timestamp IS NOT NULL AND order_timestamp <
               CAST(epoch(strptime(substr(regexp_extract(landing_file, '[^/]*$'), 1, 15), '%Y%m%dT%H%M%S')) AS BIGINT))
               AS late_rows,
           round(count(*) FILTER (WHERE order_timestamp IS NOT NULL AND order_timestamp <
               CAST(epoch(strptime(substr(regexp_extract(landing_file, '[^/]*$'), 1, 15), '%Y%m%dT%H%M%S')) AS BIGINT))
               / count(*), 6) AS late_share
    FROM book_orders GROUP BY landing_file
"""
