"""Demand for books: weekly bestseller lists, sudden spikes, and books ordered together.

Order files may deliver the same order again.  The bestsellers and the spikes
count order rows that agree in everything but their landing file once.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import epoch_to_instant
from strata.plans import inputs
from strata.plans.books import current_books_of
from strata.plans.reference_sql import CURRENT_BOOKS

DAY = 86_400
LIST_LENGTH = 10
#: Demand is forecast for a period of so many days, from so many periods before it.
PERIOD_DAYS, PERIODS = 28, 3
DEFAULT_AT = datetime(2026, 6, 1, tzinfo=timezone.utc)


def ordered_copies(orders: DataFrame) -> DataFrame:
    """``order_timestamp``, ``book_id`` and ``copies`` of every book element, redeliveries left out.

    Rows without a time and elements without a book or a quantity are ignored.
    """
    delivered = orders.where("order_timestamp is not null").drop("landing_file").distinct()
    lines = delivered.select("order_timestamp", F.explode("books").alias("b"))
    return lines.select("order_timestamp", "b.book_id", F.col("b.quantity").alias("copies")).where(
        "book_id is not null and copies is not null"
    )


def weekly_bestsellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most ordered books of each current category and week (from Monday, UTC).

    Books with equal copies share a position, so a list can be longer than ten.
    Copies are summed before the catalogue is joined, and Spark cuts the lists
    in each task before it gathers them.
    """
    # The first day of the epoch was a Thursday, three days after a Monday.
    monday = F.col("order_timestamp") - F.pmod(F.col("order_timestamp") + 3 * DAY, F.lit(7 * DAY))
    sold = ordered_copies(inputs.book_orders(spark, source_dir)).groupBy("book_id", monday.alias("monday")).agg(
        F.sum("copies").alias("copies")
    )
    catalogue = current_books_of(inputs.book_changes(spark, source_dir)).select("book_id", "title", "category")
    best = Window.partitionBy("monday", "category").orderBy(F.desc("copies"))
    listed = sold.join(catalogue, "book_id").withColumn("position", F.rank().over(best)).where(F.col("position") <= LIST_LENGTH)
    return listed.select(epoch_to_instant("monday").alias("week"), "category", "position", "book_id", "title", "copies")


def book_stock_alerts(spark: SparkSession, source_dir: str, multiple: float = 3, window: int = 28) -> DataFrame:
    """Days on which a book was ordered over ``multiple`` times its average of the ``window`` days before.

    Days without orders count as 0, but days before the book's first order do
    not count.  A book has one row per day here, so its window stays small
    however often it is ordered.
    """
    day = F.floor(F.col("order_timestamp") / DAY)
    daily = ordered_copies(inputs.book_orders(spark, source_dir)).groupBy("book_id", day.alias("day")).agg(
        F.sum("copies").alias("ordered")
    )
    by_day = Window.partitionBy("book_id").orderBy("day")
    trailing = daily.select(
        "*",
        F.sum("ordered").over(by_day.rangeBetween(-window, -1)).alias("before"),
        F.least(F.lit(window), F.col("day") - F.first("day").over(by_day)).alias("days"),
    )
    # Compared without dividing, so that equality is exact.
    spikes = trailing.where((F.col("before") > 0) & (F.col("ordered") * F.col("days") > F.col("before") * multiple))
    return spikes.select(
        "book_id",
        epoch_to_instant(F.col("day") * DAY).alias("order_date"),
        "ordered",
        (F.col("before") / F.col("days")).alias("trailing_average"),
    )


def forecast_demand(orders: DataFrame, at: datetime) -> DataFrame:
    """Copies of each book expected to be ordered in the ``PERIOD_DAYS`` days from ``at`` on.

    The forecast is the book's mean demand of the last ``PERIODS`` such periods, or
    of those since its first order if they are fewer.  One period alone is noisy,
    and a longer past holds demand that is gone.  Orders from ``at`` on are not read.
    """
    until = int(at.timestamp())
    copies = ordered_copies(orders.where(F.col("order_timestamp") < until))
    # The period before ``at`` is 1, the one before that 2, and so on.
    age = F.ceil((F.lit(until) - F.col("order_timestamp")) / (PERIOD_DAYS * DAY))
    recent = F.coalesce(F.sum(F.when(age <= PERIODS, F.col("copies"))), F.lit(0))
    return copies.groupBy("book_id").agg(
        F.sum("copies").alias("ordered"), F.greatest(recent / F.least(F.max(age), F.lit(PERIODS)), F.lit(0.0)).alias("forecast")
    )


def book_demand_forecast(spark: SparkSession, source_dir: str, at: datetime = DEFAULT_AT) -> DataFrame:
    """Copies of every book ordered before ``at``, and those expected in the four weeks after, to plan restocking."""
    return forecast_demand(inputs.book_orders(spark, source_dir), at)


def books_ordered_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of books that share an order, and how much more often than chance (``lift``).

    An order is an order number with all its rows, so redeliveries and books
    listed twice count once.  The pairs come from a join on the order number,
    whose partitions Spark can split when one number holds very many books.
    """
    orders = inputs.book_orders(spark, source_dir).where("order_id is not null")
    held = orders.select("order_id", F.explode("books.book_id").alias("book_id")).where("book_id is not null").distinct()
    n = held.agg(F.count_distinct("order_id").cast("double")).scalar()
    single = held.groupBy("book_id").agg(F.count("*").alias("orders"))
    pairs = (
        held.toDF("order_id", "book_a").join(held.toDF("order_id", "book_b"), "order_id").where("book_a < book_b")
        .groupBy("book_a", "book_b").agg(F.count("*").alias("orders_together"))
        .join(single.toDF("book_a", "orders_a"), "book_a").join(single.toDF("book_b", "orders_b"), "book_b")
    )
    by_chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select(
        "book_a", "book_b", "orders_together", "orders_a", "orders_b", (F.col("orders_together") * n / by_chance).alias("lift")
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

_COPIES = """
    SELECT order_timestamp AS t, b.book_id, b.quantity AS copies
    FROM (SELECT order_timestamp, unnest(books) AS b
          FROM (SELECT DISTINCT order_id, order_timestamp, customer_id, quantity, books FROM book_orders)
          WHERE order_timestamp IS NOT NULL)
    WHERE b.book_id IS NOT NULL AND b.quantity IS NOT NULL
"""

WEEKLY_BESTSELLERS_SQL = f"""
    SELECT week, category, position, book_id, title, copies FROM (
        SELECT *, rank() OVER (PARTITION BY week, category ORDER BY copies DESC) AS position
        FROM (SELECT date_trunc('week', make_timestamp(t * 1000000))::TIMESTAMP AS week, book_id,
                     CAST(sum(copies) AS BIGINT) AS copies
              FROM ({_COPIES}) GROUP BY ALL)
        JOIN ({CURRENT_BOOKS}) USING (book_id))
    WHERE position <= 10
"""

# The average comes from a join with the days before, not from a window.
BOOK_STOCK_ALERTS_SQL = f"""
    WITH d AS (
        SELECT book_id, date_trunc('day', make_timestamp(t * 1000000))::DATE AS day, CAST(sum(copies) AS BIGINT) AS ordered
        FROM ({_COPIES}) GROUP BY ALL),
    f AS (SELECT book_id, min(day) AS first_day FROM d GROUP BY book_id),
    a AS (
        SELECT d.book_id, d.day, d.ordered, sum(e.ordered) AS before, least(28, d.day - any_value(first_day)) AS days
        FROM d JOIN f USING (book_id) JOIN d e ON e.book_id = d.book_id AND e.day < d.day AND e.day >= d.day - 28
        GROUP BY d.book_id, d.day, d.ordered)
    SELECT book_id, day::TIMESTAMP AS order_date, ordered, before / days AS trailing_average
    FROM a WHERE before > 0 AND ordered * days > 3 * before
"""

BOOKS_ORDERED_TOGETHER_SQL = """
    WITH h AS (
        SELECT DISTINCT order_id, b.book_id AS book FROM (SELECT order_id, unnest(books) AS b FROM book_orders)
        WHERE order_id IS NOT NULL AND b.book_id IS NOT NULL),
    s AS (SELECT book, count(*) AS orders FROM h GROUP BY book),
    p AS (
        SELECT x.book AS book_a, y.book AS book_b, count(*) AS orders_together
        FROM h x JOIN h y ON x.order_id = y.order_id AND x.book < y.book GROUP BY ALL)
    SELECT book_a, book_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
           orders_together * (SELECT count(DISTINCT order_id) FROM h) / (a.orders * b.orders) AS lift
    FROM p JOIN s a ON a.book = book_a JOIN s b ON b.book = book_b
"""

BOOK_DEMAND_FORECAST_SQL = f"""
    WITH c AS (
        SELECT book_id, copies, ceil((1780272000 - t) / 2419200.0) AS age FROM ({_COPIES}) WHERE t < 1780272000)
    SELECT book_id, CAST(sum(copies) AS BIGINT) AS ordered,
           greatest(coalesce(sum(copies) FILTER (WHERE age <= 3), 0) / least(max(age), 3), 0.0)::DOUBLE AS forecast
    FROM c GROUP BY book_id
"""
