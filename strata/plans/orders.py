"""Order pipelines: bronze orders, enriched and validated silver, gold marts.

Two silver tables exist on purpose:

* the *enriched* silver (medallion flow) inner-joins customers and keeps only
  positive quantities; it keeps orders without an order number;
* the *validated* silver (declarative flow) left-joins customers, drops rows
  without an order number (rule ``valid_order_number``), keeps any quantity
  and adds the profile's country.

The profile JSON is parsed once per customer row, before the join, so the
per-order work is a plain equi-join.  Every matching profile row joins, so a
customer id exported twice yields two silver rows, as in any join.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import fs
from strata.functions import epoch_to_instant, instant_utc_midnight, profile_columns, with_audit_columns
from strata.operators import Rule, enrich, expect_or_drop, latest_per_key
from strata.plans import inputs
from strata.plans.reference_sql import CUSTOMER_LOOKUP, VALIDATED_SILVER, epoch_day, epoch_ts

def valid_order_number() -> Rule:
    """Rule: an order must have an order number."""
    return Rule("valid_order_number", F.col("order_id").isNotNull())

ORDER_COLUMNS = ["order_id", "order_timestamp", "customer_id", "quantity", "books", "landing_file"]
ENRICHED_COLUMNS = ["order_id", "quantity", "customer_id", "f_name", "l_name", "order_timestamp", "books"]
VALIDATED_COLUMNS = [*ENRICHED_COLUMNS, "country"]
GOLD_KEYS = ["customer_id", "f_name", "l_name", "order_date"]


def customer_lookup(profiles: DataFrame) -> DataFrame:
    """customer_id with names and country extracted from the profile JSON."""
    return profiles.select(
        "customer_id",
        *profile_columns("profile", f_name="first_name", l_name="last_name", country="address.country"),
    )


def enriched_orders(orders: DataFrame, profiles: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Medallion silver: inner join to customers, ``quantity > 0``.

    Works on a batch or a streaming ``orders``.  ``lookup`` may pass an already
    parsed ``customer_lookup(profiles)``.
    """
    positive = orders.filter(F.col("quantity") > 0)
    parsed = customer_lookup(profiles) if lookup is None else lookup
    joined = enrich(positive, parsed.select("customer_id", "f_name", "l_name"), "customer_id")
    return joined.select(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        epoch_to_instant("order_timestamp").alias("order_timestamp"),
        "books",
    )


def validated_orders(orders: DataFrame, lookup: DataFrame, observation=None) -> tuple[DataFrame, object]:
    """Declarative silver: left join to customers, rule valid_order_number.

    ``lookup`` is the output of ``customer_lookup``.  Returns the silver rows
    and the rule's observation (pass and drop counts from the same pass).
    """
    joined = enrich(orders, lookup, "customer_id", "left")
    kept, obs = expect_or_drop(joined, [valid_order_number()], observation)
    silver = kept.select(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        epoch_to_instant("order_timestamp").alias("order_timestamp"),
        "books",
        "country",
    )
    return silver, obs


def daily_books(silver: DataFrame, *extra_keys: str) -> DataFrame:
    """Books ordered per customer per UTC day (sum of quantity).

    Null keys group together; the sum ignores nulls.  A partial aggregate, so
    a hot customer is combined map-side before the shuffle.
    """
    keyed = silver.withColumn("order_date", instant_utc_midnight("order_timestamp"))
    keys = [*extra_keys, *GOLD_KEYS]
    return keyed.groupBy(*keys).agg(F.sum("quantity").cast("long").alias("books_counts"))


def country_mart(silver: DataFrame, country: str | Column) -> DataFrame:
    """Daily books per customer for one country (exact text match)."""
    c = country if isinstance(country, Column) else F.lit(country)
    return daily_books(silver.filter(F.col("country") == c))


# --- jobs over a source folder ------------------------------------------------


def validated_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = inputs.book_orders(spark, source_dir)
    lookup = customer_lookup(inputs.customer_profiles(spark, source_dir))
    return validated_orders(orders, lookup)[0]


def daily_customer_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship: raw orders to books per customer per day, through three tables.

    Bronze (orders with load time and user), silver (enriched orders) and gold
    (daily totals, replaced wholly) are written in turn under a fresh folder in
    the work root; the gold table is returned.
    """
    root = fs.new_run_folder(spark, "daily_customer_books")
    bronze_path, silver_path, gold_path = f"{root}/bronze", f"{root}/silver", f"{root}/gold"
    fs.store(with_audit_columns(inputs.book_orders(spark, source_dir)), bronze_path)
    bronze = spark.read.parquet(bronze_path)
    fs.store(enriched_orders(bronze, inputs.customer_profiles(spark, source_dir)), silver_path)
    fs.store(daily_books(spark.read.parquet(silver_path)), gold_path, "overwrite")
    return spark.read.parquet(gold_path)


def write_mart(spark: SparkSession, source_dir: str, df: DataFrame, name: str) -> DataFrame:
    """Store a mart over ``source_dir``, in place of the run's earlier version, and read it back.

    ``strata.plans.views`` keeps marts in the catalog, from run to run.
    """
    path = fs.kept_run_folder(spark, f"{name}-{zlib.crc32(source_dir.encode()):08x}")
    fs.store(df, path, "overwrite")
    return spark.read.parquet(path)


def china_daily_customer_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold mart for customers whose profile country is exactly 'China'."""
    return write_mart(spark, source_dir, country_mart(validated_silver(spark, source_dir), "China"), "china_daily_customer_books")


def france_daily_customer_books(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold mart for customers whose profile country is exactly 'France'."""
    return write_mart(spark, source_dir, country_mart(validated_silver(spark, source_dir), "France"), "france_daily_customer_books")


def country_daily_books(spark: SparkSession, source_dir: str, country: str = "China") -> DataFrame:
    """Gold mart for any one country, bound at run time."""
    return country_mart(validated_silver(spark, source_dir), country)


def daily_books_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """All country marts at once; orders with no profile form null-country groups."""
    return daily_books(validated_silver(spark, source_dir), "country")


def validated_orders_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated silver as a batch over all orders."""
    return validated_silver(spark, source_dir)


def validated_orders_latest_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated silver joined to only the latest profile of each customer.

    Exactly one row per order row with an order number: a re-exported profile
    neither duplicates nor splits orders.
    """
    profiles = inputs.customer_profiles(spark, source_dir)
    latest = latest_per_key(profiles, ["customer_id"], "updated", ["customer_id", "email", "profile", "updated"])
    return validated_orders(inputs.book_orders(spark, source_dir), customer_lookup(latest))[0]


def _flag_unknown_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """All orders with ``no_customer``: whether their customer id matches no profile.

    The distinct ids without a profile are found first and stored.  As long as they are
    few, every task gets them whole, and no order has to be shuffled or sorted.
    """
    orders = inputs.book_orders(spark, source_dir)
    named = orders.select("customer_id").where("customer_id is not null").distinct()
    unknown, _ = fs.materialize(
        named.join(inputs.customer_profiles(spark, source_dir), "customer_id", "left_anti"), "unknown-customers"
    )
    flagged = orders.join(unknown.withColumn("unknown", F.lit(True)), "customer_id", "left")
    return flagged.select(*ORDER_COLUMNS, (F.col("customer_id").isNull() | F.col("unknown").isNotNull()).alias("no_customer"))


def orders_without_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with an order number whose customer id matches no profile."""
    return _flag_unknown_customers(spark, source_dir).where("order_id is not null and no_customer").select(
        "order_id",
        "customer_id",
        "quantity",
        epoch_to_instant("order_timestamp").alias("order_timestamp"),
        "landing_file",
    )


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine: order rows that a silver table drops, unchanged, with the reasons as flags.

    ``no_order_id`` rows miss the validated silver; ``no_customer`` and
    ``no_quantity`` rows miss the enriched one.  They can be repaired and
    loaded again from the stored table.
    """
    flagged = _flag_unknown_customers(spark, source_dir).select(
        *ORDER_COLUMNS,
        F.col("order_id").isNull().alias("no_order_id"),
        "no_customer",
        F.coalesce(F.col("quantity") <= 0, F.lit(True)).alias("no_quantity"),
    )
    return write_mart(spark, source_dir, flagged.where("no_order_id or no_customer or no_quantity"), "rejected_orders")


# --- reference SQL (DuckDB) ---------------------------------------------------


REJECTED_ORDERS_SQL = """
    SELECT * FROM (
        SELECT order_id, order_timestamp, customer_id, quantity, books, landing_file, order_id IS NULL AS no_order_id,
               NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id) AS no_customer,
               coalesce(quantity, 0) <= 0 AS no_quantity
        FROM book_orders o)
    WHERE no_order_id OR no_customer OR no_quantity
"""

VALIDATED_ORDERS_SILVER_SQL = VALIDATED_SILVER

DAILY_CUSTOMER_BOOKS_SQL = f"""
    SELECT o.customer_id, c.f_name, c.l_name, {epoch_day('o.order_timestamp')} AS order_date,
           CAST(sum(o.quantity) AS BIGINT) AS books_counts
    FROM book_orders o JOIN ({CUSTOMER_LOOKUP}) c ON o.customer_id = c.customer_id
    WHERE o.quantity > 0
    GROUP BY ALL
"""


def country_mart_sql(country: str) -> str:
    return f"""
    SELECT customer_id, f_name, l_name, {epoch_day('epoch(order_timestamp)::BIGINT')} AS order_date,
           CAST(sum(quantity) AS BIGINT) AS books_counts
    FROM ({VALIDATED_SILVER}) WHERE country = '{country}'
    GROUP BY ALL
"""


CHINA_DAILY_CUSTOMER_BOOKS_SQL = country_mart_sql("China")
FRANCE_DAILY_CUSTOMER_BOOKS_SQL = country_mart_sql("France")
COUNTRY_DAILY_BOOKS_SQL = country_mart_sql("China")

DAILY_BOOKS_BY_COUNTRY_SQL = f"""
    SELECT country, customer_id, f_name, l_name, {epoch_day('epoch(order_timestamp)::BIGINT')} AS order_date,
           CAST(sum(quantity) AS BIGINT) AS books_counts
    FROM ({VALIDATED_SILVER})
    GROUP BY ALL
"""

VALIDATED_ORDERS_LATEST_CUSTOMER_SQL = f"""
    WITH latest AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY customer_id
                ORDER BY updated DESC, email DESC NULLS LAST, profile DESC NULLS LAST) AS rn
            FROM customer_profiles) WHERE rn = 1),
    c AS ({CUSTOMER_LOOKUP.replace('customer_profiles', 'latest')})
    SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name,
           {epoch_ts('o.order_timestamp')} AS order_timestamp, o.books, c.country
    FROM book_orders o LEFT JOIN c ON o.customer_id = c.customer_id
    WHERE o.order_id IS NOT NULL
"""

ORDERS_WITHOUT_CUSTOMER_SQL = f"""
    SELECT order_id, customer_id, quantity, {epoch_ts('order_timestamp')} AS order_timestamp, landing_file
    FROM book_orders o
    WHERE order_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM customer_profiles c WHERE c.customer_id = o.customer_id)
"""
