"""Materialized views: named queries whose stored result is replaced at each refresh."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.books import author_counts, current_books_of
from strata.plans.orders import country_mart, country_mart_sql, customer_lookup, validated_orders
from strata.plans.reference_sql import CURRENT_BOOKS
from strata.sources import TableSet, register_view, table_comment


@dataclass(frozen=True)
class MaterializedView:
    """A name, a comment and a query, which reads its inputs anew whenever it is called."""

    name: str
    comment: str
    query: Callable[[], DataFrame]


def refresh_view(spark: SparkSession, database: str, view: MaterializedView) -> None:
    """Store the view's current result in ``database``, in place of the earlier one.

    The earlier result stays readable until the new one is complete, and for good
    if the refresh fails.
    """
    stored = TableSet(spark, f"{spark.catalog.getDatabase(database).locationUri}/{view.name}")
    stored.replace({view.name: view.query()})
    register_view(spark, f"`{database}`.`{view.name}`", stored.path(view.name), view.comment)


def stored_views(spark: SparkSession, database: str, names: list[str]) -> DataFrame:
    """Name, stored comment and row count of each view."""
    tables = [(name, f"`{database}`.`{name}`") for name in names]
    counts = [
        spark.table(table).agg(F.count("*").alias("rows"))
        .select(F.lit(name).alias("view_name"), F.lit(table_comment(spark, table)).alias("comment"), "rows")
        for name, table in tables
    ]
    return reduce(DataFrame.union, counts)


def gold_tables(orders: DataFrame, changes: DataFrame, profiles: DataFrame) -> dict[str, DataFrame]:
    """The tables that readers compare with each other, to be published as one ``TableSet``."""
    silver = validated_orders(orders, customer_lookup(profiles))[0]
    return {
        "china_daily_customer_books": country_mart(silver, "China"),
        "france_daily_customer_books": country_mart(silver, "France"),
        "author_book_counts": author_counts(current_books_of(changes)),
    }


def bookstore_views(spark: SparkSession, orders: str, changes: str, profiles: str) -> list[MaterializedView]:
    """The customer lookup, two country marts and the author counts over three Parquet folders."""

    def mart(country: str) -> Callable[[], DataFrame]:
        def query() -> DataFrame:
            lookup = customer_lookup(spark.read.parquet(profiles))
            return country_mart(validated_orders(spark.read.parquet(orders), lookup)[0], country)

        return query

    return [
        MaterializedView(
            "customer_lookup_refresh",
            "The customers lookup table, ingested from customers-json",
            lambda: spark.read.parquet(profiles),
        ),
        MaterializedView("china_daily_customer_books", "Daily number of books per customer in China", mart("China")),
        MaterializedView("france_daily_customer_books", "Daily number of books per customer in France", mart("France")),
        MaterializedView(
            "author_book_counts",
            "Number of books per author",
            lambda: author_counts(current_books_of(spark.read.parquet(changes))),
        ),
    ]


# --- reference SQL (DuckDB) ---------------------------------------------------

STORED_VIEWS_SQL = f"""
    SELECT 'customer_lookup_refresh' AS view_name,
           'The customers lookup table, ingested from customers-json' AS comment, count(*) AS rows FROM customer_profiles
    UNION ALL SELECT 'china_daily_customer_books', 'Daily number of books per customer in China', count(*)
    FROM ({country_mart_sql('China')})
    UNION ALL SELECT 'france_daily_customer_books', 'Daily number of books per customer in France', count(*)
    FROM ({country_mart_sql('France')})
    UNION ALL SELECT 'author_book_counts', 'Number of books per author', count(*)
    FROM (SELECT author FROM ({CURRENT_BOOKS}) GROUP BY author)
"""
