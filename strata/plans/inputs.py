"""Reading the bookstore's input tables from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def book_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "book_orders")


def customer_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "customer_profiles")


def book_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "book_changes")


def user_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return table(spark, source_dir, "user_changes")
