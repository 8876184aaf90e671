"""Every batch job against its reference SQL, on clean and dirty tables."""

from __future__ import annotations

import pytest

from strata.plans import arrivals, books, orders, quality_report
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.conftest import data_dir


def test_daily_category_sales(spark):
    for folder in ("sf0.001", "odd"):
        src = data_dir(folder)
        assert_same_rows(spark_rows(books.daily_category_sales(spark, src)), duckdb_rows(src, books.DAILY_CATEGORY_SALES_SQL))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_author_book_counts(spark, folder):
    src = data_dir(folder)
    counts = books.author_book_counts(spark, src).drop("updated_time")
    assert_same_rows(spark_rows(counts), duckdb_rows(src, f"SELECT author, count(*) FROM ({books.CURRENT_BOOKS_SQL}) GROUP BY author"))
