"""Landing files that hold no valid change, only deletes, or only empty lists."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

from strata.plans import books
from strata.plans.flows import BookstoreFlows, Landing

# Made-up change rows.
GOOD = {"book_id": "B1", "title": "T", "author": "A", "category": "C", "price": "5", "row_status": "INSERT", "row_time": "2026-01-01T00:00:00.500Z", "landing_file": "1"}
NO_KEY = GOOD | {"book_id": None, "landing_file": "2"}
DELETE = {"book_id": "B9", "row_status": "DELETE", "row_time": "2026-01-02T00:00:00.000Z", "landing_file": "0"}


def land(folder: str, name: str, *rows: dict) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}.json", "w") as f:
        f.write("\n".join(map(json.dumps, rows)))


def test_file_without_valid_change_is_counted_and_passed_over(spark, scratch):
    landing = Landing(orders=f"{scratch}/orders", books=f"{scratch}/books", customers=f"{scratch}/customers")
    flows = BookstoreFlows(spark, f"{scratch}/store", landing)
    land(landing.books, "1", NO_KEY)
    flows.refresh(flows=("books",))
    assert flows.table("current_books").count() == 0
    land(landing.books, "2", GOOD)
    flows.refresh(flows=("books",))
    land(landing.books, "3", NO_KEY)
    flows.refresh(flows=("books",))
    land(landing.books, "4", GOOD | {"book_id": "B2"})
    flows.refresh(flows=("books",))
    assert {r["book_id"] for r in flows.table("current_books").collect()} == {"B1", "B2"}
    assert [(r["passed"], r["dropped"]) for r in flows.quality_report().collect()] == [(2, 2)]
    before = flows.table("author_book_counts").collect()
    flows.refresh(flows=("books",))  # nothing new: nothing is rewritten
    assert flows.table("author_book_counts").collect() == before


def test_catalogue_at_a_fraction_of_a_second(spark, scratch):
    spark.createDataFrame([GOOD]).write.parquet(f"{scratch}/book_changes.parquet")
    at = datetime(2026, 1, 1, 0, 0, 0, 500_000, timezone.utc)
    assert books.books_as_of(spark, scratch, at).count() == 1
    assert books.books_as_of(spark, scratch, at - timedelta(milliseconds=1)).count() == 0
