"""A field that a later change file brings reaches the catalogue by itself."""

from __future__ import annotations

import json
import os

from strata.plans.open_catalogue import OpenCatalogue, OpenUsers


def land(folder: str, name: str, *changes: dict) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.writelines(json.dumps(c) + "\n" for c in changes)


def test_new_fields_arrive_later(spark, scratch):
    landing, time = f"{scratch}/landing", "2026-01-0{}T00:00:00Z".format
    catalogue = OpenCatalogue(spark, landing, f"{scratch}/root", buckets=2)
    land(landing, "1.json", {"book_id": "B9", "row_status": "DELETE", "row_time": time(1)})
    catalogue.refresh()
    assert catalogue.read().columns == ["book_id", "title", "author", "category", "price"]
    land(landing, "2.json", {"book_id": "B1", "title": "one", "row_time": time(2)}, {"book_id": "B2", "title": "two", "row_time": time(2)})
    catalogue.refresh()
    land(
        landing, "3.json", {"book_id": "B2", "title": "two", "shelf": "S", "pages": 12, "row_time": time(3)},
        {"title": "no key", "shelf": "T", "row_time": time(3)}, {"book_id": "B1", "title": "old", "shelf": "U", "row_time": time(1)},
    )
    catalogue.refresh()
    found = {r["book_id"]: r.asDict() for r in catalogue.read().collect()}
    assert set(found) == {"B1", "B2"}
    assert (found["B1"]["title"], found["B1"]["shelf"]) == ("one", None)
    assert (found["B2"]["shelf"], found["B2"]["pages"]) == ("S", "12")


def test_names_that_differ_in_case_only(spark, scratch):
    catalogue = OpenCatalogue(spark, f"{scratch}/landing", f"{scratch}/root", buckets=2)
    land(f"{scratch}/landing", "1.json", {"book_id": "B1", "title": "one", "Title": "two", "Shelf": "S", "shelf": "t", "row_time": "2026-01-01T00:00:00Z"})
    catalogue.refresh()
    catalogue.read().write.parquet(f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored").first()
    assert (stored["title"], stored["Title_2"], stored["Shelf"], stored["shelf_2"]) == ("one", "two", "S", "t")


def test_users_take_up_a_new_field(spark, scratch):
    users = OpenUsers(spark, f"{scratch}/landing", f"{scratch}/root", buckets=2)
    land(f"{scratch}/landing", "1.json", {"userId": 1, "operation": "DELETE", "sequenceNum": 3}, {"userId": 2, "name": "Bo", "sequenceNum": 9})
    users.refresh()
    land(f"{scratch}/landing", "2.json", {"userId": 2, "name": "Bob", "phone": "5", "sequenceNum": 10}, {"userId": 1, "name": "Al", "sequenceNum": 2})
    users.refresh()
    assert [r.asDict() for r in users.read().collect()] == [{"userId": 2, "name": "Bob", "city": None, "phone": "5"}]
