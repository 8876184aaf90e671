"""Joint refresh: incremental runs equal a full refresh; comments are kept."""

from __future__ import annotations

import json
import os

import pytest

from strata.plans.flows import BookstoreFlows, Landing


def write_json(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


def order(i, customer, quantity, books, file):
    return {
        "order_id": None if i % 5 == 0 else f"O{i:03d}",
        "order_timestamp": 1767312000 + i * 3600,
        "customer_id": customer,
        "quantity": quantity,
        "books": books,
        "landing_file": file,
    }


def change(book, status, time, file, title="T", author="A"):
    row = {"book_id": book, "row_status": status, "row_time": time, "landing_file": file}
    if status != "DELETE":
        row.update(title=title, author=author, category="c", price="10")
    return row


def stage(scratch):
    # Made-up bookstore inputs for the test, with a repeated customer id.
    orders_in, books_in, cust_in = (os.path.join(scratch, d) for d in ("orders", "books", "customers"))
    profile = json.dumps({"first_name": "Ann", "last_name": "Lee", "address": {"country": "France"}})
    write_json(cust_in, "export.json", [
        {"customer_id": "C1", "email": "a@x.test", "profile": profile, "updated": 1},
        {"customer_id": "C1", "email": "a@x.test", "profile": profile.replace("France", "China"), "updated": 2},
        {"customer_id": "C2", "email": None, "profile": "{bad", "updated": 1},
    ])
    b1 = [{"book_id": "B1", "quantity": 1, "subtotal": 10}, {"book_id": "B2", "quantity": 2, "subtotal": 20}]
    files = [
        ("o1.json", [order(i, "C1" if i % 2 else "C2", i % 4, b1, "o1") for i in range(1, 9)]),
        ("o2.json", [order(i, "C3", 1, None, "o2") for i in range(9, 12)]),
    ]
    changes = [
        ("b1.json", [change("B1", "INSERT", "2026-01-01T00:00:00.000Z", "b1"), change("B2", "INSERT", "2026-01-01T00:00:00.000+09:00", "b1")]),
        ("b2.json", [change("B2", "DELETE", "2026-01-02T00:00:00.000Z", "b2"), change("B1", "UPDATE", "2025-12-31T00:00:00.000Z", "b2", "Old")]),
    ]
    return Landing(orders_in, books_in, cust_in), files, changes


def counts(pipes):
    return {r.table_name: r.rows for r in pipes.table_counts().collect()}


def test_full_refresh_frees_what_this_run_made(spark, scratch):
    landing, files, changes = stage(scratch)
    write_json(landing.orders, *files[0])
    write_json(landing.books, *changes[0])
    flows = BookstoreFlows(spark, os.path.join(scratch, "store"), landing, cdc_buckets=2)
    flows.refresh()
    flows.full_refresh()
    assert [d for d in os.listdir(os.path.join(scratch, "store")) if d.startswith("gen-")] == [flows.generation()]


def test_both_flows_run_and_stop_together(spark, scratch):
    landing, files, changes = stage(scratch)
    write_json(landing.orders, *files[0])
    write_json(landing.books, *changes[0])
    flows = BookstoreFlows(spark, os.path.join(scratch, "store"), landing, cdc_buckets=2)
    with flows.running() as group:
        write_json(landing.books, *changes[1])
        group.catch_up()
        assert flows.table("current_books").count() == 1  # while the streams run
        write_json(landing.orders, *files[1])
    assert not any(q.isActive for q in group.queries)
    whole = BookstoreFlows(spark, os.path.join(scratch, "whole"), landing, cdc_buckets=2)
    whole.refresh()
    assert counts(flows) == counts(whole)
