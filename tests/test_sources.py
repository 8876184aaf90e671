"""Incremental file ingestion with a stored schema; CSV and path reads."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from strata.sources import file_listing, read_csv, stored_schema, stream_files
from strata.streaming import AVAILABLE_NOW, PROCESSING_TIME, run_append


def write_json(folder, name, rows):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        for r in rows:
            fh.write(json.dumps(r) + "\n")


ORDER = {
    "order_id": "O1",
    "order_timestamp": 1767312000,
    "customer_id": "C1",
    "quantity": 2,
    "books": [{"book_id": "B1", "quantity": 2, "subtotal": 30}],
    "landing_file": "f1",
}


def test_empty_folder_without_schema_is_an_error(spark, scratch):
    os.makedirs(os.path.join(scratch, "in"))
    with pytest.raises(FileNotFoundError):
        stream_files(spark, os.path.join(scratch, "in"), "json", os.path.join(scratch, "s"))


def test_stored_schema_reused_after_restart(spark, scratch):
    landing, schema = os.path.join(scratch, "in"), os.path.join(scratch, "s")
    write_json(landing, "1.json", [{"a": 1}])
    first = stored_schema(spark, landing, "json", schema)
    write_json(landing, "2.json", [{"a": "text", "b": 2}])
    assert stored_schema(spark, landing, "json", schema) == first


def test_csv_keeps_spaces_and_infers_types(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    # Made-up product rows: full-width and ASCII spaces, an empty field.
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("jan,product_name,contents_name,release_date\n")
        fh.write("4900000000030,　 52g うすしお味 ,,2025-01-26\n")
        fh.write("4900000000047,171g わさび味,ポテトチップス,\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string", "string", "date"]
    rows = sorted(df.collect())
    assert rows[0].product_name == "　 52g うすしお味 " and rows[0].contents_name is None
    assert rows[1].release_date is None


def test_append_trigger_modes_end_in_same_table(spark, scratch):
    landing = os.path.join(scratch, "in")
    write_json(landing, "1.json", [{"x": 1}, {"x": 2}])
    for mode in (AVAILABLE_NOW, PROCESSING_TIME):
        stream = stream_files(spark, landing, "json", os.path.join(scratch, f"s-{mode}"))
        run_append(stream, os.path.join(scratch, f"t-{mode}"), os.path.join(scratch, f"c-{mode}"), mode)
    a = sorted(r.x for r in spark.read.parquet(os.path.join(scratch, f"t-{AVAILABLE_NOW}")).collect())
    b = sorted(r.x for r in spark.read.parquet(os.path.join(scratch, f"t-{PROCESSING_TIME}")).collect())
    assert a == b == [1, 2]


def test_file_inventory_counts_rows_per_file(spark, scratch):
    from strata.sources import file_inventory

    landing = os.path.join(scratch, "in")
    spark.range(5).coalesce(1).write.parquet(landing)
    rows = file_inventory(spark, landing).collect()
    assert len(rows) == 1 and rows[0].rows == 5 and rows[0].file_name.endswith(".parquet")


def test_listing_reads_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    for name, text in (("a b.json", "{"), ("c.json", "")):  # made up: no valid rows
        with open(f"{scratch}/landing/{name}", "w") as f:
            f.write(text)
    listing = file_listing(spark, f"{scratch}/landing")
    assert "content" not in listing._jdf.queryExecution().executedPlan().toString()
    found = listing.collect()
    assert {(r["file_name"], r["bytes"]) for r in found} == {("a b.json", 1)}
    assert all(r["modified"] for r in found)
