"""Catalogue state after each change file, in arrival (name) order.

Recomputing the current catalogue once per file would cost files x changes.
Instead each key's state is reduced per file (latest change in that file),
carried forward over that key's files with a running max, and turned into a
+1/-1 change of the live count whenever the key's liveness flips.  Summing
those deltas per file and accumulating over files gives the live count after
every file.  The per-key window sees at most one row per file, so a hot book
costs no more than the file count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import ChangeFeed, cdc, with_running_sums
from strata.plans import inputs
from strata.plans.books import book_feed, valid_changes
from strata.plans.reference_sql import BOOK_CHANGES


def live_books_per_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per change file in name order: its changes, bronze rows so far, live books after it."""
    changes = inputs.book_changes(spark, source_dir)
    status = F.col("row_status")
    per_file = changes.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(status == "INSERT").alias("inserts"),
        F.count_if(status == "UPDATE").alias("updates"),
        F.count_if(status == "DELETE").alias("deletes"),
    )
    feed = book_feed()
    file_feed = ChangeFeed(feed.keys, feed.sequence, feed.delete_when, ["landing_file"])
    keyed = cdc.normalize(valid_changes(changes), file_feed)
    # Latest change per (book, file): live unless that change is a delete.
    per_key_file = keyed.groupBy("book_id", "landing_file").agg(
        F.max(F.struct(F.col(cdc.SEQ), F.col(cdc.DELETED))).alias("w")
    )
    w = Window.partitionBy("book_id").orderBy("landing_file")
    carried = per_key_file.withColumn(
        "state", F.max("w").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    live_after = F.when(~F.col("state").getField(cdc.DELETED), 1).otherwise(0)
    flips = carried.withColumn("live", live_after).withColumn(
        "delta", F.col("live") - F.coalesce(F.lag("live").over(w), F.lit(0))
    )
    deltas = flips.groupBy("landing_file").agg(F.sum("delta").alias("delta"))
    joined = per_file.join(deltas, "landing_file", "left").fillna(0, ["delta"])
    out = with_running_sums(joined, ["landing_file"], {"bronze_rows": "changes", "live_books": "delta"})
    return out.select(
        "landing_file",
        F.col("changes").cast("long"),
        F.col("inserts").cast("long"),
        F.col("updates").cast("long"),
        F.col("deletes").cast("long"),
        "bronze_rows",
        "live_books",
    )


# --- reference SQL (DuckDB) ---------------------------------------------------

# Brute force: recompute the current catalogue over every prefix of files.
LIVE_BOOKS_PER_ARRIVAL_SQL = f"""
    WITH files AS (
        SELECT landing_file, count(*) AS changes,
               count(*) FILTER (WHERE row_status = 'INSERT') AS inserts,
               count(*) FILTER (WHERE row_status = 'UPDATE') AS updates,
               count(*) FILTER (WHERE row_status = 'DELETE') AS deletes
        FROM book_changes GROUP BY landing_file),
    ch AS ({BOOK_CHANGES}),
    r AS (SELECT f.landing_file AS upto, c.book_id, c.del,
                 row_number() OVER (PARTITION BY f.landing_file, c.book_id ORDER BY c.seq DESC, c.del DESC) AS rn
          FROM files f JOIN ch c ON c.landing_file <= f.landing_file),
    live AS (SELECT upto, count(*) FILTER (WHERE NOT del) AS live FROM r WHERE rn = 1 GROUP BY upto)
    SELECT files.landing_file, changes, inserts, updates, deletes,
           CAST(sum(changes) OVER (ORDER BY files.landing_file) AS BIGINT) AS bronze_rows,
           coalesce(live.live, 0) AS live_books
    FROM files LEFT JOIN live ON live.upto = files.landing_file
"""
