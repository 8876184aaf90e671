"""User change feed: current users (SCD1) and user history (SCD2).

Key ``userId``, sequence ``sequenceNum`` (rows without one are ignored), a
delete is ``operation = 'DELETE'``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import fs
from strata.operators import ChangeFeed, cdc
from strata.plans import inputs

USER_CHANGE_FIELDS = "userId bigint, name string, city string, operation string, sequenceNum bigint, landing_file string"


def user_feed() -> ChangeFeed:
    """Key userId, sequence sequenceNum, delete on operation DELETE."""
    return ChangeFeed(
        keys=["userId"],
        sequence=F.col("sequenceNum"),
        delete_when=F.col("operation") == F.lit("DELETE"),
        payload=["name", "city"],
    )


def user_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current user table and return it."""
    path = f"{fs.new_run_folder(spark, 'user_current_state')}/target"
    fs.store(cdc.scd1(inputs.user_changes(spark, source_dir), user_feed()), path, "overwrite")
    return spark.read.parquet(path)


def user_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the user history table and return it."""
    path = f"{fs.new_run_folder(spark, 'user_history')}/history"
    fs.store(cdc.scd2(inputs.user_changes(spark, source_dir), user_feed()), path, "overwrite")
    return spark.read.parquet(path)


# --- reference SQL (DuckDB) ---------------------------------------------------

_USER_VERSIONS = """
    SELECT * FROM (
        SELECT *, coalesce(operation = 'DELETE', false) AS del,
               row_number() OVER (PARTITION BY userId, sequenceNum
                   ORDER BY coalesce(operation = 'DELETE', false) DESC, name DESC NULLS LAST, city DESC NULLS LAST) AS rn
        FROM user_changes WHERE sequenceNum IS NOT NULL)
    WHERE rn = 1
"""

USER_CURRENT_STATE_SQL = f"""
    SELECT userId, name, city FROM (
        SELECT *, row_number() OVER (PARTITION BY userId ORDER BY sequenceNum DESC) AS last
        FROM ({_USER_VERSIONS}))
    WHERE last = 1 AND NOT del
"""

USER_HISTORY_SQL = f"""
    SELECT userId, name, city, sequenceNum AS __START_AT, nxt AS __END_AT FROM (
        SELECT *, lead(sequenceNum) OVER (PARTITION BY userId ORDER BY sequenceNum) AS nxt
        FROM ({_USER_VERSIONS}))
    WHERE NOT del
"""
