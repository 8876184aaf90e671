"""Current-state tables from change feeds that may gain fields at any time.

Change files are read line by line as maps from field to text, so the fields of
one file never limit those of another.  The fields that the job relies on become
columns with their types.  All others travel in one column of sorted (key, value)
pairs through the bronze log and the target, and become columns when the table is
read.  So a target holds every field but the ones that steer the feed.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import ChangeFeed, Rule
from strata.plans.books import book_feed, valid_book_number
from strata.plans.flows import BOOK_CHANGE_FIELDS
from strata.plans.medallion_stream import table_stream
from strata.plans.users import USER_CHANGE_FIELDS, user_feed
from strata.streaming import AVAILABLE_NOW, CdcTarget, run_append

MORE = "more_fields"


def change_lines(lines: DataFrame, fields: str = BOOK_CHANGE_FIELDS) -> DataFrame:
    """JSON lines (``value``) as the known ``fields`` with their types, and ``more_fields`` as text."""
    known = StructType.fromDDL(fields)
    parsed = lines.select(F.from_json("value", "map<string,string>").alias("fields"))
    new = F.map_filter("fields", lambda k, v: ~k.isin(known.names) & v.isNotNull())
    return parsed.select(
        *(F.col("fields")[f.name].try_cast(f.dataType).alias(f.name) for f in known), F.array_sort(F.map_entries(new)).alias(MORE)
    )


def distinct_names(names: list[str]) -> list[str]:
    """The names, with a number after each that differs from an earlier one in case only."""
    out: dict[str, str] = {}
    for name in names:
        new, number = name, 1
        while new.lower() in out:
            number += 1
            new = f"{name}_{number}"
        out[new.lower()] = new
    return list(out.values())


class OpenTarget:
    """A bronze log and a current-state target under ``root``, fed from ``landing``.

    ``fields`` are those that ``feed`` and ``rules`` rely on, with their types.
    """

    def __init__(self, spark: SparkSession, landing: str, root: str, feed: ChangeFeed, fields: str, rules: list[Rule], buckets: int = 16):
        self.spark, self.landing, self.root, self.fields = spark, landing, root.rstrip("/"), fields
        self.bronze = f"{self.root}/bronze"
        self.target = CdcTarget(spark, f"{self.root}/target", replace(feed, payload=[*feed.payload, MORE]), buckets=buckets, rules=rules)

    def refresh(self, mode: str = AVAILABLE_NOW) -> None:
        """Take up the change files that have landed since the last refresh."""
        lines = change_lines(self.spark.readStream.text(self.landing), self.fields)
        run_append(lines, self.bronze, f"{self.root}/checkpoints/bronze", mode)
        self.target.run(table_stream(self.spark, self.bronze), f"{self.root}/checkpoints/target", mode)

    def read(self) -> DataFrame:
        """Live rows with every field that the feed ever carried; null where a key's latest change lacks it."""
        keys = self.spark.read.parquet(self.bronze).select(F.explode(f"{MORE}.key").alias("key")).distinct()
        fields = sorted(r["key"] for r in keys.collect())  # field names, however many changes there are
        current, more = self.target.read(), F.map_from_entries(MORE)
        names = distinct_names([*current.columns, *fields])[len(current.columns) :]
        return current.select("*", *(more[f].alias(n) for f, n in zip(fields, names, strict=True))).drop(MORE)


class OpenCatalogue(OpenTarget):
    """The current book catalogue."""

    def __init__(self, spark: SparkSession, landing: str, root: str, buckets: int = 16):
        super().__init__(spark, landing, root, book_feed(), BOOK_CHANGE_FIELDS, [valid_book_number()], buckets)


class OpenUsers(OpenTarget):
    """The current users."""

    def __init__(self, spark: SparkSession, landing: str, root: str, buckets: int = 16):
        super().__init__(spark, landing, root, user_feed(), USER_CHANGE_FIELDS, [], buckets)
