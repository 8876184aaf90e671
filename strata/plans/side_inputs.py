"""Side inputs: the snack product master, ride-day histograms, table samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import histogram, histograms
from strata.plans import inputs
from strata.sources import read_csv

SLIDER_BINS = list(range(3, 11))  # the notebook slider's bin counts, 3 to 10


def duplicate_jan_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product codes listed more than once, with row and distinct-name counts."""
    products = inputs.table(spark, source_dir, "snack_products")
    agg = products.groupBy("jan").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("product_name").alias("names")
    )
    return agg.filter(F.col("rows") > 1)


def product_master(spark: SparkSession, csv_path: str) -> DataFrame:
    """The product master loaded from CSV with a header and inferred types."""
    return read_csv(spark, csv_path)


def temperature_histogram(spark: SparkSession, source_dir: str, bins: int = 6) -> DataFrame:
    """Daily temperature readings counted in ``bins`` equal-width bins (3-10)."""
    if not 3 <= bins <= 10:
        raise ValueError("bins must be between 3 and 10")
    return histogram(inputs.table(spark, source_dir, "ride_days"), "temp", bins)


def temperature_histogram_all_bins(spark: SparkSession, source_dir: str) -> DataFrame:
    """The temperature histogram for every slider setting, in one scan."""
    return histograms(inputs.table(spark, source_dir, "ride_days"), "temp", SLIDER_BINS)


def sample_rows(spark: SparkSession, table: str, n: int = 1000) -> DataFrame:
    """Up to ``n`` rows of a table whose name is bound at run time.

    The name is bound with ``IDENTIFIER(:t)``, never pasted into the SQL text,
    and an unknown name raises an error instead of returning nothing.
    """
    return spark.sql("SELECT * FROM IDENTIFIER(:t) LIMIT :n", args={"t": table, "n": int(n)})


def table_sample_rows(spark: SparkSession, source_dir: str, table: str = "region", n: int = 1000) -> DataFrame:
    """Register ``table`` from the source folder as a view and sample it."""
    inputs.table(spark, source_dir, table).createOrReplaceTempView(table)
    return sample_rows(spark, table, n)


# --- reference SQL (DuckDB) ---------------------------------------------------

DUPLICATE_JAN_CODES_SQL = """
    SELECT jan, count(*) AS rows, count(DISTINCT product_name) AS names
    FROM snack_products GROUP BY jan HAVING count(*) > 1
"""

_TEMP_VALUES = "SELECT temp AS v FROM ride_days WHERE temp IS NOT NULL AND NOT isnan(temp) AND isfinite(temp)"
_TEMP_RANGE = f"""
    SELECT CASE WHEN count(*) = 0 THEN 0.0 WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
           CASE WHEN count(*) = 0 THEN 1.0 WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
    FROM ({_TEMP_VALUES})
"""


def _histogram_sql(bin_counts: str) -> str:
    """Brute force: count values against each bin's bounds."""
    return f"""
    WITH v AS ({_TEMP_VALUES}), r AS ({_TEMP_RANGE}),
    grid AS (SELECT b.bins, i.bin FROM (SELECT unnest({bin_counts}) AS bins) b,
             LATERAL (SELECT unnest(range(1, b.bins + 1)) AS bin) i),
    bounds AS (SELECT bins, bin, lo + (bin - 1) * (hi - lo) / bins AS lower, lo + bin * (hi - lo) / bins AS upper
               FROM grid, r)
    SELECT CAST(bins AS INTEGER) AS bins, CAST(bin AS INTEGER) AS bin, lower, upper,
           (SELECT count(*) FROM v WHERE v.v >= lower AND (v.v < upper OR bin = bins)) AS count
    FROM bounds
"""


TEMPERATURE_HISTOGRAM_SQL = f"SELECT bin, lower, upper, count FROM ({_histogram_sql('[6]')})"
TEMPERATURE_HISTOGRAM_ALL_BINS_SQL = _histogram_sql("[3, 4, 5, 6, 7, 8, 9, 10]")
TABLE_SAMPLE_ROWS_SQL = "SELECT * FROM region"
