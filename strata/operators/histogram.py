"""Equal-width histograms computed on the executors.

Two passes: one aggregate finds the finite range (min, max, count), then every
value is bucketed and counted with a partial aggregate.  Only the three range
scalars reach the driver; the values never do.  Empty bins are filled in by an
outer join with the list of bins, so every bin appears.

Bin semantics: values are the finite, non-null inputs.  ``lo``/``hi`` are
their minimum and maximum, widened by 0.5 either way when equal, and (0, 1)
when there are no values.  Bin i of b covers
``[lo + (i-1)(hi-lo)/b, lo + i(hi-lo)/b)``; the last bin also includes ``hi``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def finite_values(df: DataFrame, column: str) -> DataFrame:
    """The non-null, non-NaN, finite values of ``column`` as ``v``."""
    v = F.col(column).cast("double")
    ok = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return df.select(v.alias("v")).filter(ok)


def value_range(values: DataFrame) -> tuple[float, float]:
    """(lo, hi) of ``values.v`` per the bin semantics above."""
    row = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    lo, hi = row["lo"], row["hi"]
    if lo is None:
        return 0.0, 1.0
    if lo == hi:
        return lo - 0.5, hi + 0.5
    return float(lo), float(hi)


def bin_lower(lo: float, hi: float, b: Column | int, i: Column) -> Column:
    return F.lit(lo) + (i - 1) * (F.lit(hi) - F.lit(lo)) / b


def bin_upper(lo: float, hi: float, b: Column | int, i: Column) -> Column:
    return F.lit(lo) + i * (F.lit(hi) - F.lit(lo)) / b


def bin_index(v: Column, lo: float, hi: float, b: Column | int) -> Column:
    """Bin of ``v`` in 1..b, exact against the bin bounds above.

    The first guess from the width can be one off through rounding, so it is
    moved down when below its bin's lower bound and up when at or above its
    upper bound (except in the last bin, which keeps ``hi``).
    """
    b_col = b if isinstance(b, Column) else F.lit(b)
    guess = F.floor((v - F.lit(lo)) / (F.lit(hi) - F.lit(lo)) * b_col).cast("int") + 1
    guess = F.least(F.greatest(guess, F.lit(1)), b_col)
    down = F.when((guess > 1) & (v < bin_lower(lo, hi, b_col, guess)), guess - 1).otherwise(guess)
    return F.when((down < b_col) & (v >= bin_upper(lo, hi, b_col, down)), down + 1).otherwise(down)


def histogram(df: DataFrame, column: str, bins: int) -> DataFrame:
    """Columns: bin int, lower double, upper double, count bigint."""
    return histograms(df, column, [bins]).drop("bins")


def histograms(df: DataFrame, column: str, bin_counts: list[int]) -> DataFrame:
    """Histograms for several bin counts in one scan.

    Columns: bins int, bin int, lower double, upper double, count bigint.
    """
    spark = df.sparkSession
    values = finite_values(df, column)
    lo, hi = value_range(values)
    per_row = F.array(*[F.struct(F.lit(b).alias("bins"), bin_index(F.col("v"), lo, hi, b).alias("bin")) for b in bin_counts])
    counts = (
        values.select(F.explode(per_row).alias("x"))
        .select("x.bins", "x.bin")
        .groupBy("bins", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid_rows = [(b, i) for b in bin_counts for i in range(1, b + 1)]
    grid = spark.createDataFrame(
        grid_rows, T.StructType([T.StructField("bins", T.IntegerType()), T.StructField("bin", T.IntegerType())])
    )
    out = grid.join(counts, ["bins", "bin"], "left")
    return out.select(
        F.col("bins").cast("int").alias("bins"),
        F.col("bin").cast("int").alias("bin"),
        bin_lower(lo, hi, F.col("bins"), F.col("bin")).alias("lower"),
        bin_upper(lo, hi, F.col("bins"), F.col("bin")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )
