"""Connected components of a graph whose links are a DataFrame.

Alternates two local steps until only stars are left (Kiveris et al., 2014): every
node links its larger neighbours, then its smaller ones, to the smallest node it
knows.  The number of rounds grows with the logarithm of the longest chain, and
links, never whole components, are what a task holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.fs import delete, materialize


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links every neighbour of a node (only the larger, or the smaller ones) to the smallest it knows."""
    if larger:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    joined = links.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("root").alias("b")).union(smallest.select("a", "root"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes but the roots.

    ``links`` has two columns of the same type, one pair of linked nodes a row.
    Repeated and reversed links and links of a node to itself change nothing.
    """
    a, b = links.columns
    high_low = F.greatest(a, b).alias("a"), F.least(a, b).alias("b")
    links, folder = materialize(links.select(*high_low).where("a <> b").distinct(), "links")
    while not _are_stars(links):
        shorter, new_folder = materialize(_to_smallest(_to_smallest(links, larger=True), larger=False), "links")
        delete(links.sparkSession, folder)
        links, folder = shorter, new_folder
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link at most to a smaller one, and that one none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1))
    )
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where("up > 1 or (up = 1 and down = 1)").isEmpty()
