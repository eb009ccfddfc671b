"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Columns node and root (the smallest node reachable) for the nodes of ``links``.

    ``links`` has columns a and b.  Each round hangs every node's larger neighbours, then its
    smaller ones, under its smallest neighbour (alternating stars) until nothing changes; the
    number of rounds grows with the logarithm of the longest path.  Smallest roots themselves
    appear only as ``root``.  Each round is written to the shared work folder.
    """
    stars = written(links.filter("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct())
    state = None
    while True:
        mark = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root") % 1_000_003)).first()
        if mark == state:
            return stars
        state = mark
        if not mark[0]:
            return stars
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        stars = _under_smallest(both, F.col("root") > F.col("node"))
        stars = _under_smallest(stars, F.lit(True))


def _under_smallest(pairs: DataFrame, moved) -> DataFrame:
    """Link the ``moved`` neighbours of each node, and the node, to its smallest neighbour."""
    smallest = written(pairs.groupBy("node").agg(F.min("root").alias("least")).select(
        F.col("node").alias("centre"), F.least("least", "node").alias("least")))
    hung = pairs.filter(moved).join(smallest, F.col("node") == F.col("centre")).select(
        F.col("root").alias("node"), F.col("least").alias("root"))
    own = smallest.select(F.col("centre").alias("node"), F.col("least").alias("root"))
    return written(hung.unionByName(own).filter("node != root").distinct())
