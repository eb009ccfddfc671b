"""Data layout: hash, round-robin, range or custom-expression partitioning.

Layout only matters for what follows (co-located joins, sorted files, balanced writes);
Spark plans its own exchanges for joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def redistribute(df: DataFrame, n: int, by: list[str] | None = None,
                 expr: Column | None = None, ordered: bool = False) -> DataFrame:
    """Lay rows out in ``n`` partitions.

    ``by`` hashes (or, with ``ordered``, range-partitions) on columns; ``expr`` places each
    row by a user expression (taken modulo ``n``); neither spreads rows round-robin.
    """
    if expr is not None:
        placed = df.withColumn("_part", F.pmod(expr, F.lit(n)))
        return placed.repartitionByRange(n, "_part").drop("_part")
    if by:
        return df.repartitionByRange(n, *by) if ordered else df.repartition(n, *by)
    return df.repartition(n)
