"""Ranking and global-order helpers.

A bare ``Window.orderBy`` (no partition) runs in a single task, and so does the window of a
key that holds a large share of the rows.  These helpers cut an ordering into blocks, work
inside each block, and carry the few per-block totals forward.  Blocks of a time or a counter
have fixed bounds; only a ranking by an arbitrary value needs sampled ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from tickwise.session import ensure_checkpoint_dir

# Width of a block in an ordering by time or by a whole number (a sequence number, say).
BLOCK_SECONDS = 300
BLOCK_VALUES = 200_000


def _block_count(df: DataFrame, blocks: int | None) -> int:
    if blocks:
        return blocks
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def range_blocks(df: DataFrame, order: list[Column], blocks: int | None = None) -> DataFrame:
    """Range-partition on ``order`` and tag each row with its block number ``_blk``.

    Blocks are contiguous in the ordering: every row of block b sorts before every row of
    block b + 1.  Range bounds come from sampling, and two evaluations of the same plan
    may sample differently, so the tagged rows are checkpointed to the shared checkpoint
    folder: every later use (local numbering, block totals) sees the same blocks, and the
    lineage is cut, so a lost executor re-reads the checkpoint instead of re-sampling.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _block_count(df, blocks)
    tagged = df.repartitionByRange(n, *order).withColumn("_blk", F.spark_partition_id())
    return tagged.checkpoint(eager=True)


def global_row_number(df: DataFrame, order: list[Column], out: str = "rank",
                      blocks: int | None = None, partition: list[str] | None = None) -> DataFrame:
    """Row number in ``order`` (from 1) over the whole DataFrame or per ``partition``.

    Computed per range block, so a hot partition value is spread over many tasks.
    """
    part = list(partition or [])
    tagged = range_blocks(df, [F.col(c) for c in part] + order, blocks)
    w = Window.partitionBy("_blk", *part).orderBy(*order)
    local = tagged.withColumn("_local", F.row_number().over(w))
    sizes = local.groupBy("_blk", *part).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*part) if part else Window.partitionBy(F.lit(0))).orderBy(
        "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_blk", *part,
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_blk", *part])
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_blk", "_local", "_offset"))


def fixed_blocks(df: DataFrame, first: str) -> DataFrame:
    """Tag each row with the block ``_blk`` of ``first``, the leading column of an ordering.

    ``first`` is a timestamp or a whole number.  Its block depends on the row alone, so any
    number of uses agree without a stored copy.
    """
    if isinstance(df.schema[first].dataType, TimestampType):
        block = F.unix_micros(first) / F.lit(int(BLOCK_SECONDS * 1_000_000))
    else:
        block = F.col(first) / F.lit(BLOCK_VALUES)
    return df.withColumn("_blk", F.floor(block))


def global_running(df: DataFrame, order: list[str], values: list[tuple[Column, str, str]],
                   inclusive: bool = True, partition: list[str] | None = None) -> DataFrame:
    """Running aggregates over the whole DataFrame (or per ``partition``) in ``order``.

    ``values`` holds ``(expression, kind, output name)`` with kind ``max``, ``min`` or
    ``sum``.  Two levels: a running aggregate inside each block of the first order column, and
    the aggregate of all earlier blocks (one row per block and partition value) combined with
    it.  ``inclusive=False`` aggregates strictly earlier rows only.  Partition columns and the
    first order column must not be null.
    """
    part = list(partition or [])
    aggs = {"max": F.max, "sum": F.sum, "min": F.min}
    blocks = fixed_blocks(df, order[0])
    keys = [*part, "_blk"]
    local = Window.partitionBy(*keys).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if inclusive else -1)
    earlier = Window.partitionBy(*(part or [F.lit(0)])).orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = blocks.groupBy(*keys).agg(
        *[aggs[kind](expr).alias(f"_t{i}") for i, (expr, kind, _) in enumerate(values)])
    before = totals.select(*keys, *[aggs[kind](f"_t{i}").over(earlier).alias(f"_b{i}")
                                    for i, (_, kind, _) in enumerate(values)])
    inside = blocks.select("*", *[aggs[kind](expr).over(local).alias(f"_in{i}")
                                  for i, (expr, kind, _) in enumerate(values)])
    combine = {"max": F.greatest, "min": F.least,
               "sum": lambda a, b: F.coalesce(a + b, a, b)}
    return inside.join(before, keys).select(*df.columns, *[
        combine[kind](F.col(f"_b{i}"), F.col(f"_in{i}")).alias(out)
        for i, (_, kind, out) in enumerate(values)])


def top_k(df: DataFrame, order: list[Column], k: int, out: str = "rank",
          partition: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows in ``order`` (per ``partition``), numbered from 1.

    Without a partition this is ``orderBy().limit()``, which Spark runs as a per-partition
    top-k and a merge of k rows per partition.  With a partition Spark inserts a group
    limit before the shuffle, so each task ships at most k rows per group.
    """
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
    head = df.orderBy(*order).limit(k)
    return head.withColumn(out, F.row_number().over(Window.orderBy(*order)))
