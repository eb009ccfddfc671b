"""Event-sequence operators: neighbours, adjacency, followed-by and run enumeration.

All operators work per key in a total order.  A hot key (one account or rack holding a
large share of rows) must not land in one task, so each key's order is cut into blocks of fixed
bounds: neighbours are found inside each block, and rows at a block edge take their missing
neighbours from the few edge rows of the next blocks of the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.ranking import fixed_blocks, global_running


def following(df: DataFrame, key: str, order: list[str], cols: list[str], n: int,
              reverse: bool = False, out: str = "_nbr") -> DataFrame:
    """Add ``out``: an array of up to ``n`` structs of ``cols`` from the rows after each row.

    ``reverse=True`` gives the rows before it instead (nearest first).
    """
    def ordering(*names: str) -> list[Column]:
        return [F.col(c).desc() if reverse else F.col(c).asc() for c in names]

    item = F.struct(*cols)
    blocks = fixed_blocks(df, order[0])
    inside = Window.partitionBy(key, "_blk").orderBy(*ordering(*order))
    local = blocks.withColumn("_local", F.collect_list(item).over(inside.rowsBetween(1, n)))
    # The first n rows of the next n blocks of the key complete any row near a block's end.
    heads = (blocks.select(key, "_blk", item.alias("_item"), F.row_number().over(inside).alias("_pos"))
             .where(F.col("_pos") <= n).groupBy(key, "_blk")
             .agg(F.array_sort(F.collect_list(F.struct("_pos", "_item")))["_item"].alias("_head")))
    ahead = Window.partitionBy(key).orderBy(*ordering("_blk")).rowsBetween(1, n)
    carry = heads.select(key, "_blk", F.flatten(F.collect_list("_head").over(ahead)).alias("_carry"))
    return local.join(carry, [key, "_blk"]).select(
        *df.columns, F.slice(F.concat("_local", "_carry"), 1, n).alias(out))


def with_previous(df: DataFrame, key: str, order: list[str], cols: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``cols`` (per key, in order) as ``prev_*`` columns."""
    nb = following(df, key, order, cols, 1, reverse=True, out="_prev")
    for c in cols:
        nb = nb.withColumn(prefix + c, F.try_element_at("_prev", F.lit(1))[c])
    return nb.drop("_prev")


def with_next(df: DataFrame, key: str, order: list[str], cols: list[str],
              prefix: str = "next_") -> DataFrame:
    """Add the next row's ``cols`` (per key, in order) as ``next_*`` columns."""
    nb = following(df, key, order, cols, 1, reverse=False, out="_next")
    for c in cols:
        nb = nb.withColumn(prefix + c, F.try_element_at("_next", F.lit(1))[c])
    return nb.drop("_next")


def adjacent_pairs(df: DataFrame, key: str, order: list[str], cols: list[str],
                   first_cond: Column | None = None, second_cond: Column | None = None
                   ) -> DataFrame:
    """Pairs of directly adjacent rows per key; ``prev_*`` is the first row of the pair.

    Conditions are written on the current row; ``first_cond`` is evaluated on the previous
    row through a flag column carried with it.
    """
    base = df.withColumn("_ok", first_cond if first_cond is not None else F.lit(True))
    nb = with_previous(base, key, order, cols + ["_ok"])
    cond = F.col("prev__ok").isNotNull() & F.col("prev__ok")
    if second_cond is not None:
        cond = cond & second_cond
    return nb.where(cond).drop("_ok", "prev__ok")


def positions(df: DataFrame, key: str, order: list[str], out: str = "pos") -> DataFrame:
    """Position of each row within its key in ``order`` (from 1)."""
    return global_running(df, order, [(F.lit(1).cast("bigint"), "sum", out)], partition=[key])


def running_count(df: DataFrame, key: str, order: list[str], flag: Column, out: str,
                  inclusive: bool = True) -> DataFrame:
    """Running count of rows where ``flag`` holds, per key in order."""
    res = global_running(df, order,
                         [(F.when(flag, 1).otherwise(0).cast("bigint"), "sum", out)],
                         inclusive=inclusive, partition=[key])
    return res.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))
