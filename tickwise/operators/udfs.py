"""User-defined logic where column expressions cannot state it.

Each form keeps Python off the per-row path: scalar functions run on Arrow batches with a
one-time setup per task, table functions expand rows in a lateral join, aggregate functions
receive a group's column as one pandas Series, and window functions receive one window's
rows as one pandas DataFrame.  Grouped forms group by (key, window), so a group is bounded
by one key's rows in one window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tickwise.functions.scalars import window_start


def map_with_setup(df: DataFrame, out: str, inputs: list[str], setup: Callable[[], object],
                   fn: Callable[[object, pd.DataFrame], pd.Series],
                   return_type: str) -> DataFrame:
    """Add ``out`` = ``fn(resource, batch)`` where ``resource = setup()`` once per task."""
    @pandas_udf(return_type)
    def apply(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        resource = setup()
        for cols in batches:
            cols = cols if isinstance(cols, tuple) else (cols,)
            yield fn(resource, pd.DataFrame(dict(zip(inputs, cols))))

    return df.withColumn(out, apply(*[F.col(c) for c in inputs]))


def flat_map_udtf(df: DataFrame, fn, out_schema: str, inputs: list[str],
                  keep: list[str]) -> DataFrame:
    """Zero or more output rows per input row from a Python table function (lateral join)."""
    table_fn = F.udtf(fn, returnType=out_schema)
    df.sparkSession.udtf.register(fn.__name__, table_fn)
    view = f"_udtf_input_{fn.__name__}"
    df.createOrReplaceTempView(view)
    args = ", ".join(inputs)
    cols = ", ".join(keep)
    return df.sparkSession.sql(
        f"SELECT {cols}, t.* FROM {view}, LATERAL {fn.__name__}({args}) t")


def window_udaf(df: DataFrame, keys: list[str], ts: str, size_seconds: float, value: str,
                fn: Callable[[pd.Series], float], out: str) -> DataFrame:
    """A user aggregate over each (keys, window): ``fn`` maps the group's values to one."""
    @pandas_udf("double")
    def agg(values: pd.Series) -> float:
        return float(fn(values))

    windowed = df.withColumn("window_start", window_start(ts, size_seconds))
    return windowed.groupBy(*keys, "window_start").agg(agg(F.col(value)).alias(out))


def window_apply(df: DataFrame, keys: list[str], ts: str, size_seconds: float,
                 fn: Callable[[pd.DataFrame], pd.DataFrame | dict], schema: str) -> DataFrame:
    """A user function over each window's key, bounds and rows (one pandas frame each).

    ``fn`` returns a frame of output rows, or a dict for a single output row (cheaper when
    a window yields one summary row).

    Rows are hash-partitioned by (keys, window) and sorted, so each group is contiguous in
    its partition; Arrow batches stream through once and ``fn`` runs on every group as soon
    as it is complete.  At most one group is held across a batch boundary, and there is no
    per-group round trip between Spark and Python.
    """
    group = [*keys, "window_start"]
    windowed = df.withColumn("window_start", window_start(ts, size_seconds))
    laid_out = windowed.repartition(*group).sortWithinPartitions(*group)

    def apply_all(frame: pd.DataFrame) -> pd.DataFrame:
        frames, records = [], []
        for _, rows in frame.groupby(group, sort=False):
            out = fn(rows.reset_index(drop=True))
            (records if isinstance(out, dict) else frames).append(out)
        if records:
            frames.append(pd.DataFrame.from_records(records))
        return pd.concat(frames, ignore_index=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for batch in batches:
            frame = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if frame.empty:
                continue
            last = frame.iloc[-1]
            open_group = (frame[group] == last[group]).all(axis=1)
            carry = frame[open_group]
            done = frame[~open_group]
            if len(done):
                yield apply_all(done)
        if carry is not None and len(carry):
            yield apply_all(carry)

    return laid_out.mapInPandas(run, schema)
