"""User-supplied folds over ordered rows, spread over many tasks per key.

A fold summarises consecutive rows in a small state, and merges the states of neighbouring stretches.
Each key's rows are cut into blocks of their order (:func:`~tickwise.operators.ranking.fixed_blocks`),
every block is summarised where it lies, and only the states, one or a few per block, meet in
one task per key.  A key with most of the rows thus uses as many tasks as it has blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tickwise.operators.ranking import fixed_blocks


class Fold(Protocol):
    """A fold whose merge is associative; stretches are never empty and arrive in order."""

    def add(self, rows: pd.DataFrame) -> Any:
        """The state of consecutive rows."""

    def merge(self, earlier: Any, later: Any) -> Any:
        """The state of two neighbouring stretches together."""

    def finish(self, state: Any) -> tuple:
        """The output row of a key (for :func:`fold_rows`)."""

    def running(self, before: Any | None, rows: pd.DataFrame) -> list:
        """The value after each row, ``before`` being the state of all earlier ones (:func:`running_fold`)."""


def fold_rows(df: DataFrame, keys: list[str], order: list[str], fold: Fold, schema: str) -> DataFrame:
    """One row per key: the key columns and the columns of ``schema`` from ``fold.finish``.

    Keys and the first order column are never null.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total, out = None, None, []
        for key, states in _stretches(batches, keys):
            for state in map(pickle.loads, states["_state"]):
                if key == current:
                    total = fold.merge(total, state)
                    continue
                if current is not None:
                    out.append((*current, *fold.finish(total)))
                current, total = key, state
        if current is not None:
            out.append((*current, *fold.finish(total)))
        yield pd.DataFrame(out, columns=[*keys, *names])

    states = _block_states(fixed_blocks(df, order[0]), keys, order, fold)
    return states.repartition(*keys).sortWithinPartitions(*keys, "_blk", "_piece").mapInPandas(
        merge, f"{_ddl(df, keys)}, {schema}")


def running_fold(df: DataFrame, keys: list[str], order: list[str], fold: Fold, out: str) -> DataFrame:
    """``df`` with the double ``out``: the fold's value after each row, in order.

    Two levels: the states of all earlier blocks are merged per key and handed to each block as its
    first row, and the blocks then run side by side.
    """
    blocks, columns = fixed_blocks(df, order[0]), df.columns

    def carry(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None
        for key, states in _stretches(batches, keys):
            if key != current:
                current, total = key, None
            before = []
            for state in map(pickle.loads, states["_state"]):
                before.append(None if total is None else pickle.dumps(total))
                total = state if total is None else fold.merge(total, state)
            # Of a block in several pieces, the state before the first one counts.
            yield states.assign(_state=before)[states["_piece"] == 0]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for _, rows in _stretches(batches, [*keys, "_blk"]):
            if rows["_first"].iloc[0]:
                state = rows["_state"].iloc[0]
                before, rows = None if state is None else pickle.loads(state), rows.iloc[1:]
            if len(rows):
                yield rows[columns].assign(**{out: fold.running(before, rows)})
                state = fold.add(rows)
                before = state if before is None else fold.merge(before, state)

    states = _block_states(blocks, keys, order, fold)
    carried = states.repartition(*keys).sortWithinPartitions(*keys, "_blk", "_piece").mapInPandas(carry, states.schema)
    # Zeros instead of nulls keep whole numbers whole in pandas.
    others = [F.lit(0 if isinstance(field.dataType, IntegralType) else None).cast(field.dataType).alias(field.name)
              for field in df.schema if field.name not in keys]
    firsts = carried.select(*keys, "_blk", "_state", F.lit(True).alias("_first"), *others)
    both = blocks.select("*", F.lit(False).alias("_first"), F.lit(None).cast("binary").alias("_state")).unionByName(firsts)
    return both.repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", F.desc("_first"), *order).mapInPandas(
        run, f"{_ddl(df, columns)}, {out} double")


def _block_states(blocks: DataFrame, keys: list[str], order: list[str], fold: Fold) -> DataFrame:
    """The state of each key and block, in pieces where a block spans several batches."""
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, piece, out = None, 0, []
        for block, rows in _stretches(batches, [*keys, "_blk"]):
            piece = piece + 1 if block == last else 0
            last = block
            out.append((*block, piece, pickle.dumps(fold.add(rows))))
        yield pd.DataFrame(out, columns=[*keys, "_blk", "_piece", "_state"])

    return blocks.repartition(*keys, "_blk").sortWithinPartitions(*keys, "_blk", *order).mapInPandas(
        summarise, f"{_ddl(blocks, [*keys, '_blk'])}, _piece int, _state binary")


def _stretches(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Consecutive rows of sorted batches that share their keys, with these keys."""
    for frame in batches:
        if frame.empty:
            continue
        changes = np.zeros(len(frame), bool)
        changes[0] = True
        for key in keys:
            values = frame[key].to_numpy()
            changes[1:] |= values[1:] != values[:-1]
        starts = np.flatnonzero(changes)
        for start, stop in zip(starts, [*starts[1:], len(frame)]):
            yield tuple(frame[key].iloc[start] for key in keys), frame.iloc[start:stop]


def _ddl(df: DataFrame, columns: list[str]) -> str:
    return ", ".join(f"{name} {df.schema[name].dataType.simpleString()}" for name in columns)
