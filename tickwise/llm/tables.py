"""Table reads, written intermediate results and Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tickwise.session import new_work_dir

# Rows of small results are gathered up to this many bytes of text before they leave a task.
OUTPUT_BYTES = 8 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(frame: DataFrame) -> DataFrame:
    """``frame`` as a table in the shared work folder, so later plans start from files.

    This cuts the lineage, survives lost executors, and lets Spark choose broadcasts from
    the table's true size and split skewed keys of later joins.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, "llm")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def utf8(column: pa.Array) -> Iterator[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, few of them in memory at a time."""
    for at in range(0, len(column), 200):
        yield from column.slice(at, 200).cast(pa.binary()).to_pylist()


def record_batch(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``schema`` from lists or arrays by column name."""
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[field.name], type=field.type) for field in schema], schema=schema)


def row_batches(rows: Iterator[tuple], schema: pa.Schema, size=None,
                most_rows: int = 20_000) -> Iterator[pa.RecordBatch]:
    """Group row tuples into record batches; ``size`` gives the bytes that a row weighs."""
    pending, weight = [], 0
    for row in rows:
        pending.append(row)
        weight += size(row) if size else 0
        if len(pending) >= most_rows or weight >= OUTPUT_BYTES:
            yield record_batch(dict(zip(schema.names, zip(*pending))), schema)
            pending, weight = [], 0
    if pending:
        yield record_batch(dict(zip(schema.names, zip(*pending))), schema)
