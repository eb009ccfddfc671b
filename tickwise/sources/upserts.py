"""Stored tables with one row per key, changed by upserts.

Each upsert adds small files under its own change number and leaves all stored files alone, so a
failed or repeated write harms nothing.  A reader merges the changes: per key the row that is
latest by the table's order stays, then the one of the latest change.  Compaction writes the
merged rows once, and later reads start from there.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.session import prepare


@dataclass(frozen=True)
class UpsertTable:
    """A table below ``path``; one writer at a time, any number of readers.

    ``order`` ranks rows of one key before the change number does: with an event time there, a late
    change can't undo a newer row.  ``folders`` are key columns that split the table into
    folders, which readers that filter on them skip.  Key columns are never null.
    """

    path: str
    schema: StructType | str
    keys: tuple[str, ...]
    order: tuple[str, ...] = ()
    folders: tuple[str, ...] = ()
    file_format: str = "parquet"

    @property
    def fields(self) -> StructType:
        return StructType.fromDDL(self.schema) if isinstance(self.schema, str) else self.schema

    def upsert(self, rows: DataFrame, change: int | None = None) -> UpsertTable:
        """Store ``rows``, one per key.  A change that is repeated replaces its first attempt.

        Without a number, the change follows the last one.
        """
        if change is None:
            change = self._newest(rows.sparkSession, "changes") + 1
        self._write(rows, "changes", change)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it stands: one row per key."""
        base = self._newest(spark, "compactions")
        changes = self._stored(spark, "changes").where(F.col("change_id") > base)
        numbers = [row[0] for row in changes.select("change_id").distinct().limit(2).collect()]
        if base < 0 and len(numbers) < 2:
            return changes.select(*self.fields.names)
        if base >= 0:
            compacted = self._stored(spark, "bases").where(F.col("change_id") == base)
            changes = changes.unionByName(compacted) if numbers else compacted
            if not numbers:
                return changes.select(*self.fields.names)
        others = [name for name in self.fields.names if name not in self.keys]
        latest = F.max_by(F.struct(*others), F.struct(*self.order, "change_id"))
        return changes.groupBy(*self.keys).agg(latest.alias("row")).select(*self.keys, "row.*").select(
            *self.fields.names)

    def compact(self, spark: SparkSession) -> None:
        """Write the merged rows in one go.  Readers use them once they are complete."""
        newest = self._newest(spark, "changes")
        if newest > self._newest(spark, "compactions"):
            self._write(self.read(spark), "bases", newest)
            spark.range(1).select(F.lit(newest).cast("long").alias("change_id")).coalesce(1).write.mode(
                "append").parquet(f"{self.path}/compactions")

    def _write(self, rows: DataFrame, part: str, change: int) -> None:
        prepare(rows.sparkSession)
        (rows.select(*(F.col(field.name).cast(field.dataType).alias(field.name) for field in self.fields))
         .withColumn("change_id", F.lit(change).cast("long"))
         .hint("rebalance", *self.folders)
         .write.format(self.file_format).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("change_id", *self.folders).save(f"{self.path}/{part}"))

    def _stored(self, spark: SparkSession, part: str) -> DataFrame:
        schema = StructType([*self.fields]).add("change_id", "long")
        if not _exists(spark, f"{self.path}/{part}"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).format(self.file_format).load(f"{self.path}/{part}").select(*schema.names)

    def _newest(self, spark: SparkSession, part: str) -> int:
        """The last change number written to ``part``, or -1."""
        if not _exists(spark, f"{self.path}/{part}"):
            return -1
        numbers = (self._stored(spark, part) if part == "changes"
                   else spark.read.schema("change_id long").parquet(f"{self.path}/{part}"))
        newest = numbers.agg(F.max("change_id")).first()[0]
        return -1 if newest is None else newest


def _exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)
