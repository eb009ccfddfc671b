"""Declared schemas of the input tables and a reader that applies them.

Schemas are declared rather than inferred so that batch reads and file-stream reads of the
same folder agree, and so that a malformed file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from tickwise.session import prepare


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampType(), DateType()

SCHEMAS: dict[str, StructType] = {
    # Raw quote snapshots as landed from the two exchange feed topics.
    "quote_ticks": _schema(
        ("msg_offset", L), ("feed", S), ("arrival_ts", TS), ("md_stream_id", S),
        ("security_id", S), ("symbol", S), ("trade_volume", L), ("total_value_traded", L),
        ("pre_close_px", D), ("open_price", D), ("high_price", D), ("low_price", D),
        ("trade_price", D), ("close_px", D), ("trading_phase_code", S), ("event_ms", L)),
    "listings": _schema(
        ("sec_code", S), ("source", S), ("sec_type", S), ("sec_name", S), ("business", S),
        ("sector_name", S), ("list_date", DT), ("updated_at", TS)),
    "sector_members": _schema(
        ("sector_code", S), ("sector_name", S), ("sec_code", S), ("sec_abbr", S),
        ("nego_cap", DecimalType(20, 2)), ("pre_sector_nego_cap", DecimalType(24, 2))),
    "trade_calendar": _schema(
        ("trade_date", DT), ("last_trade_date", DT), ("week_first_txdate", DT),
        ("week_last_txdate", DT), ("month_first_txdate", DT), ("month_last_txdate", DT)),
    "behavior_log": _schema(
        ("kafka_partition", I), ("kafka_offset", L), ("kafka_ts", TS), ("topic", S),
        ("payload", S)),
    "category_dim": _schema(
        ("sub_category_id", L), ("parent_category_id", L), ("updated_at", TS)),
    "account_events": _schema(
        ("event_id", L), ("account_id", L), ("kind", S), ("status", S), ("ip", S),
        ("attempts", I), ("detail", S), ("amount", D), ("ts", TS), ("seq", L)),
    "order_events": _schema(
        ("order_id", S), ("user_id", L), ("status", S), ("amount", D), ("ts", TS)),
    "goods_prices": _schema(
        ("goods_id", L), ("name", S), ("alias", S), ("price", D), ("ts", TS)),
    "goods_limits": _schema(("name", S), ("limit_price", D)),
    "rack_readings": _schema(
        ("reading_id", L), ("rack_id", L), ("kind", S), ("temperature", D), ("voltage", D),
        ("ts", TS), ("arrival_ts", TS), ("seq", L)),
    "camera_passes": _schema(
        ("pass_id", L), ("device_id", S), ("car_no", S), ("photo_at", S), ("num", I)),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its declared schema."""
    prepare(spark)
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def table_version(spark: SparkSession, folder: str, name: str) -> str:
    """A short mark of a table's exact files; it changes when a file is added or rewritten."""
    files = spark.read.format("binaryFile").load(table_path(folder, name))
    n, mark = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}_{(mark or 0) % 2 ** 64:016x}"


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files of one table as a stream with its declared schema.

    ``path`` is a folder that receives new files, or a single file, which is watched through
    its folder with a name filter (file streams read folders).
    """
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, _, file_name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder or ".")
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()
