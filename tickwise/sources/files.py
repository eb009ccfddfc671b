"""Text file sources and sinks: numbered lines, tokens, and exchange snapshot files.

Line numbers come from the file layout itself: a text scan keeps each split's lines in file
order, so ordering by (file name, split start, row position inside the task) reproduces the
order of lines in every file.  The numbering is then range-blocked like any global order,
and no file is funnelled through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators.ranking import global_row_number

QUOTE_FILE_FIELDS = ["md_stream_id", "security_id", "symbol", "trade_volume",
                     "total_value_traded", "pre_close_px", "open_price", "high_price",
                     "low_price", "trade_price", "close_px"]
_LONGS = {"trade_volume", "total_value_traded"}
_DOUBLES = {"pre_close_px", "open_price", "high_price", "low_price", "trade_price", "close_px"}


def numbered_lines(spark: SparkSession, path: str, per_file: bool = False) -> DataFrame:
    """Lines of the text files under ``path`` as (file_name, line_no, line).

    ``line_no`` counts from 1 across all files in name order, or within each file.
    """
    raw = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"))
    order = [F.col("_split"), F.col("_row")]
    if per_file:
        numbered = global_row_number(raw, order, out="line_no", partition=["file_name"])
    else:
        numbered = global_row_number(raw, [F.col("file_name")] + order, out="line_no")
    return numbered.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line")


def space_tokens(line: Column) -> Column:
    """Tokens of a line split on the single space character, empty tokens dropped."""
    return F.filter(F.split(line, " "), lambda t: t != "")


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: (line_no, pos, token), pos counting from 1."""
    exploded = lines.select("line_no", F.posexplode(space_tokens(F.col("line"))).alias("p", "token"))
    return exploded.select("line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def write_ordered_lines(df: DataFrame, text: str, order: list[str], path: str) -> None:
    """Write ``text`` one value per line; part files follow ``order`` by their names."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    (df.repartitionByRange(n, *order).sortWithinPartitions(*order).select(text)
     .write.mode("overwrite").text(path))


def read_quote_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse pipe-delimited exchange snapshot files: (rows, quarantined lines).

    Line 1 of a file is a header; a file whose header field 8 (zero-based), trimmed, starts
    with ``E`` belongs to a closed market and yields nothing.  Data lines are numbered from
    1 per file; fields are trimmed and empty or unparseable numbers become null.  Lines with
    fewer than 11 fields are quarantined.
    """
    lines = numbered_lines(spark, path, per_file=True)
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.trim(F.get(F.split(F.col("line"), r"\|", -1), F.lit(8))).alias("_state"))
    open_files = headers.where(~F.coalesce(F.col("_state").startswith("E"), F.lit(False)))
    data = lines.where(F.col("line_no") > 1).join(open_files.select("file_name"), "file_name")
    return _quote_fields(data.withColumn("line_no", F.col("line_no") - 1))


def quote_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Data lines (file_name, line_no, line) of open-market files as they arrive below ``path``.

    Every file is read as a whole with its own header, so files suit a snapshot's size, not a day's.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    text = F.regexp_replace("value", r"(\r\n|\r|\n)\z", "")
    lines = reader.text(path, wholetext=True).select(F.col("_metadata.file_name").alias("file_name"),
                                     F.split(text, r"\r\n|\r|\n", -1).alias("lines"))
    state = F.trim(F.get(F.split(F.col("lines")[0], r"\|", -1), F.lit(8)))
    return lines.where(~F.coalesce(state.startswith("E"), F.lit(False))).select(
        "file_name", F.posexplode("lines").alias("line_no", "line")).where("line_no > 0")


def load_new_quote_files(spark: SparkSession, path: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the files that arrived below ``path`` since the last call into the table below ``folder``.

    Gives the whole table and the quarantined lines, like :func:`read_quote_files`.
    """
    query = (quote_file_stream(spark, path).writeStream.format("parquet").option("path", f"{folder}/lines")
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return _quote_fields(spark.read.schema("file_name string, line_no int, line string").parquet(f"{folder}/lines"))


def _quote_fields(data: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed fields of data lines, and the lines with too few of them."""
    data = data.withColumn("_f", F.split(F.col("line"), r"\|", -1))
    short = data.where(F.size("_f") < len(QUOTE_FILE_FIELDS)).select("file_name", "line_no",
                                                                       "line")
    full = data.where(F.size("_f") >= len(QUOTE_FILE_FIELDS))
    cols = []
    for i, name in enumerate(QUOTE_FILE_FIELDS):
        value = F.trim(F.col("_f")[i])
        if name in _LONGS:
            value = value.try_cast("bigint")
        elif name in _DOUBLES:
            value = value.try_cast("double")
        else:
            value = F.when(value != "", value)
        cols.append(value.alias(name))
    rows = full.select("file_name", F.col("line_no").cast("int").alias("line_no"), *cols)
    return rows, short
