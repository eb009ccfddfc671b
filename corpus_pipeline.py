"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, tables folder) and works on all that the one before kept.
All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import decontamination, line_runs, near_copies, packing, quality_model
from tickwise.llm.queries import tokenizer_file
from tickwise.llm.tables import read_table, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or the classifier."""
    model = quality_model.train_quality(
        docs, read_table(spark, sf_dir, "labels"), "doc_id", "text", "quality")
    judged = quality_model.judge_quality(_rows(docs), model, "rest", "text", keep_text=True)
    return _documents(judged.filter("kept"), docs)


def drop_repeated_runs(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of line runs out of the texts; documents left without text go."""
    runs = written(line_runs.repeated_line_runs(docs, "doc_id", "text"))
    cut = line_runs.without_runs(docs, runs, "doc_id", "text").filter("text is null or text != ''")
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-copy group."""
    return near_copies.one_of_each(docs, "doc_id", "text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = decontamination.benchmark_matches(
        _rows(docs), read_table(spark, sf_dir, "benchmark"), "rest", "text", "item_id", "text",
        keep_text=True)
    return _documents(found.filter(~decontamination.is_contaminated(
        F.col("n_words"), decontamination.matched_words("spans"))), docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut and pack the documents into sequences of 2048 tokens."""
    return packing.packed(docs, "doc_id", "text", tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_runs),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents table, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs


def _rows(docs: DataFrame) -> DataFrame:
    """Each document's text, with its other columns together in one."""
    return docs.select(F.struct(*(name for name in docs.columns if name != "text")).alias("rest"), "text")


def _documents(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` back from ``rows``, whose column id holds all but the text."""
    return rows.select(*("text" if name == "text" else F.col("id").getField(name).alias(name)
                         for name in docs.columns))
