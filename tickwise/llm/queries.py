"""The operators applied to whole tables: one function of (spark, folder) for each job."""

from __future__ import annotations

import os
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import (
    decontamination, importance, infilling, language_id, line_runs, main_text, near_copies, packing,
    quality_model, repeated_units, url_rules, vector_links, warc,
)
from tickwise.llm.tables import read_table
from tickwise.session import new_work_dir

PAGE_URN = "urn:page:"
# Repeated sentences in a row are a passage from this many words on.
PASSAGE_WORDS = 30
# Host, path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC records, repeated ones as revisits, and read the archives back."""
    pages = read_table(spark, folder, "pages")
    marked = warc.with_revisits(pages, "page_id", "url", "html")
    path = new_work_dir(spark, "archives")
    urn = lambda column: F.concat(F.lit(PAGE_URN), F.col(column).cast("string"))
    warc.write_archives(marked.select(
        urn("key").alias("record_id"), "target_uri", urn("refers_to").alias("refers_to"), "payload", "digest"), path)
    page = lambda column: F.substring(column, len(PAGE_URN) + 1, 20).cast("long")
    return warc.read_archives(spark, path, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the allow and block rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    judged = url_rules.judge_urls(read_table(spark, folder, "pages"), rules, "page_id", "url")
    return judged.select(F.col("id").cast("long").alias("page_id"), "host", "path", "rule", "verdict")


def removed_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The later copies of repeated line runs over all documents."""
    runs = line_runs.repeated_line_runs(read_table(spark, folder, "documents"), "doc_id", "text")
    return runs.select(F.col("doc").alias("doc_id"), "first_line", "last_line",
                       F.col("copy_of").alias("copy_of_doc_id"))


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    groups = near_copies.near_copy_groups(read_table(spark, folder, "documents"), "doc_id", "text")
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.main_texts(pages, "html", ["page_id", "url"]).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in benchmark items, and whether that is too much."""
    found = decontamination.benchmark_matches(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
        "doc_id", "text", "item_id", "text")
    n_hit = decontamination.matched_words("spans")
    return found.select(
        F.col("id").alias("doc_id"), "n_words", n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_words"), n_hit).alias("contaminated"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents cut and packed into sequences of 2048 tokens."""
    return packing.packed(read_table(spark, folder, "documents"), "doc_id", "text",
                          tokenizer_file()).withColumnRenamed("id", "doc_id")


def removed_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Later copies of sentences in repeated passages, with their places in the original text."""
    units = repeated_units.repeated_units(read_table(spark, folder, "documents"), "doc_id", "text",
                                          "sentence", min_run_words=PASSAGE_WORDS)
    return units.withColumnsRenamed({"doc": "doc_id", "first_doc": "first_doc_id"})


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train_languages(documents.filter(~held_out), "text", "lang")
    return language_id.identify_languages(documents, model, "doc_id", "text").select(
        F.col("id").alias("doc_id"), F.crc32(F.col("id").cast("string").cast("binary")) % 4 == 2,
        F.col("language").alias("lang_pred"), "score").toDF(
            "doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    documents = read_table(spark, folder, "documents")
    model = quality_model.train_quality(
        documents, read_table(spark, folder, "labels"), "doc_id", "text", "quality")
    return quality_model.judge_quality(documents, model, "doc_id", "text").withColumnRenamed(
        "id", "doc_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-copy group of every embedding; the first of each group is kept."""
    groups = vector_links.vector_groups(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                         (F.col("id") == F.col("component")).alias("kept"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A twentieth of the longer documents, drawn towards the language of the benchmark texts."""
    return importance.importance_sample(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"),
        "doc_id", "text", "text").withColumnRenamed("id", "doc_id")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut for filling in the middle, with digests of the output and of the text rebuilt from it."""
    cut = infilling.fill_in_middle(read_table(spark, folder, "documents"), "doc_id", "text")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        F.col("id").alias("doc_id"), F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(infilling.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def tokenizer_file(folder: str | None = None) -> str:
    """The content of the word tokenizer's file in ``folder`` (default: TOKENIZER_DIR)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text("utf-8")
