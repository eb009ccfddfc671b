"""Repeated lines, sentences or paragraphs, found by hashing each one.

Every unit of a text is normalised and digested.  The digests are grouped over all documents,
the earliest occurrence stays, and the others are reported with their places in the original
text, which itself never moves.  Short units recur by chance, so a repeated unit can be required
to stand among repeated neighbours that hold enough words together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickwise.llm.tables import record_batch, written

# What separates the units of a text.
SEPARATORS = {
    "line": re.compile(r"\n"),
    "sentence": re.compile(r"(?<=[.!?])\s+|(?<=[。！？])\s*|\n"),
    "paragraph": re.compile(r"\n[^\S\n]*\n\s*"),
}
# Thai to Khmer, kana and Han characters: written without spaces, about two to a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff]")
UNITS_AT_ONCE = 50_000


def repeated_units(documents: DataFrame, id_column: str, text_column: str, unit: str = "line",
                   min_words: int = 1, min_run_words: int = 0) -> DataFrame:
    """One row per unit to remove: doc, start, stop, n_words and first_doc.

    ``start`` and ``stop`` are code points of the original text, ``first_doc`` is the document
    that keeps the unit: the smallest (id, start) stays, within one document as well.  Units
    compare in lower case with white space collapsed; those with fewer than ``min_words`` words
    are left alone, and so are runs of neighbouring repeated units with fewer than
    ``min_run_words`` together.  In scripts without spaces, two characters count as a word.  Null
    and empty texts have no units.  Of rows that repeat an id and a place, all stay if that place
    is the earliest.
    """
    separator = SEPARATORS[unit]
    rows = documents.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).filter(
        "text is not null").select("doc", "text", F.monotonically_increasing_id().alias("row"))
    kind = rows.schema["doc"].dataType
    schema = pa.schema([("doc", to_arrow_type(kind)), ("row", pa.int64()), ("place", pa.int64()), ("start", pa.int64()),
                        ("stop", pa.int64()), ("n_words", pa.int64()), ("high", pa.int64()), ("low", pa.int64())])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, digests = [], []

        def out() -> pa.RecordBatch:
            halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64)
            columns = dict(zip(schema.names, zip(*places))) if places else dict.fromkeys(schema.names, [])
            return record_batch(columns | {"high": halves[::2], "low": halves[1::2]}, schema)

        for batch in batches:
            for doc, text, row in zip(*(column.to_pylist() for column in batch.columns)):
                place = 0
                for start, stop in _places(text, separator):
                    part = text[start:stop].lower()
                    words = part.split()
                    place += bool(words)
                    n_words = len(words) + (0 if part.isascii() else len(UNSPACED.findall(part)) // 2)
                    if n_words >= max(1, min_words):
                        places.append((doc, row, place, start, stop, n_words))
                        digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                if len(places) >= UNITS_AT_ONCE:
                    yield out()
                    places, digests = [], []
        yield out()

    units = written(rows.mapInArrow(digest, f"doc {kind.simpleString()}, row long, place long, start long, "
                                            "stop long, n_words long, high long, low long"))
    firsts = written(units.groupBy("high", "low").agg(
        F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).filter("n > 1")
        .select(F.col("high").alias("h"), F.col("low").alias("l"), "first"))
    found = units.join(firsts, (F.col("high") == F.col("h")) & (F.col("low") == F.col("l"))).filter(
        ~F.struct("doc", "start").eqNullSafe(F.col("first")))
    if min_run_words:
        run = F.col("place") - F.row_number().over(Window.partitionBy("row").orderBy("place"))
        found = found.withColumn("run", run).withColumn(
            "run_words", F.sum("n_words").over(Window.partitionBy("row", "run"))).filter(
                F.col("run_words") >= min_run_words)
    return found.select("doc", "start", "stop", "n_words", F.col("first.doc").alias("first_doc"))


def without_units(text: str, places: list[tuple[int, int]]) -> str:
    """``text`` without the units at ``places``, each with the white space behind it."""
    kept, at = [], 0
    for start, stop in sorted(places):
        kept.append(text[at:start])
        at = stop
        while at < len(text) and text[at].isspace():
            at += 1
    return "".join([*kept, text[at:]])


def _places(text: str, separator: re.Pattern) -> Iterator[tuple[int, int]]:
    start = 0
    for gap in separator.finditer(text):
        yield start, gap.start()
        start = gap.end()
    yield start, len(text)
