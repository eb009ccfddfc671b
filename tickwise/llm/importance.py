"""A sample of documents drawn towards a target distribution by importance weights.

Features are hashed into buckets.  A bucket that is more common in the target texts than in
the documents gains weight, and each document's weight is the sum over its features, read
from one array of gains.  Gumbel noise makes the highest scores a weighted draw without
replacement.  The lowest drawn score is found by quickselect over the stored scores: rows
are only counted against random pivots, and the winners alone are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.tables import utf8, written
from tickwise.operators.ranking import global_row_number

# Words are runs of ASCII letters and digits and of all characters from U+0080 on.
FOLD = bytes(i if i >= 0x80 or chr(i).isalnum() else 0x20 for i in range(256)).lower()
PIECE_BYTES = 1 << 20
PIVOTS = 8


def importance_sample(documents: DataFrame, targets: DataFrame, id_column: str, text_column: str,
                      target_text_column: str, percent: int = 5, min_words: int = 20,
                      run_words: int = 3, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Columns id, n_features, weight, score and rank for every row of ``documents``.

    Features are all runs of 1 to ``run_words`` words, in lower case (A-Z).  Of the rows with
    ``min_words`` words or more, ``percent`` in a hundred are drawn: those with the highest
    scores, ties to the smaller id.  ``rank`` counts them from 1 and is null elsewhere.  A null
    text has no words.  Rows that share an id share their noise; equal rows are ranked one after
    the other, in any order.
    """
    gains = _gains(_bucket_counts(documents, text_column, run_words, buckets),
                   _bucket_counts(targets, target_text_column, run_words, buckets))
    scored = written(_weights(documents, id_column, text_column, run_words, gains).select(
        "*", (F.col("weight") + _noise(F.col("id"), seed)).alias("score")))
    eligible = F.col("n_words") >= min_words
    drawn = scored.filter(eligible).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    rank = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, rank)
    key = F.struct((-F.col("score")).alias("score"), F.col("id"))
    wins = eligible & (key <= _smallest(scored.filter(eligible).select(key.alias("key")), drawn))
    winners = global_row_number(scored.filter(wins).select(*columns), [F.desc("score"), F.asc("id")])
    return winners.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.filter(~wins).select(*columns, rank))


def _smallest(keys: DataFrame, k: int) -> Column:
    """The ``k``-th smallest value of the struct column ``key``, as a literal.

    Each round draws pivots from the rows between the bounds, counts the rows below and equal to
    each, and moves the bounds to the pivots around place ``k``.
    """
    kinds = [field.dataType for field in keys.schema["key"].dataType]
    key, inside, skipped, drawn = F.col("key"), keys, 0, 0
    while True:
        picks = inside.agg(*(F.min_by("key", F.xxhash64("key", F.lit(drawn + i))).alias(f"p{i}")
                             for i in range(PIVOTS))).first()
        drawn += PIVOTS
        pivots = [F.struct(*(F.lit(value).cast(kind).alias(name) for (name, value), kind in zip(
            pick.asDict().items(), kinds))) for pick in set(picks)]
        counts = inside.agg(*(count.alias(f"{name}{i}") for i, pivot in enumerate(pivots) for name, count in (
            ("below", F.count_if(key < pivot)), ("equal", F.count_if(key == pivot))))).first()
        place = k - skipped
        low = high = None
        for i, pivot in enumerate(pivots):
            below, through = counts[f"below{i}"], counts[f"below{i}"] + counts[f"equal{i}"]
            if below < place <= through:
                return pivot
            if through < place and (low is None or through > low[0]):
                low = through, pivot
            if below >= place and (high is None or below < high[0]):
                high = below, pivot
        if low:
            skipped += low[0]
            inside = inside.filter(key > low[1])
        if high:
            inside = inside.filter(key < high[1])


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, drawn from ``seed`` and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def _bucket_counts(texts: DataFrame, text_column: str, run_words: int, buckets: int) -> np.ndarray:
    """How often each bucket occurs in all ``texts``; one row per bucket reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in utf8(batch.column(0)):
                for runs in _features(text or b"", run_words):
                    found += np.bincount(runs % buckets, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(found)], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(
            F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def _gains(found: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target."""
    size, total, aim = len(found), int(found.sum()), int(wanted.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (total + size) / ((s + 1) * (aim + size))))
                     for s, t in zip(found.tolist(), wanted.tolist())], np.int64)


def _weights(documents: DataFrame, id_column: str, text_column: str, run_words: int,
             gains: np.ndarray) -> DataFrame:
    """Columns id, n_words, n_features and weight of every row."""
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in enumerate(utf8(batch.column(1))):
                for size, runs in enumerate(_features(text or b"", run_words)):
                    sums[row] += (len(runs) * (size % run_words == 0), len(runs), gains[runs % len(gains)].sum())
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums.T)],
                                             names=["id", "n_words", "n_features", "weight"])

    return rows.mapInArrow(weigh, StructType([rows.schema["id"]]).add("n_words", "long").add(
        "n_features", "long").add("weight", "long"))


def _features(text: bytes, run_words: int) -> Iterator[np.ndarray]:
    """CRC-32 of all runs of 1, 2, ... ``run_words`` words, a piece of the text at a time.

    A run's checksum continues that of the run one word shorter, also from piece to piece.
    """
    carried: list[list[int]] = [[] for _ in range(run_words)]
    at = 0
    while at < len(text):
        stop = text.find(b" ", at + PIECE_BYTES)
        stop = stop if stop > 0 else len(text)
        words = text[at:stop].translate(FOLD).split()
        at = stop
        if not words:
            continue
        runs = list(map(crc32, words))
        spaced = [b" " + word for word in words]
        yield np.array(runs, np.int64)
        for size in range(1, run_words):
            shorter = carried[size] + runs[:-1]
            carried[size] = runs[-1:]
            runs = list(map(crc32, spaced[len(spaced) - len(shorter):], shorter))
            yield np.array(runs, np.int64)
