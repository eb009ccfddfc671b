"""Benchmark passages in training documents, found with suffix arrays over the documents.

A shard of documents becomes one sequence of word numbers, in which every position starts a
suffix.  Sorted by their first words the suffixes form the shard's suffix array; every suffix
of a benchmark text is looked up there by binary search, which gives all places of its first
``window`` words at once.  Places that follow each other join into the longest verbatim match.

Only suffixes that can match take part: all words of the window must be benchmark words, and
its first and last pair of words must be neighbours in some benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import utf8

# Bytes that are part of words: digits, letters (A-Z lowered) and all beyond ASCII.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
    for b in range(256))
SHARD_WORDS = 2_000_000
PAIR_SLOTS = 1 << 20


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, id_column: str,
                      text_column: str, item_column: str, item_text_column: str,
                      window: int = 13, block_words: int = 5_000_000,
                      keep_text: bool = False) -> DataFrame:
    """Columns id, n_words, spans and items for every row of ``documents``.

    Words are runs of digits, letters (A-Z lowered) and characters beyond ASCII.  A document
    matches an item where it holds ``window`` consecutive words of it, or the whole item if
    that is shorter.  ``spans`` lists the longest matches as first word and number of words,
    ``items`` the matched items' ids as sorted texts.  Items without words or id are ignored,
    as texts have no words when null.  Equal items and repeated ids count once.

    The benchmark goes to the tasks in blocks of ``block_words`` words, one pass over the
    documents each; the documents are never shuffled.  ``keep_text`` adds the text as a column.
    """
    result = documents.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast("array<struct<first:long,words:long>>").alias("spans"),
        F.array().cast("array<string>").alias("items"))
    schema = result.schema
    items = benchmark.select(F.col(item_column).cast("string"), F.col(item_text_column)).filter(
        F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull())
    searched = False
    for block in _blocks(items.toLocalIterator(), block_words):
        shared = documents.sparkSession.sparkContext.broadcast(_Needles(block, window))
        result, searched = result.mapInArrow(_search(shared), schema), True
    if not searched:
        shared = documents.sparkSession.sparkContext.broadcast(_Needles([], window))
        result = result.mapInArrow(_search(shared), schema)
    return result if keep_text else result.drop("text")


def matched_words(spans: str) -> Column:
    """The number of words that the matches in column ``spans`` cover."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["words"])


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = 20) -> Column:
    """Whether benchmark text makes up at least one word in ``one_in``."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)


def words(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _blocks(items: Iterator, most: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, held = [], 0
    for item, text in items:
        found = words(text.encode())
        if found:
            block.append((item, found))
            held += len(found)
        if held >= most:
            yield block
            block, held = [], 0
    if block:
        yield block


class _Needles:
    """The distinct windows of a block of benchmark texts, by their number of words."""

    def __init__(self, block: list[tuple[str, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.pairs = np.zeros(PAIR_SLOTS, bool)
        owners: dict[int, dict[bytes, set[str]]] = {}
        for item, text in block:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in text], ">i4")
            self.pairs[_pair_slots(ids)] = True
            size = min(window, len(text))
            packed = ids.tobytes()
            for at in range(len(text) - size + 1):
                owners.setdefault(size, {}).setdefault(packed[4 * at:4 * (at + size)], set()).add(item)
        self.windows = {
            size: (np.array(sorted(found), f"S{4 * size}"), [sorted(found[w]) for w in sorted(found)])
            for size, found in owners.items()}

    def search(self, ids: np.ndarray, ends: np.ndarray):
        """Places, lengths and owners of the windows in a shard whose documents end at ``ends``."""
        known = ids > 0
        stops = np.append(np.flatnonzero(~known), len(ids))
        # Words from each position up to the next unknown word or the document's end.
        room = stops[np.searchsorted(stops, np.arange(len(ids)))]
        room = np.minimum(room, np.repeat(ends, np.diff(ends, prepend=0))) - np.arange(len(ids))
        linked = np.append(self.pairs[_pair_slots(ids)], False)[:len(ids)]
        for size, (needles, owners) in self.windows.items():
            suffixes = np.flatnonzero(room >= size)
            if size > 1:
                suffixes = suffixes[linked[suffixes]]
                suffixes = suffixes[linked[suffixes + size - 2]]
            if not len(suffixes):
                continue
            heads = np.ascontiguousarray(ids[suffixes[:, None] + np.arange(size)].astype(">i4"))
            heads = heads.view(f"S{4 * size}").ravel()
            order = np.argsort(heads, kind="stable")
            array, heads = suffixes[order], heads[order]
            low = np.searchsorted(heads, needles, "left")
            high = np.searchsorted(heads, needles, "right")
            for needle in np.flatnonzero(high > low):
                yield array[low[needle]:high[needle]], size, owners[needle]


def _pair_slots(ids: np.ndarray) -> np.ndarray:
    ids = ids.astype(np.int64)
    return (ids[:-1] * 1_000_003 + ids[1:]) % PAIR_SLOTS


def _search(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needles = shared.value
        for batch in batches:
            at = 0
            while at < len(batch):
                numbers, counts, first = [], [], at
                while at < len(batch) and sum(counts) < SHARD_WORDS:
                    found = words(next(utf8(batch.column(1).slice(at, 1))))
                    counts.append(len(found))
                    numbers.append(np.fromiter(
                        map(needles.numbers.get, found, repeat(0)), np.int32, len(found)))
                    at += 1
                yield _matched(batch.slice(first, at - first), np.concatenate(numbers),
                               np.array(counts), needles)

    return search


def _matched(batch: pa.RecordBatch, ids: np.ndarray, counts: np.ndarray,
             needles: _Needles) -> pa.RecordBatch:
    ends = np.cumsum(counts)
    change = np.zeros(len(ids) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for places, size, owners in needles.search(ids, ends):
        np.add.at(change, places, 1)
        np.add.at(change, places + size, -1)
        for doc in np.unique(np.searchsorted(ends, places, "right")).tolist():
            items.setdefault(doc, set()).update(owners)
    spans, owned = batch.column(3).to_pylist(), batch.column(4).to_pylist()
    covered = np.cumsum(change)[:-1] > 0
    for doc, found in items.items():
        first = int(ends[doc] - counts[doc])
        hit = covered[first:ends[doc]].copy()
        for span in spans[doc]:
            hit[span["first"]:span["first"] + span["words"]] = True
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
        spans[doc] = [{"first": a, "words": b - a}
                      for a, b in zip(edge[::2].tolist(), edge[1::2].tolist())]
        owned[doc] = sorted(found.union(owned[doc]))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array(counts, pa.int64()),
         pa.array(spans, batch.schema.field(3).type), pa.array(owned, batch.schema.field(4).type)],
        names=batch.schema.names)
