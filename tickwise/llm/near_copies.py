"""Near-duplicate documents by SimHash and a Gray-order hierarchical index.

Fingerprints within ``max_bits`` differing bits agree on at least one of ``max_bits + 1``
groups of bits, so the top nodes of the index are these masked patterns, and only fingerprints
below one top node are compared.  There, sorted by Gray rank, codes with equal leading bits
lie together; each further level factors such shared bits into one node.  Two nodes are
compared once for all codes below them, their differences add up from level to level, and
pairs of whole groups are dropped when the sum exceeds the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwise.llm.components import components
from tickwise.llm.tables import utf8, written

SEED = 42
# Leading bits that the nodes of each level share; the last level holds the codes.
LEVELS = (12, 24, 40, 64)
# Node pairs compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 21
SHINGLES_AT_ONCE = 1 << 16


def fingerprints(documents: DataFrame, id_column: str, text_column: str,
                 shingle_words: int = 4) -> DataFrame:
    """Columns id and fingerprint (a signed 64-bit number) for every row.

    Words are what white space (ASCII) separates, with A-Z lowered.  A bit is set where more
    than half the shingle hashes set it; repeats of a shingle count.  A text with fewer words
    than a shingle is one shingle; a null text or one without words has fingerprint zero.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [_fingerprint(text or b"", shingle_words) for text in utf8(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(codes, np.uint64).view(np.int64))],
                names=["id", "fingerprint"])

    return rows.mapInArrow(fingerprint, StructType([rows.schema["id"]]).add("fingerprint", "long"))


def near_copy_groups(documents: DataFrame, id_column: str, text_column: str,
                     shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Columns id, fingerprint and component: the smallest id that links of up to
    ``max_bits`` differing bits reach, the document itself included.

    Documents with equal fingerprints are in one component; those without words share
    fingerprint zero and link like any other.  Each distinct fingerprint enters the index
    once, however many documents share it.  Rows with a null id keep their group, whose
    component is its smallest id that isn't null.
    """
    marked = written(fingerprints(documents, id_column, text_column, shingle_words))
    codes = written(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")))
    roots = components(linked_codes(codes, max_bits))
    rooted = codes.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("code"), "first_id",
        F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component"))
    grouped = written(rooted.join(smallest, "root").select("code", "component"))
    return marked.join(grouped, F.col("fingerprint") == F.col("code"), "left").select(
        "id", "fingerprint", "component")


def one_of_each(documents: DataFrame, id_column: str, text_column: str, shingle_words: int = 4,
                max_bits: int = 4) -> DataFrame:
    """``documents`` with one row left of each near-copy group: the one with the smallest id.

    Rows that share an id are told apart by the hash of their text, and equal rows are one
    document.  A row without an id sorts before the others.
    """
    version = F.xxhash64(text_column)
    groups = near_copy_groups(
        documents.select(F.struct(F.col(id_column).alias("doc"), version.alias("version")).alias("key"),
                         F.col(text_column).alias("text")), "key", "text", shingle_words, max_bits)
    counted = written(groups.groupBy("id").agg(
        F.first("component").alias("component"), F.count("*").alias("n")).filter(
            "n > 1 or id != component").select("id.doc", "id.version", (
                F.col("id") != F.col("component")).alias("is_copy")))

    def among(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, rows[id_column].eqNullSafe(keys["doc"])
                         & (F.xxhash64(rows[text_column]) == keys["version"]), how)

    kept = among(documents, counted.filter("is_copy"), "left_anti")
    repeated = counted.filter("not is_copy")
    if repeated.isEmpty():
        return kept
    return among(kept, repeated, "left_anti").unionByName(
        among(kept, repeated, "left_semi").dropDuplicates([id_column, text_column]))


def linked_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    Below each top node every code of a connected group links to one code of the group, so
    the links grow with the codes and not with the pairs.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int).tolist()
    tops = F.array(*(F.struct(F.lit(i).alias("mask"), F.shiftrightunsigned(
        F.shiftleft("fingerprint", 64 - high), 64 - high + low).alias("pattern"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))))
    dealt = codes.select(F.explode(tops).alias("top"), "fingerprint").select(
        (F.col("top.mask") * F.lit(1 << 58) + F.col("top.pattern")).alias("top"), "fingerprint")
    partitions = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for top, code in _whole_groups(batches, 500_000):
            a, b = _links(top, code.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return (dealt.repartition(partitions, "top").sortWithinPartitions("top")
            .mapInArrow(search, "a long, b long"))


def _fingerprint(text: bytes, size: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends.tolist()[min(size, len(words)) - 1:]
    del words
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        part = ends[at:at + SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:], part)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    bits = (2 * ones > len(ends)).astype(np.uint8)
    return int.from_bytes(np.packbits(bits).tobytes(), "big")


def _whole_groups(batches: Iterator[pa.RecordBatch], rows: int):
    """Keys and codes of sorted batches, ``rows`` or more at a time, no key cut in two."""
    keys, codes, held = [], [], 0
    for batch in batches:
        key, code = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        if not len(key):
            continue
        keys.append(key), codes.append(code)
        held += len(key)
        if held >= rows and key[0] != key[-1]:
            cut = int(np.searchsorted(key, key[-1]))
            yield np.concatenate([*keys[:-1], key[:cut]]), np.concatenate([*codes[:-1], code[:cut]])
            keys, codes, held = [key[cut:]], [code[cut:]], len(key) - cut
    if keys:
        yield np.concatenate(keys), np.concatenate(codes)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the Gray sequence, whose neighbours differ in a bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _links(top: np.ndarray, codes: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """For every code of a connected group below one top node, its link to the first one."""
    order = np.lexsort((gray_rank(codes), top))
    top, codes = top[order], codes[order]
    n = len(codes)
    # starts[k]: where the nodes of level k begin; level 0 holds the top nodes.
    levels, starts = [0, *LEVELS], []
    for bits in levels:
        new = np.ones(n, bool)
        prefix = codes >> np.uint64(64 - bits) if bits else np.zeros(n, np.uint64)
        new[1:] = (top[1:] != top[:-1]) | (prefix[1:] != prefix[:-1])
        starts.append(np.append(np.flatnonzero(new), n))
    below = [np.searchsorted(fine, coarse) for coarse, fine in zip(starts, starts[1:])]
    label = np.arange(n)
    roots = np.flatnonzero(np.diff(starts[0]) > 1)
    work = [(0, roots, roots, np.zeros(len(roots), np.uint8))]
    while work:
        level, a, b, so_far = work.pop()
        sizes = np.diff(below[level])
        cost = np.cumsum(sizes[a] * sizes[b])
        if len(a) > 1 and cost[-1] > PAIRS_AT_ONCE:
            cut = min(max(1, int(np.searchsorted(cost, PAIRS_AT_ONCE))), len(a) - 1)
            work += [(level, a[cut:], b[cut:], so_far[cut:]), (level, a[:cut], b[:cut], so_far[:cut])]
            continue
        a, b, so_far = _children(below[level], a, b, so_far)
        low, high = levels[level], levels[level + 1]
        first = starts[level + 1]
        mask = np.uint64(((1 << (high - low)) - 1) << (64 - high))
        differ = so_far + np.bitwise_count((codes[first[a]] ^ codes[first[b]]) & mask)
        near = differ <= limit
        a, b, differ = a[near], b[near], differ[near]
        if high == 64:
            _join(label, a, b)
            continue
        least, most = (f.reduceat(label, first[:-1]) for f in (np.minimum, np.maximum))
        # Groups that are already one connected group need no further comparison.
        open_ = (least[a] != most[a]) | (least[b] != most[b]) | (least[a] != least[b])
        if open_.any():
            work.append((level + 1, a[open_], b[open_], differ[open_]))
    linked = np.flatnonzero(label != np.arange(n))
    return codes[linked], codes[label[linked]]


def _children(below, a, b, so_far):
    """All pairs of children of the node pairs, each unordered pair once."""
    n_a, n_b = np.diff(below)[a], np.diff(below)[b]
    count = n_a * n_b
    pair = np.repeat(np.arange(len(a)), count)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    left, right = below[a][pair] + within // n_b[pair], below[b][pair] + within % n_b[pair]
    once = left <= right
    return left[once], right[once], so_far[pair][once]


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked codes; a group's label is its first code."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while (label != (up := label[label])).any():
            label[:] = up
