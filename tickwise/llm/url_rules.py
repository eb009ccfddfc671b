"""Allow and block rules for URLs, applied by a sort-merge range join.

A host written backwards (``www.example.net`` as ``net.example.www.``) turns a host and all
its subdomains into one interval of sorted keys.  URLs and rules are dealt into blocks of
that order; inside a block a sorted sweep keeps a stack of the rules whose interval holds
the current key, and the longest rule whose path fits decides.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import row_batches

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Block bounds come from this many keys for each block, and from this many characters of each.
KEYS_PER_BOUND, BOUND_CHARS = 20, 200

_OUT = pa.schema([("id", pa.string()), ("host", pa.string()), ("path", pa.string()),
                  ("rule", pa.string()), ("verdict", pa.string())])


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lowered."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str, url_column: str,
               default: str = "allow", blocks: int | None = None) -> DataFrame:
    """Columns id (as text), host, path, rule and verdict for every row of ``urls``.

    ``rules`` has string columns host, path and verdict.  A rule fits its host and all
    subdomains when the URL's path starts with the rule's path.  The longest rule (host and
    path together, then the longer host) wins; of equal rules ``block`` beats ``allow``.
    Without a fitting rule ``rule`` is null and the verdict is ``default``.  A null URL or one
    without ``://`` has an empty host and path.  Repeated rows are judged each.

    A host with many URLs spans several blocks, over which its rows are dealt by hash; its
    rules go to each of them.  A task holds only the rules of nested hosts at a time.
    """
    spark = urls.sparkSession
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = urls.select(
        F.col(id_column).cast("string").alias("id"), url_host(F.col(url_column)).alias("host"),
        url_path(F.col(url_column)).alias("path")).withColumn("key", _host_key(F.col("host")))
    spread = F.xxhash64("id", "path")
    sample = sorted(row["key"] for row in keyed.groupBy(
        F.pmod(spread, F.lit(KEYS_PER_BOUND * blocks)).alias("draw")).agg(
            F.min_by(F.substring("key", 1, BOUND_CHARS), spread).alias("key")).collect())
    bounds = [sample[i * len(sample) // blocks] for i in range(1, blocks)] if sample else []

    @F.udf("int", useArrow=True)
    def block_of(key: str, salt: int) -> int:
        first, last = bisect_left(bounds, key), bisect_right(bounds, key)
        return first + salt % (last - first + 1)

    @F.udf("array<int>", useArrow=True)
    def blocks_of(key: str) -> list[int]:
        after = key[:-1] + "/"  # the first key behind all subdomains
        return list(range(bisect_left(bounds, key), bisect_right(bounds, after) + 1))

    ruled = rules.select("host", "path", "verdict",
                         _host_key(F.translate("host", UPPER, LOWER)).alias("key"))
    both = keyed.select(
        block_of("key", spread).alias("block"), "key", F.lit(1).alias("is_url"), "path", "host",
        "id", F.lit(None).cast("string").alias("verdict")).unionByName(ruled.select(
            F.explode(blocks_of("key")).alias("block"), "key", F.lit(0).alias("is_url"), "path",
            F.translate("host", UPPER, LOWER).alias("host"), F.lit(None).cast("string").alias("id"),
            "verdict"))
    return (both.repartitionById(blocks, F.col("block"))
            .sortWithinPartitions("block", "key", "is_url", "path", F.col("verdict"))
            .mapInArrow(_sweep(default), "id string, host string, path string, rule string, "
                                         "verdict string"))


def _host_key(host: Column) -> Column:
    return F.concat(F.concat_ws(".", F.reverse(F.split(host, r"\."))), F.lit("."))


class _Host:
    """The path rules of one host in order, each with its longest own prefix among them."""

    def __init__(self, key: str, host: str):
        self.key, self.host = key, host
        self.paths, self.verdicts, self.within = [], [], []

    def add(self, path: str, verdict: str) -> None:
        if self.paths and self.paths[-1] == path:
            self.verdicts[-1] = verdict if self.verdicts[-1] != "block" else "block"
            return
        self.within.append(self._fitting(path))
        self.paths.append(path)
        self.verdicts.append(verdict)

    def _fitting(self, path: str) -> int:
        at = bisect_right(self.paths, path) - 1
        while at >= 0 and not path.startswith(self.paths[at]):
            at = self.within[at]
        return at

    def longest(self, path: str) -> tuple[int, int, str, str] | None:
        at = self._fitting(path)
        if at < 0:
            return None
        return (len(self.host) + len(self.paths[at]), len(self.host),
                self.host + self.paths[at], self.verdicts[at])


def _sweep(default: str):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            current, active = None, []
            for batch in batches:
                for block, key, is_url, path, host, row_id, verdict in zip(
                        *(column.to_pylist() for column in batch.columns)):
                    if block != current:
                        current, active = block, []
                    while active and not key.startswith(active[-1].key):
                        active.pop()
                    if not is_url:
                        if not active or active[-1].key != key:
                            active.append(_Host(key, host))
                        active[-1].add(path, verdict)
                        continue
                    found = max(filter(None, (rule.longest(path) for rule in active)), default=None)
                    yield (row_id, host, path, *(found[2:] if found else (None, default)))

        yield from row_batches(rows(), _OUT)

    return sweep
