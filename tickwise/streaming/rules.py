"""Clicks joined to rules that arrive as a stream of their own.

A click gets the rule in force at its time among those known so far, at once.  It stays in state
until no earlier rule can arrive any more; a rule that comes late corrects it.  Results are
therefore upserted by click, and end up the same in whatever order the two streams arrive.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickwise.streaming.stateful import use_rocksdb

RULES = "at bigint, parent bigint"
CLICKS = "at bigint, kafka_partition int, kafka_offset bigint, rule_at bigint, parent bigint"
RESULT = ("kafka_partition int, kafka_offset bigint, category_id bigint, rule_updated_at timestamp, "
          "parent_category_id bigint")
# A busy category's clicks are spread over so many states, each with all rules of the category.
SPREAD = 16


def ruled_clicks(clicks: DataFrame, rules: DataFrame, click_delay: str = "1 day",
                 rule_delay: str = "30 days") -> DataFrame:
    """Clicks with the category rule of their time, new and corrected ones (see ``RESULT``).

    ``clicks`` have kafka_partition, kafka_offset, category_id and ts; ``rules`` are rows of the category
    table.  Either may be late by its delay.
    """
    use_rocksdb(clicks.sparkSession)
    asked = clicks.where("category_id is not null").withWatermark("ts", click_delay).select(
        "category_id", F.pmod(F.col("kafka_offset"), F.lit(SPREAD)).cast("int").alias("part"), "ts",
        "kafka_partition", "kafka_offset", F.lit(None).cast("bigint").alias("parent"))
    told = rules.withColumnRenamed("updated_at", "ts").withWatermark("ts", rule_delay).select(
        F.col("sub_category_id").alias("category_id"), F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
        "ts", F.lit(None).cast("int").alias("kafka_partition"), F.lit(None).cast("bigint").alias("kafka_offset"),
        F.col("parent_category_id").alias("parent"))
    return asked.unionByName(told).groupBy("category_id", "part").transformWithStateInPandas(
        RuleProcessor(), RESULT, "Update", "EventTime")


class RuleProcessor(StatefulProcessor):
    """Per category: its rules, and the clicks that a late rule may still change."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.rules = handle.getListState("rules", RULES)
        self.clicks = handle.getListState("clicks", CLICKS)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        versions = set(map(tuple, self.rules.get()))
        clicks = {(partition, offset): (at, rule_at, parent)
                  for at, partition, offset, rule_at, parent in self.clicks.get()}
        for row in chain.from_iterable(frame.itertuples(index=False) for frame in rows):
            at = row.ts.value // 1000
            if pd.isna(row.kafka_offset):
                versions.add((at, int(row.parent)))
            else:
                clicks.setdefault((int(row.kafka_partition), int(row.kafka_offset)), (at, None, None))
        ordered, found = sorted(versions), []
        for click, (at, *known) in clicks.items():
            place = bisect_right(ordered, (at, float("inf"))) - 1
            if place >= 0 and tuple(known) != ordered[place]:
                clicks[click] = (at, *ordered[place])
                found.append((*click, key[0], pd.Timestamp(ordered[place][0], unit="us"), ordered[place][1]))
        if ordered:
            self.rules.put(ordered)
        self._keep(clicks, timerValues.getCurrentWatermarkInMs())
        if found:
            yield pd.DataFrame(found, columns=["kafka_partition", "kafka_offset", "category_id", "rule_updated_at",
                                               "parent_category_id"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self._keep({(partition, offset): (at, rule_at, parent) for at, partition, offset, rule_at, parent
                    in self.clicks.get()}, timerValues.getCurrentWatermarkInMs())
        return iter(())

    def _keep(self, clicks: dict, watermark: int) -> None:
        """Keep the clicks that a late rule may change, until a timer for the latest of them."""
        open_ = [(at, *click, *known) for click, (at, *known) in clicks.items() if at // 1000 >= watermark]
        if open_:
            self.clicks.put(open_)
            self.handle.registerTimer(max(click[0] for click in open_) // 1000 + 1)
        else:
            self.clicks.clear()

    def close(self) -> None:
        pass
