"""Event-sequence detection jobs: logins, messages, searches, trades, orders, prices, racks.

Every pattern is a DataFrame job over the whole table, per key in a total order
``(ts, seq)`` (or the order the pattern names).  Neighbour lookups and running counts are
cut into blocks (:mod:`tickwise.operators.sequences`) so one busy account does not end up in a
single task.  Patterns whose matches nest (runs, loops) are enumerated from positions:
each match is a (start, length) pair, and its members are found by equi-joins on
(key, position), never by pairing all rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.scalars import add_seconds, micros_between
from tickwise.operators.ranking import global_running
from tickwise.operators.sequences import (
    adjacent_pairs, following, positions, running_count, with_next,
)
from tickwise.session import new_work_dir
from tickwise.sources.stores import saved_by
from tickwise.sources.tables import read_table

ORDER = ["ts", "seq"]


def events(spark: SparkSession, sf_dir: str, kind: str | None = None) -> DataFrame:
    df = read_table(spark, sf_dir, "account_events")
    return df.where(F.col("kind") == kind) if kind else df


def _within(later: str, earlier: str, seconds: float) -> Column:
    return micros_between(later, earlier) < int(seconds * 1_000_000)


def failed_login_condition(spark: SparkSession, sf_dir: str, limit: int = 8) -> DataFrame:
    """Failed logins whose failure counter is above the limit."""
    logins = events(spark, sf_dir, "login")
    hits = logins.where((F.col("status") == "fail") & (F.col("attempts") > limit))
    return hits.select("event_id", "account_id", "ip", "attempts", "ts")


def repeated_login_failure(spark: SparkSession, sf_dir: str, within: float = 2) -> DataFrame:
    """A failed login directly followed by another failed login within two seconds."""
    logins = events(spark, sf_dir, "login")
    failed = F.col("status") == "fail"
    pairs = adjacent_pairs(logins, "account_id", ORDER, ["event_id", "ts"], failed,
                           failed & _within("ts", "prev_ts", within))
    return pairs.select("account_id", F.col("prev_event_id").alias("first_event_id"),
                        F.col("event_id").alias("second_event_id"),
                        F.col("prev_ts").alias("first_ts"), F.col("ts").alias("second_ts"),
                        F.col("ip").alias("second_ip"))


def login_failures_relaxed(spark: SparkSession, sf_dir: str, within: float = 2) -> DataFrame:
    """Each failed login with the account's next failed login (others skipped), within 2 s."""
    fails = events(spark, sf_dir, "login").where(F.col("status") == "fail")
    nxt = with_next(fails, "account_id", ORDER, ["event_id", "ts"])
    hits = nxt.where(F.col("next_event_id").isNotNull() & _within("next_ts", "ts", within))
    return hits.select("account_id", F.col("event_id").alias("first_event_id"),
                       F.col("next_event_id").alias("second_event_id"),
                       F.col("ts").alias("first_ts"), F.col("next_ts").alias("second_ts"))


def abusive_messages(spark: SparkSession, sf_dir: str, flag: str = "TMD", n: int = 5,
                     within: float = 10) -> DataFrame:
    """n flagged messages of one account within ten seconds (overlapping matches)."""
    flagged = events(spark, sf_dir, "message").where(F.col("detail") == flag)
    nb = following(flagged, "account_id", ORDER, ["event_id", "ts"], n - 1, out="_next")
    full = nb.where(F.size("_next") == n - 1)
    last = F.col("_next")[n - 2]
    hits = full.where(micros_between(last["ts"], F.col("ts")) < int(within * 1_000_000))
    return hits.select(
        "account_id", F.col("event_id").alias("first_event_id"),
        last["event_id"].alias("last_event_id"),
        F.concat(F.array("event_id"), F.transform("_next", lambda s: s["event_id"]))
        .alias("event_ids"),
        F.col("ts").alias("first_ts"), last["ts"].alias("last_ts"))


def frequent_trading(spark: SparkSession, sf_dir: str, n: int = 5,
                     within_hours: float = 24) -> DataFrame:
    """Every run of n or more successive trades of one account within the time bound.

    For a start row at position p, the run may extend to every later trade with
    ``ts < start.ts + within``; that count comes from a running count over trades merged
    with probe rows at ``ts + within`` (a probe sorts before trades at the same time).
    """
    trades = events(spark, sf_dir, "trade").select("event_id", "account_id", "ts", "seq",
                                                   "amount")
    numbered = positions(trades, "account_id", ORDER)
    within_s = within_hours * 3600
    probes = numbered.select("account_id", add_seconds("ts", within_s).alias("ts"),
                             F.lit(None).cast("bigint").alias("seq"),
                             F.lit(0).alias("_is_row"), F.col("pos").alias("_start"))
    rows = numbered.select("account_id", "ts", "seq", F.lit(1).alias("_is_row"),
                           F.lit(None).cast("int").alias("_start"))
    merged = probes.unionByName(rows)
    counted = running_count(merged, "account_id", ["ts", "_is_row", "seq"],
                            F.col("_is_row") == 1, "_reach")
    reach = counted.where(F.col("_is_row") == 0).select(
        "account_id", F.col("_start").alias("pos"), F.col("_reach").alias("reach"))
    starts = numbered.join(reach, ["account_id", "pos"])
    reached = starts.where(F.col("reach") - F.col("pos") + 1 >= n).select(
        "account_id", F.col("event_id").alias("first_event_id"), "pos",
        F.explode(F.sequence("pos", "reach")).alias("end_pos"))
    ends = numbered.select("account_id", F.col("pos").alias("end_pos"),
                           F.col("event_id").alias("last_event_id"), "amount")
    # Each run adds up its own amounts, so neither rounding nor an infinite amount of
    # another run reaches its total.
    so_far = Window.partitionBy("first_event_id").orderBy("end_pos")
    runs = reached.join(ends, ["account_id", "end_pos"]).select(
        "account_id", "first_event_id", "last_event_id",
        (F.col("end_pos") - F.col("pos") + 1).cast("int").alias("n_trades"),
        F.sum("amount").over(so_far).alias("total_amount"))
    return runs.where(F.col("n_trades") >= n)


def login_failure_runs(spark: SparkSession, sf_dir: str, stop_attempts: int = 8) -> DataFrame:
    """Runs of failed logins closed by a stop row (failure counter equal to the stop value).

    Stop rows cut the account's logins into segments; every contiguous run of the
    segment's failures is a match, named by the stop that closes the segment.  Failures
    after the account's last stop have no closing stop and give no rows.
    """
    logins = events(spark, sf_dir, "login").select("event_id", "account_id", "status",
                                                   "attempts", "ts", "seq")
    is_stop = F.coalesce(F.col("attempts") == stop_attempts, F.lit(False))
    is_fail = (F.col("status") == "fail") & ~is_stop
    seg = running_count(logins, "account_id", ORDER, is_stop, "seg", inclusive=False)
    stops = (seg.where(is_stop)
             .select("account_id", F.col("seg").alias("seg"),
                     F.col("event_id").alias("stop_event_id")))
    fails = seg.where(is_fail)
    fails = positions(fails.withColumn("_k", F.struct("account_id", "seg")), "_k", ORDER, "fpos")
    sizes = fails.groupBy("account_id", "seg").agg(F.max("fpos").alias("k"))
    closed = fails.join(sizes, ["account_id", "seg"]).join(stops, ["account_id", "seg"])
    runs = closed.select("account_id", "seg", "fpos", "stop_event_id",
                         F.col("event_id").alias("first_event_id"),
                         F.explode(F.sequence(F.lit(1), F.col("k") - F.col("fpos") + 1))
                         .alias("n_rows"))
    ends = fails.select("account_id", "seg", F.col("fpos").alias("end_pos"),
                        F.col("event_id").alias("last_event_id"))
    joined = runs.join(ends, (runs["account_id"] == ends["account_id"])
                       & (runs["seg"] == ends["seg"])
                       & (ends["end_pos"] == runs["fpos"] + runs["n_rows"] - 1))
    return joined.select(runs["account_id"], "first_event_id", "last_event_id",
                         F.col("n_rows").cast("int").alias("n_rows"), "stop_event_id")


def _loop_frame(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Account rows with search and trade counters, plus search and trade indexes."""
    rows = events(spark, sf_dir).select("event_id", "account_id", "kind", "status", "ts", "seq")
    counters = [(F.lit(1).cast("bigint"), "sum", "pos"),
                ((F.col("kind") == "search").cast("bigint"), "sum", "n_search"),
                ((F.col("kind") == "trade").cast("bigint"), "sum", "n_trade")]
    rows = global_running(rows, ORDER, counters, partition=["account_id"])
    searches = rows.where(F.col("kind") == "search").select(
        "account_id", F.col("n_search").alias("sidx"), F.col("pos").alias("spos"),
        F.col("event_id").alias("search_id"), F.col("n_trade").alias("trades_before"))
    trades = rows.where(F.col("kind") == "trade").select(
        "account_id", F.col("n_trade").alias("tidx"), F.col("event_id").alias("end_event_id"))
    return rows, searches, trades


def _loop_starts(rows: DataFrame, searches: DataFrame) -> DataFrame:
    """Each successful login with the index of the first search after it."""
    starts = rows.where((F.col("kind") == "login") & (F.col("status") == "success")).select(
        "account_id", F.col("event_id").alias("start_event_id"),
        (F.col("n_search") + 1).alias("sidx"))
    return starts.join(searches, ["account_id", "sidx"])


def login_search_trade_loop(spark: SparkSession, sf_dir: str, mode: str = "strict") -> DataFrame:
    """A successful login, one or more searches, then a trade; strict or relaxed looping.

    Strict loops take the first search after the login and the searches directly after it
    (an island of consecutive search rows); relaxed loops take any number of the next
    searches, other rows skipped.  Every loop prefix whose last search is followed by a
    trade is a match; the end is the first trade after that search.
    """
    rows, searches, trades = _loop_frame(spark, sf_dir)
    if mode == "strict":
        island = (searches.withColumn("_island", F.col("spos") - F.col("sidx"))
                  .groupBy("account_id", "_island").agg(F.max("sidx").alias("limit_idx")))
        searches_l = (searches.withColumn("_island", F.col("spos") - F.col("sidx"))
                      .join(island, ["account_id", "_island"]).drop("_island"))
    elif mode == "relaxed":
        total = searches.groupBy("account_id").agg(F.max("sidx").alias("limit_idx"))
        searches_l = searches.join(total, "account_id")
    else:
        raise ValueError(f"unknown loop mode: {mode}")
    starts = _loop_starts(rows, searches_l)
    prefixes = starts.select(
        "account_id", "start_event_id", F.col("sidx").alias("first_idx"),
        F.explode(F.sequence(F.col("sidx"), F.col("limit_idx"))).alias("last_idx"))
    lasts = searches.select("account_id", F.col("sidx").alias("last_idx"),
                            (F.col("trades_before") + 1).alias("tidx"))
    ended = prefixes.join(lasts, ["account_id", "last_idx"]).join(trades, ["account_id", "tidx"])
    members = ended.select("account_id", "start_event_id", "first_idx", "last_idx",
                           "end_event_id",
                           F.explode(F.sequence("first_idx", "last_idx")).alias("sidx"))
    with_ids = members.join(searches.select("account_id", "sidx", "search_id"),
                            ["account_id", "sidx"])
    grouped = (with_ids.groupBy("account_id", "start_event_id", "first_idx", "last_idx",
                                "end_event_id")
               .agg(F.array_sort(F.collect_list(F.struct("sidx", "search_id"))).alias("m")))
    return grouped.select("account_id", "start_event_id",
                          F.transform("m", lambda s: s["search_id"]).alias("loop_event_ids"),
                          "end_event_id")


def login_search_trade_subsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The login, search, trade loop where the loop may take any subset of the searches.

    The loop starts at the first search after the login; every later search may be taken or
    skipped, as long as a trade follows the last one taken.  With k further searches before
    the account's last trade that makes 2^k matches, which share one row: ``log2_matches`` is k.
    """
    rows, searches, _ = _loop_frame(spark, sf_dir)
    trades = rows.groupBy("account_id").agg(F.max("n_trade").alias("all_trades"))
    last = (searches.join(trades, "account_id").where(F.col("trades_before") < F.col("all_trades"))
            .groupBy("account_id").agg(F.max("sidx").alias("last_idx"),
                                       F.max_by("search_id", "sidx").alias("last_search_id")))
    starts = _loop_starts(rows, searches).join(last, "account_id")
    return starts.where(F.col("sidx") <= F.col("last_idx")).select(
        "account_id", "start_event_id", F.col("search_id").alias("first_search_id"),
        "last_search_id", (F.col("last_idx") - F.col("sidx")).cast("bigint").alias("log2_matches"))


def repeated_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """An account searching the same (trimmed) term twice in a row."""
    searches = events(spark, sf_dir, "search").withColumn("term", F.trim(F.col("detail")))
    pairs = adjacent_pairs(searches, "account_id", ORDER, ["event_id", "term"],
                           F.col("term").isNotNull(),
                           F.col("term").isNotNull() & (F.col("term") == F.col("prev_term")))
    return pairs.select("account_id", F.col("prev_event_id").alias("first_event_id"),
                        F.col("event_id").alias("second_event_id"), "term")


def order_timeout(spark: SparkSession, sf_dir: str, within_minutes: float = 15) -> DataFrame:
    """Paid and timed-out orders (:func:`order_outcomes`), each kind written to its own output."""
    return saved_by(order_outcomes(spark, sf_dir, within_minutes),
                    new_work_dir(spark, "order_timeout"), "status")


def order_outcomes(spark: SparkSession, sf_dir: str, within_minutes: float = 15) -> DataFrame:
    """Each created order paired with its payment within the limit, else a timeout.

    One grouping collects an order's creation and its few distinct payment times.
    """
    def of(status: str, value: Column) -> Column:
        return F.when(F.col("status") == status, value)

    orders = read_table(spark, sf_dir, "order_events").groupBy("order_id").agg(
        F.min(of("create", F.struct("ts", "user_id"))).alias("created"),
        F.collect_set(of("pay", F.col("ts"))).alias("pays")).where(F.col("created").isNotNull())
    create = F.col("created.ts")
    pay = F.array_min(F.filter("pays", lambda at: at >= create))
    limit = add_seconds(create, within_minutes * 60)
    paid = F.coalesce(pay < limit, F.lit(False))
    return orders.select(
        "order_id", "created.user_id", create.alias("create_ts"),
        F.when(paid, pay).alias("pay_ts"),
        F.when(~paid, limit).alias("timeout_ts"),
        F.when(paid, F.lit("paid")).otherwise(F.lit("timeout")).alias("status"))


def price_breach(spark: SparkSession, sf_dir: str, within: float = 60) -> DataFrame:
    """Two prices of one goods id above its name's limit within one minute."""
    prices = read_table(spark, sf_dir, "goods_prices")
    limits = read_table(spark, sf_dir, "goods_limits")
    breaching = prices.join(limits, "name").where(F.col("price") > F.col("limit_price"))
    nxt = with_next(breaching, "goods_id", ["ts", "price"], ["ts", "price"])
    hits = nxt.where(F.col("next_ts").isNotNull() & _within("next_ts", "ts", within))
    return hits.select("goods_id", "name", F.col("ts").alias("first_ts"),
                       F.col("next_ts").alias("second_ts"), F.col("price").alias("first_price"),
                       F.col("next_price").alias("second_price"), "limit_price")


def readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rack readings, one row per reading id."""
    return read_table(spark, sf_dir, "rack_readings").dropDuplicates(["reading_id"])


def temperature_warnings(rack_rows: DataFrame, limit: float = 100,
                         within: float = 10) -> DataFrame:
    hot = (F.col("kind") == "temperature") & (F.col("temperature") > limit)
    pairs = adjacent_pairs(rack_rows, "rack_id", ["ts", "reading_id"],
                           ["reading_id", "ts", "temperature"], hot,
                           hot & _within("ts", "prev_ts", within))
    return pairs.select("rack_id", F.col("prev_reading_id").alias("first_reading_id"),
                        F.col("reading_id").alias("second_reading_id"), "ts",
                        ((F.col("prev_temperature") + F.col("temperature")) / 2)
                        .alias("avg_temperature"))


def rack_temperature_warning(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Two directly adjacent hot readings of a rack within ten seconds, averaged."""
    return temperature_warnings(readings(spark, sf_dir))


def rack_temperature_alert(spark: SparkSession, sf_dir: str, within: float = 20) -> DataFrame:
    """Two adjacent warnings of a rack within twenty seconds with a rising average."""
    warn = temperature_warnings(readings(spark, sf_dir))
    pairs = adjacent_pairs(warn, "rack_id", ["ts", "first_reading_id"],
                           ["first_reading_id", "ts", "avg_temperature"], None,
                           _within("ts", "prev_ts", within)
                           & (F.col("avg_temperature") > F.col("prev_avg_temperature")))
    return pairs.select("rack_id",
                        F.col("prev_first_reading_id").alias("first_warning_reading_id"),
                        F.col("first_reading_id").alias("second_warning_reading_id"), "ts")


def trade_moving_sum(spark: SparkSession, sf_dir: str, n: int = 1) -> DataFrame:
    """Each trade's amount plus the amounts of up to n trades directly before it."""
    trades = events(spark, sf_dir, "trade")
    nb = following(trades, "account_id", ORDER, ["amount"], n, reverse=True, out="_prev")
    amounts = F.concat(F.array("amount"), F.transform("_prev", lambda s: s["amount"]))
    known = F.filter(amounts, lambda x: x.isNotNull())
    total = F.when(F.size(known) > 0,
                   F.aggregate(known, F.lit(0.0), lambda acc, x: acc + x))
    return nb.select("event_id", "account_id", total.alias("moving_sum"))

