"""Removal of repeated line runs, found with a suffix array over sequences of line ids.

Each document is a sequence of line ids and every line starts a suffix.  The suffixes are
sorted by their first 1, 2, 4, 8, ... lines: a suffix's rank at twice the depth is the place of
the pair (its rank, the rank of the suffix that many lines on).  Suffixes with one rank form an
interval of the array whose longest common prefix is at least the depth.  A suffix that shares
its prefix with no other leaves the array, and sorting stops when none is left.

Then every suffix that isn't the first of its interval learns how many lines it has in common
with an earlier one.  Going back from the deepest ranks to the first, a common prefix grows by
the depth whenever the text behind it has the same rank as the text behind an earlier copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.tables import written

# Characters that may surround a line without making it another line.
BLANKS = " \t\r\x0b\x0c"
_DOC = ["doc", "version"]


def repeated_line_runs(documents: DataFrame, id_column: str, text_column: str,
                       min_lines: int = 3, min_words: int = 50) -> DataFrame:
    """The later copies of repeated line runs, each as long as it goes.

    Columns: doc (the id), version (hash of the text), first_line and last_line (numbered
    from 0 over the lines that aren't blank), copy_of (the smallest id that a part of the run
    is copied from).

    A run counts from ``min_lines`` lines, or if its lines together hold ``min_words`` words.  Lines
    compare without outer blanks; blank lines are stepped over.  The earliest copy, by id and
    then by line, stays; so the first occurrence of every line stays.  A run that overlaps its
    own copy (one line over and over) is cut back to its first lines.  Null and empty texts
    have no lines.  Rows equal in id and text count as one document.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    copies = longest_copies(documents, id_column, text_column)
    return _merged(copies.filter((F.col("n_lines") >= min_lines) | (F.col("n_words") >= min_words)))


def longest_copies(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """For every line that occurs earlier: the longest run from there on that has an earlier copy.

    Columns: at and first (doc, version and place of the run and of its earliest copy), n_lines
    and n_words.  The two may overlap.
    """
    levels = _sorted_suffixes(_lines(documents.select(
        F.col(id_column).alias("doc"), F.col(text_column).alias("text"))))
    deepest = written(reduce(DataFrame.unionByName, (
        level.filter("first is not null").select(_at().alias("at"), F.struct(
            F.lit(k).alias("level"), F.lit(1 << k).alias("n_lines"), "n_words", "first").alias("run"))
        for k, level in enumerate(levels))).groupBy("at").agg(F.max("run").alias("run")).select("at", "run.*"))
    found = lambda k: deepest.filter(F.col("level") == k).drop("level")
    runs = found(len(levels) - 1)
    for k in range(len(levels) - 2, -1, -1):
        runs = _extended(runs, levels[k], 1 << k).unionByName(found(k))
    return runs


def without_runs(documents: DataFrame, runs: DataFrame, id_column: str,
                 text_column: str) -> DataFrame:
    """``documents`` with the lines of ``runs`` taken out of their texts.

    All columns and rows stay; a text that keeps no line becomes empty.
    """
    gone = runs.groupBy(*_DOC).agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("gone"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"),
                            F.xxhash64(text_column).alias("text_version"))

    @F.udf("string", useArrow=True)
    def cut(text: str | None, ranges: list | None) -> str | None:
        if text is None or ranges is None:
            return None
        kept, place, at, some = [], 0, 0, False
        for line in text.split("\n"):
            if line.strip(BLANKS):
                while at < len(ranges) and ranges[at]["last_line"] < place:
                    at += 1
                inside = at < len(ranges) and ranges[at]["first_line"] <= place
                place += 1
                if inside:
                    continue
                some = True
            kept.append(line)
        return "\n".join(kept) if some else ""

    text = F.col("row").getField(text_column)
    # One plan at every size: the texts meet their runs by id, whether or not these are few.
    joined = rows.hint("merge").join(gone, F.col("id").eqNullSafe(F.col("doc"))
                       & (F.col("text_version") == F.col("version")), "left")
    joined = joined.select("row", F.col("gone").isNotNull().alias("is_cut"),
                           cut(F.when(F.col("gone").isNotNull(), text), F.col("gone")).alias("cut"))
    return joined.select(*(
        F.when(F.col("is_cut"), F.col("cut")).otherwise(text).alias(name) if name == text_column
        else F.col("row").getField(name).alias(name) for name in documents.columns))


def _at() -> Column:
    """A suffix's document and line; in this order the earliest copy is found."""
    return F.struct(*_DOC, "place")


def _lines(documents: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its place among these, two hashes and its words."""
    trimmed = F.transform(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    line = F.col("item")
    return documents.select(
        "doc", F.xxhash64("text").alias("version"),
        F.posexplode(F.filter(trimmed, lambda line: line != "")).alias("place", "item")
    ).select(*_DOC, "place", F.xxhash64(line).alias("hash_a"),
             F.xxhash64(F.lit(1), line).alias("hash_b"),
             (F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1).alias("n_words"))


def _sorted_suffixes(lines: DataFrame) -> list[DataFrame]:
    """The suffixes that share their first 1, 2, 4, ... lines, as long as there are any."""
    levels = [written(_ranked(lines, "hash_a", "hash_b").dropDuplicates([*_DOC, "place"]))]
    while not levels[-1].isEmpty():
        depth = 1 << (len(levels) - 1)
        ahead = Window.partitionBy(*_DOC).orderBy("place").rangeBetween(depth, depth)
        pairs = levels[-1].select(
            *_DOC, "place", F.col("rank").alias("own_rank"), F.max("rank").over(ahead).alias("next_rank"),
            (F.col("n_words") + F.max("n_words").over(ahead)).alias("n_words"))
        levels.append(written(_ranked(pairs.filter("next_rank is not null"), "own_rank", "next_rank")))
    return levels[:-1] or levels


def _ranked(suffixes: DataFrame, left: str, right: str) -> DataFrame:
    """The suffixes whose pair occurs again, with the pair's place in the sort as rank.

    ``first`` is the earliest suffix of that rank; null for this one itself.
    """
    shared = suffixes.groupBy(left, right).agg(
        F.count("*").alias("n"), F.min(_at()).alias("earliest")).filter("n > 1")
    # The partitions of a sort follow each other, so these ids rise with the order.
    ranks = written(shared.orderBy(left, right).select(
        F.col(left).alias("l"), F.col(right).alias("r"), "earliest",
        F.monotonically_increasing_id().alias("rank")))
    return suffixes.join(ranks, (F.col(left) == F.col("l")) & (F.col(right) == F.col("r"))).select(
        *_DOC, "place", "n_words", "rank", F.when(_at() != F.col("earliest"), F.col("earliest")).alias("first"))


def _extended(runs: DataFrame, level: DataFrame, depth: int) -> DataFrame:
    """``runs`` with ``depth`` more lines where an earlier copy goes on in the same way.

    That is the copy known so far, or else the earliest of the runs that share this copy and go on
    alike.  Deeper ranks came before, so no run can grow by these ``depth`` lines twice.
    """
    behind = lambda run: F.struct(F.col(run)["doc"].alias("doc"), F.col(run)["version"].alias("version"),
                                  (F.col(run)["place"] + F.col("n_lines")).alias("place"))
    ranks = level.select(_at().alias("next"), F.col("rank").alias("next_rank"), F.col("n_words").alias("next_words"))
    first_ranks = level.select(_at().alias("first_next"), F.col("rank").alias("first_rank"))
    looked_up = written(runs.join(ranks, behind("at") == F.col("next"), "left").join(
        first_ranks, behind("first") == F.col("first_next"), "left").drop("next", "first_next"))
    # Most runs go on like their copy or not at all; only the others are grouped.
    ends, same = F.col("next_rank").isNull(), F.col("next_rank").eqNullSafe(F.col("first_rank"))
    alike = ["first", "n_lines", "next_rank"]
    others = looked_up.filter(~ends & ~same)
    others = others.join(others.groupBy(*alike).agg(F.min("at").alias("copy")), alike).withColumn(
        "copy", F.when(F.col("copy") != F.col("at"), F.col("copy")))
    settled = looked_up.filter(ends | same).withColumn("copy", F.when(~ends, F.col("first")))
    more = lambda column: F.when(F.col("copy").isNotNull(), column).otherwise(0)
    return written(settled.unionByName(others).select(
        "at", (F.col("n_lines") + more(F.lit(depth))).alias("n_lines"),
        (F.col("n_words") + more(F.col("next_words"))).alias("n_words"),
        F.coalesce("copy", "first").alias("first")))


def _merged(copies: DataFrame) -> DataFrame:
    """Runs that overlap or touch as one."""
    in_order = Window.partitionBy(*_DOC).orderBy("place")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return copies.select(
        "at.*", (F.col("at.place") + F.col("n_lines")).alias("end"), F.col("first.doc").alias("copy_of")
    ).withColumn("apart", F.coalesce(F.col("place") > reached, F.lit(True)).cast("int")).withColumn(
        "run", F.sum("apart").over(in_order)).groupBy(*_DOC, "run").agg(
            F.min("place").alias("first_line"), (F.max("end") - 1).alias("last_line"),
            F.min("copy_of").alias("copy_of")).drop("run")
