"""Near-duplicate embeddings by descent in a graph of nearest neighbours.

Every vector starts with the nearest others of a few random cells.  Then the neighbours of each
vector, and those that name it as theirs, are compared with each other, and better finds enter
their lists, until a round brings no more links.  A list full of links is saturated: it may
hide links beyond its end.  Such vectors get a new list in which only vectors outside their
group have places, so lists stay short however many near copies there are.  At the end, a sample
compared with all vectors audits the recall; below the aim, all lists and cells are enlarged.
Links are counted exactly, in double precision, inside each group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import components
from tickwise.llm.tables import record_batch, written

CELL_ROWS = 1024
CELLINGS = 3
# Links that one round must add, as a share of all, for another to follow.
WORTH_A_ROUND = 0.001
# Similarity of vectors rounded to bytes is off by less than this.
ROUNDING = 0.05
AUDIT_ROWS = 1000
AUDIT_RECALL = 0.95
# Vectors of a group that one task compares with as many others.
BLOCK_ROWS = 4096
FINDS_AT_ONCE = 400_000


def vector_groups(vectors: DataFrame, id_column: str, vector_column: str, threshold: float = 0.9,
                  neighbours: int = 8, seed: int = 42) -> DataFrame:
    """Columns id, n_links and component for every row.

    Vectors link at a cosine of ``threshold`` or more.  ``component`` is the smallest id that
    links reach, the row's own included.  Null and zero vectors and those with null, NaN or
    infinite components have no links.  A shorter vector counts as if zeros followed.  Equal
    vectors are compared once and all link with each other.  A null id keeps its links, but is
    never a component.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    size = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    marked = written(rows.select("id", _unit_vectors(max(size, 1))("vector").alias("unit")).select(
        "*", F.xxhash64("unit").alias("high"), F.xxhash64("unit", F.lit(seed)).alias("low")))
    units = written(marked.filter("unit is not null").groupBy("high", "low").agg(
        F.first("unit").alias("unit"), F.min("id").alias("first_id"), F.count("*").alias("copies")).withColumn(
            "node", F.monotonically_increasing_id()))
    groups = _groups(units, size, threshold, neighbours, seed)
    counted = _link_counts(groups, threshold)
    smallest = groups.groupBy("group").agg(F.min("first_id").alias("component"))
    found = written(groups.join(counted, "node", "left").join(smallest, "group").select(
        F.col("high").alias("h"), F.col("low").alias("l"), "component",
        F.coalesce("n_links", F.col("copies") - 1).alias("links")))
    same = (F.col("high") == F.col("h")) & (F.col("low") == F.col("l")) & F.col("unit").isNotNull()
    return marked.join(found, same, "left").select(
        "id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component"))


def _unit_vectors(size: int):
    """A function that gives vectors of length one as bytes, and null for those without direction."""
    @F.pandas_udf("binary")
    def unit(column):
        def one(vector):
            values = np.zeros(size)
            if vector is None:
                return None
            values[:len(vector)] = vector
            largest = np.abs(values).max()
            if not np.isfinite(largest) or largest == 0:
                return None
            values /= largest
            # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
            return (values / np.sqrt(values @ values) + 0.0).tobytes()
        return column.map(one, na_action=None)
    return unit


def _groups(units: DataFrame, size: int, threshold: float, neighbours: int, seed: int) -> DataFrame:
    """``units`` with the group (a node) to which links join each."""
    codes = written(units.select("node", _rounded(F.col("unit")).alias("code")))
    n_nodes, cell_rows, group = codes.count(), CELL_ROWS, F.col("node")
    links, roots = None, None
    while True:
        graph = codes.withColumn("group", group) if roots is None else codes.join(roots, "node", "left").select(
            "node", "code", F.coalesce("root", "node").alias("group"))
        found = _descend(graph, size, n_nodes, threshold, neighbours, cell_rows, seed)
        added = _exact_links(found, units, threshold)
        links = added if links is None else links.unionByName(added)
        roots = written(components(links).select("node", "root"))
        if not added.isEmpty() and not found.filter(_full(threshold, neighbours)).isEmpty():
            seed += 1
            continue
        grouped = written(units.join(roots, "node", "left").withColumn("group", F.coalesce("root", "node")).drop("root"))
        if cell_rows >= n_nodes or _recall(grouped, threshold, seed) >= AUDIT_RECALL:
            return grouped
        neighbours, cell_rows, seed = 2 * neighbours, 4 * cell_rows, seed + 1


def _descend(graph: DataFrame, size: int, n_nodes: int, threshold: float, neighbours: int, cell_rows: int,
             seed: int) -> DataFrame:
    """``graph`` with the nearest nodes outside each one's group in ``near``, best first."""
    start = graph.withColumn("near", F.expr("cast(array() as array<struct<sim:float,other:long,fresh:boolean>>)"))
    graph = _with_finds(start, _compared(_cells(start, size, n_nodes, cell_rows, seed), neighbours), neighbours)
    # A saturated list may change for long, but leads nowhere new.
    is_link = lambda entry: entry.sim >= threshold - ROUNDING
    entries = lambda keep: F.sum(F.when(~_full(threshold, neighbours), F.size(F.filter("near", keep))))
    step = 0
    while True:
        step += 1
        graph = _with_finds(graph, _compared(_around(graph, neighbours, seed + step), neighbours), neighbours)
        new, linked = graph.agg(entries(lambda x: is_link(x) & x.fresh), entries(is_link)).first()
        if (new or 0) <= WORTH_A_ROUND * (linked or 0):
            return graph


def _full(threshold: float, neighbours: int) -> Column:
    """Whether a list holds nothing but links."""
    return F.when(F.size("near") < neighbours, False).otherwise(
        F.element_at("near", -1)["sim"] >= threshold - ROUNDING)


def _rounded(unit: Column) -> Column:
    """Unit vectors as one signed byte per component."""
    @F.pandas_udf("binary")
    def code(column):
        def one(data):
            values = np.frombuffer(data)
            return np.rint(values * (127 / np.abs(values).max())).astype(np.int8).tobytes()
        return column.map(one)
    return code(unit)


def _member(*more) -> list[Column]:
    """What a comparison needs of a node: its group, its code and what a find has to beat."""
    return [F.col("node"), F.col("group"), F.col("code"), F.col("worst"), *more]


def _with_worst(graph: DataFrame, neighbours: int) -> DataFrame:
    return graph.withColumn("worst", F.when(F.size("near") < neighbours, F.lit(-2.0)).otherwise(
        F.element_at("near", -1)["sim"]).cast("float"))


def _cells(graph: DataFrame, size: int, n_nodes: int, cell_rows: int, seed: int) -> DataFrame:
    """Every node in a cell of each random celling; crowded cells are dealt into parts."""
    bits = max(0, math.ceil(math.log2(max(1, n_nodes / cell_rows))))
    planes = np.random.default_rng(seed).standard_normal((size, CELLINGS * bits)).astype(np.float32)
    powers = 1 << np.arange(bits, dtype=np.int64)

    @F.pandas_udf("array<long>")
    def cells(column):
        above = _matrix(column) @ planes > 0
        found = above.reshape(len(column), CELLINGS, bits) @ powers + (np.arange(CELLINGS) << 40)
        return type(column)(list(found))

    placed = _with_worst(graph, 1).select(*_member(F.explode(cells("code")).alias("key")))
    crowded = placed.groupBy("key").count().filter(F.col("count") > 2 * cell_rows).select(
        F.col("key").alias("crowd"), F.ceil(F.col("count") / cell_rows).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce("parts", F.lit(1)))
    return placed.join(crowded, F.col("key") == F.col("crowd"), "left").select(
        *_member("key", part.alias("part"), F.lit(True).alias("fresh")))


def _around(graph: DataFrame, neighbours: int, seed: int) -> DataFrame:
    """For each node as ``key``: itself, its neighbours and those whose neighbour it is.

    Of a node that very many name, the others are dealt into random parts, anew in each round.
    """
    graph = _with_worst(graph, neighbours)
    edges = graph.select(*_member(F.explode("near").alias("edge"))).select(
        *_member(F.col("edge.other").alias("other"), F.col("edge.fresh").alias("fresh")))
    popular = edges.groupBy("other").count().filter(F.col("count") > 8 * neighbours).select(
        F.col("other").alias("crowd"), F.ceil(F.col("count") / (4 * neighbours)).alias("parts"))
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.coalesce("parts", F.lit(1)))
    naming = edges.join(popular, F.col("other") == F.col("crowd"), "left").select(
        *_member(F.col("other").alias("key"), part.alias("part"), "fresh"))
    named = edges.select(F.col("node").alias("key"), "other", "fresh").join(
        graph.select(*_member()), F.col("other") == F.col("node")).select(
            *_member("key", F.lit(0).cast("long").alias("part"), "fresh"))
    own = graph.select(*_member(F.col("node").alias("key"), F.lit(0).cast("long").alias("part"),
                                F.lit(False).alias("fresh")))
    return naming.unionByName(named).unionByName(own)


def _compared(members: DataFrame, neighbours: int) -> DataFrame:
    """Finds (node, other, sim): the best new partners outside its group among members of one key."""
    schema = pa.schema([("node", pa.int64()), ("other", pa.int64()), ("sim", pa.float32())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_held = [], 0
        for key, part, node, group, worst, fresh, code in _whole_keys(batches):
            edges = np.flatnonzero((key[1:] != key[:-1]) | (part[1:] != part[:-1])) + 1
            for at, stop in zip([0, *edges], [*edges, len(key)]):
                if stop - at < 2 or not fresh[at:stop].any():
                    continue
                ids, kin, new = node[at:stop], group[at:stop], fresh[at:stop]
                near = code[at:stop] @ code[at:stop].T
                near[(kin[:, None] == kin) | ~(new[:, None] | new)] = -3
                best = (np.argpartition(-near, neighbours, axis=1)[:, :neighbours] if len(ids) > neighbours
                        else np.broadcast_to(np.arange(len(ids)), near.shape))
                sims = np.take_along_axis(near, best, axis=1)
                row, column = np.nonzero(sims > worst[at:stop, None])
                held.append((ids[row], ids[best[row, column]], sims[row, column]))
                n_held += len(row)
                if n_held >= FINDS_AT_ONCE:
                    yield record_batch(_best_finds(held, neighbours), schema)
                    held, n_held = [], 0
        if n_held:
            yield record_batch(_best_finds(held, neighbours), schema)

    return members.select("key", "part", "node", "group", "worst", "fresh", "code").repartition(
        "key", "part").sortWithinPartitions("key", "part").mapInArrow(search, "node long, other long, sim float")


def _best_finds(held: list[tuple], neighbours: int) -> dict[str, np.ndarray]:
    """The best different finds of each node."""
    node, other, sim = map(np.concatenate, zip(*held))
    order = np.lexsort((other, -sim, node))
    node, other, sim = node[order], other[order], sim[order]
    new = np.append(True, (node[1:] != node[:-1]) | (other[1:] != other[:-1]))
    node, other, sim = node[new], other[new], sim[new]
    first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
    place = np.arange(len(node)) - np.repeat(first, np.diff(np.append(first, len(node))))
    top = place < neighbours
    return {"node": node[top], "other": other[top], "sim": sim[top]}


def _with_finds(graph: DataFrame, finds: DataFrame, neighbours: int) -> DataFrame:
    """``graph`` with better finds in its lists, marked as fresh."""
    better = finds.groupBy("node").agg(F.collect_set(F.struct("sim", "other")).alias("finds"))
    old = F.transform("near", lambda x: F.struct(x.sim.alias("sim"), x.other.alias("other")))
    best = F.slice(F.sort_array(F.array_union(old, "finds"), asc=False), 1, neighbours)
    near = F.transform(best, lambda x: F.struct(
        x.sim.alias("sim"), x.other.alias("other"), (~F.array_contains(old, x)).alias("fresh")))
    stale = F.transform("near", lambda x: F.struct(
        x.sim.alias("sim"), x.other.alias("other"), F.lit(False).alias("fresh")))
    return written(graph.join(better, "node", "left").withColumn(
        "near", F.when(F.col("finds").isNull(), stale).otherwise(near)).drop("finds"))


def _exact_links(graph: DataFrame, units: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) of the lists; those close to the threshold are compared in double precision."""
    near = graph.select(F.col("node").alias("a"), F.explode("near").alias("edge")).select(
        "a", F.col("edge.other").alias("b"), F.col("edge.sim").alias("sim"))
    close = F.abs(F.col("sim") - threshold) < ROUNDING
    end = lambda name: units.select(F.col("node").alias(name), F.col("unit").alias(f"unit_{name}"))

    @F.pandas_udf("double")
    def cosine(left, right):
        return type(left)([np.frombuffer(a) @ np.frombuffer(b) for a, b in zip(left, right)], dtype=float)

    checked = near.filter(close).join(end("a"), "a").join(end("b"), "b").filter(
        cosine("unit_a", "unit_b") >= threshold)
    return written(near.filter(~close & (F.col("sim") > threshold)).select("a", "b").unionByName(
        checked.select("a", "b")))


def _recall(grouped: DataFrame, threshold: float, seed: int) -> float:
    """The share of links found, for a sample of vectors compared with all others."""
    sample = grouped.orderBy(F.xxhash64("node", F.lit(seed))).limit(AUDIT_ROWS).select("node", "group", "unit").collect()
    if not sample:
        return 1.0
    nodes, kin = (np.array([row[i] for row in sample]) for i in (0, 1))
    vectors = np.frombuffer(b"".join(row["unit"] for row in sample)).reshape(len(sample), -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = total = 0
        for batch in batches:
            for at in range(0, batch.num_rows, CELL_ROWS):
                node, group, unit = batch.slice(at, CELL_ROWS).columns
                linked = _doubles(unit) @ vectors.T >= threshold
                linked &= node.to_numpy()[:, None] != nodes
                total += int(linked.sum())
                found += int((linked & (group.to_numpy()[:, None] == kin)).sum())
        yield pa.RecordBatch.from_arrays([pa.array([found]), pa.array([total])], names=["found", "total"])

    found, total = grouped.select("node", "group", "unit").mapInArrow(count, "found long, total long").agg(
        F.sum("found"), F.sum("total")).first()
    return found / total if total else 1.0


def _link_counts(groups: DataFrame, threshold: float) -> DataFrame:
    """Columns node and n_links for the nodes of groups of two or more.

    Angles to the group's own vector bound those between members: if two such angles add up to
    less than the linking angle, the members link.  Only members near the rim of a wide group are
    compared with others, in blocks of both.
    """
    limit = math.acos(threshold)
    wide = written(groups.groupBy("group").agg(F.count("*").alias("n_nodes"), F.sum("copies").alias("n_rows")).filter(
        "n_nodes > 1"))
    centres = groups.filter("node = group").select("group", F.col("unit").alias("centre"))

    @F.pandas_udf("double")
    def angle(left, right):
        cosines = [np.frombuffer(a) @ np.frombuffer(b) for a, b in zip(left, right)]
        return type(left)(np.arccos(np.clip(cosines, -1, 1)), dtype=float)

    members = written(groups.join(wide, "group").join(centres, "group").select(
        "group", "node", "copies", "unit", "n_nodes", "n_rows", angle("unit", "centre").alias("angle")))
    rims = members.groupBy("group").agg(F.max("angle").alias("rim"))
    placed = written(members.join(rims, "group").withColumn(
        "asks", F.col("angle") + F.col("rim") > limit - 1e-6).drop("rim", "angle"))
    blocks = F.ceil(F.col("n_nodes") / BLOCK_ROWS)
    block = F.pmod(F.xxhash64("node"), blocks)
    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    open_groups = placed.filter("asks").select("group").distinct()
    asking = placed.filter("asks").select("group", "node", "copies", "unit", "asks", block.alias("of"), every.alias("to"))
    asked = placed.join(open_groups, "group").select(
        "group", "node", "copies", "unit", F.lit(False).alias("asks"), every.alias("of"), block.alias("to"))

    def count(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        rows, others = table.filter(pa.array(asks)), table.filter(pa.array(~asks))
        copies = others["copies"].to_numpy()
        vectors = _doubles(others["unit"]).T
        n = np.array([], np.int64)
        for at in range(0, len(rows), CELL_ROWS):
            n = np.append(n, (_doubles(rows["unit"].slice(at, CELL_ROWS)) @ vectors >= threshold) @ copies)
        return pa.table({"node": rows["node"], "n": pa.array(n, pa.int64())})

    compared = asking.unionByName(asked).groupBy("group", "of", "to").applyInArrow(count, "node long, n long")
    return compared.groupBy("node").agg((F.sum("n") - 1).alias("n_links")).unionByName(
        placed.filter("not asks").select("node", (F.col("n_rows") - 1).alias("n_links")))


def _whole_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns of sorted batches as arrays, no (key, part) cut in two, codes as unit vectors."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        *columns, code = batch.columns
        now = [column.to_numpy(zero_copy_only=False) for column in columns] + [_matrix(code.to_pylist())]
        held = now if held is None else [np.concatenate(pair) for pair in zip(held, now)]
        last = (held[0] != held[0][-1]) | (held[1] != held[1][-1])
        if last.any():
            cut = int(np.flatnonzero(last)[-1]) + 1
            yield [column[:cut] for column in held]
            held = [column[cut:] for column in held]
    if held is not None:
        yield held


def _matrix(codes) -> np.ndarray:
    """Vectors of length one from byte codes, one in each row."""
    values = np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
    return values / np.sqrt((values * values).sum(1, keepdims=True))


def _doubles(units) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist())).reshape(len(units), -1)
