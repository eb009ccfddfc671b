"""Near-duplicate embeddings against a comparison of all pairs, over made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tickwise.llm import queries, vector_links

NAN, INF = float("nan"), float("inf")


def _plain(vectors, threshold=0.9):
    """Links and smallest reachable id of every vector, from all pairs."""
    size = max(len(v or []) for v in vectors.values())
    units = {}
    for key, vector in vectors.items():
        values = np.array([NAN if x is None else x for x in vector or []] + [0.0] * (size - len(vector or [])))
        length = np.sqrt(values @ values)
        units[key] = values / length if np.isfinite(length) and length > 0 else np.zeros(size)
    keys = np.array(sorted(vectors))
    matrix = np.array([units[key] for key in keys])
    linked = matrix @ matrix.T >= threshold
    np.fill_diagonal(linked, False)
    root = keys.copy()
    while True:
        low = np.minimum(root, np.where(linked, root, keys.max()).min(1, initial=keys.max()))
        if (low == root).all():
            return {int(k): (int(n), int(r)) for k, n, r in zip(keys, linked.sum(1), root)}
        root = low


def _clouds(seed, size=24, n_single=900):
    """Single vectors, groups of near and equal copies, and a chain whose ends are far apart."""
    draw = np.random.default_rng(seed)
    unit = lambda: (v := draw.standard_normal(size)) / np.linalg.norm(v)
    rows = [unit() for _ in range(n_single)]
    for copies, spread in [(2, .05)] * 60 + [(5, .2)] * 20 + [(300, .1), (120, .28), (40, 0)]:
        centre = unit()
        rows += [centre + spread * unit() for _ in range(copies)]
    a, b = unit(), unit()
    rows += [np.cos(t) * a + np.sin(t) * b for t in np.linspace(0, 1.5, 9)]
    draw.shuffle(rows)
    return {i: row.tolist() for i, row in enumerate(rows)}


@pytest.mark.parametrize("cell_rows", [1024, 128])
def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(vector_links, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 50)
    vectors = _clouds(cell_rows)
    frame = spark.createDataFrame([(*row, 1) for row in vectors.items()], "key long, v array<double>, node int")
    found = {r["id"]: (r["n_links"], r["component"]) for r in vector_links.vector_groups(frame, "key", "v").collect()}
    wanted = _plain(vectors)
    assert found.keys() == wanted.keys()
    total = sum(n for n, _ in wanted.values())
    assert all(n <= wanted[key][0] for key, (n, _) in found.items())
    assert sum(n for n, _ in found.values()) >= 0.97 * total
    assert sum(found[key][1] == wanted[key][1] for key in wanted) >= 0.97 * len(wanted)


def test_vectors_without_direction_link_with_nothing(spark, tmp_path):
    odd = [None, [], [0.0, 0.0], [1.0, None], [NAN, 1.0], [INF, 0.0], [-INF, 1.0], [1.0, 0.0], [2.0, 0.0], [3.0, -0.0],
           [1.0], [1e-30, 0.0], [-1.0, 0.0], [1.0, 0.3], [0.3, 1.0]]
    spark.createDataFrame([(i, v, None) for i, v in enumerate(odd)], "vec_id long, embedding array<float>, label int"
                          ).write.parquet(f"file://{tmp_path}/embeddings.parquet")
    found = queries.embedding_groups(spark, f"file://{tmp_path}").collect()
    wanted = _plain(dict(enumerate(odd)))
    assert {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found} == wanted
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found)


def test_no_vectors_and_null_ids(spark):
    frame = spark.createDataFrame([(None, [1.0]), (None, [2.0]), ("b", [3.0]), ("a", [0.0])], "id string, v array<double>")
    found = vector_links.vector_groups(frame, "id", "v").collect()
    assert sorted((r["id"] or "", r["n_links"], r["component"]) for r in found) == [
        ("", 2, "b"), ("", 2, "b"), ("a", 0, "a"), ("b", 2, "b")]
    assert vector_links.vector_groups(frame.limit(0), "id", "v").count() == 0
