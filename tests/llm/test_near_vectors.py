"""Near-duplicate embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starcast.llm import near_vectors


def all_pairs(vectors: dict[int, list[float]], link: float = 0.95) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each vector."""
    ids = sorted(vectors)
    points = np.array([vectors[i] for i in ids])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = points @ points.T >= link
    smallest = np.arange(len(ids))
    while (lower := np.where(linked, smallest, len(ids)).min(axis=1)).tolist() != smallest.tolist():
        smallest = lower
    return {i: (int(n) - 1, ids[s]) for i, n, s in zip(ids, linked.sum(axis=1), smallest)}


def groups(random: np.random.Generator, width: int = 16) -> np.ndarray:
    """Single vectors, and groups whose members are partly in reach of each other."""
    parts = [random.standard_normal((300, width))]
    for size, spread in ((200, 0.03), (150, 0.08), (80, 0.12), (2, 0.01)):
        centre = random.standard_normal(width)
        parts.append(centre + spread * np.linalg.norm(centre) * random.standard_normal((size, width)) / 2)
    return np.vstack(parts)


@pytest.mark.parametrize("shard_size", [1000, 150])
def test_links_and_components_match_all_pairs(spark, shard_size):
    random = np.random.default_rng(5)
    points = groups(random) * random.uniform(0.001, 1000, (732, 1))
    vectors = dict(enumerate(points[random.permutation(len(points))].tolist()))
    # Copies, and vectors that cannot be compared.
    vectors |= {1000: vectors[0], 1001: [2 * x for x in vectors[0]]}
    odd = {2000: None, 2001: [], 2002: [0.0] * 16, 2003: [float("nan")] * 16, 2004: [None] * 16, 2005: [float("inf")] * 16}
    rows = [*vectors.items(), *odd.items(), (0, vectors[0]), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>").selectExpr("*", "1 AS n_links", "2 AS component_id")
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(table, shard_size=shard_size).collect()}
    assert len(found) == len(vectors) + len(odd) + 1
    expected = all_pairs(vectors) | {i: (0, i) for i in [*odd, None]}
    assert {i: (r["n_links"], r["component_id"]) for i, r in found.items()} == expected
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, vector array<float>")
    assert near_vectors.near_duplicate_vectors(empty).count() == 0
    unusable = spark.createDataFrame([(1, None)], "vec_id long, vector array<float>")
    assert near_vectors.near_duplicate_vectors(unusable).collect() == [(1, 0, 1, True)]


def test_graph_finds_the_nearest_vectors():
    random = np.random.default_rng(2)
    points = random.standard_normal((3000, 24)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = near_vectors.SmallWorld(len(points), 24)
    for first in range(0, 3000, 500):
        graph.add(points[first : first + 500])
    queries = random.standard_normal((200, 24)).astype(np.float32)
    found = graph.search(queries, 100)[1][:, :10]
    true = np.argsort(-queries @ points.T, axis=1)[:, :10]
    assert np.mean([len(set(f) & set(t)) / 10 for f, t in zip(found, true)]) > 0.9
