"""Vector codes against a plain computation with Python's whole numbers."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from starcast.llm import vector_codes


def plain_codes(rows, parts=16, entries=64, rounds=2):
    """Codes, errors, label errors and digest, entry by entry."""
    kept = sorted(
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    )
    width = len(kept[0][1]) // parts
    cut = {i: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for i, v, _ in kept}
    books = [[cut[i][p] for i, *_ in kept[:entries]] for p in range(parts)]

    def nearest(part, point):
        return min((sum((a - b) ** 2 for a, b in zip(point, e)), n) for n, e in enumerate(books[part]))

    for _ in range(rounds):
        members = defaultdict(list)
        for v in cut.values():
            for p, point in enumerate(v):
                members[p, nearest(p, point)[1]].append(point)
        for (p, n), points in members.items():
            books[p][n] = tuple(sum(x) // len(points) for x in zip(*points))
    found = {i: [nearest(p, point) for p, point in enumerate(v)] for i, v in cut.items()}
    error = {i: sum(e for e, _ in v) for i, v in found.items()}
    of_label = defaultdict(int)
    for i, _, label in kept:
        of_label[label] += error[i]
    digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
    return {
        (i, "".join(f"{n:02x}" for _, n in found[i]), error[i], of_label[label], digest) for i, _, label in kept
    }


@pytest.mark.parametrize("n", [3, 64, 400])
def test_codes_match_a_plain_computation(spark, n):
    random = np.random.default_rng(n)
    # Few different values, so that many distances are equal.
    points = random.integers(-3, 4, (n, 32)) / 64 + random.integers(0, 2, (n, 32)) / 300
    rows = [(int(i), v, [None, 1, 2][i % 3]) for i, v in zip(random.permutation(n) * 7, points.tolist())]
    rows += [(-5, None, 1), (-4, [None] * 32, 1), (-3, [float("nan")] + [0.0] * 31, 1), (-2, [float("-inf")] * 32, 2)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>, label int").selectExpr("*", "'x' AS code", "0 AS piece")
    assert set(map(tuple, vector_codes.encode(table).collect())) == plain_codes(rows)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(1, [0.5, 0.25], None)] * 3 + [(2, [0.5], 4)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>, label int")
    found = vector_codes.encode(table).collect()
    assert sorted(r["vec_id"] for r in found) == [1, 1, 1, 2]
    assert all(r["error"] == 0 for r in found)
    assert vector_codes.encode(table.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [1, 4, 1000, 2**25])
def test_tree_search_equals_comparing_all_entries(spread):
    random = np.random.default_rng(spread)
    centres = random.integers(-spread, spread + 1, (8, 4))
    entries = centres[random.integers(8, size=64)] + random.integers(-2, 3, (64, 4))
    points = np.vstack([entries, random.integers(-spread, spread + 1, (5000, 4)), centres])
    found, square, computed = vector_codes.SplitTree(entries).nearest(points)
    every = ((points[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)
    assert (square == every.min(axis=1)).all()
    assert (found == every.argmin(axis=1)).all()
    assert computed < every.size
