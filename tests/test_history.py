"""Cores of the ratings, and features without hindsight."""

from __future__ import annotations

from collections import Counter

import pytest
from starcast.plans import features, ratings
from tests.conftest import table_folder


def peeled(edges: set) -> dict:
    """The largest k whose core has each edge, by removing whatever has too few edges."""
    core, left, k = {}, set(edges), 1
    while left:
        while True:
            degrees = Counter(n for u, b in left for n in (("u", u), ("b", b)))
            weak = {(u, b) for u, b in left if degrees["u", u] < k or degrees["b", b] < k}
            if not weak:
                break
            left -= weak
        core |= dict.fromkeys(left, k)
        k += 1
    return core


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_cores_equal_peeling(spark, name):
    found = ratings.rating_cores(spark, table_folder(name)).collect()
    got = {(r.user_id, r.business_id): r.core for r in found}
    assert len(found) == len(got) and got == peeled(set(got))
    assert max(got.values()) > 1


def test_no_ratings_have_no_cores(spark):
    assert ratings.cores.rating_cores(spark.createDataFrame([], "user_id string, business_id string, stars double")).count() == 0


def test_core_rounds_shuffle_numbers_instead_of_ids(spark, monkeypatch):
    """Every round moves all ratings, and ids are several times as long."""
    from starcast.operators import cores

    justified, types = cores._justified, set()

    def watched(edges, bounds, by, other):
        types.update(kind for _, kind in edges.dtypes)
        return justified(edges, bounds, by, other)

    monkeypatch.setattr(cores, "_justified", watched)
    rows = [("u1", "b1", 5.0), ("u1", "b2", 4.0), ("u2", "b1", 3.0), ("u2", "b2", 2.0), ("u3", "b1", 1.0)]
    found = cores.rating_cores(spark.createDataFrame(rows, "user_id string, business_id string, stars double"))
    assert {(r.user_id, r.business_id): r.core for r in found.collect()} == {
        ("u1", "b1"): 2, ("u1", "b2"): 2, ("u2", "b1"): 2, ("u2", "b2"): 2, ("u3", "b1"): 1
    }
    assert types == {"bigint"}
