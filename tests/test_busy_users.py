"""Users with very many ratings: their co-ratings count, but are not listed."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starcast.operators import neighbors as nb
from starcast.operators import similarity as sim


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up ratings in which some users rate most businesses, and pairs to score."""
    rng = random.Random(5)
    rows = [
        (f"u{u:02}", f"b{b:02}", float(rng.randint(1, 5)))
        for u in range(24) for b in range(16) if rng.random() < (0.9 if u % 6 == 0 else 0.2)
    ]
    latest = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    pairs = [(f"u{u:02}", f"b{b:02}") for u in range(25) for b in range(17) if (u + b) % 3 == 0]
    return latest, spark.createDataFrame(pairs, "user_id string, business_id string")


@pytest.mark.parametrize(
    "settings", [nb.ITEM_CF, nb.HYBRID_CF, nb.ITEM_CF.with_(default_vote=3.7), nb.ITEM_CF.with_(exclude_self=True)]
)
def test_weights_count_busy_users_without_listing_their_co_ratings(tables, settings, monkeypatch):
    latest, pairs = tables
    longest = []
    listed = sim.coded_pair_sums

    def watched(history, needed):
        longest.append(history.groupBy("user_id").count().agg(F.max("count")).first()[0])
        return listed(history, needed)

    monkeypatch.setattr(sim, "coded_pair_sums", watched)
    found = []
    for busy in (1000, 6):
        monkeypatch.setattr(sim, "BUSY", busy)
        index = nb.RatingIndex(latest, latest=latest)
        weights = nb.neighbor_weights(nb.warm_pairs(pairs, index), index, settings)
        found.append(sorted(weights.withColumn("weight", F.round("weight", 12)).collect()))
        index.unpersist()
    assert longest[0] > 6 >= longest[1]
    assert found[0] == found[1]
    assert {r.kind for r in found[0]} >= {"pearson"}
