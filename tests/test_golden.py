"""A hand-checked example that reaches every weight case and cold-start route.

Sixteen training ratings over items A-E; user u4 rated B twice (2, later 4).
Weights against target A with distinct-value means: B positive Pearson,
C negative Pearson, D no co-rater (mean ratio), E zero norm.  Expected values
were derived by hand from the definitions.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from starcast.operators import neighbors as nb

RATINGS = [
    ("u1", "A", 5), ("u1", "B", 4), ("u1", "C", 1), ("u1", "E", 3),
    ("u2", "A", 5), ("u2", "B", 5), ("u2", "C", 2),
    ("u3", "A", 2), ("u3", "B", 1), ("u3", "C", 5),
    ("u4", "B", 2), ("u4", "C", 3), ("u4", "D", 5), ("u4", "E", 3),
    ("u5", "C", 4),
    ("u4", "B", 4),  # the later rating of (u4, B) replaces the first
]

# (user, item, label, item-based, hybrid CF half, hybrid CF half with K = 2)
EXPECTED = [
    ("u4", "A", 4.0, 3.887313, 3.927696, 3.491377),
    ("u5", "A", 2.0, 3.0, 3.0, 3.0),
    ("u1", "A", 5.0, 4.0, 4.0, 4.0),
    ("u1", "Z", 3.0, 3.25, 3.25, 3.25),
    ("u2", "Z", 4.0, 3.5, 3.5, 3.5),
    ("u9", "A", 4.0, 3.5, 3.5, 3.5),
    ("u9", "Z", 1.0, 2.5, 3.0, 3.0),
]


@pytest.fixture(scope="module")
def golden(spark):
    base = datetime.datetime(2020, 1, 1)
    reviews = spark.createDataFrame(
        [
            (f"r{i:02d}", u, b, float(s), base + datetime.timedelta(days=i), base + datetime.timedelta(days=i))
            for i, (u, b, s) in enumerate(RATINGS)
        ],
        "review_id string, user_id string, business_id string, stars double, "
        "review_date timestamp, loaded_at timestamp",
    )
    pairs = spark.createDataFrame(
        [(i, u, b, label) for i, (u, b, label, *_) in enumerate(EXPECTED)],
        "line_id bigint, user_id string, business_id string, stars double",
    )
    return nb.RatingIndex(reviews), pairs


def _predictions(index, pairs, settings):
    return {(r.user_id, r.business_id): r.prediction for r in nb.predict(pairs, index, settings).collect()}


@pytest.mark.parametrize(
    "settings,column",
    [(nb.ITEM_CF, 3), (nb.HYBRID_CF, 4), (nb.HYBRID_CF.with_(k=2), 5)],
)
def test_golden_predictions(golden, settings, column):
    index, pairs = golden
    got = _predictions(index, pairs, settings)
    for row in EXPECTED:
        assert got[(row[0], row[1])] == pytest.approx(row[column], abs=1e-6), row


def test_golden_weights_and_cases(golden):
    index, pairs = golden
    warm = nb.warm_pairs(pairs.where(F.col("user_id") == "u4"), index)
    weights = {
        r.neighbor_id: (r.weight, r.kind)
        for r in nb.neighbor_weights(warm, index, nb.ITEM_CF).collect()
    }
    assert weights["B"][0] == pytest.approx(0.962250, abs=1e-6)
    assert weights["B"][1] == "pearson"
    assert weights["C"][0] == pytest.approx(-0.962250, abs=1e-6)
    assert weights["D"] == (pytest.approx(0.7), "mean_ratio")
    assert weights["E"] == (1.0, "zero_norm")
    all_means = {
        r.neighbor_id: r.weight for r in nb.neighbor_weights(warm, index, nb.HYBRID_CF).collect()
    }
    assert all_means["B"] == pytest.approx(0.966092, abs=1e-6)
    assert all_means["C"] == pytest.approx(-0.952579, abs=1e-6)
    assert all_means["D"] == pytest.approx(0.8)
    assert all_means["E"] == 1.0


def test_routes(golden):
    index, pairs = golden
    routes = {(r.user_id, r.business_id): r.route for r in nb.cold_start_routes(pairs, index).collect()}
    assert routes[("u4", "A")] == "warm"
    assert routes[("u1", "Z")] == "new_business"
    assert routes[("u9", "A")] == "new_user"
    assert routes[("u9", "Z")] == "both_new"


def test_exclude_self_drops_own_business(golden):
    index, pairs = golden
    u1a = pairs.where((F.col("user_id") == "u1") & (F.col("business_id") == "A"))
    warm = nb.warm_pairs(u1a, index)
    with_self = {r.neighbor_id for r in nb.candidate_neighbors(warm, index.latest).collect()}
    without = {r.neighbor_id for r in nb.candidate_neighbors(warm, index.latest, exclude_self=True).collect()}
    assert with_self - without == {"A"}
    # Neighbours B (4, weight .96) and E (3, weight 1) remain.
    got = _predictions(index, u1a, nb.ITEM_CF.with_(exclude_self=True))[("u1", "A")]
    assert got == pytest.approx((0.962250 * 4 + 3) / 1.962250, abs=1e-6)


def test_rating_vectors_both_ways(golden):
    from starcast.operators import ratings as rt

    index, pairs = golden
    by_item = {r.business_id: r.ratings for r in rt.business_rating_maps(index.latest).collect()}
    assert by_item["B"] == {"u1": 4.0, "u2": 5.0, "u3": 1.0, "u4": 4.0}
    predictions = nb.predict(pairs, index, nb.ITEM_CF)
    by_user = {
        r.user_id: r.scores
        for r in rt.rating_vectors(predictions, "user_id", "business_id", "prediction", "scores").collect()
    }
    assert set(by_user["u1"]) == {"A", "Z"}
    assert by_user["u9"]["Z"] == 2.5
