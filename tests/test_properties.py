"""Properties of the CF predictor on small generated rating sets.

The predictor is compared with a direct Python implementation of the
definitions using exact fractions for every sum, and checked for the
invariants the definitions imply.  Generated ids and ratings are synthetic.
"""

from __future__ import annotations

import datetime
import math
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starcast.functions.scalars import blend
from starcast.operators import neighbors as nb
from starcast.operators import ratings as rt
from starcast.operators import similarity as sim

USERS = ["u1", "u2", "u3", "u4", "u5"]
ITEMS = ["a", "b", "c", "d"]
STARS = [1.0, 1.5, 2.0, 3.0, 4.0, 4.5, 5.0, 0.0, None]

rating = st.tuples(st.sampled_from(USERS), st.sampled_from(ITEMS), st.sampled_from(STARS))
pair = st.tuples(st.sampled_from(USERS + ["u9"]), st.sampled_from(ITEMS + ["z"]))


def direct_predictions(rows, pairs, k, mean_mode, both_new):
    valid = [(i, u, b, s) for i, (u, b, s) in enumerate(rows) if s is not None and 1 <= s <= 5]
    latest = {}
    for i, u, b, s in valid:
        latest[(u, b)] = (i, s)  # later rows have later dates
    r = {key: Fraction(s) for key, (_, s) in latest.items()}
    users = {u for u, _ in r}
    items = {b for _, b in r}

    def distinct_mean(values):
        d = set(values)
        return Fraction(sum(Fraction(x) for x in d), len(d))

    dmean_b = {b: distinct_mean([s for _, _, bb, s in valid if bb == b]) for b in items}
    dmean_u = {u: distinct_mean([s for _, uu, _, s in valid if uu == u]) for u in users}
    if mean_mode == "distinct":
        mu = dmean_b
    else:
        mu = {b: sum(v for (_, bb), v in r.items() if bb == b) / sum(1 for (_, bb) in r if bb == b) for b in items}
    raters = {b: {u for (u, bb) in r if bb == b} for b in items}
    out = {}
    for u, i in set(pairs):
        if u in users and i in items:
            cands = []
            for (uu, j), rating_uj in r.items():
                if uu != u:
                    continue
                common = raters[i] & raters[j]
                if not common:
                    w = float(min(mu[i], mu[j]) / max(mu[i], mu[j]))
                elif i == j:
                    w = 1.0
                else:
                    sxy = sum((r[(c, i)] - mu[i]) * (r[(c, j)] - mu[j]) for c in common)
                    sxx = sum((r[(c, i)] - mu[i]) ** 2 for c in common)
                    syy = sum((r[(c, j)] - mu[j]) ** 2 for c in common)
                    w = 1.0 if sxx == 0 or syy == 0 else float(sxy) / (math.sqrt(sxx) * math.sqrt(syy))
                cands.append((w, j, float(rating_uj)))
            cands.sort(key=lambda t: (-round(t[0], 9), t[1]))
            kept = [(w, x) for w, _, x in cands[:k] if w > 0]
            den = sum(w for w, _ in kept)
            out[(u, i)] = 3.0 if not kept else min(5.0, max(1.0, sum(w * x for w, x in kept) / den))
        elif u in users:
            out[(u, i)] = float(dmean_u[u])
        elif i in items:
            out[(u, i)] = float(dmean_b[i])
        else:
            out[(u, i)] = both_new
    return out


def _frames(spark, rows, pairs, partitions):
    base = datetime.datetime(2021, 1, 1)
    reviews = spark.createDataFrame(
        [
            (f"r{i:03d}", u, b, s, base + datetime.timedelta(hours=i), base + datetime.timedelta(hours=i))
            for i, (u, b, s) in enumerate(rows)
        ],
        "review_id string, user_id string, business_id string, stars double, "
        "review_date timestamp, loaded_at timestamp",
    ).repartition(partitions)
    holdout = spark.createDataFrame(
        [(i, u, b, None) for i, (u, b) in enumerate(pairs)],
        "line_id bigint, user_id string, business_id string, stars double",
    )
    return reviews, holdout


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.lists(rating, min_size=1, max_size=25),
    pairs=st.lists(pair, min_size=1, max_size=8),
    partitions=st.integers(min_value=1, max_value=5),
)
def test_cf_matches_exact_definition(spark, rows, pairs, partitions):
    reviews, holdout = _frames(spark, rows, pairs, partitions)
    index = nb.RatingIndex(reviews)
    for settings_, mode in ((nb.ITEM_CF, "distinct"), (nb.HYBRID_CF.with_(k=2), "all")):
        got = {(r.user_id, r.business_id): r.prediction for r in nb.predict(holdout, index, settings_).collect()}
        expected = direct_predictions(rows, pairs, settings_.k, mode, settings_.both_new_score)
        assert set(got) == set(expected)
        for key, value in expected.items():
            assert math.isclose(got[key], value, abs_tol=1e-9), (key, got[key], value)
            assert 1.0 <= got[key] <= 5.0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(rating, min_size=2, max_size=30))
def test_weights_symmetric_and_bounded(spark, rows):
    reviews, _ = _frames(spark, rows, [("u1", "a")], 2)
    valid = rt.valid_rating_rows(reviews)
    latest = rt.latest_ratings(valid)
    w = {(r.business_id, r.neighbor_id): r.weight for r in sim.pearson_similarity(valid, latest).collect()}
    assert all(-1.0 - 1e-12 <= x <= 1.0 + 1e-12 for x in w.values())
    assert all(a < b for a, b in w)
    co = {(r.business_id, r.neighbor_id) for r in sim.co_rater_counts(latest).collect()}
    assert set(w) == co


def test_blend_laws(spark):
    df = spark.createDataFrame([(2.0, 4.0), (5.0, 1.0), (3.0, None)], "cf double, model double")
    rows = df.select(
        blend("cf", "model", 0.0).alias("zero"),
        blend("cf", "model", 1.0).alias("one"),
        blend("cf", "model", 0.01).alias("mix"),
        "cf",
        "model",
    ).collect()
    for r in rows:
        if r.model is None:
            assert r.mix is None
        else:
            assert r.zero == r.model and r.one == r.cf
            assert math.isclose(r.mix, 0.01 * r.cf + 0.99 * r.model)
    assert df.where(F.col("cf").isNull()).count() == 0
