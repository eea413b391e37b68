"""Itemset mining against a brute-force Apriori written from the definitions."""

from __future__ import annotations

import itertools
import math

import pytest
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import functions as F

from starcast.operators import itemsets as its
from starcast.plans import itemsets as plan
from starcast.plans import ratings as ratings_plan
from tests.conftest import table_folder


def brute_force(baskets: list[set], min_count: int) -> dict:
    def support(s):
        return sum(1 for b in baskets if s <= b)

    frequent, level, k = {}, {frozenset([i]) for b in baskets for i in b}, 1
    while level:
        kept = {s: support(s) for s in level}
        kept = {s: c for s, c in kept.items() if c >= min_count}
        frequent.update(kept)
        k += 1
        level = {a | b for a, b in itertools.combinations(kept, 2) if len(a | b) == k}
    return frequent


@pytest.fixture(scope="module")
def sample(spark):
    folder = table_folder("sf0.001")
    latest = ratings_plan.latest_ratings(spark, folder).collect()
    baskets = {}
    for r in latest:
        baskets.setdefault(r.user_id, set()).add(r.business_id)
    return folder, list(baskets.values())


def test_frequent_itemsets_match_brute_force(spark, sample):
    folder, baskets = sample
    expected = brute_force(baskets, max(20, math.ceil(len(baskets) / 200)))
    got = {frozenset(r.items): r.support for r in plan.frequent_itemsets(spark, folder).collect()}
    assert got == expected


def test_lower_support_and_levels(spark, sample):
    folder, baskets = sample
    expected = brute_force(baskets, 10)
    got = plan.frequent_itemsets(spark, folder, min_count=10).collect()
    assert {frozenset(r.items): r.support for r in got} == expected
    assert all(r.size == len(r.items) and list(r.items) == sorted(r.items) for r in got)


@pytest.mark.parametrize("k", [2, 3])
def test_candidates_prune_and_support(spark, sample, k):
    folder, baskets = sample
    frequent = brute_force(baskets, 10)
    prev = [s for s in frequent if len(s) == k - 1]
    cands = {a | b for a, b in itertools.combinations(prev, 2) if len(a | b) == k}
    pruned = {c for c in cands if all(frozenset(x) in frequent for x in itertools.combinations(c, k - 1))}
    got_c = {frozenset(r.items) for r in plan.candidate_itemsets(spark, folder, k=k, min_count=10).collect()}
    got_p = {frozenset(r.items) for r in plan.prune_itemsets(spark, folder, k=k, min_count=10).collect()}
    got_s = {frozenset(r.items): r.support for r in plan.itemset_support(spark, folder, k=k, min_count=10).collect()}
    assert got_c == cands
    assert got_p == pruned
    expected_support = {c: sum(1 for b in baskets if c <= b) for c in pruned}
    assert got_s == {c: n for c, n in expected_support.items() if n > 0}


def test_prune_example(spark):
    # Frequent pairs {a,b}, {a,c}, {b,c}, {b,d}: only {a,b,c} survives pruning.
    frequent = spark.createDataFrame(
        [(["a", "b"],), (["a", "c"],), (["b", "c"],), (["b", "d"],)], "items array<string>"
    )
    cands = its.candidate_itemsets(frequent, 3)
    assert {tuple(r.items) for r in cands.collect()} == {("a", "b", "c"), ("a", "b", "d"), ("b", "c", "d")}
    pruned = its.prune_itemsets(cands, frequent, 3)
    assert [tuple(r.items) for r in pruned.collect()] == [("a", "b", "c")]


def test_pairs_equal_co_rater_counts(spark, sample):
    folder, _ = sample
    pairs = {(r.business_id, r.neighbor_id): r.support for r in plan.frequent_business_pairs(spark, folder).collect()}
    counts = ratings_plan.co_rater_counts(spark, folder).where(F.col("n_co") >= 20).collect()
    assert pairs == {(r.business_id, r.neighbor_id): r.n_co for r in counts}


def test_fpgrowth_agrees_with_levelwise(spark, sample):
    folder, baskets = sample
    latest = ratings_plan.latest_ratings(spark, folder)
    arrays = latest.groupBy("user_id").agg(F.collect_set("business_id").alias("items"))
    # Half a basket less makes the rounded-up threshold exactly 10.
    fp = FPGrowth(itemsCol="items", minSupport=9.5 / len(baskets)).fit(arrays).freqItemsets
    lw = its.mine_frequent_itemsets(its.basket_items(latest), 10)
    assert {frozenset(r.items): r.freq for r in fp.collect()} == {
        frozenset(r.items): r.support for r in lw.collect()
    }
