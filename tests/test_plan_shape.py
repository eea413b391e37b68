"""The CF plan stays on the JVM and never builds a Cartesian product."""

from __future__ import annotations

import re

from starcast.plans import item_cf, ratings
from tests.conftest import table_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_item_cf_plan_has_no_python_or_cartesian(spark):
    plan = _plan(item_cf.item_cf_batch(spark, table_folder("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_prunes_columns_and_pushes_filters(spark):
    df = ratings.business_distinct_means(spark, table_folder("sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert "PushedFilters: [IsNotNull(stars)" in plan


def test_top_k_uses_group_limit(spark):
    plan = _plan(item_cf.top_neighbors_50(spark, table_folder("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_candidates_and_co_ratings_are_shuffled_without_ids(spark):
    """They outnumber the ratings many times, so only short codes of their ids travel."""
    plan = _plan(item_cf.top_neighbors_50(spark, table_folder("sf0.001")))
    keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert any(k.startswith("pair#") for k in keys)
    assert not any("neighbor_id#" in k for k in keys)


def test_co_ratings_meet_at_the_business_with_fewer_raters(spark):
    """They are shuffled once, before any sum, and never by the two ids of a pair."""
    for query in (ratings.pair_moments, ratings.pearson_similarity_all, ratings.default_vote_similarity):
        keys = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", _plan(query(spark, table_folder("sf0.001"))))
        assert any(k.startswith("rarer_code#") for k in keys)
        assert not any("business_id#" in k and "neighbor_id#" in k for k in keys)


def test_co_raters_are_counted_after_the_shuffle(spark):
    plan = _plan(ratings.co_rater_counts(spark, table_folder("sf0.001")))
    assert re.search(r"Exchange hashpartitioning\(business_id#\d+, neighbor_id#\d+, \d+\), REPARTITION_BY_COL", plan)


def test_codes_do_not_depend_on_partitions(spark):
    from starcast.operators import similarity as sim

    rows = spark.range(5000).selectExpr("cast(id as string) as name")
    codes = [{r.name: r.code for r in sim.with_codes(rows.repartition(n), "name").collect()} for n in (1, 7)]
    assert codes[0] == codes[1]
    assert len(set(codes[0].values())) == 5000


def test_hot_user_self_join_is_split(spark):
    """One user holding a third of all ratings: the co-rating join is skew-split."""
    import random

    from pyspark.sql import functions as F

    from starcast.operators import similarity as sim

    rng = random.Random(1)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789-_"

    def synthetic_id():
        return "".join(rng.choice(alphabet) for _ in range(22))

    businesses = [synthetic_id() for _ in range(3000)]
    rows = [("hot", b, float(rng.randint(1, 5))) for b in businesses]
    rows += [(synthetic_id(), rng.choice(businesses), float(rng.randint(1, 5))) for _ in range(6000)]
    latest = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.shuffle.partitions": "32",
    }
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = sim.co_rater_counts(latest).agg(F.count(F.lit(1)).alias("pairs"))
        n = df.collect()[0]["pairs"]
        plan = _plan(df)
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert n >= 3000 * 2999 // 2  # the hot user alone co-rates every pair of its businesses
    assert "SortMergeJoin(skew=true)" in plan
