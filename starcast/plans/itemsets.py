"""Frequent-itemset jobs: businesses rated together by many users.

Baskets are the users' current rating histories (one basket per user).  The
default minimum support is ``max(20, ceil(baskets / 200))``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import itemsets as its
from starcast.operators import ratings as rt
from starcast.sources import tables

DEFAULT_K = 3


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return rt.latest_ratings(rt.valid_rating_rows(tables.reviews(spark, folder)))


def _min_count_column(latest: DataFrame):
    """The default minimum support as a scalar subquery (no driver round trip)."""
    n = latest.select(F.count_distinct("user_id")).scalar()
    return F.greatest(
        F.lit(its.MIN_SUPPORT_FLOOR), F.ceil(n / F.lit(its.MIN_SUPPORT_DIVISOR))
    )


def frequent_itemsets(
    spark: SparkSession, folder: str, min_count: int | None = None
) -> DataFrame:
    latest = _latest(spark, folder)
    if min_count is None:
        n_baskets = latest.select("user_id").distinct().count()
        min_count = its.default_min_count(n_baskets)
    return its.mine_frequent_itemsets(its.basket_items(latest), min_count)


def frequent_businesses(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest(spark, folder)
    return its.frequent_singletons(its.basket_items(latest), _min_count_column(latest))


def frequent_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    latest = _latest(spark, folder)
    return its.frequent_pairs(its.basket_items(latest), _min_count_column(latest))


def business_association_rules(
    spark: SparkSession, folder: str, min_count: int | None = None
) -> DataFrame:
    """Rules "who rated these businesses also rated that one" from the frequent itemsets."""
    n_baskets = _latest(spark, folder).select("user_id").distinct().count()
    return its.association_rules(frequent_itemsets(spark, folder, min_count), n_baskets)


def candidate_itemsets(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, min_count: int | None = None
) -> DataFrame:
    frequent = frequent_itemsets(spark, folder, min_count)
    return its.candidate_itemsets(frequent, k)


def prune_itemsets(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, min_count: int | None = None
) -> DataFrame:
    frequent = frequent_itemsets(spark, folder, min_count)
    return its.prune_itemsets(its.candidate_itemsets(frequent, k), frequent, k)


def itemset_support(
    spark: SparkSession, folder: str, k: int = DEFAULT_K, min_count: int | None = None
) -> DataFrame:
    latest = _latest(spark, folder)
    frequent = frequent_itemsets(spark, folder, min_count)
    pruned = its.prune_itemsets(its.candidate_itemsets(frequent, k), frequent, k)
    return its.itemset_support(pruned, its.basket_items(latest))
