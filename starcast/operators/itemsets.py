"""Frequent itemsets of businesses, with users' rated sets as baskets.

An itemset's support is the number of baskets that contain all its items;
``min_count`` is an absolute count.  Mining is level-wise Apriori over
basket *memberships* (one row per basket and item), so no basket is ever
gathered into a single row, however many items one user rated:

* level 1 counts memberships per item,
* :func:`candidate_itemsets` joins frequent (k-1)-sets that share k-2 items,
* :func:`prune_itemsets` keeps candidates whose (k-1)-subsets are all frequent,
* :func:`itemset_support` counts the baskets containing each candidate among
  those of its rarest item.

Each level is check-pointed (written to the session's checkpoint folder)
before the next one is built, which cuts the lineage that would otherwise
nest every earlier level twice per level; the loop ends at the first empty
level.

Itemsets are sorted arrays of distinct ids.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Buckets per side of the grid that spreads all pairs of frequent items over
# PAIR_GRID * (PAIR_GRID + 1) / 2 join keys.
PAIR_GRID = 16

# Default minimum support: at least MIN_SUPPORT_FLOOR baskets, and at least one
# basket in MIN_SUPPORT_DIVISOR.
MIN_SUPPORT_FLOOR = 20
MIN_SUPPORT_DIVISOR = 200


def basket_items(latest: DataFrame) -> DataFrame:
    """basket_id, item: one basket per user, one row per business the user rated."""
    return latest.select(F.col("user_id").alias("basket_id"), F.col("business_id").alias("item")).distinct()


def default_min_count(n_baskets: int) -> int:
    return max(MIN_SUPPORT_FLOOR, math.ceil(n_baskets / MIN_SUPPORT_DIVISOR))


def mine_frequent_itemsets(items: DataFrame, min_count: int) -> DataFrame:
    """items, size, support of every itemset in at least ``min_count`` baskets.

    ``items`` holds basket memberships (basket_id, item).  Levels are built
    one after another; each is check-pointed and counted, and mining stops at
    the first empty level.
    """
    spark = items.sparkSession
    items = items.persist(StorageLevel.MEMORY_AND_DISK)
    level = (
        frequent_singletons(items, min_count)
        .select(F.array("business_id").alias("items"), F.col("support"))
        .checkpoint(eager=True)
    )
    levels = [level]
    k = 2
    while level.count() > 0:
        if k == 2:
            # Pairs: a basket self-join over memberships of frequent items is
            # far cheaper than matching every candidate pair against baskets.
            counted = frequent_pairs(items, min_count).select(
                F.array("business_id", "neighbor_id").alias("items"), "support"
            )
        else:
            candidates = prune_itemsets(candidate_itemsets(level, k), level, k)
            counted = itemset_support(candidates, items).where(F.col("support") >= min_count)
        level = counted.checkpoint(eager=True)
        levels.append(level)
        k += 1
    result = spark.createDataFrame([], "items array<string>, support bigint")
    for lv in levels:
        result = result.unionByName(lv.select("items", F.col("support").cast("bigint")))
    return result.select("items", F.size("items").alias("size"), "support")


def association_rules(itemsets: DataFrame, n_baskets: int) -> DataFrame:
    """One rule per itemset of two or more items and each item in it.

    ``itemsets`` are all frequent ones (items, support) of ``n_baskets`` baskets.
    The ``consequent`` is the item and the ``antecedent`` the others.
    ``confidence`` is the share of the antecedent's baskets that also hold the
    consequent; ``lift`` is that share against the consequent's share of all baskets.
    """
    rules = itemsets.where(F.size("items") > 1).select(
        "items", F.col("support"), F.explode("items").alias("consequent")
    )
    rules = rules.select(
        F.array_sort(F.array_except("items", F.array("consequent"))).alias("antecedent"), "consequent", "support"
    )
    before = itemsets.select(F.array_sort("items").alias("antecedent"), F.col("support").alias("n_antecedent"))
    single = itemsets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("support").alias("n_consequent")
    )
    confidence = F.col("support") / F.col("n_antecedent")
    # One division of whole numbers, so the two rules of a pair have the same lift.
    lift = (F.col("support") * F.lit(float(n_baskets))) / (F.col("n_antecedent") * F.col("n_consequent"))
    return rules.join(before, "antecedent").join(single, "consequent").select(
        "antecedent", "consequent", "support", confidence.alias("confidence"), lift.alias("lift")
    )


def frequent_singletons(items: DataFrame, min_count) -> DataFrame:
    """business_id, support of items in at least ``min_count`` baskets (a column or int)."""
    threshold = min_count if not isinstance(min_count, int) else F.lit(min_count)
    return (
        items.groupBy(F.col("item").alias("business_id"))
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= threshold)
    )


def frequent_pairs(items: DataFrame, min_count) -> DataFrame:
    """business_id < neighbor_id, support for pairs in at least ``min_count`` baskets.

    By the Apriori property only frequent single items can form a frequent
    pair, so the basket self-join only sees memberships of frequent items.
    """
    threshold = min_count if not isinstance(min_count, int) else F.lit(min_count)
    frequent = frequent_singletons(items, min_count).select(F.col("business_id").alias("item"))
    kept = items.join(frequent, "item", "left_semi")
    a = kept.select("basket_id", F.col("item").alias("business_id"))
    b = kept.select("basket_id", F.col("item").alias("neighbor_id"))
    return (
        a.join(b, "basket_id")
        .where(F.col("business_id") < F.col("neighbor_id"))
        .groupBy("business_id", "neighbor_id")
        .agg(F.count(F.lit(1)).alias("support"))
        .where(F.col("support") >= threshold)
    )


def _with_id(itemsets: DataFrame) -> DataFrame:
    return itemsets.select(F.col("items"), F.to_json(F.col("items")).alias("set_id"))


def candidate_itemsets(frequent: DataFrame, k: int) -> DataFrame:
    """Distinct k-item unions of two frequent (k-1)-sets sharing k-2 items.

    For k >= 3 every (k-1)-set is keyed by each of its (k-2)-subsets and the
    sets are joined on that key, so only sets that share k-2 items ever meet.
    For k = 2 every two frequent items form a candidate (at most total
    memberships / min_count items exist).  The items are hashed into
    ``PAIR_GRID`` buckets and each bucket pair (b1 <= b2) is one join key,
    so the pairs are produced by equi-joins spread over the bucket pairs
    instead of a nested-loop product.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    prev = frequent.where(F.size("items") == k - 1).select("items")
    if k == 2:
        spark = frequent.sparkSession
        items = prev.select(F.element_at("items", 1).alias("item")).withColumn(
            "bucket", F.pmod(F.xxhash64("item"), F.lit(PAIR_GRID))
        )
        grid = spark.range(PAIR_GRID).select(
            F.col("id").alias("b1"), F.explode(F.sequence("id", F.lit(PAIR_GRID - 1))).alias("b2")
        )
        left = items.select(F.col("item").alias("a"), F.col("bucket").alias("b1")).join(grid, "b1")
        right = items.select(F.col("item").alias("b"), F.col("bucket").alias("b2"))
        pairs = left.join(right, "b2").where(
            (F.col("b1") < F.col("b2")) | (F.col("a") < F.col("b"))
        )
        return pairs.select(F.array_sort(F.array("a", "b")).alias("items"))
    keyed = prev.select(
        "items",
        F.explode(F.transform("items", lambda x: F.array_remove(F.col("items"), x))).alias("key"),
    )
    a = keyed.select(F.col("items").alias("left"), "key")
    b = keyed.select(F.col("items").alias("right"), "key")
    unions = (
        a.join(b, "key")
        .where(F.col("left") < F.col("right"))
        .select(F.array_sort(F.array_union("left", "right")).alias("items"))
        .where(F.size("items") == k)
    )
    return unions.distinct()


def prune_itemsets(candidates: DataFrame, frequent: DataFrame, k: int) -> DataFrame:
    """Candidates whose every (k-1)-subset is a frequent itemset."""
    subsets = _with_id(candidates).select(
        "set_id",
        "items",
        F.explode(F.transform("items", lambda x: F.array_remove(F.col("items"), x))).alias("sub"),
    )
    prev = frequent.where(F.size("items") == k - 1).select(F.col("items").alias("sub"))
    matched = subsets.join(prev, "sub", "left_semi")
    return (
        matched.groupBy("set_id", "items")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == k)
        .select("items")
    )


def itemset_support(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """items, support: baskets containing every item of each candidate.

    Only the baskets of a candidate's rarest item are looked at, so an item in
    very many baskets does not repeat them for every candidate it is part of.
    The other items are matched on basket and item together.  Candidates in no
    basket are omitted.
    """
    sizes = items.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    members = _with_id(candidates).select("set_id", "items", F.explode("items").alias("item"))
    rarest = members.join(sizes, "item").groupBy("set_id", "items").agg(F.min_by("item", "n").alias("item"))
    wanted = rarest.join(items, "item").select("set_id", "items", "basket_id", F.explode("items").alias("item"))
    hits = wanted.join(items, ["basket_id", "item"]).groupBy("set_id", "items", "basket_id").agg(
        F.count(F.lit(1)).alias("m")
    )
    return (
        hits.where(F.col("m") == F.size("items"))
        .groupBy("items")
        .agg(F.count(F.lit(1)).alias("support"))
    )
