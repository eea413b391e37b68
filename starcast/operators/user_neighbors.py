"""User-based collaborative filtering: what similar users gave the same business.

A pair (u, i) is predicted from the raters of i, each weighted by how alike it and u
rated the businesses that both know, and by the ratio of their means where they know
none in common.  The K most similar raters are found without comparing u with every
rater of a popular business:

* No weight is above 1 and ties go to the lower id, so the raters of i are searched in
  the order of their ids.  Once K of them have the weight 1, no later one can be among
  the K, and the search for this pair ends (:data:`STEPS`).
* Raters that share another business with u are found from the businesses that each of
  them rated beside i (:func:`_acquainted`).
* All others have a weight that depends on two numbers only, their mean and their
  rating of i.  They are counted per such class, and only as many of the best classes'
  first members are fetched as can be among the K (:func:`_strangers`).

So a popular business costs no more than its share, and the result is exact.  Pairs,
businesses and raters are known by numbers while they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starcast.functions.scalars import rounded_weight
from starcast.operators import neighbors as nb
from starcast.operators import similarity as sim

PAIR = nb.PAIR
#: Places among a business's raters at which a search ends if it can; the last step takes all others.
STEPS = (500, 8000)
#: Members of a class that are fetched together.
PAGE = 64
CLASS = ["v_cnt", "v_total", "r_vi"]


def _deviation(rating: str, side: str) -> Column:
    """A rating's distance from the user's mean, times the count behind the mean: exact for half stars."""
    return F.col(rating) * F.col(f"{side}_cnt") - F.col(f"{side}_total")


def _acquainted(asked: DataFrame, raters: DataFrame, rated: DataFrame) -> DataFrame:
    """Those of ``raters`` that share another business with u, with their weight.

    ``asked`` has u's mean and its own rating of i, if any; ``rated`` has all ratings.
    """
    known = rated.select("user_id", F.col("code").alias("c"), F.col("stars").alias("r_c"))
    both = F.shiftleft("code", 32).bitwiseOR(F.col("c")).alias("both")
    of_u = asked.join(known, "user_id").where("c != code").select("asked", both, _deviation("r_c", "u").alias("d_u"))
    of_v = raters.join(known, "user_id").where("c != code")
    of_v = of_v.select(both, "place", *CLASS, _deviation("r_c", "v").alias("d_v"))
    shared = of_u.join(of_v, "both").drop("both").repartition("asked")
    sums = shared.groupBy("asked", "place", *CLASS).agg(
        F.sum(F.col("d_u") * F.col("d_v")).alias("sxy"),
        F.sum(F.col("d_u") * F.col("d_u")).alias("sxx"),
        F.sum(F.col("d_v") * F.col("d_v")).alias("syy"),
    ).join(asked.select("asked", "u_cnt", "u_total", "r_ui"), "asked")
    # i itself is common too, if u rated it.
    o_u, o_v = F.coalesce(_deviation("r_ui", "u"), F.lit(0.0)), _deviation("r_vi", "v")
    o_v = F.when(F.col("r_ui").isNull(), F.lit(0.0)).otherwise(o_v)
    sxy, sxx, syy = F.col("sxy") + o_u * o_v, F.col("sxx") + o_u * o_u, F.col("syy") + o_v * o_v
    pearson = F.least(F.lit(1.0), sxy / (F.sqrt(sxx) * F.sqrt(syy)))
    weight = F.when((sxx == 0) | (syy == 0), F.lit(1.0)).otherwise(pearson)
    return sums.select("asked", "place", *CLASS, weight.alias("weight"))


def _class_weight() -> Column:
    """Weight of a rater that shares nothing with u, or nothing but i."""
    m_u, m_v = F.col("u_total") / F.col("u_cnt"), F.col("v_total") / F.col("v_cnt")
    product = _deviation("r_ui", "u") * _deviation("r_vi", "v")
    only_i = F.when(product == 0, F.lit(1.0)).otherwise(F.signum(product))
    return F.when(F.col("r_ui").isNull(), F.least(m_u, m_v) / F.greatest(m_u, m_v)).otherwise(only_i)


def _strangers(asked: DataFrame, raters: DataFrame, acquainted: DataFrame, k: int) -> DataFrame:
    """Those of ``raters`` that share no other business with u, as far as they can be among the ``k`` best."""
    classes = raters.groupBy("code", *CLASS).agg(F.count(F.lit(1)).alias("members"))
    taken = acquainted.groupBy("asked", *CLASS).agg(F.count(F.lit(1)).alias("taken"))
    options = asked.select("asked", "code", "u_cnt", "u_total", "r_ui").join(classes, "code")
    options = options.withColumn("weight", _class_weight()).where("weight > 0").drop("u_cnt", "u_total", "r_ui")
    options = options.join(taken, ["asked", *CLASS], "left").fillna(0, ["taken"]).where("members > taken")
    free, rounded = F.col("members") - F.col("taken"), rounded_weight("weight")
    up_to_here = F.sum(free).over(Window.partitionBy("asked").orderBy(rounded.desc()))
    equal = F.sum(free).over(Window.partitionBy("asked", rounded))
    options = options.withColumn("better", up_to_here - equal).where(F.col("better") < k)

    # Of each class, the first k by id that are not acquainted lie within the first k + taken.
    nth = F.row_number().over(Window.partitionBy("code", *CLASS).orderBy("place")) - 1
    members = raters.select("code", *CLASS, "place", F.floor(nth / PAGE).alias("page"))
    pages = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.lit(k - 1) + F.col("taken")) / PAGE))).alias("page")
    found = options.select("asked", "code", *CLASS, "weight", pages).join(members, ["code", *CLASS, "page"])
    return found.join(acquainted, ["asked", "place"], "left_anti").select("asked", "place", "r_vi", "weight")


def _best(near: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(rounded_weight("weight").desc(), "place"))
    return near.withColumn("rank", rank).where(F.col("rank") <= k)


def _rated(index: nb.RatingIndex) -> DataFrame:
    """R with the ``code`` of the business, the rater's mean and its ``place`` by id among the business's raters.

    It is read in many places and therefore check-pointed: the driver would else hold its plan many times.
    """
    means = index.user_stats.select("user_id", F.col("n_values").alias("v_cnt"), F.col("total").alias("v_total"))
    codes = sim.with_codes(index.business_stats.select("business_id"), "business_id")
    place = F.row_number().over(Window.partitionBy("business_id").orderBy("user_id"))
    rated = index.latest.select(*PAIR, "stars").join(means, "user_id").join(codes, "business_id")
    return rated.withColumn("place", place).checkpoint(eager=True)


def _nearest(warm: DataFrame, rated: DataFrame, index: nb.RatingIndex, k: int) -> tuple[DataFrame, DataFrame]:
    """The pairs with a number ``asked`` for each, and the places of their ``k`` nearest raters.

    The pairs left after each step are check-pointed, so that plans stay short.
    """
    means = index.user_stats.select("user_id", F.col("n_values").alias("u_cnt"), F.col("total").alias("u_total"))
    own = index.latest.select(*PAIR, F.col("stars").alias("r_ui"))
    sizes = rated.groupBy("business_id", "code").agg(F.count(F.lit(1)).alias("n_raters"))
    asked = sim.with_codes(warm, *PAIR).withColumnRenamed("code", "asked")
    asked = asked.join(means, "user_id").join(own, PAIR, "left").join(sizes, "business_id").checkpoint(eager=True)
    found, left, after = None, asked, 0
    for upto in (*STEPS, None):
        raters = rated.withColumnRenamed("stars", "r_vi").where(F.col("place") > after)
        raters = raters if upto is None else raters.where(F.col("place") <= upto)
        raters = raters.join(left.select("code").distinct(), "code", "left_semi")
        acquainted = index.hold(_acquainted(left, raters, rated))
        near = acquainted.where(rounded_weight("weight") >= 0).select("asked", "place", "r_vi", "weight")
        near = index.hold(_best(near.unionByName(_strangers(left, raters, acquainted, k)), k).drop("rank"))
        found = near if found is None else found.unionByName(near)
        if upto is not None:
            full = found.where(rounded_weight("weight") >= 1).groupBy("asked").count().where(F.col("count") >= k)
            left = left.where(F.col("n_raters") > upto).join(full, "asked", "left_anti").checkpoint(eager=True)
            after = upto
    return asked, _best(found, k)


def nearest_raters(warm: DataFrame, index: nb.RatingIndex, k: int = 50) -> DataFrame:
    """The ``k`` raters of each pair's business most similar to its user, without those of negative weight.

    Weights are compared to 9 decimals, ties go to the lower id.
    """
    rated = _rated(index)
    asked, best = _nearest(warm, rated, index, k)
    raters = rated.select("code", "place", F.col("user_id").alias("rater"))
    named = best.join(asked.select("asked", *PAIR, "code"), "asked").join(raters, ["code", "place"])
    return named.select(*PAIR, "rater", "r_vi", "weight", "rank")


def predict(pairs: DataFrame, index: nb.RatingIndex, k: int = 50) -> DataFrame:
    """One prediction per distinct pair; a new user or business takes the item-based job's fallback."""
    warm = nb.warm_pairs(pairs, index)
    asked, best = _nearest(warm, _rated(index), index, k)
    scores = nb.weighted_rating_scores(
        best.withColumnRenamed("r_vi", "neighbor_rating"), nb.ITEM_CF.no_neighbor_score, ("asked",)
    )
    scored = asked.join(scores, "asked", "left").fillna(nb.ITEM_CF.no_neighbor_score, ["score"])
    cold = nb.cold_start_fill(pairs, index, nb.ITEM_CF.both_new_score)
    return scored.select(*PAIR, F.col("score").alias("prediction")).unionByName(cold.select(*PAIR, "prediction"))
