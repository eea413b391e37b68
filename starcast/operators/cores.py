"""Dense cores of the ratings: users and businesses with at least k ratings among each other.

The k-core is what remains when users and businesses with fewer than k ratings are
removed until none is left.  Instead of peeling for every k, each user and business
keeps an upper bound of the largest k whose core contains it, at first its number of
ratings.  A bound of h is justified by h ratings whose other side has a bound of h or
more; if fewer exist, it falls to the largest number that is justified.  When no bound
falls any more, they are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starcast.operators.similarity import with_codes


def _justified(edges: DataFrame, bounds: DataFrame, by: str, other: str) -> DataFrame:
    """For each ``by``, the largest h such that h of its ratings have a bound of h or more on the ``other`` side.

    Ratings are first counted per bound, so a business with very many of them is
    reduced before the shuffle.
    """
    counts = edges.join(bounds, other).groupBy(by, "bound").agg(F.count(F.lit(1)).alias("n"))
    at_least = F.sum("n").over(Window.partitionBy(by).orderBy(F.desc("bound")))
    held = counts.select(by, F.least("bound", at_least).alias("bound"))
    return held.groupBy(by).agg(F.max("bound").alias("bound"))


def rating_cores(latest: DataFrame) -> DataFrame:
    """``user_id``, ``business_id``, ``stars`` and ``core``: the largest k whose k-core has the rating.

    Each round is check-pointed.  Rounds are few where ratings are dense; a chain of
    users and businesses with two ratings each takes as many as it is long.  Every round
    shuffles all ratings, so numbers stand for the ids until the end.
    """
    ratings = latest.select("user_id", "business_id", "stars").checkpoint(eager=True)
    users, businesses = (
        with_codes(ratings.select(key).distinct(), key).withColumnRenamed("code", side).checkpoint(eager=True)
        for key, side in (("user_id", "u"), ("business_id", "b"))
    )
    edges = ratings.join(users, "user_id").join(businesses, "business_id").select("u", "b").checkpoint(eager=True)
    b_bounds = edges.groupBy("b").agg(F.count(F.lit(1)).alias("bound")).checkpoint(eager=True)
    total = None
    while True:
        u_bounds = _justified(edges, b_bounds, "u", "b").checkpoint(eager=True)
        b_bounds = _justified(edges, u_bounds, "b", "u").checkpoint(eager=True)
        # Bounds only fall, so an equal sum means equal bounds.
        before, total = total, b_bounds.agg(F.sum("bound")).first()[0]
        if total == before:
            break
    both = ratings.join(users.join(u_bounds.withColumnRenamed("bound", "u_core"), "u"), "user_id")
    both = both.join(businesses.join(b_bounds.withColumnRenamed("bound", "b_core"), "b"), "business_id")
    return both.select("user_id", "business_id", "stars", F.least("u_core", "b_core").cast("int").alias("core"))
