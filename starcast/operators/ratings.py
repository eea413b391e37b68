"""Rating cleansing and per-user / per-business rating statistics.

Terminology used throughout the package:

* *valid ratings* (V): review rows whose stars lie in 1..5, one per review_id.
  Redelivered copies of a review are identical, so any copy serves.
* *latest ratings* (R): one current rating per (user, business); a later
  rating of the same pair replaces the earlier one.  The users and
  businesses of R are the *known* ones.

Aggregations are written as two-level group-bys where a single hot key
(one business can hold a large share of all rows) would otherwise land in
one task: the first level de-duplicates by (key, value) with a map-side
partial aggregate, the second level only sees a handful of rows per key and
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import is_valid_stars

RATING_COLUMNS = ["review_id", "user_id", "business_id", "stars", "review_date", "loaded_at"]


def valid_rating_rows(reviews: DataFrame) -> DataFrame:
    """Review rows with a usable star value; redelivered copies still repeat.

    Statistics that are insensitive to identical copies (latest rating per
    pair, distinct-value means) read this directly and skip the de-duplication
    shuffle on review_id.
    """
    return reviews.where(is_valid_stars("stars"))


def training_ratings(reviews: DataFrame) -> DataFrame:
    """V: valid reviews, one row per review_id, columns passed through unchanged.

    Re-ratings of a pair under other review_ids are all kept; ids are not
    trimmed or case-folded.
    """
    return valid_rating_rows(reviews).select(*RATING_COLUMNS).dropDuplicates(["review_id"])


def reviews_quarantine(reviews: DataFrame) -> DataFrame:
    """Reviews rejected for their stars, one row per review_id, with the reason.

    ``missing`` for a NULL star value, ``out_of_range`` for anything outside
    1..5.  Together with :func:`training_ratings` this partitions the
    review_ids of ``reviews``.
    """
    rejected = reviews.where(~is_valid_stars("stars") | F.col("stars").isNull())
    return (
        rejected.select(
            "review_id",
            "user_id",
            "business_id",
            "stars",
            F.when(F.col("stars").isNull(), F.lit("missing"))
            .otherwise(F.lit("out_of_range"))
            .alias("reason"),
        )
        .dropDuplicates(["review_id"])
    )


def latest_ratings(valid: DataFrame) -> DataFrame:
    """R: one current rating per (user_id, business_id).

    The winner has the latest review_date, then the latest loaded_at, then the
    greatest review_id.  ``valid`` may still contain identical copies of a
    review; they cannot change the winner.  The max of a struct is an ordinary
    partial aggregate, so the shuffle carries one row per pair and task.
    """
    winner = F.max(
        F.struct(
            F.col("review_date"),
            F.col("loaded_at"),
            F.col("review_id"),
            F.col("stars"),
        )
    ).alias("w")
    return valid.groupBy("user_id", "business_id").agg(winner).select(
        "user_id",
        "business_id",
        F.col("w.stars").alias("stars"),
        F.col("w.review_id").alias("review_id"),
        F.col("w.review_date").alias("review_date"),
    )


def rated_businesses(latest: DataFrame) -> DataFrame:
    """Catalogue of businesses with at least one current rating."""
    return latest.select("business_id").distinct()


def user_business_sets(latest: DataFrame) -> DataFrame:
    """Each user's rated businesses as a sorted array (the itemset baskets).

    The list of one user necessarily lives in one row; the plan still
    partially aggregates before the shuffle.
    """
    return latest.groupBy("user_id").agg(
        F.array_sort(F.collect_list("business_id")).alias("businesses"),
        F.count(F.lit(1)).alias("n_businesses"),
    )


def business_user_sets(latest: DataFrame) -> DataFrame:
    """Each business's raters as a sorted array."""
    return latest.groupBy("business_id").agg(
        F.array_sort(F.collect_list("user_id")).alias("users"),
        F.count(F.lit(1)).alias("n_users"),
    )


def rating_vectors(cells: DataFrame, by: str, key: str, value: str, name: str) -> DataFrame:
    """Nest one-value-per-(by, key) cells as ``by -> map(key -> value)``.

    ``cells`` must hold at most one row per (by, key), as latest ratings or
    per-pair predictions do.  Each map is one row, so this is for reporting;
    jobs keep the cells as rows.
    """
    return cells.groupBy(by).agg(
        F.map_from_entries(F.collect_list(F.struct(key, value))).alias(name)
    )


def business_rating_maps(latest: DataFrame) -> DataFrame:
    """Each business's rating vector as a map user_id -> stars."""
    return rating_vectors(latest, "business_id", "user_id", "stars", "ratings")


def _distinct_value_stats(valid: DataFrame, key: str) -> DataFrame:
    """Count and sum of the distinct star values per ``key``.

    First level: distinct (key, stars) with a map-side partial aggregate, which
    shrinks a hot key to at most one row per star value and task.  Second
    level: count and sum per key.  The sum of distinct half-star values is
    exact in floating point, so ``total / n_values`` is the exact mean.
    """
    return (
        valid.select(key, "stars")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_values"), F.sum("stars").alias("total"))
    )


def user_distinct_stats(valid: DataFrame) -> DataFrame:
    """user_id, n_values, total over the user's distinct star values."""
    return _distinct_value_stats(valid, "user_id")


def business_distinct_stats(valid: DataFrame) -> DataFrame:
    """business_id, n_values, total over the business's distinct star values."""
    return _distinct_value_stats(valid, "business_id")


def user_distinct_means(valid: DataFrame) -> DataFrame:
    """Mean of each user's distinct star values (ratings 5, 5, 2 give 3.5).

    Superseded re-ratings still count as values; this is the cold-start
    fallback for a known user with a new business.
    """
    return user_distinct_stats(valid).select(
        "user_id", "n_values", (F.col("total") / F.col("n_values")).alias("mean")
    )


def business_distinct_means(valid: DataFrame) -> DataFrame:
    """Mean of each business's distinct star values, as item-based weights use it."""
    return business_distinct_stats(valid).select(
        "business_id", "n_values", (F.col("total") / F.col("n_values")).alias("mean")
    )


def business_rater_stats(latest: DataFrame) -> DataFrame:
    """business_id, n_raters, total over the business's current ratings."""
    return latest.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_raters"), F.sum("stars").alias("total")
    )


def business_means(latest: DataFrame) -> DataFrame:
    """Conventional mean of each business's current ratings, one per rater."""
    return business_rater_stats(latest).select(
        "business_id", "n_raters", (F.col("total") / F.col("n_raters")).alias("mean")
    )


def user_history_lengths(latest: DataFrame) -> DataFrame:
    """How many businesses each user rated, and the business pairs that implies.

    ``co_rating_rows`` = n(n-1)/2 is the user's contribution to the co-rating
    self-join; its distribution is what the skew handling has to absorb.
    """
    n = F.count(F.lit(1))
    return latest.groupBy("user_id").agg(n.alias("n_businesses")).withColumn(
        "co_rating_rows",
        (F.col("n_businesses") * (F.col("n_businesses") - 1) / 2).cast("bigint"),
    )


def approx_business_rater_counts(valid: DataFrame, log_registers: int = 14) -> DataFrame:
    """Approximate distinct raters per business with HyperLogLog sketches.

    A sketch is a short list while a business has few raters, and at most
    2**``log_registers`` registers however many it has, so small businesses
    cost little and the hot one no more than the bound.  The standard error is
    below 1%.
    """
    sketch = F.hll_sketch_agg("user_id", F.lit(log_registers))
    return valid.groupBy("business_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_raters")
    )
