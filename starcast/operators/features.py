"""Profile features of (user, business) rows for the rating model.

Six features: the user's review_count, average_stars, useful and fans, and
the business's stars and review_count, all from the current profiles.  Rows
are star-joined to the two profile tables with left joins, so a row is never
dropped or repeated (each profile table has one row per id); a missing
profile shows up as NULL features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.scalars import clamp_rating

USER_FEATURES = ["u_review_count", "u_average_stars", "u_useful", "u_fans"]
BUSINESS_FEATURES = ["b_stars", "b_review_count"]
FEATURES = USER_FEATURES + BUSINESS_FEATURES

# Stand-in score used to exercise clamping and blending without a model:
# the user's and the business's average stars, re-centred on this value.
STAND_IN_CENTRE = 3.7


def _user_side(current_users: DataFrame) -> DataFrame:
    return current_users.select(
        "user_id",
        F.col("review_count").alias("u_review_count"),
        F.col("average_stars").alias("u_average_stars"),
        F.col("useful").alias("u_useful"),
        F.col("fans").alias("u_fans"),
    )


def _business_side(current_businesses: DataFrame) -> DataFrame:
    return current_businesses.select(
        "business_id",
        F.col("stars").alias("b_stars"),
        F.col("review_count").alias("b_review_count"),
    )


def attach_features(rows: DataFrame, current_users: DataFrame, current_businesses: DataFrame) -> DataFrame:
    """``rows`` with the six profile features appended (NULL when missing)."""
    return rows.join(_user_side(current_users), "user_id", "left").join(
        _business_side(current_businesses), "business_id", "left"
    )


def enrich_pairs(pairs: DataFrame, current_users: DataFrame, current_businesses: DataFrame) -> DataFrame:
    """Every validation line with its six features."""
    enriched = attach_features(pairs.select("line_id", "user_id", "business_id"), current_users, current_businesses)
    return enriched.select("line_id", "user_id", "business_id", *FEATURES)


def training_features(training: DataFrame, current_users: DataFrame, current_businesses: DataFrame) -> DataFrame:
    """Every valid training review with its six features and its stars as label."""
    rows = training.select("review_id", "user_id", "business_id", F.col("stars").alias("label"))
    enriched = attach_features(rows, current_users, current_businesses)
    return enriched.select("review_id", *FEATURES, "label")


def feature_means(train_features: DataFrame) -> Column:
    """Scalar subquery: a struct of each feature's mean over training rows that have it."""
    return train_features.agg(
        F.struct(*[F.avg(F.col(c).cast("double")).alias(c) for c in FEATURES]).alias("m")
    ).scalar()


def impute(df: DataFrame, means: Column, keep: list[str]) -> DataFrame:
    """Features as doubles with NULLs filled from ``means``; ``imputed`` counts fills."""
    filled = [
        F.coalesce(F.col(c).cast("double"), means.getField(c)).alias(c) for c in FEATURES
    ]
    n_filled = sum((F.col(c).isNull().cast("int") for c in FEATURES), F.lit(0))
    return df.select(*keep, *filled, n_filled.cast("int").alias("imputed"))


def missing_profiles(
    training: DataFrame,
    pairs: DataFrame,
    user_profiles: DataFrame,
    business_profiles: DataFrame,
) -> DataFrame:
    """Every training or validation id without a profile, with its row counts.

    ``kind`` is ``user`` or ``business``; ``n_training`` counts its valid
    training reviews, ``n_validation`` its validation lines.
    """

    def side(kind: str, key: str, profiles: DataFrame) -> DataFrame:
        usage = training.select(
            F.col(key).alias("id"), F.lit(1).alias("t"), F.lit(0).alias("v")
        ).unionByName(pairs.select(F.col(key).alias("id"), F.lit(0).alias("t"), F.lit(1).alias("v")))
        counts = usage.groupBy("id").agg(
            F.sum("t").cast("bigint").alias("n_training"), F.sum("v").cast("bigint").alias("n_validation")
        )
        known = profiles.select(F.col(key).alias("id"))
        return counts.join(known, "id", "left_anti").select(
            F.lit(kind).alias("kind"), "id", "n_training", "n_validation"
        )

    return side("user", "user_id", user_profiles).unionByName(
        side("business", "business_id", business_profiles)
    )


def stand_in_scores(enriched: DataFrame) -> DataFrame:
    """line_id, raw_score, clamped for the stand-in score of each enriched line."""
    raw = F.col("u_average_stars") + F.col("b_stars") - F.lit(STAND_IN_CENTRE)
    return enriched.select("line_id", raw.alias("raw_score"), clamp_rating(raw).alias("clamped"))
