"""Current user and business profiles from their snapshot tables.

Profiles arrive as snapshots; the latest snapshot of an id (by loaded_at) is
current.  Rows sharing an id and loaded_at are identical copies, so the max
of a struct that leads with loaded_at picks the current row deterministically
with an ordinary partial aggregate.  Nulls are kept: nothing is filled from
an older snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

USER_COLUMNS = ["review_count", "average_stars", "useful", "fans"]
BUSINESS_COLUMNS = ["name", "stars", "review_count", "is_open"]


def _latest(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    winner = F.max(F.struct("loaded_at", *columns)).alias("w")
    return df.groupBy(key).agg(winner).select(
        key, *[F.col(f"w.{c}").alias(c) for c in columns], F.col("w.loaded_at").alias("loaded_at")
    )


def current_user_profiles(user_profiles: DataFrame) -> DataFrame:
    """user_id, review_count, average_stars, useful, fans, loaded_at of the latest snapshot."""
    return _latest(user_profiles, "user_id", USER_COLUMNS)


def current_business_profiles(business_profiles: DataFrame) -> DataFrame:
    """business_id, name, stars, review_count, is_open, loaded_at of the latest snapshot."""
    return _latest(business_profiles, "business_id", BUSINESS_COLUMNS)


def business_places(business_profiles: DataFrame) -> DataFrame:
    """business_id, state and city of the latest snapshot."""
    return _latest(business_profiles, "business_id", ["state", "city"]).drop("loaded_at")
