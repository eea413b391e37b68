"""Declared schemas and readers for the tables the jobs consume.

Tables are read with an explicit schema, never inferred, so a changed or
corrupt upstream file fails loudly instead of silently changing types.
Parquet column pruning and filter push-down still apply: callers select
only the columns they use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

REVIEWS_SCHEMA = (
    "review_id string, user_id string, business_id string, stars double, "
    "review_date timestamp, loaded_at timestamp"
)

HOLDOUT_PAIRS_SCHEMA = "line_id bigint, user_id string, business_id string, stars double"

USER_PROFILES_SCHEMA = (
    "user_id string, name string, review_count bigint, member_since timestamp, "
    "useful bigint, funny bigint, cool bigint, fans bigint, average_stars double, "
    "elite array<int>, friends array<string>, loaded_at timestamp"
)

BUSINESS_PROFILES_SCHEMA = (
    "business_id string, name string, address string, city string, state string, "
    "postal_code string, latitude double, longitude double, stars double, "
    "review_count bigint, is_open int, categories string, "
    "hours struct<monday:string,tuesday:string,wednesday:string,thursday:string,"
    "friday:string,saturday:string,sunday:string>, loaded_at timestamp"
)

UPLOAD_LINES_SCHEMA = (
    "line_id bigint, file_name string, line_no int, line string, received_at timestamp"
)

SCORING_REQUESTS_SCHEMA = "user_id string, business_id string"

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "holdout_pairs": HOLDOUT_PAIRS_SCHEMA,
    "user_profiles": USER_PROFILES_SCHEMA,
    "business_profiles": BUSINESS_PROFILES_SCHEMA,
    "rating_upload_lines": UPLOAD_LINES_SCHEMA,
    "profile_lines": UPLOAD_LINES_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in ``folder`` (one Parquet file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reviews")


def holdout_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_pairs")


def user_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_profiles")


def business_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "business_profiles")


def rating_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "rating_upload_lines")


def profile_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "profile_lines")


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")
