"""Raw text files as line tables, and profile JSON-lines files read from a path.

Files are read as lines with their file path, the start offset of the
split they were read from and an id: rows of one split keep file order and
``monotonically_increasing_id`` grows within a task, so (split start, id)
orders the lines of a file.  Profile files then go through the same
line parser as uploaded profile lines, so bad lines are quarantined with a
reason instead of failing the job, and when an id repeats the later line
wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.sources import profile_lines as pl


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """line_id, file_name, line_no (NULL), line, received_at, block_start per line.

    (block_start, line_id) orders the lines of a file; ``received_at`` is the
    file's modification time.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def _named(lines: DataFrame, prefix: str) -> DataFrame:
    """Give every line a file name with ``prefix`` so the profile parser applies."""
    return lines.withColumn(
        "file_name", F.concat(F.lit(prefix), F.regexp_extract("file_name", r"[^/]*$", 0))
    )


def _last_line_wins(parsed: DataFrame, key: str, columns: list[str]) -> DataFrame:
    winner = F.max(F.struct("block_start", "line_id", *columns)).alias("w")
    return parsed.groupBy(key).agg(winner).select(key, *[F.col(f"w.{c}").alias(c) for c in columns])


def read_user_profile_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(profiles, quarantine) from user JSON-lines files; the later line of an id wins.

    Profiles have user_id, review_count, average_stars, useful, fans.
    """
    lines = _named(read_text_lines(spark, path), "user_")
    good = pl.parse_user_profile_lines(lines)
    profiles = _last_line_wins(good, "user_id", ["review_count", "average_stars", "useful", "fans"])
    return profiles, pl.quarantine_profile_lines(lines)


def read_business_profile_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(profiles, quarantine) from business JSON-lines files; the later line of an id wins.

    Profiles have business_id, stars, review_count.
    """
    lines = _named(read_text_lines(spark, path), "business_")
    good = pl.parse_business_profile_lines(lines)
    profiles = _last_line_wins(good, "business_id", ["stars", "review_count"])
    return profiles, pl.quarantine_profile_lines(lines)
