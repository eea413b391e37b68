"""Rating files in and prediction files out.

Training and validation inputs are either Parquet tables (the ``reviews`` and
``holdout_pairs`` schemas) or CSV files read by position, as uploads are:
``user_id,business_id[,stars]``, header line and its repeats dropped.

Prediction files are CSV with the header ``user_id, business_id, prediction``
(with the spaces).  Each run writes a new folder ``run-000001``, ``run-000002``, ... in
the output location, and readers take the newest finished one.  So a job can run to the
same place again, and a failed run leaves the predictions before it in use.  A run is a
folder of part files, one per task, so writing scales with the cluster;
``single_file`` coalesces to one part for small outputs that must be one file.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.functions.scalars import is_valid_stars
from starcast.session import matching_paths
from starcast.sources import files, tables, uploads

PREDICTION_SCHEMA = "user_id string, business_id string, prediction double"
HEADER_NAMES = ["user_id", " business_id", " prediction"]


def _is_csv(path: str) -> bool:
    return path.rstrip("/").lower().endswith(".csv")


def read_csv_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Raw lines of CSV files, and each file's first line (its header).

    The first line of a file is its line with the smallest (split start, id),
    found with a partial aggregate per file, which stays cheap however large
    one file is.
    """
    lines = files.read_text_lines(spark, path)
    headers = lines.groupBy("file_name").agg(
        F.min_by("line", F.struct("block_start", "line_id")).alias("header")
    )
    return lines, headers


def read_training(spark: SparkSession, path: str) -> DataFrame:
    """Training ratings as a ``reviews``-shaped DataFrame.

    For CSV input the review id is the line's position, so a later line of
    the same pair wins, as in file order.
    """
    if not _is_csv(path):
        return spark.read.schema(tables.REVIEWS_SCHEMA).parquet(path)
    lines, headers = read_csv_lines(spark, path)
    good = uploads.good_rating_lines(uploads.classify_rating_lines(lines, headers))
    return good.select(
        F.format_string("%020d-%020d", F.col("block_start"), F.col("line_id")).alias("review_id"),
        "user_id",
        "business_id",
        "stars",
        F.col("received_at").alias("review_date"),
        F.col("received_at").alias("loaded_at"),
    )


def read_validation(spark: SparkSession, path: str) -> DataFrame:
    """Validation lines as a ``holdout_pairs``-shaped DataFrame (stars may be NULL)."""
    if not _is_csv(path):
        return spark.read.schema(tables.HOLDOUT_PAIRS_SCHEMA).parquet(path)
    lines, headers = read_csv_lines(spark, path)
    classified = uploads.classify_rating_lines(lines, headers)
    usable = classified.where(
        ~F.col("is_header")
        & F.col("user_id").isNotNull()
        & (F.col("user_id") != "")
        & (F.col("business_id") != "")
    )
    return usable.select(
        "line_id",
        "user_id",
        "business_id",
        F.when(is_valid_stars("stars"), F.col("stars")).alias("stars"),
    )


def runs(spark: SparkSession, output: str, file: str = "") -> list[int]:
    """Numbers of the runs in ``output``, in order; only those that hold ``file``, if given."""
    place = -1 - len(file.split("/")) if file else -1
    found = [p.split("/")[place] for p in matching_paths(spark, os.path.join(output, "run-*", file))]
    return sorted({int(f.removeprefix("run-")) for f in found})


def run_path(output: str, run: int, name: str = "") -> str:
    return os.path.join(output, f"run-{run:06d}", name).rstrip("/")


def next_run(spark: SparkSession, output: str) -> str:
    """The folder for a new run in ``output``."""
    return run_path(output, max(runs(spark, output), default=0) + 1)


def write_predictions(predictions: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a CSV of user_id, business_id, prediction as the next run in ``path``; returns its folder.

    Runs before it stay as they are: nothing is deleted that was not made in the
    same run.
    """
    out = predictions.select(
        *[F.col(c).alias(h) for c, h in zip(["user_id", "business_id", "prediction"], HEADER_NAMES)]
    )
    if single_file:
        out = out.coalesce(1)
    folder = next_run(predictions.sparkSession, path)
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )
    return folder


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """The predictions of the newest finished run in ``path``."""
    finished = runs(spark, path, "_SUCCESS")
    if not finished:
        raise FileNotFoundError(f"no finished run in {path}")
    reader = spark.read.schema(PREDICTION_SCHEMA).option("header", True).option("quote", "")
    return reader.csv(run_path(path, finished[-1]))
