"""Jobs that are stopped half-way, and data that changes between runs."""

from __future__ import annotations

import os
import shutil

import pytest
from conftest import table_folder
from pyspark.sql import functions as F
from starcast.operators import ratings as rt
from starcast.plans import model_based
from starcast.sources import tables


def test_new_data_gets_a_new_model(spark, tmp_path):
    folder = str(tmp_path / "tables")
    os.mkdir(folder)
    for file in os.listdir(table_folder("sf0.001")):  # the copies must be writable, whatever the tables are
        shutil.copyfile(os.path.join(table_folder("sf0.001"), file), os.path.join(folder, file))
    first = model_based.default_model_dir(spark, folder)
    assert model_based.default_model_dir(spark, folder) == first
    shutil.copyfile(os.path.join(table_folder("sf0.01"), "reviews.parquet"), tmp_path / "new")
    os.replace(tmp_path / "new", os.path.join(folder, "reviews.parquet"))
    assert model_based.default_model_dir(spark, folder) != first


def test_approximate_rater_counts_are_within_five_percent(spark):
    valid = rt.valid_rating_rows(tables.reviews(spark, table_folder("sf0.01")))
    exact = valid.groupBy("business_id").agg(F.count_distinct("user_id").alias("n"))
    both = rt.approx_business_rater_counts(valid).join(exact, "business_id")
    assert both.where(F.abs(F.col("approx_raters") - F.col("n")) > 0.05 * F.col("n")).count() == 0
