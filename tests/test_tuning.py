"""Cross-validation in one job against predicting each fold alone."""

from __future__ import annotations

import math

import pytest
from starcast.plans import item_cf
from tests.conftest import table_folder


def test_the_job_can_tune_itself(spark, tmp_path):
    folder = table_folder("sf0.001")
    result = item_cf.run_item_cf_job(spark, f"{folder}/reviews.parquet", f"{folder}/holdout_pairs.parquet", str(tmp_path), tune=True)
    best = item_cf.tune_item_cf(spark, folder).where("best").first()
    assert (result["settings"].k, result["settings"].mean_mode) == (best.k, best.means)
    assert result["n"] > 0
