"""User-based predictions equal the item-based ones with users and businesses in each other's place."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starcast.operators import neighbors as nb
from starcast.operators import user_neighbors as un
from starcast.plans import user_cf
from starcast.sources import predictions as pio
from starcast.sources import tables
from tests.conftest import table_folder
from tests.helpers import same_rows


def _swapped(df):
    return df.withColumns({"user_id": F.col("business_id"), "business_id": F.col("user_id")})


@pytest.mark.parametrize("name, k, page", [("sf0.001", 50, 64), ("odd", 50, 64), ("sf0.01", 50, 64), ("sf0.01", 3, 2)])
def test_predictions_equal_comparing_all_raters(spark, monkeypatch, name, k, page):
    monkeypatch.setattr(un, "PAGE", page)
    monkeypatch.setattr(un, "STEPS", (4 * k, 20 * k))
    reviews, pairs = tables.reviews(spark, table_folder(name)), tables.holdout_pairs(spark, table_folder(name))
    # Some pairs are rated already, and a few users know many businesses.
    pairs = pairs.select(*nb.PAIR).union(reviews.where(F.crc32("review_id") % 50 == 0).select(*nb.PAIR))
    index, swapped = nb.RatingIndex(reviews), nb.RatingIndex(_swapped(reviews))
    got = un.predict(pairs, index, k).collect()
    expected = nb.predict(_swapped(pairs), swapped, nb.ITEM_CF.with_(k=k))
    expected = _swapped(expected).select(*nb.PAIR, "prediction").collect()
    ok, why = same_rows(got, expected)
    assert ok, why
    index.unpersist()
    swapped.unpersist()


def test_search_ends_once_enough_raters_have_the_highest_weight(spark, monkeypatch):
    # Made-up ratings: everyone gives the popular business 4 stars, and a third of them another one 2.
    rows = [(f"u{u:03}", "popular", 4.0) for u in range(300)] + [(f"u{u:03}", "other", 2.0) for u in range(0, 300, 3)]
    latest = spark.createDataFrame(rows, "user_id string, business_id string, stars double")
    index = nb.RatingIndex(latest, latest=latest)
    compared = []
    acquainted = un._acquainted

    def watched(asked, raters, rated):
        compared.append(raters.count())
        return acquainted(asked, raters, rated)

    monkeypatch.setattr(un, "_acquainted", watched)
    monkeypatch.setattr(un, "STEPS", (30, 100))
    asked = spark.createDataFrame([("u001", "popular"), ("u003", "popular")], "user_id string, business_id string")
    found = un.nearest_raters(asked, index, 5).orderBy("user_id", "rank").collect()
    # u001 is alike to all who gave 4 stars only; u003 to all who rated both businesses as it did.
    assert [r.rater for r in found if r.user_id == "u001"] == ["u000", "u001", "u002", "u003", "u004"]
    assert [round(r.weight, 9) for r in found] == [1.0] * 10
    assert compared == [30, 0, 0]
    index.unpersist()


def test_user_cf_job_writes_its_predictions(spark, tmp_path):
    folder = table_folder("sf0.001")
    result = user_cf.run_user_cf_job(spark, f"{folder}/reviews.parquet", f"{folder}/holdout_pairs.parquet", str(tmp_path))
    assert result["n"] > 0 and result["rmse"] > 0
    assert pio.read_predictions(spark, str(tmp_path)).count() == user_cf.user_cf_batch(spark, folder).count()
