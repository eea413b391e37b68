"""Spark queries against their reference SQL, run in DuckDB on the same tables.

The SQL states each result directly from its definition (window-ranked
latest ratings, avg(DISTINCT ...), full co-rater joins), independently of
the Spark plans' exact-arithmetic and join-order choices.  The ``odd`` folder
holds nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from starcast.plans import features, ratings
from tests.conftest import table_folder
from tests.helpers import duck, same_rows

FOLDERS = ["sf0.001", "odd"]


def _folders():
    return [f for f in FOLDERS if os.path.isdir(table_folder(f))]


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_approx_rater_counts_within_five_percent(spark, folder):
    path = table_folder(folder)
    approx = {r.business_id: r.approx_raters for r in ratings.approx_business_rater_counts(spark, path).collect()}
    exact = {r.business_id: r.n_raters for r in ratings.business_means(spark, path).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[b] - n) <= 0.05 * n for b, n in exact.items())
