"""Recommendations, backtest, refreshed predictions, latent factors, rules and blend weights."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from starcast.operators import itemsets as its
from starcast.operators import neighbors as nb
from starcast.plans import  item_cf, itemsets
from tests.conftest import table_folder
from tests.helpers import duck, same_rows

FOLDERS = ["sf0.001", "odd"]


def test_users_with_many_pairs_are_expanded_in_blocks(spark):
    warm = spark.range(50).selectExpr("'u' AS user_id", "cast(id AS string) AS business_id")
    latest = warm.limit(7).withColumn("stars", F.lit(4.0))
    found = nb.grouped_candidates(warm, latest, block=4)
    assert found.count() == found.select("business_id", "neighbor_id").distinct().count() == 350


def _merged_predictions(con, parse_sql: str):
    """Predictions after reviews and uploads became one table in which uploads are newest."""
    con.execute(f"CREATE TABLE uploads AS {parse_sql}")
    con.execute("CREATE TABLE old AS SELECT * FROM reviews")
    con.execute(
        "CREATE OR REPLACE VIEW reviews AS SELECT * FROM old UNION ALL "
        "SELECT format('{}-{:09d}', file_name, line_no), user_id, business_id, stars, "
        "TIMESTAMPTZ '2100-01-01 00:00:00+00', received_at FROM uploads"
    )
    return con.execute(item_cf.ITEM_CF_PREDICTIONS_SQL).fetchall()


def test_association_rules_of_a_small_shop(spark):
    supports = {"a": 4, "b": 3, "c": 2, "ab": 3, "ac": 2, "bc": 2, "abc": 2}
    sets = spark.createDataFrame([(list(s), n) for s, n in supports.items()], "items array<string>, support bigint")
    rules = {("".join(r.antecedent), r.consequent): r for r in its.association_rules(sets, 5).collect()}
    assert len(rules) == 9
    assert (rules["a", "b"].support, rules["a", "b"].confidence, rules["a", "b"].lift) == (3, 0.75, 1.25)
    assert rules["a", "b"].lift == rules["b", "a"].lift
    assert rules["bc", "a"].confidence == 1.0
    assert its.association_rules(sets.limit(0), 0).isEmpty()


def test_association_rules_cover_all_itemsets(spark):
    folder = table_folder("sf0.001")
    sizes = [r["size"] for r in itemsets.frequent_itemsets(spark, folder, 6).collect() if r["size"] > 1]
    rules = itemsets.business_association_rules(spark, folder, 6)
    assert sizes and rules.count() == sum(sizes)
    assert rules.where("confidence <= 0 OR confidence > 1").isEmpty()
