"""Profile-feature jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import session
from starcast.operators import evaluation as ev
from starcast.operators import features as ft
from starcast.operators import history
from starcast.operators import ratings as rt
from starcast.sources import predictions as pio
from starcast.sources import profiles as pf
from starcast.sources import tables


def _profiles(spark: SparkSession, folder: str):
    return (
        pf.current_user_profiles(tables.user_profiles(spark, folder)),
        pf.current_business_profiles(tables.business_profiles(spark, folder)),
    )


def enrich_pairs(spark: SparkSession, folder: str) -> DataFrame:
    users, businesses = _profiles(spark, folder)
    return ft.enrich_pairs(tables.holdout_pairs(spark, folder), users, businesses)


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    users, businesses = _profiles(spark, folder)
    training = rt.training_ratings(tables.reviews(spark, folder))
    return ft.training_features(training, users, businesses)


def features_as_of_review(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about user and business when each training rating arrived."""
    return history.features_as_of(
        rt.training_ratings(tables.reviews(spark, folder)),
        tables.user_profiles(spark, folder),
        tables.business_profiles(spark, folder),
    )


def impute_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    means = ft.feature_means(training_features(spark, folder))
    return ft.impute(enrich_pairs(spark, folder), means, ["line_id"])


def missing_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return ft.missing_profiles(
        rt.training_ratings(tables.reviews(spark, folder)),
        tables.holdout_pairs(spark, folder),
        tables.user_profiles(spark, folder),
        tables.business_profiles(spark, folder),
    )


def clamp_scores(spark: SparkSession, folder: str) -> DataFrame:
    return ft.stand_in_scores(enrich_pairs(spark, folder))


def rmse_of_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stand-in predictions as a prediction file, read it back and score it."""
    pairs = tables.holdout_pairs(spark, folder)
    scores = ft.stand_in_scores(enrich_pairs(spark, folder))
    lines = pairs.select("line_id", "user_id", "business_id").join(scores, "line_id")
    last = lines.groupBy("user_id", "business_id").agg(
        F.max(F.struct("line_id", "clamped")).alias("w")
    )
    predictions = last.select("user_id", "business_id", F.col("w.clamped").alias("prediction"))
    path = session.work_path(spark, "stand-in-predictions")
    pio.write_predictions(predictions, path)
    written = pio.read_predictions(spark, path)
    return ev.pair_rmse(written, pairs).select("rmse", "n")


# Reference SQL (DuckDB dialect) for the feature queries, used by the tests.

_CURRENT = """
cu AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY loaded_at DESC) rn
                 FROM user_profiles) WHERE rn = 1
),
cb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY loaded_at DESC) rn
                 FROM business_profiles) WHERE rn = 1
),
e AS (
  SELECT h.line_id, h.user_id, h.business_id,
         cu.review_count AS u_review_count, cu.average_stars AS u_average_stars,
         cu.useful AS u_useful, cu.fans AS u_fans,
         cb.stars AS b_stars, cb.review_count AS b_review_count
  FROM holdout_pairs h
  LEFT JOIN cu ON cu.user_id = h.user_id
  LEFT JOIN cb ON cb.business_id = h.business_id
)"""

ENRICH_PAIRS_SQL = f"WITH {_CURRENT} SELECT * FROM e"

_TRAINING = f"""{_CURRENT},
t AS (
  SELECT DISTINCT r.review_id, cu.review_count AS u_review_count, cu.average_stars AS u_average_stars,
         cu.useful AS u_useful, cu.fans AS u_fans, cb.stars AS b_stars,
         cb.review_count AS b_review_count, r.stars AS label
  FROM reviews r
  LEFT JOIN cu ON cu.user_id = r.user_id
  LEFT JOIN cb ON cb.business_id = r.business_id
  WHERE r.stars >= 1 AND r.stars <= 5
)"""

TRAINING_FEATURES_SQL = f"WITH {_TRAINING} SELECT * FROM t"

IMPUTE_MISSING_FEATURES_SQL = f"""
WITH {_TRAINING}
SELECT line_id, {", ".join(f"coalesce(e.{c}, (SELECT avg({c}) FROM t))::DOUBLE" for c in ft.FEATURES)},
       {" + ".join(f"(e.{c} IS NULL)::INT" for c in ft.FEATURES)} AS imputed
FROM e
"""

CLAMP_SCORES_SQL = f"""
WITH {_CURRENT}
SELECT line_id, u_average_stars + b_stars - 3.7 AS raw_score,
       CASE WHEN u_average_stars + b_stars - 3.7 < 1 THEN 1.0
            WHEN u_average_stars + b_stars - 3.7 > 5 THEN 5.0
            ELSE u_average_stars + b_stars - 3.7 END AS clamped
FROM e
"""

MISSING_PROFILES_SQL = """
WITH t AS (
  SELECT DISTINCT review_id, user_id, business_id FROM reviews
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5
),
uu AS (
  SELECT id, sum(nt) AS n_training, sum(nv) AS n_validation FROM (
    SELECT user_id AS id, 1 AS nt, 0 AS nv FROM t
    UNION ALL SELECT user_id, 0, 1 FROM holdout_pairs) GROUP BY id
),
bb AS (
  SELECT id, sum(nt) AS n_training, sum(nv) AS n_validation FROM (
    SELECT business_id AS id, 1 AS nt, 0 AS nv FROM t
    UNION ALL SELECT business_id, 0, 1 FROM holdout_pairs) GROUP BY id
)
SELECT 'user' AS kind, id, n_training, n_validation FROM uu
WHERE id NOT IN (SELECT user_id FROM user_profiles)
UNION ALL
SELECT 'business', id, n_training, n_validation FROM bb
WHERE id NOT IN (SELECT business_id FROM business_profiles)
"""

RMSE_OF_SCORES_SQL = f"""
WITH scores AS ({CLAMP_SCORES_SQL}),
lines AS (SELECT user_id, business_id, h.line_id, h.stars, clamped FROM holdout_pairs h JOIN scores USING (line_id)),
pairs AS (
  SELECT (SELECT clamped FROM lines l WHERE l.line_id = max(m.line_id)) AS prediction,
         (SELECT stars FROM lines l WHERE l.line_id = max(m.line_id) FILTER (m.stars IS NOT NULL)) AS label
  FROM lines m GROUP BY user_id, business_id
)
SELECT sqrt(avg((prediction - label) ** 2)) AS rmse, count(*) AS n
FROM pairs WHERE prediction IS NOT NULL AND label IS NOT NULL
"""

FEATURES_AS_OF_REVIEW_SQL = """
WITH v AS (SELECT DISTINCT * FROM reviews WHERE stars >= 1 AND stars <= 5 AND NOT isnan(stars))
SELECT
  review_id,
  (SELECT count(*) FROM v e WHERE e.user_id = t.user_id AND e.loaded_at < t.loaded_at) AS u_count,
  (SELECT avg(stars) FROM v e WHERE e.user_id = t.user_id AND e.loaded_at < t.loaded_at) AS u_mean,
  (SELECT count(*) FROM v e WHERE e.business_id = t.business_id AND e.loaded_at < t.loaded_at) AS b_count,
  (SELECT avg(stars) FROM v e WHERE e.business_id = t.business_id AND e.loaded_at < t.loaded_at) AS b_mean,
  u.review_count AS u_review_count, u.average_stars AS u_average_stars, u.useful AS u_useful, u.fans AS u_fans,
  b.stars AS b_stars, b.review_count AS b_review_count, t.stars AS label
FROM v t
ASOF LEFT JOIN user_profiles u ON t.user_id = u.user_id AND t.loaded_at >= u.loaded_at
ASOF LEFT JOIN business_profiles b ON t.business_id = b.business_id AND t.loaded_at >= b.loaded_at
"""
