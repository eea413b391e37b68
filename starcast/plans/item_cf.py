"""Item-based collaborative-filtering jobs over a folder of tables.

Each ``(spark, folder)`` function reads ``reviews`` and ``holdout_pairs`` from
``folder`` and returns a lazy DataFrame.  :func:`run_item_cf_job` is the batch
entry point that writes the prediction file and reports the validation
error; ``python -m starcast.plans.item_cf TRAIN VALIDATION OUTPUT`` runs it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast.operators import evaluation as ev
from starcast.operators import neighbors as nb
from starcast.operators import ratings as rt
from starcast.operators import tuning
from starcast.sources import predictions as pio
from starcast.sources import tables
from starcast.sources.profiles import business_places

PAIR = nb.PAIR


def _inputs(spark: SparkSession, folder: str):
    return nb.RatingIndex(tables.reviews(spark, folder)), tables.holdout_pairs(spark, folder)


def item_cf_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based prediction for every distinct validation pair."""
    index, pairs = _inputs(spark, folder)
    return nb.predict(pairs, index, nb.ITEM_CF)


def item_cf_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Validation RMSE of the item-based job over labelled distinct pairs."""
    index, pairs = _inputs(spark, folder)
    return ev.pair_rmse(nb.predict(pairs, index, nb.ITEM_CF), pairs).select("rmse", "n")


def item_cf_default_voting(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based prediction with co-rating vectors padded by default votes."""
    index, pairs = _inputs(spark, folder)
    return nb.predict(pairs, index, nb.ITEM_CF.with_(default_vote=3.7))


def item_cf_exclude_self(spark: SparkSession, folder: str) -> DataFrame:
    """Item-based prediction where a pair may not use its own business."""
    index, pairs = _inputs(spark, folder)
    return nb.predict(pairs, index, nb.ITEM_CF.with_(exclude_self=True))


def hybrid_cf_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The collaborative half of the hybrid: all-rater means, K = 25, 3.0 both-new."""
    index, pairs = _inputs(spark, folder)
    return nb.predict(pairs, index, nb.HYBRID_CF)


def cold_start_routes(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.cold_start_routes(pairs, index)


def cold_start_fill(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.cold_start_fill(pairs, index, nb.ITEM_CF.both_new_score)


def route_counts(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return ev.route_counts(nb.cold_start_routes(pairs, index), pairs)


def rmse_by_route(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    routed = nb.predict_with_routes(pairs, index, nb.ITEM_CF)
    return ev.rmse_by_route(routed, pairs).select("route", "n", "rmse")


def errors_by_place(spark: SparkSession, folder: str) -> DataFrame:
    """Where the item-based job errs: its error by state, city and route, with all subtotals."""
    index, pairs = _inputs(spark, folder)
    labels = ev.validation_labels(pairs).select(*PAIR, "label")
    scored = nb.predict_with_routes(pairs, index, nb.ITEM_CF).join(labels, PAIR)
    places = business_places(tables.business_profiles(spark, folder))
    return ev.error_breakdown(scored.join(places, "business_id", "left"))


def known_business_pairs(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.known_business_pairs(pairs, index)


def holdout_pairs_in_training(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct validation pairs that also have a current training rating."""
    index, pairs = _inputs(spark, folder)
    return nb.distinct_pairs(pairs).join(
        index.latest.select(*PAIR, F.col("stars").alias("train_stars")), PAIR
    )


def candidate_neighbors(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.candidate_neighbors(nb.warm_pairs(pairs, index), index.latest)


def neighbor_weights_item(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.neighbor_weights(nb.warm_pairs(pairs, index), index, nb.ITEM_CF)


def neighbor_weights_hybrid(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.neighbor_weights(nb.warm_pairs(pairs, index), index, nb.HYBRID_CF)


def neighbor_weight_case_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many candidate weights fall in each case, and how many are positive."""
    index, pairs = _inputs(spark, folder)
    return nb.weight_case_counts(nb.warm_pairs(pairs, index), index, nb.ITEM_CF)


def top_neighbors_50(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.top_neighbors(nb.warm_pairs(pairs, index), index, nb.ITEM_CF)


def top_neighbors_25(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.top_neighbors(nb.warm_pairs(pairs, index), index, nb.HYBRID_CF)


def weighted_rating_scores(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return nb.warm_scores(nb.warm_pairs(pairs, index), index, nb.ITEM_CF)


def validation_labels(spark: SparkSession, folder: str) -> DataFrame:
    return ev.validation_labels(tables.holdout_pairs(spark, folder))


def prediction_errors(spark: SparkSession, folder: str) -> DataFrame:
    index, pairs = _inputs(spark, folder)
    return ev.prediction_errors(nb.predict(pairs, index, nb.ITEM_CF), pairs)


def global_mean_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline: predict the mean training stars for every labelled distinct pair."""
    reviews = tables.reviews(spark, folder)
    pairs = tables.holdout_pairs(spark, folder)
    mean = ev.mean_training_stars(rt.training_ratings(reviews))
    labels = ev.validation_labels(pairs)
    scored = ev.constant_rmse(mean, labels)
    return scored.select(mean.alias("mean_stars"), "rmse", "n")


def tune_item_cf(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of the item-based job for each of its settings."""
    valid = rt.valid_rating_rows(tables.reviews(spark, folder))
    return tuning.cross_validate(valid, rt.latest_ratings(valid))


# Reference SQL (DuckDB dialect, tables registered as views under their own
# names) stating what the item-based queries return.  It follows the textbook
# definitions directly: window-ranked latest ratings, floating-point
# deviations from avg(DISTINCT stars), a full join of co-raters per needed
# pair.  Plain floating point leaves noise of about 1e-17 where a weight is
# exactly zero, so positivity is judged on the weight rounded to 9 decimals,
# as ranking is; the Spark plans compute those sums exactly.  The test suite
# compares the Spark plans above with it.

_TRAINING_CTES = """
v AS (
  SELECT * FROM reviews
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5
),
r AS (
  SELECT user_id, business_id, stars FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, business_id
      ORDER BY review_date DESC, loaded_at DESC, review_id DESC) AS rn
    FROM v) WHERE rn = 1
),
um AS (SELECT user_id, avg(DISTINCT stars) AS mu FROM v GROUP BY user_id),
dm AS (SELECT business_id, avg(DISTINCT stars) AS mu FROM v GROUP BY business_id),
am AS (SELECT business_id, avg(stars) AS mu FROM r GROUP BY business_id),
p AS (SELECT DISTINCT user_id, business_id FROM holdout_pairs)
"""


def _cf_ctes(means: str, k: int, both_new: float, exclude_self: bool = False, vote: bool = False) -> str:
    """CTE chain from the tables to ``pred`` (route and prediction per distinct pair)."""
    self_filter = "WHERE h.business_id <> w.business_id" if exclude_self else ""
    if vote:
        adjusted = """
  SELECT business_id, neighbor_id, n_co, mu_i, mu_j,
         sxy + greatest(0, 50 - n_co) * (3.7 - mu_i) * (3.7 - mu_j) AS sxy,
         sxx + greatest(0, 50 - n_co) * (3.7 - mu_i) * (3.7 - mu_i) AS sxx,
         syy + greatest(0, 50 - n_co) * (3.7 - mu_j) * (3.7 - mu_j) AS syy
  FROM mom0"""
    else:
        adjusted = "SELECT * FROM mom0"
    return f"""
WITH {_TRAINING_CTES},
warm AS (
  SELECT * FROM p
  WHERE user_id IN (SELECT user_id FROM r) AND business_id IN (SELECT business_id FROM r)
),
cand AS (
  SELECT w.user_id, w.business_id, h.business_id AS neighbor_id, h.stars AS neighbor_rating
  FROM warm w JOIN r h ON h.user_id = w.user_id {self_filter}
),
need AS (SELECT DISTINCT business_id, neighbor_id FROM cand),
mom0 AS (
  SELECT n.business_id, n.neighbor_id, count(*) AS n_co,
         any_value(mi.mu) AS mu_i, any_value(mj.mu) AS mu_j,
         sum((a.stars - mi.mu) * (b.stars - mj.mu)) AS sxy,
         sum((a.stars - mi.mu) * (a.stars - mi.mu)) AS sxx,
         sum((b.stars - mj.mu) * (b.stars - mj.mu)) AS syy
  FROM need n
  JOIN r a ON a.business_id = n.business_id
  JOIN r b ON b.business_id = n.neighbor_id AND b.user_id = a.user_id
  JOIN {means} mi ON mi.business_id = n.business_id
  JOIN {means} mj ON mj.business_id = n.neighbor_id
  GROUP BY n.business_id, n.neighbor_id
),
mom AS ({adjusted}),
wt AS (
  SELECT c.*,
    CASE WHEN m.n_co IS NULL THEN least(mi.mu, mj.mu) / greatest(mi.mu, mj.mu)
         WHEN c.business_id = c.neighbor_id THEN 1.0
         WHEN m.sxx = 0 OR m.syy = 0 THEN 1.0
         ELSE m.sxy / (sqrt(m.sxx) * sqrt(m.syy)) END AS weight,
    CASE WHEN m.n_co IS NULL THEN 'mean_ratio'
         WHEN m.sxx = 0 OR m.syy = 0 THEN 'zero_norm'
         ELSE 'pearson' END AS kind
  FROM cand c
  LEFT JOIN mom m ON m.business_id = c.business_id AND m.neighbor_id = c.neighbor_id
  JOIN {means} mi ON mi.business_id = c.business_id
  JOIN {means} mj ON mj.business_id = c.neighbor_id
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, business_id ORDER BY round(weight, 9) DESC, neighbor_id) AS rk
  FROM wt
),
sc AS (
  SELECT user_id, business_id,
         count(CASE WHEN round(weight, 9) > 0 THEN 1 END) AS n_positive,
         sum(CASE WHEN round(weight, 9) > 0 THEN weight * neighbor_rating END) AS num,
         sum(CASE WHEN round(weight, 9) > 0 THEN weight END) AS den
  FROM ranked WHERE rk <= {k} GROUP BY user_id, business_id
),
routed AS (
  SELECT p.user_id, p.business_id,
    CASE WHEN p.user_id IN (SELECT user_id FROM r) AND p.business_id IN (SELECT business_id FROM r)
           THEN 'warm'
         WHEN p.user_id IN (SELECT user_id FROM r) THEN 'new_business'
         WHEN p.business_id IN (SELECT business_id FROM r) THEN 'new_user'
         ELSE 'both_new' END AS route
  FROM p
),
pred AS (
  SELECT q.user_id, q.business_id, q.route,
    CASE WHEN q.route = 'warm' THEN
           CASE WHEN sc.den IS NULL THEN 3.0 ELSE greatest(1.0, least(5.0, sc.num / sc.den)) END
         WHEN q.route = 'new_business' THEN um.mu
         WHEN q.route = 'new_user' THEN dm.mu
         ELSE {both_new} END AS prediction
  FROM routed q
  LEFT JOIN sc ON sc.user_id = q.user_id AND sc.business_id = q.business_id
  LEFT JOIN um ON um.user_id = q.user_id
  LEFT JOIN dm ON dm.business_id = q.business_id
),
lab AS (
  SELECT user_id, business_id, arg_max(stars, line_id) AS label
  FROM holdout_pairs WHERE stars IS NOT NULL GROUP BY user_id, business_id
)
"""


def _cf_predictions_sql(means: str, k: int, both_new: float, **kw) -> str:
    return _cf_ctes(means, k, both_new, **kw) + "SELECT user_id, business_id, prediction FROM pred"


_ITEM = _cf_ctes("dm", 50, 2.5)
_HYBRID = _cf_ctes("am", 25, 3.0)

ITEM_CF_PREDICTIONS_SQL = _cf_predictions_sql("dm", 50, 2.5)

HYBRID_CF_PREDICTIONS_SQL = _cf_predictions_sql("am", 25, 3.0)

ITEM_CF_DEFAULT_VOTING_SQL = _cf_predictions_sql("dm", 50, 2.5, vote=True)

ITEM_CF_EXCLUDE_SELF_SQL = _cf_predictions_sql("dm", 50, 2.5, exclude_self=True)

ITEM_CF_RMSE_SQL = _ITEM + """
SELECT sqrt(avg((prediction - label) ^ 2)) AS rmse, count(*) AS n
FROM pred JOIN lab USING (user_id, business_id)
"""

RMSE_BY_ROUTE_SQL = _ITEM + """
SELECT route, count(*) AS n, sqrt(avg((prediction - label) ^ 2)) AS rmse
FROM pred JOIN lab USING (user_id, business_id) GROUP BY route
"""

ERRORS_BY_PLACE_SQL = _ITEM + """
, place AS (
  SELECT DISTINCT business_id, state, city FROM business_profiles b
  WHERE loaded_at = (SELECT max(loaded_at) FROM business_profiles l WHERE l.business_id = b.business_id)
),
cases AS (
  SELECT state, city, route, prediction - label AS error
  FROM pred JOIN lab USING (user_id, business_id) LEFT JOIN place USING (business_id)
)
SELECT CASE WHEN grouping(state) = 1 THEN 'all' WHEN grouping(city) = 1 THEN 'state' ELSE 'city' END AS place,
       grouping(route) = 0 AS by_route, state, city, route, count(*) AS n,
       sqrt(avg(error ^ 2)) AS rmse, avg(error) AS mean_error,
       sum(error ^ 2) / (SELECT sum(error ^ 2) FROM cases) AS error_share
FROM cases
GROUP BY GROUPING SETS ((), (route), (state), (state, route), (state, city), (state, city, route))
"""

PREDICTION_ERRORS_SQL = _ITEM + """
SELECT h.line_id, h.user_id, h.business_id, h.stars, pred.prediction,
       abs(pred.prediction - h.stars) AS abs_error
FROM holdout_pairs h JOIN pred USING (user_id, business_id)
WHERE h.stars IS NOT NULL
"""

COLD_START_FILL_SQL = _ITEM + """
SELECT user_id, business_id, route, prediction FROM pred WHERE route <> 'warm'
"""

ROUTE_COUNTS_SQL = _ITEM + """
SELECT q.route, count(DISTINCT (q.user_id, q.business_id)) AS n_pairs, count(*) AS n_lines
FROM routed q JOIN holdout_pairs h USING (user_id, business_id) GROUP BY q.route
"""

KNOWN_BUSINESS_PAIRS_SQL = _ITEM + """
SELECT user_id, business_id FROM p WHERE business_id IN (SELECT business_id FROM r)
"""

HOLDOUT_PAIRS_IN_TRAINING_SQL = _ITEM + """
SELECT p.user_id, p.business_id, r.stars AS train_stars FROM p JOIN r USING (user_id, business_id)
"""

CANDIDATE_NEIGHBORS_SQL = _ITEM + "SELECT * FROM cand"

NEIGHBOR_WEIGHTS_ITEM_SQL = _ITEM + """
SELECT user_id, business_id, neighbor_id, weight, neighbor_rating, kind FROM wt
"""

NEIGHBOR_WEIGHTS_HYBRID_SQL = _HYBRID + """
SELECT user_id, business_id, neighbor_id, weight, neighbor_rating, kind FROM wt
"""

NEIGHBOR_WEIGHT_CASE_COUNTS_SQL = _ITEM + """
SELECT kind, count(*) AS n_weights, count(CASE WHEN round(weight, 9) > 0 THEN 1 END) AS n_positive
FROM wt GROUP BY kind
"""

TOP_NEIGHBORS_50_SQL = _ITEM + """
SELECT user_id, business_id, neighbor_id, rk AS rank, weight, neighbor_rating
FROM ranked WHERE rk <= 50
"""

TOP_NEIGHBORS_25_SQL = _HYBRID + """
SELECT user_id, business_id, neighbor_id, rk AS rank, weight, neighbor_rating
FROM ranked WHERE rk <= 25
"""

WEIGHTED_RATING_SCORES_SQL = _ITEM + """
SELECT user_id, business_id, n_positive,
       CASE WHEN n_positive = 0 THEN 3.0 ELSE greatest(1.0, least(5.0, num / den)) END AS score
FROM sc
"""

GLOBAL_MEAN_RMSE_SQL = """
WITH t AS (
  SELECT DISTINCT review_id, stars FROM reviews
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5
),
lab AS (
  SELECT user_id, business_id, arg_max(stars, line_id) AS label
  FROM holdout_pairs WHERE stars IS NOT NULL GROUP BY user_id, business_id
)
SELECT (SELECT avg(stars) FROM t) AS mean_stars,
       sqrt(avg(((SELECT avg(stars) FROM t) - label) ^ 2)) AS rmse,
       count(*) AS n
FROM lab
"""

VALIDATION_LABELS_SQL = """
SELECT user_id, business_id,
       arg_max(stars, line_id) FILTER (WHERE stars IS NOT NULL) AS label,
       count(*) AS n_lines
FROM holdout_pairs GROUP BY user_id, business_id
HAVING count(stars) > 0
"""

COLD_START_ROUTES_SQL = f"""
WITH {_TRAINING_CTES}
SELECT user_id, business_id,
  CASE WHEN user_id IN (SELECT user_id FROM r) AND business_id IN (SELECT business_id FROM r)
         THEN 'warm'
       WHEN user_id IN (SELECT user_id FROM r) THEN 'new_business'
       WHEN business_id IN (SELECT business_id FROM r) THEN 'new_user'
       ELSE 'both_new' END AS route
FROM p
"""


def run_item_cf_job(
    spark: SparkSession,
    train_path: str,
    validation_path: str,
    output_path: str,
    single_file: bool = False,
    tune: bool = False,
) -> dict:
    """Predict every distinct validation pair, write the file, return the RMSE.

    With ``tune``, the settings are those with the lowest cross-validated error on the
    training ratings.

    Inputs may be CSV files read by position (user, business, stars) or
    Parquet tables with the ``reviews`` / ``holdout_pairs`` schemas.  Invalid
    ratings are left out of every statistic.  A later run to the same
    ``output_path`` replaces this one's predictions for readers.
    """
    reviews = pio.read_training(spark, train_path)
    pairs = pio.read_validation(spark, validation_path)
    index = nb.RatingIndex(reviews)
    settings = tuning.best_settings(tuning.cross_validate(index.valid, index.latest)) if tune else nb.ITEM_CF
    predictions = nb.predict(pairs, index, settings)
    pio.write_predictions(predictions, output_path, single_file=single_file)
    index.unpersist()
    written = pio.read_predictions(spark, output_path)
    row = ev.pair_rmse(written, pairs).first()
    return {"rmse": row["rmse"], "n": row["n"], "settings": settings}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Item-based collaborative filtering job")
    parser.add_argument("train")
    parser.add_argument("validation")
    parser.add_argument("output")
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--tune", action="store_true", help="choose the settings by cross-validation")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("starcast-item-cf").getOrCreate()
    result = run_item_cf_job(spark, args.train, args.validation, args.output, args.single_file, args.tune)
    print(f"RMSE = {result['rmse']} over {result['n']} labelled pairs with {result['settings']}")


if __name__ == "__main__":
    main()
