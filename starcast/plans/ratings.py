"""Rating-table jobs over a folder of tables: cleansing, statistics, similarity.

Every function takes ``(spark, folder)``, reads ``reviews`` from ``folder``
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import cores
from starcast.operators import ratings as rt
from starcast.operators import similarity as sim
from starcast.sources import tables


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rt.valid_rating_rows(tables.reviews(spark, folder))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return rt.latest_ratings(_valid(spark, folder))


def training_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rt.training_ratings(tables.reviews(spark, folder))


def reviews_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return rt.reviews_quarantine(tables.reviews(spark, folder))


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _latest(spark, folder)


def rated_businesses(spark: SparkSession, folder: str) -> DataFrame:
    return rt.rated_businesses(_latest(spark, folder))


def user_business_sets(spark: SparkSession, folder: str) -> DataFrame:
    return rt.user_business_sets(_latest(spark, folder))


def business_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    return rt.business_user_sets(_latest(spark, folder))


def business_rating_maps(spark: SparkSession, folder: str) -> DataFrame:
    return rt.business_rating_maps(_latest(spark, folder))


def user_distinct_means(spark: SparkSession, folder: str) -> DataFrame:
    return rt.user_distinct_means(_valid(spark, folder))


def business_distinct_means(spark: SparkSession, folder: str) -> DataFrame:
    return rt.business_distinct_means(_valid(spark, folder))


def business_means(spark: SparkSession, folder: str) -> DataFrame:
    return rt.business_means(_latest(spark, folder))


def user_history_lengths(spark: SparkSession, folder: str) -> DataFrame:
    return rt.user_history_lengths(_latest(spark, folder))


def approx_business_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    return rt.approx_business_rater_counts(_valid(spark, folder))


def rating_cores(spark: SparkSession, folder: str) -> DataFrame:
    """How deep each current rating lies in the dense core of users and businesses."""
    return cores.rating_cores(_latest(spark, folder))


def co_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return sim.co_ratings(_latest(spark, folder))


def co_rater_counts(spark: SparkSession, folder: str) -> DataFrame:
    return sim.co_rater_counts(_latest(spark, folder))


def pair_moments(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return sim.pair_moments(valid, rt.latest_ratings(valid), "distinct")


def pearson_similarity_distinct(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return sim.pearson_similarity(valid, rt.latest_ratings(valid), "distinct")


def pearson_similarity_all(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return sim.pearson_similarity(valid, rt.latest_ratings(valid), "all")


def default_vote_similarity(spark: SparkSession, folder: str) -> DataFrame:
    valid = _valid(spark, folder)
    return sim.default_vote_similarity(valid, rt.latest_ratings(valid))


# Reference SQL (DuckDB dialect) for the rating statistics, used by the tests.

_V = """v AS (
  SELECT * FROM reviews
  WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 1 AND stars <= 5
)"""

_R = """r AS (
  SELECT user_id, business_id, stars, review_id, review_date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, business_id
      ORDER BY review_date DESC, loaded_at DESC, review_id DESC) AS rn
    FROM v) WHERE rn = 1
)"""

TRAINING_RATINGS_SQL = f"""
WITH {_V}
SELECT DISTINCT review_id, user_id, business_id, stars, review_date, loaded_at FROM v
"""

REVIEWS_QUARANTINE_SQL = """
SELECT DISTINCT review_id, user_id, business_id, stars,
       CASE WHEN stars IS NULL THEN 'missing' ELSE 'out_of_range' END AS reason
FROM reviews
WHERE stars IS NULL OR isnan(stars) OR stars < 1 OR stars > 5
"""

LATEST_RATINGS_SQL = f"WITH {_V}, {_R} SELECT * FROM r"

RATED_BUSINESSES_SQL = f"WITH {_V}, {_R} SELECT DISTINCT business_id FROM r"

USER_BUSINESS_SETS_SQL = f"""
WITH {_V}, {_R}
SELECT user_id, list_sort(list(business_id)) AS businesses, count(*) AS n_businesses
FROM r GROUP BY user_id
"""

BUSINESS_USER_SETS_SQL = f"""
WITH {_V}, {_R}
SELECT business_id, list_sort(list(user_id)) AS users, count(*) AS n_users
FROM r GROUP BY business_id
"""

USER_DISTINCT_MEANS_SQL = f"""
WITH {_V}
SELECT user_id, count(DISTINCT stars) AS n_values, avg(DISTINCT stars) AS mean
FROM v GROUP BY user_id
"""

BUSINESS_DISTINCT_MEANS_SQL = f"""
WITH {_V}
SELECT business_id, count(DISTINCT stars) AS n_values, avg(DISTINCT stars) AS mean
FROM v GROUP BY business_id
"""

BUSINESS_MEANS_SQL = f"""
WITH {_V}, {_R}
SELECT business_id, count(*) AS n_raters, avg(stars) AS mean FROM r GROUP BY business_id
"""

USER_HISTORY_LENGTHS_SQL = f"""
WITH {_V}, {_R}
SELECT user_id, count(*) AS n_businesses, count(*) * (count(*) - 1) // 2 AS co_rating_rows
FROM r GROUP BY user_id
"""

CO_RATER_COUNTS_SQL = f"""
WITH {_V}, {_R}
SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_co
FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id
GROUP BY a.business_id, b.business_id
"""

CO_RATINGS_SQL = f"""
WITH {_V}, {_R}
SELECT a.business_id, b.business_id AS neighbor_id, a.user_id,
       a.stars AS rating_i, b.stars AS rating_j
FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id
"""


def _moments_sql(means: str) -> str:
    return f"""
WITH {_V}, {_R},
dm AS (SELECT business_id, avg(DISTINCT stars) AS mu FROM v GROUP BY business_id),
am AS (SELECT business_id, avg(stars) AS mu FROM r GROUP BY business_id),
m AS (
  SELECT a.business_id, b.business_id AS neighbor_id, count(*) AS n_co,
         sum((a.stars - mi.mu) * (b.stars - mj.mu)) AS sxy,
         sum((a.stars - mi.mu) * (a.stars - mi.mu)) AS sxx,
         sum((b.stars - mj.mu) * (b.stars - mj.mu)) AS syy,
         any_value(mi.mu) AS mu_i, any_value(mj.mu) AS mu_j
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.business_id < b.business_id
  JOIN {means} mi ON mi.business_id = a.business_id
  JOIN {means} mj ON mj.business_id = b.business_id
  GROUP BY a.business_id, b.business_id
)"""


PAIR_MOMENTS_SQL = _moments_sql("dm") + """
SELECT business_id, neighbor_id, n_co, sxy, sxx, syy FROM m
"""

PEARSON_SIMILARITY_DISTINCT_SQL = _moments_sql("dm") + """
SELECT business_id, neighbor_id, n_co,
       CASE WHEN sxx = 0 OR syy = 0 THEN 1.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS weight
FROM m
"""

PEARSON_SIMILARITY_ALL_SQL = _moments_sql("am") + """
SELECT business_id, neighbor_id, n_co,
       CASE WHEN sxx = 0 OR syy = 0 THEN 1.0 ELSE sxy / (sqrt(sxx) * sqrt(syy)) END AS weight
FROM m
"""

DEFAULT_VOTE_SIMILARITY_SQL = _moments_sql("dm") + """,
p AS (
  SELECT business_id, neighbor_id, n_co,
         sxy + greatest(0, 50 - n_co) * (3.7 - mu_i) * (3.7 - mu_j) AS sxy2,
         sxx + greatest(0, 50 - n_co) * (3.7 - mu_i) * (3.7 - mu_i) AS sxx2,
         syy + greatest(0, 50 - n_co) * (3.7 - mu_j) * (3.7 - mu_j) AS syy2
  FROM m
)
SELECT business_id, neighbor_id, n_co,
       CASE WHEN sxx2 = 0 OR syy2 = 0 THEN 1.0 ELSE sxy2 / (sqrt(sxx2) * sqrt(syy2)) END AS weight
FROM p
"""
