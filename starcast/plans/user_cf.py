"""The user-based job: predictions from the ratings that similar users gave the business.

``python -m starcast.plans.user_cf TRAIN VALIDATION OUTPUT`` runs it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import evaluation as ev
from starcast.operators import neighbors as nb
from starcast.operators import user_neighbors as un
from starcast.sources import predictions as pio
from starcast.sources import tables


def user_cf_batch(spark: SparkSession, folder: str) -> DataFrame:
    """User-based prediction for every distinct validation pair."""
    return un.predict(tables.holdout_pairs(spark, folder), nb.RatingIndex(tables.reviews(spark, folder)))


def run_user_cf_job(spark: SparkSession, train_path: str, validation_path: str, output_path: str) -> dict:
    """Write the predictions of all distinct pairs and return their error over the labelled ones."""
    index = nb.RatingIndex(pio.read_training(spark, train_path))
    pairs = pio.read_validation(spark, validation_path)
    pio.write_predictions(un.predict(pairs, index), output_path)
    index.unpersist()
    return ev.pair_rmse(pio.read_predictions(spark, output_path), pairs).first().asDict()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="User-based collaborative filtering job")
    parser.add_argument("train")
    parser.add_argument("validation")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("starcast-user-cf").getOrCreate()
    result = run_user_cf_job(spark, args.train, args.validation, args.output)
    print(f"RMSE = {result['rmse']} over {result['n']} labelled pairs")


if __name__ == "__main__":
    main()
