"""The model-based job: boosted trees over six profile features.

``(spark, folder)`` functions keep the fitted model in a folder under the
session's checkpoint folder, named after the training folder, so that a
later scoring call loads it instead of refitting and an interrupted fit
resumes.  :func:`run_model_job` is the batch entry point
(``python -m starcast.plans.model_based TRAIN_FOLDER VALIDATION OUTPUT``).
"""

from __future__ import annotations

import argparse
import hashlib

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starcast import session
from starcast.operators import evaluation as ev
from starcast.operators import features as ft
from starcast.operators import model as md
from starcast.operators import ratings as rt
from starcast.sources import predictions as pio
from starcast.sources import profiles as pf
from starcast.sources import tables


class MissingProfilesError(RuntimeError):
    """Raised when ids lack profiles and the job is configured to fail."""


def _files_digest(table: DataFrame) -> str:
    """A digest of a table's files that changes when any of them is replaced."""
    file = [F.col(f"_metadata.{c}") for c in ("file_path", "file_size", "file_modification_time")]
    digests = table.select(F.xxhash64(*file).cast("decimal(38,0)").alias("digest")).distinct()
    return str(digests.agg(F.sum("digest")).first()[0])


def model_folder(spark: SparkSession, name: str, inputs: list[DataFrame], settings: md.BoostingSettings) -> str:
    """The folder for a model of these input tables' files and settings, under the checkpoint folder."""
    key = f"{[_files_digest(table) for table in inputs]}|{settings!r}|{md.MODEL_LAYOUT}"
    return session.work_path(spark, f"{name}-{hashlib.sha1(key.encode()).hexdigest()[:12]}", unique=False)


def default_model_dir(
    spark: SparkSession, folder: str, settings: md.BoostingSettings = md.BoostingSettings()
) -> str:
    """Model folder of some training data and settings, under the checkpoint folder.

    The key covers name, size and time of change of all input files, so new
    data gets a new model, and the layout version of saved models.
    """
    read = (tables.reviews, tables.user_profiles, tables.business_profiles)
    return model_folder(spark, "rating-model", [table(spark, folder) for table in read], settings)


def _training_matrix(spark: SparkSession, folder: str):
    users = pf.current_user_profiles(tables.user_profiles(spark, folder))
    businesses = pf.current_business_profiles(tables.business_profiles(spark, folder))
    training = rt.training_ratings(tables.reviews(spark, folder))
    return ft.training_features(training, users, businesses), users, businesses


def _means_dict(train_features: DataFrame) -> dict:
    row = train_features.select(ft.feature_means(train_features).alias("m")).first()
    return row["m"].asDict()


def _imputed(df: DataFrame, means: dict, keep: list[str]) -> DataFrame:
    literal = F.struct(*[F.lit(means[c]).cast("double").alias(c) for c in ft.FEATURES])
    return ft.impute(df, literal, keep)


def fit_or_load(
    spark: SparkSession,
    folder: str,
    model_dir: str | None = None,
    settings: md.BoostingSettings = md.BoostingSettings(),
) -> tuple[md.RatingModel, DataFrame]:
    """The saved model of ``folder`` (fitting or resuming it when incomplete)."""
    model_dir = model_dir or default_model_dir(spark, folder, settings)
    train_features, _, _ = _training_matrix(spark, folder)
    if md.is_complete(spark, model_dir):
        model = md.load_model(spark, model_dir)
        train = _imputed(train_features, model.feature_means, ["label"])
        return model, train
    train_features = train_features.persist(StorageLevel.MEMORY_AND_DISK)
    means = _means_dict(train_features)
    train = _imputed(train_features, means, ["label"])
    model = md.fit_boosted_trees(train, model_dir, means, settings)
    return model, train


def fit_rating_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (or load) the model and summarise it: rows, features, training RMSE."""
    model, train = fit_or_load(spark, folder)
    n_rows = train.count()
    rmse = md.training_rmse(model, train)
    return spark.createDataFrame(
        [(n_rows, len(model.features), rmse)], "n_rows bigint, n_features int, train_rmse double"
    )


def _scored_lines(spark: SparkSession, folder: str, model: md.RatingModel) -> DataFrame:
    users = pf.current_user_profiles(tables.user_profiles(spark, folder))
    businesses = pf.current_business_profiles(tables.business_profiles(spark, folder))
    pairs = tables.holdout_pairs(spark, folder)
    enriched = ft.enrich_pairs(pairs, users, businesses)
    rows = _imputed(enriched, model.feature_means, ["line_id", "user_id", "business_id"])
    return md.score(model, rows, ["line_id", "user_id", "business_id"])


def score_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Score every validation line with the saved model, clamped to the scale."""
    model, _ = fit_or_load(spark, folder)
    return _scored_lines(spark, folder, model).select("line_id", "raw_score", "prediction")


def model_based_batch(spark: SparkSession, folder: str) -> DataFrame:
    model, _ = fit_or_load(spark, folder)
    return _scored_lines(spark, folder, model).select(
        "line_id", "user_id", "business_id", "prediction"
    )


def baseline_rmse(spark: SparkSession, folder: str, pairs: DataFrame) -> DataFrame:
    """RMSE of predicting the mean valid training stars for every labelled line."""
    mean = ev.mean_training_stars(rt.training_ratings(tables.reviews(spark, folder)))
    labelled = pairs.where(F.col("stars").isNotNull()).select(F.col("stars").alias("label"))
    return ev.constant_rmse(mean, labelled)


def model_based_rmse(spark: SparkSession, folder: str) -> DataFrame:
    pairs = tables.holdout_pairs(spark, folder)
    scored = ev.line_rmse(model_based_batch(spark, folder), pairs)
    base = baseline_rmse(spark, folder, pairs).select(F.col("rmse").alias("baseline_rmse"))
    return scored.select("rmse", "n", base.select("baseline_rmse").scalar().alias("baseline_rmse"))


def model_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Each feature's share of the trees' work, and the validation error without it.

    ``neutral_rmse`` is the error with the feature at its training mean on every
    line.  Each line is scored once as it is and once per feature.
    """
    model, _ = fit_or_load(spark, folder)
    users = pf.current_user_profiles(tables.user_profiles(spark, folder))
    businesses = pf.current_business_profiles(tables.business_profiles(spark, folder))
    pairs = tables.holdout_pairs(spark, folder)
    labels = pairs.where("stars is not null").select("line_id", F.col("stars").alias("label"))
    rows = _imputed(ft.enrich_pairs(pairs, users, businesses), model.feature_means, ["line_id"]).join(labels, "line_id")
    without = F.explode(F.array(*[F.lit(f) for f in ["", *ft.FEATURES]])).alias("without")
    rows = rows.select("*", without).withColumns(
        {f: F.when(F.col("without") == f, F.lit(model.feature_means[f])).otherwise(F.col(f)) for f in ft.FEATURES}
    )
    scored = md.score(model, rows, ["without", "label"]).groupBy("without")
    errors = scored.agg(F.sqrt(F.avg(ev.squared_error("prediction", "label"))).alias("rmse"))
    one_row = errors.agg(F.map_from_entries(F.collect_list(F.struct("without", "rmse"))).alias("errors"))
    base = baseline_rmse(spark, folder, pairs).select("rmse").scalar()
    importance = spark.createDataFrame(list(md.feature_importance(model).items()), "feature string, importance double")
    return importance.join(F.broadcast(one_row)).select(
        "feature",
        "importance",
        F.col("errors")[F.col("feature")].alias("neutral_rmse"),
        F.col("errors")[""].alias("model_rmse"),
        base.alias("baseline_rmse"),
    )


def run_model_job(
    spark: SparkSession,
    folder: str,
    validation_path: str,
    output_path: str,
    model_dir: str | None = None,
    on_missing_profile: str = "impute",
    settings: md.BoostingSettings = md.BoostingSettings(),
) -> dict:
    """Fit or resume the model on ``folder``, score ``validation_path``, write the file.

    Ids without a profile are reported; with ``on_missing_profile="fail"``
    the job stops before training, otherwise their features are imputed
    with training means.  Returns the validation RMSE and the report.
    """
    pairs = pio.read_validation(spark, validation_path)
    training = rt.training_ratings(tables.reviews(spark, folder))
    missing = ft.missing_profiles(
        training, pairs, tables.user_profiles(spark, folder), tables.business_profiles(spark, folder)
    )
    report = {r["kind"]: r["n"] for r in missing.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    if report and on_missing_profile == "fail":
        raise MissingProfilesError(f"ids without a profile: {report}")
    model, _ = fit_or_load(spark, folder, model_dir, settings)
    users = pf.current_user_profiles(tables.user_profiles(spark, folder))
    businesses = pf.current_business_profiles(tables.business_profiles(spark, folder))
    enriched = ft.enrich_pairs(pairs, users, businesses)
    rows = _imputed(enriched, model.feature_means, ["line_id", "user_id", "business_id"])
    scored = md.score(model, rows, ["line_id", "user_id", "business_id"]).persist()
    pio.write_predictions(scored, output_path)
    result = ev.line_rmse(scored, pairs).first()
    scored.unpersist()
    return {"rmse": result["rmse"], "n": result["n"], "missing_profiles": report}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Model-based rating prediction job")
    parser.add_argument("train_folder")
    parser.add_argument("validation")
    parser.add_argument("output")
    parser.add_argument("--model-dir")
    parser.add_argument("--on-missing-profile", choices=["impute", "fail"], default="impute")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("starcast-model").getOrCreate()
    result = run_model_job(
        spark, args.train_folder, args.validation, args.output, args.model_dir, args.on_missing_profile
    )
    print(f"RMSE = {result['rmse']} over {result['n']} labelled lines; missing profiles: {result['missing_profiles']}")


if __name__ == "__main__":
    main()
