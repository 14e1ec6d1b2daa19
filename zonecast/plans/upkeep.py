"""Keeping the demand models in use: the next hour's forecast, drift after training, and tuning."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_TRAIN_CUTOFF, source_folder, table_path
from zonecast.functions.time import ntz
from zonecast.models import trees
from zonecast.models.forest import cut_back
from zonecast.operators.cleaning import clean_trips
from zonecast.operators.features import WARM_UP, calendar_features, history_features, model_table
from zonecast.operators.panel import zone_hour_demand
from zonecast.operators.splits import time_split
from zonecast.plans import common
from zonecast.plans.modeling import fit_and_save_tree_models, saved_models_folder
from zonecast.schemas import TREE_FEATURES
from zonecast.sources.trips import combined_trips

# Fare and distance of an hour are unknown until it is over.
KNOWN_BEFORE = tuple(c for c in TREE_FEATURES if c not in ("avg_trip_distance", "avg_fare"))
HISTORY = ("lag_1", "lag_24", "lag_168", "rolling_mean_24", "rolling_mean_168", "rolling_std_24")


def coming_hour(panel: DataFrame, hour: str) -> DataFrame:
    """The features of ``hour`` for each zone with enough history, as if it were the zone's next row."""
    past = panel.where(F.col("pickup_hour") < ntz(hour)).select("pickup_zone", "pickup_hour", "demand_count")
    coming = past.select("pickup_zone").distinct().select(
        "pickup_zone", ntz(hour).alias("pickup_hour"), F.lit(None).cast("bigint").alias("demand_count"))
    rows = history_features(calendar_features(past.unionByName(coming)))
    return rows.where((F.col("pickup_hour") == ntz(hour)) & (F.col("_pos") > WARM_UP))


def next_hour_forecast(spark: SparkSession, data_dir: str, hour: str = "2024-02-01 00:00:00", **settings) -> DataFrame:
    """Demand of every zone in the hour that begins now, by a booster trained on all hours before.

    ``settings`` replace those of the sampled booster.
    """
    panel = common.materialize(common.panel(spark, data_dir).where(F.col("pickup_hour") < ntz(hour)))
    train = model_table(panel).persist()
    rows = coming_hour(panel, hour)
    if train.isEmpty():
        scored = rows.withColumn("forecast", F.lit(None).cast("double"))
    else:
        model = trees.fit_or_load("boosted_sampled", train, KNOWN_BEFORE, prediction_col="forecast", **settings)
        scored = model.transform(rows)
    train.unpersist()
    return scored.select("pickup_zone", F.col("pickup_hour").alias("forecast_hour"), *HISTORY, "forecast")


def daily_errors(scored: DataFrame, predictions: dict[str, str]) -> DataFrame:
    """(score_date, model, n_rows, mae, rmse, bias) of prediction columns, by model name."""
    each = F.array(*[F.struct(F.lit(name).alias("model"), (F.col(c) - F.col("demand_count")).alias("error"))
                     for name, c in predictions.items()])
    error = F.col("error")
    return (scored.select(F.to_date("pickup_hour").alias("score_date"), F.inline(each)).groupBy("score_date", "model")
            .agg(F.count("*").alias("n_rows"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")))


def saved_model_drift(spark: SparkSession, data_dir: str, first: str = "2024-02-01", last: str = "2024-02-07",
                      **settings) -> DataFrame:
    """Each day's error of the saved tree models beside their test error, to see when to retrain.

    The models are loaded as ``train_and_save_tree_models`` keeps them for these trips; only if
    they were never fitted, they are fitted first. The history of the scored hours reaches back
    into the month of the training. ``settings`` are those of the fits, by model name.
    """
    fitted, tested = fit_and_save_tree_models(spark, data_dir, **settings)
    folder = saved_models_folder(spark, data_dir)
    trips = combined_trips(spark, [table_path(data_dir, name) for name in ("trip_records", "trip_feed")])
    scored = model_table(zone_hour_demand(clean_trips(trips))).where(F.to_date("pickup_hour").between(first, last))
    # without training hours there is no model, and predictions are null
    models = {name: model and PipelineModel.load(f"{folder}/{name}") for name, model in fitted.items()}
    errors = daily_errors(trees.score(models, scored), trees.PREDICTION_COLUMNS)
    return errors.join(tested.select("model", F.col("rmse").alias("test_rmse")), "model", "left").select(
        "score_date", "model", "n_rows", "mae", "rmse", "bias", "test_rmse",
        (F.col("rmse") / F.when(F.col("test_rmse") != 0, F.col("test_rmse"))).alias("rmse_ratio"))


TUNING_SCHEMA = "max_depth int, features_tried int, n_valid bigint, valid_rmse double, rank int, test_rmse double"


def _squared_errors(model: PipelineModel, rows: DataFrame) -> tuple[int, float]:
    row = model.transform(rows).agg(F.count("*"), F.sum(F.pow(F.col("prediction") - F.col("demand_count"), 2))).first()
    return row[0], row[1] or 0.0


def tune_demand_model(spark: SparkSession, data_dir: str, depths=(4, 8, 12), features_tried=(4, len(TREE_FEATURES)),
                      days=("2024-01-22", "2024-01-23", "2024-01-24"), cutoff: str = DEFAULT_TRAIN_CUTOFF,
                      **settings) -> DataFrame:
    """Compare settings of the random forest on the last training days; refit, save and test the best.

    Every day is predicted by a forest trained on all hours before it. ``settings`` replace those
    of the forest that are not tuned. Forests that differ only in depth are one fit, cut back.
    """
    train, test = time_split(common.materialized_model_data(spark, data_dir), cutoff)
    train = train.persist()
    grid = list(itertools.product(depths, features_tried))

    def forest(rows: DataFrame, depth: int, tried: int, save_path: str | None = None) -> PipelineModel:
        return trees.fit_or_load("random_forest", rows, TREE_FEATURES, save_path=save_path, maxDepth=depth,
                                 featureSubsetStrategy=str(tried), **settings)

    def validate(case) -> dict[tuple[int, int], tuple[int, float]]:
        tried, day = case
        begin = dt.datetime.fromisoformat(day)
        earlier, rest = time_split(train, day)
        rows = rest.where(F.col("pickup_hour") < ntz(begin + dt.timedelta(days=1)))
        if earlier.isEmpty() or rows.isEmpty():
            return {}
        assembler, deepest = forest(earlier, max(depths), tried).stages
        return {(depth, tried): _squared_errors(PipelineModel([assembler, cut_back(deepest, depth)]), rows) for depth in depths}

    # fits are independent; from several threads their small jobs share the cores
    with ThreadPoolExecutor(len(days)) as pool:
        found = list(pool.map(validate, itertools.product(features_tried, days)))
    rows = []
    for setting in grid:
        n, squares = map(sum, zip((0, 0.0), *[errors[setting] for errors in found if setting in errors]))
        rows.append((*setting, n, math.sqrt(squares / n) if n else None))
    rows.sort(key=lambda row: (row[3] is None, row[3] or 0.0, row[0], row[1]))
    error = None
    if not train.isEmpty():
        best = forest(train, *rows[0][:2], save_path=source_folder(spark, "saved_models", "tuned", data_dir))
        n, squares = _squared_errors(best, test)
        error = math.sqrt(squares / n) if n else None
    train.unpersist()
    return spark.createDataFrame([(*row, rank, error if rank == 1 else None) for rank, row in enumerate(rows, 1)], TUNING_SCHEMA)
