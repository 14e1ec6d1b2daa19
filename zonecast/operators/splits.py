"""Train / test splits: by a time cutoff, or by a fraction of each zone's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.config import DEFAULT_TRAIN_CUTOFF, DEFAULT_TRAIN_FRACTION
from zonecast.functions.time import ntz
from zonecast.schemas import LABEL, TREE_FEATURES


def split_label(df: DataFrame, cutoff: str = DEFAULT_TRAIN_CUTOFF,
                ts: str = "pickup_hour") -> DataFrame:
    """Adds ``split``: 'train' before the cutoff, 'test' at or after it."""
    return df.withColumn(
        "split", F.when(F.col(ts) < ntz(cutoff), F.lit("train")).otherwise(F.lit("test")))


def time_split(df: DataFrame, cutoff: str = DEFAULT_TRAIN_CUTOFF,
               ts: str = "pickup_hour") -> tuple[DataFrame, DataFrame]:
    c = ntz(cutoff)
    return df.where(F.col(ts) < c), df.where(F.col(ts) >= c)


def fraction_split(series: DataFrame, fraction: float = DEFAULT_TRAIN_FRACTION,
                   key: str = "pickup_zone", order: str = "pickup_hour") -> DataFrame:
    """Number each key's rows in order; the first floor(fraction * n) are 'train'."""
    w = Window.partitionBy(key).orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    return (series.withColumn("row_number", F.row_number().over(w).cast("bigint"))
            .withColumn("_n_train", F.floor(n * F.lit(float(fraction))))
            .withColumn("split", F.when(F.col("row_number") <= F.col("_n_train"), "train")
                        .otherwise("test"))
            .drop("_n_train"))


TRAINING_FRAME_COLUMNS = ("pickup_zone", "pickup_hour", "split", LABEL) + tuple(
    c for c in TREE_FEATURES if c != "pickup_zone")


def training_frame(model_table: DataFrame, cutoff: str = DEFAULT_TRAIN_CUTOFF) -> DataFrame:
    """Keys, split, label and the tree features of every model-table row."""
    return split_label(model_table, cutoff).select(*TRAINING_FRAME_COLUMNS)


def time_split_summary(model_table: DataFrame, cutoff: str = DEFAULT_TRAIN_CUTOFF) -> DataFrame:
    return (split_label(model_table, cutoff).groupBy("split")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("pickup_zone").alias("n_zones"),
                 F.min("pickup_hour").alias("first_hour"),
                 F.max("pickup_hour").alias("last_hour"),
                 F.sum("demand_count").cast("bigint").alias("total_demand")))
