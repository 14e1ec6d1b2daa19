"""Declared schemas of the inputs and of the derived tables."""

from pyspark.sql import types as T

TRIP_SCHEMA = T.StructType([
    T.StructField("VendorID", T.IntegerType()),
    T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
    T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    T.StructField("passenger_count", T.LongType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("RatecodeID", T.LongType()),
    T.StructField("store_and_fwd_flag", T.StringType()),
    T.StructField("PULocationID", T.IntegerType()),
    T.StructField("DOLocationID", T.IntegerType()),
    T.StructField("payment_type", T.LongType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("improvement_surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("congestion_surcharge", T.DoubleType()),
    T.StructField("Airport_fee", T.DoubleType()),
])

# The five raw columns the demand panel is built from.
USED_TRIP_COLUMNS = (
    "tpep_pickup_datetime",
    "PULocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
)

ZONE_LOOKUP_SCHEMA = T.StructType([
    T.StructField("LocationID", T.LongType()),
    T.StructField("Borough", T.StringType()),
    T.StructField("Zone", T.StringType()),
    T.StructField("service_zone", T.StringType()),
])

ZONE_STUDY_SCHEMA = T.StructType([
    T.StructField("study_id", T.LongType()),
    T.StructField("study_name", T.StringType()),
    T.StructField("treated_zones", T.ArrayType(T.IntegerType())),
    T.StructField("control_zones", T.ArrayType(T.IntegerType())),
    T.StructField("intervention_start", T.TimestampNTZType()),
    T.StructField("notes", T.StringType()),
])

PANEL_COLUMNS = (
    "pickup_zone",
    "pickup_hour",
    "demand_count",
    "avg_trip_distance",
    "avg_fare",
    "avg_total_amount",
)

PANEL_SCHEMA = T.StructType([
    T.StructField("pickup_zone", T.IntegerType()),
    T.StructField("pickup_hour", T.TimestampNTZType()),
    T.StructField("demand_count", T.LongType()),
    T.StructField("avg_trip_distance", T.DoubleType()),
    T.StructField("avg_fare", T.DoubleType()),
    T.StructField("avg_total_amount", T.DoubleType()),
])

CALENDAR_COLUMNS = ("hour", "day", "day_of_week", "month", "weekofyear", "is_weekend")
HISTORY_COLUMNS = (
    "lag_1", "lag_2", "lag_24", "lag_168",
    "rolling_mean_24", "rolling_mean_168", "rolling_std_24",
)
MODEL_TABLE_COLUMNS = PANEL_COLUMNS + CALENDAR_COLUMNS + HISTORY_COLUMNS

MODEL_TABLE_SCHEMA = T.StructType(
    list(PANEL_SCHEMA.fields)
    + [T.StructField(c, T.IntegerType()) for c in CALENDAR_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in HISTORY_COLUMNS])

HOTSPOT_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()),
    T.StructField("pickup_zone", T.IntegerType()),
    T.StructField("avg_hourly_demand", T.DoubleType()),
])

# Regressors of the count models (an intercept is added by the fit).
COUNT_FEATURES = (
    "hour", "day_of_week", "month", "is_weekend",
    "lag_1", "lag_24", "rolling_mean_24", "rolling_mean_168",
    "avg_trip_distance", "avg_fare",
)

# Features of the tree ensembles; zone, hour and weekday enter as plain numbers.
TREE_FEATURES = (
    "pickup_zone", "hour", "day_of_week", "month", "is_weekend",
    "lag_1", "lag_24", "lag_168",
    "rolling_mean_24", "rolling_mean_168", "rolling_std_24",
    "avg_trip_distance", "avg_fare",
)

# Tree features of the exploratory report's variant table (no lag_168).
REPORT_TREE_FEATURES = tuple(c for c in TREE_FEATURES if c != "lag_168")

LABEL = "demand_count"


def type_name(dt: T.DataType) -> str:
    """Short SQL type name: int, bigint, double, string, timestamp_ntz, ..."""
    return dt.simpleString()
