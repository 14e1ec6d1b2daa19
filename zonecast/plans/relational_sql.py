"""DuckDB statements that state what the relational jobs return.

Each constant is a query over views named like the input tables
(trip_records, taxi_zones, zone_studies); the test suite runs it in DuckDB
and compares the rows with the Spark job of the same name.
"""

# Clean trips and the zone-hour panel, shared by the statements below.
PANEL_CTE = """
WITH clean AS (
    SELECT tpep_pickup_datetime, PULocationID, trip_distance, fare_amount, total_amount,
           CAST(PULocationID AS INTEGER) AS pickup_zone,
           date_trunc('hour', tpep_pickup_datetime) AS pickup_hour
    FROM trip_records
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
      AND trip_distance >= 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount >= 0 AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
),
panel AS (
    SELECT pickup_zone, pickup_hour, CAST(count(*) AS BIGINT) AS demand_count,
           avg(trip_distance) AS avg_trip_distance, avg(fare_amount) AS avg_fare,
           avg(total_amount) AS avg_total_amount
    FROM clean GROUP BY pickup_zone, pickup_hour
)"""

# The model table: calendar columns, row-based history, warm-up dropped.
MODEL_CTE = PANEL_CTE + """,
hist AS (
    SELECT *,
        CAST(hour(pickup_hour) AS INTEGER) AS hour,
        CAST(day(pickup_hour) AS INTEGER) AS day,
        CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
        CAST(month(pickup_hour) AS INTEGER) AS month,
        CAST(weekofyear(pickup_hour) AS INTEGER) AS weekofyear,
        CAST(CASE WHEN isodow(pickup_hour) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        row_number() OVER w AS pos,
        CAST(lag(demand_count, 1) OVER w AS DOUBLE) AS lag_1,
        CAST(lag(demand_count, 2) OVER w AS DOUBLE) AS lag_2,
        CAST(lag(demand_count, 24) OVER w AS DOUBLE) AS lag_24,
        CAST(lag(demand_count, 168) OVER w AS DOUBLE) AS lag_168,
        avg(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24,
        avg(demand_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_mean_168,
        stddev_samp(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24
    FROM panel
    WINDOW w AS (PARTITION BY pickup_zone ORDER BY pickup_hour)
),
model AS (
    SELECT pickup_zone, pickup_hour, demand_count, avg_trip_distance, avg_fare, avg_total_amount,
           hour, day, day_of_week, month, weekofyear, is_weekend,
           lag_1, lag_2, lag_24, lag_168, rolling_mean_24, rolling_mean_168, rolling_std_24
    FROM hist WHERE pos > 168
)"""

TRIPS_TO_ZONE_HOUR_DEMAND_SQL = PANEL_CTE + """
SELECT * FROM panel"""

BUILD_MODEL_DATA_SQL = MODEL_CTE + """
SELECT * FROM model"""

INGEST_CLEAN_TRIPS_SQL = PANEL_CTE + """
SELECT * FROM clean"""

DEMAND_OVER_TIME_SQL = PANEL_CTE + """
SELECT pickup_hour, CAST(sum(demand_count) AS BIGINT) AS demand_count
FROM panel GROUP BY pickup_hour"""

HOUR_OF_DAY_PROFILE_SQL = PANEL_CTE + """
SELECT CAST(hour(pickup_hour) AS INTEGER) AS hour, avg(demand_count) AS avg_demand,
       CAST(count(*) AS BIGINT) AS n_rows
FROM panel GROUP BY 1"""

ZONE_TOTALS_SQL = PANEL_CTE + """
SELECT pickup_zone, CAST(sum(demand_count) AS BIGINT) AS total_demand,
       CAST(count(*) AS BIGINT) AS active_hours
FROM panel GROUP BY pickup_zone"""

TOP_ZONES_SQL = PANEL_CTE + """,
totals AS (SELECT pickup_zone, CAST(sum(demand_count) AS BIGINT) AS total_demand
           FROM panel GROUP BY pickup_zone)
SELECT CAST(row_number() OVER (ORDER BY total_demand DESC, pickup_zone) AS INTEGER) AS rank,
       pickup_zone, total_demand
FROM totals ORDER BY total_demand DESC, pickup_zone LIMIT 10"""

HOTSPOTS_SQL = PANEL_CTE + """,
means AS (SELECT pickup_zone, avg(demand_count) AS avg_hourly_demand
          FROM panel GROUP BY pickup_zone)
SELECT CAST(row_number() OVER (ORDER BY avg_hourly_demand DESC, pickup_zone) AS INTEGER) AS rank,
       pickup_zone, avg_hourly_demand
FROM means ORDER BY avg_hourly_demand DESC, pickup_zone LIMIT 20"""

ORDERED_HEAD_SQL = PANEL_CTE + """
SELECT * FROM panel ORDER BY pickup_zone, pickup_hour LIMIT 100"""

ZONE_SERIES_SQL = PANEL_CTE + """
SELECT pickup_zone, pickup_hour, demand_count FROM panel WHERE pickup_zone = 132"""

TOP_ZONE_COHORT_SQL = PANEL_CTE + """,
ranks AS (
    SELECT pickup_zone,
           CAST(row_number() OVER (ORDER BY sum(demand_count) DESC, pickup_zone) AS INTEGER) AS zone_rank
    FROM panel GROUP BY pickup_zone
)
SELECT p.pickup_zone, p.pickup_hour, r.zone_rank, p.demand_count
FROM panel p JOIN ranks r USING (pickup_zone) WHERE r.zone_rank <= 3"""

FILL_HOURLY_GAPS_SQL = PANEL_CTE + """,
ranges AS (SELECT pickup_zone, min(pickup_hour) AS lo, max(pickup_hour) AS hi
           FROM panel GROUP BY pickup_zone),
grid AS (SELECT pickup_zone, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS pickup_hour
         FROM ranges)
SELECT g.pickup_zone, g.pickup_hour, CAST(coalesce(p.demand_count, 0) AS BIGINT) AS demand_count
FROM grid g LEFT JOIN panel p USING (pickup_zone, pickup_hour)"""

CLOCK_HOUR_LAG_FEATURES_SQL = PANEL_CTE + """,
ranges AS (SELECT pickup_zone, min(pickup_hour) AS lo, max(pickup_hour) AS hi
           FROM panel GROUP BY pickup_zone),
grid AS (SELECT pickup_zone, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS pickup_hour
         FROM ranges),
filled AS (
    SELECT g.pickup_zone, g.pickup_hour, CAST(coalesce(p.demand_count, 0) AS BIGINT) AS demand_count
    FROM grid g LEFT JOIN panel p USING (pickup_zone, pickup_hour)
),
hist AS (
    SELECT *, row_number() OVER w AS pos,
        CAST(lag(demand_count, 1) OVER w AS DOUBLE) AS lag_1,
        CAST(lag(demand_count, 2) OVER w AS DOUBLE) AS lag_2,
        CAST(lag(demand_count, 24) OVER w AS DOUBLE) AS lag_24,
        CAST(lag(demand_count, 168) OVER w AS DOUBLE) AS lag_168,
        avg(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24,
        avg(demand_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_mean_168,
        stddev_samp(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24
    FROM filled
    WINDOW w AS (PARTITION BY pickup_zone ORDER BY pickup_hour)
)
SELECT pickup_zone, pickup_hour, demand_count, lag_1, lag_2, lag_24, lag_168,
       rolling_mean_24, rolling_mean_168, rolling_std_24
FROM hist WHERE pos > 168"""

FRACTION_SPLIT_SQL = PANEL_CTE + """,
numbered AS (
    SELECT pickup_zone, pickup_hour, demand_count,
           CAST(row_number() OVER (PARTITION BY pickup_zone ORDER BY pickup_hour) AS BIGINT) AS row_number,
           count(*) OVER (PARTITION BY pickup_zone) AS n
    FROM panel
)
SELECT pickup_zone, pickup_hour, demand_count, row_number,
       CASE WHEN row_number <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split
FROM numbered"""

# The report's variant table: fewer columns, rows from each zone's 193rd on.
TWO_STAGE_CTE = PANEL_CTE + """,
hist AS (
    SELECT *,
        CAST(hour(pickup_hour) AS INTEGER) AS hour,
        CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week,
        CAST(month(pickup_hour) AS INTEGER) AS month,
        CAST(CASE WHEN isodow(pickup_hour) IN (6, 7) THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
        row_number() OVER w AS pos,
        CAST(lag(demand_count, 1) OVER w AS DOUBLE) AS lag_1,
        CAST(lag(demand_count, 24) OVER w AS DOUBLE) AS lag_24,
        avg(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_mean_24,
        avg(demand_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) AS rolling_mean_168,
        stddev_samp(demand_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS rolling_std_24
    FROM panel
    WINDOW w AS (PARTITION BY pickup_zone ORDER BY pickup_hour)
),
two_stage AS (
    SELECT pickup_zone, pickup_hour, demand_count, avg_trip_distance, avg_fare,
           hour, day_of_week, month, is_weekend,
           lag_1, lag_24, rolling_mean_24, rolling_mean_168, rolling_std_24
    FROM hist WHERE pos >= 193
)"""

MODEL_DATA_TWO_STAGE_SQL = TWO_STAGE_CTE + """
SELECT * FROM two_stage"""

ZONE_PROFILE_COMPACT_SQL = TWO_STAGE_CTE + """
SELECT pickup_zone, avg(demand_count) AS avg_demand, avg(avg_fare) AS avg_fare,
       avg(avg_trip_distance) AS avg_trip_distance, avg(is_weekend) AS weekend_demand
FROM two_stage GROUP BY pickup_zone"""

TIME_SPLIT_SUMMARY_SQL = MODEL_CTE + """
SELECT CASE WHEN pickup_hour < TIMESTAMP '2024-01-25 00:00:00' THEN 'train' ELSE 'test' END AS split,
       CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT pickup_zone) AS BIGINT) AS n_zones,
       min(pickup_hour) AS first_hour, max(pickup_hour) AS last_hour,
       CAST(sum(demand_count) AS BIGINT) AS total_demand
FROM model GROUP BY 1"""

TRAINING_FRAME_SQL = MODEL_CTE + """
SELECT pickup_zone, pickup_hour,
       CASE WHEN pickup_hour < TIMESTAMP '2024-01-25 00:00:00' THEN 'train' ELSE 'test' END AS split,
       demand_count, hour, day_of_week, month, is_weekend, lag_1, lag_24, lag_168,
       rolling_mean_24, rolling_mean_168, rolling_std_24, avg_trip_distance, avg_fare
FROM model"""

TABLE_SHAPE_SQL = MODEL_CTE + """
SELECT 'trips' AS dataset, CAST(count(*) AS BIGINT) AS n_rows, 19 AS n_columns FROM trip_records
UNION ALL
SELECT CASE WHEN pickup_hour < TIMESTAMP '2024-01-25 00:00:00' THEN 'train' ELSE 'test' END,
       CAST(count(*) AS BIGINT), 13
FROM model GROUP BY 1"""

NAIVE_FORECAST_METRICS_SQL = MODEL_CTE + """,
test AS (SELECT * FROM model WHERE pickup_hour >= TIMESTAMP '2024-01-25 00:00:00')
SELECT 'lag_1' AS model, avg(abs(demand_count - lag_1)) AS mae,
       sqrt(avg((demand_count - lag_1) ^ 2)) AS rmse, CAST(count(*) AS BIGINT) AS n_test FROM test
UNION ALL
SELECT 'lag_24', avg(abs(demand_count - lag_24)), sqrt(avg((demand_count - lag_24) ^ 2)),
       CAST(count(*) AS BIGINT) FROM test"""

NAIVE_METRICS_BY_ZONE_SQL = MODEL_CTE + """,
test AS (SELECT * FROM model WHERE pickup_hour >= TIMESTAMP '2024-01-25 00:00:00')
SELECT pickup_zone, 'lag_1' AS model, avg(abs(demand_count - lag_1)) AS mae,
       sqrt(avg((demand_count - lag_1) ^ 2)) AS rmse, CAST(count(*) AS BIGINT) AS n_test
FROM test GROUP BY pickup_zone
UNION ALL
SELECT pickup_zone, 'lag_24', avg(abs(demand_count - lag_24)),
       sqrt(avg((demand_count - lag_24) ^ 2)), CAST(count(*) AS BIGINT)
FROM test GROUP BY pickup_zone"""

DID_DESIGN_SQL = PANEL_CTE + """
SELECT pickup_zone, pickup_hour, demand_count,
       CAST(CASE WHEN pickup_zone IN (132, 138) THEN 1 ELSE 0 END AS INTEGER) AS treated,
       CAST(CASE WHEN pickup_hour >= TIMESTAMP '2024-01-15 00:00:00' THEN 1 ELSE 0 END AS INTEGER) AS post,
       CAST(CASE WHEN pickup_zone IN (132, 138) AND pickup_hour >= TIMESTAMP '2024-01-15 00:00:00'
                 THEN 1 ELSE 0 END AS INTEGER) AS treated_post,
       CAST(hour(pickup_hour) AS INTEGER) AS hour,
       CAST(isodow(pickup_hour) - 1 AS INTEGER) AS day_of_week
FROM panel"""

CLEANING_REJECTS_SUMMARY_SQL = """
SELECT outcome, CAST(n_rows AS BIGINT) AS n_rows FROM (
  SELECT count(*) AS input,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
      AND trip_distance >= 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount >= 0 AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%') AS kept,
    count(*) FILTER (WHERE tpep_pickup_datetime IS NULL) AS null_pickup_time,
    count(*) FILTER (WHERE PULocationID IS NULL) AS null_pickup_zone,
    count(*) FILTER (WHERE NOT coalesce(trip_distance >= 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%', false)) AS bad_trip_distance,
    count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%', false)) AS bad_fare_amount,
    count(*) FILTER (WHERE NOT coalesce(total_amount >= 0 AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%', false)) AS bad_total_amount
  FROM trip_records
) UNPIVOT (n_rows FOR outcome IN (input, kept, null_pickup_time, null_pickup_zone,
                                  bad_trip_distance, bad_fare_amount, bad_total_amount))"""

UNKNOWN_ZONE_TRIPS_SQL = """
SELECT CAST(PULocationID AS INTEGER) AS PULocationID, CAST(count(*) AS BIGINT) AS n_trips,
       CAST(count(*) FILTER (WHERE tpep_pickup_datetime IS NOT NULL
           AND trip_distance >= 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
           AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%'
           AND total_amount >= 0 AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%') AS BIGINT) AS n_clean
FROM trip_records
WHERE PULocationID IS NOT NULL
  AND PULocationID NOT IN (SELECT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
GROUP BY PULocationID"""


# Columns of trip_records in stored order, with their type names.
TRIP_COLUMN_TYPES = (
    ("VendorID", "int"), ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"), ("passenger_count", "bigint"),
    ("trip_distance", "double"), ("RatecodeID", "bigint"), ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"), ("DOLocationID", "int"), ("payment_type", "bigint"),
    ("fare_amount", "double"), ("extra", "double"), ("mta_tax", "double"),
    ("tip_amount", "double"), ("tolls_amount", "double"), ("improvement_surcharge", "double"),
    ("total_amount", "double"), ("congestion_surcharge", "double"), ("Airport_fee", "double"),
)


def _present_value(name: str, type_name: str) -> str:
    """The column as a DuckDB double with NaN turned into NULL; times as micros."""
    if type_name == "timestamp_ntz":
        return f"CAST(epoch_us({name}) AS DOUBLE)"
    if type_name == "double":
        return f"CASE WHEN lower(CAST({name} AS VARCHAR)) LIKE '%nan%' THEN NULL ELSE {name} END"
    return f"CAST({name} AS DOUBLE)"


def _column_profile_sql() -> str:
    parts = []
    for i, (name, type_name) in enumerate(TRIP_COLUMN_TYPES):
        present = (f"count({_present_value(name, type_name)})" if type_name == "double"
                   else f"count({name})")
        parts.append(f"SELECT CAST({i + 1} AS INTEGER) AS position, '{name}' AS column_name, "
                     f"'{type_name}' AS data_type, CAST({present} AS BIGINT) AS non_null, "
                     f"CAST(count(*) AS BIGINT) AS n_rows FROM trip_records")
    return "\nUNION ALL\n".join(parts)


def _describe_sql() -> str:
    parts = []
    for name, type_name in TRIP_COLUMN_TYPES:
        if type_name == "string":
            continue
        v = _present_value(name, type_name)
        std = "CAST(NULL AS DOUBLE)" if type_name == "timestamp_ntz" else f"stddev_samp({v})"
        parts.append(
            f"SELECT '{name}' AS column_name, CAST(count({v}) AS BIGINT) AS count, "
            f"avg({v}) AS mean, {std} AS std, min({v}) AS min, "
            f"quantile_cont({v}, 0.25) AS q25, quantile_cont({v}, 0.5) AS q50, "
            f"quantile_cont({v}, 0.75) AS q75, max({v}) AS max FROM trip_records")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
DESCRIBE_TRIPS_SQL = _describe_sql()


# Lookup names trimmed; missing, empty and N/A names and unknown ids read 'Unknown'.
ZONE_NAMES_CTE = """,
names AS (
    SELECT CAST(LocationID AS INTEGER) AS pickup_zone,
           coalesce(nullif(nullif(trim(Borough), ''), 'N/A'), 'Unknown') AS borough,
           coalesce(nullif(nullif(trim(Zone), ''), 'N/A'), 'Unknown') AS zone_name
    FROM taxi_zones
)"""

BOROUGH_HOUR_DEMAND_SQL = PANEL_CTE + ZONE_NAMES_CTE + """
SELECT coalesce(n.borough, 'Unknown') AS borough, p.pickup_hour,
       CAST(sum(p.demand_count) AS BIGINT) AS demand_count
FROM panel p LEFT JOIN names n USING (pickup_zone)
GROUP BY 1, 2"""

ZONE_HOUR_BALANCE_SQL = """
WITH clean AS (
    SELECT PULocationID, DOLocationID, tpep_pickup_datetime, tpep_dropoff_datetime
    FROM trip_records
    WHERE tpep_pickup_datetime IS NOT NULL AND PULocationID IS NOT NULL
      AND trip_distance >= 0 AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND fare_amount >= 0 AND lower(CAST(fare_amount AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount >= 0 AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
),
taken AS (SELECT CAST(PULocationID AS INTEGER) AS zone, date_trunc('hour', tpep_pickup_datetime) AS zone_hour,
                 count(*) AS n FROM clean GROUP BY 1, 2),
freed AS (SELECT CAST(DOLocationID AS INTEGER) AS zone, date_trunc('hour', tpep_dropoff_datetime) AS zone_hour,
                 count(*) AS n FROM clean
          WHERE DOLocationID IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL GROUP BY 1, 2)
SELECT zone, zone_hour, CAST(coalesce(t.n, 0) AS BIGINT) AS pickups, CAST(coalesce(f.n, 0) AS BIGINT) AS dropoffs,
       CAST(coalesce(f.n, 0) - coalesce(t.n, 0) AS BIGINT) AS net_inflow
FROM taken t FULL JOIN freed f USING (zone, zone_hour)"""

NAMED_TOP_ZONES_SQL = PANEL_CTE + ZONE_NAMES_CTE + """,
totals AS (SELECT pickup_zone, CAST(sum(demand_count) AS BIGINT) AS total_demand
           FROM panel GROUP BY pickup_zone),
top AS (SELECT CAST(row_number() OVER (ORDER BY total_demand DESC, pickup_zone) AS INTEGER) AS rank,
               pickup_zone, total_demand
        FROM totals ORDER BY total_demand DESC, pickup_zone LIMIT 10)
SELECT t.rank, t.pickup_zone, coalesce(n.borough, 'Unknown') AS borough,
       coalesce(n.zone_name, 'Unknown') AS zone_name, t.total_demand
FROM top t LEFT JOIN names n USING (pickup_zone)"""

EVENT_DAY_SCAN_SQL = PANEL_CTE + """,
month AS (SELECT pickup_zone, CAST(pickup_hour AS DATE) AS pickup_date, demand_count FROM panel
          WHERE pickup_hour >= TIMESTAMP '2024-01-01' AND pickup_hour < TIMESTAMP '2024-02-01'),
dates AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-01-31', INTERVAL 1 DAY)) AS DATE)
          AS pickup_date),
days AS (SELECT z.pickup_zone, d.pickup_date, CAST(coalesce(sum(m.demand_count), 0) AS BIGINT) AS n_trips
         FROM (SELECT DISTINCT pickup_zone FROM month) z CROSS JOIN dates d
         LEFT JOIN month m ON m.pickup_zone = z.pickup_zone AND m.pickup_date = d.pickup_date
         GROUP BY 1, 2)
SELECT a.pickup_zone, a.pickup_date, a.n_trips, median(b.n_trips) AS usual_trips,
       a.n_trips - median(b.n_trips) AS deviation
FROM days a JOIN days b ON a.pickup_zone = b.pickup_zone AND a.pickup_date <> b.pickup_date
                       AND dayofweek(a.pickup_date) = dayofweek(b.pickup_date)
GROUP BY 1, 2, 3"""
