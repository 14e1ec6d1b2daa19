"""Small builders of trip rows for the tests."""

import datetime as dt

from zonecast.schemas import TRIP_SCHEMA

FIELDS = [f.name for f in TRIP_SCHEMA.fields]


def trip(pickup, zone, distance=1.0, fare=10.0, total=12.0):
    row = dict.fromkeys(FIELDS)
    row.update(VendorID=1, tpep_pickup_datetime=pickup, PULocationID=zone,
               trip_distance=None if distance is None else float(distance),
               fare_amount=None if fare is None else float(fare),
               total_amount=None if total is None else float(total))
    return tuple(row[f] for f in FIELDS)


def trips_df(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


def hourly_panel(spark, zone_counts, start=dt.datetime(2024, 1, 1)):
    """Panel rows from {zone: [(hour_offset, count), ...]} with unit means."""
    rows = []
    for zone, series in zone_counts.items():
        for h, n in series:
            rows.append((zone, start + dt.timedelta(hours=h), int(n), 1.0, 10.0, 12.0))
    return spark.createDataFrame(
        rows, "pickup_zone int, pickup_hour timestamp_ntz, demand_count bigint, "
              "avg_trip_distance double, avg_fare double, avg_total_amount double")
