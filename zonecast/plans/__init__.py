"""Composed jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet`` (trip_records,
taxi_zones, zone_studies). Jobs that write tables put them under the
session's shared work folder (see ``zonecast.config.work_dir``).
"""
