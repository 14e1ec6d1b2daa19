"""Laws the jobs must satisfy on the smallest table set."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from zonecast.plans import  relational, segmentation


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approximate_quartiles_are_close_in_rank(spark, folder):
    approx = {r["column_name"]: r for r in relational.describe_trips_approx(spark, folder).collect()}
    raw = pd.read_parquet(os.path.join(folder, "trip_records.parquet"))
    for name, row in approx.items():
        col = raw[name]
        if np.issubdtype(col.dtype, np.datetime64):
            values = col.dropna().astype("datetime64[us]").astype("int64").to_numpy().astype(float)
        else:
            values = col.astype(float).to_numpy()
            values = values[~np.isnan(values)]
        values = np.sort(values)
        n = len(values)
        assert row["count"] == n
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            lo = np.searchsorted(values, q, "left")
            hi = np.searchsorted(values, q, "right") - 1
            target = p * (n - 1)
            assert hi >= lo, f"{name}: {q} is not a value of the column"
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_cluster_costs_are_bounded(spark, folder):
    for r in segmentation.cluster_count_scan(spark, folder).collect():
        assert 0 <= r["cost"] <= r["n_zones"] * 5 + 1e-9
        assert r["smallest_cluster"] >= 1


def trees_features():
    from zonecast.schemas import TREE_FEATURES
    return TREE_FEATURES
