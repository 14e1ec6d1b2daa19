"""Synthetic control on Spark: donor alignment, shared moments, weights and effects.

A unit is one treated zone with its donor zones and an intervention start.
Donors are aligned to the treated zone's own panel hours; a donor without
trips in such an hour counts 0.

All that a unit's weights and its mean effect depend on are sums of products
over hours: of the donors with each other, with the treated zone and with 1.
Units with the same treated zone and start share these sums, whatever donors
they have. Executors fold hours into partial sums (mapInPandas), one aggregate
adds them up, and each unit then solves its own part of the system, once.
Neither pairs of donors nor donor rows of single units are ever emitted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.time import ntz
from zonecast.models.simplex import loss, simplex_least_squares

UNIT_SCHEMA = "unit_id bigint, treated_zone int, start timestamp_ntz, donors array<int>"
MOMENT_SCHEMA = "treated_zone int, start timestamp_ntz, post boolean, i bigint, j bigint, v double"
FIT_SCHEMA = ("unit_id bigint, donors array<int>, weights array<double>, loss double, converged boolean, "
              "pre_hours bigint, post_hours bigint, avg_effect double, post_rmse double")
FIT_COLUMNS = [field.split()[0] for field in FIT_SCHEMA.split(", ")]
# Zones have their own ids in the sums; these stand for the constant 1 and the treated zone.
ONE, TREATED = 1 << 40, (1 << 40) + 1
UNITS_PER_TASK = 50
_SHARED = ["treated_zone", "start"]


def treated_rows(panel: DataFrame, units: DataFrame) -> DataFrame:
    """(treated_zone, start, pickup_hour, y, post) for the panel hours of each treated zone and start."""
    p = panel.select(F.col("pickup_zone").alias("treated_zone"), "pickup_hour",
                     F.col("demand_count").cast("double").alias("y"))
    return p.join(units.select(*_SHARED).distinct(), "treated_zone").withColumn(
        "post", F.col("pickup_hour") >= F.col("start"))


def _partial_moments(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of products over the hours of a partition, by treated zone, start and period."""
    sums: dict[tuple, dict] = {}
    for rows in batches:
        for key, part in rows.groupby([*_SHARED, "post"]):
            zones = np.unique(np.concatenate([np.zeros(0, np.int64), *part["zones"]]).astype(np.int64))
            x = np.zeros((len(part), len(zones) + 2))
            for row, (own, values) in enumerate(zip(part["zones"], part["x"])):
                x[row, np.searchsorted(zones, own)] = values
            x[:, -2], x[:, -1] = 1.0, part["y"]
            names = np.concatenate([zones, [ONE, TREATED]])
            product = pd.DataFrame(x.T @ x, index=names, columns=names)
            sums[key] = sums[key].add(product, fill_value=0.0) if key in sums else product
    for (zone, start, post), product in sums.items():
        full = product.fillna(0.0).to_numpy()
        i, j = np.nonzero(np.triu(full))
        names = product.index.to_numpy()
        yield pd.DataFrame({"treated_zone": zone, "start": start, "post": post, "i": names[i], "j": names[j], "v": full[i, j]})


def shared_moments(panel: DataFrame, units: DataFrame) -> DataFrame:
    """(treated_zone, start, post, i, j, v): sums of products of i and j, donor zones, ONE or TREATED."""
    treated = treated_rows(panel, units)
    wanted = units.select(*_SHARED, F.explode("donors").alias("donor")).distinct()
    rows = panel.select(F.col("pickup_zone").alias("donor"), "pickup_hour", F.col("demand_count").cast("double").alias("x"))
    by_hour = (rows.join(wanted, "donor").join(treated.select(*_SHARED, "pickup_hour"), [*_SHARED, "pickup_hour"])
               .groupBy(*_SHARED, "pickup_hour").agg(F.collect_list(F.struct("donor", "x")).alias("d")))
    hours = treated.join(by_hour, [*_SHARED, "pickup_hour"], "left").select(
        *_SHARED, "post", "y", F.coalesce("d.donor", F.array()).cast("array<bigint>").alias("zones"),
        F.coalesce("d.x", F.array()).cast("array<double>").alias("x"))
    return hours.mapInPandas(_partial_moments, MOMENT_SCHEMA).groupBy(*_SHARED, "post", "i", "j").agg(F.sum("v").alias("v"))


def _solve(moments: pd.DataFrame, units: pd.DataFrame) -> pd.DataFrame:
    """Weights and effects of units that share a treated zone and a start; none without panel rows."""
    units = units if len(moments) else units[:0]
    donors = [np.asarray(own, np.int64) for own in units["donors"]]
    names = np.unique(np.concatenate([moments["i"], moments["j"], [ONE, TREATED], *donors]).astype(np.int64))
    sums = np.zeros((2, len(names), len(names)))
    side = moments["post"].to_numpy(dtype=int)
    i, j = np.searchsorted(names, moments["i"]), np.searchsorted(names, moments["j"])
    sums[side, i, j] = sums[side, j, i] = moments["v"]
    pre, post = sums
    n_pre, n_post = int(pre[-2, -2]), int(post[-2, -2])
    out = []
    for unit, own in zip(units["unit_id"], donors):
        row = dict.fromkeys(FIT_COLUMNS) | {"unit_id": unit, "donors": own, "pre_hours": n_pre, "post_hours": n_post}
        if len(own) and n_pre:
            at = np.searchsorted(names, own)
            square = np.ix_(at, at)
            weights, row["loss"], row["converged"] = simplex_least_squares(pre[square], pre[at, -1], pre[-1, -1])
            row["weights"] = weights
            if n_post:
                row["avg_effect"] = (post[-2, -1] - weights @ post[at, -2]) / n_post
                row["post_rmse"] = np.sqrt(max(loss(post[square], post[at, -1], post[-1, -1], weights), 0.0) / n_post)
        out.append(row)
    return pd.DataFrame(out, columns=FIT_COLUMNS, dtype=object)


def fit_units(panel: DataFrame, units: DataFrame) -> DataFrame:
    """One row for each of ``units`` (unit_id, treated_zone, start, donors) whose treated zone has panel rows.

    Weights are non-negative, add up to 1 and minimise the squared error before the start; they
    are null without donors or hours before it. Effects are means over the hours from the start on.
    """
    number = F.row_number().over(Window.partitionBy(*_SHARED).orderBy("unit_id"))
    tasks = units.withColumn("task", F.floor(number / UNITS_PER_TASK))
    parts = tasks.select(*_SHARED, F.col("task").alias("part")).distinct()
    # a fixed number of partitions, since adaptive execution would put these few rows into one task
    n = int(panel.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    moments = shared_moments(panel, units).join(parts, _SHARED).repartition(n, *_SHARED, "part")
    return moments.groupBy(*_SHARED, "part").cogroup(
        tasks.repartition(n, *_SHARED, "task").groupBy(*_SHARED, "task")).applyInPandas(_solve, FIT_SCHEMA)


def donor_weights(fits: DataFrame) -> DataFrame:
    """(unit_id, donor_zone, weight, loss, pre_hours, converged) for every donor of every fitted unit."""
    return fits.select("unit_id", "loss", "pre_hours", "converged",
                       F.inline(F.arrays_zip(F.col("donors").alias("donor_zone"), F.col("weights").alias("weight")))).where(
        "weight is not null").select("unit_id", "donor_zone", "weight", "loss", "pre_hours", "converged")


def synthetic_effects(panel: DataFrame, units: DataFrame, weights: DataFrame) -> DataFrame:
    """(unit_id, pickup_hour, demand_count, synthetic_demand, effect) over the hours from the start on."""
    treated = (treated_rows(panel, units).where("post").join(units.select("unit_id", *_SHARED), _SHARED)
               .join(weights.select("unit_id").distinct(), "unit_id"))
    donors = panel.select(F.col("pickup_zone").alias("donor_zone"), "pickup_hour", F.col("demand_count").alias("x"))
    synthetic = (donors.join(weights, "donor_zone").groupBy("unit_id", "pickup_hour")
                 .agg(F.sum(F.col("weight") * F.col("x")).alias("s")))
    return (treated.join(synthetic, ["unit_id", "pickup_hour"], "left")
            .select("unit_id", "pickup_hour", F.col("y").cast("bigint").alias("demand_count"),
                    F.coalesce("s", F.lit(0.0)).alias("synthetic_demand"))
            .withColumn("effect", F.col("demand_count") - F.col("synthetic_demand")))


def aligned_donors(panel: DataFrame, treated_zone: int, donors: Sequence[int],
                   start: str) -> DataFrame:
    """One row per (treated hour, donor): both demands, donor 0 when it had no trips."""
    t = (panel.where(F.col("pickup_zone") == treated_zone)
         .select("pickup_hour", F.col("demand_count").alias("treated_demand")))
    grid = t.select("pickup_hour", "treated_demand",
                    F.explode(F.array(*[F.lit(int(z)) for z in donors])).alias("donor_zone"))
    d = (panel.where(F.col("pickup_zone").isin(*[int(z) for z in donors]))
         .select(F.col("pickup_zone").alias("donor_zone"), "pickup_hour",
                 F.col("demand_count").alias("donor_demand")))
    return (grid.join(d, ["donor_zone", "pickup_hour"], "left")
            .select("pickup_hour", F.col("donor_zone").cast("int"),
                    F.when(F.col("pickup_hour") < ntz(start), "pre").otherwise("post")
                    .alias("period"),
                    F.col("treated_demand").cast("bigint"),
                    F.coalesce("donor_demand", F.lit(0)).cast("bigint").alias("donor_demand")))
