"""Clusters of vectors around centroids, found on a compressed copy of the vectors (a VA-file).

Each component of a vector is cut down to the few-bit number of a cell, a range of values.
From the cells alone, lookup tables give an interval for the distance to every centroid. Where
one interval lies below all others, the nearest centroid is known; only where intervals overlap
is the full vector fetched and measured. Vectors and cells are columns of one Parquet table, so
that a pass over the cells does not read the vectors.

Components are integers, and sums and distances are exact. The sums of a cluster are carried on
from round to round: only vectors that change their cluster are fetched for that.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.config import table_path
from zonecast.llm.components import stored

CENTROIDS = 16
ROUNDS = 3
CELL_BITS = 6
LARGEST = 1 << 27  # squared distances of up to 512 components then fit into 64 bits
NEAREST = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])


@dataclass(frozen=True)
class Cells:
    """The cells of every component. A cell goes from one of ``edges`` to before the next.

    The first edge is the least value; the last one is the largest and lies in the last cell.
    """
    edges: np.ndarray  # (components, cells + 1)
    bits: int = CELL_BITS

    def pack(self, vectors: np.ndarray) -> list[bytes]:
        """The cell numbers of each vector, ``bits`` bits each."""
        cells = np.stack([np.searchsorted(e[1:-1], v, side="right") for e, v in zip(self.edges, vectors.T)], axis=1)
        bits = np.unpackbits(cells.astype(np.uint8)[:, :, None], axis=2)[:, :, 8 - self.bits:]
        return [row.tobytes() for row in np.packbits(bits.reshape(len(cells), -1), axis=1)]

    def unpack(self, packed: list[bytes]) -> np.ndarray:
        width = len(self.edges) * self.bits
        rows = np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1)
        bits = np.unpackbits(rows, axis=1)[:, :width].reshape(len(packed), -1, self.bits)
        return bits @ (1 << np.arange(self.bits - 1, -1, -1))

    def intervals(self, packed: list[bytes], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest possible squared distance of each vector to each centroid.

        Taken off is the distance to the middle of the centroids. It is the same for all of
        them, and without it the intervals are much narrower.
        """
        middle = np.rint(centroids.mean(axis=0)).astype(np.int64)
        slope, start = 2 * (middle - centroids).T[:, None, :], (centroids ** 2 - middle ** 2).T[:, None, :]
        last = self.edges[:, 1:] - (np.arange(1 << self.bits) < (1 << self.bits) - 1)
        ends = [start + slope * bound[:, :, None] for bound in (self.edges[:, :-1], last)]
        near = np.zeros((len(packed), len(centroids)), np.int64)
        far = near.copy()
        for cell, least, most in zip(self.unpack(packed).T, np.minimum(*ends), np.maximum(*ends)):
            near += least[cell]
            far += most[cell]
        return near, far


def candidates(cells: Cells, packed: list[bytes], centroids: np.ndarray) -> np.ndarray:
    """Which centroids may be the nearest of each vector, as far as its cells tell."""
    near, far = cells.intervals(packed, centroids)
    return near <= far.min(axis=1, keepdims=True)


def _matrix(vectors: pa.Array, components: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, components)


def nearest_by_cells(cells: Cells, centroids: np.ndarray):
    """Column function of packed cells: the nearest centroid, or -1 where intervals overlap."""
    @F.arrow_udf(T.IntegerType())
    def nearest(packed: pa.Array) -> pa.Array:
        open_ = candidates(cells, packed.to_pylist(), centroids)
        return pa.array(np.where(open_.sum(axis=1) == 1, open_.argmax(axis=1), -1).astype(np.int32))
    return nearest


def nearest_centroid(cells: Cells, centroids: np.ndarray):
    """Column function of packed cells and vectors: the nearest centroid and the squared distance.

    Of equally near centroids the one with the smallest number counts.
    """
    @F.arrow_udf(NEAREST)
    def nearest(packed: pa.Array, vectors: pa.Array) -> pa.Array:
        full = _matrix(vectors, centroids.shape[1])
        open_ = candidates(cells, packed.to_pylist(), centroids)
        best = np.full(len(full), np.iinfo(np.int64).max)
        cluster = np.zeros(len(full), np.int32)
        for number, centroid in enumerate(centroids):
            rows = np.flatnonzero(open_[:, number])
            distance = ((full[rows] - centroid) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], cluster[rows[closer]] = distance[closer], number
        return pa.StructArray.from_arrays([pa.array(cluster), pa.array(best)], ["cluster", "distance"])
    return nearest


def usable_vectors(rows: DataFrame, components: int, scale: int) -> DataFrame:
    """(vec_id, vector) of the rows whose embedding can be used, as integers floor(scale * x).

    Left out are embeddings of another length, with a null or non-finite component, or with one
    whose integer is 2^27 or more in size.
    """
    scaled = F.transform("embedding", lambda x: F.lit(float(scale)) * x.cast("double"))
    fits = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return rows.where((F.size("embedding") == components) & fits).select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x).cast("int")).alias("vector"))


def fit_cells(vectors: DataFrame, components: int, bits: int = CELL_BITS) -> Cells:
    """Cells that hold about equally many values of each component."""
    shares = [k / (1 << bits) for k in range(1, 1 << bits)]
    each = [F.col("vector")[k] for k in range(components)]
    found = vectors.agg(*[F.min(v) for v in each], *[F.percentile_approx(v, shares, 1000) for v in each],
                        *[F.max(v) for v in each]).first()
    return Cells(np.array([[found[k], *found[components + k], found[2 * components + k]]
                           for k in range(components)], np.int64), bits)


def _sums(rows: DataFrame, cluster: Column, sign: Column, centroids: np.ndarray) -> np.ndarray:
    """For each cluster the signed count of ``rows`` and the signed sums of their components."""
    out = np.zeros((len(centroids), 1 + centroids.shape[1]), dtype=object)
    each = [F.sum(F.col("vector")[k].cast("long") * F.col("sign")) for k in range(centroids.shape[1])]
    for row in rows.select("vector", cluster.alias("cluster"), sign.alias("sign")).groupBy("cluster").agg(
            F.sum("sign"), *each).collect():
        out[row[0]] = row[1:]
    return out


def _means(sums: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The floor of every component's mean; clusters without vectors keep their centroid."""
    return np.array([[x // total[0] for x in total[1:]] if total[0] else old.tolist()
                     for total, old in zip(sums, centroids)], np.int64)


def cluster_vectors(rows: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, components: int = 64,
                    scale: int = 64, seed: int = 1, bits: int = CELL_BITS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) for every usable row of (vec_id, embedding), and the centroids.

    The first centroids are the vectors whose ids have the smallest hashes; then come ``rounds``
    rounds of assigning all vectors to the nearest centroid and moving each centroid to the mean
    of its vectors, and a last assignment. Repeated rows count as often as they occur. With fewer
    than ``k`` vectors each is a centroid; without any the result is empty.
    """
    vectors = usable_vectors(rows, components, scale)
    order = F.sha2(F.concat_ws(":", F.lit(seed), F.col("vec_id")), 256)
    first = vectors.orderBy(order, "vec_id", "vector").limit(k).collect()
    centroids = np.array([row["vector"] for row in first], np.int64).reshape(-1, components)
    if not first:
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    cells = fit_cells(vectors, components, bits)
    pack = F.arrow_udf(lambda v: pa.array(cells.pack(_matrix(v, components)), pa.binary()), T.BinaryType())
    packed = vectors.withColumn("row", F.monotonically_increasing_id()).withColumn("cells", pack("vector"))
    table = stored(packed.withColumn("cluster", nearest_centroid(cells, centroids)("cells", "vector")["cluster"]),
                   "vectors")
    state = table.select("row", "cells", "cluster")
    sums = _sums(table, F.col("cluster"), F.lit(1), centroids)
    for _ in range(rounds - 1):
        centroids = _means(sums, centroids)
        guess = stored(state.withColumn("next", nearest_by_cells(cells, centroids)("cells")), "clusters-by-cells")
        fetched = guess.where("next <> cluster").drop("next").join(table.select("row", "vector"), "row")
        fetched = stored(fetched.withColumn("next", nearest_centroid(cells, centroids)("cells", "vector")["cluster"]),
                         "fetched-vectors")
        moved = fetched.where("next <> cluster")
        sums = sums + _sums(moved, F.col("next"), F.lit(1), centroids) + _sums(moved, F.col("cluster"), F.lit(-1), centroids)
        state = guess.where("next = cluster").drop("next").union(
            fetched.select("row", "cells", F.col("next").alias("cluster")))
    if rounds:
        centroids = _means(sums, centroids)
    found = table.select("vec_id", nearest_centroid(cells, centroids)("cells", "vector").alias("nearest"))
    return found.select("vec_id", "nearest.cluster", "nearest.distance"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's cluster, with the squared distances summed over clusters and over all."""
    found, centroids = cluster_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    found = stored(found, "embedding-clusters")
    inertia = [0] * len(centroids)
    for row in found.groupBy("cluster").agg(F.sum("distance")).collect():
        inertia[row[0]] = row[1]
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    of_cluster = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select("vec_id", "cluster", "distance", of_cluster(inertia, "long").alias("cluster_inertia"),
                        F.lit(sum(inertia)).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))
