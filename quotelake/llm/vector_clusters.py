"""Cluster vectors around centroids, each vector's nearest found coarse to fine on Walsh-Hadamard coefficients.

Vectors become whole numbers, whose transform is exact and keeps distances: the squared
differences of all coefficients add up to the squared distance times their number. The first
coefficients describe a vector coarsely and carry much of the difference, so after a few of
them most centroids are already further away than the whole distance to another. Only
centroids that are strictly worse are dropped; the others are followed to the last coefficient.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.executors import ship_by_value
from quotelake.session import fresh_dir

ship_by_value(__name__)

SCALE = 1024
STEPS = (4, 8, 16, 32)  # coefficients after which centroids are dropped
LARGEST = 1 << 27  # scaled components beyond this would lead to distances beyond 64 bits
PLAIN = 1 << 21  # up to here the transform's sums of squares fit 64 bits; beyond, Python's numbers are used


def transform(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, the coarsest (fewest changes of sign) first."""
    n, size = vectors.shape
    rows, signs, half = vectors, np.eye(size, dtype=np.int64), 1
    while half < size:
        rows, signs = (np.stack((x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]), axis=2).reshape(len(x), size)
                       for x in (y.reshape(len(y), size // (2 * half), 2, half) for y in (rows, signs)))
        half *= 2
    changes = (np.diff(signs, axis=0) != 0).sum(axis=0)
    return rows[:, np.argsort(changes, kind="stable")]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row, the smaller one among equals, and the squared distance to it."""
    size = vectors.shape[1]
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) > PLAIN:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    x, c = transform(vectors), transform(centroids)
    sums = ((x[:, None, :STEPS[0]] - c[None, :, :STEPS[0]]) ** 2).sum(axis=2)
    likely = sums.argmin(axis=1)
    bound = ((x - c[likely]) ** 2).sum(axis=1)
    row, centroid = np.nonzero((sums <= bound[:, None]).astype(bool))
    so_far = sums[row, centroid]
    for first, after in zip(STEPS, (*STEPS[1:], size)):
        so_far = so_far + ((x[row, first:after] - c[centroid, first:after]) ** 2).sum(axis=1)
        left = (so_far <= bound[row]).astype(bool)
        row, centroid, so_far = row[left], centroid[left], so_far[left]
    full = np.full((len(x), len(c)), np.iinfo(np.int64).max, object if x.dtype == object else np.int64)
    if x.dtype == object:
        full[:] = 1 << 100
    full[row, centroid] = so_far
    best = full.argmin(axis=1)
    return best, (full[np.arange(len(x)), best] // size).astype(np.int64)


def _whole_numbers(column: pa.Array, size: int) -> np.ndarray:
    """floor(SCALE * x) of a column of equally long vectors, as rows."""
    values = np.asarray(column.flatten(), np.float64).reshape(-1, size)
    return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)


def _usable(vector: Column, size: int) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def cluster_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
                    clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """(each vector's ``cluster`` and squared ``distance``, the centroids), in units of 1 / 1024 per component.

    Takes vectors of exactly ``size`` (a power of two, at least 64) finite components; others are
    left out, and no other column matters. The starting centroids are the vectors with the
    smallest hashes of seed and id; with fewer vectors there are fewer clusters. Each round moves
    every centroid to the mean of its vectors, rounded down; one without vectors stays. Repeated
    rows count each time. Components beyond +-131072 count as that.

    A round reads the vectors once and sends one sum per task, centroid and component. Only the
    centroids are held by the driver, so a lost executor costs no more than its tasks.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("v")).where(_usable(F.col("v"), size))
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    start = kept.orderBy(key.asc_nulls_last(), "v").limit(clusters).select("v").toArrow()
    centroids = _whole_numbers(start.column("v").combine_chunks(), size)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            rows = _whole_numbers(batch.column(0), size)
            if len(rows):
                own = nearest(rows, centroids)[0]
                counts += np.bincount(own, minlength=len(centroids))
                np.add.at(totals, own, rows)
        cluster, place = np.nonzero(np.repeat(counts[:, None] > 0, size, axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(totals[cluster, place]), pa.array(counts[cluster])],
                                         ["cluster", "place", "total", "n"])

    for _ in range(rounds if len(centroids) else 0):
        found = kept.select("v").mapInArrow(sums, "cluster long, place long, total long, n long")
        moved = centroids.copy()
        for cluster, place, total, n in found.groupBy("cluster", "place").agg(F.sum("total"), F.sum("n")).collect():
            moved[cluster, place] = total // n
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, distance = nearest(_whole_numbers(batch.column(1), size), centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    path = fresh_dir(spark, "vector-clusters")
    kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long").write.parquet(path)
    return spark.read.schema(f"vec_id {kind}, cluster int, distance long").parquet(path), centroids.tolist()


def with_inertia(assigned: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """Add each cluster's and the whole inertia (sums of distances) and a digest of the final centroid."""
    spark = assigned.sparkSession
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    largest = F.lit(2**63 - 1).cast("decimal(38,0)")
    sums = {r.cluster: r.inertia for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    rows = [(i, digest, sums.get(i), sum(sums.values())) for i, digest in digests]
    named = spark.createDataFrame(rows, "cluster int, centroid_sha256 string, cluster_inertia decimal(38,0), inertia decimal(38,0)")
    return assigned.join(F.broadcast(named), "cluster").select(
        "vec_id", "cluster", "distance", F.least("cluster_inertia", largest).cast("long").alias("cluster_inertia"),
        F.least("inertia", largest).cast("long").alias("inertia"), "centroid_sha256")
