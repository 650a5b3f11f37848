"""Exact centroid clustering of embedding vectors that skips most distance computations.

Every vector carries its nearest and second-nearest centroid with a bound on each distance. After the centroids have
moved, a vector whose bounds still part keeps its centroid unseen. For the others, the search starts from the closer
of the two remembered centroids and goes through that one's neighbours by distance. It ends at the first neighbour
that can't come closer than the second-nearest found so far, so the search ball shrinks as better centroids turn up.
Bounds are rounded outwards, and distances are compared as integers, so the result is that of a full search.

One pass a round assigns the vectors and adds up the new centroids; its rows are written to the shared folder, where
the next round goes on. Only the centroids come to the driver.

Defined results: vectors of another length, or with a missing or infinite component, are left out; of equally near
centroids the smallest number wins; a centroid without vectors stays where it is; repeated rows are clustered one by
one; with fewer vectors than centroids, every vector starts one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feederlake.session import run_dir

DIMENSIONS = 64
CENTROIDS = 40
ROUNDS = 5
#: Components are rounded down to this fraction of one.
UNITS = 256
#: Largest component for which squared distances of DIMENSIONS components fit in 64 bits.
LARGEST = 1 << 27
#: Relative widening of bounds, far above the rounding errors of a square root.
MARGIN = 1e-9
BLOCK = 4096
SCHEMA = ("vec_id long, vector array<int>, cluster int, second int, upper double, lower double, distance long, "
          "n long, total array<long>")


def whole_vectors(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """vec_id and vector, as integers, of the vectors that have all components."""
    finite = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) != float("inf"))
    scaled = lambda v: F.floor(v.cast("double") * UNITS)
    usable = vectors.where((F.size("embedding") == dimensions) & F.forall("embedding", finite))
    fits = F.forall("vector", lambda v: F.abs(v) <= LARGEST)
    return usable.select("vec_id", F.transform("embedding", scaled).alias("vector")).select(
        "vec_id", F.when(fits, F.col("vector").cast("array<int>")).otherwise(
            F.raise_error(F.lit("a component is too large for exact distances"))).alias("vector"))


def first_centroids(vectors: DataFrame, centroids: int, order: Column) -> np.ndarray:
    """The vectors that come first in an order; repeated ids by their components."""
    rows = vectors.orderBy(order, "vector").limit(centroids).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64).reshape(len(rows), len(rows[0]["vector"]) if rows else 0)


def squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances, row by row."""
    apart = vectors - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest_two(vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray, centroids: np.ndarray, apart: np.ndarray,
                neighbours: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Nearest and second-nearest centroid of every vector, with their squared distances.

    `apart` has the distances between centroids, `neighbours` every centroid's others in their order.
    """
    def in_order(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray) -> np.ndarray:
        return (at < bt) | ((at == bt) & (a < b))

    near, far = cluster.copy(), second.copy()
    near_at, far_at = squared(vectors, centroids[near]), squared(vectors, centroids[far])
    swap = ~in_order(near, near_at, far, far_at)
    near[swap], far[swap], near_at[swap], far_at[swap] = far[swap], near[swap], far_at[swap], near_at[swap]
    start, start_at = near.copy(), np.sqrt(near_at)
    open_ = np.arange(len(vectors))
    for step in range(neighbours.shape[1]):
        other = neighbours[start[open_], step]
        inside = apart[start[open_], other] <= (start_at[open_] + np.sqrt(far_at[open_])) * (1 + MARGIN)
        open_, other = open_[inside], other[inside]
        if not len(open_):
            break
        fresh = (other != near[open_]) & (other != far[open_])
        row, other = open_[fresh], other[fresh]
        at = squared(vectors[row], centroids[other])
        first = in_order(other, at, near[row], near_at[row])
        then = ~first & in_order(other, at, far[row], far_at[row])
        a, b = row[first], row[then]
        far[a], far_at[a], near[a], near_at[a] = near[a], near_at[a], other[first], at[first]
        far[b], far_at[b] = other[then], at[then]
    return near, far, near_at, far_at


def assign(state: DataFrame, centroids: np.ndarray, moved: np.ndarray, last: bool) -> DataFrame:
    """The vectors with their centroids brought up to date, and for each task the sum of every cluster's vectors.

    `moved` is how far each centroid went since the bounds were set. The last round gives all distances.
    """
    apart = np.sqrt(((centroids[:, None] - centroids[None]) ** 2).sum(axis=2))
    order = np.argsort(apart, axis=1, kind="stable")
    neighbours = order[order != np.arange(len(order))[:, None]].reshape(len(order), -1)
    shared = state.sparkSession.sparkContext.broadcast((centroids, apart, neighbours, moved))

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids, apart, neighbours, moved = shared.value
        n, total = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for batch in (b.slice(k, BLOCK) for b in batches for k in range(0, b.num_rows, BLOCK)):
            vectors = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1)
            cluster, second, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy()
                                             for c in ("cluster", "second", "upper", "lower"))
            upper = (upper + moved[cluster]) * (1 + MARGIN)
            # Any other centroid may have moved towards the vector as far as the one that moved most.
            lower = lower * (1 - MARGIN) - moved.max() * (1 + MARGIN)
            distance = np.zeros(len(vectors), np.int64)
            if last:
                distance = squared(vectors, centroids[cluster])
                upper = np.sqrt(distance) * (1 + MARGIN)
            doubtful = np.flatnonzero(~(upper < lower))
            if len(doubtful) and len(centroids) > 1:
                near, far, near_at, far_at = nearest_two(vectors[doubtful], cluster[doubtful], second[doubtful], centroids, apart, neighbours)
                cluster[doubtful], second[doubtful], distance[doubtful] = near, far, near_at
                upper[doubtful], lower[doubtful] = np.sqrt(near_at) * (1 + MARGIN), np.sqrt(far_at) * (1 - MARGIN)
            n += np.bincount(cluster, minlength=len(n))
            by_cluster = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[by_cluster], return_index=True)
            total[present] += np.add.reduceat(vectors[by_cluster], first, axis=0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), *map(pa.array, (cluster, second, upper, lower, distance)),
                 pa.nulls(len(vectors), pa.int64()), pa.nulls(len(vectors), pa.list_(pa.int64()))], names)
        some = np.flatnonzero(n)
        blank = [pa.nulls(len(some), t) for t in (pa.int64(), pa.list_(pa.int32()), pa.int32(), pa.float64(), pa.float64(), pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*blank[:2], pa.array(some.astype(np.int32)), *blank[2:], pa.array(n[some]), pa.array(total[some].tolist(), pa.list_(pa.int64()))], names)

    names = [part.split()[0] for part in SCHEMA.split(", ")]
    return state.select("vec_id", "vector", "cluster", "second", "upper", "lower").mapInArrow(update, SCHEMA)


def cluster_vectors(vectors: DataFrame, order: Column, centroids: int = CENTROIDS, rounds: int = ROUNDS,
                    dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and squared distance of every whole vector, and the final centroids.

    The first centroids are the first vectors in the given order.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "clusters")
    whole_vectors(vectors, dimensions).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    centre = first_centroids(stored, centroids, order)
    if not len(centre):
        return stored.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centre
    # At first nothing is known, so that every vector is searched for, from the first two centroids on.
    state = stored.select("*", F.lit(0).alias("cluster"), F.lit(min(1, len(centre) - 1)).alias("second"),
                          F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    moved = np.zeros(len(centre))
    for k in range(rounds + 1):
        assign(state, centre, moved, k == rounds).write.parquet(f"{folder}/{k}")
        written = spark.read.schema(SCHEMA).parquet(f"{folder}/{k}")
        state = written.where("total is null")
        if k < rounds:
            sums = written.where("total is not null").select("cluster", "n", F.posexplode("total").alias("place", "part"))
            new = centre.copy()
            for r in sums.groupBy("cluster", "place").agg(F.sum("part").alias("part"), F.sum("n").alias("n")).collect():
                new[r["cluster"], r["place"]] = r["part"] // r["n"]
            moved = np.sqrt(((new - centre) ** 2).sum(axis=1)) * (1 + MARGIN)
            centre = new
    return state.select("vec_id", "cluster", "distance"), centre


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings of the folder, with the spread of each cluster and of all."""
    start = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    clustered, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), start)
    # One row per centroid comes to the driver and goes back.
    spread = {r["cluster"]: r["n"] for r in clustered.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    rows = [(k, spread.get(k, 0), sum(spread.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
            for k, c in enumerate(centroids.tolist())]
    known = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return clustered.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
