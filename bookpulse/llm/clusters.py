"""Clustering of embeddings around centroids, in exact integer arithmetic.

The nearest of k centroids is found by a tournament. For each pair of
centroids the plane halfway between them is computed once, as an integer
normal and a threshold; on which side of it a vector lies says which of the
two is nearer. The first centroid meets the second, the winner the third, and
so on: k - 1 sign tests leave one. Zero, a tie, goes to the smaller number. Only the
distance to the winner is computed in full.

Sums are exact, so the result depends neither on the order of the rows nor on
how they are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookpulse.llm.staging import Staging

#: Components are whole multiples of one part in so many.
SCALE = 256
#: Components beyond this would overflow 64-bit sums of squares.
LARGEST = 1 << 27
#: Vectors whose tests are computed at once.
ROWS_AT_ONCE = 4_096

ASSIGNED = "vec_id long, cluster int, distance long"


class Tournament:
    """Finds the nearest centroid by the sides of the planes between pairs of centroids."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        squares = (centroids * centroids).sum(axis=1)
        #: Vector x is nearer to centroid a than to b if x . normals[a, b] is under thresholds[a, b].
        self.normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
        self.thresholds = squares[None, :] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Number of each vector's nearest centroid, the smaller one in a tie."""
        winners = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            sides = np.einsum("ij,ij->i", vectors, self.normals[winners, rival]) - self.thresholds[winners, rival]
            winners[sides > 0] = rival
        return winners

    def distances(self, vectors: np.ndarray, winners: np.ndarray) -> np.ndarray:
        apart = vectors - self.centroids[winners]
        return (apart * apart).sum(axis=1)


def whole_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    """vec_id and the vector in whole numbers (rounded down) of every embedding that can be measured.

    Embeddings of another length, with null, infinite or undefined
    components, or with components of ``LARGEST / SCALE`` or more are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))

    def fits(x: Column) -> Column:
        size = F.abs(x.cast("double"))  # NaN is larger than any number
        return x.isNotNull() & (size < LARGEST // SCALE)

    usable = embeddings.where((F.size("embedding") == dimensions) & F.forall("embedding", fits))
    return usable.select("vec_id", scaled.cast("array<int>").alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            values = part.column(1).flatten().to_numpy(zero_copy_only=False)
            yield part.column(0), values.astype(np.int64).reshape(-1, dimensions)


def _first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The vectors whose seeded ids have the smallest hashes; fewer than ``k`` if there are no more."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    return np.array([row["vector"] for row in chosen], np.int64)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; empty ones stay."""
    k, dimensions = centroids.shape
    tournament = Tournament(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, matrix in _matrices(batches, dimensions):
            winners = tournament.nearest(matrix)
            counts += np.bincount(winners, minlength=k)
            np.add.at(sums, winners, matrix)
        used = np.flatnonzero(counts)
        totals = pa.array(np.column_stack([counts, sums])[used].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), totals], names=["cluster", "totals"])

    totals = (
        vectors.mapInArrow(add_up, "cluster int, totals array<long>")
        .select("cluster", F.posexplode("totals").alias("at", "total"))
        .groupBy("cluster", "at")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_list(F.struct("at", "total")))["total"].alias("totals"))
    )
    moved = centroids.copy()
    for cluster, (count, *sums) in totals.collect():  # a row for each centroid
        moved[cluster] = [int(total) // int(count) for total in sums]
    return moved


def cluster(embeddings: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2) -> DataFrame:
    """Group embeddings around ``k`` centroids that move ``rounds`` times to the middle of their groups.

    ``embeddings`` has vec_id and embedding (an array of numbers); other
    columns are not read. Embeddings that can't be measured are left out (see
    ``whole_vectors``). Repeated rows each get a row. With fewer embeddings
    than ``k`` each is a centroid at first; an empty table gives an empty result.

    Columns: vec_id, cluster (centroids are numbered from 0), distance
    (squared, in 1/``SCALE`` units) and centroid (an array of whole numbers).
    """
    staging = Staging(embeddings.sparkSession, "clusters")
    vectors = staging.write(whole_vectors(embeddings, dimensions))
    centroids = _first_centroids(vectors, k, seed)
    if not len(centroids):
        return embeddings.sparkSession.createDataFrame([], f"{ASSIGNED}, centroid array<int>")
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)
    tournament = Tournament(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _matrices(batches, dimensions):
            winners = tournament.nearest(matrix)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(winners, pa.int32()), pa.array(tournament.distances(matrix, winners), pa.int64())],
                names=["vec_id", "cluster", "distance"],
            )

    rows = [(number, centroid) for number, centroid in enumerate(centroids.tolist())]
    middles = embeddings.sparkSession.createDataFrame(rows, "cluster int, centroid array<int>")
    return staging.write(vectors.mapInArrow(assign, ASSIGNED)).join(F.broadcast(middles), "cluster").select(
        "vec_id", "cluster", "distance", "centroid"
    )


def with_inertia(clustered: DataFrame) -> DataFrame:
    """Add the distances summed over each row's cluster (``cluster_inertia``) and over all (``inertia``)."""
    sums = clustered.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    everything = Window.partitionBy(F.lit(0))  # of a row for each cluster
    return clustered.join(sums.withColumn("inertia", F.sum("cluster_inertia").over(everything)), "cluster")
