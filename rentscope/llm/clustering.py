"""Clustering vectors around centroids, with centroids ruled out by simplex projection.

All arithmetic that decides is on integers. The distances of a vector to a few
fixed pivots are worked out once: they fix an apex over the simplex of the
pivots, whose coordinates are stored with the vector. In each round the
centroids get an apex too. The distance of two apexes on the same side of the
simplex is a lower bound of the true distance, that on opposite sides an upper
bound, so most centroids are ruled out before their exact distance is needed.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.vectors import (SUMS, columns_of, digest_text, group_sums, lists_of, matrix, moved,
                                   squared_distances, sum_rows, whole_vectors)
from rentscope.session import written

PIVOTS = 24
# A bound must miss by this share of the squared distances to the first pivot: far above rounding.
SLACK = 1e-4


class Simplex:
    """Pivots and the projection of distances to them onto apex coordinates."""

    def __init__(self, points: np.ndarray, limit: int = PIVOTS):
        """Takes as pivots the points, in order, that lie well off the span of those before."""
        chosen, axes = [0], np.empty((0, points.shape[1]))
        for i, point in enumerate(points[1:].astype("f8") - points[0], 1):
            rest = point - (axes @ point) @ axes
            size = np.linalg.norm(rest)
            if len(chosen) < limit and size > 0.2 * np.linalg.norm(point):
                chosen.append(i)
                axes = np.vstack([axes, rest / size])
        self.pivots = points[chosen]
        # The corners' own coordinates: a triangle of numbers, the first corner at the origin.
        self.corners = (self.pivots[1:].astype("f8") - self.pivots[0]) @ axes.T

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        squares = squared_distances(vectors, self.pivots).astype("f8")
        sides = (squares[:, :1] - squares[:, 1:] + (self.corners ** 2).sum(axis=1)) / 2
        base = np.linalg.solve(self.corners, sides.T).T if len(self.corners) else sides
        height = np.sqrt(np.maximum(squares[:, 0] - (base ** 2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each vector's nearest centroid, the smaller number on ties."""
    vectors, apexes = vectors.astype("i8"), apexes.astype("f8")
    sizes = (apexes ** 2).sum(axis=1)[:, None] + (centroid_apexes ** 2).sum(axis=1)
    lower = sizes - 2 * apexes @ centroid_apexes.T
    upper = lower + 4 * apexes[:, -1:] * centroid_apexes[:, -1]
    lower -= SLACK * sizes
    within = (upper + SLACK * sizes).min(axis=1)

    found = lower.argmin(axis=1)
    off = vectors - centroids[found]
    best = np.einsum("ij,ij->i", off, off)
    for number, centroid in enumerate(centroids):
        rows = np.flatnonzero((lower[:, number] <= np.minimum(best, within)) & (found != number))
        off = vectors[rows] - centroid
        squares = np.einsum("ij,ij->i", off, off)
        closer = (squares < best[rows]) | ((squares == best[rows]) & (number < found[rows]))
        best[rows[closer]], found[rows[closer]] = squares[closer], number
    return found, best


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, factor: int = 256,
                    dims: int = 64) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) around ``k`` centroids.

    Components count as floor(factor * x). The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256. Each round moves every centroid to the floored
    mean of the vectors nearest to it; one without vectors stays. Columns: vec_id, cluster,
    distance (squared), cluster_inertia and inertia (its sum over the cluster and over all),
    centroid_sha256.

    Vectors that are NULL, of another length than ``dims`` or with NULL or non-finite components
    are left out. Fewer than ``k`` vectors give fewer centroids, and no vector gives no row.
    Repeated rows count once each. Other columns are ignored.

    Each round reads the stored integers once, and a task passes on one row per centroid. The
    centroids and pivots (``k`` vectors each at most) are all that the driver holds.
    """
    vectors = vectors.select("vec_id", "embedding")
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def whole(batches):
        import pyarrow as pa

        for ids, lists in columns_of(batches, "vec_id", "embedding"):
            rows, values = whole_vectors(lists, factor, dims)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), lists_of(values)], ["vec_id", "whole"])

    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = (vectors.mapInArrow(whole, f"vec_id {id_type}, whole array<int>")
             .orderBy(order, "vec_id", "whole").limit(k).collect())
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, "
                                                        "cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([row.whole for row in first], "i8")
    simplex = Simplex(centroids)

    def projected(batches):
        import pyarrow as pa

        for batch in whole(batches):
            apexes = simplex.apexes(matrix(batch.column("whole"), dims)).astype("f4")
            yield pa.RecordBatch.from_arrays([*batch.columns, lists_of(apexes)], ["vec_id", "whole", "apex"])

    stored = written(vectors.mapInArrow(projected, f"vec_id {id_type}, whole array<int>, apex array<float>"),
                     "projected-vectors")

    def assigned(batches, centroids):
        apexes = simplex.apexes(centroids)
        for ids, whole, apex in columns_of(batches, "vec_id", "whole", "apex"):
            values = matrix(whole, dims)
            yield ids, values, *nearest(values, matrix(apex, apexes.shape[1]), centroids, apexes)

    def partial_sums(centroids):
        def task(batches):
            counts, sums = np.zeros(len(centroids), "i8"), np.zeros(centroids.shape, "i8")
            for _, values, found, _ in assigned(batches, centroids):
                more = group_sums(found, values, len(centroids))
                counts, sums = counts + more[0], sums + more[1]
            yield sum_rows(counts, sums)
        return task

    for _ in range(rounds):
        centroids = moved(centroids, stored.mapInArrow(partial_sums(centroids), SUMS))

    def labelled(batches):
        import pyarrow as pa

        for ids, _, found, squares in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(found.astype("i4")), pa.array(squares)],
                                             ["vec_id", "cluster", "distance"])

    labels = written(stored.mapInArrow(labelled, f"vec_id {id_type}, cluster int, distance long"), "vector-clusters")
    digests = [hashlib.sha256(digest_text(centroid)).hexdigest() for centroid in centroids]
    inertia = labels.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = labels.agg(F.sum("distance")).scalar()
    # One row per centroid.
    return labels.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"),
        F.get(F.array(*map(F.lit, digests)), F.col("cluster")).alias("centroid_sha256"))
