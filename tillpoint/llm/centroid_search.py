"""K-means over integer vectors with Orchard's search for the nearest centroid.

Every centroid has a list of all centroids, sorted by their distance from it. A
vector walks the list of the nearest centroid found so far and moves to another
list as soon as that one's centroid is closer. It stops where the next entry is
strictly farther from the list's centroid than twice the vector's own distance:
by the triangle inequality nothing from there on can be as close. Centroids
already compared are marked and not compared again.

Vectors stay where they are read; a round sends one sum per task and centroid
and returns only the centroids, whose number is a parameter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.components import cut_lineage

_ROWS_AT_ONCE = 1 << 12
_LONG = 1 << 63


def _squared(difference: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", difference, difference)


class Centroids:
    """Integer points and, for each, the list of all points by distance from it."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = np.stack([_squared(points - p) for p in points])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
        """Each vector's nearest point (the first of equals), its squared distance, and the comparisons made."""
        n, k = len(vectors), len(self.points)
        best, distance, place = np.zeros(n, np.int64), _squared(vectors - self.points[0]), np.zeros(n, np.int64)
        seen = np.zeros((n, k), bool)
        seen[:, 0] = True
        walking, compared = np.arange(n), n
        while len(walking):
            at = best[walking], place[walking]
            # A gap of exactly twice the distance may hide an equally near point.
            near = self.gaps[at] <= 4 * distance[walking]
            listed, walking = self.lists[at][near], walking[near]
            place[walking] += 1
            new = ~seen[walking, listed]
            rows, points = walking[new], listed[new]
            seen[rows, points] = True
            found = _squared(vectors[rows] - self.points[points])
            compared += len(rows)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (points < best[rows]))
            rows, points = rows[closer], points[closer]
            best[rows], distance[rows], place[rows] = points, found[closer], 0
            walking = walking[place[walking] < k]
        return best, distance, compared


def _vectors(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def _sums(batches: Iterator[pa.RecordBatch], points: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many vectors each centroid has in this task, and their sum in each dimension."""
    centroids, (k, dimensions) = Centroids(points), points.shape
    counts, totals = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
    for batch in batches:
        vectors = _vectors(batch, dimensions)
        for at in range(0, len(vectors), _ROWS_AT_ONCE):
            part = vectors[at : at + _ROWS_AT_ONCE]
            cluster, _, _ = centroids.nearest(part)
            counts += np.bincount(cluster, minlength=k)
            np.add.at(totals, cluster, part)
    cells = {
        "cluster": np.repeat(np.arange(k), dimensions), "dimension": np.tile(np.arange(dimensions), k),
        "n": np.repeat(counts, dimensions), "total": totals.ravel(),
    }
    yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in cells.items()})


def _assign(batches: Iterator[pa.RecordBatch], points: np.ndarray) -> Iterator[pa.RecordBatch]:
    centroids = Centroids(points)
    for batch in batches:
        vectors = _vectors(batch, points.shape[1])
        for at in range(0, len(vectors), _ROWS_AT_ONCE):
            cluster, distance, _ = centroids.nearest(vectors[at : at + _ROWS_AT_ONCE])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].slice(at, _ROWS_AT_ONCE), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"]
            )


def _moved(rows: DataFrame, points: np.ndarray) -> np.ndarray:
    """Every centroid at the floored mean of its vectors; one without vectors stays."""
    sums = rows.select("vector").mapInArrow(lambda b: _sums(b, points), "cluster long, dimension long, n long, total long")
    exact = lambda c: F.sum(F.col(c).cast("decimal(20,0)")).alias(c)
    moved = points.copy()
    for cell in sums.groupBy("cluster", "dimension").agg(exact("n"), exact("total")).where("n > 0").collect():
        moved[cell["cluster"], cell["dimension"]] = int(cell["total"]) // int(cell["n"])
    return moved


def cluster_vectors(
    vectors: DataFrame, dimensions: int, clusters: int = 16, rounds: int = 3, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Group vectors around ``clusters`` centroids by squared Euclidean distance.

    ``vector_col`` holds arrays of longs. Centroids start as the vectors whose
    ``seed:id`` has the smallest SHA-256 and move ``rounds`` times to the floored
    mean of their vectors. Returns the id, ``cluster`` (the smaller number where
    two are equally near), ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all; null beyond a
    long) and ``centroid``. The rows are read ``rounds + 2`` times.

    Vectors that are null, hold a null, or don't have ``dimensions`` components
    take no part. Components are held within the range in which distances fit a
    long, about 67 million for 64 dimensions. Repeated rows each count; null ids
    hash like empty text. With fewer vectors than ``clusters`` each starts one.
    An empty table gives an empty result.
    """
    spark, limit = vectors.sparkSession, int((2**58 / dimensions) ** 0.5)
    vector = F.col(vector_col)
    whole = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull())
    held = F.transform(vector, lambda x: F.greatest(F.least(x, F.lit(limit)), F.lit(-limit)).cast("long"))
    rows = vectors.where(whole).select(F.col(id_col).alias("id"), held.alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    points = np.array([r["vector"] for r in rows.orderBy(draw, "vector").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    names = ("cluster", "distance", "cluster_inertia", "inertia", "centroid")
    kind = rows.schema["id"].dataType.simpleString()
    if not len(points):
        empty = spark.createDataFrame([], f"id {kind}, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>")
        return empty.select(F.col("id").alias(id_col), *names)
    for _ in range(rounds):
        points = _moved(rows, points)
    assigned = cut_lineage(rows.mapInArrow(lambda b: _assign(b, points), f"id {kind}, cluster int, distance long"))
    sums = {r[0]: int(r[1]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)"))).collect()}
    fits = lambda total: total if total < _LONG else None
    found = [(c, fits(total), fits(sum(sums.values())), points[c].tolist()) for c, total in sums.items()]
    # One row for each centroid.
    known = F.broadcast(spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>"))
    return assigned.join(known, "cluster").select(F.col("id").alias(id_col), *names)
