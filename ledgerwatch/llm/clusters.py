"""Clustering of integer vectors around centroids, with most distances ruled out by a few coordinates.

Vectors are rotated to their principal axes. Each keeps its leading coordinates
there and the length of what is left of it. The distance between the leading
coordinates and the difference of the two lengths give a lower bound for the
distance to a centroid. Only centroids whose bound doesn't exceed the distance
to the most promising one are compared, in whole numbers, so that clusters and
centroids are exact and don't depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import cut_lineage

#: Largest component whose squared distances always fit into 64 bits, for up to 64 components.
LARGEST = 1 << 27
SLICE_ROWS = 4_096
#: Relative error allowed for in a lower bound.
ROUNDING = 1e-6


class Rotation:
    """The leading principal axes of vectors, from their number, sums and sums of products."""

    def __init__(self, count: int, sums: np.ndarray, products: np.ndarray, leading: int) -> None:
        self.mean = sums / max(1, count)
        spread = products / max(1, count) - np.outer(self.mean, self.mean)
        self.axes = np.linalg.eigh(spread)[1][:, ::-1][:, :leading]

    def split(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector and the length of the rest."""
        moved = vectors - self.mean
        leading = moved @ self.axes
        return leading, np.sqrt(np.maximum(0, (moved**2).sum(1) - (leading**2).sum(1)))


def nearest(vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray, centroids: np.ndarray, rotation: Rotation) -> tuple[np.ndarray, np.ndarray, int]:
    """Number of the nearest centroid of each vector, the squared distance, and how many distances were worked out."""
    own_leading, own_rest = rotation.split(centroids)
    sizes = (leading**2).sum(1)[:, None] + (own_leading**2).sum(1)
    bound = sizes - 2 * leading @ own_leading.T + (rest[:, None] - own_rest) ** 2
    likely = ((vectors - centroids[bound.argmin(1)]) ** 2).sum(1)
    slack = ROUNDING * (1 + sizes + rest[:, None] ** 2 + own_rest**2)
    rows, numbers = np.nonzero(bound - slack <= likely[:, None])
    distance = np.full(bound.shape, np.iinfo(np.int64).max)
    distance[rows, numbers] = ((vectors[rows] - centroids[numbers]) ** 2).sum(1)
    found = distance.argmin(1)
    return found, distance[np.arange(len(found)), found], len(rows)


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy().astype(kind, copy=False).reshape(-1, width)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _totals(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], size: int, kind: str) -> list:
    """Sums over all rows of the ``size`` numbers that ``measure`` gives for a slice of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(measure, _slices(batches)))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"place": pa.array(np.arange(size, dtype=np.int32)), "total": pa.array(total)})

    found = dict(rows.mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total")).collect())
    return [found.get(i, 0) for i in range(size)]


def integer_vectors(vectors: DataFrame, id_column: str, vector_column: str, size: int, scale: int) -> DataFrame:
    """(id, vector) with components rounded down after scaling, for the rows that can be used."""
    scaled = F.transform(F.col(vector_column), lambda x: x.cast("double") * scale)
    usable: Column = (F.size("scaled") == size) & F.forall("scaled", lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    whole = F.when(usable, F.transform("scaled", lambda x: F.floor(x).cast("int")))
    return vectors.select(F.col(id_column).alias("id"), scaled.alias("scaled")).select("id", whole.alias("vector")).where("vector is not null")


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    size: int = 64,
    clusters: int = 16,
    rounds: int = 3,
    scale: int = 64,
    seed: int = 1,
    leading: int = 12,
) -> DataFrame:
    """One row per usable vector: the id, cluster, distance, cluster_inertia, inertia and centroid_sha256.

    Usable are vectors of ``size`` components, none of them null, NaN, infinite
    or 2**27 and more after scaling. The first centroids are the vectors whose
    seeded ids have the smallest hashes; a table with fewer vectors has fewer
    clusters. Of equally near centroids the one with the smaller number wins.
    Distances are squared, and inertia is their sum over the cluster and over
    all rows. Repeated rows each count and each get a row. Other columns of
    ``vectors`` are not read.
    """
    id_type, leading = vectors.schema[id_column].dataType.simpleString(), min(leading, size)
    rows = integer_vectors(vectors, id_column, vector_column, size, scale)

    def moments(batch: pa.RecordBatch) -> np.ndarray:
        values = _matrix(batch["vector"], size, np.float64)
        return np.concatenate([[len(values)], values.sum(0), (values.T @ values).ravel()])

    count, *sums = _totals(rows, moments, 1 + size + size * size, "double")
    rotation = Rotation(count, np.array(sums[:size]), np.array(sums[size:]).reshape(size, size), leading)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            ahead, rest = rotation.split(_matrix(batch["vector"], size, np.float64))
            lists = pa.FixedSizeListArray.from_arrays(pa.array(ahead.ravel()), leading).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["vector"], lists, pa.array(rest)], ["id", "vector", "leading", "rest"])

    stored = cut_lineage(rows.mapInArrow(rotate, f"id {id_type}, vector array<int>, leading array<double>, rest double"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = stored.select("vector", order.alias("order")).orderBy("order", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, size)

    def assign(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch["vector"], size, np.int64)
        return values, *nearest(values, _matrix(batch["leading"], leading, np.float64), batch["rest"].to_numpy(), centroids, rotation)[:2]

    def members(batch: pa.RecordBatch) -> np.ndarray:
        values, found, _ = assign(batch)
        out = np.zeros((len(centroids), size + 1), np.int64)
        np.add.at(out, found, np.pad(values, ((0, 0), (0, 1)), constant_values=1))
        return out.ravel()

    for _ in range(rounds if len(centroids) else 0):
        totals = _totals(stored, members, len(centroids) * (size + 1), "bigint")
        split = [totals[i : i + size + 1] for i in range(0, len(totals), size + 1)]
        centroids = np.array([[x // n for x in sums] if n else old for old, (*sums, n) in zip(centroids, split)], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            _, found, distance = assign(batch)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(found, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    placed = cut_lineage(stored.mapInArrow(place, f"id {id_type}, cluster int, distance bigint"))
    inertia = {r["cluster"]: r["inertia"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), d) for i, d in enumerate(digests)]
    known = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(known), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
