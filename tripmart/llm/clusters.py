"""k-means in whole numbers, with a progressive search for the nearest centroid.

Vectors and centroids go through the Walsh-Hadamard transform. It only adds and
subtracts, so it is exact, and it multiplies every squared distance by the number
of components. Squared differences of coefficients are added up from coarse to
fine; a centroid is out as soon as its sum is above a distance already known.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.components import stage
from tripmart.llm.vectors import arrays, matrix, whole_vectors

# Number of coefficients compared before each elimination; the last step takes all.
STEPS = (2, 8, 24)
FAR = np.iinfo(np.int64).max


def walsh(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coefficients by number of sign changes.

    The number of columns is a power of two. Applied twice, it gives the rows
    times that number.
    """
    width = rows.shape[1]
    signs = np.ones((1, 1), np.int64)
    while len(signs) < width:
        signs = np.block([[signs, signs], [signs, -signs]])
    signs = signs[np.argsort((np.diff(signs) != 0).sum(axis=1))]
    # Whole numbers below 2**53 are exact in doubles, whose products are much faster.
    return (rows.astype(np.float64) @ signs.T.astype(np.float64)).astype(np.int64)


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the centre nearest to each point, ties to the smaller, and its squared distance.

    Both are given as coefficients. After each step the whole distance to the
    leading centre is computed; centres whose sum so far is above it drop out.
    """
    sums = np.zeros((len(points), len(centres)), np.int64)
    left = np.ones(sums.shape, bool)
    limit = np.full(len(points), FAR)
    for start, stop in itertools.pairwise([0, *(s for s in STEPS if s < points.shape[1]), points.shape[1]]):
        row, centre = np.nonzero(left)
        apart = points[row, start:stop] - centres[centre, start:stop]
        sums[row, centre] += (apart * apart).sum(axis=1)
        lead = np.where(left, sums, FAR).argmin(axis=1)
        limit = np.minimum(limit, ((points - centres[lead]) ** 2).sum(axis=1))
        left &= sums <= limit[:, None]
    near = np.where(left, sums, FAR).argmin(axis=1)
    return near, sums[np.arange(len(points)), near]


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    width: int = 64,
    scale: int = 256,
    seed: int = 2,
    slice_rows: int = 2000,
) -> DataFrame:
    """One row per vector: id, cluster, distance, cluster_inertia, inertia, centroid.

    Components are scaled and rounded down to integers. Vectors of another length
    than `width` (a power of two) are left out, as are those that whole_vectors
    leaves out. The first centroids are the vectors whose ids, prefixed by the
    seed, have the smallest SHA-256; with fewer vectors than `clusters`, each
    starts a cluster. Every round moves each centroid to the mean of its vectors,
    rounded down; one without vectors stays. Squared distances are exact.

    Each task adds up its own vectors per cluster, so only totals are shuffled and
    only one row per cluster reaches the driver. Repeated rows each count.
    """
    rows = whole_vectors(vectors, id_col, vector_col, scale).where(F.size("vector") == width)

    def transform(batches):
        for batch in batches:
            yield pa.record_batch([batch.column("id"), arrays(walsh(matrix(batch.column("vector"), width)).astype(np.int32))], ["id", "coefs"])

    points = stage(rows.mapInArrow(transform, "id long, coefs array<int>"), "coefficients")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = points.orderBy(order, "coefs").limit(clusters).select("coefs").collect()
    centroids = walsh(np.array([r.coefs for r in first], np.int64).reshape(-1, width)) // width

    def slices(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, slice_rows):
                part = batch.slice(at, slice_rows)
                yield part.column("id"), matrix(part.column("coefs"), width).astype(np.int64)

    for _ in range(rounds):
        centres = walsh(centroids)

        def add_up(batches, centres=centres):
            counts, sums = np.zeros(len(centres), np.int64), np.zeros(centres.shape, np.int64)
            for _, part in slices(batches):
                near, _ = nearest(part, centres)
                np.add.at(sums, near, part)
                counts += np.bincount(near, minlength=len(centres))
            yield pa.record_batch([pa.array(np.arange(len(centres), dtype=np.int32)), pa.array(counts), arrays(sums)], ["cluster", "n", "sums"])

        parts = points.mapInArrow(add_up, "cluster int, n long, sums array<long>").where("n > 0")
        for total in parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums")).collect():
            # Totals of many vectors may pass 2**53, so they are transformed back in Python's integers.
            back = walsh(np.eye(width)).astype(object) @ np.array(total.sums, object)
            centroids[total.cluster] = [int(v) // (width * total.n) for v in back]

    centres = walsh(centroids)

    def assign(batches):
        for ids, part in slices(batches):
            near, distance = nearest(part, centres)
            yield pa.record_batch([ids, pa.array(near.astype(np.int32)), pa.array(distance // width)], ["id", "cluster", "distance"])

    placed = stage(points.mapInArrow(assign, "id long, cluster int, distance long"), "clusters")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    about = [(c, total, sum(inertia.values()), centroids[c].tolist()) for c, total in inertia.items()]
    clusters_seen = placed.sparkSession.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return placed.join(F.broadcast(clusters_seen), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
