"""K-means over all vectors in an index, either as full vectors or as independently clustered subvectors.

Spark ML's KMeans initialisation depends on partitioning, and it fits one subspace at a time. Here initialisation
depends only on the data, so results are deterministic, and all subspaces are trained in the same table scans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from lakeweir.functions.vectors import to_matrix
from lakeweir.sources.layout import Layout
from lakeweir.sources.table import LakeTable

_DISTANCES_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Codebook:
    """A trained quantiser whose arrays are indexed by subspace and cluster.

    Each subvector is assigned to the nearest centroid in `centres`. `means` and `sizes` are the exact means and
    counts of the training vectors in each cluster, and `error_share` is the fraction of variance lost to quantisation.
    """

    centres: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    error_share: float

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cluster index of each subvector of each vector."""
        return _find_nearest_cells(vectors, self.centres)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Reconstruct approximate vectors from rows of cluster indices."""
        return self.means[np.arange(len(self.means)), codes].reshape(len(codes), -1)


def train_codebook(
    vectors: DataFrame,
    num_clusters: int,
    num_subspaces: int,
    convergence_threshold: float,
    target_error: float | None = None,
    by_id: bool = False,
) -> Codebook | None:
    """Cluster the `embedding` column of rows keyed by `passage_id`. Return None if the input is empty.

    The initial centroids are the distinct vectors with the lowest hashes, or the lowest IDs if `by_id` is set.
    Training stops when the fraction of assignments that change is below `convergence_threshold`, or when the
    fraction of variance lost stops improving or is at most `target_error`.
    """
    seeds = _select_initial_centroids(
        vectors, num_clusters, "passage_id" if by_id else "hash"
    )
    if not len(seeds):
        return None
    codebook, _ = _run_kmeans_iteration(
        vectors,
        to_matrix(seeds).reshape(len(seeds), num_subspaces, -1).swapaxes(0, 1),
        None,
    )
    while target_error is None or codebook.error_share > target_error:
        # Summation order across tasks affects a mean's last digits; rounding to float32 keeps it deterministic.
        candidate, reassigned_fraction = _run_kmeans_iteration(
            vectors, codebook.means.astype(np.float32).astype(np.float64), codebook
        )
        if (
            reassigned_fraction < convergence_threshold
            or candidate.error_share >= codebook.error_share
        ):
            break
        codebook = candidate
    return codebook


def _select_initial_centroids(
    vectors: DataFrame, count: int, order_by: str
) -> pa.ChunkedArray:
    first_ids = vectors.groupBy(xxhash64("embedding").alias("hash")).agg(
        F.min("passage_id").alias("passage_id")
    )
    # Limiting to `count` rows bounds both the broadcast and the result collected on the driver.
    seed_ids = first_ids.orderBy(order_by).limit(count).select("passage_id")
    return (
        vectors.join(broadcast(seed_ids), "passage_id")
        .toArrow()
        .sort_by("passage_id")["embedding"]
    )


def _find_nearest_cells(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    num_subspaces, num_clusters, sub_dim = centroids.shape
    codes = np.empty((len(vectors), num_subspaces), dtype=np.int64)
    batch_size = max(1, _DISTANCES_PER_BATCH // num_clusters)
    for subspace, subspace_centroids in enumerate(centroids):
        scaled = -2 * subspace_centroids.T
        squared_norms = (subspace_centroids**2).sum(axis=1)
        for start in range(0, len(vectors), batch_size):
            scores = (
                vectors[
                    start : start + batch_size,
                    subspace * sub_dim : (subspace + 1) * sub_dim,
                ]
                @ scaled
            )
            scores += squared_norms
            codes[start : start + batch_size, subspace] = scores.argmin(axis=1)
    return codes


def _run_kmeans_iteration(
    vectors: DataFrame, centroids: np.ndarray, previous: Codebook | None
) -> tuple[Codebook, float]:
    """Return the codebook for `centroids` and the fraction of assignments changed since `previous` (1 if None)."""
    num_subspaces, num_clusters, sub_dim = centroids.shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per cluster: the sum of each dimension, then the vector count, reassignment count and sum of squares.
        totals = np.zeros((sub_dim + 3, num_subspaces * num_clusters))
        for batch in filter(len, batches):
            matrix = to_matrix(batch["embedding"])
            codes = _find_nearest_cells(matrix, centroids)
            reassigned = (
                codes != previous.encode(matrix) if previous else np.ones(codes.shape)
            )
            bins = (codes + np.arange(num_subspaces) * num_clusters).ravel()
            components = matrix.reshape(-1, sub_dim).T
            for total, weights in zip(
                totals,
                [*components, None, reassigned.ravel(), (components**2).sum(axis=0)],
            ):
                total += np.bincount(bins, weights, num_subspaces * num_clusters)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"slot": nonzero_indices, "total": totals.ravel()[nonzero_indices]}
        )

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "slot bigint, total double"
    )
    sums = partial_sums.groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    totals = np.zeros((sub_dim + 3, num_subspaces, num_clusters))
    totals.ravel()[sums["slot"].to_numpy()] = sums["total"].to_numpy()
    counts = totals[sub_dim][..., None]
    means = np.where(
        counts > 0,
        np.moveaxis(totals[:sub_dim], 0, -1) / np.maximum(counts, 1),
        centroids,
    )
    sum_squares = totals[sub_dim + 2].sum()
    overall_mean = totals[:sub_dim].sum(axis=2) / counts[0].sum()
    error = sum_squares - (counts * means**2).sum()
    variance = sum_squares - counts[0].sum() * (overall_mean**2).sum()
    relative_error = float(error / variance) if variance > 1e-12 * sum_squares else 0.0
    return (
        Codebook(centroids, means, totals[sub_dim].astype(np.int64), relative_error),
        totals[sub_dim + 1].sum() / counts.sum(),
    )


def open_codebook(spark: SparkSession, location: str) -> LakeTable:
    columns = {
        "part": "int",
        "cell_no": "int",
        "centre": "array<double>",
        "mean": "array<double>",
        "size": "bigint",
    }
    return LakeTable(spark, location, Layout(columns, ("part", "cell_no")))


def save_codebook(table: LakeTable, codebook: Codebook) -> None:
    num_subspaces, num_clusters, sub_dim = codebook.centres.shape
    subspace_ids, cluster_ids = np.divmod(
        np.arange(num_subspaces * num_clusters), num_clusters
    )
    centroids, means = (
        list(values.reshape(-1, sub_dim))
        for values in (codebook.centres, codebook.means)
    )
    sizes = codebook.sizes.ravel()
    rows = pa.table(
        {
            "part": subspace_ids,
            "cell_no": cluster_ids,
            "centre": centroids,
            "mean": means,
            "size": sizes,
        }
    )
    table.overwrite(
        table.spark.createDataFrame(rows).coalesce(1),
        {"error_share": codebook.error_share},
    )


def load_codebook(table: LakeTable) -> Codebook | None:
    if table.is_blank:
        return None
    rows = (
        table.read()
        .toArrow()
        .sort_by([("part", "ascending"), ("cell_no", "ascending")])
    )
    shape = (len(rows["part"].unique()), len(rows["cell_no"].unique()))
    centroids, means = (
        to_matrix(rows[name]).reshape(*shape, -1) for name in ("centre", "mean")
    )
    return Codebook(
        centroids,
        means,
        rows["size"].to_numpy().reshape(shape),
        table.version.notes["error_share"],
    )
