"""K-means clustering of embeddings. Exact integer arithmetic makes results independent of row order and partitioning.

Each iteration builds and broadcasts a vantage-point tree over the centroids. Tasks find each vector's nearest centroid
and emit only per-cluster partial sums. Vectors are never shuffled, so uneven cluster sizes do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.batches import mark_run_starts
from tillhouse.llm.columns import column, unused
from tillhouse.llm.vantage_tree import VantageTree, to_overflow_safe_arrays
from tillhouse.operators.frames import create_dataframe
from tillhouse.sources.scratch import materialized

# Centroids are collected and broadcast. This limit on total components caps their size at 128 MB.
_MAX_COMPONENTS = 1 << 24
_BIGINT_UPPER_BOUND = 2**63
_SUM_TYPE = "decimal(38,0)"
_CLUSTERS_SCHEMA = (
    "cluster int, centroid array<bigint>, n_vectors bigint, cluster_inertia bigint"
)


@dataclass(frozen=True)
class ClusteringResult:
    """`vectors` holds the valid rows with their `cluster` and squared `distance`; `inertia` sums those distances.

    `clusters` has one row per `cluster` with its `centroid`, `n_vectors` and `cluster_inertia`.
    """

    vectors: DataFrame
    clusters: DataFrame
    inertia: int | None


def _quantize_vectors(
    df: DataFrame, vector: str, output_col: str, dimensions: int, scale: int
) -> DataFrame:
    """Keep rows with exactly `dimensions` components, all finite, and add the quantized vector as `output_col`."""
    components = column(vector).cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    valid_df = df.filter((F.size(components) == dimensions) & all_finite)
    return valid_df.withColumn(
        output_col, F.transform(components, lambda x: F.floor(x * scale))
    )


def _to_matrix(points: pa.Array, dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(len(points), dimensions)


def _init_centroids(
    points_df: DataFrame, clusters: int, dimensions: int, seed: int
) -> np.ndarray:
    sample_hash = F.sha2(F.concat(F.lit(f"{seed}:"), "id"), 256)
    sample = (
        points_df.orderBy(sample_hash.asc_nulls_last(), "point")
        .limit(clusters)
        .toArrow()
    )
    return _to_matrix(sample["point"].combine_chunks(), dimensions)


def _broadcast_centroid_tree(spark: SparkSession, centroids: np.ndarray) -> Broadcast:
    """Broadcast the tree as a plain tuple of arrays so executors can deserialize it without this package."""
    return spark.sparkContext.broadcast(tuple(VantageTree.build(centroids)))


def _compute_cluster_totals(points_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return one row of Python integers per cluster: componentwise sums, followed by vector count and inertia."""
    broadcast_tree, (clusters, dimensions) = (
        _broadcast_centroid_tree(points_df.sparkSession, centroids),
        centroids.shape,
    )

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tree = VantageTree(*broadcast_tree.value)
        sums = np.zeros((clusters, dimensions + 2), object)
        for batch in batches:
            (vectors,) = to_overflow_safe_arrays(_to_matrix(batch["point"], dimensions))
            nearest, distances = tree.nearest(vectors)
            order = np.argsort(nearest)
            starts = np.flatnonzero(mark_run_starts(nearest[order]))
            terms = (vectors, np.ones(len(batch), np.int64), distances.astype(object))
            sums[nearest[order[starts]]] += np.column_stack(
                [np.add.reduceat(term[order], starts) for term in terms]
            )
        sums[:, -1] = [min(inertia, _BIGINT_UPPER_BOUND) for inertia in sums[:, -1]]
        indices = np.flatnonzero(sums)
        yield pa.record_batch(
            {
                "cell": indices,
                "part": pa.array(sums.ravel()[indices].tolist(), pa.decimal128(38)),
            }
        )

    partial_sums_df = points_df.select("point").mapInArrow(
        aggregate_partition, f"cell bigint, part {_SUM_TYPE}"
    )
    aggregated = (
        partial_sums_df.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    )
    broadcast_tree.destroy()
    totals = np.zeros((clusters, dimensions + 2), object)
    totals.flat[aggregated["cell"].to_numpy()] = np.array(
        [int(x) for x in aggregated["total"].to_pylist()], object
    )
    return totals


def _update_centroids(totals: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    counts = totals[:, -2:-1]
    return np.where(
        counts > 0, totals[:, :-2] // np.maximum(counts, 1), centroids
    ).astype(np.int64)


def _as_bigint(value: int) -> int | None:
    return value if value < _BIGINT_UPPER_BOUND else None


def assign_clusters(
    df: DataFrame, centroids: np.ndarray, *, scale: int = 64, vector: str = "embedding"
) -> DataFrame:
    """Return the valid rows with the nearest centroid's index as `cluster` and the squared `distance` to it."""
    if not len(centroids):
        return df.limit(0).withColumns(
            {"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("bigint")}
        )
    broadcast_tree = _broadcast_centroid_tree(df.sparkSession, centroids)
    dimensions = centroids.shape[1]

    @F.arrow_udf("cluster int, distance bigint")
    def find_nearest(points: pa.Array) -> pa.Array:
        nearest, distances = VantageTree(*broadcast_tree.value).nearest(
            _to_matrix(points, dimensions)
        )
        overflow_mask = distances > _BIGINT_UPPER_BOUND - 1
        nullable_distances = pa.array(
            np.where(overflow_mask, 0, distances).astype(np.int64), mask=overflow_mask
        )
        return pa.StructArray.from_arrays(
            [pa.array(nearest), nullable_distances], ["cluster", "distance"]
        )

    (temp_col,) = unused(df, "found")
    result_df = _quantize_vectors(df, vector, temp_col, dimensions, scale).withColumn(
        temp_col, find_nearest(temp_col)
    )
    return result_df.withColumns(
        {name: F.col(temp_col)[name] for name in ("cluster", "distance")}
    ).drop(temp_col)


def cluster_vectors(
    df: DataFrame,
    *,
    clusters: int = 16,
    rounds: int = 3,
    dimensions: int = 64,
    scale: int = 64,
    seed: int = 1,
    id: str = "vec_id",
    vector: str = "embedding",
) -> ClusteringResult:
    """Run k-means on vectors with exactly `dimensions` components, all non-null and finite. Other rows are dropped.

    Each component x is quantized to floor(`scale` * x), clamped to 64 bits. The initial centroids are the vectors with
    the lowest SHA-256 of `<seed>:<id>`; null ids sort last and ties are broken by vector components. Each iteration
    assigns every vector to the nearest centroid, breaking ties by lowest index, and updates each centroid to the floor
    of its cluster's mean. Empty clusters keep their centroid. Vectors are then assigned to the final centroids.

    Rows are not deduplicated. The number of clusters is capped at the number of vectors, so empty input produces no
    clusters. Distances and inertia that overflow 64 bits are returned as null, but comparisons remain exact. Input
    columns are preserved, except that existing `cluster` and `distance` columns are overwritten.
    """
    if min(clusters, dimensions) < 1 or clusters * dimensions > _MAX_COMPONENTS:
        raise ValueError(
            f"The centroids must have from 1 to {_MAX_COMPONENTS:,} components in all"
        )
    projected_df = df.select(
        column(id).cast("string").alias("id"), column(vector).alias("point")
    )
    with materialized(
        _quantize_vectors(projected_df, "point", "point", dimensions, scale)
    ) as points_df:
        centroids = _init_centroids(points_df, clusters, dimensions, seed)
        totals = (
            _compute_cluster_totals(points_df, centroids)
            if len(centroids)
            else np.zeros((0, dimensions + 2), object)
        )
        for _ in range(rounds):
            if np.array_equal(
                new_centroids := _update_centroids(totals, centroids), centroids
            ):
                break
            centroids, totals = new_centroids, _compute_cluster_totals(
                points_df, new_centroids
            )
    summary = [
        (cluster_id, centroids[cluster_id].tolist(), count, _as_bigint(inertia))
        for cluster_id, (count, inertia) in enumerate(totals[:, -2:])
    ]
    return ClusteringResult(
        assign_clusters(df, centroids, scale=scale, vector=vector),
        create_dataframe(df.sparkSession, _CLUSTERS_SCHEMA, summary),
        _as_bigint(sum(totals[:, -1])),
    )
