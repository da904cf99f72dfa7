"""Test vantage-point tree search and k-means clustering against a brute-force reference."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CONFLICTING_COLUMNS, records
from tests.support import to_multiset
from tillhouse.llm import vantage_tree
from tillhouse.llm.centroids import cluster_vectors
from tillhouse.llm.queries import embedding_clusters, read_table
from tillhouse.llm.vantage_tree import VantageTree
from tillhouse.operators.frames import create_dataframe

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def find_nearest_centroid(
    vector: list[int], centroids: list[list[int]]
) -> tuple[int, int]:
    return min(
        (sum((a - b) ** 2 for a, b in zip(vector, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_clusters(rows: list[tuple]) -> list[tuple]:
    """Compute the expected output of `embedding_clusters` in pure Python."""
    complete_rows = [
        row for row in rows if len(row[1] or ()) == 64 and None not in row[1]
    ]
    valid_rows = [row for row in complete_rows if all(map(math.isfinite, row[1]))]
    points = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    centroids = [
        point
        for _, point in sorted(points, key=lambda row: (sha256(f"1:{row[0]}"), row[1]))[
            :16
        ]
    ]
    for _ in range(3):
        labels = [find_nearest_centroid(point, centroids)[1] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [find_nearest_centroid(point, centroids) for _, point in points]
    inertias = [
        sum(distance for distance, label in assignments if label == cluster_id)
        for cluster_id in range(16)
    ]
    return [
        (
            vec_id,
            cluster_id,
            distance,
            inertias[cluster_id],
            sum(inertias),
            sha256(",".join(map(str, centroids[cluster_id]))),
        )
        for (vec_id, _), (distance, cluster_id) in zip(points, assignments)
    ]


@pytest.mark.parametrize("reach", [1, 3, 1000, 2**62])
@pytest.mark.parametrize(
    ("count", "dimensions"), [(1, 3), (5, 1), (16, 64), (60, 2), (200, 4)]
)
def test_search_finds_nearest_point_and_breaks_ties_by_lowest_index(
    count, dimensions, reach
):
    rng = np.random.default_rng(count)
    points, vectors = (
        rng.integers(-reach, reach + 1, (num_rows, dimensions))
        for num_rows in (count, 150)
    )
    indices, distances = VantageTree.build(points).nearest(vectors)
    assert list(zip(distances, indices)) == [
        find_nearest_centroid(vector, points.tolist()) for vector in vectors.tolist()
    ]


def test_search_prunes_most_points(monkeypatch):
    rng = np.random.default_rng(0)
    original_squared = vantage_tree._squared
    comparison_counts = []
    tree = VantageTree.build(rng.integers(0, 10_000, (2000, 3)))

    def squared_spy(left, right):
        comparison_counts.append((distances := original_squared(left, right)).size)
        return distances

    monkeypatch.setattr(vantage_tree, "_squared", squared_spy)
    tree.nearest(rng.integers(0, 10_000, (500, 3)))
    assert sum(comparison_counts) < 500 * 2000 / 20


@pytest.mark.parametrize("count", [0, 3, 300])
def test_clusters_match_reference_with_invalid_vectors_ties_and_duplicates(
    spark, tmp_path, count
):
    rng = random.Random(count)
    rows = [
        (n - 20, [rng.choice([-1 / 64, 0, 0.01]) * (n % 3 > 0) for _ in range(64)])
        for n in range(count)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 63,
        [0.0] * 65,
        *[[0.0] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)],
    ]
    rows += [*rows[:2], *enumerate(invalid_vectors, start=1000)]
    create_dataframe(spark, VECTORS_SCHEMA, rows).repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert to_multiset(embedding_clusters(spark, str(tmp_path))) == to_multiset(
        compute_expected_clusters(rows)
    )


def test_clusters_match_reference_on_sample_data(spark, sample):
    rows = (
        read_table(spark, sample, "embeddings").select("vec_id", "embedding").collect()
    )
    result_df = embedding_clusters(spark, sample)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert to_multiset(result_df) == to_multiset(compute_expected_clusters(rows))


def test_clustering_handles_null_ids_overflow_and_extra_columns(spark):
    df = create_dataframe(
        spark, VECTORS_SCHEMA, [(None, [0.0]), (1, [3e38]), (None, [1.0])]
    )
    df = df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "point", "cluster"], F.lit("mine"))
    )
    result = cluster_vectors(df, clusters=2, dimensions=1)
    assert to_multiset(
        result.vectors.select("vec_id", "cluster", "distance")
    ) == to_multiset([(1, 0, 0), *[(None, 1, 32**2)] * 2])
    assert {
        row[name]
        for row in records(result.vectors)
        for name in (*CONFLICTING_COLUMNS, "point")
    } == {"mine"}
    assert [row.centroid for row in result.clusters.collect()] == [
        [2**63 - 1],
        [32],
    ] and result.inertia == 2 * 32**2

    single_cluster = cluster_vectors(df, clusters=1, dimensions=1)
    assert single_cluster.inertia is None and {
        row.distance for row in single_cluster.vectors.collect()
    } == {None}
