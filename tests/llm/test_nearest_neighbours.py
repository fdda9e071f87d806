"""Test k-means tree nearest neighbour search against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from crisper.llm import jobs, nearest_neighbours
from crisper.llm.kmeans_tree import KMeansTree
from tests.llm.support import write_input_folder
from tests.support import group_records

SCHEMA = "vec_id long, embedding array<float>, leaf string"


def make_clustered_vectors(rng, count):
    centroids = rng.normal(size=(30, 16))
    return centroids[rng.integers(30, size=count)] + 0.3 * rng.normal(size=(count, 16))


def test_traversal_visits_all_leaves_nearest_first():
    points = make_clustered_vectors(np.random.default_rng(11), 2000)
    tree = KMeansTree.fit(points, 40, 4)
    leaves = tree.leaves_of(points)
    visit_orders = [list(tree.best_bins(point)) for point in points[:100]]
    assert sorted(visit_orders[0]) == [
        node for node, children in enumerate(tree.children) if not children
    ]
    assert np.mean([order.index(leaf) for order, leaf in zip(visit_orders, leaves)]) < 2


def test_recall_scores_and_tie_breaking(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "VECTORS_PER_BLOCK", 100)
    rng = np.random.default_rng(12)
    points = np.vstack(
        [
            make_clustered_vectors(rng, 1500),
            rng.normal(size=(500, 16)),
            np.ones((1000, 16)),
        ]
    )
    points = points.astype(np.float32).astype(float)
    vectors = spark.createDataFrame(
        [(n, p, "x") for n, p in enumerate(points.tolist())], SCHEMA
    )
    neighbours = jobs.embedding_neighbours(
        spark, write_input_folder(vectors, tmp_path, "embeddings"), every=10
    )

    recalls = []
    for (query_id,), rows in group_records(
        neighbours.toArrow().to_pylist(), "query_id"
    ).items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        expected_ids = [
            n for n in np.argsort(distances, kind="stable")[:11] if n != query_id
        ][:10]
        rows.sort(key=lambda row: (row["score"], row["vec_id"]))
        actual_ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(
            range(1, 11)
        ) and query_id not in actual_ids
        assert [row["score"] for row in rows] == pytest.approx(
            distances[actual_ids], rel=1e-12
        )
        assert query_id < 2000 or actual_ids == expected_ids
        recalls.append(len(set(actual_ids) & set(expected_ids)) / 10)
    assert len(recalls) == 300 and np.mean(recalls) >= 0.93


def test_replicates_vectors_only_for_queries_in_same_leaf(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "VECTORS_PER_BLOCK", 10)
    indexed_vectors = spark.range(60).selectExpr("id vec_id", "int(id % 3) leaf")
    probes = spark.range(105).selectExpr("id vec_id", "if(id < 100, 0, 1) leaf")
    leaf_sizes = {0: 20, 1: 20, 2: 20}
    queries, candidates = nearest_neighbours._partition_into_cells(
        probes, indexed_vectors, leaf_sizes
    )
    assert Counter(row["leaf"] for row in candidates.collect()) == {0: 200, 1: 20}
    pairs = queries.join(candidates, list(nearest_neighbours.CELL_KEYS)).collect()
    assert len(pairs) == len({row[-2:] for row in pairs}) == 105 * 20


def test_excludes_invalid_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, math.inf],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(100 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]

    def search(input_rows, dir_name):
        vectors = spark.createDataFrame([(*row, "x") for row in input_rows], SCHEMA)
        data_dir = write_input_folder(vectors, tmp_path / dir_name, "embeddings")
        return sorted(map(tuple, jobs.embedding_neighbours(spark, data_dir).collect()))

    assert search(rows, "odd") == [(0, 1, 2, 1.0), (0, 2, 1, 5.0)]
    assert search(rows[:1], "one") == search([], "none") == []
