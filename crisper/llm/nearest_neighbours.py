"""Approximate nearest neighbour search by Euclidean distance, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A brute-force search
on a sample of the queries determines how many leaves to probe to reach the target recall. All
queries are then routed to their leaves. Large leaves and large query sets are partitioned into
blocks, so each task compares a bounded number of vectors and queries.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisper.llm.arrays import run_starts, expand_counts
from crisper.llm.corpus import bounded_sample, stored
from crisper.llm.kmeans_tree import KMeansTree, squared_distances

log = logging.getLogger(__name__)

NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double, leaf int"
# A cell is one unit of work: a block of a leaf's vectors and a block of the queries that probe it.
CELL_KEYS = ("leaf", "block", "query_block")
VECTORS_PER_BLOCK = 8192
DISTANCE_BATCH_SIZE = 1 << 20
PAIR_BATCH_SIZE = 1 << 14


@dataclass(frozen=True)
class TreeSearchConfig:
    """Parameters for fitting and searching the k-means tree.

    The tree is fitted on at most `sample_rows` vectors, and the number of probes is calibrated on
    at most `calibration_queries` queries. These limits also bound all collected or broadcast data.
    """

    recall: float = 0.95
    branching: int = 16
    sample_rows: int = 50_000
    calibration_queries: int = 256


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    search: TreeSearchConfig = TreeSearchConfig(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the distance
    in double precision, ties are broken by the smaller id, and a query never matches its own id. A
    query returns fewer than `k` rows only if there are fewer than `k` candidates.

    Rows are dropped if their id is null, or their vector is null, is all zeros, has non-finite
    values or differs from the most common dimension. For duplicate ids, the lexicographically
    smallest vector is used. The result is empty if there are no valid queries or candidates.
    """
    spark = vectors.sparkSession
    vectors = stored(_clean_vectors(vectors), "vectors")
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    dim, num_vectors = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
    has_valid_dim = F.size("embedding") == dim
    vectors = vectors.filter(has_valid_dim)
    queries = stored(_clean_vectors(queries).filter(has_valid_dim), "queries")
    if queries.isEmpty():
        return _top_k_per_query(spark.createDataFrame([], NEIGHBOUR_SCHEMA), k).drop(
            "leaf"
        )

    sample = _embedding_matrix(
        bounded_sample(vectors, F.xxhash64("vec_id"), search.sample_rows).toArrow()
    )
    leaf_size = max(math.ceil(len(sample) / math.sqrt(num_vectors)), 8)
    # Broadcast only the fields, since unpickling the class would require this package on executors.
    tree = spark.sparkContext.broadcast(
        vars(KMeansTree.fit(sample, leaf_size, search.branching))
    )
    indexed_vectors = stored(_assign_leaves(vectors, tree), "leaves")

    query_sample = bounded_sample(
        queries, F.xxhash64("vec_id"), search.calibration_queries
    ).toArrow()
    num_probes = _calibrate(
        indexed_vectors, query_sample, KMeansTree(**tree.value), k, search.recall
    )
    return _top_k_per_query(
        _search(indexed_vectors, queries, tree, num_probes, k), k
    ).drop("leaf")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return (
        typed.filter(is_valid)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)


def _assign_leaves(vectors: DataFrame, tree: Broadcast) -> DataFrame:
    def add_leaf_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = KMeansTree(**tree.value).leaves_of(_embedding_matrix(batch))
            yield batch.append_column("leaf", pa.array(leaves))

    return vectors.mapInArrow(
        add_leaf_column, "vec_id long, embedding array<double>, leaf int"
    )


def _calibrate(
    indexed_vectors: DataFrame,
    query_sample: pa.Table,
    tree: KMeansTree,
    k: int,
    target_recall: float,
) -> int:
    """Return the fewest leaf probes at which sample recall is two standard errors above the target."""
    broadcast_queries = indexed_vectors.sparkSession.sparkContext.broadcast(
        query_sample
    )

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _nearest_in_block(broadcast_queries.value, batch, k).to_batches()

    ground_truth = _top_k_per_query(
        indexed_vectors.mapInArrow(brute_force_search, NEIGHBOUR_SCHEMA), k
    )
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    probe_ranks = []
    for query_id, query in zip(
        query_sample["vec_id"].to_pylist(), _embedding_matrix(query_sample)
    ):
        if query_id in true_leaves:
            rank_by_leaf = {
                leaf: rank for rank, leaf in enumerate(tree.best_bins(query), 1)
            }
            probe_ranks.append(
                np.array([rank_by_leaf[leaf] for leaf in true_leaves[query_id]])
            )
    for num_probes in sorted(
        {rank for ranks in probe_ranks for rank in ranks.tolist()}
    ):
        recalls = np.array([(ranks <= num_probes).mean() for ranks in probe_ranks])
        if recalls.mean() - 2 * recalls.std() / math.sqrt(len(recalls)) >= min(
            target_recall, 1
        ):
            log.info("%d leaf visits give a recall of %.3f", num_probes, recalls.mean())
            return num_probes
    return 1


def _search(
    indexed_vectors: DataFrame,
    queries: DataFrame,
    tree: Broadcast,
    num_probes: int,
    k: int,
) -> DataFrame:
    """Find each query's `k` nearest neighbours in every block of the leaves it probes."""
    leaf_sizes = dict(indexed_vectors.groupBy("leaf").count().collect())

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_tree = KMeansTree(**tree.value)
        for batch in batches:
            routes = [
                _leaves_to_visit(local_tree, query, leaf_sizes, num_probes, k)
                for query in _embedding_matrix(batch)
            ]
            yield batch.append_column("leaves", pa.array(routes, pa.list_(pa.int32())))

    routes = queries.mapInArrow(
        route_queries, "vec_id long, embedding array<double>, leaves array<int>"
    )
    routed_queries = (
        stored(routes, "routes").withColumn("leaf", F.explode("leaves")).drop("leaves")
    )
    cell_queries, cell_vectors = _partition_into_cells(
        routed_queries, indexed_vectors, leaf_sizes
    )
    cells = cell_queries.groupBy(*CELL_KEYS).cogroup(cell_vectors.groupBy(*CELL_KEYS))
    return cells.applyInArrow(
        lambda query_block, block: _nearest_in_block(query_block, block, k),
        NEIGHBOUR_SCHEMA,
    )


def _partition_into_cells(
    routed_queries: DataFrame, indexed_vectors: DataFrame, leaf_sizes: dict[int, int]
) -> tuple[DataFrame, DataFrame]:
    """Replicate rows so that each query-vector pair in a leaf shares exactly one cell (`CELL_KEYS`).

    Each leaf has its own grid, so a vector's replication factor depends on the number of queries
    routed to its leaf rather than the total. Vectors in leaves with no queries are dropped.
    """
    block_size = min(2 * sum(leaf_sizes.values()) / len(leaf_sizes), VECTORS_PER_BLOCK)
    grids = [
        (
            leaf,
            math.ceil(leaf_sizes[leaf] / block_size),
            math.ceil(num_queries / VECTORS_PER_BLOCK),
        )
        for leaf, num_queries in routed_queries.groupBy("leaf").count().collect()
        if leaf in leaf_sizes
    ]
    # Safe to broadcast: one row per leaf, and the leaf count is bounded by the sample size.
    layout = pa.table(
        list(np.array(grids, np.int32).T), ["leaf", "blocks", "query_blocks"]
    )
    layout = F.broadcast(indexed_vectors.sparkSession.createDataFrame(layout))

    def assign_cells(
        rows: DataFrame, partition_col: str, replication_col: str
    ) -> DataFrame:
        return rows.join(layout, "leaf").select(
            *rows.columns,
            F.pmod(F.hash(F.lit("block"), "vec_id"), f"{partition_col}s").alias(
                partition_col
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{replication_col}s") - 1)).alias(
                replication_col
            ),
        )

    return assign_cells(routed_queries, "query_block", "block"), assign_cells(
        indexed_vectors, "block", "query_block"
    )


def _leaves_to_visit(
    tree: KMeansTree,
    query: np.ndarray,
    leaf_sizes: dict[int, int],
    num_probes: int,
    k: int,
) -> list[int]:
    """Return the first `num_probes` leaves, plus more if they hold too few vectors for `k` results."""
    leaves, num_candidates = [], 0
    for leaf in tree.best_bins(query):
        leaves.append(leaf)
        num_candidates += leaf_sizes.get(leaf, 0)
        if len(leaves) >= num_probes and num_candidates > k:
            break
    return leaves


def _nearest_in_block(
    queries: pa.Table, block: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Find each query's exact `k` nearest neighbours within one block of vectors."""
    query_ids = queries["vec_id"].to_numpy()
    ids = block["vec_id"].to_numpy()
    results = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    if len(query_ids) and len(ids):
        query_vectors = _embedding_matrix(queries)
        vectors = _embedding_matrix(block)
        chunk_size = max(DISTANCE_BATCH_SIZE // len(ids), 1)
        for chunk_start in range(0, len(query_vectors), chunk_size):
            chunk = slice(chunk_start, chunk_start + chunk_size)
            query_idx, vector_idx, scores = _exact_knn(
                query_vectors[chunk], query_ids[chunk], vectors, ids, k
            )
            results.append((query_idx + chunk_start, vector_idx, scores))
    query_idx, vector_idx, scores = map(np.concatenate, zip(*results))
    leaves = block["leaf"].to_numpy()[vector_idx]
    names = ["query_id", "vec_id", "score", "leaf"]
    return pa.table([query_ids[query_idx], ids[vector_idx], scores, leaves], names)


def _exact_knn(
    queries: np.ndarray,
    query_ids: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select candidates by matrix product, allowing for rounding, then rerank by exact distance."""
    is_not_self = query_ids[:, None] != ids
    approx_distances = np.where(
        is_not_self, squared_distances(queries, vectors), np.inf
    )
    kth = min(k, len(ids)) - 1
    tolerance = 1e-10 * (
        np.square(queries).sum(axis=1) + np.square(vectors).sum(axis=1).max()
    )
    cutoff = np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance
    query_idx, vector_idx = np.nonzero(
        is_not_self & ~(approx_distances > cutoff[:, None])
    )
    scores = np.empty(len(vector_idx))
    for chunk_start in range(0, len(vector_idx), PAIR_BATCH_SIZE):
        chunk = slice(chunk_start, chunk_start + PAIR_BATCH_SIZE)
        scores[chunk] = np.sqrt(
            np.square(queries[query_idx[chunk]] - vectors[vector_idx[chunk]]).sum(
                axis=1
            )
        )
    order = np.lexsort((ids[vector_idx], scores, query_idx))
    _, rank = expand_counts(np.diff(run_starts(query_idx), append=len(query_idx)))
    top_k = order[rank < k]
    return query_idx[top_k], vector_idx[top_k], scores[top_k]


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows per query. Spark also applies the limit before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    )
    return ranked.filter(F.col("rank") <= k)
