"""Connected components by random contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.llm.corpus import stored
from crisper.llm.salting import salted_join, with_salt

EDGE_SCHEMA = "node long, other long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, the id of one member node.

    In each iteration, every task applies `reduce_to_stars` to at most `edges_per_task` edges at a
    time, then each node is contracted into the minimum of itself and its neighbours. This repeats
    until no edges remain. Iterations alternate between node id order, which collapses a star in one
    step, and a new random order, which shrinks any graph by a constant factor. Self-loops are ignored.
    """
    edges_df = _reduce_edges(edges_df, edges_per_task)
    contractions = []
    while not edges_df.isEmpty():
        contractions.append(
            targets_df := stored(
                _contraction_targets(edges_df, step=len(contractions)), "moves"
            )
        )
        for endpoint in ("node", "other"):
            salted_df = with_salt(edges_df, "node", "other")
            joined_df = salted_join(
                salted_df, targets_df.toDF(endpoint, "target"), [endpoint]
            )
            edges_df = stored(
                joined_df.withColumn(endpoint, F.col("target")).select("node", "other"),
                "links",
            )
        edges_df = _reduce_edges(edges_df, edges_per_task)

    labels_df = (contractions.pop() if contractions else edges_df).toDF(
        "node", "component"
    )
    for targets_df in reversed(contractions):
        target_labels_df = stored(labels_df, "components").toDF("target", "component")
        propagated_df = salted_join(
            with_salt(targets_df, "node"), target_labels_df, ["target"], "left"
        )
        labels_df = propagated_df.select(
            "node", F.coalesce("component", "target").alias("component")
        )
    return stored(labels_df, "components")


def reduce_to_stars(left, right) -> pa.Table:
    """Reduce an in-memory edge list to one edge from each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    return pa.table({"node": nodes, "other": nodes[parents]})


def _reduce_edges(edges_df: DataFrame, edges_per_task: int) -> DataFrame:
    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            buffer = np.hstack(
                [buffer, [column.to_numpy() for column in batch.columns]]
            )
            while buffer.shape[1] > edges_per_task:
                yield from reduce_to_stars(*buffer[:, :edges_per_task]).to_batches()
                buffer = buffer[:, edges_per_task:]
        yield from reduce_to_stars(*buffer).to_batches()

    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    distinct_df = edges_df.filter("node != other").select(*endpoints).distinct()
    return stored(
        distinct_df.mapInArrow(reduce_partition, EDGE_SCHEMA).filter("node != other"),
        "links",
    )


def _contraction_targets(edges_df: DataFrame, step: int) -> DataFrame:
    endpoints = F.explode(F.array("node", "other"))
    candidates_df = edges_df.withColumn("start", endpoints).withColumn(
        "choice", endpoints
    )
    min_candidate = F.min_by(
        "choice", F.xxhash64(F.lit(step), "choice") if step % 2 else "choice"
    )
    return candidates_df.groupBy(F.col("start").alias("node")).agg(
        min_candidate.alias("target")
    )
