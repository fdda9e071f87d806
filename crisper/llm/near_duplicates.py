"""Near-duplicate detection using DartMinHash signatures, LSH banding and exact verification.

Exact duplicates are collapsed into one node. Nodes whose signatures match on a band share a bucket,
and each bucket is resolved without enumerating its pairs:

1. All members are compared with the bucket's most central member, which resolves most buckets.
2. If members still belong to different classes, those outside the largest class are compared with
   all the others. When there are many, an exact overlap bound first prunes the texts that only
   share a template.

Comparisons run in bounded-size tiles that return one edge per text, so a bucket of any size is
distributed across the cluster and every similar pair in it ends up connected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisper.llm.arrays import run_starts, expand_counts
from crisper.llm.components import EDGE_SCHEMA, connected_components, reduce_to_stars
from crisper.llm.corpus import (
    annotate,
    document_key,
    restore_columns,
    pack_extra_columns,
    stored,
    text_or_empty,
)
from crisper.llm.darts import (
    band_keys,
    dart_minhash,
    shingle_counts,
    shingle_occurrences,
)
from crisper.llm.overlap_bound import prune_by_overlap_bound
from crisper.llm.salting import (
    join_salted_aggregate,
    salted_join,
    collect_salts,
    with_salt,
)

# Target number of shingles on each side of a tile. Each text counts as at least `MIN_LOAD`.
TILE_SHINGLES = 250_000
MIN_LOAD = 250
# Maximum size ratio between a tile's sides; the smaller side is cheap to replicate to more tiles.
MAX_SIDE_RATIO = 64
SHINGLES_PER_PRODUCT = 2048
# Above this many unresolved texts in a group, counting overlap is cheaper than comparing them.
CROWD_TEXTS = 200


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Similarity is the weighted Jaccard index of the counts of lower-cased word shingles. With the
    default bands, a pair exactly at the threshold has a 1 in 20,000 chance of sharing no bucket.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 25
    band_size: int = 5


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `class_id`, `class_size` and `is_representative` to every row.

    A class is a connected component of exact and near duplicates. Its representative has the
    smallest `doc_id`, which is used as the class id. Null ids sort last, and ties are broken by a
    hash of the text.

    Null, empty and blank texts form one class. A text shorter than a shingle counts as one shingle.
    Duplicate rows are all returned with the same result. Other columns are preserved, except that
    those with the same name as an output column are overwritten.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    assignments = _assign_duplicate_classes(docs, similarity)
    output_cols = ("class_id", "class_size", "is_representative")
    return annotate(
        docs,
        assignments.distinct(),
        lambda row: {name: row[name] for name in output_cols},
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per duplicate class, its representative, with the input columns.

    Rows with the same id and text are deduplicated within each task before the shuffle, so heavily
    duplicated rows do not become hot keys. The remaining columns determine which row is kept.
    """
    representatives = _assign_duplicate_classes(docs, similarity).filter(
        "is_representative"
    )
    # A struct join key would be cast, preventing the join from reusing the window's shuffle.
    representatives = representatives.select(
        F.concat_ws(":", "doc_id", "checksum").alias("key")
    ).distinct()
    packed = pack_extra_columns(docs)
    window = Window.partitionBy("key").orderBy(
        F.to_json(F.struct(*packed.drop("text").columns))
    )
    keyed = packed.withColumn("key", F.concat_ws(":", *document_key()))
    deduplicated = keyed.withColumn("repeat", F.row_number().over(window)).filter(
        "repeat = 1"
    )
    # Use an inner join because Spark would push a semi join below the window.
    return restore_columns(deduplicated.join(representatives, "key"), docs)


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the duplicate class of every row, keyed by `document_key`."""
    sketches = stored(
        with_salt(_compute_sketches(docs, similarity), "doc_id"), "sketches"
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "checksum")
    nodes = sketches.groupBy("digest").agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("copies"),
        F.first("load").alias("load"),
        F.first("buckets").alias("buckets"),
        collect_salts(),
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "nodes")

    members = _bucket_members(nodes)
    texts = _fetch_node_texts(docs, nodes.join(members, "node", "left_semi"))
    leader_groups = members.select(
        F.col("leader").alias("group"),
        "node",
        "load",
        F.expr("node != leader").alias("asks"),
    )
    classes = connected_components(
        _links(_prepare_comparisons(leader_groups), texts, similarity)
    )
    unresolved = _prune_large_groups(
        _prepare_comparisons(_unresolved_comparisons(members, classes)),
        texts,
        similarity,
    )
    classes = connected_components(_links(unresolved, texts, similarity).union(classes))

    return join_salted_aggregate(
        sketches, _summarize_classes(nodes, classes), ["digest"]
    ).select(
        "doc_id",
        "checksum",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("first") == sort_key).alias("is_representative"),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each row's text `digest`, tile `load` and LSH `buckets`."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_hashes = similarity.bands * similarity.band_size
        for batch in batches:
            loads, buckets = [], []
            for text in batch["text"]:
                shingles, counts = shingle_counts(
                    text.as_py(), similarity.shingle_words
                )
                loads.append(max(counts.sum(), MIN_LOAD))
                buckets.append(
                    band_keys(
                        dart_minhash(shingles, counts, num_hashes), similarity.bands
                    )
                )
            with_load = batch.drop_columns("text").append_column(
                "load", pa.array(loads, pa.int64())
            )
            yield with_load.append_column(
                "buckets", pa.array(buckets, pa.list_(pa.int64()))
            )

    return docs.select(
        *document_key(), _digest(), text_or_empty().alias("text")
    ).mapInArrow(
        sketch_batches,
        "doc_id long, checksum long, digest binary, load long, buckets array<long>",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all buckets with multiple nodes, each with its bucket's `leader`.

    The leader is the member with the most collisions across all bands, and so the likeliest original.
    """
    bucketed = with_salt(
        nodes.select("node", "load", F.explode("buckets").alias("bucket")), "node"
    )
    collision_counts = bucketed.groupBy("bucket").agg(
        (F.count("*") - 1).alias("mates"), collect_salts()
    )
    members = join_salted_aggregate(
        bucketed, collision_counts.filter("mates > 0"), ["bucket"]
    )
    members = members.withColumn(
        "mates", F.sum("mates").over(Window.partitionBy("node"))
    )
    members = stored(members, "shared-buckets")
    leader = F.max_by("node", F.struct("mates", "node")).alias("leader")
    with_leader = join_salted_aggregate(
        members, members.groupBy("bucket").agg(leader, collect_salts()), ["bucket"]
    )
    return stored(with_leader.drop("mates"), "bucket-members")


def _fetch_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Fetch the `text` of each `node`, joining by id so that duplicate texts are not hot keys."""
    node_keys = nodes.select("node", F.struct("first.doc_id", "digest").alias("origin"))
    join_key = F.struct(document_key()[0], _digest()).alias("origin")
    joined = docs.select(join_key, text_or_empty().alias("text")).join(
        node_keys, "origin"
    )
    return stored(
        joined.dropDuplicates(["origin"]).select("node", "text"), "candidate-texts"
    )


def _unresolved_comparisons(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Build comparison groups for buckets that the leader comparison did not resolve."""
    non_leaders = members.filter("node != leader").join(classes, "node", "left")
    non_leaders = stored(
        non_leaders.withColumn("component", F.coalesce("component", "node")),
        "followers",
    )
    unresolved_buckets = (
        non_leaders.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("count", "component")).alias("largest"),
            F.count("*").alias("classes"),
        )
        .filter("classes > 1")
    )
    is_outside_largest = F.col("component") != F.col("largest")

    def make_assignment(group_col: str, is_query: Column) -> Column:
        return F.struct(F.col(group_col).alias("group"), is_query.alias("asks"))

    # Nodes outside the largest class are compared with it once, however many buckets they share.
    assignments = F.array(
        make_assignment("largest", is_outside_largest),
        make_assignment("bucket", F.lit(True)),
        make_assignment("bucket", F.lit(False)),
    )
    active_assignments = F.slice(
        assignments,
        1,
        F.when(is_outside_largest & (F.col("classes") > 2), 3).otherwise(1),
    )
    unresolved_members = salted_join(non_leaders, unresolved_buckets, ["bucket"])
    return unresolved_members.select(
        "node", "component", "load", F.inline(active_assignments)
    )


def _prepare_comparisons(groups: DataFrame) -> DataFrame:
    """Deduplicate nodes per `group` and side, then salt and materialise the result."""
    return stored(with_salt(groups.distinct(), "node"), "comparisons")


def _side_loads(groups: DataFrame) -> DataFrame:
    """Aggregate the load on each side of a group, dropping groups with only one side.

    `askers` is the number of query nodes; `asking` and `asked` are the query and candidate loads.
    """
    is_query = F.col("asks")
    load = F.least("load", F.lit(TILE_SHINGLES))
    loads = groups.groupBy("group").agg(
        F.count_if(is_query).alias("askers"),
        F.sum(F.when(is_query, load)).alias("asking"),
        F.sum(F.when(~is_query, load)).alias("asked"),
        collect_salts(),
    )
    return loads.dropna()


def _prune_large_groups(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out members of large groups that cannot produce a new edge."""
    large_groups = _side_loads(groups).filter(F.col("askers") > CROWD_TEXTS)
    if large_groups.isEmpty():
        return groups
    large_group_members = join_salted_aggregate(
        groups, large_groups, ["group"], "left_semi"
    )
    candidates = prune_by_overlap_bound(
        large_group_members, texts, similarity.shingle_words, similarity.threshold
    )
    other_members = join_salted_aggregate(groups, large_groups, ["group"], "left_anti")
    return stored(other_members.unionByName(candidates), "comparisons")


def _links(
    groups: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare the query nodes (`asks`) in each `group` with the rest and return similarity edges."""

    def count_blocks(load_col: str, other_load_col: str) -> Column:
        return F.ceil(
            F.col(load_col)
            / F.least(F.lit(TILE_SHINGLES), MAX_SIDE_RATIO * F.col(other_load_col))
        )

    def assign_blocks(count_col: str, is_partitioned: Column) -> Column:
        hashed_block = F.array(F.pmod(F.hash("node"), F.col(count_col)))
        return F.explode(
            F.when(is_partitioned, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    is_query = F.col("asks")
    grids = _side_loads(groups).withColumns(
        {
            "rows": count_blocks("asking", "asked"),
            "columns": count_blocks("asked", "asking"),
        }
    )
    tiles = (
        join_salted_aggregate(groups, grids, ["group"])
        .withColumn("row", assign_blocks("rows", is_query))
        .withColumn("column", assign_blocks("columns", ~is_query))
        .select("group", "row", "column", "node", "asks")
    )
    grouped_tiles = tiles.join(texts, "node").groupBy("group", "row", "column")
    return grouped_tiles.applyInArrow(
        lambda tile: _link_tile(tile, similarity), EDGE_SCHEMA
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compute exact similarities between a tile's sides and reduce matches to one edge per text."""
    nodes, first_rows, inverse = np.unique(
        tile["node"].to_numpy(), return_index=True, return_inverse=True
    )
    is_query = tile["asks"].to_numpy()
    left = inverse[is_query]
    right = inverse[~is_query]
    shingle_sets = [
        shingle_occurrences(tile["text"][row].as_py(), similarity.shingle_words)
        for row in first_rows.tolist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _intersection_sizes(shingle_sets, left, right)
    is_similar = (
        intersections / (sizes[left, None] + sizes[right] - intersections)
        >= similarity.threshold
    )
    left_idx, right_idx = np.nonzero(is_similar)
    return reduce_to_stars(nodes[left[left_idx]], nodes[right[right_idx]])


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes between different sets using incidence matrix products."""
    elements = np.concatenate(sets)
    order = np.argsort(elements)
    set_indices = np.repeat(np.arange(len(sets)), [len(values) for values in sets])[
        order
    ]
    starts = run_starts(elements[order])
    counts = np.diff(starts, append=len(order))
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    intersections = np.zeros((len(left), len(right)))
    for chunk_start in range(0, len(starts), SHINGLES_PER_PRODUCT):
        chunk = slice(chunk_start, chunk_start + SHINGLES_PER_PRODUCT)
        element_idx, offsets = expand_counts(counts[chunk])
        incidence = np.zeros((len(sets), element_idx[-1] + 1), np.float32)
        incidence[set_indices[starts[chunk][element_idx] + offsets], element_idx] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections


def _summarize_classes(nodes: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each digest with the `first` document and the `class_size` of its class."""
    salted_classes = with_salt(classes, "node")
    class_stats = (
        salted_classes.join(nodes.select("node", "first", "copies"), "node")
        .groupBy("component")
        .agg(
            F.min("first").alias("class_first"),
            F.sum("copies").alias("class_size"),
            collect_salts(),
        )
    )
    return nodes.join(
        join_salted_aggregate(salted_classes, class_stats, ["component"]),
        "node",
        "left",
    ).select(
        "digest",
        F.coalesce("class_first", "first").alias("first"),
        F.coalesce("class_size", "copies").alias("class_size"),
        "salts",
    )
