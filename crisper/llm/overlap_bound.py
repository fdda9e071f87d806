"""Prune near-duplicate candidates in linear time, with no false negatives.

Pages generated from one template hash to the same buckets even when no two are near-duplicates.
They differ in their exclusive shingles: those that appear in no other connected component. Texts in
different components cannot share an exclusive shingle, so their similarity is at most

    (size(a) - exclusive(a)) / (size(a) + exclusive(b)).

A text can be pruned if this bound is below the threshold even for the candidate with the fewest
exclusive shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crisper.llm.arrays import batch_slices, run_starts, expand_counts
from crisper.llm.corpus import WORD_PATTERN, stored
from crisper.llm.darts import shingle_occurrences
from crisper.llm.parcels import (
    SHUFFLE_MESSAGE_SCHEMA,
    pack,
    to_structured_array,
    unpack,
)
from crisper.llm.salting import join_salted_aggregate, collect_salts

POSTING_DTYPE = np.dtype([("shingle", "u8"), ("component", "i8"), ("node", "i8")])
SHINGLES_PER_SHARD = 1 << 20
# To avoid hot keys, a shingle with more postings than this in one batch is treated as shared
# across components. This can only loosen the bound.
MAX_POSTINGS_PER_SHINGLE = 16
MANY_CLASSES = -1


def prune_by_overlap_bound(
    groups: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Keep the rows of `groups` that may match an opposite-side text from another component.

    `groups` contains salted rows with `group`, `asks` (the comparison side), `node` and `component`
    (the node's current connected component). `texts` maps each `node` to its `text`.
    """
    members = groups.select("node", "component").distinct().join(texts, "node")
    with_counts = stored(
        groups.join(_exclusive_shingle_counts(members, shingle_words), "node"), "crowds"
    )
    is_query = F.col("asks")
    exclusive_count = F.col("private")
    group_minima = with_counts.groupBy("group").agg(
        F.min(F.when(is_query, exclusive_count)).alias("least_asking"),
        F.min(F.when(~is_query, exclusive_count)).alias("least_asked"),
        collect_salts(),
    )
    opposite_min = F.when(is_query, F.col("least_asked")).otherwise(
        F.col("least_asking")
    )
    upper_bound = (F.col("size") - exclusive_count) / (F.col("size") + opposite_min)
    return (
        join_salted_aggregate(with_counts, group_minima, ["group"])
        .filter(upper_bound >= threshold)
        .select(*groups.columns)
    )


def _exclusive_shingle_counts(members: DataFrame, shingle_words: int) -> DataFrame:
    """Count each node's total shingles (`size`) and known exclusive shingles (`private`)."""
    size = F.greatest(
        F.regexp_count("text", F.lit(WORD_PATTERN)) - shingle_words + 1, F.lit(1)
    )
    members = stored(members.withColumn("size", size), "crowd-texts")
    num_shards = (members.agg(F.sum("size")).first()[0] or 0) // SHINGLES_PER_SHARD + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in batch_slices(
                batch["size"].to_numpy(), SHINGLES_PER_SHARD
            ):
                postings = _build_postings(batch[batch_slice], shingle_words)
                yield from pack(
                    postings, postings["shingle"] % np.uint64(num_shards), 0
                ).to_batches()

    messages_by_shard = members.mapInArrow(
        emit_postings, SHUFFLE_MESSAGE_SCHEMA
    ).groupBy("receiver")
    shard_counts = messages_by_shard.applyInArrow(
        _count_exclusive_in_shard, "node long, private long"
    )
    totals = shard_counts.groupBy("node").agg(F.sum("private").alias("private"))
    return (
        members.select("node", "size")
        .join(totals, "node", "left")
        .fillna({"private": 0})
    )


def _build_postings(texts: pa.RecordBatch, shingle_words: int) -> np.ndarray:
    """Build one posting per shingle per text, collapsing each frequent shingle to one posting."""
    shingle_sets = [
        shingle_occurrences(text.as_py(), shingle_words) for text in texts["text"]
    ]
    row_idx = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    postings = to_structured_array(
        POSTING_DTYPE,
        shingle=np.concatenate(shingle_sets),
        component=texts["component"].to_numpy()[row_idx],
        node=texts["node"].to_numpy()[row_idx],
    )
    postings = postings[np.argsort(postings["shingle"])]
    posting_counts = np.diff(run_starts(postings["shingle"]), append=len(postings))
    shingle_idx, offsets = expand_counts(posting_counts)
    is_frequent = posting_counts[shingle_idx] > MAX_POSTINGS_PER_SHINGLE
    postings["component"][is_frequent] = MANY_CLASSES
    return postings[~is_frequent | (offsets == 0)]


def _count_exclusive_in_shard(parcels: pa.Table) -> pa.Table:
    """Count, per node, the shingles in one shard that are exclusive to the node's component."""
    postings, _ = unpack(parcels, POSTING_DTYPE)
    postings = postings[np.lexsort((postings["component"], postings["shingle"]))]
    starts = run_starts(postings["shingle"])
    components = postings["component"]
    counts = np.diff(starts, append=len(postings))
    is_single_component = np.repeat(
        components[starts] == components[starts + counts - 1], counts
    )
    nodes = postings["node"][is_single_component & (components != MANY_CLASSES)]
    return pa.table(list(np.unique(nodes, return_counts=True)), ["node", "private"])
