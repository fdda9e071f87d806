"""Distributed exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, and most of it would be wasted on
text that occurs only once. The corpus is instead split into short overlapping fragments so that
equal strings fall in fragments with the same anchor (see `repeat_search`). Four shuffles follow:

1. Document blocks count their anchors, at a cost of a few bytes per fragment.
2. Shards report which anchors occur more than once.
3. Blocks send only the fragments with those anchors, deduplicated per block.
4. Shards build suffix arrays of the fragments, find maximal repeats, and return every occurrence.

Hashes are used only to partition fragments; all matching is done on the bytes. The full texts are
shuffled once, and every step is deterministic, so Spark can recompute any lost partition.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crisper.llm.corpus import stored, text_or_empty
from crisper.llm.parcels import SHUFFLE_MESSAGE_SCHEMA
from crisper.llm.repeat_search import NO_ID, Block, RepeatSearch
from crisper.llm.salting import join_salted_aggregate, collect_salts, with_salt
from crisper.session import get_shuffle_partitions

BLOCK_BYTES = 8 << 20
# An anchor is a hot key if its fragment count exceeds the average block size divided by this value.
BYTES_PER_HOT_FRAGMENT = 100
# Texts with the same prefix are likely duplicates, so they are co-located in parts of a block.
PREFIX_BYTES = 64
PARTS_PER_BLOCK = 8
# Size limit for the broadcast table of prefixes that span multiple parts.
MAX_COMMON_PREFIXES = 1_000_000


def remove_repeats(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove `text` substrings of at least `min_bytes` that occur in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal `removed` ranges (`start` and exclusive `end`) and the
    `kept` bytes. Sizes and offsets are in UTF-8 bytes, and a range may split a character. Matches
    never span documents and are computed on the original input, not on the remaining text.

    Null text is treated as empty, and null ids sort last. Rows with the same id are all returned
    and are not deduplicated against each other. Other columns are ignored. Texts are never
    truncated, and empty input returns an empty DataFrame.
    """
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return _search(docs, min_bytes, _remove_block_repeats, schema)


def find_repeat_groups(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Find every occurrence of repeats of at least `min_bytes`, within or across documents.

    Each row describes an occurrence (`doc_id`, `start`) and its group: the `length`, the number of
    `occurrences`, and the earliest occurrence (`first_doc`, `first_start`). Segments from adjacent
    fragments are merged when they have the same occurrences. A repeat is therefore reported in
    full unless it contains a more frequent repeat of at least `min_bytes`, which may split it into
    overlapping groups.

    Nulls and other columns are handled as in `remove_repeats`; ids should be unique.
    """
    schema = "doc_id long, start long, length long, first_doc long, first_start long, count long"
    segments = _search(docs, min_bytes, _list_block_repeats, schema)
    segments = segments.withColumn("shift", F.col("start") - F.col("first_start"))
    segments = stored(with_salt(segments, "doc_id", "start"), "repeat-pieces")

    segment_keys = ["first_doc", "first_start", "length", "count"]
    layout_hash = F.sum(F.xxhash64("doc_id", "shift").cast("decimal(38)")).alias(
        "layout"
    )
    with_layout = join_salted_aggregate(
        segments,
        segments.groupBy(*segment_keys).agg(layout_hash, collect_salts()),
        segment_keys,
    )
    merge_keys = ["doc_id", "first_doc", "shift", "count", "layout"]
    window = Window.partitionBy(*merge_keys).orderBy("start", "length")
    end = F.col("start") + F.col("length")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        with_layout.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("repeat", F.count_if("opens").over(window))
        .groupBy(*merge_keys, "repeat")
        .agg(
            F.min("start").alias("start"), (F.max(end) - F.min("start")).alias("length")
        )
        .select(
            F.nullif("first_doc", F.lit(NO_ID)).alias("first_doc"),
            (F.col("start") - F.col("shift")).alias("first_start"),
            "length",
            F.col("count").alias("occurrences"),
            "doc_id",
            "start",
        )
    )


def _search(
    docs: DataFrame, min_bytes: int, finalize: Callable, schema: str
) -> DataFrame:
    """Run the search, then call `finalize` on each block and its occurrences to build the result."""
    if not 1 <= min_bytes <= 1000:
        raise ValueError("min_bytes must be from 1 to 1000")
    texts = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )
    blocks, num_blocks, total_bytes = _assign_blocks(texts)
    search = RepeatSearch(
        min_bytes,
        num_blocks,
        max(total_bytes // num_blocks // BYTES_PER_HOT_FRAGMENT, 16),
    )

    # Wrap methods in lambdas: Spark counts parameters, including `self`, to decide whether to pass the key.
    def apply_per_shard(messages: DataFrame, func: Callable) -> DataFrame:
        return messages.groupBy("receiver").applyInArrow(
            lambda received: func(received), SHUFFLE_MESSAGE_SCHEMA
        )

    def apply_per_block(
        messages: DataFrame, func: Callable, output_schema: str
    ) -> DataFrame:
        cogrouped = blocks.groupBy("block").cogroup(messages.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda rows, received: func(rows, received), output_schema
        )

    anchor_counts = blocks.groupBy("block").applyInArrow(
        lambda rows: search.count_anchors(rows), SHUFFLE_MESSAGE_SCHEMA
    )
    shared_anchors = apply_per_shard(anchor_counts, search.find_shared_anchors)
    repeats = apply_per_shard(
        apply_per_block(shared_anchors, search.send_fragments, SHUFFLE_MESSAGE_SCHEMA),
        search.find_repeats,
    )
    return apply_per_block(
        repeats,
        lambda rows, received: finalize(Block(rows), search.occurrences(received)),
        schema,
    )


def _assign_blocks(texts: DataFrame) -> tuple[DataFrame, int, int]:
    """Return the texts with a `block` column, the number of blocks, and their total size in bytes.

    Texts are partitioned by prefix because duplicates in the same block send shared fragments only
    once. Frequent prefixes are split into parts to limit skew. The partitioning affects only how
    work is distributed, not the result.
    """
    prefix_hash = F.xxhash64(F.substring("data", 1, PREFIX_BYTES))
    prefix_sizes = texts.groupBy(prefix_hash.alias("opening")).agg(
        F.sum(F.length("data") + 8).alias("size")
    )
    prefix_sizes = stored(prefix_sizes, "openings")
    total_bytes = prefix_sizes.agg(F.sum("size")).first()[0] or 0
    num_blocks = max(
        math.ceil(total_bytes / BLOCK_BYTES), get_shuffle_partitions(texts.sparkSession)
    )
    num_parts = F.ceil(
        F.col("size") / max(total_bytes / num_blocks / PARTS_PER_BLOCK, 1)
    ).alias("parts")
    common_prefixes = prefix_sizes.select("opening", num_parts).filter("parts > 1")

    partition_hash = F.xxhash64("doc_id", "data")
    if common_prefixes.count() <= MAX_COMMON_PREFIXES:
        texts = texts.withColumn("opening", prefix_hash).join(
            F.broadcast(common_prefixes), "opening", "left"
        )
        partition_hash = F.xxhash64("opening", F.pmod(partition_hash, "parts"))
    return (
        texts.select(
            "doc_id", "data", F.pmod(partition_hash, F.lit(num_blocks)).alias("block")
        ),
        num_blocks,
        total_bytes,
    )


def _remove_block_repeats(block: Block, occurrences) -> pa.Table:
    size = len(block.data)
    max_ends = np.zeros(size, np.int32)
    for starts, repeats in occurrences:
        is_duplicate = block.ranks[block.documents_at(starts)] > repeats["first_doc"]
        ends = (starts + repeats["length"]).astype(np.int32)
        np.maximum.at(max_ends, starts[is_duplicate], ends[is_duplicate])
    is_removed = np.maximum.accumulate(max_ends, out=max_ends) > np.arange(
        size, dtype=np.int32
    )

    padded = np.pad(is_removed, 1)
    boundaries = np.union1d(np.flatnonzero(padded[1:] != padded[:-1]), block.bounds)
    starts = boundaries[padded[boundaries + 1]]
    ends = boundaries[padded[boundaries]]
    doc_starts = block.bounds[block.documents_at(starts)]
    ranges = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    range_offsets = np.searchsorted(starts, block.bounds)

    kept_bytes = np.frombuffer(block.data, np.uint8)[~is_removed].tobytes()
    kept_offsets = (
        block.bounds - np.append(0, np.cumsum(ends - starts))[range_offsets]
    ).tolist()
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.bounds),
            "removed": pa.ListArray.from_arrays(range_offsets.astype(np.int32), ranges),
            "kept": pa.array(
                [
                    kept_bytes[start:end]
                    for start, end in zip(kept_offsets, kept_offsets[1:])
                ],
                pa.binary(),
            ),
        }
    )


def _list_block_repeats(block: Block, occurrences) -> pa.Table:
    names = ["doc_id", "start", "length", "first_doc", "first_start", "count"]
    tables = [pa.schema({name: pa.int64() for name in names}).empty_table()]
    for starts, repeats in occurrences:
        doc_indices = block.documents_at(starts)
        position_cols = [
            block.doc_ids.take(doc_indices),
            starts - block.bounds[doc_indices],
        ]
        group_cols = [repeats[name].astype(np.int64) for name in names[2:]]
        tables.append(pa.table([*position_cols, *group_cols], names))
    return pa.concat_tables(tables)
