"""Executor-side stages of the repeated substring search, orchestrated by `maximal_repeats`.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the minimum
hash of its half-length substrings, so equal windows have equal anchors. Consecutive windows that
share an anchor form a *fragment*. Documents are partitioned into *blocks*, anchors into *shards*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from crisper.llm.arrays import (
    batch_slices,
    run_starts,
    mix64,
    expand_counts,
    window_hashes,
    window_minima,
)
from crisper.llm.parcels import pack, to_structured_array, unpack
from crisper.llm.suffix_array import maximal_repeats

# Sentinel that sorts documents with a null id last.
NO_ID = np.iinfo(np.int64).max
BYTES_PER_BATCH = 1 << 15
SUFFIXES_PER_BATCH = 1 << 16
OCCURRENCES_PER_BATCH = 1 << 19

ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u4"), ("count", "u4")])
SHARED_ANCHOR_DTYPE = np.dtype([("anchor", "u4"), ("is_hot", "?")])
# First occurrence and occurrence count of a fragment or repeat.
_ORIGIN_FIELDS = [("first_doc", "i8"), ("first_start", "i4"), ("count", "i8")]
REPEAT_DTYPE = np.dtype(
    [("fragment", "i4"), ("offset", "i2"), ("length", "i2"), *_ORIGIN_FIELDS]
)
POSITION_DTYPE = np.dtype([("fragment", "i4"), ("gap", "i4")])


class Block:
    """The documents of one block, concatenated in a deterministic order."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("data", "ascending")])
        texts = rows["data"].to_pylist()
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.ranks = self.doc_ids.fill_null(NO_ID).to_numpy()
        self.bounds = np.cumsum([0, *map(len, texts)])
        self.data = b"".join(texts)

    def documents_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


@dataclass(frozen=True)
class RepeatSearch:
    """Search stages for a given window length, shard count and hot-anchor threshold."""

    window: int
    shards: int
    hot_count: int

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Count the fragments per anchor in one block (block -> shards)."""
        block = Block(rows)
        anchors, counts = np.unique(self._fragments(block)[2], return_counts=True)
        records = to_structured_array(
            ANCHOR_COUNT_DTYPE, anchor=anchors & 0xFFFFFFFF, count=counts
        )
        return pack(records, anchors >> 32, block.number)

    def find_shared_anchors(self, messages: pa.Table) -> pa.Table:
        """Find each block's anchors that have multiple fragments corpus-wide (shard -> blocks)."""
        records, senders = unpack(messages, ANCHOR_COUNT_DTYPE)
        _, anchor_idx = np.unique(records["anchor"], return_inverse=True)
        totals = np.bincount(anchor_idx, records["count"])[anchor_idx]
        is_hot = totals > self.hot_count
        replies = to_structured_array(
            SHARED_ANCHOR_DTYPE, anchor=records["anchor"], is_hot=is_hot
        )
        return pack(
            replies[totals > 1], senders[totals > 1], messages["receiver"][0].as_py()
        )

    def send_fragments(self, rows: pa.Table, messages: pa.Table) -> pa.Table:
        """Emit the deduplicated fragments that have a shared anchor (block -> shards).

        Fragments of a hot anchor are split into single windows, each sharded by its own hash.
        Fragment positions go into a separate message that is routed back to this block.
        """
        block = Block(rows)
        starts, lengths, anchors, is_hot = self._shared_fragments(block, messages)
        id_by_text: dict[bytes, int] = {}
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        fragment_ids = [
            id_by_text.setdefault(block.data[start:end], len(id_by_text))
            for start, end in spans
        ]
        unique_ids, first_idx, counts = np.unique(
            fragment_ids, return_index=True, return_counts=True
        )

        texts = list(id_by_text)
        routing_keys = anchors[first_idx]
        for i in np.flatnonzero(is_hot[first_idx]).tolist():
            routing_keys[i] = xxhash.xxh3_64_intdigest(texts[i]) % (self.shards << 32)
        doc_idx = block.documents_at(starts[first_idx])
        records = to_structured_array(
            self._fragment_record,
            fragment=unique_ids,
            route=routing_keys & 0xFFFF,
            text=texts,
            length=lengths[first_idx],
            first_doc=block.ranks[doc_idx],
            first_start=starts[first_idx] - block.bounds[doc_idx],
            count=counts,
        )
        positions = to_structured_array(
            POSITION_DTYPE, fragment=fragment_ids, gap=np.diff(starts, prepend=0)
        )
        loopback = np.full(len(positions), ~block.number)
        return pa.concat_tables(
            [
                pack(records, routing_keys >> 32, block.number),
                pack(positions, loopback, block.number),
            ]
        )

    def find_repeats(self, messages: pa.Table) -> pa.Table:
        """Find the maximal repeats in each received fragment (shard -> blocks)."""
        shard = messages["receiver"][0].as_py()
        if shard < 0:
            return messages.rename_columns(["sender", "receiver", "content"])
        records, senders = unpack(messages, self._fragment_record)
        order = np.lexsort(
            (records["first_start"], records["first_doc"], records["route"])
        )
        route_bounds = run_starts(records["route"][order])
        suffix_counts = np.add.reduceat(
            records["length"][order] - self.window + 1, route_bounds, dtype=int
        )
        route_bounds = np.append(route_bounds, len(order))
        replies, receivers = [], []
        for batch_slice in batch_slices(suffix_counts, SUFFIXES_PER_BATCH):
            record_idx = order[
                route_bounds[batch_slice.start] : route_bounds[batch_slice.stop]
            ]
            repeats, source_idx = self._repeats_among(records[record_idx])
            replies.append(repeats)
            receivers.append(senders[record_idx][source_idx])
        return pack(np.concatenate(replies), np.concatenate(receivers), shard)

    def occurrences(
        self, messages: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of start positions in a block and their `REPEAT_DTYPE` records."""
        is_loopback = messages["sender"].to_numpy() < 0
        positions, _ = unpack(messages.filter(is_loopback), POSITION_DTYPE)
        repeats, _ = unpack(messages.filter(~is_loopback), REPEAT_DTYPE)
        starts = np.cumsum(positions["gap"])[
            np.argsort(positions["fragment"], kind="stable")
        ]
        counts = np.bincount(positions["fragment"])
        group_starts = np.cumsum(counts) - counts
        for batch_slice in batch_slices(
            counts[repeats["fragment"]], OCCURRENCES_PER_BATCH
        ):
            repeat_idx, occurrence_idx = expand_counts(
                counts[repeats["fragment"][batch_slice]]
            )
            batch = repeats[batch_slice][repeat_idx]
            yield starts[group_starts[batch["fragment"]] + occurrence_idx] + batch[
                "offset"
            ], batch

    @property
    def _anchor_bytes(self) -> int:
        return (self.window + 1) // 2

    @property
    def _most_windows(self) -> int:
        """Maximum windows per fragment: the number that can contain one anchor occurrence."""
        return self.window - self._anchor_bytes + 1

    @property
    def _fragment_record(self) -> np.dtype:
        text_field = ("text", f"S{self.window + self._most_windows - 1}")
        return np.dtype(
            [
                ("fragment", "i4"),
                ("route", "u2"),
                text_field,
                ("length", "i2"),
                *_ORIGIN_FIELDS,
            ]
        )

    def _fragments(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each fragment's start, window count and anchor (shard id in the upper 32 bits).

        A fragment also ends when its anchor occurrence slides out of the window. Equal windows
        therefore never share a fragment, and an anchor with one fragment cannot be in a repeat.
        """
        data = np.frombuffer(block.data, np.uint8)
        window_ends = np.maximum(block.bounds[1:] - self.window + 1, block.bounds[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[block.bounds] = is_boundary[window_ends] = True
        starts = [np.empty(0, np.int64)]
        minimizers = [np.empty(0, np.uint64)]
        for offset in range(0, len(data) - self.window + 1, BYTES_PER_BATCH):
            chunk = data[offset : offset + BYTES_PER_BATCH + self.window - 1].astype(
                np.uint64
            )
            hashes = window_hashes(chunk, self._anchor_bytes)
            minima = window_minima(hashes, self._most_windows)
            anchor_changed = (minima[1:] != minima[:-1]) | (
                minima[:-1] == hashes[: len(minima) - 1]
            )
            local_starts = np.flatnonzero(
                np.append(True, anchor_changed)
                | is_boundary[offset : offset + len(minima)]
            )
            starts.append(offset + local_starts)
            minimizers.append(minima[local_starts])
        starts = np.concatenate(starts)
        minimizers = np.concatenate(minimizers)
        window_counts = np.diff(starts, append=len(data) - self.window + 1)
        within_doc = starts < window_ends[block.documents_at(starts)]
        anchors = mix64(minimizers[within_doc]) % np.uint64(self.shards << 32)
        return starts[within_doc], window_counts[within_doc], anchors.astype(np.int64)

    def _shared_fragments(
        self, block: Block, messages: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Return the start, length, anchor and hot-anchor flag of each fragment to send."""
        replies, shard_ids = unpack(messages, SHARED_ANCHOR_DTYPE)
        shared_anchors = (shard_ids << 32) | replies["anchor"]
        starts, window_counts, anchors = self._fragments(block)
        is_hot = np.isin(anchors, shared_anchors[replies["is_hot"]])
        fragment_idx, offsets = expand_counts(
            np.where(is_hot, window_counts, np.isin(anchors, shared_anchors))
        )
        lengths = np.where(is_hot, 1, window_counts) + self.window - 1
        return (
            starts[fragment_idx] + offsets,
            lengths[fragment_idx],
            anchors[fragment_idx],
            is_hot[fragment_idx],
        )

    def _repeats_among(self, records: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a `REPEAT_DTYPE` record per repeat occurrence, and the index of its input record.

        Identical fragments from different blocks are deduplicated before suffix sorting. The
        earliest occurrence must come first in `records`.
        """
        order = np.lexsort((records["length"], records["text"]))
        records = records[order]
        group_starts = np.union1d(
            run_starts(records["text"]), run_starts(records["length"])
        )
        distinct = records[group_starts]
        counts = np.add.reduceat(records["count"], group_starts)
        strings = distinct["text"].copy().view(np.uint8).reshape(len(distinct), -1)
        matches = maximal_repeats(
            strings, distinct["length"].astype(np.int64), counts, self.window
        )

        doc_ids = distinct["first_doc"][matches.string]
        starts = distinct["first_start"][matches.string] + matches.offset
        earliest_idx = np.lexsort((starts, doc_ids, matches.repeat))[
            run_starts(matches.repeat)
        ][matches.repeat]
        totals = np.bincount(matches.repeat, counts[matches.string])[matches.repeat]
        match_idx, duplicate_idx = expand_counts(
            np.diff(group_starts, append=len(records))[matches.string]
        )
        source_idx = group_starts[matches.string[match_idx]] + duplicate_idx
        replies = to_structured_array(
            REPEAT_DTYPE,
            fragment=records["fragment"][source_idx],
            offset=matches.offset[match_idx],
            length=matches.length[match_idx],
            first_doc=doc_ids[earliest_idx[match_idx]],
            first_start=starts[earliest_idx[match_idx]],
            count=totals[match_idx],
        )
        return replies, order[source_idx]
