"""Hash-based deduplication of lines, paragraphs and passages.

Texts are split into units, each unit is normalised and hashed, and the digests are grouped across
the corpus. The first occurrence is kept; later ones are removed and their offsets reported.

Line matching misses passages copied into the middle of a line, so every sliding window of words is
also a unit. To reduce the row count, consecutive windows are grouped into runs that share a
minimizer: the minimum hash of the short word n-grams in a window. Equal windows have equal
minimizers, so a run is expanded into windows only if its minimizer also occurs in a different run.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.llm.arrays import run_starts, window_hashes, window_minima, word_hashes
from crisper.llm.corpus import annotate, document_key, stored, text_or_empty
from crisper.llm.salting import join_salted_aggregate, collect_salts, with_salt
from crisper.llm.spans import merge_ranges, replace_spans

# Separator regex for each unit type.
LINE, PARAGRAPH = r"\n", r"\n[\x20\x09\x0D]*\n"


@dataclass(frozen=True)
class Units:
    """Configuration for splitting texts into units.

    `separator` is `LINE` or `PARAGRAPH`; every segment with at least one word is a unit.
    `stretch_words` is the sliding window size in words. Any duplicate passage at least that long is
    removed in full; 0 disables window matching.
    """

    separator: str = LINE
    stretch_words: int = 25


def remove_repeated_units(docs: DataFrame, config: Units = Units()) -> DataFrame:
    """Add `removed` (the duplicate ranges in each `text`) and `clean_text` (the text without them).

    Ranges are structs of `start` and exclusive `end`, in code points of the original text, and
    include trailing whitespace. Units are compared by a 64-bit digest of their words, ignoring case
    and spacing. Occurrences are ordered by `doc_id` (nulls last), then by offset. A window is
    removed only if it occurs in an earlier document.

    Rows with the same `doc_id` are not deduplicated against each other. Null or empty texts are
    unchanged. All rows are preserved, and input columns are kept unless an output column has the
    same name. Texts are never truncated, and empty input produces empty output.
    """
    texts = docs.select(*document_key(), text_or_empty().alias("text"))
    matches = _find_repeated_units(
        _explode_units(texts, lambda text: _extract_units(text, config))
    )
    if config.stretch_words:
        candidate_texts = _join_run_starts(texts, matches.filter("not is_later"))
        windows = _explode_units(
            candidate_texts, lambda text, starts: _expand_runs(text, starts, config)
        )
        matches = matches.union(_find_repeated_units(windows))
    duplicate_ranges = (
        matches.filter("is_later")
        .groupBy("doc_id", "checksum")
        .agg(F.collect_set(F.struct("start", "end")).alias("ranges"))
        .withColumn("ranges", merge_ranges(F.sort_array("ranges")))
    )

    def build_output_columns(annotations: Column) -> dict[str, Column]:
        removed = F.coalesce(annotations["ranges"], F.array())
        clean_text = replace_spans(F.col("text"), removed, lambda _: F.lit(""))
        return {"removed": removed, "clean_text": clean_text}

    return annotate(docs, duplicate_ranges, build_output_columns)


def _find_repeated_units(units: DataFrame) -> DataFrame:
    """Return duplicates of earlier units (flagged `is_later`) and runs that may partially match.

    The first occurrence of each such run is included, so its windows represent all of its copies.
    """
    rank = F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max))
    units = with_salt(stored(units, "units"), "doc_id", "checksum")
    digest_stats = units.groupBy("digest").agg(
        F.min(F.struct(rank.alias("rank"), "variant")).alias("earliest"),
        (F.min("variant") != F.max("variant")).alias("varies"),
        F.count("*").alias("occurrences"),
        collect_salts(),
    )
    is_duplicate = (rank > F.col("earliest.rank")) & (
        F.col("variant") == F.col("earliest.variant")
    )
    matches = (
        join_salted_aggregate(
            units, stored(digest_stats.filter("occurrences > 1"), "repeats"), ["digest"]
        )
        .withColumn("is_later", is_duplicate | F.col("seen_above"))
        .filter("is_later or varies")
    )
    return stored(
        matches.select("doc_id", "checksum", "start", "end", "is_later"), "matches"
    )


def _join_run_starts(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Inner-join texts to their runs' start offsets, collected into a `starts` column."""
    join_key = F.struct("doc_id", "checksum")
    starts = runs.groupBy(join_key.alias("key")).agg(
        F.collect_set("start").alias("starts")
    )
    return texts.withColumn("key", join_key).join(starts, "key").drop("key")


def _explode_units(
    texts: DataFrame, extract_fn: Callable[..., np.ndarray]
) -> DataFrame:
    """Apply `extract_fn` to the columns after `doc_id` and `checksum`, emitting one row per unit.

    For a run, `digest` is its minimizer and `variant` is a hash of all its windows. Other units
    have `variant` 0. `seen_above` flags a line or paragraph that occurs earlier in the same text.
    """

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            units_by_row = [
                extract_fn(*[cell.as_py() for cell in row])
                for row in zip(*batch.columns[2:])
            ]
            digest, variant, start, end, seen_above = np.concatenate(units_by_row).T
            row_idx = np.repeat(
                np.arange(len(units_by_row)), [len(units) for units in units_by_row]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "checksum": batch["checksum"].take(row_idx),
                    "digest": digest,
                    "variant": variant,
                    "start": start.astype(np.int32),
                    "end": end.astype(np.int32),
                    "seen_above": seen_above.astype(bool),
                }
            )

    span_fields = "start int, end int, seen_above boolean"
    return texts.mapInArrow(
        explode_batches,
        f"doc_id long, checksum long, digest long, variant long, {span_fields}",
    )


def _extract_units(text: str, config: Units) -> np.ndarray:
    """Extract a text's lines or paragraphs and its window runs, as rows for `_explode_units`."""
    words = word_hashes(text)
    starts = _word_starts(text)
    split_offsets = [
        0,
        *(match.end() for match in re.finditer(config.separator, text)),
        len(text),
    ]
    bounds = np.searchsorted(starts, split_offsets).tolist()
    segments, seen = [], set()
    for start_word, end_word in zip(bounds, bounds[1:]):
        if start_word < end_word:
            digest = (
                xxhash.xxh3_64_intdigest(words[start_word:end_word].tobytes()) - 2**63
            )
            segments.append(
                (digest, 0, starts[start_word], starts[end_word], digest in seen)
            )
            seen.add(digest)
    segments = np.array(segments, np.int64).reshape(-1, 5)
    if not 0 < config.stretch_words <= len(words):
        return segments

    hashes, minimizers = _hash_windows(words, config.stretch_words)
    start_idx = run_starts(minimizers)
    ends = starts[np.append(start_idx[1:], len(minimizers)) - 1 + config.stretch_words]
    runs = (
        minimizers[start_idx],
        np.add.reduceat(hashes, start_idx),
        starts[start_idx],
        ends,
        0 * start_idx,
    )
    return np.concatenate([segments, np.column_stack(runs)])


def _expand_runs(text: str, offsets: list[int], config: Units) -> np.ndarray:
    """Expand the runs starting at `offsets` into single windows, as rows for `_explode_units`."""
    starts = _word_starts(text)
    hashes, minimizers = _hash_windows(word_hashes(text), config.stretch_words)
    start_idx = run_starts(minimizers)
    window_idx = np.flatnonzero(
        np.repeat(
            np.isin(starts[start_idx], offsets),
            np.diff(start_idx, append=len(minimizers)),
        )
    )
    ends = starts[window_idx + config.stretch_words]
    return np.column_stack(
        [hashes[window_idx], 0 * window_idx, starts[window_idx], ends, 0 * window_idx]
    )


def _hash_windows(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and minimizer of each sliding window of `width` words.

    The minimizer's n-gram size does not affect the deduplication result.
    """
    ngram_size = max(width // 3, 1)
    minimizers = window_minima(window_hashes(words, ngram_size), width - ngram_size + 1)
    return window_hashes(words, width).view(np.int64), minimizers.view(np.int64)


def _word_starts(text: str) -> np.ndarray:
    """Return the start offset of each word, followed by the length of the text."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    is_whitespace = (code_points == 0x20) | (
        (code_points >= 0x09) & (code_points <= 0x0D)
    )
    boundaries = np.flatnonzero(
        np.diff(np.concatenate([[True], is_whitespace, [True]]))
    )
    return np.append(boundaries[::2], len(text))
