"""Quality rules: remove per-host boilerplate lines and reject documents with too little text left.

Uses only built-in Spark functions. Counting shuffles line hashes rather than line text. Texts are
shuffled once, and only if the caller selects `clean_text` or another column that needs them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.llm.corpus import (
    WORD_PATTERN,
    annotate,
    document_key,
    temp_column_name,
    stored,
    text_or_empty,
    split_words,
)
from crisper.llm.salting import (
    join_salted_aggregate,
    salted_join,
    collect_salts,
    with_salt,
)
from crisper.llm.spans import let

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW_WORDS = 3
QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Thresholds for detecting boilerplate lines and flagging documents as `depleted`.

    A line is boilerplate if it appears in more than `max_share` of a host's documents, with that
    cutoff clamped between `min_documents` and `max_documents`. Lines with at least `long_line_chars`
    normalised characters do not repeat by chance, so their cutoff is `min_documents` regardless of
    host size.

    A document with removed lines is `depleted` if those lines made up more than `max_removed_share`
    of its characters, or if fewer than `min_chars_left` characters remain.
    """

    max_share: float = 0.01
    min_documents: int = 3
    max_documents: int = 10_000
    max_removed_share: float = 0.5
    min_chars_left: int = 200
    long_line_chars: int = 30


def apply_quality_rules(
    docs_df: DataFrame,
    host_col: str = "source",
    limits: BoilerplateThresholds = BoilerplateThresholds(),
) -> DataFrame:
    """Add the `QUALITY_METRICS` columns, `n_removed_lines`, `depleted`, `kept` and `clean_text`.

    Line comparison ignores case, punctuation, whitespace and numeric values. Exact duplicates count
    as one document, so duplication alone does not make a text boilerplate. `kept` is true unless
    the document is `depleted` or fails the base rules in `compute_text_metrics`.

    Null text is measured as empty, is not kept and stays null. Rows with a null host are grouped
    as one host. All rows are returned, including those with a null or duplicate `doc_id`. Input
    columns pass through unless an output column has the same name.
    Texts are never truncated, and empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    metrics_col = temp_column_name()
    length_col = temp_column_name()
    metrics_df = docs_df.withColumns(
        {metrics_col: compute_text_metrics(text), length_col: F.length(text)}
    )

    def build_quality_columns(boilerplate: Column) -> dict[str, Column]:
        is_depleted = boilerplate.isNotNull() & (
            (boilerplate["chars"] > limits.max_removed_share * F.col(length_col))
            | (F.col(length_col) - boilerplate["chars"] < limits.min_chars_left)
        )
        clean_text = _remove_lines(text, boilerplate["lines"])
        return {
            **{name: F.col(metrics_col)[name] for name in QUALITY_METRICS},
            "n_removed_lines": F.coalesce(
                F.array_size(boilerplate["lines"]), F.lit(0)
            ).cast("long"),
            "depleted": is_depleted,
            "kept": ~F.col(metrics_col)["base_failed"] & ~is_depleted,
            "clean_text": F.when(boilerplate.isNull(), F.col("text")).otherwise(
                clean_text
            ),
        }

    boilerplate_df = _find_boilerplate(docs_df, host_col, limits)
    return annotate(
        metrics_df, boilerplate_df, build_quality_columns, also=(host_col,)
    ).drop(metrics_col, length_col)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the `QUALITY_METRICS` for `text`.

    The metrics count words, code points in words, the symbols `#*$%&|<>`, non-blank lines that
    duplicate an earlier line, and words covered by a repeated word trigram. `base_failed` is true
    if there are fewer than 50 words or more than half of them are in repeated trigrams.
    """
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def build_metrics(words: Column, n_repeated: Column) -> Column:
        n_words = F.size(words).cast("long")
        values = (
            n_words,
            F.length(F.array_join(words, "")).cast("long"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
            let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ).cast("long"),
            n_repeated,
            (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words),
        )
        return F.struct(
            *[value.alias(name) for name, value in zip(QUALITY_METRICS, values)]
        )

    return let(
        split_words(text),
        lambda words: let(
            _count_repeated_words(words),
            lambda n_repeated: build_metrics(words, n_repeated),
        ),
    )


def _find_boilerplate(
    docs_df: DataFrame, host_col: str, limits: BoilerplateThresholds
) -> DataFrame:
    """Return boilerplate line numbers (`lines`) and total length (`chars`) per affected document."""
    exploded_df = docs_df.select(
        *document_key(host_col),
        F.xxhash64(host_col).alias("host"),
        F.split(text_or_empty(), "\n").alias("lines"),
    ).select(
        "doc_id",
        "checksum",
        "host",
        F.posexplode_outer("lines").alias("number", "line"),
    )
    alphanumeric = F.regexp_replace(F.lower("line"), r"[^\p{L}\p{N}]+", "")
    normalised_line = F.regexp_replace(alphanumeric, "[0-9]+", "0")
    normalised_df = exploded_df.filter(F.col("line").rlike(WORD_PATTERN)).withColumns(
        {"line": normalised_line, "chars": F.length("line")}
    )
    hashed_df = normalised_df.withColumns(
        {
            "line": F.xxhash64("line"),
            "is_long": F.length("line") >= limits.long_line_chars,
        }
    )
    lines_df = stored(with_salt(hashed_df, "doc_id", "checksum"), "lines")

    host_sizes_df = lines_df.groupBy("host").agg(
        F.count_distinct("checksum").alias("host_documents")
    )
    line_counts_df = lines_df.groupBy("host", "line", "is_long").agg(
        F.count_distinct("checksum").alias("documents"),
        collect_salts().alias("line_salts"),
    )
    candidates_df = with_salt(
        line_counts_df.filter(F.col("documents") > limits.min_documents), "line"
    )
    threshold = F.least(
        limits.max_share * F.col("host_documents"), F.lit(limits.max_documents)
    )
    frequent_lines_df = (
        salted_join(stored(candidates_df, "shared-lines"), host_sizes_df, ["host"])
        .filter(F.col("is_long") | (F.col("documents") > threshold))
        .select("host", "line", F.col("line_salts").alias("salts"))
    )
    return (
        join_salted_aggregate(
            lines_df, stored(frequent_lines_df, "frequent-lines"), ["host", "line"]
        )
        .groupBy("doc_id", "checksum", "number")
        .agg(F.max("chars").alias("chars"))
        .groupBy("doc_id", "checksum")
        .agg(F.collect_list("number").alias("lines"), F.sum("chars").alias("chars"))
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(F.split(text, "\n"), join_remaining_lines)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these finds a small set of candidate duplicates. Sorting the candidates by their
    words then rules out hash collisions, so the count is exact.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32).bitwiseOR(
            start.cast("long")
        ),
    )
    candidates = F.transform(
        _filter_duplicates_by_key(
            packed_ngrams, lambda packed: F.shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    duplicates = _filter_duplicates_by_key(candidates, lambda ngram: ngram["words"])
    n_repeated = let(
        F.sort_array(F.transform(duplicates, lambda ngram: ngram["start"])),
        count_covered_words,
    )
    return F.when(F.size(words) > WINDOW_WORDS, n_repeated).otherwise(0).cast("long")


def _filter_duplicates_by_key(values: Column, key) -> Column:
    """Return values whose `key` occurs more than once. `key` must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return let(F.sort_array(values), keep_adjacent_duplicates)
