"""Find, merge and mask text spans with Spark array functions.

A span is a struct of `start`, `order`, `end` and `kind`. Offsets are zero-based code point
positions with an exclusive end; `order` breaks ties between kinds with the same start. All
operations are subquadratic in both text length and number of spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start:int,order:int,end:int,kind:string>>"
CONTEXT_CHARS = 48


@dataclass(frozen=True)
class Rule:
    """A detection rule: the leftmost non-overlapping matches of `pattern` that pass `accepts`."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] = lambda value: F.lit(True)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it inside a loop."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda value, i: F.when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    strides = F.expr(f"array({', '.join(str(1 << power) for power in range(31))})")
    return let(
        values,
        lambda initial: F.aggregate(
            F.filter(strides, lambda stride: stride < F.size(initial)),
            initial,
            apply_stride,
        ),
    )


def find_matches(text: Column, pattern: str, kind: str | None, order: int) -> Column:
    """Return regex matches as spans, each with its `value` and `before` and `after` context.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column, ends: Column) -> Column:
        return F.transform(
            values,
            lambda value, i: F.struct(
                (ends[i] - F.length(value)).alias("start"),
                F.lit(order).alias("order"),
                ends[i].alias("end"),
                F.lit(kind).cast("string").alias("kind"),
                value.alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return let(
            running(lengths, lambda a, b: a + b),
            lambda ends: build_spans(values, gaps, ends),
        )

    def locate_if_matched(values: Column) -> Column:
        spans = let(
            F.split(text, pattern, -1), lambda gaps: locate_matches(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def find_rule_matches(text: Column, rules: Sequence[Rule]) -> Column:
    """Return the accepted `find_matches` results for all rules, sorted by start and rule order."""

    def apply_rule(order: int, rule: Rule) -> Column:
        matches = find_matches(text, rule.pattern, rule.kind, order)
        return F.filter(matches, lambda match: rule.accepts(match["value"]))

    return F.sort_array(
        F.concat(*[apply_rule(order, rule) for order, rule in enumerate(rules)])
    )


def as_span(match: Column) -> Column:
    """Convert a match to a span by dropping its value and context."""
    return F.struct(
        *[match[name].alias(name) for name in ("start", "order", "end", "kind")]
    )


def exclude_overlapping(candidates: Column, existing: Column) -> Column:
    """Return the candidates that overlap no span in `existing`. Both arrays must share a type."""

    def to_events(spans: Column, endpoint: str, is_existing: bool) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span[endpoint].alias("at"),
                F.lit(is_existing).alias("taken"),
                span.alias("span"),
            ),
        )

    # Keep a candidate if every existing span that starts before its end also ends by its start.
    def filter_non_overlapping(sorted_events: Column) -> Column:
        ends = F.transform(
            sorted_events, lambda e: F.when(e["taken"], e["span"]["end"]).otherwise(0)
        )
        return let(
            running(ends, F.greatest),
            lambda max_ends: F.filter(
                sorted_events,
                lambda e, i: ~e["taken"] & (max_ends[i] <= e["span"]["start"]),
            ),
        )

    events = F.concat(
        to_events(candidates, "end", False), to_events(existing, "start", True)
    )
    return F.transform(
        let(F.sort_array(events), filter_non_overlapping), lambda event: event["span"]
    )


def merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges in a sorted array of (`start`, `end`) structs."""

    def merge(sorted_ranges: Column, max_ends: Column) -> Column:
        def is_group_start(i: Column) -> Column:
            return F.coalesce(
                F.get(sorted_ranges, i)["start"] > F.get(max_ends, i - 1), F.lit(True)
            )

        return F.zip_with(
            F.filter(sorted_ranges, lambda _, i: is_group_start(i)),
            F.filter(max_ends, lambda _, i: is_group_start(i + 1)),
            lambda first, end: F.struct(
                first["start"].alias("start"), end.alias("end")
            ),
        )

    return let(
        ranges,
        lambda bound: let(
            _running_max_end(bound), lambda max_ends: merge(bound, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`. The spans must be sorted.

    Overlapping spans are replaced once, using the first span's replacement. Null text stays null.
    """

    # UTF-32 is fixed-width, so slicing needs no scan. Prepend a BOM because the decoder strips one.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        content = F.substring(utf32, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.unhex(F.lit("0000FEFF")), content), "UTF-32")

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = slice_text(utf32, previous_end, span["start"])
            return F.when(
                span["start"] >= previous_end, F.concat(gap, replacement(span))
            )

        tail = slice_text(
            utf32, F.element_at(max_ends, -1), F.shiftright(F.length(utf32), 2)
        )
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    replaced = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(
            _running_max_end(spans), lambda max_ends: rebuild_text(utf32, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind, e.g. `[EMAIL]`. The spans must be sorted."""
    return replace_spans(
        text, spans, lambda span: F.format_string("[%s]", F.upper(span["kind"]))
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of `kind:start:end`."""
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    """Return the spans of the given kinds."""
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of `end` over the sorted spans."""
    return running(F.transform(spans, lambda span: span["end"]), F.greatest)
