"""Detect personal data (PII) with regex rules, and find more identifiers by pattern bootstrapping.

Rule matches are the seeds, and their context words, such as "call me at ___", become patterns.
Patterns and the values they match form a bipartite graph that is scored iteratively: patterns by
the confidence of their values, and values by the confidence of their patterns. PII kinds compete
for each pattern, so a generic one such as "the ___", which matches every kind, never becomes
reliable. Uses only built-in Spark functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.llm.corpus import annotate, document_key, stored, text_or_empty
from crisper.llm.salting import (
    join_salted_aggregate,
    salted_join,
    collect_salts,
    with_salt,
)
from crisper.llm.spans import (
    SPANS_TYPE,
    Rule,
    let,
    mask_spans,
    find_matches,
    exclude_overlapping,
    find_rule_matches,
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(char: Column, index: Column) -> Column:
        product = (F.ascii(char) - ord("0")) * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.length(_digits(value)).between(12, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
RULES = (
    Rule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Rule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    Rule("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_digits(value)).between(9, 15),
    ),
)
KINDS = tuple(rule.kind for rule in RULES)
DISCOVERED_PREFIX = "likely_"

# Candidate identifiers have at least six characters and are either grouped digits or a single token
# containing a digit, an at sign or an underscore.
CANDIDATE_PATTERN = (
    r"(?<![\w@.:+-])"
    r"(?:\(?[0-9][0-9\x20().-]{4,}[0-9](?!\w)|(?=[A-Za-z.:+-]*+[0-9@_])[\w@.:+-]{5,}\w)"
)
# Context window of each pattern, as (words before the value, words after the value).
PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern must match `min_support` distinct known values of one kind and reach `min_confidence`.
    Values of other kinds count against it at full weight. Unknown values count at `unknown_weight`,
    since some of them are undiscovered true positives. Bootstrapping stops after `turns` iterations
    or when an iteration adds no values; the limit guards against semantic drift from the seeds.
    """

    turns: int = 3
    min_support: int = 4
    min_confidence: float = 0.75
    unknown_weight: float = 0.25


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Add `spans` (the PII in each `text`, sorted by start offset) and the `redacted` text.

    Matches of `RULES` are always reported. A value discovered through patterns is reported at every
    occurrence, with a kind such as `likely_phone`. The graph covers the whole corpus and is
    deduplicated by (pattern, value), so duplicate texts add no support.

    Null or empty texts have no spans and are unchanged. All rows are preserved, including those
    with a null or duplicate `doc_id`. Input columns are kept unless an output column has the same
    name. Texts are never truncated, and empty input produces empty output.
    """
    mentions = stored(_extract_mentions(docs), "mentions")
    known_values = _learn_values(mentions, config).select(
        "value", F.concat(F.lit(DISCOVERED_PREFIX), "kind").alias("kind")
    )
    candidates = with_salt(
        mentions.filter(F.isnull("kind")).drop("kind"), "doc_id", "checksum"
    )
    span = F.struct("start", "order", "end", "kind").alias("span")
    spans_by_doc = (
        mentions.filter(F.isnotnull("kind"))
        .select("doc_id", "checksum", span)
        .union(
            salted_join(candidates, known_values, ["value"]).select(
                "doc_id", "checksum", span
            )
        )
        .groupBy("doc_id", "checksum")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )

    def build_output_columns(annotations: Column) -> dict[str, Column]:
        spans = F.coalesce(annotations["spans"], F.array().cast(SPANS_TYPE))
        return {"spans": spans, "redacted": mask_spans(F.col("text"), spans)}

    return annotate(docs, spans_by_doc, build_output_columns)


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per seed or candidate (null `kind`). Values are stored only as digests."""
    text = text_or_empty()
    candidates = find_matches(text, CANDIDATE_PATTERN, None, len(RULES))
    all_matches = let(
        find_rule_matches(text, RULES),
        lambda seeds: F.concat(seeds, exclude_overlapping(candidates, seeds)),
    )
    doc_mentions = docs.select(*document_key(), all_matches.alias("mentions"))
    mentions = doc_mentions.select(
        "doc_id", "checksum", F.inline_outer("mentions")
    ).dropna(subset="start")
    mentions = mentions.withColumns(
        {
            side: F.regexp_extract_all(F.lower(side), F.lit(r"\p{L}+"), 0)
            for side in ("before", "after")
        }
    )

    def build_pattern(left: int, right: int) -> Column:
        words = F.concat(
            F.slice("before", -max(left, 1), left),
            F.lit(["___"]),
            F.slice("after", 1, right),
        )
        return F.when(F.size(words) == left + 1 + right, F.array_join(words, " "))

    patterns = F.array_compact(
        F.array(*[build_pattern(*shape) for shape in PATTERN_SHAPES])
    )
    digest = F.unhex(F.md5(F.lower("value")))
    return mentions.withColumns({"value": digest, "patterns": patterns}).drop(
        "before", "after"
    )


def _learn_values(mentions: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return the seeds and the values bootstrapped from them, with `kind` and `confidence`."""
    pairs = mentions.select(F.explode("patterns").alias("pattern"), "value", "kind")
    graph = pairs.groupBy("pattern", "value").agg(F.min("kind").alias("seed_kind"))
    graph = stored(with_salt(graph, "pattern", "value"), "pattern-graph")

    unscored = graph.withColumns(
        {"kind": F.lit(None).cast("string"), "confidence": F.lit(0.0)}
    )
    values = stored(_score_values(unscored), "values")
    known_count = values.count()
    for _ in range(config.turns):
        patterns = _score_patterns(
            join_salted_aggregate(graph, values, ["value"], "left"), config
        )
        edges = join_salted_aggregate(
            graph, stored(patterns, "patterns"), ["pattern"], "left"
        )
        values = stored(_score_values(edges), "values")
        previous_count = known_count
        known_count = values.count()
        if known_count <= previous_count:
            break
    return values


def _score_patterns(edges: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Score patterns from edges joined to value scores, keeping those that meet the thresholds."""
    votes = edges.groupBy("pattern").agg(
        _top_voted_kind(F.col("confidence")).alias("best"),
        F.sum(F.coalesce("confidence", F.lit(config.unknown_weight))).alias(
            "all_votes"
        ),
        collect_salts(),
    )
    # Smooth with one negative vote so that a few chance matches cannot yield high confidence.
    confidence = F.round(F.col("best.votes") / (F.col("all_votes") + 1), 9)
    return (
        votes.filter(F.col("best.support") >= config.min_support)
        .select("pattern", "best.kind", confidence.alias("confidence"), "salts")
        .filter(F.col("confidence") >= config.min_confidence)
    )


def _score_values(edges: DataFrame) -> DataFrame:
    """Score values from edges joined to pattern scores, keeping seeds and supported values.

    Seeds have confidence 1. Other values use a noisy-OR over their reliable patterns.
    """
    votes = edges.groupBy("value").agg(
        F.min("seed_kind").alias("seed_kind"),
        _top_voted_kind(-F.log1p(-F.col("confidence"))).alias("best"),
        collect_salts(),
    )
    is_seed = F.isnotnull("seed_kind")
    return votes.filter(is_seed | (F.col("best.support") > 0)).select(
        "value",
        F.coalesce("seed_kind", "best.kind").alias("kind"),
        F.when(is_seed, 1.0)
        .otherwise(-F.expm1(-F.col("best.votes")))
        .alias("confidence"),
        "salts",
    )


def _top_voted_kind(weight: Column) -> Column:
    """Aggregate to the `kind` with the most `votes`, along with its `support` (edge count).

    Ties are broken by support, then by name.
    """

    def aggregate_votes(kind: str) -> Column:
        is_kind = F.col("kind") == kind
        return F.struct(
            F.round(F.sum(F.when(is_kind, weight).otherwise(0.0)), 9).alias("votes"),
            F.count_if(is_kind).alias("support"),
            F.lit(kind).alias("kind"),
        )

    return F.greatest(*map(aggregate_votes, KINDS))
