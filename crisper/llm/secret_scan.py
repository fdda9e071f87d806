"""Secret detection using regex rules for known formats and a likelihood-ratio test for the rest.

Two character-level Markov chains are trained, one on random strings and one on ordinary
identifiers. A long token that is much more likely under the random chain is reported as a secret.
Training and scanning use only built-in Spark functions.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.llm.corpus import bounded_sample, document_key, text_or_empty
from crisper.llm.spans import (
    Rule,
    as_span,
    let,
    find_matches,
    exclude_overlapping,
    find_rule_matches,
)

_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule(
        "assign",
        _ASSIGNMENT,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT, 2)) >= 12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
RANDOM_KIND = "random"

# Characters with too few training samples back off to the statistics of their class.
CHAR_CLASSES = (
    "aeiouy",
    "bcdfghjklmnpqrstvwxz",
    "AEIOUY",
    "BCDFGHJKLMNPQRSTVWXZ",
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHAR_CLASSES)
# Markov chain states: 0 for the start of a token, then one per character of the alphabet.
STATES = len(ALPHABET) + 1
CLASS_WEIGHT = 0.4

# Common source code words, combined with corpus words to generate sample identifiers.
CODE_WORDS = """
    abstract access add application array async backup buffer build cache callback check class
    client config connection context count create data default delete element error event exception
    export factory field file find format function get handler http id index input item java job
    json key length list load lock manager map max message method min model name network node number
    object open output parse path policy project proxy public query queue read remove request
    response result row schema server service set size source start status stream string sync system
    table test text thread timeout type update url user utils value version view window write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, log P(random) - log P(ordinary), for every state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in nats; positive if it looks random."""
        ratios_csv = F.lit(",".join(f"{ratio:.3f}" for ratio in self.log_ratios))
        ratios = F.split(ratios_csv, ",").cast("array<double>")
        return F.aggregate(
            _encode_transitions(token),
            F.lit(0.0),
            lambda acc, transition: acc + ratios[transition],
        )


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov chains on the `token` and `is_random` columns, ignoring rows with nulls.

    Only the transition counts, at most two per pair of states, are collected to the driver.
    """
    labelled = samples.select("token", "is_random").dropna()
    transitions = labelled.select(
        "is_random", F.explode(_encode_transitions(F.col("token"))).alias("step")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy("is_random", "step").count().collect()
    ):
        counts[is_random][divmod(transition, STATES)] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in prob_pairs)
    )


def build_training_samples(docs: DataFrame, max_documents: int = 2000) -> DataFrame:
    """Generate synthetic training samples from at most `max_documents` unlabelled documents.

    Ordinary samples combine corpus words and `CODE_WORDS` in common naming styles. Random samples
    are hash digests in encodings commonly used for keys.
    """
    sampled_docs = bounded_sample(
        docs.select("doc_id", "text"), F.xxhash64(*document_key()), max_documents
    )
    corpus_words = F.regexp_extract_all(
        F.lower(text_or_empty()), F.lit(r"\b[a-z]{2,20}\b"), 0
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    words = sampled_docs.select(
        F.explode(corpus_words).alias("word"), F.lit(-1).alias("turn")
    ).distinct()
    words = words.union(
        docs.sparkSession.range(0, 50, 1, 1).select(F.explode(code_words), "id")
    )

    def pick_by_hash(choices: Column, seed: int) -> Column:
        return choices[F.pmod(F.hash("word", "turn", F.lit(seed)), F.size(choices))]

    parts = [pick_by_hash(code_words, 1), F.col("word"), pick_by_hash(code_words, 2)]
    number = F.pmod(
        F.hash("word", "turn"), pick_by_hash(F.lit([10, 100, 10_000]), 3)
    ).cast("string")
    identifiers = F.array(
        F.concat(*parts),
        F.concat(parts[0], *map(F.initcap, parts[1:])),
        F.concat(*map(F.initcap, parts), number),
        F.upper(F.concat_ws("_", *parts)),
        F.concat_ws("_", *parts, number),
        F.concat_ws("-", number, *parts),
        F.concat_ws("/", *parts),
    )
    digest = F.sha1(F.concat_ws(":", "word", "turn"))
    base36 = F.concat(
        *[F.conv(F.substring(digest, start, 15), 16, 36) for start in (1, 16)]
    )
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 26)
    encodings = F.array(
        digest, base36, F.lower(base36), base64, F.translate(base64, "+/", "-_")
    )
    samples = F.stack(
        F.lit(2),
        pick_by_hash(identifiers, 4),
        F.lit(False),
        pick_by_hash(encodings, 5),
        F.lit(True),
    )
    return words.select(samples.alias("token", "is_random"))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_log_ratio: float = 10.0,
) -> DataFrame:
    """Add a `spans` column with the secrets in `text`, sorted by start. Requires no shuffle.

    Matches of `RULES` are always reported; an assignment's span includes its keyword. A token of
    at least `min_length` characters that overlaps no rule match is reported with kind `random` if
    its score is at least `min_log_ratio`.

    Null or empty text produces no spans. All rows, including duplicates, and all other columns
    are preserved; an existing `spans` column is overwritten.
    Text is never truncated, and empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    tokens = find_matches(
        text, f"[A-Za-z0-9+/_-]{{{min_length},}}", RANDOM_KIND, len(RULES)
    )
    candidates = F.filter(
        tokens, lambda token: model.score(token["value"]) >= min_log_ratio
    )
    secrets = let(
        find_rule_matches(text, RULES),
        lambda matches: F.concat(matches, exclude_overlapping(candidates, matches)),
    )
    return docs.withColumn("spans", F.sort_array(F.transform(secrets, as_span)))


def _encode_transitions(token: Column) -> Column:
    """Encode each state transition in a token as `previous state * STATES + state`."""
    states = F.transform(
        F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))
    )
    return let(
        states,
        lambda sequence: F.transform(
            sequence,
            lambda state, i: F.coalesce(F.get(sequence, i - 1), F.lit(0)) * STATES
            + state,
        ),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Estimate transition probabilities by interpolating character- and class-level estimates."""
    state_classes = [
        0,
        *[class_id for class_id, chars in enumerate(CHAR_CLASSES, 1) for _ in chars],
    ]
    class_sizes = Counter(state_classes)
    state_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (previous, state), count in counts.items():
        state_totals[previous] += count
        class_counts[state_classes[previous], state_classes[state]] += count
        class_totals[state_classes[previous]] += count

    def estimate_probability(previous: int, state: int) -> float:
        source = state_classes[previous]
        target = state_classes[state]
        class_prob = (class_counts[source, target] + 1) / (
            class_totals[source] + len(class_sizes)
        )
        class_prob /= class_sizes[target]
        char_prob = (counts[previous, state] + class_prob) / (
            state_totals[previous] + 1
        )
        interpolated = CLASS_WEIGHT * class_prob + (1 - CLASS_WEIGHT) * char_prob
        # The probability floor keeps a single unseen transition from dominating a token's score.
        return 0.98 * interpolated + 0.02 / STATES

    return [
        estimate_probability(previous, state)
        for previous in range(STATES)
        for state in range(STATES)
    ]
