"""Test near-duplicate classes against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crisper.llm import components, near_duplicates
from crisper.llm.arrays import mix64
from crisper.llm.components import EDGE_SCHEMA, connected_components
from crisper.llm.darts import dart_minhash
from crisper.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from crisper.llm.overlap_bound import prune_by_overlap_bound
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_documents,
    numbered,
    make_text,
    collect_records,
)


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for _ in nodes:
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def shingles(text):
    words = text.lower().split()
    return Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def brute_force_duplicate_classes(texts):
    counts = list(map(shingles, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (counts[a] & counts[b]).total() / (counts[a] | counts[b]).total() >= 0.8
    ]
    return reference_connected_components(range(len(texts)), edges)


@pytest.mark.parametrize("scale", [0.3, 1, 40])
def test_minhash_estimates_weighted_jaccard_similarity(scale):
    rng = np.random.default_rng(7)
    elements = mix64(np.arange(1, 31, dtype=np.uint64))
    weights_a, weights_b = scale * rng.random((2, 30)) * (rng.random((2, 30)) < 0.9)
    match_rate = np.mean(
        dart_minhash(elements, weights_a, 4000)
        == dart_minhash(elements, weights_b, 4000)
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert match_rate == pytest.approx(jaccard, abs=0.025)


def test_contraction_finds_components_of_path_and_star_graphs(spark):
    edges = [(n, n + 1) for n in range(30)] + [(50, n) for n in range(51, 70)]
    edges += [(80, 81), (81, 80)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, EDGE_SCHEMA), 12).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual.keys() == expected.keys()
    assert (
        len({(actual[node], expected[node]) for node in actual})
        == len(set(actual.values()))
        == 3
    )


def test_connected_components_avoids_single_partition_shuffle(
    spark, monkeypatch, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    plans, original_stored = [], components.stored

    def record_plan(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df, label)

    monkeypatch.setattr(components, "stored", record_plan)
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (8, 7), (9, 9)], EDGE_SCHEMA)
    actual = dict(connected_components(edges).collect())
    classes = {
        frozenset(node for node in actual if actual[node] == component_id)
        for component_id in actual.values()
    }
    assert classes == {frozenset({1, 2, 3, 4}), frozenset({7, 8})}
    assert not any("SinglePartition" in plan for plan in plans)
    assert connected_components(edges.filter("node = other")).isEmpty()


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(bands=12, band_size=1)]
)
def test_duplicate_classes_match_brute_force(spark, monkeypatch, similarity):
    """With a band size of 1, unrelated texts share LSH buckets and leader comparisons resolve few of them."""
    monkeypatch.setattr(near_duplicates, "TILE_SHINGLES", 3000)
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 24)
    rng, texts = random.Random(8), []
    for group_id in range(12):
        variants = [
            f"{make_text('shared passage', 70)} {make_text(group_id, 50)}".split()
        ]
        for _ in range(rng.choice([0, 1, 5, 25])):
            variants.append(words := list(rng.choice(variants)))
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = make_text(rng.random(), 1)
        texts += map(" ".join, variants)
    texts += [
        make_text("loop", 9) + f" {make_text('loop', 9)}" * num_repeats
        for num_repeats in (3, 20, 22)
    ]
    rng.shuffle(texts)

    expected = brute_force_duplicate_classes(texts)
    class_sizes = Counter(expected.values())
    for row in collect_records(
        find_near_duplicates(numbered(spark, texts), similarity)
    ):
        assert row["class_id"] == expected.pop(row["doc_id"])
        assert row["class_size"] == class_sizes[row["class_id"]]
        assert row["is_representative"] == (row["class_id"] == row["doc_id"])
    assert not expected


def test_skips_pairwise_comparison_for_pages_sharing_a_template(spark, monkeypatch):
    template = make_text("template", 104)
    texts = [f"{template} {make_text(n, 20 + n % 30)}" for n in range(200)]
    texts += [f"{text} more" for text in texts[:3]]
    node_counts = []
    original_links = near_duplicates._links

    def record_node_count(groups, *args):
        node_counts.append(groups.select("node").distinct().count())
        return original_links(groups, *args)

    monkeypatch.setattr(near_duplicates, "_links", record_node_count)
    monkeypatch.setattr(near_duplicates, "CROWD_TEXTS", 0)
    actual = collect_records(find_near_duplicates(numbered(spark, texts)))
    assert {
        row["doc_id"]: row["class_id"] for row in actual
    } == brute_force_duplicate_classes(texts)
    leader_pass_count, pairwise_pass_count = node_counts
    assert leader_pass_count > 190 and pairwise_pass_count <= 6


def test_overlap_bound_keeps_pair_exactly_at_threshold(spark):
    # Texts 1 and 2 share 8 of 10 unigrams. Texts 3 and 4 are identical and already in the same class.
    suffixes = {1: "x", 2: "y", 3: "v w", 4: "v w"}
    texts = [(node, f"a b c d e f g h {suffix}") for node, suffix in suffixes.items()]
    rows = [
        (0, is_query, node, min(node, 3), 0)
        for node in suffixes
        for is_query in (True, False)
    ]
    candidates = prune_by_overlap_bound(
        spark.createDataFrame(rows, ["group", "asks", "node", "component", "salt"]),
        spark.createDataFrame(texts, "node long, text string"),
        shingle_words=1,
        threshold=0.8,
    )
    assert sorted(row["node"] for row in candidates.collect()) == [1, 1, 2, 2]


def test_assigns_classes_to_edge_case_rows(spark):
    long_text = make_text("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  words"),
        (6, "two"),
    ]
    rows += [(7, long_text), (7, long_text), (None, f"{long_text} more")]
    actual = collect_records(find_near_duplicates(make_documents(spark, rows)))
    assert [row["class_id"] for row in actual] == [1, 1, 1, 4, 4, 6, 7, 7, 7]
    assert_extra_columns_preserved(actual)


def test_deduplicates_table_with_only_id_and_text_columns(spark):
    docs = make_documents(spark, [(2, "same"), (1, "same"), (1, "same")]).select(
        "text", "doc_id"
    )
    assert near_duplicates.drop_near_duplicates(docs).collect() == [("same", 1)]


def test_prunes_duplicate_rows_before_single_text_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (1, make_text(1, 60), "b"),
        (1, make_text(1, 60), "a"),
        *[(None, None)] * 300,
    ]
    deduplicated = drop_near_duplicates(make_documents(spark, rows))

    def trace_text_operators(node):
        children = [node.children().apply(i) for i in range(node.children().size())]
        text_children = [
            child for child in children if "text" in child.schema().fieldNames()
        ]
        return [
            *(trace_text_operators(text_children[0]) if text_children else []),
            node.nodeName(),
        ]

    operators = trace_text_operators(
        deduplicated._jdf.queryExecution().executedPlan().initialPlan()
    )
    assert operators.count("Exchange") == 1
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")
    assert [
        (row["doc_id"], row["source"]) for row in collect_records(deduplicated)
    ] == [(1, "a"), (None, "site")]
