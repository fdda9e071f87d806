"""Tests for source mixing, using a full sort of each source as the reference."""

import random

import pytest
from pyspark.sql import functions as F

from crisper.llm import jobs
from crisper.llm.source_mix import assign_cyclic_weights, measure_documents, mix_sources
from tests.llm.support import (
    write_input_folder,
    assert_extra_columns_preserved,
    assert_native_plan,
    make_documents,
    collect_records,
)
from tests.support import group_records


def test_targets_are_capped_at_three_epochs_and_excess_is_redistributed(
    spark, tmp_path
):
    sizes = {"B": 800, "a": 10, "é": 140, "～": 0, "😀": 20, None: 230}
    rows = [
        (n, "w " * 10, source)
        for source, size in sizes.items()
        for n in range(size // 10)
    ]
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate([*rows, (0, None, "～")])]
    report_df = jobs.source_mix_report(
        spark, write_input_folder(make_documents(spark, rows), tmp_path)
    )
    assert_native_plan(report_df)
    # Three sources hit the epoch cap, so B and null split the remaining 690 of 1,200 words 1:3.
    targets = {"B": 172.5, "a": 30, "é": 420, "～": 0, "😀": 60, None: 517.5}
    for (source,), docs in group_records(collect_records(report_df), "source").items():
        assert {doc["source_size"] for doc in docs} == {sizes[source]}
        assert all(doc["target"] == pytest.approx(targets[source]) for doc in docs)
        assert abs(sum(doc["taken"] for doc in docs) - targets[source]) <= 5
        assert all(doc["taken"] <= 3 * doc["size"] for doc in docs)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_sampling_matches_sequential_scan_of_each_sorted_source(
    spark, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(6)
    rows = [(n, "w " * rng.randint(0, 90), rng.choice("aaaabc")) for n in range(400)]
    docs_df = make_documents(
        spark, [*rows, rows[0], rows[0], (None, "w w", "a"), (None, "", "b")]
    )
    mixed = collect_records(
        mix_sources(measure_documents(docs_df), assign_cyclic_weights(docs_df))
    )
    assert len(mixed) == 404
    assert_extra_columns_preserved(mixed)
    for source_docs in group_records(mixed, "source").values():
        epochs, remaining_budget = divmod(
            source_docs[0]["target"], source_docs[0]["source_size"]
        )
        for _, tied_docs in sorted(group_records(source_docs, "sampling_key").items()):
            size = sum(doc["size"] for doc in tied_docs)
            expected = epochs + (size / 2 <= remaining_budget) if size else 0
            assert {doc["copies"] for doc in tied_docs} == {expected}
            remaining_budget -= size


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id doc_id", "'w' text", "if(id < 10, 'x', 's') source"
    )
    quality = F.when(F.col("doc_id") % 2 == 0, 1.0).otherwise(0.25)
    weights_df = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    mixed_df = mix_sources(
        measure_documents(docs_df, quality), weights_df, budget_share=0.05
    )
    counts = dict(mixed_df.groupBy(F.col("doc_id") % 2).agg(F.sum("copies")).collect())
    assert counts[0] + counts[1] == 1000 and 3.2 < counts[0] / counts[1] < 4.8
    assert mixed_df.filter("source = 'x' and copies > 0").isEmpty()


def test_weights_cycle_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources_df = spark.range(100).selectExpr("nullif(lpad(id, 2, '0'), '99') source")
    weights = [
        row["weight"]
        for row in collect_records(assign_cyclic_weights(sources_df), "source")
    ]
    assert weights == [1 + i % 3 for i in range(100)]
