"""Tests that task sizes and output file sizes stay small as inputs grow."""

import gzip
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crisper.audits import raw_inputs
from crisper.operators import skew
from crisper.plans import daily, handover, preprocess, star_schema, upserts
from crisper.sources import processed
from crisper.sources.store import Store
from crisper.streaming import chunks
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    data_file_mtimes,
    make_raw_folder,
    receipt,
    report,
)


@pytest.fixture
def busy_day(tmp_path):
    """Create a skewed raw folder in which many stores report the same product and day."""
    records = [report("2024-06-01", f"S{i}", units_sold=i % 7) for i in range(2000)]
    tables = {"store_inventory": records, "product_receipts": [receipt("6/1/2024")] * 2}
    return make_raw_folder(tmp_path / "raw", **tables)


def _total_file_size(folder: Path, pattern: str) -> int:
    sizes = [path.stat().st_size for path in folder.glob(pattern)]
    assert sizes
    return sum(sizes)


def _rows_per_file(folder: Path) -> list[int]:
    return [pq.read_metadata(path).num_rows for path in data_file_mtimes(folder)]


def test_replace_partitions_splits_large_partitions_of_identical_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 20_000)
    store = Store(spark, str(tmp_path))
    df = spark.range(0, 100_050, 1, 2).selectExpr(
        "if(id < 50, 1, 2) AS part", "'a' AS value"
    )
    store.write("t", df.limit(1), partition_by="part")
    store.replace_partitions("t", df, "part", [1, 2])
    assert _rows_per_file(tmp_path / "t" / "part=1") == [50]
    assert max(_rows_per_file(tmp_path / "t" / "part=2")) < 40_000
    assert_tables_equal(store.read("t"), df)


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_large_join_without_hot_keys_increases_parallelism(
    spark, settings, monkeypatch, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(skew, "MAX_PAIRS_PER_TASK", 2000)
    num_keys = 80 * spark.sparkContext.defaultParallelism
    left = spark.range(0, 10 * num_keys, 1, 1).selectExpr("id div 10 AS key", "id AS a")
    joined = skew.inner_join(left, left.toDF("key", "b"), ["key"])
    sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 100 * num_keys and max(sizes) < 4000


def test_bundle_is_written_as_gzipped_json(spark, busy_day, tmp_path):
    loaded = handover.handover_round_trip_run(spark, busy_day, str(tmp_path / "bundle"))
    assert_matches_sql(loaded, "star_rows_with_copies", busy_day)
    pattern = "bundle/fact/part-*"
    text = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob(pattern)
    )
    assert [json.loads(line)["Product_ID"] for line in text.splitlines()] == [
        "P"
    ] * 4000
    assert _total_file_size(tmp_path, pattern) < len(text) / 10


def test_export_compresses_intermediate_chunks(spark, busy_day, tmp_path, monkeypatch):
    monkeypatch.setattr(
        processed, "work_folder", lambda _, label: str(tmp_path / label)
    )
    assert_matches_sql(
        handover.export_result_bundle(spark, busy_day), "bundle_totals", busy_day
    )
    assert _total_file_size(tmp_path, "processed/inventory/*/part-*") < 2000 * 15


def test_duplicate_key_count_is_exact_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    monkeypatch.setattr(skew, "PROBE_HITS_PER_TASK", 2)
    unique = [report("2024-06-01", f"S{i}") for i in range(998)]
    duplicates = [report("6/1/2024", "S0"), *[report("2024-06-02")] * 1001]
    invalid_keys = [report("never"), report("2024-06-02", "")] * 500
    raw_dir = make_raw_folder(
        tmp_path, store_inventory=[*unique, *duplicates, *invalid_keys]
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    checks = raw_inputs.validate_raw_inputs(spark, raw_dir)
    assert checks.filter("check_name = 'key_repeated'").first().failed_rows == 1001
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 3000 / 50


def test_preprocessed_chunks_are_gzipped_by_default(spark, busy_day, tmp_path):
    folder = tmp_path / "processed"
    counts = preprocess.preprocess_all_inputs(spark, busy_day, str(folder))
    assert_matches_sql(counts, "processed_row_counts", busy_day)
    assert_matches_sql(
        star_schema.transform_processed(spark, str(folder)), "facts", busy_day
    )
    (compressed,) = [path.read_bytes() for path in folder.glob("inventory/*/part-*")]
    preprocess.preprocess_all_inputs(spark, busy_day, str(folder), plain_chunks=True)
    (uncompressed,) = [path.read_bytes() for path in folder.glob("inventory/*/part-*")]
    assert gzip.decompress(compressed) == uncompressed


def test_daily_inventory_write_uses_one_shuffle(spark, odd_folder, monkeypatch, capsys):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    original_write = Store.write_unshuffled

    def explain_and_write(store, table, df, *args):
        df.explain("formatted")
        original_write(store, table, df, *args)

    monkeypatch.setattr(Store, "write_unshuffled", explain_and_write)
    merged = upserts.upsert_inventory_corrections(spark, odd_folder)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", capsys.readouterr().out, re.MULTILINE))
        == 1
    )
    assert_matches_sql(merged, "corrected_inventory", odd_folder)


def test_event_decoding_codegen_stays_within_jit_limit(spark, tmp_path, capsys):
    chunks.decode_chunk_events(spark.read.text(str(tmp_path))).explain("codegen")
    sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    # The JVM does not JIT-compile methods with more than 8000 bytes of bytecode.
    assert max(map(int, sizes)) <= 8000


def test_daily_run_compresses_chunks_and_events(spark, busy_day, tmp_path):
    totals = daily.daily_full_run(spark, busy_day, str(tmp_path / "store"))
    assert_matches_sql(totals, "daily_run_totals", busy_day)
    for pattern in ("processed/inventory/*/part-*", "events/part-*"):
        assert _total_file_size(tmp_path, f"store/_runs/1/{pattern}") < 2000 * 15
