"""Tests that streaming output is independent of micro-batch boundaries and job interruptions."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from crisper.inputs import Inputs
from crisper.models import stockout
from crisper.models.evaluation import evaluate_classifier
from crisper.sources.processed import ProcessedFolder
from crisper.sources.store import Store
from crisper.streaming import (
    chunks,
    ingest,
    live_figures,
    live_tables,
    monitors,
    scoring,
)
from crisper.streaming.runner import TriggerConfig
from tests.odd_rows import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    data_file_mtimes,
    parametrize_jobs,
    make_raw_folder,
    report,
    sorted_rows,
    sample_folder,
    write_table,
)
from tests.test_statements import STATEMENTS

HOT_DAY = {"weather_date": "2024-06-03", "meantemp": 30.0, "humidity": 90.0}


@pytest.fixture
def deliver(tmp_path):
    """Return a function that adds a new message file to the raw folder."""
    source_dir = tmp_path / "raw" / "chunk_messages.parquet"
    source_dir.mkdir(parents=True)

    def add_message_file(messages):
        write_table(
            staging_path := tmp_path / "arriving.parquet", "chunk_messages", messages
        )
        staging_path.rename(source_dir / f"{len(list(source_dir.iterdir()))}.parquet")

    return add_message_file


def make_message(message_id, *lines, hour=0):
    data = "\n".join(["Date,Store ID,Product ID,Category,Inventory Level", *lines])
    return {
        "message_id": message_id,
        "enqueued_at": datetime(2024, 3, 8) + timedelta(hours=hour),
        "body": json.dumps({"file": "inventory_chunk_1_2024-06-03.csv", "data": data}),
    }


@parametrize_jobs(
    ingest.stream_ingest_inventory,
    live_tables.stream_replace_resent_chunks,
    live_tables.stream_latest_stock,
    live_figures.stream_low_stock_alerts,
    live_figures.stream_dashboard_kpis,
    live_figures.stream_rolling_sales,
    monitors.stream_late_chunks,
    monitors.stream_silent_stores,
)
def test_exactly_once_across_batches_replays_and_restart(
    spark, tmp_path, deliver, stop_once, job
):
    tables = make_edge_case_tables()
    messages = tables.pop("chunk_messages")
    raw_dir = make_raw_folder(tmp_path / "raw", **tables)
    store_dir = str(tmp_path / "store")
    deliver(messages[:70])
    job(spark, raw_dir, store_dir)

    deliver(messages[50:])
    is_append_only = job in (
        ingest.stream_ingest_inventory,
        live_tables.stream_latest_stock,
    )
    stop_once(
        *(
            (DataFrameWriter, "save")
            if is_append_only
            else (Store, "_overwrite_partitions")
        )
    )
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, raw_dir, store_dir)

    assert_matches_sql(job(spark, raw_dir, store_dir), STATEMENTS[job], raw_dir)
    if job is ingest.stream_ingest_inventory:
        assert_matches_sql(
            ingest.stream_dead_letters(spark, raw_dir, store_dir),
            "dead_letters",
            raw_dir,
        )


def test_correction_retracts_last_remaining_alert_for_day(spark, tmp_path, deliver):
    raw_dir = make_raw_folder(tmp_path / "raw", weather_recent=[HOT_DAY])
    store_dir = str(tmp_path / "store")
    deliver([make_message(1, "2024-06-03,S,P,Dairy,49")])
    assert live_figures.stream_low_stock_alerts(spark, raw_dir, store_dir).count() == 1
    deliver([make_message(2, "2024-06-03,S,P,Dairy,50")])
    assert live_figures.stream_low_stock_alerts(spark, raw_dir, store_dir).isEmpty()


def test_late_weather_raises_alerts_when_restated(spark, tmp_path, deliver):
    raw_dir = make_raw_folder(tmp_path / "raw")
    store_dir = str(tmp_path / "store")
    deliver([make_message(1, "2024-06-03,S,P,Dairy,49")])
    assert live_figures.stream_low_stock_alerts(spark, raw_dir, store_dir).isEmpty()
    make_raw_folder(tmp_path / "raw", weather_recent=[HOT_DAY])
    assert (
        live_figures.stream_low_stock_alerts(
            spark, raw_dir, store_dir, restate=True
        ).count()
        == 1
    )


def test_empty_resend_supersedes_late_arriving_older_versions(spark, tmp_path, deliver):
    raw_dir = make_raw_folder(tmp_path / "raw")
    deliver([make_message(1, "6/3/2024,S,P,Dairy,1")])
    deliver([make_message(3)])
    deliver([make_message(2, "6/3/2024,S,P,Dairy,2")])
    assert live_tables.stream_replace_resent_chunks(
        spark, raw_dir, pace=TriggerConfig(max_files=1)
    ).isEmpty()


def test_reporting_gap_must_exceed_two_days(spark, tmp_path, deliver):
    line = "2024-06-03,S,P,Dairy,1"
    messages = [
        make_message(index, line, hour=hour) for index, hour in enumerate([0, 48, 96.5])
    ]
    deliver([*messages, {**make_message(9, hour=200), "body": "ping"}])
    gaps = monitors.stream_silent_stores(spark, make_raw_folder(tmp_path / "raw"))
    assert sorted_rows(gaps.selectExpr("silent_hours", "heard_again IS NULL")) == [
        (48, False),
        (103, True),
    ]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, deliver):
    raw_dir = make_raw_folder(tmp_path / "raw")
    store_dir = tmp_path / "store"
    commits_dir = store_dir / "_checkpoints" / "stock" / "commits"
    with ThreadPoolExecutor(1) as pool:
        args = (spark, raw_dir, str(store_dir), TriggerConfig("1 second"))
        future = pool.submit(live_tables.stream_latest_stock, *args)
        deadline = time.monotonic() + 120
        for batch_id in range(2):
            deliver([make_message(batch_id, f"2024-06-03,S,P,Dairy,{batch_id}")])
            while (
                not (commits_dir / str(batch_id)).exists()
                and time.monotonic() < deadline
            ):
                time.sleep(0.1)
        for query in spark.streams.active:
            query.stop()
    assert sorted_rows(future.result().select("inventory_level")) == [(1,)]


def test_feed_without_files_returns_empty_table(spark, tmp_path, deliver):
    assert live_tables.stream_latest_stock(
        spark, make_raw_folder(tmp_path / "raw")
    ).isEmpty()


def test_each_chunk_file_is_published_once_and_unchanged(spark, odd_folder, tmp_path):
    folder = tmp_path / "processed"
    sink = f"{tmp_path}/sink"
    checkpoint = f"{tmp_path}/checkpoint"
    processed = ProcessedFolder(spark, str(folder))
    processed.write_chunks(
        Inputs(spark, odd_folder).perishable_lines, file_bytes=20_000
    )
    chunks.publish_chunks(processed, sink, checkpoint, TriggerConfig(max_files=20))
    assert_tables_equal(
        chunks.decode_chunk_events(spark.read.text(sink)).drop("file"),
        processed.read_chunks().drop("chunk_name"),
    )

    contents = [path.read_bytes().decode() for path in folder.rglob("part-*.csv")]
    (folder / "inventory_chunk_99_2024-12-24.csv").write_text(
        late_content := "Date\n2024-12-24\n"
    )
    (folder / "notes.csv").write_text("not a chunk\n")
    for _ in range(2):
        chunks.publish_chunks(processed, sink, checkpoint)
    events = [json.loads(row.value) for row in spark.read.text(sink).collect()]
    assert sorted(event["data"] for event in events) == sorted(
        [*contents, late_content]
    )
    assert len({event["file"] for event in events}) == len(events)


def test_publisher_restart_sends_no_duplicates(spark, odd_folder, tmp_path):
    for _ in range(2):
        result = chunks.stream_publish_chunks(
            spark, odd_folder, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert_matches_sql(result, "published_days", odd_folder)


def test_late_arriving_lines_are_published_once(spark, tmp_path):
    initial_lines = [report("2024-06-01", units_sold=1)] * 2
    late_line = report("2024-06-02", units_sold=5)
    for lines in (
        initial_lines,
        [*initial_lines, initial_lines[0], late_line],
        [late_line],
    ):
        raw_dir = make_raw_folder(tmp_path / "raw", store_inventory=lines)
        result = chunks.stream_publish_chunks(
            spark, raw_dir, f"{tmp_path}/in", f"{tmp_path}/out"
        )
    assert sorted_rows(result) == [
        (date(2024, 6, 1), 3, 3, 2),
        (date(2024, 6, 2), 1, 5, 1),
    ]


def test_event_ingestion_partitions_by_day_and_survives_restart(
    spark, tmp_path, stop_once
):
    (events_dir := tmp_path / "events").mkdir()
    for index, day in enumerate(["2024-06-01", "2024-06-02", "2024-06-01", ""]):
        event = {"file": f"{index}.csv", "data": f"Date,Units Sold\n{day},{index}\n"}
        (events_dir / f"{index}.txt").write_text(json.dumps(event))
    store = Store(spark, str(tmp_path / "store"))
    args = (
        store,
        "lines",
        str(events_dir),
        f"{tmp_path}/checkpoint",
        TriggerConfig(max_files=2),
    )
    stop_once(Store, "append_once")
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        chunks.ingest_chunk_events(*args)
    chunks.ingest_chunk_events(*args)

    assert sorted_rows(store.read("lines").select("units_sold")) == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]
    first_day_df = store.read_partitions("lines", "day", [date(2024, 6, 1)])
    assert sorted_rows(first_day_df.select("units_sold")) == [(0,), (2,)]


@pytest.mark.parametrize("event", ['{"file": "cut', '{"file": "a.csv"}'])
def test_malformed_event_fails_ingestion(spark, tmp_path, event):
    (events_dir := tmp_path / "events").mkdir()
    (events_dir / "0.txt").write_text(event)
    with pytest.raises(StreamingQueryException):
        chunks.ingest_chunk_events(
            Store(spark), "t", str(events_dir), f"{tmp_path}/checkpoint"
        )


def test_ingests_message_body_over_twenty_million_characters(spark, tmp_path, deliver):
    lines = [
        "1st remark,Date,Store ID,Product ID",
        *[f"{'x' * 3000},2024-06-03,S,P"] * 7000,
    ]
    body = json.dumps({"file": "7", "data": "\n".join(lines)})
    deliver([{**make_message(1), "body": body}])
    assert (
        ingest.stream_ingest_inventory(spark, make_raw_folder(tmp_path / "raw")).count()
        == 7000
    )


def test_rolling_windows_can_start_before_year_one(spark, tmp_path, deliver):
    for message_id in (1, 2):
        deliver([make_message(message_id, "0001-01-01,S,P,Dairy,1")])
    raw_dir = make_raw_folder(tmp_path / "raw")
    assert (
        live_figures.stream_rolling_sales(
            spark, raw_dir, pace=TriggerConfig(max_files=1)
        ).count()
        == 7
    )


@pytest.mark.parametrize(
    "job, table",
    [
        (monitors.stream_late_chunks, monitors.LATE_REPORTS),
        (monitors.stream_silent_stores, monitors.STORE_REPORTING_GAPS),
    ],
)
def test_monitors_write_results_per_micro_batch(
    spark, tmp_path, deliver, stop_once, job, table
):
    deliver(
        [make_message(hour, "2024-06-03,S,P,Dairy,1", hour=hour) for hour in (0, 99)]
    )
    store = Store(spark, str(tmp_path / "store"))
    stop_once(TriggerConfig, "run")
    with pytest.raises(InterruptedError):
        job(spark, make_raw_folder(tmp_path / "raw"), store.root)
    assert store.read(table).count() == 1


def test_interrupted_compaction_recovers_and_ingestion_resumes(
    spark, tmp_path, deliver, stop_once
):
    messages = make_edge_case_tables()["chunk_messages"]
    raw_dir = make_raw_folder(tmp_path / "raw")
    store = Store(spark, str(tmp_path / "store"))
    for batch in (messages[:40], messages[40:90]):
        deliver(batch)
    ingest.stream_ingest_inventory(
        spark, raw_dir, store.root, TriggerConfig(max_files=1)
    )
    file_count_before = len(data_file_mtimes(store.path(ingest.FEED_INVENTORY)))

    stop_once(Store, "_overwrite_partitions")
    with pytest.raises(InterruptedError):
        ingest.compact_feed_store(spark, store.root)
    partitions = ingest.compact_feed_store(spark, store.root).collect()
    assert {row.files_after for row in partitions} == {1} and len(
        partitions
    ) < file_count_before
    seen_df = store.read(ingest.SEEN_MESSAGES)
    assert (
        len(seen_df.inputFiles())
        == seen_df.select(ingest.ENQUEUED_ON).distinct().count()
    )
    compacted_mtimes = data_file_mtimes(store.root)
    ingest.compact_feed_store(spark, store.root)
    assert data_file_mtimes(store.root) == compacted_mtimes

    deliver(messages)
    assert_matches_sql(
        ingest.stream_ingest_inventory(spark, raw_dir, store.root), "feed_rows", raw_dir
    )


def test_saved_model_scores_feed_and_corrections_replace_scores(
    spark, tmp_path, deliver
):
    model_dir = str(tmp_path / "models")
    sample_dir = sample_folder("sf0.01")
    stockout.learn_stockout_risk(spark, sample_dir, model_dir)
    scores = scoring.stream_score_feed(spark, sample_dir, model_dir)
    metrics = evaluate_classifier(scores, scores.stockout_probability, "sold_out")
    assert metrics["auc"] >= 0.85
    assert metrics["mean_probability"] == pytest.approx(
        metrics["observed_share"], abs=0.01
    )

    deliver(
        [make_message(2, "2024-06-03,new,new,Dairy,0", "2024-06-04,new,new,Dairy,")]
    )
    deliver([make_message(1, "2024-06-03,new,new,Dairy,90")])
    raw_dir = make_raw_folder(tmp_path / "raw")
    single_file_trigger = TriggerConfig(max_files=1)
    rows = scoring.stream_score_feed(
        spark, raw_dir, model_dir, pace=single_file_trigger
    ).collect()
    assert [(row.message_id, row.sold_out) for row in rows] == [(2, None)] * 2
    assert all(0 <= row.stockout_probability <= 1 for row in rows)
    with pytest.raises(FileNotFoundError):
        scoring.stream_score_feed(spark, raw_dir, str(tmp_path / "no model"))
