"""Round-trip tests for CSV files, the processed folder and the store."""

from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from crisper.inputs import DAILY_ROWS_SETTING, Inputs
from crisper.operators.columns import missing_to_null
from crisper.operators.ordering import latest
from crisper.schemas import CHUNK_SCHEMA
from crisper.sources.compaction import compact
from crisper.sources.csv_files import (
    infer_kinds,
    read_csv,
    read_csv_inferred,
    read_text_columns,
    write_csv,
)
from crisper.sources.latest_rows import LatestRows
from crisper.sources.processed import ProcessedFolder
from crisper.sources.raw import SPLITTABLE_SETTING, read_raw
from crisper.sources.store import Store
from tests.odd_rows import HEADER
from tests.support import (
    assert_tables_equal,
    data_file_mtimes,
    make_raw_folder,
    report,
    sorted_rows,
)

keep_latest = partial(latest, keys=["key"], order=["version"])


@pytest.mark.parametrize(
    "table", ["product_receipts", "store_inventory", "promo_customers"]
)
def test_raw_csv_matches_raw_parquet(spark, odd_folder, tmp_path, table):
    write_csv(
        spark.read.parquet(f"{odd_folder}/{table}.parquet"), f"{tmp_path}/{table}.csv"
    )
    assert_tables_equal(
        missing_to_null(read_raw(spark, str(tmp_path), table)),
        missing_to_null(read_raw(spark, odd_folder, table)),
    )


def test_csv_without_line_numbers_is_numbered_in_file_order(
    spark, tmp_path, as_if_large
):
    folder = tmp_path / "store_inventory.csv"
    folder.mkdir()
    for name, sales in {"b.csv": range(4, 40), "a.csv": range(1, 4)}.items():
        lines = [
            "Units Sold,Remark,Date",
            *(f'{sold}.0,"x\ny",1/2/2024' for sold in sales),
        ]
        (folder / name).write_bytes("\r\n".join(lines).encode())
    df = read_raw(spark, str(tmp_path), "store_inventory")
    assert df.columns == ["line_no", "inventory_date", "units_sold"]
    assert sorted_rows(df) == [(number, "1/2/2024", number) for number in range(1, 40)]


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1k", SPLITTABLE_SETTING: "true"})
    lines = ["Units Sold", *map(str, range(1, 2000))]
    (tmp_path / "store_inventory.csv").write_text("\n".join(lines))
    df = read_raw(spark, str(tmp_path), "store_inventory")
    assert sorted_rows(df) == [(number, number) for number in range(1, 2000)]


def test_materialized_daily_rows_are_reused_until_inventory_changes(
    spark, tmp_path, settings
):
    settings({DAILY_ROWS_SETTING: str(tmp_path / "kept")})
    for sold in (1, 2):
        lines = [report("6/1/2024", units_sold=sold)] * 2
        raw_dir = make_raw_folder(tmp_path / "raw", store_inventory=lines)
        assert sorted_rows(Inputs(spark, raw_dir).daily.select("units_sold")) == [
            (sold,)
        ]
    mtimes_before = data_file_mtimes(tmp_path / "kept")
    assert (
        Inputs(spark, raw_dir).daily.count() == 1
        and data_file_mtimes(tmp_path / "kept") == mtimes_before
    )


@pytest.mark.parametrize("step", [1, -1])
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, step):
    contents = [
        "",
        "a,b\n1,2\n",
        '\ufeffB,"x,y",A\r\n4,"\r\n",3\r\n',
        "\nb\n6\n",
        "a,b\n",
    ]
    for index, content in enumerate(contents[::step]):
        (tmp_path / f"file {index}.csv").write_bytes(content.encode())
    df = read_csv(spark, str(tmp_path), {"a": "int", "b": "int", "c": "int"})
    assert sorted_rows(df) == [(None, 6), (1, 2), (3, 4)]


def test_type_inference_reports_counts_and_widens_large_integers(spark, tmp_path):
    (tmp_path / "data.csv").write_text(
        f"small,big,huge\n1,{10**23},{10**40}\n,2,3\n,,4\n"
    )
    assert sorted_rows(infer_kinds(read_text_columns(spark, str(tmp_path)))) == [
        ("big", 2, "integer", 2, 3),
        ("huge", 3, "integer", 3, 3),
        ("small", 1, "integer", 1, 3),
    ]
    assert sorted_rows(read_csv_inferred(spark, str(tmp_path)))[-1] == (
        1,
        Decimal(10**23),
        str(10**40),
    )


def test_types_are_inferred_from_every_row(spark, tmp_path):
    lines = [
        "n,x,day,junk,loose,none",
        *["1,2,2024-01-05,2024-01-05,1,"] * 3000,
        "-4,2.5,,n/a,1d,",
    ]
    (tmp_path / "data.csv").write_text("\n".join(lines))
    dtypes = [dtype for _, dtype in read_csv_inferred(spark, str(tmp_path)).dtypes]
    assert dtypes == ["bigint", "double", "date", "string", "string", "string"]


def test_rerun_overwrites_chunks_and_splits_large_days(spark, odd_folder, tmp_path):
    processed = ProcessedFolder(spark, str(tmp_path))
    df = Inputs(spark, odd_folder).perishable_lines
    processed.write_chunks(df)
    single_day_df = df.filter("day = '2024-03-01'")
    processed.write_chunks(single_day_df, file_bytes=20_000)
    part_files = list(tmp_path.rglob("part-*.csv"))
    assert len(part_files) > 1
    assert {path.read_text().splitlines()[0] for path in part_files} == {
        ",".join(HEADER)
    }
    assert sorted_rows(processed.read_chunks().groupBy("chunk_name").count()) == [
        ("inventory_chunk_0_2024-03-01.csv", single_day_df.count())
    ]


def test_chunk_files_respect_byte_limit_with_skewed_row_sizes(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "id line_no",
        "date'2024-01-01' day",
        "if(id < 1000, repeat('x', 5000), '') weather_condition",
    )
    ProcessedFolder(spark, str(tmp_path)).write_chunks(df, file_bytes=1_000_000)
    assert max(path.stat().st_size for path in tmp_path.rglob("part-*.csv")) < 1_000_000


def test_chunks_are_discovered_by_filename_pattern(spark, tmp_path):
    processed = ProcessedFolder(spark, str(tmp_path))
    (tmp_path / "inventory_notes.csv").write_text("Date,Product_ID\n2024-01-01,other\n")
    assert processed.read_chunks().dtypes == [
        ("chunk_name", "string"),
        *CHUNK_SCHEMA.items(),
    ]
    assert processed.read_chunks().isEmpty()
    (tmp_path / "inventory_chunk_5.csv").write_text("Product_ID,Date\nP1,2024-01-06\n")
    assert sorted_rows(processed.read_chunks()) == [
        ("inventory_chunk_5.csv", date(2024, 1, 6), "P1")
    ]
    with pytest.raises(FileExistsError):
        processed.write_chunks(processed.read_chunks())


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "part int, key string, version int"
    )


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_store_supports_append_and_overwrite(spark, tmp_path, table, file_format):
    store = Store(spark, str(tmp_path), file_format)
    store.write("t", table((1, "a", 1)), "append")
    store.write("t", table((1, "a", 1)).selectExpr("*", "'new' AS extra"), "append")
    assert sorted_rows(store.read("t")) == [(1, "a", 1, None), (1, "a", 1, "new")]
    store.write("t", table(), partition_by="part")
    assert_tables_equal(store.read("t"), table())


def test_partially_written_table_is_treated_as_missing(
    spark, tmp_path, table, stop_once
):
    store = Store(spark, str(tmp_path))
    stop_once(DataFrameWriter, "save")
    with pytest.raises(InterruptedError):
        store.write("t", table((1, "a", 1)))
    assert not store.has("t")
    with pytest.raises(FileNotFoundError):
        store.read("t")
    assert sorted_rows(store.publish("t", table((1, "a", 2)))) == [(1, "a", 2)]


def test_publish_in_append_mode_returns_only_new_rows(spark, tmp_path, table):
    store = Store(spark, str(tmp_path / "with space"))
    store.write("t", table((1, "a", 1)), partition_by="part")
    assert sorted_rows(store.publish("t", table((1, "b", 1)), "append")) == [
        (1, "b", 1)
    ]
    assert store.publish("t", table(), "append").isEmpty()


def test_append_once_is_idempotent_per_load_id(spark, tmp_path, table):
    store = Store(spark, str(tmp_path))
    for load_id in ("1", "2", "2"):
        store.append_once("t", table((1, "a", 1)), load_id, partition_by="part")
    assert sorted_rows(store.read("t")) == [(1, "a", 1)] * 2


def test_merge_rejects_mismatched_partitioning(spark, tmp_path, table):
    store = Store(spark, str(tmp_path))
    store.write("t", table((1, "a", 1)))
    with pytest.raises(ValueError, match="partitioned by"):
        store.merge("t", table((1, "a", 2)), "part", keep_latest)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, table):
    store = Store(spark, str(tmp_path))
    store.merge("t", table((1, "a", 1), (2, "b", 1), (2, "c", 1)), "part", keep_latest)
    mtimes_before = data_file_mtimes(tmp_path / "t" / "part=1")
    assert sorted(
        store.merge("t", table((2, "b", 2), (3, "d", 1)), "part", keep_latest)
    ) == [2, 3]
    assert sorted_rows(store.read("t")) == [
        (1, "a", 1),
        (2, "b", 2),
        (2, "c", 1),
        (3, "d", 1),
    ]
    store.replace_partitions("t", table(), "part", [2, 3, 4])
    assert sorted_rows(store.read("t")) == [(1, "a", 1)]
    assert data_file_mtimes(tmp_path / "t" / "part=1") == mtimes_before


def test_merge_recovers_from_interrupted_partition_swap(
    spark, tmp_path, table, monkeypatch
):
    store = Store(spark, str(tmp_path))
    store.merge("t", table((1, "a", 1), (1, "b", 1)), "part", keep_latest)

    def delete_files_and_interrupt(*_):
        for path in data_file_mtimes(tmp_path / "t"):
            Path(path).unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_overwrite_partitions", delete_files_and_interrupt)
        store.merge("t", table((1, "b", 2)), "part", keep_latest)
    store.merge("t", table((1, "b", 2)), "part", keep_latest)
    assert sorted_rows(store.read("t")) == [(1, "a", 1), (1, "b", 2)]


def test_latest_rows_upsert_is_append_only_until_compaction(spark, tmp_path, table):
    latest_rows = LatestRows(
        Store(spark, str(tmp_path)), "t", ["key"], ["version"], max_recent_files=2
    )
    latest_rows.upsert(table(*[(1, f"{number**7}", 1) for number in range(2000)]))
    first_batch_mtimes = data_file_mtimes(tmp_path / "t")
    latest_rows.upsert(table((2, "0", 3)))
    assert first_batch_mtimes.items() < data_file_mtimes(tmp_path / "t").items()

    latest_rows.upsert(table((3, "0", 2)))
    compacted_mtimes = data_file_mtimes(tmp_path / "t" / "tier=settled")
    for version in (5, 5, 4):
        latest_rows.upsert(table((version, "1", version)))
    assert data_file_mtimes(tmp_path / "t" / "tier=settled") == compacted_mtimes
    assert len(data_file_mtimes(tmp_path / "t" / "tier=recent")) <= 2
    assert sorted_rows(latest_rows.read().filter("part > 1")) == [
        (2, "0", 3),
        (5, "1", 5),
    ]
    assert latest_rows.read().count() == 2000


def test_compaction_writes_large_partitions_as_multiple_large_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = spark.range(0, 30_000, 1, 30).selectExpr("1 AS part", "xxhash64(id) AS value")
    store.write_unshuffled("t", df, "append", ["part"])
    compact(store, "t", 20_000)
    sizes = [Path(path).stat().st_size for path in data_file_mtimes(tmp_path / "t")]
    assert 1 < len(sizes) < 10 and min(sizes) >= 20_000
    assert_tables_equal(store.read("t"), df)
