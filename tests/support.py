"""Helpers for comparing Spark results with DuckDB and building small test inputs."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from crisper.schemas import RAW_TABLE_SCHEMAS
from crisper.statements import build_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parametrize_jobs(*jobs):
    """Parametrize a test over the given jobs, passing each as the `job` argument."""
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def sample_folder(scale_factor: str) -> str:
    """The folder of sample tables at that scale."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write a raw Parquet table. Missing fields are null; `line_no` defaults to the row number."""
    column_types = RAW_TABLE_SCHEMAS[table_name]
    numbered_records = [
        {"line_no": line_no, **record} for line_no, record in enumerate(records, 1)
    ]
    schema = pa.schema(
        {name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )
    table = pa.Table.from_pylist(numbered_records, schema)
    if table_name == "product_receipts":
        table = table.rename_columns({"category": "catagory"})
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def make_raw_folder(folder: Path, **tables: list[dict]) -> str:
    """Write all raw tables, empty by default, skipping any that already exist as directories."""
    for table_name in RAW_TABLE_SCHEMAS:
        if not (path := folder / f"{table_name}.parquet").is_dir():
            write_table(path, table_name, tables.get(table_name, []))
    return str(folder)


def report(day: object, store: str = "S", product: str = "P", **overrides) -> dict:
    """Build an inventory record for a perishable product."""
    base_fields = {"inventory_date": str(day), "store_id": store, "product_id": product}
    return {**base_fields, "category": "Dairy", **overrides}


def receipt(
    day: object, product: str = "P", stock: int | None = 10, **overrides
) -> dict:
    """Build a receipt record for a perishable product."""
    base_fields = {
        "date_received": str(day),
        "product_id": product,
        "stock_quantity": stock,
    }
    return {**base_fields, "category": "Dairy", **overrides}


def data_file_mtimes(folder: Path | str) -> dict[str, int]:
    """Map each Parquet part file under `folder` to its mtime. Fail if there are none."""
    mtimes = {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("part-*.parquet")
    }
    assert mtimes
    return mtimes


def group_records(records: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    """Group records by the given key columns."""
    groups = {}
    for record in records:
        groups.setdefault(tuple(record[key] for key in keys), []).append(record)
    return groups


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a query in DuckDB with the raw tables in `folder` registered as views."""
    with duckdb.connect() as connection:
        for table_name in RAW_TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, and DuckDB would rely on them without can_have_nan.
            scan_sql = f"read_parquet('{file_pattern}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM {scan_sql}")
        return connection.sql(sql).to_arrow_table()


def run_statement(statement_name: str, folder: str) -> list[dict]:
    """Run one of the library's SQL statements in DuckDB and return its rows."""
    return run_sql(build_statement(statement_name), folder).to_pylist()


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted in an order that tolerates floating-point error."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(row: tuple) -> list[tuple]:
        return [
            () if row[i] is None else (round(row[i], 6) if is_float[i] else row[i],)
            for i in column_order
        ]

    return sorted(rows, key=sort_key)


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows (including duplicates) match, ignoring row order."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_agree, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def assert_matches_sql(actual: DataFrame, statement_name: str, folder: str) -> None:
    """Assert that `actual` matches the result of the library's named SQL statement."""
    assert_tables_equal(actual, run_sql(build_statement(statement_name), folder))


def _agree(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
