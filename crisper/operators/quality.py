"""Data quality checks. A suite runs in a single table scan, except for uniqueness checks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.operators.columns import missing_to_null, select_available
from crisper.operators.skew import count_distinct_keys


class DataQualityError(ValueError):
    """Raised when data fails a quality check that the job requires to pass."""


@dataclass(frozen=True)
class Check:
    """A named data quality check. `count_failures` builds an aggregate over the required columns.

    If set, `spare_one_per` builds a key from the same columns, and one row per distinct key is
    excluded from the failure count.
    """

    name: str
    columns: tuple[str, ...]
    count_failures: Callable[..., Column]
    spare_one_per: Callable[..., Sequence[Column]] | None = None


def expect_none(name: str, predicate: Callable[..., Column], *columns: str) -> Check:
    """Expect no row to match the predicate. A null result does not count as a match."""
    return Check(name, columns, lambda *cols: F.count_if(predicate(*cols)))


def expect_unique(
    name: str, key_fn: Callable[..., Sequence[Column]], *columns: str
) -> Check:
    """Expect no duplicate keys. Keys that contain a null are ignored."""

    def count_non_null_keys(*cols: Column) -> Column:
        return F.count_if(reduce(and_, map(F.isnotnull, key_fn(*cols))))

    return Check(name, columns, count_non_null_keys, key_fn)


def expect_column_exists(column: str) -> Check:
    """Expect the column to exist, regardless of its values."""
    return Check(f"{column}_exists", (column,), lambda _: F.lit(0))


def expect_not_null(column: str) -> Check:
    """Expect the column to have no missing values."""
    return expect_none(f"{column}_not_null", F.isnull, column)


def run_checks(
    df: DataFrame, checks: Sequence[Check], suite: str | None = None
) -> DataFrame:
    """Return one result row per check, plus a summary row named `suite` if one is given.

    A check on a missing column fails with zero failed rows.
    """
    available_columns = set(df.columns)
    runnable = {
        check.name: check
        for check in checks
        if available_columns.issuperset(check.columns)
    }
    df = missing_to_null(df)

    def count_failed_rows(check: Check) -> Column:
        cols = [F.col(name) for name in check.columns]
        num_distinct = (
            count_distinct_keys(df, check.spare_one_per(*cols))
            if check.spare_one_per
            else 0
        )
        return (check.count_failures(*cols) - num_distinct).alias(check.name)

    counts_df = df.agg(
        F.count("*").alias("rows_checked"), *map(count_failed_rows, runnable.values())
    )

    def build_result(result_name: str, check_names: Sequence[str]) -> Column:
        failed_rows = sum(
            (F.col(name) for name in check_names if name in runnable),
            F.lit(0).cast("bigint"),
        )
        all_ran = all(name in runnable for name in check_names)
        return F.struct(
            F.lit(result_name).alias("check_name"),
            "rows_checked",
            failed_rows.alias("failed_rows"),
            ((failed_rows == 0) & all_ran).alias("passed"),
        )

    results = [build_result(check.name, [check.name]) for check in checks]
    if suite:
        results.append(build_result(suite, [check.name for check in checks]))
    return counts_df.select(F.inline(F.array(*results)))


def failed_checks(report: DataFrame) -> list[str]:
    """Return the sorted names of the failed checks in a report."""
    failed_df = select_available(
        report.filter(~F.col("passed")), ["dataset", "check_name"]
    )
    return sorted(".".join(row) for row in failed_df.collect())


def require_passed(report: DataFrame) -> None:
    """Raise `DataQualityError` unless every check in the report passed."""
    if failed := failed_checks(report):
        raise DataQualityError(f"failed checks: {', '.join(failed)}")


def table_counts(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's row count and, if it has a control column, its control total."""
    column_by_table = control_columns or {}

    def select_count_inputs(name: str, df: DataFrame) -> DataFrame:
        control_value = (
            F.col(column_by_table[name]) if name in column_by_table else F.lit(None)
        )
        return df.select(F.lit(name), F.lit(True), control_value.cast("bigint"))

    # Add an uncounted placeholder row per table so that empty tables appear in the result.
    names_df = next(iter(tables.values())).sparkSession.tvf.explode(F.lit(list(tables)))
    combined_df = names_df.selectExpr(
        "col AS table_name", "false AS counts", "bigint(null) AS value"
    )
    combined_df = reduce(
        DataFrame.union, map(select_count_inputs, tables, tables.values()), combined_df
    )
    control_total = F.when(
        F.col("table_name").isin(list(column_by_table)), total("value")
    )
    return combined_df.groupBy("table_name").agg(
        F.count_if("counts").alias("row_count"), control_total.alias("control_total")
    )
