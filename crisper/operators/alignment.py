"""Positional joins on row number, for inputs with no common join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from crisper.operators.ordering import with_row_number

# Metadata columns that record a row's position in its source file.
POSITION_COLUMNS = ("row_no", "file_no", "line_no")


def zip_rows(
    left_df: DataFrame,
    left_order: Sequence[str],
    right_df: DataFrame,
    right_order: Sequence[str],
) -> DataFrame:
    """Join two DataFrames on row number (`row_id`), truncating to the shorter one."""
    return with_row_number(left_df, left_order).join(
        with_row_number(right_df, right_order), "row_id"
    )


def rank_rows(df: DataFrame, sort_column: str, columns: Sequence[str]) -> DataFrame:
    """Assign `row_id` by `sort_column`, then file position, and select the available `columns`.

    Without position columns, the selected columns break ties so the result is deterministic.
    """
    input_cols = df.columns
    output_cols = [name for name in columns if name in input_cols]
    position_cols = [name for name in POSITION_COLUMNS if name in input_cols]
    order_cols = [
        name
        for name in dict.fromkeys([sort_column, *(position_cols or output_cols)])
        if name in input_cols
    ]
    projected_df = df.select(*dict.fromkeys([*order_cols, *output_cols]))
    return with_row_number(projected_df, order_cols).select("row_id", *output_cols)
