"""Row numbers, running sums and forward fills over tables or groups too large for one task.

A plain window sorts each group, or the whole table, in a single task. This module instead
range-partitions rows into blocks by sort key. Each block runs its own window, and a summary of
at most two rows per block supplies the prefix aggregate of the preceding blocks. Rows are shuffled
once, and block assignment depends only on the key, so task retries are deterministic.

`order` lists column names, sorted ascending with nulls first, and must have no ties within a group.

The input is sampled and may be scanned twice. If it is expensive to compute, pass as `like` a
cheaper DataFrame whose groups are at least as large. The input is then materialized first if it
needs range partitioning.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from crisper.operators.columns import evaluated_once
from crisper.operators.skew import find_frequent_keys, probe
from crisper.session import materialize, get_shuffle_partitions

# Approximate sampled keys per block for choosing bounds, giving blocks of about 5,000 rows or more.
PROBED_KEYS_PER_BLOCK = 50

_BLOCK = "_block"


@dataclass(frozen=True)
class _Accumulator:
    """Functions to aggregate over a window, aggregate a whole block, and merge partial results."""

    running: Callable[[Column], Column]
    whole_block: Callable[[Column, Column], Column]
    continued: Callable[[Column, Column], Column]


_SUM = _Accumulator(
    running=F.sum,
    whole_block=lambda value, _: F.sum(value),
    continued=lambda prefix, current: F.coalesce(prefix + current, current, prefix),
)
_LAST_NON_NULL = _Accumulator(
    running=lambda value: F.last(value, ignorenulls=True),
    whole_block=lambda value, sort_key: F.max_by(
        value, F.when(value.isNotNull(), sort_key)
    ),
    continued=lambda prefix, current: F.coalesce(current, prefix),
)


def with_row_number(
    rows: DataFrame, order: Sequence[str], name: str = "row_id"
) -> DataFrame:
    """Add a consecutive, 1-based row number in the given order."""
    return with_running_sums(rows, order, {name: F.lit(1)})


def with_running_sums(
    rows: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, Column],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each entry in `sums`."""
    return _accumulate(
        rows, order, by, like, {name: (value, _SUM) for name, value in sums.items()}
    )


def forward_fill(
    rows: DataFrame,
    order: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str] = (),
    like: DataFrame | None = None,
    number_as: str | None = None,
) -> DataFrame:
    """Fill nulls with the previous non-null value in the group. Leading nulls are preserved.

    If `number_as` is set, the same pass also adds a per-group row number with that name.
    """
    outputs = {name: (F.col(name), _LAST_NON_NULL) for name in columns}
    if number_as:
        outputs[number_as] = (F.lit(1), _SUM)
    return _accumulate(rows, order, by, like, outputs)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key in the given order, treating nulls as earliest.

    Spark also applies the top-1 limit on the map side, so a hot key is not shuffled in full.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[F.desc_nulls_last(name) for name in order]
    )
    ranked_df = rows.withColumn("_age", F.row_number().over(window))
    return ranked_df.filter(F.col("_age") == 1).drop("_age")


def _accumulate(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str],
    like: DataFrame | None,
    outputs: Mapping[str, tuple[Column, _Accumulator]],
) -> DataFrame:
    agg_specs = [(name, value, acc) for name, (value, acc) in outputs.items()]

    def running_aggregates(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: acc.running(value).over(running_window)
            for name, value, acc in agg_specs
        }

    if by and not find_frequent_keys(probe(rows if like is None else like), by).count():
        return rows.withColumns(running_aggregates(*by))

    rows = rows if like is None else materialize(rows)
    bounds = _RangeBounds(rows, [*by, *order])
    blocks_df = bounds.assign_blocks(rows)
    partial_df = blocks_df.repartitionById(bounds.blocks, _BLOCK).withColumns(
        running_aggregates(_BLOCK, *by)
    )
    if bounds.blocks == 1:
        return partial_df.drop(_BLOCK)

    # Only groups that span a range boundary have rows in more than one block.
    spanning_df = blocks_df.filter(bounds.cut_through(by)) if by else blocks_df
    sort_key = F.struct(*order) if len(order) > 1 else F.col(order[0])
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    join_key = F.struct(_BLOCK, *by) if by else F.col(_BLOCK)
    prefix_df = (
        spanning_df.groupBy(_BLOCK, *by)
        .agg(
            *[
                acc.whole_block(value, sort_key).alias(name)
                for name, value, acc in agg_specs
            ]
        )
        .select(
            join_key.alias("_stretch"),
            *[
                acc.running(F.col(name)).over(prefix_window).alias(f"_to_{name}")
                for name, _, acc in agg_specs
            ],
        )
    )
    merged_cols = {
        name: acc.continued(F.col(f"_to_{name}"), F.col(name))
        for name, _, acc in agg_specs
    }
    return (
        partial_df.join(F.broadcast(prefix_df), join_key == F.col("_stretch"), "left")
        .withColumns(merged_cols)
        .drop(_BLOCK, *prefix_df.columns)
    )


class _RangeBounds:
    """Ascending range bounds that split rows into roughly equal blocks, at most one per task."""

    def __init__(self, rows: DataFrame, key_columns: Sequence[str]):
        self.key = F.struct(*key_columns)
        sample_df = probe(rows).select(self.key.alias("key"))
        self.key_type = sample_df.schema["key"].dataType
        sample_size = sample_df.count()
        num_blocks = min(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(sample_size / PROBED_KEYS_PER_BLOCK),
        )
        self.as_json = []
        if num_blocks > 1:
            subsample_df = sample_df.sample(
                min(1.0, num_blocks * PROBED_KEYS_PER_BLOCK / sample_size), seed=1
            )
            keys = F.sort_array(F.collect_list("key")).alias("keys")
            quantiles = F.transform(
                F.sequence(F.lit(1), F.lit(num_blocks - 1)),
                lambda i: F.to_json(
                    F.get("keys", (i / num_blocks * F.size("keys")).cast("int"))
                ),
            )
            self.as_json = (
                subsample_df.agg(keys).select(F.array_compact(quantiles)).first()[0]
            )
        self.blocks = len(self.as_json) + 1

    def assign_blocks(self, rows: DataFrame) -> DataFrame:
        """Add each row's block ID (the number of bounds below its key) using binary search."""
        block_id = F.col(_BLOCK)
        rows = rows.withColumns({"_key": self.key, _BLOCK: F.lit(0)})
        for bit in reversed(range(len(self.as_json).bit_length())):
            pivots = self._array(self.as_json[2**bit - 1 :: 2 ** (bit + 1)])
            is_above_pivot = F.when(
                F.get(pivots, block_id) < F.col("_key"), 1
            ).otherwise(0)
            rows = rows.withColumn(_BLOCK, block_id * 2 + is_above_pivot)
        return evaluated_once(rows.drop("_key"), _BLOCK, block_id)

    def cut_through(self, by: Sequence[str]) -> Column:
        """Return whether the row's group key matches its block's lower or upper bound."""
        bounds = self._array(self.as_json)
        block_id = F.col(_BLOCK)
        matches_lower, matches_upper = (
            F.struct([F.get(bounds, index)[name].alias(name) for name in by])
            == F.struct(*by)
            for index in (block_id - 1, block_id)
        )
        return matches_lower | matches_upper

    def _array(self, keys: Sequence[str]) -> Column:
        return F.from_json(F.lit(f"[{','.join(keys)}]"), ArrayType(self.key_type))
