"""Hot key detection and skew-aware joins.

Sampling only affects how work is partitioned. Results are exact regardless of the sample.
"""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.operators.columns import row_bytes, union_tables
from crisper.session import broadcast_limit, get_shuffle_partitions

PROBE_SHARE = 0.01
# A key sampled this many times has about 10,000 rows, enough to justify a dedicated task.
PROBE_HITS_PER_TASK = 100
# Caps the size of the broadcast key list. Any key left out has under 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Split a join further only if a task would otherwise output more rows than this.
MIN_PAIRS_PER_TASK = 250_000
# A partitioned write sorts each task's entire output, so scale task count rather than task size.
MAX_PAIRS_PER_TASK = 2_000_000
# Salt buckets are smaller than a task because several may hash to the same partition.
SALT_BUCKETS_PER_TASK = 4
# Target row count for a task that sorts its rows or builds a hash table from them.
ROWS_PER_TASK = 1_000_000
TASK = "_task"


def probe(rows: DataFrame) -> DataFrame:
    """Take a small sample for hot key detection.

    If `line_no` is present, filter on its hash. Unlike `sample`, Spark can push this predicate
    down so that it runs before any parsing.
    """
    if "line_no" in rows.columns:
        # Salt the hash so it is uncorrelated with other uses of it, such as in a sort key.
        sample_hash = F.hash(F.lit("probe"), "line_no")
        return rows.filter(sample_hash < int((PROBE_SHARE - 0.5) * 2**32))
    return rows.sample(PROBE_SHARE, seed=1)


def find_frequent_keys(
    sample_df: DataFrame,
    keys: Sequence[str],
    *facts: Column,
    more_than: int | None = None,
) -> DataFrame:
    """Return a sample's frequent keys, including null, with their `_hits` count and aggregates."""
    key_counts = sample_df.groupBy(*keys).agg(F.count("*").alias("_hits"), *facts)
    return key_counts.filter(F.col("_hits") > (more_than or PROBE_HITS_PER_TASK))


def collect_hot_keys(key_counts: DataFrame) -> pa.Table:
    """Collect the top keys by `_hits` to the driver so all tasks and retries use the same set."""
    return key_counts.orderBy(F.desc("_hits")).limit(MAX_HOT_KEYS).toArrow()


def count_distinct_keys(rows: DataFrame, key: Sequence[Column]) -> int:
    """Return the exact distinct count of a mostly unique key, ignoring keys that contain a null.

    Spark's partial aggregation would hold all keys of a file split in one hash table, so the keys
    are first repartitioned based on the row count. Hot keys are already known to exist, so their
    rows skip the shuffle.
    """
    key_names = [f"_key_{i}" for i in range(len(key))]
    keys_df, sample_df = (
        df.select(*key).toDF(*key_names).dropna() for df in (rows, probe(rows))
    )
    hot_keys = collect_hot_keys(find_frequent_keys(sample_df, key_names)).select(
        key_names
    )
    if hot_keys.num_rows:
        keys_df = keys_df.join(
            F.broadcast(rows.sparkSession.createDataFrame(hot_keys)),
            key_names,
            "left_anti",
        )
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(rows.count() / ROWS_PER_TASK), parallelism)
    return (
        hot_keys.num_rows
        + keys_df.repartition(num_partitions, *key_names).distinct().count()
    )


def count_rows_by_group(rows: DataFrame, column: str) -> dict[str | None, int]:
    """Count rows per value, cast to string, of a low-cardinality column such as day or month."""
    return dict(
        rows.groupBy(column).count().selectExpr(f"string({column})", "count").collect()
    )


def repartition_by_group_size(
    rows: DataFrame,
    column: str,
    group_sizes: Mapping[str | None, int],
    *colocate_by: Column | str,
) -> DataFrame:
    """Repartition using the sizes from `count_rows_by_group` and add the partition ID as `TASK`.

    Small groups stay in one partition. Large groups are split, keeping rows with equal
    `colocate_by` values together. Spark's built-in rebalancing uses compressed size, which does
    not bound the row count for repetitive data.
    """
    spark = rows.sparkSession
    target_rows = min(
        ROWS_PER_TASK, sum(group_sizes.values()) / spark.sparkContext.defaultParallelism
    )
    assignments = []
    partition_id = 0
    partition_rows = 0
    for group in sorted(group_sizes, key=str):
        num_splits = math.ceil(group_sizes[group] / ROWS_PER_TASK)
        assignments.append(
            {"_group": group, "_first": partition_id, "_pieces": num_splits}
        )
        partition_rows += group_sizes[group]
        if partition_rows >= target_rows:
            partition_id = partition_id + num_splits
            partition_rows = 0
    schema = pa.schema(
        {"_group": pa.string(), "_first": pa.int32(), "_pieces": pa.int32()}
    )
    assignments = F.broadcast(
        spark.createDataFrame(pa.Table.from_pylist(assignments, schema))
    )
    matches_group = F.col(column).eqNullSafe(
        F.col("_group").cast(rows.schema[column].dataType)
    )
    partition_expr = F.col("_first") + F.pmod(F.hash(*colocate_by), F.col("_pieces"))
    assigned_df = rows.join(assignments, matches_group, "left").withColumn(
        TASK, F.coalesce(partition_expr, F.lit(0))
    )
    return assigned_df.drop(*schema.names).repartitionById(partition_id + 1, TASK)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join to a lookup table with few rows per key, salting hot keys to spread them across tasks.

    `how` is inner, left, left_semi or left_anti, and `condition` is an additional join predicate.
    If `rows` is expensive to compute, pass a cheaper DataFrame with a similar key distribution
    as `like` to sample instead.
    """
    salt_buckets = _allocate_salt_buckets(
        probe(rows if like is None else like), keys, _cell=F.count("*")
    )
    join_keys = list(keys)
    if salt_buckets is not None:
        rows = _salt_rows(rows, salt_buckets, keys, split="_cell")
        lookup = _salt_rows(lookup, salt_buckets, keys, repeat="_cell")
        join_keys.append("_cell")
    if condition is None:
        return rows.join(lookup, join_keys, how).drop("_cell")
    key_aliases = {key: f"_lookup_{key}" for key in join_keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined_df = rows.join(
        lookup.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    )
    return joined_df.drop("_cell", *key_aliases.values())


def inner_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a many-to-many inner join that handles hot keys on either or both sides.

    Work is partitioned by each key's output row count. If `right` fits the session's broadcast
    threshold, `left` is shuffled only if a key has high fan-out or the output is large.
    """
    stats = _JoinKeyStats(left, right, keys)
    if stats.is_large:
        return stats.join_on_grid()
    if stats.right_bytes <= broadcast_limit(right.sparkSession):
        balanced_left = left.repartition(stats.tasks) if stats.multiplies else left
        return balanced_left.join(F.broadcast(right), list(keys))
    return stats.join_on_grid() if stats.has_hot_keys else left.join(right, list(keys))


def full_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a skew-aware full outer join, which Spark's built-in skew handling does not support.

    Rows with a null join key cannot match, so they skip the shuffle.
    """
    null_key_dfs = [df.filter(F.col(key).isNull()) for df in (left, right)]
    left, right = left.dropna(subset=key), right.dropna(subset=key)
    stats = _JoinKeyStats(left, right, [key])
    if not stats.has_hot_keys:
        return union_tables(left.join(right, key, "full"), *null_key_dfs)
    return union_tables(
        stats.join_on_grid(),
        lookup_join(left, right.select(key).distinct(), [key], "left_anti"),
        lookup_join(right, left.select(key).distinct(), [key], "left_anti"),
        *null_key_dfs,
    )


class _JoinKeyStats:
    """Join cost per key, computed from a single exact count of both sides."""

    def __init__(self, left: DataFrame, right: DataFrame, keys: Sequence[str]):
        self.left = left
        self.right = right
        self.keys = keys
        right_sizes = right.select(*keys, row_bytes(right).alias("_bytes"))
        combined_df = union_tables(left.select(*keys), right_sizes)
        left_count = F.count_if(F.isnull("_bytes")).cast("double")
        right_count = F.count("_bytes")
        key_counts = combined_df.groupBy(*keys).agg(
            left_count.alias("_lefts"),
            right_count.alias("_rights"),
            (left_count * right_count + left_count + right_count).alias("_hits"),
            F.sum("_bytes").alias("_bytes"),
        )
        totals = Observation()
        key_counts = key_counts.dropna(subset=keys).observe(
            totals,
            total("_hits").alias("work"),
            total("_bytes").alias("bytes"),
            total(F.col("_lefts") * F.col("_rights")).alias("pairs"),
        )
        top_keys = collect_hot_keys(key_counts)
        self.right_bytes = totals.get["bytes"]
        total_cost = totals.get["work"]
        parallelism = left.sparkSession.sparkContext.defaultParallelism
        self.is_large = totals.get["pairs"] > MAX_PAIRS_PER_TASK * parallelism
        cost_per_bucket = total_cost / _total_salt_buckets(left.sparkSession)
        self.per_task = min(
            max(MIN_PAIRS_PER_TASK, cost_per_bucket), MAX_PAIRS_PER_TASK
        )
        self.tasks = max(math.ceil(total_cost / self.per_task), 1)
        self.hot = top_keys.filter(pc.field("_hits") > self.per_task)
        self.has_hot_keys = self.hot.num_rows > 0
        self.multiplies = any(count > 1 for count in self.hot["_rights"].to_pylist())

    def join_on_grid(self) -> DataFrame:
        """Join with hot keys salted on both sides, so each pair of buckets maps to one grid cell.

        Square cells minimize row replication. The partition count is set explicitly because Spark
        would otherwise coalesce partitions based on their input size.
        """
        num_cells = F.ceil(SALT_BUCKETS_PER_TASK * F.col("_hits") / self.per_task)
        ideal_left_buckets = F.ceil(
            F.sqrt(num_cells * F.col("_lefts") / F.greatest("_rights", F.lit(1)))
        )
        left_buckets = F.greatest(F.least(ideal_left_buckets, num_cells), F.lit(1))
        grid = self.left.sparkSession.createDataFrame(self.hot).select(
            *self.keys,
            left_buckets.alias("_left_cell"),
            F.ceil(num_cells / left_buckets).alias("_right_cell"),
        )
        grid = F.broadcast(grid)
        join_keys = [*self.keys, "_left_cell", "_right_cell"]
        left = _salt_rows(
            self.left, grid, self.keys, split="_left_cell", repeat="_right_cell"
        )
        right = _salt_rows(
            self.right, grid, self.keys, split="_right_cell", repeat="_left_cell"
        )
        joined_df = left.repartition(self.tasks, *join_keys).join(
            right.repartition(self.tasks, *join_keys), join_keys
        )
        return joined_df.drop("_left_cell", "_right_cell")


def _allocate_salt_buckets(
    sample_df: DataFrame, keys: Sequence[str], **count_exprs: Column
) -> DataFrame | None:
    """Return each hot key's salt bucket count per count expression, or None if no key is hot.

    Hot keys share a fixed total number of buckets, which bounds row replication.
    """
    aggs = [expr.alias(name) for name, expr in count_exprs.items()]
    hot_keys = collect_hot_keys(find_frequent_keys(sample_df, keys, *aggs))
    if not hot_keys.num_rows:
        return None
    spark = sample_df.sparkSession
    hits_per_bucket = max(
        PROBE_HITS_PER_TASK,
        sum(hot_keys["_hits"].to_pylist()) / _total_salt_buckets(spark),
    )
    bucket_counts = [
        F.greatest(F.ceil(F.col(name) / hits_per_bucket), F.lit(1)).alias(name)
        for name in count_exprs
    ]
    return F.broadcast(spark.createDataFrame(hot_keys).select(*keys, *bucket_counts))


def _total_salt_buckets(spark: SparkSession) -> int:
    return 2 * get_shuffle_partitions(spark)


def _salt_rows(
    rows: DataFrame,
    salt_buckets: DataFrame,
    keys: Sequence[str],
    split: str | None = None,
    repeat: str | None = None,
) -> DataFrame:
    """Assign each row to one of its key's `split` buckets and replicate it to all `repeat` buckets.

    The salt is deterministic, so a retried task picks the same bucket. It hashes the row with its
    input partition ID, so even exact duplicates can be spread out. Rows with a null key may go to
    any bucket.
    """
    salted_df = rows.join(salt_buckets, list(keys), "left")
    if split:
        null_key_buckets = [
            F.when(F.isnull(key), _total_salt_buckets(rows.sparkSession))
            for key in keys
        ]
        num_buckets = F.coalesce(split, *null_key_buckets, F.lit(1))
        row_hash = F.xxhash64(*rows.columns, F.spark_partition_id())
        salted_df = salted_df.withColumn(split, F.pmod(row_hash, num_buckets))
    if repeat:
        num_buckets = F.coalesce(repeat, F.lit(1))
        salted_df = salted_df.withColumn(
            repeat, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
    return salted_df
