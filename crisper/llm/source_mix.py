"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. The remainder is filled in
order of exponential keys divided by quality (Efraimidis and Spirakis, 2006), which favours
higher-quality documents. To avoid sorting an entire source, sizes are summed per key range and
only the range containing the budget cutoff is sorted. Uses only built-in Spark functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crisper.llm.corpus import (
    WORD_PATTERN,
    document_key,
    temp_column_name,
    stored,
    text_or_empty,
)
from crisper.session import get_shuffle_partitions

MIN_QUALITY = 0.05
RANGES_PER_PARTITION = 4
# Runs of markup symbols and repeated exclamation or question marks, which are unusual in prose.
NOISE_PATTERN = r"[#*$%&|<>]+|[!?]{2,}"


def measure_documents(
    docs: DataFrame, quality: Column | None = None, seed: int = 0
) -> DataFrame:
    """Add each document's `size` in words (0 for null text) and its `sampling_key`.

    `quality` is a weight from 0 to 1 and defaults to 1 minus the `NOISE_PATTERN` matches per word.
    Null, NaN and values below `MIN_QUALITY` are treated as `MIN_QUALITY`. The key's random draw
    depends only on the seed, `doc_id` and text, so it is deterministic across runs.
    """
    sized_docs = docs.withColumn(
        size_col := temp_column_name(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)),
    )
    if quality is None:
        quality = 1 - F.try_divide(
            F.regexp_count(text_or_empty(), F.lit(NOISE_PATTERN)), F.col(size_col)
        )
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)),
        F.lit(1.0),
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *document_key()), 12) + 0.5
    ) / 2.0**52
    output_cols = {
        "size": F.col(size_col).cast("long"),
        "sampling_key": -F.log(uniform) / weight,
    }
    return sized_docs.withColumns(output_cols).drop(size_col)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    source_order = F.asc_nulls_last("source")
    partitioned = docs.select("source").distinct().repartitionByRange(source_order)
    sources = stored(partitioned.withColumn("part", F.spark_partition_id()), "sources")
    # Per-partition row counts are enough to compute a global index for each source.
    counts = dict(sources.groupBy("part").count().collect())
    offsets = [0]
    for partition_id in range(max(counts, default=0)):
        offsets.append((offsets[-1] + counts.get(partition_id, 0)) % len(cycle))
    local_index = (
        F.row_number().over(Window.partitionBy("part").orderBy(source_order)) - 1
    )
    cycle_index = (F.lit(offsets)[F.col("part")] + local_index) % len(cycle)
    return sources.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def mix_sources(
    measured_docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
) -> DataFrame:
    """Add `source_size`, `target` and the `copies` to sample to the output of `measure_documents`.

    The budget is `budget_share` of all words, split across sources in proportion to `weights`
    (columns `source` and `weight`). Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed to the other sources. Documents are never split, so a source
    misses its target by at most half a document.

    Rows with a null source are treated as one source. Sources without a positive weight and
    documents without words get zero copies. Duplicate rows share a key and are sampled together.
    All rows and other columns are preserved; existing columns with an output name are overwritten.
    Text is never truncated, and empty input returns an empty DataFrame.
    """
    num_ranges = RANGES_PER_PARTITION * get_shuffle_partitions(
        measured_docs.sparkSession
    )
    # The key distribution depends on quality; this scale suits any quality from MIN_QUALITY to 1.
    key_range = F.floor(num_ranges * (1 - 1 / (1 + F.col("sampling_key"))))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").alias("name"))

    keys = measured_docs.select(
        source_key.alias("source"), key_range.alias("range"), "sampling_key", "size"
    )
    keys = stored(keys, "sampling-keys")
    source_weights = weights.groupBy(source_key.alias("source")).agg(
        F.max("weight").alias("weight")
    )
    plan = stored(
        _build_sampling_plan(keys, source_weights, budget_share, max_epochs), "mix-plan"
    )

    key_col = temp_column_name()
    plan_col = temp_column_name()
    plan_lookup = plan.select(
        F.struct("source", "range").alias(key_col), F.struct("*").alias(plan_col)
    )
    join_key = F.struct(source_key.alias("source"), key_range.alias("range"))
    has_extra_copy = F.coalesce(
        F.col("sampling_key") <= F.col(plan_col)["last_key"], F.lit(False)
    )
    copies = F.when(
        F.col("size") > 0, F.col(plan_col)["epochs"] + has_extra_copy.cast("long")
    ).otherwise(0)
    output_cols = {name: F.col(plan_col)[name] for name in ("source_size", "target")}
    joined = measured_docs.join(plan_lookup, join_key == F.col(key_col), "left")
    return joined.withColumns({**output_cols, "copies": copies}).drop(key_col, plan_col)


def _build_sampling_plan(
    keys: DataFrame, weights: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute full `epochs` and the `last_key` to get an extra copy, per source and key range."""
    source_window = Window.partitionBy("source")
    range_sizes = keys.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    range_sizes = range_sizes.withColumns(
        {
            "source_size": F.sum("range_size").over(source_window),
            "earlier": F.sum("range_size").over(source_window.orderBy("range"))
            - F.col("range_size"),
        }
    )
    range_sizes = stored(range_sizes, "key-ranges")
    sources = range_sizes.groupBy("source").agg(F.sum("range_size").alias("size"))
    targets = _allocate_budget(
        sources.join(weights, "source", "left"), budget_share, max_epochs
    )

    epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    remaining_budget = (
        F.col("target") - epochs * F.col("source_size") - F.col("earlier")
    )
    budgets = stored(
        range_sizes.join(targets, "source").withColumns(
            {"epochs": epochs, "room": remaining_budget}
        ),
        "budgets",
    )

    boundary_ranges = budgets.filter(
        (F.col("room") > 0) & (F.col("room") < F.col("range_size"))
    )
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "range").orderBy("sampling_key")
    )
    cutoffs = (
        keys.join(
            boundary_ranges.select("source", "range", "room"), ["source", "range"]
        )
        .groupBy("source", "range", "room", "sampling_key")
        .agg(F.sum("size").alias("size"))
        .withColumn("half_way", cumulative_size - F.col("size") / 2)
        .filter(F.col("half_way") <= F.col("room"))
        .groupBy("source", "range")
        .agg(F.max("sampling_key").alias("cut"))
    )
    last_key = F.when(F.col("room") >= F.col("range_size"), float("inf")).otherwise(
        F.col("cut")
    )
    return budgets.join(cutoffs, ["source", "range"], "left").select(
        "source", "range", "source_size", "target", "epochs", last_key.alias("last_key")
    )


def _allocate_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate by water-filling: raise words per unit of weight until no new source is capped."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    sources = stored(sources.withColumn("weight", weight), "source-sizes")
    cap = max_epochs * F.col("size")
    rate = 0.0
    while True:
        is_capped = rate * F.col("weight") >= cap
        remaining_budget = budget_share * F.sum("size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        next_rate = sources.agg(
            F.try_divide(remaining_budget, uncapped_weight)
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-15):
            break
        rate = next_rate
    return sources.select(
        "source", F.least(rate * F.col("weight"), cap).alias("target")
    )
