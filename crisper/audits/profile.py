"""Single-pass column profiling using fixed-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.functions.numbers import total
from crisper.inputs import Inputs
from crisper.operators.columns import missing_to_null, union_tables
from crisper.reports.estimates import SKETCH_BITS
from crisper.schemas import quoted

# A KLL sketch of this size has a rank error of at most about 0.2%.
MEDIAN_SKETCH_SIZE = 1600


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute the null count, cardinality and range of every string and numeric column.

    Distinct counts and medians are approximate; the other statistics are exact. Each input
    partition is aggregated separately, then results are merged per column rather than in one task.
    """
    summaries = F.array(
        [_column_summary(name, dtype) for name, dtype in rows.dtypes]
    ).alias("summaries")
    partition_stats = (
        missing_to_null(rows).groupBy(F.spark_partition_id()).agg(summaries)
    )
    column_names = rows.sparkSession.tvf.explode(F.lit(rows.columns)).toDF(
        "column_name"
    )
    median = F.kll_sketch_get_quantile_double(
        F.kll_merge_agg_double("ranks"), F.lit(0.5)
    )
    return (
        union_tables(partition_stats.select(F.inline("summaries")), column_names)
        .groupBy("column_name")
        .agg(
            total("row_count").alias("row_count"),
            total("null_rows").alias("null_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("variety")).alias("distinct_values"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            F.when(F.min("least").isNotNull(), median).alias("median_value"),
            F.max("longest").alias("max_length"),
        )
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw inventory file's columns as a basis for data quality checks."""
    return profile_columns(
        Inputs(spark, data_dir).raw("store_inventory").drop("line_no")
    )


def _column_summary(name: str, kind: str) -> Column:
    value = F.col(quoted(name))
    is_text = kind == "string"
    number = value.cast("double")

    def metric(alias: str, dtype: str, applicable: bool, aggregate: Column) -> Column:
        return (aggregate if applicable else F.lit(None)).cast(dtype).alias(alias)

    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        (F.count("*") - F.count(value)).alias("null_rows"),
        F.hll_sketch_agg(value_hash, SKETCH_BITS).alias("variety"),
        metric("least", "double", not is_text, F.min(number)),
        metric("greatest", "double", not is_text, F.max(number)),
        metric(
            "ranks",
            "binary",
            not is_text,
            F.kll_sketch_agg_double(number, MEDIAN_SKETCH_SIZE),
        ),
        metric("longest", "int", is_text, F.max(F.length(value))),
    )
