"""Salted joins that attach group aggregates to rows under heavy key skew.

One key may account for a third of all rows, which a window function would send to a single task.
Instead, each row gets a salt, the aggregation collects each group's salts, and the join uses both
key and salt. An aggregate row is replicated only for the salts present in its group: a few for most
keys, and all of them for a hot key.

    df = with_salt(df, "doc_id")
    agg_df = df.groupBy("line").agg(F.count("*").alias("copies"), collect_salts())
    df = join_salted_aggregate(df, agg_df.where("copies > 1"), ["line"])
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crisper.session import get_shuffle_partitions


def with_salt(df: DataFrame, *hash_cols: str) -> DataFrame:
    """Add a `salt` column hashed from `hash_cols`, so it is deterministic across task retries."""
    num_salts = F.lit(get_shuffle_partitions(df.sparkSession))
    return df.withColumn("salt", F.pmod(F.xxhash64(*hash_cols), num_salts).cast("int"))


def collect_salts() -> Column:
    """Collect a group's salts for `join_salted_aggregate` (at most one per shuffle partition)."""
    return F.collect_set("salt").alias("salts")


def join_salted_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their aggregate, which must include `collect_salts()`.

    Join keys must not be null.
    """
    replicated_df = agg_df.withColumn("salt", F.explode("salts")).drop("salts")
    return df.join(replicated_df, [*keys, "salt"], how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to a lookup table that has one row per key."""
    return join_salted_aggregate(
        df,
        df.groupBy(*keys).agg(collect_salts()).join(lookup_df, list(keys)),
        keys,
        how,
    )
