"""Product clustering by weekly sales seasonality, so similar products can share deliveries."""

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisper.inputs import Inputs
from crisper.session import materialize

log = logging.getLogger(__name__)

MAX_STARTS = 20


def build_weekday_profiles(daily_df: DataFrame) -> DataFrame:
    """Return normalized mean sales by weekday, Monday first, for products with all seven days."""
    units_sold = F.col("units_sold")
    weekday_means = [
        F.avg(F.when(F.weekday("day") == weekday, units_sold)) for weekday in range(7)
    ]
    shares = F.transform("means", lambda mean: mean / F.col("week"))
    return (
        daily_df.filter(units_sold >= 0)
        .groupBy("product_id")
        .agg(F.array(weekday_means).alias("means"), sum(weekday_means).alias("week"))
        .filter(F.col("week") > 0)
        .select("product_id", shares.alias("profile"))
    )


def cluster_profiles(profiles_df: DataFrame, clusters: int = 4) -> DataFrame:
    """Add a 1-based `cluster_no` using k-means, with k capped at the number of distinct profiles.

    Identical profiles are deduplicated into one weighted point. A fit that leaves a cluster
    empty is retried with a new seed.
    """
    rounded_profile = F.transform("profile", lambda share: F.round(share, 12))
    profiles_df = materialize(profiles_df.withColumn("point", rounded_profile))
    points_df = materialize(profiles_df.groupBy("point").count())
    num_clusters = min(clusters, points_df.count())
    if num_clusters < 2:
        return profiles_df.drop("point").withColumn("cluster_no", F.lit(1))

    features = array_to_vector(F.col("point"))
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            initSteps=2 + seed,
            maxIter=300,
            tol=1e-6,
            weightCol="count",
        )
        model = kmeans.fit(points_df.withColumn("features", features))
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            if model.summary.numIter >= kmeans.getMaxIter():
                log.warning(
                    "k-means ended on its limit of %d steps", kmeans.getMaxIter()
                )
            clustered_df = model.transform(profiles_df.withColumn("features", features))
            return clustered_df.select(
                "product_id", "profile", (F.col("prediction") + 1).alias("cluster_no")
            )
    raise RuntimeError(
        f"{MAX_STARTS} starts all left one of {num_clusters} clusters empty"
    )


def cluster_demand_profiles(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster products by weekly seasonality, into four clusters by default."""
    return cluster_profiles(
        build_weekday_profiles(Inputs(spark, data_dir).daily), clusters
    )
