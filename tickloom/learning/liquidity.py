"""Cluster symbols into liquidity tiers so that more active symbols can be polled more often."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.schemas import DAY_KEY
from tickloom.workspace import materialize

NUM_TIERS = 4
FEATURE_NAMES = ("activity", "trade_size", "regularity")

_MAX_STARTS = 20


def build_symbol_profiles(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade count, number of trading days and mean trade value."""
    value = prices.trade_value(F.col("p"), F.col("v"))
    return (
        trades.groupBy(*DAY_KEY)
        .agg(F.count("*").alias("trades"), F.sum(value).alias("turnover"))
        .groupBy("symbol")
        .agg(
            F.sum("trades").alias("n_trades"),
            F.count("*").alias("n_days"),
            (F.sum("turnover").cast("double") / F.sum("trades")).alias("mean_value"),
        )
    )


def _standardize_features(profiles: DataFrame) -> Column:
    """Return the three features, each scaled to zero mean and unit variance across all symbols."""
    features = (F.log("n_trades"), F.log("mean_value"), F.col("n_days").cast("double"))
    stats = profiles.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return F.array(
        *(
            (col - mean) / stddev if has_variance else F.lit(0.0)
            for col, (mean, stddev, has_variance) in zip(features, stats, strict=True)
        )
    )


def _cluster(points: DataFrame, k: int, seed: int) -> DataFrame:
    if k < 2:
        return points.withColumn("cluster", F.lit(0))
    vectors = points.withColumn("features", array_to_vector("point"))
    estimator = KMeans(k=k, seed=seed, maxIter=300, tol=1e-3, predictionCol="cluster")
    return estimator.fit(vectors).transform(vectors)


def assign_liquidity_tiers(
    trades: DataFrame, centroids_path: str, num_tiers: int = NUM_TIERS
) -> DataFrame:
    """Return each symbol's profile and k-means ``tier``, where tier 0 is the least active.

    There are fewer than ``num_tiers`` tiers only if there are fewer distinct profiles. The
    centroids, in standardized feature space, are written to ``centroids_path``.
    """
    profiles = materialize(build_symbol_profiles(trades), "profiles")
    points = profiles.withColumn("point", _standardize_features(profiles))
    k = len(points.select("point").distinct().take(num_tiers))
    means = [
        F.avg(F.col("point")[index]).alias(name)
        for index, name in enumerate(FEATURE_NAMES)
    ]
    # An initialization can leave a cluster empty, so retry with a different seed.
    for seed in range(_MAX_STARTS):
        clustered = _cluster(points, k, seed)
        centroids = clustered.groupBy("cluster").agg(
            *means, F.count("*").alias("n_symbols")
        )
        cluster_order = [
            row.cluster for row in centroids.orderBy(*FEATURE_NAMES).take(num_tiers)
        ]
        if len(cluster_order) == k:
            break
    else:
        raise RuntimeError(f"no start gave {k} non-empty tiers")

    position = F.array_position(
        F.lit(cluster_order).cast("array<int>"), F.col("cluster")
    )
    tier = (position - 1).cast("int").alias("tier")
    centroids.select(tier, *FEATURE_NAMES, "n_symbols").write.parquet(centroids_path)
    return clustered.select(*profiles.columns, tier)
