"""Performance helpers for transformations with a high per-row cost, such as parsing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TASK_ROWS_SETTING = "spark.tickloom.taskRows"
DEFAULT_TASK_ROWS = 500_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Estimate the partitions needed to sort or aggregate ``df`` in memory. Triggers a count.

    Above the bypass merge threshold, Spark also sorts and spills its shuffle output. The estimate
    is therefore capped at the larger of that threshold and the session's shuffle partitions, but is
    never below the default parallelism.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    max_partitions = max(
        bypass_threshold, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    target_partitions = min(math.ceil(df.count() / rows_per_task), max_partitions)
    return max(target_partitions, spark.sparkContext.defaultParallelism)


def hash_repartition(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition by ``keys`` with an explicit count so AQE cannot coalesce small partitions."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def expand_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns that Spark will not re-evaluate for a downstream filter."""
    return df.select("*", F.inline(F.array(struct)))


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add named columns through :func:`expand_once` so each is evaluated only once."""
    return expand_once(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )
