"""Approximate distinct counts and quantiles from small, mergeable sketches.

Sketch inputs are precomputed as columns, because Spark evaluates the arguments of these aggregates
in interpreted mode rather than with codegen.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.ticks import tick_hash
from tickloom.operators.monitoring import deduplicate_attempts
from tickloom.operators.prints import is_valid_print

# 2^14 registers give a standard error of 0.8% in at most 16 KiB.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A double preserves 15 significant decimal digits, two of which are needed for cents.
_MAX_EXACT_VALUE = 10**13


def build_run_sketches(ticks: DataFrame) -> DataFrame:
    """Return each run's valid row count and HyperLogLog sketches of its trades and symbols."""
    hashes = {"trades": tick_hash(F.col("symbol")), "symbols": F.xxhash64("symbol")}
    sketches = (F.hll_sketch_agg(name, HLL_PRECISION).alias(name) for name in hashes)
    runs = ticks.withColumns(hashes).groupBy("run_ts", "trade_date")
    return runs.agg(F.count("*").alias("n_rows"), *sketches)


def estimate_distinct_trades_per_day(run_sketches: DataFrame) -> DataFrame:
    """Estimate distinct trades and symbols per day by merging the per-run sketches."""
    return run_sketches.groupBy("trade_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("trades")).alias("approx_trades"),
        F.hll_sketch_estimate(F.hll_union_agg("symbols")).alias("approx_symbols"),
    )


def _quantile_columns(column: str, **levels: float) -> list[Column]:
    quantiles = F.percentile_approx(column, list(levels.values()), QUANTILE_ACCURACY)
    return [quantiles[index].alias(name) for index, name in enumerate(levels)]


def estimate_trade_value_quantiles(df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 trade values per symbol; each is the value of a valid print.

    The sketch stores doubles, so the rare values that lose cent precision are restored by a join.
    """
    levels = {"value_p50": 0.5, "value_p90": 0.9, "value_p99": 0.99}
    value = prices.trade_value(F.col("p"), F.col("v"))
    prints = df.filter(is_valid_print()).select("trade_id", "symbol", "p", "v")
    exact_lookup = (
        prints.filter(value >= _MAX_EXACT_VALUE)
        .groupBy("symbol", value.cast("double").alias("rounded"))
        .agg(F.min(value).alias("exact"))
    )
    quantiles = F.percentile_approx("value", list(levels.values()), QUANTILE_ACCURACY)
    exact = F.coalesce("exact", F.col("rounded").cast("decimal(20,2)"))
    return (
        prints.distinct()
        .withColumn("value", value.cast("double"))
        .groupBy("symbol")
        .agg(F.count("*").alias("n_trades"), quantiles.alias("found"))
        .select("symbol", "n_trades", F.posexplode("found").alias("level", "rounded"))
        .join(exact_lookup, ["symbol", "rounded"], "left")
        .groupBy("symbol", "n_trades")
        .agg(
            *(
                F.max(F.when(F.col("level") == i, exact)).alias(name)
                for i, name in enumerate(levels)
            )
        )
    )


def estimate_latency_quantiles(responses: DataFrame) -> DataFrame:
    """Estimate p50, p95, p99 and maximum response latency per run and stage, in microseconds."""
    latency = times.micros_between(F.col("started_at"), F.col("finished_at"))
    return (
        deduplicate_attempts(responses, "run_ts", "stage", latency.alias("latency"))
        .groupBy("run_ts", "stage")
        .agg(
            F.count("*").alias("n_attempts"),
            *_quantile_columns("latency", p50_us=0.5, p95_us=0.95, p99_us=0.99),
            F.max("latency").alias("max_us"),
        )
    )
