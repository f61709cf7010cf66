"""Retention: select a small set of snapshots per symbol and day that covers every trade.

Uses greedy set cover. Trades that appear in the same set of runs (a *pattern*) are interchangeable,
so they are first counted per pattern. A day with few patterns is then solved in one step. A day too
large for one task has one run selected per distributed pass, until the remainder is small enough.
"""

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.tape import collect_trade_runs
from tickloom.schemas import DAY_KEY
from tickloom.workspace import materialize


def greedy_set_cover(patterns: list[dict]) -> list[tuple[int, int]]:
    """Return ``(run, new trade count)`` in selection order from ``{"runs", "n_trades"}`` dicts."""
    selections = []
    while patterns:
        gains = Counter()
        for pattern in patterns:
            for run in pattern["runs"]:
                gains[run] += pattern["n_trades"]
        best_gain, best_run = max((gain, run) for run, gain in gains.items())
        selections.append((best_run, best_gain))
        patterns = [pattern for pattern in patterns if best_run not in pattern["runs"]]
    return selections


def _compute_daily_covers(days: pa.Array) -> pa.Array:
    selection_type = pa.struct([("run", pa.int64()), ("n_gained", pa.int64())])
    return pa.array(
        [greedy_set_cover(day.as_py()) for day in days], pa.list_(selection_type)
    )


def _select_remaining_runs(patterns: DataFrame, start_rank: int) -> DataFrame:
    cover_udf = F.arrow_udf(
        _compute_daily_covers, "array<struct<run: bigint, n_gained: bigint>>"
    )
    return (
        patterns.groupBy(*DAY_KEY)
        .agg(F.collect_list(F.struct("runs", "n_trades")).alias("patterns"))
        .select(*DAY_KEY, F.posexplode(cover_udf("patterns")).alias("index", "pick"))
        .select(*DAY_KEY, (F.col("index") + start_rank).alias("pick_no"), "pick.*")
    )


def _select_next_run(patterns: DataFrame) -> DataFrame:
    return (
        patterns.select(*DAY_KEY, "n_trades", F.explode("runs").alias("run"))
        .groupBy(*DAY_KEY, "run")
        .agg(F.sum("n_trades").alias("n_gained"))
        .groupBy(*DAY_KEY)
        .agg(F.max(F.struct("n_gained", "run")).alias("pick"))
        .select(*DAY_KEY, "pick.*")
    )


def select_covering_snapshots(ticks: DataFrame) -> DataFrame:
    """Return the snapshots to retain, with their selection order and newly covered trade counts.

    Each step selects the run with the most uncovered trades; ties go to the latest run.
    """
    epoch_ticks = ticks.withColumn("run_ts", times.epoch_micros(F.col("run_ts")))
    patterns = (
        collect_trade_runs(epoch_ticks)
        .groupBy(*DAY_KEY, "runs")
        .agg(F.count("*").alias("n_trades"))
    )
    selections, rank = [], 1
    while True:
        patterns = materialize(patterns, "patterns")
        groups = SkewedGroups.measure(patterns, DAY_KEY, F.size("runs"))
        if groups.hot is None:
            break
        size_flags = patterns.groupBy(*DAY_KEY).agg(
            (F.sum(F.size("runs")) > groups.hot_rows).alias("is_large")
        )
        flagged = groups.join(patterns, size_flags, salt_by=["runs"])
        large_day_patterns = flagged.filter("is_large")
        best_runs = materialize(_select_next_run(large_day_patterns), "picks")
        selections.append(
            _select_remaining_runs(flagged.filter(~F.col("is_large")), rank)
        )
        selections.append(best_runs.withColumn("pick_no", F.lit(rank)))
        patterns = (
            groups.join(large_day_patterns, best_runs, salt_by=["runs"])
            .filter(~F.array_contains("runs", F.col("run")))
            .select(*patterns.columns)
        )
        rank += 1

    result = _select_remaining_runs(patterns, rank)
    for selection in selections:
        result = result.unionByName(selection)
    run_ts = times.from_epoch_micros(F.col("run")).alias("run_ts")
    return result.select(*DAY_KEY, "pick_no", run_ts, "n_gained")
