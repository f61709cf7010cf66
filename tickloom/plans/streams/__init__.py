"""Streaming jobs replayed from stored tables. Each is restarted between input batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import seconds
from tickloom.sinks.partitioned import read_runs, write_runs
from tickloom.sources.tables import Tables
from tickloom.streaming import views
from tickloom.streaming.repeats import DAY_SECONDS
from tickloom.streaming.replay import Replay
from tickloom.workspace import scratch_path


def _materialize_view(
    replay: Replay, view_factory: Callable[..., views.LiveView], *args: object
) -> DataFrame:
    view = view_factory(
        replay.stream, scratch_path(replay.stream.sparkSession, "view"), *args
    )
    replay.run(view.start)
    return view.read()


def _build_shuffled_replay(df: DataFrame, *key_columns: str) -> Replay:
    return Replay.shuffled(df, scratch_path(df.sparkSession, "feed"), *key_columns)


def _build_ordered_replay(
    df: DataFrame, arrival_time: Column, at_least: int = 2
) -> Replay:
    return Replay.in_order(
        df, scratch_path(df.sparkSession, "feed"), arrival_time, at_least
    )


def poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of landed responses into typed ticks."""
    replay = _build_shuffled_replay(Tables(spark, data_dir).responses, "attempt_id")
    return _materialize_view(replay, views.ticks)


def dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades from a stream of overlapping snapshots, keeping late arrivals."""
    tables = Tables(spark, data_dir)
    replay = _build_ordered_replay(tables.ticks, F.col("run_ts"), at_least=3)
    return _materialize_view(replay, views.new_trades, tables.calendar)


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each symbol's latest trade as snapshots arrive in any order."""
    tables = Tables(spark, data_dir)
    replay = _build_shuffled_replay(tables.ticks, "run_ts", "symbol")
    return _materialize_view(replay, views.latest_prices, tables.calendar)


def stream_missing_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track open alerts for symbols with missing volume, clearing each once its gaps are filled."""
    tables = Tables(spark, data_dir)
    replay = _build_ordered_replay(tables.ticks, F.col("run_ts"))
    return _materialize_view(replay, views.volume_alerts, tables.calendar)


def stream_snapshot_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each snapshot's progress and completion time as probes and pages arrive."""
    replay = _build_shuffled_replay(Tables(spark, data_dir).responses, "attempt_id")
    return _materialize_view(replay, views.snapshot_progress)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute price bars from a trade stream with late and duplicate events."""
    delay = seconds(F.pmod(F.xxhash64("trade_id"), DAY_SECONDS))
    replay = _build_ordered_replay(
        Tables(spark, data_dir).prints, F.col("traded_at") + delay
    )
    return _materialize_view(replay, views.minute_bars)


def stream_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the service's exception rate over sliding one-minute windows."""
    replay = _build_shuffled_replay(
        Tables(spark, data_dir).responses.drop("body"), "attempt_id"
    )
    return _materialize_view(replay, views.error_rates)


def stream_run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each run's state from events that may be late, duplicated or out of order."""
    replay = _build_shuffled_replay(Tables(spark, data_dir).events, "log_id")
    return _materialize_view(replay, views.run_board)
