"""Materialized views, each updated incrementally from one of the collector's tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.calendar import TradingCalendar
from tickloom.schemas import DAY_KEY
from tickloom.sinks.keyed import KeyedTable
from tickloom.sources.tables import Tables
from tickloom.streaming import monitoring, trades
from tickloom.streaming.repeats import is_within_watermark
from tickloom.streaming.triggers import append_to, upsert_into


@dataclass(frozen=True)
class LiveView:
    """A view kept up to date by ``start(checkpoint, interval)`` and queried with ``read()``."""

    start: Callable[..., StreamingQuery]
    read: Callable[[], DataFrame]


def _build_append_view(df: DataFrame, target: str) -> LiveView:
    read = partial(df.sparkSession.read.schema(df.schema).parquet, target)
    return LiveView(partial(append_to, df, target), read)


def _build_upsert_view(
    updates: DataFrame, target: str, *key_cols: str, delete_where: Column | None = None
) -> LiveView:
    table = KeyedTable(updates.sparkSession, target, updates.schema, key_cols)
    return LiveView(
        partial(upsert_into, updates, table, delete_where=delete_where), table.read
    )


def ticks(responses: DataFrame, target: str) -> LiveView:
    """Build a view of valid ticks from successful page attempts."""
    return _build_append_view(trades.stream_ticks(responses), target)


def new_trades(
    snapshots: DataFrame, target: str, calendar: TradingCalendar
) -> LiveView:
    """Build a view of deduplicated trades."""
    return _build_append_view(trades.new_trades(snapshots, calendar), target)


def latest_prices(
    snapshots: DataFrame, target: str, calendar: TradingCalendar
) -> LiveView:
    """Build a view of the latest trade for each symbol."""
    return _build_upsert_view(
        trades.stream_latest_trades(snapshots, calendar), target, "symbol"
    )


def volume_alerts(
    snapshots: DataFrame, target: str, calendar: TradingCalendar
) -> LiveView:
    """Build a view of the symbol-days that still have missing volume."""
    balances = trades.stream_volume_balances(snapshots, calendar)
    return _build_upsert_view(
        balances, target, *DAY_KEY, delete_where=trades.is_volume_reconciled()
    )


def minute_bars(prints: DataFrame, target: str) -> LiveView:
    """Build a view of one-minute OHLCV bars."""
    return _build_upsert_view(trades.minute_bars(prints), target, "symbol", "bar_start")


def snapshot_progress(responses: DataFrame, target: str) -> LiveView:
    """Build a view of the planned and received pages for each snapshot."""
    tracker = monitoring.SnapshotTracker(responses.sparkSession, target)
    return LiveView(partial(tracker.start, responses), tracker.progress.read)


def error_rates(responses: DataFrame, target: str) -> LiveView:
    """Build a view of the service's exception rate over sliding windows."""
    return _build_upsert_view(
        monitoring.error_rates(responses), target, "window_start", "stage"
    )


def run_board(events: DataFrame, target: str) -> LiveView:
    """Build a view of the latest state of each run."""
    return _build_upsert_view(monitoring.run_board(events), target, "run_ts")


# Maps each view name to its builder function and source table.
VIEWS = {
    "ticks": (ticks, "api_responses"),
    "new_trades": (new_trades, "tick_snapshots"),
    "latest_prices": (latest_prices, "tick_snapshots"),
    "volume_alerts": (volume_alerts, "tick_snapshots"),
    "minute_bars": (minute_bars, "trade_prints"),
    "snapshot_progress": (snapshot_progress, "api_responses"),
    "error_rates": (error_rates, "api_responses"),
    "run_board": (run_board, "run_events"),
}


def open_view(name: str, tables: Tables, target: str) -> LiveView:
    """Build the named view over a data folder, storing its output at ``target``.

    A backlog is processed in size-limited micro-batches. If out-of-order files would cause a
    watermarked view to drop rows as late, the backlog is processed in one micro-batch instead.
    """
    build_view, source = VIEWS[name]
    rate_limited = True
    if build_view in (new_trades, volume_alerts):
        timestamped_trades = trades.extract_timestamped_trades(
            tables.arrivals(source), tables.calendar
        )
        rate_limited = is_within_watermark(timestamped_trades, "event_ts")
    elif build_view is minute_bars:
        rate_limited = is_within_watermark(tables.arrivals(source), "traded_at")
    calendar_args = [tables.calendar] if source == "tick_snapshots" else []
    return build_view(tables.stream(source, rate_limited), target, *calendar_args)
