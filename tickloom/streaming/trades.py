"""Streaming DataFrame transformations for ticks, trades, prices and alerts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions import times
from tickloom.functions.ticks import tape_sort_key
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.conform import accepted
from tickloom.operators.prints import is_valid_print
from tickloom.operators.responses import PAGE_KEY, flatten_pages, filter_ok_attempts
from tickloom.operators.tape import (
    dated_ticks,
    missing_volumes,
    volume_balance_aggregates,
)
from tickloom.schemas import DAY_KEY, PAGE, TICK_COLUMNS, TRADE_KEY
from tickloom.streaming.repeats import DAY_SECONDS, EVENT_TIME, deduplicate_stream


def stream_ticks(
    responses: DataFrame, lateness_seconds: int | None = None
) -> DataFrame:
    """Extract valid ticks from successful page attempts, deduplicating redelivered attempts."""
    pages = filter_ok_attempts(responses, PAGE).select("attempt_id", *PAGE_KEY, "body")
    unique_pages = deduplicate_stream(pages, ["attempt_id"], "run_ts", lateness_seconds)
    return accepted(flatten_pages(unique_pages)).select(
        "attempt_id", "pos", *PAGE_KEY, *TICK_COLUMNS
    )


def extract_timestamped_trades(
    ticks: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Return valid, dated ticks with the trade timestamp added as ``event_ts``."""
    event_ts = times.timestamp_at_second(
        F.col("trade_date"), times.second_of_day(F.col("t"))
    )
    return dated_ticks(ticks, calendar).withColumn("event_ts", event_ts)


def _deduplicate_trades(
    ticks: DataFrame, calendar: TradingCalendar, lateness_seconds: int
) -> DataFrame:
    trades = extract_timestamped_trades(ticks, calendar).select(*TRADE_KEY, "event_ts")
    return deduplicate_stream(trades, TRADE_KEY, "event_ts", lateness_seconds)


def new_trades(
    ticks: DataFrame, calendar: TradingCalendar, lateness_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Emit each trade once, when it first appears in a snapshot.

    Any poll can fill a gap anywhere in its day, so ``lateness_seconds`` must cover a full session.
    """
    return _deduplicate_trades(ticks, calendar, lateness_seconds).drop(EVENT_TIME)


def stream_latest_trades(ticks: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Stream updates to each symbol's latest trade, keeping one trade per symbol in state.

    The max is monotonic, so late snapshots or those missing the latest trade cannot regress it.
    """
    recency = F.struct(
        "trade_date",
        tape_sort_key(),
        (-times.epoch_micros(F.col("run_ts"))).alias("earliness"),
        *TICK_COLUMNS,
        F.col("run_ts").alias("first_seen"),
    )
    fields = (f"latest.{name}" for name in ("trade_date", *TICK_COLUMNS, "first_seen"))
    latest = (
        dated_ticks(ticks, calendar)
        .groupBy("symbol")
        .agg(F.max(recency).alias("latest"))
    )
    return latest.select("symbol", *fields)


def stream_volume_balances(
    ticks: DataFrame, calendar: TradingCalendar, lateness_seconds: int = DAY_SECONDS
) -> DataFrame:
    """Stream the gap between reported cumulative volume and collected volume per symbol and day."""
    return (
        _deduplicate_trades(ticks, calendar, lateness_seconds)
        # The window duplicates the trading day key, but is needed for the watermark to evict state.
        .groupBy(*DAY_KEY, F.window(EVENT_TIME, "1 day"))
        .agg(*volume_balance_aggregates())
        .select(*DAY_KEY, "n_trades", *missing_volumes())
    )


def is_volume_reconciled() -> Column:
    """Check that a :func:`stream_volume_balances` row has no missing volume to alert on."""
    return ~(F.greatest("missing_buy", "missing_sell") > 0).eqNullSafe(True)


def minute_bars(prints: DataFrame, lateness_seconds: int = DAY_SECONDS) -> DataFrame:
    """Stream one-minute OHLCV bars. Late prints update their bar; duplicates are ignored."""
    valid_prints = prints.filter(is_valid_print()).select(
        "trade_id", "symbol", "traded_at", "p", "v"
    )
    sort_key = F.struct("traded_at", "trade_id")
    bars = (
        deduplicate_stream(valid_prints, ["trade_id"], "traded_at", lateness_seconds)
        .groupBy("symbol", F.window(EVENT_TIME, "1 minute").alias("bar_start"))
        .agg(
            F.min_by("p", sort_key).alias("open_p"),
            F.max("p").alias("high_p"),
            F.min("p").alias("low_p"),
            F.max_by("p", sort_key).alias("close_p"),
            F.count("*").alias("n_trades"),
            F.sum("v").alias("volume"),
        )
    )
    return bars.withColumn("bar_start", times.from_event_time(F.col("bar_start.start")))
