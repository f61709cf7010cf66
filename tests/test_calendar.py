"""Test trade date assignment, and that names and timestamps ignore the Spark session time zone."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import SESSIONS, at, make_df, snapshot, tick, values
from tickloom.functions import names, times
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.snapshots import assign_trade_date
from tickloom.schemas import TICK_SNAPSHOTS_SCHEMA, TRADING_SESSIONS_SCHEMA

# (run timestamp, expected day with a calendar, expected day without one)
TRADE_DATE_CASES = [
    (at(1, "12:00"), None, 1),
    (at(3, "08:59:59"), None, 2),
    (at(3, "09:00"), 3, 3),
    (at(4, "00:50"), 3, 3),
    (at(5, "10:00"), 4, 5),
    (at(9, "02:30"), 7, 8),
    (at(31, "10:00"), 12, 31),
]


def runs(spark):
    rows = [
        row
        for run_ts, _, _ in TRADE_DATE_CASES
        for row in snapshot(run_ts, "AAA", [tick("02:30:00")])
    ]
    return make_df(spark, rows, TICK_SNAPSHOTS_SCHEMA)


def evaluate(spark, column):
    return spark.range(1).select(column).first()[0]


def test_trade_date_is_latest_opened_session(spark, calendar):
    dated_ticks = assign_trade_date(runs(spark), calendar)
    assert values(dated_ticks, "run_ts", "trade_date", "event_ts", "event_utc") == [
        (
            run_ts,
            day and date(2025, 3, day),
            day and at(day, "02:30"),
            day and at(day - 1, "19:30"),
        )
        for run_ts, day, _ in TRADE_DATE_CASES
    ]


def test_trade_date_rolls_over_at_market_open_without_calendar(spark):
    dated_ticks = assign_trade_date(runs(spark))
    actual = values(dated_ticks, "run_ts", "trade_date")
    assert actual == [
        (run_ts, date(2025, 3, day)) for run_ts, _, day in TRADE_DATE_CASES
    ]


def test_empty_calendar_yields_null_trade_dates(spark):
    dated_ticks = assign_trade_date(
        runs(spark), TradingCalendar(make_df(spark, [], TRADING_SESSIONS_SCHEMA))
    )
    assert values(dated_ticks, "trade_date") == [None] * len(TRADE_DATE_CASES)


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (SESSIONS[0], "twice"),
        ({**SESSIONS[0], "trade_date": date(2025, 3, 20)}, "another day"),
        ({**SESSIONS[0], "trade_date": date(2525, 3, 3)}, "spans"),
    ],
)
def test_rejects_invalid_calendar(spark, extra, complaint):
    with pytest.raises(ValueError, match=complaint):
        TradingCalendar(make_df(spark, [*SESSIONS, extra], TRADING_SESSIONS_SCHEMA))


def test_names_preserve_timestamps_in_session_time_zone_dst_gap(spark):
    run_ts = times.local_time(at(9, "02:30:05"))
    key = names.object_key(run_ts, F.lit("B2"))
    assert evaluate(spark, key) == "etl_ingest_time_2025_03_09_02_30_05/data_B2.csv"
    assert evaluate(spark, names.format_run_stamp(run_ts)) == "2025-03-09_02-30-05"
    assert evaluate(spark, names.run_ts_from_path(key)) == at(9, "02:30:05")
    assert evaluate(spark, times.from_event_time(times.to_event_time(run_ts))) == at(
        9, "02:30:05"
    )


def test_converts_tz_aware_run_time_to_exchange_time(spark):
    assert evaluate(spark, times.local_time(datetime(2025, 3, 3, 2, tzinfo=UTC))) == at(
        3, "09:00"
    )


def test_unsafe_symbol_has_null_table_name_and_is_url_encoded(spark):
    symbol = F.lit("../A?x")
    assert evaluate(spark, names.table_name(symbol)) is None
    url = names.build_page_url(
        "https://h/{symbol}?n={size}%20&p={page}", symbol, F.lit(2), 50
    )
    assert evaluate(spark, url) == "https://h/..%2FA%3Fx?n=50%20&p=2"


def test_rejects_unknown_url_placeholder(spark):
    with pytest.raises(ValueError, match="ticker"):
        names.build_page_url("https://h/{ticker}", F.lit("A"), F.lit(0), 100)
