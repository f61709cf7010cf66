"""Query tests with hand-calculated results for the boundary cases of each rule.

All malformed ticks, files and responses are synthetic.
"""

import math
from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from tests.support import (
    HEADER,
    RUN_TS,
    SESSIONS,
    at,
    attempt,
    make_buy_trades,
    page_body,
    snapshot,
    tick,
    values,
    watchlist_body,
    write_tables,
)
from tickloom.plans.registry import discover_queries

MON, TUE, THU = (at(day).date() for day in (3, 4, 6))
LABEL = "etl_ingest_time_2025_03_03_10_00_00"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes input tables and returns a query runner with sorted results."""

    def setup_tables(**tables):
        data_dir = write_tables(tmp_path, trading_sessions=SESSIONS, **tables)
        return lambda name, *columns: values(
            discover_queries()[name](spark, data_dir), *columns
        )

    return setup_tables


def prints(*rows):
    columns = ("traded_at", "p", "v", "a", "ref_price")
    records = [
        {"trade_id": n, "symbol": "AAA", **dict(zip(columns, row))}
        for n, row in enumerate(rows)
    ]
    return records + records[:1]


def lines(run_ts, *symbols):
    return [
        {"run_ts": run_ts, "line_no": n, "line": line} for n, line in enumerate(symbols)
    ]


def watchlists(*polls):
    return [
        dict(
            response_id=n,
            run_ts=run_ts,
            account_id=1,
            status=status,
            body=watchlist_body(codes),
        )
        for n, (run_ts, status, codes) in enumerate(polls)
    ]


def call(attempt_id, start_offset, end_offset, stage="page", **overrides):
    started_at, finished_at = (
        RUN_TS + timedelta(seconds=seconds) for seconds in (start_offset, end_offset)
    )
    timing = {"started_at": started_at, "finished_at": finished_at}
    return attempt(attempt_id, stage, None, **timing, **overrides)


def test_price_change_rounding_and_large_trade_threshold_boundaries(given):
    rows = [
        (RUN_TS, 8400, 100, "BU", 8000),
        (RUN_TS, 7600, 2**31 - 1, "", 8000),
        (RUN_TS, 8399.99, None, "SD", 8000),
        (RUN_TS, 8000, 25_000, "SD", 0),
        (RUN_TS, 7999.99, 25_000, "BU", None),
    ]
    query = given(trade_prints=prints(*rows))
    assert query("change_vs_reference", "trade_id", "cp", "rcp") == [
        (0, 400, Decimal("0.1")),
        (1, -400, Decimal("-0.1")),
        (2, Decimal("399.99"), 0),
        (3, 8000, None),
        (4, None, None),
    ]
    assert query("large_trade_flag", "trade_id", "trade_value", "hl") == [
        (0, 840_000, False),
        (1, 16_320_875_717_200, False),
        (2, None, False),
        (3, 200_000_000, True),
        (4, 199_999_750, False),
    ]


def test_window_queries_with_tied_timestamps_and_five_minute_boundary(given):
    rows = [
        (at(3, "10:05"), 9000, 100, "BU"),
        (at(3, "10:00"), 7000, 300, "BU"),
        (at(3, "10:00"), 8000, 25_000, "SD"),
        (at(3, "10:01"), 0, 999, "BU"),
        (at(3, "10:05:00.000001"), 6000, 200, None),
        (at(4, "09:00"), 10_000, 20_000, "BU"),
    ]
    query = given(trade_prints=prints(*rows))
    assert dict(query("price_step", "trade_id", "pcp")) == {
        0: 1000,
        1: 0,
        2: 1000,
        4: -3000,
        5: 0,
    }
    assert query("running_side_volume", "trade_id", "ba", "sa") == [
        (0, 400, 25_000),
        (1, 300, 0),
        (2, 300, 25_000),
        (4, 400, 25_000),
        (5, 20_000, 0),
    ]
    assert query("trailing_vwap", "trade_id", "n_trades", "volume", "vwap") == [
        (0, 1, 100, 9000),
        (1, 2, 25_300, approx(202_100_000 / 25_300)),
        (2, 2, 25_300, approx(202_100_000 / 25_300)),
        (4, 2, 300, 7000),
        (5, 1, 20_000, 10_000),
    ]
    assert query("large_trade_impact") == [
        (2, "AAA", "SD", 7000, 9000, 100, -2000),
        (5, "AAA", "BU", None, 10_000, 0, None),
    ]


def test_market_aggregates_for_single_trading_day(given):
    aaa_ticks = [
        tick("09:14:59", p=10, v=100, a=None, ba=0, cp=0),
        tick("09:45:00", p=30, v=200, a="BU", ba=200, cp=20, hl=True),
        tick("09:45:00", p=20, v=100, a="SD", ba=200, sa=100, cp=-1),
        tick("09:45:00", p=20, v=100, a=None, ba=200, sa=100, cp=-1),
    ]
    bbb_ticks = [tick("12:00:00", p=110, v=100, a=None, cp=None)]
    snapshot_rows = snapshot(RUN_TS, "AAA", aaa_ticks[:2]) + snapshot(
        at(4, "08:59"), "AAA", aaa_ticks
    )
    query = given(
        tick_snapshots=snapshot_rows + snapshot(RUN_TS, "BBB", bbb_ticks),
        watchlist_responses=watchlists(
            (RUN_TS, 200, ["BBB", "AAA", "AAA", "IDLE", "bad"])
        ),
    )
    assert query("daily_bars")[0] == (
        "AAA",
        MON,
        10,
        30,
        10,
        20,
        4,
        500,
        200,
        100,
        11_000,
        22,
    )
    assert query("intraday_flow_grid")[:4] == [
        ("AAA", MON, at(3, "09:00"), 10, 100, 0, 0),
        ("AAA", MON, at(3, "09:15"), 10, 0, 0, 0),
        ("AAA", MON, at(3, "09:30"), 10, 0, 0, 0),
        ("AAA", MON, at(3, "09:45"), 20, 400, 100, 100),
    ]
    assert query("volume_by_price")[:3] == [
        ("AAA", MON, 10, 100, 0, 0, 0.2, False),
        ("AAA", MON, 20, 200, 0, 100, 0.4, True),
        ("AAA", MON, 30, 200, 200, 0, 0.4, False),
    ]
    assert query("top_turnover_symbols") == [
        (MON, 1, "AAA", 11_000, 0.5, 6000),
        (MON, 2, "BBB", 11_000, 0.5, 0),
    ]
    assert query("auction_summary") == [
        ("AAA", MON, "opening", 2, 200, 20, 0.4),
        ("BBB", MON, "closing", 1, 100, 110, 1),
    ]
    assert query("watchlist_daily_digest") == [(1, MON, 3, 2, 0, 1, 22_000, "AAA")]
    breadth = query("market_breadth")
    assert [breadth[0], breadth[30], breadth[31], breadth[-1]] == [
        (MON, at(3, "09:14"), 1, 0, 0, 1, 1000),
        (MON, at(3, "09:44"), 1, 0, 0, 1, 1000),
        (MON, at(3, "09:45"), 1, 0, 1, 0, 11_000),
        (MON, at(3, "12:00"), 2, 0, 1, 0, 22_000),
    ]


def test_closing_price_metrics_across_holiday_and_session_without_trades(given):
    ticks_by_day = {
        3: [tick(p=30, cp=0)],
        4: [tick(p=45, cp=5), tick("10:00:00", p=60, cp=30)],
        6: [tick(p=10, cp=-30)],
        10: [tick(p=90, cp=None)],
    }
    snapshot_rows = [
        row
        for day in ticks_by_day
        for row in snapshot(at(day, "16:00"), "AAA", ticks_by_day[day])
    ]
    query = given(
        tick_snapshots=snapshot_rows
        + snapshot(at(4, "16:00"), "ONE", [tick(p=8, cp=4)])
    )
    assert query("smoothed_close", "close_p", "smoothed") == [
        (8, approx(8)),
        (10, approx(30)),
        (30, approx(30)),
        (60, approx(40)),
        (90, approx(50)),
    ]
    assert query("recover_reference_price")[:4] == [
        ("AAA", MON, 30, 1, None, None),
        ("AAA", TUE, 30, 2, 30, 0),
        ("AAA", THU, 40, 1, 60, -20),
        ("AAA", at(10).date(), None, 0, None, None),
    ]
    assert query("symbol_risk_profile") == [
        ("AAA", 3, 0.5, 0.25, approx(math.sqrt(37 / 48)), approx(1)),
        ("ONE", 1, 2, 1, None, None),
    ]


def test_beta_with_zero_variance_returns(given):
    # The first two days both have returns of 1/3, 1/2 and 1/6, with different ordering and prices.
    closes = {
        3: [(40, 10), (30, 10), (70, 10)],
        4: [(12, 3), (7, 1), (9, 3)],
        6: [(4, 1), (1, 0)],
    }
    snapshot_rows = [
        row
        for day, ticks in closes.items()
        for symbol, (p, cp) in zip("ABC", ticks)
        for row in snapshot(at(day, "16:00"), symbol, [tick(p=p, cp=cp)])
    ]
    actual = given(tick_snapshots=snapshot_rows)(
        "symbol_risk_profile", "symbol", "volatility", "beta"
    )
    assert (actual[0], actual[2][2]) == (("A", 0, 0), None)


def test_monitoring_metrics_with_failures_exactly_one_second_apart(given):
    attempts = [
        call(1, 0, 5, status=None, error="timeout"),
        call(2, 0.5, 0.6, symbol="BBB", stage="probe"),
        call(3, 1, 5, symbol="BBB", status=503),
        call(4, 2.000001, 3, error="reset"),
        call(5, 2.5, 9, symbol="UNLISTED", stage="probe"),
    ]
    query = given(
        api_responses=attempts + attempts[:2],
        symbol_lines=lines(RUN_TS, "BBB", "AAA"),
        tick_snapshots=snapshot(at(4, "00:50"), "AAA", make_buy_trades(1)),
    )
    assert query("failure_bursts") == [
        (RUN_TS, RUN_TS, at(3, "10:00:05"), 2, 2),
        (RUN_TS, at(3, "10:00:02.000001"), at(3, "10:00:03"), 1, 1),
    ]
    assert query("errors_by_stage") == [
        (RUN_TS, "page", 3, 2, 1, 1, 1),
        (RUN_TS, "probe", 2, 0, 2, 0, 0),
    ]
    assert query("batch_durations") == [(RUN_TS, 0, 4, RUN_TS, 5, "AAA")]
    assert query("run_counts") == [(MON, 1, 1, 1, 1), (TUE, 1, 0, 2, 1)]


def test_symbol_list_queries_at_batch_boundary(given):
    earlier_run_ts = at(3, "09:30")
    query = given(
        watchlist_responses=watchlists((RUN_TS, 200, ["S49"])),
        symbol_lines=lines(RUN_TS, *(f" S{n}" for n in range(51))),
        tick_snapshots=[
            *snapshot(RUN_TS, "S50", [tick(), tick(p=0)]),
            *snapshot(RUN_TS, "UNLISTED", make_buy_trades(1)),
            *snapshot(earlier_run_ts, "S49", make_buy_trades(1)),
            *snapshot(at(3, "11:00"), "S0", make_buy_trades(1)),
        ],
    )
    assert query("attach_symbols", "row_pos", "list_pos", "batch_id") == [
        (0, 50, 1),
        (1, 50, 1),
    ]
    output_names = (LABEL, "data_S50", f"{LABEL}/data_S50.csv")
    assert query("crawled_symbols") == [(RUN_TS, "S50", 50, *output_names)]
    empty_symbols = query("empty_symbols", "list_pos", "symbol", "last_stored")
    assert (len(empty_symbols), empty_symbols[:2]) == (
        50,
        [(0, "S49", earlier_run_ts), (1, "S0", None)],
    )
    assert query("symbols_done_per_batch") == [
        (RUN_TS, 0, 50, 0, 0),
        (RUN_TS, 1, 1, 1, 2),
    ]


def test_empty_watchlist_closes_validity_period_but_failed_request_does_not(given):
    polls = [
        (200, ["AAA", "AAA"]),
        (401, []),
        (200, ["AAA"]),
        (200, []),
        (200, ["AAA", " B"]),
    ]
    responses = watchlists(
        *((at(day), *poll) for day, poll in enumerate(polls, start=1))
    )
    assert given(watchlist_responses=responses)("watchlist_history") == [
        (1, "AAA", at(1), at(4), 2),
        (1, "AAA", at(5), None, 1),
    ]


def test_page_drift_ignores_duplicates_within_page(given):
    first, second, third = make_buy_trades(3)
    pages = map(
        page_body,
        [[third, third, second], [second, first, tick(v=0)], []],
        [150, 153, 152],
    )
    attempts = [attempt(n, "page", body, page=n) for n, body in enumerate(pages)]
    assert given(api_responses=attempts * 2)("page_drift") == [
        (RUN_TS, "AAA", 3, 3, 5, 3, 1)
    ]


def test_snapshot_audit_counts_violations_per_rule(given):
    ticks = [
        tick("09:40:00", p=8400, cp=400, rcp=0.1),
        tick("09:30:00", p=8400, cp=400, rcp=0),
        tick("09:50:00", v=25_000, hl=False),
        tick("09:51:00", v=25_000, hl=False, a=None),
        *[tick("09:52:00", a="bu", cp=8000, rcp=5)] * 2,
        tick("9:53", a="?"),
    ]
    query = given(tick_snapshots=snapshot(RUN_TS, "AAA", ticks))
    assert query("audit_tick_rules") == [(RUN_TS, "AAA", 7, 1, 1, 2, 1, 1, 1, 2)]


def test_archive_audit_and_reconciliation_with_format_and_data_differences(given):
    line = "1.0,1,,,,,,,,09:00:00"
    reformatted_line = "1.00,1.0,,,,,,,,09:00:00"
    contents = {
        ("bucket", "A"): f"\N{BYTE ORDER MARK}{HEADER}\r\n\r\n{reformatted_line}",
        ("bucket", "B"): f"{HEADER}\n{line}\n1,2\n",
        ("bucket", "C"): "",
        ("disk", "A"): f"{HEADER}\n{line}\n",
        ("disk", "B"): f"{HEADER}\n{line}\n{line}\n",
        ("disk", "D"): HEADER,
        ("disk", "E"): line,
        ("disk", "f"): "é",
    }
    files = [
        {"file_path": f"{location}/{LABEL}/data_{symbol}.csv", "content": content}
        for (location, symbol), content in contents.items()
    ]
    query = given(snapshot_files=files)
    assert [row[1:] for row in query("archive_file_audit")] == [
        ("ok", 58, 1, 1),
        ("damaged", 54, 2, 1),
        ("empty", 0, None, None),
        ("ok", 50, 1, 1),
        ("ok", 72, 2, 2),
        ("no_rows", 27, 0, 0),
        ("bad_header", 21, None, None),
        ("stray", 2, None, None),
    ]
    assert [row[1:] for row in query("reconcile_disk_and_bucket")] == [
        ("differs", 0, 0),
        ("differs", 1, 0),
        ("bucket_only", 0, 0),
        ("disk_only", 0, 0),
        ("disk_only", 0, 0),
    ]


def test_tape_with_gap_and_trade_missing_from_latest_run(given):
    first, second, _, fourth = make_buy_trades(4)
    close_ts = at(3, "15:00")
    snapshot_rows = snapshot(RUN_TS, "AAA", [first, second, second])
    query = given(
        tick_snapshots=snapshot_rows
        + snapshot(close_ts, "AAA", [first, {**fourth, "pcp": 50}])
    )
    expected_gap = ("AAA", MON, 3, "BU", 100, "09:00:01", "09:00:03", 7950)
    assert query("infer_missing_trades") == [expected_gap]
    assert query("tape_completeness") == [("AAA", MON, 2, 3, 1, 100, 0, True)]
    assert query("tape_growth_by_run") == [
        (RUN_TS, MON, 3, 2, 2, 1, 2),
        (close_ts, MON, 2, 2, 1, 1, 3),
    ]


def test_session_coverage_gap_spans_holiday(given):
    runs = [at(3, "15:00"), at(4, "14:59:59"), at(10, "08:59"), at(10, "09:00")]
    query = given(
        tick_snapshots=[
            row for run in runs for row in snapshot(run, "AAA", make_buy_trades(1))
        ]
    )
    last_session = at(10).date()
    assert query("session_coverage_gaps") == [
        ("AAA", TUE, THU, 2, 1),
        ("AAA", last_session, last_session, 1, 1),
    ]


def test_learned_threshold_breaks_ties_by_lowest_value(given):
    flags = {1: False, 2: True, 3: False, 4: True, 5: None}
    trades = [tick(p=p, hl=hl) for p, hl in flags.items()] + [tick(p=9, a=None)]
    query = given(tick_snapshots=snapshot(RUN_TS, "AAA", trades))
    assert query("learn_large_trade_threshold") == [(MON, 4, 200, 1, 100)]
