"""Streaming tests that process one input batch at a time, restarting the query between batches."""

import os
import uuid
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TS,
    SESSIONS,
    make_arrow_table,
    at,
    attempt,
    make_buy_trades,
    make_df,
    page_body,
    snapshot,
    tick,
    values,
)
from tickloom.schemas import (
    TABLE_SCHEMAS,
    TICK_SNAPSHOTS_SCHEMA,
    TRADING_SESSIONS_SCHEMA,
)
from tickloom.sources.tables import Tables
from tickloom.streaming.replay import BATCH_ROWS_SETTING, Replay
from tickloom.streaming.triggers import TRIGGER_BYTES_SETTING
from tickloom.streaming.views import VIEWS, new_trades, open_view


class StreamHarness:
    """Test harness that writes rows to a landing directory and runs a streaming view over it."""

    def __init__(self, spark, data_dir, view):
        source = VIEWS[view][1]
        self.folder = data_dir
        self.schema = TABLE_SCHEMAS[source]
        self.landing = data_dir / f"{source}.parquet"
        self.landing.mkdir()
        pq.write_table(
            make_arrow_table(SESSIONS, TRADING_SESSIONS_SCHEMA),
            data_dir / "trading_sessions.parquet",
        )
        live_view = open_view(
            view, Tables(spark, str(data_dir)), str(data_dir / "view")
        )
        self.start = live_view.start
        self.read = live_view.read

    def land(self, rows):
        staging_path = self.folder / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.landing / staging_path.name)

    def deliver(self, rows, *columns):
        self.land(rows)
        self.query = self.start(str(self.folder / "checkpoint"))
        self.query.awaitTermination()
        return values(self.read(), *columns)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        commits_dir = self.folder / "checkpoint" / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.*"),
        ]:
            path.unlink()


def test_tick_stream_ingests_new_responses_and_deduplicates_redeliveries(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, "ticks")
    first_attempt, retry_attempt = (
        attempt(n, "page", page_body([None, tick()])) for n in (1, 2)
    )
    query = harness.start(str(tmp_path / "checkpoint"), "100 milliseconds")
    harness.land([first_attempt, attempt(0, "probe", page_body([tick()]))])
    query.processAllAvailable()
    query.stop()
    assert values(harness.read(), "attempt_id", "pos") == [(1, 1)]
    harness.forget_last_commit()
    assert harness.deliver([first_attempt, retry_attempt], "attempt_id", "pos") == [
        (1, 1),
        (2, 1),
    ]


def test_trades_up_to_a_day_late_are_emitted_once_and_expired_state_is_evicted(
    spark, tmp_path, calendar
):
    harness = StreamHarness(spark, tmp_path, "new_trades")
    old_tick = tick("09:29:59")
    seen_tick = tick("09:30:00")
    late_tick = tick("09:30:00", ba=200)
    first_batch = snapshot(RUN_TS, "AAA", [old_tick, seen_tick]) + snapshot(
        at(4, "10:00"), "AAA", [seen_tick]
    )
    assert len(harness.deliver(first_batch)) == 3
    emitted = harness.deliver(
        snapshot(at(3, "16:00"), "AAA", [old_tick, seen_tick, late_tick]),
        "event_ts",
        "ba",
    )
    assert emitted == [
        (at(3, "09:29:59"), 100),
        (at(3, "09:30"), 100),
        (at(3, "09:30"), 200),
        (at(4, "09:30"), 100),
    ]
    assert harness.query.lastProgress.stateOperators[0].numRowsTotal == 3


def test_latest_price_is_not_overwritten_by_older_trades(spark, tmp_path, calendar):
    harness = StreamHarness(spark, tmp_path, "latest_prices")
    trades = make_buy_trades(3)
    columns = ("trade_date", "t", "first_seen")
    first_batch = snapshot(at(4, "12:00"), "AAA", trades)
    assert harness.deliver(first_batch, *columns) == [
        (at(4).date(), "09:00:02", at(4, "12:00"))
    ]
    stale_rows = snapshot(at(4, "13:00"), "AAA", trades[:2]) + snapshot(
        RUN_TS, "AAA", [tick("14:00:00")]
    )
    late_rows = snapshot(at(4, "11:00"), "AAA", trades)
    assert harness.deliver(stale_rows + late_rows, *columns) == [
        (at(4).date(), "09:00:02", at(4, "11:00"))
    ]


def test_volume_alert_is_raised_updated_and_cleared(spark, tmp_path, calendar):
    harness = StreamHarness(spark, tmp_path, "volume_alerts")
    trades = make_buy_trades(4)
    columns = ("n_trades", "missing_buy")
    assert harness.deliver(
        snapshot(RUN_TS, "AAA", [trades[0], trades[3]]), *columns
    ) == [(2, 200)]
    harness.forget_last_commit()
    assert harness.deliver(snapshot(at(3, "11:00"), "AAA", trades[:2]), *columns) == [
        (3, 100)
    ]
    assert harness.deliver(snapshot(at(4, "00:50"), "AAA", trades), *columns) == []


def test_minute_bars_include_late_trades_and_ignore_duplicates(spark, tmp_path):
    def make_trade(trade_id, traded_at, price):
        return {
            "trade_id": trade_id,
            "symbol": "AAA",
            "traded_at": traded_at,
            "p": price,
            "v": 10,
        }

    harness = StreamHarness(spark, tmp_path, "minute_bars")
    first_trade = make_trade(1, at(9, "02:30:30"), 5)
    harness.deliver([first_trade, make_trade(2, at(10, "02:30:09"), 6)])
    bars = harness.deliver(
        [first_trade, make_trade(3, at(9, "02:30:10"), 7)],
        "bar_start",
        "open_p",
        "close_p",
        "volume",
    )
    assert bars == [(at(9, "02:30"), 7, 5, 20), (at(10, "02:30"), 6, 6, 10)]


def test_error_rates_count_late_attempts_and_replayed_batches_once(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "error_rates")
    failed_attempt = attempt(1, "page", None, status=None, error="timeout")
    harness.deliver([failed_attempt, attempt(2, "probe", "{}", finished_at=at(31))])
    harness.forget_last_commit()
    rates = harness.deliver(
        [failed_attempt, attempt(3, "page", "{}")],
        "window_start",
        "n_attempts",
        "error_rate",
    )
    assert rates[:2] == [(RUN_TS - timedelta(seconds=30), 2, 0.5), (RUN_TS, 2, 0.5)]


def test_late_run_event_does_not_overwrite_newer_state(spark, tmp_path):
    def make_run_event(second, state):
        return {
            "log_id": second,
            "run_ts": RUN_TS,
            "logged_at": RUN_TS.replace(second=second),
            "state": state,
        }

    harness = StreamHarness(spark, tmp_path, "run_board")
    actual = harness.deliver(
        [make_run_event(5, "Running"), make_run_event(9, None)], "state", "ever_stopped"
    )
    assert actual == [("Running", False)]
    assert harness.deliver([make_run_event(1, "Stopped")], "state", "ever_stopped") == [
        ("Running", True)
    ]


def test_snapshot_progress_handles_out_of_order_pages_and_probes(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "snapshot_progress")
    pages = [attempt(10 + page, "page", page_body([]), page=page) for page in (0, 1, 5)]
    columns = ("pages_planned", "pages_answered", "completed_at")
    assert harness.deliver(pages, *columns) == []
    assert harness.deliver([attempt(3, "probe", page_body([], 200))], *columns) == [
        (3, 2, None)
    ]
    actual = harness.deliver([attempt(2, "probe", page_body([], 199))], *columns)
    assert actual == [(2, 2, pages[1]["finished_at"])]
    assert harness.deliver([attempt(1, "probe", page_body([], 0))], *columns) == []


def make_daily_snapshots():
    return [
        snapshot(session["close_ts"], "AAA", make_buy_trades(50))
        for session in SESSIONS
    ]


def max_state_rows(progress_updates):
    state_operators = [progress["stateOperators"][0] for progress in progress_updates]
    assert all(
        "rocksdbGetCount" in operator["customMetrics"] for operator in state_operators
    )
    return max(operator["numRowsTotal"] for operator in state_operators)


@pytest.mark.parametrize("in_order", [True, False])
def test_backlog_is_fully_processed_and_state_is_bounded_when_in_order(
    spark, tmp_path, in_order
):
    new_session = spark.newSession()
    landing_dir = tmp_path / "tick_snapshots.parquet"
    new_session.conf.set(TRIGGER_BYTES_SETTING, "1")
    landing_dir.mkdir()
    pq.write_table(
        make_arrow_table(SESSIONS, TRADING_SESSIONS_SCHEMA),
        tmp_path / "trading_sessions.parquet",
    )
    for day, rows in enumerate(make_daily_snapshots()):
        pq.write_table(
            make_arrow_table(rows, TICK_SNAPSHOTS_SCHEMA),
            path := landing_dir / f"{day}.parquet",
        )
        mtime = path.stat().st_mtime + (day if in_order else -day) - 60
        os.utime(path, (mtime, mtime))

    view = open_view(
        "new_trades", Tables(new_session, str(tmp_path)), str(tmp_path / "view")
    )
    query = view.start(str(tmp_path / "checkpoint"))
    query.awaitTermination()
    assert view.read().count() == 50 * len(SESSIONS)
    if in_order:
        assert len(query.recentProgress) >= len(SESSIONS)
        assert max_state_rows(query.recentProgress) <= 110


def test_long_replay_retains_about_two_days_of_state(
    spark, tmp_path, calendar, settings
):
    settings({BATCH_ROWS_SETTING: "30"})
    ticks_df = make_df(
        spark,
        [row for rows in make_daily_snapshots() for row in rows],
        TICK_SNAPSHOTS_SCHEMA,
    )
    replay = Replay.in_order(ticks_df, str(tmp_path / "feed"), F.col("run_ts"))
    view = new_trades(replay.stream, str(tmp_path / "view"), calendar)
    queries = []

    def start_query(checkpoint):
        queries.append(view.start(checkpoint))
        return queries[-1]

    replay.run(start_query)
    assert view.read().count() == ticks_df.count()
    assert (
        max_state_rows(
            progress for query in queries for progress in query.recentProgress
        )
        <= 110
    )
