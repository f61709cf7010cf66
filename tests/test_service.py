"""Tests for fetching through a transport. No connections are opened and all tokens are fake."""

import os
import pickle
import time
import uuid
from datetime import timedelta
from types import SimpleNamespace

import pytest

from tests.support import RUN_TS, attempt, exchange, make_df, page_body, values
from tickloom.operators import monitoring, responses, symbol_lists
from tickloom.schemas import API_RESPONSES_SCHEMA
from tickloom.sources.live import LiveSource
from tickloom.sources.service import (
    EXAMPLE_URL,
    ATTEMPTS_PER_PASS,
    TradeService,
    dead_letters,
    fetch_watchlists,
)
from tickloom.sources.transports import HttpTransport, Response, Request


def listed(spark, *symbols):
    rows = [{"run_ts": RUN_TS, "symbol": symbol} for symbol in symbols]
    return make_df(spark, rows, "run_ts timestamp_ntz, symbol string")


def make_probe_requests(spark, *symbols):
    return responses.build_probe_requests(listed(spark, *symbols))


def make_counting_transport(calls_dir):
    """Return a fake exchange transport that creates one marker file in ``calls_dir`` per call."""
    calls_dir.mkdir()

    def transport(url, headers):
        (calls_dir / uuid.uuid4().hex).touch()
        return exchange(url, headers)

    return transport


def test_collect_paginates_all_symbols_and_tolerates_a_failed_symbol(spark, tmp_path):
    service = TradeService(EXAMPLE_URL, exchange, max_tries=2, backoff_seconds=0)
    log_df = service.collect(listed(spark, "N0", "N100", "N250", "DOWN"), str(tmp_path))
    assert values(
        responses.count_rows_per_symbol(log_df), "symbol", "total", "n_rows", "outcome"
    ) == [
        ("DOWN", None, 0, "failed"),
        ("N0", 0, 0, "empty"),
        ("N100", 100, 100, "crawled"),
        ("N250", 250, 250, "crawled"),
    ]
    actual = values(dead_letters(log_df), "symbol", "stage", "try_no", "status")
    assert actual == [("DOWN", "probe", 2, 503)]
    assert len(set(values(log_df, "attempt_id"))) == log_df.count() == 10


def test_exception_is_logged_and_retried_with_backoff(spark, tmp_path):
    def timeout_transport(url, headers):
        raise TimeoutError("no route")

    service = TradeService(
        EXAMPLE_URL, timeout_transport, max_tries=3, backoff_seconds=0.05
    )
    attempts = (
        service.fetch(make_probe_requests(spark, "AAA"), str(tmp_path))
        .orderBy("attempt_id")
        .collect()
    )
    actual = [(row.try_no, row.outcome) for row in attempts]
    assert actual == [(1, "retry"), (2, "retry"), (3, "gave_up")]
    assert {(row.status, row.error) for row in attempts} == {
        (None, "TimeoutError: no route")
    }
    assert attempts[2].started_at - attempts[1].finished_at >= timedelta(seconds=0.1)


def test_headers_are_sent_but_not_logged(spark, tmp_path):
    def auth_transport(url, headers):
        is_authenticated = headers == {"Authorization": "Bearer made-up"}
        return exchange(url, headers) if is_authenticated else (401, "")

    service = TradeService(
        EXAMPLE_URL, auth_transport, {"Authorization": "Bearer made-up"}
    )
    log_df = service.fetch(make_probe_requests(spark, "N1"), str(tmp_path))
    assert values(log_df, "outcome") == ["ok"]
    assert "made-up" not in repr(service) + repr(log_df.collect())


@pytest.mark.parametrize("cap", [2, 9])
def test_requests_run_in_parallel_within_concurrency_limit(spark, tmp_path, cap):
    def slow_transport(url, headers):
        time.sleep(0.03)
        return 200, page_body([])

    service = TradeService(EXAMPLE_URL, slow_transport, max_concurrency=cap)
    log_df = service.fetch(
        make_probe_requests(spark, *(f"S{n}" for n in range(100))), str(tmp_path)
    )
    assert 2 <= monitoring.compute_peak_concurrency(log_df).first().peak <= cap


def test_reading_persisted_log_does_not_refetch(spark, tmp_path):
    service = TradeService(EXAMPLE_URL, make_counting_transport(tmp_path / "calls"))
    log_df = service.collect(listed(spark, "N150"), str(tmp_path / "landing"))
    assert values(log_df) == values(log_df)
    assert len(list((tmp_path / "calls").iterdir())) == 3


def test_task_retry_after_crash_writes_each_response_once(spark, tmp_path):
    crash_marker = tmp_path / "fuse"

    def crash_once_transport(url, headers):
        if "page=5" in url and not crash_marker.exists():
            crash_marker.touch()
            os._exit(1)
        return exchange(url, headers)

    service = TradeService(EXAMPLE_URL, crash_once_transport)
    log_df = service.collect(listed(spark, "N950"), str(tmp_path / "landing"))
    assert crash_marker.exists()
    assert values(log_df.filter("stage = 'page'"), "page") == list(range(10))


def test_replay_retries_across_passes_until_success_or_end_of_recording(
    spark, tmp_path
):
    num_failures = ATTEMPTS_PER_PASS + 3
    recorded_attempts = [
        attempt(n, "probe", None, status=503) for n in range(num_failures)
    ] * 2
    recorded_attempts += [
        attempt(100 + n, "probe", page_body([], total=n)) for n in range(2)
    ]
    recorded_attempts += [attempt(200, "probe", "{", symbol="CUT")]
    service = TradeService.replaying(
        make_df(spark, recorded_attempts, API_RESPONSES_SCHEMA)
    )
    log_df = service.fetch(
        make_probe_requests(spark, "AAA", "CUT", "NEVER"), str(tmp_path)
    )
    assert values(
        log_df.filter("outcome != 'retry'"), "symbol", "try_no", "outcome", "body"
    ) == [
        ("AAA", num_failures + 1, "ok", page_body([], total=0)),
        ("CUT", 1, "gave_up", "{"),
        ("NEVER", 1, "gave_up", None),
    ]
    tries = [
        try_no
        for _, try_no in values(log_df.filter("symbol = 'AAA'"), "attempt_id", "try_no")
    ]
    assert tries == list(range(1, num_failures + 2))


@pytest.mark.parametrize("setting", ["max_concurrency", "max_tries", "page_size"])
def test_limit_below_one_is_rejected(setting):
    with pytest.raises(ValueError, match=setting):
        TradeService(EXAMPLE_URL, **{setting: 0})


def test_watchlists_are_fetched_with_per_account_credentials(spark):
    headers_by_account = {7: {"Authorization": "Bearer made-up"}, 8: {}}
    watchlists_df = fetch_watchlists(
        spark, "https://lists.example/watchlist", headers_by_account, RUN_TS, exchange
    )
    assert values(watchlists_df, "run_ts", "account_id", "status") == [
        (RUN_TS, 7, 200),
        (RUN_TS, 8, 401),
    ]
    symbols = values(
        symbol_lists.symbols_from_watchlist(watchlists_df), "pos", "symbol"
    )
    assert symbols == list(enumerate(["N3", "N120", "N0", "N3"]))


def test_named_poll_is_idempotent(spark, tmp_path):
    service = TradeService(EXAMPLE_URL, make_counting_transport(tmp_path / "calls"))
    source = LiveSource(spark, service, str(tmp_path / "landing"))
    for _ in range(2):
        source.poll(listed(spark, "N3"), "first")
    assert values(source.read(), "stage") == ["page", "probe"]
    assert len(list((tmp_path / "calls").iterdir())) == 2


def test_each_trigger_polls_current_symbols_with_new_run_timestamp(spark, tmp_path):
    source = LiveSource(
        spark, TradeService(EXAMPLE_URL, exchange), str(tmp_path / "landing")
    )
    symbol_by_run = {RUN_TS: "N1", RUN_TS + timedelta(seconds=30): "N2"}
    clock = iter(symbol_by_run).__next__
    for _ in symbol_by_run:
        query = source.start_polling(
            lambda run_ts: listed(spark, symbol_by_run[run_ts]),
            str(tmp_path / "checkpoint"),
            None,
            clock,
        )
        assert query.awaitTermination(120)
    actual = values(
        responses.count_rows_per_symbol(source.read()), "run_ts", "symbol", "n_rows"
    )
    assert actual == [
        (run_ts, symbol, int(symbol[1:])) for run_ts, symbol in symbol_by_run.items()
    ]


class FakeHttp(HttpTransport):
    """HTTP transport that replays scripted statuses or errors and records fake connection calls."""

    def __init__(self, *script):
        super().__init__()
        self.script, self.notes = list(script), []

    def connect(self, scheme, host):
        self.notes.append(f"open {scheme} {host}")
        return SimpleNamespace(
            request=lambda method, target, headers: self.notes.append(
                f"{method} {target}"
            ),
            getresponse=self.respond,
            close=lambda: self.notes.append("close"),
        )

    def respond(self):
        outcome = self.script.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return SimpleNamespace(status=outcome, read=lambda: b"text")


def test_http_reuses_healthy_connection_and_reconnects_after_error():
    http = FakeHttp(200, TimeoutError(), 401)
    request = Request("https://h/p?q=1", {})
    assert http.send(request) == Response(200, "text")
    with pytest.raises(TimeoutError):
        http.send(request)
    assert http.send(request).final
    assert http.notes == [
        "open https h",
        "GET /p?q=1",
        "GET /p?q=1",
        "close",
        "open https h",
        "GET /p?q=1",
    ]
    assert pickle.loads(pickle.dumps(http)).notes == http.notes
