"""End-to-end job tests, including failures and reruns. Corrupted ticks are synthetic test data."""

import shutil
from dataclasses import replace

import pytest

from tests.support import (
    HEADER,
    RUN_TS,
    at,
    attempt,
    make_buy_trades,
    exchange,
    get_file_stats,
    make_df,
    page_body,
    get_physical_plan,
    snapshot,
    tick,
    values,
    watchlist_body,
)
from tickloom import schemas
from tickloom.jobs import archive_load, reports, tape
from tickloom.schemas import API_RESPONSES_SCHEMA, TICK_SNAPSHOTS_SCHEMA
from tickloom.sinks import days
from tickloom.sinks.partitioned import write_runs
from tickloom.sources.service import EXAMPLE_URL, TradeService

NEXT_DAY = at(4, "10:00")
LABEL = "etl_ingest_time_2025_03_03_10_00_00"
SERVICE = TradeService(EXAMPLE_URL, exchange, max_tries=2, backoff_seconds=0)


def symbol_file(spark, *lines):
    rows = [
        {"run_ts": RUN_TS, "line_no": n, "line": line} for n, line in enumerate(lines)
    ]
    return make_df(spark, rows, schemas.SYMBOL_LINES_SCHEMA)


def watchlists(spark, status, *symbols):
    response = {"account_id": 1, "status": status, "body": watchlist_body(symbols)}
    rows = [
        {"response_id": n, "run_ts": run_ts, **response}
        for n, run_ts in enumerate([RUN_TS, NEXT_DAY])
    ]
    return make_df(spark, rows, schemas.WATCHLIST_RESPONSES_SCHEMA)


def make_snapshot_df(spark, run_ts, trades):
    return make_df(spark, snapshot(run_ts, "AAA", trades), TICK_SNAPSHOTS_SCHEMA)


def make_page_response_df(spark, run_ts, trades):
    return make_df(
        spark,
        [attempt(run_ts.hour, "page", page_body(trades), run_ts=run_ts)],
        API_RESPONSES_SCHEMA,
    )


def test_archive_load_deduplicates_files_and_is_idempotent(spark, tmp_path, calendar):
    format_line = "1.0,{},,,,,,,,09:00:00".format
    archive_files = {
        f"old/{LABEL}/data_AAA.csv": [HEADER, format_line(1), "cut", format_line(2)],
        "etl_ingest_time=2025-03-03_10-00-00/data_AAA.csv": [HEADER, format_line(9)],
        "etl_ingest_time=2025-03-01_10-00-00/data_AAA.csv": [HEADER, format_line(3)],
        f"{LABEL}/data_BBB.csv": ["price,size", format_line(9)],
        f"{LABEL}/data_CCC.csv": [],
        "notes.txt": ["hello"],
    }
    for name, lines in archive_files.items():
        path = tmp_path / "archive" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines))
    target = tmp_path / "target"
    for _ in range(2):
        archive_load.load_archive(
            spark, str(tmp_path / "archive"), calendar, str(target)
        )

    history_df = archive_load.read_history(spark, str(target))
    actual = values(history_df, "trade_date", "row_pos", "v")
    assert actual == [(None, 0, 3), (RUN_TS.date(), 0, 1), (RUN_TS.date(), 1, 2)]
    assert (target / "history" / "trade_date=2025-03-03").is_dir()
    assert values(
        archive_load.read_quarantine(spark, str(target)), "reject_reason", "raw"
    ) == [
        ("bad_header", None),
        ("empty", None),
        ("field_count", "cut"),
        ("stray", None),
    ]


def test_tape_rebuild_leaves_other_date_partitions_untouched(spark, tmp_path, calendar):
    empty_files_df = make_df(spark, [], schemas.SNAPSHOT_FILES_SCHEMA)
    trades = make_buy_trades(3)
    ticks_df = make_snapshot_df(spark, RUN_TS, [*trades[:2], tick(p=0)]).union(
        make_snapshot_df(spark, at(1, "10:00"), trades[:1])
    )
    log_df = make_page_response_df(spark, NEXT_DAY, [tick(hl="n/a"), trades[0]])
    tape.build_tape(empty_files_df, ticks_df, log_df, calendar, str(tmp_path))
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    reasons = values(quarantine_df, "bad_column", "reject_reason")
    assert reasons == [(None, "undated"), ("hl", "bad_type"), ("p", "bad_value")]

    first_day_stats = get_file_stats(tmp_path / "tape" / "trade_date=2025-03-03")
    tape.build_tape(
        empty_files_df,
        ticks_df.limit(0),
        make_page_response_df(spark, NEXT_DAY, trades),
        calendar,
        str(tmp_path),
    )
    assert (
        get_file_stats(tmp_path / "tape" / "trade_date=2025-03-03") == first_day_stats
    )
    by_day = tape.read_tape(spark, str(tmp_path)).groupBy("trade_date")
    summary_df = by_day.agg({"seq": "max", "*": "count"})
    assert values(summary_df) == [(RUN_TS.date(), 2, 2), (NEXT_DAY.date(), 3, 3)]


def test_tape_build_shuffles_once_to_merge_and_once_to_sequence(
    spark, tmp_path, calendar, monkeypatch
):
    def capture_plans(module, name):
        def write_spy(df, target, *args):
            if target != "parsed":
                plans.append(get_physical_plan(df))
            return original_write(df, target, *args)

        original_write = getattr(module, name)
        monkeypatch.setattr(module, name, write_spy)

    plans, trades = [], make_buy_trades(3)
    capture_plans(tape, "materialize")
    capture_plans(tape.partitioned, "replace_partitions")
    ticks_df = make_snapshot_df(spark, RUN_TS, trades[:2] * 2).union(
        make_snapshot_df(spark, at(3, "11:00"), trades)
    )
    empty_files_df = make_df(spark, [], schemas.SNAPSHOT_FILES_SCHEMA)
    tape.build_tape(
        empty_files_df,
        ticks_df,
        make_page_response_df(spark, RUN_TS, trades[:1]),
        calendar,
        str(tmp_path),
    )
    assert values(tape.read_tape(spark, str(tmp_path)), "seq", "n_runs") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert "".join(plans).count("Exchange") == 2


def test_merge_upserts_without_deleting_rows_or_rewriting_other_partitions(
    spark, tmp_path, calendar
):
    ledger = tape.TradeLedger(spark, str(tmp_path), calendar)
    trades = make_buy_trades(3)
    later_ts = at(4, "11:00")
    first_merge = ledger.merge(
        make_snapshot_df(spark, RUN_TS, trades[:1]).union(
            make_snapshot_df(spark, NEXT_DAY, trades[:2])
        )
    )
    first_day_stats = get_file_stats(tmp_path / "trades" / "trade_date=2025-03-03")
    second_merge = ledger.merge_responses(
        make_page_response_df(spark, later_ts, [*trades[1:], tick(t="late")])
    )
    ledger.merge_responses(
        make_page_response_df(spark, later_ts, [*trades[1:], tick(t="late")])
    )

    assert values(
        ledger.changes_since(first_merge), "first_seen", "last_seen", "change"
    ) == [
        (RUN_TS, RUN_TS, "unchanged"),
        (NEXT_DAY, NEXT_DAY, "unchanged"),
        (NEXT_DAY, later_ts, "updated"),
        (later_ts, later_ts, "inserted"),
    ]
    assert set(values(ledger.changes_since(second_merge), "change")) == {"unchanged"}
    assert (
        get_file_stats(tmp_path / "trades" / "trade_date=2025-03-03") == first_day_stats
    )
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "bad_column") == [
        "t"
    ]


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    spark, tmp_path, calendar, monkeypatch
):
    ledger = tape.TradeLedger(spark, str(tmp_path), calendar)
    trades = make_buy_trades(3)
    later_ts = at(3, "11:00")
    ledger.merge(make_snapshot_df(spark, RUN_TS, trades[:2]))

    def delete_partition_and_crash(*args):
        shutil.rmtree(tmp_path / "trades" / "trade_date=2025-03-03")
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(days, "overwrite", delete_partition_and_crash)
        ledger.merge(make_snapshot_df(spark, later_ts, trades[2:]))
    ledger.merge(make_snapshot_df(spark, later_ts, trades[2:]))
    assert values(ledger.read(), "ba", "first_seen") == [
        (100, RUN_TS),
        (200, RUN_TS),
        (300, later_ts),
    ]


def test_run_report_upserts_by_run(spark, tmp_path):
    symbols_df = make_df(spark, [], "run_ts timestamp_ntz, symbol string")

    def write_report(state, *run_timestamps):
        rows = [
            {
                "log_id": run_ts.day,
                "run_ts": run_ts,
                "logged_at": run_ts,
                "state": state,
            }
            for run_ts in run_timestamps
        ]
        events_df = make_df(spark, rows, schemas.RUN_EVENTS_SCHEMA)
        reports.write_run_report(
            symbols_df,
            make_df(spark, [], API_RESPONSES_SCHEMA),
            events_df,
            str(tmp_path),
        )

    write_report("Running", RUN_TS, at(3, "11:00"), NEXT_DAY)
    write_report("Stopped", RUN_TS)
    states = values(reports.read_run_report(spark, str(tmp_path)), "run_ts", "state")
    assert states == [
        (RUN_TS, "Stopped"),
        (at(3, "11:00"), "Running"),
        (NEXT_DAY, "Running"),
    ]
