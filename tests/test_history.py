"""Partial input never deletes previously stored data. Corrupted ticks are synthetic test data."""

import shutil
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.support import (
    HEADER,
    RUN_TS,
    at,
    attempt,
    make_buy_trades,
    run_duckdb,
    exchange,
    get_file_stats,
    make_df,
    page_body,
    partly_down,
    snapshot,
    tick,
    values,
)
from tickloom import schemas
from tickloom.jobs import archive_load, compaction, resume, tape
from tickloom.operators.responses import flatten_pages
from tickloom.plans import jobs
from tickloom.schemas import (
    API_RESPONSES_SCHEMA,
    SNAPSHOT_COLUMNS,
    TICK_SNAPSHOTS_SCHEMA,
)
from tickloom.sinks.jdbc import SqlDatabase, SqlRunHistory
from tickloom.sources.service import EXAMPLE_URL, TradeService

LATER, NEXT_DAY = at(3, "11:00"), at(4, "10:00")
LABEL = "etl_ingest_time_2025_03_03_10_00_00"


def make_snapshot_df(spark, run_ts, trades, symbol="AAA"):
    return make_df(spark, snapshot(run_ts, symbol, trades), TICK_SNAPSHOTS_SCHEMA)


def test_repeated_merges_of_a_run_preserve_quarantined_rows(spark, tmp_path, calendar):
    ledger = tape.TradeLedger(spark, str(tmp_path), calendar)
    ledger.merge(make_snapshot_df(spark, RUN_TS, [tick(p=0)]))
    for page, invalid_tick in enumerate([tick(v=0), tick(t="late")]):
        attempts = [attempt(page, "page", page_body([invalid_tick]), page=page)]
        ledger.merge_responses(make_df(spark, attempts, API_RESPONSES_SCHEMA))
    assert values(spark.read.parquet(str(tmp_path / "quarantine")), "bad_column") == [
        "p",
        "t",
        "v",
    ]


def test_archive_loads_for_the_same_day_upsert_snapshots(spark, tmp_path, calendar):
    def load_snapshots(**volumes):
        files = [
            {
                "file_path": f"{label}/data_{symbol}.csv",
                "content": f"{HEADER}\n1,{volume},,,,,,,,09:00:00\ncut",
            }
            for symbol, volume in volumes.items()
            for label in (LABEL, LABEL.replace("2025", "2020"))
        ]
        files_df = make_df(spark, files, schemas.SNAPSHOT_FILES_SCHEMA)
        archive_load.load_archive(spark, files_df, calendar, str(tmp_path))

    load_snapshots(AAA=1, BBB=2)
    load_snapshots(BBB=3, CCC=4)
    history_df = archive_load.read_history(spark, str(tmp_path))
    actual = values(history_df.groupBy("symbol", "v").count())
    assert actual == [("AAA", 1, 2), ("BBB", 3, 2), ("CCC", 4, 2)]
    assert archive_load.read_quarantine(spark, str(tmp_path)).count() == 6


@pytest.mark.parametrize("per_symbol", [False, True])
def test_each_run_has_its_own_sql_schema(spark, per_symbol):
    history = SqlRunHistory(spark, SqlDatabase.of_session(spark), per_symbol)
    history.write(
        make_snapshot_df(spark, RUN_TS, make_buy_trades(2)).union(
            make_snapshot_df(spark, RUN_TS, make_buy_trades(1), "OLD")
        )
    )
    history.write(
        make_snapshot_df(spark, LATER, make_buy_trades(3)).union(
            make_snapshot_df(spark, LATER, make_buy_trades(1), "a;b")
        )
    )
    history.write(make_snapshot_df(spark, RUN_TS, make_buy_trades(1)))
    assert history.runs() == [LABEL, "etl_ingest_time_2025_03_03_11_00_00"]
    actual = values(history.read().groupBy("run_ts", "symbol").count())
    assert actual == [(RUN_TS, "AAA", 1), (LATER, "AAA", 3)]
    assert values(history.read(LATER), *SNAPSHOT_COLUMNS) == values(
        make_snapshot_df(spark, LATER, make_buy_trades(3))
    )


def test_resume_updates_only_incomplete_runs(spark, tmp_path):
    service = TradeService(EXAMPLE_URL, exchange, max_tries=1)
    run_symbols = [(RUN_TS, "N150"), (RUN_TS, "N2"), (RUN_TS, "DOWN"), (LATER, "N3")]
    rows = [{"run_ts": run_ts, "symbol": symbol} for run_ts, symbol in run_symbols]
    symbols_df = make_df(spark, rows, "run_ts timestamp_ntz, symbol string")
    faulty_service = replace(service, transport=partly_down)
    target = str(tmp_path / "target")
    log_df = faulty_service.collect(symbols_df, str(tmp_path / "landing"))

    assert resume.resume_runs(symbols_df, log_df, faulty_service, target).count() == 3
    later_partition = (
        tmp_path
        / "target"
        / "tick_snapshots.parquet"
        / "etl_ingest_time=2025-03-03_11-00-00"
    )
    stats_before = get_file_stats(later_partition)
    assert values(
        resume.resume_runs(symbols_df, log_df, service, target), "symbol"
    ) == ["DOWN"]
    actual = values(
        resume.read_resumed(spark, target).groupBy("symbol", "resumed").count()
    )
    assert actual == [
        ("N150", False, 100),
        ("N150", True, 50),
        ("N2", True, 2),
        ("N3", False, 3),
    ]
    assert get_file_stats(later_partition) == stats_before


def test_resume_matches_ingest_of_combined_response_logs(spark, tmp_path, small_dir):
    data_dir = shutil.copytree(
        small_dir, tmp_path / "both", ignore=shutil.ignore_patterns("api_*")
    )
    data_dir.chmod(0o755)
    original_log = pq.read_table(f"{small_dir}/api_responses.parquet")
    restart_log = pq.read_table(f"{small_dir}/restart_responses.parquet")
    column_index = restart_log.column_names.index("attempt_id")
    restart_log = restart_log.set_column(
        column_index, "attempt_id", pc.add(restart_log["attempt_id"], 1 << 60)
    )
    pq.write_table(
        pa.concat_tables([original_log, restart_log.cast(original_log.schema)]),
        data_dir / "api_responses.parquet",
    )
    sql = (
        "-- uses: ingested, lists\nFROM ingested SEMI JOIN lists USING (run_ts, symbol)"
    )
    run_timestamps = set(original_log["run_ts"].to_pylist())

    actual_df = jobs.resume_run_job(spark, small_dir)
    expected = [row for row in run_duckdb(data_dir, sql)[1] if row[0] in run_timestamps]
    assert values(actual_df, *SNAPSHOT_COLUMNS) == sorted(expected)
    assert set(values(actual_df, "resumed")) == {False, True}


def test_interrupted_compaction_can_be_retried(spark, tmp_path, calendar, monkeypatch):
    def simulate_crash(*args):
        raise OSError("machine lost")

    history = compaction.CompactHistory(spark, str(tmp_path), calendar)
    trades = make_buy_trades(4)
    history.add(
        make_snapshot_df(spark, RUN_TS, trades[:3]).union(
            make_snapshot_df(spark, NEXT_DAY, trades[:1])
        )
    )
    next_day_stats = get_file_stats(tmp_path / "ticks" / "trade_date=2025-03-04")
    later_df = make_snapshot_df(
        spark,
        LATER,
        [trades[0], trades[2], trades[2], trades[3], dict.fromkeys(tick())],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(compaction, "write_runs", simulate_crash)
        history.add(later_df)
    history.add(later_df)

    assert (
        get_file_stats(tmp_path / "ticks" / "trade_date=2025-03-04") == next_day_stats
    )
    assert values(history.restore(LATER), *SNAPSHOT_COLUMNS) == values(later_df)
    assert values(history.restore(LATER), "first_stored") == [RUN_TS] * 3 + [LATER] * 2
    assert values(history.report()) == [(RUN_TS.date(), 8, 5), (NEXT_DAY.date(), 1, 1)]


def test_compaction_raises_on_row_loss(spark, tmp_path, calendar, monkeypatch):
    original_write = compaction.write_runs
    monkeypatch.setattr(
        compaction, "write_runs", lambda df, root: original_write(df.limit(1), root)
    )
    with pytest.raises(RuntimeError, match="differs from its source"):
        compaction.CompactHistory(spark, str(tmp_path), calendar).add(
            make_snapshot_df(spark, RUN_TS, make_buy_trades(2))
        )
