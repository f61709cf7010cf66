"""CLI tests using the fake exchange as the transport. The account token is a dummy value."""

import pyarrow.parquet as pq
import pytest

from tests.support import RUN_TS, SESSIONS, make_arrow_table, values
from tickloom.cli import main
from tickloom.schemas import TRADING_SESSIONS_SCHEMA
from tickloom.sinks.jdbc import SqlDatabase, SqlRunHistory, create_embedded_db_url
from tickloom.sources.service import EXAMPLE_URL
from tickloom.workspace import unique_name

SERVICE_ARGS = [
    "--url",
    EXAMPLE_URL,
    "--transport",
    "tests.support:exchange",
    "--backoff",
    "0",
]


def run(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def symbol_file(tmp_path):
    path = tmp_path / "symbols.txt"
    path.write_text("N2\nN101\n")
    return path


@pytest.fixture
def sql(spark, monkeypatch):
    monkeypatch.setenv("DATABASE", url := create_embedded_db_url())
    return SqlRunHistory(spark, SqlDatabase(url))


def test_ingest_watchlist_also_loads_sql_database(spark, tmp_path, monkeypatch, sql):
    monkeypatch.setenv("ACCOUNT_TOKEN", "made-up")
    prefix = unique_name("test")
    run(
        *(
            "ingest-watchlist",
            *SERVICE_ARGS,
            "--data",
            tmp_path,
            "--run-time",
            "2025-03-03 10:00:00",
        ),
        *("--watchlist-url", "https://lists.example/watchlist"),
        *("--account-token-env", "ACCOUNT_TOKEN"),
        *(
            "--database-prefix",
            prefix,
            "--jdbc-url-env",
            "DATABASE",
            "--table-per-symbol",
        ),
    )
    ticks = spark.table(f"{prefix}etl_ingest_time_2025_03_03_10_00_00.ticks")
    assert values(ticks.groupBy("symbol").count()) == [("N120", 120), ("N3", 3)]
    assert sql.database.read_table(spark, f"{sql.runs()[0]}.data_N120").count() == 120


def test_ingest_file_writes_to_disk_and_object_store(spark, tmp_path, symbol_file):
    run(
        *(
            "ingest-file",
            *SERVICE_ARGS,
            "--data",
            tmp_path,
            "--symbol-file",
            symbol_file,
        ),
        *("--csv-folder", tmp_path / "disk", "--store", tmp_path / "store"),
    )
    for folder in ("disk", "store"):
        line_counts = sorted(
            len(path.read_text().splitlines())
            for path in (tmp_path / folder).glob("*/*")
        )
        assert line_counts == [3, 102]


def test_downstream_commands_read_ingest_output(spark, tmp_path, symbol_file, capsys):
    data_args = ("--data", tmp_path)
    csv_args = ("--csv-folder", tmp_path / "csv", "--store", tmp_path / "s")
    run_args = (
        *SERVICE_ARGS,
        *data_args,
        "--run-time",
        RUN_TS,
        "--database-prefix",
        unique_name("test"),
    )
    pq.write_table(
        make_arrow_table(SESSIONS, TRADING_SESSIONS_SCHEMA),
        tmp_path / "trading_sessions.parquet",
    )

    def read_output(*path_parts):
        return spark.read.parquet(str(tmp_path.joinpath(*path_parts)))

    run("ingest-file", *run_args, *csv_args, "--symbol-file", symbol_file, "--first", 1)
    run("merge-runs", *data_args, "--target", tmp_path / "ledger")
    assert read_output("ledger", "trades").count() == 2

    run("resume", *run_args, "--csv-to", tmp_path / "csv")
    run("merge-runs", *data_args, "--target", tmp_path / "ledger")
    run(
        "load-archive",
        *data_args,
        "--archive",
        tmp_path / "csv",
        "--target",
        tmp_path / "loaded",
    )
    assert (
        read_output("ledger", "trades").count()
        == read_output("loaded", "history").count()
        == 103
    )

    run("report", *data_args, "--target", tmp_path / "report")
    assert values(read_output("report"), "n_symbols", "symbols_done", "state") == [
        (2, 2, "Running")
    ]
    run("query", "daily_bars", *data_args, "--output", tmp_path / "bars")
    assert values(read_output("bars"), "symbol", "volume") == [
        ("N101", 10100),
        ("N2", 200),
    ]
    run(
        "follow", "latest_prices", *data_args, "--target", tmp_path / "prices", "--once"
    )
    assert "09:01:40" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("load-archive", "history"),
        ("build-tape", "tape"),
        ("compact", "ticks"),
        ("report", ""),
    ],
)
def test_batch_command_writes_output_table(
    spark, tmp_path, awkward_dir, command, table
):
    run(command, "--data", awkward_dir, "--target", tmp_path)
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


def test_query_command_prints_or_writes_result(spark, tmp_path, awkward_dir, capsys):
    run("query", "run_state", "--data", awkward_dir)
    assert "n_stops" in capsys.readouterr().out
    run("query", "run_state", "--data", awkward_dir, "--output", tmp_path / "result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 9
