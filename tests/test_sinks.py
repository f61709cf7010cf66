"""Tests that each sink overwrites only the data covered by its input."""

import tempfile
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_buy_trades,
    get_file_stats,
    make_df,
    get_physical_plan,
    snapshot,
    tick,
    values,
)
from tickloom import workspace
from tickloom.schemas import SNAPSHOT_FILES_SCHEMA, TICK_SNAPSHOTS_SCHEMA
from tickloom.sinks.catalog import RunDatabases, RunExistsError, TickTable
from tickloom.sinks.jdbc import SqlDatabase
from tickloom.sinks.keyed import KeyedTable
from tickloom.sinks.partitioned import read_runs, write_runs
from tickloom.sources import archive
from tickloom.workspace import unique_name

EARLY, LATE = at(3, "10:00"), at(3, "16:00")
EARLY_FOLDER = "etl_ingest_time=2025-03-03_10-00-00"
EARLY_LABEL = "etl_ingest_time_2025_03_03_10_00_00"


def make_snapshot_df(spark, run_ts, **row_counts):
    rows = [
        row
        for symbol, count in row_counts.items()
        for row in snapshot(run_ts, symbol, make_buy_trades(count))
    ]
    return make_df(spark, rows, TICK_SNAPSHOTS_SCHEMA)


def count_snapshot_rows(ticks_df):
    return values(ticks_df.groupBy("run_ts", "symbol").count())


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_overwriting_a_run_leaves_other_partitions_untouched(
    spark, tmp_path, file_format
):
    root = str(tmp_path)
    write_runs(
        make_snapshot_df(spark, EARLY, AAA=2).union(
            make_snapshot_df(spark, LATE, AAA=3, BBB=1)
        ),
        root,
        file_format,
    )
    stats_before = get_file_stats(tmp_path / EARLY_FOLDER)
    write_runs(make_snapshot_df(spark, LATE, AAA=4), root, file_format)
    assert get_file_stats(tmp_path / EARLY_FOLDER) == stats_before
    history_df = read_runs(spark, root, file_format=file_format)
    assert count_snapshot_rows(history_df) == [(EARLY, "AAA", 2), (LATE, "AAA", 4)]


def test_reading_one_run_prunes_other_partitions(spark, tmp_path):
    write_runs(
        make_snapshot_df(spark, EARLY, AAA=2).union(
            make_snapshot_df(spark, LATE, AAA=3)
        ),
        str(tmp_path),
    )
    for path in (tmp_path / EARLY_FOLDER).glob("*.parquet"):
        path.write_text("made unreadable for the test")
    assert count_snapshot_rows(read_runs(spark, str(tmp_path), run_ts=LATE)) == [
        (LATE, "AAA", 3)
    ]


def test_each_run_has_its_own_database_and_existing_name_is_rejected(spark, tmp_path):
    prefix = unique_name("test")
    databases = RunDatabases(spark, str(tmp_path / "it's here"), prefix)
    early_df = make_snapshot_df(spark, EARLY, AAA=2)
    combined_df = early_df.union(make_snapshot_df(spark, LATE, AAA=3))
    databases.create(early_df.select("run_ts").distinct())
    table = f"{prefix}{EARLY_LABEL}.ticks"
    assert spark.table(table).count() == 0

    runs_df = combined_df.select("run_ts").distinct()
    with pytest.raises(RunExistsError, match=EARLY_LABEL):
        databases.create(runs_df)
    assert len(spark.catalog.listDatabases(f"{prefix}*")) == 1

    databases.create(runs_df, exist_ok=True)
    databases.write(runs_df, combined_df)
    assert spark.table(table).dtypes == early_df.dtypes
    assert values(spark.table(table)) == values(early_df)
    assert values(databases.read_and_unregister()) == values(combined_df)
    assert spark.catalog.listDatabases(f"{prefix}*") == []


def test_tick_table_overwrites_by_run_and_can_be_reregistered(spark, tmp_path):
    table = TickTable(spark, unique_name("test"), str(tmp_path))
    for ticks_df in (
        make_snapshot_df(spark, EARLY, AAA=2),
        make_snapshot_df(spark, LATE, BBB=9),
        make_snapshot_df(spark, LATE, AAA=3),
    ):
        table.write(ticks_df)
    reopened_table = TickTable(spark, unique_name("test"), str(tmp_path))
    for handle in (table, reopened_table):
        assert count_snapshot_rows(handle.read()) == [
            (EARLY, "AAA", 2),
            (LATE, "AAA", 3),
        ]


def test_archive_listing_is_not_auto_broadcast(spark, tmp_path):
    files_df = archive.read_archive_folder(spark, str(tmp_path))
    assert "Broadcast" not in get_physical_plan(
        files_df.join(files_df.select("file_path"), "file_path")
    )


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(PySparkException, match="FileNotFoundError"):
        archive.read_archive_folder(spark, str(tmp_path / "mistyped")).count()


def test_sql_table_round_trip_preserves_types_nulls_and_text(spark):
    database = SqlDatabase.of_session(spark)
    table = unique_name("test")
    edge_cases = [dict.fromkeys(tick()), tick("", a="BU ", ba="9999999999999999.99")]
    ticks_df = make_df(
        spark, snapshot(at(9, "02:30"), "AAA", edge_cases), TICK_SNAPSHOTS_SCHEMA
    )
    database.replace_table(make_snapshot_df(spark, EARLY, OLD=5), table)
    database.replace_table(ticks_df, table)
    assert database.read_table(spark, table).dtypes == ticks_df.dtypes
    assert values(database.read_table(spark, table)) == values(ticks_df)


def test_jdbc_task_retry_leaves_no_duplicate_rows(spark, monkeypatch):
    original_write = DataFrameWriter.jdbc

    def duplicate_first_write(writer, url, table, mode, properties):
        monkeypatch.undo()
        original_write(writer, url, table, mode, properties)
        original_write(writer, url, table, "append", properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    database = SqlDatabase.of_session(spark)
    table = unique_name("test")
    database.replace_table(make_snapshot_df(spark, EARLY, AAA=3), table)
    assert database.read_table(spark, table).count() == 3


def test_sql_table_is_read_in_balanced_partitions(spark):
    database = SqlDatabase.of_session(spark)
    table = unique_name("test")
    ticks_df = make_snapshot_df(
        spark, EARLY, **{"O'HOT": 2500}, **{f"S{n}": 3 for n in range(500)}
    )
    database.replace_table(ticks_df, table)
    actual_df = database.read_table(spark, table)
    assert (
        values(actual_df.groupBy(F.spark_partition_id()).count(), "count") == [1000] * 4
    )
    assert values(actual_df) == values(ticks_df)


def test_each_symbol_can_have_its_own_sql_table(spark):
    database = SqlDatabase.of_session(spark)
    database.replace_symbol_tables(make_snapshot_df(spark, EARLY, AAA=2, B2=1))
    row_counts = [
        database.read_table(spark, table).count() for table in ("data_AAA", "data_B2")
    ]
    assert row_counts == [2, 1]
    with pytest.raises(ValueError, match="unsafe symbol"):
        database.replace_symbol_tables(make_snapshot_df(spark, EARLY, **{"A; DROP": 1}))


def test_embedded_database_persists_rows_to_disk(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(tempfile, "tempdir", str(tmp_path))
        database = SqlDatabase.of_session(spark)
        other_database = SqlDatabase.of_session(spark)
    ticks_df = make_snapshot_df(spark, EARLY, ONDISK=3)
    database.replace_table(ticks_df, "ticks")
    other_database.replace_table(make_snapshot_df(spark, LATE, AAA=1), "ticks")
    with database.session(spark) as session:
        session.execute("CALL SYSCS_UTIL.SYSCS_CHECKPOINT_DATABASE()")
    assert any(b"ONDISK" in path.read_bytes() for path in tmp_path.rglob("seg0/*.dat"))
    assert values(database.read_table(spark, "ticks")) == values(ticks_df)


def test_connection_error_is_propagated(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        SqlDatabase("jdbc:derby:memory:absent").replace_table(
            make_snapshot_df(spark, EARLY, AAA=1), "ticks"
        )


def test_keyed_table_upserts_deletes_replays_and_compacts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "k string, n int", ["k"], compact_every=3)

    def upsert(version, **rows):
        changes_df = make_df(
            spark, [{"k": k, "n": n} for k, n in rows.items()], "k string, n int"
        )
        table.upsert(changes_df, version, delete_where=F.col("n") == 0)
        return dict(values(table.read()))

    assert values(table.read()) == []
    assert upsert(0, a=1, b=1, c=None) == {"a": 1, "b": 1, "c": None}
    assert upsert(1, a=2, b=0) == upsert(1, a=2, b=0) == {"a": 2, "c": None}
    assert upsert(2, c=0, d=4) == upsert(2, c=0, d=4) == {"a": 2, "d": 4}
    assert upsert(3, b=5) == {"a": 2, "b": 5, "d": 4}
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 2

    (max(tmp_path.iterdir()) / "_SUCCESS").unlink()
    assert dict(values(table.read())) == {"a": 2, "d": 4}


def test_keyed_table_expires_only_its_own_superseded_versions(spark, tmp_path):
    unrelated_dir = tmp_path / "0-notes"
    unrelated_dir.mkdir()
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], compact_every=2)
    for version in range(8):
        table.upsert(spark.range(version, version + 1), version)
    assert values(table.read(), "id") == list(range(8))
    assert len(list(tmp_path.iterdir())) == 5 and unrelated_dir.exists()


def test_materialize_writes_to_session_checkpoint_dir(spark):
    output_files = workspace.materialize(spark.range(3), "test").inputFiles()
    assert output_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in output_files
    )


def test_cluster_session_never_falls_back_to_local_storage():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)
    with pytest.raises(ValueError, match="spark.tickloom.jdbc.url"):
        SqlDatabase.of_session(cluster_session)
