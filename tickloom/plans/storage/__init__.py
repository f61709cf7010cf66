"""Queries on the CSV archive, and round trips through each sink."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tickloom.functions.names import RUN_COLUMN
from tickloom.functions.symbols import is_safe_symbol
from tickloom.functions.times import local_time
from tickloom.operators.snapshots import select_snapshots
from tickloom.schemas import SNAPSHOT_KEY, TICK_COLUMNS
from tickloom.sinks.catalog import RunDatabases, TickTable
from tickloom.sinks.jdbc import SqlDatabase
from tickloom.sinks.partitioned import read_runs, write_runs
from tickloom.sources import archive
from tickloom.sources.tables import Tables
from tickloom.workspace import scratch_path, unique_name


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every archive file to detect unexpected or corrupt files before a load."""
    return archive.audit_files(Tables(spark, data_dir).files)


def reconcile_disk_and_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each snapshot's local file with its uploaded object and count mismatched ticks."""
    files = Tables(spark, data_dir).files
    return archive.reconcile(
        archive.filter_by_folder(files, "disk"),
        archive.filter_by_folder(files, "bucket"),
    )


def write_run_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by run, rewrite the latest run, and read the result back."""
    ticks = Tables(spark, data_dir).ticks
    root = scratch_path(spark, "history")
    write_runs(ticks, root)
    if latest_run_ts := ticks.agg(F.max("run_ts")).first()[0]:
        write_runs(ticks.filter(F.col("run_ts") == local_time(latest_run_ts)), root)
    return read_runs(spark, root).drop("run_ts")


def create_run_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the stored snapshots into one database per run and read them back."""
    ticks = Tables(spark, data_dir).ticks
    runs = ticks.select("run_ts").distinct()
    databases = RunDatabases(
        spark, scratch_path(spark, "databases"), f"{unique_name('restore')}_"
    )
    databases.create(runs)
    databases.write(runs, ticks)
    return databases.read_and_unregister()


def create_tick_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored snapshots into one typed catalog table and read them back."""
    table = TickTable(spark, unique_name("ticks"), scratch_path(spark, "table"))
    table.write(Tables(spark, data_dir).ticks)
    return table.read().drop(RUN_COLUMN)


def write_jdbc_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each symbol's earliest snapshot over JDBC, overwrite with its latest, and read back."""
    ticks = Tables(spark, data_dir).ticks
    table = unique_name("newest_snapshots")
    database = SqlDatabase.of_session(spark)
    database.replace_table(select_snapshots(ticks, F.min("run_ts")), table)
    database.replace_table(select_snapshots(ticks, F.max("run_ts")), table)
    return database.read_table(spark, table)
