"""Jobs executed over all recorded runs, replaying the request log in place of the trade service."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import local_time, plain_trade_date
from tickloom.jobs import archive_load, reports, resume, tape
from tickloom.jobs.compaction import CompactHistory
from tickloom.operators.symbol_lists import filter_by_runs
from tickloom.sinks.catalog import RunDatabases, TickTable
from tickloom.sinks.jdbc import SqlDatabase, SqlRunHistory
from tickloom.sinks.partitioned import read_runs, write_runs
from tickloom.sources.live import LiveSource
from tickloom.sources.service import TradeService
from tickloom.sources.tables import Tables
from tickloom.streaming.replay import Replay, time_bucket_index
from tickloom.workspace import scratch_path, unique_name

NUM_INCREMENTS = 2


def _split_snapshots_by_run(ticks: DataFrame) -> list[DataFrame]:
    """Split the snapshots into two increments after the first run of the day with the most runs."""
    run_ts = F.col("run_ts")
    runs_by_day = ticks.select(run_ts).distinct().groupBy(plain_trade_date(run_ts))
    daily_stats = runs_by_day.agg(
        F.count("*").alias("runs"), F.min(run_ts).alias("first")
    )
    if (busiest_day := daily_stats.orderBy(F.desc("runs"), "first").first()) is None:
        return [ticks]
    in_first_increment = run_ts <= local_time(busiest_day.first)
    return [ticks.filter(in_first_increment), ticks.filter(~in_first_increment)]


def resume_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the pending requests of stopped or failed runs, and complete their stored snapshots."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "resumed")
    service = TradeService.replaying(tables.restart_responses)
    resume.resume_runs(tables.listed, tables.responses, service, output_path)
    return resume.read_resumed(spark, output_path)


def history_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the run history into a deduplicated store, then restore it from that store alone."""
    tables = Tables(spark, data_dir)
    root = scratch_path(spark, "compact")
    history = CompactHistory(spark, root, tables.calendar)
    for increment in _split_snapshots_by_run(tables.ticks):
        history.add(increment)
    history.report().write.parquet(f"{root}/report")
    return history.restore()


def archive_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV archive into a single typed history table with trade dates."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "archive_load")
    archive_load.load_archive(spark, tables.files, tables.calendar, output_path)
    return archive_load.read_history(spark, output_path)


def tape_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ordered trade tape from the archive, the snapshots and the request log."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "tape")
    tape.build_tape(
        tables.files, tables.ticks, tables.responses, tables.calendar, output_path
    )
    return tape.read_tape(spark, output_path)


def tape_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the request log's runs into the trades from the stored snapshots."""
    tables = Tables(spark, data_dir)
    ledger = tape.TradeLedger(spark, scratch_path(spark, "ledger"), tables.calendar)
    baseline = ledger.merge(tables.ticks)
    bucket_index = time_bucket_index(tables.responses, F.col("run_ts"), NUM_INCREMENTS)
    for increment in range(NUM_INCREMENTS):
        ledger.merge_responses(tables.responses.filter(bucket_index == increment))
    return ledger.changes_since(baseline)


def run_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monitoring table: each run's size, errors, completed symbols, duration and state."""
    tables = Tables(spark, data_dir)
    output_path = scratch_path(spark, "run_report")
    reports.write_run_report(
        tables.listed, tables.responses, tables.events, output_path
    )
    return reports.read_run_report(spark, output_path)
