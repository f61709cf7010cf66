"""Queries that merge a day's overlapping snapshots and check the quality of the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import tick_timestamp
from tickloom.operators import retention, tape
from tickloom.schemas import DAY_KEY, SNAPSHOT_KEY, TICK_COLUMNS
from tickloom.sources.tables import Tables


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the snapshots of all runs and deduplicate them to one row per trade."""
    return tape.merge_snapshots(Tables(spark, data_dir).dated_ticks)


def diff_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticks added, removed and retained between consecutive snapshots per symbol and day."""
    tables = Tables(spark, data_dir)
    return tape.diff_snapshots(tables.dated_ticks, tables.tick_groups(*SNAPSHOT_KEY))


def sequence_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number trades chronologically per symbol and day, without relying on file order."""
    tables = Tables(spark, data_dir)
    sequenced_trades = tape.sequence_trades(tables.trades, tables.tick_groups(*DAY_KEY))
    event_ts = tick_timestamp(F.col("trade_date"), F.col("t"))
    return sequenced_trades.select(
        *DAY_KEY, "seq", event_ts.alias("event_ts"), *TICK_COLUMNS
    )


def infer_missing_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the side, volume, time range and last price of trades that no run captured."""
    tables = Tables(spark, data_dir)
    return tape.infer_missing_trades(tables.trades, tables.tick_groups(*DAY_KEY))


def tape_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing volume and trades absent from the latest snapshot, per symbol and day."""
    tables = Tables(spark, data_dir)
    return tape.tape_completeness(tables.dated_ticks, tables.calendar)


def tape_growth_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure what each poll added to the tape, to show which scheduled runs justify their cost."""
    return tape.tape_growth_by_run(Tables(spark, data_dir).dated_ticks)


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving trades that filled a gap.

    An incremental load based on a timestamp high-water mark would miss them.
    """
    tables = Tables(spark, data_dir)
    return tape.find_late_trades(tables.dated_ticks, tables.tick_groups(*DAY_KEY))


def session_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of trading sessions for which a symbol has no post-close snapshot."""
    tables = Tables(spark, data_dir)
    return tape.session_coverage_gaps(tables.ticks, tables.calendar)


def retain_covering_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a small set of snapshots per symbol and day that covers every trade."""
    return retention.select_covering_snapshots(Tables(spark, data_dir).dated_ticks)
