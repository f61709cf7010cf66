"""Queries on individual stored snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions import names, times
from tickloom.operators import snapshots
from tickloom.schemas import SNAPSHOT_KEY
from tickloom.sources.tables import Tables


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop invalid and duplicate ticks from each snapshot and renumber the rest newest first."""
    return snapshots.clean_snapshots(Tables(spark, data_dir).ticks)


def unchanged_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag snapshots identical to the previous poll's, as in night and weekend runs."""
    return snapshots.flag_unchanged_snapshots(Tables(spark, data_dir).ticks)


def assign_trade_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored tick's trade date, with and without the calendar, and its timestamp."""
    tables = Tables(spark, data_dir)
    plain_date = times.plain_trade_date(F.col("run_ts")).alias("plain_date")
    dated_ticks = snapshots.assign_trade_date(tables.ticks, tables.calendar)
    return dated_ticks.select(
        *SNAPSHOT_KEY, "row_pos", "trade_date", plain_date, "event_ts", "event_utc"
    )


def tick_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each stored tick's local and UTC timestamps, for deployments without a calendar."""
    dated_ticks = snapshots.assign_trade_date(Tables(spark, data_dir).ticks)
    return dated_ticks.select(*SNAPSHOT_KEY, "row_pos", "event_ts", "event_utc")


def run_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored run's name in both directory layouts."""
    run_ts = F.col("run_ts")
    runs = Tables(spark, data_dir).ticks.select(run_ts).distinct()
    return runs.withColumns(
        {
            "run_label": names.run_label(run_ts),
            names.RUN_COLUMN: names.format_run_stamp(run_ts),
        }
    )


def find_tape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each snapshot where running totals or the price change imply a missing trade."""
    return snapshots.find_gaps(Tables(spark, data_dir).ticks)


def audit_tick_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per snapshot that violate the data quality rules for the service's columns."""
    return snapshots.audit_tick_rules(Tables(spark, data_dir).ticks)
