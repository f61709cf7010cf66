"""Backfill a typed history table from the archive of small CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.names import run_ts_from_path
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.conform import accepted, get_rejected_ticks, union_by_name
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.snapshots import renumber_rows
from tickloom.schemas import SNAPSHOT_COLUMNS, SNAPSHOT_KEY, TICK_SCHEMA
from tickloom.sinks.days import DatePartitionedTable
from tickloom.sources.archive import (
    file_error_reason,
    parse_snapshots,
    read_archive_folder,
)
from tickloom.workspace import cached, run_concurrently

HISTORY_SCHEMA = f"run_ts timestamp_ntz, symbol string, row_pos bigint, trade_date date, {TICK_SCHEMA}"
QUARANTINE_SCHEMA = (
    "file_path string, row_pos bigint, bad_column string, reject_reason string, raw string, "
    "trade_date date"
)


def deduplicate_snapshot_files(ticks: DataFrame) -> DataFrame:
    """Keep and renumber the file with the most ticks per run and symbol, breaking ties by path."""
    file_groups = SkewedGroups.measure(ticks, ["file_path"])
    selected_files = (
        ticks.groupBy(*SNAPSHOT_KEY, "file_path")
        .agg((-F.count("*")).alias("shortfall"))
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min(F.struct("shortfall", "file_path")).alias("best"))
        .select("best.file_path")
    )
    return renumber_rows(
        file_groups.join(ticks, selected_files, salt_by=["row_pos"]), file_groups
    ).select(*SNAPSHOT_COLUMNS)


def load_archive(
    spark: SparkSession,
    archive: DataFrame | str,
    calendar: TradingCalendar,
    target: str,
) -> None:
    """Load an archive folder, or a DataFrame of its files, into ``<target>/history``.

    The table is partitioned by trade date, and a load overwrites only the snapshots in its input,
    so an archive can be loaded incrementally. Rejected files and lines go to ``<target>/quarantine``.
    """
    files = read_archive_folder(spark, archive) if isinstance(archive, str) else archive
    rejected_files = files.select(
        "file_path", file_error_reason().alias("reject_reason")
    ).dropna()
    history_date = calendar.trade_date(F.col("run_ts"))
    quarantine_date = calendar.trade_date(run_ts_from_path(F.col("file_path")))
    with cached(parse_snapshots(files)) as lines:
        history = deduplicate_snapshot_files(accepted(lines)).withColumn(
            "trade_date", history_date
        )
        rejected_records = union_by_name(
            get_rejected_ticks(lines, "file_path", "row_pos"), rejected_files
        )
        quarantine = rejected_records.withColumn("trade_date", quarantine_date)
        file_keys = files.select("file_path", quarantine_date.alias("trade_date"))
        snapshot_keys = accepted(lines).select(
            *SNAPSHOT_KEY, history_date.alias("trade_date")
        )
        run_concurrently(
            spark,
            lambda: _replace(
                _history_table(spark, target),
                snapshot_keys.distinct(),
                history,
                *SNAPSHOT_KEY,
            ),
            lambda: _replace(
                _quarantine(spark, target), file_keys, quarantine, "file_path"
            ),
        )


def _replace(
    table: DatePartitionedTable, keys: DataFrame, new_rows: DataFrame, *key_columns: str
) -> None:
    table.amend(
        keys,
        lambda existing: existing.join(
            keys, list(key_columns), "left_anti"
        ).unionByName(new_rows),
    )


def _history_table(spark: SparkSession, target: str) -> DatePartitionedTable:
    return DatePartitionedTable(
        spark, f"{target}/history", HISTORY_SCHEMA, ("symbol", "run_ts", "row_pos")
    )


def _quarantine(spark: SparkSession, target: str) -> DatePartitionedTable:
    return DatePartitionedTable(spark, f"{target}/quarantine", QUARANTINE_SCHEMA)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """Read the history table written by :func:`load_archive`."""
    return _history_table(spark, target).read()


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Read the records rejected by :func:`load_archive`. ``row_pos`` is null for a rejected file."""
    return _quarantine(spark, target).read()
