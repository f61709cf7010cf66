"""Monitoring queries for the collector's runs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import monitoring
from tickloom.sources.tables import Tables


def errors_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceptions, rejections and retries for each run's probes and page requests."""
    return monitoring.errors_by_stage(Tables(spark, data_dir).responses)


def batch_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's duration and its straggler symbol."""
    tables = Tables(spark, data_dir)
    return monitoring.batch_durations(tables.batches, tables.responses)


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration in seconds, rounded up, and its exceptions by stage."""
    return monitoring.compute_run_durations(Tables(spark, data_dir).responses)


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs and processed batches per calendar day, with running totals."""
    tables = Tables(spark, data_dir)
    return monitoring.run_counts(tables.batches, tables.ticks, tables.responses)


def run_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's latest state, stop event count and stop reason."""
    return monitoring.run_state(Tables(spark, data_dir).events)


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each run stayed within the limit of 48 concurrent requests."""
    return monitoring.compute_peak_concurrency(Tables(spark, data_dir).responses)


def failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failed requests into bursts to distinguish service outages from isolated failures."""
    return monitoring.failure_bursts(Tables(spark, data_dir).responses)
