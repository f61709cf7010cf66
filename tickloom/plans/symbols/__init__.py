"""Queries on watchlists, symbol files and per-run symbol lists."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import symbol_lists
from tickloom.schemas import SNAPSHOT_KEY
from tickloom.sources.tables import Tables


def symbols_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's symbol file into ordered, trimmed entries."""
    return symbol_lists.symbols_from_text(Tables(spark, data_dir).lines)


def symbols_from_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ordered stock symbols from each run's watchlist responses."""
    return symbol_lists.symbols_from_watchlist(Tables(spark, data_dir).watchlists)


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each run's cleaned symbol list into batches of 50."""
    return Tables(spark, data_dir).batches


def universe_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's symbols, batches, and entries dropped as blank, unsafe or duplicate."""
    tables = Tables(spark, data_dir)
    return symbol_lists.compute_universe_size(tables.watchlists, tables.lines)


def first_n_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each run's first five symbols (ten with a symbol file) for a trial crawl."""
    tables = Tables(spark, data_dir)
    return symbol_lists.select_trial_symbols(tables.watchlists, tables.lines)


def attach_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored ticks of listed symbols, enriched with list position and batch."""
    tables = Tables(spark, data_dir)
    return symbol_lists.attach_symbols(tables.ticks, tables.batches)


def crawled_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols that each run ingested, with their output locations."""
    tables = Tables(spark, data_dir)
    return symbol_lists.crawled_symbols(tables.batches, tables.ticks)


def empty_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed symbols with no stored rows in a run, and when each last had rows."""
    tables = Tables(spark, data_dir)
    return symbol_lists.empty_symbols(tables.batches, tables.ticks)


def symbols_done_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols and rows stored per batch to show where a run stopped."""
    tables = Tables(spark, data_dir)
    return symbol_lists.symbols_done_per_batch(tables.batches, tables.ticks)


def sink_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored snapshot's database, table and object name, even for unlisted symbols."""
    return symbol_lists.with_sink_names(
        Tables(spark, data_dir).ticks.select(*SNAPSHOT_KEY).distinct()
    )


def watchlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods during which each symbol was on each account's watchlist."""
    return symbol_lists.watchlist_history(Tables(spark, data_dir).watchlists)
