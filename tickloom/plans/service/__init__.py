"""Queries on the trade service and its responses. Fetches are replayed from the request log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.defaults import PAGE_SIZE
from tickloom.functions import names
from tickloom.functions.bodies import probe_total
from tickloom.functions.symbols import is_safe_symbol
from tickloom.operators import responses, symbol_lists
from tickloom.operators.conform import accepted, get_rejected_ticks, union_by_name
from tickloom.operators.responses import PAGE_KEY
from tickloom.schemas import REQUEST_KEY, SNAPSHOT_COLUMNS, SNAPSHOT_KEY, TICK_COLUMNS
from tickloom.sources.archive import parse_snapshots
from tickloom.sources.live import LiveSource
from tickloom.sources.service import EXAMPLE_URL, TradeService, dead_letters
from tickloom.sources.tables import Tables
from tickloom.workspace import cached, materialize, scratch_path


def _get_logged_run_symbols(tables: Tables) -> DataFrame:
    return symbol_lists.filter_by_runs(tables.listed, tables.responses)


def _page_url_column() -> Column:
    return names.build_page_url(
        EXAMPLE_URL, F.col("symbol"), F.col("page"), PAGE_SIZE
    ).alias("url")


def _fetch_planned_pages(
    spark: SparkSession, data_dir: str, max_tries: int
) -> DataFrame:
    request_log = Tables(spark, data_dir).responses
    page_requests = responses.plan_pages(responses.get_probe_results(request_log))
    return TradeService.replaying(request_log, max_tries).fetch(
        page_requests, scratch_path(spark, "landing")
    )


def rows_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected and collected trades per run and symbol.

    Each is classified as crawled, incomplete, empty or failed.
    """
    return responses.count_rows_per_symbol(Tables(spark, data_dir).responses)


def live_service_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll every listed symbol through the live source and read back the landed responses."""
    tables = Tables(spark, data_dir)
    service = TradeService.replaying(tables.responses)
    source = LiveSource(spark, service, scratch_path(spark, "landing"))
    request_log = source.poll(tables.listed, "replay")
    return request_log.select(
        *REQUEST_KEY, "try_no", "status", "error", "body", "outcome"
    )


def probe_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe each listed symbol once, without retries, and return its reported trade count."""
    tables = Tables(spark, data_dir)
    service = TradeService.replaying(tables.responses, max_tries=1)
    probes = responses.build_probe_requests(_get_logged_run_symbols(tables))
    request_log = service.fetch(probes, scratch_path(spark, "landing"))
    return request_log.select(*SNAPSHOT_KEY, "status", probe_total().alias("total"))


def keep_ok_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the request log to responses with HTTP status 200."""
    return responses.filter_ok_responses(Tables(spark, data_dir).responses)


def keep_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs and symbols whose probe reports at least one trade."""
    return responses.filter_active_symbols(
        responses.get_probe_results(Tables(spark, data_dir).responses)
    )


def plan_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page requests and URLs for each safe symbol from its reported trade count."""
    request_log = Tables(spark, data_dir).responses.filter(
        is_safe_symbol(F.col("symbol"))
    )
    page_requests = responses.plan_pages(responses.get_probe_results(request_log))
    return page_requests.select(*PAGE_KEY, _page_url_column(), "expected_rows")


def page_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL of every logged request, for tracing it in the service's own logs."""
    return (
        Tables(spark, data_dir)
        .responses.select(*REQUEST_KEY)
        .distinct()
        .select("*", _page_url_column())
    )


def fetch_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every planned page once and return the landed responses."""
    request_log = _fetch_planned_pages(spark, data_dir, max_tries=1)
    is_ok = F.col("status").eqNullSafe(200)
    return request_log.select(*PAGE_KEY, "status", "body", "error", is_ok.alias("ok"))


def fetch_with_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each planned page with up to three attempts and return every attempt.

    Failed pages are written to a dead-letter table.
    """
    request_log = _fetch_planned_pages(spark, data_dir, max_tries=3)
    dead_letters(request_log).write.parquet(scratch_path(spark, "dead_letters"))
    return request_log.select(*PAGE_KEY, "try_no", "status", "error", "outcome")


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode page responses into one typed row per element, including invalid ones."""
    ticks = responses.extract_ticks(Tables(spark, data_dir).responses)
    return ticks.select(*PAGE_KEY, "pos", "row_pos", *TICK_COLUMNS)


def conform_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted and rejected ticks separately, and return the rejects with their reasons."""
    with cached(responses.extract_ticks(Tables(spark, data_dir).responses)) as ticks:
        materialize(accepted(ticks).select(*SNAPSHOT_COLUMNS), "accepted")
        return materialize(
            get_rejected_ticks(ticks, *PAGE_KEY, "pos"), "quarantine"
        ).drop("raw")


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union raw ticks from pages, files and stored snapshots, keeping their lineage columns."""
    tables = Tables(spark, data_dir)
    page_ticks = responses.extract_ticks(tables.responses)
    all_ticks = union_by_name(page_ticks, parse_snapshots(tables.files), tables.ticks)
    return all_ticks.select(*SNAPSHOT_COLUMNS, "page", "file_path")


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types that the service returned in each run."""
    return responses.detect_schema_drift(Tables(spark, data_dir).responses)


def page_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pagination drift and duplicate rows caused by trades arriving mid-fetch."""
    return responses.page_drift(Tables(spark, data_dir).responses)
