"""Resume interrupted or failed runs without repeating completed requests."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.functions.names import RUN_COLUMN
from tickloom.jobs.records import IngestRecords
from tickloom.operators.conform import union_by_name
from tickloom.operators.responses import (
    PAGE_KEY,
    flatten_pages,
    open_requests,
    get_page_results,
    plan_pages,
    get_probe_results,
    with_validation,
)
from tickloom.operators.symbol_lists import filter_by_runs
from tickloom.schemas import OK, PAGE, REQUEST_KEY, SNAPSHOT_KEY, TICK_SNAPSHOTS_SCHEMA
from tickloom.sinks.partitioned import read_runs, write_runs
from tickloom.sources.service import TradeService, read_landing_log
from tickloom.workspace import materialize, unique_name

_BEFORE_STORED = "_BEFORE_STORED"


def resume_runs(
    listed_symbols: DataFrame, responses: DataFrame, service: TradeService, target: str
) -> DataFrame:
    """Resume the runs of a request log in the data folder ``target`` and return pending requests.

    Snapshots are first written from the existing responses. New responses land in ``target`` under
    the original run timestamp, and only runs with new pages are rewritten, from all their responses.
    This preserves earlier ticks and rejected records, and makes the job safe to retry at any point.
    Requests that are still pending are written to a new folder under ``<target>/open_requests``.

    Each row of ``responses`` is validated once, and each page is parsed into ticks once.
    """
    spark = responses.sparkSession
    page_size = service.page_size
    records = IngestRecords(spark, target)
    listed_symbols = materialize(filter_by_runs(listed_symbols, responses), "listed")
    prior_responses = materialize(
        with_validation(responses).withColumn("resumed", F.lit(False)), "judged"
    )

    def read_response_log() -> DataFrame:
        landed_responses = with_validation(read_landing_log(spark, records.landing))
        return union_by_name(
            prior_responses, landed_responses.withColumn("resumed", F.lit(True))
        )

    def write_ticks(
        response_log: DataFrame, parsed_ticks: DataFrame | None = None
    ) -> DataFrame:
        """Write and return the ticks of the planned pages, reusing any in ``parsed_ticks``."""
        totals = get_probe_results(response_log).join(
            listed_symbols, list(SNAPSHOT_KEY), "left_semi"
        )
        pages = plan_pages(totals, page_size)
        if parsed_ticks is not None:
            pages = pages.join(
                parsed_ticks.select(*PAGE_KEY).distinct(), list(PAGE_KEY), "left_anti"
            )
        # Join on the key also used to select each page's response, so bodies are shuffled only once.
        page_responses = response_log.join(pages, list(PAGE_KEY), "left_semi")
        new_ticks = materialize(
            flatten_pages(get_page_results(page_responses, "resumed")).drop("row_pos"),
            "parsed",
        )
        ticks = (
            new_ticks
            if parsed_ticks is None
            else union_by_name(parsed_ticks, new_ticks)
        )
        sinks = [partial(write_runs, root=records.history)]
        records.deliver_ticks(ticks, sinks, page_size, "resumed")
        return ticks

    stored_ticks = None
    if not folders.exists(spark, f"{target}/{_BEFORE_STORED}"):
        stored_ticks = write_ticks(read_response_log())
        folders.touch(spark, f"{target}/{_BEFORE_STORED}")
    service.complete(listed_symbols, read_response_log, records.landing)

    response_log = read_response_log()
    new_pages = response_log.filter(
        F.col("resumed") & (F.col("stage") == PAGE) & (F.col("outcome") == OK)
    )
    updated_runs = materialize(new_pages.select("run_ts").distinct(), "runs")
    write_ticks(
        filter_by_runs(response_log, updated_runs),
        None if stored_ticks is None else filter_by_runs(stored_ticks, updated_runs),
    )
    pending_requests = open_requests(listed_symbols, response_log, page_size)
    base_path = f"{target}/open_requests"
    pending_requests.write.parquet(
        output_path := f"{base_path}/{unique_name('resume')}"
    )
    return spark.read.schema(pending_requests.schema).parquet(output_path)


def read_resumed(spark: SparkSession, target: str) -> DataFrame:
    """Read the snapshots written by :func:`resume_runs`. ``resumed`` flags post-restart ticks."""
    history_path = IngestRecords(spark, target).history
    return read_runs(
        spark, history_path, f"{TICK_SNAPSHOTS_SCHEMA}, resumed boolean"
    ).drop(RUN_COLUMN)
