"""Streaming monitoring for the collector: error rates, run states and snapshot progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.defaults import PAGE_SIZE
from tickloom.functions import times
from tickloom.operators.monitoring import latest_state_report, raised
from tickloom.operators.responses import (
    validate_attempts,
    filter_ok_responses,
    last_page,
)
from tickloom.operators.skew import adaptive_join
from tickloom.schemas import (
    PAGE,
    PROBE,
    REQUESTS_SCHEMA,
    REQUEST_KEY,
    SNAPSHOT_KEY,
    STOPPED,
)
from tickloom.sinks.keyed import KeyedTable
from tickloom.streaming.repeats import EVENT_TIME, deduplicate_stream
from tickloom.streaming.triggers import start, build_stateful_writer


def error_rates(
    responses: DataFrame,
    window: str = "60 seconds",
    slide: str = "30 seconds",
    lateness_seconds: int | None = None,
) -> DataFrame:
    """Count attempts, exceptions and non-200 responses per stage over sliding windows.

    By default, late data is never dropped. Set ``lateness_seconds`` to add a watermark and bound
    the state.
    """
    attempts = responses.select(
        "attempt_id", "stage", "finished_at", "status", raised()
    )
    counts = (
        deduplicate_stream(attempts, ["attempt_id"], "finished_at", lateness_seconds)
        .groupBy(F.window(EVENT_TIME, window, slide).alias("window_start"), "stage")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if("raised").alias("n_errors"),
            F.count_if(F.col("status") != 200).alias("n_refused"),
        )
    )
    return counts.withColumns(
        {
            "window_start": times.from_event_time(F.col("window_start.start")),
            "error_rate": F.col("n_errors") / F.col("n_attempts"),
        }
    )


def run_board(events: DataFrame) -> DataFrame:
    """Track each run's latest state. Duplicate and out-of-order events need no special handling."""
    latest = latest_state_report(F.lit(True), "state")
    return (
        events.filter(F.isnotnull("state"))
        .groupBy("run_ts")
        .agg(
            latest["state"].alias("state"),
            latest["logged_at"].alias("logged_at"),
            F.min("logged_at").alias("first_logged_at"),
            F.bool_or(F.col("state") == STOPPED).alias("ever_stopped"),
        )
    )


def stream_request_results(responses: DataFrame) -> DataFrame:
    """Track each request's result: the valid attempt with the lowest ID seen so far."""
    return (
        validate_attempts(filter_ok_responses(responses))
        .filter("good")
        .groupBy(*REQUEST_KEY)
        .agg(
            *(
                F.min_by(name, "attempt_id").alias(name)
                for name in ("total", "finished_at")
            )
        )
    )


def snapshot_progress(results: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Count planned and fetched pages per probed snapshot. Empty snapshots have zero pages."""
    total = F.col("total")
    pages_planned = F.col("pages_planned")
    plans = results.filter(F.col("stage") == PROBE).select(
        *SNAPSHOT_KEY,
        F.when(total > 0, last_page(total, page_size) + 1)
        .otherwise(0)
        .alias("pages_planned"),
    )
    is_planned_page = (F.col("stage") == PAGE) & F.col("page").between(
        0, pages_planned - 1
    )
    finished_at = F.max(F.when(is_planned_page, F.col("finished_at")))
    return (
        adaptive_join(results, plans, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, pages_planned)
        .agg(
            F.count_if(is_planned_page).alias("pages_answered"),
            F.when(F.count_if(is_planned_page) == pages_planned, finished_at).alias(
                "completed_at"
            ),
        )
    )


class SnapshotTracker:
    """Maintains a snapshot progress table. Probes and pages may arrive in any order."""

    def __init__(self, spark: SparkSession, root: str, page_size: int = PAGE_SIZE):
        self._page_size = page_size
        self._answers = KeyedTable(
            spark,
            f"{root}/answers",
            f"{REQUESTS_SCHEMA}, total bigint, finished_at timestamp_ntz",
            REQUEST_KEY,
        )
        self.progress = KeyedTable(
            spark,
            f"{root}/progress",
            "run_ts timestamp_ntz, symbol string, pages_planned bigint, pages_answered bigint, "
            "completed_at timestamp_ntz",
            SNAPSHOT_KEY,
        )

    def start(
        self, responses: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that updates progress from the request log."""
        writer = build_stateful_writer(stream_request_results(responses)).outputMode(
            "update"
        )
        return start(writer.foreachBatch(self._advance), checkpoint, interval)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new results and recompute the affected snapshots, reading only their run range."""
        self._answers.upsert(batch_df, batch_id)
        affected_keys = self._answers.changes(batch_id).select(*SNAPSHOT_KEY)
        first_run, last_run = affected_keys.agg(
            F.min("run_ts"), F.max("run_ts")
        ).first()
        if first_run is None:
            return
        in_range = F.col("run_ts").between(
            times.local_time(first_run), times.local_time(last_run)
        )
        progress = snapshot_progress(
            self._answers.read().filter(in_range), self._page_size
        )
        self.progress.upsert(
            progress.join(affected_keys.distinct(), list(SNAPSHOT_KEY), "left_semi"),
            batch_id,
            delete_where=F.col("pages_planned") == 0,
        )
