"""Collector monitoring metrics: run sizes, errors, durations, concurrency and states.

Logs can contain duplicate rows, so every count here is over distinct attempts or state reports.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import BATCH_SIZE, MAX_CONCURRENT_REQUESTS
from tickloom.functions import times
from tickloom.functions.numbers import div, ceil_div, or_zero, sum_where
from tickloom.operators.responses import count_valid_rows_per_page
from tickloom.operators.skew import SkewedGroups, adaptive_join
from tickloom.schemas import (
    GAVE_UP,
    PAGE,
    PROBE,
    REQUEST_KEY,
    RUNNING,
    SNAPSHOT_KEY,
    STOPPED,
)

_LOAD_SLICE_MICROS = 100_000


def deduplicate_attempts(responses: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate attempts, selecting ``columns`` first to avoid shuffling bodies or error text."""
    return responses.select("attempt_id", *columns).distinct()


def raised() -> Column:
    """Flag attempts that raised an exception. A non-200 status alone is a refusal, not an error."""
    return F.isnotnull("error").alias("raised")


def errors_by_stage(responses: DataFrame) -> DataFrame:
    """Count attempts, exceptions, successes, refusals and retries per run and stage."""
    counts = {
        "n_attempts": F.count("*"),
        "n_errors": F.count_if("raised"),
        "n_ok": F.count_if(F.col("status") == 200),
        "n_refused": F.count_if(F.col("status") != 200),
        "n_retries": F.count("*") - 1,
    }
    return (
        deduplicate_attempts(responses, *REQUEST_KEY, "status", raised())
        .groupBy(*REQUEST_KEY)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("run_ts", "stage")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def compute_run_durations(responses: DataFrame) -> DataFrame:
    """Return each run's exception counts by stage and request time span in seconds, rounded up."""
    duration_us = times.micros_between(F.min("started_at"), F.max("finished_at"))
    return (
        deduplicate_attempts(
            responses, "run_ts", "stage", "started_at", "finished_at", raised()
        )
        .groupBy("run_ts")
        .agg(
            F.count_if(F.col("raised") & (F.col("stage") == PROBE)).alias(
                "probe_errors"
            ),
            F.count_if(F.col("raised") & (F.col("stage") == PAGE)).alias("page_errors"),
            ceil_div(duration_us, times.MICROS_PER_SECOND).alias("duration_s"),
        )
    )


def batch_durations(batches: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each batch's duration and the symbol that finished last."""
    symbol_stats = (
        deduplicate_attempts(responses, *SNAPSHOT_KEY, "started_at", "finished_at")
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("n_attempts"),
            F.min("started_at").alias("first_start"),
            F.max("finished_at").alias("last_finish"),
        )
    )
    duration = F.max("last_finish") - F.min("first_start")
    latest_first = F.struct(-times.epoch_micros(F.col("last_finish")), "symbol")
    return (
        symbol_stats.join(batches, list(SNAPSHOT_KEY))
        .groupBy("run_ts", "batch_id")
        .agg(
            F.sum("n_attempts").alias("n_attempts"),
            F.min("first_start").alias("started_at"),
            duration.cast("decimal(18,6)").alias("duration_s"),
            F.min(latest_first)["symbol"].alias("last_symbol"),
        )
    )


def run_counts(batches: DataFrame, ticks: DataFrame, responses: DataFrame) -> DataFrame:
    """Count runs and processed batches per calendar day, with running totals."""
    snapshots = (
        ticks.select(*SNAPSHOT_KEY).union(responses.select(*SNAPSHOT_KEY)).distinct()
    )
    daily_counts = (
        snapshots.join(batches, list(SNAPSHOT_KEY), "left")
        .groupBy("run_ts")
        .agg(F.count_distinct("batch_id").alias("n_batches"))
        .groupBy(F.col("run_ts").cast("date").alias("run_date"))
        .agg(F.count("*").alias("n_runs"), F.sum("n_batches").alias("n_batches"))
    )
    # An unpartitioned window is safe here: the input has only one row per calendar day.
    cumulative_window = Window.orderBy("run_date")
    return daily_counts.withColumns(
        {
            "runs_so_far": F.sum("n_runs").over(cumulative_window),
            "batches_so_far": F.sum("n_batches").over(cumulative_window),
        }
    )


def latest_state_report(condition: Column, field: str) -> Column:
    """Aggregate to the time, id and ``field`` of the latest state report matching ``condition``."""
    return F.max(F.when(condition, F.struct("logged_at", "log_id", field)))


def run_state(events: DataFrame) -> DataFrame:
    """Return each run's latest state, number of reported stops and latest stop cause."""
    is_stopped = F.col("state") == STOPPED
    latest = latest_state_report(F.isnotnull("state"), "state")
    return events.groupBy("run_ts").agg(
        latest["state"].alias("state"),
        latest["logged_at"].alias("logged_at"),
        F.count_distinct(F.when(is_stopped, F.col("log_id"))).alias("n_stops"),
        latest_state_report(is_stopped, "detail")["detail"].alias("last_cause"),
    )


def run_report(
    listings: DataFrame,
    responses: DataFrame,
    events: DataFrame,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Return one summary row for each run that made a request or reported a state."""
    sizes = listings.groupBy("run_ts").agg(F.count("*").alias("n_symbols"))
    completed = (
        count_valid_rows_per_page(responses)
        .filter(F.col("n_rows") > 0)
        .groupBy("run_ts")
        .agg(F.count_distinct("symbol").alias("symbols_done"))
    )
    runs = compute_run_durations(responses).join(run_state(events), "run_ts", "full")
    report = reduce(
        lambda acc, df: acc.join(df, "run_ts", "left"), (sizes, completed), runs
    )
    return report.select(
        "run_ts",
        or_zero("n_symbols"),
        ceil_div(or_zero("n_symbols"), batch_size).alias("n_batches"),
        *map(or_zero, ("probe_errors", "page_errors", "symbols_done")),
        "duration_s",
        "state",
    )


def compute_peak_concurrency(
    responses: DataFrame, cap: int = MAX_CONCURRENT_REQUESTS
) -> DataFrame:
    """Return each run's peak request concurrency and total time with any request in flight."""
    start = F.col("started_at")
    finish = F.col("finished_at")
    event_time = F.col("at")
    delta = F.col("change")
    concurrency = F.col("load")
    weight = (finish > start).cast("int")

    def to_event(timestamp: Column, increment: Column) -> Column:
        return F.struct(
            times.epoch_micros(timestamp).alias("at"), increment.alias("change")
        )

    deltas = (
        deduplicate_attempts(responses, "run_ts", start, finish)
        .select(
            "run_ts",
            F.inline(F.array(to_event(start, weight), to_event(finish, -weight))),
        )
        .groupBy("run_ts", "at")
        .agg(F.sum(delta).alias("change"))
    )
    cumulative = SkewedGroups.measure(responses, ["run_ts"], F.lit(2)).scan(
        deltas,
        order_by=[event_time],
        slice_by=div(event_time, _LOAD_SLICE_MICROS),
        sums={"load": delta},
        previous={"since": event_time},
    )
    runs = cumulative.groupBy("run_ts").agg(
        F.max(concurrency).alias("peak"),
        F.min(F.when(concurrency > 0, F.struct(-concurrency, event_time)))["at"].alias(
            "at"
        ),
        sum_where(concurrency - delta > 0, event_time - F.col("since")).alias(
            "busy_us"
        ),
    )
    return runs.select(
        "run_ts",
        "peak",
        times.from_epoch_micros(event_time).alias("peak_at"),
        (F.col("peak") > cap).alias("over_cap"),
        "busy_us",
    )


def failure_bursts(responses: DataFrame, gap_seconds: int = 1) -> DataFrame:
    """Sessionize failed attempts into bursts separated by more than ``gap_seconds``.

    Failures in the same time bucket of that length always belong to the same burst. The window can
    therefore run over buckets, at most one per second of a run, however many requests failed.
    """
    failures = responses.filter(F.isnotnull("error") | ~F.col("status").eqNullSafe(200))
    bucket = div(times.epoch_seconds(F.col("started_at")), gap_seconds).alias("cell")
    window = Window.partitionBy("run_ts").orderBy("cell")
    is_same_burst = F.col("first") - F.lag("last").over(window) <= times.seconds(
        gap_seconds
    )
    buckets = (
        failures.groupBy("run_ts", bucket)
        .agg(F.min("started_at").alias("first"), F.max("started_at").alias("last"))
        .withColumn("opens", F.when(is_same_burst, None).otherwise(F.col("first")))
        .select("run_ts", "cell", F.max("opens").over(window).alias("burst_start"))
    )
    attempts = deduplicate_attempts(failures, *SNAPSHOT_KEY, bucket, "finished_at")
    return (
        adaptive_join(attempts, buckets, ["run_ts", "cell"])
        .groupBy("run_ts", "burst_start")
        .agg(
            F.max("finished_at").alias("burst_end"),
            F.count("*").alias("n_failures"),
            F.count_distinct("symbol").alias("n_symbols"),
        )
    )


def summarize_poll_statuses(
    runs: DataFrame, listings: DataFrame, fetch_log: DataFrame
) -> DataFrame:
    """Return state, size, errors and duration per ``(run_ts, failure)``, even with no requests."""
    unanswered_count = F.count_if(F.col("outcome") == GAVE_UP).alias("n_unanswered")
    nonempty_pages = count_valid_rows_per_page(fetch_log).filter(F.col("n_rows") > 0)
    metric_dfs = (
        listings.groupBy("run_ts").agg(F.count("*").alias("n_symbols")),
        compute_run_durations(fetch_log),
        fetch_log.groupBy("run_ts").agg(unanswered_count),
        nonempty_pages.groupBy("run_ts").agg(
            F.count_distinct("symbol").alias("symbols_done")
        ),
    )
    count_columns = (
        "n_symbols",
        "probe_errors",
        "page_errors",
        "n_unanswered",
        "symbols_done",
    )
    state = F.when(F.isnull("failure"), RUNNING).otherwise(STOPPED).alias("state")
    joined = reduce(lambda acc, df: acc.join(df, "run_ts", "left"), metric_dfs, runs)
    return joined.select("run_ts", state, *map(or_zero, count_columns), "duration_s")
