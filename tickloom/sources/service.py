"""A client for the trade service that sends requests from the executors.

Fetching is a side effect, and repeating a request can return different trades. Every response is
therefore persisted to a landing folder first, and all downstream results are derived from that log.
"""

import itertools
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.defaults import MAX_CONCURRENT_REQUESTS, PAGE_SIZE
from tickloom.functions.names import build_page_url
from tickloom.functions.times import local_time
from tickloom.operators.responses import (
    open_requests,
    plan_pages,
    get_probe_results,
    build_probe_requests,
)
from tickloom.schemas import GAVE_UP, PAGE, PROBE, REQUEST_KEY, RETRY
from tickloom.sources.fetcher import MAX_FETCH_TASKS, Fetcher
from tickloom.sources.transports import (
    HttpTransport,
    RecordedTransport,
    Request,
    TransportLike,
    as_transport,
    attempt,
)
from tickloom.workspace import unique_name

# Example page URL template. The host is a placeholder; callers supply the real one.
EXAMPLE_URL = (
    "https://trades.example/intraday/{symbol}?page={page}&size={size}&headIndex=-1"
)

FETCH_LOG_SCHEMA = f"{schemas.API_RESPONSES_SCHEMA}, try_no int, outcome string"

# Requests that need more attempts are deferred to the next pass, so they do not block others.
ATTEMPTS_PER_PASS = 32


@dataclass(frozen=True)
class TradeService:
    """A trade service client with its endpoint, concurrency and retry settings.

    :param url_template: the page URL, with ``{symbol}``, ``{page}`` and ``{size}`` placeholders.
    :param headers: sent with every request. They never appear in tables, query plans or logs.
    :param max_concurrency: the maximum number of in-flight requests across the cluster.
    :param max_tries: the maximum attempts per request; ``None`` retries until the transport marks
        a response as final.
    :param backoff_seconds: the delay before the first retry. It doubles with each further retry.
    """

    url_template: str
    transport: TransportLike = field(default_factory=HttpTransport)
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_concurrency: int = MAX_CONCURRENT_REQUESTS
    max_tries: int | None = 5
    backoff_seconds: float = 0.5
    page_size: int = PAGE_SIZE

    def __post_init__(self) -> None:
        for name in ("max_concurrency", "max_tries", "page_size"):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1")

    @classmethod
    def replaying(cls, log: DataFrame, max_tries: int | None = None) -> "TradeService":
        """Create a service that replays a request log, by default until its attempts run out."""
        transport = RecordedTransport(log, ends_retries=max_tries is None)
        return cls(EXAMPLE_URL, transport, max_tries=max_tries, backoff_seconds=0.0)

    def fetch(self, requests: DataFrame, landing_dir: str) -> DataFrame:
        """Send ``(run_ts, symbol, stage, page)`` requests and return the persisted attempt log.

        Each request ends with exactly one row whose ``outcome`` is ``ok`` or ``gave_up``. A retried
        Spark task resends its requests, but only one task attempt is committed to the log.
        """
        read_log = requests.sparkSession.read.schema(FETCH_LOG_SCHEMA).parquet
        log_paths = []
        for first_try in itertools.count(1, ATTEMPTS_PER_PASS):
            last_try = first_try + ATTEMPTS_PER_PASS - 1
            tries = range(first_try, min(last_try, self.max_tries or last_try) + 1)
            log_paths.append(f"{landing_dir}/{unique_name('fetch')}")
            self._attempts(requests.select(*REQUEST_KEY), tries).write.parquet(
                log_paths[-1]
            )
            needs_retry = (F.col("try_no") == last_try) & (F.col("outcome") == RETRY)
            requests = read_log(log_paths[-1]).where(needs_retry)
            if tries[-1] == self.max_tries or requests.isEmpty():
                return read_log(*log_paths)

    def collect(self, symbols: DataFrame, landing_dir: str) -> DataFrame:
        """Probe each ``(run_ts, symbol)`` for its total, fetch its pages and return the log."""
        probes = self.fetch(build_probe_requests(symbols), landing_dir)
        pages = self.fetch(
            plan_pages(get_probe_results(probes), self.page_size), landing_dir
        )
        return probes.union(pages)

    def complete(
        self, symbols: DataFrame, read_log: Callable[[], DataFrame], landing_dir: str
    ) -> None:
        """Fetch the requests for ``symbols`` that have no valid response in ``read_log()``.

        Probes run first, since their results determine which pages are still pending.
        """
        for stage in (PROBE, PAGE):
            requests = open_requests(symbols, read_log(), self.page_size)
            self.fetch(requests.where(F.col("stage") == stage), landing_dir)

    def _attempts(self, requests: DataFrame, tries: range) -> DataFrame:
        parallelism = requests.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(self.max_concurrency, parallelism, MAX_FETCH_TASKS)
        transport = as_transport(self.transport)
        fetcher = Fetcher(
            send=transport.send,
            headers=self.headers,
            threads=self.max_concurrency // n_tasks,
            tries=tries,
            max_tries=self.max_tries,
            backoff_seconds=self.backoff_seconds,
            log_schema=to_arrow_schema(StructType.fromDDL(FETCH_LOG_SCHEMA)),
        )
        url = build_page_url(
            self.url_template, F.col("symbol"), F.col("page"), self.page_size
        )
        prepared = transport.prepare(requests, tries).withColumn("url", url)
        # Repartition by page as well as symbol to avoid skew from high-volume symbols.
        return prepared.repartition(n_tasks, *REQUEST_KEY).mapInArrow(
            fetcher.run, FETCH_LOG_SCHEMA
        )


def read_landing_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Recursively read a landing folder as a single request log."""
    return spark.read.schema(FETCH_LOG_SCHEMA).parquet(
        landing_dir, recursiveFileLookup=True
    )


def dead_letters(log: DataFrame) -> DataFrame:
    """Return the requests that ended in ``gave_up``, ready to be resubmitted to a later fetch."""
    return log.where(F.col("outcome") == GAVE_UP).select(
        *REQUEST_KEY, "try_no", "status", "error"
    )


def fetch_watchlists(
    spark: SparkSession,
    url: str,
    accounts: Mapping[int, Mapping[str, str]],
    run_ts: datetime,
    transport: TransportLike | None = None,
) -> DataFrame:
    """Fetch each account's watchlist without retries. ``accounts`` maps IDs to auth headers.

    These few requests are sent from the driver, so credentials never reach the executors.
    """
    send = as_transport(transport or HttpTransport()).send
    with ThreadPoolExecutor(MAX_CONCURRENT_REQUESTS) as pool:
        responses = pool.map(
            lambda headers: attempt(send, Request(url, headers)), accounts.values()
        )
    first_id = time.time_ns()
    rows = [
        (
            first_id + index,
            None,
            account_id,
            response.status,
            response.body or response.error,
        )
        for index, (account_id, response) in enumerate(zip(accounts, responses))
    ]
    responses_df = spark.createDataFrame(rows, schemas.WATCHLIST_RESPONSES_SCHEMA)
    return responses_df.withColumn("run_ts", local_time(run_ts))
