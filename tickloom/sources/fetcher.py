"""Executor-side fetching: send a partition's requests, retry failures and log every attempt."""

import itertools
import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext

from tickloom.functions.times import exchange_now
from tickloom.schemas import GAVE_UP, OK, PROBE, RETRY
from tickloom.sources.transports import Response, Request, attempt

MAX_BACKOFF_SECONDS = 30.0
MAX_FETCH_TASKS = 1024

# Limits the number of responses a task holds in memory.
_REQUESTS_PER_CHUNK = 1024


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def is_valid_response(stage: str, response: Response) -> bool:
    """Return whether a response is successful and well-formed, so that no retry is needed."""
    if response.status != 200 or response.body is None:
        return False
    try:
        payload = json.loads(response.body, parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return False
    if not isinstance(payload, dict):
        return False
    if stage == PROBE:
        return type(payload.get("total")) is int and payload["total"] >= 0
    return isinstance(payload.get("data"), list)


@dataclass(frozen=True)
class Fetcher:
    """Sends requests from a thread pool, retrying over the attempt numbers in ``tries``."""

    send: Callable[[Request], Response]
    headers: Mapping[str, str] = field(repr=False)
    threads: int
    tries: range
    max_tries: int | None
    backoff_seconds: float
    log_schema: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Map batches of requests to batches of attempts."""
        # Seed IDs from the current time so that attempts stay ordered across restarts.
        first_id = (
            time.time_ns() // 1000 * MAX_FETCH_TASKS + TaskContext.get().partitionId()
        )
        ids = itertools.count(first_id, MAX_FETCH_TASKS)
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _REQUESTS_PER_CHUNK):
                    requests = batch.slice(offset, _REQUESTS_PER_CHUNK).to_pylist()
                    logs = pool.map(self._try_until_good, requests)
                    rows = [
                        {**row, "attempt_id": next(ids)} for log in logs for row in log
                    ]
                    yield pa.RecordBatch.from_pylist(rows, self.log_schema)

    def _try_until_good(self, request: dict) -> list[dict]:
        attempts = []
        for try_no in self.tries:
            self._wait_before(try_no)
            started_at = exchange_now()
            transport_request = Request(
                request["url"], self.headers, try_no, request["context"]
            )
            response = attempt(self.send, transport_request)
            started_at, finished_at = response.times or (started_at, exchange_now())
            timing = {
                "started_at": started_at,
                "finished_at": finished_at,
                "try_no": try_no,
            }
            if is_valid_response(request["stage"], response):
                outcome = OK
            else:
                outcome = (
                    GAVE_UP if response.final or try_no == self.max_tries else RETRY
                )
            attempts.append(
                {**request, **response._asdict(), **timing, "outcome": outcome}
            )
            if outcome != RETRY:
                break
        return attempts

    def _wait_before(self, try_no: int) -> None:
        if try_no > 1 and self.backoff_seconds:
            exponent = min(try_no - 2, 30)
            time.sleep(min(self.backoff_seconds * 2**exponent, MAX_BACKOFF_SECONDS))
