"""Transports that send requests to the trade service. This is the library's extension point.

A transport is either a :class:`Transport` or a plain picklable function
``(url, headers) -> (status, body)``. It is called concurrently from several executor threads.
"""

import http.client
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple
from urllib.parse import urlsplit, urlunsplit

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.schemas import REQUEST_KEY


class Request(NamedTuple):
    """A single request attempt. ``context`` is the value attached by :meth:`Transport.prepare`."""

    url: str
    headers: Mapping[str, str]
    try_no: int = 1
    context: Any = None


class Response(NamedTuple):
    """The result of an attempt. ``final`` marks it as non-retryable.

    A transport can supply its own start and end timestamps for the attempt in ``times``.
    """

    status: int | None = None
    body: str | None = None
    error: str | None = None
    final: bool = False
    times: tuple | None = None


class Transport:
    """Sends requests. An exception from :meth:`send` is logged as a failed attempt."""

    def prepare(self, requests: DataFrame, tries: range) -> DataFrame:
        """Add a ``context`` column with any Spark data :meth:`send` needs for these attempts."""
        return requests.withColumn("context", F.lit(None).cast("string"))

    def send(self, request: Request) -> Response:
        """Send the request once."""
        raise NotImplementedError


TransportLike = Transport | Callable[[str, Mapping[str, str]], tuple[int, str]]


class FunctionTransport(Transport):
    """Adapts a function ``(url, headers) -> (status, body)``."""

    def __init__(self, function: Callable[[str, Mapping[str, str]], tuple[int, str]]):
        self._function = function

    def send(self, request: Request) -> Response:
        return Response(*self._function(request.url, request.headers))


def as_transport(transport: TransportLike) -> Transport:
    """Return a :class:`Transport` unchanged, or wrap a plain function in an adapter."""
    return (
        transport if isinstance(transport, Transport) else FunctionTransport(transport)
    )


def attempt(send: Callable[[Request], Response], request: Request) -> Response:
    """Send once, converting any exception to an error response so that only this request fails."""
    try:
        return send(request)
    except Exception as exc:
        return Response(error=f"{type(exc).__name__}: {exc}")


class HttpTransport(Transport):
    """Sends HTTP GET requests using a per-task connection pool."""

    # Non-retryable client errors, such as expired credentials or an unknown URL.
    FINAL_STATUSES = (400, 401, 403, 404)

    def __init__(self, timeout_seconds: float = 30.0):
        self._timeout_seconds = timeout_seconds
        self._idle: dict[tuple[str, str], list[http.client.HTTPConnection]] = {}

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_idle": {}}

    def connect(self, scheme: str, host: str) -> http.client.HTTPConnection:
        """Open a connection. Override this for a proxy or private certificates."""
        connection_types = {
            "http": http.client.HTTPConnection,
            "https": http.client.HTTPSConnection,
        }
        return connection_types[scheme](host, timeout=self._timeout_seconds)

    def send(self, request: Request) -> Response:
        scheme, host, path, query, _ = urlsplit(request.url)
        idle_connections = self._idle.setdefault((scheme, host), [])
        try:
            connection = idle_connections.pop()
        except IndexError:
            connection = self.connect(scheme, host)
        try:
            target = urlunsplit(("", "", path or "/", query, ""))
            connection.request("GET", target, headers=dict(request.headers))
            response = connection.getresponse()
            body = response.read().decode("utf-8", errors="replace")
        except Exception:
            connection.close()
            raise
        idle_connections.append(connection)
        return Response(
            response.status, body, final=response.status in self.FINAL_STATUSES
        )


class RecordedTransport(Transport):
    """Replays a request log: attempt ``n`` of a request receives its ``n``-th recorded response.

    The service keeps no history, so this is the only way to reproduce a past poll. Spark joins the
    recordings to the requests, so a task holds only those for the attempts it is about to make.
    """

    def __init__(self, log: DataFrame, ends_retries: bool = True):
        """If ``ends_retries`` is false, unrecorded attempts fail with no status or error."""
        self._log = log
        self._ends_retries = ends_retries

    def __getstate__(self) -> dict:
        return {"_ends_retries": self._ends_retries}

    def prepare(self, requests: DataFrame, tries: range) -> DataFrame:
        try_no = F.row_number().over(
            Window.partitionBy(*REQUEST_KEY).orderBy("attempt_id")
        )
        response_cols = ("status", "body", "error", "started_at", "finished_at")
        recordings = (
            self._log.select(*REQUEST_KEY, "attempt_id", *response_cols)
            .distinct()
            .withColumn("try_no", try_no)
            # Include one extra attempt to detect whether the recording continues past this range.
            .filter(F.col("try_no").between(tries.start, tries.stop))
            .groupBy(*REQUEST_KEY)
            .agg(F.collect_list(F.struct("try_no", *response_cols)).alias("context"))
        )
        # Force a sort-merge join to avoid a broadcast: bodies are far larger than file sizes imply.
        return requests.join(recordings.hint("merge"), list(REQUEST_KEY), "left")

    def send(self, request: Request) -> Response:
        recordings = {entry["try_no"]: entry for entry in request.context or ()}
        entry = recordings.get(request.try_no, {})
        is_final = self._ends_retries and request.try_no + 1 not in recordings
        times = entry.get("started_at"), entry.get("finished_at")
        return Response(
            entry.get("status"), entry.get("body"), entry.get("error"), is_final, times
        )
