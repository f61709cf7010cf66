"""The live trade service as a batch or streaming source of raw responses."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom import folders, schemas
from tickloom.defaults import POLL_INTERVAL
from tickloom.functions.times import exchange_now, local_time
from tickloom.sources.service import TradeService, read_landing_log
from tickloom.streaming.triggers import read_landing_stream, start
from tickloom.workspace import unique_name


def get_trigger_name(spark: SparkSession, batch_id: int) -> str:
    """Return a name for the current micro-batch that is stable when replayed after a crash."""
    return f"poll_{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id:010d}"


def start_polling_query(
    spark: SparkSession,
    poll: Callable[[datetime, str], None],
    checkpoint: str,
    interval: str | None = POLL_INTERVAL,
    clock: Callable[[], datetime] = exchange_now,
) -> StreamingQuery:
    """Call ``poll(run_ts, name)`` every ``interval``, or once if ``interval`` is ``None``."""

    def process_batch(_: DataFrame, batch_id: int) -> None:
        poll(clock().replace(microsecond=0), get_trigger_name(spark, batch_id))

    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start(
        rate_stream.writeStream.foreachBatch(process_batch), checkpoint, interval
    )


class LiveSource:
    """Polls the service into a landing folder that any number of consumers can read.

    The service cannot return past responses, so the landing folder makes the source replayable.
    Each poll is published atomically and exactly once.
    """

    def __init__(self, spark: SparkSession, service: TradeService, landing_dir: str):
        self._spark = spark
        self._service = service
        self._landing = landing_dir
        folders.create(spark, landing_dir)

    def poll(self, symbols: DataFrame, name: str) -> DataFrame:
        """Fetch and persist responses for ``(run_ts, symbol)`` rows. Idempotent per ``name``."""
        target_dir = f"{self._landing}/{name}"
        if not folders.exists(self._spark, target_dir):
            # Spark's readers skip folders that start with an underscore.
            staging_dir = f"{self._landing}/_incoming/{unique_name(name)}"
            self._service.collect(symbols, staging_dir)
            folders.publish(self._spark, staging_dir, target_dir)
        return read_landing_log(self._spark, target_dir)

    def start_polling(
        self,
        list_symbols: Callable[[datetime], DataFrame],
        checkpoint: str,
        interval: str | None = POLL_INTERVAL,
        clock: Callable[[], datetime] = exchange_now,
    ) -> StreamingQuery:
        """Poll on every trigger, or once if ``interval`` is ``None``.

        :param list_symbols: returns the ``symbol`` rows for a run timestamp. It is called on every
            poll, so changes to a watchlist or the symbol file take effect immediately.
        """

        def poll_symbols(run_ts: datetime, name: str) -> None:
            self.poll(
                list_symbols(run_ts).withColumn("run_ts", local_time(run_ts)), name
            )

        return start_polling_query(
            self._spark, poll_symbols, checkpoint, interval, clock
        )

    def read(self) -> DataFrame:
        """Read all responses currently in the landing folder."""
        return read_landing_log(self._spark, self._landing)

    def read_stream(self) -> DataFrame:
        """Read the responses in the landing folder as a stream."""
        return read_landing_stream(
            self._spark, self._landing, schemas.API_RESPONSES_SCHEMA
        )
