"""Helpers to read a landing folder as a stream and start queries that write to sinks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tickloom.sinks.keyed import KeyedTable

TRIGGER_BYTES_SETTING = "spark.tickloom.triggerBytes"
DEFAULT_TRIGGER_BYTES = 1 << 30

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: StructType | str,
    rate_limited: bool = True,
) -> DataFrame:
    """Recursively read the Parquet files under ``landing_path`` as a stream.

    If ``rate_limited``, a backlog is processed in size-limited micro-batches, in arrival order.
    """
    reader = spark.readStream.schema(schema)
    if rate_limited:
        max_bytes = spark.conf.get(TRIGGER_BYTES_SETTING, str(DEFAULT_TRIGGER_BYTES))
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(landing_path, recursiveFileLookup=True)


def build_stateful_writer(rows: DataFrame) -> DataStreamWriter:
    """Return a stream writer, setting the session's state store to RocksDB if it is unset."""
    conf = rows.sparkSession.conf
    if conf.get(f"{_STATE_STORE_PREFIX}.providerClass", None) is None:
        conf.set(f"{_STATE_STORE_PREFIX}.providerClass", _ROCKSDB_PROVIDER)
        conf.set(
            f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled", "true"
        )
    return rows.writeStream


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start a query triggered every ``interval``; if ``None``, process available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def append_to(
    rows: DataFrame, path: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return start(
        build_stateful_writer(rows).format("parquet").option("path", path),
        checkpoint,
        interval,
    )


def upsert_into(
    updates: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    interval: str | None = None,
    delete_where: Column | None = None,
) -> StreamingQuery:
    """Sync ``table`` with a streaming aggregate by upserting each micro-batch's changed rows."""
    writer = (
        build_stateful_writer(updates)
        .outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: table.upsert(batch_df, batch_id, delete_where)
        )
    )
    return start(writer, checkpoint, interval)
