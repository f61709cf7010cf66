"""Replay a stored table through a streaming job to backfill the job's output tables."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom import folders
from tickloom.functions import times
from tickloom.functions.numbers import div
from tickloom.streaming.triggers import read_landing_stream

BATCH_ROWS_SETTING = "spark.tickloom.deliveryRows"
DEFAULT_BATCH_ROWS = 20_000_000

_BATCH_COLUMN = "turn"


def _compute_num_batches(df: DataFrame, row_count: int, min_batches: int) -> int:
    batch_size = int(
        df.sparkSession.conf.get(BATCH_ROWS_SETTING, str(DEFAULT_BATCH_ROWS))
    )
    return max(min_batches, -(-row_count // batch_size))


def time_bucket_index(df: DataFrame, time_col: Column, num_buckets: int) -> Column:
    """Return each row's zero-based index among ``num_buckets`` equal-width time buckets."""
    micros = times.epoch_micros(time_col)
    start, end = df.agg(F.min(micros), F.max(micros)).first()
    return (
        F.lit(0)
        if start is None
        else div(micros - start, (end - start) // num_buckets + 1)
    )


class Replay:
    """Copy a table to a landing folder in batches, scaling the batch count with the table size.

    Each batch is processed in one trigger, then the job stops and restarts from its checkpoint.
    The watermark advances between triggers, so state size depends on the batch size rather than
    the size of the full history.
    """

    def __init__(
        self, df: DataFrame, folder: str, batch_index: Column, num_batches: int
    ):
        """``batch_index`` assigns each row to a batch, from 0 to ``num_batches - 1``."""
        self._rows = df.withColumn(_BATCH_COLUMN, F.coalesce(batch_index, F.lit(0)))
        self._folder = folder
        self._deliveries = num_batches
        folders.create(df.sparkSession, f"{folder}/landing")
        self.stream = read_landing_stream(
            df.sparkSession, f"{folder}/landing", df.schema, False
        )

    @classmethod
    def shuffled(
        cls, df: DataFrame, folder: str, *hash_cols: str, min_batches: int = 2
    ) -> "Replay":
        """Create an out-of-order replay that assigns rows to batches by hashing ``hash_cols``."""
        num_batches = _compute_num_batches(df, df.count(), min_batches)
        return cls(df, folder, F.pmod(F.xxhash64(*hash_cols), num_batches), num_batches)

    @classmethod
    def in_order(
        cls, df: DataFrame, folder: str, time_col: Column, min_batches: int = 2
    ) -> "Replay":
        """Create a replay of equal-width time buckets, oldest first; ties share a batch."""
        num_batches = _compute_num_batches(df, df.count(), min_batches)
        return cls(
            df, folder, time_bucket_index(df, time_col, num_batches), num_batches
        )

    def run(self, start_job: Callable[[str], StreamingQuery]) -> None:
        """Call ``start_job(checkpoint)`` after each batch lands and wait for the query to end."""
        spark = self._rows.sparkSession
        staging_path = f"{self._folder}/staged"
        self._rows.write.partitionBy(_BATCH_COLUMN).parquet(staging_path)
        for batch_index in range(self._deliveries):
            if has_rows := folders.exists(
                spark, batch_path := f"{staging_path}/{_BATCH_COLUMN}={batch_index}"
            ):
                folders.publish(
                    spark, batch_path, f"{self._folder}/landing/{batch_index}"
                )
            if has_rows or batch_index == 0:
                start_job(f"{self._folder}/checkpoint").awaitTermination()
