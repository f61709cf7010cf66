"""Streaming deduplication of redelivered rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.numbers import div
from tickloom.functions.times import epoch_seconds, to_event_time

EVENT_TIME = "event_time"
DAY_SECONDS = 24 * 3600


def deduplicate_stream(
    df: DataFrame, key_cols: Sequence[str], time_col: str, lateness_seconds: int | None
) -> DataFrame:
    """Keep the first row per key, and add ``time_col`` as the timezone-aware ``event_time``.

    :param time_col: a timestamp column that has the same value in all rows with the same key.
    :param lateness_seconds: the watermark delay. Keys behind the watermark are evicted from state
        and their rows are dropped. ``None`` accepts all late data and keeps every key in state.
    """
    with_event_time = df.withColumn(EVENT_TIME, to_event_time(F.col(time_col)))
    if lateness_seconds is None:
        return with_event_time.dropDuplicates(list(key_cols))
    # Spark also drops rows exactly at the watermark, hence the extra second.
    watermarked = with_event_time.withWatermark(
        EVENT_TIME, f"{lateness_seconds + 1} seconds"
    )
    return watermarked.dropDuplicates([*key_cols, EVENT_TIME])


def is_within_watermark(
    df: DataFrame, time_col: str, lateness_seconds: int = DAY_SECONDS
) -> bool:
    """Return whether all rows stay within the watermark, however the existing files are batched.

    This holds for data ingested in real time, but not for a bulk backfill. The check runs on
    hourly aggregates.
    """
    hourly_arrivals = df.groupBy(
        div(epoch_seconds(F.col(time_col)), 3600).alias("hour")
    ).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
    expired_window = Window.orderBy("hour").rangeBetween(
        Window.unboundedPreceding, -(lateness_seconds // 3600)
    )
    is_out_of_order = F.col("first") <= F.max("last").over(expired_window)
    return (
        hourly_arrivals.select(is_out_of_order.alias("overtakes"))
        .filter("overtakes")
        .isEmpty()
    )
