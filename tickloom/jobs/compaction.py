"""Deduplicated run history that stores each tick once, although every poll is cumulative for the day."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.functions.names import RUN_COLUMN
from tickloom.functions.numbers import div
from tickloom.functions.times import is_valid_time, local_time, second_of_day
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.conform import union_by_name
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.tuning import estimate_num_partitions
from tickloom.schemas import (
    DAY_KEY,
    SNAPSHOT_COLUMNS,
    TICK_COLUMNS_STABLE_FIRST,
    TICK_COLUMNS,
    TRADES_SCHEMA,
)
from tickloom.sinks.partitioned import (
    read_partitioned,
    read_runs,
    read_matching_runs,
    write_runs,
)
from tickloom.workspace import materialize

TICKS_SCHEMA = f"{TRADES_SCHEMA}, tick_no bigint"
POSITIONS_SCHEMA = (
    "run_ts timestamp_ntz, symbol string, row_pos bigint, trade_date date, shift bigint"
)

_GROUP_KEYS = ("symbol", "day")
_PARTITION_KEYS = (*_GROUP_KEYS, "part")

# Trades cluster in a few hours, so a skewed day needs many more time buckets than its ``shares``.
_SPANS_PER_SHARE = 16
_SECONDS_PER_DAY = 86_400
_TICKS_PER_BLOCK = 256


class CompactHistory:
    """Lossless, deduplicated snapshot storage in two tables under ``root``.

    ``ticks`` is append-only and holds each distinct tick per symbol and day, valid or not, with a
    sequence number that increases in tape order but may have gaps. ``places`` is partitioned by run
    and maps each row position to a tick. It stores tick number plus position, which is constant over
    a contiguous range of a snapshot and so compresses very well. Concurrent writers are unsupported.
    """

    def __init__(self, spark: SparkSession, root: str, calendar: TradingCalendar):
        self._spark = spark
        self._calendar = calendar
        self._ticks_root = f"{root}/ticks"
        self._places_root = f"{root}/places"
        for folder in (self._ticks_root, self._places_root):
            folders.create(spark, folder)

    def add(self, snapshots: DataFrame) -> None:
        """Add complete runs, and raise if they cannot then be restored exactly.

        Ticks are written before the positions that reference them, and existing ticks are skipped.
        This makes the write idempotent: an interrupted batch or an existing run can be added again.
        """
        trade_date = self._calendar.trade_date(F.col("run_ts"))
        incoming = _with_day_key(
            snapshots.select(*SNAPSHOT_COLUMNS, trade_date.alias("trade_date"))
        )
        # Safe to collect: bounded by the number of sessions in the calendar.
        days = [day for (day,) in incoming.select("day").distinct().collect()]
        day_filter = F.col("day").isin(days)

        existing = self._ticks().filter(day_filter)
        groups = SkewedGroups.measure(union_by_name(incoming, existing), _GROUP_KEYS)
        numbered = materialize(
            _assign_tick_numbers(incoming, existing, groups), "numbered"
        )

        # Numbering has already co-located the rows by symbol and day.
        new_ticks = numbered.filter(F.isnotnull("new")).select(
            *DAY_KEY, "new.*", "tick_no"
        )
        writer = new_ticks.sortWithinPartitions(
            "trade_date", "symbol", "tick_no"
        ).write.mode("append")
        writer.partitionBy("trade_date").parquet(self._ticks_root)

        shift = (F.col("tick_no") + F.col("row_pos")).alias("shift")
        positions = numbered.select("run_ts", "symbol", "row_pos", "trade_date", shift)
        write_runs(positions, self._places_root)
        stored_positions = _with_day_key(
            read_matching_runs(snapshots, self._places_root, POSITIONS_SCHEMA)
        )
        _validate_round_trip(
            incoming, stored_positions, self._ticks().filter(day_filter), groups
        )

    def restore(self, run_ts: datetime | None = None) -> DataFrame:
        """Restore the snapshots of one run or all runs. ``first_stored`` is a tick's earliest run."""
        stored = union_by_name(_with_day_key(self._places()), self._ticks())
        row_filter = F.isnotnull("shift")
        if run_ts:
            day = _day_key(self._calendar.trade_date(local_time(run_ts)))
            stored = stored.filter(F.col("day") == day)
            row_filter = F.col("run_ts") == local_time(run_ts)
        restored = _restore_ticks(_repartition_by_part(stored, _block_id()))
        return restored.filter(row_filter & (F.col("found") > 0)).select(
            "run_ts", "symbol", "row_pos", "trade_date", "tick.*", "first_stored"
        )

    def report(self) -> DataFrame:
        """Count ``source_rows`` and ``stored_ticks`` per trade date."""
        combined = union_by_name(self._places(), self._ticks())
        return combined.groupBy("trade_date").agg(
            F.count("shift").alias("source_rows"),
            F.count("tick_no").alias("stored_ticks"),
        )

    def _ticks(self) -> DataFrame:
        return _with_day_key(
            read_partitioned(self._spark, self._ticks_root, TICKS_SCHEMA)
        )

    def _places(self) -> DataFrame:
        return read_runs(self._spark, self._places_root, POSITIONS_SCHEMA).drop(
            RUN_COLUMN
        )


def _day_key(trade_date: Column) -> Column:
    """Convert the trade date to a non-null key, using an empty string for undated runs."""
    return F.coalesce(trade_date.cast("string"), F.lit(""))


def _with_day_key(df: DataFrame) -> DataFrame:
    return df.withColumn("day", _day_key(F.col("trade_date")))


def _tick_no() -> Column:
    """Return the number of a stored tick, or of the tick that a position row references."""
    return F.coalesce("tick_no", F.col("shift") - F.col("row_pos"))


def _block_id() -> Column:
    return div(_tick_no(), _TICKS_PER_BLOCK)


def _repartition_by_part(df: DataFrame, part: Column) -> DataFrame:
    """Repartition by symbol, day and ``part``, keeping adjacent rows together for compression."""
    leading_columns = (*_PARTITION_KEYS, "trade_date", "run_ts", "shift")
    trailing_columns = ("row_pos", "tick_no")
    with_part = df.withColumn("part", part)
    columns = [
        name
        for name in (*leading_columns, *TICK_COLUMNS_STABLE_FIRST, *trailing_columns)
        if name in with_part.columns
    ]
    return with_part.select(*columns).repartition(
        estimate_num_partitions(df), *_PARTITION_KEYS
    )


def _assign_tick_numbers(
    incoming: DataFrame, existing: DataFrame, groups: SkewedGroups
) -> DataFrame:
    """Return each row's position and ``tick_no``. One row per new tick has its values in ``new``.

    New ticks are numbered chronologically, above all existing ones. A skewed day is split into time
    buckets. Each gets a number range large enough for the whole day, so it is numbered independently.
    """
    time_str = F.col("t")
    shares = F.col("shares")
    tick = F.struct(*TICK_COLUMNS)
    num_buckets = F.least(shares * _SPANS_PER_SHARE, F.lit(_SECONDS_PER_DAY))
    time_bucket = F.when(
        is_valid_time(time_str),
        div(second_of_day(time_str) * num_buckets, _SECONDS_PER_DAY),
    )
    bucket = F.coalesce(time_bucket, F.pmod(F.xxhash64(tick), num_buckets))
    range_start = F.when(
        shares.isNotNull(), bucket * shares * groups.hot_rows
    ).otherwise(0)
    partitioned = _repartition_by_part(
        groups.with_shares(union_by_name(incoming, existing), "shares"), range_start
    )

    max_tick_no = existing.agg(F.max("tick_no")).first()[0] or 0
    order_window = Window.partitionBy(*_PARTITION_KEYS).orderBy(
        "t", "volume", F.desc("a"), *TICK_COLUMNS
    )
    duplicates_window = order_window.rangeBetween(Window.currentRow, Window.currentRow)
    ranked = partitioned.withColumn("volume", F.col("ba") + F.col("sa")).withColumns(
        {
            "known_no": F.max("tick_no").over(duplicates_window),
            "free_no": F.dense_rank().over(order_window) + F.col("part") + max_tick_no,
            "first_copy": F.rank().over(order_window)
            == F.row_number().over(order_window),
        }
    )
    return ranked.filter(F.isnull("tick_no")).select(
        "run_ts",
        "row_pos",
        *DAY_KEY,
        F.coalesce("known_no", "free_no").alias("tick_no"),
        F.when(F.isnull("known_no") & F.col("first_copy"), tick).alias("new"),
    )


def _restore_ticks(partitioned: DataFrame) -> DataFrame:
    """Add each position's ``tick``, its earliest run and its count of stored matches (``found``)."""
    is_tick = F.isnotnull("tick_no")
    tick_window = Window.partitionBy(*_PARTITION_KEYS, "number")
    return partitioned.withColumn("number", _tick_no()).withColumns(
        {
            "tick": F.first(F.when(is_tick, F.struct(*TICK_COLUMNS)), True).over(
                tick_window
            ),
            "first_stored": F.min("run_ts").over(tick_window),
            "found": F.count("tick_no").over(tick_window),
        }
    )


def _validate_round_trip(
    source: DataFrame, positions: DataFrame, ticks: DataFrame, groups: SkewedGroups
) -> None:
    """Restore rows from ``positions`` and raise unless they match ``source`` exactly.

    Each symbol and day is restored in the same task as its source rows, where matching rows cancel
    out. Only skewed days, which are restored in blocks, need a second shuffle for the comparison.
    """
    is_skewed = F.isnotnull("shares")
    missing = F.col("missing")

    def find_mismatches(df: DataFrame, *extra_keys: str) -> DataFrame:
        net_counts = df.groupBy(*SNAPSHOT_COLUMNS, *extra_keys).agg(
            F.sum(missing).alias("missing")
        )
        return net_counts.filter(missing != 0)

    source, stored = (
        groups.with_shares(df, "shares")
        for df in (source, union_by_name(positions, ticks))
    )
    partitioned = _repartition_by_part(
        union_by_name(source.filter(~is_skewed), stored), F.when(is_skewed, _block_id())
    )
    is_position = F.isnotnull("shift")
    values = {name: F.coalesce(name, f"tick.{name}") for name in TICK_COLUMNS}
    signed_rows = (
        _restore_ticks(partitioned)
        .filter(F.isnull("tick_no"))
        .withColumns(
            {**values, "missing": F.when(is_position, -F.col("found")).otherwise(1)}
        )
    )
    skewed_source = source.filter(is_skewed).withColumn("missing", F.lit(1))
    if difference := find_mismatches(
        union_by_name(find_mismatches(signed_rows, "day", "part"), skewed_source)
    ).first():
        raise RuntimeError(
            f"the compact history differs from its source at {difference}"
        )
