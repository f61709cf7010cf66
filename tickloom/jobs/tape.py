"""Jobs that persist trades: a full tape build from all sources and an incremental ledger."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.ticks import is_valid_tick, value_fault
from tickloom.functions.times import exchange_now, local_time
from tickloom.operators import tape
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.responses import extract_ticks
from tickloom.operators.tuning import estimate_num_partitions
from tickloom.schemas import (
    SNAPSHOT_COLUMNS,
    TICK_COLUMNS_STABLE_FIRST,
    TICK_SCHEMA,
    TICK_COLUMNS,
    TRADES_SCHEMA,
    TRADE_KEY,
)
from tickloom.sinks import partitioned
from tickloom.sinks.days import DatePartitionedTable
from tickloom.sources.archive import parse_snapshots
from tickloom.streaming.triggers import start
from tickloom.workspace import cached, materialize, run_concurrently

_SEEN_FIELDS = "first_seen timestamp_ntz, last_seen timestamp_ntz"
TAPE_SCHEMA = f"symbol string, trade_date date, seq bigint, {TICK_SCHEMA}, {_SEEN_FIELDS}, n_runs bigint"
LEDGER_SCHEMA = f"{TRADES_SCHEMA}, {_SEEN_FIELDS}, inserted_at timestamp_ntz, updated_at timestamp_ntz"
_TAPE_SORT_KEYS = ("trade_date", "symbol", "seq")


def _is_conformed(ticks: DataFrame) -> bool:
    return "fault" in ticks.columns


def _get_valid_ticks(ticks: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the stored or conformed ticks that are valid and have a trade date."""
    valid_ticks = ticks.filter(F.isnull("fault")) if _is_conformed(ticks) else ticks
    return tape.dated_ticks(valid_ticks.select(*SNAPSHOT_COLUMNS), calendar)


def _get_rejected_ticks(ticks: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return the stored or conformed ticks that are invalid or undated, with a reject reason."""
    as_json = F.to_json(F.struct(*TICK_COLUMNS))
    if _is_conformed(ticks):
        is_valid = F.isnull("fault")
        fault = F.col("fault")
        raw = F.coalesce("raw", as_json)
    else:
        is_valid = is_valid_tick()
        fault = value_fault()
        raw = as_json
    is_accepted = is_valid & calendar.is_dated(F.col("run_ts"))
    return (
        ticks.filter(~is_accepted.eqNullSafe(True))
        .withColumns({"fault": fault, "raw": raw})
        .select(
            "run_ts",
            "symbol",
            "row_pos",
            "fault.bad_column",
            F.coalesce("fault.reject_reason", F.lit("undated")).alias("reject_reason"),
            "raw",
        )
    )


def _repartition_by_tape_range(dated_ticks: DataFrame) -> DataFrame:
    """Range-partition ticks evenly so that merging them into trades needs no further shuffle.

    Adjacent ticks stay together, which improves compression. A busy day spans several partitions.
    """
    observations = dated_ticks.select(
        "symbol", "trade_date", "run_ts", *TICK_COLUMNS_STABLE_FIRST
    )
    return observations.repartitionByRange(
        estimate_num_partitions(dated_ticks), "trade_date", "symbol", "t", "ba", "sa"
    )


def build_tape(
    files: DataFrame,
    ticks: DataFrame,
    responses: DataFrame,
    calendar: TradingCalendar,
    target: str,
) -> None:
    """Write the sequenced trades from the archive, the stored snapshots and the request log.

    ``<target>/tape`` is partitioned by trade date, and a build overwrites only the dates present in
    its sources. Invalid and undated ticks are written to ``<target>/quarantine``.
    """
    columns = (*SNAPSHOT_COLUMNS, "fault", "raw")
    archive_ticks = parse_snapshots(files)
    response_ticks = extract_ticks(responses)
    parsed = materialize(
        archive_ticks.select(*columns).union(response_ticks.select(*columns)), "parsed"
    )
    valid_ticks = _repartition_by_tape_range(
        _get_valid_ticks(parsed, calendar).union(_get_valid_ticks(ticks, calendar))
    )
    trades = tape.summarize_trade_occurrences(valid_ticks).sortWithinPartitions(
        "symbol", "trade_date", "t"
    )
    # Materialize because sequencing a skewed day reads the trades twice.
    sequenced = tape.sequence_trades(materialize(trades, "trades"))
    rejected = _get_rejected_ticks(parsed, calendar).union(
        _get_rejected_ticks(ticks, calendar)
    )
    run_concurrently(
        ticks.sparkSession,
        lambda: partitioned.replace_partitions(
            sequenced, f"{target}/tape", *_TAPE_SORT_KEYS
        ),
        lambda: partitioned.write_runs(rejected, f"{target}/quarantine"),
    )


def read_tape(spark: SparkSession, target: str) -> DataFrame:
    """Read the table written by :func:`build_tape`."""
    return partitioned.read_partitioned(spark, f"{target}/tape", TAPE_SCHEMA)


class TradeLedger:
    """A plain Parquet table of trades, partitioned by trade date, into which new runs are upserted.

    A merge inserts new trades, extends ``first_seen`` and ``last_seen`` of existing ones and never
    deletes, so it is idempotent and independent of run order. It rewrites only the affected
    partitions and can be retried if interrupted. Rejected ticks are deduplicated and appended to
    ``<root>/quarantine``. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str, calendar: TradingCalendar):
        self._spark = spark
        self._calendar = calendar
        self._table = DatePartitionedTable(
            spark, f"{root}/trades", LEDGER_SCHEMA, ("symbol", "t")
        )
        self._quarantine = f"{root}/quarantine"

    def read(self) -> DataFrame:
        """Return all trades with their ``inserted_at`` and ``updated_at`` merge timestamps."""
        return self._table.read()

    def changes_since(self, timestamp: datetime) -> DataFrame:
        """Return all trades, labelled as inserted, updated or unchanged since ``timestamp``."""
        since = local_time(timestamp)
        change_type = (
            F.when(F.col("inserted_at") > since, "inserted")
            .when(F.col("updated_at") > since, "updated")
            .otherwise("unchanged")
        )
        return (
            self.read()
            .withColumn("change", change_type)
            .drop("inserted_at", "updated_at")
        )

    def follow(
        self, responses: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming merge of the request log that reads each landed run only once."""
        writer = responses.writeStream.foreachBatch(
            lambda batch, _: self.merge_responses(batch)
        )
        return start(writer, checkpoint, interval)

    def merge_responses(self, responses: DataFrame) -> datetime:
        """Extract and merge the ticks from a batch of page responses in the request log."""
        with cached(extract_ticks(responses)) as ticks:
            return self.merge(ticks)

    def merge(self, ticks: DataFrame) -> datetime:
        """Upsert stored or conformed ticks and return the merge timestamp."""
        now = exchange_now()
        valid_ticks = _get_valid_ticks(ticks, self._calendar)
        incoming = valid_ticks.select(
            *TRADE_KEY,
            F.col("run_ts").alias("first_seen"),
            F.col("run_ts").alias("last_seen"),
            F.lit(None).cast("timestamp_ntz").alias("inserted_at"),
            F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        )

        def upsert(existing: DataFrame) -> DataFrame:
            return self._combine(existing.unionByName(incoming), local_time(now))

        run_concurrently(
            self._spark,
            lambda: self._table.amend(incoming, upsert),
            lambda: self._refuse(ticks),
        )
        return now

    def _refuse(self, ticks: DataFrame) -> None:
        source = F.lit("page" if _is_conformed(ticks) else "snapshot")
        rejected = _get_rejected_ticks(ticks, self._calendar).withColumn(
            "source", source
        )
        existing = partitioned.read_matching_runs(
            rejected, self._quarantine, rejected.schema
        )
        partitioned.append_runs(rejected.subtract(existing), self._quarantine)

    @staticmethod
    def _combine(df: DataFrame, now: Column) -> DataFrame:
        """Merge existing rows and incoming rows (null ``inserted_at``) into one row per trade."""
        is_existing = F.isnotnull("inserted_at")
        first_seen = F.min("first_seen")
        last_seen = F.max("last_seen")
        is_unchanged = (
            first_seen == F.min(F.when(is_existing, F.col("first_seen")))
        ) & (last_seen == F.max(F.when(is_existing, F.col("last_seen"))))
        return df.groupBy(*TRADE_KEY).agg(
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
            F.coalesce(F.min("inserted_at"), now).alias("inserted_at"),
            F.when(is_unchanged, F.max("updated_at"))
            .otherwise(now)
            .alias("updated_at"),
        )
