"""Readers for the collector's Parquet tables, and commonly used views derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom import schemas
from tickloom.operators import symbol_lists, tape
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.snapshots import assign_trade_date
from tickloom.streaming.triggers import read_landing_stream


class Tables:
    """Reads ``<data_dir>/<table>.parquet``, a file or a folder, with the declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self._data_dir}/{name}.parquet"

    def stream(self, name: str, bounded: bool = True) -> DataFrame:
        """Read a table as a file stream. The table must be a folder."""
        return read_landing_stream(
            self._spark, self.path(name), schemas.TABLE_SCHEMAS[name], bounded
        )

    def arrivals(self, name: str) -> DataFrame:
        """Read a table and add each row's file modification time as ``landed_at``."""
        reader = self._spark.read.schema(schemas.TABLE_SCHEMAS[name])
        df = reader.parquet(self.path(name), recursiveFileLookup=True)
        return df.withColumn("landed_at", df["_metadata.file_modification_time"])

    def _read(self, name: str, **options: bool) -> DataFrame:
        schema = StructType.fromDDL(schemas.TABLE_SCHEMAS[name])
        df = self._spark.read.schema(schema).parquet(self.path(name), **options)
        return df.select(*schema.names)

    @cached_property
    def ticks(self) -> DataFrame:
        """Stored snapshots: one row per run, symbol and position, newest first."""
        return self._read("tick_snapshots")

    @cached_property
    def responses(self) -> DataFrame:
        """The request log: one row per attempt, with the raw response. May contain duplicates."""
        return self._read("api_responses", recursiveFileLookup=True)

    @cached_property
    def restart_responses(self) -> DataFrame:
        """Service responses recorded after runs were restarted."""
        return self._read("restart_responses")

    @cached_property
    def files(self) -> DataFrame:
        """The CSV archive: one row per file, with its path and content."""
        return self._read("snapshot_files")

    @cached_property
    def watchlists(self) -> DataFrame:
        """Raw watchlist responses: one row per run and account."""
        return self._read("watchlist_responses")

    @cached_property
    def lines(self) -> DataFrame:
        """The symbol file as each run read it: one row per run and line."""
        return self._read("symbol_lines")

    @cached_property
    def prints(self) -> DataFrame:
        """Trade prints without the service's derived columns. May contain duplicates."""
        return self._read("trade_prints")

    @cached_property
    def events(self) -> DataFrame:
        """Run state events. May contain duplicates."""
        return self._read("run_events")

    @cached_property
    def calendar(self) -> TradingCalendar:
        """The exchange's trading calendar."""
        return TradingCalendar(self._read("trading_sessions"))

    @cached_property
    def dated_ticks(self) -> DataFrame:
        """The valid stored ticks with their trading day."""
        return tape.dated_ticks(self.ticks, self.calendar)

    @cached_property
    def trades(self) -> DataFrame:
        """Deduplicated trades from the stored snapshots."""
        return tape.deduplicate_trades(self.dated_ticks)

    def tick_groups(self, *keys: str) -> SkewedGroups:
        """Measure tick group sizes by run, symbol or trading day, reading only key columns."""
        return SkewedGroups.measure(assign_trade_date(self.ticks, self.calendar), keys)

    @cached_property
    def listed(self) -> DataFrame:
        """The symbols on each run's list."""
        return symbol_lists.get_listed_symbols(
            symbol_lists.entries(self.watchlists, self.lines)
        )

    @cached_property
    def batches(self) -> DataFrame:
        """Each run's symbol list with positions and batch assignments."""
        return symbol_lists.assign_batches(self.watchlists, self.lines)
