"""A Parquet table partitioned by trade date, with crash-safe partition updates."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.sinks.partitioned import repartition_and_sort, overwrite, read_partitioned
from tickloom.workspace import no_rows

PARTITION_COLUMN = "trade_date"
_APPLIED = "_APPLIED"


class DatePartitionedTable:
    """A date-partitioned table that supports only one writer at a time.

    Overwriting a partition is not atomic, so updates are first committed to a write-ahead journal.
    If a writer fails after that commit, the next one replays the journal first, so no data is lost.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, order: Sequence[str] = ()
    ):
        self._spark = spark
        self._root = root
        self._journal = f"{root}_journal"
        self._schema = schema
        self._order = tuple(order)

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame before the first write."""
        if not folders.exists(self._spark, self._root):
            return no_rows(self._spark, self._schema)
        return read_partitioned(self._spark, self._root, self._schema)

    def amend(
        self, updates: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions present in ``updates`` by applying ``merge`` to their existing rows."""
        if not folders.exists(self._spark, self._root):
            overwrite(
                repartition_and_sort(
                    merge(self.read()), PARTITION_COLUMN, *self._order
                ),
                self._root,
                PARTITION_COLUMN,
            )
            return
        applied_entries = folders.list_marked_folders(
            self._spark, self._journal, _APPLIED
        )
        for entry in set(
            folders.list_marked_folders(self._spark, self._journal)
        ).difference(applied_entries):
            self._apply(f"{self._journal}/{entry}")

        # Safe to collect: bounded by the number of trading sessions in the calendar.
        trade_dates = [
            day for (day,) in updates.select(PARTITION_COLUMN).distinct().collect()
        ]
        if not trade_dates:
            return
        existing_rows = self.read().filter(
            F.col(PARTITION_COLUMN).isin(trade_dates)
            | (F.isnull(PARTITION_COLUMN) & F.lit(None in trade_dates))
        )
        with folders.kept_on_failure(self._spark, self._journal, "days") as entry_path:
            repartition_and_sort(
                merge(existing_rows), PARTITION_COLUMN, *self._order
            ).write.parquet(entry_path)
            self._apply(entry_path)

    def _apply(self, entry_path: str) -> None:
        overwrite(
            self._spark.read.schema(self._schema).parquet(entry_path),
            self._root,
            PARTITION_COLUMN,
        )
        folders.touch(self._spark, f"{entry_path}/{_APPLIED}")
