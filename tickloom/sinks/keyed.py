"""A Parquet table that supports streaming upserts by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from tickloom import folders

_CHANGES, _WHOLE = "changes", "whole"


class KeyedTable:
    """A merge-on-read table on plain Parquet. Each micro-batch writes its changes as one version.

    Reads return the latest committed version of each key. Uncommitted writes are never visible, and
    a replayed micro-batch overwrites its own version. The table is compacted every
    ``compact_every`` versions, which bounds the number of versions a read must merge. Versions
    written by this instance are deleted one compaction after they are superseded, when no reader
    still needs them.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        key: Sequence[str],
        compact_every: int = 32,
    ):
        self._spark = spark
        self._root = root
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._key = tuple(key)
        self._compact_every = compact_every
        self._written: set[str] = set()

    def upsert(
        self, df: DataFrame, version: int, delete_where: Column | None = None
    ) -> None:
        """Upsert ``df`` (one row per key). Rows matching ``delete_where`` delete their key."""
        self._write(
            df,
            version,
            _CHANGES,
            F.lit(False) if delete_where is None else delete_where,
        )
        if (version + 1) % self._compact_every == 0 and len(
            active := self._current_folders()
        ) > 1:
            self._write(self.read(), version, _WHOLE, F.lit(False))
            for folder in [
                path for path in self._written if path < f"{self._root}/{active[0]}"
            ]:
                folders.remove_owned_folder(self._spark, folder)
                self._written.remove(folder)

    def read(self) -> DataFrame:
        """Return the current rows. Filters on key columns are pushed down to the file scan."""
        storage_schema = StructType(list(self._schema)).add("_version", LongType())
        reader = self._spark.read.schema(storage_schema.add("_deleted", BooleanType()))
        version_window = Window.partitionBy(*self._key).orderBy(F.desc("_version"))
        return (
            reader.parquet(
                *(f"{self._root}/{name}" for name in self._current_folders())
            )
            .withColumn("_age", F.row_number().over(version_window))
            .filter((F.col("_age") == 1) & ~F.col("_deleted"))
            .select(*self._schema.names)
        )

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``."""
        return self._spark.read.schema(self._schema).parquet(
            self._folder(version, _CHANGES)
        )

    def _folder(self, version: int, kind: str) -> str:
        return f"{self._root}/{version:012d}-{kind}"

    def _write(
        self, df: DataFrame, version: int, kind: str, is_deleted: Column
    ) -> None:
        df.select(
            *self._schema.names,
            F.lit(version).cast("bigint").alias("_version"),
            is_deleted.eqNullSafe(True).alias("_deleted"),
        ).write.mode("overwrite").parquet(self._folder(version, kind))
        self._written.add(self._folder(version, kind))

    def _current_folders(self) -> list[str]:
        """List the latest compacted folder and all subsequent change folders."""
        committed = folders.list_marked_folders(self._spark, self._root)
        compacted_indices = [
            i for i, name in enumerate(committed) if name.endswith(_WHOLE)
        ]
        return committed[max(compacted_indices, default=0) :]
