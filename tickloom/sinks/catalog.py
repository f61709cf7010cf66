"""Typed tick tables in the Spark catalog."""

import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.functions.names import (
    RUN_COLUMN,
    RUN_LABEL_PATTERN,
    run_label,
    format_run_stamp,
)
from tickloom.operators.conform import union_by_name
from tickloom.schemas import SNAPSHOT_COLUMNS, TICK_SNAPSHOTS_SCHEMA
from tickloom.sinks.partitioned import partition_by_run, write_runs
from tickloom.workspace import no_rows, run_concurrently


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class RunExistsError(RuntimeError):
    """Raised when creating a run database that already exists."""


class RunDatabases:
    """One database per run, named after the run timestamp, each with a typed ``ticks`` table.

    Each table points to a partition directory of one run-partitioned dataset. All runs and symbols
    are therefore written in a single pass, and only the catalog entries are created per run.
    """

    TABLE = "ticks"

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        """``prefix`` namespaces the database names so that multiple collectors can share a catalog."""
        self._spark = spark
        self._root = folders.qualify_path(spark, root)
        self._prefix = prefix.lower()
        self._made: list[str] = []

    def _databases(self, runs: DataFrame) -> Iterator[tuple[str, str]]:
        """Yield the database name and table location of each run."""
        run_ts = F.col("run_ts")
        run_names = runs.select(run_label(run_ts), format_run_stamp(run_ts))
        for label, run_stamp in run_names.toLocalIterator():
            yield self._prefix + label, f"{self._root}/{RUN_COLUMN}={run_stamp}"

    def _existing(self) -> set[str]:
        databases = self._spark.sql(
            f"SHOW DATABASES LIKE {_quote_sql_string(self._prefix + '*')}"
        ).collect()
        return {
            name
            for (name,) in databases
            if re.fullmatch(RUN_LABEL_PATTERN, name[len(self._prefix) :])
        }

    def create(self, runs: DataFrame, exist_ok: bool = False) -> None:
        """Create a database and an empty table for each ``run_ts`` in ``runs``.

        Unless ``exist_ok`` is set, fail before creating anything if any of the databases exists.
        """
        databases = dict(self._databases(runs))
        existing_names = self._existing() & databases.keys()
        if existing_names and not exist_ok:
            raise RunExistsError(
                f"already ingested: {', '.join(sorted(existing_names))}"
            )
        # Without IF NOT EXISTS, the second of two concurrent runs fails on CREATE DATABASE.
        if_not_exists = "IF NOT EXISTS" if exist_ok else ""

        def create_run_database(name: str, table_location: str) -> None:
            folders.create(self._spark, table_location)
            db_location = _quote_sql_string(f"{self._root}/_databases/{name}")
            self._spark.sql(
                f"CREATE DATABASE {if_not_exists} `{name}` LOCATION {db_location}"
            )
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS `{name}`.{self.TABLE} ({TICK_SNAPSHOTS_SCHEMA}) "
                f"USING parquet LOCATION {_quote_sql_string(table_location)}"
            )

        run_concurrently(
            self._spark,
            *(
                partial(create_run_database, *database)
                for database in databases.items()
            ),
        )
        self._made += databases.keys() - existing_names

    def write(self, runs: DataFrame, ticks: DataFrame) -> None:
        """Overwrite the run partitions present in ``ticks`` and refresh the tables of ``runs``."""
        write_runs(ticks.select(*SNAPSHOT_COLUMNS), self._root)
        tables = (f"`{name}`.{self.TABLE}" for name, _ in self._databases(runs))
        run_concurrently(
            self._spark, *(partial(self._spark.catalog.refreshTable, t) for t in tables)
        )

    def read(self) -> DataFrame:
        """Return the union of all run tables registered in the catalog."""
        read_tasks = (
            partial(self._spark.table, f"`{name}`.{self.TABLE}")
            for name in self._existing()
        )
        return union_by_name(
            no_rows(self._spark, TICK_SNAPSHOTS_SCHEMA),
            *run_concurrently(self._spark, *read_tasks),
        )

    def read_and_unregister(self) -> DataFrame:
        """Call :meth:`read`, then drop the catalog entries this instance created, keeping the data."""
        ticks, created_databases, self._made = self.read(), self._made, []
        drop_tasks = (
            partial(self._spark.sql, f"DROP DATABASE `{name}` CASCADE")
            for name in created_databases
        )
        run_concurrently(self._spark, *drop_tasks)
        return ticks


class TickTable:
    """One catalog table for all runs, partitioned by ``etl_ingest_time``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        """Create the table if it does not exist."""
        self._spark = spark
        self._name = name
        folders.create(spark, location)
        if not spark.catalog.tableExists(name):
            spark.sql(
                f"CREATE TABLE IDENTIFIER({_quote_sql_string(name)}) ({TICK_SNAPSHOTS_SCHEMA}, {RUN_COLUMN} string) "
                f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({RUN_COLUMN}) "
                f"LOCATION {_quote_sql_string(folders.qualify_path(spark, location))}"
            )
            # Without a persistent metastore, partitions from earlier sessions must be recovered.
            spark.catalog.recoverPartitions(name)

    def write(self, ticks: DataFrame) -> None:
        """Overwrite the run partitions present in ``ticks``."""
        partition_by_run(ticks.select(*SNAPSHOT_COLUMNS)).write.insertInto(
            self._name, overwrite=True
        )
        self._spark.catalog.refreshTable(self._name)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self._spark.table(self._name)
