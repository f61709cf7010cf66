"""Typed tick tables in a SQL database."""

import itertools
import math
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.names import (
    RUN_LABEL_PATTERN,
    format_run_label,
    run_label,
    table_name,
)
from tickloom.functions.symbols import is_safe_symbol
from tickloom.operators.conform import union_by_name
from tickloom.schemas import SNAPSHOT_COLUMNS, TICK_SNAPSHOTS_SCHEMA
from tickloom.workspace import (
    materialize,
    no_rows,
    run_concurrently,
    create_temp_folder,
    unique_name,
)

URL_SETTING = "spark.tickloom.jdbc.url"

_MAX_WRITE_ATTEMPTS = 3
_TABLE_BATCH_SIZE = 256
_ROWS_PER_CONNECTION = 1000
_SYMBOL_WIDTH = 20
# Databases limit the width of an index key.
_MAX_INDEXED_SYMBOL_WIDTH = 250


def create_embedded_db_url() -> str:
    """Return the JDBC URL of a new embedded Derby database, usable only in local mode.

    Derby ships with Spark. Data is stored in a temporary directory, so it can exceed the heap size.
    """
    return f"jdbc:derby:{create_temp_folder()}/database;create=true"


@dataclass(frozen=True)
class SqlDatabase:
    """A caller-configured JDBC database. Connection and write errors propagate to the caller.

    :param properties: Spark JDBC options, such as ``user`` and ``password``.
    :param connections: approximate number of tasks that access the database concurrently.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def of_session(cls, spark: SparkSession) -> "SqlDatabase":
        """Return the session's configured database, defaulting to a new embedded one in local mode."""
        if url := spark.conf.get(URL_SETTING, None):
            return cls(url)
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                f"set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(create_embedded_db_url())

    @property
    def _options(self) -> dict[str, str]:
        return {"batchsize": "10000", "preferTimestampNTZ": "true", **self.properties}

    def replace_table(self, ticks: DataFrame, table: str) -> None:
        """Drop and recreate ``table`` with the tick schema, and load ``ticks`` into it."""
        if not self.replace_tables(ticks, F.lit(table)):
            self.empty_table(ticks.sparkSession, table)

    def replace_symbol_tables(self, ticks: DataFrame) -> None:
        """Replace the ``data_<symbol>`` table of each symbol in ``ticks``.

        This scales to a watchlist but not a whole market, because every table needs its own SQL
        statements and Spark job.
        """
        self.replace_tables(ticks, table_name(F.col("symbol")))

    def replace_tables(self, ticks: DataFrame, table_col: Column) -> set[str]:
        """Replace each table named by ``table_col`` with its rows of ``ticks``; return the names.

        The ticks are sorted by table once, so that each load reads only its own row groups. Loads
        run concurrently, with connections allocated in proportion to row count.
        """
        spark = ticks.sparkSession
        typed_ticks = ticks.select(*SNAPSHOT_COLUMNS).to(
            StructType.fromDDL(TICK_SNAPSHOTS_SCHEMA)
        )
        routed_ticks = typed_ticks.withColumn("table", table_col).hint(
            "rebalance", "table"
        )
        staged_ticks = materialize(
            routed_ticks.sortWithinPartitions("table", "symbol", "row_pos"), "sql_load"
        )
        symbol_width = F.greatest(F.max(F.octet_length("symbol")), F.lit(_SYMBOL_WIDTH))
        table_stats = staged_ticks.groupBy("table").agg(
            F.count("*").alias("rows"), symbol_width.alias("width")
        )
        pending = table_stats.orderBy("table").toLocalIterator()
        replaced_tables = set()
        while batch := list(itertools.islice(pending, _TABLE_BATCH_SIZE)):
            if batch[0].table is None:
                raise ValueError("unsafe symbol in a table name")
            self._load(spark, staged_ticks, batch)
            replaced_tables.update(stats.table for stats in batch)
        return replaced_tables

    def empty_table(
        self, spark: SparkSession, table: str, symbol_width: int = _SYMBOL_WIDTH
    ) -> None:
        """Drop and recreate a table, with ``symbol`` as VARCHAR so every database can compare it."""
        options = {
            "createTableColumnTypes": f"symbol VARCHAR({symbol_width})",
            **self._options,
        }
        no_rows(spark, TICK_SNAPSHOTS_SCHEMA).write.jdbc(
            self.url, table, "overwrite", options
        )

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a tick table in evenly sized range partitions on ``(symbol, row_pos)``."""
        with self.session(spark) as session:
            row_count = session.count(table)
            num_partitions = min(self.connections, row_count // _ROWS_PER_CONNECTION)
            keys_query = (
                f'SELECT "symbol", "row_pos" FROM {table} ORDER BY "symbol", "row_pos"'
            )
            start_keys = [
                session.first(
                    f"{keys_query} OFFSET {row_count * i // num_partitions} ROWS FETCH NEXT 1 ROW ONLY"
                )
                for i in range(1, num_partitions)
            ]
        bounds = ["1 = 1", *itertools.starmap(_keyset_predicate, start_keys), "1 = 0"]
        predicates = [
            f"({start}) AND NOT ({end})" for start, end in itertools.pairwise(bounds)
        ]
        # Disable predicate pushdown: databases compare text differently from Spark, or not at all.
        options = {
            "customSchema": TICK_SNAPSHOTS_SCHEMA,
            "pushDownPredicate": "false",
            **self._options,
        }
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    @contextmanager
    def session(self, spark: SparkSession) -> Iterator["SqlSession"]:
        """Open a direct connection for statements that Spark's JDBC source cannot execute."""
        java_properties = spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            java_properties.setProperty(name, value)
        if driver_class := self.properties.get("driver"):
            datasources = spark._jvm.org.apache.spark.sql.execution.datasources
            datasources.jdbc.DriverRegistry.register(driver_class)
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, java_properties)
        ) as connection:
            yield SqlSession(connection)

    def _load(
        self, spark: SparkSession, staged_ticks: DataFrame, table_stats: Sequence
    ) -> None:
        """Load the staged ticks, reloading any table whose row count does not match.

        Each task commits independently, so one that is lost just after committing inserts
        duplicate rows when retried. The row count check detects this.
        """

        def insert_rows(table: str, row_fraction: float) -> None:
            ticks = staged_ticks.filter(F.col("table") == table).drop("table")
            options = {
                "numPartitions": str(math.ceil(row_fraction * self.connections)),
                **self._options,
            }
            ticks.write.jdbc(self.url, table, "append", options)

        pending = table_stats
        with self.session(spark) as session:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                total_rows = sum(stats.rows for stats in pending)
                for stats in pending:
                    self.empty_table(spark, stats.table, stats.width)
                load_tasks = (
                    partial(insert_rows, stats.table, stats.rows / total_rows)
                    for stats in pending
                )
                run_concurrently(spark, *load_tasks, at_most=self.connections)
                pending = [
                    stats
                    for stats in pending
                    if session.count(stats.table) != stats.rows
                ]
            if pending:
                raise RuntimeError(f"{pending[0].table} does not hold what was written")
            for name in (
                stats.table
                for stats in table_stats
                if stats.width <= _MAX_INDEXED_SYMBOL_WIDTH
            ):
                session.execute(
                    f'CREATE INDEX {unique_name("i")} ON {name} ("symbol", "row_pos")'
                )


class SqlSession:
    """Runs SQL statements and metadata lookups on an open JDBC connection."""

    def __init__(self, connection: JavaObject):
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Execute a statement that returns no rows."""
        with closing(self._connection.createStatement()) as statement:
            statement.execute(sql)

    def first(self, sql: str) -> list[str]:
        """Return the first row of a query as strings."""
        with closing(self._connection.createStatement()) as statement:
            result_set = statement.executeQuery(sql)
            result_set.next()
            return [
                result_set.getString(i + 1)
                for i in range(result_set.getMetaData().getColumnCount())
            ]

    def count(self, table: str) -> int:
        """Return a table's row count."""
        return int(self.first(f"SELECT COUNT(*) FROM {table}")[0])

    def schemas(self) -> list[str]:
        """List all schema names, preserving the database's casing."""
        return _fetch_column(self._connection.getMetaData().getSchemas(), "TABLE_SCHEM")

    def tables(self, schema: str) -> list[str]:
        """List the table names in a schema, preserving the database's casing."""
        result_set = self._connection.getMetaData().getTables(None, schema, "%", None)
        return _fetch_column(result_set, "TABLE_NAME")


@dataclass(frozen=True)
class SqlRunHistory:
    """Stores each run in a schema named after its timestamp, so runs cannot overwrite each other.

    A schema contains one ``ticks`` table indexed by symbol or, with ``per_symbol``, one
    ``data_<symbol>`` table per symbol. Ticks with unsafe symbols are not stored.
    """

    spark: SparkSession
    database: SqlDatabase
    per_symbol: bool = False

    def write(self, ticks: DataFrame, runs: DataFrame | None = None) -> None:
        """Overwrite ``runs`` (by default, those in ``ticks``), leaving other runs unchanged."""
        label = run_label(F.col("run_ts"))
        symbol = F.col("symbol")
        labels_df = (
            (ticks if runs is None else runs).select("run_ts").distinct().select(label)
        )
        labels = {name for (name,) in labels_df.toLocalIterator()}
        with self.database.session(self.spark) as session:
            for name in sorted(labels - set(self.runs())):
                session.execute(f"CREATE SCHEMA {name}")
        unqualified_name = table_name(symbol) if self.per_symbol else F.lit("ticks")
        table_col = F.concat(label, F.lit("."), unqualified_name)
        replaced_tables = self.database.replace_tables(
            ticks.filter(is_safe_symbol(symbol)), table_col
        )
        current_tables = {name.lower() for name in replaced_tables}
        for _, existing_table in self._tables(labels):
            if existing_table.lower() not in current_tables:
                self.database.empty_table(self.spark, existing_table)

    def runs(self) -> list[str]:
        """List the run labels found in the database's metadata, oldest first."""
        with self.database.session(self.spark) as session:
            schema_names = map(str.lower, session.schemas())
            return sorted(
                name for name in schema_names if re.fullmatch(RUN_LABEL_PATTERN, name)
            )

    def read(self, run_ts: datetime | None = None) -> DataFrame:
        """Read the ticks of one run or all runs, with their source schema as ``database_name``."""
        tables = self._tables(
            {format_run_label(run_ts)} if run_ts else set(self.runs())
        )
        run_dfs = [("", no_rows(self.spark, TICK_SNAPSHOTS_SCHEMA))]
        run_dfs += [
            (label, self.database.read_table(self.spark, table))
            for label, table in tables
        ]
        labeled_dfs = (
            df.select(F.lit(label).alias("database_name"), "*") for label, df in run_dfs
        )
        return union_by_name(*labeled_dfs)

    def _tables(self, labels: set[str]) -> list[tuple[str, str]]:
        """Return the run label and qualified name of each tick table in the given runs."""
        with self.database.session(self.spark) as session:
            return [
                (schema.lower(), f"{schema}.{table}")
                for schema in session.schemas()
                if schema.lower() in labels
                for table in session.tables(schema)
                if re.fullmatch("ticks|data_[a-z0-9]+", table.lower())
            ]


def _keyset_predicate(symbol: str, row_pos: str) -> str:
    quoted_symbol = "'" + symbol.replace("'", "''") + "'"
    return f'"symbol" >= {quoted_symbol} AND ("symbol" > {quoted_symbol} OR "row_pos" >= {int(row_pos)})'


def _fetch_column(result_set: JavaObject, column_name: str) -> list[str]:
    with closing(result_set):
        return [result_set.getString(column_name) for _ in iter(result_set.next, False)]
