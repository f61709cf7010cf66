"""Tables partitioned by run or trading day, written with dynamic partition overwrite.

Files are sorted by symbol, so a filter on one symbol can skip the other row groups. This avoids the
need for a separate partition or file per symbol.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom import folders
from tickloom.functions.names import RUN_COLUMN, format_run_stamp
from tickloom.functions.times import local_time
from tickloom.schemas import TICK_SNAPSHOTS_SCHEMA


def _repartition_for_write(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` to avoid small files while splitting skewed values across tasks."""
    return rows.hint("rebalance", column)


def overwrite(
    rows: DataFrame, root: str, partition_col: str, file_format: str = "parquet"
) -> None:
    """Overwrite only the partitions present in ``rows``, with one file per task and partition."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).format(file_format).save(root)


def repartition_and_sort(
    rows: DataFrame, partition_col: str, *sort_cols: str
) -> DataFrame:
    """Rebalance by ``partition_col`` and sort within partitions by it and ``sort_cols``."""
    return _repartition_for_write(rows, partition_col).sortWithinPartitions(
        partition_col, *sort_cols
    )


def replace_partitions(
    rows: DataFrame, root: str, partition_col: str, *sort_cols: str
) -> None:
    """Like :func:`overwrite`, but write few files per partition, sorted by ``sort_cols``."""
    overwrite(
        repartition_and_sort(rows, partition_col, *sort_cols), root, partition_col
    )


def read_partitioned(
    spark: SparkSession, root: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a partitioned table with the types and column order of ``schema``."""
    table_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(table_schema)
        .format(file_format)
        .load(root)
        .select(*table_schema.names)
    )


def partition_by_run(rows: DataFrame) -> DataFrame:
    """Rebalance by run, add the run partition column and sort within partitions for writing."""
    sort_cols = [name for name in ("symbol", "row_pos") if name in rows.columns]
    partitioned = _repartition_for_write(rows, "run_ts").withColumn(
        RUN_COLUMN, format_run_stamp(F.col("run_ts"))
    )
    return partitioned.sortWithinPartitions(RUN_COLUMN, *sort_cols)


def write_runs(rows: DataFrame, root: str, file_format: str = "parquet") -> None:
    """Write each run to its ``etl_ingest_time=`` partition, overwriting any existing data."""
    overwrite(partition_by_run(rows), root, RUN_COLUMN, file_format)


def append_runs(rows: DataFrame, root: str) -> None:
    """Append rows to their run partitions."""
    partition_by_run(rows).write.mode("append").partitionBy(RUN_COLUMN).parquet(root)


def read_matching_runs(
    rows: DataFrame, root: str, schema: StructType | str
) -> DataFrame:
    """Read the partitions for the runs in ``rows``, without listing any other partition."""
    spark = rows.sparkSession
    run_stamps = (
        rows.select("run_ts").distinct().select(format_run_stamp(F.col("run_ts")))
    )
    paths = (
        f"{root}/{RUN_COLUMN}={stamp}" for (stamp,) in run_stamps.toLocalIterator()
    )
    existing_paths = [path for path in paths if folders.exists(spark, path)]
    return spark.read.schema(schema).parquet(*existing_paths)


def read_runs(
    spark: SparkSession,
    root: str,
    schema: str = TICK_SNAPSHOTS_SCHEMA,
    run_ts: datetime | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table written by :func:`write_runs`. Pass ``run_ts`` to prune to one partition."""
    runs = read_partitioned(spark, root, f"{RUN_COLUMN} string, {schema}", file_format)
    return (
        runs.filter(F.col(RUN_COLUMN) == format_run_stamp(local_time(run_ts)))
        if run_ts
        else runs
    )
