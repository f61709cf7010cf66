"""Helpers to persist intermediate results across executor failures and reuse them in actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_temp_folder() -> str:
    """Create a local temporary folder that is removed when the process exits."""
    folder = tempfile.mkdtemp(prefix="tickloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(create_temp_folder())
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a unique name that is valid for a folder, table or database."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(prefix)}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate a DataFrame's lineage by writing it to the shared folder and reading it back."""
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that can be read without launching a Spark job."""
    return spark.createDataFrame([], schema).limit(0)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_most: int = 16
) -> list:
    """Run independent Spark actions concurrently, wait for all, and raise the first failure."""
    with ThreadPoolExecutor(at_most) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
