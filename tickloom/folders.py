"""File and directory utilities for any Hadoop-compatible file system available to Spark."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from tickloom.workspace import unique_name

COMMIT_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_hadoop_setting(spark: SparkSession, key: str) -> str | None:
    """Return a setting from the session config, falling back to the Hadoop configuration."""
    return spark.conf.get(key, None) or spark._jsc.hadoopConfiguration().get(key)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def touch(spark: SparkSession, path: str) -> None:
    """Write an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def list_marked_folders(
    spark: SparkSession, root: str, marker: str = COMMIT_MARKER
) -> list[str]:
    """Return sorted names of the directories directly under ``root`` that contain the marker file."""
    fs, pattern = _get_fs_and_path(spark, f"{root}/*/{marker}")
    statuses = fs.globStatus(pattern) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def publish(spark: SparkSession, staging_path: str, target_path: str) -> None:
    """Rename a staging directory to an unused path, so readers see all of its files or none."""
    fs, source = _get_fs_and_path(spark, staging_path)
    _, destination = _get_fs_and_path(spark, target_path)
    if fs.exists(destination):
        raise FileExistsError(target_path)
    fs.mkdirs(destination.getParent())
    if not fs.rename(source, destination):
        raise OSError(f"cannot move {staging_path} to {target_path}")


@contextmanager
def kept_on_failure(spark: SparkSession, parent: str, stem: str) -> Iterator[str]:
    """Yield a unique directory path under ``parent`` and delete it only if the block succeeds."""
    path = f"{parent}/{unique_name(stem)}"
    yield path
    remove_owned_folder(spark, path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. The caller must have named and created it in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
