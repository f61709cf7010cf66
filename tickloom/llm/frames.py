"""DataFrame helpers shared by the text operators."""

import threading
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.llm.arrays import SLICE_BYTES, text_slices
from tickloom.workspace import get_shared_folder, unique_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# One salt per bit of a long, so a set of salts fits in a single bitmask.
NUM_SALTS = 64

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20
_STALL_SECONDS = 5
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace, without normalising them."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def long_array_literal(values: list[int]) -> Column:
    """Build an ``array<long>`` that is a single literal in the query plan, regardless of length."""
    return F.from_json(F.lit(str(values)), "array<long>")


def unique_column_name(rows: DataFrame, stem: str) -> str:
    """Return a column name based on ``stem`` that does not collide with any in ``rows``."""
    existing_names = {name.lower() for name in rows.columns}
    while stem in existing_names:
        stem += "_"
    return stem


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(rows, "fields")
    df = rows.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured shuffle partition count, with a minimum of one partition per core."""
    spark = rows.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python workers, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(_BATCH_BYTES))


def process_with_read_ahead(
    func: Callable[[Iterator], Iterator], batches: Iterator
) -> Iterator:
    """Yield from ``func(batches)``, prefetching a batch whenever output stalls for several seconds.

    Some kernels block a TCP connection in both directions once its receive buffer overflows. A
    worker writing a large result would then deadlock, since only a read unblocks the connection.
    """
    prefetched: deque = deque()

    def iter_inputs() -> Iterator:
        while (
            batch := prefetched.popleft() if prefetched else next(batches, None)
        ) is not None:
            yield batch

    def read_ahead(done: threading.Event) -> None:
        while not done.wait(_STALL_SECONDS * 2 ** len(prefetched)):
            prefetched.extend(islice(batches, 1))

    for result in func(iter_inputs()):
        reader = threading.Thread(
            target=read_ahead, args=[done := threading.Event()], daemon=True
        )
        reader.start()
        try:
            yield result
        finally:
            done.set()
        reader.join()


def map_batches(
    rows: DataFrame, func: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with size-limited input batches and support for results of any size."""
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: process_with_read_ahead(func, batches), schema
    )


def make_text_udf(
    docs: DataFrame,
    func: Callable[..., pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF for ``docs`` that calls ``func(texts, *others)`` on size-limited slices.

    The UDF is marked non-deterministic only to stop Spark re-evaluating it for a downstream filter.
    """
    _limit_arrow_batch_size(docs.sparkSession)

    def process_slices(batches: Iterator) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in text_slices(columns[0], slice_bytes):
                yield func(*(column[row_slice] for column in columns))

    def text_udf(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return process_with_read_ahead(process_slices, batches)

    return F.arrow_udf(text_udf, return_type).asNondeterministic()


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to a new Parquet table, by default in the shared folder, and read it back.

    The table survives executor loss, so the upstream shuffle files are cleaned up.
    """
    spark = rows.sparkSession
    path = f"{folder or get_shared_folder(spark)}/{unique_name('table')}"
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, stem: str) -> Iterator[Materializer]:
    """Yield a :func:`store` function whose tables are deleted if the block exits without error."""
    with folders.kept_on_failure(spark, get_shared_folder(spark), stem) as folder:
        yield lambda rows: store(rows, folder)


def compute_salt(*columns: Column | str) -> Column:
    """Hash ``columns`` to one of 64 salt values to spread out the rows of a hot key."""
    return F.pmod(F.xxhash64(*columns), NUM_SALTS).cast("int")


def salt_mask(salt: Column) -> Column:
    """Aggregate a group's salts into a bitmask with one bit per salt."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), salt))


def explode_salt_mask(mask: Column) -> Column:
    """Explode a :func:`salt_mask` into one row per salt."""
    all_salts = F.sequence(F.lit(0), F.lit(NUM_SALTS - 1))
    return F.explode(F.filter(all_salts, lambda salt: F.getbit(mask, salt) == 1))


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    having: Column | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-``key`` aggregates to each row and keep only the groups that satisfy ``having``.

    Unlike a window function, this avoids shuffling a whole group to one task. It uses map-side
    partial aggregation, then a salted join that replicates each result only to its group's salts.
    """
    salted = rows.withColumn("salt", compute_salt(salt_by))
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    predicate = F.lit(True) if having is None else having
    groups = (
        salted.groupBy(key)
        .agg(
            salt_mask(F.col("salt")).alias("salts"),
            predicate.alias("wanted"),
            *agg_exprs,
        )
        .filter("wanted")
        .select(key, explode_salt_mask(F.col("salts")).alias("salt"), *aggregates)
    )
    return salted.join(groups, [key, "salt"]).drop("salt")


def sample_by_hash(
    rows: DataFrame, limit: int, total: int, *key: Column | str
) -> DataFrame:
    """Sample slightly more than ``limit`` of ``total`` rows by a ``key`` hash, added as ``draw``.

    Ordering the result by ``draw`` and taking ``limit`` rows gives a reproducible training sample
    without every task having to send ``limit`` rows.
    """
    hashed = rows.withColumn("draw", F.pmod(F.xxhash64(*key), 1 << 53) / (1 << 53))
    return hashed.filter(F.col("draw") < 1.1 * limit / max(total, 1))
