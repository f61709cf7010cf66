"""The CSV archive: one small file per run and symbol, in two folder layouts.

The run and symbol are encoded only in the path, which ends in
``etl_ingest_time=yyyy-MM-dd_HH-mm-ss/data_<symbol>.csv`` or
``etl_ingest_time_yyyy_MM_dd_HH_mm_ss/data_<symbol>.csv``. Functions here take *files*: a DataFrame
of ``(file_path, content)`` rows, from a table or from :func:`read_archive_folder`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom import objects
from tickloom.functions import csv_text
from tickloom.functions.names import (
    is_snapshot_path,
    run_ts_from_path,
    symbol_from_path,
)
from tickloom.functions.numbers import or_zero
from tickloom.functions.ticks import fault
from tickloom.operators.conform import accepted, conform_ticks
from tickloom.operators.tuning import hash_repartition, evaluate_once
from tickloom.schemas import TICK_COLUMNS

_LINES_PER_CHUNK = 4096


def read_archive_folder(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read all files under ``root``, with paths relative to ``root``."""
    raw_files = objects.read_objects(objects.list_objects(spark, root), root)
    content = F.make_valid_utf8(F.col("data").cast("string"))
    return raw_files.select(F.col("key").alias("file_path"), content.alias("content"))


def file_error_reason() -> Column:
    """Return the file-level error (``stray``, ``empty`` or ``bad_header``), or null if readable."""
    content = F.col("content")
    return (
        F.when(~is_snapshot_path(F.col("file_path")), "stray")
        .when(content == "", "empty")
        .when(~csv_text.has_valid_header(content), "bad_header")
    )


def filter_by_folder(files: DataFrame, folder: str) -> DataFrame:
    """Return the files under a top-level folder, with paths relative to it."""
    path = F.col("file_path")
    matched = files.filter(path.startswith(f"{folder}/"))
    return matched.select(
        F.substr(path, F.lit(len(folder) + 2)).alias("file_path"), "content"
    )


def _conform_lines(files: DataFrame, lines: Column) -> DataFrame:
    """Explode each file's ``lines`` array into conformed ticks; a file with no lines keeps one row.

    Lines are first repartitioned in chunks, so that a very large file is parsed by many tasks.
    """
    extra_cols = [name for name in files.columns if name != "content"]
    last_index = F.greatest(F.size("lines") - 1, F.lit(0))
    chunk_offsets = F.sequence(F.lit(0), last_index, F.lit(_LINES_PER_CHUNK))
    chunks = (
        evaluate_once(files, lines=lines)
        .select(*extra_cols, "lines", F.explode(chunk_offsets).alias("start"))
        .withColumn("lines", F.slice("lines", F.col("start") + 1, _LINES_PER_CHUNK))
    )
    numbered_lines = (
        hash_repartition(chunks, "file_path", "start")
        .select(*extra_cols, "start", F.posexplode_outer("lines").alias("index", "raw"))
        .select(
            *extra_cols,
            (F.col("start") + F.col("index")).cast("bigint").alias("row_pos"),
            "raw",
        )
    )
    fields = F.col("fields")
    line_error = F.col("fault")
    split_lines = evaluate_once(numbered_lines, fields=F.split("raw", ","))
    field_count_error = F.when(
        F.size(fields) != len(TICK_COLUMNS), fault(None, "field_count")
    )
    return (
        conform_ticks(split_lines.withColumn("sent", csv_text.tick_texts(fields)))
        .withColumn("raw", F.when(line_error.isNotNull(), F.col("raw")))
        .withColumn("fault", F.coalesce(field_count_error, line_error))
        .drop("fields")
    )


def parse_snapshots(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Parse readable snapshot files into one conformed tick per data line, valid or not.

    ``row_pos`` is the data line's index within its file, and ``raw`` holds an invalid line's text.
    """
    path = F.col("file_path")
    readable = files.select(path, "content", *extra_cols).filter(
        file_error_reason().isNull()
    )
    snapshots = readable.withColumns(
        {"run_ts": run_ts_from_path(path), "symbol": symbol_from_path(path)}
    )
    ticks = _conform_lines(snapshots, csv_text.data_lines(F.col("content")))
    return ticks.filter(F.isnotnull("row_pos"))


def audit_files(files: DataFrame) -> DataFrame:
    """Classify each file as stray, empty, bad_header, no_rows, damaged or ok."""
    validated_files = files.select(
        "file_path",
        "content",
        file_error_reason().alias("refusal"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
    )
    is_readable = F.isnull("refusal")
    n_lines = F.col("n_lines")
    n_valid = F.col("n_valid")
    line_counts = (
        _conform_lines(
            validated_files, F.when(is_readable, csv_text.data_lines(F.col("content")))
        )
        .groupBy("file_path", "refusal", "n_bytes")
        .agg(
            F.when(is_readable, F.count("row_pos")).alias("n_lines"),
            F.when(is_readable, F.count_if(F.isnull("fault"))).alias("n_valid"),
        )
    )
    status = (
        F.when(n_lines == 0, "no_rows")
        .when(n_valid < n_lines, "damaged")
        .otherwise("ok")
    )
    verdict = F.coalesce("refusal", status).alias("verdict")
    return line_counts.select("file_path", verdict, "n_bytes", n_lines, n_valid)


def reconcile(disk_files: DataFrame, bucket_files: DataFrame) -> DataFrame:
    """Compare each snapshot file with its uploaded object, as the two are not written atomically.

    Files are compared by SHA-256 digest first, and only mismatched files are parsed.
    """
    side, count_diff = F.col("side"), F.col("surplus")
    files = (
        disk_files.select("file_path", "content", F.lit(1).alias("side"))
        .union(bucket_files.select("file_path", "content", F.lit(-1)))
        .filter(is_snapshot_path(F.col("file_path")))
    )
    verdict = (
        F.when(F.min(side) > 0, "disk_only")
        .when(F.max(side) < 0, "bucket_only")
        .when(F.min("digest") == F.max("digest"), "equal")
        .otherwise("differs")
    )
    digests = files.select("file_path", side, F.sha2("content", 256).alias("digest"))
    verdicts = digests.groupBy("file_path").agg(verdict.alias("verdict"))
    mismatched = files.join(
        verdicts.filter(F.col("verdict") != "equal"), "file_path", "left_semi"
    )
    unmatched_counts = (
        accepted(parse_snapshots(mismatched, "side"))
        .groupBy("file_path", *TICK_COLUMNS)
        .agg(F.sum(side).alias("surplus"))
        .groupBy("file_path")
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("ticks_only_disk"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("ticks_only_bucket"),
        )
    )
    return verdicts.join(unmatched_counts, "file_path", "left").select(
        F.col("file_path").alias("object_key"),
        "verdict",
        or_zero("ticks_only_disk"),
        or_zero("ticks_only_bucket"),
    )
