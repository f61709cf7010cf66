"""The symbol file: plain text with one symbol per line."""

from codecs import BOM_UTF8
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom import folders
from tickloom.functions.times import local_time


def read_symbol_file(spark: SparkSession, path: str, run_ts: datetime) -> DataFrame:
    """Read a file as ``(run_ts, line_no, line)``. ``line_no`` preserves order but may have gaps.

    Line numbers are derived from the byte offset of each input split. At most ``n + 1`` lines start
    in a split of ``n`` bytes, so a large file can be read in parallel without losing line order.
    """
    lines = spark.read.text(path, lineSep="\n").select(
        "value",
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("arrival"),
    )
    index_in_split = (
        F.row_number().over(Window.partitionBy("split").orderBy("arrival")) - 1
    )
    line_no = F.col("split") * 2 + index_in_split
    # Spark's reader strips the byte order mark; restore it as part of the first line.
    bom = (
        "\ufeff"
        if folders.read_first_bytes(spark, path, len(BOM_UTF8)) == BOM_UTF8
        else ""
    )
    line = F.concat(F.when(line_no == 0, bom).otherwise(""), "value").alias("line")
    return lines.select(
        local_time(run_ts).alias("run_ts"), line_no.alias("line_no"), line
    )
