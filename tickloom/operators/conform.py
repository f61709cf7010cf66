"""Schema enforcement for ticks from any source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.ticks import typed_tick, typing_fault
from tickloom.operators.tuning import evaluate_once


def conform_ticks(raw_ticks: DataFrame) -> DataFrame:
    """Replace the ``sent`` struct from a line or page with ten typed tick columns and ``fault``.

    An invalid value nulls only its own column. ``fault`` is null for a valid tick and otherwise
    holds the first failing column and the reason.
    """
    has_doubles = "doubles" in raw_ticks.schema["sent"].dataType.names
    # Casting all ten columns in one struct generates a method too large for the JVM to compile.
    typed_ticks = raw_ticks.select("*", *typed_tick(has_doubles))
    return evaluate_once(typed_ticks, fault=typing_fault(has_doubles)).drop("sent")


def accepted(ticks: DataFrame) -> DataFrame:
    """Return the conformed ticks that passed validation."""
    return ticks.filter(F.isnull("fault")).drop("fault", "raw")


def get_rejected_ticks(ticks: DataFrame, *location_cols: str) -> DataFrame:
    """Return the source location, failure reason and raw text of each invalid conformed tick."""
    return ticks.filter(F.isnotnull("fault")).select(*location_cols, "fault.*", "raw")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    if len(dfs) == 1:
        return dfs[0]
    # A balanced union tree keeps the query plan shallow when there are many inputs.
    mid = len(dfs) // 2
    return union_by_name(*dfs[:mid]).unionByName(
        union_by_name(*dfs[mid:]), allowMissingColumns=True
    )
