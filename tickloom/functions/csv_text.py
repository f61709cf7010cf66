"""Parsing and formatting of snapshot CSV files."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import TICK_COLUMNS, TICK_TYPES

HEADER = ",".join(TICK_COLUMNS)


def has_valid_header(content: Column) -> Column:
    """Check whether the first line, after an optional byte order mark, is the tick header."""
    return content.rlike(rf"\A\uFEFF?{HEADER}(?:\r?\n|\z)")


def data_lines(content: Column) -> Column:
    """Return the non-empty lines after the header of a readable file."""
    after_header = F.substr(content, F.instr(F.concat(content, F.lit("\n")), "\n") + 1)
    return F.array_remove(F.split(after_header, r"\r?\n"), "")


def tick_texts(fields: Column) -> Column:
    """Convert a line's fields to a struct of ten strings; null unless there are exactly ten."""
    columns = (
        F.get(fields, index).alias(name) for index, name in enumerate(TICK_COLUMNS)
    )
    return F.when(F.size(fields) == len(TICK_COLUMNS), F.struct(*columns))


def _format_field(name: str) -> Column:
    data_type = TICK_TYPES[name]
    text = F.col(name).cast("string")
    if data_type == "boolean":
        return F.when(F.col(name), "True").when(~F.col(name), "False")
    if data_type == "string":
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
    if data_type == "int":
        return text
    return F.left(text, F.length(text) - text.endswith("0").cast("int"))


def format_tick_line() -> Column:
    """Format a tick as a CSV line: one decimal (two if needed), True or False, null as empty."""
    fields = (F.coalesce(_format_field(name), F.lit("")) for name in TICK_COLUMNS)
    return F.concat(F.concat_ws(",", *fields), F.lit("\n"))


def count_records(content: Column) -> Column:
    """Count the records after the header of a written file, ignoring newlines inside quotes."""
    unquoted = F.regexp_replace(content, '"[^"]*"', "")
    return (F.regexp_count(unquoted, F.lit("\n")) - 1).cast("bigint")
