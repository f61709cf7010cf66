"""Building and parsing of database names, table names, file paths and page URLs."""

from datetime import datetime
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.symbols import SAFE_SYMBOL_PATTERN, is_safe_symbol

# Naming conventions used by existing archives and databases.
RUN_COLUMN = "etl_ingest_time"
RUN_LABEL_PREFIX = "etl_ingest_time_"
TABLE_PREFIX = "data_"
FILE_SUFFIX = ".csv"

RUN_LABEL_PATTERN = rf"{RUN_LABEL_PREFIX}\d{{4}}(?:_\d\d){{5}}"

_YEAR_PATTERN = r"(?!0000)\d{4}"
_HIVE_STAMP_PATTERN = rf"={_YEAR_PATTERN}-\d\d-\d\d_\d\d-\d\d-\d\d"
_FLAT_STAMP_PATTERN = rf"_{_YEAR_PATTERN}_\d\d_\d\d_\d\d_\d\d_\d\d"
_SNAPSHOT_PATH_PATTERN = rf"(?:\A|/){RUN_COLUMN}({_HIVE_STAMP_PATTERN}|{_FLAT_STAMP_PATTERN})/{TABLE_PREFIX}({SAFE_SYMBOL_PATTERN})\.csv\z"


def _format_timestamp(run_ts: Column, separators: dict[str, str]) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` with the given separator replacements."""
    text = F.substring_index(run_ts.cast("string"), ".", 1)
    for old, new in separators.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def run_label(run_ts: Column) -> Column:
    """Return a run's database and flat folder name, ``etl_ingest_time_yyyy_MM_dd_HH_mm_ss``."""
    return F.concat(
        F.lit(RUN_LABEL_PREFIX),
        _format_timestamp(run_ts, {"-": "_", " ": "_", ":": "_"}),
    )


def format_run_label(run_ts: datetime) -> str:
    """Return the :func:`run_label` for a wall-clock ``datetime``."""
    return f"{RUN_LABEL_PREFIX}{run_ts:%Y_%m_%d_%H_%M_%S}"


def format_run_stamp(run_ts: Column) -> Column:
    """Return a run's ``etl_ingest_time=`` partition value, ``yyyy-MM-dd_HH-mm-ss``."""
    return _format_timestamp(run_ts, {" ": "_", ":": "-"})


def parse_run_stamp(stamp: Column) -> Column:
    """Parse a run timestamp in Hive or flat format; null if it is invalid."""
    text = F.regexp_replace(
        stamp, r"(\d+).(\d+).(\d+).(\d+).(\d+).(\d+)", "$1-$2-$3 $4:$5:$6"
    )
    return text.try_cast("timestamp_ntz")


def table_name(symbol: Column) -> Column:
    """``data_<symbol>``; null for an unsafe symbol."""
    return F.when(is_safe_symbol(symbol), F.concat(F.lit(TABLE_PREFIX), symbol))


def object_key(run_ts: Column, symbol: Column) -> Column:
    """``<run label>/data_<symbol>.csv``; null for an unsafe symbol."""
    return F.concat(
        run_label(run_ts), F.lit("/"), table_name(symbol), F.lit(FILE_SUFFIX)
    )


def run_ts_from_path(path: Column) -> Column:
    """Extract the run timestamp from a Hive or flat snapshot path; null for any other path."""
    stamp = F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, 1)
    return parse_run_stamp(F.substr(stamp, F.lit(2)))


def is_snapshot_path(path: Column) -> Column:
    """Check whether the path contains a valid run timestamp and a safe symbol."""
    return run_ts_from_path(path).isNotNull()


def symbol_from_path(path: Column) -> Column:
    """Extract the symbol from a snapshot file path."""
    return F.regexp_extract(path, _SNAPSHOT_PATH_PATTERN, 2)


def build_page_url(
    template: str, symbol: Column, page: Column, page_size: int
) -> Column:
    """Fill in the ``{symbol}``, ``{page}`` and ``{size}`` placeholders of a URL template."""
    fields = {
        "symbol": F.replace(F.url_encode(symbol), F.lit("+"), F.lit("%20")),
        "page": page.cast("string"),
        "size": F.lit(str(page_size)),
    }
    parts = []
    for text, field, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if field is None:
            continue
        if field not in fields:
            raise ValueError(
                f"unknown field {{{field}}} in the address; use {sorted(fields)}"
            )
        parts.append(fields[field])
    return F.concat(*parts)
