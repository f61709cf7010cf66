"""Casting, validation and sort order for the ten tick columns.

Functions without arguments use fixed column names. Large expressions are cached, because every
step of building an expression is a call into the JVM.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.times import is_valid_time
from tickloom.schemas import NUMERIC_COLUMNS, TICK_COLUMNS, TICK_TYPES

DECIMAL_PATTERN = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]+(?:\.0+)?\z"


def _cast_from_text(name: str, text: Column) -> Column:
    data_type = TICK_TYPES[name]
    if data_type == "string":
        return F.when(text != "", text)
    if data_type == "boolean":
        return F.when(F.lower(text).isin("true", "false"), text.try_cast(data_type))
    if data_type == "int":
        return F.when(
            text.rlike(INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(data_type))


def _cast_from_double(name: str, number: Column) -> Column:
    data_type = TICK_TYPES[name]
    return (F.when(number % 1 == 0, number) if data_type == "int" else number).try_cast(
        data_type
    )


def _get_raw_field(name: str, with_doubles: bool) -> tuple[Column, Column]:
    """Return a field of the ``sent`` struct as a (string, double) pair. At most one is non-null."""
    raw_tick = F.col("sent")
    null_double = F.lit(None).cast("double")
    if not with_doubles:
        return raw_tick[name], null_double
    if name in NUMERIC_COLUMNS:
        return raw_tick["texts"][name], raw_tick["doubles"][name]
    return F.coalesce(raw_tick["doubles"][name], raw_tick["texts"][name]), null_double


@cache
def typed_tick(with_doubles: bool) -> tuple[Column, ...]:
    """Cast the ``sent`` struct to the tick schema; empty or uncastable values become null."""

    def cast_field(name: str) -> Column:
        text, number = _get_raw_field(name, with_doubles)
        return F.coalesce(
            _cast_from_double(name, number), _cast_from_text(name, text)
        ).alias(name)

    return tuple(map(cast_field, TICK_COLUMNS))


def _required_field_checks() -> dict[str, Column]:
    return {"p": F.col("p") > 0, "v": F.col("v") > 0, "t": is_valid_time(F.col("t"))}


@cache
def is_valid_tick() -> Column:
    """Check whether a typed tick has a positive price, a positive volume and a valid time."""
    valid_price, valid_volume, valid_time = _required_field_checks().values()
    return valid_price & valid_volume & valid_time


def fault(bad_column: str | None, reason: str) -> Column:
    """Build a validation error struct with the failing column and the rejection reason."""
    column = F.lit(bad_column).cast("string").alias("bad_column")
    return F.struct(column, F.lit(reason).alias("reject_reason"))


def _first_validation_error(is_present: dict[str, Column]) -> Column:
    required, checks = _required_field_checks(), []
    for name in TICK_COLUMNS:
        if name in is_present:
            checks.append(
                F.when(F.isnull(name) & is_present[name], fault(name, "bad_type"))
            )
        if name in required:
            checks.append(F.when(F.isnull(name), fault(name, "missing")))
            checks.append(F.when(~required[name], fault(name, "bad_value")))
    return F.coalesce(*checks)


@cache
def typing_fault(with_doubles: bool) -> Column:
    """Return the first validation error, including failed casts from ``sent``; null if valid."""
    raw_fields = {name: _get_raw_field(name, with_doubles) for name in TICK_COLUMNS}
    is_present = {
        name: number.isNotNull() | (text != "")
        for name, (text, number) in raw_fields.items()
    }
    return _first_validation_error(is_present)


@cache
def value_fault() -> Column:
    """Return the first validation error of an already typed tick; null if valid."""
    return _first_validation_error({})


def _nulls_last(key: Column) -> tuple[Column, ...]:
    """Return two ascending sort keys that order ``key`` with nulls last, even inside a struct."""
    return F.isnull(key), key


def _order_up_to_price() -> tuple[Column, ...]:
    return (
        F.col("t"),
        *_nulls_last(F.col("ba") + F.col("sa")),
        F.isnull("a"),
        F.col("p"),
    )


@cache
def tape_order() -> tuple[Column, ...]:
    """Return ascending sort keys that order a symbol's valid trades chronologically within a day.

    Running totals order trades within a second. An auction trade adds to neither total, so it sorts
    after the trade with the same totals. The remaining columns are deterministic tiebreakers.
    """
    keys = (*_order_up_to_price(), F.col("v"))
    for name in ("pcp", "cp", "rcp", "a", "ba", "sa", "hl"):
        keys += _nulls_last(F.col(name))
    return keys


def tape_sort_key() -> Column:
    """Return :func:`tape_order` as a single struct, for ``min_by`` and ``max_by``."""
    return F.struct(*tape_order())


@cache
def price_position() -> Column:
    """Return the prefix of :func:`tape_sort_key` up to and including the price field ``p``."""
    return F.struct(*_order_up_to_price())


def first_price() -> Column:
    """Aggregate: return the price of the first trade in tape order."""
    return F.min(price_position())["p"]


def last_price() -> Column:
    """Aggregate: return the price of the last trade in tape order."""
    return F.max(price_position())["p"]


def tick_hash(*salt: Column) -> Column:
    """Return a 64-bit hash of ``salt``, the ten tick columns and their null flags."""
    return F.xxhash64(*salt, *TICK_COLUMNS, *(F.isnull(name) for name in TICK_COLUMNS))
