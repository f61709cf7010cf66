"""Strict parsing of a response's ``status`` and JSON ``body`` columns with explicit schemas."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions import json_text
from tickloom.functions.binding import let
from tickloom.functions.csv_text import tick_texts
from tickloom.functions.json_text import VALUE_TAG, parse_json_object
from tickloom.schemas import NUMERIC_COLUMNS, TICK_COLUMNS

# Matches numbers that may lose precision as a double: over 15 characters, or with an exponent.
_DOUBLE_UNSAFE_PATTERN = r"[0-9][0-9.]{0,14}+[0-9.eE]"


def parse_total() -> Column:
    """Return the body's ``total`` if it is a JSON integer, otherwise null."""
    return parse_json_object(F.col("body"), "total bigint")["total"]


@cache
def probe_total() -> Column:
    """Return the trade count from a successful probe response. Failures yield null, never zero."""
    total = let(parse_total(), lambda value: F.when(value >= 0, value))
    return F.when(F.col("status") == 200, total)


def _parse_array(key: str, element: str) -> Column:
    return parse_json_object(F.col("body"), f"{key} array<{element}>")[key]


def _parse_tagged_array(key: str) -> Column:
    """Parse the body's ``key`` array into tagged values, accepting elements of any type."""
    return parse_json_object(
        json_text.tag_json_values(F.col("body")), f"`{VALUE_TAG}{key}` array<string>"
    )[VALUE_TAG + key]


def _object_or_null(element: Column) -> Column:
    return F.when(element.startswith("{"), element)


def _tick_schema(numeric_type: str) -> str:
    fields = (
        f"{name} {numeric_type if name in NUMERIC_COLUMNS else 'string'}"
        for name in TICK_COLUMNS
    )
    return f"struct<{', '.join(fields)}>"


def _parse_tick_strings(element: Column) -> Column:
    def extract_fields(parsed: Column) -> Column:
        tagged_values = F.array(*(parsed[VALUE_TAG + name] for name in TICK_COLUMNS))
        numeric_flags = F.lit([name in NUMERIC_COLUMNS for name in TICK_COLUMNS])
        return F.zip_with(tagged_values, numeric_flags, decode_value)

    def decode_value(value: Column, is_numeric: Column) -> Column:
        return F.when(is_numeric, json_text.number_text(value)).otherwise(
            json_text.value_text(value)
        )

    schema = ", ".join(f"`{VALUE_TAG}{name}` string" for name in TICK_COLUMNS)
    return let(
        let(F.from_json(_object_or_null(element), schema), extract_fields), tick_texts
    )


@cache
def page_element() -> Column:
    """Return the JSON text of the body's ``data`` element at the index in column ``pos``."""
    return let(F.get(_parse_tagged_array("data"), "pos"), json_text.as_sent)


@cache
def page_ticks() -> Column:
    """Parse the body's ``data`` array into ``doubles`` or ``texts`` structs; null if it is absent.

    The fast path parses doubles, and applies when a page contains only objects whose numbers are
    short and unquoted. Other pages are parsed element by element, preserving the raw text. On that
    path, a non-object element yields all-null fields.
    """
    double_schema = _tick_schema("double")
    string_schema = _tick_schema("string")

    def zip_ticks(*arrays: Column) -> Column:
        return F.arrays_zip(*arrays).cast(
            f"array<struct<doubles {double_schema}, texts {string_schema}>>"
        )

    double_ticks = F.when(
        ~F.col("body").rlike(_DOUBLE_UNSAFE_PATTERN),
        _parse_array("data", double_schema),
    )
    string_ticks = F.transform(_parse_tagged_array("data"), _parse_tick_strings)
    return F.coalesce(
        zip_ticks(double_ticks, F.array().cast(f"array<{string_schema}>")),
        zip_ticks(F.array().cast(f"array<{double_schema}>"), string_ticks),
    )


def parse_page_records() -> Column:
    """Return the field names (``fields``) and JSON types (``kinds``) of each ``data`` object."""

    def describe_fields(record: Column) -> Column:
        return F.struct(
            F.transform(F.map_keys(record), lambda key: F.substr(key, F.lit(2))).alias(
                "fields"
            ),
            F.transform(F.map_values(record), json_text.json_type).alias("kinds"),
        )

    objects = F.filter(
        _parse_tagged_array("data"), lambda element: element.startswith("{")
    )
    return F.transform(
        objects,
        lambda obj: let(F.from_json(obj, "map<string, string>"), describe_fields),
    )


@cache
def is_good_page() -> Column:
    """Check whether a response has status 200 and a well-formed body with a ``data`` array."""
    # Skipping over objects is much cheaper than copying their text.
    has_array = (
        _parse_array("data", "struct<t string>").isNotNull()
        | _parse_tagged_array("data").isNotNull()
    )
    return F.col("status").eqNullSafe(200) & has_array


@cache
def watchlist_codes() -> Column:
    """Return the raw stock codes of a watchlist's first category; null if the array is absent."""
    codes_schema = "ListStockCode array<string>"
    typed_category = F.get(_parse_array("category", f"struct<{codes_schema}>"), 0)
    tagged_category = F.get(_parse_tagged_array("category"), 0)
    category_json = let(
        tagged_category, lambda element: json_text.value_text(_object_or_null(element))
    )
    return F.coalesce(
        typed_category["ListStockCode"],
        parse_json_object(category_json, codes_schema)["ListStockCode"],
    )
