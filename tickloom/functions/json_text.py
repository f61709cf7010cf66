"""Strict, lossless JSON parsing.

Spark's parser converts numbers to doubles, and does not report whether a value returned as a string
was quoted. To avoid this, the JSON is *tagged* before parsing: the string ``"x"`` becomes ``"|x"``
(keys included), and the number ``1.50`` becomes ``"1.50|"``. A *tagged value* is what the parser
then returns for a field declared as a string. It preserves the original digits and JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.binding import let

VALUE_TAG = "|"

_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Exceeds the maximum decimal precision, so more padding cannot change which types a number fits.
_MAX_ZERO_PADDING = 40


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text as a struct; null unless it is exactly one well-formed object matching ``schema``.

    ``from_json`` alone returns partial results for truncated input and ignores anything after the
    closing brace. To detect both, the text must parse as the only element between two sentinels in
    an array. The sentinels contain a hash of the text, so the input cannot forge them.
    """

    def parse_with_sentinels(body: Column) -> Column:
        digest = F.xxhash64(body).cast("string")
        sentinel = F.concat(F.lit('{"_seal":"'), digest, F.lit('"}'))
        envelope = F.from_json(
            F.concat(
                F.lit('{"items":['),
                sentinel,
                F.lit(","),
                body,
                F.lit(","),
                sentinel,
                F.lit("]}"),
            ),
            f"items array<struct<{schema}, _seal string>>, unparsed string",
            _STRICT_JSON_OPTIONS,
        )

        def unwrap_envelope(parsed: Column) -> Column:
            items = parsed["items"]
            sentinels_match = (F.get(items, 0)["_seal"] == digest) & (
                F.get(items, 2)["_seal"] == digest
            )
            return F.when(
                sentinels_match & parsed["unparsed"].isNull(), F.get(items, 1)
            )

        return let(envelope, unwrap_envelope)

    return let(text, parse_with_sentinels)


def tag_json_values(text: Column) -> Column:
    """Tag all strings and numbers. The result is well-formed JSON if and only if the input is."""
    return F.regexp_replace(
        text,
        rf'"({_STRING_BODY_PATTERN})"|({_NUMBER_PATTERN})(?!\s*+:)',
        f'"$2{VALUE_TAG}$1"',
    )


def json_type(value: Column) -> Column:
    """Return the JSON type of a tagged value: string, number, boolean, null, array or object."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(VALUE_TAG), "string")
        .when(value.endswith(VALUE_TAG), "number")
        .when(value.startswith("{"), "object")
        .when(value.startswith("["), "array")
        .otherwise("boolean")
    )


def value_text(value: Column) -> Column:
    """Return the contents of a tagged string, or the JSON text of any other tagged value."""
    scalar_pattern = (
        rf'(")\{VALUE_TAG}({_STRING_BODY_PATTERN}")|"({_NUMBER_PATTERN})\{VALUE_TAG}"'
    )
    untagged = F.regexp_replace(value, scalar_pattern, "$1$2$3")
    return (
        F.when(value.startswith(VALUE_TAG), F.substr(value, F.lit(2)))
        .when(value.endswith(VALUE_TAG), F.substring_index(value, VALUE_TAG, 1))
        .otherwise(untagged)
    )


def as_sent(value: Column) -> Column:
    """Serialize a tagged value to compact JSON, preserving all digits and keys."""
    quoted = F.regexp_extract(F.to_json(F.array(value_text(value))), r"(?s)\[(.*)\]", 1)
    return F.coalesce(
        F.when(value.startswith(VALUE_TAG), quoted), value_text(value), F.lit("null")
    )


def number_text(value: Column) -> Column:
    """Return :func:`value_text`, expanding scientific notation in unquoted numbers."""

    def extract_group(index: int) -> Column:
        return F.regexp_extract(
            value, r"(-?)([0-9]+)\.?([0-9]*)[eE]([+-]?[0-9]+)", index
        )

    padding = F.lit("0" * _MAX_ZERO_PADDING)
    digits = F.concat(padding, extract_group(2), extract_group(3), padding)
    point_pos = (
        F.length(extract_group(2)) + _MAX_ZERO_PADDING + extract_group(4).cast("double")
    )
    clamped_pos = F.least(F.greatest(point_pos, F.lit(1)), F.length(digits) - 1).cast(
        "int"
    )
    expanded = F.concat(
        extract_group(1), F.overlay(digits, F.lit("."), clamped_pos + 1, 0)
    )
    return F.when(value.rlike(r"\A[-0-9.]+[eE]"), expanded).otherwise(value_text(value))
