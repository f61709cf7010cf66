"""Tests for parsing ticks from JSON and CSV. All malformed input is synthetic."""

import json
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import HEADER, attempt, make_df, page_body, tick, values
from tickloom.functions import csv_text
from tickloom.operators import conform, responses, symbol_lists
from tickloom.schemas import (
    API_RESPONSES_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
    TICK_SCHEMA,
    TICK_COLUMNS,
    WATCHLIST_RESPONSES_SCHEMA,
)
from tickloom.sources import archive

PATH = "history/etl_ingest_time=2025-03-03_10-00-00/data_AAA.csv"

# (column, input value, expected cast value, rejection reason)
CAST_CASES = [
    ("p", "8150.5", Decimal("8150.50"), None),
    ("p", 2.675, Decimal("2.68"), None),
    ("p", 99999999.99, Decimal("99999999.99"), None),
    ("p", 99999999.995, None, "bad_type"),
    ("p", 0.004, Decimal(0), "bad_value"),
    ("p", "N/A", None, "bad_type"),
    ("p", "1e3", None, "bad_type"),
    ("p", "", None, "missing"),
    ("v", 300.0, 300, None),
    ("v", "300.0", 300, None),
    ("v", 66493200.0, 66493200, None),
    ("v", 300.5, None, "bad_type"),
    ("v", 2**31, None, "bad_type"),
    ("v", -100, -100, "bad_value"),
    ("cp", "-0.005", Decimal("-0.01"), None),
    ("cp", None, None, None),
    ("a", "", None, None),
    ("a", " bu", " bu", None),
    ("ba", 180318200.0, Decimal(180318200), None),
    ("ba", "1,200", None, "bad_type"),
    ("sa", [1], None, "bad_type"),
    ("hl", "TRUE", True, None),
    ("hl", "yes", None, "bad_type"),
    ("hl", 1, None, "bad_type"),
    ("t", "24:00:00", "24:00:00", "bad_value"),
    ("t", "09:30:00\n", "09:30:00\n", "bad_value"),
    ("t", None, None, "missing"),
]


def flatten(spark, *bodies):
    attempts = [
        attempt(page, "page", body, page=page) for page, body in enumerate(bodies)
    ]
    ticks = responses.extract_ticks(make_df(spark, attempts, API_RESPONSES_SCHEMA))
    return sorted(ticks.collect(), key=lambda row: (row.page, row.pos))


def test_values_are_cast_or_rejected_with_reason(spark):
    ticks = [tick(**{column: raw_value}) for column, raw_value, _, _ in CAST_CASES]
    single_page_rows = flatten(spark, page_body(ticks))
    multi_page_rows = flatten(spark, *(page_body([record]) for record in ticks))
    for rows in (single_page_rows, multi_page_rows):
        for row, (column, raw_value, expected, reason) in zip(
            rows, CAST_CASES, strict=True
        ):
            assert row[column] == expected, raw_value
            assert row.fault == (reason and (column, reason)), raw_value


def test_rejected_tick_reports_first_invalid_column_and_raw_text(spark):
    invalid_tick = tick(t="9:30", v=0, hl="n/a")
    valid_row, rejected_row = flatten(spark, page_body([tick(), invalid_tick]))
    assert (valid_row.fault, valid_row.raw) == (None, None)
    assert rejected_row.fault == ("v", "bad_value")
    assert json.loads(rejected_row.raw) == invalid_tick


def test_non_object_elements_do_not_affect_valid_ticks(spark):
    rows = flatten(
        spark, page_body([None, 5, json.dumps(tick()), [tick()], tick(v="200")])
    )
    assert [row.fault for row in rows] == [("p", "missing")] * 4 + [None]
    assert [row.v for row in rows] == [None] * 4 + [200]


def test_duplicate_json_key_uses_last_value(spark):
    body = '{"data": [{"p": "x", "p": 7, "v": 1, "t": "09:00:00"}, {"v": null}]}'
    assert flatten(spark, body)[0].p == 7
    drift = responses.detect_schema_drift(
        make_df(spark, [attempt(0, "page", body)], API_RESPONSES_SCHEMA)
    )
    assert values(drift, "field", "json_type", "n_ticks", "n_absent") == [
        ("p", "number", 1, 1),
        ("t", "string", 1, 1),
        ("v", "null", 1, 0),
        ("v", "number", 1, 0),
    ]


# (column, raw JSON text, expected cast value). None means the tick is rejected as bad_type.
EXACT_CAST_CASES = [
    ("ba", "1234567890123456.78", Decimal("1234567890123456.78")),
    ("ba", '"9999999999999999.99"', Decimal("9999999999999999.99")),
    ("ba", "9999999999999999.995", None),
    ("ba", "1.23456789012345678e15", Decimal("1234567890123456.78")),
    ("ba", "1e999999999999", None),
    ("p", '"1.00499999999999999999"', Decimal("1.00")),
    ("p", "1.004" + "9" * 60, Decimal("1.00")),
    ("p", "1.5E3", Decimal(1500)),
    ("p", '"1.5E3"', None),
    ("p", '"15|"', None),
    ("cp", "-25e-3", Decimal("-0.03")),
    ("v", "3e+2", 300),
    ("v", "1e-400", None),
    ("v", "300.00000000000000001", None),
    ("v", '"300.00000000000000001"', None),
]


def test_numbers_are_parsed_without_precision_loss(spark):
    valid_fields = '"p":1,"v":1,"t":"09:00:00"'
    elements = [
        f'{{{valid_fields},"{column}":{raw_value}}}'
        for column, raw_value, _ in EXACT_CAST_CASES
    ]
    rows = flatten(spark, *(f'{{"data":[{element}]}}' for element in elements))
    for row, element, (column, raw_value, expected) in zip(
        rows, elements, EXACT_CAST_CASES, strict=True
    ):
        assert row[column] == expected, raw_value
        assert (row.fault, row.raw) == (
            (None, None) if expected else ((column, "bad_type"), element)
        )

    content = f"{HEADER}\n1,300.00000000000000001,,,,,,,,09:00:00"
    files = make_df(
        spark, [{"file_path": PATH, "content": content}], SNAPSHOT_FILES_SCHEMA
    )
    assert archive.parse_snapshots(files).first().fault == ("v", "bad_type")


def test_every_element_is_accepted_or_rejected(spark):
    invalid_elements = ["5.10", '"a \\"1\\" b"', "null", "true", '[{"k":1,"k":"|2"}]']
    valid_elements = [
        '{"p":1,"p":2,"v":1,"t":"09:00:00"}',
        '{"p":3,"v":1,"t":"09:00:00","o":{"k":1,"k":2}}',
    ]
    rows = flatten(
        spark, f'{{"data": [{", ".join(invalid_elements + valid_elements)}]}}'
    )
    assert [row.raw for row in rows] == [*invalid_elements, None, None]
    assert [row.p for row in rows if not row.fault] == [2, 3]


def test_response_body_must_be_single_well_formed_json_object(spark):
    suffixes = ['],"x":[{}', '],"items":[{"data":[1]}', " x", ",{}", "}"]
    invalid_bodies = ['{"data":[1]}' + suffix for suffix in suffixes]
    invalid_bodies += [
        '{"data":[1],2:3}',
        '{"data":[01]}',
        '{"data":[1.]}',
        '[{"data":[1]}]',
        '{"data":[1',
    ]
    assert [row.page for row in flatten(spark, ' {"data":[1]}\n', *invalid_bodies)] == [
        0
    ]


def test_schema_drift_ignores_non_object_elements(spark):
    body = '{"data": ["{\\"zz\\":1}", {"p":1,"o":{"k":1,"k":2}}, [{"y":1}]]}'
    drift = responses.detect_schema_drift(
        make_df(spark, [attempt(0, "page", body)], API_RESPONSES_SCHEMA)
    )
    actual = values(drift, "field", "json_type", "n_ticks", "n_absent")
    assert actual == [("o", "object", 1, 0), ("p", "number", 1, 0)]


def test_watchlist_category_must_be_json_object(spark):
    category = {"ListStockCode": ["AAA", None, 'B"1']}
    bodies = [{"category": [json.dumps(category)]}, {"category": [category, 5]}]
    rows = [
        {"account_id": n, "status": 200, "body": json.dumps(x)}
        for n, x in enumerate(bodies)
    ]
    parsed = symbol_lists.parse_watchlists(
        make_df(spark, rows, WATCHLIST_RESPONSES_SCHEMA)
    )
    assert values(parsed, "account_id", "codes") == [(1, category["ListStockCode"])]


def test_csv_line_uses_one_decimal_place_unless_two_are_needed(spark):
    rows = [
        tick(p=8000.05, cp=-50, a=None, ba=10**10, hl=True),
        tick(a='x,"y"', hl=None),
    ]
    lines = make_df(spark, rows, TICK_SCHEMA).select(
        csv_text.format_tick_line().alias("line")
    )
    assert values(lines, "line") == [
        '8000.0,100,0.0,0.0,"x,""y""",100.0,0.0,,0.0,09:30:00\n',
        "8000.05,100,-50.0,0.0,,10000000000.0,0.0,True,0.0,09:30:00\n",
    ]


def test_quoted_newline_does_not_end_csv_record(spark):
    assert (
        spark.range(1)
        .select(csv_text.count_records(F.lit('h\n1,"a\nb"\n2,c\n')))
        .first()[0]
        == 2
    )


def test_large_file_preserves_line_order_across_chunks(spark):
    lines = [f"1.0,{n + 1},,,,,,,,09:00:00" for n in range(9000)]
    files = make_df(
        spark,
        [{"file_path": PATH, "content": "\n\n".join([HEADER, *lines])}],
        SNAPSHOT_FILES_SCHEMA,
    )
    actual = values(archive.parse_snapshots(files), "row_pos", "v")
    assert actual == [(n, n + 1) for n in range(9000)]


def amounts(precision, low=None):
    limit = 10**precision - 1
    return st.integers(-limit if low is None else low, limit).map(
        lambda cents: Decimal(cents) / 100
    )


valid_ticks = st.fixed_dictionaries(
    {
        "p": amounts(10, low=1),
        "v": st.integers(1, 2**31 - 1),
        "a": st.sampled_from([None, "BU", "SD", "??"]),
        "hl": st.none() | st.booleans(),
        "t": st.times().map("{:%H:%M:%S}".format),
        **{column: st.none() | amounts(10) for column in ("cp", "rcp", "pcp")},
        **{column: st.none() | amounts(18) for column in ("ba", "sa")},
    }
)


@settings(max_examples=4, deadline=None, database=None)
@given(st.lists(valid_ticks, min_size=10, max_size=40))
def test_ticks_round_trip_through_csv_and_json(spark, ticks):
    lines = [
        row[0]
        for row in make_df(spark, ticks, TICK_SCHEMA)
        .select(csv_text.format_tick_line())
        .collect()
    ]
    files = make_df(
        spark,
        [{"file_path": PATH, "content": f"{HEADER}\n{''.join(lines)}"}],
        SNAPSHOT_FILES_SCHEMA,
    )
    parsed = conform.accepted(archive.parse_snapshots(files))
    expected = [
        (pos, *(record[column] for column in TICK_COLUMNS))
        for pos, record in enumerate(ticks)
    ]
    assert values(parsed, "row_pos", *TICK_COLUMNS) == expected

    quoted_body = json.dumps({"data": ticks}, default="{:f}".format)
    unquoted_body = re.sub(r'"(-?[0-9.]+)"', r"\1", quoted_body)
    for body in (quoted_body, unquoted_body):
        rows = flatten(spark, body)
        assert [
            (row.pos, *(row[column] for column in TICK_COLUMNS)) for row in rows
        ] == expected
