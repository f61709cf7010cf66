"""Test data builders and assertion helpers."""

import json
import re
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from urllib.parse import parse_qs, urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickloom import schemas
from tickloom.plans.sql import build_duckdb_sql, prepend_ctes

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(18,2)": pa.decimal128(18, 2),
}
HEADER = "p,v,cp,rcp,a,ba,sa,hl,pcp,t"


def at(day, time_of_day="00:00"):
    """Return a naive datetime on the given day of March 2025."""
    return datetime.combine(date(2025, 3, day), time.fromisoformat(time_of_day))


# The 5th is a holiday, and the 8th and 9th are a weekend.
SESSIONS = [
    {
        "trade_date": date(2025, 3, day),
        "open_ts": at(day, "09:00"),
        "close_ts": at(day, "15:00"),
    }
    for day in (3, 4, 6, 7, 10, 11, 12)
]
RUN_TS = at(3, "10:00")


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts. Missing keys are null; decimal columns accept any number."""
    fields = [field.split(" ") for field in re.split(r", ", schema)]

    def build_column(name, dtype):
        values = [row.get(name) for row in rows]
        if dtype.startswith("decimal"):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, ARROW_TYPES[dtype])

    return pa.table({name: build_column(name, dtype) for name, dtype in fields})


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def tick(t="09:30:00", **overrides):
    defaults = {"p": 8000, "v": 100, "cp": 0, "rcp": 0, "a": "BU", "ba": 100, "sa": 0}
    return {**defaults, "hl": False, "pcp": 0, "t": t, **overrides}


def make_buy_trades(count):
    """Build a complete day of ``count`` buy trades, one per second from 09:00, oldest first."""
    timestamps = (at(3, "09:00") + timedelta(seconds=n) for n in range(count))
    return [tick(f"{ts:%H:%M:%S}", ba=100 * (n + 1)) for n, ts in enumerate(timestamps)]


def snapshot(run_ts, symbol, trades):
    """Build snapshot rows in storage order (newest first) from trades given oldest first."""
    rows = enumerate(reversed(trades))
    return [
        {"run_ts": run_ts, "symbol": symbol, "row_pos": pos, **trade}
        for pos, trade in rows
    ]


def page_body(data, total=None):
    return json.dumps({"total": len(data) if total is None else total, "data": data})


def attempt(attempt_id, stage, body, **overrides):
    started_at = RUN_TS + timedelta(seconds=attempt_id)
    request = {"run_ts": RUN_TS, "symbol": "AAA", "stage": stage, "page": 0}
    timing = {
        "started_at": started_at,
        "finished_at": started_at + timedelta(milliseconds=50),
    }
    return {
        "attempt_id": attempt_id,
        **request,
        **timing,
        "status": 200,
        "body": body,
        **overrides,
    }


def watchlist_body(symbols):
    return json.dumps(
        {"category": [{"ListStockCode": symbols}, {"ListStockCode": ["LATER"]}]}
    )


def exchange(url, headers):
    """Fake the exchange API: symbol ``N<count>`` has ``count`` trades; other symbols return 503."""
    parsed_url = urlsplit(url)
    symbol = parsed_url.path.rsplit("/", 1)[-1]
    if symbol == "watchlist":
        authenticated = "Authorization" in headers
        return (
            (200, watchlist_body(["N3", "N120", "N0", "N3"]))
            if authenticated
            else (401, "{}")
        )
    if not re.fullmatch(r"N\d+", symbol):
        return 503, "unavailable"
    params = {
        name: int(values[0]) for name, values in parse_qs(parsed_url.query).items()
    }
    trades_desc = make_buy_trades(int(symbol[1:]))[::-1]
    start = params["page"] * params["size"]
    return 200, page_body(trades_desc[start : start + params["size"]], len(trades_desc))


def partly_down(url, headers):
    """Wrap :func:`exchange`, returning 503 for symbol ``N2`` and for any symbol's second page."""
    return (503, "") if "N2?" in url or "page=1" in url else exchange(url, headers)


def values(df, *columns):
    """Collect a DataFrame as sorted tuples, or as sorted scalars if one column is requested."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = sorted(
        (tuple(row.values()) for row in table.to_pylist()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def run_duckdb(data_dir, sql):
    """Run DuckDB SQL on the tables in ``data_dir``. A ``-- uses:`` line may list shared CTEs."""
    with duckdb.connect() as connection:
        for name in schemas.TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(prepend_ctes(sql))
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, query, data_dir):
    columns, expected = run_duckdb(data_dir, build_duckdb_sql(query))
    assert df.columns == columns
    actual = values(df)
    assert len(actual) == len(expected) > 0
    for row, expected_row in zip(
        actual, sorted(expected, key=_nulls_first_key), strict=True
    ):
        assert row == tuple(
            pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
            for x in expected_row
        )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_stats(folder):
    """Return the inode and mtime of every file under ``folder``, for detecting rewrites."""
    paths = [path for path in folder.rglob("*") if path.is_file()]
    assert paths
    return {path.name: (path.stat().st_ino, path.stat().st_mtime_ns) for path in paths}
