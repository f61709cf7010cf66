"""A small data set, made up for the tests, in which ties, repeats and corrupted text are the rule.

Values come from short lists, so that rows collide in every way that an ordering or a key allows.
"""

from datetime import timedelta
from random import Random

from tests.support import HEADER, SESSIONS, at, page_body, tick, watchlist_body

# Before the calendar, at an open and a close, at night, on a holiday, in the hour that the
# session's time zone skips, and after the last session.
RUNS = [
    at(1, "12:00"),
    at(3, "08:59:59"),
    at(3, "09:00"),
    at(3, "11:00"),
    at(3, "15:00"),
    at(4, "00:50"),
    at(4, "14:59:59"),
    at(5, "10:00"),
    at(7, "10:00"),
    at(9, "02:30"),
    at(11, "10:00"),
    at(12, "16:00"),
    at(20, "10:00"),
]
SYMBOLS = ["HOT", "AAA", "B2", "007", "Z" * 20, "low", "A/B"]
EDGE_CASE_SYMBOLS = [
    None,
    "",
    " ",
    " AAA",
    "aaa",
    "Z" * 21,
    "AAA\n",
    "\N{NO-BREAK SPACE}",
    "../X",
]
TIMES = [
    "00:00:00",
    "09:14:59",
    "09:15:00",
    "09:15:00",
    "11:29:59",
    "12:00:00",
    "23:59:59",
]
MALFORMED_TIMES = [None, "", "9:15:00", "24:00:00", "09:60:00", "09:15:00\n", "09:15"]
EDGE_CASE_VALUES = [
    None,
    "",
    "N/A",
    "1,200",
    "1e3",
    " 5",
    "12.345",
    "-0.005",
    "300.0",
    "0",
    "TRUE",
]
EDGE_CASE_JSON_VALUES = [
    *EDGE_CASE_VALUES,
    2.675,
    100.5,
    -1,
    99999999.995,
    2147483648,
    180318200.0,
    True,
    [1],
    {"p": 1},
]
MALFORMED_BODIES = [
    None,
    "",
    "<html>down</html>",
    "{}",
    "null",
    '[{"total": 1, "data": []}]',
    '{"total": 1, "data": [{"p": 1',
    '{"total": 1, "data": []} and more',
    '{"total": 1, "data": []}}',
    "{'total': 1, 'data': []}",
    '{"total": "1", "data": {}}',
    '{"total": -1, "data": null}',
    '{"total": 1.5, "data": "none"}',
]


def tables(seed):
    """Rows for every table."""
    rng = Random(seed)
    pool = [_random_trade(rng) for _ in range(40)]
    return {
        "tick_snapshots": list(_ticks(rng, pool)),
        "api_responses": _with_duplicates(
            rng, list(_attempts(rng, pool)), "attempt_id"
        ),
        "snapshot_files": list(_generate_files(rng, pool)),
        "watchlist_responses": list(_generate_watchlists(rng)),
        "symbol_lines": list(_generate_symbol_lines(rng)),
        "trade_prints": _with_duplicates(rng, list(_generate_prints(rng)), "trade_id"),
        "run_events": _with_duplicates(rng, list(_generate_events(rng)), "log_id"),
        "trading_sessions": SESSIONS,
    }


def _with_duplicates(rng, rows, id_column):
    numbered = [
        {id_column: n, **row} for n, row in enumerate(rng.sample(rows, len(rows)))
    ]
    return numbered + rng.choices(numbered, k=len(rows) // 4) + numbered[:1] * 30


def _random_trade(rng):
    return tick(
        rng.choice(TIMES),
        p=rng.choice([7600, 8000, 8400, 8000.05, 99999999.99]),
        v=rng.choice([100, 100, 25000, 2147483647]),
        cp=rng.choice([None, -400, 0, 400, 8000]),
        rcp=rng.choice([None, -0.1, 0, 0.1]),
        a=rng.choice(["BU", "BU", "SD", "SD", None, "bu", 'a,"b']),
        ba=rng.choice([None, 0, 100, 200, 50_000_000_000]),
        sa=rng.choice([None, 0, 100, 200]),
        hl=rng.choice([None, False, True]),
        pcp=rng.choice([None, -400, 0, 400]),
    )


def _sample_trades(rng, pool, symbol):
    return (
        rng.choices(pool, k=30)
        if symbol == "HOT"
        else rng.choices(pool[:3], k=rng.randrange(3))
    )


def _ticks(rng, pool):
    for run_ts in RUNS[:-1]:
        for symbol in SYMBOLS:
            row_pos = rng.choice([0, 0, 5])
            for trade in _sample_trades(rng, pool, symbol):
                faults = [
                    {"p": None},
                    {"p": 0},
                    {"v": -100},
                    {"t": rng.choice(MALFORMED_TIMES)},
                ]
                fault = rng.choice(faults) if rng.random() < 0.15 else {}
                yield {
                    "run_ts": run_ts,
                    "symbol": symbol,
                    "row_pos": row_pos,
                    **trade,
                    **fault,
                }
                row_pos += rng.choice([1, 1, 3])


def _random_json_element(rng, trade):
    name = rng.choice(list(trade))
    odd = [
        {
            **trade,
            name: rng.choice(
                EDGE_CASE_VALUES if name in ("a", "t") else EDGE_CASE_JSON_VALUES
            ),
        },
        {key: value for key, value in reversed(trade.items()) if key != name},
        {**trade, "note": rng.choice(EDGE_CASE_JSON_VALUES), "P": 1},
        rng.choice([None, 5, "text", [trade], {}]),
    ]
    return rng.choices([trade, *odd], [12, 6, 1, 1, 1])[0]


def _attempts(rng, pool):
    for run_ts in RUNS[1::2] + RUNS[-1:]:
        for symbol in rng.sample(SYMBOLS, 6):
            for stage, page in [("probe", 0), ("page", 0), ("page", 1), ("page", 2)]:
                for _ in range(rng.choice([0, 1, 2, 2, 5])):
                    data = [
                        _random_json_element(rng, trade)
                        for trade in _sample_trades(rng, pool, symbol)
                    ]
                    sound = page_body(data, rng.choice([0, 1, 99, 100, 200, 301]))
                    started = run_ts + timedelta(
                        microseconds=500_000 * rng.randrange(70)
                    )
                    started += timedelta(microseconds=rng.choice([0, 0, 1]))
                    yield {
                        "run_ts": run_ts,
                        "symbol": symbol,
                        "stage": stage,
                        "page": page,
                        "started_at": started,
                        "finished_at": started
                        + timedelta(seconds=rng.choice([-1, 0, 0.5, 3])),
                        "status": rng.choices([200, 503, None], [8, 1, 1])[0],
                        "error": rng.choices([None, "timeout", ""], [8, 1, 1])[0],
                        "body": (
                            sound
                            if rng.random() < 0.7
                            else rng.choice(MALFORMED_BODIES)
                        ),
                    }


def _random_csv_content(rng, trades):
    lines = []
    for trade in trades:
        fields = ["" if value is None else str(value) for value in trade.values()]
        if rng.random() < 0.3:
            fields[rng.randrange(10)] = rng.choice(EDGE_CASE_VALUES[1:])
        lines += [
            ",".join(fields),
            *rng.choices([[], [""], [HEADER], ["1,2"]], [12, 1, 1, 1])[0],
        ]
    header = rng.choices(
        [HEADER, f"\N{BYTE ORDER MARK}{HEADER}", f"{HEADER},x", ""], [8, 1, 1, 1]
    )[0]
    ending = rng.choice(["\n", "\r\n"])
    return ending.join([header, *lines]) + rng.choice([ending, ""])


def _generate_files(rng, pool):
    stamps = [f"_{run_ts:%Y_%m_%d_%H_%M_%S}" for run_ts in RUNS[::3]]
    stamps += [f"={run_ts:%Y-%m-%d_%H-%M-%S}" for run_ts in RUNS[:4]]
    stamps += ["=2025-02-30_10-00-00", "_2025_03_03_24_00_00", "_2025-03-03_10-00-00"]
    names = [f"data_{symbol}.csv" for symbol in SYMBOLS] + [
        "_done",
        ".hidden",
        "data_A (1).csv.gz",
    ]
    for stamp in stamps:
        for name in names:
            contents = [
                _random_csv_content(rng, _sample_trades(rng, pool, name[5:8]))
                for _ in range(2)
            ]
            for folder in rng.sample(["disk", "bucket", "history", "disk/_old/a b"], 2):
                path = f"{folder}/etl_ingest_time{stamp}/{name}"
                yield {
                    "file_path": path,
                    "modified_at": at(20),
                    "content": rng.choice(contents),
                }


def _random_symbols(rng):
    filler = [f"S{n}" for n in range(rng.choice([0, 0, 60]))]
    return filler + rng.choices(SYMBOLS * 2 + EDGE_CASE_SYMBOLS, k=rng.randrange(9))


def _generate_watchlists(rng):
    odd = [
        '{"category": []}',
        '{"category": [null, {"ListStockCode": ["AAA"]}]}',
        '{"category": [{"ListStockCode": null}]}',
        '{"category": [{"ListStockCode": ["B2"]}, 5]}',
        '{"category": [{"ListStockCode": ["B2"]}',
        *MALFORMED_BODIES[:4],
    ]
    ids = iter(rng.sample(range(1000), 1000))
    for run_ts in RUNS:
        for account in rng.sample(range(4), 3):
            signed_in = run_ts != RUNS[2] and rng.random() < 0.9
            yield {
                "response_id": next(ids),
                "run_ts": run_ts,
                "account_id": account,
                "status": 200 if signed_in else rng.choice([401, None]),
                "body": (
                    watchlist_body(_random_symbols(rng))
                    if rng.random() < 0.75
                    else rng.choice(odd)
                ),
            }


def _generate_symbol_lines(rng):
    pads = ["", "", " ", "\t", "\r", "\N{IDEOGRAPHIC SPACE}", "\N{BYTE ORDER MARK}"]
    for run_ts in RUNS[3:10]:
        for line_no, code in enumerate(_random_symbols(rng) + ["HOT"]):
            line = rng.choice(pads) + (code or "") + rng.choice(pads)
            yield {"run_ts": run_ts, "line_no": 3 * line_no - 5, "line": line}


def _generate_prints(rng):
    for _ in range(300):
        start = rng.choice([at(8, "23:50"), at(9, "01:55")])
        offset = timedelta(
            seconds=150 * rng.randrange(8), microseconds=rng.choice([-1, 0, 0, 1])
        )
        yield {
            "symbol": rng.choices(SYMBOLS[:3], [20, 2, 1])[0],
            "traded_at": start + offset,
            "p": rng.choice([None, 0, 7600, 8000, 8400, 8000.05, 99999999.99]),
            "v": rng.choice([None, 0, 100, 24999, 25000, 2147483647]),
            "a": rng.choice(["BU", "SD", "", None, "bu"]),
            "ref_price": rng.choice([None, 0, 0.01, 8000, 8000, -8000]),
        }


def _generate_events(rng):
    for run_ts in RUNS[:9]:
        for _ in range(rng.choice([1, 8])):
            yield {
                "run_ts": run_ts,
                "logged_at": run_ts + timedelta(seconds=rng.randrange(3)),
                "state": rng.choice(
                    [None, None, "Starting", "Running", "Stopped", "stopped"]
                ),
                "detail": rng.choice([None, "disk full", "sign-in lapsed"]),
            }
