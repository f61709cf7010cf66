"""Explicit schemas and key columns. The library never uses schema inference."""

# The ten tick columns, in the order used by the trade service and the CSV files.
TICK_TYPES = {
    "p": "decimal(10,2)",  # price
    "v": "int",  # volume in shares
    "cp": "decimal(10,2)",  # price minus the day's reference price
    "rcp": "decimal(10,2)",  # cp as a fraction of the reference price, to one decimal
    "a": "string",  # aggressor side; null in auctions
    "ba": "decimal(18,2)",  # cumulative buy volume for the day
    "sa": "decimal(18,2)",  # cumulative sell volume for the day
    "hl": "boolean",  # large trade flag
    "pcp": "decimal(10,2)",  # price minus the previous trade's price
    "t": "string",  # local time of day, HH:mm:ss
}
TICK_COLUMNS = tuple(TICK_TYPES)
# The same columns, grouping those that vary least between adjacent rows to reduce shuffle size.
TICK_COLUMNS_STABLE_FIRST = ("a", "t", "hl", "rcp", "p", "cp", "pcp", "v", "ba", "sa")
NUMERIC_COLUMNS = ("p", "v", "cp", "rcp", "ba", "sa", "pcp")
TICK_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in TICK_TYPES.items())

# Aggressor side codes.
BUY = "BU"
SELL = "SD"

# Request stages: a probe fetches a symbol's trade count; a page request fetches the trades.
PROBE = "probe"
PAGE = "page"

# Outcomes of a request attempt.
OK, RETRY, GAVE_UP = "ok", "retry", "gave_up"

# Reported run states. Stopped means failure, so a successful run stays Running.
STARTING = "Starting"
RUNNING = "Running"
STOPPED = "Stopped"

SNAPSHOT_KEY = ("run_ts", "symbol")
SNAPSHOT_COLUMNS = (*SNAPSHOT_KEY, "row_pos", *TICK_COLUMNS)
REQUEST_KEY = (*SNAPSHOT_KEY, "stage", "page")
DAY_KEY = ("symbol", "trade_date")
# Key on all tick columns: trades have no ID and can share time, price, size and side.
TRADE_KEY = (*DAY_KEY, *TICK_COLUMNS)

REQUESTS_SCHEMA = "run_ts timestamp_ntz, symbol string, stage string, page int"
TICK_SNAPSHOTS_SCHEMA = (
    f"run_ts timestamp_ntz, symbol string, row_pos bigint, {TICK_SCHEMA}"
)
TRADES_SCHEMA = f"symbol string, trade_date date, {TICK_SCHEMA}"
API_RESPONSES_SCHEMA = (
    f"attempt_id bigint, {REQUESTS_SCHEMA}, started_at timestamp_ntz, finished_at timestamp_ntz, "
    "status int, error string, body string"
)
SNAPSHOT_FILES_SCHEMA = "file_path string, modified_at timestamp_ntz, content string"
WATCHLIST_RESPONSES_SCHEMA = "response_id bigint, run_ts timestamp_ntz, account_id bigint, status int, body string"
SYMBOL_LINES_SCHEMA = "run_ts timestamp_ntz, line_no bigint, line string"
TRADE_PRINTS_SCHEMA = (
    "trade_id bigint, symbol string, traded_at timestamp_ntz, p decimal(10,2), v int, a string, "
    "ref_price decimal(10,2)"
)
RUN_EVENTS_SCHEMA = "log_id bigint, run_ts timestamp_ntz, logged_at timestamp_ntz, state string, detail string"
TRADING_SESSIONS_SCHEMA = (
    "trade_date date, open_ts timestamp_ntz, close_ts timestamp_ntz"
)

# Schemas of the tables in a data directory.
TABLE_SCHEMAS = {
    "tick_snapshots": TICK_SNAPSHOTS_SCHEMA,
    "api_responses": API_RESPONSES_SCHEMA,
    "restart_responses": API_RESPONSES_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "watchlist_responses": WATCHLIST_RESPONSES_SCHEMA,
    "symbol_lines": SYMBOL_LINES_SCHEMA,
    "trade_prints": TRADE_PRINTS_SCHEMA,
    "run_events": RUN_EVENTS_SCHEMA,
    "trading_sessions": TRADING_SESSIONS_SCHEMA,
}
