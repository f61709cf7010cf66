"""Default collector settings, which callers can override."""

# Number of ticks per page returned by the trade service.
PAGE_SIZE = 100
# Maximum number of in-flight requests.
MAX_CONCURRENT_REQUESTS = 48
# Number of consecutive symbols per reporting batch.
BATCH_SIZE = 50
# Maximum number of symbols in a trial run, by symbol source.
TRIAL_WATCHLIST_LIMIT = 5
TRIAL_FILE_LIMIT = 10
# Time between polls.
POLL_INTERVAL = "30 seconds"
