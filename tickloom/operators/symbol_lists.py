"""Build each run's ordered symbol list from watchlist responses and symbol files.

A run's *entries* are its watchlist codes followed by its stripped file lines. Its *symbol list*
contains the safe entries, deduplicated by first occurrence, and is split into *batches*.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.defaults import BATCH_SIZE, TRIAL_FILE_LIMIT, TRIAL_WATCHLIST_LIMIT
from tickloom.functions import names
from tickloom.functions.bodies import watchlist_codes
from tickloom.functions.numbers import div, ceil_div, or_zero, sum_where
from tickloom.functions.symbols import is_blank, is_safe_symbol, strip
from tickloom.functions.times import epoch_seconds
from tickloom.operators.skew import SkewedGroups, adaptive_join
from tickloom.operators.tuning import evaluate_once
from tickloom.schemas import SNAPSHOT_KEY, TICK_COLUMNS

# Used to estimate a run's size without parsing its responses.
_TYPICAL_WATCHLIST_CODES = 20


def parse_watchlists(watchlists: DataFrame) -> DataFrame:
    """Parse responses into a possibly empty ``codes`` array, dropping those with no watchlist."""
    ok_responses = watchlists.filter(F.col("status") == 200)
    parsed = evaluate_once(ok_responses, codes=watchlist_codes())
    return parsed.filter(F.isnotnull("codes")).drop("status", "body")


def get_watchlist_failures(watchlists: DataFrame) -> DataFrame:
    """Return one row per run with a ``failure`` reason, null if any watchlist could be read."""
    status = F.col("status")
    has_watchlist = F.when(status == 200, watchlist_codes()).isNotNull()
    failure_reason = (
        F.when(F.bool_or("stated"), None)
        .when(F.bool_or(status.isin(401, 403)), "the sign-in has lapsed")
        .otherwise("no watchlist could be read")
    )
    flagged = watchlists.select("run_ts", status, has_watchlist.alias("stated"))
    return flagged.groupBy("run_ts").agg(failure_reason.alias("failure"))


def symbols_from_watchlist(watchlists: DataFrame) -> DataFrame:
    """Return each run's raw watchlist codes, numbered by response and array position."""
    run_groups = SkewedGroups.measure(
        watchlists, ["run_ts"], F.lit(_TYPICAL_WATCHLIST_CODES)
    )
    with_running_count = run_groups.scan(
        parse_watchlists(watchlists),
        order_by=["response_id"],
        slice_by=run_groups.blocks(F.col("response_id"), _TYPICAL_WATCHLIST_CODES),
        sums={"codes_so_far": F.size("codes")},
    )
    codes = with_running_count.select(
        "run_ts",
        "account_id",
        (F.col("codes_so_far") - F.size("codes")).alias("start"),
        F.posexplode("codes").alias("index", "symbol"),
    )
    pos = F.col("start") + F.col("index")
    return codes.select("run_ts", pos.alias("pos"), "account_id", "symbol")


def symbols_from_text(lines: DataFrame) -> DataFrame:
    """Strip and number the lines of each run's symbol file, keeping blanks and duplicates."""
    run_groups = SkewedGroups.measure(lines, ["run_ts"])
    numbered = run_groups.scan(
        lines,
        order_by=["line_no"],
        slice_by=run_groups.blocks(F.col("line_no")),
        number="pos",
    )
    return numbered.select("run_ts", "pos", strip(F.col("line")).alias("symbol"))


def _origin_struct(from_file: bool, record_col: str, index: Column) -> Column:
    fields = (F.lit(from_file).alias("from_file"), F.col(record_col).alias("record"))
    return F.struct(*fields, index.alias("index")).alias("origin")


def extract_watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Extract ``(run_ts, symbol, origin)`` entries from watchlists; ``origin`` is the sort key."""
    codes = parse_watchlists(watchlists).select(
        "run_ts", "response_id", F.posexplode("codes").alias("index", "symbol")
    )
    return codes.select(
        *SNAPSHOT_KEY, _origin_struct(False, "response_id", F.col("index"))
    )


def extract_file_entries(lines: DataFrame) -> DataFrame:
    """Extract ``(run_ts, symbol, origin)`` entries from symbol files."""
    symbol = strip(F.col("line")).alias("symbol")
    return lines.select("run_ts", symbol, _origin_struct(True, "line_no", F.lit(0)))


def entries(watchlists: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the union of watchlist and symbol file entries."""
    return extract_watchlist_entries(watchlists).unionByName(
        extract_file_entries(lines)
    )


def get_listed_symbols(run_entries: DataFrame) -> DataFrame:
    """Return the distinct safe ``(run_ts, symbol)`` pairs without computing list positions."""
    return (
        run_entries.filter(is_safe_symbol(F.col("symbol")))
        .select(*SNAPSHOT_KEY)
        .distinct()
    )


def _deduplicate_entries(run_entries: DataFrame) -> DataFrame:
    safe_entries = run_entries.filter(is_safe_symbol(F.col("symbol")))
    # Spark uses a sort-based aggregate here, which is faster with the higher-cardinality key first.
    return safe_entries.groupBy("symbol", "run_ts").agg(F.min("origin").alias("origin"))


def assign_batches(
    watchlists: DataFrame, lines: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return each run's symbol list with a contiguous, zero-based ``list_pos`` and ``batch_id``."""
    weights = watchlists.select(
        "run_ts", F.lit(_TYPICAL_WATCHLIST_CODES).alias("entries")
    ).union(lines.select("run_ts", F.lit(1)))
    run_groups = SkewedGroups.measure(weights, ["run_ts"], F.col("entries"))
    record_block = run_groups.blocks(F.col("origin.record"), _TYPICAL_WATCHLIST_CODES)
    numbered = run_groups.scan(
        _deduplicate_entries(entries(watchlists, lines)),
        order_by=["origin"],
        slice_by=F.struct("origin.from_file", record_block.alias("records")),
        number="list_pos",
    )
    batch_id = div(F.col("list_pos"), batch_size)
    return numbered.select(*SNAPSHOT_KEY, "list_pos", batch_id.alias("batch_id"))


def take_first_symbols(run_entries: DataFrame, n: int) -> DataFrame:
    """Return each run's first ``n`` symbols. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy("run_ts").orderBy("origin"))
    top_n = (
        _deduplicate_entries(run_entries)
        .withColumn("place", rank)
        .filter(F.col("place") <= n)
    )
    return top_n.select(
        *SNAPSHOT_KEY, (F.col("place") - 1).cast("bigint").alias("list_pos")
    )


def select_trial_symbols(
    watchlists: DataFrame,
    lines: DataFrame,
    watchlist_limit: int = TRIAL_WATCHLIST_LIMIT,
    file_limit: int = TRIAL_FILE_LIMIT,
) -> DataFrame:
    """Return the first symbols of each run's list for a trial crawl.

    Runs that read a symbol file use ``file_limit``; all others use ``watchlist_limit``.
    """
    quotas = lines.select("run_ts").distinct().withColumn("quota", F.lit(file_limit))
    return (
        take_first_symbols(entries(watchlists, lines), max(watchlist_limit, file_limit))
        .join(quotas, "run_ts", "left")
        .filter(F.col("list_pos") < F.coalesce("quota", F.lit(watchlist_limit)))
        .drop("quota")
    )


def compute_universe_size(
    watchlists: DataFrame, lines: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Count each run's symbols, batches, and entries dropped as blank, unsafe or duplicate."""
    symbol, copies = F.col("symbol"), F.col("copies")
    # Add a zero-count entry per response so runs whose responses all failed are still reported.
    placeholders = watchlists.select("run_ts", F.lit(""), F.lit(0))
    counts = (
        entries(watchlists, lines)
        .select(*SNAPSHOT_KEY, F.lit(1).alias("copies"))
        .union(placeholders)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.sum(copies).alias("copies"))
        .groupBy("run_ts")
        .agg(
            F.sum(copies).alias("n_entries"),
            sum_where(is_blank(symbol), copies).alias("n_blank"),
            sum_where(is_safe_symbol(symbol), copies).alias("n_safe"),
            F.count_if(is_safe_symbol(symbol)).alias("n_symbols"),
        )
    )
    return counts.select(
        "run_ts",
        "n_entries",
        "n_blank",
        (F.col("n_entries") - F.col("n_blank") - F.col("n_safe")).alias("n_unsafe"),
        (F.col("n_safe") - F.col("n_symbols")).alias("n_repeats"),
        "n_symbols",
        ceil_div(F.col("n_symbols"), batch_size).alias("n_batches"),
    )


def filter_by_runs(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose ``run_ts`` occurs in ``runs``."""
    return adaptive_join(df, runs.select("run_ts").distinct(), ["run_ts"], "left_semi")


def count_snapshot_rows(ticks: DataFrame) -> DataFrame:
    """Return the row count of each stored snapshot as ``n_rows``."""
    return ticks.groupBy(*SNAPSHOT_KEY).agg(F.count("*").alias("n_rows"))


def attach_symbols(ticks: DataFrame, batches: DataFrame) -> DataFrame:
    """Add ``list_pos`` and ``batch_id`` to stored ticks, dropping ticks of unlisted symbols."""
    joined = SkewedGroups.measure(ticks, SNAPSHOT_KEY).join(
        ticks, batches, salt_by=["row_pos"]
    )
    return joined.select(
        *SNAPSHOT_KEY, "row_pos", "list_pos", "batch_id", *TICK_COLUMNS
    )


def with_sink_names(snapshots: DataFrame) -> DataFrame:
    """Add the database name, table name and object key under which each snapshot is stored."""
    run_ts, symbol = F.col("run_ts"), F.col("symbol")
    return snapshots.withColumns(
        {
            "run_label": names.run_label(run_ts),
            "table_name": names.table_name(symbol),
            "object_key": names.object_key(run_ts, symbol),
        }
    )


def crawled_symbols(batches: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each run's listed symbols that have stored rows, with their sink names."""
    crawled = batches.join(count_snapshot_rows(ticks), list(SNAPSHOT_KEY), "left_semi")
    return with_sink_names(crawled.select(*SNAPSHOT_KEY, "list_pos"))


def empty_symbols(batches: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each stored run's listed symbols that have no rows, and when each last had rows."""
    # No skew in this window: each symbol has one row per run, regardless of its tick count.
    window = Window.partitionBy("symbol").orderBy("run_ts")
    stored_run_ts = F.when(F.isnotnull("n_rows"), F.col("run_ts"))
    return (
        filter_by_runs(batches, ticks)
        .join(count_snapshot_rows(ticks), list(SNAPSHOT_KEY), "full")
        .withColumn("last_stored", F.max(stored_run_ts).over(window))
        .filter(F.isnull("n_rows"))
        .select(*SNAPSHOT_KEY, "list_pos", "last_stored")
    )


def symbols_done_per_batch(batches: DataFrame, ticks: DataFrame) -> DataFrame:
    """Count the listed symbols, stored symbols and stored rows per batch of each stored run."""
    return (
        filter_by_runs(batches, ticks)
        .join(count_snapshot_rows(ticks), list(SNAPSHOT_KEY), "left")
        .groupBy("run_ts", "batch_id")
        .agg(
            F.count("*").alias("n_symbols"),
            F.count("n_rows").alias("n_done"),
            F.sum(or_zero("n_rows")).alias("n_rows"),
        )
    )


def watchlist_history(watchlists: DataFrame) -> DataFrame:
    """Return the periods during which each account watched each symbol; ``valid_to`` is exclusive.

    Each poll is diffed against the previous one as a whole array, and only the changes are exploded
    into rows. Polling an unchanged watchlist more often therefore adds almost no work.
    """
    groups = SkewedGroups.measure(
        watchlists, ["account_id"], F.lit(_TYPICAL_WATCHLIST_CODES)
    )
    polls = groups.scan(
        parse_watchlists(watchlists).withColumn(
            "codes", F.filter("codes", is_safe_symbol)
        ),
        order_by=["run_ts", "response_id"],
        slice_by=div(epoch_seconds(F.col("run_ts")), 3600),
        number="reading",
        previous={"before": F.col("codes")},
    )
    prev_codes = F.coalesce("before", F.array().cast("array<string>"))

    def tag_changes(symbols: Column, added: bool) -> Column:
        flag = F.lit(added).alias("added")
        return F.transform(
            symbols, lambda symbol: F.struct(symbol.alias("symbol"), flag)
        )

    changes = F.concat(
        tag_changes(F.array_except("codes", prev_codes), True),
        tag_changes(F.array_except(prev_codes, "codes"), False),
    )
    next_change = F.lead(F.struct("run_ts", "reading")).over(
        Window.partitionBy("account_id", "symbol").orderBy("reading")
    )
    periods = (
        groups.with_totals(polls, salt_by=["response_id"], all_readings=F.count("*"))
        .select("account_id", "run_ts", "reading", "all_readings", F.inline(changes))
        .withColumn("end", next_change)
        .filter("added")
    )
    return periods.select(
        "account_id",
        "symbol",
        F.col("run_ts").alias("valid_from"),
        F.col("end.run_ts").alias("valid_to"),
        (F.coalesce("end.reading", "all_readings") - F.col("reading")).alias(
            "n_readings"
        ),
    )
