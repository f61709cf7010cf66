"""Build the trade tape: one row per distinct trade captured by any run.

Every run refetches the day so far and may miss trades or backfill gaps. Snapshots are therefore
unioned and deduplicated, never summed or replaced by the latest. Functions here take *dated*
ticks, as returned by :func:`dated_ticks`, or the distinct *trades* among them. Some also accept the
:class:`SkewedGroups` of their input, for callers that can measure them on a cheaper DataFrame.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.ticks import is_valid_tick, tape_order
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.skew import SkewedGroups
from tickloom.operators.snapshots import RUNNING_TOTALS, unexplained_volume
from tickloom.operators.tuning import evaluate_once, estimate_num_partitions
from tickloom.schemas import BUY, DAY_KEY, SELL, SNAPSHOT_KEY, TICK_COLUMNS, TRADE_KEY


def dated_ticks(ticks: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return valid ticks from runs that map to a trading day, adding that day as ``trade_date``."""
    run_ts = F.col("run_ts")
    valid_ticks = ticks.filter(calendar.is_dated(run_ts) & is_valid_tick())
    return valid_ticks.withColumn("trade_date", calendar.trade_date(run_ts))


def deduplicate_trades(dated: DataFrame) -> DataFrame:
    """Return one row per distinct trade key."""
    return dated.select(*TRADE_KEY).distinct()


def merge_snapshots(dated: DataFrame) -> DataFrame:
    """Return each trade with the first and last run containing it and its source row count."""
    return dated.groupBy(*TRADE_KEY).agg(
        F.min("run_ts").alias("first_seen"),
        F.max("run_ts").alias("last_seen"),
        F.count("*").alias("n_rows"),
    )


def summarize_trade_occurrences(dated: DataFrame) -> DataFrame:
    """Return each trade with the first and last run containing it and its distinct run count."""
    return (
        dated.select(*TRADE_KEY, "run_ts")
        .distinct()
        .groupBy(*TRADE_KEY)
        .agg(
            F.min("run_ts").alias("first_seen"),
            F.max("run_ts").alias("last_seen"),
            F.count("*").alias("n_runs"),
        )
    )


def collect_trade_runs(dated: DataFrame) -> DataFrame:
    """Collect each trade's runs into a sorted ``runs`` array, bounded by one day's run count."""
    return dated.groupBy(*TRADE_KEY).agg(
        F.sort_array(F.collect_set("run_ts")).alias("runs")
    )


def sequence_trades(
    trades: DataFrame, day_groups: SkewedGroups | None = None, **lag_cols: Column
) -> DataFrame:
    """Add ``seq``, a 1-based sequence number per symbol and day, oldest trade first.

    :param lag_cols: named expressions to add with their value from the previous trade.
    """
    return (day_groups or SkewedGroups.measure(trades, DAY_KEY)).scan(
        trades,
        order_by=tape_order(),
        slice_by=F.col("t"),
        number="seq",
        first_number=1,
        previous=lag_cols,
    )


def infer_missing_trades(
    trades: DataFrame, day_groups: SkewedGroups | None = None
) -> DataFrame:
    """Infer the side, volume, time range and last price of trades that no run captured."""
    prev_trade = F.col("before")
    volume_gaps = (
        F.struct(
            F.lit(side).alias("side"),
            unexplained_volume(side, prev_trade).alias("volume"),
        )
        for side in RUNNING_TOTALS
    )
    candidates = sequence_trades(
        trades, day_groups, before=F.struct("t", "ba", "sa")
    ).select(
        *DAY_KEY,
        F.col("seq").alias("before_seq"),
        F.inline(F.array(*volume_gaps)),
        prev_trade["t"].alias("from_t"),
        F.col("t").alias("to_t"),
        (F.col("p") - F.col("pcp")).cast("decimal(12,2)").alias("last_price"),
    )
    return candidates.filter(F.col("volume") > 0)


def diff_snapshots(
    dated: DataFrame, snapshot_groups: SkewedGroups | None = None
) -> DataFrame:
    """Count the copies of each tick kept, added or lost since the day's previous snapshot."""
    window = Window.partitionBy(*DAY_KEY).orderBy("run_ts")
    run_ts = F.col("run_ts")
    n_old = F.col("before")
    n_new = F.col("now")
    adjacent_runs = (
        dated.select(*DAY_KEY, "run_ts")
        .distinct()
        .select(
            *SNAPSHOT_KEY,
            F.lag(run_ts).over(window).alias("earlier"),
            F.lead(run_ts).over(window).alias("later"),
        )
    )

    def pair_runs(old_run_ts: Column, new_run_ts: Column, is_new: bool) -> Column:
        run_fields = (old_run_ts.alias("prev_run_ts"), new_run_ts.alias("run_ts"))
        return F.struct(*run_fields, F.lit(is_new).alias("is_new"))

    # A row takes part in two comparisons: as the new side of one and the old side of the next.
    run_pairs = F.array(
        pair_runs(F.col("earlier"), run_ts, True),
        pair_runs(run_ts, F.col("later"), False),
    )
    counts = (
        (snapshot_groups or SkewedGroups.measure(dated, SNAPSHOT_KEY))
        .join(dated, adjacent_runs, salt_by=["row_pos"])
        .select(*TRADE_KEY, F.inline(run_pairs))
        .filter(F.isnotnull("prev_run_ts") & run_ts.isNotNull())
        .groupBy(*TRADE_KEY, "prev_run_ts", "run_ts")
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("now"),
        )
    )
    changes = {
        "kept": F.least(n_old, n_new),
        "added": n_new - n_old,
        "lost": n_old - n_new,
    }
    change_structs = (
        F.struct(F.lit(name).alias("change"), copies.alias("copies"))
        for name, copies in changes.items()
    )
    return (
        counts.select("*", F.inline(F.array(*change_structs)))
        .filter(F.col("copies") > 0)
        .select(
            *SNAPSHOT_KEY,
            *TICK_COLUMNS,
            "change",
            "trade_date",
            "prev_run_ts",
            "copies",
        )
    )


def volume_balance_aggregates() -> list[Column]:
    """Return the aggregates over distinct trades that :func:`missing_volumes` compares."""
    return [
        F.count("*").alias("n_trades"),
        F.max("ba").alias("ba"),
        F.max("sa").alias("sa"),
        F.sum(prices.side_volume(BUY)).alias("bought"),
        F.sum(prices.side_volume(SELL)).alias("sold"),
    ]


def missing_volumes() -> list[Column]:
    """Return each side's maximum running total minus its collected volume."""
    return [
        prices.missing_volume(F.col("ba"), F.col("bought")).alias("missing_buy"),
        prices.missing_volume(F.col("sa"), F.col("sold")).alias("missing_sell"),
    ]


def tape_completeness(dated: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Report missing volume and trades absent from the latest snapshot, per symbol and day."""
    by_last_run = (
        merge_snapshots(dated)
        .groupBy(*DAY_KEY, F.col("last_seen").alias("run_ts"))
        .agg(*volume_balance_aggregates())
    )
    snapshots = dated.select(*DAY_KEY, "run_ts").distinct()
    n_trades = F.col("n_trades")
    daily_totals = (
        by_last_run.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(n_trades.isNull()).alias("n_snapshots"),
            F.max("run_ts").alias("latest_run"),
            F.max_by(n_trades, F.when(n_trades > 0, F.col("run_ts"))).alias(
                "n_in_latest"
            ),
            *(F.sum(name).alias(name) for name in ("n_trades", "bought", "sold")),
            *(F.max(name).alias(name) for name in ("ba", "sa")),
        )
    )
    return daily_totals.select(
        *DAY_KEY,
        "n_snapshots",
        n_trades,
        (n_trades - F.col("n_in_latest")).alias("n_lost_by_latest"),
        *missing_volumes(),
        calendar.is_after_close(F.col("latest_run")).alias("seen_after_close"),
    )


def tape_growth_by_run(dated: DataFrame) -> DataFrame:
    """Count the trades each run added to the day's tape and the trades unique to that run."""
    # Repartition first: map-side aggregation would hold nearly a whole input split in memory.
    by_trade = dated.select(*TRADE_KEY, "run_ts").repartition(
        estimate_num_partitions(dated), *TRADE_KEY
    )
    run_totals = (
        by_trade.groupBy(*TRADE_KEY, "run_ts")
        .count()
        .groupBy("run_ts", "trade_date")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_trades"))
    )
    n_unique_to_run = F.count_if(F.col("first_seen") == F.col("last_seen"))
    new_trade_counts = (
        merge_snapshots(by_trade)
        .groupBy(F.col("first_seen").alias("run_ts"))
        .agg(F.count("*").alias("n_new"), n_unique_to_run.alias("n_only_here"))
    )
    window = Window.partitionBy("trade_date").orderBy("run_ts")
    run_stats = run_totals.join(new_trade_counts, "run_ts", "left").fillna(0)
    return run_stats.withColumn("n_known", F.sum("n_new").over(window))


def find_late_trades(
    dated: DataFrame, day_groups: SkewedGroups | None = None
) -> DataFrame:
    """Return late-arriving trades, first seen after an earlier run had captured a newer trade.

    An incremental load using an event-time high-water mark would miss exactly these trades.
    """
    second = times.second_of_day(F.col("t"))
    # The array holds one high-water mark per run of the day.
    watermarks = (
        dated.groupBy(*DAY_KEY, "run_ts")
        .agg(F.max(second).alias("reached"))
        .groupBy(*DAY_KEY)
        .agg(F.collect_list(F.struct("reached", "run_ts")).alias("marks"))
    )
    trades = merge_snapshots(dated).withColumn("second", second)
    watermarks_ahead = F.filter(
        "marks",
        lambda mark: (mark["run_ts"] < F.col("first_seen"))
        & (mark["reached"] > F.col("second")),
    )
    joined = (day_groups or SkewedGroups.measure(dated, DAY_KEY)).join(
        trades, watermarks, salt_by=TICK_COLUMNS
    )
    return (
        evaluate_once(joined, passed=watermarks_ahead["reached"])
        .filter(F.size("passed") > 0)
        .select(
            *TRADE_KEY,
            "first_seen",
            F.size("passed").cast("bigint").alias("n_passed"),
            (F.array_max("passed") - F.col("second")).cast("bigint").alias("behind_s"),
        )
    )


def session_coverage_gaps(ticks: DataFrame, calendar: TradingCalendar) -> DataFrame:
    """Return ranges of consecutive sessions for which a symbol has no post-close snapshot."""
    run_ts = F.col("run_ts")
    session = F.col("session")
    covered = F.col("covered")
    # One row per symbol and session that has data; empty sessions are never materialized.
    coverage = (
        ticks.filter(calendar.is_dated(run_ts))
        .groupBy("symbol", calendar.session_at(run_ts).alias("session"))
        .agg(calendar.is_after_close(F.max(run_ts)).alias("covered"))
    )
    symbol_window = Window.partitionBy("symbol").orderBy(session)
    preceding_window = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    # A gap starts after one covered session and ends before the next.
    gaps = (
        coverage.withColumn(
            "last_covered", F.max(F.when(covered, session)).over(preceding_window)
        )
        .groupBy("symbol", "last_covered")
        .agg(
            F.coalesce(F.col("last_covered") + 1, F.min(session)).alias("first"),
            F.max(session - covered.cast("int")).alias("last"),
            F.count_if(~covered).alias("n_intraday"),
        )
    )
    first_session = F.col("first")
    last_session = F.col("last")
    return gaps.filter(first_session <= last_session).select(
        "symbol",
        calendar.date_of(first_session).alias("first_date"),
        calendar.date_of(last_session).alias("last_date"),
        (last_session - first_session + 1).cast("bigint").alias("n_sessions"),
        "n_intraday",
    )
