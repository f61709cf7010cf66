"""Validation and cleaning of snapshots (one run's stored ticks for one symbol, newest first)."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions import prices, times
from tickloom.functions.numbers import sum_where
from tickloom.functions.ticks import is_valid_tick, tick_hash
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.skew import SkewedGroups, adaptive_join
from tickloom.schemas import BUY, SELL, SNAPSHOT_KEY, TICK_COLUMNS

RUNNING_TOTALS = {BUY: "ba", SELL: "sa"}


def assign_trade_date(
    ticks: DataFrame, calendar: TradingCalendar | None = None
) -> DataFrame:
    """Add ``trade_date`` and the trade's local and UTC timestamps.

    Without a calendar the day rolls over at the opening hour, which misdates weekend runs.
    """
    to_trade_date = calendar.trade_date if calendar else times.plain_trade_date
    return (
        ticks.withColumn("trade_date", to_trade_date(F.col("run_ts")))
        .withColumn("event_ts", times.tick_timestamp(F.col("trade_date"), F.col("t")))
        .withColumn("event_utc", times.to_utc(F.col("event_ts")))
    )


def select_snapshots(ticks: DataFrame, run_agg: Column) -> DataFrame:
    """Return one snapshot per symbol, from the run selected by ``run_agg`` (e.g. ``max``)."""
    selected_runs = ticks.groupBy("symbol").agg(run_agg.alias("run_ts"))
    return adaptive_join(ticks, selected_runs, SNAPSHOT_KEY, "left_semi")


def renumber_rows(ticks: DataFrame, groups: SkewedGroups) -> DataFrame:
    """Make ``row_pos`` contiguous within each group, keeping the original as ``stored_pos``."""
    return groups.scan(
        ticks.withColumnRenamed("row_pos", "stored_pos"),
        order_by=["stored_pos"],
        slice_by=groups.blocks(F.col("stored_pos")),
        number="row_pos",
    )


def _deduplicate_ticks(ticks: DataFrame, snapshot_groups: SkewedGroups) -> DataFrame:
    valid_ticks = snapshot_groups.together(ticks.filter(is_valid_tick()))
    return valid_ticks.groupBy(*SNAPSHOT_KEY, *TICK_COLUMNS).agg(
        F.min("row_pos").alias("row_pos")
    )


def clean_snapshots(ticks: DataFrame) -> DataFrame:
    """Drop invalid and duplicate ticks from each snapshot and renumber it in arrival order."""
    snapshot_groups = SkewedGroups.measure(ticks, SNAPSHOT_KEY)
    cleaned = renumber_rows(_deduplicate_ticks(ticks, snapshot_groups), snapshot_groups)
    return cleaned.select(*SNAPSHOT_KEY, "row_pos", "stored_pos", *TICK_COLUMNS)


def unexplained_volume(side: str, prev_trade: Column) -> Column:
    """Return a side's running-total change since ``prev_trade``, minus this row's contribution."""
    total_col = RUNNING_TOTALS[side]
    prev_total = F.when(prev_trade.isNull(), 0).otherwise(prev_trade[total_col])
    return (F.col(total_col) - prev_total - prices.side_volume(side)).cast(
        "decimal(20,2)"
    )


def find_gaps(ticks: DataFrame) -> DataFrame:
    """Return ticks whose running totals or price step indicate a missing trade just before them."""
    snapshot_groups = SkewedGroups.measure(ticks, SNAPSHOT_KEY)
    oldest_first = F.bitwise_not("row_pos")
    prev_trade = F.col("before")
    lagged_ticks = snapshot_groups.scan(
        _deduplicate_ticks(ticks, snapshot_groups),
        order_by=[oldest_first],
        slice_by=snapshot_groups.blocks(oldest_first),
        previous={"before": F.struct("p", "ba", "sa")},
    )
    price_step = F.coalesce(F.col("p") - prev_trade["p"], F.lit(0))
    gaps = lagged_ticks.select(
        *SNAPSHOT_KEY,
        "row_pos",
        unexplained_volume(BUY, prev_trade).alias("missing_buy"),
        unexplained_volume(SELL, prev_trade).alias("missing_sell"),
        (price_step - F.col("pcp")).cast("decimal(12,2)").alias("price_gap"),
    )
    return gaps.filter("missing_buy != 0 OR missing_sell != 0 OR price_gap != 0")


def audit_tick_rules(ticks: DataFrame) -> DataFrame:
    """Count rows per snapshot that violate each data quality rule for the service's columns."""
    snapshot_groups = SkewedGroups.measure(ticks, SNAPSHOT_KEY)
    p, v, cp, a, t = (F.col(name) for name in ("p", "v", "cp", "a", "t"))
    valid, copies = F.col("valid"), F.col("copies")
    lagged_ticks = snapshot_groups.scan(
        ticks.withColumn("valid", F.coalesce(is_valid_tick(), F.lit(False))),
        order_by=["row_pos"],
        slice_by=snapshot_groups.blocks(F.col("row_pos")),
        previous={"t_above": F.when(valid, t)},
    )
    distinct_ticks = lagged_ticks.groupBy(*SNAPSHOT_KEY, *TICK_COLUMNS, "valid").agg(
        F.count("*").alias("copies"),
        F.count_if(t > F.col("t_above")).alias("unordered"),
    )
    expected_rcp = prices.relative_change(cp, p - cp)
    counts = {
        "n_rows": F.sum(copies),
        "n_invalid": sum_where(~valid, copies),
        "n_repeats": sum_where(valid, copies - 1),
        "n_odd_side": sum_where(valid & ~a.isin(BUY, SELL), copies),
        "n_bad_rcp": sum_where(valid & (F.col("rcp") != expected_rcp), copies),
        "n_bad_hl": sum_where(
            valid & (F.col("hl") != prices.is_large_trade(p, v, a)), copies
        ),
        "n_unordered": sum_where(valid, F.col("unordered")),
    }
    return (
        distinct_ticks.groupBy(*SNAPSHOT_KEY, F.when(valid, p - cp).alias("ref_price"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.count("ref_price").alias("n_ref_prices"),
        )
    )


def _has_position_gaps(ticks: DataFrame) -> bool:
    """Return whether any snapshot's ``row_pos`` values are not contiguous from 0."""
    has_gaps = (F.min("row_pos") != 0) | (F.max("row_pos") != F.count("*") - 1)
    return (
        not ticks.groupBy(*SNAPSHOT_KEY)
        .agg(has_gaps.alias("holes"))
        .filter("holes")
        .isEmpty()
    )


def flag_unchanged_snapshots(ticks: DataFrame) -> DataFrame:
    """Flag snapshots identical to the symbol's previous one, and add the run of the last change.

    Snapshots are compared by row count and an order-sensitive 128-bit digest of their ticks, so no
    snapshot has to be collected in one task. If ``row_pos`` is contiguous, as written by ingestion,
    the ticks are not shuffled at all.
    """
    hash_cols = ("low", "high")
    hashed = ticks.select(
        *SNAPSHOT_KEY,
        "row_pos",
        *(tick_hash(F.lit(name)).alias(name) for name in hash_cols),
    )
    if _has_position_gaps(ticks):
        hashed = renumber_rows(hashed, SkewedGroups.measure(ticks, SNAPSHOT_KEY))
    digests = hashed.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_rows"),
        *(F.bit_xor(F.xxhash64("row_pos", name)).alias(name) for name in hash_cols),
    )
    # No skew in this window: each symbol has one row per run, regardless of its tick count.
    window = Window.partitionBy("symbol").orderBy("run_ts")
    digest = F.struct("n_rows", *hash_cols)
    return (
        digests.withColumn("unchanged", digest.eqNullSafe(F.lag(digest).over(window)))
        .withColumn(
            "same_since",
            F.max(F.when(~F.col("unchanged"), F.col("run_ts"))).over(window),
        )
        .drop(*hash_cols)
    )
