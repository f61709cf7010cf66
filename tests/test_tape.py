"""Scenario tests for snapshots and property-based tests for the merged tape."""

import re
from collections import defaultdict
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import (
    at,
    make_buy_trades,
    run_duckdb,
    make_df,
    get_physical_plan,
    snapshot,
    tick,
    values,
)
from tickloom.operators import retention, snapshots, tape
from tickloom.plans.tape import retain_covering_snapshots
from tickloom.schemas import TICK_SNAPSHOTS_SCHEMA

MORNING = at(3, "10:00")
EVENING = at(3, "16:00")
NIGHT = at(4, "00:50")


def make_snapshot_df(spark, polls):
    rows = [
        row
        for run_ts, trades in polls.items()
        for row in snapshot(run_ts, "AAA", trades)
    ]
    return make_df(spark, rows, TICK_SNAPSHOTS_SCHEMA)


def complete_day(moves):
    """Build ticks from (side, size, price), two per second, with correct running totals and price steps."""
    trades = []
    totals = {"BU": 0, "SD": 0}
    last_price = moves[0][2]
    for n, (side, size, price) in enumerate(moves):
        totals[side] += size
        overrides = {"a": side, "v": size, "p": price, "pcp": price - last_price}
        trades.append(
            tick(f"09:00:{n // 2:02d}", ba=totals["BU"], sa=totals["SD"], **overrides)
        )
        last_price = price
    return trades


days = st.lists(
    st.tuples(
        st.sampled_from(["BU", "SD"]), st.sampled_from([100, 700]), st.integers(1, 3)
    ),
    min_size=3,
    max_size=20,
).map(complete_day)


def test_merge_retains_trade_missing_from_later_run(spark, calendar):
    first, second, third = make_buy_trades(3)
    ticks = make_snapshot_df(
        spark,
        {MORNING: [first], EVENING: [first, second, third], NIGHT: [first, third]},
    )
    merged = tape.merge_snapshots(tape.dated_ticks(ticks, calendar))
    assert values(merged, "t", "first_seen", "last_seen", "n_rows") == [
        ("09:00:00", MORNING, NIGHT, 3),
        ("09:00:01", EVENING, EVENING, 1),
        ("09:00:02", EVENING, NIGHT, 2),
    ]


def test_backfilled_trades_are_reported_as_added_and_late(spark, calendar):
    trades = make_buy_trades(4)
    dated = tape.dated_ticks(
        make_snapshot_df(spark, {MORNING: [trades[0], trades[3]], EVENING: trades[1:]}),
        calendar,
    )
    assert [
        change for _, change in values(tape.diff_snapshots(dated), "t", "change")
    ] == [
        "lost",
        "added",
        "added",
        "kept",
    ]
    late_trades = values(tape.find_late_trades(dated), "t", "n_passed", "behind_s")
    assert late_trades == [("09:00:01", 1, 2), ("09:00:02", 1, 1)]


def test_auction_trade_is_sequenced_after_trade_with_same_totals(spark, calendar):
    ticks = make_snapshot_df(
        spark, {EVENING: [tick(p=3), tick(p=2, a=None), tick(p=1, ba=200)]}
    )
    ordered = tape.sequence_trades(
        tape.deduplicate_trades(tape.dated_ticks(ticks, calendar))
    )
    assert values(ordered, "seq", "p") == [(1, 3), (2, 2), (3, 1)]


def test_snapshot_is_unchanged_only_if_row_order_and_nulls_match(spark):
    tick_a = tick(cp=None, rcp=1)
    tick_b = tick(cp=1, rcp=None)
    polls = [
        [tick_a, tick_b],
        [tick_a, tick_b],
        [tick_a, tick_b],
        [tick_b, tick_a],
        [tick_a, tick_a],
        [tick_b, tick_b],
    ]
    ticks = make_snapshot_df(
        spark, {at(3, f"1{n}:00"): trades for n, trades in enumerate(polls)}
    )
    actual = values(
        snapshots.flag_unchanged_snapshots(ticks), "run_ts", "unchanged", "same_since"
    )
    assert [(unchanged, since.hour) for _, unchanged, since in actual] == [
        (False, 10),
        (True, 10),
        (True, 10),
        (False, 13),
        (False, 14),
        (False, 15),
    ]


@settings(max_examples=4, deadline=None, database=None)
@given(days, st.randoms())
def test_merge_restores_trade_sequence_from_unordered_duplicates(
    spark, calendar, day_trades, rng
):
    shuffled = rng.sample(day_trades, len(day_trades))
    ticks = make_snapshot_df(
        spark, {MORNING: shuffled[::2], EVENING: shuffled[1:] * 2, NIGHT: shuffled[:1]}
    )
    trades = tape.deduplicate_trades(tape.dated_ticks(ticks, calendar))
    expected = [
        (seq, trade["ba"], trade["sa"]) for seq, trade in enumerate(day_trades, start=1)
    ]
    assert values(tape.sequence_trades(trades), "seq", "ba", "sa") == expected


@settings(max_examples=4, deadline=None, database=None)
@given(days, st.randoms())
def test_missing_trade_produces_one_gap_matching_its_volume(spark, day_trades, rng):
    gap_idx = rng.randrange(len(day_trades) - 1)
    ticks = make_snapshot_df(
        spark,
        {EVENING: day_trades, NIGHT: day_trades[:gap_idx] + day_trades[gap_idx + 1 :]},
    )
    missing_volumes = [
        day_trades[gap_idx]["v"] * (day_trades[gap_idx]["a"] == side)
        for side in ("BU", "SD")
    ]
    gaps = values(
        snapshots.find_gaps(ticks), "run_ts", "row_pos", "missing_buy", "missing_sell"
    )
    assert gaps == [(NIGHT, len(day_trades) - 2 - gap_idx, *missing_volumes)]


def reference_greedy_cover(trades_by_run):
    """Select runs that cover all trades, using a plain Python greedy set cover."""
    uncovered, selected = set().union(*trades_by_run.values()), []
    while uncovered:
        n_gained, run_ts = max(
            (len(trades & uncovered), run) for run, trades in trades_by_run.items()
        )
        selected.append((len(selected) + 1, run_ts, n_gained))
        uncovered -= trades_by_run[run_ts]
    return selected


def test_retention_matches_reference_greedy_cover(spark, awkward_dir):
    _, rows = run_duckdb(
        awkward_dir,
        "-- uses: dated\n"
        "SELECT symbol, trade_date, run_ts, p, v, cp, rcp, a, ba, sa, hl, pcp, t FROM dated",
    )
    runs_by_symbol_day = defaultdict(lambda: defaultdict(set))
    for symbol, trade_date, run_ts, *trade in rows:
        runs_by_symbol_day[symbol, trade_date][run_ts].add(tuple(trade))
    expected = [
        (*key, *pick)
        for key, runs in runs_by_symbol_day.items()
        for pick in reference_greedy_cover(runs)
    ]
    assert values(retain_covering_snapshots(spark, awkward_dir)) == sorted(expected)


def test_retention_matches_reference_when_day_exceeds_task_size(
    spark, calendar, hot_groups
):
    rng, trades = Random(3), make_buy_trades(40)
    ids_by_run = {at(3, f"1{n}:00"): set(rng.sample(range(40), 12)) for n in range(8)}
    ticks = make_snapshot_df(
        spark, {run_ts: [trades[n] for n in ids] for run_ts, ids in ids_by_run.items()}
    )
    selected = retention.select_covering_snapshots(tape.dated_ticks(ticks, calendar))
    assert values(selected, "pick_no", "run_ts", "n_gained") == reference_greedy_cover(
        ids_by_run
    )


def test_tape_growth_sizes_trade_shuffle_partitions_from_input(
    spark, calendar, request
):
    request.getfixturevalue("settings")({"spark.tickloom.taskRows": "10"})
    trades = make_buy_trades(50)
    ticks = make_snapshot_df(
        spark, {MORNING: trades[:20] + trades[:5], EVENING: trades[5:]}
    )
    growth = tape.tape_growth_by_run(tape.dated_ticks(ticks, calendar))
    partition_counts = re.findall(
        r"Exchange hashpartitioning\(.*pcp.*, (\d+)\)", get_physical_plan(growth)
    )
    assert set(partition_counts) == {"7"}
    assert values(growth.drop("trade_date")) == [
        (MORNING, 25, 20, 20, 5, 20),
        (EVENING, 45, 45, 30, 30, 50),
    ]
