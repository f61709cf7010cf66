"""Test that compacted history restores losslessly with one shuffle. Corrupt ticks are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    RUN_TS,
    at,
    make_buy_trades,
    make_df,
    get_physical_plan,
    snapshot,
    tick,
    values,
)
from tickloom.jobs import compaction
from tickloom.schemas import SNAPSHOT_COLUMNS, TICK_SNAPSHOTS_SCHEMA

LATER = at(3, "11:00")


def test_restore_uses_one_shuffle(spark, tmp_path, calendar):
    history = compaction.CompactHistory(spark, str(tmp_path), calendar)
    history.add(
        make_df(
            spark, snapshot(RUN_TS, "AAA", make_buy_trades(2)), TICK_SNAPSHOTS_SCHEMA
        )
    )
    assert get_physical_plan(history.restore()).count("Exchange") == 1


def test_deduplicates_ticks_when_day_becomes_hot_key(
    spark, tmp_path, calendar, hot_groups
):
    malformed = [
        dict.fromkeys(tick()),
        tick(t="-1:00:00"),
        tick(t=""),
        tick(a=""),
        tick(a=None),
    ]
    day_ticks = [
        *malformed,
        *make_buy_trades(20),
        *(tick(f"{hour}:00:00") for hour in range(10, 24)),
    ]
    first_run = snapshot(RUN_TS, "AAA", day_ticks[:8])
    second_run = snapshot(LATER, "AAA", day_ticks[1:] + malformed) + snapshot(
        LATER, "BBB", malformed
    )
    history = compaction.CompactHistory(spark, str(tmp_path), calendar)
    for rows in (first_run, second_run):
        history.add(make_df(spark, rows, TICK_SNAPSHOTS_SCHEMA))

    source = make_df(spark, first_run + second_run, TICK_SNAPSHOTS_SCHEMA)
    assert values(history.restore(), *SNAPSHOT_COLUMNS) == values(source)
    assert (
        values(history.restore(LATER), "first_stored") == [RUN_TS] * 12 + [LATER] * 36
    )
    assert values(history.report()) == [
        (RUN_TS.date(), 56, len(day_ticks) + len(malformed))
    ]


@pytest.mark.parametrize("n_ticks", [2, 20], ids=["plain", "hot"])
def test_swapped_row_positions_fail_validation(
    spark, tmp_path, calendar, hot_groups, monkeypatch, n_ticks
):
    def write_swapped(positions, root):
        delta = (
            F.when(F.col("row_pos") == 0, -1)
            .when(F.col("row_pos") == 1, 1)
            .otherwise(0)
        )
        original_write(positions.withColumn("shift", F.col("shift") + delta), root)

    original_write = compaction.write_runs
    monkeypatch.setattr(compaction, "write_runs", write_swapped)
    source = make_df(
        spark, snapshot(RUN_TS, "AAA", make_buy_trades(n_ticks)), TICK_SNAPSHOTS_SCHEMA
    )
    with pytest.raises(RuntimeError, match="differs from its source"):
        compaction.CompactHistory(spark, str(tmp_path), calendar).add(source)
