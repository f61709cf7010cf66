"""Tests that skewed groups are split across tasks without changing the results."""

import itertools
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, values
from tickloom.operators import skew
from tickloom.operators.skew import SkewedGroups, adaptive_join

ROWS = "key string, at bigint, amount bigint, note string"


def make_skewed_rows():
    rng = Random(1)
    group_sizes = {"hot": 300, "warm": 40, "cold": 5, "single": 1}
    return [
        {
            "key": key,
            "at": position,
            "amount": rng.randrange(-5, 6),
            "note": rng.choice([None] * 9 + [str(position)]),
        }
        for key, size in group_sizes.items()
        for position in sorted(rng.sample(range(-200, 200), size))
    ]


def reference_running_values(rows):
    for key, group in itertools.groupby(rows, lambda row: row["key"]):
        running_total, previous_note = 0, None
        for row_number, row in enumerate(group, start=1):
            running_total += row["amount"]
            yield key, row["at"], row_number, running_total, previous_note
            previous_note = row["note"] or previous_note


def scan(df):
    groups = SkewedGroups.measure(df, ["key"])
    result_df = groups.scan(
        df,
        order_by=["at"],
        slice_by=groups.blocks(F.col("at")),
        number="number",
        first_number=1,
        sums={"total": F.col("amount")},
        previous={"before": F.col("note")},
    )
    return groups, values(result_df, "key", "at", "number", "total", "before")


def test_scan_without_skew_uses_plain_window(spark):
    groups, actual = scan(make_df(spark, make_skewed_rows(), ROWS))
    assert groups.hot is None
    assert actual == sorted(reference_running_values(make_skewed_rows()))


def test_sliced_scan_matches_sequential_reference(spark, hot_groups):
    groups, actual = scan(make_df(spark, make_skewed_rows(), ROWS))
    assert values(groups.hot, "key") == ["hot", "warm"]
    assert actual == sorted(reference_running_values(make_skewed_rows()))


def test_skew_threshold_increases_to_respect_max_hot_groups(
    spark, hot_groups, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 4)
    groups, actual = scan(make_df(spark, make_skewed_rows(), ROWS))
    assert (groups.hot_rows, values(groups.hot)) == (87, [("hot", 4)])
    assert actual == sorted(reference_running_values(make_skewed_rows()))


def test_hot_timestamp_key_preserves_wall_clock_time(spark, hot_groups):
    run_ts = datetime(2025, 3, 9, 2, 30)
    df = make_df(spark, [{"run_ts": run_ts}] * 20, "run_ts timestamp_ntz")
    assert values(SkewedGroups.measure(df, ["run_ts"]).hot, "run_ts") == [run_ts]


def test_tied_rows_share_running_sum(spark, hot_groups):
    df = make_df(
        spark, [{"key": "hot", "at": n // 10, "amount": 1} for n in range(50)], ROWS
    )
    result_df = SkewedGroups.measure(df, ["key"]).scan(
        df, order_by=["at"], slice_by=F.col("at"), sums={"total": F.col("amount")}
    )
    assert values(result_df.select("at", "total").distinct()) == [
        (n, 10 * n + 10) for n in range(5)
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, hot_groups, how):
    df = make_df(spark, make_skewed_rows(), ROWS)
    labels = [
        {"key": key, "label": n}
        for n, key in enumerate(["hot", "hot", "cold", "absent"])
    ]
    lookup_df = make_df(spark, labels, "key string, label int")
    salted_df = SkewedGroups.measure(df, ["key"]).join(df, lookup_df, ["at"], how)
    assert values(salted_df) == values(df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_all_partitions(
    spark, hot_groups, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = make_df(spark, make_skewed_rows(), ROWS)
    lookup_df = df.select("key").distinct().hint("merge")
    joined_df = SkewedGroups.measure(df, ["key"]).join(df, lookup_df, ["at"])
    partition_ids = {
        partition_id
        for key, partition_id in values(joined_df.select("key", F.spark_partition_id()))
        if key == "hot"
    }
    assert len(partition_ids) == 4


def test_aqe_splits_skewed_join_with_aggregated_lookup(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000).withColumn(
        "key", F.when(F.col("id") < 500, F.col("id")).otherwise(0)
    )
    joined_df = adaptive_join(df, df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 50_000
    assert "skew=true" in get_physical_plan(joined_df)
