"""Test the helpers that prevent skew and stalls in the text operators."""

import threading

from pyspark.sql import functions as F

from tickloom.llm import frames


def test_reads_ahead_while_consumer_is_stalled(monkeypatch):
    monkeypatch.setattr(frames, "_STALL_SECONDS", 0.01)
    read_ahead = threading.Event()

    def generate_batches():
        yield from (1, 2)
        read_ahead.set()
        yield from (3, 4)

    results = frames.process_with_read_ahead(
        lambda numbers: (10 * n for n in numbers), generate_batches()
    )
    assert next(results) == 10
    assert read_ahead.wait(timeout=20)
    assert list(results) == [20, 30, 40]


def test_group_aggregates_spread_hot_key_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(3000).withColumn("key", F.expr("if(id < 2000, -1, id)"))
    result_df = frames.with_group_aggregates(
        skewed_df, "key", "id", having=F.count("*") > 1, last=F.max("id")
    )
    partition_counts = (
        result_df.groupBy("key", "last", F.spark_partition_id()).count().collect()
    )
    assert {(row.key, row.last) for row in partition_counts} == {(-1, 1999)}
    assert (
        sum(row["count"] for row in partition_counts)
        == 2000
        > 2 * max(row["count"] for row in partition_counts)
    )
