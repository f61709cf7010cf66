"""Tests for the physical plan properties that query performance and scalability depend on."""

import re

import pytest

from tests.support import (
    attempt,
    make_buy_trades,
    make_df,
    page_body,
    get_physical_plan,
)
from tickloom.operators.responses import flatten_pages
from tickloom.operators.tape import summarize_trade_occurrences
from tickloom.plans import (
    market,
    models,
    monitoring,
    prints,
    service,
    snapshots,
    storage,
    symbols,
    tape,
)
from tickloom.plans.registry import discover_queries
from tickloom.schemas import API_RESPONSES_SCHEMA
from tickloom.sources.tables import Tables

READ_ONLY_MODULES = {
    module.__name__ for module in (market, monitoring, prints, snapshots, symbols, tape)
}
READ_ONLY_QUERIES = [
    query
    for query in discover_queries().values()
    if query.__module__ in READ_ONLY_MODULES
    and query is not tape.retain_covering_snapshots
] + [
    service.rows_per_symbol,
    service.plan_pages,
    service.flatten_pages,
    service.page_drift,
    service.response_schema_drift,
    storage.archive_file_audit,
    storage.reconcile_disk_and_bucket,
]


@pytest.mark.parametrize("query", READ_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_cross_joins_or_single_partition(
    spark, small_dir, query
):
    plan = get_physical_plan(query(spark, small_dir))
    assert not re.search(
        "Python|InArrow|InPandas|CartesianProduct|NestedLoopJoin", plan
    )
    # run_counts is exempt: its running totals cover only one row per calendar day.
    assert "SinglePartition" not in plan or query is monitoring.run_counts


def test_validity_and_date_filters_are_pushed_down(spark, small_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(tape.merge_snapshots(spark, small_dir))
    for pushed_filter in (
        "GreaterThanOrEqual(run_ts,",
        "GreaterThan(p,",
        "GreaterThan(v,",
    ):
        assert pushed_filter in plan
    assert plan.count("Exchange") == 1


def test_trade_date_assignment_needs_no_join_or_shuffle(spark, small_dir):
    assert not re.search(
        "Exchange|Join",
        get_physical_plan(snapshots.assign_trade_date(spark, small_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        monitoring.errors_by_stage,
        monitoring.peak_concurrency,
        monitoring.failure_bursts,
    ],
    ids=lambda query: query.__name__,
)
def test_request_metrics_prune_body_column(spark, small_dir, query):
    assert "body" not in get_physical_plan(query(spark, small_dir))


@pytest.mark.parametrize(
    "query",
    [tape.sequence_ticks, snapshots.newest_first, prints.trailing_vwap],
    ids=lambda query: query.__name__,
)
def test_splitting_skewed_groups_scans_table_once(spark, small_dir, hot_groups, query):
    result_df = query(spark, small_dir)
    result_df.collect()
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert "_carry" in final_plan
    assert final_plan.count("FileScan") == 1


def test_tape_counts_runs_with_plain_hash_aggregates(spark, small_dir):
    plan = get_physical_plan(
        summarize_trade_occurrences(Tables(spark, small_dir).dated_ticks)
    )
    assert not re.search("collect_set|ObjectHashAggregate|SortAggregate", plan)


def test_tick_parsing_codegen_stays_within_jit_method_size_limit(spark, capsys):
    pages_df = make_df(
        spark, [attempt(1, "page", page_body(make_buy_trades(1)))], API_RESPONSES_SCHEMA
    )
    flatten_pages(pages_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8000


def test_value_quantiles_use_two_scans(spark, small_dir):
    assert (
        get_physical_plan(models.approx_trade_value_quantiles(spark, small_dir)).count(
            "FileScan"
        )
        == 2
    )
