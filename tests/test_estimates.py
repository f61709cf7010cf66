"""Test sketches and models against exact results, baselines and holdout days."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    make_buy_trades,
    run_duckdb,
    make_df,
    snapshot,
    tick,
    values,
)
from tickloom.learning import day_trades, liquidity, trade_side, unusual_days
from tickloom.learning.holdout import is_in_latest_days
from tickloom.operators import tape
from tickloom.plans import models
from tickloom.schemas import TICK_SNAPSHOTS_SCHEMA, TRADES_SCHEMA
from tickloom.sources.tables import Tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(actual, sorted_values, probability):
    min_rank = max(math.floor((probability - 0.005) * len(sorted_values)), 1)
    max_rank = math.ceil((probability + 0.005) * len(sorted_values))
    assert actual in sorted_values[min_rank - 1 : max_rank]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        "-- uses: trades\n"
        "SELECT trade_date, sum(n_rows), count(*), count(DISTINCT symbol) FROM trades GROUP BY ALL",
    )
    actual = values(models.approx_distinct_trades(spark, data_dir))
    for estimate, expected in zip(actual, sorted(exact), strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_value_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        "-- uses: prints\nSELECT symbol, list(value ORDER BY value) FROM prints GROUP BY ALL",
    )
    actual = values(models.approx_trade_value_quantiles(spark, data_dir))
    for (symbol, n, *quantiles), expected in zip(actual, sorted(exact), strict=True):
        assert (symbol, n) == (expected[0], len(expected[1]))
        for quantile, probability in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_near_quantile(quantile, expected[1], probability)


def test_latency_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    _, exact = run_duckdb(
        data_dir,
        "SELECT run_ts, stage, list_sort(list(epoch_us(finished_at) - epoch_us(started_at))) "
        "FROM (SELECT DISTINCT * FROM api_responses) GROUP BY ALL",
    )
    actual = values(models.approx_latency_quantiles(spark, data_dir))
    for (run_ts, stage, n, *quantiles, max_latency), expected in zip(
        actual, sorted(exact), strict=True
    ):
        assert (run_ts, stage, n, max_latency) == (
            *expected[:2],
            len(expected[2]),
            expected[2][-1],
        )
        for quantile, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_near_quantile(quantile, expected[2], probability)


def test_side_model_is_comparable_to_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    tables = Tables(spark, medium_dir)
    is_holdout = is_in_latest_days(tables.dated_ticks)
    predictions = trade_side.train_and_score(tables.trades, is_holdout, str(tmp_path))
    rows = predictions.collect()
    assert len(rows) == tables.trades.filter(is_holdout).count()
    assert len({row.trade_date for row in rows}) == 3
    assert all(0 <= row.buy_probability <= 1 for row in rows)
    assert all(
        (row.predicted_side == "BU") == (row.buy_probability >= 0.5) for row in rows
    )

    labeled = [row for row in rows if row.a in ("BU", "SD")]
    model_accuracy = np.mean([row.predicted_side == row.a for row in labeled])
    baseline_accuracy = np.mean(
        [("SD" if (row.pcp or 0) < 0 else "BU") == row.a for row in labeled]
    )
    assert len(labeled) >= 1000 and model_accuracy >= baseline_accuracy - 0.03
    actual = values(spark.read.parquet(str(tmp_path / "report")))
    assert actual == [pytest.approx((len(labeled), model_accuracy, baseline_accuracy))]

    saved_model = trade_side.LogisticRegressionModel.load(str(tmp_path / "model"))
    unlabeled = predictions.select("p", "v", "cp", "pcp", "t")
    actual = values(trade_side.predict(unlabeled, saved_model), "buy_probability")
    assert actual == values(predictions, "buy_probability")


@pytest.mark.parametrize(
    ("training_side", "sides"), [(None, ["BU", "SD", "BU"]), ("SD", ["SD"] * 3)]
)
def test_side_model_handles_empty_or_single_class_training_set(
    spark, tmp_path, training_side, sides
):
    rows = [{"symbol": "AAA", "trade_date": at(3).date(), **tick(a=training_side)}]
    rows += [
        {"symbol": "AAA", "trade_date": at(4).date(), **tick(pcp=change)}
        for change in (None, -1, 1)
    ]
    trades = make_df(spark, rows, TRADES_SCHEMA)
    predictions = trade_side.train_and_score(
        trades, is_in_latest_days(trades, 1), str(tmp_path)
    )
    assert [side for _, side in values(predictions, "pcp", "predicted_side")] == sides


def test_forecast_is_comparable_to_doubling_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    tables = Tables(spark, medium_dir)
    forecast = day_trades.train_and_forecast(
        tables.dated_ticks, tables.calendar, str(tmp_path)
    )
    _, expected = run_duckdb(
        medium_dir,
        "-- uses: trades\n"
        "SELECT symbol, trade_date, count(*) FILTER (t < '11:30:00') AS morning, count(*) "
        "FROM trades JOIN trading_sessions USING (trade_date) GROUP BY symbol, trade_date "
        "HAVING morning > 0 AND bool_or(last_seen >= close_ts) "
        "QUALIFY dense_rank() OVER (ORDER BY trade_date DESC) <= 3",
    )
    rows = values(forecast)
    assert [row[:4] for row in rows] == sorted(expected)
    n_morning, n_total, predicted = np.array([row[2:] for row in rows]).T
    model_error, baseline_error = (
        np.abs(np.log(pred / n_total)).mean() for pred in (predicted, 2 * n_morning)
    )
    assert (
        (predicted >= n_morning).all()
        and len(rows) >= 100
        and model_error <= 1.1 * baseline_error
    )
    actual = values(spark.read.parquet(str(tmp_path / "report")))
    assert actual == [pytest.approx((len(rows), model_error, baseline_error))]

    examples = day_trades.build_forecast_examples(tables.dated_ticks, tables.calendar)
    is_holdout = is_in_latest_days(examples)
    masked = examples.withColumn("day_trades", F.when(~is_holdout, F.col("day_trades")))
    saved_model = day_trades.LinearRegressionModel.load(str(tmp_path / "model"))
    rescored = day_trades.predict(
        day_trades.with_features(masked, is_holdout).filter(is_holdout), saved_model
    )
    assert values(rescored, "predicted_trades") == sorted(predicted)


@pytest.mark.parametrize(("days", "growth"), [((3,), 2.0), ((3, 4, 6, 7), 1.0)])
def test_forecast_handles_zero_or_one_training_example(
    spark, calendar, tmp_path, days, growth
):
    rows = [
        row
        for day in days
        for row in snapshot(at(day, "16:00"), "AAA", make_buy_trades(3))
    ]
    dated_ticks = tape.dated_ticks(
        make_df(spark, rows, TICK_SNAPSHOTS_SCHEMA), calendar
    )
    forecast = day_trades.train_and_forecast(dated_ticks, calendar, str(tmp_path))
    assert set(values(forecast, "predicted_trades")) == {3 * growth}


def test_symbols_are_assigned_to_nearest_tier_centroid(spark, data_dir, tmp_path):
    centroids_path = str(tmp_path / "centres")
    rows = values(
        liquidity.assign_liquidity_tiers(Tables(spark, data_dir).trades, centroids_path)
    )
    _, exact = run_duckdb(
        data_dir,
        "-- uses: trades\n"
        "SELECT symbol, count(*), count(DISTINCT trade_date), avg(value) FROM trades GROUP BY ALL",
    )
    assert [row[:4] for row in rows] == [
        (*row[:3], pytest.approx(row[3])) for row in sorted(exact)
    ]

    features = np.array(
        [(math.log(n), math.log(value), days) for _, n, days, value, _ in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    tiers = np.array([row[-1] for row in rows])
    assert set(tiers) == {0, 1, 2, 3}
    centroids = np.array([features[tiers == tier].mean(axis=0) for tier in range(4)])
    assert (np.diff(centroids[:, 0]) >= 0).all()
    nearest = np.linalg.norm(features[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest == tiers).mean() >= 0.98
    saved_centroids = values(
        spark.read.parquet(centroids_path), "tier", *liquidity.FEATURE_NAMES
    )
    assert np.array(saved_centroids)[:, 1:] == pytest.approx(centroids)


@pytest.mark.parametrize(
    ("sizes", "tiers"), [((), []), ((2, 2), [0, 0]), ((1, 1, 5, 9), [0, 0, 1, 2])]
)
def test_tier_count_is_limited_by_distinct_profiles(spark, tmp_path, sizes, tiers):
    day = at(3).date()
    rows = [
        {"symbol": f"S{n}", "trade_date": day, **trade}
        for n, size in enumerate(sizes)
        for trade in make_buy_trades(size)
    ]
    actual = liquidity.assign_liquidity_tiers(
        make_df(spark, rows, TRADES_SCHEMA), str(tmp_path / "centres")
    )
    assert [tier for _, tier in values(actual, "symbol", "tier")] == tiers


def test_flags_only_days_with_injected_anomalies(spark):
    rng = Random(5)
    anomalies = {("S1", 7): {"v": 90_000}, ("S2", 11): {"p": 16_000}}
    rows = [
        {
            "symbol": f"S{symbol}",
            "trade_date": at(1).date() + timedelta(day),
            **trade,
            "p": rng.randrange(7950, 8050),
            "v": rng.randrange(50, 150) * 10**symbol // 10,
            "a": rng.choice(["BU", "SD"]),
            **(anomalies.get((f"S{symbol}", day), {}) if n == 5 else {}),
        }
        for symbol in range(6)
        for day in range(20 if symbol else 1)
        for n, trade in enumerate(make_buy_trades(12))
    ]
    scored = unusual_days.score_days(make_df(spark, rows, TRADES_SCHEMA))
    assert scored.filter("score >= 0").count() == 101
    assert values(scored.filter("unusual"), "symbol", "trade_date", "signal") == [
        ("S1", at(8).date(), "volume"),
        ("S2", at(12).date(), "range"),
    ]


@pytest.mark.parametrize(
    ("query", "rule"),
    [
        (models.learn_trade_side, "buy_probability BETWEEN 0 AND 1"),
        (models.forecast_day_trades, "predicted_trades BETWEEN morning_trades AND 1e9"),
        (models.unusual_trading_days, "score BETWEEN 0 AND 1e9"),
    ],
    ids=["side", "forecast", "unusual"],
)
def test_edge_case_rows_produce_finite_estimates(spark, awkward_dir, query, rule):
    assert set(
        values(query(spark, awkward_dir).selectExpr(f"{rule} AS kept"), "kept")
    ) == {True}
