"""Forecast a symbol's daily trade count from its morning count to budget closing-run pages."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.learning.holdout import HELD_OUT_DAYS, is_in_latest_days
from tickloom.operators.calendar import TradingCalendar
from tickloom.operators.tape import merge_snapshots
from tickloom.schemas import DAY_KEY
from tickloom.workspace import materialize

MORNING_END_TIME = "11:30:00"


def build_forecast_examples(
    dated_ticks: DataFrame, calendar: TradingCalendar
) -> DataFrame:
    """Count morning and total trades for symbol-days with a morning trade and a post-close run."""
    return (
        merge_snapshots(dated_ticks)
        .groupBy(*DAY_KEY)
        .agg(
            F.count_if(F.col("t") < MORNING_END_TIME).alias("morning_trades"),
            F.count("*").alias("day_trades"),
            F.max("last_seen").alias("last_run"),
        )
        .filter(
            (F.col("morning_trades") > 0) & calendar.is_after_close(F.col("last_run"))
        )
        .drop("last_run")
    )


def with_features(examples: DataFrame, is_held_out: Column) -> DataFrame:
    """Add ``features`` based on the morning trade count and the symbol's earlier training days."""
    morning = F.col("morning_trades")
    symbol_window = Window.partitionBy("symbol").orderBy("trade_date")
    prior_days = symbol_window.rowsBetween(Window.unboundedPreceding, -1)
    train_afternoon = F.when(~is_held_out, F.col("day_trades") - morning)
    # Smooth with this morning's count as one extra afternoon, so a new symbol gets the baseline.
    avg_afternoon = (
        F.coalesce(F.sum(train_afternoon).over(prior_days), F.lit(0)) + morning
    ) / (F.count(train_afternoon).over(prior_days) + 1)
    features = F.array(F.log(morning), 1 / morning, F.log1p(avg_afternoon / morning))
    featurized = examples.withColumn("features", features)
    return featurized.withColumn("features", array_to_vector("features"))


def train(examples: DataFrame) -> LinearRegressionModel | None:
    """Regress ``log(day_trades / morning_trades)`` on ``features``; return ``None`` if empty."""
    if examples.isEmpty():
        return None
    label = F.log(F.col("day_trades") / F.col("morning_trades"))
    return LinearRegression(solver="normal", regParam=1e-3).fit(
        examples.withColumn("label", label)
    )


def baseline_forecast() -> Column:
    """Return the baseline forecast: twice the morning trade count."""
    return F.col("morning_trades") * 2.0


def predict(examples: DataFrame, model: LinearRegressionModel | None) -> DataFrame:
    """Add ``predicted_trades``, which is at least the morning trade count.

    Falls back to the baseline if there is no model or the forecast is not finite.
    """
    if model is None:
        return examples.withColumn("predicted_trades", baseline_forecast())
    forecast = F.col("morning_trades") * F.exp(F.greatest("prediction", F.lit(0.0)))
    finite_forecast = F.when(forecast < math.inf, forecast).otherwise(
        baseline_forecast()
    )
    return model.transform(examples).withColumn("predicted_trades", finite_forecast)


def compute_log_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the model and of the baseline."""

    def mean_abs_log_error(forecast: Column) -> Column:
        return F.avg(F.abs(F.log(forecast / F.col("day_trades"))))

    return predictions.agg(
        F.count("*").alias("n_cases"),
        mean_abs_log_error(F.col("predicted_trades")).alias("model_error"),
        mean_abs_log_error(baseline_forecast()).alias("rule_error"),
    )


def train_and_forecast(
    dated_ticks: DataFrame,
    calendar: TradingCalendar,
    target: str,
    held_out_days: int = HELD_OUT_DAYS,
) -> DataFrame:
    """Train a model, save it to ``<target>/model`` and forecast the latest, held-out days.

    The holdout errors of the model and the baseline are written to ``<target>/report``.
    """
    counts = materialize(build_forecast_examples(dated_ticks, calendar), "day_counts")
    is_held_out = is_in_latest_days(counts, held_out_days)
    examples = with_features(counts, is_held_out)
    model = train(examples.filter(~is_held_out))
    if model is not None:
        model.save(f"{target}/model")
    predictions = predict(examples.filter(is_held_out), model).select(
        *counts.columns, "predicted_trades"
    )
    compute_log_error(predictions).write.parquet(f"{target}/report")
    return predictions
