"""Detect anomalous trading days per symbol, which can indicate feed errors or market events."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.prices import side_volume
from tickloom.functions.ticks import first_price, last_price
from tickloom.schemas import BUY, DAY_KEY, SELL
from tickloom.workspace import materialize

SIGNALS = ("volume", "move", "range", "flow")
ANOMALY_THRESHOLD = 5.0

# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_MAD_TO_STDDEV = 1.4826
_MIN_STDDEV = 1e-4


def compute_daily_signals(trades: DataFrame) -> DataFrame:
    """Compute each symbol-day's volume, price move, price range and net order flow.

    The last three are normalized by the random variation expected over that many trades, so that
    quiet and busy days are comparable. The price signals are null for a day with only one trade.
    """

    def scaled_log_ratio(numerator: Column, denominator: Column) -> Column:
        return F.try_divide(
            F.log(numerator.cast("double") / denominator), F.sqrt(F.count("*") - 1)
        )

    signed_volume = (side_volume(BUY) - side_volume(SELL)).cast("double")
    return trades.groupBy(*DAY_KEY).agg(
        F.log(F.sum("v")).alias("volume"),
        scaled_log_ratio(last_price(), first_price()).alias("move"),
        scaled_log_ratio(F.max("p"), F.min("p")).alias("range"),
        F.try_divide(
            F.sum(signed_volume), F.sqrt(F.sum(signed_volume * signed_volume))
        ).alias("flow"),
    )


def score_days(trades: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Compute robust z-scores for each symbol-day's signals.

    ``score`` is the largest absolute z-score and ``signal`` names its signal. Each symbol's
    baseline is the median and MAD of its days, which are robust to outliers. The MAD is floored at
    the typical market-wide deviation, so that a short or flat history causes no false positives.
    """
    # Each symbol has one row per session here, so busy symbols do not skew this window.
    symbol_window = Window.partitionBy("symbol")
    centered = {
        name: F.col(name) - F.median(name).over(symbol_window) for name in SIGNALS
    }
    days = compute_daily_signals(trades).withColumns(
        {"n_days": F.count("*").over(symbol_window), **centered}
    )
    deviations = materialize(days, "departures")
    abs_deviations = {name: F.nullif(F.abs(name), F.lit(0.0)) for name in SIGNALS}
    market_mad = deviations.agg(
        *(
            F.percentile_approx(col, 0.5).alias(name)
            for name, col in abs_deviations.items()
        )
    ).first()

    def z_score(name: str) -> Column:
        min_mad = max(market_mad[name] or 0.0, _MIN_STDDEV)
        mad = F.greatest(F.median(F.abs(name)).over(symbol_window), F.lit(min_mad))
        return F.coalesce(F.col(name) / (mad * _MAD_TO_STDDEV), F.lit(0.0))

    def build_score_struct(name: str) -> Column:
        return F.struct(F.abs(f"{name}_z").alias("score"), F.lit(name).alias("signal"))

    top_signal = F.greatest(*map(build_score_struct, SIGNALS))
    z_scores = (z_score(name).alias(f"{name}_z") for name in SIGNALS)
    return deviations.select(*DAY_KEY, "n_days", *z_scores).select(
        "*",
        top_signal["score"].alias("score"),
        top_signal["signal"].alias("signal"),
        (top_signal["score"] >= threshold).alias("unusual"),
    )
