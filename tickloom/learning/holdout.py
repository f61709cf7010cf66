"""Time-based train/test split, so that a model is evaluated on days after its training period."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS = 3


def is_in_latest_days(df: DataFrame, num_days: int = HELD_OUT_DAYS) -> Column:
    """Return a predicate matching the latest ``num_days`` distinct trade dates in ``df``."""
    latest_dates = (
        df.select("trade_date").distinct().orderBy(F.desc("trade_date")).take(num_days)
    )
    return (
        F.col("trade_date") >= latest_dates[-1].trade_date
        if latest_dates
        else F.lit(False)
    )
