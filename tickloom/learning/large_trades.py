"""Infer the undocumented value threshold at which the service flags a trade as large."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions import prices
from tickloom.operators.skew import SkewedGroups

_BUCKETS_PER_DOUBLING = 64


def learn_threshold(
    trades: DataFrame, day_groups: SkewedGroups | None = None
) -> DataFrame:
    """Find the observed trade value that best separates flagged from unflagged trades each day.

    Fits a decision stump by exact search: one running sum over the day's distinct values gives the
    error count of every candidate threshold. Ties go to the lowest value.

    :param day_groups: group sizes per trade date, if available from a cheaper DataFrame than
        ``trades``.
    """
    value = F.col("value")
    net_flagged = F.col("flagged") - F.col("unflagged")
    value_counts = (
        trades.filter(prices.has_side(F.col("a")) & F.isnotnull("hl"))
        .groupBy(
            "trade_date", prices.trade_value(F.col("p"), F.col("v")).alias("value")
        )
        .agg(
            F.count_if("hl").alias("flagged"),
            F.count_if(~F.col("hl")).alias("unflagged"),
        )
    )
    running_totals = (day_groups or SkewedGroups.measure(trades, ["trade_date"])).scan(
        value_counts,
        order_by=[value],
        slice_by=F.floor(F.log2(value) * _BUCKETS_PER_DOUBLING),
        sums={"balance_so_far": net_flagged},
        previous={"value_below": value},
    )
    # The lowest threshold misclassifies all unflagged trades. Raising it past a value corrects that
    # value's unflagged trades and misclassifies its flagged ones.
    extra_errors = (F.col("balance_so_far") - net_flagged).alias("extra_errors")
    best_split = F.min(F.struct(extra_errors, value, "value_below"))
    return running_totals.groupBy("trade_date").agg(
        F.sum(F.col("flagged") + F.col("unflagged")).alias("n_trades"),
        best_split["value"].alias("threshold"),
        (F.sum("unflagged") + best_split["extra_errors"]).alias("n_errors"),
        best_split["value_below"].alias("value_below"),
    )
