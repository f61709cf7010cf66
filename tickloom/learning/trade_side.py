"""Classify trades without a usable side as buyer-initiated or seller-initiated.

The model is a logistic regression on price change, price level, size and time of day. The side, the
running totals and the large-trade flag are excluded from the features because they leak the label.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.prices import has_side
from tickloom.operators.market import MIDDAY
from tickloom.schemas import BUY, SELL
from tickloom.workspace import materialize


def _features() -> Column:
    """Build low-cardinality features, so that all trades fall into a few hundred combinations."""
    change, level = F.col("pcp"), F.col("cp")
    flags = (
        change > 0,
        change < 0,
        (change == 0) & (level > 0),
        (change == 0) & (level < 0),
    )
    return F.array(
        *(
            flag.eqNullSafe(True).cast("double")
            for flag in (*flags, F.col("t") < MIDDAY)
        ),
        F.floor(F.log10("v")).cast("double"),
    )


def tick_rule() -> Column:
    """Return the baseline side: sell if the trade is below the previous price, otherwise buy."""
    return F.when(F.col("pcp") < 0, SELL).otherwise(BUY)


def train(trades: DataFrame) -> LogisticRegressionModel | None:
    """Fit a model on the trades that have a side, or return ``None`` if there are none.

    Trades are counted per feature combination and the counts are used as sample weights. This is
    equivalent to fitting on all trades, but the cost per iteration is independent of data volume.
    """
    counts = materialize(
        trades.filter(has_side(F.col("a")))
        .groupBy(
            _features().alias("features"),
            (F.col("a") == BUY).cast("double").alias("label"),
        )
        .agg(F.count("*").alias("weight")),
        "side_counts",
    )
    if counts.isEmpty():
        return None
    estimator = LogisticRegression(
        family="binomial", weightCol="weight", regParam=1e-4, tol=1e-4
    )
    return estimator.fit(counts.withColumn("features", array_to_vector("features")))


def predict(trades: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add ``buy_probability`` and ``predicted_side``, using the tick rule if there is no model."""
    if model is None:
        scored = trades
        probability = (tick_rule() == BUY).cast("double")
    else:
        scored = model.transform(
            trades.withColumn("features", array_to_vector(_features()))
        )
        probability = vector_to_array("probability")[1]
    side = F.when(F.col("buy_probability") >= 0.5, BUY).otherwise(SELL)
    with_probability = scored.select(
        *trades.columns, probability.alias("buy_probability")
    )
    return with_probability.withColumn("predicted_side", side)


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and the tick rule on trades with a side."""
    side = F.col("a")
    return predictions.filter(has_side(side)).agg(
        F.count("*").alias("n_trades"),
        F.avg((F.col("predicted_side") == side).cast("double")).alias("model_accuracy"),
        F.avg((tick_rule() == side).cast("double")).alias("rule_accuracy"),
    )


def train_and_score(trades: DataFrame, is_held_out: Column, target: str) -> DataFrame:
    """Train a model, save it to ``<target>/model``, then reload it and score the held-out trades.

    The holdout accuracy of the model and the tick rule is written to ``<target>/report``.
    """
    model = train(trades.filter(~is_held_out))
    if model is not None:
        model.save(f"{target}/model")
        model = LogisticRegressionModel.load(f"{target}/model")
    predictions = materialize(predict(trades.filter(is_held_out), model), "sides")
    compute_accuracy(predictions).write.parquet(f"{target}/report")
    return predictions
