"""Forecast the volume of a stock's next bar and whether it closes higher.

To prevent look-ahead bias, features use no future data. An example is used for training only if
both its own bar and the bar that provides its label are dated before the cutoff.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from wickline.functions.signals import DAILY_LIMIT, UNCLASSIFIED
from wickline.operators.candles import with_candle_class
from wickline.operators.histories import (
    by_date,
    lead_by_stock,
    trailing_window,
    lag_by_stock,
)
from wickline.operators.latest import STOCK_DAY

_MIN_PROBABILITY = 1e-6
_MAX_LOG_CHANGE = 20.0


def _clip(value: Column, lower: float, upper: float) -> Column:
    """Clip the value to the given bounds, treating null as 0."""
    return greatest(least(coalesce(value, lit(0.0)), lit(upper)), lit(lower))


def clipped_log_return(end_price: Column, start_price: Column) -> Column:
    """Compute the log return, clipped to the daily limit so bad prices do not distort models."""
    return _clip(log(try_divide(end_price, start_price)), -DAILY_LIMIT, DAILY_LIMIT)


def _build_examples(
    bars: DataFrame, features: Mapping[str, Column], **extra_cols: Column
) -> DataFrame:
    feature_cols = (
        value.cast("double").alias(f"x_{name}") for name, value in features.items()
    )
    extra_cols["label_date"] = lead_by_stock("trade_date")
    return bars.select(
        *STOCK_DAY,
        *feature_cols,
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def filter_labeled_before(examples: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the examples whose label was known before the cutoff date."""
    return examples.filter(col("label_date") < cutoff_date)


def _fit(
    examples: DataFrame, estimator: Estimator, neutral_labels: list[float]
) -> PipelineModel:
    """Fit a pipeline, adding neutral rows with all-zero features so any input yields a model."""
    feature_cols = [name for name in examples.columns if name.startswith("x_")]
    neutral_rows = examples.sparkSession.range(0, 1, 1, 1).select(
        *(lit(0.0).alias(name) for name in feature_cols),
        explode(lit(neutral_labels)).alias("label"),
    )
    stages = [VectorAssembler(inputCols=feature_cols, outputCol="features"), estimator]
    return Pipeline(stages=stages).fit(
        examples.select(*neutral_rows.columns).union(neutral_rows)
    )


def build_rise_examples(traded_bars: DataFrame) -> DataFrame:
    """Build technical indicator features per bar, labelled by whether the next close is higher."""
    close = col("close_price")
    log_return = col("move")
    volume = col("volume")
    k = col("k_value")
    d = col("d_value")
    recent_window = trailing_window(10)
    features = {
        "move": log_return,
        "relative_move": _clip(
            try_divide(log_return, avg(F.abs(log_return)).over(recent_window)), -4, 4
        ),
        "move_before": coalesce(lag_by_stock(log_return), lit(0.0)),
        "body": clipped_log_return(close, col("open_price")),
        "candle_class": when(col("up_down") == UNCLASSIFIED, 0).otherwise(
            col("up_down")
        ),
        "above_ma5": clipped_log_return(close, avg(close).over(trailing_window(5))),
        "above_ma10": clipped_log_return(close, avg(close).over(recent_window)),
        "flat_days": avg((log_return == 0).cast("int")).over(recent_window),
        "oscillator": _clip(k / 50 - 1, -1, 1),
        "oscillator_lead": _clip((k - d) / 50, -1, 1),
        "volume": _clip(
            log(try_divide(volume, avg(volume).over(recent_window))), -3, 3
        ),
    }
    bars = with_candle_class(traded_bars).withColumn(
        "move", clipped_log_return(close, lag_by_stock(close))
    )
    return _build_examples(
        bars, features, label=(lead_by_stock(close) > close).cast("double")
    )


def fit_rise_model(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression on labelled examples."""
    regression = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
    return _fit(examples, regression, neutral_labels=[0.0, 1.0])


def predict_rise_probabilities(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Predict the ``probability`` of a higher next close, with the outcome in ``rose`` if known."""
    rise_probability = vector_to_array(col("probability"))[1]
    return model.transform(examples).select(
        *STOCK_DAY,
        _clip(rise_probability, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY).alias(
            "probability"
        ),
        col("label").cast("boolean").alias("rose"),
    )


def compute_log_losses(
    predictions: DataFrame, training_examples: DataFrame
) -> DataFrame:
    """Compute the log loss of the model and of a baseline that predicts the training base rate."""

    def log_loss(probability: Column) -> Column:
        return avg(-log(when(col("rose"), probability).otherwise(1 - probability)))

    return (
        predictions.filter(col("rose").isNotNull())
        .withColumn("share", training_examples.agg(avg("label")).scalar())
        .agg(
            log_loss(col("probability")).alias("model"),
            log_loss(col("share")).alias("baseline"),
        )
    )


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Build features for each bar with positive volume, labelled with the next change in volume.

    Features compare lagged and average volumes with the current volume. Features and label are log
    differences, so one model covers both low-volume and high-volume stocks.
    """
    log_volume = col("level")
    features = {
        "day_before": coalesce(lag_by_stock(log_volume), log_volume) - log_volume,
        "last_week": avg(log_volume).over(trailing_window(5)) - log_volume,
        "last_month": avg(log_volume).over(trailing_window(20)) - log_volume,
        "whole_history": avg(log_volume).over(by_date()) - log_volume,
    }
    return _build_examples(
        bars.filter(col("volume") > 0).withColumn("level", log("volume")),
        features,
        label=lead_by_stock(log_volume) - log_volume,
        volume=col("volume"),
        next_volume=lead_by_stock("volume"),
    )


def fit_volume_model(examples: DataFrame) -> PipelineModel:
    """Fit a linear regression on labelled examples in a single pass."""
    regression = LinearRegression(regParam=1e-3, solver="normal")
    return _fit(examples, regression, neutral_labels=[0.0])


def forecast_volumes(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return the next volume's ``forecast`` and actual value, if known, per bar with volume."""
    log_change = _clip(col("prediction"), -_MAX_LOG_CHANGE, _MAX_LOG_CHANGE)
    return model.transform(examples).select(
        *STOCK_DAY,
        (col("volume") * exp(log_change)).alias("forecast"),
        "next_volume",
        "volume",
    )


def compute_mean_squared_log_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared log error of the model and of a naive last-value baseline."""

    def msle(prediction_col: str) -> Column:
        return avg((log(prediction_col) - log("next_volume")) ** 2)

    return forecasts.agg(
        msle("forecast").alias("model"), msle("volume").alias("baseline")
    )
