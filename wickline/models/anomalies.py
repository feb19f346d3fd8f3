"""Detect likely feed errors in live quotes by comparing them with per-stock profiles.

Profiles use quartiles, which are robust to the errors themselves. Each symptom's score is
normalised by the stock's tolerance, so a score of 1 or more indicates an anomaly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    lit,
    log,
    log2,
    nullifzero,
    percentile_approx,
    when,
)

from wickline.functions.signals import DAILY_LIMIT
from wickline.functions.times import seconds_between
from wickline.operators.calendar import infer_calendar, with_open_flag
from wickline.operators.latest import STOCK, STOCK_DAY
from wickline.operators.quotes import POLL_ORDER
from wickline.operators.sequences import with_previous
from wickline.operators.skew import skew_join
from wickline.session import checkpoint
from wickline.sources.polls import deduplicate_polls, get_valid_quotes

# The trading session, 09:00 to 13:30, in seconds since midnight.
SESSION_OPEN_SECONDS = 9 * 3600
SESSION_CLOSE_SECONDS = 13 * 3600 + 30 * 60

# A quote whose last trade is at most this many seconds old shows that the market is open.
FRESH_SECONDS = 300

# Tolerances are this many interquartile ranges, but never less than the minimums below.
IQR_MULTIPLIER = 6
MIN_MOVE_TOLERANCE = 1.5 * DAILY_LIMIT
MIN_RANGE_TOLERANCE = 0.01
MIN_AGE_TOLERANCE = 30
REWIND_TOLERANCE = 10

_PERCENTILE_ACCURACY = 200


def _seconds_of_day(timestamp: Column) -> Column:
    return seconds_between(col("trade_date").cast("timestamp_ntz"), timestamp).cast(
        "double"
    )


def extract_quote_features(polls: DataFrame) -> DataFrame:
    """Extract the features used for profiling and scoring from each valid quote.

    ``move`` is the log return from the previous close, ``excess`` is the log distance outside the
    day's high-low range, and ``age`` is the seconds since the last trade during a session.
    """
    log_price, log_low, log_high, log_previous_close = (
        log(name) for name in ("z", "l", "h", "y")
    )
    polled, traded = col("polled"), col("traded")
    traded_at = concat_ws(" ", "trade_date", "trade_time").try_cast("timestamp_ntz")
    quotes = deduplicate_polls(
        get_valid_quotes(polls),
        *STOCK_DAY,
        "polled_at",
        "trade_time",
        "z",
        "y",
        "h",
        "l",
    )
    features = checkpoint(
        quotes.select(
            *STOCK_DAY,
            *POLL_ORDER,
            "z",
            (log_price - log_previous_close).alias("move"),
            greatest(log_price - log_high, log_low - log_price, lit(0.0)).alias(
                "excess"
            ),
            _seconds_of_day(col("polled_at")).alias("polled"),
            nullifzero(_seconds_of_day(traded_at)).alias("traded"),
        ).withColumn(
            "polled",
            when(polled.between(SESSION_OPEN_SECONDS, SESSION_CLOSE_SECONDS), polled),
        )
    )
    calendar = infer_calendar(
        features.filter((polled - traded).between(0, FRESH_SECONDS))
    )
    is_live = col("is_open") & (traded <= polled)
    return with_open_flag(features, calendar).withColumns(
        {"age": when(is_live, polled - traded), "traded": when(is_live, traded)}
    )


def build_stock_profiles(features: DataFrame) -> DataFrame:
    """Compute the median and interquartile range of log returns and quote ages per stock."""
    aggregations = []
    for feature in ("move", "age"):
        quartiles = percentile_approx(feature, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
        aggregations.append(quartiles[1].alias(f"usual_{feature}"))
        aggregations.append((quartiles[2] - quartiles[0]).alias(f"{feature}_spread"))
    return features.groupBy("stock_code").agg(count("*").alias("quotes"), *aggregations)


def score_quotes(features: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each quote's symptom scores, their maximum and the first symptom scoring 1 or more."""

    def scaled_deviation(feature: str, min_tolerance: float) -> Column:
        tolerance = greatest(
            IQR_MULTIPLIER * col(f"{feature}_spread"), lit(min_tolerance)
        )
        return (col(feature) - col(f"usual_{feature}")) / tolerance

    symptoms = {
        "price_slip": F.abs(scaled_deviation("move", MIN_MOVE_TOLERANCE)),
        "outside_range": col("excess")
        / greatest("move_spread", lit(MIN_RANGE_TOLERANCE)),
        "frozen": scaled_deviation("age", MIN_AGE_TOLERANCE),
        "rewound": log2(1 + (col("traded_before") - col("traded")) / REWIND_TOLERANCE),
    }
    scores = {
        f"{name}_score": greatest(score, lit(0.0)) for name, score in symptoms.items()
    }
    first_symptom = coalesce(
        *(when(col(f"{name}_score") >= 1, name) for name in symptoms)
    )
    return (
        skew_join(features, profiles, STOCK, "poll_id", "left")
        .transform(with_previous, STOCK_DAY, POLL_ORDER, col("traded"), "traded_before")
        .withColumns(scores)
        .select(
            "poll_id",
            "stock_code",
            "polled_at",
            "z",
            *scores,
            greatest(*scores).alias("anomaly_score"),
            first_symptom.alias("symptom"),
        )
    )
