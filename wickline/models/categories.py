"""Predict a stock's category by comparing its daily returns with those of each category.

This is a leave-one-out nearest-centroid classifier: each stock is excluded from its own category's
centroid, so its label cannot leak into its prediction. The cost scales with returns times
categories, and no pairwise comparison of stocks is needed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from wickline.models.forecasts import clipped_log_return
from wickline.operators.histories import lag_by_stock
from wickline.operators.latest import with_listing
from wickline.operators.skew import skew_join
from wickline.session import checkpoint, materialize

MIN_BARS = 120

# Fixed-point scale for returns, relative to the stock's mean absolute return. Integer sums are
# exact, so subtracting a stock from its category's total leaves no rounding error.
_RESOLUTION = 10_000


def _compute_scaled_returns(traded_bars: DataFrame, min_bars: int) -> DataFrame:
    stock_window = Window.partitionBy("stock_code")
    daily_return = col("move")
    scaled = try_divide(
        daily_return * _RESOLUTION, avg(F.abs(daily_return)).over(stock_window)
    )
    return (
        traded_bars.withColumn(
            "move", clipped_log_return(col("close_price"), lag_by_stock("close_price"))
        )
        .withColumns(
            {"bars": count("*").over(stock_window), "move": scaled.cast("bigint")}
        )
        .filter(col("bars") >= min_bars)
        .select("stock_code", "trade_date", zeroifnull(daily_return).alias("move"))
    )


def _compute_affinities(returns: DataFrame) -> DataFrame:
    """Score each stock's similarity to each category using market-adjusted returns."""
    date_window = Window.partitionBy("trade_date")
    category_totals = materialize(
        returns.groupBy("trade_date", col("category").alias("candidate"))
        .agg(F.sum("move").alias("total"), count("*").alias("members"))
        .withColumn(
            "market",
            F.sum("total").over(date_window) / F.sum("members").over(date_window),
        )
        .filter(col("candidate").isNotNull())
    )
    is_member = col("category").eqNullSafe(col("candidate")).cast("int")
    peer_count = col("members") - is_member
    centroid = (col("total") - is_member * col("move")) / peer_count - col("market")
    dot_product = F.sum((col("move") - col("market")) * centroid)
    return (
        skew_join(returns, category_totals, ["trade_date"], "stock_code")
        .filter(peer_count > 0)
        .groupBy("stock_code", "candidate")
        .agg(
            try_divide(dot_product, sqrt(F.sum(centroid * centroid))).alias("affinity")
        )
    )


def predict_categories(
    traded_bars: DataFrame, stock_list: DataFrame, min_bars: int = MIN_BARS
) -> DataFrame:
    """Return ``listed_category`` and ``predicted_category`` for each stock with enough bars.

    A stock with no dates in common with any listed stock falls back to the most frequent category
    among the other stocks.
    """
    returns = checkpoint(
        with_listing(
            _compute_scaled_returns(traded_bars, min_bars),
            stock_list,
            "category",
            blank=None,
        )
    )
    stocks = returns.select("stock_code", "category").distinct()
    best_matches = (
        _compute_affinities(returns)
        .groupBy("stock_code")
        .agg(F.max(struct("affinity", "candidate"))["candidate"].alias("followed"))
    )
    category_counts = (
        stocks.filter(col("category").isNotNull()).groupBy("category").count()
    )
    top_two_categories = category_counts.orderBy(desc("count"), desc("category")).limit(
        2
    )
    fallback_category = expr(
        "array_max(filter("
        "transform(largest, c -> struct(c.count - int(c.category <=> category) AS n, c.category)),"
        "c -> c.n > 0)).category"
    )
    return (
        stocks.join(best_matches, "stock_code", "left")
        .withColumn(
            "largest", top_two_categories.agg(collect_list(struct("*"))).scalar()
        )
        .select(
            "stock_code",
            col("category").alias("listed_category"),
            coalesce("followed", fallback_category).alias("predicted_category"),
        )
    )


def compute_accuracy_metrics(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of the model and of a majority-class baseline on listed stocks."""
    correct_count = count_if(col("listed_category") == col("predicted_category"))
    return (
        predictions.filter(col("listed_category").isNotNull())
        .groupBy("listed_category")
        .agg(count("*").alias("stocks"), correct_count.alias("hits"))
        .agg(
            (F.sum("hits") / F.sum("stocks")).alias("model"),
            (F.max("stocks") / F.sum("stocks")).alias("baseline"),
        )
    )
