"""Similarity search over stock returns and chart shapes."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    dayofyear,
    element_at,
    explode,
    expr,
    flatten,
    get,
    least,
    lit,
    nanvl,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from wickline.functions.evaluation import evaluate_once
from wickline.functions.times import in_year
from wickline.operators.histories import compute_log_returns
from wickline.operators.neighbours import NeighbourSearch
from wickline.session import checkpoint

DAYS_IN_YEAR = 366
SHAPE_BARS = 20

# Tolerances for approximate matches: additive for similarity, multiplicative for distance.
SIMILARITY_SLACK = 0.02
DISTANCE_SLACK = 1.2


def _by_day_of_year(daily_returns: Column) -> Column:
    """Convert returns sorted by day to a dense day-of-year array, with null for missing days."""

    def repeat_null(count: Column) -> Column:
        return array_repeat(lit(None).cast("double"), count)

    def pad_preceding_gap(entry: Column, index: Column) -> Column:
        gap_days = entry.day - coalesce(get(daily_returns, index - 1).day, lit(0)) - 1
        return concat(repeat_null(gap_days), array(nanvl(entry.log_return, lit(None))))

    trailing_nulls = repeat_null(DAYS_IN_YEAR - element_at(daily_returns, -1).day)
    return concat(flatten(transform(daily_returns, pad_preceding_gap)), trailing_nulls)


def build_return_vectors(traded_bars: DataFrame, year: int) -> DataFrame:
    """Build a log return ``vector`` for each stock with returns in ``year``.

    The vector has an entry for each day of the year, null where the stock has no return.
    ``returns`` is the number of returns, and ``moved`` is true if any of them is nonzero.
    """
    daily_returns = collect_list(
        struct(dayofyear("trade_date").alias("day"), "log_return")
    )
    return (
        compute_log_returns(traded_bars)
        .filter(in_year(col("trade_date"), year))
        .groupBy("stock_code")
        .agg(
            F.count("*").alias("returns"),
            bool_or(col("log_return") != 0).alias("moved"),
            sort_array(daily_returns).alias("vector"),
        )
        .withColumn("vector", _by_day_of_year(col("vector")))
    )


def find_similar_movers(
    vectors: DataFrame, top_k: int, min_returns: int, **search_options: float
) -> DataFrame:
    """Find the ``top_k`` neighbours by cosine similarity for each stock with enough returns."""
    eligible = vectors.filter((col("returns") >= min_returns) & col("moved"))
    stock_vectors = checkpoint(eligible.select("stock_code", "vector"))
    search = NeighbourSearch(
        top_k,
        lambda best_similarity: best_similarity - SIMILARITY_SLACK,
        **search_options
    )
    return search.run(stock_vectors, stock_vectors).select(
        "stock_code",
        col("rank").alias("neighbour_rank"),
        col("match_stock_code").alias("neighbour_code"),
        "similarity",
    )


def find_similar_charts(
    traded_bars: DataFrame, window_size: int = SHAPE_BARS, **search_options: float
) -> DataFrame:
    """Match each stock's latest shape to the nearest shape in any other stock's history.

    A shape is a standardised window of closing prices. All shapes have the same length, so the
    nearest has the highest cosine similarity, and squared distance is proportional to 1 minus that
    similarity.
    """
    # The search reads the shapes several times. Checkpoint the much smaller histories instead.
    sorted_bars = sort_array(collect_list(struct("trade_date", "close_price")))
    histories = checkpoint(
        traded_bars.groupBy("stock_code").agg(
            sorted_bars["trade_date"].alias("dates"),
            sorted_bars["close_price"].alias("closes"),
        )
    )

    def extract_shapes(end_positions: Column) -> DataFrame:
        end = col("end")
        return (
            histories.withColumn("end", explode(end_positions))
            .filter(end >= window_size)
            .withColumn("end_date", element_at("dates", end))
            .withColumn(
                "vector",
                evaluate_once(F.slice("closes", end - (window_size - 1), window_size)),
            )
            .filter(array_min("vector") < array_max("vector"))
            .select("stock_code", "end_date", "vector")
        )

    shapes = extract_shapes(sequence(lit(1), size("closes")))
    # A window that starts at or after the last price change is flat.
    change_indices_sql = (
        "transform(closes, (close, i) -> if(close != get(closes, i - 1), i, 0))"
    )
    last_end = least(
        array_max(expr(change_indices_sql)) + (window_size - 1), size("closes")
    )
    latest_shapes = checkpoint(extract_shapes(array(last_end)))
    search = NeighbourSearch(
        1,
        lambda best_similarity: 1 - DISTANCE_SLACK**2 * (1 - best_similarity),
        centred=True,
        **search_options
    )
    return search.run(latest_shapes, shapes).select(
        "stock_code",
        "end_date",
        col("match_stock_code").alias("match_code"),
        "match_end_date",
        (col("distance") * math.sqrt(window_size)).alias("distance"),
    )
