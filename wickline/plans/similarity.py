"""Correlation grouping and similarity search across stocks."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators.comovement import find_correlated_groups
from wickline.operators.market import MIN_RETURNS
from wickline.operators.similarity import (
    SHAPE_BARS,
    find_similar_charts,
    build_return_vectors,
    find_similar_movers,
)
from wickline.plans.inputs import read_traded_bars
from wickline.sources.warehouse import Warehouse


def comovement_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = 2024,
    min_correlation: float = 0.8
) -> DataFrame:
    """Group correlated stocks within each category, so screens do not double-count a price move.

    Two stocks are linked if their return correlation reaches ``min_correlation`` over at least 60
    shared dates in the year. Each group is a connected component, identified by its smallest stock
    code. The result is exact.
    """
    store = Warehouse(spark, data_dir)
    vectors = build_return_vectors(read_traded_bars(store), year)
    return find_correlated_groups(
        vectors, store.read("stock_list"), MIN_RETURNS, min_correlation
    )


def similar_stocks(
    spark: SparkSession, data_dir: str, *, year: int = 2024, count: int = 5
) -> DataFrame:
    """Find each stock's nearest neighbours by daily returns across the whole market.

    ``similarity`` is the exact cosine similarity of the year's returns. The neighbour search is
    approximate: it aims for 97% of results to be within 0.02 of the best similarity.
    """
    vectors = build_return_vectors(read_traded_bars(Warehouse(spark, data_dir)), year)
    return find_similar_movers(vectors, count, MIN_RETURNS)


def similar_chart_shapes(
    spark: SparkSession, data_dir: str, *, bars: int = SHAPE_BARS
) -> DataFrame:
    """Match each stock's latest window of bars to a similar window in another stock's history.

    ``distance`` is the exact distance between standardised closes. The search is approximate:
    it aims for 97% of matches to be within 1.2 times the minimum distance.
    """
    return find_similar_charts(read_traded_bars(Warehouse(spark, data_dir)), bars)
