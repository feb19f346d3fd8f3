"""Group stocks within a category whose returns are strongly correlated.

Two stocks are compared on their overlapping dates, which vary by pair, so no index can prune pairs
exactly. Instead, each category is split into blocks, and each pair of blocks is compared by matrix
multiplication in its own task. The task returns a spanning forest with at most one edge per stock,
which preserves connectivity however many of its pairs are correlated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wickline.operators.components import connected_components
from wickline.operators.latest import with_listing
from wickline.operators.neighbours import to_matrix
from wickline.operators.skew import skew_join
from wickline.session import checkpoint

BLOCK_STOCKS = 2048
_CHUNK_ROWS = 256

# Variance below this fraction of the sum of squares counts as rounding error in a constant series.
_EPSILON = 1e-12


def _correlation_mask(
    left: np.ndarray, right: np.ndarray, min_dates: int, min_correlation: float
) -> np.ndarray:
    """Return a mask of the left/right pairs that meet both thresholds on shared non-NaN dates."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float).T
    x, y = np.nan_to_num(left), np.nan_to_num(right).T
    num_dates = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    squares_x = num_dates * (x**2 @ has_y)
    squares_y = num_dates * (has_x @ y**2)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    has_variance = (scaled_var_x > _EPSILON * squares_x) & (
        scaled_var_y > _EPSILON * squares_y
    )
    min_scaled_cov = min_correlation * np.sqrt(np.abs(scaled_var_x * scaled_var_y))
    return (
        (num_dates >= min_dates)
        & has_variance
        & (num_dates * (x @ y) - sum_x * sum_y >= min_scaled_cov)
    )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge the components of each ``src``/``dst`` pair and return every node's union-find root."""
    while (roots[src] != roots[dst]).any():
        edge_roots = np.stack([roots[src], roots[dst]])
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_spanning_edges(
    block_pair: pa.Table, min_dates: int, min_correlation: float
) -> pa.Table:
    series = to_matrix(block_pair["vector"])
    series = series[:, np.isfinite(series).any(axis=0)]
    series = series - np.nanmean(series, axis=1, keepdims=True)
    block_ids = block_pair["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == block_pair[side][0].as_py())
        for side in ("low", "high")
    )
    roots = np.arange(len(series))
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = left[start : start + _CHUNK_ROWS]
        chunk_idx, right_idx = np.nonzero(
            _correlation_mask(series[chunk], series[right], min_dates, min_correlation)
        )
        roots = _union_components(roots, chunk[chunk_idx], right[right_idx])
    children = np.flatnonzero(roots != np.arange(len(roots)))
    codes = block_pair["stock_code"]
    return pa.table({"one": codes.take(children), "other": codes.take(roots[children])})


def find_correlated_groups(
    vectors: DataFrame,
    stock_list: DataFrame,
    min_dates: int,
    min_correlation: float,
    block_size: int = BLOCK_STOCKS,
) -> DataFrame:
    """Return the minimum stock code and size of each stock's component in the correlation graph."""
    stocks = checkpoint(with_listing(vectors, stock_list, "category", blank=None))
    eligible_stocks = stocks.filter(
        col("category").isNotNull() & (col("returns") >= min_dates)
    )
    block_counts = eligible_stocks.groupBy("category").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    edges = (
        skew_join(eligible_stocks, block_counts, ["category"], "stock_code")
        .withColumn("block", pmod(xxhash64("stock_code"), "blocks"))
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .groupBy("category", "low", "high")
        .applyInArrow(
            lambda block_pair: _build_spanning_edges(
                block_pair, min_dates, min_correlation
            ),
            "one string, other string",
        )
    )
    members = connected_components(edges).toDF("stock_code", "group_code")
    group_sizes = members.groupBy("group_code").agg(
        (count("*") + 1).alias("group_size")
    )
    return (
        stocks.join(members, "stock_code", "left")
        .withColumn("group_code", coalesce("group_code", "stock_code"))
        .transform(skew_join, group_sizes, ["group_code"], "stock_code", "left")
        .select("stock_code", "group_code", "group_size")
        .fillna({"group_size": 1})
    )
