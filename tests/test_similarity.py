"""Test similarity search and grouping against brute-force results."""

import math
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests import samples
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    land,
    get_physical_plan,
    collect_sorted_rows,
)
from wickline.operators.comovement import find_correlated_groups
from wickline.operators.components import connected_components
from wickline.operators.neighbours import NeighbourSearch
from wickline.operators.similarity import (
    find_similar_charts,
    build_return_vectors,
    find_similar_movers,
)
from wickline.plain_sql import build_statement
from wickline.plans.inputs import read_traded_bars
from wickline.plans.similarity import similar_chart_shapes, similar_stocks
from wickline.sources.warehouse import Warehouse


def traded_bars(data_dir: str) -> pd.DataFrame:
    return (
        connect_duckdb(data_dir)
        .sql(build_statement("traded_bars"))
        .order("stock_code, trade_date")
        .df()
    )


def close_neighbour_ratio(
    neighbours: pd.DataFrame, data_dir: str, tolerance: float
) -> float:
    bars = traded_bars(data_dir).query("trade_date.dt.year == 2024")
    bars = bars.assign(move=np.log(bars.close_price / bars.close_before))
    returns = bars.pivot(index="trade_date", columns="stock_code", values="move")
    returns = returns.loc[
        :, (returns.count() >= 60) & (returns.abs().sum() > 0)
    ].fillna(0)
    unit_vectors = returns / np.linalg.norm(returns, axis=0)
    cosines = unit_vectors.T @ unit_vectors
    assert set(neighbours.stock_code) == set(cosines)
    within_tolerance = []
    for code, rows in neighbours.sort_values("neighbour_rank").groupby("stock_code"):
        similarities = cosines[code].drop(code)
        top_similarities = similarities.nlargest(5).to_numpy()
        assert list(rows.neighbour_rank) == list(range(1, len(top_similarities) + 1))
        assert rows.neighbour_code.is_unique and rows.similarity.is_monotonic_decreasing
        np.testing.assert_allclose(
            rows.similarity, similarities[rows.neighbour_code], atol=1e-12
        )
        within_tolerance += list(rows.similarity >= top_similarities - tolerance)
    return np.mean(within_tolerance)


def close_shape_ratio(
    matches: pd.DataFrame, data_dir: str, max_distance_ratio: float
) -> float:
    keys, windows = [], []
    for code, bars in traded_bars(data_dir).groupby("stock_code"):
        closes, dates = bars.close_price.to_numpy(), list(bars.trade_date.dt.date)
        ends = [
            end for end in range(20, len(bars) + 1) if np.ptp(closes[end - 20 : end])
        ]
        keys += [(code, dates[end - 1]) for end in ends]
        windows += [closes[end - 20 : end] for end in ends]
    shapes = np.array(windows)
    shapes = (shapes - shapes.mean(axis=1, keepdims=True)) / shapes.std(
        axis=1, keepdims=True
    )
    index_by_key = {key: n for n, key in enumerate(keys)}
    stock_codes = np.array([code for code, _ in keys])
    assert sorted(zip(matches.stock_code, matches.end_date)) == sorted(
        dict(keys).items()
    )
    within_tolerance = []
    for row in matches.itertuples():
        query_idx = index_by_key[row.stock_code, row.end_date]
        match_idx = index_by_key[row.match_code, row.match_end_date]
        assert row.match_code != row.stock_code
        assert row.distance == pytest.approx(
            np.linalg.norm(shapes[query_idx] - shapes[match_idx]), abs=1e-9
        )
        nearest_idx = np.where(
            stock_codes == row.stock_code, -np.inf, shapes @ shapes[query_idx]
        ).argmax()
        within_tolerance.append(
            row.distance
            <= max_distance_ratio
            * np.linalg.norm(shapes[query_idx] - shapes[nearest_idx])
            + 1e-6
        )
    return np.mean(within_tolerance)


def generate_log_returns(seed: int, steps: int = 100) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.02, steps)


def make_bars_from_returns(
    code: str, log_returns: np.ndarray, first: int = 0
) -> list[samples.Record]:
    return samples.bars(code, 50 * np.exp(np.cumsum(log_returns)), first)


@pytest.fixture(scope="module")
def odd_market(tmp_path_factory) -> str:
    """Build an edge-case dataset in which a third of the stocks have identical returns.

    Others form a correlation chain, have constant prices or barely overlap in time.
    """
    angles = [step * 0.45 for step in range(7)]
    returns_by_stock = {
        **{f"copy {n}": generate_log_returns(0) for n in range(12)},
        **{
            f"chain {a}": math.cos(a) * generate_log_returns(1)
            + math.sin(a) * generate_log_returns(2)
            for a in angles
        },
        **{f"loner {n}": generate_log_returns(10 + n) for n in range(10)},
        **dict.fromkeys(("flat", "also flat"), np.zeros(100)),
        "falls asleep": np.append(generate_log_returns(3, 30), np.zeros(70)),
        "short": generate_log_returns(0, 60),
        "unlisted": generate_log_returns(0),
    }
    bars = [
        bar
        for code, returns in returns_by_stock.items()
        for bar in make_bars_from_returns(code, returns)
    ]
    bars += make_bars_from_returns(
        "wakes up", np.append(np.zeros(65), generate_log_returns(4, 30)), first=35
    )
    bars += [
        samples.make_bar("loner 0", 50, None),
        samples.make_bar("loner 1", 50, 0.0),
    ]
    codes = [*returns_by_stock, "wakes up"]
    categories = ["" if code == "unlisted" else "steel" for code in codes]
    listings = [
        {"entry_id": n, "stock_code": code, "category": category}
        for n, (code, category) in enumerate(zip(codes, categories))
    ]
    return land(
        str(tmp_path_factory.mktemp("alike")), daily_bars=bars, stock_list=listings
    )


def test_search_is_exact_when_data_fits_in_one_cell(spark, odd_market):
    stocks_df = similar_stocks(spark, odd_market)
    shapes_df = similar_chart_shapes(spark, odd_market)
    assert close_neighbour_ratio(stocks_df.toPandas(), odd_market, 1e-12) == 1
    assert close_shape_ratio(shapes_df.toPandas(), odd_market, 1) == 1


def test_similarity_jobs_find_near_optimal_matches(spark, large_market):
    stocks_df = similar_stocks(spark, large_market)
    shapes_df = similar_chart_shapes(spark, large_market)
    assert close_neighbour_ratio(stocks_df.toPandas(), large_market, 0.02) >= 0.9
    assert close_shape_ratio(shapes_df.toPandas(), large_market, 1.2) >= 0.9


@pytest.mark.parametrize(("market", "rows"), [("odd_market", 5), ("large_market", 20)])
def test_approximate_search_finds_near_optimal_neighbours(spark, request, market, rows):
    data_dir = request.getfixturevalue(market)
    vectors_df = build_return_vectors(
        read_traded_bars(Warehouse(spark, data_dir)), 2024
    )
    neighbours_df = find_similar_movers(
        vectors_df, 5, 60, cell_rows=rows, tile_rows=2 * rows
    )
    assert close_neighbour_ratio(neighbours_df.toPandas(), data_dir, 0.02) >= 0.9


def test_approximate_search_finds_near_optimal_shapes(spark, medium_market):
    bars_df = read_traded_bars(Warehouse(spark, medium_market))
    matches_df = find_similar_charts(bars_df, cell_rows=100, tile_rows=300)
    assert close_shape_ratio(matches_df.toPandas(), medium_market, 1.2) >= 0.9


def test_stock_in_sparse_cell_still_gets_k_neighbours(spark, medium_market):
    vectors_df = build_return_vectors(
        read_traded_bars(Warehouse(spark, medium_market)), 2024
    )
    neighbours = find_similar_movers(
        vectors_df, 5, 60, cell_rows=4, quality=0
    ).toPandas()
    assert 0 < close_neighbour_ratio(neighbours, medium_market, 0.02) < 1


def test_shape_vectors_are_shuffled_only_into_searched_cells(
    spark, data, written_plans
):
    land(
        data,
        daily_bars=[
            bar
            for n in range(5)
            for bar in make_bars_from_returns(f"S{n}", generate_log_returns(n))
        ],
    )
    matches = similar_chart_shapes(spark, data).toPandas()
    assert close_shape_ratio(matches, data, 1) == 1
    shuffle_pattern = r"\) Exchange\nInput .*vector#.*\nArguments: hashpartitioning"
    query_and_corpus_shuffles = 2
    assert (
        len(re.findall(shuffle_pattern, "".join(written_plans)))
        == query_and_corpus_shuffles
    )


def test_short_price_histories_have_no_matches(spark, data):
    land(
        data,
        daily_bars=make_bars_from_returns("A", generate_log_returns(0, 19))
        + make_bars_from_returns("B", generate_log_returns(1, 19)),
    )
    assert similar_stocks(spark, data).isEmpty()
    assert similar_chart_shapes(spark, data).isEmpty()


def test_return_vectors_are_indexed_by_day_without_python_udfs(spark, data):
    closes = {0: 1.0, 1: 2.0, 4: 1.0, 365: 1.0}
    bars = [samples.make_bar("A", offset, close) for offset, close in closes.items()]
    land(data, daily_bars=bars + samples.bars("B", [3.0, 3.0], first=-1))
    vectors_df = build_return_vectors(read_traded_bars(Warehouse(spark, data)), 2024)
    assert {row.stock_code: row.vector for row in vectors_df.collect()} == {
        "A": pytest.approx(
            [None, math.log(2), None, None, -math.log(2), *[None] * 360, 0]
        ),
        "B": [0, *[None] * 365],
    }
    assert not re.search("Python|Arrow", get_physical_plan(vectors_df))


def test_full_tile_search_has_bounded_peak_memory():
    vectors = np.random.default_rng(0).normal(size=(4096, 366))
    tile_keys = dict.fromkeys(("cell", "band", "shard"), np.zeros(len(vectors)))
    codes = [str(n) for n in range(len(vectors))]
    tile = pa.table({"stock_code": codes, "vector": list(vectors), **tile_keys})
    tracemalloc.start()
    try:
        matches = NeighbourSearch(5, lambda x: x)._tile_matches(tile, tile)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        set(matches["stock_code"].to_pylist()) == set(codes)
        and peak_bytes < 3 * vectors.nbytes
    )


def test_single_stock_has_no_neighbours(spark, data):
    land(data, daily_bars=make_bars_from_returns("A", generate_log_returns(0)))
    assert similar_stocks(spark, data).isEmpty()
    assert similar_chart_shapes(spark, data).isEmpty()


@pytest.mark.parametrize("block_stocks", [3, 1000])
def test_correlated_groups_are_independent_of_block_size(
    spark, odd_market, block_stocks
):
    warehouse = Warehouse(spark, odd_market)
    vectors_df = build_return_vectors(read_traded_bars(warehouse), 2024)
    groups_df = find_correlated_groups(
        vectors_df, warehouse.read("stock_list"), 60, 0.8, block_stocks
    )
    assert_matches_sql(groups_df, "comovement_groups", odd_market)
    assert set(collect_sorted_rows(groups_df, "group_size")) == {(1,), (7,), (12,)}


def test_connected_components_span_long_chains(spark):
    chain = random.Random(3).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert collect_sorted_rows(components_df) == [
        *((node, 0) for node in range(1, 200)),
        (501, 500),
    ]
