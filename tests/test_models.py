"""Evaluate models on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pytest

from tests import samples
from tests.samples import make_bar, bars
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    land,
    stored_rows,
    collect_sorted_rows,
)
from wickline.models.clusters import FEATURE_COLUMNS
from wickline.plain_sql import build_statement
from wickline.plans import learning
from wickline.plans.upkeep import read_table


def get_bars_with_next_value(market_dir: str, column: str):
    """Return current bars where `column` is positive, with the next such bar's date and value."""
    return connect_duckdb(market_dir).sql(
        f"""SELECT stock_code, trade_date, {column} AS own, lead({column}) OVER by_date AS later,
                   lead(trade_date) OVER by_date AS later_date
            FROM ({build_statement("current_bars")}) WHERE {column} > 0
            WINDOW by_date AS (PARTITION BY stock_code ORDER BY trade_date)"""
    )


def test_rise_model_beats_base_rate(spark, medium_market, reports):
    predictions = collect_sorted_rows(learning.next_day_rise(spark, medium_market))
    actuals = get_bars_with_next_value(medium_market, "close_price")
    holdout = actuals.filter("trade_date >= '2024-07-01'")
    labels = holdout.select("stock_code, trade_date, later > own").fetchall()
    assert_same_rows([(*row[:2], row[3]) for row in predictions], labels)
    [(base_rate,)] = (
        actuals.filter("later_date < '2024-07-01'").avg("(later > own)::INT").fetchall()
    )
    y_prob, y_true = np.array([row[2:] for row in predictions if row[3] is not None]).T
    model_loss, baseline_loss = (
        -np.log(np.where(y_true, p, 1 - p)).mean() for p in (y_prob, base_rate)
    )
    assert model_loss < baseline_loss - 0.005
    [line] = reports()
    assert str(model_loss)[:8] in line and str(baseline_loss)[:8] in line


def test_volume_model_beats_naive_forecast(spark, medium_market, reports):
    predictions = collect_sorted_rows(learning.volume_forecast(spark, medium_market))
    holdout = get_bars_with_next_value(medium_market, "volume").filter(
        "trade_date >= '2024-07-01'"
    )
    actuals = sorted(holdout.select("stock_code, trade_date, own, later").fetchall())
    assert [(*row[:2], row[3]) for row in predictions] == [
        (*row[:2], row[3]) for row in actuals
    ]
    model_loss, baseline_loss = (
        np.mean(
            [
                np.log(predicted / actual) ** 2
                for *_, predicted, actual in rows
                if actual
            ]
        )
        for rows in (predictions, actuals)
    )
    assert model_loss < 0.9 * baseline_loss
    [line] = reports()
    assert str(model_loss)[:8] in line and str(baseline_loss)[:8] in line


@pytest.mark.parametrize("job", [learning.next_day_rise, learning.volume_forecast])
def test_forecasts_have_no_lookahead_and_saved_model_scores_new_bars(
    spark, rough_market, data, out, job
):
    cutoff = date(2024, 7, 10)
    all_bars = stored_rows(rough_market, "daily_bars")
    land(data, daily_bars=[row for row in all_bars if row["trade_date"] <= cutoff])
    initial_df = job(spark, data, output_dir=out)
    rescored_df = job(spark, rough_market, output_dir=out, use_saved_model=True)
    retrained_df = job(spark, rough_market)
    forecast_cols = initial_df.columns[:3]
    assert_same_rows(
        collect_sorted_rows(
            rescored_df.where(rescored_df.trade_date <= cutoff), *forecast_cols
        ),
        collect_sorted_rows(initial_df, *forecast_cols),
    )
    assert_same_rows(rescored_df.collect(), retrained_df.collect())


def test_forecasts_handle_missing_history_and_features(spark, data):
    land(
        data,
        daily_bars=[
            make_bar("A", 200, 5, open_price=None),
            make_bar("A", 201, 1e9, volume=1e15),
        ],
    )
    assert all(
        0 < p < 1
        for (p,) in collect_sorted_rows(
            learning.next_day_rise(spark, data), "probability"
        )
    )
    assert collect_sorted_rows(learning.volume_forecast(spark, data), "forecast") == [
        (1000,),
        (1e15,),
    ]


@pytest.mark.parametrize("market", ["medium_market", "large_market"])
def test_clusters_are_compact_and_centroids_are_published(spark, request, out, market):
    market_dir = request.getfixturevalue(market)
    stocks_pdf = learning.stock_clusters(spark, market_dir, output_dir=out).toPandas()
    features = stocks_pdf[list(FEATURE_COLUMNS)]
    expected = connect_duckdb(market_dir).sql(
        f"""SELECT stock_code, avg(ln(close_price)), avg(ln(volume)),
                   avg((high_price - low_price) / close_price)
            FROM ({build_statement("current_bars")})
            WHERE low_price > 0 AND close_price BETWEEN low_price AND high_price AND volume > 0
            GROUP BY stock_code HAVING count(*) >= 20"""
    )
    assert_same_rows(
        stocks_pdf.iloc[:, :4].itertuples(index=False), expected.fetchall()
    )
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(stocks_pdf.cluster_id).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert np.mean(squared_distances.argmin(axis=1) == stocks_pdf.cluster_id) >= 0.95
    assert (
        squared_distances[stocks_pdf.index, stocks_pdf.cluster_id].sum()
        <= 0.55 * (scaled_features.to_numpy() ** 2).sum()
    )
    published_sizes = collect_sorted_rows(
        read_table(spark, out, "cluster_centres"), "cluster_id", "stocks"
    )
    assert dict(published_sizes) == dict(stocks_pdf.cluster_id.value_counts())


@pytest.mark.parametrize(
    "prices", [[], [5], [5, 6], [5] * 60 + [5.01, 5.02, 6, 5000]], ids=len
)
def test_up_to_k_distinct_points_get_separate_clusters(spark, data, prices):
    land(
        data,
        daily_bars=[
            row for n, p in enumerate(prices) for row in bars(str(n), [p] * 20)
        ],
    )
    clusters = collect_sorted_rows(learning.stock_clusters(spark, data), "cluster_id")
    assert (len(clusters), len(set(clusters))) == (len(prices), len(set(prices)))


@pytest.mark.parametrize("market", ["medium_market", "large_market"])
def test_category_inference_beats_majority_class_baseline(
    spark, request, market, reports
):
    labelled_pdf = (
        learning.category_inference(spark, request.getfixturevalue(market))
        .toPandas()
        .dropna()
    )
    accuracy = (labelled_pdf.listed_category == labelled_pdf.predicted_category).mean()
    baseline = labelled_pdf.listed_category.value_counts(normalize=True).max()
    assert accuracy > baseline
    assert reports() == [f"accuracy: {{'model': {accuracy}, 'baseline': {baseline}}}"]


def test_category_inference_does_not_leak_own_label(spark, data):
    closes = [10, 11] * 60
    land(
        data,
        daily_bars=[
            *bars("A", closes),
            *bars("B", closes),
            *bars("C", closes, first=200),
        ],
        stock_list=[{"entry_id": 1, "stock_code": "A", "category": "steel"}],
    )
    assert collect_sorted_rows(learning.category_inference(spark, data)) == [
        ("A", "steel", None),
        ("B", None, "steel"),
        ("C", None, "steel"),
    ]


def test_detects_injected_anomalies_without_flagging_illiquid_stock(spark, data):
    def make_quote_poll(
        poll_id: int, code: str, second: int, age: int = 3, **fields: str
    ) -> samples.Record:
        trade_time = f"09:{(second - age) // 60:02d}:{(second - age) % 60:02d}"
        return samples.make_poll(
            poll_id, code, second, samples.quote_payload(t=trade_time, **fields)
        )

    # These anomalies are synthetic.
    anomalies = {
        20: {"z": "100"},
        30: {"z": "10.5", "h": "10"},
        40: {"age": 30},
        90: {"age": 600},
    }
    liquid_polls = [
        make_quote_poll(n, "BUSY", 1000 + 10 * n, **anomalies.get(n, {}))
        for n in range(100)
    ]
    illiquid_polls = [
        make_quote_poll(100 + n, "THIN", 1000 + 10 * n, age=10 * n % 900)
        for n in range(200)
    ]
    malformed_polls = [
        samples.make_poll(400, "X", 0, '{"msgArray": [{"t": "soon"}]}'),
        make_quote_poll(401, "X", 9, y="-"),
    ]
    scored_df = learning.quote_anomalies(
        spark,
        land(data, quote_polls=liquid_polls * 2 + illiquid_polls + malformed_polls),
    )
    assert scored_df.where("anomaly_score >= 0").count() == 302
    assert collect_sorted_rows(
        scored_df.where("anomaly_score >= 1"), "poll_id", "symptom"
    ) == [
        (20, "price_slip"),
        (30, "outside_range"),
        (40, "rewound"),
        (90, "frozen"),
    ]
