"""Tests that price adjustment reverses dividends and splits injected into a known price series."""

import pytest

from tests.samples import make_bar, bars, day, make_history_row, make_response
from tests.support import connect_duckdb, land, collect_sorted_rows
from wickline.operators.candles import classify_candles
from wickline.plain_sql import build_statement
from wickline.plans.adjustments import (
    adjusted_prices,
    corporate_actions,
    reconciled_actions,
    reconciled_prices,
)


def test_adjusted_close_stays_constant_across_all_action_types(spark, data):
    history_rows = [
        make_history_row(2, 95),
        make_history_row(3, 19),
        make_history_row(4, 18, "X0.00"),
    ]
    daily_bars = [*bars("A", [100, 100]), make_bar("A", 5, 36), make_bar("A", 6, 18)]
    land(
        data,
        daily_bars=daily_bars,
        history_responses=[make_response(1, "a", history_rows)],
    )
    assert collect_sorted_rows(
        corporate_actions(spark, data), "trade_date", "action", "evidence"
    ) == [
        (day(2), "dividend", "stated_change"),
        (day(3), "split", "stated_change"),
        (day(4), "dividend", "opening_jump"),
        (day(5), "reverse_split", "opening_jump"),
        (day(6), "split", "opening_jump"),
    ]
    adjusted = adjusted_prices(spark, data)
    _, closes, volumes = zip(
        *collect_sorted_rows(adjusted, "trade_date", "close_price", "volume")
    )
    assert closes == pytest.approx([18] * 7)
    assert volumes == pytest.approx([5000] * 3 + [1000, 1000, 2000, 1000])
    assert {-3, 3}.isdisjoint(
        row.up_down for row in classify_candles(adjusted).collect()
    )


def test_declines_price_errors_and_trading_halts_are_not_corporate_actions(spark, data):
    # The erroneous prices are synthetic test data.
    daily_bars = [
        *bars("falls", [100, 91, 83]),
        *(
            make_bar("slips", 0, 10),
            make_bar("slips", 1, 10, close_price=100),
            make_bar("slips", 2, 10),
        ),
        *(
            make_bar("pauses", 0, 100),
            make_bar("pauses", 1, None),
            make_bar("pauses", 2, 50),
        ),
    ]
    history_rows = [
        make_history_row(0, 10),
        make_history_row(1, 9, "-1.00"),
        make_history_row(2, 8.95, "X0.00"),
    ]
    land(
        data,
        daily_bars=daily_bars,
        history_responses=[make_response(1, "A", history_rows)],
    )
    assert (
        collect_sorted_rows(adjusted_prices(spark, data), "price_factor", "action")
        == [(1, None)] * 11
    )


def test_revised_close_is_not_detected_as_dividend(spark, data):
    price_drop_row = make_history_row(1, 96, "-1.00")
    unchanged_open_row = [
        *price_drop_row[:3],
        "100",
        "100",
        "96",
        "96",
        *price_drop_row[7:],
    ]
    revised_close_row = [*make_history_row(0, 100)[:5], "96", "100", "0.00", "7"]
    responses = [
        make_response(0, "fetched late", [revised_close_row, price_drop_row]),
        make_response(1, "refetched", [make_history_row(0, 97), price_drop_row]),
        make_response(2, "refetched", [make_history_row(0, 100), price_drop_row]),
        make_response(3, "corrected", [price_drop_row]),
        make_response(4, "unseen", [make_history_row(0, 100), unchanged_open_row]),
        make_response(5, "pays", [make_history_row(0, 99), price_drop_row]),
        make_response(6, "pays", [make_history_row(0, 100), price_drop_row]),
    ]
    daily_bars = [make_bar("CORRECTED", 0, 97), make_bar("CORRECTED", 0, 100)]
    land(data, daily_bars=daily_bars, history_responses=responses)
    assert collect_sorted_rows(
        corporate_actions(spark, data), "stock_code", "action_factor"
    ) == [("PAYS", 0.97)]


def test_reconciles_confirmed_contradicted_and_missing_notices(spark, data):
    closes = {
        0: (100, 0),
        1: (48, None),
        2: (48, 0),
        3: (45, 0),
        4: (44, 0),
        9: (80, None),
    }
    unadjusted_bars = [
        make_bar("A", n, close, price_change=change)
        for n, (close, change) in closes.items()
    ]
    # (ex-date offset, cash amount, share ratio, cancelled), in arrival order.
    announcements = [
        (1, 9, 2, None),
        (1, 4, 2, False),
        (2, 1, None, False),
        (2, 1, None, True),
    ]
    announcements += [
        (4, 1000, 1, None),
        (6, 4, None, None),
        (8, None, 0.5, None),
        (20, 1, 1, None),
    ]
    column_names = ("cash_amount", "share_ratio", "cancelled")
    notices = [
        {
            "notice_id": n,
            "stock_code": " a",
            "ex_date": day(offset),
            **dict(zip(column_names, terms)),
        }
        for n, (offset, *terms) in enumerate(announcements)
    ]
    land(data, unadjusted_bars=unadjusted_bars, action_notices=notices)
    actions = reconciled_actions(spark, data)
    assert collect_sorted_rows(
        actions, "trade_date", "action", "evidence", "notice"
    ) == [
        (day(1), "split", "notice", "confirmed"),
        (day(3), "dividend", "stated_change", None),
        (day(4), "dividend", "stated_change", "contradicted"),
        (day(9), "reverse_split", "notice", "confirmed"),
    ]
    adjusted = collect_sorted_rows(
        reconciled_prices(spark, data), "trade_date", "close_price", "volume"
    )
    assert [close for _, close, _ in adjusted] == pytest.approx([80] * 6)
    assert [volume for _, _, volume in adjusted] == pytest.approx(
        [1000, 500, 500, 500, 500, 1000]
    )


def test_prices_confirm_nearly_all_stored_notices(spark, medium_market):
    status_counts = dict(
        reconciled_actions(spark, medium_market).groupBy("notice").count().collect()
    )
    assert status_counts["confirmed"] > 10 * status_counts.get("contradicted", 0)


def test_adjustment_preserves_all_traded_days_and_is_reversible(spark, rough_market):
    adjusted = adjusted_prices(spark, rough_market).toPandas().sort_values("trade_date")
    expected_keys = connect_duckdb(rough_market).sql(
        f"""SELECT stock_code, trade_date FROM ({build_statement("traded_bars")})
            UNION SELECT stock_code, trade_date FROM ({build_statement("official_rows")}) WHERE c > 0"""
    )
    assert sorted(zip(adjusted.stock_code, adjusted.trade_date)) == sorted(
        expected_keys.fetchall()
    )
    unadjusted_closes = adjusted.close_price / adjusted.price_factor
    assert list(unadjusted_closes) == pytest.approx(list(adjusted.traded_close))
    assert set(adjusted.groupby("stock_code").price_factor.last()) == {1}
    assert adjusted.action.notna().any()


def test_frequent_price_revisions_yield_few_corporate_actions(spark, large_market):
    actions = collect_sorted_rows(
        corporate_actions(spark, large_market), "stock_code", "evidence"
    )
    assert len(actions) < 20 and "0010082T" not in dict(actions)
