"""Test trading rule edge cases against hand-calculated results."""

from datetime import date

import pytest

from tests import samples
from tests.samples import make_bar, bars, day
from tests.support import land, collect_sorted_rows
from wickline.functions.signals import PRICE_COLUMNS
from wickline.plans import averages, candles, lookups, market, signals


def test_candlestick_classification(spark, data):
    cases = [
        ((10, 12, 9, 11), 99),
        ((10, 12, 9, 11), 0),
        ((14, 15, 13, 14), 3),
        ((15, 16, 15, 15), 2),
        ((15, 17, 14, 16), 1),
        ((14, 16, 13, 15), -2),
        ((14, 16, 13, 14), -1),
        ((11, 12, 10, 11), -3),
        ((11, 12, 10, None), 99),
        ((None, 20, 19, 19), 3),
        ((30, 30, 30, 30), 99),
    ]
    rows = [
        make_bar("A", n, 0, **dict(zip(PRICE_COLUMNS, candle)))
        for n, (candle, _) in enumerate(cases)
    ]
    actual = collect_sorted_rows(
        candles.candlestick_all(spark, land(data, daily_bars=rows))
    )
    assert [up_down for _, _, up_down in actual] == [up_down for _, up_down in cases]


def test_keeps_last_loaded_bar_and_reports_duplicates(spark, data, reports):
    land(
        data,
        daily_bars=[make_bar("A", 0, 10), make_bar("A", 1, 20), make_bar("A", 1, 5)],
    )
    assert collect_sorted_rows(candles.candlestick_all(spark, data), "up_down") == [
        (-3,),
        (99,),
    ]
    assert reports() == ["stock and date pairs: {'with_several_rows': 1}"]


def test_moving_averages_use_calendar_days_and_round_half_away_from_zero(spark, data):
    rows = [
        *(
            make_bar("A", offset, close)
            for offset, close in [(0, 1.005), (4, 2), (5, 0), (11, None)]
        ),
        make_bar("B", 0, -0.01),
        *(make_bar("B", 0, 0) for _ in range(31)),
    ]
    refreshed_df = (
        averages.ma_refresh(spark, land(data, daily_bars=rows))
        .drop("bar_id")
        .distinct()
    )
    assert collect_sorted_rows(
        refreshed_df, "stock_code", "trade_date", "ma5", "ma10"
    ) == [
        ("A", day(0), 1.01, 1.01),
        ("A", day(4), 1.505, 1.505),
        ("A", day(5), 1.0, 1.003333),
        ("A", day(11), None, 1.0),
        ("B", day(0), -0.000313, -0.000313),
    ]


def test_kd_crosses_must_start_strictly_inside_their_zone(spark, data):
    kd_by_stock = {
        "level": [(10, 10), (12, 11)],
        "at 20": [(19, 20), (25, 21)],
        "falls": [(85, 81), (70, 80)],
        "at 80": [(85, 80), (70, 80)],
        "wrong zone": [(85, 90), (95, 91)],
        "null": [(10, None), (12, 11)],
    }
    rows = [
        make_bar(code, offset, 1, k_value=k, d_value=d)
        for code, kd_values in kd_by_stock.items()
        for offset, (k, d) in enumerate(kd_values)
    ]
    crosses_df = signals.kd_cross_all(spark, land(data, daily_bars=rows))
    assert collect_sorted_rows(crosses_df) == [
        ("falls", day(1), "death_cross"),
        ("level", day(1), "golden_cross"),
    ]


def test_volume_rank_breaks_ties_by_earlier_date_with_nulls_last(spark, data):
    volumes = [5, 5, None, 9, None, 1]
    land(
        data,
        daily_bars=[
            make_bar("A", n, 1, volume=volume) for n, volume in enumerate(volumes)
        ],
        trading_calendar=samples.make_calendar(9),
        volume_thresholds=[samples.make_thresholds(5, 0.2, 0.4, 0.4, 0.0)],
    )
    volume_types_df = signals.volume_type_all(spark, data)
    ranked = collect_sorted_rows(
        volume_types_df, "trade_date", "volume_rank", "volume_type"
    )
    assert [row[1:] for row in ranked] == [
        (1, 2),
        (2, 1),
        (3, -1),
        (1, 2),
        (5, -2),
        (3, 99),
    ]
    without_bar = (5, day(7))
    without_thresholds = (6, day(0))
    for arguments in (without_bar, without_thresholds):
        assert collect_sorted_rows(
            lookups.stock_volume_type(spark, data, "a", *arguments)
        ) == [(0,)]


def test_rising_stocks_require_four_gains_in_last_five_records_as_of_target_date(
    spark, data
):
    closes = {"four": [1, 2, 3, 2, 3, 4, 0], "three": [1, 2, 3, 3, 2, 3, 4], "one": [1]}
    rows = [
        {"stock_code": code, "trade_date": day(offset), "c": close}
        for code, series in closes.items()
        for offset, close in enumerate(series)
    ]
    land(data, stock_data=[row | {"record_id": n} for n, row in enumerate(rows)])
    assert collect_sorted_rows(
        signals.rising_stocks(spark, data, target_date=day(5))
    ) == [("four", 4)]
    avg_prices_df = market.avg_price_all(
        spark, data, start_date=day(5), end_date=day(6)
    )
    assert collect_sorted_rows(avg_prices_df, "stock_code", "avg_price") == [
        ("four", 2),
        ("one", None),
        ("three", 3.5),
    ]


def test_nearest_trading_days_crosses_year_boundary_and_skips_non_trading_start(
    spark, data
):
    land(data, trading_calendar=samples.make_calendar(14, date(2023, 12, 25)))
    previous_days_df = lookups.nearest_trading_days(
        spark, data, day(6), 6, "Forward", include_today=True
    )
    assert [row.cal_date for row in previous_days_df.collect()] == [
        day(n) for n in (4, 3, 2, 1, 0, -3)
    ]
    next_days_df = lookups.nearest_trading_days(spark, data, day(2), 100, "backward")
    assert [row.cal_date for row in next_days_df.collect()] == [day(3), day(4)]
    with pytest.raises(ValueError, match="direction"):
        lookups.nearest_trading_days(spark, data, day(2), 1, "sideways")


def test_screen_uses_inclusive_threshold_and_excludes_stocks_with_nulls(spark, data):
    rows = [
        make_bar("exact", 0, 125, open_price=100),
        make_bar("short of it", 0, 124, open_price=100),
        make_bar("zero base", 0, 125, open_price=0),
        make_bar("too old", -3, 200, open_price=100),
        *(make_bar("has null", 0, 200, open_price=100), make_bar("has null", 1, None)),
    ]
    land(data, daily_bars=rows, trading_calendar=samples.make_calendar(14, day(-7)))
    screen_args = (spark, data, "Close_Price", "open_price", day(1), 2, 25.0, "ABOVE")
    assert collect_sorted_rows(lookups.screen_stocks(*screen_args)) == [("exact",)]
    assert collect_sorted_rows(
        lookups.screen_stocks(*screen_args, allow_nulls=True)
    ) == [("exact",), ("has null",)]
    history_df = averages.ma_gap_all_dates(
        spark,
        data,
        value_column=screen_args[2],
        base_column=screen_args[3],
        day_count=2,
        percentage=25.0,
    )
    assert collect_sorted_rows(history_df.filter(history_df.on_date == day(1))) == [
        (day(1), "exact", "above", 1)
    ]
    with pytest.raises(ValueError, match="unknown column 'ma7'"):
        lookups.screen_stocks(spark, data, "ma7", *screen_args[3:])


def test_price_gap_closes_when_later_bar_reaches_its_boundary(spark, data):
    land(
        data,
        daily_bars=[
            *bars("A", [10, *[12] * 40, 10]),
            *bars("B", [5, 6]),
            *bars("C", [1]),
        ],
    )
    assert collect_sorted_rows(candles.price_gap_closing(spark, data)) == [
        ("A", day(1), 3, 10.0, day(41), 40),
        ("A", day(41), -3, 12.0, None, None),
        ("B", day(1), 3, 5.0, None, None),
    ]
