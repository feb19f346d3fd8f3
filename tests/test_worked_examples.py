"""Job tests on small, hand-computed datasets that cover ties, nulls and boundary values."""

import math
from datetime import date, timedelta

import pytest

from tests import samples
from tests.samples import (
    MORNING,
    make_bar,
    bars,
    day,
    make_history_row,
    make_poll,
    quote_payload,
    make_response,
)
from tests.support import assert_same_rows, land
from wickline.cli import get_market_jobs

GOLDEN, DEATH = "golden_cross", "death_cross"
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# (K, D) values for the bar before a crossover and for the bar that completes it.
KD_VALUES = {
    "low": (10, 15),
    "up": (18, 16),
    "high": (90, 85),
    "down": (82, 84),
    "flat": (50, 50),
}


@pytest.fixture
def gives(spark, data):
    def assert_job_output(
        job: str, expected: list[tuple], *columns: str, **tables
    ) -> None:
        result_df = get_market_jobs()[job](spark, land(data, **tables))
        assert_same_rows(
            result_df.select(*columns or result_df.columns).collect(), expected
        )

    return assert_job_output


def make_kd_bar(
    code: str, offset: int, close: float | None, kd_state: str, **columns
) -> samples.Record:
    return make_bar(
        code,
        offset,
        close,
        k_value=KD_VALUES[kd_state][0],
        d_value=KD_VALUES[kd_state][1],
        **columns,
    )


def quotes(*rows: tuple[str, int, dict]) -> list[samples.Record]:
    return [
        {
            "record_id": n,
            "stock_code": code,
            "trade_date": day(offset),
            "trade_time": "00:00:00",
        }
        | fields
        for n, (code, offset, fields) in enumerate(rows)
    ]


def listed(*rows: tuple[str, dict]) -> list[samples.Record]:
    return [
        {"entry_id": n, "stock_code": code} | fields
        for n, (code, fields) in enumerate(rows)
    ]


def make_numbered_days(*rows: tuple[int, int | None]) -> list[samples.Record]:
    return [
        {"cal_date": day(offset), "day_of_stock": day_number}
        for offset, day_number in rows
    ]


def later(days: int):
    return MORNING + timedelta(days)


def test_close_reconcile(gives):
    closes = [(0, 99), (0, 10.004), (1, 10.006), (2, None), (3, None), (31, 10)]
    quote_rows = [("A", n, {"c": c}) for n, c in closes] + [
        ("A", 4, {"trade_time": "09:00:00"})
    ]
    expected = [("A", JANUARY, 2, 2, 0, 1), ("A", FEBRUARY, 0, 0, 1, 0)]
    daily_bars = bars("A", [10, 10, None, 10, 10])
    gives(
        "close_reconcile",
        expected,
        stock_data=quotes(*quote_rows),
        daily_bars=daily_bars,
    )


def test_live_history_reconcile(gives):
    prices = [
        (1, 5, "12"),
        (2, 0, "9"),
        (3, 5, "10"),
        (3, 5, "10"),
        (4, 9, "-"),
        (5, 86_400, "7"),
    ]
    gives(
        "live_history_reconcile",
        [("A", day(0), 3, 10.0, 10.0, 2), ("A", day(1), 1, 7.0, None, None)],
        quote_polls=[
            make_poll(n, "a", second, quote_payload(z=price))
            for n, second, price in prices
        ],
        history_responses=[
            make_response(1, "A", [make_history_row(0, 12)]),
            make_response(2, "A", [make_history_row(0, 10), make_history_row(1, 0)]),
        ],
    )


def test_ma_trading_days(gives):
    closes = {0: 1.005, 1: 0, 2: None, 50: 2, 51: 3, 52: 4, 53: 5, 400: 6}
    means = {0: 1.01, 50: 1.505, 51: 2.003333, 52: 2.5025, 53: 3.002}
    expected = [(day(n), mean, mean) for n, mean in means.items()] + [
        (day(400), 4.0, 3.501667)
    ]
    daily_bars = [
        make_bar("A", 50, 77),
        *(make_bar("A", n, close) for n, close in closes.items()),
    ]
    gives(
        "ma_trading_days", expected, "trade_date", "ma5", "ma10", daily_bars=daily_bars
    )


def test_ma_cross(gives):
    closes = {0: 10, 6: 12, 12: 2, 18: None, 19: 50}
    expected = [("A", day(6), GOLDEN, 12.0, 11.0), ("A", day(12), DEATH, 2.0, 8.0)]
    gives(
        "ma_cross",
        expected,
        daily_bars=[make_bar("A", n, close) for n, close in closes.items()],
    )


def test_kd_cross_outcomes(gives):
    crosses = [
        make_kd_bar(code, n, 10, kd_state)
        for code in "ABC"
        for n, kd_state in enumerate(["low", "up"])
    ]
    outcomes = [
        make_bar("A", 8, 15),
        make_bar("B", 8, 10),
        make_bar("C", 8, 0),
        make_bar("C", 9, 20),
        make_bar("A", 29, 5),
    ]
    gives(
        "kd_cross_outcomes",
        [(5, 3, 2, 1, 1.25), (20, 3, 1, 0, 0.5), (60, 3, 0, 0, None)],
        *("horizon", "crosses", "measured", "rose", "mean_growth"),
        daily_bars=crosses + outcomes,
        trading_calendar=samples.make_calendar(40),
    )


def test_kd_holding_periods(gives):
    kd_states = "high down low up low up high down high down low up".split()
    closes = [1, 1, 1, 10, 1, 11, 1, 0, 1, 15, 1, 20]
    daily_bars = [
        make_kd_bar("A", n, *bar_args)
        for n, bar_args in enumerate(zip(closes, kd_states))
    ]
    expected = [
        ("A", day(3), 10.0, day(9), 15.0, 1.5),
        ("A", day(11), 20.0, None, None, None),
    ]
    gives("kd_holding_periods", expected, daily_bars=daily_bars)


def test_trading_day_index(gives):
    expected = [
        (day(-2), False, 0, None, day(-1)),
        (day(-1), True, 1, None, day(1)),
        (day(0), False, 1, day(-1), day(1)),
        (day(1), True, 2, day(-1), None),
    ]
    calendar = make_numbered_days((-2, None), (-1, 250), (1, -1), (1, 1))
    gives("trading_day_index", expected, trading_calendar=calendar)


def test_calendar_audit(gives):
    findings = [(-1, "number_jump", 0), (1, "missing", 2), (1, "closed_with_bars", 2)]
    findings += [
        (2, name, 0) for name in ("repeated", "null_number", "open_without_bars")
    ]
    gives(
        "calendar_audit",
        [(day(n), *rest) for n, *rest in [*findings, (3, "number_jump", 1)]],
        trading_calendar=make_numbered_days(
            (-1, 9), (0, 1), (2, None), (2, 2), (3, 4), (4, 5)
        ),
        daily_bars=[
            *bars("A", [1, 1]),
            make_bar("A", 1, 1),
            make_bar("B", 1, 1),
            make_bar("A", 3, 1),
        ],
    )


def test_call_problems(gives):
    date_call = {
        "proc_name": "find_date",
        "on_date": day(5),
        "day_count": 1,
        "direction": "FORWARD",
    }
    avg_call = {
        "proc_name": "avg_price",
        "stock_code": "A",
        "start_date": day(1),
        "end_date": day(1),
    }
    screen_call = {
        "proc_name": "ma_gap_screen",
        "ma1_col": "MA5",
        "ma2_col": "x",
        "compare_type": "at",
    }
    calls = [
        date_call,
        avg_call,
        date_call | {"day_count": 0, "direction": "up"},
        avg_call | {"end_date": day(0)},
    ]
    calls += [
        date_call | screen_call,
        avg_call | date_call | {"proc_name": "volume_type"},
        {"proc_name": "other"},
    ]
    expected = [
        (2, "day_count_below_1"),
        (2, "invalid_direction"),
        (3, "reversed_range"),
    ]
    expected += [(4, "missing_argument"), (4, "unknown_column"), (4, "unknown_type")]
    gives(
        "call_problems",
        [*expected, (5, "not_a_trading_day"), (6, "unknown_routine")],
        *("call_id", "problem"),
        procedure_calls=[call | {"call_id": n} for n, call in enumerate(calls)],
        trading_calendar=samples.make_calendar(7),
    )


def test_candlestick_transitions(gives):
    daily_bars = bars("A", [1, 2, 3, 4, 5, 5, None, 6, 7, 8]) + bars("B", [9, 8, 7])
    gives(
        "candlestick_transitions",
        [(3, 3, 3, 2, 2 / 3), (3, 3, 0, 1, 1 / 3)],
        daily_bars=daily_bars,
    )


def test_period_bars(gives):
    daily_bars = [
        make_bar("A", 364, 5, volume=None),
        make_bar("A", 365, 9, low_price=0),
        *bars("A", [7, 3], 366),
    ]
    expected = [
        ("A", "week", date(2024, 12, 30), 5.0, 7.0, 3.0, 3.0, 2000.0, 3),
        ("A", "month", date(2024, 12, 1), 5.0, 5.0, 5.0, 5.0, None, 1),
        ("A", "month", date(2025, 1, 1), 7.0, 7.0, 3.0, 3.0, 2000.0, 2),
    ]
    gives("period_bars", expected, daily_bars=daily_bars)


def test_market_breadth(gives):
    daily_bars = [*bars("A", [1, 2, 1]), *bars("B", [5, 5, None]), make_bar("C", 0, 3)]
    expected = [
        (day(0), 3, 0, 0, 0, 0, 0, 0),
        (day(1), 3, 2, 0, 1, 1, 0, 2),
        (day(2), 2, 0, 1, 0, 0, 1, 1),
    ]
    gives(
        "market_breadth",
        expected,
        daily_bars=[*daily_bars, make_bar("C", 1, 4, low_price=2)],
    )


def test_market_beta(gives):
    log_prices = [n % 2 for n in range(61)]
    daily_bars = bars("A", [math.exp(x) for x in log_prices]) + bars(
        "B", [math.exp(2 * x) for x in log_prices]
    )
    daily_bars += bars("FLAT", [1] * 61) + bars("SHORT", [1, 2] * 30, first=100)
    expected = [("A", 60, 1.0, 1.0), ("B", 60, 2.0, 1.0), ("FLAT", 60, 0.0, None)]
    gives("market_beta", expected, daily_bars=daily_bars)


def test_category_turnover(gives):
    quote_rows = [
        ("A", 0, {"t": 999}),
        ("A", 0, {"t": 30, "tv": 3}),
        ("A", 1, {}),
        ("B", 0, {"t": 10}),
    ]
    zero_turnover_groups = [
        (0, "unknown", "unknown"),
        (1, "unknown", "all"),
        (2, "all", "all"),
    ]
    expected = [
        (JANUARY, 0, "main", "steel", 30.0, 3, 1, 0.75),
        (JANUARY, 0, "main", "unknown", 10.0, 0, 1, 0.25),
        (JANUARY, 1, "main", "all", 40.0, 3, 2, 1.0),
        (JANUARY, 2, "all", "all", 40.0, 3, 2, 1.0),
        *((FEBRUARY, *group, 0.0, 0, 1, None) for group in zero_turnover_groups),
    ]
    categories = [("A", "old"), ("A", "steel"), ("B", "")]
    gives(
        "category_turnover",
        expected,
        stock_data=quotes(*quote_rows, ("C", 31, {})),
        stock_list=listed(
            *(
                (code, {"market_type": "main", "category": category})
                for code, category in categories
            )
        ),
    )


def test_category_top_movers(gives):
    daily_bars = [
        make_bar(code, n, close)
        for code in "aBCDEF"
        for n, close in ((30, 10), (40, 20))
    ]
    daily_bars += [
        make_bar("F", 41, 30),
        make_bar("B", 41, 0),
        make_bar("G", 0, 1),
        make_bar("G", 70, 9),
    ]
    ranked = [
        (1, "F", 3.0),
        *((rank, code, 2.0) for rank, code in enumerate("BCDE", start=2)),
    ]
    expected = [(FEBRUARY, "unknown", *row) for row in ranked]
    gives(
        "category_top_movers",
        expected,
        daily_bars=daily_bars,
        stock_list=listed(("B", {})),
    )


def test_top_holdings_index(gives):
    gives(
        "top_holdings_index",
        [(day(1), 2, 1.5, 150.0), (day(3), 1, 0.5, 75.0)],
        daily_bars=bars("A", [10, 20, 99])
        + bars("B", [10, 10])
        + bars("C", [1, 8, 0, 4]),
        holdings_pages=[
            samples.make_holdings_page(1, "AAB"),
            samples.make_holdings_page(2, "C", 1),
        ],
    )


def test_busiest_stocks(gives):
    codes = ["a"] * 195 + [" B", "b", "B", "B", "C"]
    polls = [make_poll(n, code, 0, None) for n, code in enumerate(codes)]
    gives(
        "busiest_stocks",
        [(day(0), "A", 195, 200), (day(0), "B", 4, 200)],
        quote_polls=polls,
    )


def test_price_change_repair(gives):
    closes_and_changes = [(10, 1), (9, 1), (0, 0), (11, 2.004), (12, 3), (12, None)]
    quote_rows = quotes(
        *(("A", n, {"c": c, "d": d}) for n, (c, d) in enumerate(closes_and_changes))
    )
    expected = [
        (0, None, None),
        (1, 10.0, -1.0),
        (3, 9.0, 2.004),
        (4, 11.0, None),
        (5, 12.0, None),
    ]
    columns = ("record_id", "previous_close", "signed_d")
    gives("price_change_repair", expected, *columns, stock_data=quote_rows)


def test_holdings_changes(gives):
    snapshots = [(9, "AB", 0), (1, "BAA", 2), (3, "AC", 2)]
    pages = [
        samples.make_page(2, None, 1),
        *(samples.make_holdings_page(*snapshot) for snapshot in snapshots),
    ]
    expected = [
        (9, "A", "entered"),
        (9, "B", "entered"),
        (3, "B", "left"),
        (3, "C", "entered"),
    ]
    gives(
        "holdings_changes",
        expected,
        "page_id",
        "stock_code",
        "movement",
        holdings_pages=pages,
    )


def test_stock_list_versions(gives):
    sections = [
        [samples.make_listing("A", name)] if name else []
        for name in ("x", "", "x", "y", "x")
    ]
    gives(
        "stock_list_versions",
        [
            (1, "x", later(0), later(2), later(3)),
            (2, "y", later(3), later(3), later(4)),
            (3, "x", later(4), later(4), None),
        ],
        *("version_no", "stock_name", "valid_from", "last_seen", "valid_to"),
        listing_pages=[
            samples.make_register_page(9 - n, [["股票"], *rows, ["特別股"]], n)
            for n, rows in enumerate(sections)
        ],
    )


def test_rising_streaks(gives):
    daily_bars = bars("A", [2, 3, None, 4, 0, 5, 5, 6, 7, 1])
    gives("rising_streaks", [("A", day(1), day(5), 3, 2.5)], daily_bars=daily_bars)


def test_kd_compute(gives):
    daily_bars = [
        make_bar("A", 0, 10),
        make_bar("A", 1, 99, high_price=50),
        make_bar("A", 2, 18, high_price=20),
    ]
    expected = [("A", day(0), 50.0, 50.0, 50.0), ("A", day(2), 80.0, 60.0, 160 / 3)]
    gives("kd_compute", expected, daily_bars=daily_bars)


def test_confirmed_kd_signals(gives):
    def make_history(code: str, high_volume_day: int) -> list[samples.Record]:
        kd_states = ["low", "up", "flat", "flat", "flat"]
        return [
            make_kd_bar(
                code, n, 10 + n, kd_state, volume=99 if n == high_volume_day else 9 - n
            )
            for n, kd_state in enumerate(kd_states)
        ]

    gives(
        "confirmed_kd_signals",
        [
            ("A", day(1), GOLDEN, day(3), 3, 2, "new"),
            ("B", day(1), GOLDEN, day(1), 3, 2, None),
        ],
        daily_bars=make_history("A", 3) + make_history("B", 1) + make_history("C", 4),
        trading_calendar=samples.make_calendar(5),
        volume_thresholds=[samples.make_thresholds(20, 0.05, 0.05, None, None)],
        stock_list=listed(("A", {"stock_name": "old"}), ("A", {"stock_name": "new"})),
    )


def test_drawdown_episodes(gives):
    daily_bars = [
        *bars("A", [10, 9, 9, 10, 9.5, 20, 0, 5]),
        make_bar("A", 8, 99, high_price=6),
    ]
    expected = [
        ("A", day(0), 10.0, day(1), 9.0, 0.1, 2, day(3)),
        ("A", day(5), 20.0, day(7), 5.0, 0.75, 1, None),
    ]
    gives("drawdown_episodes", expected, daily_bars=daily_bars)


def test_signal_restatements(gives):
    superseded_bar = make_kd_bar("A", 3, 1, "flat", loaded_at=later(9))
    # (day offset, close, KD state, load day), in bar ID order.
    loads = [(0, 10, "low", 0), (3, 11, "up", 1), (2, 12, "flat", 2), (1, 5, "flat", 3)]
    loads += [(2, 11, "flat", 4), (2, 4, "low", 4), (3, 11, "up", 5)]
    daily_bars = [
        make_kd_bar("A", *bar_args, loaded_at=later(load_day))
        for *bar_args, load_day in loads
    ]
    expected = [
        ("A", day(3), later(2), 3, -3, GOLDEN, None),
        ("A", day(2), later(4), 3, -3, None, None),
        ("A", day(3), later(4), -3, 3, None, GOLDEN),
    ]
    gives("signal_restatements", expected, daily_bars=[superseded_bar, *daily_bars])


def test_strategy_backtest(spark, data):
    series = [
        (10, "low"),
        (10, "up"),
        (0, "flat"),
        (20, "high"),
        (30, "down"),
        (40, "flat"),
    ]
    daily_bars = [
        make_kd_bar("A", n, *bar_args) for n, bar_args in enumerate(series)
    ] + [make_bar("B", 1, 8, open_price=4)]
    result_df = get_market_jobs()["strategy_backtest"](
        spark, land(data, daily_bars=daily_bars)
    )
    # Per date: trade count, open positions, and total equity across the two accounts.
    cost_factor = 0.998
    kd = [
        (0, 0, 2),
        (0, 0, 2),
        (1, 1, 1 + cost_factor),
        (0, 1, 1 + 1.5 * cost_factor),
        (1, 0, 1 + 2 * cost_factor**2),
    ]
    hold = [
        (1, 1, 1 + cost_factor),
        (1, 2, 3 * cost_factor),
        *((0, 2, multiple * cost_factor) for multiple in (4, 5, 6)),
    ]
    expected = [
        (strategy, day(offset), trades, positions, total_equity / 2)
        for strategy, daily_stats in {
            "kd": kd,
            "hold": hold,
            "ma": [(0, 0, 2)] * 5,
        }.items()
        for offset, (trades, positions, total_equity) in zip(
            (0, 1, 3, 4, 5), daily_stats
        )
    ]
    assert_same_rows(result_df.collect(), expected)


def test_screen_volume_report(gives):
    screen_call = {
        "proc_name": "ma_gap_screen",
        "ma1_col": "volume",
        "ma2_col": "close_price",
    }
    screen_call |= {"percentage": 0.0, "compare_type": "above", "on_date": day(6)}
    volumes = {0: 50, 1: 40, 2: 30, 3: 60, 5: 99}
    gives(
        "screen_volume_report",
        [
            (1, "A", day(0), day(4), 5, 2, 1, 0),
            (1, "B", day(0), day(4), 5, 1, 0, 2),
            (2, "B", day(4), day(4), 1, 1, 0, 2),
        ],
        procedure_calls=[
            screen_call | {"call_id": i, "day_count": n} for i, n in ((1, 9), (2, 1))
        ],
        daily_bars=[
            *(make_bar("A", n, 1, volume=v) for n, v in volumes.items()),
            make_bar("B", 4, 1),
        ],
        trading_calendar=samples.make_calendar(7) * 2,
        volume_thresholds=[samples.make_thresholds(20, 0.05, None, 0.85, None)],
    )


def test_supports_many_volume_windows(gives, data):
    call = {"proc_name": "volume_type", "stock_code": "A", "on_date": day(2)}
    land(
        data,
        daily_bars=[make_bar("A", n, 1, volume=3 - n) for n in range(3)],
        trading_calendar=samples.make_calendar(3),
        volume_thresholds=[
            samples.make_thresholds(n, 0.003, None, None, 0.0) for n in range(1, 1002)
        ],
        procedure_calls=[
            call | {"call_id": n, "day_count": n} for n in (3, 999, 1001, 1002)
        ],
    )
    gives("volume_type", [(3, -2), (999, 0), (1001, 2), (1002, 0)])
    ranks = [
        (day(offset), n, min(offset + 1, n))
        for offset in range(3)
        for n in range(1, 1002)
    ]
    gives("volume_type_all", ranks, "trade_date", "compare_with", "volume_rank")


def test_read_only_jobs_log_reports(spark, data, reports):
    responses = [
        make_response(1, "A", []),
        make_response(2, "A", None),
        make_response(3, "A", "{"),
    ]
    land(
        data, history_responses=responses, daily_bars=bars("A", [1, 2]) + bars("A", [3])
    )
    for job in ("history_parse", "candlestick_all"):
        get_market_jobs()[job](spark, data)
    assert sorted(reports()) == [
        "responses without rows: {'status': 'no_data', 'count': 1}",
        "responses without rows: {'status': 'unreadable', 'count': 2}",
        "stock and date pairs: {'with_several_rows': 1}",
    ]
