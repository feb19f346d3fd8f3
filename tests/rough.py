"""Dirty market data: the stored dataset with extra nulls, duplicates, skew and edge cases.

All corruption and added rows are synthetic test data.
"""

import random
from datetime import date, datetime

from tests import samples
from tests.samples import Record
from tests.support import stored_rows
from wickline.sources.schemas import ID_COLUMNS, SCHEMAS

HOT_STOCK = "0010000"

_NON_NULL_COLUMNS = {
    *(
        "poll_id",
        "fetch_id",
        "page_id",
        "entry_id",
        "record_id",
        "bar_id",
        "call_id",
        "notice_id",
    ),
    *("polled_at", "landed_at", "fetched_at", "loaded_at", "announced_at"),
    *("trade_date", "cal_date"),
    *(
        "stock_code",
        "request_date",
        "target_year",
        "market_mode",
        "compare_with",
        "proc_name",
    ),
}


def _corrupt_rows(
    table_name: str, rows: list[Record], rng: random.Random
) -> list[Record]:
    if table_name == "quote_polls":
        # Rows sharing a poll_id must stay identical, so add duplicates only after injecting nulls.
        rows = list({row["poll_id"]: row for row in rows}.values())
    for row in rows:
        for column in row:
            if column not in _NON_NULL_COLUMNS and rng.random() < 0.02:
                row[column] = None
    if table_name in ("quote_polls", "watchlist", "trading_calendar"):
        return rows + rng.choices(rows, k=len(rows) // 10)
    if table_name in ID_COLUMNS:
        duplicates = rng.choices(rows, k=len(rows) // 10)
        hot_key_rows = [
            row | {"stock_code": HOT_STOCK}
            for row in rng.choices(rows, k=len(rows) // 3)
        ]
        ids = rng.sample(range(1, 10**10, 100), len(duplicates + hot_key_rows))
        return rows + [
            row | {ID_COLUMNS[table_name]: new_id}
            for row, new_id in zip(duplicates + hot_key_rows, ids)
        ]
    return rows


def _make_edge_case_calls() -> list[Record]:
    calls = [{"proc_name": "unheard_of"}]
    for on_date in (
        date(1999, 1, 1),
        date(2024, 1, 6),
        date(2024, 1, 8),
        date(2050, 1, 1),
    ):
        for days in (-1, 1, 5, 2**31 - 1):
            common_args = {"on_date": on_date, "day_count": days}
            calls.append(
                common_args | {"proc_name": "volume_type", "stock_code": " odd "}
            )
            calls.append(
                common_args | {"proc_name": "candlestick", "stock_code": "odd"}
            )
            calls += [
                common_args
                | {
                    "proc_name": "find_date",
                    "direction": direction,
                    "include_today": include_today,
                }
                for direction in ("Forward", "BACKWARD")
                for include_today in (True, None)
            ]
            screen_args = {
                "ma1_col": "VOLUME",
                "ma2_col": "ma5",
                "compare_type": "Above",
            }
            calls.append(
                common_args
                | screen_args
                | {"proc_name": "ma_gap_screen", "percentage": 0.0}
            )
    for proc_name in ("data_by_date_range", "avg_price", "kd_cross"):
        for code in (None, "odd", HOT_STOCK):
            full_date_range = {
                "start_date": date(1600, 1, 1),
                "end_date": date(9999, 12, 31),
            }
            calls.append({"proc_name": proc_name, "stock_code": code} | full_date_range)
    return [call | {"call_id": call_id} for call_id, call in enumerate(calls)]


def _make_edge_case_rows() -> dict[str, list[Record]]:
    quote = samples.quote_payload
    section = [
        ["股票"],
        samples.make_listing("ODD"),
        ["short"],
        samples.make_listing("BARE", ""),
        ["特別股"],
    ]
    invalid_holiday_rows = [["2月30日", "農曆春節前最後交易日"], ["3月1日", ""]]
    dst_gap_offset = (datetime(2024, 3, 10, 2, 30) - samples.MORNING).total_seconds()
    poll_offsets = [0, 30, 60.000001, 53_990, 54_010, dst_gap_offset]
    return {
        "daily_bars": [
            *samples.bars(
                "ODD", [1.005, -2.675, 0.0, None, 0.004, 1e9, 2.5, 2.5, 3.0, 4.0, 5.0]
            ),
            *samples.bars("FLAT", [7.0] * 70),
            *samples.bars("odd", [None, None]),
            samples.make_bar("OUTSIDE", -2000, 1.0),
            samples.make_bar("OUTSIDE", 2000, 2.0),
        ],
        "quote_polls": [
            *(
                samples.make_poll(n, " odd", offset, quote(z=f"{n}."))
                for n, offset in enumerate(poll_offsets)
            ),
            samples.make_poll(10, "ODD", 86_400, quote(), delay=600),
            samples.make_poll(11, "ODD", 86_401, quote(z="11"), delay=600.000001),
            samples.make_poll(12, "ODD", 86_402, quote(z=".5", o="-"), delay=-5),
            samples.make_poll(13, "", 86_402, quote(tv=str(2**63))),
            samples.make_poll(14, "", 86_403, quote() + " trailing"),
            samples.make_poll(15, "ODD", 86_403, '{"msgArray": [{"unknown": "1"}, 5]}'),
        ],
        "history_responses": [
            samples.make_response(
                1, "odd", [samples.make_history_row(1, 5), [], None, 7]
            ),
            samples.make_response(
                2, "ODD ", [samples.make_history_row(1, 6, "-1")] * 2
            ),
            samples.make_response(3, "ODD", '{"data": "none"}'),
        ],
        "listing_pages": [
            samples.make_register_page(1, section, offset=-900),
            samples.make_register_page(2, section[1:]),
            samples.make_register_page(3, section[:-1]),
            samples.make_register_page(4, section, mode=5),
            samples.make_register_page(5, [["x"], ["股票 特別股"]]),
        ],
        "holiday_pages": [
            samples.make_page(1, samples.table(invalid_holiday_rows), target_year=1999)
        ],
        "holdings_pages": [samples.make_holdings_page(1, ["ODD", "ODD", ""])],
        "watchlist": [{"stock_code": " odd "}],
        "volume_thresholds": [
            samples.make_thresholds(n, 0.0, 0.5, 0.5, 0.0) for n in (-3, 0, 1, 5000)
        ],
        "procedure_calls": _make_edge_case_calls(),
    }


def build_dirty_tables(market_dir: str) -> dict[str, list[Record]]:
    rng = random.Random(5)
    edge_case_rows = _make_edge_case_rows()
    return {
        name: _corrupt_rows(name, stored_rows(market_dir, name), rng)
        + edge_case_rows.get(name, [])
        for name in SCHEMAS
    }
