"""Builders for input rows. All codes, prices, payloads and pages are synthetic test data."""

import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from itertools import count
from typing import Any

MONDAY = date(2024, 1, 1)
MORNING = datetime(2024, 1, 1, 9)

Record = dict[str, Any]

_ids = count(1)


def day(offset: int) -> date:
    return MONDAY + timedelta(offset)


def make_calendar(num_days: int, first: date = MONDAY) -> list[Record]:
    """Build a calendar of consecutive dates with Monday to Friday as trading days."""
    dates = (first + timedelta(offset) for offset in range(num_days))
    trading_day_numbers = count(1)
    return [
        {
            "cal_date": cal_date,
            "day_of_stock": next(trading_day_numbers) if cal_date.weekday() < 5 else -1,
            "other": "",
        }
        for cal_date in dates
    ]


def make_bar(code: str, offset: int, close: float | None, **columns: Any) -> Record:
    """Build a bar with equal OHLC prices and an ID that orders it after all previous bars."""
    prices = dict.fromkeys(
        ("open_price", "high_price", "low_price", "close_price"), close
    )
    key = {"bar_id": next(_ids), "stock_code": code, "trade_date": day(offset)}
    return key | prices | {"volume": 1000.0, "loaded_at": MORNING} | columns


def bars(code: str, closes: Iterable[float | None], first: int = 0) -> list[Record]:
    return [
        make_bar(code, first + offset, close) for offset, close in enumerate(closes)
    ]


def quote_payload(**fields: str | None) -> str:
    defaults = dict(t="09:00:00", z="10", tv="1", v="5", o="9", h="11", l="8", y="9")
    return json.dumps({"msgArray": [defaults | fields]})


def make_poll(
    poll_id: int,
    code: str,
    offset_seconds: float,
    payload: str | None,
    delay: float = 1,
) -> Record:
    polled_at = MORNING + timedelta(seconds=offset_seconds)
    return {
        "poll_id": poll_id,
        "stock_code": code,
        "polled_at": polled_at,
        "landed_at": polled_at + timedelta(seconds=delay),
        "payload": payload,
    }


def make_history_row(offset: int, close: float, change: str = "0.00") -> list[str]:
    trade_date = day(offset)
    return [
        f"{trade_date.year - 1911}/{trade_date:%m/%d}",
        "1,000",
        "9,000",
        *[str(close)] * 4,
        change,
        "7",
    ]


def make_response(
    fetch_id: int, code: str, data: list | str | None, **columns: Any
) -> Record:
    return {
        "fetch_id": fetch_id,
        "stock_code": code,
        "request_date": "20240101",
        "fetched_at": MORNING,
        "payload": json.dumps({"data": data}) if isinstance(data, list) else data,
    } | columns


def table(rows: Iterable[Sequence[str]], attributes: str = "") -> str:
    body = "".join(
        "<tr>" + "".join(f"<td>{cell}</td>" for cell in row) + "</tr>" for row in rows
    )
    return f"<table {attributes}>{body}</table>"


def make_page(
    page_id: int, html: str | None, offset: int = 0, **columns: Any
) -> Record:
    return {
        "page_id": page_id,
        "fetched_at": MORNING + timedelta(offset),
        "html": html,
    } | columns


def make_listing(code: str, name: str = "name", category: str = "steel") -> list[str]:
    return [
        f"{code}\N{IDEOGRAPHIC SPACE}{name}",
        "id",
        "2001/01/01",
        "main",
        category,
        "",
        "",
    ]


def make_register_page(
    page_id: int, rows: list[list[str]], offset: int = 0, mode: int = 4
) -> Record:
    return make_page(
        page_id, table([["header"], *rows], "class=h4"), offset, market_mode=mode
    )


def make_holdings_page(page_id: int, codes: Iterable[str], offset: int = 0) -> Record:
    rows = [["header"], *([code] for code in codes)]
    return make_page(page_id, table(rows, 'class="wide cm-table__table"'), offset)


def make_thresholds(window_size: int, *thresholds: float | None) -> Record:
    column_names = ("very_high_volume", "high_volume", "low_volume", "very_low_volume")
    return {"compare_with": window_size, **dict(zip(column_names, thresholds))}
