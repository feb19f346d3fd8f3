"""Explicit schemas for the input tables. Schema inference is never used."""

MA_PERIODS = (5, 10, 20, 60, 120, 240)
MA_COLUMNS = tuple(f"ma{period}" for period in MA_PERIODS)

# Stored quote values: share volume, traded value, open, high, low, close, change and trade count.
QUOTE_VALUE_COLUMNS = ("tv", "t", "o", "h", "l", "c", "d", "v")
QUOTE_RECORD_COLUMNS = ("trade_date", "trade_time", *QUOTE_VALUE_COLUMNS)

# Sentinel trade_time for an end-of-day quote.
END_OF_DAY = "00:00:00"

# Sentinel day_of_stock for a non-trading day.
MARKET_CLOSED = -1

_MA_FIELDS_DDL = ", ".join(f"{name} double" for name in MA_COLUMNS)

SCHEMAS = {
    "quote_polls": (
        "poll_id bigint, stock_code string, polled_at timestamp_ntz, landed_at timestamp_ntz, "
        "payload string"
    ),
    "history_responses": (
        "fetch_id bigint, stock_code string, request_date string, fetched_at timestamp_ntz, "
        "payload string"
    ),
    "holiday_pages": "page_id bigint, target_year int, fetched_at timestamp_ntz, html string",
    "listing_pages": "page_id bigint, market_mode int, fetched_at timestamp_ntz, html string",
    "holdings_pages": "page_id bigint, fetched_at timestamp_ntz, html string",
    "watchlist": "stock_code string, stock_name string",
    "trading_calendar": "cal_date date, day_of_stock int, other string",
    "stock_list": (
        "entry_id bigint, stock_code string, stock_name string, market_type string, "
        "category string, is_top_holding boolean"
    ),
    "stock_data": (
        "record_id bigint, stock_code string, trade_date date, trade_time string, tv bigint, "
        f"t double, o double, h double, l double, c double, d double, v double, {_MA_FIELDS_DDL}"
    ),
    "daily_bars": (
        "bar_id bigint, stock_code string, trade_date date, open_price double, high_price double, "
        f"low_price double, close_price double, volume double, {_MA_FIELDS_DDL}, "
        "k_value double, d_value double, loaded_at timestamp_ntz"
    ),
    "unadjusted_bars": (
        "bar_id bigint, stock_code string, trade_date date, open_price double, high_price double, "
        "low_price double, close_price double, volume double, price_change double"
    ),
    "action_notices": (
        "notice_id bigint, stock_code string, announced_at timestamp_ntz, ex_date date, "
        "cash_amount double, share_ratio double, cancelled boolean"
    ),
    "volume_thresholds": (
        "compare_with bigint, very_high_volume double, high_volume double, low_volume double, "
        "very_low_volume double"
    ),
    "procedure_calls": (
        "call_id bigint, proc_name string, stock_code string, on_date date, start_date date, "
        "end_date date, day_count int, include_today boolean, direction string, ma1_col string, "
        "ma2_col string, percentage double, compare_type string"
    ),
}

# Surrogate key column of each stored table, assigned in insertion order.
ID_COLUMNS = {
    "stock_list": "entry_id",
    "stock_data": "record_id",
    "daily_bars": "bar_id",
}

# ID ranges reserved for job-generated rows. Source rows must not use them, to avoid collisions.
# Appended rows sort after all source rows. A backfilled bar is superseded by a late-arriving source
# bar, so the result does not depend on arrival order.
APPENDED_ID_RANGE = range(7 * 10**18, 9 * 10**18)
MERGED_BAR_ID_RANGE = range(-7 * 10**18, -5 * 10**18)
NIGHTLY_BAR_ID_RANGE = range(-9 * 10**18, -7 * 10**18)
