"""Test the output of write jobs, including idempotency and recovery from interrupted runs."""

import re
from datetime import date, timedelta

import pytest

from tests import samples
from tests.samples import MORNING, make_bar, bars, day, make_history_row, make_response
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    land,
    get_physical_plan,
    stopped_at_publication,
    collect_sorted_rows,
)
from wickline.plain_sql import build_statement
from wickline.plans import (
    audits,
    averages,
    candles,
    history,
    nightly,
    polls,
    register,
    signals,
)
from wickline.plans.calendar import calendar_load
from wickline.plans.quote_table import stock_data_compact
from wickline.plans.upkeep import read_table
from wickline.sources.schemas import MA_COLUMNS
from wickline.sources.warehouse import Warehouse


def make_stored_quote(
    record_id: int, offset: int, trade_time: str, close: float
) -> samples.Record:
    key = {"record_id": record_id, "stock_code": "A", "trade_date": day(offset)}
    return key | {"trade_time": trade_time, "c": close, "ma5": 1.5}


def test_calendar_load_overwrites_only_requested_years(spark, data, out, reports):
    holiday_rows = [
        ["1月1日", "New Year"],
        ["1月6日", "國曆新年開始交易日"],
        ["1月8日", "農曆春節前最後交易日"],
        ["1月9日", ""],
        ["2月30日", "impossible"],
    ]
    pages = [
        samples.make_page(1, samples.table(holiday_rows), 1, target_year=2024),
        samples.make_page(2, samples.table([["1月2日", "older"]]), 0, target_year=2024),
        samples.make_page(3, None, 2, target_year=2024),
        samples.make_page(4, samples.table(holiday_rows[:1]), target_year=2023),
    ]
    land(
        data,
        holiday_pages=pages,
        trading_calendar=samples.make_calendar(4, day(-2)) * 2,
    )
    loaded = collect_sorted_rows(
        calendar_load(spark, data, output_dir=out, years=[2024])
    )
    assert len(loaded) == 4 + 366
    assert [day_no for _, day_no, _ in loaded[4:14]] == [
        -1,
        1,
        2,
        3,
        4,
        5,
        -1,
        6,
        -1,
        7,
    ]
    assert reports() == ["built: {'year': 2024, 'open_days': 261}"]
    rejects_df = read_table(spark, out, "holiday_rejects")
    assert collect_sorted_rows(rejects_df, "page_id", "reason") == [
        (1, "impossible_date"),
        (3, "no_page"),
    ]
    with stopped_at_publication():
        calendar_load(spark, data, output_dir=out)
    assert (
        collect_sorted_rows(calendar_load(spark, data, output_dir=out, years=[2024]))
        == loaded
    )


def test_stock_list_load_appends_each_page_once(spark, data, out, reports):
    section = [
        ["股票"],
        samples.make_listing("A"),
        samples.make_listing("B"),
        ["short"],
        ["特別股"],
    ]
    other_market_page = samples.make_register_page(
        2, [["from"], samples.make_listing("A"), ["to"]], 2, mode=9
    )
    land(
        data,
        listing_pages=[samples.make_register_page(1, section), other_market_page],
        holdings_pages=[
            samples.make_holdings_page(1, "A"),
            samples.make_holdings_page(2, "B", 1),
        ],
        stock_list=[{"entry_id": 50, "stock_code": "OLD"}],
    )
    with stopped_at_publication():
        register.stock_list_load(spark, data, output_dir=out)
    register.stock_list_load(spark, data, output_dir=out)
    assert "pages: {'status': 'unknown_mode', 'count': 1}" in reports()
    markers = {4: ("股票", "特別股"), 9: ("from", "to")}
    register.stock_list_load(spark, data, output_dir=out, markers=markers)
    stock_list_df = read_table(spark, out, "stock_list")
    entries = collect_sorted_rows(
        stock_list_df, "entry_id", "stock_code", "is_top_holding"
    )
    assert [row[1:] for row in entries] == [
        ("OLD", None),
        ("A", True),
        ("B", False),
        ("A", False),
    ]
    rejects_df = read_table(spark, out, "listing_rejects")
    assert collect_sorted_rows(rejects_df, "page_id", "row_no", "reason") == [
        (1, 4, "short")
    ]


def test_history_backfill_resumes_without_data_loss_or_reprocessing(
    spark, data, out, reports
):
    first = make_history_row(0, 5)
    second = make_history_row(1, 6)
    responses = [
        make_response(1, "a", [first, first, second, ["short"]]),
        make_response(2, "A", [second, first], request_date="20240201"),
        make_response(3, "B", [first]),
        make_response(4, "UNWATCHED", [first]),
    ]
    land(
        data,
        history_responses=responses,
        watchlist=[{"stock_code": " a"}, {"stock_code": "B"}],
        stock_data=[make_stored_quote(70, -1, "00:00:00", 4)],
    )
    history.history_backfill(spark, data, output_dir=out, stocks="a", months=[day(9)])
    assert reports() == ["rows: {'written': 2, 'skipped': 1, 'rejected': 1}"]
    with stopped_at_publication():
        history.history_backfill(spark, data, output_dir=out)
    loaded_df = history.history_backfill(spark, data, output_dir=out)
    assert_matches_sql(loaded_df, "history_backfill", data)
    quotes = collect_sorted_rows(
        read_table(spark, out, "stock_data"), "record_id", "c", "ma5"
    )
    assert [row[1:] for row in quotes] == [
        (4, 1.5),
        (5, None),
        (6, None),
        (5, None),
        (5, None),
    ]
    assert collect_sorted_rows(
        read_table(spark, out, "history_rejects"), "row_no", "reason"
    ) == [(4, "short")]


def test_history_upsert_leaves_other_quotes_unchanged(spark, data, out):
    times = ("00:00:00", "00:00:00", "09:00:00")
    land(
        data,
        stock_data=[make_stored_quote(n, 0, time, 4) for n, time in enumerate(times)],
        history_responses=[
            make_response(1, "A", [make_history_row(0, 5), make_history_row(1, 6), []])
        ],
    )
    result_df = history.history_upsert(spark, data, output_dir=out)
    assert collect_sorted_rows(result_df, "c", "merge_action") == [
        (5, "updated"),
        (6, "inserted"),
    ]
    rerun_df = history.history_upsert(spark, data, output_dir=out)
    assert collect_sorted_rows(rerun_df, "c", "merge_action") == [
        (5, "unchanged"),
        (6, "unchanged"),
    ]
    quotes = collect_sorted_rows(
        read_table(spark, out, "stock_data"), "record_id", "c", "ma5"
    )
    assert [row[1:] for row in quotes] == [(4, 1.5), (5, 1.5), (4, 1.5), (6, None)]
    assert read_table(spark, out, "history_merge_rejects").count() == 1


def test_history_upsert_merges_once_and_pushes_down_date_filters(
    spark, data, out, written_plans, reports
):
    land(
        data,
        stock_data=[
            make_stored_quote(1, 0, "00:00:00", 4),
            make_stored_quote(2, 70, "00:00:00", 4),
        ],
        history_responses=[
            make_response(1, "A", [make_history_row(0, 5), make_history_row(40, 6)])
        ],
    )
    result_df = history.history_upsert(spark, data, output_dir=out)
    assert (
        sum(
            "FullOuter" in plan
            for plan in [*written_plans, get_physical_plan(result_df)]
        )
        == 1
    )
    assert re.search(r"PartitionFilters: .*inserted,updated", written_plans[-2])
    in_range_filters, out_of_range_filters = re.findall(
        r"stock_data.parquet]\nPushedFilters: (.*)", written_plans[-1]
    )
    assert (
        "GreaterThanOrEqual(trade_date,2024-01-01), LessThan(trade_date,2024-03-01)"
        in in_range_filters
    )
    assert (
        "Or(LessThan(trade_date,2024-01-01),GreaterThanOrEqual(trade_date,2024-03-01))"
        in out_of_range_filters
    )
    assert reports() == ["rows: {'loaded': 2, 'rejected': 0, 'changed': 2}"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_history_upsert_preserves_malformed_quotes_and_intervening_months(
    spark, data, out
):
    boundary_offsets = [-32, -31, -1, 0, 30, 31, 59, 60, 90, 91]
    intraday = [
        make_stored_quote(n, offset, "09:00:00", 1)
        for n, offset in enumerate(boundary_offsets)
    ]
    null_code = make_stored_quote(20, 0, "00:00:00", 2) | {"stock_code": None}
    null_close = make_stored_quote(21, 0, "00:00:00", None)
    unmatched = make_stored_quote(22, 31, "00:00:00", 3)
    fetched_rows = [
        make_history_row(-1, 4),
        make_history_row(0, 5),
        make_history_row(60, 6),
    ]
    land(
        data,
        stock_data=[*intraday, null_code, null_close, null_close, unmatched, unmatched],
        history_responses=[make_response(1, "A", fetched_rows)] * 2,
    )
    actions = collect_sorted_rows(
        history.history_upsert(spark, data, output_dir=out), "c", "merge_action"
    )
    assert actions == [
        (2, "kept"),
        (3, "kept"),
        (4, "inserted"),
        (5, "updated"),
        (6, "inserted"),
    ]
    quotes_df = read_table(spark, out, "stock_data")
    assert collect_sorted_rows(quotes_df.filter("c = 1"), "trade_date") == [
        (day(offset),) for offset in boundary_offsets
    ]
    end_of_day = collect_sorted_rows(quotes_df.filter("NOT c <=> 1"), "c", "ma5")
    assert end_of_day == [(2, 1.5), (3, 1.5), (3, 1.5), (4, None), (5, 1.5), (6, None)]


def test_history_upsert_handles_empty_input(spark, data, out, reports):
    land(data, stock_data=[], history_responses=[])
    result_df = history.history_upsert(spark, data, output_dir=out)
    assert assert_matches_sql(result_df, "history_upsert", data) == 0
    assert reports() == ["rows: {'loaded': 0, 'rejected': 0, 'changed': 0}"]


@pytest.mark.parametrize(
    ("job", "outcome", "settled"),
    [
        (register.stock_list_merge, "merge_action", {"kept", "unchanged"}),
        (nightly.daily_bars_merge, "merge_action", {"kept"}),
        (stock_data_compact, "copies", {1}),
    ],
)
def test_merge_and_compaction_jobs_are_idempotent(
    spark, rough_market, out, job, outcome, settled
):
    first_df, second_df = (job(spark, rough_market, output_dir=out) for _ in range(2))
    assert collect_sorted_rows(second_df.drop(outcome)) == collect_sorted_rows(
        first_df.drop(outcome)
    )
    assert {value for (value,) in collect_sorted_rows(second_df, outcome)} == settled


def test_ma_refresh_updates_only_averages_of_selected_stocks(spark, data, out):
    land(data, daily_bars=[*bars("A", [1, 2]), make_bar("B", 0, 3, ma5=0.0)])
    averages.ma_refresh(spark, data, output_dir=out, stocks=[" a"])
    with stopped_at_publication():
        averages.ma_refresh(spark, data, output_dir=out)
    before_df, after_df = (
        read_table(spark, directory, "daily_bars") for directory in (data, out)
    )
    assert collect_sorted_rows(after_df, "stock_code", "ma5") == [
        ("A", 1.0),
        ("A", 1.5),
        ("B", 0.0),
    ]
    assert collect_sorted_rows(after_df.drop(*MA_COLUMNS)) == collect_sorted_rows(
        before_df.drop(*MA_COLUMNS)
    )


def test_incremental_refreshes_match_full_refresh(spark, data, out):
    offsets = (-240, -239, 0, 239, 240)
    land(
        data, daily_bars=[make_bar(code, n, n + 300) for code in "AB" for n in offsets]
    )
    assert (
        averages.ma_incremental(spark, data, output_dir=out, since=MORNING).count()
        == 10
    )
    land(data, daily_bars=[make_bar("A", 0, 7, loaded_at=MORNING + timedelta(1))])
    refreshed_df = averages.ma_incremental(spark, data, output_dir=out)
    assert collect_sorted_rows(refreshed_df, "trade_date") == [
        (day(0),),
        (day(0),),
        (day(239),),
    ]
    assert averages.ma_incremental(spark, data, output_dir=out).isEmpty()
    assert_matches_sql(read_table(spark, out, "moving_averages"), "ma_refresh", data)


def test_export_lookup_reads_one_file_and_rerun_overwrites_year(spark, data, out):
    land(
        data,
        daily_bars=[
            row for code in "ABCDEF" for row in bars(code, [1, 2, 3], first=-1)
        ],
    )
    candles.ohlcv_extract(spark, data, output_dir=out, year=2023)
    candles.ohlcv_extract(spark, data, output_dir=out)
    series_df = candles.exported_series(spark, out, 2024, "B")
    assert [(row.seq_no, row.close_price) for row in series_df.collect()] == [
        (1, 2),
        (2, 3),
    ]
    assert len(series_df.inputFiles()) == 1
    candles.ohlcv_extract(spark, data, output_dir=out, stocks="A")
    assert [
        read_table(spark, out, f"ohlcv_{year}").count() for year in (2023, 2024)
    ] == [6, 2]


def test_indicator_table_overwrites_only_requested_year_partition(
    spark, rough_market, out
):
    signals.indicator_table(spark, rough_market, output_dir=out)
    before = Warehouse(spark, out).table("indicators").folders
    signals.indicator_table(spark, rough_market, output_dir=out, years=[2024])
    after = Warehouse(spark, out).table("indicators").folders
    assert [year for year in before if after[year] != before[year]] == ["2024"]
    assert_matches_sql(
        read_table(spark, out, "indicators"), "indicator_table", rough_market
    )


def test_quotes_to_daily_bars_overwrites_only_requested_day(spark, data, out):
    def make_two_day_polls(poll_id: int, price: str) -> list[samples.Record]:
        payload = samples.quote_payload(z=price)
        return [
            samples.make_poll(poll_id + n, "A", n * 86_400, payload) for n in (0, 1)
        ]

    land(
        data,
        quote_polls=make_two_day_polls(0, "10"),
        trading_calendar=samples.make_calendar(2),
    )
    polls.quotes_to_daily_bars(spark, data, output_dir=out)
    land(data, quote_polls=make_two_day_polls(2, "11"))
    polls.quotes_to_daily_bars(spark, data, output_dir=out, days=[date(2024, 1, 2)])
    daily_candles = collect_sorted_rows(
        read_table(spark, out, "daily_candles"), "trade_date", "close_price", "quotes"
    )
    assert daily_candles == [(day(0), 10, 1), (day(1), 11, 2)]


def test_bar_validation_splits_clean_and_quarantined_bars(spark, data, out, reports):
    land(
        data,
        daily_bars=[make_bar("A", 0, 5), make_bar("B", 5, 0)],
        trading_calendar=samples.make_calendar(7),
        stock_list=[{"entry_id": 1, "stock_code": "A"}],
    )
    audits.bar_validation(spark, data, output_dir=out)
    assert collect_sorted_rows(read_table(spark, out, "clean_bars"), "stock_code") == [
        ("A",)
    ]
    [quarantined_bar] = read_table(spark, out, "quarantined_bars").collect()
    assert quarantined_bar.findings == ["no_price", "not_open_day", "unlisted_stock"]
    assert "findings: {'finding': 'no_price', 'count': 1}" in reports()


def test_nightly_run_resumes_after_last_completed_stage(
    spark, rough_market, out, reports
):
    for _ in range(2):
        with stopped_at_publication(2):
            nightly.nightly_run(spark, rough_market, output_dir=out)
    result_df = nightly.nightly_run(spark, rough_market, output_dir=out)
    added_count = assert_matches_sql(result_df, "nightly_run", rough_market)
    assert added_count > 0
    assert reports()[1:] == [
        f"stage bars: {{'added': {added_count}}}",
        f"stage signals: {{'signals': {added_count}}}",
    ]
    rerun_df = nightly.nightly_run(spark, rough_market, output_dir=out)
    assert collect_sorted_rows(rerun_df) == collect_sorted_rows(result_df)
    columns = "stock_code, trade_date, close_price, volume, k_value"
    expected = (
        connect_duckdb(rough_market)
        .sql(build_statement("extended_bars"))
        .select(columns)
        .fetchall()
    )
    assert_same_rows(
        collect_sorted_rows(read_table(spark, out, "daily_bars"), *columns.split(", ")),
        expected,
    )


def test_nightly_signals_stage_raises_on_duplicate_bars(spark, data, out):
    land(
        data,
        daily_bars=bars("A", [1]),
        history_responses=[make_response(1, "A", [make_history_row(1, 2)])],
        trading_calendar=samples.make_calendar(2),
        volume_thresholds=[],
    )
    with stopped_at_publication(2, once_visible=True):
        nightly.nightly_run(spark, data, output_dir=out)
    with Warehouse(spark, data, out).publish() as transaction:
        transaction.append("daily_bars", read_table(spark, data, "daily_bars"))
    with pytest.raises(ValueError, match="A has several bars on 2024-01-01"):
        nightly.nightly_run(spark, data, output_dir=out)
