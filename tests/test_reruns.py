"""Test incremental runs that reuse an output directory as new data lands."""

from functools import partial

import pytest

from tests import samples
from tests.samples import MORNING, make_bar, bars, day, make_history_row, make_response
from tests.support import assert_matches_sql, land, stored_rows, collect_sorted_rows
from wickline.plans import averages, history, nightly, register
from wickline.plans.upkeep import read_table
from wickline.sources.warehouse import Warehouse


def land_half(source_dir: str, data_dir: str, half: int, *tables: str) -> None:
    land(data_dir, **{name: stored_rows(source_dir, name)[half::2] for name in tables})


def assert_unique(df, column: str) -> None:
    assert df.select(column).distinct().count() == df.count()


def get_rewritten_partitions(
    spark, output_dir: str, table_name: str, run_job
) -> list[str]:
    before = Warehouse(spark, output_dir).table(table_name).folders
    run_job(output_dir=output_dir)
    after = Warehouse(spark, output_dir).table(table_name).folders
    assert len(before) > 2
    return [
        partition
        for partition, paths in before.items()
        if not set(paths) <= set(after[partition])
    ]


def test_ma_refresh_rerun_includes_new_bars(spark, rough_market, data, out):
    for half in (0, 1):
        land_half(rough_market, data, half, "daily_bars")
        refreshed_df = averages.ma_refresh(spark, data, output_dir=out)
    assert_matches_sql(refreshed_df, "ma_refresh", data)
    assert read_table(spark, out, "daily_bars").count() == refreshed_df.count()


def test_incremental_refresh_includes_late_arriving_bars(
    spark, rough_market, data, out
):
    for half in (0, 1):
        land_half(rough_market, data, half, "daily_bars")
        since = None if half else MORNING.replace(year=2000)
        averages.ma_incremental(spark, data, output_dir=out, since=since)
        averages.ma_refresh(spark, data, output_dir=out, stocks="ODD")
    assert_matches_sql(read_table(spark, out, "moving_averages"), "ma_refresh", data)


def test_incremental_upserts_match_single_upsert(
    spark, rough_market, data, out, tmp_path, reports
):
    single_run_dir = str(tmp_path / "at_once")
    for half in (0, 1):
        land_half(rough_market, data, half, "stock_data", "history_responses")
        result_df = history.history_upsert(spark, data, output_dir=out)
    expected_df = history.history_upsert(spark, data, output_dir=single_run_dir)
    assert collect_sorted_rows(result_df.drop("merge_action")) == collect_sorted_rows(
        expected_df.drop("merge_action")
    )
    quotes_df, expected_quotes_df = (
        read_table(spark, directory, "stock_data")
        for directory in (out, single_run_dir)
    )
    intraday_filter = "NOT trade_time <=> '00:00:00'"
    assert collect_sorted_rows(
        quotes_df.filter(intraday_filter)
    ) == collect_sorted_rows(expected_quotes_df.filter(intraday_filter))
    assert_unique(quotes_df, "record_id")
    history.history_upsert(spark, data, output_dir=out)
    assert reports()[-1] == "rows: {'loaded': 0, 'rejected': 0, 'changed': 0}"


def test_landed_and_backfilled_quote_ids_do_not_collide(spark, data, out):
    first_quote = {
        "record_id": 1,
        "stock_code": "Z",
        "trade_date": day(0),
        "trade_time": "09:00:00",
    }
    land(data, stock_data=[first_quote], watchlist=[{"stock_code": "A"}])
    land(data, history_responses=[make_response(1, "A", [make_history_row(0, 5)])])
    history.history_backfill(spark, data, output_dir=out)
    land(data, stock_data=[first_quote | {"record_id": 2}])
    land(data, history_responses=[make_response(2, "A", [make_history_row(0, 6)])])
    history.history_upsert(spark, data, output_dir=out)
    quotes_df = read_table(spark, out, "stock_data")
    assert collect_sorted_rows(quotes_df, "stock_code", "c") == [
        ("A", 6),
        ("Z", None),
        ("Z", None),
    ]
    assert_unique(quotes_df, "record_id")


@pytest.mark.parametrize(
    "later", [["history_responses"], ["history_responses", "daily_bars"]]
)
def test_incremental_nightly_signals_match_single_run(
    spark, rough_market, data, out, later
):
    for name in {"trading_calendar", "volume_thresholds", "daily_bars"}.difference(
        later
    ):
        land(data, **{name: stored_rows(rough_market, name)})
    for half in (0, 1):
        land_half(rough_market, data, half, *later)
        signals_df = nightly.nightly_run(spark, data, output_dir=out)
    assert assert_matches_sql(signals_df, "nightly_run", data) > 0
    assert_unique(read_table(spark, out, "daily_bars"), "bar_id")


def test_source_bar_with_large_negative_id_is_not_treated_as_nightly_output(
    spark, data, out
):
    land(
        data,
        daily_bars=[make_bar("A", 0, 1, bar_id=-8 * 10**18)],
        history_responses=[
            make_response(1, "A", [make_history_row(0, 5), make_history_row(1, 2)])
        ],
        trading_calendar=samples.make_calendar(2),
        volume_thresholds=[],
    )
    assert collect_sorted_rows(
        nightly.nightly_run(spark, data, output_dir=out), "ma5"
    ) == [(1.5,)]


def test_surrogate_keys_preserve_order_of_sparse_source_ids(spark, data, out):
    history_rows = [make_history_row(n, 5 + n) for n in range(20)]
    section = [["股票"], *(samples.make_listing(code) for code in "ABCDE"), ["特別股"]]
    source_ids = (2**62, -(2**62), 1)
    land(
        data,
        history_responses=[
            make_response(fetch_id, "A", history_rows) for fetch_id in source_ids
        ],
        listing_pages=[
            samples.make_register_page(page_id, section) for page_id in source_ids
        ],
        watchlist=[{"stock_code": "A"}],
        holdings_pages=[],
    )
    history.history_backfill(spark, data, output_dir=out)
    register.stock_list_load(spark, data, output_dir=out)
    quotes = collect_sorted_rows(
        read_table(spark, out, "history_quotes"), "record_id", "fetch_id", "row_no"
    )
    assert [row[1:] for row in quotes] == [
        (i, n) for i in sorted(source_ids) for n in range(1, 21)
    ]
    entries = collect_sorted_rows(
        read_table(spark, out, "listed_stocks"), "entry_id", "page_id", "row_no"
    )
    assert [row[1:] for row in entries] == [
        (i, n) for i in sorted(source_ids) for n in range(2, 7)
    ]


def test_refreshing_one_stock_rewrites_one_bucket(spark, data, out):
    land(data, daily_bars=[row for code in "ABCDEFGH" for row in bars(code, [1, 2])])
    averages.ma_refresh(spark, data, output_dir=out)
    land(data, daily_bars=[make_bar("A", 2, 6), make_bar("B", 2, 6)])
    rewritten = get_rewritten_partitions(
        spark, out, "daily_bars", partial(averages.ma_refresh, spark, data, stocks="a")
    )
    assert len(rewritten) == 1
    bars_df = read_table(spark, out, "daily_bars")
    assert bars_df.count() == 18
    assert collect_sorted_rows(
        bars_df.filter("close_price = 6"), "stock_code", "ma5"
    ) == [("A", 3), ("B", None)]


def test_upserting_one_month_rewrites_one_partition(spark, data, out):
    quarter_rows = [make_history_row(offset, 5) for offset in (0, 40, 70)]
    land(data, stock_data=[], history_responses=[make_response(1, "A", quarter_rows)])
    history.history_upsert(spark, data, output_dir=out)
    land(
        data,
        history_responses=[
            make_response(2, "A", [quarter_rows[0], make_history_row(40, 6)])
        ],
    )
    rewritten = get_rewritten_partitions(
        spark, out, "stock_data", partial(history.history_upsert, spark, data)
    )
    assert rewritten == ["2024-02-01"]
    assert collect_sorted_rows(read_table(spark, out, "stock_data"), "c") == [
        (5,),
        (5,),
        (6,),
    ]
