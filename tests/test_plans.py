"""Test the physical plan properties that jobs rely on at scale."""

import re

from tests import samples
from tests.support import assert_matches_sql, land, get_physical_plan
from wickline.operators.indicators import with_indicators
from wickline.plans import averages, calls, candles, nightly, polls, signals
from wickline.plans.inputs import read_bars
from wickline.sources.polls import get_traded_quotes
from wickline.sources.warehouse import Warehouse


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}$", plan, re.MULTILINE))


def test_all_indicators_share_one_shuffle_and_one_sort(spark, small_market):
    warehouse = Warehouse(spark, small_market)
    lookup_dfs = map(warehouse.read, ("trading_calendar", "volume_thresholds"))
    plan = get_physical_plan(with_indicators(read_bars(warehouse), *lookup_dfs))
    assert len(re.findall(r"hashpartitioning\(stock_code#\d+, \d+\)", plan)) == 1
    assert count_operators(plan, "Sort") == 1


def test_unused_columns_are_pruned(spark, small_market):
    plan = get_physical_plan(signals.kd_cross_all(spark, small_market))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert (
        re.sub(r":\w+", "", read_schema)
        == "bar_id,stock_code,trade_date,k_value,d_value"
    )
    assert "payload" not in get_physical_plan(
        polls.poll_gate_report(spark, small_market)
    )


def test_latest_records_per_stock_are_selected_before_shuffle(spark, small_market):
    plan = get_physical_plan(signals.rising_stocks(spark, small_market))
    assert "row_number(), 6, Partial" in plan
    assert "LessThanOrEqual(trade_date,2023-12-31)" in plan
    assert count_operators(plan, "Exchange") == 1


def test_filter_does_not_reparse_payloads(spark, small_market):
    plan = get_physical_plan(
        get_traded_quotes(Warehouse(spark, small_market).read("quote_polls"))
    )
    assert len(re.findall(r"from_json\([^ ]*StructField\(z,", plan)) == 1


def test_bars_are_shuffled_once_and_merged_bars_skip_deduplication(spark, data, out):
    land(data, daily_bars=samples.bars("A", [1, 2]), stock_data=[])
    nightly.daily_bars_merge(spark, data, output_dir=out)
    plans = [
        get_physical_plan(candles.candlestick_all(spark, directory))
        for directory in (data, out)
    ]
    assert [
        (count_operators(plan, "Exchange"), count_operators(plan, "Window"))
        for plan in plans
    ] == [(1, 2), (1, 1)]


def test_kernels_receive_full_history_with_small_arrow_batches(spark, small_market):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    for job in (
        averages.exponential_averages,
        candles.price_gap_closing,
        signals.volume_type_all,
    ):
        assert_matches_sql(job(session, small_market), job.__name__, small_market)


def test_range_queries_scan_quotes_once_with_predicate_pushdown(spark, small_market):
    for job in (calls.avg_price, calls.data_by_date_range):
        plan = get_physical_plan(job(spark, small_market))
        [pushed_filters] = re.findall(r"stock_data.parquet]\nPushedFilters: (.*)", plan)
        assert "GreaterThanOrEqual(stock_code," in pushed_filters
        assert "LessThanOrEqual(trade_date," in pushed_filters


def test_volume_type_ranks_volumes_in_jvm(spark, small_market):
    plan = get_physical_plan(calls.volume_type(spark, small_market))
    assert "Arrow" not in plan and plan.count("daily_bars.parquet") == 1


def test_indicator_table_pushes_down_year_end_filter(
    spark, small_market, written_plans
):
    signals.indicator_table(spark, small_market, years=[2023])
    assert "LessThanOrEqual(trade_date,2023-12-31)" in written_plans[0]
