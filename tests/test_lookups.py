"""Test that ad hoc lookups through Python, SQL and the CLI match the batch jobs."""

from datetime import date

import pytest

from tests import samples
from tests.samples import day
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    land,
    get_physical_plan,
    collect_sorted_rows,
)
from wickline import cli
from wickline.plain_sql import build_statement
from wickline.plans import calls, lookups
from wickline.plans.upkeep import read_table

RANGE = ("stock_code", "start_date", "end_date")
SCREEN_PARAMS = (
    "ma1_col",
    "ma2_col",
    "on_date",
    "day_count",
    "percentage",
    "compare_type",
)
WALK_PARAMS = ("on_date", "day_count", "direction", "include_today")

PYTHON_LOOKUPS = {
    "data_by_date_range": (lookups.stock_quotes, RANGE),
    "avg_price": (lookups.stock_avg_price, RANGE),
    "kd_cross": (lookups.stock_kd_crosses, RANGE),
    "candlestick_one_day": (lookups.stock_candlestick, ("stock_code", "on_date")),
    "volume_type": (lookups.stock_volume_type, ("stock_code", "day_count", "on_date")),
    "find_date": (lookups.nearest_trading_days, WALK_PARAMS),
    "ma_gap_screen": (lookups.screen_stocks, SCREEN_PARAMS),
}
SQL_LOOKUP_PREFIXES = {
    "avg_price": "SELECT",
    "data_by_date_range": "SELECT * FROM",
    "kd_cross": "SELECT * FROM",
    "candlestick_one_day": "SELECT * FROM",
}


def find_call_with_results(market_dir: str, job_name: str) -> tuple[dict, list[tuple]]:
    """Return a stored call's arguments and expected rows, preferring non-trivial results."""
    conn = connect_duckdb(market_dir)
    results = conn.sql(build_statement(job_name))
    nontrivial_results = results.filter(
        f"{results.columns[-1]}::TEXT NOT IN ('0', '99')"
    )
    row_counts = (nontrivial_results if len(nontrivial_results) else results).aggregate(
        "call_id, count(*) AS n"
    )
    call_id, _ = row_counts.order("n DESC, call_id").fetchall()[0]
    call = conn.sql(f"FROM procedure_calls WHERE call_id = {call_id}")
    rows = results.filter(f"call_id = {call_id}").fetchall()
    return dict(zip(call.columns, call.fetchall()[0])), [row[1:] for row in rows]


@pytest.fixture(scope="module")
def sql(spark, small_market):
    lookups.register_sql_functions(spark, small_market)
    return spark.sql


@pytest.mark.parametrize("job", PYTHON_LOOKUPS)
def test_python_lookup_matches_batch_result(spark, small_market, job):
    call, expected = find_call_with_results(small_market, job)
    lookup, param_names = PYTHON_LOOKUPS[job]
    assert_same_rows(
        lookup(spark, small_market, *map(call.get, param_names)).collect(), expected
    )


@pytest.mark.parametrize("job", SQL_LOOKUP_PREFIXES)
def test_sql_lookup_matches_batch_result_and_pushes_down_stock_filter(
    sql, small_market, job
):
    call, expected = find_call_with_results(small_market, job)
    arguments = ", ".join(f"'{call[name]}'" for name in PYTHON_LOOKUPS[job][1])
    result_df = sql(f"{SQL_LOOKUP_PREFIXES[job]} {job}({arguments})")
    assert_same_rows(result_df.collect(), expected)
    assert "EqualTo(stock_code," in get_physical_plan(result_df)


@pytest.mark.parametrize(
    ("job", "form"),
    [
        (
            "find_date",
            "FROM find_date(:on_date, :day_count, :include_today, :direction)",
        ),
        ("ma_gap_screen", f"FROM ma_gap_screen(:{', :'.join(SCREEN_PARAMS)})"),
        ("volume_type", "SELECT volume_type(:stock_code, :day_count, :on_date)"),
    ],
)
def test_parameterized_sql_lookup_matches_batch_result(sql, small_market, job, form):
    call, expected = find_call_with_results(small_market, job)
    assert_same_rows(sql(form, call).collect(), expected)


def test_sql_functions_handle_edge_case_arguments_like_batch_jobs(spark, data):
    session = spark.newSession()
    land(
        data,
        trading_calendar=samples.make_calendar(9) + samples.make_calendar(1),
        daily_bars=[samples.make_bar("A", n, 10 + n, volume=n) for n in range(3)],
        volume_thresholds=[samples.make_thresholds(3, 0.4, 0.5, 0.5, 0.1)],
        procedure_calls=[],
    )
    assert calls.screen_volume_report(session, data).isEmpty()
    expected_by_query = {
        "FROM find_date('2024-01-02', 5, 1, 'Forward')": [
            (1, day(1), 2),
            *[(2, day(0), 1)] * 2,
        ],
        "FROM find_date('2024-01-05', 1, NULL, 'backward')": [(1, day(7), 6)],
        "FROM find_date('2024-01-05', 1, true, 'sideways')": [],
        "FROM ma_gap_screen('CLOSE_PRICE', 'ma5', '2024-01-06', 3, 9, 'Above')": [
            ("A",)
        ],
        "FROM ma_gap_screen('close_price', 'ma5', '2024-01-06', 2, 0, 'above')": [],
        "FROM ma_gap_screen('close_price', 'unknown', '2024-01-06', 3, 0, 'above')": [],
        """SELECT volume_type(' a', 3, '2024-01-03'), volume_type('A', 4, '2024-01-03'),
                  volume_type('A', 3, '2024-01-04'), volume_type(NULL, NULL, '2024-01-04'),
                  volume_type('A', 3, '2024-01-06'), volume_type('A', 3, NULL)""": [
            (2, 0, 0, 0, 99, 99)
        ],
    }
    for query, expected in expected_by_query.items():
        assert_same_rows(session.sql(query).collect(), expected)


def test_sql_candlestick_all_returns_all_candles_for_stock(sql, small_market):
    classified_candles = connect_duckdb(small_market).sql(
        build_statement("candlestick_all")
    )
    expected = classified_candles.filter("stock_code = '0010000'").fetchall()
    assert expected
    assert_same_rows(sql("FROM candlestick_all(' 0010000')").collect(), expected)


def test_batch_jobs_report_invalid_calls(spark, medium_market, reports):
    for job in (calls.find_date, calls.ma_gap_screen, calls.volume_type):
        job(spark, medium_market)
    call_problems = connect_duckdb(medium_market).sql(build_statement("call_problems"))
    for proc_name, problem, count in call_problems.aggregate(
        "proc_name, problem, count(*)"
    ).fetchall():
        if problem in ("invalid_direction", "unknown_column", "not_a_trading_day"):
            assert (
                f"{proc_name} calls: {dict(problem=problem, count=count)}" in reports()
            )
    for problem in ("invalid_direction", "unknown_column", "not_a_trading_day"):
        assert any(problem in line for line in reports())


def test_cli_prints_lookup_result(spark, small_market, reports, capsys):
    lookup_args = ["2022-01-04", "5", "forward", "--include-today"]
    cli.main(["nearest_trading_days", small_market, *lookup_args])
    assert "|1      |2022-01-04|" in capsys.readouterr().out


def test_cli_passes_options_and_saves_result(
    spark, small_market, out, tmp_path, reports
):
    save_path = str(tmp_path / "saved")
    month_args = [
        "--first-month",
        str(date(2025, 1, 9)),
        "--last-month",
        str(date(2025, 2, 1)),
    ]
    cli.main(
        [
            "backfill_grid",
            small_market,
            "--output-dir",
            out,
            "--save",
            save_path,
            *month_args,
        ]
    )
    grid_df = spark.read.parquet(save_path)
    assert collect_sorted_rows(grid_df.select("request_date").distinct()) == [
        ("20250101",),
        ("20250201",),
    ]
    assert collect_sorted_rows(
        read_table(spark, out, "backfill_work")
    ) == collect_sorted_rows(grid_df)


def test_cli_runs_streaming_job(spark, small_market, out, reports):
    cli.main(
        ["stream_feed_health", small_market, "--output-dir", out, "--until-caught-up"]
    )
    assert not read_table(spark, out, "feed_health").isEmpty()
