"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections.abc import Mapping

import pytest
from pyspark.sql import Row

from tests.support import connect_duckdb
from wickline.operators.feed import DELAY_QUANTILES
from wickline.operators.market import VOLUME_QUANTILES
from wickline.plain_sql import build_statement
from wickline.plans.market import volume_quantiles
from wickline.plans.polls import distinct_quotes_daily, landing_delay_quantiles


@pytest.fixture(params=["rough_market", "large_market"])
def market(request) -> str:
    return request.getfixturevalue(request.param)


def assert_quantiles(
    row: Row, values: list[float], quantiles: Mapping[str, float], error: float
):
    for name, quantile in quantiles.items():
        min_rank = bisect_left(values, row[name]) + 1
        max_rank = bisect_right(values, row[name])
        tolerance = error * len(values) + 1
        assert min_rank <= max_rank
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
    assert [row[name] for name in quantiles] == sorted(row[name] for name in quantiles)


def test_volume_quantiles(spark, market):
    groups = connect_duckdb(market).sql(
        f"""SELECT date_trunc('month', trade_date)::DATE, coalesce(nullif(category, ''), 'unknown'),
                   list(volume ORDER BY volume)
            FROM ({build_statement("current_bars")})
            LEFT JOIN ({build_statement("current_listings")}) USING (stock_code)
            WHERE volume > 0 GROUP BY 1, 2"""
    )
    volumes_by_group = {
        (month, category): volumes for month, category, volumes in groups.fetchall()
    }
    for row in volume_quantiles(spark, market).collect():
        volumes = volumes_by_group.pop((row.month_start, row.category))
        assert row.bars == len(volumes)
        assert_quantiles(row, volumes, VOLUME_QUANTILES, error=0.01)
    assert not volumes_by_group


def test_landing_delay_quantiles(spark, market):
    daily_delays = connect_duckdb(market).sql(
        """SELECT polled_at::DATE, list_sort(list(epoch_us(landed_at - polled_at) / 1e6))
           FROM (SELECT DISTINCT * FROM quote_polls) GROUP BY 1"""
    )
    delays_by_date = dict(daily_delays.fetchall())
    for row in landing_delay_quantiles(spark, market).collect():
        delays = delays_by_date.pop(row.trade_date)
        assert (row.polls, row.max_delay) == (len(delays), delays[-1])
        assert_quantiles(row, delays, DELAY_QUANTILES, error=0.002)
    assert not delays_by_date


def test_distinct_counts(spark, market):
    exact_counts = connect_duckdb(market).sql("""WITH polls AS (
               SELECT polled_at::DATE AS taken, upper(trim(stock_code)) AS code, payload
               FROM quote_polls
           )
           SELECT taken, count(*), count(DISTINCT code),
                  count(DISTINCT (code, payload)) FILTER (payload IS NOT NULL),
                  (SELECT count(DISTINCT code) FROM polls e WHERE e.taken <= polls.taken)
           FROM polls GROUP BY taken ORDER BY taken""")
    estimated_counts = sorted(distinct_quotes_daily(spark, market).collect())
    for row, expected in zip(estimated_counts, exact_counts.fetchall(), strict=True):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
