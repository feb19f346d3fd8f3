"""Test that skew handling distributes hot keys across tasks without changing results."""

import random
import os
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, spark_partition_id

from tests.rough import HOT_STOCK
from tests.samples import make_poll, quote_payload
from tests.support import (
    assert_matches_sql,
    land,
    get_physical_plan,
    stored_rows,
    collect_sorted_rows,
)
from wickline.operators.quotes import collapse_unchanged_quotes
from wickline.operators.skew import (
    HOT_KEY_SAMPLES,
    POSITION,
    ROWS_PER_SAMPLE,
    transform_with_skew_split,
    skew_join,
    with_position,
)
from wickline.plans import (
    audits,
    averages,
    backtests,
    calls,
    candles,
    polls,
    quote_table,
    signals,
)
from wickline.sources.schemas import ID_COLUMNS, SCHEMAS
from wickline.sources.warehouse import Warehouse
from wickline.streaming import quotes


@pytest.fixture(scope="module")
def nothing_is_small(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def hot_market(rough_market, tmp_path_factory) -> str:
    """Extend `rough_market` with enough rows of one stock for sampling to detect a hot key."""
    tables = {name: stored_rows(rough_market, name) for name in SCHEMAS}
    rng = random.Random(4)
    for name, id_column in (ID_COLUMNS | {"quote_polls": "poll_id"}).items():
        sampled_rows = rng.choices(
            tables[name], k=2 * HOT_KEY_SAMPLES * ROWS_PER_SAMPLE
        )
        overrides = (
            {"stock_code": HOT_STOCK, id_column: 10**12 + n}
            for n in range(len(sampled_rows))
        )
        tables[name] += [
            row | override for row, override in zip(sampled_rows, overrides)
        ]
    return land(str(tmp_path_factory.mktemp("hot")), **tables)


def create_skewed_df(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 1000, 1)) AS key", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(nothing_is_small, how):
    left_df = create_skewed_df(nothing_is_small, 3000)
    right_df = nothing_is_small.range(600).selectExpr(
        "id % 500 AS key", "id AS partner"
    )
    salted_df = skew_join(left_df, right_df, ["key"], "id", how, rows_per_draw=10)
    assert salted_df.columns == left_df.join(right_df, "key", how).columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )


def test_salting_both_sides_matches_unsalted_join(nothing_is_small):
    left_df = create_skewed_df(nothing_is_small, 300)
    right_df = nothing_is_small.range(200).selectExpr(
        "least(id % 4, id % 50) AS key", "id AS partner"
    )
    salted_df = skew_join(
        left_df, right_df, ["key"], "id", other_id="partner", rows_per_draw=2
    )
    assert re.search(
        r"hashpartitioning\(key\S+ _salt\S+ _other_salt", get_physical_plan(salted_df)
    )
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )


def test_hot_key_is_distributed_across_partitions(nothing_is_small):
    right_df = nothing_is_small.range(1000).selectExpr("id AS key")
    joined_df = skew_join(
        create_skewed_df(nothing_is_small, 1_000_000), right_df, ["key"], "id"
    )
    max_partition_rows = (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < 200_000


def test_small_table_is_broadcast_instead_of_salted(spark):
    right_df = spark.range(1000).selectExpr("id AS key")
    plan = get_physical_plan(
        skew_join(create_skewed_df(spark, 10**9), right_df, ["key"], "id")
    )
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("table", ["daily_bars", "stock_data"])
def test_skew_split_isolates_only_the_hot_stock(nothing_is_small, hot_market, table):
    flagged_df = transform_with_skew_split(
        Warehouse(nothing_is_small, hot_market)
        .read(table)
        .withColumn("hot", lit(False)),
        ID_COLUMNS[table],
        lambda df: df.withColumn("hot", lit(True)),
    )
    assert flagged_df.filter(col("hot") != (col("stock_code") == HOT_STOCK)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        audits.bar_validation,
        audits.missing_bar_spans,
        averages.ma_incremental,
        backtests.ma_gap_sweep,
        calls.avg_price,
        calls.kd_cross,
        calls.volume_type,
        candles.ohlcv_extract,
        polls.quote_change_replay,
        quote_table.stock_data_compact,
        signals.rising_all_dates,
        quotes.live_quote_ingest,
    ],
)
def test_jobs_match_reference_sql_with_hot_key(nothing_is_small, hot_market, job):
    assert (
        assert_matches_sql(job(nothing_is_small, hot_market), job.__name__, hot_market)
        > 0
    )


@pytest.mark.parametrize("job", [calls.data_by_date_range, quotes.stream_ma_gap_alerts])
def test_jobs_match_reference_sql_without_hot_key(nothing_is_small, rough_market, job):
    assert (
        assert_matches_sql(
            job(nothing_is_small, rough_market), job.__name__, rough_market
        )
        > 0
    )


def get_keyed_shuffles(df) -> list[tuple[str, str]]:
    """Return the keys and input columns of each hash-partitioned shuffle, in execution order."""
    pattern = r"\) Exchange\nInput .*: (.*)\nArguments: hashpartitioning(.*)"
    return [
        (keys, columns) for columns, keys in re.findall(pattern, get_physical_plan(df))
    ]


def test_replay_shuffles_full_quote_rows_once(nothing_is_small, rough_market, data):
    assert (
        len(
            get_keyed_shuffles(
                polls.quote_change_replay(nothing_is_small, rough_market)
            )
        )
        == 1
    )
    hot_rows = [
        make_poll(n, "H", n / 10, quote_payload())
        for n in range(4 * HOT_KEY_SAMPLES * ROWS_PER_SAMPLE)
    ]
    replay_df = polls.quote_change_replay(
        nothing_is_small, land(data, quote_polls=hot_rows)
    )
    (_, quote_columns), (_, run_columns) = get_keyed_shuffles(replay_df)
    assert (
        "tv#" in quote_columns
        and "_w0#" not in quote_columns
        and "_position#" not in quote_columns
    )
    assert "tv#" not in run_columns and "_w0#" not in run_columns


@pytest.mark.parametrize("from_files", [True, False])
def test_heavily_duplicated_poll_is_deduplicated_before_slicing(
    nothing_is_small, data, from_files
):
    unique_polls = [
        make_poll(n, "A", n, quote_payload(z=str(n // 3))) for n in range(9)
    ]
    land(
        data,
        quote_polls=unique_polls
        + [unique_polls[4]] * (8 * HOT_KEY_SAMPLES * ROWS_PER_SAMPLE),
    )
    polls_df = Warehouse(nothing_is_small, data).documents("quote_polls")
    collapsed_df = collapse_unchanged_quotes(
        polls_df if from_files else polls_df.localCheckpoint()
    )
    (first_shuffle_keys, _), *_ = get_keyed_shuffles(collapsed_df)
    assert "poll_id#" in first_shuffle_keys and "_slice#" not in first_shuffle_keys
    assert collect_sorted_rows(collapsed_df, "poll_id", "polls") == [
        (0, 3),
        (3, 3),
        (6, 3),
    ]


def test_positions_distinguish_duplicates_and_ignore_file_mtime(spark, tmp_path):
    def collect_positions_with_mtime(mtime: int) -> list[tuple]:
        for file in tmp_path.glob("quote_polls.parquet/*"):
            os.utime(file, (mtime, mtime))
        polls_df = Warehouse(spark, str(tmp_path)).documents("quote_polls")
        return collect_sorted_rows(with_position(polls_df), POSITION)

    for _ in range(2):
        land(
            str(tmp_path),
            quote_polls=[make_poll(1, "A", 0, None), make_poll(2, None, 0, None)] * 2,
        )
    initial_positions = collect_positions_with_mtime(1_000_000)
    assert len(set(initial_positions)) == 8
    assert collect_positions_with_mtime(2_000_000) == initial_positions


@pytest.mark.parametrize("hot_polls", [0, 4 * HOT_KEY_SAMPLES * ROWS_PER_SAMPLE])
def test_replay_collapses_only_equal_quotes_and_keeps_null_keys(
    nothing_is_small, data, hot_polls
):
    # The edge-case and malformed polls are synthetic test data.
    a = quote_payload(z="10")
    b = quote_payload(z="11")
    duplicates = [
        make_poll(1, "A", 0, a),
        make_poll(1, " a", 0, a, delay=9),
        make_poll(2, "A", 1, a),
    ]
    same_id = [
        make_poll(2, "A", 2, a),
        make_poll(2, "B", 1, a),
        *(make_poll(3, "C", 0, p) for p in (a, b, a)),
    ]
    null_keys = [
        make_poll(4, None, 0, a),
        make_poll(None, None, 1, a),
        make_poll(5, "B", 0, b) | {"polled_at": None},
    ]
    invalid = [make_poll(6, "A", 1, "{"), make_poll(7, "D", 0, None)]
    land(data, quote_polls=[])
    assert polls.quote_change_replay(nothing_is_small, data).isEmpty()
    hot_rows = [make_poll(10 + n, "H", n / 10, a) for n in range(hot_polls)]
    land(data, quote_polls=2 * (duplicates + same_id + null_keys + invalid + hot_rows))
    actual = collect_sorted_rows(
        polls.quote_change_replay(nothing_is_small, data), "poll_id", "z", "polls"
    )
    expected = [(1, 10, 3), (2, 10, 1), (3, 10, 1), (3, 11, 1), (4, 10, 2), (5, 11, 1)]
    assert actual == expected + [(10, 10, hot_polls)] * bool(hot_rows)


def test_null_join_keys_are_distributed_across_partitions(nothing_is_small):
    left_df = nothing_is_small.range(6000).selectExpr(
        "id", "if(id % 3 = 0, NULL, id) AS key"
    )
    right_df = nothing_is_small.range(6000).selectExpr("id AS key", "-id AS partner")
    joined_df = skew_join(left_df, right_df, ["key"], "id", "left", rows_per_draw=10)
    partition_counts_df = joined_df.groupBy(spark_partition_id()).agg(
        count_if(isnull("partner"))
    )
    null_key_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(null_key_counts) == 2000 and max(null_key_counts) < 400
