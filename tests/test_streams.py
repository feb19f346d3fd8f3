"""Test that streams match reference SQL over their full input, regardless of batching or restarts."""

import random
import threading

import pytest

from tests import samples
from tests.samples import day, make_poll, quote_payload
from tests.support import assert_matches_sql, land, stored_rows, collect_sorted_rows
from wickline.operators import id_ranges
from wickline.plans.upkeep import read_table
from wickline.session import repartition_small_scan
from wickline.sources.warehouse import Warehouse
from wickline.streaming import evening, quotes, windows
from wickline.streaming.runner import UNTIL_CAUGHT_UP, Schedule, run_stream

ONE_FILE_PER_BATCH = Schedule(run_seconds=None, files_per_batch=1)
SECONDS_PER_DAY = 86_400

SOURCES = {
    quotes.live_quote_ingest: "quote_polls",
    quotes.stream_quote_board: "quote_polls",
    quotes.stream_live_candlestick: "quote_polls",
    quotes.stream_ma_gap_alerts: "quote_polls",
    windows.stream_minute_bars: "quote_polls",
    windows.stream_poll_sessions: "quote_polls",
    windows.stream_feed_health: "quote_polls",
    evening.stream_history_upsert: "history_responses",
    evening.stream_kd_cross: "daily_bars",
}
# The two excluded jobs compare each row with the previous one and never retract their output.
ORDER_INDEPENDENT_JOBS = [
    job
    for job in SOURCES
    if job not in (quotes.live_quote_ingest, evening.stream_kd_cross)
]


def prepare_stream_inputs(
    market_dir: str, source: str, data_dir: str
) -> list[samples.Record]:
    """Copy the lookup tables that streams read and return the source rows in arrival order."""
    for name in {"watchlist", "trading_calendar", "daily_bars"} - {source}:
        land(data_dir, **{name: stored_rows(market_dir, name)})
    return sorted(
        stored_rows(market_dir, source), key=lambda row: next(iter(row.values()))
    )


def land_files_sequentially(
    data_dir: str, source: str, *files: list[samples.Record]
) -> None:
    for rows in files:
        land(data_dir, **{source: random.Random(0).sample(rows, len(rows))})


def run_after_each_file(
    spark, job, data_dir: str, output_dir: str, *files: list[samples.Record]
):
    """Land one file at a time, running the job after each, and return the final result."""
    for rows in files:
        land_files_sequentially(data_dir, SOURCES[job], rows)
        result_df = job(spark, data_dir, output_dir=output_dir)
    return result_df


def test_backlog_is_processed_in_bounded_batches_in_id_order(spark, data, out):
    def process_batch(batch_df, transaction):
        batch_ids.append(
            [poll_id for (poll_id,) in collect_sorted_rows(batch_df, "poll_id")]
        )

    ids = [2**62 + n for n in range(400)]
    batch_ids = []
    land_files_sequentially(
        data, "quote_polls", [make_poll(n, "A", 0, None) for n in ids]
    )
    short_schedule = Schedule(
        interval_seconds=0.1, run_seconds=0.01, rows_per_batch=100
    )
    run_stream(
        Warehouse(spark, data, out), "job", "quote_polls", process_batch, short_schedule
    )
    assert len(batch_ids) == 1
    run_stream(
        Warehouse(spark, data, out),
        "job",
        "quote_polls",
        process_batch,
        UNTIL_CAUGHT_UP,
    )
    assert sum(batch_ids, []) == ids and max(map(len, batch_ids)) <= 110


def test_ingest_avoids_recomputation_from_range_partition_sampling(
    spark, data, out, written_plans, monkeypatch
):
    monkeypatch.setattr(id_ranges, "IDS_PER_DRAW", 2)
    # The malformed payloads are synthetic test data.
    payloads = [quote_payload(z="10"), quote_payload(z="11"), "{", None]
    rng = random.Random(5)
    polls = [
        make_poll(2**62 + n, rng.choice("AaB"), n, rng.choice(payloads))
        for n in range(1500)
    ]
    polls += [*polls[::10], make_poll(1, None, 0, payloads[0])]
    land(data, watchlist=[{"stock_code": code} for code in ("A", "B", None)])
    land(data, trading_calendar=samples.make_calendar(1))
    land_files_sequentially(data, "quote_polls", polls[::2], polls[1::2])
    schedule = Schedule(run_seconds=None, rows_per_batch=600)
    ingested_df = quotes.live_quote_ingest(
        spark, data, output_dir=out, schedule=schedule
    )
    assert not any("rangepartitioning" in plan for plan in written_plans)
    row_count = assert_matches_sql(ingested_df, "live_quote_ingest", data)
    stored = collect_sorted_rows(
        read_table(spark, out, "live_quotes"), "poll_id", "record_id"
    )
    record_ids = [record_id for _, record_id in stored]
    assert record_ids == sorted(set(record_ids)) and len(record_ids) == row_count > 0


def test_staged_batch_is_not_repartitioned(spark, data, out, monkeypatch):
    def process_batch(batch_df, transaction):
        repartition_skipped.append(repartition_small_scan(batch_df) is batch_df)

    monkeypatch.setattr(id_ranges, "IDS_PER_DRAW", 1)
    batch_size = id_ranges.SAMPLES_PER_RANGE * spark.sparkContext.defaultParallelism
    repartition_skipped = []
    land_files_sequentially(
        data, "quote_polls", [make_poll(n, "A", 0, None) for n in range(2 * batch_size)]
    )
    schedule = Schedule(run_seconds=None, rows_per_batch=batch_size)
    run_stream(
        Warehouse(spark, data, out), "job", "quote_polls", process_batch, schedule
    )
    assert repartition_skipped == [True, True]


def test_ingest_skips_out_of_order_lookup_when_ids_increase(
    spark, data, out, written_plans
):
    polls = [
        make_poll(n, "AB"[n % 2], n, quote_payload(z=str(n // 3))) for n in range(8)
    ]
    land(data, watchlist=[{"stock_code": code} for code in "AB"])
    land(data, trading_calendar=samples.make_calendar(1))
    ingested_df = run_after_each_file(
        spark, quotes.live_quote_ingest, data, out, polls[:4], [], polls[3:]
    )
    assert not any("last_written" in plan for plan in written_plans)
    assert assert_matches_sql(ingested_df, "live_quote_ingest", data) == 6
    (max_record_id,) = max(
        collect_sorted_rows(read_table(spark, out, "stock_data"), "record_id")
    )
    assert Warehouse(spark, out).facts("stock_data") == {"last_id": max_record_id}


@pytest.mark.parametrize("highest_is_noted", [True, False])
def test_ingest_detects_out_of_order_polls_per_stock(
    spark, data, out, highest_is_noted
):
    def make_quote_poll(poll_id: int | None, code: str | None) -> samples.Record:
        return make_poll(poll_id, code, 0, quote_payload(z=str(poll_id)))

    land(data, watchlist=[{"stock_code": code} for code in "ABC"])
    land(data, trading_calendar=samples.make_calendar(1))
    run_after_each_file(
        spark,
        quotes.live_quote_ingest,
        data,
        out,
        [make_quote_poll(9, "A"), make_quote_poll(2, "B")],
    )
    if not highest_is_noted:
        with Warehouse(spark, data, out).publish() as transaction:
            transaction.replace(
                "live_quotes_last", transaction.store.read("live_quotes_last")
            )
    late = [
        make_quote_poll(5, "A"),
        make_quote_poll(5, "A"),
        make_poll(6, "A", 0, None),
    ]
    in_order = [
        make_quote_poll(1, "C"),
        make_quote_poll(3, "B"),
        make_quote_poll(9, "A"),
        make_quote_poll(10, "A"),
        make_quote_poll(None, "B"),
    ]
    invalid = [make_poll(4, "B", 0, None), make_quote_poll(7, None)]
    ingested_df = run_after_each_file(
        spark, quotes.live_quote_ingest, data, out, late + in_order + invalid
    )
    assert collect_sorted_rows(ingested_df, "poll_id") == [
        (1,),
        (2,),
        (3,),
        (9,),
        (10,),
        (None,),
    ]
    rejects = collect_sorted_rows(
        read_table(spark, out, "live_rejects"), "poll_id", "reason"
    )
    assert rejects == [(4, "unreadable"), (5, "out_of_turn"), (6, "out_of_turn")]


def test_late_poll_reclassifies_next_candle(spark, data, out):
    def make_flat_poll(poll_id: int, offset_seconds: int, price: str) -> samples.Record:
        return make_poll(
            poll_id,
            "A",
            offset_seconds,
            quote_payload(z=price, o=price, h=price, l=price),
        )

    land(data, trading_calendar=samples.make_calendar(5))
    on_time = [
        make_flat_poll(1, 0, "10"),
        make_flat_poll(2, SECONDS_PER_DAY, "11"),
        make_flat_poll(3, 2 * SECONDS_PER_DAY, "12"),
    ]
    late = [make_flat_poll(4, SECONDS_PER_DAY + 60, "13")]
    candles_df = run_after_each_file(
        spark, quotes.stream_live_candlestick, data, out, on_time, late
    )
    assert collect_sorted_rows(candles_df) == [
        ("A", day(0), 10, 99),
        ("A", day(1), 13, 3),
        ("A", day(2), 12, -3),
    ]


@pytest.mark.parametrize(("offsets", "passes"), [([1, 2, 3, 4], 1), ([4, 3, 2, 1], 2)])
def test_alerts_do_not_recompute_moving_averages_for_each_day(
    spark, data, written_plans, offsets, passes
):
    land(
        data,
        trading_calendar=samples.make_calendar(5),
        daily_bars=samples.bars("A", [10, 20, 30]),
    )
    for n, offset in enumerate(offsets):
        land(
            data,
            quote_polls=[
                make_poll(n, "A", offset * SECONDS_PER_DAY, quote_payload(z="40"))
            ],
        )
    alerts_df = quotes.stream_ma_gap_alerts(spark, data, schedule=ONE_FILE_PER_BATCH)
    expected = [(day(1), 10), (day(2), 15), (day(3), 20), (day(4), 20)]
    assert collect_sorted_rows(alerts_df, "trade_date", "ma20") == expected
    assert sum("close_price" in plan for plan in written_plans) == passes


def test_bars_arriving_mid_run_apply_only_to_unprocessed_dates(spark, data, out):
    land(data, trading_calendar=samples.make_calendar(5))
    handler = quotes._GapAlertHandler(5.0)
    for offset, close in enumerate([10, 20]):
        polls = [
            make_poll(
                offset, "A", (2 + offset) * SECONDS_PER_DAY, quote_payload(z="40")
            )
        ]
        polls += [make_poll(9, "A", 2 * SECONDS_PER_DAY, quote_payload(z="1"))] * offset
        land(data, daily_bars=[samples.make_bar("A", offset, close)], quote_polls=polls)
        with Warehouse(spark, data, out).publish() as transaction:
            handler(
                transaction.store.read("quote_polls").filter(f"poll_id >= {offset}"),
                transaction,
            )
    alerts_df = read_table(spark, out, "gap_alerts")
    assert collect_sorted_rows(alerts_df, "poll_id", "ma20") == [
        (0, 10),
        (1, 15),
        (9, 10),
    ]


def test_late_poll_merges_sessions_finalized_by_clock_skew(spark, data, out):
    initial_polls = [
        make_poll(1, "A", 0, None),
        make_poll(2, "A", 60, None),
        make_poll(3, "B", SECONDS_PER_DAY, None, delay=-SECONDS_PER_DAY),
    ]
    late_and_duplicate = [
        make_poll(4, "A", 30, quote_payload(), delay=40),
        initial_polls[0],
    ]
    job = windows.stream_poll_sessions
    sessions_df = run_after_each_file(
        spark, job, data, out, initial_polls, late_and_duplicate
    )
    assert collect_sorted_rows(sessions_df, "stock_code", "polls", "usable_polls") == [
        ("A", 3, 1),
        ("B", 1, 0),
    ]


def test_rejected_rows_are_quarantined(spark, data, out):
    bars = [samples.make_bar("A", offset, 1) for offset in (1, 1, 0, 2)]
    land(
        data,
        quote_polls=[
            make_poll(1, "A", 0, quote_payload(), delay=600),
            make_poll(2, "A", 0, "", delay=601),
        ],
        daily_bars=bars,
        history_responses=[samples.make_response(1, "A", "<html>")],
    )
    for job in (
        windows.stream_minute_bars,
        evening.stream_kd_cross,
        evening.stream_history_upsert,
    ):
        job(spark, data, output_dir=out)
    assert collect_sorted_rows(read_table(spark, out, "late_polls"), "poll_id") == [
        (2,)
    ]
    quarantined_bars = collect_sorted_rows(
        read_table(spark, out, "bars_set_aside"), "bar_id"
    )
    assert quarantined_bars == [(bar["bar_id"],) for bar in bars[1:3]]
    assert collect_sorted_rows(
        read_table(spark, out, "end_of_day_rejects"), "reason"
    ) == [("unreadable",)]


def test_timed_run_ingests_files_arriving_mid_run_and_stops(spark, data, out):
    a = quote_payload(z="10")
    b = quote_payload(z="11")
    land(
        data, watchlist=[{"stock_code": "a"}], trading_calendar=samples.make_calendar(6)
    )
    land(data, quote_polls=[make_poll(1, "A", 0, a)])
    quotes.live_quote_ingest(spark, data, output_dir=out)
    new_polls = [
        make_poll(n, "A", n, payload)
        for n, payload in enumerate([a, b, "cut off", a], start=2)
    ]
    excluded_polls = [
        make_poll(7, "UNWATCHED", 0, a),
        make_poll(8, "A", 5 * SECONDS_PER_DAY, b),
        make_poll(9, "A", 7 * SECONDS_PER_DAY, b),
    ]
    threading.Timer(
        1, land, [data], {"quote_polls": new_polls + excluded_polls}
    ).start()
    schedule = Schedule(interval_seconds=0.5, run_seconds=5)
    ingested_df = quotes.live_quote_ingest(
        spark, data, output_dir=out, schedule=schedule
    )
    assert not spark.streams.active
    assert collect_sorted_rows(ingested_df, "poll_id", "c", "d") == [
        (1, 9, 1),
        (3, 9, 2),
        (5, 9, 1),
    ]
    stored = collect_sorted_rows(
        read_table(spark, out, "stock_data"), "record_id", "d", "ma5"
    )
    assert [row[1:] for row in stored] == [(1, None), (2, None), (1, None)]
    rejects_df = read_table(spark, out, "live_rejects")
    assert collect_sorted_rows(rejects_df, "poll_id", "reason", "payload") == [
        (4, "unreadable", "cut off")
    ]


def test_ingest_skips_duplicates_and_rejects_out_of_order_polls(spark, data, out):
    older, newer = (make_poll(n, "A", n, quote_payload(z=str(n))) for n in (1, 2))
    land(
        data, watchlist=[{"stock_code": "A"}], trading_calendar=samples.make_calendar(1)
    )
    ingested_df = run_after_each_file(
        spark, quotes.live_quote_ingest, data, out, [newer], [older, newer]
    )
    assert collect_sorted_rows(ingested_df, "poll_id") == [(2,)]
    rejects_df = read_table(spark, out, "live_rejects")
    assert collect_sorted_rows(rejects_df, "poll_id", "reason") == [(1, "out_of_turn")]


def test_empty_stream_returns_empty_table_and_rejects_changed_input_directory(
    spark, tmp_path
):
    (tmp_path / "quote_polls.parquet").mkdir()
    output_dir = str(tmp_path / "out")
    assert quotes.stream_quote_board(
        spark, str(tmp_path), output_dir=output_dir
    ).isEmpty()
    with pytest.raises(ValueError, match="can only go on"):
        quotes.stream_quote_board(spark, output_dir)
