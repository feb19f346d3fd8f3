"""Streaming jobs that maintain live quotes, the quote board, intraday candles and alerts."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    struct,
    when,
)

from wickline.functions.evaluation import matching_rule_names
from wickline.functions.signals import gap_meets_threshold, percent_gap
from wickline.operators.averages import (
    get_latest_averages_before,
    get_effective_averages,
)
from wickline.operators.candles import with_candle_class
from wickline.operators.histories import lag_by_stock
from wickline.operators.id_ranges import sample_ids
from wickline.operators.latest import STOCK, STOCK_DAY, get_latest_per_key
from wickline.operators.merges import together
from wickline.operators.quotes import (
    POLL_ORDER,
    as_quote_records,
    build_intraday_candles,
    filter_by_watchlist,
    filter_open_day_polls,
)
from wickline.operators.screens import COMPARE_TYPES
from wickline.operators.skew import skew_join
from wickline.plans.quote_table import append_changed_quotes
from wickline.session import cached, repartition_small_scan, materialize
from wickline.sources.payloads import OK
from wickline.sources.polls import (
    add_trade_date,
    parse_polls,
    get_traded_quotes,
    get_valid_quotes,
)
from wickline.sources.schemas import QUOTE_RECORD_COLUMNS
from wickline.sources.warehouse import Publication, Warehouse
from wickline.streaming.runner import UNTIL_CAUGHT_UP, Schedule, run_stream

_ALERT_KEY = [*STOCK_DAY, "compare_type"]
_ALERT_VALUE_COLUMNS = ("poll_id", "z", "ma20", "gap")


def _parse_eligible_polls(polls: DataFrame, store: Warehouse) -> DataFrame:
    """Parse trading-day polls for watchlist stocks, keeping the payload only for invalid polls.

    Duplicates are not removed here because change detection drops them as unchanged quotes.
    """
    trading_day_polls = filter_open_day_polls(polls, store.read("trading_calendar"))
    eligible = filter_by_watchlist(
        trading_day_polls, store.read("watchlist"), "poll_id"
    )
    payload = when(col("status") != OK, col("payload")).alias("payload")
    return as_quote_records(parse_polls(eligible)).select(
        "poll_id", "stock_code", "status", payload, *QUOTE_RECORD_COLUMNS
    )


@contextmanager
def _flag_out_of_order(
    records: DataFrame, lowest: int | None, store: Warehouse
) -> Iterator[DataFrame]:
    """Flag records as ``out_of_turn`` if a later poll for the same stock is already written.

    Only polls below the high-water mark need a lookup. IDs usually increase across batches, in
    which case the batch's minimum ID (``lowest``) is enough to skip the join.
    """
    last_quotes = store.find("live_quotes_last")
    high_water_mark = store.facts("live_quotes_last").get("written_up_to")
    if (
        last_quotes is None
        or lowest is None
        or (high_water_mark is not None and lowest >= high_water_mark)
    ):
        yield records
        return
    is_in_order = coalesce(col("poll_id") >= high_water_mark, lit(False))
    last_written_ids = last_quotes.select(
        "stock_code", col("poll_id").alias("last_written")
    )
    late_candidates = skew_join(
        records.filter(~is_in_order), last_written_ids, STOCK, "poll_id", "left"
    )
    status = expr("if(poll_id < last_written, 'out_of_turn', status)")
    with cached(late_candidates.withColumn("status", status)) as flagged:
        yield together(records.filter(is_in_order), flagged)


def _ingest_polls(polls: DataFrame, changes: Publication) -> None:
    is_valid = col("status") == OK
    reason = col("status").alias("reason")
    with cached(
        _parse_eligible_polls(repartition_small_scan(polls), changes.store)
    ) as eligible:
        ids = eligible.select(
            "poll_id", when(is_valid, col("poll_id")).alias("usable_id")
        )
        min_poll_id, id_sample = ids.agg(
            F.min("poll_id"), sample_ids("usable_id")
        ).first()
        with _flag_out_of_order(eligible, min_poll_id, changes.store) as records:
            quotes = records.filter(is_valid)
            append_changed_quotes(
                changes, "live_quotes", quotes, ["poll_id"], id_sample
            )
            rejects = records.filter(~is_valid).select(
                "poll_id", *STOCK_DAY, reason, "payload"
            )
            changes.append("live_rejects", rejects.distinct())


def live_quote_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Stream changed quotes for watchlist stocks into the quote table on trading days.

    A quote is written only if it differs from the stock's previous quote, which is persisted across
    restarts. Appends to ``stock_data`` and, with poll IDs, to ``live_quotes``, which is returned.
    Polls go to ``live_rejects`` if they have no valid quote or arrive after a later poll for the
    same stock has been written.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(store, "live_quote_ingest", "quote_polls", _ingest_polls, schedule)
    return store.read("live_quotes").select(
        "poll_id", "stock_code", *QUOTE_RECORD_COLUMNS
    )


def _update_quote_board(polls: DataFrame, changes: Publication) -> None:
    last_trade = when(col("z") > 0, struct(*POLL_ORDER, "z")).alias("last_trade")
    new_quotes = get_valid_quotes(repartition_small_scan(polls)).select(
        "stock_code", "poll_id", "polled_at", "trade_time", "y", "v", last_trade
    )
    combined = together(new_quotes, changes.store.find("quote_board"))
    board = get_latest_per_key(
        combined, STOCK, POLL_ORDER, last_trade=F.max("last_trade")
    )
    changes.replace("quote_board", board.withColumn("last_price", col("last_trade.z")))


def stream_quote_board(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain each stock's latest quote and last traded price in ``quote_board``.

    Polls are ordered by event time, so a late-arriving poll never overwrites a newer one.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(
        store, "stream_quote_board", "quote_polls", _update_quote_board, schedule
    )
    return store.read("quote_board").drop("last_trade")


def _union_stored_candles(
    new_candles: DataFrame, store: Warehouse, first_day: date
) -> DataFrame:
    """Union new candles with those stored from ``first_day`` onward and each stock's prior candle.

    The prior candle is either in ``latest_candles`` or in the next candle's ``before`` column, so
    earlier partitions are never read.
    """
    recent_days = [
        day for day in store.partitions("live_candles") if day >= first_day.isoformat()
    ]
    recent = store.read("live_candles", recent_days)
    lagged = recent.select("stock_code", "before.*")
    prior = together(lagged, store.read("latest_candles")).filter(
        col("trade_date") < first_day
    )
    return together(together(new_candles, recent), prior)


def _update_candles(polls: DataFrame, changes: Publication) -> None:
    store, is_affected = changes.store, lit(True)
    candles = build_intraday_candles(
        repartition_small_scan(polls), store.read("trading_calendar")
    )
    if store.table("live_candles") is not None:
        first_day = add_trade_date(polls).agg(F.min("trade_date")).first()[0]
        if first_day is None:
            return
        candles = _union_stored_candles(candles, store, first_day)
        is_affected = col("trade_date") >= first_day
    classified = with_candle_class(
        get_latest_per_key(candles, STOCK_DAY, POLL_ORDER)
    ).withColumn("before", lag_by_stock(struct(*candles.drop("stock_code").columns)))
    day = col("trade_date")
    written = changes.replace_partitions(
        "live_candles", classified.filter(is_affected), day
    )
    combined = together(written.select(*candles.columns), store.find("latest_candles"))
    changes.replace("latest_candles", get_latest_per_key(combined, STOCK, POLL_ORDER))


def stream_live_candlestick(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Maintain each stock's in-progress daily candle and its classification in ``live_candles``.

    If a late poll changes an earlier day's candle, the next candle is also reclassified.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(
        store, "stream_live_candlestick", "quote_polls", _update_candles, schedule
    )
    return store.read("live_candles").select(*STOCK_DAY, "close_price", "up_down")


@dataclass
class _CachedAverages:
    """Moving averages for a set of bar files from ``first_day`` onward, and the days that use them."""

    files: set[str]
    first_day: date
    standing: DataFrame
    days: set[date] = field(default_factory=set)


class _GapAlertHandler:
    """Gap alert batch handler that scans the same bars at most twice for any number of days.

    The first scan caches moving averages from the earliest poll date onward. If an earlier date
    arrives later, a second scan caches the full history.
    """

    def __init__(self, percentage: float):
        self._percentage = percentage
        self._passes: list[_CachedAverages] = []

    def _pass_from(self, bars: DataFrame, day: date) -> _CachedAverages:
        files = set(bars.inputFiles())
        files_unchanged = bool(self._passes) and self._passes[-1].files == files
        if not files_unchanged or day < self._passes[-1].first_day:
            first_day = None if files_unchanged else day
            averages = get_effective_averages(bars, first_day).select(
                *STOCK_DAY, "next_bar", "ma20"
            )
            self._passes.append(
                _CachedAverages(files, first_day or date.min, materialize(averages))
            )
        return self._passes[-1]

    def _averages_for(self, store: Warehouse, days: set[date]) -> DataFrame:
        new_days = days.difference(*(entry.days for entry in self._passes))
        if new_days or not self._passes:
            first_day = min(new_days, default=date.max)
            self._pass_from(store.read("daily_bars"), first_day).days.update(new_days)
        cache_entries = [
            entry for entry in self._passes if entry.days & days
        ] or self._passes[-1:]
        averages = (
            get_latest_averages_before(entry.standing, entry.days & days)
            for entry in cache_entries
        )
        return reduce(DataFrame.unionByName, averages)

    def __call__(self, polls: DataFrame, changes: Publication) -> None:
        store = changes.store
        gap = col("gap")
        threshold = lit(self._percentage)
        days = {
            day
            for (day,) in add_trade_date(polls)
            .select("trade_date")
            .distinct()
            .collect()
        }
        rules = {
            kind: gap_meets_threshold(gap, lit(kind), threshold)
            for kind in COMPARE_TYPES
        }
        # Only the first poll at each price can trigger an alert, so pre-aggregate to reduce skew.
        alerts = (
            get_traded_quotes(
                filter_open_day_polls(
                    repartition_small_scan(polls), store.read("trading_calendar")
                )
            )
            .groupBy(*STOCK_DAY, "z")
            .agg(F.min("poll_id").alias("poll_id"))
            .join(self._averages_for(store, days - {None}), STOCK)
            .filter(array_contains("days", col("trade_date")))
            .withColumn("gap", percent_gap(col("z"), col("ma20")))
            .withColumn("compare_type", explode(matching_rule_names(rules)))
            .select(*_ALERT_KEY, *_ALERT_VALUE_COLUMNS)
            .transform(together, store.find("gap_alerts", days))
            .groupBy(*_ALERT_KEY)
            .agg(
                *(min_by(name, "poll_id").alias(name) for name in _ALERT_VALUE_COLUMNS)
            )
        )
        changes.replace_partitions("gap_alerts", alerts, col("trade_date"))


def stream_ma_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
    percentage: float = 5.0,
) -> DataFrame:
    """Alert when a stock's live price deviates from its 20-day moving average by ``percentage``.

    The average comes from the stock's latest bar before the trade date, as stored when the run
    first sees that date. Writes the first matching poll per stock, day and direction to
    ``gap_alerts``.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(
        store,
        "stream_ma_gap_alerts",
        "quote_polls",
        _GapAlertHandler(percentage),
        schedule,
    )
    return store.read("gap_alerts")
