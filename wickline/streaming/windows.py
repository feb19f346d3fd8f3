"""Streaming window aggregations over the feed: minute candles, polling sessions and feed health.

Each batch is merged with the stored windows it can affect. The latest windows are therefore
visible immediately, whereas a watermark would delay them until the next day's polls arrive, and
no poll is dropped because of a watermark.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    when,
    window,
)

from wickline.functions.signals import PRICE_COLUMNS
from wickline.functions.times import seconds, timestamp_ntz_literal
from wickline.operators.feed import exceeds_landing_delay
from wickline.operators.merges import together
from wickline.operators.quotes import POLL_ORDER
from wickline.session import repartition_small_scan, materialize
from wickline.sources.payloads import OK, UNREADABLE
from wickline.sources.polls import (
    BAD_SIZE,
    NO_QUOTE,
    deduplicate_polls,
    parse_polls,
    get_traded_quotes,
)
from wickline.sources.warehouse import Publication, Warehouse
from wickline.streaming.runner import UNTIL_CAUGHT_UP, Schedule, run_stream

MAX_DELAY_SECONDS = 600
SESSION_GAP_SECONDS = 30
SLOW_LANDING_SECONDS = 10
HEALTH_WINDOW = ("15 minutes", "5 minutes")

# A poll cannot affect a window whose timestamp precedes its own by more than this.
_MERGE_LOOKBACK = timedelta(minutes=15)

# Partitions are named by their exclusive upper time bound. This name sorts after all timestamps.
_RECENT_PARTITION = "recent"


class _NewPolls(NamedTuple):
    """Polls not seen in earlier batches, with their min and max timestamps (None if absent)."""

    rows: DataFrame
    earliest: datetime | None
    latest: datetime | None


def _filter_new_polls(
    batch: DataFrame, changes: Publication, table: str, time_col: Column
) -> _NewPolls:
    """Deduplicate against earlier batches using the poll IDs logged in ``<table>_polls``.

    IDs usually increase between batches, so the log is read only where the ID ranges overlap.
    """
    log_table = f"{table}_polls"
    poll_id = col("poll_id")
    max_logged_id = changes.store.facts(log_table).get("highest")
    min_id, max_id, min_time, max_time = batch.agg(
        F.min(poll_id),
        greatest(F.max(poll_id), lit(max_logged_id)),
        F.min(time_col),
        F.max(time_col),
    ).first()
    if None not in (min_id, max_logged_id) and min_id <= max_logged_id:
        seen_ids_df = changes.store.read(log_table).filter(poll_id >= min_id)
        batch = materialize(batch.join(seen_ids_df, "poll_id", "left_anti"))
    changes.append(log_table, batch.select(poll_id), highest=max_id)
    return _NewPolls(batch, min_time, max_time)


def _merge_windows(
    changes: Publication,
    table: str,
    new_polls: _NewPolls,
    pieces: DataFrame,
    time_col: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge partial aggregates into stored windows, pruning partitions older than the lookback."""
    affected_partitions = [_RECENT_PARTITION]
    partition_expr = lit(_RECENT_PARTITION)
    if new_polls.earliest is not None:
        lookback_start = f"{new_polls.earliest - _MERGE_LOOKBACK:%Y%m%d%H%M}"
        affected_partitions = [
            name for name in changes.store.partitions(table) if name > lookback_start
        ]
        cutoff = (new_polls.latest - 2 * _MERGE_LOOKBACK).replace(
            minute=0, second=0, microsecond=0
        )
        is_before_cutoff = col(time_col) < timestamp_ntz_literal(cutoff)
        partition_expr = when(is_before_cutoff, f"{cutoff:%Y%m%d%H%M}").otherwise(
            _RECENT_PARTITION
        )
    merged_df = aggregate_fn(
        together(pieces, changes.store.find(table, affected_partitions))
    )
    changes.replace_partitions(
        table, merged_df, partition_expr, covering=affected_partitions
    )


def _aggregate_minute_candles(pieces: DataFrame) -> DataFrame:
    return pieces.groupBy("stock_code", "minute_start").agg(
        min_by("open_price", "first_poll").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "last_poll").alias("close_price"),
        F.sum("quotes").alias("quotes"),
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
    )


def _update_minute_bars(
    too_late: Column, batch: DataFrame, changes: Publication
) -> None:
    new_polls = _filter_new_polls(
        batch, changes, "minute_bars", when(~too_late, col("polled_at"))
    )
    quotes_df = get_traded_quotes(
        repartition_small_scan(new_polls.rows).filter(~too_late)
    )
    partial_bars_df = deduplicate_polls(
        quotes_df, "stock_code", "polled_at", "z"
    ).select(
        "stock_code",
        window("polled_at", "1 minute")["start"].alias("minute_start"),
        *(col("z").alias(price_col) for price_col in PRICE_COLUMNS),
        lit(1).alias("quotes"),
        *(struct(*POLL_ORDER).alias(name) for name in ("first_poll", "last_poll")),
    )
    _merge_windows(
        changes,
        "minute_bars",
        new_polls,
        partial_bars_df,
        "minute_start",
        _aggregate_minute_candles,
    )
    changes.append("late_polls", new_polls.rows.filter(too_late).distinct())


def stream_minute_bars(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Build ``minute_bars``, one-minute candles of the traded prices in the live feed.

    Polls that took longer than ``max_delay_seconds`` to land go to ``late_polls`` instead.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    handler = partial(_update_minute_bars, exceeds_landing_delay(max_delay_seconds))
    run_stream(warehouse, "stream_minute_bars", "quote_polls", handler, schedule)
    return warehouse.read("minute_bars").drop("first_poll", "last_poll")


def _aggregate_sessions(pieces: DataFrame, group_key: Column | str) -> DataFrame:
    agg_exprs = {
        "first_poll": F.min("first_poll"),
        "last_poll": F.max("last_poll"),
        "polls": F.sum("polls"),
        "usable_polls": F.sum("usable_polls"),
    }
    sessions_df = pieces.groupBy("stock_code", group_key).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return sessions_df.select("stock_code", *agg_exprs)


def _sessionize(pieces: DataFrame) -> DataFrame:
    # Partial sessions starting within one gap interval always share a session. Pre-aggregating them
    # limits the per-stock window to two rows per minute, regardless of polling frequency.
    preaggregated_df = _aggregate_sessions(
        pieces, window("first_poll", f"{SESSION_GAP_SECONDS} seconds")["start"]
    )
    stock_window = Window.partitionBy("stock_code").orderBy("first_poll")
    previous_end = F.max("last_poll").over(
        stock_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_poll") - previous_end > seconds(SESSION_GAP_SECONDS)
    sessionized_df = preaggregated_df.withColumn(
        "after_break", is_new_session
    ).withColumn("breaks", count_if("after_break").over(stock_window))
    return _aggregate_sessions(sessionized_df, "breaks")


def _update_sessions(too_late: Column, batch: DataFrame, changes: Publication) -> None:
    new_polls = _filter_new_polls(
        batch, changes, "poll_sessions", when(~too_late, col("polled_at"))
    )
    parsed_df = parse_polls(repartition_small_scan(new_polls.rows).filter(~too_late))
    partial_sessions_df = deduplicate_polls(
        parsed_df, "stock_code", "polled_at", "status"
    ).select(
        "stock_code",
        *(col("polled_at").alias(name) for name in ("first_poll", "last_poll")),
        lit(1).alias("polls"),
        (col("status") == OK).cast("int").alias("usable_polls"),
    )
    _merge_windows(
        changes,
        "poll_sessions",
        new_polls,
        partial_sessions_df,
        "last_poll",
        _sessionize,
    )


def stream_poll_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
    max_delay_seconds: int = MAX_DELAY_SECONDS,
) -> DataFrame:
    """Sessionize each stock's polls into ``poll_sessions``, splitting on gaps over 30 seconds.

    Polls that took longer than ``max_delay_seconds`` to land are excluded.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    handler = partial(_update_sessions, exceeds_landing_delay(max_delay_seconds))
    run_stream(warehouse, "stream_poll_sessions", "quote_polls", handler, schedule)
    return warehouse.read("poll_sessions")


def _aggregate_health_counts(pieces: DataFrame) -> DataFrame:
    agg_exprs = (
        F.sum(name).alias(name) for name in pieces.drop("window_start").columns
    )
    return pieces.groupBy("window_start").agg(*agg_exprs)


def _update_feed_health(batch: DataFrame, changes: Publication) -> None:
    new_polls = _filter_new_polls(batch, changes, "feed_health", col("landed_at"))
    metric_conditions = {
        "polls": lit(True),
        **{
            status: col("status") == status
            for status in (UNREADABLE, NO_QUOTE, BAD_SIZE)
        },
        "late": exceeds_landing_delay(SLOW_LANDING_SECONDS),
    }
    parsed_df = parse_polls(repartition_small_scan(new_polls.rows))
    partial_counts_df = deduplicate_polls(
        parsed_df, "polled_at", "landed_at", "status"
    ).select(
        window("landed_at", *HEALTH_WINDOW)["start"].alias("window_start"),
        *(
            condition.cast("int").alias(name)
            for name, condition in metric_conditions.items()
        ),
    )
    _merge_windows(
        changes,
        "feed_health",
        new_polls,
        partial_counts_df,
        "window_start",
        _aggregate_health_counts,
    )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Count failed, empty and late polls into ``feed_health`` over 15-minute sliding windows.

    Windows are based on landing time and slide every five minutes. A poll is late if it took over
    ten seconds to land.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    run_stream(
        warehouse, "stream_feed_health", "quote_polls", _update_feed_health, schedule
    )
    return warehouse.read("feed_health")
