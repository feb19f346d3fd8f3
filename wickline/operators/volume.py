"""Rank and classify each day's volume within a rolling window of the stock's bars.

Volumes are ranked in descending order with nulls last. Ties go to the earlier bar.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, IntegerType

from wickline.functions.signals import (
    HEAVY_VOLUME,
    NORMAL_VOLUME,
    VERY_HEAVY_VOLUME,
    volume_class_sql,
)
from wickline.operators.calendar import with_open_flag
from wickline.operators.histories import BY_DATE, map_histories
from wickline.operators.latest import STOCK, STOCK_DAY
from wickline.operators.skew import skew_join

THRESHOLD_COLUMNS = ("very_high_volume", "high_volume", "low_volume", "very_low_volume")

# Rank of the ``volumes`` entry at ``place`` within the ``day_count`` bars ending at that position.
_RANK_AT_POSITION_SQL = """CASE WHEN place >= 1 AND day_count >= 1 THEN size(filter(
    slice(volumes, greatest(place - day_count, 0) + 1, least(place, day_count)),
    other -> other >= volumes[place - 1])) END"""


def _comparable_volume() -> Column:
    return coalesce("volume", lit(-np.inf)).alias("volume")


def get_volume_thresholds(thresholds: DataFrame) -> DataFrame:
    """Return the four thresholds as a ``shares`` struct for each ``day_count`` of at least 1."""
    valid_thresholds = thresholds.filter(col("compare_with") >= 1)
    return valid_thresholds.select("compare_with", struct(*THRESHOLD_COLUMNS)).toDF(
        "day_count", "shares"
    )


def _compute_rolling_ranks(
    lengths: Sequence[int], age: np.ndarray, volume: np.ndarray
) -> list[pa.Array]:
    """Compute rolling ranks for all window lengths in one pass.

    ``lengths`` must be ascending, because each window only adds comparisons to the previous one.
    """
    rank = np.ones(len(age), np.int32)
    previous_max_lag = 0
    ranks = np.empty((len(age), len(lengths)), np.int32)
    for index, length in enumerate(lengths):
        max_lag = min(length - 1, int(age.max()))
        for lag in range(previous_max_lag + 1, max_lag + 1):
            rank[lag:] += (volume[:-lag] >= volume[lag:]) & (age[lag:] >= lag)
        previous_max_lag, ranks[:, index] = max_lag, rank
    offsets = np.arange(len(age) + 1, dtype=np.int32) * len(lengths)
    return [pa.ListArray.from_arrays(offsets, ranks.ravel())]


def classify_volumes(
    bars: DataFrame, calendar: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Rank and classify each current bar's volume for every configured window length.

    Every task needs all the settings, but there are only as many as one bar has output rows.
    """
    settings = get_volume_thresholds(thresholds)
    lengths = sorted(length for (length,) in settings.select("day_count").collect())
    sorted_settings = settings.agg(sort_array(collect_list(struct("*")))).scalar()
    volumes = bars.select(*STOCK_DAY, _comparable_volume())
    ranked = map_histories(
        volumes,
        partial(_compute_rolling_ranks, lengths),
        ["volume"],
        {"ranks": ArrayType(IntegerType())},
    )
    return (
        with_open_flag(ranked, calendar)
        .select(
            *STOCK_DAY, "is_open", posexplode("ranks").alias("place", "volume_rank")
        )
        .withColumn("setting", get(sorted_settings, "place"))
        .select("*", "setting.*")
        .selectExpr(
            *STOCK_DAY,
            "day_count AS compare_with",
            "volume_rank",
            f"{volume_class_sql('volume_rank', 'day_count')} AS volume_type",
        )
    )


def _collect_volume_histories(bars: DataFrame) -> DataFrame:
    """Collect each stock's current bars into ``dates`` and ``volumes`` arrays.

    The array size is bounded by the number of calendar days.
    """
    sorted_days = sort_array(collect_list(struct("trade_date", _comparable_volume())))
    histories = bars.groupBy("stock_code").agg(sorted_days.alias("days"))
    return histories.selectExpr(
        "stock_code", "days.trade_date AS dates", "days.volume AS volumes"
    )


def classify_requested_volumes(
    calls: DataFrame, bars: DataFrame, calendar: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Classify the volume per ``call_id`` for its ``stock_code``, ``on_date`` and ``day_count``.

    Only the requested windows are ranked.
    """
    return (
        skew_join(calls, _collect_volume_histories(bars), STOCK, "call_id", "left")
        .withColumn("place", expr("int(array_position(dates, on_date))"))
        .selectExpr(
            "call_id", "on_date", "day_count", f"{_RANK_AT_POSITION_SQL} AS volume_rank"
        )
        .transform(with_open_flag, calendar, "on_date")
        .transform(
            skew_join,
            get_volume_thresholds(thresholds),
            ["day_count"],
            "call_id",
            "left",
        )
        .selectExpr(
            "call_id", f"{volume_class_sql('volume_rank', 'day_count')} AS volume_type"
        )
    )


def with_volume_class(
    bars: DataFrame, calendar: DataFrame, thresholds: DataFrame, length: int
) -> DataFrame:
    """Add ``volume_type`` for one short window to current bars, preserving their partitioning."""
    window_thresholds = (
        get_volume_thresholds(thresholds)
        .filter(col("day_count") == length)
        .select("shares")
    )
    lagged_volumes = (
        f"lag(_volume, {lag}) OVER ({BY_DATE})" for lag in range(1, length)
    )
    rank_sql = " + ".join(
        ["1", *(f"if({volume} >= _volume, 1, 0)" for volume in lagged_volumes)]
    )
    return (
        bars.withColumn("_volume", _comparable_volume())
        .withColumn("_rank", expr(rank_sql))
        .transform(with_open_flag, calendar)
        .withColumn("shares", window_thresholds.scalar())
        .selectExpr(
            *bars.columns, f"{volume_class_sql('_rank', f'{length:d}')} AS volume_type"
        )
    )


def with_volume_in_spans(spans: DataFrame, classified_bars: DataFrame) -> DataFrame:
    """Count each span's heavy and light volume days from ``first_date`` through ``last_date``.

    A stock's unusual volume days are joined as one array, so a span of any length stays one row.
    """
    unusual_days = (
        classified_bars.filter(
            F.abs("volume_type").isin(HEAVY_VOLUME, VERY_HEAVY_VOLUME)
        )
        .groupBy("stock_code")
        .agg(collect_list(struct("trade_date", "volume_type")).alias("notable"))
    )
    days_in_span = expr(
        "filter(notable, day -> day.trade_date BETWEEN first_date AND last_date)"
    )
    return (
        skew_join(spans, unusual_days, STOCK, "call_id", "left")
        .withColumn("notable", coalesce(days_in_span, array()))
        .selectExpr(
            *spans.columns,
            "size(filter(notable, day -> day.volume_type > 0)) AS heavy_days",
            "size(filter(notable, day -> day.volume_type < 0)) AS light_days",
            f"nvl(map_from_entries(notable)[last_date], {NORMAL_VOLUME}) AS last_volume_type",
        )
    )
