"""Incremental loads of daily bars, from landed history (nightly run) or from stored quotes."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, when

from wickline.functions.times import exchange_now, month_start
from wickline.operators.audits import find_duplicate_days
from wickline.operators.calendar import filter_open_days
from wickline.operators.indicators import (
    INDICATOR_COLUMNS,
    filter_to_lookback,
    with_indicators,
)
from wickline.operators.latest import (
    STOCK_DAY,
    current_bars,
    get_end_of_day_quotes,
    traded,
)
from wickline.operators.merges import (
    BAR_COLUMNS,
    RETAINED,
    as_bars,
    generate_id,
    fill_missing_bars,
    together,
)
from wickline.plans.history import load_official_history
from wickline.plans.inputs import has_deduplicated_bars, read_bars
from wickline.reporting import report, report_counts
from wickline.session import materialize
from wickline.sources.schemas import MERGED_BAR_ID_RANGE, NIGHTLY_BAR_ID_RANGE
from wickline.sources.warehouse import Publication, Warehouse

Stage = Callable[[Warehouse, Publication], dict[str, int]]

_FIRST_ID_KEY = "nightly_run first id"


def _is_nightly(first_id: int) -> Column:
    return col("bar_id").between(first_id, NIGHTLY_BAR_ID_RANGE[-1])


def _load_history(store: Warehouse, changes: Publication) -> dict[str, int]:
    return load_official_history(changes, "nightly_history", "nightly_rejects")


def _extend_bars(store: Warehouse, changes: Publication) -> dict[str, int]:
    stored_bars = store.read("daily_bars")
    is_deduplicated = has_deduplicated_bars(store)
    last_id = store.last_id("daily_bars", NIGHTLY_BAR_ID_RANGE)
    changes.progress[_FIRST_ID_KEY] = store.progress(_FIRST_ID_KEY) or last_id + 1
    is_nightly = _is_nightly(changes.progress[_FIRST_ID_KEY])
    fetched_bars = traded(as_bars(store.read("nightly_history")))
    expected_bars = filter_open_days(fetched_bars, store.read("trading_calendar")).join(
        stored_bars.filter(~is_nightly).select(STOCK_DAY).distinct(),
        STOCK_DAY,
        "left_anti",
    )
    previous_bars = stored_bars.filter(is_nightly)
    stale_bars = materialize(
        previous_bars.join(expected_bars, expected_bars.columns, "left_anti")
    )
    # Skip the rewrite and only append if the table is deduplicated and no bars are stale.
    if not (is_deduplicated and stale_bars.isEmpty()):
        changes.replace(
            "daily_bars", read_bars(store).join(stale_bars, "bar_id", "left_anti")
        )
    missing_bars = (
        expected_bars.join(previous_bars, expected_bars.columns, "left_anti")
        .withColumn("bar_id", generate_id(last_id))
        .withColumn("loaded_at", exchange_now())
    )
    added_bars = changes.replace(
        "nightly_bars", missing_bars, also_append_to="daily_bars", one_per_day=True
    )
    changed_days = together(
        added_bars.select(STOCK_DAY), stale_bars if is_deduplicated else previous_bars
    )
    first_date = F.min("trade_date").alias("first_date")
    changes.replace(
        "nightly_changes", changed_days.groupBy("stock_code").agg(first_date)
    )
    return {"added": added_bars.count()}


def _compute_signals(store: Warehouse, changes: Publication) -> dict[str, int]:
    bars = store.read("daily_bars")
    changed_stocks = store.read("nightly_changes")
    if duplicate := find_duplicate_days(bars).first():
        raise ValueError(
            f"{duplicate.stock_code} has several bars on {duplicate.trade_date}"
        )
    indicators = with_indicators(
        filter_to_lookback(bars.join(changed_stocks, "stock_code"), col("first_date")),
        store.read("trading_calendar"),
        store.read("volume_thresholds"),
    )
    is_nightly = _is_nightly(store.progress(_FIRST_ID_KEY))
    is_affected = expr("(trade_date >= first_date) IS TRUE")
    new_signals = materialize(
        indicators.filter(is_nightly & is_affected)
        .select(*INDICATOR_COLUMNS)
        .drop("kd_signal")
    )
    first_month = (
        changed_stocks.agg(F.min(month_start("first_date"))).first()[0] or date.max
    )
    months = [
        month
        for month in store.partitions("nightly_signals")
        if month >= first_month.isoformat()
    ]
    if (retained_signals := store.find("nightly_signals", months)) is not None:
        retained_signals = retained_signals.join(
            changed_stocks, "stock_code", "left"
        ).filter(~is_affected)
    signals = together(new_signals, retained_signals)
    changes.replace_partitions(
        "nightly_signals", signals, month_start("trade_date"), months
    )
    return {"signals": new_signals.count()}


STAGES: dict[str, Stage] = {
    "load": _load_history,
    "bars": _extend_bars,
    "signals": _compute_signals,
}


def nightly_run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Build new bars and their signals from landed history responses in one restartable run.

    Inserts a bar for each traded history row on an open day that has none yet. Bars from other
    loads are never replaced. Bars added by this job are updated by refetches and superseded by
    bars from other loads, so incremental runs give the same result as one full run. Each stage is
    published separately, and an interrupted run resumes after the last completed stage. Extends
    ``daily_bars`` and returns ``nightly_signals``, the signals of all bars added so far.
    """
    store = Warehouse(spark, data_dir, output_dir)
    pending_stages = store.progress("nightly_run") or list(STAGES)
    while pending_stages:
        stage, *pending_stages = pending_stages
        with store.publish() as changes:
            counts = STAGES[stage](store, changes)
            changes.progress["nightly_run"] = pending_stages
        report_counts(f"stage {stage}", **counts)
    return store.read("nightly_signals")


def daily_bars_merge(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert stored end-of-day quotes, inserting missing bars and updating those that lack prices.

    Bars that have all four prices are retained. Publishes ``daily_bars`` with one row per stock and
    date. Changed rows get a new ``loaded_at``, so the next incremental refresh picks them up.
    """
    store = Warehouse(spark, data_dir, output_dir)
    merged = fill_missing_bars(
        current_bars(store.read("daily_bars")),
        get_end_of_day_quotes(store.read("stock_data")),
    )
    loaded_at = when(col("merge_action") == RETAINED, col("loaded_at"))
    metadata_columns = {
        "bar_id": coalesce(
            "bar_id", generate_id(store.last_id("daily_bars", MERGED_BAR_ID_RANGE))
        ),
        "loaded_at": loaded_at.otherwise(exchange_now()),
    }
    with store.publish() as changes:
        written = changes.replace(
            "daily_bars", merged.withColumns(metadata_columns), one_per_day=True
        )
    report("merged", written.groupBy("merge_action").count())
    return written.select(
        *STOCK_DAY, *BAR_COLUMNS.values(), "k_value", "d_value", "merge_action"
    )
