"""Streaming jobs for data that arrives after market close: history responses and daily bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wickline.functions.times import month_start
from wickline.operators.crosses import filter_in_order_rows, kd_crosses
from wickline.operators.latest import STOCK, STOCK_DAY, get_latest_per_key
from wickline.operators.merges import together
from wickline.session import cached, repartition_small_scan
from wickline.sources.history import (
    FETCH_ORDER,
    filter_accepted_rows,
    parse_responses,
    rejected_rows,
)
from wickline.sources.warehouse import Publication, Warehouse
from wickline.streaming.runner import UNTIL_CAUGHT_UP, Schedule, run_stream


def _merge_latest_fetch(fresh: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    return get_latest_per_key(
        together(fresh, stored), STOCK_DAY, FETCH_ORDER, fetches=F.sum("fetches")
    )


def _upsert_history(responses: DataFrame, changes: Publication) -> None:
    with cached(parse_responses(repartition_small_scan(responses))) as parsed:
        latest_per_fetch = get_latest_per_key(
            filter_accepted_rows(parsed), [*STOCK_DAY, "fetch_id"], ["row_no"]
        )
        updates = _merge_latest_fetch(latest_per_fetch.withColumn("fetches", lit(1)))
        changes.fold_in(
            "end_of_day", updates, month_start("trade_date"), _merge_latest_fetch
        )
        changes.append("end_of_day_rejects", rejected_rows(parsed))


def stream_history_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Upsert history responses into ``end_of_day``, keeping the latest fetch per stock and day.

    A late-arriving older fetch never overwrites a newer one. Only the monthly partitions affected
    by a batch are rewritten. Records with no usable values go to ``end_of_day_rejects``.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(
        store, "stream_history_upsert", "history_responses", _upsert_history, schedule
    )
    return store.read("end_of_day").select(
        *STOCK_DAY,
        "fetch_id",
        "tv",
        "t",
        "o",
        "h",
        "l",
        "c",
        "signed_d",
        "v",
        "fetches",
    )


def _append_kd_crosses(arrivals: DataFrame, changes: Publication) -> None:
    last_accepted = changes.store.find("last_accepted_bars")
    with cached(filter_in_order_rows(arrivals, last_accepted)) as accepted:
        # The previously accepted bar sorts first for its stock, so its crossover is not re-emitted.
        combined = together(accepted, last_accepted)
        changes.append(
            "kd_crosses", kd_crosses(combined).select("bar_id", *STOCK_DAY, "result")
        )
        changes.append("bars_set_aside", arrivals.join(accepted, "bar_id", "left_anti"))
        changes.replace(
            "last_accepted_bars", get_latest_per_key(combined, STOCK, ["trade_date"])
        )


def stream_kd_cross(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schedule: Schedule = UNTIL_CAUGHT_UP,
) -> DataFrame:
    """Append KD oscillator crossovers to ``kd_crosses`` as bars arrive, with no retractions.

    A bar is accepted only if it is dated after all previous bars for its stock. Duplicates,
    corrections and late bars go to ``bars_set_aside``.
    """
    store = Warehouse(spark, data_dir, output_dir)
    run_stream(store, "stream_kd_cross", "daily_bars", _append_kd_crosses, schedule)
    return store.read("kd_crosses")
