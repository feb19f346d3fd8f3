"""Jobs that plan backfills and parse and load monthly history responses."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from wickline.functions.text import normalize_stock_code
from wickline.functions.times import in_months, month_start
from wickline.operators.backfill import FAILED, TODO, request_date, get_backfill_status
from wickline.operators.latest import (
    STOCK_DAY,
    get_end_of_day_quotes,
    get_latest_per_key,
    official_rows,
)
from wickline.operators.merges import (
    get_upserted_quotes,
    merge,
    together,
    upserted,
    materialize_merge,
)
from wickline.operators.quotes import is_in_stocks, filter_by_watchlist
from wickline.plans.quote_table import append_changed_quotes
from wickline.reporting import report, report_counts
from wickline.session import cached, materialize
from wickline.sources.history import (
    FETCH_ORDER,
    filter_accepted_rows,
    parse_responses,
    rejected_rows,
)
from wickline.sources.payloads import OK
from wickline.sources.schemas import (
    END_OF_DAY,
    QUOTE_VALUE_COLUMNS,
    QUOTE_RECORD_COLUMNS,
)
from wickline.sources.warehouse import Publication, Warehouse

_ARRIVAL_ORDER = ["fetch_id", "row_no"]


def history_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every history response row into typed columns with a parse status.

    ``status`` is ok, short, bad_date or bad_count. Responses without rows are counted in the report
    and listed by :func:`history_rejects`.
    """
    parsed = materialize(
        parse_responses(Warehouse(spark, data_dir).documents("history_responses"))
    )
    has_row = col("row_no").isNotNull()
    report("responses without rows", parsed.filter(~has_row).groupBy("status").count())
    return parsed.filter(has_row)


def history_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List rejected history responses and rows with the rejection reason.

    Response-level rejects have a null ``row_no`` and the reason unreadable or no_data.
    """
    return rejected_rows(
        parse_responses(Warehouse(spark, data_dir).documents("history_responses"))
    )


def backfill_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_month: date = date(2022, 1, 1),
    last_month: date = date(2025, 3, 1),
) -> DataFrame:
    """Compute the status of each watchlist stock and month to plan or resume a history backfill.

    The status is fetched, stored, failed or todo. The last two are published as ``backfill_work``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    inputs = map(warehouse.read, ("watchlist", "history_responses", "stock_data"))
    with warehouse.publish() as publication:
        grid = publication.replace(
            "backfill_grid", get_backfill_status(*inputs, first_month, last_month)
        )
        publication.replace(
            "backfill_work", grid.filter(col("status").isin(FAILED, TODO))
        )
    report("requests", grid.groupBy("status").count())
    return grid


def _count_accepted_and_rejected(parsed: DataFrame) -> tuple[int, int]:
    is_ok = col("status") == OK
    return parsed.agg(count_if(is_ok), count_if(~is_ok)).first()


def _get_fetch_ids(parsed: DataFrame) -> DataFrame:
    return parsed.filter("row_no = 1 OR row_no IS NULL").select("fetch_id")


def history_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    stocks: str | Sequence[str] | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Append history for watchlist stocks to the quote table, skipping unchanged records.

    Publishes accepted rows to ``stock_data`` and, with fetch metadata, to ``history_quotes``.
    Rejected rows go to ``history_rejects``. Responses recorded in ``loaded_responses`` are never
    reloaded. Returns all rows loaded so far.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    normalized = warehouse.documents("history_responses").withColumn(
        "stock_code", normalize_stock_code("stock_code")
    )
    selected = normalized.filter(is_in_stocks(stocks))
    responses = filter_by_watchlist(selected, warehouse.read("watchlist"), "fetch_id")
    if months is not None:
        request_dates = [request_date(lit(month)) for month in months]
        responses = responses.filter(col("request_date").isin(request_dates))
    if (processed := warehouse.find("loaded_responses")) is not None:
        responses = responses.join(processed, "fetch_id", "left_anti")
    with cached(parse_responses(responses)) as parsed:
        records = filter_accepted_rows(parsed).withColumn("trade_time", lit(END_OF_DAY))
        with warehouse.publish() as publication:
            written = append_changed_quotes(
                publication, "history_quotes", records, _ARRIVAL_ORDER
            )
            publication.append("history_rejects", rejected_rows(parsed))
            publication.append("loaded_responses", _get_fetch_ids(parsed))
        written_count, (accepted_count, rejected_count) = (
            written.count(),
            _count_accepted_and_rejected(parsed),
        )
        report_counts(
            "rows",
            written=written_count,
            skipped=accepted_count - written_count,
            rejected=rejected_count,
        )
    return warehouse.read("history_quotes").select(
        *_ARRIVAL_ORDER, "stock_code", *QUOTE_RECORD_COLUMNS
    )


def _merge_latest_fetched(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    return get_latest_per_key(together(fresh, stored), STOCK_DAY, FETCH_ORDER)


def load_official_history(
    publication: Publication, table: str, rejects_table: str
) -> dict[str, int]:
    """Upsert the latest fetched row per stock and date into ``table``.

    Parses only unprocessed responses and rewrites only the affected month partitions. Returns the
    loaded and rejected row counts.
    """
    responses = publication.store.documents("history_responses")
    if (processed := publication.store.find(f"{table}_responses")) is not None:
        responses = responses.join(processed, "fetch_id", "left_anti")
    with cached(parse_responses(responses)) as parsed:
        publication.fold_in(
            table,
            official_rows(parsed),
            month_start("trade_date"),
            _merge_latest_fetched,
        )
        publication.append(rejects_table, rejected_rows(parsed))
        publication.append(f"{table}_responses", _get_fetch_ids(parsed))
        loaded_count, rejected_count = _count_accepted_and_rejected(parsed)
    return {"loaded": loaded_count, "rejected": rejected_count}


def history_upsert(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched history into the stored end-of-day quotes, so that refetches correct them.

    New responses are parsed into ``fetched_history`` and ``history_merge_rejects``. Inserted and
    updated rows are published as ``history_merge`` and upserted into ``stock_data``, rewriting only
    the affected month partitions and preserving all other rows. Returns the merge result per stock
    and date.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.publish() as publication:
        counts = load_official_history(
            publication, "fetched_history", "history_merge_rejects"
        )
    target = get_end_of_day_quotes(warehouse.read("stock_data")).drop("trade_time")
    merged = merge(
        target, warehouse.read("fetched_history"), STOCK_DAY, QUOTE_VALUE_COLUMNS
    )
    merge_result = materialize_merge(merged, [*STOCK_DAY, *QUOTE_VALUE_COLUMNS])
    upsert_quotes = partial(upserted, keys=["record_id", *STOCK_DAY, "trade_time"])
    month = month_start("trade_date")
    month_filter = partial(in_months, "trade_date")
    write_metrics = Observation()
    with warehouse.publish() as publication:
        changed = get_upserted_quotes(merge_result, warehouse.last_id("stock_data"))
        observed = changed.observe(write_metrics, count("*").alias("changed"))
        quotes = publication.replace("history_merge", observed).drop("merge_action")
        publication.fold_in(
            "stock_data", quotes, month, upsert_quotes, STOCK_DAY, month_filter
        )
    report_counts("rows", **counts, **write_metrics.get)
    return merge_result.select(*STOCK_DAY, *QUOTE_VALUE_COLUMNS, "merge_action")
