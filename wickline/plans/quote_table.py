"""Append, deduplication and repair operations for the ``stock_data`` quote table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from wickline.operators.audits import restore_change_signs
from wickline.operators.latest import (
    STOCK,
    get_end_of_day_histories,
    get_latest_per_key,
)
from wickline.operators.merges import together, with_ordered_ids, with_null_averages
from wickline.operators.rises import RECORD_ORDER
from wickline.operators.sequences import drop_consecutive_duplicates, run_length_encode
from wickline.reporting import report_counts
from wickline.sources.schemas import QUOTE_RECORD_COLUMNS
from wickline.sources.warehouse import Publication, Warehouse


def append_changed_quotes(
    changes: Publication,
    log_table: str,
    records: DataFrame,
    order_columns: Sequence[str],
    sampled_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Append and return the records that differ from the previous record of the same stock.

    Writes them to ``stock_data`` and, with ``order_columns`` for lineage, to ``log_table``. The
    state table ``<log_table>_last`` holds each stock's latest record for the next run, and its
    ``written_up_to`` metadata is the high-water mark of the first order column. If ``sampled_ids``
    (the result of ``sample_ids`` on that column) is given, the records are compared only once.
    """
    store = changes.store
    state_table = f"{log_table}_last"
    previous_state = store.find(state_table)
    records = records.select(*order_columns, "stock_code", *QUOTE_RECORD_COLUMNS)
    changed = drop_consecutive_duplicates(
        records, STOCK, order_columns, QUOTE_RECORD_COLUMNS, previous_state
    )
    last_id = store.last_id("stock_data")
    new_records = with_null_averages(
        with_ordered_ids(changed, "record_id", order_columns, last_id, sampled_ids)
    )
    written = changes.append(log_table, new_records, also_append_to="stock_data")
    combined = together(written.select("record_id", *records.columns), previous_state)
    high_water_marks = Observation()
    latest_records = get_latest_per_key(combined, STOCK, ["record_id"]).observe(
        high_water_marks,
        greatest(F.max("record_id"), lit(last_id)).alias("record_id"),
        F.max(order_columns[0]).alias(order_columns[0]),
    )
    changes.replace(state_table, latest_records)
    changes.note(state_table, written_up_to=high_water_marks.get[order_columns[0]])
    changes.note("stock_data", last_id=high_water_marks.get["record_id"])
    return written


def stock_data_compact(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Remove the duplicates that loader reruns and restarts left in the quote table.

    Keeps the first record of each run of consecutive duplicates, with the run length in
    ``copies``. Publishes ``stock_data``.
    """
    store = Warehouse(spark, data_dir, output_dir)
    quotes = store.read("stock_data")
    deduplicated = run_length_encode(
        quotes, STOCK, RECORD_ORDER, QUOTE_RECORD_COLUMNS
    ).select(*quotes.columns, col("run_length").alias("copies"))
    with store.publish() as changes:
        written = changes.replace("stock_data", deduplicated)
    report_counts("compacted", before=quotes.count(), after=written.count())
    return written.select("record_id", "stock_code", *QUOTE_RECORD_COLUMNS, "copies")


def price_change_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the sign that the history loader drops from stored price changes.

    ``signed_d`` is null where the stored change does not match the difference from the previous
    stored close.
    """
    return restore_change_signs(
        get_end_of_day_histories(Warehouse(spark, data_dir).read("stock_data"))
    )
