"""Parse monthly history responses into typed end-of-day rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    posexplode_outer,
    size,
    trim,
    when,
)

from wickline.functions.evaluation import evaluate_once
from wickline.functions.text import (
    normalize_stock_code,
    exchange_date,
    feed_number,
    signed_number,
    whole_number,
    remove_commas,
)
from wickline.sources.payloads import OK, UNREADABLE, with_payload_items
from wickline.sources.schemas import QUOTE_VALUE_COLUMNS

# Column names for the cells of a data row, in order. Any extra cells are remarks.
CELLS = ("trade_date", *QUOTE_VALUE_COLUMNS)

# Deduplication order: the last row for each stock and date is authoritative.
FETCH_ORDER = ("fetched_at", "fetch_id", "row_no")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Explode responses into data rows, each with a ``status`` and, if ok, its parsed values.

    ``d`` is the unsigned price change, as stored in the quote table; ``signed_d`` keeps the sign. A
    response without data rows yields one row with a null ``row_no`` and the reason in ``status``.
    """
    cells = {name: get("cells", index) for index, name in enumerate(CELLS)}
    required_columns = {
        "trade_date": exchange_date(trim(cells["trade_date"])),
        "tv": whole_number(remove_commas(trim(cells["tv"]))),
        "v": whole_number(remove_commas(trim(cells["v"]))).cast("double"),
    }
    values = {
        name: col(name) if name in required_columns else feed_number(cells[name])
        for name in CELLS
    } | {"signed_d": signed_number(cells["d"])}
    has_missing_cell = " OR ".join(
        f"get(cells, {index}) IS NULL" for index in range(len(CELLS))
    )
    status = expr(f"""CASE WHEN NOT readable THEN '{UNREADABLE}'
                 WHEN position IS NULL THEN 'no_data'
                 WHEN {has_missing_cell} THEN 'short'
                 WHEN trade_date IS NULL THEN 'bad_date'
                 WHEN tv IS NULL OR v IS NULL THEN 'bad_count'
                 ELSE '{OK}' END""")
    is_ok = col("status") == OK
    return (
        with_payload_items(responses, "data", "array<string>")
        .withColumn("stock_code", normalize_stock_code("stock_code"))
        .select("*", posexplode_outer("items").alias("position", "cells"))
        .withColumns(required_columns)
        .withColumn("status", evaluate_once(status))
        .select(
            "fetch_id",
            (col("position") + 1).alias("row_no"),
            "stock_code",
            "fetched_at",
            "status",
            *(when(is_ok, value).alias(name) for name, value in values.items()),
        )
    )


def filter_accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the ``status`` column."""
    return parsed.filter(col("status") == OK).drop("status")


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return rejected rows and rejected responses (null ``row_no``), with the rejection reason."""
    return parsed.filter(col("status") != OK).select(
        "fetch_id", "row_no", "stock_code", "fetched_at", col("status").alias("reason")
    )


def with_data_flag(responses: DataFrame) -> DataFrame:
    """Add ``has_data``: whether the response contains at least one data row, valid or not."""
    return with_payload_items(responses, "data", "array<string>").select(
        *responses.columns, coalesce(size("items") > 0, lit(False)).alias("has_data")
    )
