"""Range joins and aggregations for batches of per-stock date range requests.

Joining on stock alone causes skew: one task pairs every request for a popular stock with all of its
rows. Adding the month to the join key spreads the work across tasks and leaves few pairs to discard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    mode,
    month,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from wickline.operators.latest import STOCK_DAY
from wickline.operators.skew import skew_join

# Clamp buckets to this many months from the most common start month to keep open-ended ranges cheap.
DISTINCT_MONTHS = 120

_BUCKET_KEYS = ["stock_code", "month"]


def _within_range(day: Column) -> Column:
    return day.between(col("start_date"), col("end_date"))


def _month_number(date_col: str) -> Column:
    return year(date_col) * 12 + month(date_col)


def _bucket_by_month(requests: DataFrame, df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode requests by ``month`` and assign month buckets to the candidate rows of ``df``.

    ``df`` is filtered to the overall request bounds, using literals to allow predicate pushdown.
    """
    requests = requests.filter("start_date <= end_date AND stock_code IS NOT NULL")
    bounds = requests.agg(
        F.min("stock_code"),
        F.max("stock_code"),
        unix_date(F.min("start_date")),
        unix_date(F.max("end_date")),
        mode(_month_number("start_date"), deterministic=True),
    )
    min_code, max_code, min_day, max_day, modal_month = map(lit, bounds.first())

    def bucket(date_col: str) -> Column:
        offset = _month_number(date_col) - modal_month.cast("int")
        return least(greatest(offset, lit(-DISTINCT_MONTHS)), lit(DISTINCT_MONTHS))

    candidates = df.filter(col("stock_code").between(min_code, max_code)).filter(
        col("trade_date").between(*map(date_from_unix_date, (min_day, max_day)))
    )
    return (
        requests.withColumn(
            "month", explode(sequence(bucket("start_date"), bucket("end_date")))
        ),
        candidates.withColumn("month", bucket("trade_date")),
    )


def join_on_date_range(requests: DataFrame, df: DataFrame, id_col: str) -> DataFrame:
    """Join each request to its stock's rows from ``start_date`` to ``end_date``, inclusive.

    ``id_col`` must be unique within each stock. Large inputs are also sampled for hot keys.
    """
    bucketed_requests, bucketed_rows = _bucket_by_month(requests, df)
    joined = skew_join(
        bucketed_rows, bucketed_requests, _BUCKET_KEYS, id_col, other_id="call_id"
    )
    return joined.filter(_within_range(col("trade_date"))).drop("month")


def mean_close_in_ranges(requests: DataFrame, stock_data: DataFrame) -> DataFrame:
    """Compute the mean close (``avg_price``) per ``call_id``, or null if its range has no closes.

    Quotes are pre-aggregated so a request joins to one row per month rather than one per quote.
    Fully covered months use their totals; only the two boundary months need daily values.
    """
    bucketed_requests, quotes = _bucket_by_month(
        requests, stock_data.filter(col("c").isNotNull())
    )
    monthly_totals = (
        quotes.groupBy(*STOCK_DAY, "month")
        .agg(F.sum("c").alias("total"), count("c").alias("count"))
        .groupBy(*_BUCKET_KEYS)
        .agg(
            collect_list(struct("trade_date", "total", "count")).alias("days"),
            F.min("trade_date").alias("first_day"),
            F.max("trade_date").alias("last_day"),
            F.sum("total").alias("total"),
            F.sum("count").alias("count"),
        )
    )
    is_fully_covered = _within_range(col("first_day")) & _within_range(col("last_day"))

    def sum_in_range(metric: str) -> Column:
        days_in_range = F.filter("days", lambda day: _within_range(day["trade_date"]))
        partial_sum = aggregate(
            days_in_range, lit(0.0), lambda acc, day: acc + day[metric]
        )
        return F.sum(when(is_fully_covered, col(metric)).otherwise(partial_sum))

    means = (
        skew_join(bucketed_requests, monthly_totals, _BUCKET_KEYS, "call_id")
        .groupBy("call_id")
        .agg(
            try_divide(sum_in_range("total"), sum_in_range("count")).alias("avg_price")
        )
    )
    return requests.select("call_id").join(means, "call_id", "left")
