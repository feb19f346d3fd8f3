"""Reconcile announced dividends and splits against subsequent traded prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from wickline.functions.signals import PRICE_COLUMNS
from wickline.functions.text import normalize_stock_code
from wickline.operators.adjustments import (
    DIVIDEND,
    REVERSE_SPLIT,
    SPLIT,
    infer_corporate_actions,
    with_close_bounds,
)
from wickline.operators.histories import lag_by_stock
from wickline.operators.latest import STOCK_DAY, get_latest_per_key

# Relative tolerances for confirming an announced base price. It is compared with the exchange's
# base price, or with the open if the exchange does not provide one.
BASE_TOLERANCE = 0.005
OPEN_TOLERANCE = 0.1


def get_latest_valid_notices(notices: DataFrame) -> DataFrame:
    """Return ``cash`` and ``ratio`` from the latest notice per stock and ``ex_date``, if valid."""
    cleaned = notices.withColumn(
        "stock_code", normalize_stock_code("stock_code")
    ).dropna(subset="ex_date")
    return (
        get_latest_per_key(cleaned, ["stock_code", "ex_date"], ["notice_id"])
        .filter("cancelled IS NOT TRUE")
        .selectExpr(
            "stock_code",
            "ex_date",
            "nvl(cash_amount, 0) AS cash",
            "nvl(share_ratio, 1) AS ratio",
        )
        .filter("cash >= 0 AND ratio > 0 AND (cash > 0 OR ratio != 1)")
    )


def reconcile_history(unadjusted_bars: DataFrame, notices: DataFrame) -> DataFrame:
    """Run :func:`infer_corporate_actions` and override its results with price-confirmed notices.

    A notice applies to the stock's first traded bar on or after its ex-date. Multiple notices
    during one trading suspension are applied in order. The ``notice`` column is ``confirmed``,
    ``contradicted`` or null.
    """
    candles = unadjusted_bars.select(
        "bar_id",
        *STOCK_DAY,
        *PRICE_COLUMNS,
        "volume",
        col("price_change").alias("signed_d"),
        col("price_change").isNull().alias("is_marked"),
    )
    sorted_notices = sort_array(collect_list(struct("ex_date", "cash", "ratio"))).alias(
        "due"
    )
    notices_by_stock = (
        get_latest_valid_notices(notices).groupBy("stock_code").agg(sorted_notices)
    )
    within_tolerance = f"""coalesce(
        abs(announced_base - (close_price - signed_d)) <= {BASE_TOLERANCE} * announced_base,
        abs(announced_base - open_price) <= {OPEN_TOLERANCE} * announced_base, false)"""
    split_type = (
        f"CASE WHEN ratio > 1 THEN '{SPLIT}' WHEN ratio < 1 THEN '{REVERSE_SPLIT}' END"
    )
    announced_cols = {
        "action": coalesce(expr(split_type), lit(DIVIDEND)),
        "action_factor": col("announced_base") / col("before.close_price"),
        "share_factor": 1 / col("ratio"),
        "previous_close": col("before.close_price"),
        "evidence": lit("notice"),
    }
    is_confirmed = col("notice") == "confirmed"
    reconciled_cols = {
        name: when(is_confirmed, value).otherwise(col(name))
        for name, value in announced_cols.items()
    }
    due_notices = (
        "filter(due, n -> n.ex_date > before.trade_date AND n.ex_date <= trade_date)"
    )
    base_price = (
        "aggregate(due, before.close_price, (price, n) -> (price - n.cash) / n.ratio)"
    )
    status = (
        f"if(size(due) > 0, if({within_tolerance}, 'confirmed', 'contradicted'), NULL)"
    )
    return (
        infer_corporate_actions(with_close_bounds(candles))
        .withColumn("before", lag_by_stock(struct("trade_date", "close_price")))
        .join(notices_by_stock, "stock_code", "left")
        .withColumn("due", expr(due_notices))
        .withColumn("announced_base", expr(base_price))
        .withColumn(
            "ratio", expr("aggregate(due, 1D, (shares, n) -> shares * n.ratio)")
        )
        .withColumn("notice", expr(status))
        .withColumns(reconciled_cols)
    )
