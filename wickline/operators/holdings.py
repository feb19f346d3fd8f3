"""Track membership of the index fund's top holdings over time."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    array,
    array_except,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    lag,
    lead,
    product,
)

from wickline.operators.calendar import date_order_window
from wickline.operators.histories import lag_by_stock

ENTERED = "entered"
LEFT = "left"
INDEX_BASE = 100


def _fetch_order_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("fetched_at", "page_id")


def find_membership_changes(holdings: DataFrame) -> DataFrame:
    """Return one row per page and stock added or removed since the previous non-empty page.

    The unpartitioned window reads one small row per fetch of a single fund, so its input does not
    grow with the market.
    """
    members = col("members")
    prev_members = col("before")
    lagged_members = coalesce(lag(members).over(_fetch_order_window()), array())
    changes = {
        ENTERED: array_except(members, prev_members),
        LEFT: array_except(prev_members, members),
    }
    return (
        holdings.groupBy("page_id", "fetched_at")
        .agg(collect_set("stock_code").alias("members"))
        .withColumn("before", lagged_members)
        .withColumns(changes)
        .unpivot(["page_id", "fetched_at"], list(changes), "movement", "codes")
        .select(
            "page_id", "fetched_at", explode("codes").alias("stock_code"), "movement"
        )
    )


def build_membership_spans(holdings: DataFrame) -> DataFrame:
    """Build ``[since, until)`` fetch-time intervals per ``member``; ``until`` is null if active."""
    return (
        find_membership_changes(holdings)
        .withColumn("until", lead("fetched_at").over(_fetch_order_window("stock_code")))
        .filter(col("movement") == ENTERED)
        .select(
            col("stock_code").alias("member"), col("fetched_at").alias("since"), "until"
        )
    )


def with_top_holding_flag(listings: DataFrame, holdings: DataFrame) -> DataFrame:
    """Add ``is_top_holding`` to stock register rows, as of their page's fetch time."""
    is_member_at_fetch = expr(
        "stock_code = member AND since <= fetched_at AND (until IS NULL OR fetched_at < until)"
    )
    return listings.join(
        build_membership_spans(holdings), is_member_at_fetch, "left"
    ).select(*listings.columns, col("member").isNotNull().alias("is_top_holding"))


def compute_equal_weight_index(
    traded_bars: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Compute an equal-weight index from the returns of the constituents known before each day."""
    is_member_on_date = expr(
        "stock_code = member AND date(since) < trade_date "
        "AND (until IS NULL OR trade_date <= date(until))"
    )
    index_level = INDEX_BASE * product("mean_growth").over(
        date_order_window("trade_date")
    )
    return (
        traded_bars.withColumn(
            "growth", col("close_price") / lag_by_stock("close_price")
        )
        .filter(col("growth").isNotNull())
        .join(build_membership_spans(holdings), is_member_on_date)
        .groupBy("trade_date")
        .agg(
            count("*").cast("int").alias("members"), avg("growth").alias("mean_growth")
        )
        .withColumn("index_level", index_level)
    )
