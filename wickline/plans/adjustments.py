"""Jobs that detect dividends and splits and adjust prices for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wickline.operators.adjustments import (
    back_adjust_prices,
    build_candidate_candles,
    infer_corporate_actions,
)
from wickline.operators.latest import STOCK_DAY
from wickline.operators.notices import reconcile_history
from wickline.sources.history import filter_accepted_rows, parse_responses
from wickline.sources.warehouse import Warehouse


def _read_history(warehouse: Warehouse) -> DataFrame:
    fetched_history = filter_accepted_rows(
        parse_responses(warehouse.documents("history_responses"))
    )
    return infer_corporate_actions(
        build_candidate_candles(warehouse.read("daily_bars"), fetched_history)
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dividends and splits inferred from prices, for review.

    ``evidence`` is stated_change where the exchange's data gives the exact factor, and
    opening_jump where it is estimated from the opening price.
    """
    history = _read_history(Warehouse(spark, data_dir))
    return history.filter(col("action").isNotNull()).select(
        *STOCK_DAY, "action", "action_factor", "previous_close", "evidence"
    )


def adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust price history for dividends and splits, so that they do not appear as gaps or drops.

    Returns one candle per stock and traded date, using the bars' column names for compatibility
    with the candle and average operators. Prices are the unadjusted prices times ``price_factor``.
    """
    return back_adjust_prices(_read_history(Warehouse(spark, data_dir)))


def _read_reconciled(warehouse: Warehouse) -> DataFrame:
    return reconcile_history(
        warehouse.read("unadjusted_bars"), warehouse.read("action_notices")
    )


def reconciled_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile announced dividends and splits with unadjusted prices, and report discrepancies.

    Returns one row per bar with an action or a notice. ``notice`` is confirmed or contradicted by
    the prices, or null for an action inferred from prices alone.
    """
    history = _read_reconciled(Warehouse(spark, data_dir))
    return history.filter("action IS NOT NULL OR notice IS NOT NULL").select(
        *STOCK_DAY, "action", "action_factor", "previous_close", "evidence", "notice"
    )


def reconciled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back-adjust raw prices for the dividends and splits from :func:`reconciled_actions`."""
    return back_adjust_prices(_read_reconciled(Warehouse(spark, data_dir)))
