"""Slowly changing dimension (SCD Type 2) history of the stock master."""

from pyspark.sql import DataFrame

from wickline.operators.latest import STOCK
from wickline.operators.sequences import with_row_number, run_length_encode
from wickline.session import checkpoint
from wickline.sources.register import STOCK_ATTRIBUTES, PAGE_ORDER


def build_attribute_history(listings: DataFrame) -> DataFrame:
    """Return one row per stock and run of register fetches with equal name, market and category."""
    # Checkpoint because slicing reads its input more than once and page parsing is expensive.
    versions = checkpoint(
        run_length_encode(checkpoint(listings), STOCK, PAGE_ORDER, STOCK_ATTRIBUTES)
    )
    timestamp_renames = {
        "fetched_at": "valid_from",
        "run_last": "last_seen",
        "run_next": "valid_to",
    }
    return (
        with_row_number(versions, STOCK, PAGE_ORDER, "version_no")
        .withColumnsRenamed(timestamp_renames)
        .select(
            "stock_code", "version_no", *STOCK_ATTRIBUTES, *timestamp_renames.values()
        )
    )
