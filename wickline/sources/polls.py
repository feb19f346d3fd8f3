"""Parse live feed polls into typed quotes."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import coalesce, col, expr, get, lag, lit, struct, when

from wickline.functions.text import (
    normalize_stock_code,
    replace_dashes_with_zeros,
    feed_number,
    whole_number,
)
from wickline.sources.payloads import OK, UNREADABLE, with_payload_items
from wickline.sources.schemas import END_OF_DAY

NO_QUOTE = "no_quote"
BAD_SIZE = "bad_size"

# The feed's decimal fields: last price, previous close, open, high, low and daily volume in lots.
DECIMAL_FIELDS = ("z", "y", "o", "h", "l", "v")
QUOTE_FIELDS = ("trade_time", "tv", *DECIMAL_FIELDS)

_PAYLOAD_FIELDS = ", ".join(f"{name}: string" for name in ("t", "tv", *DECIMAL_FIELDS))


def add_trade_date(polls: DataFrame) -> DataFrame:
    """Normalize ``stock_code`` and derive ``trade_date`` from the poll timestamp."""
    return polls.withColumns(
        {
            "stock_code": normalize_stock_code("stock_code"),
            "trade_date": col("polled_at").cast("date"),
        }
    )


def parse_polls(polls: DataFrame) -> DataFrame:
    """Add each poll's ``status`` and, for valid polls, the quote fields and price change ``d``.

    Parsing is stateless, so it also works on streams and does not remove duplicates.
    """
    trade_size = whole_number(
        replace_dashes_with_zeros(expr("trim(coalesce(quote.tv, '0'))"))
    )
    # Any non-empty object counts as a quote, even if it has none of the schema's fields.
    has_quote = expr(
        "quote.tv IS NOT NULL "
        "OR quote IS NOT NULL AND get_json_object(payload, '$.msgArray[0]') <> '{}'"
    )
    is_valid = expr("tv IS NOT NULL")
    status = (
        when(is_valid, OK)
        .when(has_quote, BAD_SIZE)
        .when(col("readable"), NO_QUOTE)
        .otherwise(UNREADABLE)
    )
    fields = {
        "trade_time": coalesce("quote.t", lit(END_OF_DAY)),
        **{name: feed_number(col(f"quote.{name}")) for name in DECIMAL_FIELDS},
    }
    return (
        with_payload_items(
            add_trade_date(polls), "msgArray", f"struct<{_PAYLOAD_FIELDS}>"
        )
        .withColumn("quote", get("items", 0))
        .withColumn("tv", when(has_quote, trade_size))
        .withColumns(
            {"status": status}
            | {name: when(is_valid, value) for name, value in fields.items()}
        )
        .withColumn("d", expr("if(z = 0, 0, z - y)"))
        .drop("readable", "items", "quote")
    )


def get_valid_quotes(polls: DataFrame) -> DataFrame:
    """Parse polls and return those with a valid quote."""
    return parse_polls(polls).filter(col("tv").isNotNull())


def get_traded_quotes(polls: DataFrame) -> DataFrame:
    """Parse polls and return those with a positive last traded price."""
    return parse_polls(polls).filter(col("z") > 0)


def deduplicate_polls(
    polls: DataFrame, *columns: str, along: WindowSpec | None = None
) -> DataFrame:
    """Return distinct rows of ``poll_id`` and ``columns``, partially aggregated before the shuffle.

    ``along`` is an optional window in which duplicates are adjacent. It avoids a separate shuffle.
    """
    selected = polls.select("poll_id", *columns)
    if along is None:
        return selected.distinct()
    poll = struct(*selected.columns)
    flagged = selected.withColumn("_is_copy", poll.eqNullSafe(lag(poll).over(along)))
    return flagged.filter("NOT _is_copy").drop("_is_copy")
