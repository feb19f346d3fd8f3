"""Parse stock codes, numbers and dates from exchange feeds. Malformed input never raises."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_string,
    lit,
    regexp_extract,
    replace,
    trim,
    upper,
)

from wickline.functions.evaluation import evaluate_without_codegen

# The exchange uses the ROC (Minguo) calendar, in which 1912 is year 1.
EXCHANGE_YEAR_OFFSET = 1911

# Date formats used in history responses (113/12/02) and holiday notices (1月2日).
EXCHANGE_DATE = r"\A([0-9]{1,3})/([0-9]{1,2}/[0-9]{1,2})\z"
MONTH_AND_DAY = r"([0-9]{1,2})月([0-9]{1,2})日"

# Restrict input to plain decimals, since a cast alone would also accept "1e3", "1d" and "NaN".
_DECIMAL_CHARACTERS = r"\A[-+ .0-9]++\z"
_DIGITS = r"\A[0-9]++\z"


def normalize_stock_code(code: Column | str) -> Column:
    """Trim and uppercase a manually entered stock code to match the stored format."""
    return upper(trim(code))


def remove_commas(text: Column) -> Column:
    """Remove thousands separators."""
    return replace(text, lit(","))


def replace_dashes_with_zeros(text: Column) -> Column:
    """Replace every dash, the feeds' placeholder for "no trade", with the digit 0."""
    return replace(text, lit("-"), lit("0"))


def _parse_decimal(text: Column) -> Column:
    return regexp_extract(remove_commas(text), _DECIMAL_CHARACTERS, 0).try_cast(
        "double"
    )


def _parse_date(text: Column) -> Column:
    year = regexp_extract(text, EXCHANGE_DATE, 1).try_cast("int") + EXCHANGE_YEAR_OFFSET
    month_day = replace(regexp_extract(text, EXCHANGE_DATE, 2), lit("/"), lit("-"))
    return concat(year.cast("string"), lit("-"), month_day).try_cast("date")


def signed_number(text: Column) -> Column:
    """Parse a plain decimal with optional sign and commas. Returns null if invalid."""
    return evaluate_without_codegen(_parse_decimal, text)


def feed_number(text: Column) -> Column:
    """Parse a number for the quote table: "--", invalid input and null give 0; "-3.00" gives 3."""
    return coalesce(signed_number(replace_dashes_with_zeros(text)), lit(0.0))


def whole_number(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint. Returns null if invalid or out of range."""
    return evaluate_without_codegen(
        lambda value: regexp_extract(value, _DIGITS, 0).try_cast("bigint"), text
    )


def exchange_date(text: Column) -> Column:
    """Parse a year/month/day date in the ROC calendar. Returns null if invalid."""
    return evaluate_without_codegen(_parse_date, text)


def parse_notice_date(text: Column, year: Column) -> Column:
    """Parse the first month and day in the text as a date in ``year``. Returns null if invalid."""
    month, day = (regexp_extract(text, MONTH_AND_DAY, group) for group in (1, 2))
    return format_string("%04d-%s-%s", year, month, day).try_cast("date")
