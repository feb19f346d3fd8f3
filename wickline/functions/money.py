"""Price averages using integer arithmetic, so results do not depend on summation order."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MILLIONTHS_PER_CENT = 10_000


def cents(price_col: str) -> Column:
    """Convert a price column to integer cents, rounding half away from zero."""
    return expr(f"bigint(CAST({price_col} AS decimal(18, 2)) * 100)")


def mean_price(total_cents_col: str, count_col: str) -> Column:
    """Compute the mean price from a sum and count, rounded half away from zero to six decimals."""
    abs_total = f"abs({total_cents_col})"
    quotient_micros = f"{abs_total} div {count_col} * {_MILLIONTHS_PER_CENT}"
    remainder_micros = f"({abs_total} % {count_col} * {2 * _MILLIONTHS_PER_CENT} + {count_col}) div (2 * {count_col})"
    return expr(
        f"if({count_col} > 0, signum({total_cents_col}) * ({quotient_micros} + {remainder_micros}) / 1e6, NULL)"
    )
