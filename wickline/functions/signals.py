"""Trading signal rules shared by the batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least, lit, try_divide, when

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")

# Maximum daily price move, as a fraction.
DAILY_LIMIT = 0.1

# Candle classes: positive for an advance, negated for a decline.
UNCHANGED = 0
PLAIN_MOVE = 1
FULL_MOVE = 2
GAP = 3

# Volume classes: positive for heavy volume, negated for light volume.
NORMAL_VOLUME = 0
HEAVY_VOLUME = 1
VERY_HEAVY_VOLUME = 2

# Sentinel for a candle or volume that cannot be classified.
UNCLASSIFIED = 99

# Oscillator thresholds. A crossover only counts if it starts in the oversold or overbought zone.
OVERSOLD = 20
OVERBOUGHT = 80

GOLDEN_CROSS = "golden_cross"
DEATH_CROSS = "death_cross"
ABOVE = "above"
BELOW = "below"


def all_positive(*columns: str) -> Column:
    """Check that all columns are positive. Returns null if any is null and none is <= 0."""
    return expr(" AND ".join(f"{column} > 0" for column in columns))


def candle_class(prev_bar_col: str) -> Column:
    """Classify a row's OHLC prices against those in the struct column ``prev_bar_col``."""

    def compare_all_prices(operator: str) -> str:
        return " AND ".join(
            f"{price_col} {operator} {prev_bar_col}.{price_col}"
            for price_col in PRICE_COLUMNS
        )

    ordered_rules = (
        (f"{prev_bar_col}.open_price IS NULL", UNCLASSIFIED),
        (f"low_price > {prev_bar_col}.high_price", GAP),
        (f"high_price < {prev_bar_col}.low_price", -GAP),
        (compare_all_prices(">"), FULL_MOVE),
        (compare_all_prices("<"), -FULL_MOVE),
    )
    close_class = expr(
        f"{PLAIN_MOVE} * int(signum(close_price - {prev_bar_col}.close_price))"
    )
    rule_classes = (when(expr(condition), label) for condition, label in ordered_rules)
    return coalesce(*rule_classes, close_class, lit(UNCLASSIFIED))


def is_advance(up_down: Column) -> Column:
    """Check whether a candle class is one of the three advancing classes."""
    return up_down.between(PLAIN_MOVE, GAP)


def is_decline(up_down: Column) -> Column:
    """Check whether a candle class is one of the three declining classes."""
    return up_down.between(-GAP, -PLAIN_MOVE)


def detect_line_cross(
    fast: Column, slow: Column, prev_fast: Column, prev_slow: Column
) -> Column:
    """Detect the fast line crossing above (golden cross) or below (death cross) the slow line."""
    crossed_above = (fast > slow) & (prev_fast <= prev_slow)
    crossed_below = (fast < slow) & (prev_fast >= prev_slow)
    return when(crossed_above, GOLDEN_CROSS).when(crossed_below, DEATH_CROSS)


def detect_oscillator_cross(
    k: Column, d: Column, prev_k: Column, prev_d: Column
) -> Column:
    """Detect a golden cross from the oversold zone or a death cross from the overbought zone."""
    eligible_signal = when(greatest(prev_k, prev_d) < OVERSOLD, GOLDEN_CROSS).when(
        least(prev_k, prev_d) > OVERBOUGHT, DEATH_CROSS
    )
    return when(
        detect_line_cross(k, d, prev_k, prev_d) == eligible_signal, eligible_signal
    )


def percent_gap(value: Column, base: Column) -> Column:
    """Return the signed percentage difference from ``base`` to ``value``; null if ``base`` is 0."""
    return try_divide(value - base, F.abs(base)) * 100


def gap_meets_threshold(
    gap: Column, compare_type: Column, percentage: Column
) -> Column:
    """Check whether a gap is at least ``percentage`` in the direction given by ``compare_type``."""
    return ((compare_type == ABOVE) & (gap >= percentage)) | (
        (compare_type == BELOW) & (gap <= -percentage)
    )


def volume_class_sql(rank: str, window_size: str) -> str:
    """Build a SQL expression that classifies a volume by its rank within a window.

    Requires the columns ``is_open`` and ``shares``, a struct holding a row of the threshold table.
    """
    return f"""CASE WHEN NOT is_open THEN {UNCLASSIFIED}
        WHEN {rank} <= {window_size} * shares.very_high_volume THEN {VERY_HEAVY_VOLUME}
        WHEN {rank} <= {window_size} * shares.high_volume THEN {HEAVY_VOLUME}
        WHEN {rank} >= {window_size} - {window_size} * shares.very_low_volume THEN {-VERY_HEAVY_VOLUME}
        WHEN {rank} >= {window_size} - {window_size} * shares.low_volume THEN {-HEAVY_VOLUME}
        ELSE {NORMAL_VOLUME} END"""
