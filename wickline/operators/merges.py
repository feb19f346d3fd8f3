"""Merge incoming rows into stored tables and generate IDs for inserted rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from wickline.functions.signals import PRICE_COLUMNS, all_positive
from wickline.operators.id_ranges import repartition_by_id_range
from wickline.operators.latest import STOCK_DAY
from wickline.session import materialize_partitioned
from wickline.sources.schemas import MA_COLUMNS, END_OF_DAY

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
RETAINED = "kept"
ACTIONS = (INSERTED, UPDATED, UNCHANGED, RETAINED)

# Maps end-of-day quote columns to bar columns.
BAR_COLUMNS = dict(zip(("o", "h", "l", "c", "tv"), (*PRICE_COLUMNS, "volume")))


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    protected: Column | None = None,
) -> DataFrame:
    """Upsert ``source`` into ``target``, returning one row per key with its ``merge_action``.

    Keys must be unique on both sides. A source row overwrites all ``value_cols`` unless the target
    row is ``protected``. Other target columns are preserved, and are null in inserted rows.
    """
    incoming = col("_offered")
    should_retain = (
        incoming.isNull() if protected is None else incoming.isNull() | protected
    )
    action = (
        when(col("_stored").isNull(), INSERTED)
        .when(should_retain, RETAINED)
        .when(incoming == struct(*value_cols), UNCHANGED)
        .otherwise(UPDATED)
    )
    is_retained = col("merge_action") == RETAINED
    return (
        target.withColumn("_stored", lit(True))
        .join(
            source.select(*keys, struct(*value_cols).alias("_offered")),
            list(keys),
            "full",
        )
        .withColumn("merge_action", action)
        .withColumns(
            {c: when(is_retained, col(c)).otherwise(incoming[c]) for c in value_cols}
        )
        .select(*target.columns, "merge_action")
    )


def materialize_merge(merged: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Materialize a merge, partitioned by action so inserts and updates can be read separately.

    Only inserted and updated rows keep all their values. In other rows, everything except
    ``keep_cols`` and ``merge_action`` is set to null.
    """
    is_changed = col("merge_action").isin(INSERTED, UPDATED)
    other_cols = merged.drop(*keep_cols, "merge_action").columns
    pruned = merged.withColumns(
        {name: when(is_changed, col(name)) for name in other_cols}
    )
    return materialize_partitioned(pruned, "merge_action", len(ACTIONS))


def together(fresh: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Union ``fresh`` with the matching columns of ``stored``, if provided."""
    return fresh if stored is None else fresh.unionByName(stored.select(*fresh.columns))


def generate_id(last_id: int) -> Column:
    """Generate unique IDs above ``last_id``.

    IDs are unordered, may have gaps and can change on recomputation, so write them before use.
    """
    return monotonically_increasing_id() + (last_id + 1)


def with_ordered_ids(
    df: DataFrame,
    id_col: str,
    order_by: Sequence[str],
    last_id: int,
    sample: Sequence[int] | None = None,
) -> DataFrame:
    """Add unique IDs above ``last_id`` that increase with ``order_by``, however sparse its values.

    Rows are range-partitioned and sorted, then numbered within each partition. Finding the range
    boundaries evaluates ``df`` a second time, unless ``sample`` provides the result of
    ``sample_ids`` for the first ``order_by`` column.
    """
    if sample is None:
        partitioned = df.repartitionByRange(*order_by)
    else:
        partitioned = repartition_by_id_range(df, order_by[0], sample)
    return partitioned.sortWithinPartitions(*order_by).withColumn(
        id_col, generate_id(last_id)
    )


def with_null_averages(df: DataFrame) -> DataFrame:
    """Set all moving average columns to null, as in newly loaded rows."""
    return df.withColumns({name: lit(None).cast("double") for name in MA_COLUMNS})


def as_bars(end_of_day: DataFrame, *extra_cols: str) -> DataFrame:
    """Map end-of-day quote columns to bar columns, followed by ``extra_cols``."""
    renamed = (
        col(field).cast("double").alias(name) for field, name in BAR_COLUMNS.items()
    )
    return end_of_day.select(*STOCK_DAY, *renamed, *extra_cols)


def fill_missing_bars(bars: DataFrame, end_of_day: DataFrame) -> DataFrame:
    """Backfill missing or unpriced current bars from fully priced end-of-day quotes."""
    source = as_bars(end_of_day).filter(all_positive(*PRICE_COLUMNS))
    return merge(
        bars,
        source,
        STOCK_DAY,
        [*BAR_COLUMNS.values()],
        protected=all_positive(*PRICE_COLUMNS),
    )


def get_upserted_quotes(merged: DataFrame, last_id: int) -> DataFrame:
    """Return a merge's inserted and updated rows as end-of-day quotes, with their actions."""
    return merged.filter(col("merge_action").isin(INSERTED, UPDATED)).withColumns(
        {
            "record_id": coalesce("record_id", generate_id(last_id)),
            "trade_time": lit(END_OF_DAY),
        }
    )


def upserted(fresh: DataFrame, stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``fresh`` into ``stored``, replacing stored rows that match on ``keys``."""
    return together(fresh, stored.join(fresh, list(keys), "left_anti"))
