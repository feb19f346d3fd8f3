"""Order-dependent operators that handle skewed keys.

A plain window sends all rows of a key to one task, and one stock can account for a third of all
polls. Hot keys are therefore range-partitioned at sampled boundaries into a number of slices
proportional to their size. Windows then run per slice, and only the slice boundaries are
reconciled. Results do not depend on which boundaries are chosen.

Keys must not be null, and ``order`` must be unique within each key. Only ``run_length_encode``
accepts duplicate rows.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from wickline.operators.skew import (
    HOT_KEY_SAMPLES,
    POSITION,
    ROWS_PER_SAMPLE,
    find_hot_keys,
)

# Deduplicates rows over a window in which duplicates are adjacent, or with a shuffle if given None.
Deduplicator = Callable[[DataFrame, WindowSpec | None], DataFrame]


def _slice_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    rows_per_draw: int,
    once: Deduplicator | None = None,
) -> DataFrame | None:
    """Add ``_slice``, ``_key_is_cut`` and ``_ends_slice``, or return None if no key is hot."""
    # Using every sampled row as a boundary would give very uneven slices.
    samples = sort_array(collect_list(struct(*order)))
    downsampled = F.filter(
        samples, lambda _, index: (index + 1) % HOT_KEY_SAMPLES == 0
    ).alias("_cuts")
    boundaries = find_hot_keys(
        rows, keys, [*order, POSITION] if once else order, downsampled, rows_per_draw
    )
    if boundaries is None:
        return None
    duplicates = F.filter(
        "_cuts", lambda boundary, index: boundary == get("_cuts", index + 1)
    )
    max_boundaries, max_duplicates = map(
        max, zip(*boundaries.select(size("_cuts"), size(duplicates)).collect())
    )
    if once and max_duplicates:
        # A boundary cannot separate duplicate rows, so deduplicate first if they fill a slice.
        rows = once(rows.drop(POSITION), None)
    # A row's slice index is the number of boundaries before it. The binary search uses one
    # projection per step, which stays within codegen and never copies the boundary array.
    sliced = rows.join(boundaries, list(keys), "left").withColumns(
        {"_place": struct(*order), "_slice": lit(0)}
    )
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        increment_sql = f"if(get(_cuts, _slice + {step - 1}) < _place, {step}, 0)"
        sliced = sliced.withColumn("_slice", expr(f"_slice + {increment_sql}"))
    return sliced.selectExpr(
        "*",
        "_cuts IS NOT NULL AS _key_is_cut",
        "get(_cuts, _slice) <=> _place AS _ends_slice",
    ).drop("_cuts", "_place")


def _ordered_window(order: Sequence[str], *partition: str) -> WindowSpec:
    return Window.partitionBy(*partition).orderBy(*order)


def _repartition_and_sort(
    rows: DataFrame, order: Sequence[str], *partition: str
) -> DataFrame:
    """Repartition and sort ahead of a window to avoid shuffling and sorting its derived columns."""
    return rows.repartition(*partition).sortWithinPartitions(*partition, *order)


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    rows_per_draw: int = ROWS_PER_SAMPLE,
) -> DataFrame:
    """Add a column that numbers each key's rows from 1."""
    sliced = _slice_hot_keys(rows, keys, order, rows_per_draw)
    if sliced is None:
        return rows.withColumn(name, row_number().over(_ordered_window(order, *keys)))
    preceding_slices = _ordered_window(["_slice"], *keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only sliced keys need offsets, so there are at most two offsets per boundary.
    offsets = (
        sliced.filter("_key_is_cut")
        .groupBy(*keys, "_slice")
        .count()
        .select(*keys, "_slice", F.sum("count").over(preceding_slices).alias("_offset"))
    )
    slice_row_number = row_number().over(_ordered_window(order, *keys, "_slice"))
    return sliced.join(broadcast(offsets), [*keys, "_slice"], "left").select(
        *rows.columns,
        (coalesce("_offset", lit(0)) + slice_row_number).cast("int").alias(name),
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    rows_per_draw: int = ROWS_PER_SAMPLE,
    is_wide: bool = False,
) -> DataFrame:
    """Add a column with ``value`` from the key's previous row, or null for its first row.

    With ``is_wide``, the value is always computed after the sort. This forces a shuffle even if
    the rows are already co-located.
    """
    sliced = _slice_hot_keys(rows, keys, order, rows_per_draw)
    if sliced is None:
        window_input = _repartition_and_sort(rows, order, *keys) if is_wide else rows
        return window_input.withColumn(
            name, lag(value).over(_ordered_window(order, *keys))
        )
    # Replicate each slice's last row into the next slice, whose first row needs it for the lag.
    slice_offsets = when(col("_ends_slice"), lit([0, 1])).otherwise(lit([0]))
    return (
        sliced.withColumn("_lent", explode(slice_offsets))
        .withColumn("_slice", col("_slice") + col("_lent"))
        .transform(_repartition_and_sort, order, *keys, "_slice")
        .withColumn(name, lag(value).over(_ordered_window(order, *keys, "_slice")))
        .filter(col("_lent") == 0)
        .select(*rows.columns, name)
    )


def drop_consecutive_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    previous_state: DataFrame | None = None,
    rows_per_draw: int = ROWS_PER_SAMPLE,
) -> DataFrame:
    """Keep each key's first row and every row where the values change, so AABA becomes ABA.

    ``previous_state`` holds at most one row per key from an earlier job run. That row sorts before
    all of the key's rows and is not returned.
    """
    combined = rows.withColumn("_new", lit(True))
    if previous_state is not None:
        combined = combined.unionByName(
            previous_state.select(*rows.columns, lit(False).alias("_new"))
        )
        order = ["_new", *order]
    value = struct(*value_columns)
    return (
        with_previous(
            combined, keys, order, value, "_previous", rows_per_draw, is_wide=True
        )
        .filter(col("_new") & ~value.eqNullSafe(col("_previous")))
        .select(*rows.columns)
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame, window: WindowSpec, value: Column, sort_key: Column
) -> DataFrame:
    """Merge adjacent partial runs with equal values. A run with ``run_next`` set is complete."""
    is_complete = col("run_next").isNotNull()
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)

    def get_run_end_value(column: str) -> Column:
        return when(col("_ends"), col(column)).otherwise(lead(column).over(window))

    return (
        partial_runs.withColumns(
            {
                "_ends": is_complete | ~value.eqNullSafe(lead(value).over(window)),
                "_rows_so_far": F.sum("run_length").over(cumulative_window),
                "_next": coalesce("run_next", lead(sort_key).over(window)),
            }
        )
        .withColumn("_starts", lag("_ends", default=True).over(window))
        .filter("_starts OR _ends")
        .withColumns(
            {
                "run_length": col("run_length")
                + get_run_end_value("_rows_so_far")
                - col("_rows_so_far"),
                "run_last": get_run_end_value("run_last"),
                "run_next": get_run_end_value("_next"),
            }
        )
        .filter("_starts")
        .select(*partial_runs.columns)
    )


def run_length_encode(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_columns: Sequence[str],
    rows_per_draw: int = ROWS_PER_SAMPLE,
    once: Deduplicator | None = None,
) -> DataFrame:
    """Return the first row of each maximal run of consecutive equal values within a key.

    Adds ``run_length``, plus the value of the first order column for the run's last row
    (``run_last``) and for the following row (``run_next``, null for the key's final run). That
    order column must not be null.

    If a deduplicator is passed as ``once``, the input may contain duplicates, which it drops within
    the same shuffle. The input must then have the column added by ``with_position``.
    """
    value = struct(*value_columns)
    sort_key = col(order[0])
    initial_run_columns = {
        "run_length": lit(1).cast("bigint"),
        "run_last": sort_key,
        "run_next": lit(None).cast(rows.schema[order[0]].dataType),
    }
    columns = rows.drop(POSITION).columns
    sliced = _slice_hot_keys(rows, keys, order, rows_per_draw, once)
    source, slice_keys = (rows, []) if sliced is None else (sliced, ["_slice"])
    # Break ties on all remaining columns so that duplicates are adjacent.
    full_order = [
        *order,
        *(name for name in columns if once and name not in (*keys, *order)),
    ]
    window = _ordered_window(full_order, *keys, *slice_keys)
    sorted_rows = _repartition_and_sort(
        source.select(*columns, *slice_keys), full_order, *keys, *slice_keys
    )
    if once:
        sorted_rows = once(sorted_rows, window)
    runs = _merge_adjacent_runs(
        sorted_rows.withColumns(initial_run_columns), window, value, sort_key
    )
    if sliced is None:
        return runs
    # Only a slice's first and last runs can cross a boundary. Move them to slice -1 of their key
    # for merging, and populate the comparison value only for them.
    is_boundary_run = (row_number().over(window) == 1) | col("run_next").isNull()
    runs = runs.withColumn("_slice", when(is_boundary_run, -1).otherwise(col("_slice")))
    runs = runs.withColumn("_value", when(col("_slice") == -1, value))
    slice_window = _ordered_window(order, *keys, "_slice")
    return _merge_adjacent_runs(runs, slice_window, col("_value"), sort_key).select(
        *columns, *initial_run_columns
    )
