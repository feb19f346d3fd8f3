"""Per-stock time series helpers. All expect at most one row per stock and date."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, lag, lead, log
from pyspark.sql.types import DataType, StructField, StructType

# Equivalent of the by_date() window for SQL expressions.
BY_DATE = "PARTITION BY stock_code ORDER BY trade_date"

Kernel = Callable[..., Sequence[np.ndarray]]


def by_date() -> WindowSpec:
    """Return a window partitioned by stock and ordered by date."""
    return Window.partitionBy("stock_code").orderBy("trade_date")


def trailing_window(num_bars: int) -> WindowSpec:
    """Return a window over a stock's last ``num_bars`` bars, including the current one."""
    return by_date().rowsBetween(1 - num_bars, 0)


def lag_by_stock(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars earlier for the same stock, regardless of date gaps."""
    return lag(column, offset).over(by_date())


def lead_by_stock(column: Column | str, offset: int = 1) -> Column:
    """Return the value ``offset`` bars later for the same stock."""
    return lead(column, offset).over(by_date())


def compute_log_returns(traded_bars: DataFrame) -> DataFrame:
    """Compute the close-to-close ``log_return`` for every bar except each stock's first."""
    log_return = log(col("close_price") / lag_by_stock("close_price")).alias(
        "log_return"
    )
    return traded_bars.select("stock_code", "trade_date", log_return).filter(
        "log_return IS NOT NULL"
    )


def _stock_end_offsets(bars: pa.RecordBatch) -> np.ndarray:
    return pc.run_end_encode(bars["stock_code"]).run_ends.to_numpy()


def _rebatch_by_stock(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches on stock boundaries so that no stock spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        bars = pa.concat_batches([*pending, batch])
        last_stock_start = int(np.append(0, _stock_end_offsets(bars))[-2])
        if last_stock_start:
            yield bars.slice(0, last_stock_start)
        pending = [bars.slice(last_stock_start)]
    yield from pending


def map_histories(
    bars: DataFrame,
    kernel: Kernel,
    input_columns: Sequence[str],
    output_types: Mapping[str, DataType],
) -> DataFrame:
    """Apply a NumPy kernel to add columns that window functions cannot compute in linear time.

    The kernel processes many complete, concatenated histories to avoid a Python call per stock. It
    receives each bar's age (its zero-based index within the stock) and the ``input_columns`` (nulls
    as NaN), and returns one array per entry in ``output_types``.
    """

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_stock(batches):
            end_offsets = _stock_end_offsets(batch)
            lengths = np.diff(end_offsets, prepend=0)
            age = np.arange(len(batch)) - np.repeat(end_offsets - lengths, lengths)
            output_arrays = kernel(
                age,
                *(batch[name].to_numpy(zero_copy_only=False) for name in input_columns)
            )
            yield pa.record_batch(
                [*batch.columns, *output_arrays], [*batch.schema.names, *output_types]
            )

    fields = [
        *bars.schema,
        *(StructField(name, dtype) for name, dtype in output_types.items()),
    ]
    sorted_bars = bars.repartition("stock_code").sortWithinPartitions(
        "stock_code", "trade_date"
    )
    return sorted_bars.mapInArrow(apply_kernel, StructType(fields))
