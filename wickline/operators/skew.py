"""Detect hot keys from a bounded sample so that they can be processed separately or salted.

Sampling costs one scan of the key and id columns. In return, data without hot keys uses the plain
plan and avoids the overhead of skew handling.
"""

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

# Sample one row in this many, capped at a size that balances the tasks and is safe to broadcast.
ROWS_PER_SAMPLE = 2048
SAMPLES_PER_PARTITION = 64
MAX_SAMPLES = 250_000

# A key with this many sampled rows is hot. In a large table, that is an eighth of a task's rows.
HOT_KEY_SAMPLES = 8

POSITION = "_position"

Transform = Callable[[DataFrame], DataFrame]


def _estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which PySpark's public API can only print."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _get_conf_bytes(rows: DataFrame, conf_key: str) -> int:
    conf_value = rows.sparkSession.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _can_be_broadcast(rows: DataFrame) -> bool:
    return _estimated_bytes(rows) <= _get_conf_bytes(
        rows, "spark.sql.autoBroadcastJoinThreshold"
    )


def with_position(rows: DataFrame) -> DataFrame:
    """Add ``POSITION``, a row identifier that lets duplicate rows be sampled independently.

    Uses the file name and row index when available, so that sampling can happen during the scan.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        return rows.withColumn(POSITION, monotonically_increasing_id())
    return rows.withColumn(
        POSITION, xxhash64(metadata["file_name"], metadata["row_index"])
    )


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    sample_columns: Sequence[str],
    sample_agg: Column,
    rows_per_draw: int = ROWS_PER_SAMPLE,
) -> DataFrame | None:
    """Return the hot keys with ``sample_agg`` over their sampled rows, or None if no key is hot.

    Rows are sampled by the hash of ``keys`` and ``sample_columns``. Keeping one row per hash bucket
    bounds the sample regardless of input size. Inputs smaller than Spark's minimum split size are
    treated as having no hot keys. The result has a broadcast hint.
    """
    spark = rows.sparkSession
    if _estimated_bytes(rows) < _get_conf_bytes(
        rows, "spark.sql.files.openCostInBytes"
    ):
        return None
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(SAMPLES_PER_PARTITION * num_partitions, MAX_SAMPLES)
    row_hash = xxhash64(*keys, *sample_columns)
    hot_keys = (
        rows.filter(row_hash < 2**64 // max(rows_per_draw, 2) - 2**63)
        .groupBy(pmod(row_hash, num_buckets))
        .agg(min_by(struct(*keys, *sample_columns), row_hash).alias("_drawn"))
        .select("_drawn.*")
        .groupBy(*keys)
        .agg(sample_agg, (count("*") >= HOT_KEY_SAMPLES).alias("_hot"))
        .filter("_hot")
        .drop("_hot")
    )
    collected = hot_keys.toArrow()
    return (
        broadcast(spark.createDataFrame(collected, hot_keys.schema))
        if len(collected)
        else None
    )


def transform_with_skew_split(
    rows: DataFrame,
    row_id: str,
    hot: Transform,
    ordinary: Transform = lambda rows: rows,
) -> DataFrame:
    """Apply ``hot`` to skewed stocks and the cheaper ``ordinary`` to the rest, then union them."""
    hot_stocks = find_hot_keys(rows, ["stock_code"], [row_id], count("*"))
    if hot_stocks is None:
        return ordinary(rows)
    stock_code = col("stock_code")
    is_hot = stock_code.isin([stock.stock_code for stock in hot_stocks.collect()])
    return ordinary(rows.filter(~is_hot | stock_code.isNull())).unionByName(
        hot(rows.filter(is_hot))
    )


def _salt_join_sides(
    skewed_side: DataFrame,
    replicated_side: DataFrame,
    hot: DataFrame,
    row_id: str,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt the skewed side, and replicate each row of the other side across its key's salts.

    A join key containing a null never matches, so its rows can take any salt.
    """
    keys = hot.drop("_parts").columns
    num_salts = coalesce("_parts", lit(1))
    keys_not_null = reduce(and_, map(isnotnull, keys))
    row_salt = when(keys_not_null, pmod(F.hash(row_id), num_salts)).otherwise(
        F.hash(row_id)
    )
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        skewed_side.join(hot, keys, "left")
        .withColumn(salt_column, row_salt)
        .drop("_parts"),
        replicated_side.join(hot, keys, "left")
        .withColumn(salt_column, all_salts)
        .drop("_parts"),
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    other_id: str | None = None,
    rows_per_draw: int = ROWS_PER_SAMPLE,
) -> DataFrame:
    """Perform an inner, left or left semi join that handles skewed join keys in ``rows``.

    Unless either side can be broadcast, each hot key gets one salt per sampled row, and its rows
    in ``other`` are replicated for each salt. Adaptive query execution (AQE) is not enough,
    because it does not split a join whose other side was just aggregated by the same key.

    With ``other_id``, an inner join also salts the keys that are hot in ``other``.
    """
    if other_id and how != "inner":
        raise ValueError("only an inner join can be salted on both sides")
    if _can_be_broadcast(other) or _can_be_broadcast(rows):
        return rows.join(other, list(keys), how)
    # Salt counts multiply when both sides are salted, so each side needs only the square root.
    num_salts = (ceil(sqrt(count("*"))) if other_id else count("*")).alias("_parts")
    left_hot_keys = find_hot_keys(rows, keys, [row_id], num_salts, rows_per_draw)
    right_hot_keys = (
        find_hot_keys(other, keys, [other_id], num_salts, rows_per_draw)
        if other_id
        else None
    )
    salt_columns = []
    if left_hot_keys is not None:
        salt_columns.append("_salt")
        rows, other = _salt_join_sides(
            rows, other, left_hot_keys, row_id, salt_columns[-1]
        )
    if right_hot_keys is not None:
        salt_columns.append("_other_salt")
        other, rows = _salt_join_sides(
            other, rows, right_hot_keys, other_id, salt_columns[-1]
        )
    return rows.join(other, [*keys, *salt_columns], how).drop(*salt_columns)
