"""Size-balanced sharding by sampled range partitioning. All row processing runs in the JVM.

Records are ordered by key and then by id. Quantiles of a size-weighted sample provide the splitters
that partition this order into ranges. Exact statistics are computed per range, and oversized ranges
are resampled and split again. Each shard is a contiguous sequence of ranges.

A range is oversized if it has too many rows for one task, or if it crosses a shard boundary and is
too large to assign to either shard. An oversized range with a single hot key is split by id.
"""

import math
from collections import Counter, defaultdict
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wickline.llm.expressions import collection_literal, let, text_or_empty
from wickline.session import materialize

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 8
# The row limit per range is four times the mean row count, clamped to these bounds.
MIN_RANGE_ROWS, MAX_RANGE_ROWS = 500, 2_000_000

_INITIAL_SAMPLES_PER_SHARD = RANGES_PER_SHARD * SAMPLES_PER_RANGE
_LAST_ID = 2**63 - 1

# The inclusive (key, id) upper bound of a range.
Splitter = tuple[int, int]


class _Range(NamedTuple):
    number: int
    size: int
    rows: int
    largest_record: int
    least_key: int
    greatest_key: int
    least_id: int
    greatest_id: int

    @property
    def is_one_key(self) -> bool:
        return self.least_key == self.greatest_key

    @property
    def ends(self) -> tuple[int, int]:
        """The min and max of the split column: id for a single-key range, otherwise key."""
        if self.is_one_key:
            return self.least_id, self.greatest_id
        return self.least_key, self.greatest_key


def _find_range_index(key: Column, row_id: Column, splitters: list[Splitter]) -> Column:
    """Count the splitters that sort before a record, using binary search."""
    as_json = [{"key": splitter[0], "id": splitter[1]} for splitter in splitters]
    bounds = collection_literal(as_json, "array<struct<key:long,id:long>>")
    steps = [2**power for power in reversed(range(len(splitters).bit_length()))]

    def search(record: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            is_before = get(bounds, index + step - 1) < record
            return when(is_before, index + step).otherwise(index)

        return aggregate(collection_literal(steps, "array<int>"), lit(0), advance)

    return let(struct(key.alias("key"), row_id.alias("id")), search)


def _collect_range_stats(bucketed: DataFrame) -> list[_Range]:
    stats = bucketed.groupBy("range").agg(
        F.sum("size"),
        F.count("*"),
        F.max("size"),
        F.min("key"),
        F.max("key"),
        F.min("id"),
        F.max("id"),
    )
    return sorted(map(_Range._make, stats.collect()))


def _find_oversized_ranges(
    ranges: list[_Range], num_shards: int, tolerance: float
) -> dict[_Range, int]:
    """Map each oversized range to the number of parts to split it into."""
    total_size = sum(r.size for r in ranges)
    total_rows = sum(r.rows for r in ranges)
    row_limit = min(
        max(4 * total_rows // (num_shards * RANGES_PER_SHARD), MIN_RANGE_ROWS),
        MAX_RANGE_ROWS,
    )
    size_limit = tolerance * total_size / num_shards
    single_key_limit = max([size_limit, *(r.largest_record for r in ranges)])
    oversized, offset = {}, 0
    for r in ranges:
        num_parts = math.ceil(2 * r.rows / row_limit) if r.rows > row_limit else 0
        crosses_boundary = (
            offset * num_shards // total_size
            != (offset + r.size - 1) * num_shards // total_size
        )
        if crosses_boundary and r.size > (
            single_key_limit if r.is_one_key else size_limit
        ):
            num_parts = max(
                num_parts,
                RANGES_PER_SHARD * math.ceil(r.size * num_shards / total_size),
            )
        if num_parts and r.ends[0] < r.ends[1]:
            oversized[r] = num_parts
        offset += r.size
    return oversized


def _sample_splitters(
    bucketed: DataFrame, oversized: dict[_Range, int], seed: int
) -> set[Splitter]:
    """Sample size-weighted key quantiles per oversized range (id quantiles if it has one key)."""
    rates = [0.0] * (max(oversized).number + 1)
    for r, num_parts in oversized.items():
        rates[r.number] = num_parts * SAMPLES_PER_RANGE / r.size
    uniform = pmod(xxhash64("key", "id", lit(seed)), 2**52) / 2**52
    expected_draws = col("size") * get(
        collection_literal(rates, "array<double>"), "range"
    )
    sample = bucketed.select(
        "range", "key", "id", floor(expected_draws + uniform).alias("draws")
    )
    samples_by_range = defaultdict(list)
    for range_index, key, row_id, draws in sorted(
        sample.filter("draws > 0").distinct().collect()
    ):
        samples_by_range[range_index] += [(key, row_id)] * draws
    splitters = set()
    for r in oversized:
        values = [
            row_id if r.is_one_key else key
            for key, row_id in samples_by_range[r.number]
        ]
        lower, upper = r.ends
        # Duplicate records are sampled all or none, which can leave a range with no samples.
        values = values or range(
            lower, upper, (upper - lower) // _INITIAL_SAMPLES_PER_SHARD + 1
        )
        for value, frequency in Counter(values[::SAMPLES_PER_RANGE]).items():
            # Isolate a value in its own range if it spans several quantiles or is the maximum.
            bounds = [value - 1, value] if frequency > 1 or value == upper else [value]
            for bound in (bound for bound in bounds if lower <= bound < upper):
                splitters.add(
                    (r.least_key, bound) if r.is_one_key else (bound, _LAST_ID)
                )
    return splitters


def assign_shards(
    records: DataFrame,
    num_shards: int,
    key: Column,
    row_id: Column,
    size: Column,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the position in the shard ordered by integer ``key`` and ``row_id``.

    A shard's size deviates from the mean by at most ``tolerance`` times the mean, or by the size of
    the largest record. Records with the same key share a shard unless their combined size exceeds
    that bound or they exceed the row limit for one task.

    Duplicate records (same key and id) are assigned as a unit and get consecutive slots. A null key
    or id is treated as 0, and a size that is null or below 1 as 1. Empty input returns no rows.
    Other columns pass through, but existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key, row_id = (zeroifnull(column.cast("long")) for column in (key, row_id))
    size = greatest(size.cast("long"), lit(1))
    record_sizes = materialize(
        records.select(key.alias("key"), row_id.alias("id"), size.alias("size"))
    )
    splitters = []
    for seed in count():
        bucketed = record_sizes.withColumn(
            "range", _find_range_index(col("key"), col("id"), splitters)
        )
        ranges = _collect_range_stats(bucketed)
        oversized = _find_oversized_ranges(ranges, num_shards, tolerance)
        if not oversized:
            break
        splitters = sorted({*splitters, *_sample_splitters(bucketed, oversized, seed)})

    total_size = sum(r.size for r in ranges)
    offset = 0
    shard_row_counts = Counter()
    layout = [None] * (len(splitters) + 1)
    for r in ranges:
        shard = (offset + r.size // 2) * num_shards // total_size
        layout[r.number] = {"shard": shard, "first": shard_row_counts[shard]}
        shard_row_counts[shard] += r.rows
        offset += r.size
    range_index = _find_range_index(key, row_id, splitters)
    assignment = get(
        collection_literal(layout, "array<struct<shard:int,first:long>>"), range_index
    )
    rank = row_number().over(Window.partitionBy(range_index).orderBy(key, row_id))
    return records.withColumns(
        {"shard": assignment["shard"], "slot": assignment["first"] + rank - 1}
    )


def document_size() -> Column:
    """Return the text's length in UTF-8 bytes, plus one for a separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new path as Parquet partitioned by shard, co-locating identical texts.

    Null text is sized and sorted as an empty string but written as null. Text is never truncated.
    """
    key = xxhash64(text_or_empty())
    sharded = assign_shards(docs, num_shards, key, col("doc_id"), document_size())
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
