"""Range partitioning by id without recomputing the input.

``repartitionByRange`` evaluates its input a second time just to sample it. Here the sample is an
aggregate, so it can be computed alongside other aggregates or from a cheaper source.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    get,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

IDS_PER_DRAW = 1024

# With fewer samples per range than this, partition sizes become uneven.
SAMPLES_PER_RANGE = 64


def sample_ids(id_column: str) -> Column:
    """Aggregate about one in ``IDS_PER_DRAW`` distinct ids into an array, sorted ascending."""
    is_sampled = pmod(xxhash64(id_column), IDS_PER_DRAW) == 0
    return sort_array(collect_set(when(is_sampled, col(id_column))))


def repartition_by_id_range(
    df: DataFrame,
    id_column: str,
    sample: Sequence[int],
    num_partitions: int | None = None,
) -> DataFrame:
    """Range-partition by ascending id, nulls first, at quantiles of a :func:`sample_ids` sample.

    ``num_partitions`` defaults to the shuffle partition count, or fewer if the sample is small.
    """
    if num_partitions is None:
        max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_partitions = (
            min(math.ceil(len(sample) / SAMPLES_PER_RANGE), max_partitions) or 1
        )
    split_points = [
        sample[len(sample) * n // num_partitions] for n in range(1, num_partitions)
    ]
    # A row's partition id is the number of split points below its id, found by binary search.
    bounds = lit(split_points)
    partition_id = col("_range")
    assigned = df.withColumn("_range", lit(0))
    for step in (2**bit for bit in reversed(range(len(split_points).bit_length()))):
        exceeds_bound = get(bounds, partition_id + (step - 1)) < col(id_column)
        assigned = assigned.withColumn(
            "_range", partition_id + when(exceeds_bound, step).otherwise(0)
        )
    return assigned.repartitionById(num_partitions, partition_id).drop("_range")
