"""Tests that ID range partitions are ordered, balanced and preserve every row."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows
from wickline.operators.id_ranges import sample_ids, repartition_by_id_range


def test_partitions_are_ordered_and_balanced_for_sparse_ids(spark):
    df = spark.range(1_000_000).selectExpr(
        f"if(id % 3 = 0, {2**62} + id, -id * id) AS id"
    )
    [sample] = df.agg(sample_ids("id")).first()
    by_partition = repartition_by_id_range(df, "id", sample, 5).groupBy(
        spark_partition_id().alias("task")
    )
    stats_df = by_partition.agg(F.min("id"), F.max("id"), F.count("*"))
    _, min_ids, max_ids, counts = zip(*sorted(stats_df.collect()))
    assert all(
        max_id < next_min_id for max_id, next_min_id in zip(max_ids, min_ids[1:])
    )
    assert sum(counts) == 1_000_000 and max(counts) < 240_000


def test_nulls_go_to_first_partition_and_duplicates_are_colocated(spark):
    df = spark.createDataFrame([(9,), (5,), (None,), (5,), (-1,), (6,)], "id bigint")
    partitioned_df = repartition_by_id_range(df, "id", [0, 5, 7], 3).withColumn(
        "task", spark_partition_id()
    )
    assert collect_sorted_rows(partitioned_df) == [
        (-1, 0),
        (5, 0),
        (5, 0),
        (6, 1),
        (9, 2),
        (None, 0),
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_empty_sample_preserves_all_rows(spark, count):
    assert collect_sorted_rows(
        repartition_by_id_range(spark.range(count), "id", [])
    ) == collect_sorted_rows(spark.range(count))
