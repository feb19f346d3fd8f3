import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_texts,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows
from wickline.llm.queries import document_shards
from wickline.llm.sharding import assign_shards, write_shards


def shard_rows(df, num_shards):
    return assign_shards(df, num_shards, col("key"), col("id"), col("size"))


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(rows, num_shards):
    mean_size = sum(row.size for row in rows) / num_shards
    tolerance = max(0.005 * mean_size, max(row.size for row in rows)) + 1
    for shard in range(num_shards):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - mean_size)
            <= tolerance
        )
    assert_contiguous_slots(rows)


def test_corpus_shards_are_balanced_without_python_udfs(spark, corpus, written_plans):
    result = document_shards(spark, corpus)
    rows, texts = result.collect(), load_texts(corpus)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == [
        (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in sorted(texts.items())
    ]
    assert_balanced(rows, 16)
    assert not re.search(
        "Python|Arrow|RDD", "".join([*written_plans, get_physical_plan(result)])
    )


def test_splits_hot_key_and_colocates_small_groups(spark):
    df = spark.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 7, xxhash64(id div 6)) AS key",
        "1 + pmod(hash(id), 90) AS size",
    )
    rows = shard_rows(df, 12).collect()
    assert len(rows) == 30_000
    assert_balanced(rows, 12)
    shards_by_key = defaultdict(set)
    for row in rows:
        shards_by_key[row.key].add(row.shard)
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [7]
    sorted_by_key = sorted(rows, key=lambda row: (row.key, row.id))
    assert sorted(rows, key=lambda row: (row.shard, row.slot)) == sorted_by_key
    assert sorted(shard_rows(df.repartition(5), 12).collect()) == sorted(rows)


def test_assigns_slots_to_nulls_extreme_keys_and_duplicates(spark):
    edge_cases = [
        (None, None, None),
        (2**63 - 1, 2**63 - 1, 5),
        (-(2**63), -(2**63), 0),
    ]
    rows = edge_cases + [(1, 1, 9)] * 4
    sharded_rows = shard_rows(
        spark.createDataFrame(rows, "key long, id long, size long"), 3
    ).collect()
    assert (
        len(sharded_rows) == 7
        and len({row.shard for row in sharded_rows if row.key == 1}) == 1
    )
    assert_contiguous_slots(sharded_rows)


def test_slots_stay_unique_with_heavily_duplicated_record(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS key", "if(id < 5, id, NULL) AS id", "1 AS size"
    )
    sharded_df = shard_rows(df, 4)
    assert sharded_df.select("shard", "slot").distinct().count() == 300_000


def test_handles_empty_input_and_rejects_zero_shards(spark):
    empty_df = spark.createDataFrame([], "key long, id long, size long")
    assert shard_rows(empty_df, 4).collect() == []
    with pytest.raises(ValueError):
        shard_rows(empty_df, 0)


def test_write_shards_preserves_edge_case_texts_and_extra_columns(spark, out):
    write_shards(with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS)), out, 4)
    written_df = spark.read.parquet(out)
    expected = [(doc_id, text, "mine") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    assert collect_sorted_rows(written_df, "doc_id", "text", "key") == expected
    assert_contiguous_slots(written_df.collect())
